"""Bulk contract lookups by id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.apply import get_current_table, max_row_per_key
from rowtide.operators.joins import join_lookup
from rowtide.operators.ordered import previous, scan_in_order
from rowtide.operators.sketches import split_by_ids
from rowtide.schema import KEY_COLUMN, PAYLOAD_COLUMNS
from rowtide.scratch import materialize
from rowtide.session import MAX_BROADCAST_ROWS

_END_OF_LOG = 2**63 - 1


def filter_by_contract_ids(state: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``state`` to the contracts in ``ids``. Nearly all other rows are dropped before any shuffle."""
    id_count = ids.count()
    if id_count > MAX_BROADCAST_ROWS.get(state.sparkSession):
        state, _ = split_by_ids(state, ids, id_count)
    return join_lookup(
        state, ids.select(KEY_COLUMN).distinct(), [KEY_COLUMN], "left_semi", id_count
    )


def lookup_contracts(state: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the current row for each contract in ``ids``. Unknown and deleted ids are omitted."""
    return get_current_table(filter_by_contract_ids(state, ids))


def check_presence(ids: DataFrame, live_contracts: DataFrame) -> DataFrame:
    """Left join the distinct ids to ``live_contracts``, which has one row per contract, and add a ``found`` flag."""
    flagged_contracts = live_contracts.select(F.lit(True).alias("found"), "*")
    return (
        ids.select(KEY_COLUMN)
        .distinct()
        .join(flagged_contracts, KEY_COLUMN, "left")
        .fillna({"found": False})
    )


def summarize_presence(
    presence_results: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``expected``, ``found`` and ``missing`` ids, and report whether the check ``failed``."""
    return presence_results.groupBy(*by).agg(
        F.expr("count(*) AS expected"),
        F.expr("count_if(found) AS found"),
        F.expr("count_if(NOT found) AS missing"),
        F.expr("count_if(NOT found) > 0 AS failed"),
    )


def summarize_presence_by_run(
    sent_records: DataFrame, live_contracts: DataFrame
) -> DataFrame:
    """Apply :func:`summarize_presence` to each sender run. An id counts once in every run that sent it."""
    ids_by_run = sent_records.select("run_id", KEY_COLUMN).distinct()
    return summarize_presence(
        join_lookup(
            ids_by_run,
            materialize(check_presence(sent_records, live_contracts)),
            [KEY_COLUMN],
        ),
        by=["run_id"],
    )


def lookup_as_of(state: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request's contract as of ``as_of_sequence``. A null sequence requests the current version.

    ``state`` must hold every write, not only the latest. This as-of join sorts requests and writes together and
    matches each request to the preceding write, so the work is linear even when one contract has most of the
    writes and most of the requests.
    """
    distinct_requests = requests.select(
        "request_id", KEY_COLUMN, "as_of_sequence"
    ).distinct()
    probes = distinct_requests.withColumn(
        "log_sequence", F.coalesce("as_of_sequence", F.lit(_END_OF_LOG))
    )
    versions = max_row_per_key(
        state,
        [KEY_COLUMN, "log_sequence"],
        ["event_number", "is_deleted", *PAYLOAD_COLUMNS],
    ).select(
        KEY_COLUMN,
        "log_sequence",
        F.struct("is_deleted", *PAYLOAD_COLUMNS).alias("version"),
    )
    # Writes have a null request id, so they sort before requests at the same sequence.
    timeline = scan_in_order(
        probes.unionByName(versions, allowMissingColumns=True),
        keys=[KEY_COLUMN],
        order=["log_sequence", "request_id"],
        scans={"seen": previous(F.col("version"))},
    )
    return (
        timeline.filter("request_id IS NOT NULL")
        .selectExpr(
            *distinct_requests.columns, "if(NOT seen.is_deleted, seen, NULL) AS seen"
        )
        .unionByName(
            distinct_requests.filter(f"{KEY_COLUMN} IS NULL"), allowMissingColumns=True
        )
        .selectExpr(
            *distinct_requests.columns,
            "seen IS NOT NULL AS found",
            *(f"seen.{name}" for name in PAYLOAD_COLUMNS),
        )
    )
