"""Jobs that verify a replica's contents and resync it from a dump."""

import logging
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.jobs.replication import ErrorMode, Replicator
from rowtide.operators.apply import DumpPosition, get_latest_positions, rows_to_inserts
from rowtide.operators.compare import diff_against_dump, build_repair_feed
from rowtide.operators.decode import classify_messages
from rowtide.operators.joins import join_lookup
from rowtide.operators.lookups import (
    check_presence,
    filter_by_contract_ids,
    summarize_presence,
)
from rowtide.operators.ordered import scan_in_order, sum_before
from rowtide.schema import COLUMN_TYPES, KEY_COLUMN, POSITION_COLUMNS, RECORD_COLUMNS
from rowtide.scratch import materialize
from rowtide.sources.feed import Feed
from rowtide.sources.outputs import Quarantine
from rowtide.sources.replica import ReadableTarget, Replica
from rowtide.sources.results import save_result

log = logging.getLogger(__name__)

MALFORMED_PROBE = "This message is malformed on purpose, to show that replication sets it aside and goes on."


class ReconciliationResult(NamedTuple):
    """Per-id reconciliation results and summary counts."""

    verdicts: DataFrame
    expected: int
    found: int
    missing: int
    failed: bool


class ResyncResult(NamedTuple):
    """The changes applied by a resync, and the number of contracts that still differ from the dump."""

    changes: DataFrame
    still_different: int


class PollingPolicy(NamedTuple):
    """Polling settings for waiting on an external replication job.

    Missing ids are polled up to ``rechecks`` times, ``pause_seconds`` apart. Polling stops early if ``is_consumed``
    reports that the job has consumed every published message, since no more ids can arrive after that.
    """

    rechecks: int = 120
    pause_seconds: float = 1.0
    is_consumed: Callable[[], bool] = lambda: False


def reconcile(
    ids: DataFrame, live_contracts: DataFrame, report_path: str
) -> ReconciliationResult:
    """Check that every id is in ``live_contracts``, and write ``verdicts`` and ``summary`` under ``report_path``."""
    verdicts = save_result(
        check_presence(ids, live_contracts), f"{report_path}/verdicts"
    )
    result = ReconciliationResult(
        verdicts,
        *save_result(summarize_presence(verdicts), f"{report_path}/summary").first(),
    )
    level = logging.ERROR if result.failed else logging.INFO
    log.log(
        level,
        "Expected %d contracts: %d found, %d missing.",
        result.expected,
        result.found,
        result.missing,
    )
    return result


def send_and_verify(
    contracts: DataFrame,
    dump_position: DumpPosition,
    feed: Feed,
    replica: ReadableTarget,
    report_path: str,
    on_error: ErrorMode = "fail",
    quarantine: Quarantine | None = None,
    polling: PollingPolicy | None = None,
) -> ReconciliationResult:
    """Load a table end to end: publish its rows as inserts, replicate the feed, and verify that every id arrived.

    If ``polling`` is set, wait for a running replication job to consume the feed. Otherwise replicate it
    in-process, handling invalid messages according to ``on_error``.
    """
    replicator = Replicator(replica, on_error, quarantine)
    feed.publish(rows_to_inserts(contracts, dump_position))
    if polling:
        _wait_for_ids(contracts.select(KEY_COLUMN), replica, polling)
    else:
        replicator.process(classify_messages(feed.read(contracts.sparkSession)))
    return reconcile(contracts, replica.current(), report_path)


def verify_running_replication(
    sends: DataFrame,
    feed: Feed,
    replica: ReadableTarget,
    report_path: str,
    polling: PollingPolicy = PollingPolicy(),
) -> ReconciliationResult:
    """Black-box test a replication job: publish a malformed message followed by inserts, then poll its ``replica``.

    ``sends`` has a ``send_id``, ``run_id`` and ``contract_id`` per insert. Each run's inserts get log positions
    (0, 0), (1, 1) and so on, ordered by ``send_id``. This function never reads the feed or applies changes. Totals
    count distinct ids; verdicts are per send and include its ``sent_sequence`` and the replica's ``stored_sequence``.
    """
    distinct_sends = sends.select("send_id", "run_id", KEY_COLUMN).distinct()
    sequenced = materialize(
        scan_in_order(
            distinct_sends,
            ["run_id"],
            ["send_id"],
            {"sent_sequence": sum_before(F.lit(1))},
        )
    )
    values = {
        **dict.fromkeys(POSITION_COLUMNS, "sent_sequence"),
        "event_type": "'insert'",
        KEY_COLUMN: KEY_COLUMN,
    }
    insert_exprs = [
        f"CAST({values.get(name, 'NULL')} AS {COLUMN_TYPES[name]}) AS {name}"
        for name in RECORD_COLUMNS
    ]
    feed.publish_texts(
        sends.sparkSession.range(1, numPartitions=1).select(F.lit(MALFORMED_PROBE))
    )
    feed.publish(sequenced.selectExpr(*insert_exprs))

    _wait_for_ids(sequenced.select(KEY_COLUMN), replica, polling)
    result = reconcile(
        sequenced, _get_stored_sequences(sequenced, replica), report_path
    )
    per_send = join_lookup(
        sequenced, result.verdicts, [KEY_COLUMN], lookup_size=result.expected
    )
    return result._replace(
        verdicts=per_send.select(*sequenced.columns, "found", "stored_sequence")
    )


def resync_replica(
    dump: DataFrame,
    dump_position: DumpPosition,
    feed: Feed,
    replica: Replica,
    report_path: str,
    label: str | None = None,
) -> ResyncResult:
    """Resync a stale replica with a dump by publishing and applying their diff.

    Writes ``changes`` and ``still_different`` under ``report_path``. A contract still differs afterwards only if
    the replica has a write newer than the dump. Rerunning with the ``label`` of the replica's last batch is
    idempotent: it recomputes and republishes the same changes.
    """
    changes = save_result(
        build_repair_feed(replica.rows(without=label), dump, dump_position),
        f"{report_path}/changes",
    )
    feed.publish(changes)
    replica.apply(changes, label)
    still_different = save_result(
        diff_against_dump(replica.rows(), dump), f"{report_path}/still_different"
    ).count()
    log.log(
        logging.WARNING if still_different else logging.INFO,
        "%d contracts still differ.",
        still_different,
    )
    return ResyncResult(changes, still_different)


def _get_stored_sequences(ids: DataFrame, replica: ReadableTarget) -> DataFrame:
    """Return the ``ids`` that are live in the replica, each with the ``stored_sequence`` of its latest write."""
    latest_positions = get_latest_positions(filter_by_contract_ids(replica.rows(), ids))
    return latest_positions.filter("NOT is_deleted").selectExpr(
        KEY_COLUMN, "log_sequence AS stored_sequence"
    )


def _wait_for_ids(
    ids: DataFrame, replica: ReadableTarget, polling: PollingPolicy
) -> None:
    """Poll the replica until every id has appeared, the feed is fully consumed, or the retry limit is reached."""
    missing_ids = ids.distinct()
    for _ in range(polling.rechecks):
        if polling.is_consumed():
            return
        missing_ids = materialize(
            missing_ids.join(
                _get_stored_sequences(missing_ids, replica), KEY_COLUMN, "left_anti"
            )
        )
        if missing_ids.isEmpty():
            return
        time.sleep(polling.pause_seconds)
