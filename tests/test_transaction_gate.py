"""Tests that transactions are applied atomically, regardless of the arrival order of events and commit markers."""

import random

import pyarrow.parquet as pq
import pytest

from rowtide.jobs.replication import Replicator
from rowtide.plans.catalog import load_expected_sql, with_shared_terms
from rowtide.plans.replication.queries import stream_whole_transactions
from rowtide.sources.replica import Replica
from rowtide.streaming.transactions import TransactionBuffer
from tests.support import (
    StreamInputDir,
    to_multiset,
    make_delivery,
    drop_last_checkpoint_commit,
    to_mapping,
    marker,
    record,
    run_sql,
    tags_by_id,
)


def test_transactions_are_applied_atomically_when_one_partition_lags(spark, tmp_path):
    topic_dir = StreamInputDir(spark, tmp_path / "topic")
    markers_dir = StreamInputDir(spark, tmp_path / "markers", "commit_markers")
    buffer = TransactionBuffer(spark, f"{tmp_path}/gate")
    replica = Replica(spark, f"{tmp_path}/replica")

    def process_batch(leading_changes=(), lagging_changes=(), commits=()):
        topic_dir.put(
            [make_delivery(change, 10**6) for change in leading_changes]
            + [make_delivery(change, 0, 1) for change in lagging_changes]
        )
        markers_dir.put([marker(*commit) for commit in commits])
        buffer.follow(
            topic_dir.stream(),
            markers_dir.stream(),
            Replicator(replica),
            f"{tmp_path}/checkpoint",
        ).awaitTermination()
        return "".join(sorted(tags_by_id(replica.current()))), to_mapping(
            buffer.read(), "log_sequence", "status"
        )

    first, second, third, extra = (
        record("insert", key, 1, event_number)
        for event_number, key in enumerate("ABCD", 1)
    )
    bulk_insert = record("insert", "X", 0, 0, server_id=None)
    null_sequence_insert = record("insert", "N", None)
    assert process_batch([first, second, bulk_insert, null_sequence_insert]) == (
        "X",
        {1: "unmarked"},
    )
    assert process_batch([record("update_before", "U", 2)], commits=[(1, 3)]) == (
        "X",
        {1: "incomplete", 2: "unmarked"},
    )
    assert process_batch(
        lagging_changes=[third, record("update_after", "U", 2, 2)]
    ) == ("ABCX", {1: "released", 2: "unmarked"})
    buffer.held.compact()
    drop_last_checkpoint_commit(tmp_path / "checkpoint")
    assert process_batch([first, extra], commits=[(2, 2)]) == (
        "ABCUX",
        {1: "partly_released", 2: "released"},
    )
    assert set(tags_by_id(buffer.waiting())) == {"D", "N"}
    buffer.held.compact()
    assert set(to_multiset(buffer.held.rows(), "contract_id")) == {
        ("D",),
        ("N",),
        ("U",),
    }


LAYOUTS = {
    "one file": lambda rows: [rows],
    "by partition": lambda rows: [
        [row for row in rows if row.get("topic_partition", 0) == n] for n in range(8)
    ],
    "shuffled files": lambda rows: [
        random.Random(1).sample(rows, len(rows))[n::5] for n in range(5)
    ],
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_replica_matches_complete_transactions_for_every_file_layout(
    spark, small_tables, tmp_path, layout
):
    for table_name in ("change_topic", "commit_markers"):
        rows = pq.read_table(f"{small_tables}/{table_name}.parquet").to_pylist()
        StreamInputDir(spark, tmp_path / f"{table_name}.parquet", table_name).put(
            *LAYOUTS[layout](rows)
        )
    stream_whole_transactions(spark, str(tmp_path), f"{tmp_path}/work")
    latest_released_sql = f"""
        SELECT DISTINCT ON (contract_id) contract_id, payload.*, log_sequence, event_number, is_deleted
        FROM topic_writes LEFT JOIN ({load_expected_sql()["stream_whole_transactions"]}) USING (log_sequence)
        WHERE (log_domain IS NULL AND server_id IS NULL)
           OR (status LIKE '%released' AND coalesce(event_number, 0) <= event_count)
        ORDER BY write_rank DESC
    """
    expected = to_multiset(
        run_sql(with_shared_terms(latest_released_sql), small_tables)
    )
    assert (
        to_multiset(Replica(spark, f"{tmp_path}/work/replica").read()) == expected
        and len(expected) > 100
    )
