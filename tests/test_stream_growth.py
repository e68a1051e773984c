"""Tests that the read cost of a small micro-batch, including late changes, stays roughly constant as state grows."""

import pytest

from rowtide.jobs.replication import Replicator
from rowtide.plans.streams.queries import stream_product_counts
from rowtide.session import SHUFFLE_PARTITIONS, settings
from rowtide.sources.feed import Feed
from rowtide.sources.replica import Replica
from rowtide.streaming.evolution import EvolvingReplica
from rowtide.streaming.history import VersionHistory
from rowtide.streaming.pairs import UpdatePairs
from rowtide.streaming.products import ProductCounts
from rowtide.streaming.transactions import TransactionBuffer
from tests.support import (
    StreamInputDir,
    to_multiset,
    deliveries,
    to_mapping,
    marker,
    record,
    write_tables,
)


class BufferedReplica:
    """A replica fed through a transaction buffer that has a commit marker only for transaction 50."""

    def __init__(self, spark, path):
        self.gate = TransactionBuffer(spark, path)
        self.replicator = Replicator(Replica(spark, f"{path}/replica"))
        self.markers = StreamInputDir(spark, f"{path}-markers", "commit_markers").put(
            [marker(50, 2)]
        )
        self.read = self.gate.read

    def follow(self, messages_df, checkpoint_dir):
        return self.gate.follow(
            messages_df, self.markers.stream(), self.replicator, checkpoint_dir
        )


def make_after_image(contract_number, log_sequence, product_id):
    return record(
        "update_after",
        f"C{contract_number}",
        log_sequence,
        2,
        product_ids=f'{{"ProductIDs":[{{"ID":"{product_id}"}}]}}',
    )


# A late before-image, an after-image that conflicts with a stored one, a late write, and an in-order write.
SMALL_BATCH = [
    record("update_before", "C5", 50),
    make_after_image(5, 50, "rival"),
    make_after_image(7, 65, "late"),
]
SMALL_BATCH += [make_after_image(9, 10**9, "P5")]


@pytest.mark.parametrize(
    ("table_class", "columns", "expected"),
    [
        (ProductCounts, ("product_id", "live_contracts"), {("P5", 2), ("P7", 1)}),
        (
            VersionHistory,
            ("from_sequence", "to_sequence"),
            {(65, 70), (70, 71), (91, 10**9)},
        ),
        (
            UpdatePairs,
            ("log_sequence", "status", "changed_columns"),
            {(50, "paired", "product_ids")},
        ),
        (
            BufferedReplica,
            ("log_sequence", "status"),
            {(50, "released"), (65, "unmarked")},
        ),
    ],
)
def test_rows_read_per_batch_at_most_double_with_10x_state(
    spark, event_log, tmp_path, table_class, columns, expected
):
    rows_read = []
    for state_size in (1500, 15_000):
        table, input_dir = table_class(
            spark, f"{tmp_path}/table-{state_size}"
        ), StreamInputDir(spark, tmp_path / f"topic-{state_size}")

        def process_batch(changes, table=table, input_dir=input_dir):
            with settings(spark, {SHUFFLE_PARTITIONS.name: "1"}):
                table.follow(
                    input_dir.put(deliveries(*changes)).stream(),
                    f"{input_dir.folder}-checkpoint",
                ).awaitTermination()

        process_batch(
            [
                make_after_image(i, 10 * i + version, f"P{i}")
                for i in range(state_size)
                for version in (0, 1)
            ]
        )
        rows_read.append(event_log.rows_read(lambda: process_batch(SMALL_BATCH)))
        assert expected <= set(to_multiset(table.read().select(*columns)))
    assert 0 < rows_read[1] <= 2 * rows_read[0] and rows_read[1] < 10_000


def test_version_history_reads_each_stored_batch_only_once(spark, event_log, tmp_path):
    history = VersionHistory(spark, f"{tmp_path}/history")
    input_dir = StreamInputDir(spark, tmp_path / "topic")
    for start in (0, 2000):
        input_dir.put(
            deliveries(
                *(
                    make_after_image(sequence % 100, sequence, "P")
                    for sequence in range(start, start + 2000)
                )
            )
        )
    rows_read = event_log.rows_read(
        lambda: history.follow(
            input_dir.stream(), f"{tmp_path}/checkpoint"
        ).awaitTermination()
    )
    assert rows_read < 2.5 * 4000
    expected_intervals = {
        sequence: sequence + 100 if sequence < 3900 else None
        for sequence in range(4000)
    }
    assert (
        to_mapping(history.read(), "from_sequence", "to_sequence") == expected_intervals
    )


def test_update_pairs_read_topic_once_and_distribute_duplicate_images(
    spark, event_log, tmp_path
):
    pairs = UpdatePairs(spark, f"{tmp_path}/pairs")
    input_dir = StreamInputDir(spark, tmp_path / "topic")
    duplicates = [
        record("update_before", "C0", 0),
        make_after_image(0, 0, "P"),
        make_after_image(0, 0, "rival"),
    ] * 100
    input_dir.put(
        *(deliveries(*duplicates, make_after_image(i, i, "P")) for i in range(1, 9))
    )
    stream_df = Feed("parquet", str(input_dir.folder)).stream(spark)
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        tasks = event_log.tasks_of(
            lambda: pairs.follow(stream_df, f"{tmp_path}/checkpoint").awaitTermination()
        )
    assert sum(
        metrics["Input Metrics"]["Records Read"] for _, metrics in tasks
    ) < 1.1 * 8 * len(duplicates)
    assert max(
        metrics["Shuffle Read Metrics"]["Total Records Read"] for _, metrics in tasks
    ) < 2 * len(duplicates)
    assert to_multiset(pairs.read(), "status", "changed_columns") == {
        ("paired", "product_ids"): 1,
        ("after_only", None): 8,
    }


def test_update_pairs_state_excludes_payload(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "topic").put(
        deliveries(record("update_before", "A", tags="payload" * 1000))
    )
    UpdatePairs(spark, f"{tmp_path}/pairs").follow(
        input_dir.stream(), f"{tmp_path}/checkpoint"
    ).awaitTermination()
    (state_row,) = (
        spark.read.format("statestore").load(f"{tmp_path}/checkpoint").collect()
    )
    assert "payload" not in str(state_row) and "'A'" in str(state_row)


def test_product_counts_store_many_contracts_per_state_key(spark, tmp_path):
    topic_rows = deliveries(
        *(make_after_image(i % 600, i, f"P{i // 600}") for i in range(1500))
    )
    counts_df = stream_product_counts(
        spark,
        write_tables(tmp_path / "tables", change_topic=topic_rows),
        f"{tmp_path}/work",
    )
    assert to_mapping(counts_df, "product_id", "live_contracts") == {
        "P1": 300,
        "P2": 300,
    }
    assert (
        0
        < spark.read.format("statestore").load(f"{tmp_path}/work/checkpoint").count()
        <= 6
    )


def test_product_counts_restore_state_after_restart_with_different_shard_count(
    spark, tmp_path
):
    input_dir = StreamInputDir(spark, tmp_path / "topic")
    for run_index, num_shards in enumerate((3, 7)):
        input_dir.put(
            deliveries(
                *(make_after_image(i, run_index, f"P{run_index}") for i in range(50))
            )
        )
        counts = ProductCounts(spark, f"{tmp_path}/counts", num_shards)
        counts.follow(input_dir.stream(), f"{tmp_path}/checkpoint").awaitTermination()
        assert to_mapping(counts.read(), "product_id", "live_contracts") == {
            f"P{run_index}": 50
        }


@pytest.fixture
def wordy_topic(spark, tmp_path):
    """Stream one batch of 1,000 contracts with over 10 MB of text, highly compressible like real change messages."""
    changes = (record("insert", f"C{i}", tags=f"{i:04d}," * 2000) for i in range(1000))
    return StreamInputDir(spark, tmp_path / "topic").put(deliveries(*changes)).stream()


def test_evolving_replica_tasks_do_not_read_uncompressed_batch(
    spark, event_log, tmp_path, wordy_topic
):
    replica = EvolvingReplica(spark, f"{tmp_path}/replica")
    checkpoint_dir = f"{tmp_path}/checkpoint"
    assert (
        0
        < event_log.most_bytes_read(
            lambda: replica.follow(wordy_topic, checkpoint_dir).awaitTermination()
        )
        < 3_000_000
    )
    assert replica.current().count() == 1000
