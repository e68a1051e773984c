"""Streaming count of live contracts per product."""

import json
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowtide import filesystem
from rowtide.functions.payloads import extract_product_ids
from rowtide.functions.records import WRITE_RANK_LENGTH, write_rank
from rowtide.operators.apply import select_writes
from rowtide.operators.decode import decode_valid_changes
from rowtide.schema import KEY_COLUMN
from rowtide.sources.batch_table import BatchTable
from rowtide.streaming.runtime import append_or_compute, start_stateful_stream


class ProductCounts(BatchTable):
    """Maintain the number of live contracts that list each product.

    The state store holds each contract's latest write. When a batch supersedes it, counts are decremented for the
    old product list and incremented for the new one. Before images are not used, since they may be lost, late or
    duplicated. Each batch stores only count deltas, so it reads only the state shards that hold its contracts.

    Each state key adds about a millisecond of Python overhead per batch, so contracts are hashed into ``shards``
    that serve as the keys. Aim for a few hundred contracts per shard. The shard count is fixed per checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = 65_536):
        if shards < 1:
            raise ValueError(f"The state needs at least one shard, not {shards}.")
        super().__init__(spark, path, "product_id string, live_contracts bigint")
        self.shards = shards

    def resolve(self, rows: DataFrame) -> DataFrame:
        totals = rows.groupBy("product_id").agg(
            F.sum("live_contracts").alias("live_contracts")
        )
        return totals.where("live_contracts != 0")

    def follow(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that updates the counts."""
        # The product list is the first payload column, so the others cannot affect which list wins a tie-break.
        encoded_write = F.concat(
            write_rank(), F.expr("if(is_deleted, '', ifnull(product_ids, ''))")
        )
        writes = select_writes(
            decode_valid_changes(messages, payload=["product_ids"])
        ).select(KEY_COLUMN, encoded_write.alias("write"))
        state_changes = _track_latest_writes(writes, self._shards_of(checkpoint))
        return start_stateful_stream(state_changes, self._count, checkpoint, interval)

    def _shards_of(self, checkpoint: str) -> int:
        """Return the checkpoint's shard count, saving it on first start because changing it would orphan existing state."""
        shards_dir = f"{checkpoint}/shards"
        if file_names := filesystem.list_names(self.spark, shards_dir):
            return int(file_names[0])
        filesystem.touch(self.spark, f"{shards_dir}/{self.shards}")
        return self.shards

    def _count(self, state_changes: DataFrame, label: str) -> None:
        product_ids = F.array_distinct(extract_product_ids("product_ids"))
        deltas = (
            state_changes.selectExpr(
                "stack(2, new, 1, old, -1) AS (write, live_contracts)"
            )
            .withColumn(
                "product_ids", F.expr(f"substr(write, {WRITE_RANK_LENGTH + 1})")
            )
            .select(F.explode(product_ids).alias("product_id"), "live_contracts")
        )
        append_or_compute(self, self.resolve(deltas), label)


def _track_latest_writes(writes: DataFrame, shards: int) -> DataFrame:
    """Emit ``new`` and ``old`` when a batch increases a contract's maximum ``write``. ``old`` is empty for new contracts."""

    def preaggregate_writes(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            max_writes = (
                pa.table(chunk)
                .group_by(KEY_COLUMN, use_threads=False)
                .aggregate([("write", "max")])
            )
            yield from max_writes.select([KEY_COLUMN, "write_max"]).rename_columns(
                chunk.column_names
            ).to_batches()

    def update_shard_state(
        _shard: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_writes = (
            json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        )
        previous_writes = {}
        for chunk in chunks:
            for contract_id, new in zip(
                chunk[KEY_COLUMN].tolist(), chunk["write"].tolist(), strict=True
            ):
                if new > (old := latest_writes.get(contract_id, "")):
                    latest_writes[contract_id] = new
                    previous_writes.setdefault(contract_id, old)
        if previous_writes:
            state.update(
                (zlib.compress(json.dumps(latest_writes).encode(), zlib.Z_BEST_SPEED),)
            )
            yield pd.DataFrame(
                {
                    "new": [
                        latest_writes[contract_id] for contract_id in previous_writes
                    ],
                    "old": list(previous_writes.values()),
                }
            )

    # Stateful operators have no map-side combine, so all writes for a hot key would otherwise go to one task.
    preaggregated = writes.mapInArrow(
        preaggregate_writes, f"{KEY_COLUMN} string, write string"
    )
    sharded = preaggregated.withColumn(
        "shard", F.pmod(F.xxhash64(KEY_COLUMN), F.lit(shards))
    )
    return sharded.groupBy("shard").applyInPandasWithState(
        update_shard_state,
        "new string, old string",
        "winners binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
