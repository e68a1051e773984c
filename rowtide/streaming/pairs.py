"""Streaming pairing of the before and after images of each update."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.decode import decode_valid_changes
from rowtide.operators.joins import join_lookup
from rowtide.operators.updates import (
    UPDATE_KEY_COLUMNS,
    aggregate_update_images,
    add_pairing_status,
    extract_update_images,
)
from rowtide.schema import CONTRACT_COLUMNS, KEY_COLUMN, PAYLOAD_COLUMNS, build_ddl
from rowtide.scratch import cached
from rowtide.session import MAX_BROADCAST_ROWS, SHUFFLE_PARTITIONS
from rowtide.sources.batch_table import BatchTable, KeyedTable
from rowtide.streaming.runtime import start_stateful_stream

_UPDATE_KEY_SCHEMA = "log_sequence bigint, before_event bigint"
_SIDES = ("before", "after")


class _UpdateImageTable(BatchTable):
    """Store the full before and after images of every update."""

    cluster_by = "log_sequence"

    def resolve(self, rows: DataFrame) -> DataFrame:
        return aggregate_update_images(rows)


class UpdatePairs:
    """Track whether each update in the topic is paired or still missing an image.

    The state store holds only each image's id and per-column hashes, which identify the changed columns. Full
    images are stored separately, clustered by sequence, and are read only to resolve conflicts between different
    images for the same side of an update.
    """

    def __init__(self, spark: SparkSession, path: str):
        image_type = f"struct<{build_ddl(*CONTRACT_COLUMNS)}>"
        result_schema = (
            "status string, old_id string, new_id string, changed_columns string"
        )
        self.images = _UpdateImageTable(
            spark,
            f"{path}/images",
            f"{_UPDATE_KEY_SCHEMA}, before {image_type}, after {image_type}",
        )
        self.pairs = KeyedTable(
            spark,
            f"{path}/pairs",
            f"{_UPDATE_KEY_SCHEMA}, {result_schema}",
            UPDATE_KEY_COLUMNS,
        )

    def follow(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start pairing images, which may arrive in any order, partition or batch."""
        # Both branches below reuse this shuffle, so the topic is read and parsed once. It keeps input splits intact,
        # so duplicates of an image are not shuffled to one partition before partial aggregation.
        num_partitions = SHUFFLE_PARTITIONS.get(messages.sparkSession)
        images = extract_update_images(decode_valid_changes(messages)).repartitionById(
            num_partitions, F.spark_partition_id()
        )
        conflict_condition = " OR ".join(
            f"NOT (min({side}.whole) <=> max({side}.whole))" for side in _SIDES
        )
        hashed_images = images.withColumns({side: _hash_image(side) for side in _SIDES})
        updates = aggregate_update_images(
            hashed_images, F.expr(conflict_condition).alias("is_contested")
        )
        results_and_images = add_pairing_status(updates, "is_contested").unionByName(
            images, allowMissingColumns=True
        )
        return start_stateful_stream(
            results_and_images, self._store, checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return each update with its status: ``paired`` (with changed columns), ``before_only`` or ``after_only``."""
        return self.pairs.read()

    def _store(self, results_and_images: DataFrame, label: str) -> None:
        with cached(results_and_images) as batch:
            images = batch.filter("status IS NULL").select(*UPDATE_KEY_COLUMNS, *_SIDES)
            self.images.append(images, label)
            conflicting_images = self._rivals(
                batch.filter("is_contested").select(*UPDATE_KEY_COLUMNS), images, label
            )
            resolved = add_pairing_status(aggregate_update_images(conflicting_images))
            self.pairs.append(
                batch.filter("NOT is_contested")
                .select(*resolved.columns)
                .union(resolved),
                label,
            )

    def _rivals(
        self, conflict_keys: DataFrame, images: DataFrame, label: str
    ) -> DataFrame:
        """Return all images matching ``conflict_keys``, from this batch's ``images`` and from earlier batches."""
        spark = self.images.spark
        max_broadcast_rows = MAX_BROADCAST_ROWS.get(spark)
        # If there are few enough keys to broadcast, collect them once to avoid filtering the batch on each use.
        collected_keys = conflict_keys.limit(max_broadcast_rows + 1).toArrow()
        if collected_keys.num_rows <= max_broadcast_rows:
            conflict_keys = spark.createDataFrame(collected_keys)
        candidates = images.union(self.images.rows_near(conflict_keys, without=label))
        return join_lookup(
            candidates,
            conflict_keys,
            UPDATE_KEY_COLUMNS,
            "left_semi",
            collected_keys.num_rows,
        )


def _hash_image(side: str) -> Column:
    """Replace each payload column of an image with its 64-bit hash, and add a hash of the full image as ``whole``."""
    hashes = [F.xxhash64(f"{side}.{name}").alias(name) for name in PAYLOAD_COLUMNS]
    digest = F.struct(
        f"{side}.{KEY_COLUMN}",
        *hashes,
        F.xxhash64(f"{side}.{KEY_COLUMN}", *hashes).alias("whole"),
    )
    return F.when(F.col(side).isNotNull(), digest)
