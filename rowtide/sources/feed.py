"""Reading and publishing change messages."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rowtide.functions.messages import encode_record
from rowtide.schema import COLUMN_TYPES, TOPIC_COLUMNS, build_ddl

# Maps topic columns to source columns for each format. Unmapped columns are null.
_SOURCE_COLUMNS = {
    "kafka": {
        "topic_partition": "partition",
        "topic_offset": "offset",
        "arrived_at": "timestamp",
        "message_key": "key",
        "message_value": "value",
    },
    "parquet": {name: name for name in TOPIC_COLUMNS},
    "text": {
        "arrived_at": "_metadata.file_modification_time",
        "message_value": "value",
    },
}
FEED_FORMATS = tuple(_SOURCE_COLUMNS)


@dataclass(frozen=True)
class Feed:
    """A source or sink of change messages.

    ``location`` is a topic name for ``kafka``, a folder of JSON lines for ``text``, or a landed copy of a topic
    for ``parquet``. ``options`` are passed to Spark's reader or writer, for example ``kafka.bootstrap.servers`` or
    ``maxFilesPerTrigger``.
    """

    format: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in FEED_FORMATS:
            raise ValueError(
                f"Unknown feed format {self.format!r}; choose one of {FEED_FORMATS}."
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch."""
        return self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as an unbounded stream."""
        return self._load(spark.readStream)

    def publish(self, records_df: DataFrame) -> None:
        """Append change records as JSON messages without a key."""
        self.publish_texts(records_df.select(encode_record()))

    def publish_texts(self, values_df: DataFrame) -> None:
        """Append each row of the single-column ``values_df`` as a message without a key."""
        if self.format == "parquet":
            raise ValueError(
                "A landed topic is read-only; publish to a kafka or text feed."
            )
        writer = values_df.toDF("value").write.format(self.format).mode("append")
        if self.format == "kafka":
            writer.options(
                **{"kafka.acks": "all", **self.options, "topic": self.location}
            ).save()
        else:
            writer.options(**self.options).save(self.location)

    def as_messages(self, source_df: DataFrame) -> DataFrame:
        """Rename and cast source columns to the topic schema. Text feeds also get a ``source_file`` column."""
        column_mapping = _SOURCE_COLUMNS[self.format]
        columns = [
            f"CAST({column_mapping.get(name, 'NULL')} AS {COLUMN_TYPES[name]}) AS {name}"
            for name in TOPIC_COLUMNS
        ]
        if self.format == "text":
            columns.append("_metadata.file_path AS source_file")
        return source_df.selectExpr(*columns)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.format(self.format).options(**self.options)
        if self.format == "kafka":
            return self.as_messages(reader.option("subscribe", self.location).load())
        if self.format == "parquet":
            reader = reader.schema(build_ddl(*TOPIC_COLUMNS))
        return self.as_messages(reader.load(self.location))
