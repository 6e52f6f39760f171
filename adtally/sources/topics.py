"""Message topics. Every transport uses the same message schema: seq, received_at and value."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from adtally.schemas import MESSAGE
from adtally.sources.datasets import stream_parquet
from adtally.sources.files import Folder
from adtally.sources.table import conform_to_schema

# Decoding takes far longer than reading. Small row groups let a subscriber split one file across many tasks.
MESSAGE_FILE_OPTIONS = {"parquet.block.size": str(2 * 1024 * 1024)}

# The Kafka connector's sentinel value for the earliest offset in a partition.
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for deployments and tests without a broker.

    Messages keep their publisher-assigned ``seq``, if any. A subscriber receives all new files in one
    micro-batch; set ``max_files_per_batch`` only if older files always contain lower ``seq`` values.
    """

    spark: SparkSession
    location: str
    max_files_per_batch: int | None = None

    # Number of independently ordered partitions encoded in ``seq``: ``seq % lanes`` is the partition ID.
    lanes: ClassVar[int] = 1

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(MESSAGE).parquet(self.location)

    def subscribe(self) -> DataFrame:
        """Stream messages, starting from the earliest."""
        return stream_parquet(
            self.spark, self.location, MESSAGE, self.max_files_per_batch
        )

    def subscribe_as_published(self) -> DataFrame:
        """Stream messages with their publisher-assigned ``seq``, which a folder topic always preserves."""
        return self.subscribe()

    def subscribe_after(
        self, positions: Mapping[int, int], batch_size: int
    ) -> DataFrame:
        """Stream the messages after each partition's position. Predicate pushdown skips earlier files."""
        return self.subscribe().filter(_is_unread(positions, self.lanes))

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        if Folder(self.spark, self.location).holds("_spark_metadata"):
            raise ValueError(
                f"a stream publishes to {self.location}; subscribers would not see a batch added to it"
            )
        self._stamped(messages).write.options(**MESSAGE_FILE_OPTIONS).mode(
            "append"
        ).parquet(self.location)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each message exactly once. It must be the folder's only publisher."""
        folder = Folder(self.spark, self.location)
        if folder.names() and not folder.holds("_spark_metadata"):
            raise ValueError(
                f"{self.location} holds batches of messages, which a publishing stream would hide"
            )
        folder.create()
        return (
            self._stamped(messages)
            .writeStream.format("parquet")
            .option("path", self.location)
        )

    @staticmethod
    def _stamped(messages: DataFrame) -> DataFrame:
        return conform_to_schema(
            messages.withColumn("received_at", F.localtimestamp()), MESSAGE
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package, which provides at-least-once writes.

    ``brokers`` is a comma-separated list. ``options``, such as ``maxOffsetsPerTrigger``, are passed to the connector.
    Set ``partitions`` to the partition count so a bounded run can seek to its offsets instead of scanning up to them.
    """

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int | None = None

    # Maximum number of partitions per topic; ``seq % lanes`` is the partition ID.
    lanes: ClassVar[int] = 65536

    @property
    def read_options(self) -> dict[str, str]:
        """Connector options for reading the topic from the earliest offsets."""
        connection = {"kafka.bootstrap.servers": self.brokers, "subscribe": self.name}
        return {**connection, "startingOffsets": "earliest", **self.options}

    @property
    def write_options(self) -> dict[str, str]:
        """Connector options for writing to the topic."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all messages still retained by the brokers."""
        return self.as_messages(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def subscribe(self) -> DataFrame:
        """Stream messages, starting from the earliest."""
        return self.as_messages(self._stream(self.read_options))

    def subscribe_as_published(self) -> DataFrame:
        """Stream messages with their publisher-assigned ``seq``, if any."""
        return self.as_messages(
            self._stream({**self.read_options, "includeHeaders": "true"})
        )

    def subscribe_after(
        self, positions: Mapping[int, int], batch_size: int
    ) -> DataFrame:
        """Stream the messages after each partition's position, in micro-batches of about ``batch_size``."""
        records = self._stream(self.resume_options(positions, batch_size))
        return self.as_messages(records.drop("headers")).filter(
            _is_unread(positions, self.lanes)
        )

    def resume_options(
        self, positions: Mapping[int, int], batch_size: int
    ) -> dict[str, str]:
        """Return connector options for resuming after ``positions``."""
        options = {**self.read_options, "maxOffsetsPerTrigger": str(batch_size)}
        if self.partitions:
            next_offsets = {
                partition: seq // self.lanes + 1 for partition, seq in positions.items()
            }
            offsets = (
                dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET) | next_offsets
            )
            options["startingOffsets"] = json.dumps({self.name: offsets})
        return options

    def publish(self, messages: DataFrame) -> None:
        """Send a batch of messages, without keys."""
        self.as_records(messages).write.format("kafka").options(
            **self.write_options
        ).save()

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends messages, without keys."""
        return (
            self.as_records(messages)
            .writeStream.format("kafka")
            .options(**self.write_options)
        )

    @staticmethod
    def as_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records. Any ``seq`` is sent in a header, as parallel writes are unordered."""
        if "seq" not in messages.columns:
            return messages.select("value")
        header = F.struct(
            F.lit("seq").alias("key"),
            F.col("seq").cast("string").cast("binary").alias("value"),
        )
        return messages.select("value", F.array(header).alias("headers"))

    @classmethod
    def as_messages(cls, records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, with a unique ``seq`` that increases within each partition.

        A publisher-assigned ``seq`` in the record headers takes precedence.
        """
        seq = F.col("offset") * cls.lanes + F.col("partition")
        if "headers" in records.columns:
            header_seq = F.get(
                F.filter("headers", lambda header: header.key == "seq"), 0
            )["value"]
            seq = F.coalesce(header_seq.cast("string").try_cast("long"), seq)
        return records.select(
            seq.alias("seq"),
            F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
            F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        )

    def _stream(self, options: Mapping[str, str]) -> DataFrame:
        return self.spark.readStream.format("kafka").options(**options).load()


Topic = FolderTopic | KafkaTopic


def _is_unread(positions: Mapping[int, int], max_partitions: int) -> Column:
    if not positions:
        return F.isnotnull("seq")
    last_seq = F.map_from_arrays(
        F.lit(list(positions)), F.lit(list(positions.values()))
    )[F.pmod("seq", F.lit(max_partitions))]
    is_unread = F.coalesce(F.col("seq") > last_seq, F.isnotnull("seq"))
    # A constant lower bound can be pushed down to the scan.
    return (
        is_unread & (F.col("seq") > min(positions.values()))
        if len(positions) == max_partitions
        else is_unread
    )
