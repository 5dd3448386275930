"""Folder and Kafka topics of ordered messages with `message_id`, `sent_at` and `payload`."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.errors import MissingTableError
from tradeloom.schemas import MESSAGES
from tradeloom.sources.files import append_parquet
from tradeloom.sources.storage import exists, is_file, join_path, list_folder, touch
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming.records import END_MARKER, to_payloads

# Number of low bits of a message id that hold the Kafka partition. The high bits hold the offset.
_PARTITION_BITS = 16

MAX_FILES_PER_TRIGGER = 1000


class Topic(Protocol):
    """Interface that jobs use to read from and publish to a topic."""

    def stream(self) -> DataFrame:
        """Read the messages as a stream, from the beginning or resuming from a checkpoint."""

    def messages(self) -> DataFrame:
        """Read all current messages as a batch DataFrame."""

    def publish(self, df: DataFrame) -> None:
        """Publish each row as a JSON record, then the end marker once all rows are written."""


def open_topic(
    spark: SparkSession, uri: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> Topic:
    """Open a topic from a `kafka://servers/topic?option=value` URI or a folder or file path."""
    parts = urlsplit(str(uri))
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(spark, str(uri), max_files_per_trigger)


def _build_end_marker(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.lit(END_MARKER).alias("payload"))


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Each micro-batch reads up to `files_per_increment` new files."""

    spark: SparkSession
    path: str
    files_per_increment: int = MAX_FILES_PER_TRIGGER

    def stream(self) -> DataFrame:
        """Read the messages as a stream, from the beginning or resuming from a checkpoint."""
        if not exists(self.spark, self.path):
            raise MissingTableError(f"topic {self.path} does not exist")
        # The file source requires a directory or a glob, so pass a single file as a glob.
        glob_pattern = re.sub(r"[^/]+$", r"{\g<0>}", self.path)
        source_path = glob_pattern if is_file(self.spark, self.path) else self.path
        # The default maxFileAge silently skips late files over a week older than the latest file.
        options = {
            "maxFilesPerTrigger": self.files_per_increment,
            "maxFileAge": "36500d",
        }
        return (
            self.spark.readStream.schema(MESSAGES)
            .options(**options)
            .parquet(source_path)
        )

    def messages(self) -> DataFrame:
        """Read all current messages as a batch DataFrame."""
        return self.spark.read.schema(MESSAGES).parquet(self.path)

    def publish(self, df: DataFrame) -> None:
        """Publish each row as a JSON record, then the end marker once all rows are written."""
        self.append(to_payloads(df))
        self.append(_build_end_marker(self.spark))

    def append(self, payloads_df: DataFrame) -> None:
        """Append payloads with ids greater than all existing ids. Assumes a single writer.

        Each append records its first id in a marker file, so the next append can skip older files
        using their Parquet footer statistics.
        """
        first_ids_dir = join_path(self.path, "_first_ids")
        first_id = max(map(int, list_folder(self.spark, first_ids_dir)), default=1)
        if exists(self.spark, self.path):
            recent_df = self.messages().filter(F.col("message_id") >= first_id)
            first_id = recent_df.agg(F.max("message_id") + 1).first()[0] or first_id
        touch(self.spark, join_path(first_ids_dir, str(first_id)))
        append_parquet(_to_messages(payloads_df, first_id), self.path)


def overwrite_topic(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> FolderTopic:
    """Overwrite a warehouse table with a topic of these rows. Reruns do not create duplicates."""
    warehouse.replace(table_name, _to_messages(to_payloads(df)))
    topic = FolderTopic(warehouse.spark, warehouse.path(table_name))
    topic.append(_build_end_marker(warehouse.spark))
    return topic


def _to_messages(payloads_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Add a unique, non-consecutive `message_id` and a `sent_at` timestamp to each payload."""
    return payloads_df.select(
        (F.monotonically_increasing_id() + first_id).alias("message_id"),
        F.current_timestamp().alias("sent_at"),
        "payload",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath.

    `options`, such as `maxOffsetsPerTrigger` or `startingOffsets`, are passed to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self) -> DataFrame:
        """Read the messages as a stream, from the beginning or resuming from a checkpoint."""
        options = self._options(subscribe=self.name, startingOffsets="earliest")
        return from_kafka_rows(self.spark.readStream.load(format="kafka", **options))

    def messages(self) -> DataFrame:
        """Read all current messages as a batch DataFrame."""
        options = self._options(subscribe=self.name)
        return from_kafka_rows(self.spark.read.load(format="kafka", **options))

    def publish(self, df: DataFrame) -> None:
        """Publish each row as a JSON record, then the end marker once all rows are written."""
        for payloads_df in (to_payloads(df), _build_end_marker(self.spark)):
            payloads_df.toDF("value").write.save(
                format="kafka", **self._options(topic=self.name)
            )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages whose ids increase within each partition."""
    return kafka_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )
