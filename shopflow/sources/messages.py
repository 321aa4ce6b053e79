"""Message topics and message folders.

Events travel as unkeyed messages whose value is one UTF-8 JSON object.  A
topic is read either from Kafka (``format="kafka"``; the connector package
must be on the classpath) or from a folder of Parquet files holding broker
records with the columns of ``shopflow.schema.MESSAGE_SCHEMA``.  Both give
the same column names, so decoding and cleaning code is shared.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schema import MESSAGE_SCHEMA

# Kafka source columns renamed to the stored message columns.
_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "topic": "topic",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "broker_time",
    "timestampType": "timestamp_type",
}


@dataclass
class Topic:
    """Where messages are read from or sent to.

    ``kind`` is ``"kafka"`` (``servers`` and ``name`` name the broker and
    topic; ``options`` pass through, e.g. ``maxOffsetsPerTrigger`` or
    ``kafka.security.protocol``) or
    ``"folder"`` (``path`` holds Parquet broker records; ``options`` pass
    through, e.g. ``maxFilesPerTrigger``).
    """

    kind: str
    path: str | None = None
    servers: str | None = None
    name: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in _KAFKA_COLUMNS.items()])


def read_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """A streaming DataFrame of broker records, from the earliest offsets."""
    if topic.kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        for key, value in topic.options.items():
            reader = reader.option(key, value)
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    for key, value in topic.options.items():
        reader = reader.option(key, value)
    return reader.parquet(topic.path)


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """All broker records currently in the topic, as a batch DataFrame."""
    if topic.kind == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .options(**topic.options)
        )
        return _from_kafka(reader.load())
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic.path)


def send(messages: DataFrame, topic: Topic, id_columns: list[str] | None = None) -> None:
    """Send one unkeyed message per row of the ``value`` column.

    The write is synchronous: the Kafka sink flushes every task's producer
    before the task finishes, and the folder sink commits its files before
    returning.  A folder keeps ``id_columns`` beside each value so a message
    can be traced to its source row.
    """
    if topic.kind == "kafka":
        (
            messages.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .options(**topic.options)
            .save()
        )
        return
    messages.select(*(id_columns or []), "value").write.mode("append").parquet(topic.path)
