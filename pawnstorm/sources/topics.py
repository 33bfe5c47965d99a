"""Game topics: publish and subscribe through Kafka or a folder split by topic.

A message is ``(topic, key, value)`` plus, on read, ``partition``, ``offset``
and ``timestamp``. With ``format="kafka"`` the Spark Kafka connector does the
transport and the producer's batching and compression are passed as options.
Where no broker exists, a Parquet folder partitioned by topic stands in for
the topics: each publish appends a new set of files, and a stream reads the
folder from its earliest file on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.functions.routing import TOPICS
from pawnstorm.schemas import MESSAGE_SCHEMA

# Producer settings for the Kafka transport: batches of 16 KiB, lingering
# 100 ms, gzip-compressed.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "100",
    "kafka.compression.type": "gzip",
}


@dataclass
class TopicTransport:
    """Where messages go: ``format`` is "kafka" or "parquet"; ``location`` the
    bootstrap servers or the folder."""

    format: str
    location: str
    options: dict = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Write ``topic, key, value`` rows; a Kafka write flushes before it returns."""
        rows = messages.select("topic", F.col("key").cast("binary"), F.col("value").cast("binary"))
        if self.format == "kafka":
            (rows.write.format("kafka")
             .option("kafka.bootstrap.servers", self.location)
             .options(**{**KAFKA_PRODUCER_OPTIONS, **self.options})
             .save())
        else:
            rows.write.mode("append").partitionBy("topic").parquet(self.location)

    def read(self, spark: SparkSession, topics=TOPICS) -> DataFrame:
        """All messages of ``topics`` as a batch, from the earliest offset."""
        if self.format == "kafka":
            df = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", self.location)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", "earliest")
                  .options(**self.options).load())
        else:
            df = spark.read.schema(MESSAGE_SCHEMA).parquet(self.location)
        return df.filter(F.col("topic").isin(*topics))

    def subscribe(self, spark: SparkSession, topics=TOPICS, max_per_trigger: int | None = None) -> DataFrame:
        """A stream of the messages of ``topics``, from the earliest offset."""
        if self.format == "kafka":
            reader = (spark.readStream.format("kafka")
                      .option("kafka.bootstrap.servers", self.location)
                      .option("subscribe", ",".join(topics))
                      .option("startingOffsets", "earliest"))
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
            return reader.options(**self.options).load()
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        return reader.parquet(self.location).filter(F.col("topic").isin(*topics))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def recorded_messages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over recorded topic messages stored as Parquet (a folder or one file).

    The rows carry topic, partition, offset, timestamp, key and value, as a
    Kafka source gives them; the stream starts from the earliest file.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
