"""Ingest archives: parse every routed file and publish each game to its topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.operators import ingest
from pawnstorm.sources import archive, archive_folder
from pawnstorm.schemas import PARSED_FIELDS
from pawnstorm.sources.topics import TopicTransport


@dataclass
class IngestResult:
    games: DataFrame   # topic, thirteen parsed fields, source, game_type
    counts: DataFrame  # file_name, topic, games, total_games


def publish_routed(spark: SparkSession, routed: DataFrame, routed_files: DataFrame,
                   transport: TopicTransport, work_dir: str) -> IngestResult:
    """Publish routed games (the route_games layout) and report counts per file.

    The games are written once to ``work_dir/parsed`` (a shared folder), which
    cuts the lineage: the publish and the counts read that table, and a lost
    executor never forces a re-parse of the archives. The counts of games per
    routed file and in total are written to ``work_dir/ingest_counts``.
    Running the job again publishes every game again.
    """
    routed.write.mode("overwrite").parquet(f"{work_dir}/parsed")
    staged = spark.read.parquet(f"{work_dir}/parsed")
    messages = ingest.encode_messages(staged).withColumn("key", F.lit(None).cast("binary"))
    transport.publish(messages)
    counts = ingest.counts_per_file(routed_files, staged)
    counts.write.mode("overwrite").parquet(f"{work_dir}/ingest_counts")
    games = staged.select("topic", *PARSED_FIELDS, "source", "game_type")
    return IngestResult(games=games, counts=spark.read.parquet(f"{work_dir}/ingest_counts"))


def ingest_archives(spark: SparkSession, files: DataFrame, transport: TopicTransport,
                    work_dir: str) -> IngestResult:
    """Ingest an archive listing with contents (the binaryFile layout)."""
    return publish_routed(spark, ingest.route_games(files), ingest.routed_files(files), transport, work_dir)


def ingest_folder(spark: SparkSession, folder: str, transport: TopicTransport, work_dir: str) -> IngestResult:
    """Ingest an archive folder, reading large plain files split by split.

    Files are routed by name before any byte is read; unroutable files are
    never opened.
    """
    routed_files = ingest.routed_files(archive_folder.list_folder(spark, folder))
    with archive_folder.folder_records(spark, folder, routed_files.select("path", "file_name")) as records:
        routed = ingest.route_parsed(archive.parse_games(records))
        return publish_routed(spark, routed, routed_files, transport, work_dir)


def archives_to_games(files: DataFrame, games_path: str) -> None:
    """Write the games table straight from an archive listing, skipping the topics."""
    ingest.games_from_routed(ingest.route_games(files)).write.mode("overwrite").parquet(games_path)


def folder_to_games(spark: SparkSession, folder: str, games_path: str) -> None:
    """Write the games table straight from an archive folder, skipping the topics."""
    routed_files = ingest.routed_files(archive_folder.list_folder(spark, folder))
    with archive_folder.folder_records(spark, folder, routed_files.select("path", "file_name")) as records:
        games = ingest.games_from_routed(ingest.route_parsed(archive.parse_games(records)))
        games.write.mode("overwrite").parquet(games_path)
