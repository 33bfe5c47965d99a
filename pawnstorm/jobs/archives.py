"""Queries over the archive folder: listing, routing, parsing, encoding and publishing."""

from pyspark.sql import functions as F

from pawnstorm.functions import pgn
from pawnstorm.jobs import tables
from pawnstorm.operators import cohort_model, ingest
from pawnstorm.plans import ingest_job
from pawnstorm.plans.workspace import new_workspace
from pawnstorm.schemas import GAMES_TABLE_SCHEMA, PARSED_FIELDS
from pawnstorm.sources import archive
from pawnstorm.sources.games_table import read_games
from pawnstorm.sources.topics import TopicTransport


def archive_listing(spark, tables_dir):
    """Regular files directly inside the archive folder."""
    listing = spark.read.parquet(tables.table_path(tables_dir, "archive_files"))
    return archive.listed_files(listing, tables.archive_folder(spark)).select("path", "file_name")


def classify_source(spark, tables_dir):
    """Source, cohort and topic of each listed file."""
    return ingest.classify_files(tables.archive_files(spark, tables_dir)).select("file_name", "source", "game_type", "topic")


def pgn_scan(spark, tables_dir):
    """Every game of every listed file, with the parser's thirteen fields."""
    return archive.scan_archives(tables.archive_files(spark, tables_dir))


def pgn_scan_zstd(spark, tables_dir):
    """Games of the listed files whose bytes are zstd, whatever their names."""
    files = tables.archive_files(spark, tables_dir)
    return archive.scan_archives(files.filter(archive.is_zstd("content")))


def pgn_scan_tolerant(spark, tables_dir):
    """Games of damaged files: bad UTF-8 bytes or a cut zstd stream."""
    return archive.scan_archives(archive.damaged_files(tables.archive_files(spark, tables_dir)))


def pgn_headers(spark, tables_dir):
    """The eleven header tags of every archive game."""
    return archive.scan_archives(tables.archive_files(spark, tables_dir)).select("file_name", "game_no", *PARSED_FIELDS[:11])


def pgn_mainline(spark, tables_dir):
    """Mainline moves of every archive game as an ordered list."""
    records = archive.game_records(tables.archive_files(spark, tables_dir))
    _, movetext = pgn.split_header(F.col("record"))
    return records.select("file_name", "game_no", pgn.mainline(movetext).alias("moves"))


def move_summary(spark, tables_dir):
    """Mainline joined into one string, and its number of plies."""
    return archive.scan_archives(tables.archive_files(spark, tables_dir)).select("file_name", "game_no", "moves", "num_moves")


def route_games(spark, tables_dir):
    """Games of routable files stamped with source, cohort and topic."""
    return ingest.route_games(tables.archive_files(spark, tables_dir))


def ingest_counts(spark, tables_dir):
    """Games per routed file, and the total."""
    return ingest.ingest_counts(tables.archive_files(spark, tables_dir))


def json_encode(spark, tables_dir):
    """JSON message body of every routed game, with its topic."""
    return ingest.encode_messages(ingest.route_games(tables.archive_files(spark, tables_dir)))


def topic_publish(spark, tables_dir):
    """Publish every routed game to its topic; return the messages written."""
    work = new_workspace(spark, "publish")
    transport = TopicTransport("parquet", f"{work}/topics")
    messages = ingest.encode_messages(ingest.route_games(tables.archive_files(spark, tables_dir)))
    transport.publish(messages.withColumn("key", F.lit(None).cast("binary")))
    return transport.read(spark).select("topic", "key", "value")


def ingest_archives(spark, tables_dir):
    """Whole ingest job; returns the games published."""
    work = new_workspace(spark, "ingest")
    transport = TopicTransport("parquet", f"{work}/topics")
    result = ingest_job.ingest_archives(spark, tables.archive_files(spark, tables_dir), transport, work)
    return result.games


def archives_to_games(spark, tables_dir):
    """Games table built straight from the archives."""
    path = f"{new_workspace(spark, 'archive-games')}/games"
    ingest_job.archives_to_games(tables.archive_files(spark, tables_dir), path)
    return read_games(spark, path, GAMES_TABLE_SCHEMA)


def label_unrouted_games(spark, tables_dir):
    """Cohort of each game of the files whose names tell none, learned from the other files.

    The share of right labels on games not learned from is written beside the
    job's other tables, as ``accuracy``.
    """
    work = new_workspace(spark, "cohorts")
    files = tables.archive_files(spark, tables_dir)
    routes = ingest.classify_files(files).select("file_name", "game_type", "topic")
    parsed = archive.scan_archives(files).select("file_name", "game_no", cohort_model.game_traits().alias("traits"))
    parsed.join(routes, "file_name").write.parquet(f"{work}/traits")
    games = spark.read.parquet(f"{work}/traits")
    model = cohort_model.fit_cohort_model(games.filter("topic IS NOT NULL"))
    spark.createDataFrame([(model.correct, model.tested)], "correct double, tested long").write.parquet(f"{work}/accuracy")
    return model.score(games.filter("topic IS NULL").drop("topic", "game_type"))
