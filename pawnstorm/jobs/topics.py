"""Queries over the game topics: decoding, the stream job and the live report."""

from pyspark.sql import functions as F

from pawnstorm.jobs import tables
from pawnstorm.operators import report
from pawnstorm.plans import merge_job
from pawnstorm.plans.workspace import new_workspace
from pawnstorm.schemas import GAMES_TABLE_SCHEMA, MESSAGE_SCHEMA
from pawnstorm.sources.games_table import read_games
from pawnstorm.sources.topics import recorded_messages_stream
from pawnstorm.streaming import consumer, live_report, report_history
from pawnstorm.streaming import feed_health as health
from pawnstorm.streaming.snapshots import read_snapshot


def json_decode(spark, tables_dir):
    """The twelve decoded fields of every message, with topic, partition, offset."""
    return consumer.decode_messages(tables.messages(spark, tables_dir), ("topic", "partition", "offset"))


def enrich_games(spark, tables_dir):
    """Decoded messages with opening family and game phase."""
    return consumer.games_rows(tables.messages(spark, tables_dir))


def union_feeds(spark, tables_dir):
    """Landed games plus games decoded from both topics, duplicates kept."""
    decoded = consumer.decode_messages(tables.messages(spark, tables_dir))
    return tables.games(spark, tables_dir).unionByName(decoded)


def replay_topics(spark, tables_dir):
    """Rebuild the games table in one batch from all recorded messages."""
    path = f"{new_workspace(spark, 'replay')}/games"
    consumer.games_rows(tables.messages(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return read_games(spark, path, GAMES_TABLE_SCHEMA)


def topic_subscribe(spark, tables_dir):
    """Both topics read as a stream from the earliest offset, drained to a table."""
    work = new_workspace(spark, "subscribe")
    stream = recorded_messages_stream(spark, tables.table_path(tables_dir, "game_messages"))
    q = (stream.select("topic", "partition", "offset", "value").writeStream.format("parquet")
         .option("path", f"{work}/messages").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema("topic string, partition int, offset long, value binary").parquet(f"{work}/messages")


def stream_to_parquet(spark, tables_dir):
    """Run the stream job over all recorded messages; return the games table."""
    work = new_workspace(spark, "stream")
    stream = recorded_messages_stream(spark, tables.table_path(tables_dir, "game_messages"))
    q = consumer.stream_to_parquet(stream, f"{work}/games", f"{work}/checkpoint", trigger="availableNow")
    q.awaitTermination()
    return read_games(spark, f"{work}/games", GAMES_TABLE_SCHEMA)


def stream_resume(spark, tables_dir):
    """Run the stream job in stop-and-restart rounds from one checkpoint until drained.

    Batches take one file in the first round and twice as many in each round after it.
    """
    work = new_workspace(spark, "resume")
    path = tables.table_path(tables_dir, "game_messages")
    consumer.run_until_drained(lambda n: recorded_messages_stream(spark, path, max_files_per_trigger=2 ** min(n, 30)), f"{work}/games", f"{work}/checkpoint")
    return read_games(spark, f"{work}/games", GAMES_TABLE_SCHEMA)


def _live(spark, tables_dir, name, every_table=False):
    """Run the live report over all recorded messages and read one table of its
    last snapshot. The whole report is kept only for the comparison frame; the
    other queries keep just the table they return."""
    work = new_workspace(spark, "live")
    stream = recorded_messages_stream(spark, tables.table_path(tables_dir, "game_messages"))
    names = None if every_table else [name]
    q = live_report.start_live_report(stream, f"{work}/report", f"{work}/checkpoint", trigger="availableNow",
                                      tables=names)
    q.awaitTermination()
    table = live_report.read_report_table(spark, f"{work}/report", name)
    if table is None:
        empty = spark.createDataFrame([], GAMES_TABLE_SCHEMA)
        table = report.report_tables(empty)[name]
    return table


def live_report_comparison(spark, tables_dir):
    """Live comparison frame after all recorded messages."""
    return _live(spark, tables_dir, "report_comparison", every_table=True)


def live_cohort_kpis(spark, tables_dir):
    """Live headline figures after all recorded messages."""
    return _live(spark, tables_dir, "cohort_kpis")


def live_phase_share(spark, tables_dir):
    """Live phase shares after all recorded messages."""
    return _live(spark, tables_dir, "phase_share")


def live_top_openings(spark, tables_dir):
    """Live top openings after all recorded messages."""
    return _live(spark, tables_dir, "top_openings")


def live_family_share(spark, tables_dir):
    """Live family shares after all recorded messages."""
    return _live(spark, tables_dir, "family_share")


def live_length_histogram(spark, tables_dir):
    """Live length histogram after all recorded messages."""
    return _live(spark, tables_dir, "length_histogram")


def live_endgame_rate(spark, tables_dir):
    """Live endgame rates after all recorded messages."""
    return _live(spark, tables_dir, "endgame_rate")


def live_openings(spark, tables_dir):
    """Live labelled opening counts after all recorded messages."""
    return _live(spark, tables_dir, "report_openings")


def live_family_counts(spark, tables_dir):
    """Live family counts after all recorded messages."""
    return _live(spark, tables_dir, "family_counts")


def dedupe_games(spark, tables_dir):
    """Landed games and all messages merged into a games table that holds each game once."""
    work = new_workspace(spark, "merge")
    merge_job.merge_feeds(tables.games(spark, tables_dir), tables.messages(spark, tables_dir), f"{work}/games", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/games")


def feed_health(spark, tables_dir):
    """Messages and bad messages of each topic and hour; undecodable ones go to a quarantine table."""
    work = new_workspace(spark, "health")
    stream = recorded_messages_stream(spark, tables.table_path(tables_dir, "game_messages"))
    started = [health.start_health(stream, f"{work}/health", f"{work}/health-checkpoint", "availableNow"),
               health.start_quarantine(stream, f"{work}/quarantine", f"{work}/quarantine-checkpoint", "availableNow")]
    for query in started:
        query.awaitTermination()
    found = read_snapshot(spark, f"{work}/health", "health")
    return health.hourly_health(tables.messages(spark, tables_dir)) if found is None else found


def _monday(timestamp):
    """Monday of a timestamp's calendar week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(timestamp) / 86400)
    return F.date_from_unix_date((day - F.pmod(day - 4, F.lit(7))).cast("int"))  # day 0 was a Thursday


def live_report_history(spark, tables_dir):
    """Headline figures as they stood after each calendar week, the messages arriving week by week."""
    work = new_workspace(spark, "history")
    messages = tables.messages(spark, tables_dir)
    weeks = messages.select(F.unix_date(_monday("timestamp")).alias("day")).distinct().orderBy("day").collect()
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{work}/messages")
    spark.createDataFrame([], report_history.HISTORY_SCHEMA).write.parquet(f"{work}/history/batch=-1")
    for (day,) in weeks:
        begin, end = (F.timestamp_seconds(F.lit(d * 86400)) for d in (day, day + 7))
        messages.filter((F.col("timestamp") >= begin) & (F.col("timestamp") < end)).write.mode("append").parquet(f"{work}/messages")
        stream = recorded_messages_stream(spark, f"{work}/messages")
        report_history.start_history(stream, f"{work}/history", f"{work}/checkpoint", "availableNow").awaitTermination()
    history = spark.read.schema(report_history.HISTORY_SCHEMA).parquet(f"{work}/history")
    return history.select(_monday("last_message").alias("week"), *[c for c in history.columns if c not in ("last_message", "batch")])
