"""Named Parquet tables in a tables folder, as the jobs read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawnstorm.sources import archive
from pawnstorm.sources.games_table import read_games

# The folder an archive listing describes, unless the session sets
# ARCHIVE_FOLDER_SETTING to another one.
ARCHIVE_FOLDER = "file:/srv/chess/raw/"
ARCHIVE_FOLDER_SETTING = "pawnstorm.archive.folder"


def archive_folder(spark: SparkSession) -> str:
    """The archive folder whose files the jobs read from the listing table."""
    return spark.conf.get(ARCHIVE_FOLDER_SETTING, None) or ARCHIVE_FOLDER


def table_path(tables_dir: str, name: str) -> str:
    """Path of the table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The games table, with its declared schema."""
    return read_games(spark, table_path(tables_dir, "landed_games"))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded messages of both game topics."""
    return spark.read.parquet(table_path(tables_dir, "game_messages"))


def archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed files of the archive folder: path, file_name, content."""
    listing = spark.read.parquet(table_path(tables_dir, "archive_files"))
    return archive.listed_files(listing, archive_folder(spark)).select("path", "file_name", "content")
