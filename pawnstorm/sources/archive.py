"""PGN archive folders: listing, decoding and splitting into game records.

An archive listing has one row per file with at least ``path``, ``file_name``
and ``content`` (the ``binaryFile`` layout plus the base name). Files are
compressed with zstd when their bytes start with the zstd magic number,
whatever they are called. Text is UTF-8; bad bytes become U+FFFD, a leading
byte-order mark is dropped and CRLF line ends read as LF.

Tasks read each file in blocks of whole games (:mod:`game_stream`), so neither
compressed nor plain files are ever held as one text. A stream cut short yields
what was decoded before the cut. Parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.functions import pgn
from pawnstorm.sources.game_stream import ZSTD_MAGIC, file_condition, games_of_contents


def _folder(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def file_name_of(path) -> Column:
    """Last segment of a file URI, percent-decoded ('+' stays '+')."""
    p = F.col(path) if isinstance(path, str) else path
    return F.url_decode(F.replace(F.element_at(F.split(p, "/"), -1), F.lit("+"), F.lit("%2B")))


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with the ``binaryFile`` source: path, file_name, length, content.

    Subfolders are not descended into. Spark's file scan skips empty files,
    which hold no games; list a folder with ``archive_folder.list_folder``
    when empty files must appear.
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    return df.select("path", file_name_of("path").alias("file_name"), "modificationTime", "length", "content")


def listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Regular files directly inside ``folder``; dot files and subfolders left out."""
    base = _folder(folder)
    return listing.filter(
        (F.col("path") == F.concat(F.lit(base), F.col("file_name")))
        & ~F.col("file_name").startswith(".")
    )


def is_zstd(content) -> Column:
    """True when the bytes start with the zstd frame magic number."""
    c = F.col(content) if isinstance(content, str) else content
    return F.substring(c, 1, 4) == F.lit(bytearray(ZSTD_MAGIC))


def damaged_files(files: DataFrame) -> DataFrame:
    """The files whose zstd stream is cut or broken, or whose text is not valid UTF-8."""
    found = file_condition("content")
    return files.filter(~(found["complete"] & found["valid_utf8"]))


def split_records(files: DataFrame, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One row per game, made by the task that reads its file: the ``keep`` columns, game_no and record.

    Blank stretches between games are not games. The files are scanned once,
    and numbering a file's games needs no shuffle.
    """
    source = files.select(*keep, "content")
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("game_no", T.IntegerType()), T.StructField("record", T.BinaryType())])
    games = source.mapInArrow(games_of_contents, schema)
    return games.withColumn("record", F.make_valid_utf8(F.col("record").cast("string")))


def game_records(files: DataFrame, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """split_records, hash partitioned on (file_name, game_no) for parsing.

    One very large file is then parsed by many tasks rather than by the one
    that read it.
    """
    records = split_records(files, keep)
    return records.repartition(parse_partitions(files.sparkSession), "file_name", "game_no")


def parse_partitions(spark: SparkSession) -> int:
    """Tasks for parsing game records: the shuffle width the session is sized for.

    The count is given explicitly so that adaptive execution keeps the parse
    spread out even when the text is small in bytes: parsing costs CPU per
    game, not per byte shuffled.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, configured)


def parse_games(records: DataFrame, keep: tuple[str, ...] = ("file_name", "game_no")) -> DataFrame:
    """The parser's thirteen fields for each game record, after the ``keep`` columns."""
    staged = records.select(*keep, *pgn.record_parts("record"))
    return staged.select(*keep, *pgn.fields_from_parts())


def scan_archives(files: DataFrame, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Listed archive files to parsed games: the ``keep`` columns, game_no, thirteen fields."""
    return parse_games(game_records(files, keep), tuple(keep) + ("game_no",))
