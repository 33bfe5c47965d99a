"""Read a folder of PGN archives with large plain files split across many tasks.

Plain files are read with the ``text`` source cut at every ``"\\n["``, so a
single multi-gigabyte archive is read by as many tasks as it has splits. The
pieces are turned back into games without ever gathering a whole file, and
without shuffling the text that lies inside a split:

1. Each scan task walks its pieces in file order (Arrow batches through
   ``mapInArrow``; the tag-line tests run in the JVM before that) and joins
   the pieces of every game it holds. A split's head (the pieces before its
   first opening) and its last game may continue across the split boundary,
   so those two are marked as edges.
2. A table with one row per split, far smaller than the data and taken from
   the summary that the walk puts on each split's last group, tells whether
   each head opens a game or continues one, and gives each split the number of
   games before it; joined back, it gives every game its number.
3. Only the edges, at most two records per split, are shuffled, to join the
   parts of games that straddle a boundary.

Files that are zstd, whatever their names, are read one file per task (a zstd
frame is sequential), as streams that give their games block by block. The rules for
game boundaries, decoding and numbering are those of :mod:`archive`, so both
readers give the same games.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm.sources import archive
from pawnstorm.sources.game_stream import ZSTD_MAGIC, game_blocks, numbered

BYTE_ORDER_MARK = "\ufeff"
PIECE_SEPARATOR = "\n["
TAG_START = r'^[ \t]*\[[A-Za-z0-9][A-Za-z0-9_+#=:-]*[ \t]+"'
COMPRESSED_SUFFIXES = (".zst", ".zstd")
# Names that Spark's file sources skip, take for a pattern, or decompress by themselves.
ODD_NAME = r"^_|[\[\]{}*?\\%]|\.(?:gz|bz2|deflate|snappy|lz4)$"

# A group of pieces: a split's head (local 0) or one of its games. The last
# group of each split also carries the split's summary.
GROUP_SCHEMA = ("path string, block long, local int, edge boolean, text string, "
                "split_end boolean, games int, head_tag boolean, last_ends_context boolean, magic boolean")
_GROUP_ARROW = pa.schema([
    ("path", pa.string()), ("block", pa.int64()), ("local", pa.int32()), ("edge", pa.bool_()),
    ("text", pa.string()), ("split_end", pa.bool_()), ("games", pa.int32()), ("head_tag", pa.bool_()),
    ("last_ends_context", pa.bool_()), ("magic", pa.bool_()),
])

def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder as the file sources write paths: scheme included, no trailing slash."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def read_pieces(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Pieces of plain files cut at each line that starts with '[', in file
    order within each split, with the tests the walk needs.

    ``block`` is the split's offset in its file. ``piece`` is the text with
    bad bytes replaced; the cut consumed the '[' of every piece but a file's
    first, which may instead start with a byte-order mark.
    """
    raw = F.col("value")
    as_first = F.regexp_replace(F.make_valid_utf8(raw), "^" + BYTE_ORDER_MARK, "")
    as_later = F.concat(F.lit("["), F.make_valid_utf8(raw))
    return spark.read.option("lineSep", PIECE_SEPARATOR).text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.make_valid_utf8(raw).alias("piece"),
        as_first.rlike(TAG_START).alias("tag_if_first"),
        as_later.rlike(TAG_START).alias("tag_if_later"),
        raw.contains("\n").alias("has_break"),
        raw.rlike(r"\S").alias("non_blank"),
        (F.substring(raw.cast("binary"), 1, 4) == F.lit(bytearray(ZSTD_MAGIC))).alias("magic"),
    )


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk one task's pieces in order, split by split, and yield the joined
    text of every group of pieces (GROUP_SCHEMA).

    A game opens at a tag piece after a piece that ends a context (it holds a
    line break, or is not a tag line); at a file's first piece, any non-blank
    text opens one. At a split's first piece nothing opens here: whether the
    head continues the previous split's last game is decided from the split
    table. A split's head and its last group are edges.
    """
    key = None
    local = 0
    parts: list[str] = []
    prev_ends = False
    head_tag = magic = False
    out = {name: [] for name in _GROUP_ARROW.names}

    def close_group(edge: bool, summary: tuple | None = None) -> None:
        if not parts:
            return
        values = (key[0], key[1], local, edge, "\n".join(parts), summary is not None) + (summary or (None,) * 4)
        for name, value in zip(out, values):
            out[name].append(value)

    for batch in batches:
        cols = batch.to_pydict()
        for i, path in enumerate(cols["path"]):
            block = cols["block"][i]
            split_start = key != (path, block)
            if split_start:
                if key is not None:
                    close_group(True, (local, head_tag, prev_ends, magic))
                key, local, parts = (path, block), 0, []
            file_start = split_start and block == 0
            starts_tag = cols["tag_if_first"][i] if file_start else cols["tag_if_later"][i]
            if split_start:
                head_tag, magic = starts_tag, file_start and cols["magic"][i]
                opens = file_start and cols["non_blank"][i]
            else:
                opens = starts_tag and prev_ends
            if opens:
                close_group(local == 0)
                local, parts = local + 1, []
            piece = cols["piece"][i]
            parts.append(piece.removeprefix(BYTE_ORDER_MARK) if file_start else "[" + piece)
            prev_ends = cols["has_break"][i] or not starts_tag
        if out["path"]:
            yield pa.RecordBatch.from_pydict(out, schema=_GROUP_ARROW)
            out = {name: [] for name in out}
    if key is not None:
        close_group(True, (local, head_tag, prev_ends, magic))
        yield pa.RecordBatch.from_pydict(out, schema=_GROUP_ARROW)


def _splits(groups: DataFrame) -> DataFrame:
    """One row per split: games opened in it, whether its head opens a game,
    games in earlier splits of the file, and whether the file is zstd."""
    per_split = groups.filter("split_end").select("path", "block", "games", "head_tag", "last_ends_context", "magic")
    w = Window.partitionBy("path").orderBy("block")
    head_opens = (
        (F.col("block") > 0)
        & F.col("head_tag")
        & F.coalesce(F.lag("last_ends_context").over(w), F.lit(False))
    )
    counted = per_split.withColumn("head_opens", head_opens).withColumn(
        "in_split", F.col("games") + F.col("head_opens").cast("int"))
    before = F.coalesce(F.sum("in_split").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counted.select("path", "block", "games", "head_opens", "magic", before.alias("before"))


def plain_records(spark: SparkSession, paths: list[str],
                  cached: list[DataFrame] | None = None) -> tuple[DataFrame, list[str]]:
    """Game records of plain text files (path, game_no, record), and the paths
    that turned out to be zstd, whose rows are left out.

    The files are scanned and walked once; the walked groups are kept in
    executor storage (memory, spilling to disk) because the split table, the
    inner games and the edges all read them. Only the edges are shuffled.
    The kept frames are added to ``cached``, for the caller to release once
    the records are written.
    """
    groups = read_pieces(spark, paths).mapInArrow(_walk, GROUP_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    splits = _splits(groups).persist()
    if cached is not None:
        cached.extend([groups, splits])
    packed = [r.path for r in splits.filter("magic").select("path").distinct().collect()]
    groups = groups.join(splits.filter("magic").select("path").distinct(), "path", "left_anti")
    numbered = groups.select("path", "block", "local", "edge", "text").join(
        splits.select("path", "block", "before", "head_opens"), ["path", "block"])
    game_no = (F.col("before") + F.col("local") + F.col("head_opens").cast("int")).cast("int")
    numbered = numbered.withColumn("game_no", game_no).filter(F.col("game_no") > 0)
    inner = numbered.filter(~F.col("edge")).select("path", "game_no", F.col("text").alias("record"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "local", "text")))
    stitched = (
        numbered.filter(F.col("edge"))
        .groupBy("path", "game_no")
        .agg(F.array_join(F.transform(ordered, lambda s: s["text"]), "\n").alias("record"))
    )
    records = inner.unionByName(stitched).filter(F.col("record").rlike(r"\S"))
    lf = F.replace("record", F.lit("\r\n"), F.lit("\n")).alias("record")
    return records.select("path", "game_no", lf), packed


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Regular files directly in ``folder``: path, file_name, length, modification_time.

    The listing is file-system metadata, one entry per file, taken the way
    Spark's own file index takes it; empty files are listed, and dot files and
    subfolders are left out.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            if not st.isFile():
                continue
            path = st.getPath()
            entries.append((path.toString(), path.getName(), st.getLen(), st.getModificationTime()))
    schema = "path string, file_name string, length long, modification_ms long"
    listing = spark.createDataFrame(entries, schema).withColumn(
        "modification_time", F.timestamp_millis("modification_ms")).drop("modification_ms")
    return listing.filter(~F.col("file_name").startswith("."))


def _streamed_records(folder: str, files: DataFrame) -> DataFrame:
    """(file_name, game_no, record) of ``files`` in ``folder``, each read as a stream by one task under its exact name."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(folder)
        for batch in batches:
            for i, name in enumerate(batch.column("file_name").to_pylist()):
                with fs.open_input_stream(f"{base}/{name}", compression=None) as file:
                    yield from numbered(game_blocks(file), batch.slice(i, 1))
    games = files.select("file_name").repartition("file_name").mapInArrow(read, "file_name string, game_no int, record binary")
    records = games.withColumn("record", F.make_valid_utf8(F.col("record").cast("string")))
    return records.repartition(archive.parse_partitions(files.sparkSession), "file_name", "game_no")


def _tasks_can_open(folder: str) -> bool:
    """Whether pyarrow, which tasks read streams with, knows the folder's file system."""
    try:
        FileSystem.from_uri(folder)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return False
    return True


def read_pgn_folder(spark: SparkSession, folder: str, listing: DataFrame | None = None,
                    cached: list[DataFrame] | None = None) -> DataFrame:
    """Game records of every regular file directly in ``folder``: file_name, game_no, record.

    ``listing`` (path, file_name), when given, restricts the read to those
    files, so that files a job does not need are never opened. Files whose
    names end in a zstd suffix, plain-named files that turn out to be zstd,
    and files with names that Spark's sources do not take are read by tasks
    as streams. Where pyarrow does not know the file system, zstd files come
    whole through the binary file source. Every other file is read split by split. Frames kept in
    executor storage for the read are added to ``cached``; jobs that write
    the records use :func:`folder_records`, which releases them.
    """
    listing = list_folder(spark, folder) if listing is None else listing
    is_odd = F.col("file_name").rlike(ODD_NAME)
    odd = listing.filter(is_odd)
    paths = [r.path for r in listing.filter(~is_odd).select("path").collect()]
    named_packed = [p for p in paths if p.lower().endswith(COMPRESSED_SUFFIXES)]
    plain = [p for p in paths if p not in set(named_packed)]
    parts, misnamed = [], []
    if plain:
        recs, misnamed = plain_records(spark, plain, cached)
        parts.append(recs.select(archive.file_name_of("path").alias("file_name"), "game_no", "record"))
    root = _qualified(spark, folder)
    whole = named_packed + misnamed
    if whole and _tasks_can_open(root):
        names = spark.createDataFrame([(p,) for p in whole], "path string").select(archive.file_name_of("path").alias("file_name"))
        parts.append(_streamed_records(root, names))
    elif whole:
        files = spark.read.format("binaryFile").load(whole).select(
            archive.file_name_of("path").alias("file_name"), "content")
        recs = archive.game_records(files)
        parts.append(recs.select("file_name", "game_no", "record"))
    if not odd.isEmpty():
        parts.append(_streamed_records(root, odd))
    if not parts:
        return spark.createDataFrame([], "file_name string, game_no int, record string")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@contextmanager
def folder_records(spark: SparkSession, folder: str, listing: DataFrame | None = None) -> Iterator[DataFrame]:
    """:func:`read_pgn_folder` for a job that consumes the records inside the
    ``with`` block; the frames kept for the read are released on exit."""
    cached: list[DataFrame] = []
    try:
        yield read_pgn_folder(spark, folder, listing, cached)
    finally:
        for df in cached:
            df.unpersist()


def scan_pgn_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed games of an archive folder: file_name, game_no and the thirteen fields.

    The walked pieces stay in executor storage until the session's cache is
    cleared; jobs that write the games read through :func:`folder_records`.
    """
    return archive.parse_games(read_pgn_folder(spark, folder))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
