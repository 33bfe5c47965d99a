"""Find benchmark items that stand in documents, whole or nearly so.

A document's windows have the size of the item they may hold. Any window that
resembles an item shares at least one run of ``SHINGLE`` words with it, so
windows are laid where such a run would put the item; all others have a
similarity of zero. Each window gets a SimHash fingerprint of its words. It is
cut into ``RADIUS + 1`` blocks: two fingerprints that differ in at most
``RADIUS`` bits agree in one block at least, so a join on equal blocks finds
every pair within the radius. The weighted similarity of the runs of words,
counted with repeats, then decides.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm.storage import Scratch, bind, table

SHINGLE = 5  # words
SIMILARITY = 0.8
RADIUS = 15  # of 64 bits

#: The runs of a benchmark are broadcast up to this number; beyond it both sides are shuffled.
BROADCAST_RUNS = 500_000


def words_in(text: Column) -> Column:
    """The words of a text in lower case; NULL has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\u0085 ]+"), lambda w: w != "")


def runs_in(words: Column, size: Column, longest: int = SHINGLE) -> Column:
    """The hashes of all runs of ``size`` words, at most ``longest``, in order."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*(F.when(size > k, F.get(words, i + k)) if k else F.get(words, i) for k in range(longest)))))


def simhash(words: Column) -> Column:
    """64 bits, each the majority among the hashes of the words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def bit(b: Column) -> Column:
        votes = F.aggregate(hashes, F.lit(0).cast("long"), lambda n, h: n + F.call_function("getbit", h, b) * 2 - 1)
        return F.when(votes > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda bits, b: bits.bitwiseOR(F.call_function("shiftleft", bit(b), b)))


def _blocks(fingerprint: Column) -> Column:
    """(number, bits) of ``RADIUS + 1`` blocks that together hold every bit."""
    edges = [round(k * 64 / (RADIUS + 1)) for k in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.shiftleft(fingerprint, 64 - b), 64 - b + a).alias("bits"))
                     for k, (a, b) in enumerate(zip(edges, edges[1:]))))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, similarity) of each benchmark item that a document holds.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text; other
    columns are ignored. ``start`` is the number of the window's first word and
    ``similarity`` is at least ``SIMILARITY``; of several windows the most
    similar counts, then the first. Items of fewer than ``SHINGLE`` words must
    occur whole. Items without words are never found, and NULL texts hold none.
    """
    scratch = Scratch(docs.sparkSession, "decontaminate")
    items = benchmark.select("item_id", words_in(F.col("text")).alias("words")).filter(F.size("words") > 0).distinct()
    items = items.select("item_id", F.xxhash64("words").alias("version"), "words", F.size("words").alias("n"))
    items = scratch.save(items.withColumn("size", F.least("n", F.lit(SHINGLE))).withColumn("fingerprint", simhash(F.col("words"))))
    runs = scratch.save(items.select("item_id", "version", "n", "size", F.posexplode(runs_in(F.col("words"), F.col("size"))).alias("offset", "run")))
    if runs.count() <= BROADCAST_RUNS:
        runs = F.broadcast(runs)

    docs = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    found = None
    for size in sorted(r["size"] for r in items.select("size").distinct().collect()):
        spread = docs.select("doc_id", "copy", words_in(F.col("text")).alias("words"))
        spread = spread.select("doc_id", "copy", F.posexplode(runs_in(F.col("words"), F.lit(size), size)).alias("at", "run"))
        hits = spread.join(runs.filter(F.col("size") == size), "run").select(
            "doc_id", "copy", "item_id", "version", "n", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.select("doc_id", F.lit(None).cast(dict(benchmark.dtypes)["item_id"]).alias("item_id"),
                           F.lit(0).alias("start"), F.lit(0.0).alias("similarity")).limit(0)
    places = scratch.save(found.distinct())

    per_doc = places.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("item_id", "version", "n", "start")).alias("places"))
    per_doc = per_doc.withColumnsRenamed({"doc_id": "id", "copy": "of"})
    same_doc = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of"))
    cut = bind(words_in(F.col("text")), lambda words: F.transform("places", lambda p: F.struct(
        p["item_id"].alias("item_id"), p["version"].alias("version"), p["start"].alias("start"),
        F.slice(words, p["start"] + 1, p["n"]).alias("window"))))
    windows = docs.join(per_doc, same_doc).select("doc_id", "copy", cut.alias("cut")).select("doc_id", "copy", F.inline("cut"))
    windows = scratch.save(windows.distinct().withColumn("print", simhash(F.col("window"))))

    item = ["item_id", "version"]
    ours = windows.select("doc_id", "copy", *item, "start", "window", "print", F.inline(_blocks(F.col("print"))))
    theirs = items.select(*item, "words", "size", "fingerprint", F.inline(_blocks(F.col("fingerprint"))))
    near = (ours.join(theirs, [*item, "block", "bits"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= RADIUS)
            .dropDuplicates(["doc_id", "copy", *item, "start"]))
    pair = ["doc_id", "copy", "item_id", "version", "start"]
    sides = F.concat(
        F.transform(runs_in(F.col("window"), F.col("size")), lambda r: F.struct(r.alias("run"), F.lit(1).alias("ours"), F.lit(0).alias("theirs"))),
        F.transform(runs_in(F.col("words"), F.col("size")), lambda r: F.struct(r.alias("run"), F.lit(0).alias("ours"), F.lit(1).alias("theirs"))))
    counted = near.select(*pair, F.inline(sides)).groupBy(*pair, "run").agg(F.sum("ours").alias("a"), F.sum("theirs").alias("b"))
    likeness = (F.sum(F.least("a", "b")) / F.sum(F.greatest("a", "b"))).alias("similarity")
    alike = counted.groupBy(*pair).agg(likeness).filter(F.col("similarity") >= SIMILARITY)
    best = alike.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.similarity")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_leak"]), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
