"""Remove lines that repeat, word for word or with one word changed, across all documents.

Equal lines meet by their hash. Near lines meet by deletion neighbourhoods: a
line is written once with each of its words taken out, and once whole for each
place where a word could be put in. Two lines within one word insertion,
deletion or change share at least one of these variants at the same place. The
variants are hashes, so a line of n words gives 2n + 1 numbers.

Few lines have a near copy, and a near copy shares the first or the last half
of the words. So only lines that share such a half with another line write
variants; no pair within the bound is lost by that.

Everything runs on DataFrame functions. Groups are reduced to their earliest
line, never to pairs, so a line that fills a third of the corpus costs no more
than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm.llm.storage import Scratch, bind, table

#: In a line of fewer words, the word that differs must be at most 1 / ``PART`` of its letters.
MIN_WORDS = 10
PART = 5

LINE = ["doc_id", "copy", "line_no"]  # ``copy`` tells documents apart that share an id


def _half(n: Column) -> Column:
    """The largest power of two that is at most half of ``n - 1`` words, rounded up."""
    return F.when(n > 1, F.pow(F.lit(2.0), F.floor(F.log2(F.ceil((n - 1) / 2)))).cast("int"))


def _may_differ(word: Column, line: Column, n: Column) -> Column:
    """Whether a line of ``n`` words without ``word`` is still much the same."""
    return (n >= MIN_WORDS) | (F.length(word) * PART <= F.length(line))


def _marks(docs: DataFrame) -> DataFrame:
    """One row for each line that is not blank: where it is, its hash, and hashes of its halves."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.split("text", "\n").alias("lines"))
    lines = texts.select("doc_id", "copy", F.posexplode("lines").alias("line_no", "line"))
    lines = lines.filter(F.trim(F.regexp_replace("line", r"^\s+", "")) != "").withColumn("words", F.split("line", " "))
    n = F.size("words")
    sizes = F.array_compact(F.array_distinct(F.array(_half(n), _half(n + 1))))
    halves = F.flatten(F.transform(sizes, lambda p: F.array(
        F.xxhash64(F.lit(1), F.slice("words", 1, p)), F.xxhash64(F.lit(2), F.slice("words", -p, p)))))
    return lines.select(
        *LINE, F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(3), "line").alias("hash2"),
        halves.alias("halves"))


def _variants(lines: DataFrame) -> DataFrame:
    """All variants of ``lines``: a hash, the words before and after the place, and whether a word was taken out."""
    words = lines.select(*LINE, "line", F.split("line", " ").alias("words")).withColumn("n", F.size("words"))
    may_go = F.transform("words", lambda w: F.struct(w.alias("word"), _may_differ(w, F.col("line"), F.col("n")).alias("may_go")))
    words = words.select(*LINE, "n", F.posexplode(may_go).alias("i", "w")).select(*LINE, "n", "i", "w.*")
    one = Window.partitionBy(*LINE)
    before = one.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    # Sums of hashes of words with their places, counted from the start and from the end.
    # 34 bits a word: the sum cannot overflow in a line of any length.
    from_start = F.shiftrightunsigned(F.xxhash64("word", "i"), 30)
    from_end = F.shiftrightunsigned(F.xxhash64("word", F.col("i") - F.col("n")), 30)
    summed = words.select(
        *LINE, "n", "i", "may_go", from_start.alias("own_start"), from_end.alias("own_end"),
        F.coalesce(F.sum(from_start).over(before), F.lit(0)).alias("head"),
        (F.sum(from_end).over(one) - F.coalesce(F.sum(from_end).over(before), F.lit(0))).alias("tail"))

    def variant(i: Column, after: Column, head: Column, tail: Column, cut: bool) -> Column:
        return F.struct(F.xxhash64(i, after, head, tail).alias("key"), i.alias("i"), after.alias("after"), F.lit(cut).alias("cut"))

    i, n, head, tail = (F.col(c) for c in ("i", "n", "head", "tail"))
    here = [variant(i, n - i, head, tail, False),
            F.when(F.col("may_go"), variant(i, n - i - 1, head, tail - F.col("own_end"), True))]
    end = variant(n, F.lit(0), head + F.col("own_start"), F.lit(0).cast("long"), False)
    every = F.when(i == n - 1, F.array(*here, end)).otherwise(F.array(*here))
    return summed.select(*LINE, F.explode(F.array_compact(every)).alias("v")).select(*LINE, "v.*")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, line_no) of every line that repeats an earlier one.

    ``docs`` has doc_id and text. A line is repeated if it equals an earlier
    line, or if it is one inserted, deleted or changed word away from one. In
    lines of fewer than ``MIN_WORDS`` words that word must be short (see
    ``PART``), so that "Part 12" repeats no "Part 13". Earlier means a lower doc_id (NULL
    first), then a lower line number. Blank lines never count. Rows equal in
    doc_id and text count as one document.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    place = F.struct(*LINE)
    marks = scratch.save(_marks(docs.select("doc_id", "text")))
    line = ["hash", "hash2"]
    twice = marks.groupBy(*line).agg(F.count("*").alias("n")).filter("n > 1").select(*line)
    same = scratch.save(marks.select(*LINE, *line).join(twice, line))
    first = same.groupBy(*line).agg(F.min(place).alias("first"))
    equal = scratch.save(same.join(first, line).filter(place > F.col("first")).select(*LINE))

    halves = marks.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).filter("a <> b").select("half")
    near = marks.select(*LINE, "hash").join(halves.join(shared, "half").select("hash").distinct(), "hash").select(*LINE)
    near = near.join(equal.select(F.struct(*LINE).alias("gone")), place.eqNullSafe(F.col("gone")), "left_anti")
    wanted = near.groupBy("doc_id", "copy").agg(F.collect_list("line_no").alias("wanted"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").join(
        wanted.withColumnRenamed("doc_id", "id").withColumnRenamed("copy", "of"),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of")))
    picked = bind(F.split("text", "\n"), lambda lines: F.transform(
        "wanted", lambda i: F.struct(i.alias("line_no"), F.get(lines, i).alias("line"))))
    lines = texts.select("doc_id", "copy", picked.alias("picked")).select("doc_id", "copy", F.explode("picked").alias("l"))
    lines = scratch.save(lines.select("doc_id", "copy", "l.*").dropDuplicates(LINE))

    scratch.drop(marks)
    scratch.drop(same)

    # Most variants occur once. Only the others need to know their earliest line.
    every = scratch.save(_variants(lines))
    met = every.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    variants = scratch.save(every.join(met, "key"))
    scratch.drop(every)
    earliest = variants.groupBy("key").agg(
        F.min(F.when(F.col("cut"), place)).alias("cut_first"), F.min(F.when(~F.col("cut"), place)).alias("whole_first"))
    partner = F.when(F.col("cut"), F.least("cut_first", "whole_first")).otherwise(F.col("cut_first"))
    links = (variants.join(earliest, "key").withColumn("partner", partner).filter(F.col("partner") < place)
             .groupBy(*LINE).agg(F.min(F.struct("partner", "i", "after")).alias("link")))

    # The words around the place must really be equal.
    own = lines.select(place.alias("place"), F.split("line", " ").alias("words"))
    other = lines.select(place.alias("partner"), F.split("line", " ").alias("others"))
    pairs = links.select(place.alias("place"), "link.*").join(own, "place").join(other, "partner")
    i, after = F.col("i"), F.col("after")
    around = (F.slice("words", 1, i) == F.slice("others", 1, i)) & (
        F.slice("words", F.size("words") - after + 1, after) == F.slice("others", F.size("others") - after + 1, after))
    close = F.greatest(F.size("words"), F.size("others")) - i - after <= 1
    return equal.unionByName(pairs.filter(around & close).select("place.*"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and ``n_removed``, how many went.

    A document keeps its row even if no line is left; NULL texts stay NULL. A
    column n_chars is counted anew. All other columns stay as they are.
    """
    own = "_"  # begins the names of helper columns
    while any(c.lower().startswith(own) for c in docs.columns):
        own += "_"
    gone = repeated_lines(docs).groupBy("doc_id", "copy").agg(F.array_sort(F.collect_set("line_no")).alias(f"{own}gone"))
    gone = gone.select(F.col("doc_id").alias(f"{own}id"), F.col("copy").alias(f"{own}copy"), f"{own}gone")
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(F.col(f"{own}id")) & (F.xxhash64(docs["text"]) == F.col(f"{own}copy")), "left")
    # Keep the runs of lines between the removed ones.
    edges = F.concat(F.array(F.lit(-1)), F.col(f"{own}gone"), F.array(F.size(f"{own}lines")))
    joined = joined.withColumn(f"{own}lines", F.when(F.col(f"{own}gone").isNotNull(), F.split("text", "\n"))).withColumn(f"{own}edges", edges)
    runs = F.expr(f"filter(transform(sequence(0, size({own}edges) - 2), k -> struct({own}edges[k] + 2 AS a, "
                  f"{own}edges[k + 1] - {own}edges[k] - 1 AS n)), r -> r.n > 0)")
    left = bind(F.col(f"{own}lines"), lambda lines: F.array_join(F.transform(
        runs, lambda r: F.array_join(F.slice(lines, r["a"], r["n"]), "\n")), "\n"))
    text = F.when(F.col(f"{own}gone").isNull(), F.col("text")).otherwise(left)
    new = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    columns = [new.get(c, docs[c]).alias(c) for c in docs.columns if c != "n_removed"]
    return joined.select(*columns, F.coalesce(F.size(f"{own}gone"), F.lit(0)).alias("n_removed"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated lines."""
    return drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
