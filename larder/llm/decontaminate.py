"""Find benchmark passages in training documents through a positional index.

A passage can only occur where its rarest words do. The index therefore holds
postings of those words alone: where each stands in the documents. Subtracting a
word's place in the benchmark item from its place in the document gives the
place where the item would begin; lists that agree on it are candidates, and the
documents' words then decide. Postings that are merely close give proximity
matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.common import ascii_lower, read_documents, small_side
from larder.session import cut_lineage

WINDOW = 13
#: A document is contaminated if one word in so many stands in a benchmark window.
SHARE = 20
#: Rare words of a window whose postings must agree.
ANCHORS = 2
#: Rare words that must stand close together for a proximity match; every window has so many in the index.
NEAR = 3


def words(text: Column) -> Column:
    """Runs of digits, letters and other characters beyond ASCII, with A to Z lower-cased."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def _rare_places(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``term``, ``item`` and ``place`` of the rarest words of every window of every item.

    A window that an item repeats counts once, at its first place. Words that no document has
    are left out, so that edited copies are found by the others.
    """
    terms = cut_lineage(items.select("item", F.size("item_words").alias("n"), F.posexplode("item_words").alias("place", "term")))
    vocabulary = small_side(terms.select("term").distinct(), row_bytes=64)
    found = documents.select(F.explode(words(F.col("text"))).alias("term")).join(vocabulary, "term").groupBy("term").count()
    counted = terms.join(found, "term")
    # The windows that a place belongs to, by their beginnings.
    first, last = F.greatest(F.col("place") - window + 1, F.lit(0)), F.greatest(F.least(F.col("place"), F.col("n") - window), F.lit(0))
    begins = F.sequence(F.lit(0), F.greatest(F.size("item_words") - window, F.lit(0)))
    windows = items.select("item", "item_words", F.explode(begins).alias("begin")).groupBy("item", F.slice("item_words", F.col("begin") + 1, window)).agg(F.min("begin").alias("begin"))
    spread = counted.withColumn("begin", F.explode(F.sequence(first, last))).join(windows.select("item", "begin"), ["item", "begin"], "left_semi")
    rank = F.row_number().over(Window.partitionBy("item", "begin").orderBy("count", "place"))
    return spread.withColumn("rank", rank).where(F.col("rank") <= NEAR).select("term", "item", "place", "n").distinct()


def postings(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places of the items' rare words: ``doc_id``, ``at``, and the ``item`` and ``place`` they have there."""
    rare = small_side(_rare_places(documents, items, window), row_bytes=96)
    placed = documents.select("doc_id", F.posexplode(words(F.col("text"))).alias("at", "term"))
    return placed.join(rare, "term").select("doc_id", "at", "item", "place", "n")


def _occurring(own: Column, candidate: Column, window: int) -> Column:
    """Beginnings, in the document, of the windows of a candidate's item that really stand there."""
    size = F.least(F.size(candidate.item_words), F.lit(window))
    begins = F.sequence(F.lit(0), F.size(candidate.item_words) - size)
    inside = F.filter(begins, lambda b: (b + candidate.shift >= 0) & (b + candidate.shift + size <= F.size(own)))
    same = F.filter(inside, lambda b: F.slice(own, b + candidate.shift + 1, size) == F.slice(candidate.item_words, b + 1, size))
    return F.transform(same, lambda b: F.struct((b + candidate.shift).alias("begin"), size.alias("size")))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Exact and proximity matches of ``benchmark`` items in every document.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (sorted ids of items with an occurring
    window, as strings) and ``near_items`` (items of which three rare words, or
    all words of a shorter one, stand within two windows' length, exact matches
    included). Null and empty texts have no words and
    match nothing. Items without an id match, but aren't listed. Other columns
    are ignored.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0).distinct()
    items = cut_lineage(items.withColumn("item", F.xxhash64("item_id", "item_words")))
    found = cut_lineage(postings(documents.select("doc_id", "text"), items, window))
    shifts = found.groupBy("doc_id", "item", (F.col("at") - F.col("place")).alias("shift")).agg(F.count("*").alias("hits"), F.first("n").alias("n"))
    shifts = shifts.where(F.col("hits") >= F.least("n", F.lit(ANCHORS)))
    candidates = shifts.join(items, "item").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item_words", "shift")).alias("candidates"))
    ahead = Window.partitionBy("doc_id", "item").orderBy("at").rangeBetween(0, 2 * window - 1)
    close = found.withColumn("places", F.size(F.collect_set("place").over(ahead)))
    close = close.where(F.col("places") >= F.least("n", F.lit(min(NEAR, window)))).groupBy("doc_id").agg(F.count_distinct("item").alias("near_items"))

    checked = documents.select("doc_id", words(F.col("text")).alias("own")).join(candidates, "doc_id", "left")
    matched = F.transform("candidates", lambda c: F.struct(c.item_id.alias("item_id"), _occurring(F.col("own"), c, window).alias("places")))
    checked = checked.select("doc_id", F.size("own").alias("n_words"), F.filter(matched, lambda m: F.size(m.places) > 0).alias("matched"))
    hit = F.flatten(F.transform(F.flatten(F.col("matched.places")), lambda p: F.sequence(p.begin, p.begin + p.size - 1)))
    ids = F.array_sort(F.array_distinct(F.array_compact(F.transform("matched.item_id", lambda i: i.cast("string")))))
    return checked.join(close, "doc_id", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(F.size(F.array_distinct(hit)), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("items"),
        F.coalesce("near_items", F.lit(0)).alias("near_items"),
    )


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge a folder's ``documents`` against its ``benchmark``."""
    found = benchmark_matches(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated().alias("contaminated"), "near_items",
    )
