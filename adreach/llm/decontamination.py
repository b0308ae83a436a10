"""Find benchmark passages in documents by a prefix-filtered containment join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.expressions import ANY_CASE_WORD, plain_words
from adreach.llm.storage import read, stored

BROADCAST_WINDOWS = 200_000  # about 50 MB; a larger benchmark is joined by shuffling


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """The distinct windows of ``width`` consecutive words of all items, with the items that hold them.

    An item of fewer words, but not none, is one window. Items without an id
    count as the item of the empty id.
    """
    words = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), plain_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = words.where(F.size("words") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def with_anchors(windows: DataFrame) -> DataFrame:
    """Give each window its anchor: its rarest word among all windows, and that word's position.

    A document holds a window only if it holds all of its words, so one word
    is all that a join needs as prefix, and a rare one meets few places. Of
    equally rare words the longest is taken, which running text uses least.
    """
    words = windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
    times = words.groupBy("word").agg(F.count("*").alias("times"))
    order = F.struct("times", (-F.length("word")).alias("length"), "word", "offset")
    anchored = words.join(times, "word").groupBy("window").agg(F.first("items").alias("items"), F.min(order).alias("anchor"))
    return anchored.select("window", "items", "anchor.word", "anchor.offset")


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Report which documents contain which benchmark items, word for word.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. A word of a document is hit if it lies in any occurrence of a
    window. Returns one row for each row of ``docs``: doc_id, text_hash,
    n_words, n_hit, items (the sorted ids of the items with a window in the
    text) and n_items. A missing text has no words. Rows that agree in doc_id
    and text get the same result; other columns are not read.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("words"))
    anchors = stored(with_anchors(benchmark_windows(benchmark, width)), "benchmark_anchors")
    places = texts.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word"), F.lit(0).alias("from"))
    if anchors.count() <= broadcast_windows:
        anchors = F.broadcast(anchors)
    else:
        # Words are shuffled then, each with its neighbours only: a window around it reaches no further.
        near = F.greatest(F.col("at") - (width - 1), F.lit(0))
        places = places.select("doc_id", "text_hash", F.slice("words", near + 1, 2 * width - 1).alias("words"), "at", "word", near.alias("from"))
    start, length = F.col("at") - F.col("offset"), F.size("window")
    inside = (start >= 0) & (start - F.col("from") + length <= F.size("words"))
    same = F.slice("words", F.greatest(start - F.col("from"), F.lit(0)) + 1, length) == F.col("window")
    found = places.join(anchors, "word").where(inside & same)
    by_text = found.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct(start.alias("s"), (start + length).alias("e")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Spans come in the order of their starts: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda t, x: F.struct(
            (t["n"] + F.greatest(x["e"] - F.greatest(x["s"], t["end"]), F.lit(0))).alias("n"), F.greatest(t["end"], x["e"]).alias("end")
        ),
        lambda t: t["n"],
    )
    by_text = by_text.select("doc_id", "text_hash", covered.alias("hit"), "items")
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(ANY_CASE_WORD)).cast("long")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), n_words.alias("n_words")).alias("d")
    joined = rows.join(by_text.alias("f"), F.expr("d.doc_id <=> f.doc_id and d.text_hash = f.text_hash"), "left")
    items = F.coalesce("f.items", F.array().cast("array<string>"))
    return joined.select(
        "d.*", F.coalesce(F.col("f.hit").cast("long"), F.lit(0)).alias("n_hit"), items.alias("items"), F.size(items).cast("long").alias("n_items")
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Drop the documents that hold a benchmark window; all others stay as they are.

    Rows are told apart by doc_id and text, either of which may be missing, and
    repeated rows go or stay together. Without benchmark items all rows stay.
    """
    bad = contamination(docs, benchmark, width).where("n_hit > 0").select("doc_id", "text_hash").distinct().alias("b")
    hashed = F.xxhash64("d.text") == F.col("b.text_hash")
    return docs.alias("d").join(bad, F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & hashed, "left_anti")


def contamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table, with a digest of the items found."""
    found = contamination(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
