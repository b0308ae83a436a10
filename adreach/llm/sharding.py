"""Deal documents into shards by a keyed permutation of their row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreach.llm.storage import read

WALKS = 64


def row_numbers(docs: DataFrame, total: int) -> DataFrame:
    """Number the rows from 0 to total - 1, by the rows only and not by their partitions: doc (the whole row), row_number.

    Rows are dealt by hash to about sqrt(total) buckets and numbered inside
    them in the order of doc_id; bucket sizes give each bucket's first number.
    Rows that agree in doc_id follow in the order of their texts' hashes. Rows
    without a doc_id are dealt by text.
    """
    buckets = max(1, math.isqrt(total))
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("tie"))
    dealt = F.pmod(F.when(F.col("doc_id").isNull(), F.col("tie")).otherwise(F.xxhash64("doc_id")), F.lit(buckets))
    keyed = keyed.withColumn("bucket", dealt)
    sizes = keyed.groupBy("bucket").count()
    ahead = Window.partitionBy(F.lit(0)).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("bucket", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id", "tie"))
    numbered = keyed.withColumn("inside", inside).join(first, "bucket")
    return numbered.select("doc", (F.col("first") + F.col("inside") - 1).alias("row_number"))


def permuted(number: Column, total: int, seed: int, rounds: int = 4) -> Column:
    """The place of a row number in a keyed permutation of 0 to total - 1.

    A Feistel network over pairs (number div b, number mod b), with a * b just
    above ``total``: each round adds a hash of one part to the other. A result
    outside the range is permuted again until it falls inside. Fewer than
    about sqrt(total) results can lie outside, so one more step nearly always
    does; a walk of over 64 steps raises an error instead of a wrong place.
    """
    if total < 2:
        return number
    b = math.isqrt(total - 1) + 1
    a = -(-total // b)

    def once(x: Column) -> Column:
        state = F.struct(F.floor(x / F.lit(b)).alias("l"), (x % b).alias("r"))
        for k in range(rounds):
            state = _round(state, k, a, b, seed)
        return state["l"] * b + state["r"]

    def walk(x: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), x, lambda y, _: F.when(y < total, y).otherwise(once(y)))

    place = walk(once(number)) if a * b > total else once(number)
    return F.when(place < total, place).otherwise(F.raise_error(F.lit("no place found; choose another seed")).cast("long"))


def _round(state: Column, k: int, a: int, b: int, seed: int) -> Column:
    left, right = state["l"], state["r"]
    if k % 2:
        right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), left), F.lit(b)), F.lit(b))
    else:
        left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), right), F.lit(a)), F.lit(a))
    return F.struct(left.alias("l"), right.alias("r"))


def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 20240101) -> DataFrame:
    """Add shard and slot: a reproducible shuffle dealt in turn to ``shards`` shards.

    Shard sizes differ by at most one row, and the slots of a shard run from 0
    without gaps. Anyone who knows a row's number, the table's row count and
    the seed can compute its shard and slot. The same rows get the same places
    however they are partitioned; equal rows are interchangeable. An empty
    table stays empty. Columns called shard or slot are replaced.
    """
    total = docs.count()
    docs = docs.drop("shard", "slot")
    placed = row_numbers(docs, total).withColumn("place", permuted(F.col("row_number"), total, seed))
    return placed.select(
        "doc.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")
    )


def shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum a loader can verify."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text")
    )
    return shuffled_shards(docs).select(
        "doc_id", "size", F.col("text").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
