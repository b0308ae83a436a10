"""From raw documents to shuffled training shards, in five stages.

Each stage is a function of (spark, docs, source_dir) that works on all the
documents its predecessor kept. ``run`` stores every stage's result, so that a
failure or a lost executor repeats one stage at most. ``source_dir`` also
holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm import decontamination, mixing, sharding, simhash, toxicity
from adreach.llm.storage import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labels finds toxic."""
    return toxicity.without_toxic(docs, read(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are at most four bits apart."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that repeat ten consecutive words of a benchmark item."""
    return decontamination.without_contaminated(docs, read(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep nine tenths of the tokens, taken from the branches that exceed their target weights. No document repeats."""
    mixed = mixing.mix(docs, mixing.balanced_tree(), size=0.9, epochs=1)
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns])


def deal_into_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Shuffle the documents and give each its shard and slot."""
    return sharding.shuffled_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus_{name}")
    return docs
