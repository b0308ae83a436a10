"""Near-duplicate documents by SimHash fingerprints and exact bit distances."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.components import connected_components
from adreach.llm.storage import read, stored

SEED = 42
BLOCK = 1024  # fingerprints on one side of a comparison tile


def fingerprint(text: bytes | None, width: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased and words are split at ASCII white space. A
    text of fewer than ``width`` words is one shingle. A bit is set when it is
    set in more than half of the shingle hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, width: int = 4):
    """:func:`fingerprint` of a string column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((fingerprint(t, width) for t in texts), np.uint64, len(texts))
            yield pd.Series(prints.view(np.int64))

    return run(F.col(text).cast("binary"))


def links(prints: DataFrame, radius: int = 4, agree: int = 2, tile_rows: int = 4096) -> DataFrame:
    """Link the distinct fingerprints of ``prints(fp)`` that differ in at most ``radius`` bits.

    The 64 bits are cut into ``radius + agree`` segments. Two fingerprints
    within the radius are equal in at least ``agree`` segments, so comparing
    those that share the bits of some choice of segments misses none. Each
    such bucket is compared exactly in tiles of XOR and bit counts, ordered by
    population count; tile pairs whose counts are more than the radius apart
    are skipped. A bucket of more than ``tile_rows`` rows is spread over tasks
    by population count. Each tile returns only as many links as connect what
    it found connected, so a dense group never yields all its pairs.

    Raise ``agree`` when the corpus grows by orders of magnitude: buckets get
    smaller by about 2^(64 / (radius + agree)) and their number per
    fingerprint rises.
    """
    cuts = np.linspace(0, 64, radius + agree + 1).astype(int)
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, agree)):
        mask = sum(chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits")))
    rows = prints.select("fp", F.bit_count("fp").alias("ones"), F.explode(F.array(*keys)).alias("key")).select(
        "fp", "ones", "key.*"
    )
    large = rows.groupBy("choice", "bits").count().where(F.col("count") > tile_rows).drop("count").withColumn("large", F.lit(True))
    # In a large bucket a row is at home in the tile of its own population count and visits the next ones.
    tiles = F.when(F.col("large"), F.sequence("ones", F.col("ones") + radius)).otherwise(F.array(F.lit(-1)))
    spread = rows.join(large, ["choice", "bits"], "left").withColumn("tile", F.explode(tiles))
    group = ["choice", "bits", "tile"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, group):
            found = list(_tile_links(rows, group, radius))
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    dealt = spread.select(*group, "ones", "fp").repartition(*group).sortWithinPartitions(*group, "ones")
    return dealt.mapInPandas(compare, "a long, b long").distinct()


def _whole_groups(batches: Iterator[pd.DataFrame], group: list[str]) -> Iterator[pd.DataFrame]:
    """Pass sorted batches on so that no group of equal keys is cut in two."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch[group] == batch[group].iloc[-1]).all(axis=1).to_numpy()
        if last.all() and kept and (kept[-1][group].iloc[-1] == batch[group].iloc[-1]).all():
            kept.append(batch)
            continue
        cut = int(np.argmax(last))
        yield pd.concat([*kept, batch.iloc[:cut]])
        kept = [batch.iloc[cut:]]
    if kept:
        yield pd.concat(kept)


def _tile_links(rows: pd.DataFrame, group: list[str], radius: int) -> Iterator[np.ndarray]:
    keys = rows[group].to_numpy()
    edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    starts = np.concatenate(([0], edges))
    sizes = np.diff(np.concatenate((starts, [len(rows)])))
    prints, ones = rows["fp"].to_numpy(), rows["ones"].to_numpy()
    pairs = starts[sizes == 2]
    close = np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= radius
    yield np.stack([prints[pairs[close]], prints[pairs[close] + 1]], axis=1)
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        own, count, tile = prints[start : start + size], ones[start : start + size], int(keys[start, 2])
        for i in range(0, size, BLOCK):
            for j in range(i, size, BLOCK):
                left, right = slice(i, min(i + BLOCK, size)), slice(j, min(j + BLOCK, size))
                if count[right][0] - count[left][-1] > radius or (tile >= 0 and count[right][-1] < tile):
                    continue
                yield _connecting(own[left], own[right], radius, i == j)


def _connecting(left: np.ndarray, right: np.ndarray, radius: int, same: bool) -> np.ndarray:
    """Links between two blocks, at most one for each fingerprint beyond the first of each connected part."""
    near = np.bitwise_count((left[:, None] ^ right[None, :]).view(np.uint64)) <= radius
    if same:
        near = np.triu(near, 1)
    a, b = np.nonzero(near)
    if len(a) <= len(left) + len(right):
        return np.stack([left[a], right[b]], axis=1)
    nodes = np.concatenate([left, right])
    if same:
        near, nodes, shift = near | near.T, left, 0
    else:
        shift = len(left)
    waiting = np.ones(len(nodes), bool)
    out = []
    for first in range(len(left)):
        if not waiting[first]:
            continue
        waiting[first] = False
        front = [first]
        while front:
            x = front.pop()
            seen = near[x] if same or x < shift else near[:, x - shift]
            at = np.flatnonzero(seen) + (shift if not same and x < shift else 0)
            at = at[waiting[at]]
            waiting[at] = False
            out += [(nodes[x], nodes[y]) for y in at]
            front += at.tolist()
    return np.array(out, np.int64).reshape(-1, 2)


def _prints(docs: DataFrame, width: int) -> DataFrame:
    """Fingerprint of every row, with a hash that tells apart rows of the same doc_id."""
    return stored(docs.select("doc_id", F.xxhash64("text").alias("tie"), fingerprint_column("text", width).alias("fp")), "fingerprints")


def _groups(prints: DataFrame, radius: int, first: Column) -> DataFrame:
    """The group of each distinct fingerprint, with the least ``first`` of the group's rows: fp, first."""
    distinct = stored(prints.groupBy("fp").agg(F.min(first).alias("first")), "distinct_fingerprints")
    groups = connected_components(links(distinct.select("fp"), radius)).withColumnRenamed("node", "fp")
    members = stored(distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp")), "fingerprint_groups")
    smallest = stored(members.groupBy("component").agg(F.min("first").alias("first")), "first_of_group")
    return members.select("fp", "component").join(smallest, "component").select("fp", "first")


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Documents without words share the fingerprint 0 and are linked like any
    other. A missing text has no words. Returns doc_id, fingerprint (16
    lower-case hex digits) and component_id, the smallest doc_id of the group;
    repeated rows stay repeated. A group in which no row has a doc_id has the
    component_id null. Other columns of ``docs`` are not read.
    """
    prints = _prints(docs, width)
    return prints.join(_groups(prints, radius, F.col("doc_id")), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so different texts under one id are
    judged separately, and of exact copies without an id one stays. A row with
    an id goes before one without. An empty table stays empty, and columns of
    any name are kept as they are.
    """
    prints = _prints(docs, width)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "tie")
    first = _groups(prints, radius, row).select("first.*").distinct()
    keys = [F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("tie")]
    keyed = docs.select(F.struct("*").alias("doc"), *keys)
    return keyed.join(first, first.columns, "left_semi").dropDuplicates(first.columns).select("doc.*")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(read(spark, source_dir, "documents"))
