"""Score texts with an n-gram language model run as a weighted backoff automaton.

The model of a large corpus fits no single machine, so it is never built as a
whole. Documents are packed into blocks; each block asks for the corpus
counts of its own n-grams, builds the part of the automaton that its texts can
reach, and scores them in one pass from left to right.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.storage import read, stored

BLOCK_TOKENS = 1_000_000  # a block closes at the first document that reaches this many
BUCKET_NGRAMS = 2_000_000  # n-grams counted by one task at a time, about
END, START = 0, 1  # word numbers of the marks around each text, in every block
END_KEY, START_KEY = b"", b" "  # no word is empty or holds a space
KEY_BITS = 56  # of an n-gram's hash; even of 10 trillion distinct n-grams, only one in 7,000 then shares its key


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers with all their first bytes ahead of all their second ones, as high bytes are mostly zero."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack documents into blocks of numbered words."""
    part = TaskContext.get().partitionId() << 32
    ids, learn, ends, tokens, words = [], [], [], [], {}
    number = count()

    def block() -> pd.DataFrame:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        row = {
            "block": part + next(number),
            "ids": ids,
            "learn": _pack(np.array(learn, np.int8)),
            "ends": _pack(np.array(ends, np.int64)),
            "tokens": _pack(np.concatenate(tokens)),
            "words": hashes.tobytes(),
            "n_tokens": ends[-1] - len(ends),
            "n_learned": int(sum(e - s - 1 for s, e, x in zip([0, *ends], ends, learn) if x)),
        }
        return pd.DataFrame([row])

    for batch in batches:
        for doc, text, train in zip(batch["id"], batch["text"], batch["learn"]):
            if not ids:
                words = defaultdict(count().__next__)
                words[END_KEY], words[START_KEY]
            found = (text or b"").lower().split()
            tokens.append(np.fromiter(map(words.__getitem__, [START_KEY, *found, END_KEY]), np.int32, len(found) + 2))
            ids.append(doc)
            learn.append(bool(train))
            ends.append((ends[-1] if ends else 0) + len(tokens[-1]))
            if ends[-1] >= BLOCK_TOKENS:
                yield block()
                ids, learn, ends, tokens = [], [], [], []
    if ids:
        yield block()


class _Ngrams:
    """The distinct n-grams of a block, by order, with their places in its texts."""

    def __init__(self, tokens: np.ndarray, ends: np.ndarray, words: np.ndarray, order: int):
        starts = np.concatenate(([0], ends[:-1]))
        depth = np.arange(len(tokens)) - np.repeat(starts, ends - starts)
        hashed = words[tokens]
        self.keys, self.at, self.first = [], [], []
        for k in range(order):
            if k:  # the n-gram that ended one word earlier, with this word
                longer = np.zeros_like(hashed)
                longer[1:] = (hashed[:-1] ^ (hashed[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
                longer += words[tokens] + np.uint64(k)
                hashed = longer ^ (longer >> np.uint64(32))
            places = np.flatnonzero(depth >= k)
            keys, first, inverse = np.unique(hashed[places] >> np.uint64(64 - KEY_BITS), return_index=True, return_inverse=True)
            at = np.full(len(tokens), -1, np.int64)
            at[places] = inverse
            self.keys.append(keys)
            self.first.append(places[first])
            self.at.append(at)


def _read_block(row, order: int) -> tuple[np.ndarray, np.ndarray, _Ngrams]:
    tokens, ends = _unpack(row.tokens, "i4"), _unpack(row.ends, "i8")
    return tokens, ends, _Ngrams(tokens, ends, np.frombuffer(row.words, np.uint64), order)


def _ngram_counts(blocks: DataFrame, order: int, buckets: int) -> DataFrame:
    """For each block and order, the corpus counts of the block's n-grams in the order of their hashes.

    n-grams are dealt to buckets by hash after each block has counted its own,
    so a frequent n-gram is one entry for each block and not a hot key.
    Returns (block, n, bucket, counts, types); types, the number of distinct
    n-grams that occur in the texts learned from, is set once for each bucket.
    """
    limits = np.array([(i << KEY_BITS) // buckets for i in range(1, buckets)], np.uint64)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tokens, ends, ngrams = _read_block(row, order)
                learn = np.repeat(_unpack(row.learn, "i1"), np.diff(ends, prepend=0))
                for n, (keys, at) in enumerate(zip(ngrams.keys, ngrams.at), 1):
                    counts = np.bincount(at[at >= 0], weights=learn[at >= 0], minlength=len(keys)).astype(np.int64)
                    cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
                    rows = [
                        (row.block, n, i, _pack(np.diff(keys[s:e], prepend=np.uint64(0))), _pack(counts[s:e]))
                        for i, (s, e) in enumerate(zip(cuts, cuts[1:]))
                        if e > s
                    ]
                    yield pd.DataFrame(rows, columns=["block", "n", "bucket", "keys", "counts"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(_unpack(k, "u8"), dtype=np.uint64) for k in rows["keys"]]
        _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_unpack(c, "i8") for c in rows["counts"]])
        total = np.bincount(inverse, weights=counts).astype(np.int64)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        found = [_pack(part) for part in np.split(total[inverse], cuts)]
        types = [int(np.count_nonzero(total)), *[0] * (len(rows) - 1)]
        return rows[["block", "n", "bucket"]].assign(counts=found, types=types)

    asked = blocks.mapInPandas(ask, "block long, n int, bucket int, keys binary, counts binary")
    return asked.groupBy("n", "bucket").applyInPandas(answer, "block long, n int, bucket int, counts binary, types long")


class Automaton:
    """States are n-grams seen in training; reading a word follows its arc, or a failure arc to a shorter state.

    An arc from state h by word w weighs log10 P(w | h), where
    P(w | h) = (c(hw) + strength * P(w | h')) / (c(h) + strength) and h' is h
    without its first word. The failure arc from h to h' weighs
    log10(strength / (c(h) + strength)), so that an unseen hw costs exactly
    what the same formula gives for c(hw) = 0. At the root every word has an
    arc of add-one probability over the training words and one unknown word.
    """

    def __init__(self, tokens: np.ndarray, ngrams: _Ngrams, counts: list[np.ndarray], total: int, types: int, strength: float):
        order = len(counts)
        self.width = int(tokens.max()) + 1
        base = np.cumsum([1, *[len(c) for c in counts]])  # number of the first state of each order; 0 is the root
        sources, goals, weights = [], [], []
        self.fail, self.fail_weight = array("q", [0]), array("d", [0.0])  # arrays take a fraction of the memory of lists
        below = (counts[0] + 1) / (total + types + 1)
        for k, seen in enumerate(counts):
            first = ngrams.first[k]
            shorter = ngrams.at[k - 1][first] if k else np.zeros(len(first), np.int64)
            state = base[k - 1] + shorter if k else shorter  # the n-gram without its first word
            if k:
                context = ngrams.at[k - 1][first - 1]
                below = (seen + strength * below[shorter]) / (counts[k - 1][context] + strength)
            source = base[k - 1] + context if k else np.zeros(len(first), np.int64)
            goal = np.where(seen > 0, base[k] + np.arange(len(first)), 0) if k < order - 1 else state
            used = seen > 0 if k else np.ones(len(first), bool)
            sources.append((source * self.width + tokens[first])[used])
            goals.append(goal[used])
            weights.append(np.log10(below[used]))
            if k < order - 1:
                self.fail.frombytes(state.astype(np.int64).tobytes())
                self.fail_weight.frombytes(np.log10(strength / (seen + strength)).tobytes())
        self.arcs = dict(zip(np.concatenate(sources).tolist(), count()))
        self.goal = array("q", np.concatenate(goals).astype(np.int64).tobytes())
        self.weight = array("d", np.concatenate(weights).astype(np.float64).tobytes())
        at_start = self.arcs.get(START)
        self.start = self.goal[at_start] if at_start is not None else 0

    def score(self, words: list[int]) -> float:
        """The log10 probability of one text, end mark included."""
        arcs, goal, weight, fail, fail_weight, width = self.arcs, self.goal, self.weight, self.fail, self.fail_weight, self.width
        state, total = self.start, 0.0
        for word in words:
            arc = arcs.get(state * width + word)
            while arc is None:
                total += fail_weight[state]
                state = fail[state]
                arc = arcs.get(state * width + word)
            total += weight[arc]
            state = goal[arc]
        return total


def score_documents(docs: DataFrame, learn: Column, order: int = 2, strength: float = 20.0) -> DataFrame:
    """Learn an n-gram model from the rows where ``learn`` holds and score every text with it.

    Texts are lower-cased (A-Z) and split at ASCII white space; each ends with
    an end mark that counts as a token. A missing text is empty. Counts are
    exact, up to collisions of 56-bit hashes. A null ``learn`` is false.

    Returns doc_id, learned, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram log10 probability) and score
    (of the model), one row for each row of ``docs``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = stored(
        rows.mapInPandas(
            _blocks,
            f"block long, ids array<{kind}>, learn binary, ends binary, tokens binary, words binary, n_tokens long, n_learned long",
        ),
        "language_model_blocks",
    )
    tokens, total = blocks.agg(F.sum("n_tokens"), F.sum("n_learned")).first()
    total = total or 0
    counts = stored(_ngram_counts(blocks, order, math.ceil(((tokens or 0) + 1) / BUCKET_NGRAMS)), "language_model_counts")
    types = (counts.where("n = 1").agg(F.sum("types")).first()[0] or 0) - (total > 0)  # the start mark is no word

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples())
        tokens, ends, ngrams = _read_block(row, order)
        found = found.sort_values(["n", "bucket"])
        counts = [np.concatenate([_unpack(c, "i8") for c in found.loc[found["n"] == n, "counts"]]) if (found["n"] == n).any() else np.zeros(0, np.int64) for n in range(1, order + 1)]
        automaton = Automaton(tokens, ngrams, counts, total, types, strength)
        starts = np.concatenate(([0], ends[:-1]))
        known = counts[0][ngrams.at[0]]
        base = np.log10(known + 1) - math.log10(total + types + 1)
        marks = np.zeros(len(tokens), bool)
        marks[starts] = True
        known[marks], base[marks] = 0, 0
        return pd.DataFrame(
            {
                "doc_id": row.ids,
                "learned": _unpack(row.learn, "i1").astype(bool),
                "n_tokens": ends - starts - 1,
                "n_known": np.add.reduceat(known > 0, starts, dtype=np.int64),
                "train_tokens": total,
                "base_score": np.add.reduceat(base, starts),
                "score": [automaton.score(tokens[s + 1 : e].tolist()) for s, e in zip(starts.tolist(), ends.tolist())],
            }
        )

    together = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    return together.applyInPandas(
        score,
        f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def language_model_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them; the others tell how it does on unseen text."""
    docs = read(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_documents(docs, ~F.coalesce(held_out, F.lit(False)), order=3)
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
