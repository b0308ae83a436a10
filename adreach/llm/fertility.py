"""Quality rules on how well a public tokeniser's vocabulary fits a text."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.storage import read, stored

VOCABULARY = "piece_bpe_32k.model"
CACHED_WORDS = 1_000_000  # words whose pieces a task remembers before it starts anew
SYMBOLS = b"#*$%&|<>"
NOT_COUNTED = bytes(range(0x80, 0xC0)) + b" \t\n\r\x0b\x0c"  # UTF-8 continuation bytes, and white space
LATIN = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ("chars_per_token", "byte_share", "entropy")
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double, script string"
)


class _Pieces:
    """Vocabulary pieces of words, remembered from text to text."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(size)])
        self.clear()

    def clear(self) -> None:
        self.numbers = defaultdict(count().__next__)
        self.start, self.size, self.pieces = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def learn(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Number the words of some texts and look up the pieces of those not seen before."""
        if len(self.numbers) > CACHED_WORDS:
            self.clear()
        known = len(self.numbers)
        numbered = [np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)) for words in texts]
        new = [w.decode("utf-8", "replace") for w in list(self.numbers)[known:]]
        if new:
            found = self.processor.encode(new, num_threads=1)
            size = np.fromiter(map(len, found), np.int64, len(found))
            start = len(self.pieces) + np.cumsum(size) - size
            self.start, self.size = np.concatenate([self.start, start]), np.concatenate([self.size, size])
            flat = np.fromiter((p for word in found for p in word), np.int32, int(size.sum()))
            self.pieces = np.concatenate([self.pieces, flat])
        return numbered

    def of(self, words: np.ndarray) -> np.ndarray:
        size = self.size[words]
        ahead = np.cumsum(size) - size
        return self.pieces[np.repeat(self.start[words] - ahead, size) + np.arange(size.sum())]


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(words) < 4:
        return 0
    _, words = np.unique(words, return_inverse=True)
    size = int(words.max()) + 1
    _, pairs = np.unique(words[:-1] * size + words[1:], return_inverse=True)
    _, at, times = np.unique(pairs[:-1] * size + words[2:], return_inverse=True, return_counts=True)
    twice = times[at] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(twice)] |= twice
    return int(inside.sum())


def _repeated_lines(text: bytes) -> int:
    return sum(n - 1 for line, n in Counter(text.split(b"\n")).items() if n > 1 and line.strip())


@lru_cache(100_000)
def _script_of(letter: str) -> str:
    """First word of a letter's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(letter, "").split(" ")[0]


def _script(text: bytes) -> str:
    """The script of most letters, or an empty text."""
    if 2 * (len(text) - len(text.translate(None, LATIN))) > len(text.translate(None, NOT_COUNTED)):
        return "LATIN"
    times: Counter = Counter()
    for c, n in Counter(text.decode("utf-8", "replace")).items():
        if c.isalpha():
            times[_script_of(c)] += n
    return max(sorted(times), key=times.__getitem__, default="")


def measure(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add the struct ``m`` of text measures to ``docs``.

    ``vocabulary`` is the content of a SentencePiece model file with byte
    fallback. Words are split at ASCII white space; each is tokenised as the
    vocabulary does inside a sentence. chars_per_token counts code points in
    words, byte_share is the part of tokens that stand for single bytes, and
    entropy is that of the text's tokens in bits. A text without words, or a
    missing one, has zero counts and null for these three. script is that of
    most letters.
    """

    @F.pandas_udf(MEASURES)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = _Pieces(vocabulary)
        for batch in batches:
            rows = []
            for i in range(0, len(batch), 256):
                texts = [t or b"" for t in batch.iloc[i : i + 256]]
                for text, words in zip(texts, pieces.learn([t.split() for t in texts])):
                    rows.append(_measures(text, words, pieces))
            yield pd.DataFrame(rows, columns=[m.split()[0] for m in MEASURES.split(", ")])

    return docs.withColumn("m", run(F.col("text").cast("binary")))


def _measures(text: bytes, words: np.ndarray, pieces: _Pieces) -> tuple:
    chars = len(text.translate(None, NOT_COUNTED))
    counts = (len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), _repeated_lines(text), _repeated_words(words))
    tokens = pieces.of(words)
    if not len(tokens):
        return *counts, 0, None, None, None, ""
    times = np.bincount(tokens)
    share = times[times > 0] / len(tokens)
    entropy = float(-(share * np.log2(share)).sum())
    return *counts, len(tokens), chars / len(tokens), float(pieces.is_byte[tokens].mean()), entropy, _script(text)


def quality_rules(
    docs: DataFrame, vocabulary: bytes, language: str = "lang", min_words: int = 50, width: float = 4.0, min_docs: int = 20
) -> DataFrame:
    """Reject short and repetitive texts, and those whose fertility is far from that of their language.

    base_failed marks texts of under ``min_words`` words, or with over half of
    their words in repeated three-word windows. For every value of the column
    ``language`` the rest of the corpus sets a band for each tokeniser
    measure: ``width`` interquartile ranges below the first and above the
    third quartile, with a least range of 0.01. A text outside a band is not
    kept. A missing language is one of its own.

    Where a language has fewer than ``min_docs`` such texts, each of its texts
    is held against the bands of all texts in its script, and where these are
    too few as well, against those of the whole corpus. As languages differ
    more than the texts of one, such a band's least range is a tenth of the
    third quartile, or 0.05 if that is more.

    Returns doc_id, the language column, the measures, base_failed and kept.
    """
    measures = measure(docs, vocabulary).select("doc_id", F.col(language).cast("string").alias("_language"), "m.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = stored(measures.withColumn("base_failed", failed), "text_measures")
    quartiles = F.struct(*[F.percentile_approx(f, [0.25, 0.75]).alias(f) for f in FEATURES])
    good = measures.where("not base_failed")
    own = good.groupBy("_language").agg(F.count("*").alias("docs"), quartiles.alias("q")).alias("own")
    alike = good.groupBy("script").agg(F.count("*").alias("docs"), quartiles.alias("q")).alias("alike")
    everything = good.agg(quartiles.alias("q")).alias("everything")
    checked = measures.alias("a").join(own, F.col("a._language").eqNullSafe(F.col("own._language")), "left")
    # There are few scripts, and most rows share one: a join by shuffle would bring these into one task.
    checked = checked.join(F.broadcast(alike), F.col("a.script") == F.col("alike.script"), "left").crossJoin(F.broadcast(everything))

    known = F.coalesce(F.col("own.docs"), F.lit(0)) >= min_docs
    band = F.when(known, F.col("own.q")).when(F.col("alike.docs") >= min_docs, F.col("alike.q")).otherwise(F.col("everything.q"))
    within = F.lit(True)
    for f in FEATURES:
        low, high = F.get(band[f], F.lit(0)), F.get(band[f], F.lit(1))
        least = F.when(known, 0.01).otherwise(F.greatest(high / 10, F.lit(0.05)))
        reach = width * F.greatest(high - low, least)
        within &= F.col(f"a.{f}").between(low - reach, high + reach)
    kept = ~F.col("a.base_failed") & within
    return checked.select("a.*", kept.alias("kept")).drop("script").withColumnRenamed("_language", language)


def tokenizer_quality_job(spark: SparkSession, source_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Quality verdict for every document; the vocabulary file defaults to one in the folder TOKENIZER_DIR names."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        vocabulary = file.read()
    return quality_rules(read(spark, source_dir, "documents"), vocabulary)
