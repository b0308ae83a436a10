"""Text measures and fertility bands against plain counting."""

import math
import os
import random
from collections import Counter

import pytest
import sentencepiece

from adreach.llm import fertility

SCHEMA = "doc_id long, text string, lang string, kept string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], fertility.VOCABULARY)


def plain(text, processor):
    text = text or ""
    words = [w for w in text.translate(str.maketrans("\t\n\r\x0b\x0c", "     ")).split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\r\x0b\x0c"):
            repeated += line in seen
            seen.add(line)
    tokens = [t for w in words for t in processor.encode(w)]
    shares = [c / len(tokens) for c in Counter(tokens).values()]
    chars = sum(map(len, words))
    more = (chars / len(tokens), sum(map(processor.is_byte, tokens)) / len(tokens), -sum(s * math.log2(s) for s in shares)) if tokens else (None,) * 3
    return (len(words), chars, sum(text.count(c) for c in "#*$%&|<>"), repeated, len(inside), len(tokens), *more)


def test_measures_and_verdicts(spark):
    rng = random.Random(2)
    words = "the river runs slowly past old houses and bridges where people meet each evening to talk about work".split()
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(60)]
    odd = [None, "", "a\nb\na\n\n a\n", "x y z x y z q", "日本語 😀 ⿰⿱   é", "||| <b> && 5%\r\n||| <b> && 5%\r\n", "word " * 3000]
    strange = " ".join(chr(0x2FF0 + rng.randrange(12)) * 4 for _ in range(80))
    rows = [(i, t, "en", "x") for i, t in enumerate([*texts, *odd, strange])] + [(900, texts[0], None, None)]
    model = open(MODEL, "rb").read()
    found = {r.doc_id: r for r in fertility.quality_rules(spark.createDataFrame(rows, SCHEMA), model).collect()}
    processor = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for i, text, _, _ in rows:
        r = found[i]
        want = plain(text, processor)
        assert tuple(r)[2:11] == pytest.approx(want), text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert all(found[i].kept != found[i].base_failed for i in range(60))
    assert not any(found[i].kept for i in range(60, 68))
    assert found[67].byte_share > 0.5 and not found[67].base_failed
    assert found[900].kept == found[0].kept


def test_small_languages_are_checked(spark):
    rng = random.Random(3)
    english = "the river runs slowly past old houses and bridges where people meet each evening to talk about work".split()
    italian = "il fiume scorre lento accanto alle vecchie case e ai ponti dove la gente si incontra ogni sera per parlare".split()
    texts = [(" ".join(rng.choices(english, k=200)), "en") for _ in range(40)]
    texts += [(" ".join(rng.choices(italian, k=200)), "it") for _ in range(3)]
    # Made-up texts without meaning: letters that the vocabulary only spells in bytes, and signs.
    texts += [(" ".join("".join(rng.choices("ꞀꞂꞄꞆꞘꞚꞜꞞ", k=5)) for _ in range(80)), lang) for lang in ("it", "xx")]
    texts += [(" ".join(chr(0x2FF0 + rng.randrange(12)) * 4 for _ in range(80)), "yy")]
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate(texts)]
    found = {r.doc_id: r for r in fertility.quality_rules(spark.createDataFrame(rows, SCHEMA), open(MODEL, "rb").read()).collect()}
    assert not any(r.base_failed for r in found.values())
    assert [found[i].kept for i in range(46)] == [True] * 43 + [False] * 3


def test_empty_table(spark):
    assert fertility.quality_rules(spark.createDataFrame([], SCHEMA), open(MODEL, "rb").read()).count() == 0
