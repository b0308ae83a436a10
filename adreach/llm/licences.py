"""Licence notices in documents, found through a positional index of rare words.

The index posts, for each licence template, where its rarest words stand. A
text is read only around places that hold several of these words in the order
of the template; there the whole template and its mandatory phrases are checked.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.storage import read

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Licence tags in source files, by the start of the identifier that follows "SPDX-License-Identifier:".
TAGS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "AGPL-3.0": "agpl-3",
    "MPL-2.0": "mpl-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "ISC": "isc",
    "CC0-1.0": "cc0",
    "CC-BY-4.0": "cc-by",
    "CC-BY-SA-4.0": "cc-by-sa",
    "CC-BY-NC-4.0": "cc-by-nc",
    "Unlicense": "unlicense",
}
#: Licences of the GNU family: label, name and version.
GNU = (
    ("gpl-2", "GNU General Public License", "version 2"),
    ("gpl-3", "GNU General Public License", "version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "version 3"),
    ("agpl-3", "GNU Affero General Public License", "version 3"),
)
#: How the GNU licences are referred to: in a sentence, at the top of source files, and by the head of the licence itself.
GNU_NOTICES = (
    "This work is licensed under the {name}, {version}.",
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
    "Software Foundation, either {version} of the License, or (at your option) any later version",
    "{name} {version} Copyright (C) Free Software Foundation, Inc.",
)
#: Other notices as they are published: label, text, and the phrases that a text must hold to count.
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "free of charge", "deal in the software without restriction"),
    ),
    (
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License.",
        ("apache license version 2", "in compliance with the license"),
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("redistribution and use", "source and binary forms", "following conditions are met"),
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "this permission notice appear in all copies"),
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license v 2",),
    ),
    ("mpl-2", "Mozilla Public License Version 2.0", ("mozilla public license version 2",)),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    (
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution ShareAlike license.",
        ("creative commons", "attribution sharealike"),
    ),
)
#: Words that make another licence of the one they are put into, so no phrase may hold them unless it names them.
TURNING = frozenset(b"lesser library affero noncommercial not no".split())
LEAST = 0.8  # share of a notice's words that a text must hold in order
ROOM = 2  # words that may be put in between two neighbours of a mandatory phrase
AGREE = 3  # posted words that must stand in order, besides those that a text may lack
#: ASCII letters in lower case and digits; all others of ASCII as spaces.
ALNUM = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain_words(text: bytes | str | None) -> list[bytes]:
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(ALNUM).split()


class Template(NamedTuple):
    """Words that stand for a licence: one phrase, or a notice with its mandatory phrases (``keys``)."""

    label: str
    words: list[bytes]
    keys: tuple[list[bytes], ...] = ()
    base: bool = False

    @property
    def step(self) -> int:
        """A notice is sought in stretches of four steps, one step apart: any of up to 1.5 times its length is whole in one."""
        return (len(self.words) + 1) // 2

    @property
    def lacking(self) -> int:
        """How many words of the template a text may lack."""
        return len(self.words) - math.ceil(LEAST * len(self.words)) if self.keys else 0


def usual_templates() -> list[Template]:
    """The phrases, tags and notices above."""
    found = [Template(label, plain_words(phrase), base=True) for phrase, label in PHRASES.items()]
    found += [Template(label, plain_words(f"SPDX License Identifier {tag}")) for tag, label in TAGS.items()]
    notices = [
        (label, notice.format(name=name, version=version), (name, version)) for label, name, version in GNU for notice in GNU_NOTICES
    ]
    return found + [Template(label, plain_words(text), tuple(map(plain_words, keys))) for label, text, keys in (*notices, *NOTICES)]


def holds_phrase(words: list[bytes], phrase: list[bytes]) -> bool:
    """Whether the words of a phrase follow each other with at most ROOM others, none of them TURNING, in between."""
    ends = [i for i, w in enumerate(words) if w == phrase[0]]
    for word in phrase[1:]:
        ends = {
            j
            for i in ends
            for j in range(i + 1, min(i + 2 + ROOM, len(words)))
            if words[j] == word and TURNING.isdisjoint(words[i + 1 : j])
        }
    return bool(ends)


def share_in_order(words: list[bytes], template: list[bytes]) -> float:
    """Share of a template's words that ``words`` holds in the same order, whatever stands between them."""
    places: dict[bytes, int] = defaultdict(int)
    for i, w in enumerate(template):
        places[w] |= 1 << i
    # Longest common subsequence: each zero bit is one more word in common.
    full = state = (1 << len(template)) - 1
    for word in words:
        if same := state & places.get(word, 0):
            state = (state + same | state - same) & full
    return (len(template) - state.bit_count()) / len(template)


def notice_share(part: list[bytes], template: Template) -> float:
    """How much of a notice a stretch of text holds, or 0 if that is too little or a mandatory phrase is missing."""
    share = share_in_order(part, template.words)
    return share if share >= LEAST and all(holds_phrase(part, key) for key in template.keys) else 0.0


class Index:
    """Postings from the rarest words of each template to their places in it.

    A text that may lack m words of a template still holds all but m of any
    words posted for it. With m + AGREE postings, at least AGREE of them thus
    stand in every match, in order, and no match is missed.
    """

    def __init__(self, templates: list[Template], rarity: dict[bytes, float]):
        self.templates = templates
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for t, template in enumerate(templates):
            rarest = sorted(range(len(template.words)), key=lambda i: (-rarity.get(template.words[i], math.inf), i))
            posted = rarest[: template.lacking + AGREE]
            self.needed.append(len(posted) - template.lacking)
            for at in sorted(posted, reverse=True):
                self.postings[template.words[at]].append((t, at))

    def matches(self, words: list[bytes]) -> Iterator[tuple[Template, int, float]]:
        """Each (template, first word, score) in a text; for notices, the first word is that of the stretch searched."""
        rare = self.postings.keys() & set(words)
        held = Counter(t for w in rare for t, _ in self.postings[w])
        near = {t for t, n in held.items() if n >= self.needed[t]}
        if not near:
            return
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by template: place in the text, place in the template
        for i, w in enumerate(words):
            if w in rare:
                for t, at in self.postings[w]:
                    if t in near:
                        hits[t].append((i, at))
        for t, places in hits.items():
            yield from (self._notices if self.templates[t].keys else self._phrases)(t, places, words)

    def _phrases(self, t: int, places: list[tuple[int, int]], words: list[bytes]) -> Iterator[tuple[Template, int, float]]:
        """Where all posted words agree on one start, and the rest of the phrase is there as well."""
        template = self.templates[t]
        agreeing = Counter(i - at for i, at in places)
        for start, n in agreeing.items():
            if n == self.needed[t] and words[start : start + len(template.words)] == template.words:
                yield template, start, 1.0

    def _notices(self, t: int, places: list[tuple[int, int]], words: list[bytes]) -> Iterator[tuple[Template, int, float]]:
        """Stretches that hold enough posted words in the order of the notice, and then the notice itself."""
        template, step = self.templates[t], self.templates[t].step
        stretches: dict[int, list[int]] = defaultdict(list)
        for i, at in places:
            for k in range(max(i // step - 3, 0), i // step + 1):
                stretches[k].append(at)
        for k, found in stretches.items():
            ordered: list[int] = []  # the least last place of a chain in order, by the chain's length
            for at in found:
                cut = bisect_left(ordered, at)
                ordered[cut : cut + 1] = [at]
            if len(ordered) >= self.needed[t] and (share := notice_share(words[k * step : (k + 4) * step], template)):
                yield template, k * step, share


def word_rarity(docs: DataFrame, words: set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency (natural logarithm) of the given words over all documents.

    Each batch of texts sends one count for each word, so what reaches the
    driver is bounded by the templates' vocabulary.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                found.update(words.intersection(plain_words(text)))
                size += 1
        yield pd.DataFrame([(w, n) for w, n in found.items()] + [(b"", size)], columns=["word", "n"])

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(tally, "word binary, n long")
    n = {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = n.pop(b"", 0)
    return {w: math.log((total + 1) / (c + 1)) for w, c in n.items()}


def scan_licences(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """Report the licence phrases, tags and notices in every text.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case; a missing text has none. A notice counts where a text holds LEAST of
    its words in order and all its mandatory phrases, with up to half as many
    other words put in. Each row of ``docs`` gives one row: doc_id, n_words,
    n_base (places of the base phrases), first_word and last_word (smallest and
    largest start of these, else null), base_labels, labels (with those of tags
    and notices; sorted and comma-joined) and score, the best match from 0 to 1.
    """
    templates = usual_templates() if templates is None else templates
    index = Index(templates, word_rarity(docs, {w for t in templates for w in t.words}))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = plain_words(text)
                found = list(index.matches(words))
                places = [start for t, start, _ in found if t.base]
                ends = (min(places), max(places)) if places else (None, None)
                base, labels = ({t.label for t, *_ in found if t.base or every} for every in (False, True))
                score = max((score for *_, score in found), default=0.0)
                rows.append((len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score))
            yield pd.DataFrame(rows, columns=names).astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", run(F.col("text").cast("binary")).alias("_found")).select("doc_id", "_found.*")


def licence_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licences(read(spark, source_dir, "documents"))
