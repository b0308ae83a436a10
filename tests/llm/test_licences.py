"""The index of rare licence words against a search at every place, and notices as they are published."""

import random

from adreach.llm import licences

SCHEMA = "doc_id long, text string, labels string, score string"


def plain_scan(text):
    """Every phrase at every place and every notice in every stretch, without an index."""
    words, base, labels, score = licences.plain_words(text), [], set(), 0.0
    for t in licences.usual_templates():
        if t.keys:
            best = max((licences.notice_share(words[i : i + 4 * t.step], t) for i in range(0, len(words), t.step)), default=0.0)
        else:
            starts = [i for i in range(len(words)) if words[i : i + len(t.words)] == t.words]
            base += [(i, t.label) for i in starts if t.base]
            best = float(bool(starts))
        labels |= {t.label} if best else set()
        score = max(score, best)
    places = [i for i, _ in base]
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(base), *ends, ",".join(sorted({x for _, x in base})), ",".join(sorted(labels)), score


def test_index_misses_nothing(spark):
    rng = random.Random(6)
    some = "under the MIT license Apache version 2 cc by nc SPDX identifier".split()
    texts = [" ".join(rng.choices(some, k=rng.choice([3, 30, 400]))) for _ in range(60)]
    notices = [" ".join(w.decode() for w in t.words) for t in licences.usual_templates()]
    for notice in notices * 6:  # words left out, put in, and swapped
        words = notice.split()
        for _ in range(rng.randint(0, len(words) // 4)):
            i = rng.randrange(len(words))
            words[i : i + 1] = rng.choice([[], [words[i], "any"], [words[i], "lesser"], [rng.choice(words)]])
        texts.append("x " * rng.randint(0, 60) + " ".join(words) + " y" * rng.randint(0, 9))
    texts += [None, "", "under the mit licenses", "é UNDER-THE\nMIT LICENSE", "word " * 200_000 + notices[0], " ".join(notices * 3)]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, texts[0], None, None)]
    found = licences.scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:] == plain_scan(texts[r.doc_id or 0]), texts[r.doc_id or 0]


def test_published_notices(spark):
    gpl = """
     *  This file is part of Tool.  Tool is free software: you can redistribute it and/or modify
     *  it under the terms of the GNU General Public License as published by
     *  the Free Software Foundation, either version 3 of the License, or
     *  (at your option) any later version."""
    mit = """Copyright (c) 2020 A. Author

        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"""
    lesser = gpl.replace("GNU General", "GNU Lesser General")
    texts = [
        (mit, "mit"),
        (mit.replace("of charge", "of any charge").replace("obtaining", "or any other body lawfully obtaining"), "mit"),
        (
            """# Licensed under the Apache License, Version 2.0 (the "License");
            # you may not use this file except in compliance with the License.
            # You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
            "apache-2",
        ),
        (gpl, "gpl-3"),
        (gpl.replace("version 3", "version 2"), "gpl-2"),
        (lesser, "lgpl-3"),
        (lesser.replace("version 3", "version 2.1"), "lgpl-2.1"),
        (gpl.replace("GNU General", "GNU Affero General"), "agpl-3"),
        (
            """GNU GENERAL PUBLIC LICENSE
            Version 3, 29 June 2007
            Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>""",
            "gpl-3",
        ),
        (
            """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
            granted, provided that the above copyright notice and this permission notice appear in all copies.""",
            "isc",
        ),
        (
            """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
            distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
            "mpl-2",
        ),
        ("// SPDX-License-Identifier: GPL-2.0-only\nint x;", "gpl-2"),
        ("/* SPDX-License-Identifier: BSD-3-Clause */", "bsd"),
        ("The general public paid a license fee for version 3 of the software, free of charge.", ""),
    ]
    rows = [(i, f"first words {t} last words", None, None) for i, (t, _) in enumerate(texts)]
    found = {r.doc_id: r.labels for r in licences.scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] for i in range(len(rows))] == [label for _, label in texts]


def test_empty_table(spark):
    assert licences.scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0
