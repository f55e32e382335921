"""License scans against a plain loop over words and blocks."""

import re

import pytest

from packlens.llm.licenses import PHRASES, TELLING, TEMPLATES, enough_left, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(text):
    words = WORD.findall((text or "").translate(lower))
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        starts += at
        base |= {label} if at else set()
    found, share = set(), 0.0
    sentences = re.split(r"(?:\r\n|\n|\r(?!\n))[ \t]*[\n\r]\s*|(?<=[.!?;])(?<!\b[vV]\.)\s+", text or "")
    for block in [*sentences, *(line for s in sentences for line in re.split(r"[\n\r]+", s))]:
        held = set(WORD.findall(block.translate(lower)))
        for label, template in [(label, t) for label, several in TEMPLATES.items() for t in several]:
            t = set(WORD.findall(template.translate(lower)))
            if len(held & t) >= 0.8 * len(t) and t & set(TELLING) <= held:
                found.add(label)
                share = max(share, len(held & t) / len(t))
    found = {a for a in found if not any(b.startswith(f"{a}-") for b in found)}
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | found)), 1.0 if starts else share)


def test_scan_matches_plain_loop(spark):
    # Made-up texts around real notices.
    texts = [
        None, "", " .,;", "x", "CC BY cc-by CC  BY", "Kelvin K cc byé", "all rights\nreserved. All Rights Reserved",
        "Licensed under the Apache License, Version 2.0.", "foo bar\nunder Apache License version 2.0 licensed to all\nbar",
        "GNU General Public License", "license public general", "apache 2 0 license", "general public license " * 3000,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of software. The end",
        "Permission is hereby granted. free of charge. to any person; obtaining a copy of this software",
    ]
    rows = [(i % 13, t, "c") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = sorted((tuple(r) for r in scan_licenses(df).collect()), key=str)
    assert got == sorted(((d, *expected(t)) for d, t, _ in rows), key=str)


def test_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_short_notices(spark):
    # Made-up texts around usual notices.
    notices = {
        "Released under the MIT License.": "mit", "SPDX-License-Identifier: MIT": "mit", "It is available under the MIT license": "mit",
        "Released under the 3-clause BSD License.": "bsd", "// SPDX-License-Identifier: BSD-2-Clause": "bsd",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "bsd",
        "Released under the Apache License 2.0": "apache-2.0", "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "apache", "Released under the Apache License.": "apache",
        "Released under the Mozilla Public License, version 2.0": "mpl-2.0", "Distributed under the MPL 2.0.": "mpl-2.0",
        "Released under the Mozilla Public License.": "mpl", "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "Licensed under the Eclipse License, Version 2.0": "", "Released under the license of the town": "",
    }
    texts = [f"Some words before. {n}\nand after" for n in notices]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(df).collect()}
    assert {n: got[i].labels for i, n in enumerate(notices)} == notices
    assert got[0].score == 1.0 and [got[i].score for i in (14, 15)] == [0, 0]
    assert all(got[i].score == pytest.approx(expected(t)[-1]) for i, t in enumerate(texts))


def test_wrapped_notices(spark):
    # Made-up texts around usual notices.
    bsd = ["Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that"]
    texts = {
        "\n".join(bsd): "bsd", "\r\n".join(bsd): "bsd", "\n".join(f" * {line}" for line in bsd): "bsd", "\n\n".join(bsd): "", "\r\n\r\n".join(bsd): "",
        "Permission is hereby granted, free\nof charge, to any person obtaining\na copy of this software": "mit",
        "Released under the Mozilla Public License, v. 2.0.": "mpl-2.0", "no stop\nReleased under the MIT License\nno stop": "mit",
    }
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {t: got[i].labels for i, t in enumerate(texts)} == texts
    assert all(got[i].n_words == expected(t)[0] and got[i].score == pytest.approx(expected(t)[-1]) for i, t in enumerate(texts))


def test_blocks_need_enough_words_after_the_first_shared_one(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"], at, 3) for at in range(4)], "held array<string>, at int, need int")
    assert [r.at for r in df.where(enough_left("held", "at")).collect()] == [0, 1]
