"""License scans: fixed phrases, and an exact set-similarity join of text blocks with notice templates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.session import stage

# Phrases that carry a label wherever their words stand next to each other.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def _short(name: str) -> tuple[str, ...]:
    return tuple(f"{verb} under the {name}" for verb in ("Licensed", "Released", "Distributed"))


# Common notices by the label that they carry: opening sentences of license texts, and short notices.
TEMPLATES = {
    "apache": _short("Apache License"),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0", *_short("Apache License 2.0"), "SPDX-License-Identifier: Apache-2.0"),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        *_short("BSD License"), "SPDX-License-Identifier: BSD-3-Clause"),
    "cc-by-sa": ("This work is licensed under a Creative Commons Attribution ShareAlike License",),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        *_short("MIT License"), "SPDX-License-Identifier: MIT"),
    "mpl": (*_short("Mozilla Public License"), *_short("MPL")),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        *_short("Mozilla Public License 2.0"), *_short("MPL 2.0"), "SPDX-License-Identifier: MPL-2.0"),
}
# Words that tell one license from another: a block must hold all of these that its template has.
TELLING = ("2", "apache", "bsd", "mit", "mozilla", "mpl")

# Everything below 128 but digits and letters separates words; A-Z are lower-cased first.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A sentence runs across single line breaks; it ends at a blank line or a stop, but not in "v. 2.0".
SENTENCE_ENDS = r"(?:\r\n|\n|\r(?!\n))[ \t]*[\n\r]\s*|(?<=[.!?;])(?<!\b[vV]\.)\s+"
LINE_ENDS = r"[\n\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text):
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), "")


def _strings(values: list[str]):
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _once(df: DataFrame, *named) -> DataFrame:
    """Adds columns through a one-element generator, so that later steps read them instead of computing them anew."""
    return df.select("*", F.inline(F.array(F.struct(*named))))


def _phrase_starts(phrase: str):
    words = phrase.split()
    here = " and ".join(f"words[i + {k}] = '{w}'" for k, w in enumerate(words))
    found = F.expr(f"filter(sequence(0, size(words) - {len(words)}), i -> {here})")
    rare = F.array_contains("words", words[0]) & F.array_contains("words", words[-1])
    return F.when(rare & (F.size("words") >= len(words)), found).otherwise(F.array().cast("array<int>"))


def enough_left(held: str, at: str, need: str = "need") -> Column:
    """Whether a block's words, rarest first, are enough for a match that starts with the one at ``at``."""
    return F.size(held) - F.col(at) >= F.col(need)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, tuple[str, ...]] = TEMPLATES,
                  containment: float = 0.8) -> DataFrame:
    """Finds license phrases and notices in whole texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places
    where a phrase stands), ``first_word`` and ``last_word`` (their smallest and
    largest start, null without any), ``base_labels``, ``labels`` (the
    templates' too) and ``score``: 1 with a phrase, else the largest share of a
    found template's words within one block, else 0.  A null text is empty.

    Blocks are sentences, which may be wrapped over lines, and each of their
    lines, for notices without punctuation.

    A template is found in a block that holds at least ``containment`` of its
    distinct words, and all of them that tell licenses apart (``TELLING``).  A
    label gives way to one of its versions: ``apache`` to ``apache-2.0``.  Words outside all templates cannot count, so one pass over
    the texts keeps only each block's template words.  These are then joined:
    both sides' words are ordered by how many documents hold them, rarest first; a
    match must hold one of the template's first ``n - ceil(containment * n) + 1``
    (prefix), and the block must have enough words from its first shared one on
    (length and position).  The words of all templates are bounded by their texts.
    """
    spark = docs.sparkSession
    notices = [(label, t) for label, several in templates.items() for t in several]
    split = spark.range(1).select(F.array(*[_words(F.lit(t)) for _, t in notices])).first()[0]
    sets = [(label, sorted(set(words))) for (label, _), words in zip(notices, split)]
    vocabulary = sorted({w for _, words in sets for w in words})
    # The fewest words of a found template that has telling words, and of one that has none.
    needs = [(bool(set(words) & set(TELLING)), math.ceil(containment * len(words))) for _, words in sets]
    least_told, least = (min((n for told, n in needs if told is kind), default=len(vocabulary) + 1) for kind in (True, False))
    worth = lambda b: (F.size(b) >= least) | ((F.size(b) >= least_told) & F.arrays_overlap(b, _strings(list(TELLING))))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    lines_of = lambda sentence: F.transform(F.split(sentence, LINE_ENDS), _words)
    read = _once(read, F.transform(F.split("text", SENTENCE_ENDS), lines_of).alias("sentences")).drop("text")
    known = lambda line: F.array_intersect(line, _strings(vocabulary))
    read = _once(
        read, F.flatten(F.flatten("sentences")).alias("words"),
        F.transform("sentences", lambda lines: F.transform(lines, known)).alias("lines")).drop("sentences")
    wrapped = F.transform(F.filter("lines", lambda lines: F.size(lines) > 1), lambda lines: F.array_distinct(F.flatten(lines)))
    read = _once(read, F.concat(F.flatten("lines"), wrapped).alias("known")).drop("lines")
    read = _once(read, *[_phrase_starts(p).alias(f"at_{i}") for i, p in enumerate(phrases)])
    starts = F.concat(*[F.col(f"at_{i}") for i in range(len(phrases))])
    scanned = stage(
        read.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("bigint").alias("n_words"),
            starts.alias("starts"),
            F.array_compact(F.array(*[F.when(F.size(f"at_{i}") > 0, F.lit(v)) for i, v in enumerate(phrases.values())])).alias("base"),
            F.array_distinct(F.flatten("known")).alias("present"),
            F.filter("known", worth).alias("blocks")),
        "licenses")

    frequency = {r["word"]: r["count"] for r in scanned.select(F.explode("present").alias("word")).groupBy("word").count().collect()}
    prefixes = []
    for label, words in sets:
        words = sorted(words, key=lambda w: (frequency.get(w, 0), w))
        need, telling = math.ceil(containment * len(words)), [w for w in words if w in TELLING]
        prefixes += [(w, label, place, need, words, telling) for place, w in enumerate(words[: len(words) - need + 1])]
    index = spark.createDataFrame(
        prefixes, "word string, label string, place int, need int, template array<string>, telling array<string>")

    rarest_first = _strings(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))
    blocks = scanned.select("row", F.explode("blocks").alias("held")).withColumn("held", F.array_intersect(rarest_first, "held"))
    shared = F.size(F.array_intersect("held", "template"))
    matches = (
        blocks.select("*", F.posexplode("held").alias("at", "word"))
        .join(F.broadcast(index), "word")
        .where(enough_left("held", "at"))
        .where((shared >= F.col("need")) & (F.size(F.array_except("telling", "held")) == 0))
        .groupBy("row").agg(F.collect_set("label").alias("found"), F.max(shared / F.size("template")).alias("share"))
    )
    none = F.array().cast("array<string>")
    latest = F.filter("found", lambda a: ~F.exists("found", lambda b: F.startswith(b, F.concat(a, F.lit("-")))))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", F.size("starts").cast("bigint").alias("n_base"),
        F.array_min("starts").cast("bigint").alias("first_word"), F.array_max("starts").cast("bigint").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce(latest, none))).alias("labels"),
        F.when(F.size("starts") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
