"""Packing: an exact round trip of ids, gapless sequences, and few of them."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from packlens.llm import packing
from packlens.llm.packing import pack_documents, plan_sequences
from packlens.llm.tokens import word_tokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = ["", None, " \n", "a.b. ...c, d,. \n,", "<|START a. <|ENDOFTEXT|>, x", "it's 'so <|endoftext|>x", "x\x85y\x1cz\xa0q w",
       "İstanbul ½ ①２ ﻿a", "á e ́x ΑΣ. Σ", "don'tI'LL, xé. y,"]


def test_ids_equal_the_plain_tokenizer():
    plain = Tokenizer.from_file(PATH)
    for text, ids in zip(ODD, word_tokenizer(PATH).encode(ODD)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_pieces_round_trip(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-i - 1, t) for i, t in enumerate(ODD)] + [(-50, "word " * 9000), (-50, "word " * 9000)], docs.schema)
    rows = pack_documents(docs.union(odd), PATH).collect()
    plain = Tokenizer.from_file(PATH)
    per_doc, per_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        per_doc[r.doc_id].append(r)
        per_sequence[r.sequence_id].append(r)
    for d, text in [tuple(r) for r in docs.union(odd).collect()]:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        cuts = [(i, lo, len(ids[lo : lo + 4096]), zlib.crc32(ids[lo : lo + 4096].tobytes())) for i, lo in enumerate(range(0, len(ids), 4096))]
        got = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in per_doc[d])
        assert got == sorted(cuts * (2 if d == -50 else 1))
    for parts in per_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    least = -(-sum(r.length for r in rows) // 4096)
    assert len(per_sequence) <= 1.02 * least + 1


def test_plan_places_every_length(monkeypatch):
    rng = np.random.default_rng(1)
    have = np.bincount(np.minimum(4096, rng.lognormal(6.5, 1.1, 200_000).astype(int) + 1), minlength=4097)
    have[1000] += 70_000
    plan = plan_sequences(have)
    used = np.zeros(4097, dtype=int)
    for pattern, n in plan:
        assert sum(pattern) <= 4096
        np.add.at(used, list(pattern), n)
    assert (used == have).all()
    monkeypatch.setattr(packing, "PATTERNS_PER_LENGTH", 0)
    best_fit = sum(n for _, n in plan_sequences(have))
    assert sum(n for _, n in plan) <= 1.001 * best_fit <= 1.01 * (have @ np.arange(4097)) / 4096


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
