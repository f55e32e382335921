"""Token trees: after any edits, totals equal a full count of the new text."""

import os
import random

from packlens.llm.token_trees import TokenTree, apply_edits, count_tokens
from packlens.llm.tokens import word_tokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_edits_keep_counts_exact():
    tok, rng = word_tokenizer(PATH), random.Random(4)
    count = lambda t: len(tok.tokenizer.encode(t, add_special_tokens=False).ids)
    for text in ["", "x", " ", "word " * 900, "".join(rng.choice("ab é.,'s\n") for _ in range(5000)), "a" * 3000]:
        tree = TokenTree.build(text, tok)
        for _ in range(25):
            start = rng.randrange(len(text) + 2)
            stop, new = start + rng.choice([0, 1, 7, 900]), rng.choice(["", "x", " ", "new words, ", "long " * 700])
            expected = text[: min(start, len(text))] + new + text[min(stop, len(text)) :]
            text, _ = tree.edit(text, start, stop, new, tok)
            assert text == expected and tree.total == count(text) and tree.chars[1] == len(text)


def test_table_of_edits(spark):
    rows = [(1, "some words " * 500, [(5000, 5004, "x"), (0, 4, None)], 7), (2, None, None, 7), (3, "", [(4, 9, "a b")], 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,stop:int,text:string>>, n_tokens int")
    got = {r.doc_id: r for r in apply_edits(count_tokens(df, PATH), PATH).collect()}
    assert got[1].n_recoded < 1500 and got[1].text.startswith(" words some")
    assert got[1].n_tokens == len(word_tokenizer(PATH).encode([got[1].text])[0]) // 4
    assert (got[2].text, got[2].n_tokens, got[3].text, got[3].n_tokens) == (None, 0, "a b", 2)
