"""Token ids of many texts, with each distinct word encoded once per process."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import cache
from itertools import islice

import numpy as np

REMEMBERED_WORDS = 600_000
# Splits off a full stop or comma that ends an ASCII word, as every word tokenizer does.
_STOP = re.compile(rb"(?<=[a-z])([.,])(?=[ \n])")


class WordTokenizer:
    """A tokenizer whose vocabulary never spans white space, as a map from words to ids.

    Such a tokenizer drops white space before it encodes, so a text's ids are
    its words' ids in order.  Words are split at ASCII white space; whatever
    else the tokenizer does happens within them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.mark_id, self.mark = min(special.items())
        self.special = re.compile("|".join(map(re.escape, special.values())).encode(), re.IGNORECASE)
        self.lowers = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        self.ids: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        split = [self._words((t or "").encode("utf-8", "surrogatepass")) for t in texts]
        out = []
        for words in split:
            try:
                out.append(b"".join(map(self.ids.__getitem__, words)))
            except KeyError:
                self._learn(words)
                out.append(b"".join(map(self.ids.__getitem__, words)))
        return out

    def _words(self, text: bytes) -> list[bytes]:
        if self.special.search(text):
            return text.split()
        return _STOP.sub(rb" \1", text.lower() if self.lowers else text).split()

    def _learn(self, words: list[bytes]) -> None:
        """Encodes new words in one call, with a special token between them as a mark."""
        if len(self.ids) > REMEMBERED_WORDS:
            # Frequent words turn up early, so the first half is the one worth keeping.
            self.ids = dict(islice(self.ids.items(), REMEMBERED_WORDS // 2))
        new = []
        model = self.tokenizer.model
        for w in set(words).difference(self.ids):
            if self.lowers and w.isalpha():  # ASCII letters only: one word, which needs no normalising
                self.ids[w] = np.array([t.id for t in model.tokenize(w.decode())], dtype="<u4").tobytes()
            else:
                new.append(w)
        plain = [w.decode("utf-8", "replace") for w in new]
        if any(map(self.special.search, new)):
            found = [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch(plain, add_special_tokens=False)]
        else:
            ids = np.array(self.tokenizer.encode(self.mark.join(["", *plain]), add_special_tokens=False).ids, dtype="<u4")
            found = [part[1:] for part in np.split(ids, np.flatnonzero(ids == self.mark_id))[1:]]
        self.ids.update(zip(new, (f.tobytes() for f in found)))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for a vocabulary file."""
    # Spark already runs a process per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
