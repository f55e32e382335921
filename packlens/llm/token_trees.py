"""Token counts that follow edits: a segment tree of word blocks per document."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from packlens.llm.tokens import WordTokenizer, word_tokenizer

BLOCK_CHARS = 400
BLANKS = " \t\n\r\x0b\x0c"
_BLOCK = re.compile(rf"(?s).{{{BLOCK_CHARS},}}?[{BLANKS}]+|.+")


class TokenTree:
    """Characters and tokens of a text's blocks, and their sums in a binary tree.

    Every block but the last ends in white space, so no token spans two
    blocks.  ``chars`` and ``tokens`` hold the sums: node i covers nodes 2i and
    2i + 1, and the blocks are the second half.
    """

    def __init__(self, chars: Sequence[int], tokens: Sequence[int]):
        self.chars, self.tokens = list(chars), list(tokens)

    @classmethod
    def of_blocks(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        size = 1 << max(0, len(chars) - 1).bit_length()
        sums = []
        for leaves in (chars, tokens):
            tree = [0] * size + leaves + [0] * (size - len(leaves))
            for i in range(size - 1, 0, -1):
                tree[i] = tree[2 * i] + tree[2 * i + 1]
            sums.append(tree)
        return cls(*sums)

    @classmethod
    def build(cls, text: str, tokenizer: WordTokenizer) -> TokenTree:
        blocks = _BLOCK.findall(text)
        return cls.of_blocks([len(b) for b in blocks] or [0], [len(i) // 4 for i in tokenizer.encode(blocks)] or [0])

    @property
    def total(self) -> int:
        return self.tokens[1]

    def block_at(self, place: int) -> tuple[int, int]:
        """The tree node of the block that holds a character, and where that block starts."""
        node, start, half = 1, 0, len(self.chars) // 2
        while node < half:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, node: int, chars: int, tokens: int) -> None:
        """Sets a block and corrects the sums above it."""
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, text: str, start: int, stop: int, new: str, tokenizer: WordTokenizer) -> tuple[str, int]:
        """Replaces ``text[start:stop]``; returns the new text and how many characters were encoded again.

        Encoded are the blocks that the edit touches, and those after it for as
        long as the edited part does not end in white space.
        """
        start = min(max(start, 0), len(text))
        stop = min(max(stop, start), len(text))
        if not text:
            self.__dict__.update(TokenTree.build(new, tokenizer).__dict__)
            return new, len(new)
        first, lo = self.block_at(min(start, len(text) - 1))
        last, at = self.block_at(min(max(stop - 1, start), len(text) - 1))
        hi = at + self.chars[last]
        part = text[lo:start] + new + text[stop:hi]
        while hi < len(text) and not part.endswith(tuple(BLANKS)):
            last += 1
            part += text[hi : hi + self.chars[last]]
            hi += self.chars[last]
        text = text[:lo] + part + text[hi:]
        if len(part) > 4 * BLOCK_CHARS * (last - first + 1):
            # Too much for these blocks: cut the part anew and keep all other counts.
            half, piece = len(self.chars) // 2, TokenTree.build(part, tokenizer)
            inner = len(piece.chars) // 2
            merged = [
                old[half:first] + fresh[inner:] + old[last + 1 :]
                for old, fresh in ((self.chars, piece.chars), (self.tokens, piece.tokens))]
            used = [i for i, n in enumerate(merged[0]) if n]
            self.__dict__.update(TokenTree.of_blocks(*[[m[i] for i in used] for m in merged]).__dict__)
        else:
            for node in range(first + 1, last + 1):
                self.put(node, 0, 0)
            self.put(first, len(part), len(tokenizer.encode([part])[0]) // 4)
        return text, len(part)


_TREE = [StructField("tree_chars", ArrayType(IntegerType())), StructField("tree_tokens", ArrayType(IntegerType())),
         StructField("n_tokens", LongType())]


def _with_tree(batch: pa.RecordBatch, trees: list[TokenTree]) -> pa.RecordBatch:
    ints = pa.list_(pa.int32())
    batch = batch.append_column("tree_chars", pa.array([t.chars for t in trees], ints))
    batch = batch.append_column("tree_tokens", pa.array([t.tokens for t in trees], ints))
    return batch.append_column("n_tokens", pa.array([t.total for t in trees], pa.int64()))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds each ``text``'s token tree (``tree_chars``, ``tree_tokens``) and its total, ``n_tokens``.

    A null text counts as empty.  Columns of these names are replaced.
    """
    kept = docs.drop("tree_chars", "tree_tokens", "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            yield _with_tree(batch, [TokenTree.build(t or "", tokenizer) for t in batch.column("text").to_pylist()])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *_TREE]))


def apply_edits(counted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Applies ``edits`` to texts with token trees and encodes only what they touch.

    ``edits`` is an array of (start, stop, text): characters of the text as it
    was, replaced from the last edit to the first.  Places beyond the text are
    moved to its end; a null array holds no edits and a null new text deletes.
    Of overlapping edits the one that starts later is applied first.  Returns
    the rows with new ``text``, tree and ``n_tokens``, and ``n_recoded``, the
    characters encoded again; ``edits`` is dropped.  A null text stays null
    unless it is edited.
    """
    tree = ["tree_chars", "tree_tokens", "n_tokens"]
    kept = counted.drop(*tree, "edits", "n_recoded")
    names, at = kept.columns, kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            texts, trees, recoded = [], [], []
            for text, chars, tokens, edits in zip(*(batch.column(c).to_pylist() for c in ("text", "tree_chars", "tree_tokens", "edits"))):
                one, work = TokenTree(chars, tokens), 0
                for e in sorted((e for e in edits or [] if e), key=lambda e: -e["start"]):
                    text, n = one.edit(text or "", e["start"], e["stop"], e["text"] or "", tokenizer)
                    work += n
                texts.append(text)
                trees.append(one)
                recoded.append(work)
            out = batch.select(names).set_column(at, "text", pa.array(texts, pa.string()))
            yield _with_tree(out, trees).append_column("n_recoded", pa.array(recoded, pa.int64()))

    schema = StructType([*kept.schema.fields, *_TREE, StructField("n_recoded", LongType())])
    return counted.mapInArrow(run, schema)
