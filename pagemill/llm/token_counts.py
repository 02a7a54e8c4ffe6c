"""Token counts that follow edits without encoding whole texts again.

Every document keeps a segment tree. A leaf is a run of pre-tokens: it knows its characters and its tokens. An inner
node holds the sums of its two children, so the root has the count of the text. Leaves begin only where a single
space stands between two other characters, where a byte-level BPE tokenizer always starts a new pre-token.

An edit re-encodes the leaves that it touches, and a neighbour only if the edit has spoilt the cut between
them; then the sums on the way to the root are updated. An insertion that needs more leaves than it replaces
makes a new tree from the old leaves, still without encoding them.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagemill.llm.common import add_columns
from pagemill.llm.word_encoder import WordEncoder, pieces

LEAF_PIECES = 64
EDITS = "array<struct<start:int,removed:int,inserted:string>>"


def _is_cut(text: str, at: int) -> bool:
    """Whether a pre-token always starts at ``at``, whatever else the text holds."""
    if at in (0, len(text)):
        return True
    return text[at] == " " and not text[at - 1].isspace() and not text[at + 1 : at + 2].isspace() and at + 1 < len(text)


class TokenTree:
    """Segment tree over the leaves of one text. ``chars`` and ``tokens`` are heaps: the root at 1, leaves last."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> TokenTree:
        """A tree over rows of (characters, tokens)."""
        size = 1 << max(len(leaves) - 1, 0).bit_length()
        heap = np.zeros((2 * size, 2), np.int64)
        heap[size : size + len(leaves)] = leaves
        while size > 1:
            heap[size // 2 : size] = heap[size : 2 * size].reshape(-1, 2, 2).sum(axis=1)
            size //= 2
        return cls(heap[:, 0].copy(), heap[:, 1].copy())

    @property
    def n_tokens(self) -> int:
        return int(self.tokens[1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds character ``place`` (or the end of the text), and where it begins."""
        node, begin = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if place >= begin + self.chars[node] and self.chars[node + 1]:
                begin += int(self.chars[node])
                node += 1
        return node - len(self.chars) // 2, begin

    def replace(self, first: int, last: int, leaves: np.ndarray) -> TokenTree:
        """The tree with leaves ``first`` to ``last`` replaced; in place if the new ones are not more."""
        size = len(self.chars) // 2
        if len(leaves) > last - first + 1:
            old = np.stack((self.chars[size:], self.tokens[size:]), axis=1)
            joined = np.vstack((old[:first], leaves, old[last + 1 :]))
            return TokenTree.of_leaves(joined[joined[:, 0] > 0])
        for heap, new in ((self.chars, leaves[:, 0]), (self.tokens, leaves[:, 1])):
            heap[size + first : size + last + 1] = 0
            heap[size + first : size + first + len(new)] = new
            low, high = (size + first) // 2, (size + last) // 2
            while low:
                heap[low : high + 1] = heap[2 * low : 2 * high + 2].reshape(-1, 2).sum(axis=1)
                low, high = low // 2, high // 2
        return self


def encode_leaves(encoder: WordEncoder, text: str) -> np.ndarray:
    """Rows of (characters, tokens) for runs of ``LEAF_PIECES`` pre-tokens or more of ``text``."""
    if not text:
        return np.zeros((0, 2), np.int64)
    cut = pieces(text)
    chars = np.array([len(p) + 1 for p in cut], np.int64)
    chars[0] -= 1
    tokens = np.array([len(ids) // 4 for ids in encoder.encode_pieces(cut)], np.int64)
    return np.add.reduceat(np.stack((chars, tokens), axis=1), np.arange(0, len(cut), LEAF_PIECES))


def apply_edit(
    encoder: WordEncoder, text: str, tree: TokenTree, start: int, removed: int, inserted: str
) -> tuple[str, TokenTree, int]:
    """Replace ``removed`` characters at ``start``: the new text, its tree, and how many characters were encoded.

    Places beyond the text are taken as its end.
    """
    start = min(max(start, 0), len(text))
    end = min(start + max(removed, 0), len(text))
    new = text[:start] + inserted + text[end:]
    first, begin = tree.leaf_at(start)
    last, stop = tree.leaf_at(end)
    size = len(tree.chars) // 2
    stop += int(tree.chars[size + last]) + len(new) - len(text)
    while first and not _is_cut(new, begin):
        first -= 1
        begin -= int(tree.chars[size + first])
    while last < size - 1 and not _is_cut(new, stop):
        last += 1
        stop += int(tree.chars[size + last])
    return new, tree.replace(first, last, encode_leaves(encoder, new[begin:stop])), stop - begin


def _default_tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_TREE = "n_tokens long, tree_chars array<int>, tree_tokens array<int>"


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and the tree of every ``text``; a NULL text counts as empty.

    ``tokenizer`` is a byte-level BPE file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    Existing columns with the names of the three results are replaced.
    """
    tokenizer = _default_tokenizer(tokenizer)

    def count(part: pa.RecordBatch) -> list[list]:
        encoder = WordEncoder.shared(tokenizer)
        trees = [TokenTree.of_leaves(encode_leaves(encoder, t or "")) for t in part["text"].to_pylist()]
        return [[t.n_tokens for t in trees], [t.chars for t in trees], [t.tokens for t in trees]]

    return add_columns(docs, _TREE, count)


def recount_edited(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply the column ``edits`` (see ``EDITS``) to rows of ``count_tokens`` and bring their counts up to date.

    Edits of a row are applied in order, each to the text that the last one left; NULL means none, and a NULL insertion
    inserts nothing. The result has the new ``text``, ``n_tokens`` and tree, ``encoded_chars`` (characters that
    had to be encoded) instead of ``edits``, and all other columns.
    """
    tokenizer = _default_tokenizer(tokenizer)

    def recount(part: pa.RecordBatch) -> list[list]:
        encoder = WordEncoder.shared(tokenizer)
        texts, trees, encoded = [], [], []
        for text, chars, tokens, edits in zip(*(part[c].to_pylist() for c in ("text", "tree_chars", "tree_tokens", "edits")), strict=True):
            tree, done = TokenTree(np.array(chars, np.int64), np.array(tokens, np.int64)), 0
            for e in edits or ():
                text, tree, n = apply_edit(encoder, text or "", tree, e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                done += n
            texts.append(text)
            trees.append(tree)
            encoded.append(done)
        return [texts, encoded, [t.n_tokens for t in trees], [t.chars for t in trees], [t.tokens for t in trees]]

    return add_columns(docs, f"text string, encoded_chars long, {_TREE}", recount, drop=("edits",))
