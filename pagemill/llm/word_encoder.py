"""Encoding whole texts with a byte-level BPE tokenizer, each distinct word once.

Such tokenizers never join a space to what stands before it, so a text may be cut wherever a single space stands
between two other characters. The pieces are encoded once per Python worker and looked up from then on.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Pieces in each of the two generations of a worker's cache: at about 200 bytes each this bounds the memory.
CACHE_PIECES = 700_000
#: New pieces encoded as one text.
JOINED = 200


def pieces(text: str) -> list[str]:
    """``text`` cut at single spaces between other characters; ``" ".join`` restores it."""
    cut = text.split(" ")
    if "" in cut or list(map(str.strip, cut)) != cut:
        cut = _SINGLE_SPACE.split(text)
    return cut


class WordEncoder:
    """Token ids of texts, as the tokenizer gives them without special tokens.

    With ``plain``, the names of special tokens inside a text are ordinary text. ``cache`` bounds the pieces that are
    remembered.
    """

    _shared: dict[str, WordEncoder] = {}

    def __init__(self, path: str, plain: bool = False, cache: int = CACHE_PIECES) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.cache = cache
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token begins with a space, which byte-level vocabularies write as this letter.
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[k for token, k in vocabulary.items() if token.startswith("Ġ")]] = True
        self.ids: dict[str | tuple[str], bytes] = {}
        self.older: dict[str | tuple[str], bytes] = {}

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """One encoder for each worker process, which serves many tasks."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def encode_pieces(self, cut: list[str], spaced: bool = False) -> list[bytes]:
        """Ids of each piece as 32-bit integers. The first piece has no space in front unless ``spaced`` is set."""
        keys: list[str | tuple[str]] = cut if spaced else [(cut[0],), *cut[1:]]
        found = list(map(self.ids.get, keys))
        if None not in found:
            return found
        if len(self.ids) > self.cache:  # pieces that still occur come back from the older generation
            self.ids, self.older = {}, self.ids
        new, joined = [], []
        for k in dict.fromkeys(k for k in keys if k not in self.ids):
            if k in self.older:
                self.ids[k] = self.older[k]
            elif isinstance(k, str) and k and " " not in k and k == k.strip():
                joined.append(k)
            else:
                new.append(k)
        for at in range(0, len(joined), JOINED):
            new += self._encode_joined(joined[at : at + JOINED])
        encoded = self._encode_batch([k[0] if isinstance(k, tuple) else f" {k}" for k in new])
        self.ids.update((k, ids.tobytes()) for k, ids in zip(new, encoded, strict=True))
        return [self.ids[k] for k in keys]

    def _encode_batch(self, texts: list[str]) -> list[array]:
        return [array("I", e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_joined(self, words: list[str]) -> list[str]:
        """Encode new pieces without spaces as one text, which is faster; returns those still to encode.

        Each piece begins at a token with a leading space. If their number is not right, none is taken.
        """
        ids = np.array(self._encode_batch([" " + " ".join(words)])[0], "<u4")
        starts = np.flatnonzero(self.spaced[ids]).tolist()
        if len(starts) != len(words):
            return words
        data = ids.tobytes()
        self.ids.update((w, data[4 * a : 4 * b]) for w, a, b in zip(words, starts, [*starts[1:], len(ids)], strict=True))
        return []

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for NULL."""
        return np.frombuffer(b"".join(self.encode_pieces(pieces(text))) if text else b"", "<u4")
