"""How the tokens of two tokenizers correspond: which ids end at the same bytes, and how often.

Texts are encoded by a byte-level BPE tokenizer (A) and a SentencePiece model (B). From there on a task works on Arrow arrays:
the token lists of its documents are flattened, sums of token lengths that start anew in each document give every token's end,
and a hash join on (document, end) finds the tokens of both kinds that end together. These cut a text into groups of
tokens with the same bytes. Pairs of ids are counted within each task first; Spark adds up the partial counts.

Two tokens that end together are each other's suffix, so the number of different pairs is bounded by the letters of both
vocabularies (below a million), whatever the corpus. That table may travel to every task.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pagemill.llm.common import parts, slices, staged, table
from pagemill.llm.word_encoder import WordEncoder, pieces

SPACE = "▁"
#: Words that a worker remembers with their ids of both kinds, about 200 bytes each.
CACHE_WORDS = 200_000
#: Bytes of text that are aligned at a time.
TEXT_BYTES = 1 << 19
#: Links that are counted or scored at a time.
LINKS_AT_ONCE = 1 << 18
#: Bytes of a row group of stored links. Spark reads thousands of rows at once, but none beyond their row group, so this
#: bounds the lists that a task holds.
ROW_GROUP_BYTES = 2 << 20

LINKS = "doc_id long, n_a long, n_b long, groups string, a array<int>, b array<int>"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """The bytes, lengths and decimal names of all token ids, as Arrow arrays."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.bytes = pa.array(tokens, pa.binary())
        self.lengths = pa.array([len(t) for t in tokens], pa.int64())
        self.names = pa.array([str(k) for k in range(len(tokens))], pa.string())


class TokenizerPair:
    """Both tokenizers with their vocabularies; encodes texts as they are after one leading space."""

    _shared: dict[tuple[str, str], TokenizerPair] = {}

    def __init__(self, path_a: str, path_b: str) -> None:
        # words are remembered here, with both encodings
        self.encoder, self.model = WordEncoder(path_a, plain=True, cache=0), SentencePieceProcessor(model_file=path_b)
        letters, known = byte_letters(), self.encoder.tokenizer.get_vocab()
        a = [b""] * (max(known.values()) + 1)
        for token, k in known.items():
            # names of special tokens may hold other characters; no text is encoded with them
            a[k] = bytes(letters[c] for c in token) if all(c in letters for c in token) else b""
        of = lambda k, piece: bytes([int(piece[1:-1], 16)]) if self.model.is_byte(k) else piece.replace(SPACE, " ").encode()
        b = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.a, self.b = Vocabulary(a), Vocabulary([of(k, p) for k, p in enumerate(b)])
        #: Whether words can be encoded one by one: no piece goes on after a space.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in b)
        self.words: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path_a: str, path_b: str) -> TokenizerPair:
        """One pair for each worker process."""
        if (path_a, path_b) not in cls._shared:
            cls._shared[path_a, path_b] = cls(path_a, path_b)
        return cls._shared[path_a, path_b]

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Each text cut where both tokenizers always begin a new token."""
        if not self.by_word:
            return pa.array([[t] if t else [] for t in texts.to_pylist()], pa.list_(pa.string()))
        cut = pc.split_pattern(texts, " ")
        flat = cut.flatten()
        whole = pc.and_(pc.equal(pc.utf8_trim_whitespace(flat), flat), pc.greater(pc.binary_length(flat), 0))
        odd = pc.unique(pc.list_parent_indices(cut).filter(pc.invert(whole))).to_pylist()
        if not odd:
            return cut
        again = pa.array([pieces(t) if t else [] for t in texts.take(pa.array(odd)).to_pylist()], pa.list_(pa.string()))
        place = np.arange(len(texts))
        place[odd] = len(texts) + np.arange(len(odd))
        return pa.concat_arrays([cut, again]).take(pa.array(place))

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of A and of B for some texts. Each distinct word is looked up, or encoded, once."""
        words = self._words(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.words) > CACHE_WORDS:
            self.words = {w: self.words[w] for w in distinct if w in self.words}
        if new := [w for w in distinct if w not in self.words]:
            both = zip(new, self.encoder.encode_pieces(new, spaced=True), self.model.encode(new, num_threads=1), strict=True)
            self.words.update((w, array("i", (len(a) // 4,)).tobytes() + a + array("i", b).tobytes()) for w, a, b in both)
        found = [self.words[w] for w in distinct]

        # each word has the number of its A ids, these ids, then its B ids
        numbers = np.frombuffer(b"".join(found), "<i4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        n_a = numbers[starts].astype(np.int64)
        within = np.arange(len(numbers)) - np.repeat(starts, sizes)
        of_b = within > np.repeat(n_a, sizes)

        def joined(ids: np.ndarray, n: np.ndarray) -> pa.ListArray:
            per_word = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n))).astype(np.int32)), pa.array(ids))
            per_word = per_word.take(coded.indices)
            return pa.ListArray.from_arrays(per_word.offsets.take(words.offsets), per_word.flatten())

        return joined(numbers[~of_b & (within > 0)], n_a), joined(numbers[of_b], sizes - 1 - n_a)


def _only(tokens: pa.ListArray, kept: pa.Array) -> pa.ListArray:
    """The same lists, but empty where ``kept`` is false."""
    flat = pc.list_flatten(tokens).filter(kept.take(pc.list_parent_indices(tokens)))
    sizes = np.where(kept.to_numpy(zero_copy_only=False), pc.list_value_length(tokens).to_numpy(), 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), flat)


def _joined_bytes(tokens: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The bytes of each document's tokens, one after the other."""
    flat = vocabulary.bytes.take(pc.list_flatten(tokens))
    ends = np.concatenate(([0], np.cumsum(vocabulary.lengths.take(pc.list_flatten(tokens)).to_numpy()))).astype(np.int32)
    offsets = ends[tokens.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(offsets), flat.buffers()[2]])


def _ends(tokens: pa.ListArray, vocabulary: Vocabulary) -> pa.Table:
    """Document, end byte within the document, and place of every token."""
    flat, parent = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    total = pc.cumulative_sum(vocabulary.lengths.take(flat))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(tokens.offsets)
    return pa.table({"doc": parent, "end": pc.subtract(total, before.take(parent)), "at": pa.array(np.arange(len(flat)))})


def _group_names(tokens: pa.ListArray, vocabulary: Vocabulary, last: np.ndarray) -> pa.Array:
    """The comma-joined ids of each group; ``last`` has the place of every group's last token."""
    offsets = pa.array(np.concatenate(([0], last + 1)).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, vocabulary.names.take(pc.list_flatten(tokens))), ",")


def align(pair: TokenizerPair, texts: pa.Array, digest: bool) -> list[pa.Array]:
    """The columns of ``LINKS`` after the id for some texts."""
    texts = pc.fill_null(texts, "")
    a, b = pair.encode(texts)
    wanted = pc.binary_join_element_wise(pa.scalar(""), texts, " ").cast(pa.binary())
    same = pc.and_(pc.equal(_joined_bytes(a, pair.a), wanted), pc.equal(_joined_bytes(b, pair.b), wanted))
    if not pc.all(same).as_py():
        a, b = _only(a, same), _only(b, same)

    ends = _ends(b, pair.b).rename_columns(["doc", "end", "at_b"])
    common = _ends(a, pair.a).join(ends, ["doc", "end"], join_type="inner", use_threads=False).sort_by("at")
    last_a, last_b = (common[c].to_numpy() for c in ("at", "at_b"))
    groups = np.concatenate(([0], np.cumsum(np.bincount(common["doc"].to_numpy(), minlength=len(texts))))).astype(np.int32)
    names = pc.binary_join_element_wise(_group_names(a, pair.a, last_a), _group_names(b, pair.b, last_b), "|")
    names = pc.binary_join(pa.ListArray.from_arrays(pa.array(groups), names), ";")
    if digest:
        names = pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in names.to_pylist()], pa.string())
    linked = lambda tokens, last: pa.ListArray.from_arrays(pa.array(groups), pc.list_flatten(tokens).take(pa.array(last)))
    sizes = (pc.list_value_length(x).cast(pa.int64()) for x in (a, b))
    return [*sizes, names, linked(a, last_a), linked(b, last_b)]


def link_tokens(docs: DataFrame, path_a: str, path_b: str, digest: bool = False) -> DataFrame:
    """The token groups of every row of ``docs`` (``doc_id``, ``text``), as columns ``LINKS``.

    ``groups`` is written ``a1,a2|b1;a3|b2,b3`` (decimal ids of A and B in order), or is its SHA-256 if ``digest`` is set.
    ``a`` and ``b`` are the ids of each group's last tokens, which are linked: they end at the same byte. Texts are
    encoded after one space. A text that is NULL or empty, or that one of the tokenizers doesn't keep byte for byte,
    has no tokens. Rows with a repeated or NULL id are rows like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair.shared(path_a, path_b)
        for part in (p for batch in batches for p in parts(batch, size=TEXT_BYTES)):
            found = align(pair, part["text"], digest)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *found], ["doc_id", "n_a", "n_b", "groups", "a", "b"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LINKS)


def _few_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``LINKS_AT_ONCE`` links, so that memory does not follow the length of texts."""
    return (part for batch in batches for part in slices(batch, pc.list_value_length(batch["a"]), LINKS_AT_ONCE))


def count_pairs(links: DataFrame) -> DataFrame:
    """How many links of the corpus join each id ``a`` with an id ``b``: columns ``a``, ``b``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({c: pc.list_flatten(batch[c]) for c in ("a", "b")})
            found = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from found.select(["a", "b", "count_all"]).rename_columns(["a", "b", "n"]).to_batches()

    return links.select("a", "b").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """``links`` without the ids, with ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is the most frequent one of its id ``b`` (ties included), ``count_sum`` adds
    up the counts of all links' pairs.
    """
    counts = pairs.select("a", "b", "n").toArrow()  # bounded by the vocabularies
    a, b, n = (counts[c].to_numpy().astype(np.int64) for c in ("a", "b", "n"))
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, n)
    code = (a << 32) + b
    order = np.argsort(code)
    code, n, best = code[order], n[order], (n == most[b])[order]
    keep = [c for c in links.columns if c not in ("a", "b")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_links(batches):
            pair = (pc.list_flatten(batch["a"]).to_numpy().astype(np.int64) << 32) + pc.list_flatten(batch["b"]).to_numpy()
            at = np.searchsorted(code, pair)
            sizes = pc.list_value_length(batch["a"]).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            total = lambda x: (s := np.concatenate(([0], np.cumsum(x, dtype=np.int64))))[ends] - s[ends - sizes]
            made = [pa.array(x) for x in (sizes, total(best[at]), total(n[at]))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *made], [*keep, "n_links", "n_best", "count_sum"])

    fields = "".join(f"`{c}` {links.schema[c].dataType.simpleString()}, " for c in keep)
    return links.mapInArrow(score, f"{fields}n_links long, n_best long, count_sum long")


def document_alignment(
    spark: SparkSession, folder: str, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None
) -> DataFrame:
    """How the tokens of two tokenizers correspond in every stored document.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path_a = byte_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path_b = piece_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    links = link_tokens(table(spark, folder, "documents"), path_a, path_b, digest=True)
    links = staged(links, "token_links", **{"parquet.block.size": str(ROW_GROUP_BYTES)})
    return score_links(links, count_pairs(links)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"),
    )
