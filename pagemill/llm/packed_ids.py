"""Patched frame-of-reference coding of token ids.

Ids are taken in blocks of ``BLOCK``. A block stores its minimum, and every id as the distance from it in just
enough bits for nine ids in ten; the ids that need more are stored whole in a list of exceptions.

Layout of a file, all integers little-endian:

    magic, ids, blocks, documents, bytes of the blocks       5 x uint64
    where each block starts                                  uint64 per block
    each block: minimum uint32, width uint8, exceptions uint16, packed bits,
                place of each exception uint16, its id uint32
    key of each document int64, ids of each document uint64
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
PERCENTILE = 90
MAGIC = 0x3152_4F46_5044_4950


def _pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each 32-bit value, one after the other."""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def _unpack(data: np.ndarray, width: int, n: int) -> np.ndarray:
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(data, count=n * width, bitorder="little").reshape(n, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


def encode_block(ids: np.ndarray) -> bytes:
    """One block of ids as bytes."""
    least = ids.min()
    over = ids - least
    usual = int(np.partition(over, k := (len(over) - 1) * PERCENTILE // 100)[k])
    width = usual.bit_length()
    wide = np.flatnonzero(over >> width)
    head = np.uint32(least).tobytes() + bytes([width]) + np.uint16(len(wide)).tobytes()
    return head + _pack(over, width) + wide.astype("<u2").tobytes() + ids[wide].astype("<u4").tobytes()


def decode_block(data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    width, wide = int(data[4]), int(data[5:7].view("<u2")[0])
    body = 7 + (n * width + 7) // 8
    ids = _unpack(data[7:body], width, n) + data[:4].view("<u4")[0]
    places = np.frombuffer(data[body : body + 2 * wide].tobytes(), "<u2")
    ids[places] = np.frombuffer(data[body + 2 * wide : body + 6 * wide].tobytes(), "<u4")
    return ids


def encode_file(ids: np.ndarray, keys: np.ndarray, lengths: np.ndarray) -> bytes:
    """A whole file: ``ids`` of documents one after the other, with the key and the number of ids of each."""
    blocks = [encode_block(ids[k : k + BLOCK]) for k in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)]).astype("<u8")
    head = np.array([MAGIC, len(ids), len(blocks), len(keys), starts[-1]], "<u8")
    tail = keys.astype("<i8").tobytes() + lengths.astype("<u8").tobytes()
    return b"".join([head.tobytes(), starts[:-1].tobytes(), *blocks, tail])


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ids``, ``keys`` and ``lengths`` of a file."""
    magic, n, n_blocks, n_docs, size = np.frombuffer(content, "<u8", 5).tolist()
    if magic != MAGIC:
        raise ValueError("not a file of packed token ids")
    starts = np.frombuffer(content, "<u8", n_blocks, 40).tolist() + [size]
    begin = 40 + 8 * n_blocks
    data = np.frombuffer(content, np.uint8, size, begin)
    ids = np.empty(n, "<u4")
    for k in range(n_blocks):
        at = k * BLOCK
        ids[at : at + BLOCK] = decode_block(data[starts[k] : starts[k + 1]], min(BLOCK, n - at))
    keys = np.frombuffer(content, "<i8", n_docs, begin + size)
    return ids, keys, np.frombuffer(content, "<u8", n_docs, begin + size + 8 * n_docs).astype(np.int64)
