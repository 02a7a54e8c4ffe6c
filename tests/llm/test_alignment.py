"""Token alignment against one loop over all tokens of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pagemill.llm import alignment
from pagemill.llm.alignment import byte_letters, document_alignment, link_tokens

# texts made up for the test
TEXTS = [
    None, "", " ", "   ", "word", "Hello, wide world! It's 1234567 o'clock.", " leads and trails ", "tabs\tand\r\nlines\n\n\nend\n",
    "a  b   c", "<|endoftext|> and </s> are <0x41> plain text", "naïve café 東京 🦊 ﬁne", "has ▁ inside", "nul \x00 byte",
    "unspaced" * 400, " ".join(f"word{k % 37} of {k}" for k in range(3000)), "Hello, wide world! It's 1234567 o'clock.",
    "é combining", "　wide space", "no break",
]


def _expected(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters, documents, counts = byte_letters(), [], Counter()
    for text in texts:
        groups: list[tuple[list[int], list[int]]] = []
        if text:
            a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
            a_bytes = [bytes(letters[c] for c in first.id_to_token(k)) for k in a]
            b_bytes = [
                bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()
                for k in b
            ]
            if b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
                ends_a, ends_b, end = {}, {}, 0
                for k, token in enumerate(a_bytes):
                    ends_a[end := end + len(token)] = k
                end = 0
                for k, token in enumerate(b_bytes):
                    ends_b[end := end + len(token)] = k
                done_a = done_b = 0
                for end in sorted(ends_a.keys() & ends_b.keys()):
                    groups.append((a[done_a : ends_a[end] + 1], b[done_b : ends_b[end] + 1]))
                    done_a, done_b = ends_a[end] + 1, ends_b[end] + 1
        documents.append(groups)
        counts.update((x[-1], y[-1]) for x, y in groups)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    rows = []
    for groups in documents:
        links = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return rows


@pytest.mark.parametrize("texts", [TEXTS, [], [None, ""]])
def test_alignment_equals_a_plain_loop(spark, tmp_path, texts):
    rows = [(2**60 + k, t, "other column") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, groups string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, document_alignment(spark, str(tmp_path)).collect()))
    assert [r[0] for r in found] == [r[0] for r in rows]
    assert [r[1:] for r in found] == _expected(texts)


def test_groups_can_be_read(spark):
    docs = spark.createDataFrame([(None, "ab"), (1, "ab"), (1, "ab")], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    rows = link_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect()
    assert len(rows) == 3 and len({r["groups"] for r in rows}) == 1
    assert all(r["groups"].count("|") == len(r["a"]) == len(r["b"]) for r in rows)


def test_stored_links_lie_in_small_row_groups(spark, tmp_path, monkeypatch):
    texts = [(k, " ".join(f"{k * j % 997} of" for j in range(800))) for k in range(800)]
    spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    stored, staged = [], alignment.staged
    monkeypatch.setattr(alignment, "staged", lambda *args, **options: stored.append(staged(*args, **options)) or stored[-1])
    assert document_alignment(spark, str(tmp_path)).count() == 800
    files = [pq.ParquetFile(f.removeprefix("file:").replace("///", "/")).metadata for f in stored[0].inputFiles()]
    groups = [m.row_group(k).num_rows for m in files for k in range(m.num_row_groups)]
    assert sum(groups) == 800 and max(groups) < 600


def test_long_lists_of_links_are_taken_in_slices():
    lists = pa.array([list(range(n)) for n in (0, 100_000, 100_000, 100_000, 0, 300_000, 5)], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([lists, lists], ["a", "b"])
    found = list(alignment._few_links(iter([batch])))
    assert pa.Table.from_batches(found).combine_chunks().equals(pa.Table.from_batches([batch]))
    assert [len(part["a"].flatten()) for part in found] == [200_000, 100_000, 300_005]
