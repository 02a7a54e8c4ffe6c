"""The corpus queries over the stored documents, column by column against plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import pytest

from pagemill.llm import language, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def _measures(text):
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        repeated += line in seen and bool(WORD.search(line))
        seen.add(line)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    common = {w for w, n in Counter(windows).items() if n > 1}
    covered = {k + j for k, w in enumerate(windows) if w in common for j in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, repeated, len(covered), failed


def test_quality_measures(spark, folder, stored):
    want = Counter((r.doc_id, *_measures(r.text or "")) for r in stored)
    rows = quality.document_quality(spark, folder).collect()
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(tuple(r[n] for n in names) for r in rows) == want
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_shards_hold_equal_bytes_without_gaps(spark, folder, stored):
    data = lambda r: (r.text or "").encode()
    want = Counter((r.doc_id, len(data(r)) + 8, zlib.crc32(data(r))) for r in stored)
    rows = sharding.document_shards(spark, folder).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == want
    slots, loads = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    assert max(loads.values()) <= 1.1 * sum(loads.values()) / 24 + max(r["size"] for r in rows)


def test_languages_of_documents_not_learned_from(spark, folder, stored):
    rows = language.document_languages(spark, folder).collect()
    held_out = lambda doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in stored)
    assert all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    texts = {r.doc_id: r for r in stored}
    assert all(r.lang_pred == "und" for r in rows if not any(c.isalpha() for c in texts[r.doc_id].text or ""))
    judged = [r for r in rows if r.held_out and r.lang_pred != "und" and texts[r.doc_id].lang]
    assert sum(r.lang_pred == texts[r.doc_id].lang for r in judged) >= 0.95 * len(judged)
