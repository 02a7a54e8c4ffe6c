"""Removal of repeated passages against a search of all windows of all texts."""

from __future__ import annotations

import hashlib
import random

from pagemill.llm.repeats import cut_repeats, document_repeats, parse_factors

DOCS = "doc_id long, text string, factors string"


def _texts() -> list[str | None]:
    """Texts made up for the test that share passages, in whole, in part and across each other's ends."""
    rng = random.Random(11)
    prose = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randint(0, 40)) for _ in range(n)]
    hot, other = prose(60), prose(45)
    texts: list[str | None] = [None, "", " \n\t ", "one two", " ".join(["same"] * 70), " ".join(prose(19))]
    for k in range(60):
        begin, end = sorted(rng.sample(range(61), 2))
        middle = hot[begin:end] + (other[k % 20 : 45 - k % 15] if k % 3 else [])
        texts.append((" " if k % 2 else "\n\t").join(prose(rng.randint(0, 50)) + middle + prose(rng.randint(0, 50))))
    edited = texts[20].split()
    edited[len(edited) // 2] = "Edited"
    return [*texts, texts[9], texts[9], " ".join(edited), " ".join(hot + other + hot), " ".join(other + hot), "nb sp " * 30]


def _expected(docs: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    seen, found = set(), {}
    for doc_id, text in sorted(docs):
        words = (text or "").encode().split()
        covered = set()
        for k in range(len(words) - window + 1):
            part = tuple(words[k : k + window])
            if part in seen:
                covered.update(range(k, k + window))
            seen.add(part)
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered)
        found[doc_id] = (len(words), len(covered), hashlib.sha256(kept).hexdigest())
    return found


def test_removed_words_equal_a_search_of_all_windows(spark, tmp_path):
    docs = [(2**60 + 3 * k, t) for k, t in enumerate(_texts())]
    spark.createDataFrame([(*d, "x") for d in docs], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_repeats(spark, str(tmp_path)).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows}
    assert len(rows) == len(docs) and found == _expected(docs, 20)
    assert sum(n for _, n, _ in found.values()) > 1500
    words = {d: (t or "").split() for d, t in docs}
    for r in rows:
        for f in r["factors"]:
            source = words[f["source"]][f["source_begin"] : f["source_begin"] + f["end"] - f["begin"]]
            assert source == words[r["doc_id"]][f["begin"] : f["end"]] and len(source) >= 20


def test_shorter_windows(spark):
    docs = [(k, t) for k, t in enumerate(_texts())]
    rows = cut_repeats(spark.createDataFrame(docs, "doc_id long, text string"), window=6, gram=3).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], hashlib.sha256((r["text"] or "").encode()).hexdigest()) for r in rows}
    assert found == _expected(docs, 6)


def test_repeated_rows_and_rows_without_an_id(spark):
    passage = " ".join(f"w{k}" for k in range(30))
    docs = [(None, passage), (None, "a " + passage), (1, passage), (1, passage), (1, "of the same id"), (2, passage)]
    rows = cut_repeats(spark.createDataFrame([(*d, "x") for d in docs], DOCS)).collect()
    left = sorted((r["doc_id"] or 0, r["text"]) for r in rows)
    assert left == [(0, ""), (0, "a"), (1, "of the same id"), (1, passage), (1, passage), (2, "")]


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], DOCS)).collect() == []


def test_factors_join_neighbouring_matches_of_one_source():
    match = lambda begin, end, source, at: {"begin": begin, "end": end, "source": source, "source_begin": at}
    matches = [match(5, 26, 1, 0), match(0, 20, 7, 3), match(3, 30, 7, 6), match(31, 60, 7, 34)]
    assert parse_factors(matches) == [match(0, 30, 7, 3), match(5, 26, 1, 0), match(31, 60, 7, 34)]
