"""The filter audit against filters that are applied one after the other to plain lists."""

from __future__ import annotations

import re
from itertools import permutations

from pagemill.llm.filter_audit import FILTERS, audit_filters, document_filter_audit, text_masks

DOCS = "doc_id long, text string, lang string, mask int"


def _documents() -> list[tuple]:
    """Texts made up for the test: each fails another set of filters."""
    plain = " ".join(f"word{k}" for k in range(120))
    dull = " ".join(["same words again"] * 50)
    texts = [plain, dull, plain.upper(), f"{plain} 5 & 6", "short", "", None, "SHORT #", f"{dull} A|B", "a b\x0bc"]
    rows = [(k, t, ("en", "de", None)[k % 3], k) for k, t in enumerate([*texts, *texts[:7], plain])]
    big = 2**60 + 1
    return [*rows, (big, plain, "en", 1), (big, plain, "en", 1), (None, plain, "en", 1), (None, "short", "", None)]


def _fails(text: str, copy: bool) -> dict[str, bool]:
    words = re.findall("[^\\x20\\x09-\\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": copy,
    }


def _expected(docs: list[tuple], good: set, toxic: set) -> dict[tuple, tuple]:
    facts = []
    for doc_id, text, lang, _ in docs:
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, t, _, _ in docs)
        facts.append((doc_id, lang or "", _fails(text or "", copy)))
    found = {}
    for part in {p for _, p, _ in facts}:
        own, shapley = [(i, f) for i, p, f in facts if p == part], dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [i for i, f in left if f[name]], [(i, f) for i, f in left if not f[name]]
                shapley[name] += len(gone)
                found[part, "".join(order), step] = (
                    len(left), len(gone), sum(f[name] for _, f in own) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in own),
                    sum(i in good for i in gone), sum(i in toxic for i in gone),
                )
        for key in [k for k in found if k[0] == part]:
            found[key] += (shapley[key[1][key[2] - 1]],)
    return found


def test_every_order_equals_filtering_one_by_one(spark, tmp_path):
    docs, labels = _documents(), [(0, 1, 0), (1, 1, 1), (3, 0, 1), (4, 1, None), (4, 1, None), (9, None, 1), (None, 1, 1)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    report = document_filter_audit(spark, str(tmp_path)).collect()
    expected = _expected(docs, {0, 1, 4}, {1, 3, 9})
    assert len(report) == len(expected) == 3 * 120 * 5
    for r in report:
        assert tuple(r[3:]) == expected[r["part"], r["filter_order"], r["step"]]


def test_empty_tables_have_no_report(spark):
    docs = spark.createDataFrame([], DOCS)
    masks = text_masks(docs)
    assert masks.count() == 0
    assert audit_filters(masks.selectExpr("*", "true AS good", "true AS toxic"), FILTERS).count() == 0
