"""Language identification by the nearest centroid of TF-IDF n-gram vectors.

A text becomes a normalised vector of hashed byte trigrams over its letters, weighted by TF-IDF. Every language has
several centroids, found by spherical k-means, so that registers of one language need not share a centre.
A text gets the language of the centroid with the highest cosine, and is rejected if even that one is too far away.
How near is near enough depends on the language and on the text's length: short texts have few trigrams in common with
any centroid, while a long text of a related language has more than a short one of the right language. The limits are
learned from beginnings, of all lengths, of the texts that the model is fitted on.

The model is fitted on about ``sample_per_language`` different labelled texts of each language, drawn from the whole
table by a hash; it has a fixed size and travels with the tasks. Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.common import add_columns, staged, table

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 300
UNKNOWN = "und"
#: Texts in other scripts or random letters stay above this distance; even one-word texts of a learned language below it.
MAX_DISTANCE = 0.95
#: Longer texts must reach this share of the cosine that all but a few (``OUTLIERS``) texts of the language reach.
MARGIN = 0.9
OUTLIERS = 0.005
#: A limit is learned from so many texts at least; with fewer, the one for shorter texts holds.
LEAST_TEXTS = 20
#: Classes of length: two for each doubling of the number of distinct trigrams.
LENGTHS = 2 * DIMENSIONS.bit_length()

_SPACE_OTHERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the byte trigrams of the letters in ``text``; None without a letter.

    Digits, marks and white space all count as one kind of gap.
    """
    folded = "" if text is None else text.lower()
    if not any(map(str.isalpha, folded)):
        return None
    data = folded.encode("utf-8", "replace").translate(_SPACE_OTHERS)
    b = np.frombuffer(b" " + b" ".join(data.split()) + b" ", np.uint8).astype(np.uint32)
    mixed = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D).astype(np.uint32)
    return np.bincount((mixed ^ mixed >> 15) * 0x2C1B3C6D >> 20, minlength=DIMENSIONS)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.rint(2 * np.log2(np.maximum((counts > 0).sum(axis=1), 1))).astype(int)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids (one row each), their languages, the IDF weights, and the least cosine by language and length class."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    limits: dict[str, np.ndarray]

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors for rows of trigram counts."""
        return _unit(np.log1p(counts).astype(np.float32) * self.idf)

    def score(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid and cosine for rows of trigram counts."""
        cosine = self.vectors(counts) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)

    def least(self, counts: np.ndarray, best: np.ndarray) -> np.ndarray:
        """The cosine that texts with these counts need to belong to the language of their nearest centroid."""
        none = np.zeros(LENGTHS)
        return np.array([self.limits.get(self.languages[b], none)[c] for b, c in zip(best, _length_class(counts), strict=True)])


def _clusters(rows: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by spherical k-means, and the length of the sum of each one's rows; starts from rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack((centres, rows[(rows @ centres.T).max(axis=1).argmin()]))
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.vstack([rows[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = _unit(sums)
    return centres, np.linalg.norm(sums, axis=1)


def _beginnings(text: str) -> np.ndarray:
    """Trigram counts of a text with letters and of ever shorter beginnings of it."""
    found, size = [], len(text)
    while size:
        found.append(trigram_counts(text[:size]))
        size = size * 7 // 10
    return np.vstack([c for c in found if c is not None])


def _limits(texts: DataFrame, model: LanguageModel, lengths: np.ndarray) -> dict[str, np.ndarray]:
    """The least cosine of each language by length class, from the ``texts`` that ``model`` was fitted on.

    A text is compared with its own centroid as if it had not been part of it.
    """
    languages = np.array(model.languages)

    def cosines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                counts = trigram_counts(text)
                if counts is None:
                    continue
                whole, own = model.vectors(counts[None])[0], np.flatnonzero(languages == lang)
                nearest = own[(model.centroids[own] @ whole).argmax()]
                others = _unit(model.centroids[nearest] * lengths[nearest] - whole) if lengths[nearest] > 1.001 else 0 * whole
                parts = _beginnings(text)
                vectors = model.vectors(parts)
                cosine = vectors @ model.centroids.T
                cosine[:, nearest] = vectors @ others
                yield pd.DataFrame({"lang": lang, "length": _length_class(parts), "cosine": cosine.max(axis=1)})

    found = texts.mapInPandas(cosines, "lang string, length int, cosine double").groupBy("lang", "length")
    limits = {str(lang): np.zeros(LENGTHS) for lang in languages}
    for r in found.agg(F.count(F.lit(1)).alias("n"), F.percentile("cosine", F.lit(OUTLIERS)).alias("low")).collect():
        if r["n"] >= LEAST_TEXTS:
            limits[r["lang"]][r["length"]] = MARGIN * r["low"]
    return {lang: np.maximum.accumulate(row) for lang, row in limits.items()}


def fit_languages(
    labelled: DataFrame, centroids: int = CENTROIDS, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Fit on ``labelled`` (``text``, ``lang``); rows without a label or without letters are ignored.

    Every language is learned; the model takes about 64 KB for each.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    # copies are drawn together and learned once, so the share to draw depends on the number of different texts
    sizes = labelled.groupBy(F.col("lang").alias("_lang")).agg(F.approx_count_distinct("text").alias("_texts"))
    share = F.lit(sample_per_language) / F.greatest("_texts", F.lit(1))
    drawn = labelled.join(sizes, F.col("lang") == F.col("_lang")).where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < share)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [trigram_counts(t) for t in batch["text"]]
            yield pd.DataFrame(
                {"lang": batch["lang"], "v": [None if c is None else c.astype("<u4").tobytes() for c in counts]}
            )

    # exact copies share their hash, so a large group of them is drawn whole or not at all: take each text once
    texts = staged(drawn.groupBy("text").agg(F.min("lang").alias("lang")), "language_sample")
    rows = texts.mapInPandas(vectors, "lang string, v binary")
    rows = sorted((r["lang"], bytes(r["v"])) for r in rows.where("v is not null").collect())
    if not rows:
        return LanguageModel([UNKNOWN], np.zeros((1, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), {})
    counts = np.vstack([np.frombuffer(v, "<u4") for _, v in rows])
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    unit = _unit(np.log1p(counts).astype(np.float32) * idf)
    names = np.array([lang for lang, _ in rows])
    found = {str(lang): _clusters(unit[names == lang], centroids) for lang in np.unique(names)}
    model = LanguageModel(
        [lang for lang, (centres, _) in found.items() for _ in centres],
        np.vstack([centres for centres, _ in found.values()]).astype(np.float32), idf, {},
    )
    model.limits = _limits(texts, model, np.concatenate([lengths for _, lengths in found.values()]))
    return model


def predict_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = True, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine) and ``rejected``; existing columns of these names are replaced.

    A text is rejected below the cosine that its length and language ask for, and beyond ``max_distance`` in any case.
    A NULL text, or one without a letter, is ``und`` with score 0 and rejected.
    """

    def score(part: pa.RecordBatch) -> list[np.ndarray]:
        lang, cosine = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
        rejected = np.ones(len(part), bool)
        for k in range(0, len(part), 512):
            counts = [trigram_counts(t) for t in part[text].slice(k, 512).to_pylist()]
            known = k + np.flatnonzero([c is not None for c in counts])
            if len(known):
                rows = np.vstack([c for c in counts if c is not None])
                best, cosine[known] = model.score(rows)
                lang[known] = [model.languages[b] for b in best]
                rejected[known] = cosine[known] < np.maximum(1 - max_distance, model.least(rows, best))
        return [lang, cosine, rejected]

    made = "lang_pred string, score double, rejected boolean"
    return add_columns(docs, made, score, drop=() if keep_text else (text,), text=text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by id, that no model is fitted on."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every stored document, by a model fitted on four fifths of them."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = predict_language(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
