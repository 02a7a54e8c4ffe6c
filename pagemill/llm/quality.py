"""Quality rules: a table of thresholds compiled into one projection over text signals.

Every signal is a built-in expression over the row's own text, so documents are scored where they are
read: no shuffle, no user function. Texts are used whole. A NULL or empty text has no words and fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.common import let, table, words

#: Words that running text of a language cannot do without. Texts in other languages are not judged by them.
STOP_WORDS = {
    "en": "a an and are as at be by for from in is it of on or that the this to was with",
    "de": "auf das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu",
    "fr": "à au avec ce dans de des du en est et il la le les ne pas pour que qui sur un une",
    "es": "a al como con de del el en es la las lo los no para por que se su un una y",
}

#: signal, least and greatest accepted value (None: no bound).
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("n_words", 20, None),
    ("repeat_word_ratio", None, 0.3),
    ("mean_word_chars", 2, 20),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.01, None),
    ("dup_line_ratio", None, 0.5),
)
#: The rules that alone decide ``base_failed``.
BASE_SIGNALS = ("n_words", "repeat_word_ratio")
WINDOW = 8


def _words_in_repeats(tokens: Column) -> Column:
    """Words covered by ``WINDOW``-word windows that occur at least twice in ``tokens``."""
    count = F.size(tokens) - (WINDOW - 1)
    hashes = F.when(
        count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(found: Column) -> Column:
        """Sort (hash, position); equal neighbours are repeats; add up the union of their windows."""
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twin = lambda k: F.get(s, k)["h"]
            repeated = F.transform(
                s, lambda e, k: F.when(e["h"].eqNullSafe(twin(k - 1)) | e["h"].eqNullSafe(twin(k + 1)), e["i"])
            )
            return F.sort_array(F.filter(repeated, lambda i: i.isNotNull()))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            let(pairs, positions),
            start,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _signals(text: Column) -> Column:
    """All signals of a text as one struct; the text is split into words once."""
    stop = sorted({w for line in STOP_WORDS.values() for w in line.split()})

    def of(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\t-\\r ]"))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _words_in_repeats(tokens).cast("long").alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(stop))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return let(words(text), of)


def _ratios() -> dict[str, Column]:
    """What the thresholds compare, as expressions over the signals."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "repeat_word_ratio": per("n_repeat_words", "n_words"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
    }


def _broken(rule: tuple[str, float | None, float | None]) -> Column:
    name, least, most = rule
    value = _ratios()[name]
    tests = [value < least] if least is not None else []
    tests += [value > most] if most is not None else []
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def quality_rules(docs: DataFrame, thresholds=THRESHOLDS, text: str = "text", lang: str | None = None) -> DataFrame:
    """``docs`` without its text, with every signal, the names of the ``broken_rules`` and the two verdicts.

    ``lang`` names the column with the text's language code, such as ``en`` or ``pt-BR``. The rule on stop words is
    left out for languages without a list in ``STOP_WORDS``; without a code, it asks for stop words of any list.
    Columns of ``docs`` that clash with a signal are replaced.
    """
    code = F.lit(None).cast("string") if lang is None else F.lower(F.regexp_extract(lang, "^[A-Za-z]*", 0))
    judged = {"stop_word_ratio": F.coalesce(code.isin("", *STOP_WORDS), F.lit(True))}
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines"]
    kept = [F.col(c) for c in docs.columns if c not in {*signals, text, "broken_rules", "base_failed", "kept"}]
    scored = docs.select(*kept, F.inline(F.array(_signals(F.coalesce(F.col(text), F.lit(""))))))
    broken = F.filter(
        F.array(*[F.when(_broken(rule) & judged.get(rule[0], F.lit(True)), F.lit(rule[0])) for rule in thresholds]), lambda name: name.isNotNull()
    )
    base = reduce(lambda a, b: a | b, [_broken(rule) for rule in thresholds if rule[0] in BASE_SIGNALS], F.lit(False))
    return scored.withColumn("broken_rules", broken).withColumns(
        {"base_failed": base, "kept": F.size("broken_rules") == 0}
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals and verdict of every stored document."""
    return quality_rules(table(spark, folder, "documents").select("doc_id", "text", "lang"), lang="lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "broken_rules",
    )
