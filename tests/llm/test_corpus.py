"""Corpus operators on small rows made up for the tests, against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
import tempfile
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from pagemill.llm import decontaminate, language, licenses, mixing, near_copies, packed_ids, quality, quotes, sharding
from pagemill.llm import token_counts, token_files
from pagemill.llm.fm_index import FMIndex
from pagemill.llm.word_encoder import WordEncoder
from pagemill.session import local_session, run_dir

VOCABULARY = "the of and a to in river stone cloud lamp green walks slowly over under never often house tree bird".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def spark():
    return local_session(cores=4, partitions=4, app="corpus-tests", folder=tempfile.mkdtemp(prefix="corpus-test-"))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented prose with odd cases: none, empty, blank, one word, exact and near copies, a long text."""
    rng = random.Random(3)
    prose = [" ".join(rng.choices(VOCABULARY, k=rng.randint(20, 120))) + "." for _ in range(30)]
    near = [prose[0].replace("river", "River"), prose[0] + " end", " ".join(prose[1].split()[:-2])]
    return [None, "", " \n ", "one", *prose, prose[0], prose[0], *near, "\n".join(prose), "a  b\n\nc\n\nc"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_index_finds_every_occurrence():
    codes = np.append(np.random.default_rng(1).integers(0, 4, 3000), 4)
    index = FMIndex(codes)
    for phrase in ([1], [0, 1, 2], [3, 3, 3, 3], [2, 1, 0, 3, 1, 2, 2]):
        n = len(phrase)
        low, high = index.search(np.array([[-1] * (8 - n) + phrase]))
        want = [k for k in range(len(codes) - n + 1) if codes[k : k + n].tolist() == phrase]
        assert sorted(index.locate(np.arange(low[0], high[0]))) == want


def test_benchmark_phrases_are_found_and_cut(spark, docs, texts):
    words = texts[5].split()
    items = [("long", " ".join(words[3:17])), ("short", "Lamp, STONE"), ("none", None), ("blank", " ")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontaminate.find_benchmark_phrases(docs, benchmark).collect()}
    phrases = {tuple(w.lower() for w in words[k : k + 10]): "long" for k in range(3, 8)} | {("lamp", "stone"): "short"}
    for k, text in enumerate(texts):
        own = re.findall("[a-z0-9]+", (text or "").lower())
        hit, names = set(), set()
        for phrase, name in phrases.items():
            for at in range(len(own) - len(phrase) + 1):
                if tuple(own[at : at + len(phrase)]) == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    names.add(name)
        spans = {w for s in found[k].spans for w in range(s.begin, s.end)}
        assert (found[k].n_words, spans, found[k]["items"]) == (len(own), hit, sorted(names))
    left = decontaminate.remove_benchmark_phrases(docs, benchmark)
    assert left.columns == docs.columns
    kept = {r.doc_id: r.text for r in left.collect()}
    assert all(kept[k] == texts[k] for k in kept if not found[k].spans)
    assert "lamp stone" not in " ".join(t for t in kept.values() if t)


def _component_ids(texts: list[str | None], n: int, percent: int) -> list[int]:
    """Every pair compared, in plain Python."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_copies_match_all_pairs(docs, texts):
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs, 4, 85).collect()}
    assert [got[k] for k in range(len(texts))] == _component_ids(texts, 4, 85)


def test_one_near_copy_of_a_group_stays(docs, texts):
    doubled = docs.union(docs.where("doc_id = 5"))
    left = sorted(r.doc_id for r in near_copies.drop_near_copies(doubled).collect())
    assert left == sorted(set(_component_ids(texts, 5, 80)))


def test_a_copy_without_an_id_leaves_the_others_linked(spark):
    text, big = " ".join(VOCABULARY), 2**60 + 1
    docs = spark.createDataFrame([(None, text), (big, text), (big + 1, text), (big + 2, "one two")], "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, r.component_id) for r in near_copies.near_copy_groups(docs).collect()} == {
        (None, big), (big, big), (big + 1, big), (big + 2, big + 2)}
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == {None, big, big + 2}


def test_near_copies_leave_no_texts_or_prefixes_on_disk(spark):
    rng = random.Random(9)
    # invented words; every text has a near copy
    texts = [" ".join(f"{rng.getrandbits(32):x}" for _ in range(400)) for _ in range(300)]
    rows = [(2 * k + copy, text + " end" * copy) for k, text in enumerate(texts) for copy in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stored = lambda: sum(f.stat().st_size for f in Path(run_dir(spark, "any")).parents[1].rglob("*.parquet"))
    before = stored()
    groups = near_copies.near_copy_groups(docs)
    assert stored() - before < sum(len(text) for _, text in rows) / 10
    assert {(r.doc_id, r.component_id) for r in groups.collect()} == {(k, k - k % 2) for k, _ in rows}


def test_language_needs_letters_and_a_near_centroid(spark):
    rng = random.Random(5)
    # invented words of two made-up languages
    make = lambda syllables: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(40))
    rows = [(make(["the", "ing", "and", "er"]), "x") for _ in range(60)] + [(make(["zo", "ka", "mi", "ru"]), "y") for _ in range(60)]
    model = language.fit_languages(spark.createDataFrame([*rows, (None, "x"), ("12", "y"), ("abc", None)], "text string, lang string"))
    asked = [(make(["the", "ing", "and", "er"]), "x", False), (make(["zo", "ka", "mi", "ru"]), "y", False),
             ("漢字仮名交じり文", None, True), ("12 !", "und", True), ("", "und", True), (None, "und", True)]
    asked = [(k, *row) for k, row in enumerate(asked)]
    frame = spark.createDataFrame(asked, "k long, text string, want string, far boolean")
    for r in language.predict_language(frame, model).collect():
        assert r.rejected == r.far and 0 <= r.score <= 1
        assert r.want is None or r.lang_pred == r.want


#: Words from which the tests make up texts without sense.
WORDS = {
    "en": "all human beings are born free and equal in dignity rights they endowed with reason conscience should act towards one another spirit of brotherhood everyone is entitled to the freedoms set forth this declaration without distinction any kind such as race colour sex language religion political or other opinion",
    "es": "todos los seres humanos nacen libres e iguales en dignidad y derechos dotados como están de razón conciencia deben comportarse fraternalmente unos con otros toda persona tiene las libertades proclamados esta declaración sin distinción alguna raza color sexo idioma religión opinión política cualquier otra índole",
    "de": "alle menschen sind frei und gleich an würde rechten geboren sie mit vernunft gewissen begabt sollen einander im geist der brüderlichkeit begegnen jeder hat anspruch auf die in dieser erklärung verkündeten rechte freiheiten ohne irgendeinen unterschied etwa nach rasse hautfarbe geschlecht sprache religion",
    "it": "tutti gli esseri umani nascono liberi ed eguali in dignità e diritti essi sono dotati di ragione coscienza devono agire uni verso altri spirito fratellanza ad ogni individuo spettano le libertà enunciate nella presente dichiarazione senza distinzione alcuna per ragioni razza colore sesso lingua religione",
    "pt": "todos os seres humanos nascem livres e iguais em dignidade direitos dotados de razão consciência devem agir uns para com outros espírito fraternidade podem invocar as liberdades proclamados na presente declaração sem distinção alguma nomeadamente raça cor sexo língua religião opinião política ou outra",
    "nl": "alle mensen worden vrij en gelijk in waardigheid rechten geboren zij zijn begiftigd met verstand geweten behoren zich jegens elkander een geest van broederschap te gedragen ieder heeft aanspraak op vrijheden deze verklaring opgesomd zonder enig onderscheid welke aard ook zoals ras kleur geslacht taal",
}


def test_long_texts_of_unlearned_languages_are_rejected(spark):
    rng = random.Random(8)
    make = lambda lang, n: " ".join(rng.choices(WORDS[lang].split(), k=n))
    labelled = [(make(lang, rng.randint(3, 200)), lang) for lang in ("en", "es", "de") for _ in range(100)]
    model = language.fit_languages(spark.createDataFrame(labelled, "text string, lang string"))
    asked = [(make(lang, n), lang) for lang in WORDS for n in (60, 120, 400) for _ in range(5)]
    asked += [(word, lang) for lang, word in (("en", "everyone"), ("es", "libertades"), ("de", "menschen"))]
    for r in language.predict_language(spark.createDataFrame(asked, "text string, lang string"), model).collect():
        assert r.rejected == (r.lang in ("it", "pt", "nl")), (r.lang, r.score, len(r.text))
        assert r.rejected or r.lang_pred == r.lang


def test_copies_do_not_crowd_out_a_language(spark):
    rng = random.Random(9)
    make = lambda lang: " ".join(rng.choices(WORDS[lang].split(), k=30))
    rows = [(make(lang), lang) for lang in ("en", "es") for _ in range(60)] + [(make("en"), "en")] * 20000
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample_per_language=30)
    assert set(model.languages) == {"en", "es"} and model.languages.count("en") == language.CENTROIDS


def test_mixture_meets_its_budgets(docs):
    mixed = mixing.mix_sources(docs, max_repeats=2).collect()
    assert {r.doc_id for r in mixed} == {r.doc_id for r in docs.collect()}
    assert max(r.epoch for r in mixed) <= 1 and all(0 <= r.position <= 1 for r in mixed)
    sizes = [(1000.0, 1), (100.0, 2), (10.0, 1)]
    exponent, budget = mixing.fit_exponent(sizes, target_entropy=0.9, budget=1210)
    assert budget == 1210 and abs(mixing._weights(sizes, exponent)[1] - 0.9) < 1e-6
    exponent, budget = mixing.fit_exponent(sizes, max_repeats=3)
    weights = mixing._weights(sizes, exponent)[0]
    assert abs(max(budget * w / s for w, (s, _) in zip(weights, sizes)) - 3) < 1e-6


def test_stored_languages_reach_their_weights(spark, sf001):
    """Shares of the mixture against natural shares raised to the one exponent that gives the target entropy."""
    size = Counter()
    for r in spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect():
        size[r.lang] += len(re.findall(r"[^\t-\r ]+", r.text or ""))
    total = sum(size.values())
    power = lambda e: {k: n**e / sum(m**e for m in size.values()) for k, n in size.items()}
    entropy = lambda shares: -sum(w * math.log(w) for w in shares.values()) / math.log(len(size))
    assert entropy(power(1)) < 0.95
    exponent = max(e / 1000 for e in range(1000) if entropy(power(e / 1000)) >= 0.95)

    rows = mixing.document_mixture(spark, sf001).collect()
    mixed = Counter()
    for r in rows:
        mixed[r.lang] += r.n_tokens
    assert sum(mixed.values()) == pytest.approx(total, rel=0.02)
    assert {k: n / total for k, n in mixed.items()} == pytest.approx(power(exponent), abs=0.02)
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)


def test_sources_of_nearly_one_size_are_used_in_full(spark):
    rows = spark.range(40114).selectExpr("id AS doc_id", "IF(id < 20010, 'a', IF(id < 40014, 'b', 'c')) AS source", "'w' AS text")
    assert mixing.mix_sources(rows, max_repeats=300).select("doc_id").distinct().count() == 40114


def test_texts_without_words_stay_in_a_single_pass(spark):
    rows = spark.range(2000).selectExpr("id AS doc_id", "'a' AS source", "IF(id < 3, 'w', ' ') AS text")
    assert mixing.mix_sources(rows, budget="corpus").count() == 2000


def test_ring_balances_and_moves_little():
    loads = {k: 100 + k % 7 for k in range(5000)}
    before, after = sharding.place_cells(loads, 10, headroom=0.01), sharding.place_cells(loads, 11, headroom=0.01)
    for placed, shards in ((before, 10), (after, 11)):
        total = [sum(loads[c] for c, s in placed.items() if s == k) for k in range(shards)]
        assert max(total) <= sum(total) / shards * 1.01 + 106
    assert sum(before[c] != after[c] for c in loads) < 0.4 * len(loads)


def test_every_row_gets_a_shard(docs):
    placed = sharding.ring_shards(docs.withColumnRenamed("source", "shard"), 4).collect()
    assert len(placed) == docs.count() and {r.shard for r in placed} <= set(range(4))


def test_packed_ids_round_trip():
    rng = np.random.default_rng(2)
    for n in (1, 1023, 1024, 3000):
        for most in (0, 1, 50_000, 2**32 - 1):
            ids = rng.integers(0, most, n, dtype=np.uint32, endpoint=True)
            got, keys, lengths = packed_ids.decode_file(packed_ids.encode_file(ids, np.array([7]), np.array([n])))
            assert (got == ids).all() and keys[0] == 7 and lengths[0] == n


def test_token_files_give_back_every_document(docs, texts, tokenizer):
    folder = tempfile.mkdtemp(prefix="token-files-test-")
    manifest = token_files.write_token_files(docs, folder, tokenizer, file_ids=500)
    plain, start = WordEncoder(tokenizer).tokenizer, 0
    for r in sorted(token_files.read_token_files(manifest, folder).collect()):
        n = len(plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids) + 1
        assert (r.start, r.n_tokens) == (start, n)
        start += n


def test_encoder_agrees_with_the_tokenizer_on_odd_texts(tokenizer):
    encoder, rng = WordEncoder(tokenizer), random.Random(6)
    # made-up texts of difficult parts
    parts = ["a", "'s", "  ", " ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "é", "漢", "12", ".", "<|endoftext|>", "Ġ", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 24)))
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_edited_texts_are_counted_as_if_encoded_anew(texts, tokenizer):
    encoder, rng = WordEncoder(tokenizer), random.Random(4)
    for text in texts:
        text = text or ""
        tree = token_counts.TokenTree.of_leaves(token_counts.encode_leaves(encoder, text))
        for _ in range(6):
            edit = (rng.randint(0, len(text) + 1), rng.choice([0, 1, 40]), rng.choice(["", " ", "'s", "é\n", " words " * 90]))
            text, tree, _ = token_counts.apply_edit(encoder, text, tree, *edit)
            assert tree.n_tokens == len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_quality_signals(spark):
    repeated = " ".join(f"w{k}" for k in range(12))
    rows = [(0, None), (1, ""), (2, f"{repeated} the\n{repeated}\n\n{repeated}"), (3, "the " + " ".join(f"v{k}" for k in range(30)))]
    got = {r.doc_id: r for r in quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(got[k].n_words, got[k].n_repeat_words, got[k].n_dup_lines) for k in range(4)] == [(0, 0, 0), (0, 0, 0), (37, 36, 1), (31, 0, 0)]
    assert [got[k].kept for k in range(4)] == [False, False, False, True]


def test_stop_words_are_asked_only_of_listed_languages(spark):
    # made-up texts without a stop word of any list
    text = " ".join(f"слово{k}" for k in range(30))
    rows = spark.createDataFrame([("ru", text), ("en", text), ("en-GB", text), (None, text)], "lang string, text string")
    assert {(r.lang, r.kept) for r in quality.quality_rules(rows, lang="lang").collect()} == {
        ("ru", True), ("en", False), ("en-GB", False), (None, False)}


def test_license_notices_are_found_anywhere(spark):
    filler = " ".join(f"w{k}" for k in range(50))
    rows = [(k, f"{filler} {notice}. {filler}") for k, (_, notice) in enumerate(licenses.NOTICES)] + [(99, filler), (100, None), (101, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.notice) for r in found} >= {(k, n) for k, (_, n) in enumerate(licenses.NOTICES)}
    assert max(r.doc_id for r in found) < 99


def test_long_notices_similar_licenses_and_tags(spark):
    long = " ".join(f"term{k}" for k in range(900))  # a made-up license text
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published"
    texts = [f"Before. {long} After.", gnu.format("Lesser General"), gnu.format("General"),
             "This work is under a Creative Commons Attribution 4.0 International License.",
             "(c) 2020 A. Nobody. All rights reserved.",  # a footer, made up, that grants and forbids nothing by itself
             "x\n<!-- SPDX-License-Identifier: Zlib OR (MIT AND 0BSD)-->\n// spdx-license-identifier: EUPL-1.2\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(docs, notices=(*licenses.NOTICES, ("long", long))).collect()
    assert {(r.doc_id, r.license) for r in found} == {
        (0, "long"), (1, "LGPL"), (2, "GPL"), (3, "CC-BY-4.0"), (5, "Zlib OR (MIT AND 0BSD)"), (5, "EUPL-1.2")}
    three_clauses = next(notice for name, notice in licenses.NOTICES if name == "BSD-3-Clause")
    found = licenses.scan_licenses(spark.createDataFrame([(1, three_clauses)], "doc_id long, text string")).collect()
    assert {r.license for r in found} == {"BSD", "BSD-3-Clause"}


def test_replies_follow_their_quotes(spark):
    # made-up mails
    rows = [(1, "user", "How are you?"), (2, None, "> How are you?\nFine."), (3, "user", "> > How are you?\n> fine.\n\nGood!"),
            (4, "user", "> nobody wrote this\nHm"), (5, "user", None)]
    got = {r.message_id: r for r in quotes.format_chats(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}
    assert [(got[k].conversation_id, got[k].depth, got[k].reply_to) for k in range(1, 6)] == [(1, 0, None), (1, 1, 1), (1, 2, 2), (4, 0, None), (5, 0, None)]
    assert [got[k].content for k in range(1, 6)] == ["How are you?", "Fine.", "Good!", "Hm", ""]


def test_common_answers_stay_in_their_conversation(spark):
    # made-up mails
    rows = [
        (1, "Thanks!"), (2, "Here is\nthe plan."), (3, "> Here is\n> the plan.\n\nThanks!"), (4, "> Thanks!\nWelcome."),
        (5, "Other\nnews."), (6, "> Other\n> news.\nThanks!"),
        (7, "> > Here is\n> > the plan.\n> Thanks!\nSure"),  # the words before it tell which "Thanks!" is meant
        (8, "Any time\n> Thanks!\n> > Other\n> > news."),  # the same, with the quotes below
        (9, "> Dear all,\n> Thanks!\nHm"),  # a message that isn't there, with a line that several others wrote
        (10, "> the plan.\n> and more\nYes"),  # one line is found, and only one message wrote it
    ]
    mails = spark.createDataFrame(rows, "message_id long, text string").selectExpr("*", "'user' AS role")
    got = {r.message_id: (r.reply_to, r.conversation_id) for r in quotes.format_chats(mails).collect()}
    assert got == {1: (None, 1), 2: (None, 2), 3: (2, 2), 4: (3, 2), 5: (None, 5), 6: (5, 5), 7: (3, 2), 8: (6, 5), 9: (None, 9), 10: (2, 2)}


def test_repeated_missing_and_extreme_ids(spark):
    # made-up mails
    rows = [(-(2**62), "first"), (2**62, "> first\nsecond"), (2**62, "> first\nagain"), (None, "> first\nx"), (None, None)]
    mails = spark.createDataFrame(rows, "message_id long, text string").selectExpr("*", "'user' AS role")
    got = sorted((r.content, r.reply_to) for r in quotes.format_chats(mails).collect())
    assert got == [("", None), ("again", -(2**62)), ("first", None), ("second", -(2**62)), ("x", None)]
    assert quotes.format_chats(mails.limit(0)).count() == 0


def test_long_and_short_threads_end_at_their_first_message(spark):
    # made-up mails: in each thread, every mail quotes the one before it
    lengths = [1, 2, 3, 4, 5, 8, 9, 37]
    rows = [(100 * t + k, f"> mail {k - 1} of {t}\nmail {k} of {t}" if k else f"mail 0 of {t}") for t, n in enumerate(lengths) for k in range(n)]
    mails = spark.createDataFrame(rows, "message_id long, text string").selectExpr("*", "'user' AS role")
    got = {(r.message_id, r.conversation_id, r.depth) for r in quotes.format_chats(mails).collect()}
    assert got == {(m, m // 100 * 100, m % 100) for m, _ in rows}


def test_empty_tables(spark, tokenizer):
    empty = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id string, text string")
    assert near_copies.drop_near_copies(empty).count() == 0
    assert decontaminate.remove_benchmark_phrases(empty, items).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert sharding.ring_shards(empty, 3).count() == 0
    assert language.predict_language(empty, language.fit_languages(empty)).count() == 0
    assert token_counts.count_tokens(empty, tokenizer).count() == 0
    assert quality.quality_rules(empty).count() == licenses.scan_licenses(empty).count() == 0
