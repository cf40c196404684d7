"""Corpus operators on small made-up rows: brute force, round trips, held-out accuracy, odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from periodica.llm import (cells, components, compression_rules, language, language_model, mixing, near_duplicates,
                           packing, personal_data, toxicity, url_filter, vector_search)

WORDS = [a + b for a in ("ka", "mo", "ti", "re", "su") for b in ("n", "la", "ro", "st", "ve", "dim")]
# Made up for the tests: nulls, blanks, a very long text, repeats, and a null id.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word " * 60_000), (5, "same text here"), (5, "same text here"), (None, "no id")]
SCHEMA = "doc_id long, text string, lang string, source string, score double, rank int"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, 0.5, 1) for i, t in rows], SCHEMA)


def prose(seed, n=80):
    picked = random.Random(seed)
    return " ".join(picked.choice(WORDS) for _ in range(n))


def test_components_of_chains_and_hubs(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (1, 2)]
    found = {r["node"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(cells, "BLOCK", 8)  # groups below are cut into blocks
    rows, picked = list(ODD), random.Random(3)
    for doc in range(10, 90):
        words = prose(doc % 3, 120).split()
        for _ in range(picked.randrange(4)):
            words[picked.randrange(120)] = "edit" + str(doc)
        rows.append((doc, " ".join(words).upper() if doc % 2 else "\n".join(words)))
    got = near_duplicates.near_duplicate_groups(table(spark, rows), percent).collect()
    assert len(got) == len(rows)
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets if doc is not None}
    for _ in range(len(group)):
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    for row in got:
        assert row["component_id"] == group.get(row["doc_id"])
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["kept"] == (row["doc_id"] is None or row["doc_id"] == row["component_id"])


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = prose(1, 120).split()
    edited = [*words[:40], "one", *words[41:80], "two", *words[81:]]  # 106 of 126 shingles in common
    docs = table(spark, [(1, " ".join(words)), (2, " ".join(edited)), (3, prose(2, 120))])
    assert {r["doc_id"] for r in corpus_pipeline.without_copies(spark, docs, "").collect()} == {1, 3}


def test_packing_places_every_token_once(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up for the test: texts that spell out a special token.
    special = [(60, "one <|endoftext|> two  <|endoftext|><|endoftext|>\n"), (61, "<|endoftext|"), (62, "<|endoftext|>")]
    rows = [*ODD, *special, *((k, prose(k, k * 3)) for k in range(10, 60))]
    got = packing.pack_documents(table(spark, rows), ranks, capacity=256).collect()
    texts, pieces = dict(rows), {}
    for row in got:
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0]
        part = ids[row["start"]:row["start"] + row["length"]]
        assert len(part) == row["length"] and zlib.crc32(np.array(part, "<u4").tobytes()) == row["ids_crc32"]
        pieces.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in pieces.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(pieces) <= 1.03 * sum(row["length"] for row in got) / 256 + 1
    assert packing.pack_documents(table(spark, []), ranks).count() == 0


def test_only_the_first_piece_of_a_document_is_short(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up for the test: a long text, one that fills two sequences, and a million blanks.
    rows = {1: prose(1, 900), 2: " a" * 511, 3: " " * 1_000_000}
    got = packing.pack_documents(table(spark, rows.items()), ranks, capacity=256).collect()
    for doc, text in rows.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        pieces = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got if r["doc_id"] == doc)
        assert [piece for piece, *_ in pieces] == list(range(-(-len(ids) // 256)))
        assert all(length == 256 for _, _, length, _ in pieces[1:]) and pieces[0][2] == (len(ids) - 1) % 256 + 1
        for _, start, length, crc in pieces:
            assert zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes()) == crc


def test_plan_holds_each_piece_once():
    histogram = {3: 70, 5: 11, 7: 40, 10: 9}
    plan = packing.plan_sequences(histogram, capacity=10)
    held = Counter()
    for sequence, times in plan:
        assert sum(sequence) <= 10
        held.update({length: n * times for length, n in Counter(sequence).items()})
    assert held == Counter(histogram)
    assert sum(times for _, times in plan) == 9 + 40 + 10 + 6  # 10, 7+3, 3+3+3 and 5+5


def test_compression_rules(spark):
    noise = "".join(random.Random(1).choices([chr(k) for k in range(0x4E00, 0x9000)], k=9000))
    rows = [*ODD, (10, prose(1, 400)), (11, " ".join(re.findall("..", noise))), (12, "a b c a b c x")]
    got = {row["doc_id"]: row for row in compression_rules.compression_rules(table(spark, rows)).collect()}
    assert got[1]["n_words"] == got[2]["n_words"] == 0 and got[1]["base_failed"]
    assert got[4]["n_repeat_words"] == 60_000 and not got[4]["kept"]
    assert got[12]["n_repeat_words"] == 6 and got[12]["word_chars"] == 7
    assert not got[11]["kept"] and not got[11]["base_failed"]
    text = "one | two\nthree\none | two\n\n\nthree #\n"
    assert compression_rules.measure(text, zstandard.ZstdCompressor())[:4] == (9, 25, 3, 1)


def test_compression_limits_follow_the_corpus(spark):
    def letters(seed):
        picked = random.Random(seed)
        return " ".join("".join(picked.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=6)) for _ in range(400))

    # Made up for the test: common texts, texts that say a fifth of their words twice, and random letters.
    rows = [*((k, prose(k, 500)) for k in range(200)),
            *((300 + k, prose(300 + k, 400) + " " + prose(300 + k, 100)) for k in range(5)),
            *((400 + k, letters(k)) for k in range(5))]
    got = {row["doc_id"]: row for row in compression_rules.compression_rules(table(spark, rows)).collect()}
    odd = [row for doc, row in got.items() if doc >= 300]
    assert not any(row["base_failed"] or row["kept"] for row in odd)
    assert sum(got[k]["kept"] for k in range(200)) >= 195


def test_languages_and_toxicity_on_held_out_texts(spark):
    def text(doc):
        words = prose(doc, 30).split()
        return " ".join(w[::-1] if doc % 2 else w for w in words) + (" grubnik grubnik you grubnik" if doc % 3 == 0 else "")

    made = [(k, text(k)) for k in range(240)]
    model = language.train_languages([(t, "ba" if k % 2 else "ab") for k, t in made[:160]])
    got = {r["doc_id"]: r for r in language.identify(table(spark, [*ODD, *made, (999, "12 34")]), model).collect()}
    assert all(got[k]["lang_pred"] == ("ba" if k % 2 else "ab") for k in range(160, 240))
    assert got[999]["lang_pred"] == "und" and all(0 <= r["score"] <= 1 for r in got.values())
    tagger = toxicity.train_toxicity([(t, int(k % 3 == 0)) for k, t in made[:160]])
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(table(spark, [*ODD, *made]), tagger).collect()}
    assert all(scored[k]["predicted"] == (k % 3 == 0) for k in range(160, 240))
    start, end = map(int, scored[162]["spans"].split(",")[0].split(":"))
    assert dict(made)[162][start:end].startswith("grubnik")
    assert toxicity.without_toxic(table(spark, made), tagger).count() == 160
    for empty in (language.train_languages([]), toxicity.train_toxicity([])):
        assert empty is not None


def test_forward_backward_equals_enumeration():
    odds, links = np.array([0.3, 2.0, 0.7, 5.0]), (1.0, 0.4, 0.6, 2.0)
    marginals = toxicity.marginals_from(odds, np.array([3, 1]), links)
    weights = {}
    for tags in np.ndindex(2, 2, 2):
        weight = np.prod([odds[k] for k in range(3) if tags[k]])
        weights[tags] = weight * np.prod([links[2 * a + b] for a, b in zip(tags, tags[1:], strict=False)])
    expected = [sum(w for t, w in weights.items() if t[k]) / sum(weights.values()) for k in range(3)]
    assert np.allclose(marginals, [*expected, 5 / 6])


def test_long_texts_are_tagged_in_one_piece(monkeypatch):
    odds = np.exp(np.random.default_rng(2).normal(-1, 2, 1270))
    lengths, links = np.array([3, 0, 1000, 256, 10, 1]), (1.0, 0.2, 0.3, 4.0)
    in_chains = toxicity.marginals_from(odds, lengths, links)
    monkeypatch.setattr(toxicity, "CHAIN_WORDS", 10_000)
    assert np.allclose(in_chains, toxicity.marginals_from(odds, lengths, links))


def test_language_model_starts_from_one_text_of_each_id(spark, monkeypatch):
    monkeypatch.setattr(language_model, "START_TEXTS", 3)
    docs = table(spark, [*ODD, *((7, f"copy {k}") for k in range(50)), (8, "other")])
    texts = language_model.starting_texts(docs)
    assert len(texts) == 3 and sum(text.startswith("copy") for text in texts) <= 1


def test_language_model_scores(spark):
    docs = table(spark, [*ODD, *((k, prose(k)) for k in range(10, 60))])
    counts = language_model.count_words(docs)
    model = language_model.train_model(docs, counts)
    got = language_model.score_texts(docs, model, counts).collect()
    words = Counter(w for r in docs.collect() for w in language_model.tokens_of(r["text"]))
    n, v = sum(words.values()), len(words)
    assert len(got) == docs.count() and {r["train_tokens"] for r in got} == {n}
    by_id = {r["doc_id"]: r for r in got}
    tokens = language_model.tokens_of(prose(20))
    assert by_id[20]["base_score"] == pytest.approx(sum(np.log10((words[w] + 1) / (n + v + 1)) for w in tokens))
    assert by_id[1]["n_tokens"] == by_id[2]["n_tokens"] == 1
    every = np.arange(language_model.CLASSES)
    given = np.full_like(every, 3)
    assert (10 ** language_model.class_log10(model.vectors, every, given, given)).sum() == pytest.approx(1, abs=1e-4)
    nothing = table(spark, [])
    assert language_model.train_model(nothing, language_model.count_words(nothing)) is None
    assert language_model.score_texts(docs, None, counts).where("doc_id = 4 AND n_tokens = 60001").count() == 1


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(vector_search, "DIMENSION_BLOCK", 4)
    values = np.random.default_rng(5).normal(0, 1, (300, 12)).round(1)
    values[40:60] = values[0]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(values)]
    odd = [(1000, None, 0), (1050, [float("nan")] * 12, 0), (1100, [1.0, None] * 6, 0), (None, [1.0] * 12, 0), (1150, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    got = {tuple(r) for r in vector_search.nearest(frame, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(values * 256).astype(int)
    want = set()
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        want |= {(query, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(best)}
    assert got == want


def test_search_is_exact_for_large_components(spark):
    # Beyond 2^53 doubles skip integers: rows 2 and 3 differ by less than a double can tell.
    rows = [(50, [3e6, 1.0, 70_000.0]), (1, [70_000.0, 0.0, 0.0]), (2, [3e9, 0.0, 1.0]), (3, [3e9, 1 / 256, 1.0]),
            (4, [1e300, 0.0, 0.0]), (5, [2e200, 0.0, 0.0]), (6, [-1e300, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["score"] for r in vector_search.nearest(frame, F.col("vec_id") == 50, 6).collect()}

    def score(row):
        return sum(int(np.floor(a * 256)) * int(np.floor(b * 256)) for a, b in zip(rows[0][1], row, strict=True))

    assert got == {k: min(max(score(v), -2**63), 2**63 - 1) for k, v in rows[1:]}


def test_blocks_follow_redirects_and_allows_win(spark):
    def link(url):
        return f'<html><link href="{url}" rel="canonical"></html>'

    pages = spark.createDataFrame([
        (1, "http://bad.test/x", None, "r"), (2, "https://a.test/1#top", link("http://bad.test/x"), "r"),
        (3, "http://b.test/2", '<meta http-equiv="refresh" content="0; url=https://a.test/1">', "r"),
        (4, "http://good.test/", link("/home"), "r"), (5, "http://good.test/home", link("http://bad.test/y"), "r"),
        (6, "http://c.test/3", link("http://good.test/home"), "r"), (7, None, None, "r"), (8, "no address", "<p>", "r"),
        (9, "http://SUB.Bad.test/x?q", None, "r")], "page_id long, url string, html string, rule string")
    rules = (("block", "bad.test", "/"), ("allow", "good.test", "/home"))
    got = {r["page_id"]: r for r in url_filter.judge_pages(pages, url_filter.page_links(pages), rules).collect()}
    assert {k for k, r in got.items() if r["verdict"] == "block"} == {1, 2, 3, 9}
    assert (got[9]["host"], got[9]["path"], got[9]["rule"]) == ("sub.bad.test", "/x", "bad.test/")
    assert (got[7]["host"], got[7]["path"], got[7]["rule"], got[7]["verdict"]) == ("", "", None, "allow")


@pytest.mark.parametrize("target, address", [
    ("http://bad.test/x?a=1&amp;b=2", "bad.test/x?a=1&b=2"), ("?page=2", "good.test/a/b.html?page=2"), ("../x", "good.test/x"),
    ("./../../x/./y/", "good.test/x/y"), ("//Bad.test/x#part", "bad.test/x"), ("c", "good.test/a/c"),
    ("#top", "good.test/a/b.html?q=1"),    ("/", "good.test"), ("https://bad.test/x/../y", "bad.test/y")])
def test_links_lead_to_the_address_a_browser_would_open(spark, target, address):
    pages = spark.createDataFrame([("http://Good.test/a/b.html?q=1", f'<link rel="canonical" href="{target}">'), (None, "<p>"), ("x", None)],
                                  "url string, html string")
    found = [tuple(r) for r in url_filter.page_links(pages).collect()]
    assert found == [("good.test/a/b.html?q=1", address)]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_pages(pages, url_filter.page_links(pages)).collect() == []


def test_mix_meets_targets(spark):
    rows = [(k, prose(k, 20 + k % 7), "en" if k % 4 else "fr", "big" if k % 3 else None, 0.0, 1) for k in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    target = {"language": {"en": 0.5, "fr": 0.5}, "source": {"big": 0.6}}
    mixed = mixing.mix_documents(docs, target, keep=0.4)
    expected = mixed.groupBy("lang").agg(F.sum(F.col("_words") * F.col("_probability")).alias("w")).collect()
    assert expected[0]["w"] == pytest.approx(expected[1]["w"], rel=0.01)
    assert mixing.mixed_to_weights(docs, targets=target, keep=0.4).columns == docs.columns
    assert mixing.mix_documents(table(spark, ODD)).count() == len(ODD)
    assert mixing.mix_documents(table(spark, [])).count() == 0


def test_default_mix_meets_every_margin(spark):
    # Made up for the test: one source and the common topic hold nearly all words.
    rows = [(k, prose(k, 40) + (" | " if k % 50 == 0 else ""), "fr" if k % 9 == 0 else "en",
             f"small{k % 3}" if k % 20 < 3 else "hot", 0.0, 1) for k in range(900)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA)).cache()
    for margin in ("_source", "_language", "_topic"):
        sums = np.array([(r["had"], r["got"]) for r in mixed.groupBy(margin).agg(
            F.sum("_words").alias("had"), F.sum(F.col("_words") * F.col("_probability")).alias("got")).collect()], float)
        assert sums[:, 1] / sums[:, 1].sum() == pytest.approx(mixing.default_targets(sums[:, 0]), rel=0.01)
    assert mixed.where("_probability > 1").isEmpty()


def test_a_small_source_does_not_shrink_the_mix(spark):
    rows = [(k, prose(k, 40), "en", f"big{k % 2}", 0.0, 1) for k in range(400)]
    small = [(1000, prose(5, 10), "en", "tiny", 0.0, 1)]

    def size(found) -> float:
        return found.agg(F.sum(F.col("_words") * F.col("_probability"))).first()[0]

    alone = size(mixing.mix_documents(spark.createDataFrame(rows, SCHEMA)))
    assert alone == pytest.approx(0.7 * 400 * 40, rel=0.01)
    for targets in (None, {"source": {"tiny": 0.4}}):
        joined = mixing.mix_documents(spark.createDataFrame(rows + small, SCHEMA), targets)
        assert size(joined) == pytest.approx(alone, rel=0.01)
        assert joined.where("_source = 'tiny'").first()["_probability"] == pytest.approx(1)


def test_a_target_for_the_smallest_of_many_sources_is_met(spark):
    rows = [(k, prose(k, 20), "en", f"s{k % 230:03d}", 0.0, 1) for k in range(690)] + [
        (k, prose(k, 20), "en", "small", 0.0, 1) for k in (1000, 1001)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), {"source": {"small": 0.002}})
    weights = {r["_source"]: r["w"] for r in mixed.select("_source", "_weight").distinct()
               .groupBy("_source").agg(F.sum("_weight").alias("w")).collect()}
    assert weights["small"] == pytest.approx(0.002, rel=0.01)


def test_national_phones_and_rewritten_addresses_are_found(spark):
    # Made-up contact data: certain forms to learn from, then other forms and harmless numbers.
    rows = [(k, f"{prose(k, 5)} +1 ({200 + k}) 555-0{100 + k} {prose(k, 3)} ann.b{k}@mail{k % 7}.example.org so") for k in range(150)]
    personal = ["(202) 555-0147", "202-555-0147", "jane [at] example.org", "jane(at)example.org"]
    harmless = ["2023-11-02", "1 250 000", "8675309123", "4111111111111112", "ab2025550147cd", "dinner @ noon", "hello @friend."]
    rows += [(1000 + k, f"ask {value} now") for k, value in enumerate(personal + harmless)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(table(spark, rows)).collect()}
    for k, value in enumerate(personal + harmless):
        assert clean[1000 + k] == f"ask {personal_data.TAG if value in personal else value} now"


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, value):
        digits = [int(d) for d in value if d.isdigit() and d.isascii()]
        doubled = [d * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind != "ip" or max(map(int, value.split("."))) <= 255,
                "card": 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": 8 <= len(digits) <= 15}[kind]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items()
                    for m in re.finditer(pattern, text or "") if valid(kind, m[0]))


def test_long_lists_of_numbers(spark):
    # Made-up phone numbers, many in one text, which is redacted in several pieces.
    text = "".join(f"+1 {2_000_000_000 + 7 * k}, {k} " for k in range(4000))
    docs = table(spark, [(1, text), (2, "")])
    row = personal_data.list_spans(docs).where("doc_id = 1").first()
    assert row["n_phone"] == 4000 and row["spans"] == plain_spans(text)
    clean = personal_data.redact(docs).where("doc_id = 1").first()["text"]
    assert clean == "".join(f"{personal_data.TAG}, {k} " for k in range(4000))


def test_personal_data_equals_plain_patterns(spark):
    picked = random.Random(11)
    # Made-up contact data and fragments of it, joined at random.
    parts = ["a.b@c-d.com", "_x", "@", ".", "10.0.0.255", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", " ", "-",
             "+1 (202) 555-0147", "+", "7", "é\U0001F600", "\n", "(at) mail.org", "word"]
    rows = [*ODD, *((k, "".join(picked.choices(parts, k=12))) for k in range(10, 300)), (400, "9" * 40_000 + "@"),
            (401, "c" * 200_000 + " a@b.c")]
    docs = table(spark, rows)
    texts = dict(rows)
    for row in personal_data.list_spans(docs).collect():
        base = plain_spans(texts[row["doc_id"]]) if row["doc_id"] != 401 else "email:200001:200006"
        assert row["base_sha256"] == hashlib.sha256(base.encode()).hexdigest() and row["spans"].startswith(base)
    clean = personal_data.redact(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    assert clean.where("text LIKE '%a.b@c-d.com%'").isEmpty()
    assert clean.where("doc_id = 401").first()["text"].endswith(" " + personal_data.TAG)
