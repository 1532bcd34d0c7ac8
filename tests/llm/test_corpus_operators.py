"""Corpus operators against brute force on small rows made up here, odd rows included."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopframe.llm import bpe, exact, language_model, lines, mixture, passages, quality, similar, urls, vectors
from shopframe.llm.components import components

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, score string, n_words string"


def made_up_texts() -> list[str | None]:
    """Random words in groups of edited copies, a passage that many texts share, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    shared, texts = some(70), [None, "", " \t\n ", "one", "ONE", "two words", "a " * 300, "Ω" * 5, "x" * 5000]
    for _ in range(12):
        base = some(rng.randint(5, 160))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + rng.choice(["", "\n", "  "]))
        texts.append(" ".join(base[:20] + shared + some(9)))
    texts.append(" ".join(some(6000)))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{i % 7}" if i % 9 else None, None, "c", "s", "n") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_exact_copies(docs, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.mark_exact_copies(docs).collect()}
    assert got == {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    assert {r.doc_id for r in exact.drop_exact_copies(docs).collect()} == {min(g)[1] for g in groups.values()}


def test_one_row_stays_of_each_text_whatever_its_doc_id(spark):
    # Made-up rows: a row repeated whole, a null doc_id among copies and alone, one doc_id for two texts.
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, "a b"), (1, "a b"), (None, "c d"), (2, "c d"), (None, "e f"), (None, "e f"), (3, "g"), (3, "h"), (None, long), (3, long + " x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    once = exact.drop_exact_copies(docs)
    want = [(1, "a b"), (2, "c d"), (None, "e f"), (3, "g"), (3, "h")]
    assert sorted(map(tuple, once.collect()), key=str) == sorted([*want, *rows[-2:]], key=str)
    left = similar.drop_similar(once, size=5, percent=80)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([*want, rows[-1]], key=str)


def test_repeated_passages(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i, w in sorted(words.items()):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    removed = 0
    for i, w in words.items():
        cut = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        assert got[i].text == " ".join(x for k, x in enumerate(w) if k not in cut)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(cut))
        removed += len(cut)
    assert removed > 500


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_documents(docs, texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_sets(docs, size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 5


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60) if i != 30] + [(5, 5), (2, 1)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 1 if i <= 30 else 31 for i in range(1, 61)}


def test_shared_lines(spark):
    rows = [(i, f"own {i}\n shared by all \nby four {i // 4}\n\n", f"s{i}") for i in range(12)]
    rows += [(20, None, "s1"), (21, "", None), (22, "shared by all", "s1")]
    got = {r.doc_id: r for r in lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].text == f"own {i}\nby four {i // 4}\n\n" and got[i].n_removed == 1 for i in range(12))
    assert (got[20].text, got[21].text, got[22].text) == (None, "", "")


def test_mixture_meets_its_weights(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"))
    mixed = mixture.mix_sources(docs.withColumn("copy", F.lit("old")), {"big": 1.0})
    n = mixed.count()
    assert abs(n - 30_000) < 600 and mixed.where("source is null").isEmpty()
    # Rate 1.5: a share exp(-1.5) of the documents is left out.
    assert abs(mixed.select("doc_id").distinct().count() / 20_000 - (1 - np.exp(-1.5))) < 0.015
    assert mixed.exceptAll(mixture.mix_sources(docs, {"big": 1.0})).isEmpty()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.2, 8).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    odd = [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    got = vectors.nearest(q := vectors.quantized(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")), q.where("vec_id % 20 = 0"), 7)
    m = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    want = set()
    for i in range(0, 340, 20):
        best = sorted((-int(s), j) for j, s in enumerate(m @ m[i]) if j != i)[:7]
        want |= {(i, k, j, -s) for k, (s, j) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_url_verdicts(spark):
    pages = [
        (1, "http://A.net/x"), (2, "https://www.a.net/x/?q=1#f"), (3, "http://b.net/x"), (4, None), (5, "no address"),
        (6, "http://sub.example.org/es/1"), (7, "http://example.org"), (8, "http://notorg/"), (9, "http://w.org/?a"),
    ]
    pages += [(i, f"http://c.net/{i}") for i in range(100, 3000)]
    frame = spark.createDataFrame(pages, "page_id long, url string")
    listed = spark.createDataFrame([("http://a.net/x",), (None,), ("http://a.net/x",)] + [(f"http://l.net/{i}",) for i in range(500)], "url string")
    rules = [("allow", "org/"), ("block", "example.org/es/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(frame, listed, rules).collect()}
    assert got[1] == ("a.net", "/x", None, "block") and got[2][3] == "block" and got[3][3] == "allow"
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6] == ("sub.example.org", "/es/1", "example.org/es/", "block")
    assert got[7] == ("example.org", "", None, "allow") and got[8][2] is None and got[9][2] == "org/"
    assert len(got) == len(pages) and all(got[i][3] == "allow" for i in range(100, 3000))


def test_tokens_equal_the_library(spark, docs, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    odd = ["It's 12 o'clock!!! don't''s", "ΑΣ İstanbul é ́x", "a\x1cb\x85c\xa0d\x00", "x<|endoftext|>Y <|startoftext|>", "日本語 🎉🎉 ..."]
    texts = [*texts.values(), *odd]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.encode_and_decode(rows, file).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.token_ids), "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_quality_rules_separate_held_out_texts(spark):
    # Good texts are random words; bad ones shout or repeat one word. All are made up.
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(40))
    rows = [(i, text() if i % 4 else rng.choice([text().upper() + "!!", "again " * 40]), int(i % 4 > 0)) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, quality int").withColumn("score", F.lit("x"))
    model = quality.train(docs, docs.where("doc_id < 600").select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in quality.score_quality(docs.drop("quality"), model).collect()}
    assert all((got[i] >= 0.3) == bool(q) for i, _, q in rows[600:]) and got[900] == got[901]
    assert quality.train(docs, docs.where("false").select("doc_id", "quality")).rules == []


def test_language_model_beats_word_counts(spark):
    # Two made-up languages with the same word frequencies.
    rng = random.Random(4)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{min(int(rng.expovariate(0.1)), 90)}" for _ in range(60))) for i in range(6000)]
    docs = spark.createDataFrame([*rows, (6000, None), (6001, "NEVER seen")], "doc_id long, text string")
    model = language_model.fit(docs.where("doc_id < 5000"))
    got = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    held = [got[i] for i in range(5000, 6000)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.95
    assert (got[6000].n_tokens, got[6000].n_known, got[6001].n_tokens, got[6001].n_known) == (1, 1, 3, 1)
    assert model.total == 5000 * 61


def test_network_learns_from_every_word(spark, docs, texts):
    none = np.zeros(0, np.int64)
    pieces = language_model._pieces(docs, none, none, 1).collect()
    size = np.dtype(language_model.NUMBER).itemsize
    assert sum(len(r.numbers) for r in pieces) == size * sum(len(WORD.findall(t or "")) + 1 for t in texts.values())
    assert {r.turn for r in pieces} == set(range(language_model.ROUNDS))


def test_network_knows_every_frequent_word(spark):
    # 3,000 made-up words, each always followed by the next one of its pair.
    rng = random.Random(6)
    text = lambda: " ".join(f"w{2 * k} w{2 * k + 1}" for k in (rng.randrange(1500) for _ in range(60)))
    model = language_model.fit(spark.createDataFrame([(text(),) for _ in range(500)], "text string"))
    assert model.distinct == 3001 and len(model.weights["input"]) > 3001
    assert sorted(model.numbers) == list(range(3001)) and model.rare_total == 1


def test_empty_tables(spark, docs):
    none = docs.where("false")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        exact.mark_exact_copies(none), lines.drop_shared_lines(none), mixture.mix_sources(none), similar.similar_sets(none),
        passages.drop_repeated_passages(none), bpe.encode_and_decode(none, file),
        language_model.score_texts(none, language_model.fit(none)),
        quality.score_quality(none, quality.train(none, none.select("doc_id", F.lit(1).alias("quality")))),
    ]
    assert all(r.isEmpty() for r in results)
