"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmpulse.llm import attention, byte_encoding, language_id, language_model, near_documents, near_vectors, packing, quality_model, quality_rules
from firmpulse.llm import token_counts, toxicity
from firmpulse.llm.components import components
from firmpulse.llm.labels import held_out
from firmpulse.llm.vocabulary import load_tokenizer, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: empty and null, white space of all kinds, symbols, repeats, scripts without spaces, a long one.
ODD = [None, "", " ", "\n\t ", "a", "a  b  c　 d", "it's 12 o'clock!! ###", "x x x x x x x", "l one\nl one\n\nl two", "中文字。中文", "é́ ß", "word " * 20000]


def rows(spark, texts, **more):
    """Documents with extra columns whose names clash with those that operators add."""
    data = [(i, t, "en", "s", 1.0, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, score double, component long")


@pytest.fixture(scope="module")
def odd(spark):
    return rows(spark, [*ODD, *ODD[4:7]]).cache()


def test_encoding_round_trip(odd):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoding = byte_encoding.load_encoding(path)
    got = byte_encoding.decode(byte_encoding.encode(odd, path), path).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    assert len(got) == len(texts)
    for row in got:
        assert bytes(row["decoded"]) == texts[row["doc_id"]].encode()
        assert row["ids"] == encoding.encode_ordinary(texts[row["doc_id"]])


def test_token_counts_equal_the_library(odd):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = load_tokenizer(path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    for row in token_counts.token_counts(odd, path).collect():
        text = texts[row["doc_id"]]
        n = len(tokenizer.encode(text, add_special_tokens=False))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 2048)
    for text in ("a" * 3000, "ab " * 900 + "x" * 700 + " yy" * 300, "中文" * 600 + " é ́b" * 200):
        assert token_counts.count_huge(tokenizer, text, chunk=200, overlap=16) == len(tokenizer.encode(text, add_special_tokens=False))


def test_packing_loses_and_pads_nothing(odd):
    pieces = packing.pack_documents(odd, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    tokenizer = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], dtype="<u4").tolist()
        assert len(ids) == p["length"] and len(by_doc.setdefault(p["doc_id"], [])) == p["start"]
        by_doc[p["doc_id"]] += ids
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for row in odd.collect():
        assert by_doc[row["doc_id"]] == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
    for parts in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_measures_equal_brute_force(odd):
    for row in quality_rules.filter_by_rules(odd).join(odd.select("doc_id", "text"), "doc_id").collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 100 else set(windows)
        covered = {i + k for i, w in enumerate(windows) if w in repeated for k in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[m] for m in quality_rules.MEASURES) == want


def test_small_languages_take_the_bounds_of_the_whole_table(spark):
    rng = random.Random(6)
    usual = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(80)) for _ in range(260)]
    strange = " ".join("".join(rng.choices("abcdefgh", k=30)) + " #" for _ in range(80))
    docs = rows(spark, [*usual, strange]).withColumn("lang", F.when(F.col("doc_id") < 250, "en").when(F.col("doc_id") % 2 == 0, "fr"))
    measures = quality_rules.text_measures(docs)
    bounds = quality_rules.adaptive_bounds(measures)
    assert bounds.count() == 3 and bounds.dropna(subset=[c for c in bounds.columns if c.endswith(("_low", "_high"))]).count() == 3
    assert [r["doc_id"] for r in quality_rules.apply_rules(measures, bounds).where("not kept").collect()] == [260]


def test_near_documents_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "Short one", "short ONE", "short two"]
    for n in (6, 30, 120):  # families of near copies around the threshold, exact copies and a shared passage
        base = rng.choices(words, k=n)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, n // 25))):
                copy[rng.randrange(n)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(base[:60] + rng.choices(words, k=40)) for _ in range(20)]
    got = {r["doc_id"]: r for r in near_documents.near_documents(rows(spark, texts)).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in range(len(texts)):
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    assert [got[i]["component_id"] for i in range(len(texts))] == least
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i]["kept"] == (least[i] == i) for i in got)


@pytest.mark.parametrize("block_numbers", [near_vectors.BLOCK_NUMBERS, 16 * 70])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block_numbers):
    monkeypatch.setattr(near_vectors, "BLOCK_NUMBERS", block_numbers)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    near = base[rng.integers(0, 40, 300)] + rng.normal(size=(300, 16)) * 0.25
    vectors = [*map(list, near), None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0] * 3, list(near[0] * 5)]
    frame = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(frame).collect()}
    good = [i for i in range(len(vectors)) if i < 300 or i == 305]
    units = np.array([vectors[i] for i in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    i, j = np.nonzero(np.triu(units @ units.T >= 0.95, 1))
    n, least = np.bincount(np.r_[i, j], minlength=len(good)), near_vectors.smallest_reachable(len(good), i, j)
    assert [got[g]["n_links"] for g in good] == n.tolist()
    assert [got[g]["component_id"] for g in good] == [good[k] for k in least]
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(300, 305))


def test_equal_vectors_are_linked_without_being_compared(spark):
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(50)] + [(50, [2.0, 0.1, 0.0]), (51, [0.0, 1.0, 0.0]), (52, [0.0, 1.0]), (53, [0.0, 2.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, copies int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors.near_vectors(frame).collect()}
    assert all(got[i] == (50, 0, i == 0) for i in range(51))
    assert got[51] == (0, 51, True) and got[52] == (1, 52, True) and got[53] == (1, 52, False)
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 130)}}


def test_toxicity_training_holds_few_ngrams_at_once():
    rng = random.Random(9)
    texts = pa.array([" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400)) for _ in range(400)])
    tracemalloc.start()
    toxicity.train(texts, np.arange(400) % 2, steps=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


def held_out_shares(docs, labels, fit, score, label, least):
    """Per language: shares of the held-out rows labelled 1 and 0 that score ``least`` or more."""
    scored = score(docs, fit(docs, labels), keep=("doc_id", "lang")).select("document.*", "score").join(labels, "doc_id")
    known = scored.where(held_out() & F.col(label).isNotNull()).groupBy("lang", label).agg(F.count_if(F.col("score") >= least), F.count(F.lit(1)))
    return {(lang, value): (found, n) for lang, value, found, n in known.collect()}


def test_held_out_accuracy_in_every_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    toxic = held_out_shares(docs, labels, toxicity.fit_toxicity, toxicity.score_toxicity, "toxic", 0.5)
    for languages in (["en"], ["fr", "de", "es"]):
        found, n = np.sum([toxic[lang, 1] for lang in languages], 0)
        alarms, clean = np.sum([toxic[lang, 0] for lang in languages], 0)
        assert found >= 0.85 * n and alarms <= 0.04 * clean, toxic
    good = held_out_shares(docs, labels, quality_model.fit_quality, quality_model.score_quality, "quality", 0.3)
    kept, n = np.sum([v for (_, value), v in good.items() if value == 1], 0)
    missed, poor = np.sum([v for (_, value), v in good.items() if value == 0], 0)
    assert kept >= 0.98 * n and missed <= 0.07 * poor, good


def test_language_model_beats_counts_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    scored = language_model.score_documents(docs, language_model.fit_attention(docs, path), path)
    sums = scored.where("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert sums["score"] > sums["base"]


def test_language_model_learns_from_every_training_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SAMPLE_ROWS", 10)
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = [f"the firm asked {i} questions about contract {i * i}" for i in range(300)]
    model = language_model.fit_attention(rows(spark, texts), path)
    known = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % language_model.HELD_OUT_PARTS]
    ids, _ = language_model._laid_out(pa.array(known), path)
    expected = attention.log_shares(np.bincount(ids, minlength=len(model.class_of)), model.class_of)
    assert np.allclose(model.share, expected, atol=1e-5)


def test_common_words_take_one_id_and_rare_ones_keep_theirs():
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = pa.array(["zorbaflim quandrexol the"] * 60 + ["vintuplaska", "", None])  # made-up words
    ids, first = language_model._laid_out(texts, path)
    joins = language_model.common_pairs(ids, language_model._speller(path)[1])
    short, starts = language_model._laid_out(texts, path, joins)
    assert (np.diff(starts)[:60] == 2 + 3).all() and np.diff(first)[0] > 2 + 3
    assert (np.diff(starts)[60:] == np.diff(first)[60:]).all()
    size = len(language_model._speller(path)[1]) - 1
    parts = np.concatenate([np.frombuffer(j, np.int64) for j in joins])

    def spelled(i):
        return [i] if i < size else spelled(parts[i - size] >> 32) + spelled(parts[i - size] & 0xFFFFFFFF)

    assert [b for i in short[1:4] for b in spelled(int(i))] == ids[1 : first[1] - 1].tolist()


def test_attention_gradients_follow_the_loss():
    rng = np.random.default_rng(3)
    begins = np.append(np.arange(40) % 2 == 0, True)
    ids = rng.integers(0, 40, 400)
    ids[[0, 150, 151, 399]] = 40
    first = np.array([0, 151, 400])
    model = attention.train(ids, first, begins)
    model.share[:] = 0  # the loss is that of the classes
    inputs, target, score = attention.windows_of(ids, first, overlap=0)
    used, found = model.gradients(inputs, np.where(score, model.class_of[ids[target]], -1).ravel())

    def loss():
        rows, own, bounds = attention._by_group(np.where(score, model.class_of[ids[target]], -1).ravel())
        groups, members = model.shares(model.states(inputs)["hidden"][rows], bounds)
        size, row = attention.CLASSES // attention.GROUPS, np.arange(len(rows))
        return -np.log(groups[row, own // size].astype(float) * members[row, own % size]).mean()

    for name, change in found.items():
        values, rows = model.parameters[name], used if name == "embed" else slice(None)
        old, step = values.copy(), np.float32(0.003 / np.linalg.norm(change))
        values[rows] = old[rows] + step * change
        above = loss()
        values[rows] = old[rows] - step * change
        assert np.isclose((above - loss()) / (2 * step), (change.astype(float) ** 2).sum(), rtol=0.05), name
        values[:] = old


def test_long_unseen_words_have_finite_scores(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = [f"the firm asked {i} questions about the contract" for i in range(60)]
    apart = [i for i in range(60) if zlib.crc32(str(i).encode()) % language_model.HELD_OUT_PARTS == 0]
    rng = random.Random(5)
    for i, n in zip(apart, (800, 80000)):  # made-up words of random letters and digits
        texts[i] = "see " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=n))
    docs = rows(spark, texts)
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, language_model.fit_attention(docs, path), path).collect()}
    assert len(apart) >= 2 and all(got[i]["held_out"] for i in apart)
    assert all(np.isfinite(r["score"]) for r in got.values())
    assert got[apart[1]]["score"] < 50 * got[apart[0]]["score"] < -323


def test_scores_of_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(4, None, 1), (5, 1, None), (None, 0, 0)], "doc_id long, quality int, toxic int")
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("score between 0 and 1").count() == n
        assert quality_model.score_quality(docs, quality_model.fit_quality(docs, labels)).where("score between 0 and 1").count() == n
        assert near_documents.near_documents(docs).count() == n
        path = tokenizer_file("byte_bpe_50k.tiktoken")
        found = language_model.score_documents(docs, language_model.fit_attention(docs, path), path)
        assert found.where("score <= 0 and n_known <= n_tokens").count() == n
        assert quality_rules.filter_by_rules(docs).count() == n


def test_languages_of_pages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language_id.fit_text_model(docs)
    # Made-up pages: one in French that declares English, ones without text, address or markup.
    french = "<html lang='en'><p>" + "les entreprises et la question de leur travail avec nous " * 5
    pages = spark.createDataFrame([(1, "http://a.b.fr/x", french), (2, None, None), (3, "x", ""), (4, "http://a.b.fr", "<p>1</p>")], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in language_id.identify_languages(pages, model).collect()}
    assert len(got) == 4 and got[1]["language"] == "fr"
    assert all(0 < r["probability"] <= 1 for r in got.values())
    assert model.probabilities(next(language_id.texts_of(pa.array([""])))).std() < 1e-9
    assert language_id.identify_languages(pages.limit(0), model).count() == 0


def test_rare_languages_are_told_among_many(spark):
    rng = random.Random(8)
    names = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopqrs"]  # made-up languages, each with words of its own
    words = {name: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(30)] for name in names}
    text = lambda name: " ".join(rng.choices(words[name], k=60))
    docs = [(text(name), name) for name in names for _ in range(1 if name == "hs" else 2)]
    model = language_id.fit_text_model(spark.createDataFrame(docs, "text string, lang string"))
    assert model.languages == names
    pages = [(k, f"http://www.{name}.org/", f"<html lang='{name}'><p>{text(name)}") for k, name in enumerate(names)]
    found = language_id.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()
    assert {r["page_id"]: r["language"] for r in found} == dict(enumerate(names))
