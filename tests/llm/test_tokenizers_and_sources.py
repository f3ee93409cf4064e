"""Sentencepiece encoding, tokenizer alignment and source comparison against plain versions, on small made-up rows."""

from __future__ import annotations

import bisect
import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from firmpulse.llm import piece_encoding, source_divergence, token_alignment
from firmpulse.llm.byte_encoding import load_encoding
from firmpulse.llm.text import span_hashes, texts_of
from firmpulse.llm.vocabulary import load_tokenizer, tokenizer_file

# Made-up texts: null and empty, runs of spaces, marker characters, special tokens' strings, scripts without spaces, long ones.
ODD = [None, "", " ", "▁", "a▁b", "a ▁ b", "x  y \n z\t q", " lead", "trail ", "<|endoftext|> a<s>", "中文字。中文 é́ ß", "it's 12!! ###", "\x00 b"]
ODD += ["word " * 5000, "中文" * 3000, "a\n b", "😀 ①"]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts, some twice, beside columns whose names clash with the results'."""
    rows = [(i, t, 0, "x") for i, t in enumerate(ODD + ODD[3:8])]
    return spark.createDataFrame(rows, "doc_id long, text string, run long, ids string").cache()


def test_piece_encoding_equals_the_library(odd):
    path = tokenizer_file("piece_bpe_32k.model")
    model = piece_encoding.load_model(path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    got = piece_encoding.decode(piece_encoding.encode(odd, path), path).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = model.encode(texts[row["doc_id"]])
        assert row["ids"] == ids
        assert row["decoded"] == model.decode(ids)


def test_marked_words_join_to_any_text():
    path = tokenizer_file("piece_bpe_32k.model")
    model, rng = piece_encoding.load_model(path), random.Random(3)
    letters = ["a", "b", " ", "  ", "▁", "é", "中", "\n", "　", " the", "1", "<s>", "\x00"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(12))) for _ in range(3000)]
    (run,) = texts_of(pa.array(texts), 1 << 30)
    ids, first = piece_encoding.encode_texts(run, path)
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == model.encode(texts)


def test_words_of_opposite_patterns_have_their_own_hashes():
    pattern = [0]
    while len(pattern) < 1024:
        pattern += [1 - x for x in pattern]
    both = np.array(pattern + [1 - x for x in pattern], np.uint8) + ord("a")
    one, two = span_hashes(both, np.array([0, 1024]), np.array([1024, 2048]))
    assert one != two


def test_alignment_links_exactly_the_overlapping_tokens():
    rng = random.Random(1)
    for _ in range(2000):
        n, often = rng.randrange(1, 60), rng.random()
        one = [k for k in range(1, n) if rng.random() < often] + [n]
        two = list(one) if rng.random() < 0.3 else [k for k in range(1, n) if rng.random() < often or (k in one and rng.random() < 0.9)] + [n]
        i, j, end = token_alignment.align(one, two)
        a, b = [0, *one], [0, *two]
        linked = [(x, y) for x in range(len(one)) for y in range(len(two)) if max(a[x], b[y]) < min(one[x], two[y])]
        assert list(zip(i.tolist(), j.tolist())) == linked
        assert [one[x] for x, last in zip(i, end) if last] == sorted(set(one) & set(two))
    assert not len(token_alignment.align([], [])[0])


def _aligned_plainly(texts):
    encoding, model = load_encoding(tokenizer_file("byte_bpe_50k.tiktoken")), piece_encoding.load_model(tokenizer_file("piece_bpe_32k.model"))
    out, pairs = {}, collections.Counter()
    for key, text in texts.items():
        one, two = encoding.encode_ordinary(" " + text) if text else [], model.encode(text)
        pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(two, map(model.id_to_piece, two))]
        if b"".join(pieces) != (" " + text).encode():
            one, two, pieces = [], [], []
        a = np.cumsum([len(encoding.decode_single_token_bytes(i)) for i in one]).astype(int).tolist()
        b = np.cumsum([len(p) for p in pieces]).astype(int).tolist()
        links = [(one[bisect.bisect_left(a, end)], two[bisect.bisect_left(b, end)]) for end in sorted({*a, *b})]
        groups, x, y = [], 0, 0
        for end in sorted(set(a) & set(b)):
            to_x, to_y = a.index(end) + 1, b.index(end) + 1
            groups.append(",".join(map(str, one[x:to_x])) + "|" + ",".join(map(str, two[y:to_y])))
            x, y = to_x, to_y
        out[key] = (len(one), len(two), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        pairs.update(set(links))
    most = collections.Counter()
    for (first, _), n in pairs.items():
        most[first] = max(most[first], n)
    return {k: (n, m, g, len(ls), sum(pairs[x] == most[x[0]] for x in ls), sum(pairs[x] for x in ls), h) for k, (n, m, g, ls, h) in out.items()}


def test_tokenizer_alignment_equals_a_plain_version(odd):
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect() if len(r["text"] or "") < 1000}
    few = odd.where("text is null or length(text) < 1000")
    got = token_alignment.align_tokenizers(few, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == _aligned_plainly(texts)


def test_rank_file_gives_the_ids_of_the_tokenizer_file():
    tokenizer = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encoding = load_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    for text in filter(None, ODD):
        assert encoding.encode_ordinary(" " + text) == tokenizer.encode(" " + text, add_special_tokens=False).ids


def _compared_plainly(rows, least, smooth=5):
    counts, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]

        def share(c):
            return {t: 1 + 10**9 * (c[t] + smooth) // (sum(c[k] for k in kept) + smooth * len(kept)) for t in kept}

        own = {s: share(c) for (of, s), c in counts.items() if of == lang}
        every = share(sum((c for (of, _), c in counts.items() if of == lang), collections.Counter()))
        for source, p in own.items():
            apart = {o: sum(abs(p[t] - q[t]) for t in kept) for o, q in own.items() if o != source}
            more = {t: p[t] - every[t] for t in kept if counts[lang, source][t] and p[t] > every[t]}
            for part, found in (("pair", apart), ("term", more)):
                ranked = sorted(found, key=lambda item: (-found[item], item.encode()))
                out += [(lang, source, part, item, found[item], k + 1) for k, item in enumerate(ranked[: 50 if part == "term" else None])]
    return sorted(out)


def test_source_comparison_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "LEAST_DOCUMENTS", 3)
    rng = random.Random(5)
    words = ["The", "the", "cat", "É", "é", "straße", "a1b", "中文", "x_y", "Abcdefgh", "abcdefghi", "abcdefghij" * 30, "abcdefghij" * 30 + "k", "tail"]
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "c", None]), " ".join(rng.choices(words, k=rng.randrange(9)))) for _ in range(120)]
    rows += [("xx", "only", "rare"), ("yy", "p", None), ("yy", "q", ""), *rows[:5]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n long")
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == _compared_plainly(rows, 3)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    model, ranks = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_50k.tiktoken")
    assert piece_encoding.decode(piece_encoding.encode(none, model), model).count() == 0
    assert token_alignment.align_tokenizers(none, ranks, model).count() == 0
    assert source_divergence.source_divergence(none).count() == 0
