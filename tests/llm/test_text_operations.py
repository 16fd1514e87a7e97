"""Text operations on small invented rows, against plain Python versions; odd rows are part of each table."""

import hashlib
import math
import pathlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmarket.llm import (bpe, embedding_links, exact_duplicates, language, license_notices, licenses, mixing,
                            near_duplicates, quality, url_rules)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, Score double"
draw = np.random.default_rng(1)
WORDS = {"en": "the of and to in that house water green".split(), "de": "der die und zu in dass haus wasser grün".split()}


def sentence(lang: str, n: int) -> str:
    return " ".join(draw.choice(WORDS[lang], n))


LONG = sentence("en", 400)
TEXTS = ([sentence(lang, 30) for lang in ("en", "de") for _ in range(40)]
         + [None, "", " \t\n", "12 + 34", "it's", "  Two  spaces's\n", "a" * 3000, LONG, LONG, LONG + " more", LONG.replace(" ", "\n"),
            "one two", "One TWO", "<|endoftext|> x", "é漢😀  ½"])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "de" if 40 <= i < 80 else "en", None if i % 11 == 0 else f"s{i % 4}", "x", 0.5)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, nothing):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    for size in (exact_duplicates.BLOCK_CHARS, 100):
        got = by_id(exact_duplicates.exact_duplicates(docs, block_chars=size))
        for bare, members in groups.items():
            for _, i in members:
                assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(members)[1], len(members), i == min(members)[1])
                assert got[i].text_sha256 == hashlib.sha256(bare.encode()).hexdigest()
    assert exact_duplicates.exact_duplicates(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets, parent = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    got = by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), parent[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_shingles_tell_the_order_of_words():
    for one, two in (("a b b a x", "b a a b x"), ("a b b a", "b a a b")):
        first, second = near_duplicates.shingle_sets(pa.array([one, two]))
        assert len(first) == len(second) == 1 and first[0] != second[0]


def test_low_estimates_are_still_confirmed():
    one = np.zeros(near_duplicates.REGISTERS, np.uint16)
    two = (np.arange(len(one)) >= 0.67 * len(one)).astype(np.uint16)  # four standard errors under a similarity of 0.75
    assert near_duplicates.similar(one, two)


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    one, two = sentence("en", 60), sentence("de", 60)
    rows = [(1, one), (1, one), (1, two), (2, two), (None, one), (None, "x y"), (None, "x y"), (None, "z"), (3, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = [tuple(r) for r in exact_duplicates.drop_exact_duplicates(docs).collect()]
    assert Counter(exact) == Counter([(1, one), (1, two), (None, "x y"), (None, "z"), (3, "")])
    near = [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert Counter(near) == Counter([(1, one), (1, two), (None, "x y"), (None, "z"), (3, ""), (3, "")])


def test_mix_meets_its_targets(docs, nothing):
    got = mixing.sample_mix(docs).toPandas()
    assert (got["size"] == [len(WORD.findall(TEXTS[i] or "")) for i in got.doc_id]).all()
    assert (got.copies <= 2).all() and len(got) == len(TEXTS)
    for _, own in got.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= own["size"].max()
    again = mixing.sample_mix(docs).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.sample_mix(nothing).count() == 0


def test_tokens_equal_the_tokenizers_library(docs, nothing):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(bpe.tokenizer_path())
    got = by_id(bpe.decode(bpe.encode(docs, bpe.tokenizer_path()), bpe.tokenizer_path()))
    for i, text in enumerate(TEXTS):
        assert got[i].ids == plain.encode(text or "", add_special_tokens=False).ids
        assert got[i].decoded == (text or "")
    assert bpe.token_digests(nothing, bpe.tokenizer_path()).count() == 0


def test_languages(docs, nothing):
    model = language.learn_languages(docs.filter("doc_id % 2 = 0"))
    got = by_id(language.identify_languages(docs, *model))
    assert all(got[i].lang_pred == ("en" if i < 40 else "de") for i in range(80))
    assert [got[i].lang_pred for i in range(80, 84)] == ["und"] * 4
    assert language.identify_languages(nothing, *language.learn_languages(nothing)).count() == 0


def test_quality(spark, nothing):
    rows = [(i, sentence("en", 40) if i % 2 else " ".join(w + "$$$" for w in sentence("en", 40).split())) for i in range(200)] + [(200, None), (201, "")]
    described = quality.describe(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    got = by_id(quality.rank_quality(described, labels))
    assert sum(got[i].predicted == i % 2 for i in range(100, 200)) >= 95
    assert all(0 <= r.score <= 1 for r in got.values())
    assert quality.rank_quality(quality.describe(nothing), labels).count() == 0


def test_quality_learns_from_all_pairs(spark):
    own = np.random.default_rng(3)
    better = np.arange(400) % 20 > 0
    features = own.normal(size=(400, 3)) + better[:, None] * [1.5, 0.5, 0]
    ahead = (features[better][:, None] - features[~better]).reshape(-1, 3)
    weights = np.zeros(3)
    for _ in range(20):
        lost = 1 / (1 + np.exp(ahead @ weights))
        weights += np.linalg.solve((ahead * (lost * (1 - lost))[:, None]).T @ ahead / len(ahead) + 1e-4 * np.eye(3),
                                   ahead.T @ lost / len(ahead) - 1e-4 * weights)
    raw = features @ weights
    want = 1 / (1 + np.exp(np.quantile(raw, 0.05) - raw - math.log(0.3 / 0.7)))
    described = spark.createDataFrame([(i, f) for i, f in enumerate(features.tolist())], "doc_id long, features array<float>")
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(better)], "doc_id long, quality int")
    got = by_id(quality.rank_quality(described, labels))
    assert [got[i].score for i in range(400)] == pytest.approx(want.tolist(), abs=0.002)


def test_quality_learns_from_every_label(spark):
    described = spark.range(60_000).select(F.col("id").alias("doc_id"), F.array((F.col("id") == 9).cast("float")).alias("features"))
    labels = described.select("doc_id", (F.col("doc_id") != 9).cast("int").alias("quality"))
    got = quality.rank_quality(described, labels).filter("doc_id in (9, 10)").orderBy("doc_id").collect()
    assert got[0].score < got[1].score


def test_license_spans(spark, nothing):
    rows = [(0, "Grüße. Released under the MIT License. End"), (1, "Licensed under the Apache Licence, Version 2.0."), (2, "the water is green"), (3, None)]
    got = by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.license for i, r in got.items()} == {0: "MIT", 1: "Apache-2.0"}
    assert rows[0][1][got[0].span_start:got[0].span_end] == "Released under the MIT License"
    assert licenses.find_licenses(nothing).count() == 0


def test_license_with_words_put_in(spark):
    text = "This work is licensed under the terms of the GNU General Public License, version 3."
    rows = [(0, text), (1, "Released under the Foo License."), (2, text.replace("3", "9"))]
    got = by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (r.license, r.coverage) for i, r in got.items()} == {0: ("GPL-3.0", 1.0), 2: ("GPL", 1.0)}
    assert text[got[0].span_start:got[0].span_end] == text[:-1]


def test_common_licenses(spark):
    own = dict(license_notices.notices())  # the last notice of each license is its full text, if there is one
    texts = {name: own[name] for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC", "MPL-2.0", "GPL-3.0", "LGPL-2.1")}
    texts |= {"CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
              "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                         "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
              "BSD": "Released under the BSD License."}
    rows = [(i, f"water {text} green") for i, text in enumerate(texts.values())]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in got) == [(i, name, 1.0) for i, name in enumerate(texts)]


def test_edited_full_license_texts(spark):
    own = dict(license_notices.notices())
    rows, kept = [], []
    for name in ("GPL-2.0", "GPL-3.0", "Apache-2.0", "MPL-2.0"):
        words = own[name].split()
        # Made up for the test: every eighth word is replaced, and a paragraph is put in.
        edited = ["zq" * (i % 5 + 1) if i % 8 == 7 else w for i, w in enumerate(words)]
        letters = lambda some: sum(len(re.sub("[^A-Za-z0-9]", "", w)) for w in some)
        kept.append(letters(w for i, w in enumerate(words) if i % 8 != 7) / letters(words))
        rows.append((len(rows), " ".join([*edited[:900], "green water " * 40, *edited[900:]]), name))
    got = by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string")))
    assert [got[i].license for i in range(len(rows))] == [name for _, _, name in rows]
    assert [got[i].coverage for i in range(len(rows))] == pytest.approx(kept, abs=0.02)


def test_url_rules(spark):
    urls = ["http://a.com/x", "http://Example.COM/en/1?q", "https://www.example.com/en/", "http://m.example.com/english", "ftp://b.net/fr/",
            "b.net/fr/", None, "", "http://example.com", "http://notexample.com/en/a#b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: ("com/", "allow"), 1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: ("com/", "allow"),
                   4: ("net/fr/", "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: ("com/", "allow")}


def test_embedding_links(spark):
    base = draw.standard_normal((60, 16))
    vectors = [v.tolist() for v in np.vstack([base, base[:20] + 0.05 * draw.standard_normal((20, 16)), base[:5]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_links.link_vectors(df).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.9 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(len(vectors)))
    assert all(got[len(vectors) + k].n_links == 0 and got[len(vectors) + k].kept for k in range(len(odd)))
