"""The stages from raw documents to token ids on invented rows: nulls, empty and repeated rows, clashing column names."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from gridmarket.llm import near_duplicates
from gridmarket.llm.tables import passing_tables, saved

COLUMNS = ["doc_id", "text", "lang", "source", "copies", "key", "a.b"]
draw = np.random.default_rng(9)


def sentence(words: str, n: int = 40) -> str:
    return " ".join(draw.choice(words.split(), n))


@pytest.fixture(scope="module")
def docs(spark):
    english, german = "the of and to in that house water green", "der die und zu dass haus wasser grün"
    rows = [(i, sentence(english if i % 2 else german), "en" if i % 2 else "de", f"s{i % 3}", 7, "k", 1.5) for i in range(60)]
    rows += [rows[0], rows[0], (None, rows[1][1], None, None, None, None, None), (61, rows[2][1] + " more", "de", "s1", 1, "k", 0.0),
             (62, None, "en", "s1", 1, "k", 0.0), (63, "", None, "s1", 1, "k", 0.0), (64, "12 + 34", "en", "s1", 1, "k", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies long, key string, `a.b` double")


def test_stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.collect()
        docs = saved(stage(spark, docs, ""), "stage")
        after = docs.collect()
        assert docs.columns == COLUMNS and {r.doc_id for r in after} <= {r.doc_id for r in before}
        gone = Counter(r.doc_id for r in before) - Counter(r.doc_id for r in after)
        if name == "language":
            assert gone == {62: 1, 63: 1, 64: 1} and all(r.lang for r in after)
        elif name == "exact duplicates":
            assert gone == {0: 2, None: 1}
        elif name == "near duplicates":
            assert gone == {61: 1}
    for _, stage in corpus_pipeline.STAGES:
        empty = docs.limit(0)
        if "TOKENIZER_DIR" in os.environ or stage is not corpus_pipeline.token_ids:
            assert stage(spark, empty, "").count() == 0


def test_passing_tables_are_deleted(spark):
    with passing_tables(spark):
        short, lasting = saved(spark.range(3), "short"), saved(spark.range(4), "long", lasting=True)
        assert short.count() == 3
    assert lasting.count() == 4 and not os.path.exists(short.inputFiles()[0].removeprefix("file:"))


def test_loosely_similar_documents_give_no_links():
    base = draw.integers(0, 1 << 62, 700)
    sets = [np.sort(np.concatenate([base[draw.permutation(700)[:600]], draw.integers(0, 1 << 62, 80)])) for _ in range(60)]
    sets += [sets[0], sets[1][:-1], sets[2]]
    registers = near_duplicates.registers([s.view(np.uint64) for s in sets])
    registers[:, :near_duplicates.BAND_REGISTERS] = 1  # all agree in the first band
    part = pa.table({"node": np.arange(63), "component": np.arange(63), "band": np.zeros(63, np.int32), "set": pa.array(sets, pa.list_(pa.int64())),
                     "registers": pa.array([r.tobytes() for r in registers], pa.binary())})
    links = near_duplicates._open_links(part, np.zeros(63, np.int32))
    assert sorted(map(tuple, links.to_pandas().itertuples(index=False))) == [(0, 60), (1, 61), (2, 62)]
