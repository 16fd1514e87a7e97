"""Repeated passages against a plain search for every string of 100 bytes; all texts are made up for the test."""

import numpy as np
import pytest

from gridmarket.llm import repeated_passages
from gridmarket.llm.repeated_passages import LENGTH, remove_repeated_passages, suffix_order

draw = np.random.default_rng(5)


def babble(n: int) -> str:
    return " ".join(draw.choice("the of and to in that house water green grün 漢字".split(), n))


PASSAGE = babble(60)
TEXTS = [None, "", "short", babble(80), PASSAGE, "x" * 700, babble(20) + PASSAGE + babble(20), PASSAGE, PASSAGE[:-1] + "!", "y" + "x" * 650,
         babble(300) + PASSAGE * 3, "ab" * 400, *[babble(3) + PASSAGE[40:200] + babble(3) for _ in range(60)]]


def expected(texts: list[str | None]) -> list[tuple[list[tuple[int, int]], bytes]]:
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for start in range(len(data) - LENGTH + 1):
            string = data[start:start + LENGTH]
            if string in seen:
                gone[start + 1:start + LENGTH + 1] = True
            seen.add(string)
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        results.append((list(zip(edges[::2].tolist(), edges[1::2].tolist())), bytes(b for b, g in zip(data, gone[1:]) if not g)))
    return results


@pytest.mark.parametrize("group_rows", [repeated_passages.GROUP_ROWS, 7])
def test_every_repeated_string_goes(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", group_rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, (spans, kept) in enumerate(expected(TEXTS)):
        assert ([tuple(s) for s in got[i].spans], bytes(got[i].kept), got[i].n_bytes) == (spans, kept, len((TEXTS[i] or "").encode()))


def test_rows_that_repeat_an_id_and_empty_tables(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, "")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, len(PASSAGE.encode())), (1, 0), (1, 0), (2, 0)]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order_is_the_plain_order():
    suffixes = draw.integers(0, 3, (500, 12)).astype(np.uint16)
    group = np.sort(draw.integers(0, 20, 500))
    order, agreed = suffix_order(suffixes, group)
    rows = [(g, tuple(s)) for g, s in zip(group.tolist(), suffixes.tolist())]
    assert [rows[i] for i in order] == sorted(rows)
    for before, after, n in zip(order, order[1:], agreed[1:]):
        unlike = np.flatnonzero(suffixes[before] != suffixes[after])
        assert n == (-1 if group[before] != group[after] else unlike[0] if len(unlike) else 12)
