"""Spelling variants against a plain comparison of all words; the words are made up for the test."""

import random
import re
from collections import Counter

from gridmarket.llm.spelling_variants import spelling_variants


def near(one: str, two: str) -> bool:
    if len(one) > len(two):
        one, two = two, one
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two)) == 1
    return len(two) == len(one) + 1 and any(two[:i] + two[i + 1:] == one for i in range(len(two)))


def texts() -> list[str | None]:
    chance = random.Random(7)
    words = ["".join(chance.choice("abcéÀ") for _ in range(chance.randint(6, 10))) for _ in range(40)]
    for word in words[:]:
        for _ in range(3):
            at = chance.randrange(len(word))
            words.append(word[:at] + chance.choice(["", "b", "ü", word[at] * 2]) + word[at + 1:])
    lines = [" ".join(chance.choices(words, [4 ** (i % 5) for i in range(len(words))], k=50)) for _ in range(200)]
    return [None, "", "12 ÷ × short", "Aaaaaaaa-aaaaaaaA", "q" * 5000, "q" * 4999, "q" * 5000, "q" * 4999, *lines]


def test_variants_and_forms(spark):
    rows = texts()
    counts = Counter(w.translate({i: i + 32 for i in range(65, 91)}) for t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for word, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
    assert len(forms) > 5
    got = {r.word: tuple(r) for r in spelling_variants(spark.createDataFrame([(t, 1) for t in rows], "text string, n int")).collect()}
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        assert got.pop(word) == (word, forms.get(word), root, counts[word], len(around[word]), counts.get(forms.get(word)))
    assert not got
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
