"""Spelling variants: words that differ by one letter, grouped under the common form.

Two words that differ by one inserted, deleted or replaced letter have the same
first half or the same rest, so words meet in blocks of equal halves and adjacent
lengths. In a block each word is the vector of its letter counts. The product of
the vectors with one another gives all squared distances at once; an inserted
letter changes them by one and a replaced letter by two. Only pairs within that
are compared letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.llm.graph import compare_within
from gridmarket.llm.tables import saved

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How many times as frequent a neighbour must be to count as the right form.
FORM_RATIO = 10
#: Words of all lengths per block; a block takes several halves if they have few words each.
BLOCK_WORDS = 2000
#: Letters compared at once.
COMPARED = 1 << 22


def _one_edit(letters: np.ndarray, lengths: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether word ``two`` is word ``one`` with one letter replaced or, if it is longer, inserted."""
    found = [np.zeros(0, bool)]
    step = max(1, COMPARED // letters.shape[1])
    for low in range(0, len(one), step):
        a, b = letters[one[low:low + step]], letters[two[low:low + step]]
        longer = lengths[two[low:low + step]] > lengths[one[low:low + step]]
        unlike = a != b
        after = np.arange(a.shape[1]) >= unlike.argmax(1)[:, None]
        moved = (a[:, :-1] != b[:, 1:]) & after[:, :-1]
        found.append(np.where(longer, ~moved.any(1), unlike.sum(1) == 1))
    return np.concatenate(found)


def _near(part: pa.Table, block: np.ndarray) -> pa.Table:
    """Of each word in a piece of one block: the number of near words, and the most frequent of them.

    Words of ``length`` letters are taken with each other and with words one letter
    longer. A pair that has both halves in common is left to the block of the first half.
    """
    part = part.sort_by([("n", "descending"), ("node", "ascending")])
    words, counts, half, block = part["node"].to_pylist(), part["n"].to_numpy(), part["half"].to_numpy(), part["block"].to_numpy()
    lengths = np.array([len(w) for w in words], np.int64)
    near = np.zeros(len(words), np.int64)
    best = np.full(len(words), len(words))
    if words:
        short, tail = part["length"][0].as_py(), part["tail"][0].as_py()
        width = short + 2  # a spare column lets a longer word be compared one place on
        letters = np.frombuffer(b"".join(w.encode("latin-1").ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        vectors = np.bincount((np.arange(len(words))[:, None] * 256 + letters).ravel(), minlength=256 * len(words)).reshape(-1, 256)
        vectors = vectors[:, 1:][:, vectors[:, 1:].any(0)].astype(np.float32)
        size = (vectors ** 2).sum(1)
        one, two = np.nonzero(size[:, None] + size - 2 * (vectors @ vectors.T) <= 2)
        wanted = (half[one] == half[two]) & (lengths[one] == short) & ((lengths[two] > short) | (one < two))
        if block.min() != block.max():
            wanted &= block[one] != block[two]
        one, two = one[wanted], two[wanted]
        if tail:
            apart = (letters[one, :short // 2] != letters[two, :short // 2]).any(1)
            one, two = one[apart], two[apart]
        real = _one_edit(letters, lengths, one, two)
        one, two = np.concatenate([one[real], two[real]]), np.concatenate([two[real], one[real]])
        near = np.bincount(one, minlength=len(words))
        np.minimum.at(best, one, two)
    some = np.flatnonzero(near)
    return pa.table({"word": part["node"].take(some), "near": near[some], "best": part["node"].take(best[some]), "best_n": counts[best[some]]})


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per word with its near words and the form it is a variant of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased;
    those under 7 letters and those that occur once are left out. Near words
    differ by exactly one inserted, deleted or replaced letter. Returns ``word``,
    ``n`` (occurrences), ``n_near``, ``form`` and ``form_n`` (the most frequent near
    word, the first in code-point order if several are, if it occurs at least ten times as often; else
    null), and ``root`` (where the forms lead to; the word itself if it has none).
    Null and empty texts have no words, repeated rows count each time, and other columns are ignored.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(text, F.lit(WORD.replace("+", "{%d,}" % LEAST_LETTERS)), F.lit(0))
    words = saved(docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
                  .groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))
                  .filter(F.col("n") >= LEAST_COUNT), "words")

    # Each word stands in the blocks of its own length, and as the longer word in those of the length below.
    spots = F.explode(F.array(*[F.struct((F.length("word") - less).alias("length"), F.lit(tail).alias("tail")) for less in (0, 1) for tail in (False, True)]))
    blocks = (words.select(F.col("word").alias("node"), "n", "word", spots.alias("spot")).select("node", "n", "word", "spot.*")
              .withColumn("half", F.xxhash64(F.when(F.col("tail"), F.expr("right(word, length - length div 2)")).otherwise(F.expr("left(word, length div 2)"))))
              .select("node", "n", "length", "tail", "half", F.xxhash64("length", "tail", F.pmod("half", F.lit(words.count() // BLOCK_WORDS + 1))).alias("key")))
    found = compare_within(blocks, _near, "word string, near long, best string, best_n long")
    near = (found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("top")))
    known = saved(words.join(near, "word", "left").withColumn("is_variant", -F.col("top.less") >= FORM_RATIO * F.col("n"))
                  .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_variant"), F.col("top.best")).alias("form"),
                          F.when(F.col("is_variant"), -F.col("top.less")).alias("form_n")), "near-words")

    # Each form is ten times as frequent as its variant, so paths are short; each join doubles the stretch that a link spans.
    links = saved(known.filter("form is not null").select("word", F.col("form").alias("root")), "forms")
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range((len(str(most)) - 1).bit_length()):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
    return known.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
