"""Text quality by Bradley-Terry pairwise ranking.

Documents are described by the shares of characters and words that tell prose
from debris. From all pairs of a better and a worse document, logistic loss on
the difference of their features learns one score per document; the score's
quantile at the share of worse documents is the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm.language import held_out
from gridmarket.llm.tables import read_table, saved
from gridmarket.llm.words import flat_text, pieces, word_codes, word_spans
from gridmarket.operators.quantiles import exact_percentiles

THRESHOLD = 0.3
#: Scores are told apart by this much when labelled documents are compared.
STEP = 0.125
#: Bytes counted one by one; letters, digits and bytes beyond ASCII are counted together.
_GROUPS = np.arange(256)
_GROUPS[65:91], _GROUPS[97:123], _GROUPS[48:58], _GROUPS[128:] = 1, 2, 3, 4
_, _GROUPS = np.unique(_GROUPS, return_inverse=True)
N_GROUPS = int(_GROUPS.max()) + 1


def text_features(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of characters, repeated words, word and text length."""
    data, offsets = flat_text(column)
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(rows) * N_GROUPS, sizes) + _GROUPS[data],
                         minlength=rows * N_GROUPS).reshape(rows, N_GROUPS)
    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    text = np.repeat(np.arange(rows), words)
    codes = word_codes(data, starts, ends)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    last = np.concatenate([data, [0]])[ends - 1] if len(ends) else np.zeros(0, int)
    letter_last = (last >= 128) | ((last | 32) >= 97) & ((last | 32) <= 122)
    share = lambda marks: np.bincount(text[marks], minlength=rows) / np.maximum(words, 1)
    return np.column_stack([np.sqrt(counts / np.maximum(sizes, 1)[:, None]), share(again), share(~letter_last),
                            np.bincount(text, ends - starts, rows) / np.maximum(words, 1) / 10, np.log1p(words) / 10]).astype(np.float32)


def describe(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``features`` of every row; null and empty texts have features too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(text_features(batch.column(1))), pa.list_(pa.float32()))],
                                             ["doc_id", "features"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, features array<float>")


def weighted_sum(weights: np.ndarray) -> Column:
    """The features of a row times their weights; missing features add nothing."""
    parts = F.zip_with("features", F.array(*map(F.lit, weights.tolist())).cast("array<double>"), lambda x, w: x * w)
    return F.aggregate(parts, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))


def score_counts(labelled: DataFrame, weights: np.ndarray) -> tuple[int, np.ndarray]:
    """The lowest step of the scores, and how many worse (first row) and better documents stand at each step from there."""
    place = weighted_sum(weights) / STEP
    rows = (labelled.select("better", F.floor(place).alias("step"), (place - F.floor(place)).alias("beyond"))
            .groupBy("better", "step").agg(F.count("*").alias("n"), F.sum("beyond").alias("beyond")).collect())
    low = min(r.step for r in rows) - 1
    counts = np.zeros((2, max(r.step for r in rows) - low + 3))
    for r in rows:  # a score between two steps counts for both, by its nearness
        counts[int(r.better), r.step - low:r.step - low + 2] += r.n - r.beyond, r.beyond
    return low, counts


def feature_sums(labelled: DataFrame, weights: np.ndarray, low: int, bends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of worse and better documents summed by step, and all products of two features, weighed by ``bends`` at each step."""
    size, (kinds, steps) = len(weights), bends.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros((kinds * steps, size)), np.zeros((size, size))
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, size).astype(np.float64)
            better = batch["better"].to_numpy(zero_copy_only=False).astype(int)
            place = np.clip(features @ weights / STEP - low, 0, steps - 1.001)
            step = place.astype(int)
            beyond, at = (place - step)[:, None], better * steps + step
            np.add.at(sums, at, features * (1 - beyond))
            np.add.at(sums, at + 1, features * beyond)
            bend = bends.ravel()[at] * (1 - beyond[:, 0]) + bends.ravel()[at + 1] * beyond[:, 0]
            products += (features * bend[:, None]).T @ features
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([sums.ravel(), products.ravel()])])], ["sums"])

    total = sum(np.array(r.sums) for r in labelled.mapInArrow(run, "sums array<double>").toLocalIterator())
    return total[:kinds * steps * size].reshape(kinds, steps, size), total[kinds * steps * size:].reshape(size, size)


def fit_ranking(labelled: DataFrame, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Feature weights and the offset that puts the threshold at 0.3 on the logistic scale.

    ``labelled`` has ``features`` and ``better``. Every better document is
    compared with every worse one. How a pair counts depends on its two scores
    only, so documents are summed up by score, in steps of an eighth, and the
    work grows with the documents and not with their pairs. Without rows of both
    kinds nothing can be compared: weights are 0 then.
    """
    logit = math.log(THRESHOLD / (1 - THRESHOLD))
    n, good, size = labelled.agg(F.count("*"), F.count_if("better"), F.max(F.size("features"))).first()
    weights, pairs = np.zeros(size or 0), good * (n - good)
    if not pairs:
        return weights, 2 * logit if n and not good else 0.0
    for _ in range(25):  # Newton's method on the penalised logistic loss
        low, (worse, better) = score_counts(labelled, weights)
        steps = np.arange(len(worse)) * STEP
        lost = 1 / (1 + np.exp(np.clip(steps[:, None] - steps, -30, 30)))  # of a better document (row) against a worse one
        bend = lost * (1 - lost)
        (bad_sums, good_sums), products = feature_sums(labelled, weights, low, np.stack([better @ bend, bend @ worse]))
        slope = (good_sums.T @ (lost @ worse) - bad_sums.T @ (better @ lost)) / pairs - penalty * weights
        mixed = good_sums.T @ bend @ bad_sums
        step = np.linalg.solve((products - mixed - mixed.T) / pairs + penalty * np.eye(size), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    scores = labelled.select(weighted_sum(weights).alias("score"))
    return weights, logit - exact_percentiles(scores, [], "score", [1 - good / n], "least", 0.001).first().least


def rank_quality(described: DataFrame, labels: DataFrame) -> DataFrame:
    """Score described documents from 0 to 1 after learning from all ``labels`` (doc_id, quality 0 or 1).

    Returns ``described`` without its features but with ``score`` and
    ``predicted`` (1 from a score of 0.3 on). Rows without a label, or with a
    null id, are scored like all others.
    """
    known = labels.filter("quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("better"))
    weights, offset = fit_ranking(saved(described.join(known, "doc_id").select("features", "better"), "labelled"))
    return (described.withColumn("score", 1 / (1 + F.exp(-offset - weighted_sum(weights)))).drop("features")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, having learned from four fifths of the labels."""
    described = saved(describe(read_table(spark, folder, "documents")), "features")
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    return (rank_quality(described, labels)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
