"""Near-duplicate embeddings by spherical-cap filters.

A filter is a random direction; a vector belongs to every filter whose
direction it exceeds a threshold on. The directions are a product code: each
joins four short code words, one per quarter of the dimensions, so the filters
of a vector are listed from the scores of a few code words. Vectors that share
a filter are compared exactly. The number of filters grows with the number of
vectors, so a filter's group keeps its size. A vector that exceeds too few
filters gets a lower threshold, at which it has the least number; its neighbours
score alike, so they still meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm.graph import compare_within, components
from gridmarket.llm.tables import read_table, saved
from gridmarket.llm.words import ranges

LEAST_COSINE = 0.95
#: Filters that a vector exceeds on average, and vectors per filter.
FILTERS_PER_VECTOR, VECTORS_PER_FILTER = 20, 64
LEAST_FILTERS = 16
PARTS = 4


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares then neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def exceeded_filters(vectors: np.ndarray, code_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and filters of all filters that unit vectors exceed."""
    dims = vectors.shape[1]
    codes = np.random.default_rng([23, dims]).standard_normal((code_words, dims))
    cuts = np.linspace(0, dims, PARTS + 1).astype(int)
    scores = [vectors[:, a:b] @ codes[:, a:b].T for a, b in zip(cuts, cuts[1:])]
    left = (scores[0][:, :, None] + scores[1][:, None, :]).reshape(len(vectors), -1)
    right = (scores[2][:, :, None] + scores[3][:, None, :]).reshape(len(vectors), -1)
    least = NormalDist().inv_cdf(1 - min(0.5, FILTERS_PER_VECTOR / code_words ** PARTS))
    rows, filters = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row in range(len(vectors)):
        order = np.argsort(right[row])
        best = np.sort(left[row])[-LEAST_FILTERS:, None] + right[row][order[-LEAST_FILTERS:]]
        enough = np.sort(best, axis=None)[-min(LEAST_FILTERS, best.size)]
        start = np.searchsorted(right[row][order], min(least, enough - 1e-9) - left[row])
        counts = len(order) - start
        filters.append(np.repeat(np.arange(len(start)), counts) * len(order) + order[ranges(start, counts)])
        rows.append(np.full(len(filters[-1]), row))
    return np.concatenate(rows), np.concatenate(filters)


def _links(part: pa.Table, block: np.ndarray) -> pa.Table:
    """Of each vector in a piece: the vectors linked with it, and the smallest node of its links' component here.

    A pair that shares several filters is counted in the smallest one only.
    """
    node, weight, key = (part[name].to_numpy() for name in ("node", "weight", "key"))
    vectors = _unit(np.array(part["vector"].to_pylist(), np.float64)) if len(node) else np.zeros((0, 1))
    linked = vectors @ vectors.T >= LEAST_COSINE
    np.fill_diagonal(linked, False)
    if len(node) and block.min() != block.max():
        linked &= block[:, None] != block
    low = node.copy()
    while len(node):
        lower = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(1))
        if (lower == low).all():
            break
        low = lower
    some = np.flatnonzero(linked.any(1))
    counts = np.zeros(len(node), np.int64)
    if len(some):
        members = part["filters"].to_pylist()
        width = max(len(members[i]) for i in some)
        table = np.array([members[i] + [-1] * (width - len(members[i])) for i in some])
        earlier = (table >= 0) & (table < key[some][:, None])
        names, places = np.unique(table, return_inverse=True)
        has = np.zeros((len(some), len(names)), np.float32)
        has[np.repeat(np.arange(len(some)), width)[earlier.ravel()], places.ravel()[earlier.ravel()]] = 1
        first = has @ has.T == 0
        counts[some] = (linked[np.ix_(some, some)] & first) @ weight[some]
    return pa.table({"node": node[some], "low": low[some], "links": counts[some]})


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of 0.95 or more and group them.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id that links lead
    to) and ``kept`` (whether that is its own). Vectors that are null, empty or
    zero, or hold null or non-finite numbers, link with nothing. Vectors of
    different length don't link. Equal vectors are compared once.
    """
    value = F.col(embedding).cast("array<double>")
    sound = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & F.exists(value, lambda x: x != 0)
    rows = saved(vectors.select(F.col(vec_id).alias("vec_id"), F.when(F.coalesce(sound, F.lit(False)), F.col(embedding)).alias("vector"))
                 .withColumn("row", F.monotonically_increasing_id()), "vectors")
    classes = saved(rows.filter("vector is not null").groupBy("vector").agg(F.min("row").alias("node"), F.count("*").alias("weight")), "classes")
    code_words = max(2, math.ceil((classes.count() * FILTERS_PER_VECTOR / VECTORS_PER_FILTER) ** (1 / PARTS)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column(0).value_lengths())
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                row, filters = exceeded_filters(_unit(np.array(own.column(0).to_pylist(), np.float64)), code_words)
                filters = filters * 65536 + size % 65536
                lists = [np.sort(x) for x in np.split(filters, np.searchsorted(row, np.arange(1, len(own))))]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(lists, pa.list_(pa.int64()))], ["vector", "node", "weight", "filters"])

    kind = rows.schema["vector"].dataType.simpleString()
    members = classes.repartition("node").mapInArrow(assign, f"vector {kind}, node long, weight long, filters array<long>")
    found = saved(compare_within(members.withColumn("key", F.explode("filters")), _links, "node long, low long, links long"), "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    placed = saved(rows.join(classes, "vector", "left").join(counts, "node", "left").join(groups, "node", "left")
                   .select("vec_id", F.coalesce(F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                           F.coalesce("component", "node").alias("component")), "placed")
    names = placed.filter("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (placed.join(names, "component", "left")
            .select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link and group all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
