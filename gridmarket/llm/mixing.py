"""Mixing document sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size``
times. The documents are lined up by size, their expected copies are summed
along the line from one random offset, and a document is taken once for every
whole number that its own stretch of the line crosses. Because neighbours have
similar sizes, the words taken stay close to the target. In a small source a few
long documents can still tip the balance, so the offset is drawn several times
and the draw that comes closest to the target stands.

The line of a source is cut into blocks of bounded length (by size class, then
by a hash of the id). Tasks number the documents inside a block, and only the
lengths of the blocks are summed along the whole line, so no task holds a
large source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmarket.llm.tables import read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 100_000
#: Weights of the sources in the order of their names, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and the most that a source gives, as a share of its own.
MIX_SHARE, MOST_SHARE = 1.5, 2.0
OFFSET_DRAWS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, mix_share: float = MIX_SHARE,
                   most_share: float = MOST_SHARE) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in code-point order (null last) get the weights in turn. No target
    exceeds ``most_share`` times its source's size; what is cut off goes to the
    other sources by weight, until none is above.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                    .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                       (turn % len(weights) + 1).cast("int")))
                    .withColumn("most", most_share * F.col("source_size")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = F.col("most") <= level * F.col("weight")
        row = sources.agg(F.count_if(capped), F.sum(F.when(capped, F.col("most"))),
                          F.sum(F.when(~capped, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (mix_share * total - (row[1] or 0.0)) / row[2]
    return sources.select("source", "source_size",
                          F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def sample_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", *,
               seed: int = 7, block_rows: int = BLOCK_ROWS, **targets) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (its
    words), ``source_size``, ``target`` (words to take from its source),
    ``copies`` and ``taken`` (copies times size). A null text has no words; null
    sources form a source of their own. Repeated rows share one decision. The
    same rows and seed give the same mix.
    """
    sizes = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size")), "sizes")
    shares = source_targets(sizes, **targets)
    parts = max(1, math.ceil(sizes.count() / block_rows))
    block = ["source", "band", "part"]
    mark = F.xxhash64(F.lit(seed), "doc_id")
    placed = sizes.withColumns({"band": F.floor(8 * F.log2(F.col("size") + 1.0)), "part": F.pmod(mark, F.lit(parts))})
    ranked = placed.withColumn("rank", F.dense_rank().over(Window.partitionBy(*block).orderBy("size", mark, "doc_id")))
    line = Window.partitionBy("source").orderBy("band", "part")
    blocks = (ranked.groupBy(*block).agg(F.max("rank").alias("length"))
              .withColumn("before", F.sum("length").over(line) - F.col("length"))
              .join(shares.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(F.struct(*block).alias("block"), "before", "source_size", "target"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = (ranked.join(blocks, F.struct(*block).eqNullSafe(F.col("block")))
              .withColumns({"end": rate * (F.col("before") + F.col("rank")),
                            "start": rate * (F.col("before") + F.col("rank") - 1)}))

    def copies(draw: Column) -> Column:
        offset = F.pmod(F.xxhash64(F.lit(seed), draw, "source"), F.lit(1 << 30)) / float(1 << 30)
        return (F.floor(F.col("end") + offset) - F.floor(F.col("start") + offset)).cast("long")

    misses = [F.struct(F.abs(F.sum(copies(F.lit(k)) * F.col("size")) - F.first("target")).alias("miss"),
                       F.lit(k).alias("draw")) for k in range(OFFSET_DRAWS)]
    draws = placed.groupBy(F.col("source").alias("of")).agg(F.least(*misses)["draw"].alias("draw"))
    return (placed.join(draws, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", copies(F.col("draw")).alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns: each row of ``docs`` as often as :func:`sample_mix` takes it.

    Rows without words are taken like any other; rows that repeat an id, source and size share one decision.
    """
    mix = (sample_mix(docs, **options).filter("copies > 0")
           .select(F.struct("doc_id", "source", "size").alias("taken"), "copies").distinct())
    rows = docs.select(F.struct("doc_id", "source", word_count(F.col("text")).alias("size")).alias("key"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return (rows.join(mix, F.col("key").eqNullSafe(F.col("taken")))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source, at 150 % of their words."""
    return (sample_mix(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies", "source"))
