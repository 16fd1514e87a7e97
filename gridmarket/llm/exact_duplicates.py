"""Exact duplicates by deterministic naming of text blocks.

The text without white space is cut into fixed-size blocks. Equal blocks get
one integer name, then each pair of neighbouring names gets a name of its own,
and so on, until one name per document is left. Two documents have the same
last name exactly when their texts are equal.

Blocks are looked up by a 128-bit fingerprint, so each text moves through one
shuffle only. That shuffle also compares the blocks themselves: if two
different blocks ever share a fingerprint, all fingerprints are drawn again
with another seed. Names therefore never collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm.tables import passing_tables, read_table, row_key, rows_with_keys, saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_CHARS = 16384


def _fingerprint(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"),
                    F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _numbered(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Give the sorted rows of a table of distinct keys unique integer names."""
    return saved(distinct.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .withColumn("name", F.monotonically_increasing_id()), "names")


def _first_names(rows: DataFrame, texts: DataFrame, fingerprint, seed: int) -> DataFrame | None:
    """Name the distinct blocks; None if two of them share a fingerprint."""
    blocks = (texts.select(F.explode("blocks").alias("block"))
              .select(fingerprint(F.col("block"), seed).alias("f"), "block")
              .groupBy("f", "block").agg(F.count("*").alias("n")))
    names = _numbered(blocks.groupBy("f").agg(F.count("*").alias("contents"))
                      .select("f.a", "f.b", "contents"), ["a", "b"])
    if not names.filter("contents > 1").isEmpty():
        return None
    return (rows.select("row", F.size("marks").alias("width"), F.posexplode("marks").alias("pos", "f"))
            .join(names.select(F.struct("a", "b").alias("f"), "name"), "f")
            .select("row", "width", "pos", "name"))


def text_identities(docs: DataFrame, text: str = "text", *, block_chars: int = BLOCK_CHARS,
                    fingerprint=_fingerprint) -> DataFrame:
    """One row per row of ``docs`` with the identity of its text.

    Returns all columns but the text inside a struct ``doc``, and ``chars``
    (code points of the text as given), ``text_sha256`` (digest of the text
    without white space), ``width`` (its number of blocks) and ``name``. Equal
    (width, name) means equal text. A null text counts as empty; a text with
    no block has width 0 and name 0. Repeated rows stay separate rows.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.regexp_replace(whole, WHITE_SPACE, "")
    cut = F.regexp_extract_all(bare, F.lit("(?s).{1,%d}" % block_chars), F.lit(0))
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != text.lower()]
    texts = docs.select(cut.alias("blocks"))
    seed = 0
    while True:
        rows = saved(docs.select(F.struct(*others).alias("doc"), F.length(whole).alias("chars"),
                                 F.sha2(bare, 256).alias("text_sha256"),
                                 F.transform(cut, lambda b: fingerprint(b, seed)).alias("marks"))
                     .withColumn("row", F.monotonically_increasing_id()), "texts")
        level = _first_names(rows, texts, fingerprint, seed)
        if level is not None:
            break
        seed += 1

    longest = rows.agg(F.max(F.size("marks"))).first()[0] or 0
    done = level.filter("width = 1").select("row", "name")
    level, span = level.filter("width > 1"), 1
    while span < longest:
        # The left and the right name of each pair meet in one row; a last name without partner stays alone.
        pairs = saved(level.groupBy("row", "width", F.expr("pos div 2").alias("pos"))
                      .agg(F.max(F.expr("if(pos % 2 = 0, name, null)")).alias("left"),
                           F.coalesce(F.max(F.expr("if(pos % 2 = 1, name, null)")), F.lit(-1)).alias("right")),
                      "pairs")
        names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"])
        level, span = pairs.join(names, ["left", "right"]).select("row", "width", "pos", "name"), 2 * span
        done = done.union(level.filter(F.col("width") <= span).select("row", "name"))
        level = level.filter(F.col("width") > span)
    return (rows.join(done, "row", "left")
            .select("doc", "chars", "text_sha256", F.size("marks").alias("width"),
                    F.coalesce("name", F.lit(0)).alias("name")))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", key: str | None = None, **options) -> DataFrame:
    """Group documents whose texts are equal but for white space, and choose the one to keep.

    Of each group the row with the most code points stays, then the smallest
    id (a null id comes last). Returns one row per row of ``docs``: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. If rows repeat
    an id, all copies of the row that stays are marked as kept, unless ``key``
    names a column that tells unlike rows apart: then only rows with the smallest key
    stay, and the result has the column ``key`` as well. Other columns of ``docs`` are
    ignored, whatever their names.
    """
    own = (F.col(key) if key else F.lit(0)).alias("key")
    named = saved(text_identities(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), own),
                                  **options).select("doc.doc_id", "doc.key", "chars", "text_sha256", "width", "name"), "identities")
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    groups = named.groupBy("width", "name").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    return (named.join(groups, ["width", "name"])
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("best.doc_id"))
                     & (F.col("chars") == -F.col("best.chars")) & (F.col("key") == F.col("best.key"))).alias("kept"),
                    "text_sha256", *(["key"] if key else [])))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts with all its columns, whether ids repeat, are null or neither."""
    with passing_tables(docs.sparkSession):
        groups = exact_duplicates(docs.select("doc_id", "text", row_key(docs).alias("key")), key="key")
        kept = saved(groups.filter("kept").select("key"), "kept", lasting=True)
    return rows_with_keys(docs, kept)
