"""From raw documents to token ids: the stages of the training corpus.

Each stage takes the documents that the one before kept, and returns them with
all their columns, whatever these are called; the last one returns token ids.
Ids may be null or repeat, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm import bpe, exact_duplicates, language, mixing, near_duplicates
from gridmarket.llm.tables import read_table, saved


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language, and fill in languages that are missing.

    Null and empty texts and those without a letter go. If no document names its
    language, nothing can be learned and all stay.
    """
    langs, table = language.learn_languages(docs)
    if not langs:
        return docs
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    found = language.identify_languages(rows, langs, table, keep=["doc"])
    return (found.filter(F.col("lang_pred") != language.UNDETERMINED)
            .select(*[F.coalesce("doc.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns]))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share; a document may be taken twice."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mixed texts."""
    return bpe.encode(docs, bpe.tokenizer_path(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
