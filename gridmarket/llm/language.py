"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmarket.llm.tables import read_table
from gridmarket.llm.words import pieces

BUCKETS = 1 << 16
LONGEST = 3
UNDETERMINED = "und"


def held_out(doc_id: Column, remainder: int = 0) -> Column:
    """Whether a document is kept away from learning: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == remainder, F.lit(False))


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character 1- to 3-grams, one row per length, and the offsets of the texts.

    Each text is led by a space, so no n-gram reaches into the text before.
    """
    texts = [" " + (t or "").lower() for t in texts]
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, buckets = np.zeros(len(chars), np.uint32), np.empty((LONGEST, len(chars)), np.uint32)
    for n in range(LONGEST):
        grams[n:] = grams[n:] * np.uint32(0x01000193) + chars[:len(chars) - n] + np.uint32(1)
        spread = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        buckets[n] = spread >> np.uint32(32 - int(math.log2(BUCKETS)))
        grams[:n] = 0
    return buckets, offsets


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in pieces(batches, 0):
        langs = np.array(batch.column(1).to_pylist(), object)
        buckets, offsets = _grams(batch.column(0).to_pylist())
        doc = np.repeat(np.arange(len(langs)), np.diff(offsets))
        for lang in set(langs):
            own = (langs == lang)[doc]
            counts[lang] = counts.get(lang, 0) + sum(np.bincount(row[own], minlength=BUCKETS) for row in buckets)
            docs[lang] = docs.get(lang, 0) + int((langs == lang).sum())
    for lang, row in counts.items():
        at = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(at) + 1), pa.string()),
                                          pa.array(np.append(at, -1).astype(np.int32)),
                                          pa.array(np.append(row[at], docs[lang]).astype(np.int64))],
                                         ["lang", "bucket", "n"])


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Learn from all labelled rows: the languages, and a matrix of log-probabilities.

    The matrix has a row per bucket and, as its last row, the languages' shares
    of the documents. Its size depends on the number of languages only.
    """
    rows = (docs.filter(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
            .mapInArrow(_count_grams, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(langs)))
    counts[rows["bucket"], np.searchsorted(langs, rows["lang"])] = rows["n"]
    grams = counts[:-1] + 0.5
    table = np.vstack([np.log(grams / grams.sum(0)), np.log(counts[-1:] / max(1, counts[-1].sum()))])
    return langs, table.astype(np.float32)


def identify_languages(docs: DataFrame, langs: list[str], table: np.ndarray, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's posterior probability) to every row.

    ``keep`` names the columns to return beside them, all by default. Columns
    of these names are replaced. Texts that are null or have no letter
    get ``und`` with score 0, and so does every text if no language was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast((langs, table))
    docs = docs.drop("lang_pred", "score")
    keep = [c for c in docs.columns if keep is None or c in keep]
    docs = docs.select(F.col(text).alias("_text"), *[F.col(f"`{c}`") for c in keep])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = model.value
        for batch in pieces(batches, 0, max(1 << 16, (1 << 22) // max(1, len(names)))):
            texts = batch.column(0).to_pylist()
            clear = np.array([bool(names) and any(map(str.isalpha, t or "")) for t in texts], bool)
            best, share = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if clear.any():
                buckets, offsets = _grams(texts)
                sums = weights[-1] + sum(np.add.reduceat(weights[row], offsets[:-1], axis=0, dtype=np.float64) for row in buckets)
                sums = np.exp(sums - sums.max(1, keepdims=True))
                best[clear] = np.array(names, object)[sums.argmax(1)][clear]
                share[clear] = (sums.max(1) / sums.sum(1))[clear]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(best, pa.string()), pa.array(share)],
                                             [*keep, "lang_pred", "score"])

    schema = StructType(docs.schema.fields[1:]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, having learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = learn_languages(docs.filter("not held_out"))
    return identify_languages(docs, *model, keep=["doc_id", "held_out"])
