"""Reduce re-published rows to one chosen version per key.

Market data is re-sent and revised: the same key appears in several files with
later publication times. Choosing the latest version is written as a ``max``
over a struct whose fields are the tie-break order, so Spark aggregates it
partially on the map side. Copies of a key therefore collapse before the
shuffle, and a key that is re-sent thousands of times costs no more shuffle
volume than the number of map tasks holding it. A ``row_number`` window would
instead move and sort every copy in one task per key.

Struct comparison puts a null field below any value, which is the "null
lowest" rule of every tie-break used here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] = (), count_as: str | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (lexicographic).

    ``order`` lists the tie-break columns, most significant first; ``payload``
    names further columns to carry from the chosen row. ``count_as`` adds the
    number of input rows of the key, copies included.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias("_chosen")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_chosen.{c}").alias(c) for c in fields if c not in keys]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_regional_version(df: DataFrame, measure: str, count_as: str | None = "n_versions") -> DataFrame:
    """Latest published version per (SETTLEMENTDATE, REGIONID, INTERVENTION).

    Ties on LASTCHANGED go to the greatest SOURCE_FILE, then to the greatest
    measure with null lowest. Rows without a stamp or flag are left out.
    """
    rows = df.where(F.col("SETTLEMENTDATE").isNotNull() & F.col("INTERVENTION").isNotNull())
    return latest_per_key(rows, ["SETTLEMENTDATE", "REGIONID", "INTERVENTION"],
                          ["LASTCHANGED", "SOURCE_FILE", measure], count_as=count_as)


def latest_scada(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Latest reading per (SETTLEMENTDATE, DUID), DUID as exact text.

    Ties on LASTCHANGED go to the greatest SOURCE_FILE, then to the greatest
    SCADAVALUE with null lowest.
    """
    return latest_per_key(df, ["SETTLEMENTDATE", "DUID"],
                          ["LASTCHANGED", "SOURCE_FILE", "SCADAVALUE"], count_as=count_as)
