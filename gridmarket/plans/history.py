"""What held when: registry versions and published prices as periods that never overlap.

* registry_timeline: the version of each unit that held at any time, and the gaps.
* price_publication_history: the price of each interval that was the published
  one at any time, so that a past state of the price table can be looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmarket.functions.time import ntz
from gridmarket.sources.tables import read_table

VERSION_COLUMNS = ["REGIONID", "FUELTYPE", "PARTICIPANTID", "REGISTEREDCAPACITY"]
PRICE_KEY = ["SETTLEMENTDATE", "REGIONID", "INTERVENTION"]


# ---------------------------------------------------------------- transforms

def merge_equal_neighbours(periods: DataFrame, keys: Sequence[str], start: str, value: str) -> DataFrame:
    """Keep the first of neighbouring rows of a key with the same value; nulls are equal."""
    before = Window.partitionBy(*keys).orderBy(start)
    is_first = F.row_number().over(before) == 1
    return (periods.withColumn("_new", is_first | ~F.col(value).eqNullSafe(F.lag(value).over(before)))
            .where("_new").drop("_new"))


def disjoint_versions(versions: DataFrame, attrs: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """Cut the overlapping versions of each unit into periods in which one version holds, or none.

    A version is valid from START_DATE up to END_DATE, or for good if that is
    null; of several valid ones the latest start holds. Starts and ends cut a
    unit's time into pieces, each piece takes the version that holds at its
    start, and neighbouring pieces of the same version are joined again. The work
    per unit depends on its own versions only.
    """
    valid = versions.where(F.col("END_DATE").isNull() | (F.col("END_DATE") > F.col("START_DATE")))
    starts = valid.select("DUID", F.explode(F.array("START_DATE", "END_DATE")).alias("valid_from")).where("valid_from IS NOT NULL").distinct()
    held = valid.select(F.col("DUID").alias("_unit"), "START_DATE", "END_DATE", F.struct("START_DATE", *attrs).alias("_version"))
    holds = ((F.col("DUID") == F.col("_unit")) & (F.col("START_DATE") <= F.col("valid_from"))
             & (F.col("END_DATE").isNull() | (F.col("END_DATE") > F.col("valid_from"))))
    pieces = starts.join(held, holds, "left").groupBy("DUID", "valid_from").agg(F.max("_version").alias("_version"))
    periods = merge_equal_neighbours(pieces.withColumn("_start", F.col("_version.START_DATE")), ["DUID"], "valid_from", "_start")
    ends = F.lead("valid_from").over(Window.partitionBy("DUID").orderBy("valid_from"))
    return (periods.withColumn("valid_to", ends)
            # A last piece without a version only marks where the unit's last version ends.
            .where(F.col("valid_to").isNotNull() | F.col("_version").isNotNull())
            .select("DUID", "valid_from", "valid_to", F.col("_version").isNull().alias("is_gap"),
                    *[F.col(f"_version.{c}").alias(c) for c in ["START_DATE", *attrs]]))


def publication_periods(prices: DataFrame) -> DataFrame:
    """The periods in which each published price was the current one of its interval, region and flag.

    Of rows published at one moment the choice is that of the latest version:
    the greatest file name, then the greatest price.
    """
    rows = prices.where(F.col("SETTLEMENTDATE").isNotNull() & F.col("INTERVENTION").isNotNull())
    moments = (rows.groupBy(*PRICE_KEY, F.col("LASTCHANGED").alias("published_from"))
               .agg(F.max(F.struct("SOURCE_FILE", "RRP")).alias("_row")).select(*PRICE_KEY, "published_from", F.col("_row.RRP").alias("RRP")))
    changes = merge_equal_neighbours(moments, PRICE_KEY, "published_from", "RRP")
    until = F.lead("published_from").over(Window.partitionBy(*PRICE_KEY).orderBy("published_from"))
    return changes.select(*PRICE_KEY, "published_from", until.alias("published_to"), "RRP")


def prices_as_published(periods: DataFrame, moment: str) -> DataFrame:
    """The price table as it stood at ``moment``, from :func:`publication_periods`."""
    at = ntz(moment)
    return periods.where((F.col("published_from") <= at) & (F.col("published_to").isNull() | (F.col("published_to") > at))) \
        .select(*PRICE_KEY, "RRP")


# ---------------------------------------------------------------------- jobs

def registry_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One timeline per unit that shows which registry version held when, and where none did."""
    return disjoint_versions(read_table(spark, root, "dispatch_unit"))


def price_publication_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price with the period in which it was the published one."""
    return publication_periods(read_table(spark, root, "dispatch_price"))


# -------------------------------------------------- reference SQL (DuckDB)

REGISTRY_TIMELINE_SQL = """
WITH v AS (SELECT * FROM dispatch_unit WHERE END_DATE IS NULL OR END_DATE > START_DATE),
cuts AS (SELECT DISTINCT DUID, unnest([START_DATE, END_DATE]) AS valid_from FROM v),
pieces AS (SELECT DUID, valid_from, lead(valid_from) OVER (PARTITION BY DUID ORDER BY valid_from) AS valid_to
           FROM cuts WHERE valid_from IS NOT NULL),
held AS (SELECT p.*, (SELECT max(START_DATE) FROM v WHERE v.DUID = p.DUID AND v.START_DATE <= p.valid_from
                      AND (v.END_DATE IS NULL OR v.END_DATE > p.valid_from)) AS held_start FROM pieces p),
marked AS (SELECT *, CASE WHEN held_start IS DISTINCT FROM lag(held_start) OVER w OR row_number() OVER w = 1 THEN 1 ELSE 0 END AS is_new
           FROM held WHERE valid_to IS NOT NULL OR held_start IS NOT NULL WINDOW w AS (PARTITION BY DUID ORDER BY valid_from)),
runs AS (SELECT *, sum(is_new) OVER (PARTITION BY DUID ORDER BY valid_from) AS run FROM marked),
spans AS (SELECT DUID, min(valid_from) AS valid_from, CASE WHEN count(valid_to) = count(*) THEN max(valid_to) END AS valid_to,
                 any_value(held_start) AS START_DATE FROM runs GROUP BY DUID, run)
SELECT s.DUID, s.valid_from, s.valid_to, s.START_DATE IS NULL AS is_gap, s.START_DATE, v.REGIONID, v.FUELTYPE, v.PARTICIPANTID,
       v.REGISTEREDCAPACITY
FROM spans s LEFT JOIN v ON v.DUID = s.DUID AND v.START_DATE = s.START_DATE"""

PRICE_PUBLICATION_HISTORY_SQL = """
WITH m AS (SELECT SETTLEMENTDATE, REGIONID, INTERVENTION, LASTCHANGED, RRP FROM dispatch_price
           WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY SETTLEMENTDATE, REGIONID, INTERVENTION, LASTCHANGED
                                      ORDER BY SOURCE_FILE DESC, RRP DESC NULLS LAST) = 1),
c AS (SELECT * FROM m WINDOW w AS (PARTITION BY SETTLEMENTDATE, REGIONID, INTERVENTION ORDER BY LASTCHANGED)
      QUALIFY row_number() OVER w = 1 OR RRP IS DISTINCT FROM lag(RRP) OVER w)
SELECT SETTLEMENTDATE, REGIONID, INTERVENTION, LASTCHANGED AS published_from,
       lead(LASTCHANGED) OVER (PARTITION BY SETTLEMENTDATE, REGIONID, INTERVENTION ORDER BY LASTCHANGED) AS published_to, RRP
FROM c"""
