"""Property sales: loading the raw CSV into a typed, sharded sales table.

Every raw field arrives as a string.  The loader parses the price and the
date, splits the postcode, recodes the property type and tenure, and sends
any row that breaks a rule to a reject table with the reason instead of
dropping it silently.  Accepted rows are spread over shards by a hash of the
row (a retried write puts a row on the same shard) and written sorted by
postcode and address within each shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.functions.collections import recode
from olapkit.operators.aggregates import exact_quantiles
from olapkit.session import new_job_dir, use_utc
from olapkit.sources import schemas
from olapkit.sources.files import read_headerless_csv
from olapkit.sources.tables import read_table

# Property type codes and their labels.
PROPERTY_TYPES = {"T": "terraced", "S": "semi-detached", "D": "detached", "F": "flat",
                  "O": "other"}
# Tenure codes and their labels.
TENURES = {"F": "freehold", "L": "leasehold", "U": "unknown"}
MAX_PRICE = 4294967295
SALES_COLUMNS = [f.name for f in schemas.PRICE_PAID.fields]
ADDRESS = ["addr1", "addr2", "street", "locality", "town", "district", "county"]


def _label(code: str, mapping: dict) -> F.Column:
    return F.when(F.col(code).isin(list(mapping)), recode(code, mapping))


def typed_sales(raw: DataFrame) -> DataFrame:
    """Typed columns of every raw row plus ``_reason`` (NULL when accepted)."""
    p = F.trim(F.col("price_string"))
    price = F.when(p.rlike(r"^[0-9]+\z"), p.try_cast("decimal(20,0)"))
    price = F.when(price.between(0, MAX_PRICE), price.cast("bigint"))
    t = F.col("time")
    date = (F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"),
                   F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm"))))
            .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
                  F.to_date(F.try_to_timestamp(t, F.lit("MM/dd/yyyy")))))
    pc = F.col("postcode")
    space = F.instr(pc, " ")
    postcode1 = (F.when(pc.isNull(), F.lit("")).when(space == 0, pc)
                 .otherwise(F.substring(pc, F.lit(1), space - 1)))
    postcode2 = (F.when(pc.isNull() | (space == 0), F.lit(""))
                 .otherwise(F.expr("substring(postcode, instr(postcode, ' ') + 1)")))
    kind = _label("a", PROPERTY_TYPES)
    tenure = _label("c", TENURES)
    malformed = F.col("_malformed").isNotNull() if "_malformed" in raw.columns else F.lit(False)
    reason = F.concat_ws("; ",
                         F.when(malformed, F.lit("malformed line")),
                         F.when(price.isNull(), F.lit("bad price")),
                         F.when(date.isNull(), F.lit("bad date")),
                         F.when(kind.isNull(), F.lit("unknown property type")),
                         F.when(tenure.isNull(), F.lit("unknown tenure")))
    return raw.select(
        price.alias("price"), date.alias("date"), postcode1.alias("postcode1"),
        postcode2.alias("postcode2"), kind.alias("type"),
        F.when(F.col("b") == "Y", 1).otherwise(0).cast("smallint").alias("is_new"),
        tenure.alias("duration"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ADDRESS],
        F.when(reason != "", reason).alias("_reason"),
        F.to_json(F.struct(*raw.columns)).alias("_raw"))


def accepted_sales(raw: DataFrame) -> DataFrame:
    return typed_sales(raw).where(F.col("_reason").isNull()).select(*SALES_COLUMNS)


def load_price_paid(raw: DataFrame, root: str, shards: int = 4) -> DataFrame:
    """Writes accepted rows to ``<root>/sales/shard=N`` and rejected rows with
    their reason to ``<root>/rejected``; returns the shards read as one table."""
    typed = typed_sales(raw).persist()
    try:
        good = (typed.where(F.col("_reason").isNull()).select(*SALES_COLUMNS)
                .withColumn("shard", F.pmod(F.xxhash64(*SALES_COLUMNS), F.lit(shards))))
        # Ranges of the sort order: a large shard is written by many tasks.
        order = ["shard", "postcode1", "postcode2", "addr1", "addr2"]
        (good.repartitionByRange(*order).sortWithinPartitions(*order)
         .write.mode("append").partitionBy("shard").parquet(f"{root}/sales"))
        (typed.where(F.col("_reason").isNotNull())
         .select(F.col("_raw").alias("row"), F.col("_reason").alias("reason"))
         .write.mode("append").parquet(f"{root}/rejected"))
    finally:
        typed.unpersist()
    spark = raw.sparkSession
    return spark.read.schema(schemas.PRICE_PAID).parquet(f"{root}/sales").select(*SALES_COLUMNS)


def load_price_paid_csv(spark: SparkSession, path: str, root: str, shards: int = 4) -> DataFrame:
    """Loads headerless CSV files of property sales, 16 text fields a line.  A line with more or
    fewer fields goes to the rejected rows."""
    raw = read_headerless_csv(spark, path, schemas.PRICE_PAID_RAW, bad_record_column="_malformed")
    return load_price_paid(raw, root, shards)


def run_load_price_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_price_paid(read_table(spark, data_dir, "price_paid_raw"),
                           new_job_dir(spark, "load_price_paid"))


def price_stats_by_town_year(sales: DataFrame) -> DataFrame:
    """Per town and year: sales, mean, exact median and largest price."""
    yearly = sales.select("town", F.year("date").alias("year"), "price")
    plain = yearly.groupBy("town", "year").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"))
    median = exact_quantiles(yearly, ["town", "year"], "price", [0.5], names=["median_price"])
    return (plain.join(median, ["town", "year"], "left")
            .select("town", "year", "sales", "avg_price", "median_price", "max_price"))


def run_price_stats_by_town_year(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return price_stats_by_town_year(accepted_sales(read_table(spark, data_dir, "price_paid_raw")))


def property_price_index(sales: DataFrame) -> DataFrame:
    """Price level of each year, the first being 100, for an unchanging mix of properties.

    The logarithm of the price is explained by year, type, new build, tenure and town with least
    squares over all sales.  Town effects are taken out by subtracting each town's means, so what is
    left to solve has one unknown per year and kind of property, however many towns there are."""
    cells = (sales.where("price > 0")
             .groupBy("town", F.year("date").alias("year"), "type", "is_new", "duration")
             .agg(F.count("*").alias("n"), F.sum(F.log("price")).alias("total")))
    effects = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("value"))
                        for c in ("year", "type", "is_new", "duration")])
    each = cells.select("town", F.explode(effects).alias("a"), effects.alias("others"), "n", "total")
    together = each.select("a", F.explode("others").alias("b"), F.col("n").cast("double").alias("n"))
    # Per town: its sales, their sum and one entry for each effect that occurs there.
    own = each.groupBy("town", "a").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    towns = own.groupBy("town").agg(
        (F.sum("n") / 4).alias("size"), (F.sum("total") / 4).alias("sum"), F.collect_list(F.struct("a", "n")).alias("held"))
    shared = towns.select("size", "held", F.explode("held").alias("x")).select("size", "x", F.explode("held").alias("y"))
    matrix = (together.union(shared.select("x.a", "y.a", -F.col("x.n") * F.col("y.n") / F.col("size")))
              .groupBy("a", "b").agg(F.sum("n").alias("v")).collect())
    right = (own.select("a", "total").union(towns.select("sum", "size", F.explode("held").alias("x"))
                                            .select("x.a", -F.col("x.n") * F.col("sum") / F.col("size")))
             .groupBy("a").agg(F.sum("total").alias("v")).collect())
    place = {r["a"]: i for i, r in enumerate(right)}
    left, values = np.zeros((len(place), len(place))), np.array([r["v"] for r in right])
    for r in matrix:
        left[place[r["a"]], place[r["b"]]] = r["v"]
    found = np.linalg.lstsq(left, values, rcond=1e-10)[0] if place else values
    years = sorted((int(a["value"]), float(found[i])) for a, i in place.items() if a["kind"] == "year")
    index = [(year, float(100 * np.exp(effect - years[0][1]))) for year, effect in years]
    return (cells.groupBy("year").agg(F.sum("n").alias("sales"))
            .join(sales.sparkSession.createDataFrame(index, "year int, price_index double"), "year"))


def run_property_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return property_price_index(accepted_sales(read_table(spark, data_dir, "price_paid_raw")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PRICE = "TRY_CAST(CASE WHEN regexp_full_match(trim(price_string), '[0-9]+') THEN trim(price_string) END AS HUGEINT)"
_DATE = ("CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') "
         "THEN CAST(try_strptime(time, '%Y-%m-%d %H:%M') AS DATE) "
         "WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
         "THEN CAST(try_strptime(time, '%m/%d/%Y') AS DATE) END")

LOAD_PRICE_PAID_SQL = f"""
SELECT CAST(_p AS BIGINT) AS price, _d AS date,
       CASE WHEN postcode IS NULL THEN '' WHEN strpos(postcode, ' ') = 0 THEN postcode
            ELSE substr(postcode, 1, strpos(postcode, ' ') - 1) END AS postcode1,
       CASE WHEN postcode IS NULL OR strpos(postcode, ' ') = 0 THEN ''
            ELSE substr(postcode, strpos(postcode, ' ') + 1) END AS postcode2,
       CASE a WHEN 'T' THEN 'terraced' WHEN 'S' THEN 'semi-detached' WHEN 'D' THEN 'detached'
              WHEN 'F' THEN 'flat' WHEN 'O' THEN 'other' END AS type,
       CAST(CASE WHEN b = 'Y' THEN 1 ELSE 0 END AS SMALLINT) AS is_new,
       CASE c WHEN 'F' THEN 'freehold' WHEN 'L' THEN 'leasehold' WHEN 'U' THEN 'unknown' END
         AS duration,
       {", ".join(f"COALESCE({c}, '') AS {c}" for c in ADDRESS)}
FROM (SELECT *, {_PRICE} AS _p, {_DATE} AS _d FROM price_paid_raw)
WHERE _p BETWEEN 0 AND {MAX_PRICE} AND _d IS NOT NULL AND a IN ('T', 'S', 'D', 'F', 'O')
  AND c IN ('F', 'L', 'U')
"""

PRICE_STATS_BY_TOWN_YEAR_SQL = f"""
SELECT town, CAST(year(date) AS INTEGER) AS year, COUNT(*) AS sales, AVG(price) AS avg_price,
       quantile_cont(price, 0.5) AS median_price, MAX(price) AS max_price
FROM ({LOAD_PRICE_PAID_SQL}) GROUP BY ALL
"""
