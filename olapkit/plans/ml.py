"""Learning from the query log: hourly load forecasts and failure risk.

Both models are counts aggregated with Spark, so training is as distributed
as any report:

* the load forecast is a seasonal profile: for each hour of the day, a
  weighted mean of that hour's counts over the training days, recent days
  weighing more, smoothed with its neighbouring hours (weights 1-2-1);
* failure risk is a smoothed failure rate with back-off: the normalized query
  text's own rate where it has history, shrunk toward its statement kind's
  rate, itself shrunk toward the overall rate.  Failures are rare and mostly
  unrelated to the features, so the prior weights are large: a text moves
  away from its kind's rate only with a long, consistent history (such as a
  dashboard query that never fails).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.functions.text import normalize_query_text
from olapkit.plans.common import END_TYPES, events, read_log

TRAIN_END = datetime(2026, 10, 12, tzinfo=timezone.utc)


def hourly_series(query_log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Finished-select counts per hour in [start, end), zero-filled."""
    rows = events(query_log.where((F.col("type") == "QueryFinish")
                                  & (F.col("query_kind") == "Select")), ["event_time"])
    counts = rows.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    spark = query_log.sparkSession
    hours = int((end - start).total_seconds() // 3600)
    grid = spark.range(hours).select(
        F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("id") * 3600).alias("hour"))
    return grid.join(counts, "hour", "left").select(
        "hour", F.coalesce("n", F.lit(0)).cast("double").alias("n"))


def forecast_query_load(query_log: DataFrame, train_end: datetime = TRAIN_END,
                        horizon_hours: int = 72, history_days: int | None = None,
                        decay: float = 0.75) -> DataFrame:
    """Predicted finished selects per hour for ``horizon_hours`` after
    ``train_end``, from hours before it only: all days of the log, or the last
    ``history_days``.  Older days weigh less."""
    if history_days is None:
        first = query_log.agg(F.min(F.unix_seconds("event_time"))).first()[0]
        oldest = int(train_end.timestamp()) if first is None else first
        history_days = max(1, -(-(int(train_end.timestamp()) - oldest) // 86400))
    start = train_end - timedelta(days=history_days)
    series = hourly_series(query_log, start, train_end)
    age_days = F.floor((F.lit(int(train_end.timestamp())) - F.unix_seconds("hour")) / 86400)
    weighted = series.select(F.hour("hour").alias("hod"), "n",
                             F.pow(F.lit(decay), age_days).alias("w"))
    raw = weighted.groupBy("hod").agg(
        (F.sum(F.col("n") * F.col("w")) / F.sum("w")).alias("level"))
    # 24 rows: each hour of the day with its neighbours, wrapping at midnight.
    shifted = raw.select(F.explode(F.array(
        F.struct(F.col("hod").alias("hod"), (F.col("level") * 2).alias("part")),
        F.struct(F.pmod(F.col("hod") + 1, F.lit(24)).alias("hod"), F.col("level").alias("part")),
        F.struct(F.pmod(F.col("hod") + 23, F.lit(24)).alias("hod"), F.col("level").alias("part"))
    )).alias("s")).select("s.*")
    profile = shifted.groupBy("hod").agg((F.sum("part") / 4).alias("level"))
    spark = query_log.sparkSession
    targets = spark.range(horizon_hours).select(
        F.timestamp_seconds(F.lit(int(train_end.timestamp())) + F.col("id") * 3600)
        .alias("hour"))
    return (targets.withColumn("hod", F.hour("hour"))
            .join(profile, "hod", "left")
            .select("hour", F.greatest(F.coalesce("level", F.lit(0.0)), F.lit(0.0))
                    .alias("predicted"))
            .orderBy("hour"))


def run_forecast_query_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_query_load(read_log(spark, data_dir))


def failure_examples(query_log: DataFrame) -> DataFrame:
    """End rows with the features known at query start and the label."""
    rows = events(query_log.where(F.col("type").isin(END_TYPES)),
                  ["event_date", "query", "query_kind"])
    return rows.select(
        "query_id", "type", "event_date",
        normalize_query_text("query").alias("text"),
        F.col("query_kind").alias("group"),
        (F.col("type") != "QueryFinish").cast("double").alias("failed"))


def predict_query_failure(query_log: DataFrame, train_end: datetime = TRAIN_END,
                          text_prior: float = 100.0, kind_prior: float = 1000.0) -> DataFrame:
    """Probability of failure for each end row on or after ``train_end``,
    from rates learnt on the rows before it."""
    examples = failure_examples(query_log)
    cut = F.lit(train_end.date())
    train = examples.where(F.col("event_date") < cut)
    score = examples.where(F.col("event_date") >= cut)
    # The overall rate is one number.
    base_rate = train.agg(F.avg("failed")).first()[0]
    group_rates = train.groupBy("group").agg(F.sum("failed").alias("gf"),
                                             F.count(F.lit(1)).alias("gn"))
    text_rates = train.groupBy("group", "text").agg(F.sum("failed").alias("tf"),
                                                    F.count(F.lit(1)).alias("tn"))
    base_rate = 0.5 if base_rate is None else float(base_rate)
    scored = (score.withColumn("base", F.lit(base_rate))
              .join(group_rates, "group", "left")
              .join(text_rates, ["group", "text"], "left"))
    p_group = ((F.coalesce("gf", F.lit(0)) + kind_prior * F.col("base"))
               / (F.coalesce("gn", F.lit(0)) + kind_prior))
    p_text = ((F.coalesce("tf", F.lit(0)) + text_prior * p_group)
              / (F.coalesce("tn", F.lit(0)) + text_prior))
    return scored.select("query_id", "type",
                         F.least(F.greatest(p_text, F.lit(1e-4)), F.lit(1 - 1e-4))
                         .alias("p_fail"))


def run_predict_query_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_query_failure(read_log(spark, data_dir))
