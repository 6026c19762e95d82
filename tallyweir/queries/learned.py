"""Queries that fit models on historical data to predict and validate new data."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.numbers import finite_or_null
from tallyweir.functions.times import wall_time
from tallyweir.models.bands import fit_bands
from tallyweir.models.forecast import forecast_volume
from tallyweir.models.imputation import ImputationModel
from tallyweir.models.mahalanobis import SIXTEEN_MEASURE_LIMIT, MahalanobisModel
from tallyweir.models.rejection import RejectionModel, batch_features
from tallyweir.models.rule_suggestions import accepted_rows, suggest_rules
from tallyweir.queries.support import read_table
from tallyweir.sources.scratch import pin

TRAINING_END = datetime(2025, 2, 10)
MEASURE_COLUMNS = tuple(f"m{number:02d}" for number in range(1, 25))
VOLUME_TRAINING_RANGE = (date(2025, 1, 1), date(2025, 2, 18))
VOLUME_FORECAST_RANGE = (date(2025, 2, 19), date(2025, 2, 28))

log = logging.getLogger(__name__)


def batch_rejection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the outcomes of batches sent before `TRAINING_END`, and predict rejection risk for later batches."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("feed_batches", "raw_records", "feeds")
    )
    features_df = pin(batch_features(*input_dfs)).rows
    is_train = F.col("sent_at") < wall_time(TRAINING_END)
    model = RejectionModel.fit(features_df.where(is_train))
    test_df = features_df.where(~is_train)
    log.info(
        "area under the ROC curve on later batches: %s", model.ranking_quality(test_df)
    )
    return test_df.select("batch_id", "received_rows", model.risk().alias("risk"))


def value_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values from the measure columns, using a model trained on rows before `TRAINING_END`."""
    split_label = (
        F.when(finite_or_null("value").isNull(), "missing")
        .when(F.col("timestamp") < wall_time(TRAINING_END), "train")
        .otherwise("test")
    )
    wide_df = read_table(spark, data_dir, "wide_records").withColumn(
        "role", split_label
    )
    model = ImputationModel.fit(
        wide_df.where(F.col("role") == "train"), MEASURE_COLUMNS
    )
    log.info(
        "median absolute error on held-out rows: %s",
        model.median_error(wide_df.where(F.col("role") == "test")),
    )
    return model.fill(wide_df).select("id", "role", "predicted_value", "filled_value")


def learned_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three value bands per feed from that feed's valid values."""
    return fit_bands(
        read_table(spark, data_dir, "raw_records").where(F.col("feed_id").isNotNull()),
        ["feed_id"],
    )


def multivariate_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Mahalanobis outlier score for each wide record from its first 16 measures."""
    wide_df = read_table(spark, data_dir, "wide_records")
    return (
        MahalanobisModel.fit(wide_df, MEASURE_COLUMNS[:16])
        .score(wide_df, SIXTEEN_MEASURE_LIMIT)
        .select("id", "score", "is_outlier")
    )


def feed_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's forecast and actual daily volume for the last ten days of February."""
    return forecast_volume(
        read_table(spark, data_dir, "raw_records"),
        VOLUME_TRAINING_RANGE,
        VOLUME_FORECAST_RANGE,
    )


FEED_VOLUME_FORECAST_SQL = f"""
WITH calendar AS (
    SELECT feed_id, unnest(
        generate_series(DATE '{VOLUME_TRAINING_RANGE[0]}', DATE '{VOLUME_FORECAST_RANGE[1]}', INTERVAL 1 DAY)
    )::DATE AS ingest_date
    FROM (SELECT DISTINCT feed_id FROM raw_records WHERE feed_id IS NOT NULL)
), volumes AS (
    SELECT feed_id, ingest_date, count(line_no) AS volume, ingest_date - DATE '{VOLUME_TRAINING_RANGE[0]}' AS day,
           ingest_date <= DATE '{VOLUME_TRAINING_RANGE[1]}' AS trains
    FROM calendar
    LEFT JOIN (SELECT DISTINCT feed_id, ingested_at::DATE AS ingest_date, batch_id, line_no FROM raw_records)
    USING (feed_id, ingest_date) GROUP BY feed_id, ingest_date
), centred AS (
    SELECT *, avg(volume) FILTER (trains) OVER weekday AS level, day - avg(day) FILTER (trains) OVER weekday AS shift
    FROM volumes WINDOW weekday AS (PARTITION BY feed_id, day % 7)
), fitted AS (
    SELECT *, regr_slope(volume - level, shift) FILTER (trains) OVER (PARTITION BY feed_id) AS trend FROM centred
)
SELECT feed_id, ingest_date, round(greatest(level + trend * shift, 0), 4) AS expected_rows, volume AS actual_rows,
       volume < expected_rows / 2 AS shortfall
FROM fitted WHERE NOT trains
"""


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate rules for the rule table from each feed's accepted batches."""
    accepted_df = accepted_rows(
        read_table(spark, data_dir, "raw_records"),
        read_table(spark, data_dir, "feed_batches"),
    )
    return suggest_rules(accepted_df, read_table(spark, data_dir, "quality_rules"))
