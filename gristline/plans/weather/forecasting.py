"""Build scaled features and forecasting examples from raw weather readings."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gristline.functions.geometry import polar_to_xy
from gristline.functions.times import (
    DAY_SECONDS,
    YEAR_SECONDS,
    cyclical_encode,
    parse_day_first,
)
from gristline.operators.features import MinMaxScale, Recipe
from gristline.operators.splits import in_split, time_split
from gristline.operators.windows import build_forecast_windows
from gristline.plans import job
from gristline.plans.weather.readings import READING_SCHEMA, TEMPERATURE, clean_measures
from gristline.sources.delimited import read_csv
from gristline.sources.storage import materialize, resolve_output_folder, store
from gristline.sources.tables import load_table

# Measures kept as features. The others are highly correlated with one of these.
CLIMATE_FEATURES = [
    "p_mbar",
    "t_degc",
    "rh_pct",
    "vpmax_mbar",
    "vpdef_mbar",
    "sh_gkg",
    "rho_gm3",
]
FEATURES = [*CLIMATE_FEATURES, "wx", "wy", "day_sin", "day_cos", "year_sin", "year_cos"]
TRAIN_SHARE = Fraction(5, 7)

# Readings are ten minutes apart, so taking every sixth downsamples to an hourly series.
HOURLY_STRIDE = 6
HISTORY_HOURS = 120
HORIZON_HOURS = 12

_KEYS = ["reading_id", "station_id", "ts"]


def _with_timestamp(readings: DataFrame) -> DataFrame:
    return readings.withColumn("ts", parse_day_first(col("date_time")))


def _derive_features(readings: DataFrame) -> DataFrame:
    features = {}
    features["wx"], features["wy"] = polar_to_xy(col("wv_ms"), col("wd_deg"))
    features["day_sin"], features["day_cos"] = cyclical_encode(col("ts"), DAY_SECONDS)
    features["year_sin"], features["year_cos"] = cyclical_encode(
        col("ts"), YEAR_SECONDS
    )
    return clean_measures(readings).withColumns(features)


def _split_and_scale(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, Recipe]:
    df = time_split(df.filter("ts IS NOT NULL"), "ts", TRAIN_SHARE)
    scaler = Recipe(MinMaxScale(features)).fit(df.filter(in_split("train")))
    return scaler.apply(df).select(*_KEYS, "split", *features), scaler


def apply_saved_transform(readings: DataFrame, transform_dir: str) -> DataFrame:
    """Derive features from raw readings and apply the scaler saved by ``weather_feature_prep``."""
    scaler = Recipe.load(readings.sparkSession, transform_dir)
    features = _derive_features(_with_timestamp(readings).filter("ts IS NOT NULL"))
    return scaler.apply(features).select(*_KEYS, *FEATURES)


@job
def weather_feature_prep(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Build scaled wind, calendar and climate features from CSV readings.

    The earliest 5/7 of the readings form the training split, on which the scaler is fitted.
    Readings without a valid timestamp are quarantined in ``bad_times``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    readings = materialize(_with_timestamp(read_csv(spark, csv_path, READING_SCHEMA)))
    store(readings.filter("ts IS NULL").drop("ts"), f"{output_path}/bad_times")
    examples, scaler = _split_and_scale(_derive_features(readings), FEATURES)
    scaler.save(spark, f"{output_path}/transform")
    return store(examples, f"{output_path}/examples", partition_by=["split"])


def build_forecasting_examples(
    readings: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build hourly windows of scaled features per station and split, with a temperature target."""
    required_columns = list(dict.fromkeys([*features, TEMPERATURE]))
    unscaled_df = materialize(
        _derive_features(_with_timestamp(readings)).select(*_KEYS, *required_columns)
    )
    examples, _ = _split_and_scale(unscaled_df, required_columns)
    return build_forecast_windows(
        examples,
        series=["station_id", "split"],
        time="ts",
        tie_breaker="reading_id",
        features=features,
        target=TEMPERATURE,
        history=HISTORY_HOURS,
        horizon=HORIZON_HOURS,
        stride=HOURLY_STRIDE,
    )


@job
def weather_forecast_windows(
    spark: SparkSession, data_dir: str, all_features: bool = False
) -> DataFrame:
    """Build 120-hour sliding windows per station, with the temperature 12 hours later as target.

    The history contains only the temperature, or one column per feature if ``all_features`` is set.
    """
    readings = load_table(spark, data_dir, "weather_readings")
    if all_features:
        return build_forecasting_examples(readings)
    return build_forecasting_examples(readings, [TEMPERATURE]).withColumnRenamed(
        TEMPERATURE, "history"
    )
