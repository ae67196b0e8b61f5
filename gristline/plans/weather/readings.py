"""Schema and cleaning rules for the weather readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gristline.functions.columns import replace_sentinel
from gristline.operators.cleaning import nullify_missing

MEASURES = [
    "p_mbar",
    "t_degc",
    "tpot_k",
    "tdew_degc",
    "rh_pct",
    "vpmax_mbar",
    "vpact_mbar",
    "vpdef_mbar",
    "sh_gkg",
    "h2oc_mmol",
    "rho_gm3",
    "wv_ms",
    "max_wv_ms",
    "wd_deg",
]
READING_SCHEMA = "reading_id bigint, station_id bigint, date_time string, " + ", ".join(
    f"{name} double" for name in MEASURES
)
TEMPERATURE = "t_degc"

# Sentinel value that the anemometer reports for a missing reading.
MISSING_WIND_SENTINEL = -9999.0
WIND_SPEEDS = ["wv_ms", "max_wv_ms"]


def clean_measures(readings: DataFrame) -> DataFrame:
    """Replace non-finite measures with null and the missing wind speed sentinel with zero."""
    imputed_speeds = {
        name: replace_sentinel(col(name), MISSING_WIND_SENTINEL, 0.0)
        for name in WIND_SPEEDS
    }
    return nullify_missing(readings, MEASURES).withColumns(imputed_speeds)
