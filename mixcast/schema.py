"""Column names, explicit schemas and model constants shared by all modules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Media channels, in the order used for tie-breaking and wide layouts.
CHANNELS: tuple[str, ...] = ("tv", "facebook", "search", "ooh", "print")

# Control regressors of the model, in design-matrix order.
CONTROLS: tuple[str, ...] = ("seasonality", "trend", "events")

SPEND_COLUMNS: tuple[str, ...] = tuple(f"{c}_spend" for c in CHANNELS)

# Double-valued measure columns of the weekly panel.
PANEL_DOUBLES: tuple[str, ...] = (
    "revenue",
    *SPEND_COLUMNS,
    "competitor_price",
    "events",
    "trend",
    "seasonality",
    "promotions",
)

# Week 1 of the panel calendar; week w is this Monday plus 7*(w-1) days.
CALENDAR_START = _dt.date(2021, 1, 4)
WEEKS_PER_YEAR = 52

# Model parameters: coefficients on the scaled model, then noise.
COEFFICIENTS: tuple[str, ...] = (
    "intercept",
    *(f"beta_{c}" for c in CHANNELS),
    *(f"gamma_{c}" for c in CONTROLS),
)
MODEL_PARAMS: tuple[str, ...] = (
    *COEFFICIENTS,
    "sigma",
    "scale_revenue",
    *(f"scale_{c}" for c in CHANNELS),
    *(f"decay_{c}" for c in CHANNELS),
)

LANDED_PANEL = T.StructType(
    [
        T.StructField("geo_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("date", T.StringType()),
        *(T.StructField(c, T.DoubleType()) for c in PANEL_DOUBLES),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

MARKETS = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("rev_base", T.DoubleType()),
        T.StructField("seasonality_type", T.StringType()),
        T.StructField("trend_rate", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ]
)

CHANNEL_PARAMS = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("adstock_type", T.StringType()),
        T.StructField("decay", T.DoubleType()),
        T.StructField("peak", T.IntegerType()),
        T.StructField("saturation_type", T.StringType()),
        T.StructField("hill_k", T.DoubleType()),
        T.StructField("hill_s", T.DoubleType()),
        T.StructField("logistic_l", T.DoubleType()),
        T.StructField("logistic_k", T.DoubleType()),
        T.StructField("logistic_x0", T.DoubleType()),
        T.StructField("floor_share", T.DoubleType()),
    ]
)

SEARCH_GRID = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("decay", T.DoubleType()),
        T.StructField("hill_s", T.DoubleType()),
        T.StructField("fast", T.BooleanType()),
    ]
)

MODEL_PARAMS_TABLE = T.StructType(
    [
        T.StructField("geo_id", T.LongType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("method", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

POSTERIOR_DRAWS = T.StructType(
    [
        T.StructField("geo_id", T.LongType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("draw", T.IntegerType()),
        T.StructField("param", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

DRAW_STATS = T.StructType(
    [
        T.StructField("geo_id", T.LongType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("draw", T.IntegerType()),
        T.StructField("diverging", T.BooleanType()),
        T.StructField("tree_depth", T.IntegerType()),
        T.StructField("energy", T.DoubleType()),
    ]
)

PPC_SAMPLES = T.StructType(
    [
        T.StructField("geo_id", T.LongType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("draw", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("y_rep", T.DoubleType()),
    ]
)

BUDGET_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("geo_id", T.LongType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("total_budget", T.DoubleType()),
        T.StructField("min_share", T.DoubleType()),
        T.StructField("max_share", T.DoubleType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "geo_weeks": LANDED_PANEL,
    "markets": MARKETS,
    "channels": CHANNEL_PARAMS,
    "search_grid": SEARCH_GRID,
    "model_params": MODEL_PARAMS_TABLE,
    "posterior_draws": POSTERIOR_DRAWS,
    "draw_stats": DRAW_STATS,
    "ppc_samples": PPC_SAMPLES,
    "budget_requests": BUDGET_REQUESTS,
}
