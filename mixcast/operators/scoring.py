"""Scoring with fitted coefficients: predictions, contributions and stored models.

A model is a wide row per series key with ``intercept``, ``beta_<ch>``,
``gamma_<control>``, ``scale_revenue``, ``scale_<ch>`` and ``decay_<ch>``.
Coefficients live on the scaled model: revenue / scale_revenue regressed on the
Hill curve (shape 2, half-saturation 1) of carryover / scale_<ch> and the
controls. Scoring joins the panel to the models on the key, which also
co-partitions the rows for the carryover window that follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.functions.dates import week_monday
from mixcast.functions.numeric import clean_spend, div_or_null
from mixcast.functions.saturation import hill_unit
from mixcast.operators import carryover
from mixcast.schema import CHANNELS, CONTROLS, MODEL_PARAMS, WEEKS_PER_YEAR
from mixcast.sources.dims import join_per_series

GEO = "geo_id"
COMPONENTS: tuple[str, ...] = ("base", *CHANNELS, *CONTROLS)


# ------------------------------------------------------------ model store


def wide_models(model_params: DataFrame) -> DataFrame:
    """Every stored model version as one wide row, with a ``complete`` flag; exact repeats collapse."""
    wide = model_params.groupBy(GEO, "model_version").agg(
        F.max("trained_at").alias("trained_at"),
        F.max("method").alias("method"),
        *(F.max(F.when(F.col("param") == p, F.col("value"))).alias(p) for p in MODEL_PARAMS),
    )
    complete = F.lit(True)
    for p in MODEL_PARAMS:
        if p != "sigma":
            complete = complete & F.col(p).isNotNull()
    return wide.select(GEO, "model_version", "trained_at", "method", *MODEL_PARAMS, complete.alias("complete"))


def latest_models(model_params: DataFrame) -> DataFrame:
    """Each geo's highest model version as one wide row, with a ``complete`` flag.

    The latest version is chosen with a window over the geo, whose partitioning
    the following aggregate reuses.
    """
    w = Window.partitionBy(GEO)
    latest = (
        model_params.withColumn("newest", F.max("model_version").over(w))
        .where(F.col("model_version") == F.col("newest"))
        .drop("newest")
    )
    return wide_models(latest)


def stored_models(model_params: DataFrame) -> DataFrame:
    """Complete latest models only: the models that score a geo."""
    return latest_models(model_params).where("complete").drop("complete")


def model_versions(coefficients_long: DataFrame, method: str, version: Column | int) -> DataFrame:
    """Fitted parameters as ``model_params`` rows, ready to append to the store."""
    v = version if isinstance(version, Column) else F.lit(int(version))
    return coefficients_long.select(
        GEO,
        v.cast("int").alias("model_version"),
        F.localtimestamp().cast("timestamp_ntz").alias("trained_at"),
        F.lit(method).alias("method"),
        "param",
        "value",
    )


def write_models(rows: DataFrame, path: str) -> None:
    """Append model versions to the parameter store."""
    rows.write.mode("append").parquet(path)


# ---------------------------------------------------------------- scoring


def hill_features(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add cleaned spend ``x_<ch>``, carryover ``<ch>_a`` and ``h_<ch>``.

    Decay and scale come from the row's model columns; spend NULL or negative
    counts as 0.
    """
    base = df.select(*df.columns, *(clean_spend(F.col(f"{ch}_spend")).alias(f"x_{ch}") for ch in CHANNELS))
    terms = [carryover.CarryTerm(f"{ch}_a", F.col(f"x_{ch}"), F.col(f"decay_{ch}")) for ch in CHANNELS]
    carried = carryover.geometric(base, keys, "week", terms)
    return carried.select(
        *carried.columns,
        *(hill_unit(div_or_null(F.col(f"{ch}_a"), F.col(f"scale_{ch}"))).alias(f"h_{ch}") for ch in CHANNELS),
    )


def linear_predictor(prefix: str = "") -> Column:
    """``intercept + sum beta*h + sum gamma*control`` on the scaled model."""
    mu = F.col("intercept")
    for ch in CHANNELS:
        mu = mu + F.col(f"beta_{ch}") * F.col(f"{prefix}h_{ch}")
    for c in CONTROLS:
        mu = mu + F.col(f"gamma_{c}") * F.col(c)
    return mu


def component_values() -> dict[str, Column]:
    """Each component of a week's prediction, in currency."""
    s = F.col("scale_revenue")
    comps = {"base": F.col("intercept") * s}
    for ch in CHANNELS:
        comps[ch] = F.col(f"beta_{ch}") * F.col(f"h_{ch}") * s
    for c in CONTROLS:
        comps[c] = F.col(f"gamma_{c}") * F.col(c) * s
    return comps


def scored_panel(panel: DataFrame, models: DataFrame) -> DataFrame:
    """Panel rows of geos with a model, with features and the model's columns."""
    joined = join_per_series(panel, models, GEO, "inner")
    return hill_features(joined, [GEO])


def predict_stored(panel: DataFrame, model_params: DataFrame) -> DataFrame:
    feats = scored_panel(panel, stored_models(model_params))
    return feats.select(GEO, "week", "revenue", (linear_predictor() * F.col("scale_revenue")).alias("y_pred"))


def forecast(panel: DataFrame, model_params: DataFrame) -> DataFrame:
    """Each modelled geo's revenue over the 52 weeks after its last, if last year's spending is repeated.

    A week takes spend, seasonality and events from the same week a year
    earlier; the trend keeps compounding. Carryover runs on from the panel. A
    week without a year-ago row has no spend and no forecast.
    """
    models = stored_models(model_params)
    ends = panel.groupBy(GEO).agg(F.max("week").alias("last"), F.max_by("trend", "week").alias("last_trend"))
    weeks = F.sequence(F.col("last") + 1, F.col("last") + WEEKS_PER_YEAR)
    coming = ends.join(models.select(GEO), GEO, "left_semi").select("*", F.explode(weeks).alias("week"))
    spends = [f"{ch}_spend" for ch in CHANNELS]
    year_ago = panel.select(
        GEO,
        (F.col("week") + WEEKS_PER_YEAR).alias("week"),
        *spends,
        "seasonality",
        "events",
        F.col("revenue").alias("revenue_year_ago"),
        F.lit(True).alias("known"),
    )
    growth = F.when(F.col("last_trend") >= 0, F.pow("last_trend", F.col("week") / F.col("last")))
    planned = coming.join(year_ago, [GEO, "week"], "left").select(
        GEO, "week", *spends, "seasonality", "events", growth.alias("trend"), "revenue_year_ago", "known",
        F.lit(True).alias("coming"),
    )
    past = panel.select(GEO, "week", *spends, *CONTROLS)
    scored = scored_panel(past.unionByName(planned, allowMissingColumns=True), models).where("coming")
    total = sum((F.col(f"x_{ch}") for ch in CHANNELS), F.lit(0.0))
    return scored.select(
        GEO,
        "week",
        week_monday(F.col("week")).alias("date"),
        F.when(F.col("known"), total).alias("planned_spend"),
        F.when(F.col("known"), linear_predictor() * F.col("scale_revenue")).alias("forecast"),
        "revenue_year_ago",
    )


def contributions_long(feats: DataFrame, ids: list[str]) -> DataFrame:
    comps = component_values()
    return feats.select(
        *ids,
        F.inline(
            F.array(*(F.struct(F.lit(k).alias("component"), v.alias("value")) for k, v in comps.items()))
        ),
    )


def contributions(panel: DataFrame, model_params: DataFrame) -> DataFrame:
    feats = scored_panel(panel, stored_models(model_params))
    return contributions_long(feats, [GEO, "week"])


def contribution_residual(panel: DataFrame, model_params: DataFrame) -> DataFrame:
    """Per market and week: revenue against modelled base, media and controls."""
    feats = scored_panel(panel, stored_models(model_params))
    comps = component_values()
    media = sum((comps[ch] for ch in CHANNELS), F.lit(0.0))
    controls = sum((F.coalesce(comps[c], F.lit(0.0)) for c in CONTROLS), F.lit(0.0))
    agg = feats.groupBy("market", "week").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.sum(comps["base"]).alias("base"),
        F.sum(media).alias("media"),
        F.sum(controls).alias("controls"),
    )
    return agg.select(
        "market",
        "week",
        "revenue",
        "base",
        "media",
        "controls",
        (F.col("revenue") - F.col("base") - F.col("media") - F.col("controls")).alias("residual"),
    )


def coef_to_currency(model_params: DataFrame) -> DataFrame:
    """Channel coefficients of each geo's latest model in currency per unit of saturation."""
    latest = latest_models(model_params)
    return latest.select(
        GEO,
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(ch).alias("channel"),
                        F.col(f"beta_{ch}").alias("beta"),
                        F.col("scale_revenue").alias("scale_revenue"),
                        (F.col(f"beta_{ch}") * F.col("scale_revenue")).alias("beta_currency"),
                    )
                    for ch in CHANNELS
                )
            )
        ),
    )


__all__ = [
    "COEFFICIENTS",
    "COMPONENTS",
    "latest_models",
    "stored_models",
    "predict_stored",
    "contributions",
    "contribution_residual",
    "coef_to_currency",
]
