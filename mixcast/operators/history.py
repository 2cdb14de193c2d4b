"""How stored models and revenue change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.functions.dates import week_monday
from mixcast.functions.numeric import div_or_null
from mixcast.operators import metrics, scoring
from mixcast.schema import WEEKS_PER_YEAR
from mixcast.sources.dims import join_per_series

GEO = "geo_id"

#: Days of a quarter of a model's age.
QUARTER_DAYS = 91


def model_aging(panel: DataFrame, model_params: DataFrame) -> DataFrame:
    """Accuracy of every complete stored model version on the weeks after its training, by quarters of its age.

    Each version predicts with its own parameters, carryover running over all
    of the geo's weeks. ``quarter`` is 1 for the first 91 days. ``bias_pct`` is
    the surplus of predicted over actual revenue.
    """
    keys = [GEO, "model_version"]
    models = scoring.wide_models(model_params).where("complete").drop("complete")
    scored = scoring.hill_features(join_per_series(panel, models, GEO), keys)
    age = F.date_part(F.lit("DAY"), week_monday(F.col("week")).cast("timestamp_ntz") - F.col("trained_at"))
    later = scored.where(week_monday(F.col("week")).cast("timestamp_ntz") > F.col("trained_at")).select(
        *keys,
        (F.floor(age / QUARTER_DAYS) + 1).cast("int").alias("quarter"),
        "revenue",
        (scoring.linear_predictor() * F.col("scale_revenue")).alias("y_pred"),
    )
    usable = later.where(F.col("revenue").isNotNull() & F.col("y_pred").isNotNull())
    found = usable.groupBy(*keys, "quarter").agg(
        *metrics.accuracy_aggs(F.col("revenue"), F.col("y_pred")), F.sum("revenue").alias("actual"), F.sum("y_pred").alias("predicted")
    )
    bias = F.round(100 * div_or_null(F.col("predicted") - F.col("actual"), F.col("actual")), 4)
    return found.select(*keys, "quarter", "n", "mape", "nrmse", bias.alias("bias_pct"))


def revenue_change(panel: DataFrame, model_params: DataFrame) -> DataFrame:
    """Each market's revenue of its latest year against the year before, split into the model's components.

    A week of a geo counts only together with the same week of the other year,
    and only if both have revenue and a prediction. ``unexplained`` is what the
    predictions leave of revenue; the changes of all components add up to
    revenue's.
    """
    last = panel.groupBy("market").agg(F.max("week").alias("last"))
    feats = scoring.scored_panel(panel, scoring.stored_models(model_params))
    predicted = scoring.linear_predictor() * F.col("scale_revenue")
    parts = {**scoring.component_values(), "unexplained": F.col("revenue") - predicted, "revenue": F.col("revenue")}
    back = F.col("last") - F.col("week")
    rows = (
        feats.where(F.col("revenue").isNotNull() & predicted.isNotNull())
        .select(GEO, "market", "week", *(v.alias(f"v_{k}") for k, v in parts.items()))
        .join(last, "market")
        .where(back < 2 * WEEKS_PER_YEAR)
        .withColumn("latest", back < WEEKS_PER_YEAR)
    )

    def of_year(part: str, latest: bool):
        return F.sum(F.when(F.col("latest") == latest, F.col(f"v_{part}")))

    years = {"previous": False, "latest": True}
    pairs = rows.groupBy(GEO, "market", (back % WEEKS_PER_YEAR).alias("place")).agg(
        F.count(F.lit(1)).alias("n"), *(of_year(k, latest).alias(f"{year}_{k}") for k in parts for year, latest in years.items())
    )
    sums = pairs.where("n = 2").groupBy("market").agg(*(F.sum(f"{year}_{k}").alias(f"{year}_{k}") for k in parts for year in years))
    listed = F.array(*(F.struct(F.lit(k).alias("component"), *(F.col(f"{year}_{k}").alias(year) for year in years)) for k in parts))
    change = F.col("latest") - F.col("previous")
    return sums.select("market", "previous_revenue", F.inline(listed)).select(
        "market",
        "component",
        F.round("previous", 2).alias("previous"),
        F.round("latest", 2).alias("latest"),
        F.round(change, 2).alias("change"),
        F.round(100 * div_or_null(change, F.col("previous_revenue")), 2).alias("change_pct"),
    )
