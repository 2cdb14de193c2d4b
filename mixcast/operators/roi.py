"""Return on spend per channel, from contributions of a fitted model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.functions.numeric import clean_spend, div_or_null
from mixcast.functions.saturation import hill_unit
from mixcast.schema import CHANNELS

GEO = "geo_id"


def channel_rank(channel: Column) -> Column:
    """Position of a channel in the fixed channel order, used to break ties."""
    expr = F.lit(len(CHANNELS))
    for i, ch in reversed(list(enumerate(CHANNELS))):
        expr = F.when(channel == ch, F.lit(i)).otherwise(expr)
    return expr


def channel_totals(feats: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and channel: cleaned spend and currency contribution, unrounded.

    ``feats`` carries scored rows (features joined to a model); one aggregate
    sums every channel at once, then rows are unfolded per channel.
    """
    aggs = [F.max("market").alias("market"), F.count(F.lit(1)).alias("n_weeks")]
    for ch in CHANNELS:
        aggs.append(F.sum(clean_spend(F.col(f"{ch}_spend"))).alias(f"s_{ch}"))
        aggs.append(F.sum(F.col(f"beta_{ch}") * F.col(f"h_{ch}") * F.col("scale_revenue")).alias(f"c_{ch}"))
    agg = feats.groupBy(*keys).agg(*aggs)
    return agg.select(
        *keys,
        "market",
        "n_weeks",
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(ch).alias("channel"),
                        F.col(f"s_{ch}").alias("total_spend"),
                        F.col(f"c_{ch}").alias("total_contribution"),
                    )
                    for ch in CHANNELS
                )
            )
        ),
    ).withColumn("roi", div_or_null(F.col("total_contribution"), F.col("total_spend")))


def channel_roi(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Rounded ROI table: roi to 4 places, money to 2, roi_per_1k from the unrounded roi."""
    return totals.select(
        *keys,
        "channel",
        F.round("total_spend", 2).alias("total_spend"),
        F.round("total_contribution", 2).alias("total_contribution"),
        F.round("roi", 4).alias("roi"),
        F.round(F.col("roi") * 1000, 2).alias("roi_per_1k"),
    )


def channel_summary(totals: DataFrame) -> DataFrame:
    """Share of media contribution per channel and the best channel by ROI, per geo."""
    w = Window.partitionBy(GEO)
    roi = channel_roi(totals, [GEO, "n_weeks"])
    best = F.max_by(F.col("channel"), F.struct(F.col("roi"), -channel_rank(F.col("channel")))).over(w)
    return roi.select(
        GEO,
        "channel",
        F.round(100 * div_or_null(F.col("total_contribution"), F.sum("total_contribution").over(w)), 1).alias(
            "share_pct"
        ),
        F.col("n_weeks").cast("bigint").alias("n_weeks"),
        (F.col("roi").isNotNull() & (F.col("channel") == best)).alias("is_best"),
    )


def contribution_mix(contribs: DataFrame) -> DataFrame:
    """Mean weekly contribution of base and each channel, and its share of their total."""
    kept = contribs.where(F.col("component").isin("base", *CHANNELS))
    means = kept.groupBy(GEO, "component").agg(F.avg("value").alias("mean_weekly"))
    w = Window.partitionBy(GEO)
    return means.select(
        GEO, "component", "mean_weekly", div_or_null(F.col("mean_weekly"), F.sum("mean_weekly").over(w)).alias("share")
    )


def marginal_roi_column(x: Column, beta: Column, scale_revenue: Column, scale: Column, delta: float) -> Column:
    """ROI of the next ``delta`` of spend at level x, ignoring carryover."""
    z1 = div_or_null(x + delta, scale)
    z0 = div_or_null(x, scale)
    return beta * scale_revenue * (hill_unit(z1) - hill_unit(z0)) / delta


def marginal_roi(scored: DataFrame, delta: float = 1000.0) -> DataFrame:
    return scored.select(
        GEO,
        "week",
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(ch).alias("channel"),
                        marginal_roi_column(
                            clean_spend(F.col(f"{ch}_spend")),
                            F.col(f"beta_{ch}"),
                            F.col("scale_revenue"),
                            F.col(f"scale_{ch}"),
                            delta,
                        ).alias("marginal_roi"),
                    )
                    for ch in CHANNELS
                )
            )
        ),
    )


def marginal_roi_lookup(
    panel: DataFrame, models: DataFrame, points: int = 300, headroom: float = 1.2, delta: float = 1000.0
) -> DataFrame:
    """Marginal ROI read at the first response-curve grid point at or above mean spend.

    The grid is even, so the point is found arithmetically (three candidates
    around ``ceil(mean * (points-1) / x_max)``) instead of exploding the grid.
    """
    aggs = []
    for ch in CHANNELS:
        s = F.col(f"{ch}_spend")
        aggs += [
            F.max(s).alias(f"max_{ch}"),
            F.median(F.when(s > 0, s)).alias(f"k_{ch}"),
            F.avg(clean_spend(s)).alias(f"mean_{ch}"),
        ]
    per_geo = panel.groupBy(GEO).agg(*aggs).join(models, GEO)
    long = per_geo.select(
        GEO,
        "scale_revenue",
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(ch).alias("channel"),
                        F.col(f"max_{ch}").alias("spend_max"),
                        F.col(f"k_{ch}").alias("k"),
                        F.col(f"mean_{ch}").alias("mean_spend"),
                        F.col(f"beta_{ch}").alias("beta"),
                        F.col(f"scale_{ch}").alias("scale"),
                    )
                    for ch in CHANNELS
                )
            )
        ),
    ).where(F.col("k").isNotNull())
    x_max = F.col("spend_max") * headroom
    last = points - 1

    def grid_x(i: Column) -> Column:
        return i * x_max / last

    guess = F.ceil(F.col("mean_spend") * last / x_max).cast("int")
    chosen = None
    for off in (-1, 0, 1):
        i = guess + off
        ok = (i >= 0) & (i <= last) & (grid_x(i) >= F.col("mean_spend"))
        chosen = F.when(ok, i) if chosen is None else F.coalesce(chosen, F.when(ok, i))
    picked = long.withColumn("i", chosen).where(F.col("i").isNotNull())
    x = grid_x(F.col("i"))
    return picked.select(
        GEO,
        "channel",
        "mean_spend",
        x.alias("grid_x"),
        marginal_roi_column(x, F.col("beta"), F.col("scale_revenue"), F.col("scale"), delta).alias("marginal_roi"),
    )


def roi_by_market(totals: DataFrame) -> DataFrame:
    agg = totals.groupBy("market", "channel").agg(
        F.count(F.lit(1)).alias("geos"),
        F.sum("total_spend").alias("total_spend"),
        F.sum("total_contribution").alias("total_contribution"),
    )
    return agg.select(
        "market",
        "channel",
        "geos",
        "total_spend",
        "total_contribution",
        F.round(div_or_null(F.col("total_contribution"), F.col("total_spend")), 4).alias("roi"),
    )


def roi_by_channel(roi: DataFrame) -> DataFrame:
    agg = roi.where(F.col("roi").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_geos"),
        F.avg("roi").alias("mean_roi"),
        F.min("roi").alias("min_roi"),
        F.max("roi").alias("max_roi"),
    )
    w = Window.partitionBy()
    rank = channel_rank(F.col("channel"))
    best = F.max_by("channel", F.struct(F.col("mean_roi"), -rank)).over(w)
    worst = F.min_by("channel", F.struct(F.col("mean_roi"), rank)).over(w)
    return agg.select(
        "channel",
        "n_geos",
        "mean_roi",
        "min_roi",
        "max_roi",
        (F.col("channel") == best).alias("is_best"),
        (F.col("channel") == worst).alias("is_worst"),
    )


def roi_matrix(by_market: DataFrame) -> DataFrame:
    return by_market.groupBy("market").agg(
        *(F.max(F.when(F.col("channel") == ch, F.col("roi"))).alias(f"roi_{ch}") for ch in CHANNELS)
    )


def roi_tiers(roi: DataFrame) -> DataFrame:
    r = F.coalesce(F.col("roi"), F.lit(0.0))
    tier = F.when(r >= 2, F.lit("strong")).when(r >= 1, F.lit("break_even")).otherwise(F.lit("weak"))
    return roi.select(GEO, "channel", r.alias("roi"), tier.alias("tier"))


def roi_all_geos(totals: DataFrame) -> DataFrame:
    """Every geo's channel ROI table stacked with its market, each channel ranked
    within its geo (1 = highest ROI; missing ROI last; ties in channel order)."""
    w = Window.partitionBy(GEO).orderBy(F.col("roi").desc_nulls_last(), channel_rank(F.col("channel")))
    return totals.select(
        "market",
        GEO,
        "channel",
        F.round("total_spend", 2).alias("total_spend"),
        F.round("total_contribution", 2).alias("total_contribution"),
        F.round("roi", 4).alias("roi"),
        F.row_number().over(w).cast("int").alias("rank"),
    )
