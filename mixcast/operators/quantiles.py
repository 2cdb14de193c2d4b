"""Exact quantiles per group without holding a whole group in one task.

The ``percentile`` aggregate keeps every distinct value of a group in one
buffer, which is fine for a geo's few hundred weeks but not for a market that
may hold a large share of all rows. Here a small sketch of each group gives two
cuts close around every requested quantile. The cuts divide the group into
ranges, whose values are counted; the counts tell which ranges hold the wanted
ranks. Only the values of those ranges, a few in a hundred, are brought
together and put in order. The sketch decides how many that are, never the
result: the ranks come from the counts.

Equal values are counted first, so a value that fills most of a column becomes
a single row. The counted values are sorted globally with range partitioning,
which splits a range of many values over many tasks; running counts then tell
which ranks each value covers. Quantiles interpolate linearly between order
statistics, as NumPy's default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.session import cut_lineage
from mixcast.sources.dims import small_side

#: Size of a group's sketch (some 20 KB), whose ranks are hardly ever off by more than 0.0035 of the group.
SKETCH_SIZE = 800
#: Share of a group's values between a quantile and the cut on either side of it.
MARGIN = 0.007


def near_quantiles(df: DataFrame, keys: list[str], columns: tuple[str, ...], qs: dict[str, float]) -> DataFrame:
    """Per group of ``keys`` and column a list of values close to its quantiles, null without a number."""
    shares = sorted({min(max(q + side, 0.0), 1.0) for q in qs.values() for side in (-MARGIN, MARGIN)})
    sketches = df.groupBy(*keys).agg(*(F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE).alias(c) for c in columns))

    def cuts(sketch: str) -> Column:
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, shares))))

    return sketches.select(*keys, *(cuts(c).alias(c) for c in columns))


def _in_ranges(vals: DataFrame, keys: list[str], cuts: DataFrame, most: int) -> DataFrame:
    """Values with the number of their ``range``: how many of their group's cuts, ``most`` at most, lie below them."""
    below = sum(F.coalesce((F.get("cuts", F.lit(i)) < F.col("v")).cast("int"), F.lit(0)) for i in range(most))
    return vals.join(small_side(cuts), keys).select(*keys, below.alias("range"), "v")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float], cuts: DataFrame | None = None) -> DataFrame:
    """One row per group of ``keys`` with a column per ``qs`` name (non-null values only).

    ``df`` is read several times, so a table that is costly to compute should be
    stored before. ``cuts`` has a list ``value`` per group, as ``near_quantiles``
    gives it. A table that has many columns as rows should bring it from its wide
    form: sketches of more than a hundred groups at once are sorted, not hashed.
    """
    ranks = {name: F.lit(q) * (F.col("n") - 1) for name, q in qs.items()}

    def holds_wanted(first: Column, last: Column) -> Column:
        found = F.lit(False)
        for at in ranks.values():
            found = found | F.floor(at).between(first, last) | F.ceil(at).between(first, last)
        return found

    cuts = near_quantiles(df, keys, (value,), qs) if cuts is None else cuts
    # Stored, as a sketch may give other cuts when it is built again.
    stored = cut_lineage(cuts.select(*keys, F.col(value).alias("cuts")))
    vals = _in_ranges(df.select(*keys, F.col(value).alias("v")).where(F.col("v").isNotNull()), keys, stored, 2 * len(qs))
    group = Window.partitionBy(*keys)
    sizes = vals.groupBy(*keys, "range").agg(F.count(F.lit(1)).alias("size")).select(
        *keys, "range", "size", F.sum("size").over(group).alias("n"), (F.sum("size").over(group.orderBy("range")) - F.col("size")).alias("start")
    )
    wanted = cut_lineage(sizes.where(holds_wanted(F.col("start"), F.col("start") + F.col("size") - 1)).drop("size"))
    in_range = [*keys, "range"]
    near = vals.join(small_side(wanted), in_range)
    counted = near.groupBy(*in_range, "n", "start", "v").agg(F.count(F.lit(1)).alias("times"))
    ordered = cut_lineage(counted.orderBy(*keys, "v").select("*", F.spark_partition_id().alias("pid")))
    earlier = Window.partitionBy(*in_range).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*in_range, "pid").agg(F.sum("times").alias("size")).select(
        *in_range, "pid", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")
    )
    running = ordered.select("*", F.sum("times").over(Window.partitionBy(*in_range, "pid").orderBy("v")).alias("upto"))
    end = F.col("start") + F.col("offset") + F.col("upto")
    ranked = running.join(parts, [*in_range, "pid"]).select(*keys, "v", "n", (end - F.col("times")).alias("first"), (end - 1).alias("last"))
    kept = ranked.where(holds_wanted(F.col("first"), F.col("last")))
    aggs = []
    for name, at in ranks.items():
        lo, hi = F.floor(at), F.ceil(at)
        aggs += [
            F.max(F.when(lo.between(F.col("first"), F.col("last")), F.col("v"))).alias(f"{name}_lo"),
            F.max(F.when(hi.between(F.col("first"), F.col("last")), F.col("v"))).alias(f"{name}_hi"),
            F.max(at - lo).alias(f"{name}_frac"),
        ]
    agg = kept.groupBy(*keys).agg(*aggs)
    return agg.select(
        *keys,
        *((F.col(f"{n}_lo") + F.col(f"{n}_frac") * (F.col(f"{n}_hi") - F.col(f"{n}_lo"))).alias(n) for n in qs),
    )
