"""Data-quality checks on the landed rows and the current panel.

Each check is one grouped aggregate (algebraic, so partial aggregation keeps a
large market from landing whole in one task) and returns one row per market,
geo or column with the measured values and ``passed``. ``quality_report``
stacks them into one long report and ``gate`` stops a pipeline on any failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.functions.dates import normalise_code, parse_iso_date, parse_landed_date, week_monday
from mixcast.functions.numeric import div_or_null
from mixcast.operators.roi import channel_rank
from mixcast.schema import CHANNELS, SPEND_COLUMNS

# Columns a landed panel must have.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "market",
    "date",
    "week",
    "revenue",
    *SPEND_COLUMNS,
    "competitor_price",
    "events",
    "trend",
    "seasonality",
    "promotions",
)

FULL_SERIES_WEEKS = 208
SEASONALITY_RANGE = (0.3, 3.0)
TREND_RANGE = (0.5, 2.0)
COVERAGE_SHARE = 0.8
MAX_MARKET_CV = 1.5
EXPECTED_TOP_CHANNEL = "tv"


def required_columns(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Presence and numeric type of each required column, from the schema only."""
    types = {f.name: f.dataType for f in schema.fields}
    rows = [
        (c, c in types, c in types and isinstance(types[c], T.NumericType)) for c in REQUIRED_COLUMNS
    ]
    return spark.createDataFrame(
        rows, "column_name string, present boolean, numeric boolean"
    )


def date_parsable(landed: DataFrame) -> DataFrame:
    """Per market: rows whose date is not clean ISO, not parsable, or off its week."""
    text = F.col("date")
    parsed = parse_landed_date(text)
    agg = landed.groupBy(normalise_code(F.col("market")).alias("market")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parse_iso_date(text).isNull()).alias("not_iso"),
        F.count_if(parsed.isNull()).alias("unparsable"),
        F.count_if(parsed.isNotNull() & (parsed != week_monday(F.col("week")))).alias("week_mismatch"),
    )
    return agg.withColumn("passed", F.col("unparsable") == 0)


def counts_by_market(panel: DataFrame, full_weeks: int = FULL_SERIES_WEEKS) -> DataFrame:
    per_geo = panel.groupBy("market", "geo_id").agg(F.count(F.lit(1)).alias("weeks"))
    agg = per_geo.groupBy("market").agg(
        F.sum("weeks").alias("rows"),
        F.count(F.lit(1)).alias("geos"),
        F.min("weeks").cast("int").alias("min_weeks"),
        F.max("weeks").cast("int").alias("max_weeks"),
        F.count_if(F.col("weeks") == full_weeks).alias("full_geos"),
    )
    return agg.withColumn("passed", F.col("full_geos") == F.col("geos"))


def row_counts(landed: DataFrame, markets: DataFrame, full_weeks: int = FULL_SERIES_WEEKS) -> DataFrame:
    """Landed rows, markets and weeks per market against the numbers expected of a full panel.

    Rows are counted as landed, repeats included. A market's weeks are counted
    from its distinct (market, week) pairs, so a large market is spread over its
    weeks.
    """
    totals = landed.agg(F.count(F.lit(1)).alias("observed"), (full_weeks * F.count_distinct("geo_id")).alias("expected"))
    weeks = landed.select(normalise_code(F.col("market")).alias("market"), "week").distinct()
    seen = weeks.groupBy("market").agg(F.count(F.lit(1)).alias("observed"))
    known = markets.select(normalise_code(F.col("market")).alias("market"), F.lit(1).alias("listed")).distinct()
    per_market = seen.join(known, "market", "full")
    number = per_market.agg(F.count("observed").alias("observed"), F.count("listed").alias("expected"))
    none = F.lit(None).cast("string").alias("market")
    parts = [
        totals.select(F.lit("rows").alias("check_name"), none, "observed", "expected"),
        number.select(F.lit("markets").alias("check_name"), none, "observed", "expected"),
        per_market.select(
            F.lit("weeks_per_market").alias("check_name"),
            "market",
            F.coalesce("observed", F.lit(0)).alias("observed"),
            F.lit(full_weeks).cast("bigint").alias("expected"),
        ),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.withColumn("passed", F.col("observed") == F.col("expected"))


def null_counts(landed: DataFrame) -> DataFrame:
    doubles = {f.name for f in landed.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in landed.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        nan = F.count_if(F.isnan(F.col(c))) if c in doubles else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"x_{c}"))
    agg = landed.agg(*aggs)
    out = agg.select(
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("rows").alias("rows"),
                        F.col(f"n_{c}").alias("nulls"),
                        F.col(f"x_{c}").alias("nans"),
                    )
                    for c in landed.columns
                )
            )
        )
    )
    return out.withColumn("passed", (F.col("nulls") + F.col("nans")) == 0)


def _outside(c: str, bounds: tuple[float, float]) -> Column:
    return F.col(c).isNull() | (F.col(c) < bounds[0]) | (F.col(c) > bounds[1])


def _not_flag(c: str) -> Column:
    return F.col(c).isNull() | ~F.col(c).isin(0.0, 1.0)


def value_rule_conditions() -> dict[str, Column]:
    """Row conditions that break each value rule, in report order."""
    rules = {"revenue_positive": F.col("revenue") <= 0}
    for ch in CHANNELS:
        rules[f"spend_nonnegative_{ch}"] = F.col(f"{ch}_spend") < 0
    rules["seasonality_range"] = _outside("seasonality", SEASONALITY_RANGE)
    rules["trend_range"] = _outside("trend", TREND_RANGE)
    rules["events_binary"] = _not_flag("events")
    rules["promotions_binary"] = _not_flag("promotions")
    return rules


def value_rules(panel: DataFrame) -> DataFrame:
    rules = value_rule_conditions()
    agg = panel.groupBy("market").agg(*(F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()))
    return agg.select(
        "market",
        F.inline(F.array(*(F.struct(F.lit(n).alias("rule"), F.col(n).alias("failures")) for n in rules))),
    ).withColumn("passed", F.col("failures") == 0)


def broken_rules(panel: DataFrame) -> DataFrame:
    """Per geo: its market and the sorted names of the rules that forbid fitting it.

    Those are the value rules, except on spend, which the fit reads as 0 where
    it is bad, and ``revenue_varies``.
    """
    rules = {n: c for n, c in value_rule_conditions().items() if not n.startswith("spend_")}
    broken = [F.when(F.bool_or(F.coalesce(c, F.lit(False))), F.lit(n)) for n, c in rules.items()]
    varies = (F.count("revenue") >= 2) & (F.var_samp("revenue") > 0)
    broken.append(F.when(~F.coalesce(varies, F.lit(False)), F.lit("revenue_varies")))
    return panel.groupBy("geo_id").agg(
        F.max("market").alias("market"), F.array_sort(F.array_compact(F.array(*broken))).alias("reasons")
    )


def unique_key(landed: DataFrame) -> DataFrame:
    """Per market: rows, distinct keys, rows after the first of a key, exact repeats.

    Equal rows are counted first, then keys, so copies collapse before any
    shuffle and no step holds the rows of a key.
    """
    different = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = different.groupBy(normalise_code(F.col("market")).alias("market"), "geo_id", "week").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    agg = per_key.groupBy("market").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("distinct_rows").alias("distinct_rows"),
    )
    return agg.select(
        "market",
        "rows",
        "keys",
        (F.col("rows") - F.col("keys")).alias("extra_rows"),
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("rows") == F.col("keys")).alias("passed"),
    )


def expected_markets(landed: DataFrame, markets: DataFrame) -> DataFrame:
    expected = markets.select(F.col("market").alias("m")).distinct().withColumn("expected", F.lit(True))
    actual = landed.select(normalise_code(F.col("market")).alias("m")).distinct().withColumn("actual", F.lit(True))
    both = expected.join(actual, "m", "full")
    return both.where(F.col("expected").isNull() | F.col("actual").isNull()).select(
        F.col("m").alias("market"),
        F.when(F.col("actual").isNull(), F.lit("missing")).otherwise(F.lit("unexpected")).alias("status"),
    )


def revenue_covers_spend(panel: DataFrame, share: float = COVERAGE_SHARE) -> DataFrame:
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in SPEND_COLUMNS), F.lit(0.0))
    covered = F.when(F.col("revenue") > total, F.lit(1.0)).otherwise(F.lit(0.0))
    agg = panel.groupBy("market").agg(F.count(F.lit(1)).alias("rows"), F.avg(covered).alias("share"))
    return agg.withColumn("passed", F.col("share") > share)


def revenue_varies(panel: DataFrame) -> DataFrame:
    agg = panel.groupBy("geo_id").agg(
        F.count("revenue").alias("n"), F.var_samp("revenue").alias("var_revenue")
    )
    v = F.when(F.col("n") >= 2, F.col("var_revenue"))
    return agg.select("geo_id", "n", v.alias("var_revenue"), F.coalesce(v > 0, F.lit(False)).alias("passed"))


def pearson(x: Column, y: Column) -> list[Column]:
    """Aggregates ``n`` and sample Pearson ``correlation`` over rows with both values.

    NULL when fewer than two rows or either standard deviation is 0.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    corr = F.when((n >= 2) & (sx > 0) & (sy > 0), F.covar_samp(xs, ys) / (sx * sy))
    return [n.alias("n"), corr.alias("correlation")]


def spend_correlation(panel: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and channel: correlation of weekly spend with revenue."""
    aggs = []
    for ch in CHANNELS:
        n, corr = pearson(F.col(f"{ch}_spend"), F.col("revenue"))
        aggs += [n.alias(f"n_{ch}"), corr.alias(f"r_{ch}")]
    agg = panel.groupBy(*keys).agg(*aggs)
    return agg.select(
        *keys,
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(ch).alias("channel"), F.col(f"n_{ch}").alias("n"), F.col(f"r_{ch}").alias("correlation")
                    )
                    for ch in CHANNELS
                )
            )
        ),
    )


def dominant_channel(panel: DataFrame, expected: str = EXPECTED_TOP_CHANNEL) -> DataFrame:
    means = panel.groupBy("market").agg(*(F.avg(f"{ch}_spend").alias(ch) for ch in CHANNELS))
    long = means.select(
        "market",
        F.col(expected).alias("tv_mean"),
        F.inline(F.array(*(F.struct(F.lit(ch).alias("channel"), F.col(ch).alias("mean")) for ch in CHANNELS))),
    )
    top = long.groupBy("market", "tv_mean").agg(
        F.max_by(F.struct("channel", "mean"), F.struct(F.col("mean"), -channel_rank(F.col("channel")))).alias("top")
    )
    return top.select(
        "market",
        F.col("top.channel").alias("top_channel"),
        F.col("top.mean").alias("top_mean"),
        "tv_mean",
        (F.col("top.channel") == expected).alias("passed"),
    )


def consecutive_weeks(panel: DataFrame) -> DataFrame:
    agg = panel.groupBy("geo_id").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.count(F.lit(1)).cast("int").alias("n_weeks")
    )
    gaps = F.col("last_week") - F.col("first_week") + 1 - F.col("n_weeks")
    return agg.select("geo_id", "first_week", "last_week", "n_weeks", gaps.alias("gaps"), (gaps == 0).alias("passed"))


def market_dispersion(panel: DataFrame, max_cv: float = MAX_MARKET_CV) -> DataFrame:
    per_geo = panel.groupBy("market", "geo_id").agg(F.avg("revenue").alias("mean_revenue")).where(
        F.col("mean_revenue").isNotNull()
    )
    agg = per_geo.groupBy("market").agg(
        F.count(F.lit(1)).alias("geos"),
        F.avg("mean_revenue").alias("mean_of_means"),
        F.stddev_samp("mean_revenue").alias("sd"),
    )
    cv = F.when(F.col("geos") >= 2, div_or_null(F.col("sd"), F.col("mean_of_means")))
    return agg.select("market", "geos", "mean_of_means", cv.alias("cv"), F.coalesce(cv < max_cv, F.lit(False)).alias("passed"))


def _report_rows(df: DataFrame, check: str, level: str, market: Column, subject: Column, observed: Column) -> DataFrame:
    return df.select(
        market.cast("string").alias("market"),
        F.lit(check).alias("check"),
        F.lit(level).alias("level"),
        subject.cast("string").alias("subject"),
        observed.cast("string").alias("observed"),
        F.col("passed").cast("boolean").alias("passed"),
    )


def quality_report(spark: SparkSession, landed: DataFrame, panel: DataFrame, markets: DataFrame) -> DataFrame:
    """Every check as rows ``(market, check, level, subject, observed, passed)``.

    Structure and integrity checks are errors; coherence and business checks are
    warnings. Geo-level checks carry the geo's market. Table-wide checks have a
    NULL market.
    """
    geo_market = panel.groupBy("geo_id").agg(F.max("market").alias("market"))
    none = F.lit(None).cast("string")
    parts = [
        _report_rows(
            required_columns(spark, landed.schema).withColumn(
                "passed", F.col("present") & (F.col("numeric") | ~F.col("column_name").isin(*SPEND_COLUMNS))
            ),
            "required_columns", "error", none, F.col("column_name"), F.col("present"),
        ),
        _report_rows(date_parsable(landed), "date_parsable", "error", F.col("market"), none, F.col("unparsable")),
        _report_rows(counts_by_market(panel), "weeks_per_geo", "error", F.col("market"), none, F.col("min_weeks")),
        _report_rows(null_counts(landed), "no_nulls", "error", none, F.col("column_name"), F.col("nulls") + F.col("nans")),
        _report_rows(value_rules(panel), "value_rules", "error", F.col("market"), F.col("rule"), F.col("failures")),
        _report_rows(unique_key(landed), "unique_key", "error", F.col("market"), none, F.col("extra_rows")),
        _report_rows(
            expected_markets(landed, markets).withColumn("passed", F.lit(False)),
            "expected_markets", "error", F.col("market"), F.col("status"), F.col("status"),
        ),
        _report_rows(revenue_covers_spend(panel), "revenue_covers_spend", "warning", F.col("market"), none, F.col("share")),
        _report_rows(
            revenue_varies(panel).join(geo_market, "geo_id"),
            "revenue_varies", "warning", F.col("market"), F.col("geo_id"), F.col("var_revenue"),
        ),
        _report_rows(
            spend_correlation(panel, ["market"]).withColumn("passed", F.coalesce(F.col("correlation") > 0, F.lit(False))),
            "spend_correlation", "warning", F.col("market"), F.col("channel"), F.col("correlation"),
        ),
        _report_rows(dominant_channel(panel), "dominant_channel", "warning", F.col("market"), none, F.col("top_channel")),
        _report_rows(
            consecutive_weeks(panel).join(geo_market, "geo_id"),
            "consecutive_weeks", "warning", F.col("market"), F.col("geo_id"), F.col("gaps"),
        ),
        _report_rows(market_dispersion(panel), "market_dispersion", "warning", F.col("market"), none, F.col("cv")),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def require_columns(schema: T.StructType) -> None:
    """Raise, naming the columns, when one is missing or a spend column holds no numbers."""
    types = {f.name: f.dataType for f in schema.fields}
    missing = [c for c in REQUIRED_COLUMNS if c not in types]
    text = [c for c in SPEND_COLUMNS if c in types and not isinstance(types[c], T.NumericType)]
    if missing or text:
        raise RuntimeError(f"panel can't be trained on: missing columns {missing}, spend without numbers {text}")


def gate(report: DataFrame) -> None:
    """Raise, naming the checks, when any error-level check failed."""
    failed = report.where((F.col("level") == "error") & ~F.col("passed")).select("check").distinct()
    names = [r[0] for r in failed.collect()]
    if names:
        raise RuntimeError(f"data-quality gate failed: {sorted(names)}")


