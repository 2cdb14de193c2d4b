"""From landed weekly rows to the current panel.

Landed rows repeat (resent files), restate earlier weeks (a later ``loaded_at``
with revised numbers) and carry dirty codes, dates and NaN. The current panel
keeps, per (geo_id, week), the row with the latest ``loaded_at``; every later
query works from it.

The dedup is a grouped ``max_by`` on (geo_id, week): partial aggregation drops
resent copies map-side and the shuffle spreads even a heavily restated geo over
its weeks, so no single key lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.functions.dates import normalise_code, parse_landed_date, week_monday
from mixcast.functions.numeric import nan_to_null
from mixcast.schema import PANEL_DOUBLES, SPEND_COLUMNS
from mixcast.sources import versions
from mixcast.sources.dims import small_side

PANEL_COLUMNS: tuple[str, ...] = (
    "geo_id",
    "market",
    "week",
    "date",
    *PANEL_DOUBLES,
    "loaded_at",
)


def current_panel(landed: DataFrame) -> DataFrame:
    """One clean row per (geo_id, week): the latest load, normalised.

    Markets are trimmed and upper-cased, dates parsed from the three accepted
    layouts (else NULL), NaN in doubles turned into NULL. No row is dropped for a
    bad value; rows with equal (geo_id, week, loaded_at) are copies, so the
    choice is deterministic. Each column is picked on its own, so a query that
    uses few of them reads and shuffles only those.
    """
    latest = landed.groupBy("geo_id", "week").agg(
        *(F.max_by(c, "loaded_at").alias(c) for c in ("market", "date", *PANEL_DOUBLES)),
        F.max("loaded_at").alias("loaded_at"),
    )
    return latest.select(
        "geo_id",
        normalise_code(F.col("market")).alias("market"),
        "week",
        parse_landed_date(F.col("date")).alias("date"),
        *(nan_to_null(F.col(c)).alias(c) for c in PANEL_DOUBLES),
        "loaded_at",
    )


def write_panel(panel: DataFrame, path: str) -> None:
    """Store the panel partitioned by market; a rerun replaces the table."""
    (
        panel.repartition("market", "geo_id")
        .write.mode("overwrite")
        .partitionBy("market")
        .parquet(path)
    )


def refresh_panel(landed: DataFrame, folder: str, force: bool = False) -> str:
    """Build the stored panel if there is none or if forced; otherwise write nothing.

    Returns ``built`` or ``kept``. A stored panel without rows counts as stored.
    A new panel takes the place of the old one as a whole, see ``versions``.
    """
    if not force and versions.published(landed.sparkSession, folder):
        return "kept"
    versions.publish({"panel": current_panel(landed)}, folder)
    return "built"


QUARANTINE_RULES: tuple[str, ...] = (
    "bad_date",
    "unknown_market",
    "bad_revenue",
    "bad_spend",
    "bad_flag",
)


def _bad(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def quarantine(landed: DataFrame, markets: DataFrame) -> DataFrame:
    """Landed rows that break a row rule, one output row per (row, rule).

    Exact repeats count once. The market list is a dimension table, broadcast
    after a size check.
    """
    known = small_side(markets.select(F.col("market").alias("known_market")).distinct())
    rows = landed.dropDuplicates()
    parsed = parse_landed_date(F.col("date"))
    flagged = rows.join(
        known,
        normalise_code(F.col("market")) == F.col("known_market"),
        "left",
    ).select(
        "geo_id",
        "week",
        "loaded_at",
        F.array(
            F.when(
                parsed.isNull() | (parsed != week_monday(F.col("week"))), F.lit("bad_date")
            ),
            F.when(F.col("known_market").isNull(), F.lit("unknown_market")),
            F.when(_bad("revenue") | (F.col("revenue") <= 0), F.lit("bad_revenue")),
            F.when(
                F.exists(
                    F.array(*(F.col(c) for c in SPEND_COLUMNS)),
                    lambda v: v.isNull() | F.isnan(v) | (v < 0),
                ),
                F.lit("bad_spend"),
            ),
            F.when(
                ~F.col("events").isin(0.0, 1.0) | ~F.col("promotions").isin(0.0, 1.0),
                F.lit("bad_flag"),
            ),
        ).alias("rules"),
    )
    return flagged.select(
        "geo_id", "week", "loaded_at", F.explode(F.array_compact("rules")).alias("rule")
    )


def passing_rows(landed: DataFrame, markets: DataFrame) -> DataFrame:
    """Landed rows that break no rule, to keep flowing to the panel."""
    held = quarantine(landed, markets).select("geo_id", "week", "loaded_at").distinct()
    return landed.join(held, ["geo_id", "week", "loaded_at"], "left_anti")


def write_quarantine(flags: DataFrame, path: str) -> None:
    """Store quarantined rows with their rules; a rerun replaces the table."""
    flags.write.mode("overwrite").parquet(path)


def restatements(landed: DataFrame) -> DataFrame:
    """Per (geo_id, week) loaded in two or more versions: first and last version.

    Versions are distinct ``loaded_at`` values, so exact repeats are one version.
    """
    version = F.struct("loaded_at", nan_to_null(F.col("revenue")).alias("revenue"))
    agg = landed.groupBy("geo_id", "week").agg(
        F.count_distinct("loaded_at").cast("int").alias("versions"),
        F.min_by(version, F.col("loaded_at")).alias("first"),
        F.max_by(version, F.col("loaded_at")).alias("last"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "geo_id",
        "week",
        "versions",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        F.col("first.revenue").alias("first_revenue"),
        F.col("last.revenue").alias("last_revenue"),
        (F.col("last.revenue") - F.col("first.revenue")).alias("revenue_change"),
    )
