"""Model features over the current panel: carryover, saturation, scaling.

Series are keyed by ``geo_id`` and ordered by ``week``. Channel parameters are
plan literals (see ``channel_config``), so every channel is computed side by
side in one window pass per geo; long (one row per channel) outputs are an
``inline`` of the wide row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.functions.numeric import clean_spend, div_or_null
from mixcast.functions.saturation import hill, hill_slope, hill_unit, logistic
from mixcast.operators import carryover
from mixcast.schema import CHANNELS, CONTROLS

GEO = "geo_id"
WEEK = "week"


def _by_geo() -> Window:
    return Window.partitionBy(GEO)


def _by_geo_week() -> Window:
    return Window.partitionBy(GEO).orderBy(WEEK)


def to_long(df: DataFrame, ids: list[str], columns: dict[str, dict[str, Column]]) -> DataFrame:
    """Turn per-channel columns into rows: ``columns[channel][field] -> Column``."""
    structs = [
        F.struct(F.lit(ch).alias("channel"), *(c.alias(name) for name, c in fields.items()))
        for ch, fields in columns.items()
    ]
    return df.select(*ids, F.inline(F.array(*structs)))


def spend_long(panel: DataFrame) -> DataFrame:
    """One row per geo, week and channel with the raw spend (NULL kept)."""
    return to_long(
        panel,
        [GEO, "market", WEEK],
        {ch: {"spend": F.col(f"{ch}_spend")} for ch in CHANNELS},
    )


def spend_wide(long: DataFrame) -> DataFrame:
    """Inverse of ``spend_long``: pivot channels back to ``<channel>_spend`` columns."""
    return (
        long.groupBy(GEO, "market", WEEK)
        .pivot("channel", list(CHANNELS))
        .agg(F.first("spend"))
        .select(GEO, "market", WEEK, *(F.col(ch).alias(f"{ch}_spend") for ch in CHANNELS))
    )


# ---------------------------------------------------------------- carryover


def geometric_wide(panel: DataFrame, config: dict[str, dict], spend=lambda c: c) -> DataFrame:
    """Add ``<ch>_a``: geometric carryover of each channel's spend with its decay."""
    for ch in CHANNELS:
        carryover.check_decay(config[ch]["decay"])
    terms = [
        carryover.CarryTerm(f"{ch}_a", spend(F.col(f"{ch}_spend")), config[ch]["decay"])
        for ch in CHANNELS
    ]
    return carryover.geometric(panel, [GEO], WEEK, terms)


def adstock_geometric(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    wide = geometric_wide(panel, config)
    return to_long(
        wide,
        [GEO, WEEK],
        {ch: {"spend": F.col(f"{ch}_spend"), "adstock": F.col(f"{ch}_a")} for ch in CHANNELS},
    )


def _rescale_to_spend(raw: Column, x: Column, w: Window, require_positive_raw: bool) -> Column:
    """Series-level rescale so that carryover keeps the series' total spend."""
    has_null = F.count(F.when(raw.isNull(), 1)).over(w) > 0
    sx = F.sum(x).over(w)
    sa = F.sum(raw).over(w)
    if require_positive_raw:
        scaled = F.when((sx > 0) & (sa > 0), raw * sx / sa).otherwise(raw)
    else:
        scaled = F.when(F.max(raw).over(w) > 0, raw * div_or_null(sx, sa)).otherwise(raw)
    return F.when(has_null, F.lit(None).cast("double")).otherwise(scaled)


def adstock_normalized(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    wide = geometric_wide(panel, config)
    w = _by_geo()
    normed = wide.select(
        GEO,
        WEEK,
        *(
            _rescale_to_spend(F.col(f"{ch}_a"), F.col(f"{ch}_spend"), w, False).alias(f"{ch}_n")
            for ch in CHANNELS
        ),
    )
    return to_long(normed, [GEO, WEEK], {ch: {"adstock_normalized": F.col(f"{ch}_n")} for ch in CHANNELS})


def delayed_wide(panel: DataFrame, config: dict[str, dict], channels=CHANNELS) -> DataFrame:
    """Add ``<ch>_d``: delayed carryover with the channel's peak, rescaled to total spend."""
    geo = geometric_wide(panel, config)
    for ch in channels:
        geo = carryover.delayed_raw(
            geo,
            [GEO],
            WEEK,
            f"{ch}_a",
            F.col(f"{ch}_spend"),
            config[ch]["decay"],
            int(config[ch]["peak"] or 0),
            f"{ch}_raw",
        )
    w = _by_geo()
    return geo.select(
        *geo.columns,
        *(
            _rescale_to_spend(F.col(f"{ch}_raw"), F.col(f"{ch}_spend"), w, True).alias(f"{ch}_d")
            for ch in channels
        ),
    )


def adstock_delayed(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    wide = delayed_wide(panel, config)
    return to_long(wide, [GEO, WEEK], {ch: {"adstock": F.col(f"{ch}_d")} for ch in CHANNELS})


def by_channel_wide(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    """Add ``<ch>_adstocked`` with each channel's own carryover type."""
    kinds = {ch: config[ch]["adstock_type"] for ch in CHANNELS}
    unknown = {ch: k for ch, k in kinds.items() if k not in ("geometric", "delayed")}
    if unknown:
        raise ValueError(f"unknown adstock_type: {unknown}")
    delayed = [ch for ch in CHANNELS if kinds[ch] == "delayed"]
    wide = delayed_wide(panel, config, delayed) if delayed else geometric_wide(panel, config)
    return wide.select(
        *panel.columns,
        *(
            F.col(f"{ch}_d" if kinds[ch] == "delayed" else f"{ch}_a").alias(f"{ch}_adstocked")
            for ch in CHANNELS
        ),
    )


def adstock_by_channel(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    return by_channel_wide(panel, config).select(GEO, WEEK, *(f"{ch}_adstocked" for ch in CHANNELS))


def adstock_profile(channels: DataFrame, grid: DataFrame, lags: int = 20) -> DataFrame:
    """Half-life and lag weights of every (channel, decay) in use or in the grid."""
    cands = channels.select("channel", "decay").unionByName(grid.select("channel", "decay")).distinct()
    d = F.col("decay")
    half_life = (
        F.when(d == 0, F.lit(0.0)).when(d == 1, F.lit(None).cast("double")).otherwise(F.log(F.lit(0.5)) / F.log(d))
    )
    return cands.select(
        "channel",
        "decay",
        F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("lag"),
        half_life.alias("half_life"),
    ).select("channel", "decay", "lag", "half_life", F.pow(d, F.col("lag").cast("double")).alias("weight"))


# --------------------------------------------------------------- saturation


def _median_positive(c: Column, w: Window, default: float | None = 1.0) -> Column:
    m = F.median(F.when(c > 0, c)).over(w)
    return m if default is None else F.coalesce(m, F.lit(default))


def saturation_hill(panel: DataFrame, config: dict[str, dict], k: float = 10000.0) -> DataFrame:
    return to_long(
        panel,
        [GEO, WEEK],
        {
            ch: {"hill": hill(F.col(f"{ch}_spend"), F.lit(k), F.lit(float(config[ch]["hill_s"])))}
            for ch in CHANNELS
        },
    )


def hill_auto_wide(panel: DataFrame) -> DataFrame:
    """Add ``<ch>_k``: median of positive spend, else median of all spend, per geo."""
    w = _by_geo()
    return panel.select(
        *panel.columns,
        *(
            F.coalesce(
                _median_positive(F.col(f"{ch}_spend"), w, None), F.median(f"{ch}_spend").over(w)
            ).alias(f"{ch}_k")
            for ch in CHANNELS
        ),
    )


def saturation_hill_auto(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    wide = hill_auto_wide(panel)
    return to_long(
        wide,
        [GEO, WEEK],
        {
            ch: {
                "half_point": F.col(f"{ch}_k"),
                "hill": hill(F.col(f"{ch}_spend"), F.col(f"{ch}_k"), F.lit(float(config[ch]["hill_s"]))),
            }
            for ch in CHANNELS
        },
    )


def _logistic_params(cfg: dict) -> tuple[Column, Column, Column]:
    def pick(v, default):
        return F.lit(float(default if v is None else v))

    return pick(cfg.get("logistic_l"), 1.0), pick(cfg.get("logistic_k"), 1.0), pick(cfg.get("logistic_x0"), 0.5)


def saturation_logistic(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    w = _by_geo()
    medians = panel.select(
        *panel.columns, *(_median_positive(F.col(f"{ch}_spend"), w).alias(f"{ch}_m") for ch in CHANNELS)
    )
    cols = {}
    for ch in CHANNELS:
        top, k, x0 = _logistic_params(config[ch])
        u = F.col(f"{ch}_spend") / F.col(f"{ch}_m")
        cols[ch] = {"logistic": logistic(u, top, k, x0)}
    return to_long(medians, [GEO, WEEK], cols)


def saturated_wide(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    """Add ``<ch>_sat``: each channel's carryover through its saturation curve."""
    kinds = {ch: config[ch]["saturation_type"] for ch in CHANNELS}
    unknown = {ch: k for ch, k in kinds.items() if k not in ("hill", "logistic")}
    if unknown:
        raise ValueError(f"unknown saturation_type: {unknown}")
    wide = by_channel_wide(panel, config)
    w = _by_geo()
    sats = []
    for ch in CHANNELS:
        a = F.col(f"{ch}_adstocked")
        m = _median_positive(a, w)
        cfg = config[ch]
        if kinds[ch] == "hill":
            k = m * F.lit(float(cfg["hill_k"])) if cfg.get("hill_k") is not None else m
            sat = hill(a, k, F.lit(float(cfg["hill_s"])))
        else:
            top, lk, x0 = _logistic_params(cfg)
            sat = logistic(a / m, top, lk, x0)
        sats.append(sat.alias(f"{ch}_sat"))
    return wide.select(*wide.columns, *sats)


def saturation_by_channel(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    wide = saturated_wide(panel, config)
    return to_long(wide, [GEO, WEEK], {ch: {"saturated": F.col(f"{ch}_sat")} for ch in CHANNELS})


def hill_marginal(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    wide = hill_auto_wide(panel)
    return to_long(
        wide,
        [GEO, WEEK],
        {
            ch: {
                "marginal": hill_slope(
                    F.col(f"{ch}_spend"), F.col(f"{ch}_k"), F.lit(float(config[ch]["hill_s"]))
                )
            }
            for ch in CHANNELS
        },
    )


def response_curve(panel: DataFrame, points: int = 300, headroom: float = 1.2, shape: float = 2.0) -> DataFrame:
    """Hill response on an even grid of ``points`` spends from 0 to ``headroom`` x max spend."""
    long = spend_long(panel).where(F.col("spend").isNotNull())
    stats = long.groupBy(GEO, "channel").agg(
        F.min("spend").alias("spend_min"),
        F.max("spend").alias("spend_max"),
        F.median(F.when(F.col("spend") > 0, F.col("spend"))).alias("k"),
    )
    grid = stats.where(F.col("k").isNotNull()).select(
        GEO,
        "channel",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "spend_min",
        "spend_max",
        "k",
    )
    x = F.col("point") * (F.col("spend_max") * headroom) / (points - 1)
    s = F.lit(shape)
    return grid.select(
        GEO,
        "channel",
        "point",
        x.alias("x"),
        (F.pow(x, s) / (F.pow(F.col("k"), s) + F.pow(x, s))).alias("response"),
        "spend_min",
        "spend_max",
    )


# ------------------------------------------------------------------ scaling

SCALED_COLUMNS: tuple[str, ...] = ("revenue", *(f"{c}_spend" for c in CHANNELS))


def normalize_scalers(panel: DataFrame, method: str = "median", columns=SCALED_COLUMNS) -> DataFrame:
    """Per-geo scale of each column: median of positives, mean, or max - min.

    ``minmax`` divides by the range without subtracting the minimum, so that
    undoing the scaling stays a single multiplication. An undefined or zero
    scale is 1.
    """
    def scale(c: str) -> Column:
        x = F.col(c)
        if method == "median":
            v = F.median(F.when(x > 0, x))
        elif method == "mean":
            v = F.avg(x)
        elif method == "minmax":
            v = F.max(x) - F.min(x)
        else:
            raise ValueError(f"unknown scaling method {method!r}")
        return F.when(v.isNull() | (v == 0), F.lit(1.0)).otherwise(v)

    agg = panel.groupBy(GEO).agg(*(scale(c).alias(c) for c in columns))
    return agg.select(
        GEO,
        F.inline(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("scale")) for c in columns))),
    )


def denormalize(values: DataFrame, scalers: DataFrame, value_col: str, name_col: str = "name") -> DataFrame:
    """Multiply ``value_col`` by the stored scale of (geo_id, name); a missing scale fails."""
    joined = values.join(scalers.withColumnRenamed("name", name_col), [GEO, name_col], "left")
    return joined.withColumn(
        value_col,
        F.when(F.col("scale").isNull(), F.raise_error(F.lit("no scaler for value"))).otherwise(
            F.col(value_col) * F.col("scale")
        ),
    ).drop("scale")


def feature_table(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    wide = saturated_wide(panel, config)
    w = _by_geo()
    return wide.select(
        GEO,
        WEEK,
        (F.col("revenue") / _median_positive(F.col("revenue"), w)).alias("revenue_norm"),
        *(
            (F.col(f"{ch}_sat") / _median_positive(F.col(f"{ch}_sat"), w)).alias(f"{ch}_norm")
            for ch in CHANNELS
        ),
    )


# ----------------------------------------------------------- design matrix

REGRESSORS: tuple[str, ...] = (*(f"h_{c}" for c in CHANNELS), *CONTROLS)


def model_carryover(panel: DataFrame, decays: dict[str, Column | float], keys=(GEO,)) -> DataFrame:
    """Add ``<ch>_a``: carryover of cleaned spend (NULL/negative as 0) with given decays."""
    terms = [carryover.CarryTerm(f"{ch}_a", clean_spend(F.col(f"{ch}_spend")), decays[ch]) for ch in CHANNELS]
    return carryover.geometric(panel, list(keys), WEEK, terms)


def revenue_scale(revenue: Column) -> Column:
    """Median of the non-null revenue, 1 when that is 0 or absent (an aggregate)."""
    m = F.median(revenue)
    return F.when(m.isNull() | (m == 0), F.lit(1.0)).otherwise(m)


def design_matrix(panel: DataFrame, config: dict[str, dict]) -> DataFrame:
    """Regressors per geo and week, with medians over all the geo's rows."""
    wide = model_carryover(panel, {ch: config[ch]["decay"] for ch in CHANNELS})
    w = _by_geo()
    m_rev = F.median("revenue").over(w)
    y_scale = F.when(m_rev.isNull() | (m_rev == 0), F.lit(1.0)).otherwise(m_rev)
    return wide.select(
        GEO,
        WEEK,
        (F.col("revenue") / y_scale).alias("y"),
        *(hill_unit(F.col(f"{ch}_a") / _median_positive(F.col(f"{ch}_a"), w)).alias(f"h_{ch}") for ch in CHANNELS),
        *CONTROLS,
    )
