"""Carryover ("adstock") of weekly spend as ordered window passes.

Geometric carryover is the recurrence ``a[t] = x[t] + d * a[t-1]`` with
unlimited memory, i.e. ``a[t] = sum_j d^j x[t-j]``. A series is cut into blocks
of ``BLOCK`` rows. Within a block the sum is built by doubling: starting from
``a = x``, each pass adds ``d^k * a[t-k]`` for k = 1, 2, 4, ... as far as row
t-k lies in the same block. What earlier blocks leave behind is then carried
forward from their last rows. Every step is a window over the same partitioning
and order, so the plan has one shuffle and one sort for any number of channels,
and a series may have any length.

A NULL spend propagates to its row and every later row of the series, as the
recurrence does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a series that are carried by doubling; a power of two.
BLOCK = 256


@dataclass(frozen=True)
class CarryTerm:
    """One carryover output: ``out`` from ``value`` with ``decay`` (float or column)."""

    out: str
    value: Column
    decay: Column | float


def _decay_col(decay: Column | float) -> Column:
    return decay if isinstance(decay, Column) else F.lit(float(decay))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def geometric(
    df: DataFrame,
    keys: list[str],
    order: str,
    terms: list[CarryTerm],
) -> DataFrame:
    """Add one geometric carryover column per term, per series ``keys`` ordered by ``order``.

    Lags count rows, not time, so gaps in the order column are skipped. Each
    pass is written as one SQL projection, so building the plan costs a few
    calls however many channels are carried.
    """
    outs = [t.out for t in terms]
    keep = [c for c in df.columns if c not in outs]
    decays: list[str] = []
    extra = []
    for i, t in enumerate(terms):
        if isinstance(t.decay, Column):
            name = f"__carry_decay_{i}"
            extra.append(t.decay.cast("double").alias(name))
            decays.append(_quote(name))
        else:
            decays.append(repr(float(t.decay)) + "D")
    over = f"OVER (PARTITION BY {', '.join(_quote(k) for k in keys)} ORDER BY {_quote(order)}"
    number = F.expr(f"row_number() {over})").alias("__carry_row")
    cur = df.select(*keep, *(t.value.cast("double").alias(t.out) for t in terms), *extra, number)
    carried_cols = [*keep, *(f"__carry_decay_{i}" for i, t in enumerate(terms) if isinstance(t.decay, Column)), "__carry_row"]
    place = f"((__carry_row - 1) % {BLOCK} + 1)"
    k = 1
    while k < BLOCK:
        cur = cur.selectExpr(
            *(_quote(c) for c in carried_cols),
            *(
                f"{_quote(t.out)} + CASE WHEN {place} > {k} THEN power({d}, {float(k)}D) * lag({_quote(t.out)}, {k}) {over})"
                f" ELSE 0D END AS {_quote(t.out)}"
                for t, d in zip(terms, decays)
            ),
        )
        k *= 2
    last = ", ".join(f"'v{i}', {_quote(t.out)}" for i, t in enumerate(terms))
    ends = f"collect_list(CASE WHEN {place} = {BLOCK} THEN named_struct({last}) END)"
    cur = cur.selectExpr("*", f"{ends} {over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS __carry_ends")
    return cur.selectExpr(
        *(_quote(c) for c in keep),
        *(
            f"CASE WHEN __carry_row <= {BLOCK} THEN {_quote(t.out)} ELSE {_quote(t.out)} + power({d}, {place})"
            f" * aggregate(__carry_ends, 0D, (sum, e) -> sum * power({d}, {float(BLOCK)}D) + e.v{i}) END AS {_quote(t.out)}"
            for i, (t, d) in enumerate(zip(terms, decays))
        ),
    )


def delayed_raw(
    df: DataFrame,
    keys: list[str],
    order: str,
    geometric_col: str,
    value: Column,
    decay: float,
    peak: int,
    out: str,
) -> DataFrame:
    """Delayed carryover before rescaling, from an existing geometric column.

    ``raw[t] = sum_{lag<t} d^|lag-peak| x[t-lag]`` splits into the geometric
    carryover read ``peak`` rows back (lags >= peak) plus the few rising terms
    ``d^(peak-j) x[t-j]`` for j < peak.
    """
    if peak < 0:
        raise ValueError(f"peak must be >= 0, got {peak}")
    w = Window.partitionBy(*keys).orderBy(order)
    d = F.lit(float(decay))
    total = F.lag(geometric_col, peak, 0.0).over(w) if peak > 0 else F.col(geometric_col)
    for j in range(peak):
        shifted = value if j == 0 else F.lag(value, j, 0.0).over(w)
        total = total + F.pow(d, F.lit(float(peak - j))) * shifted
    return df.withColumn(out, total)


def check_decay(decay: float) -> None:
    if decay is None or not (0.0 <= decay <= 1.0):
        raise ValueError(f"decay must lie in [0, 1], got {decay}")
