"""Training runs: hold-out training, walk-forward backtests and grid search.

Every series (and fold, or candidate) is fitted in the same job; folds and
candidates are extra key columns, never driver loops.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.functions.numeric import clean_spend, div_or_null
from mixcast.operators import fit, holdout, metrics, quality, splits
from mixcast.operators.roi import channel_rank
from mixcast.operators.scoring import linear_predictor
from mixcast.schema import CHANNELS, COEFFICIENTS, CONTROLS, MODEL_PARAMS_TABLE
from mixcast.session import cut_lineage, ship_package
from mixcast.sources import versions
from mixcast.sources.dims import BROADCAST_ROW_LIMIT, join_per_series, small_side

GEO = "geo_id"
#: Geos solved together: enough to outweigh the cost of a call, few enough to stay in the cache.
GEOS_AT_ONCE = 32


def _predicted(feats: DataFrame, coefs_long: DataFrame, keys: list[str]) -> DataFrame:
    """Features joined to their fitted coefficients, with ``y_pred`` in currency."""
    wide = fit.wide_coefficients(coefs_long, keys, COEFFICIENTS)
    joined = join_per_series(feats, wide, keys, "left")
    return joined.withColumn("y_pred", linear_predictor() * F.col("scale_revenue"))


def _test_accuracy() -> list[Column]:
    """Accuracy aggregates over the test rows that have revenue and a prediction."""
    tested = (F.col("split") == "test") & F.col("revenue").isNotNull() & F.col("y_pred").isNotNull()
    return metrics.accuracy_aggs(F.when(tested, F.col("revenue")), F.when(tested, F.col("y_pred")))


def train_report(
    panel: DataFrame, decays: dict[str, float], test_ratio: float = 0.2, fitter=None, checks: DataFrame | None = None
) -> DataFrame:
    """Per geo: fit on the training weeks, score the held-out weeks, pick the best channel.

    ``fitter(features, keys)`` returns long coefficients and scales; least
    squares (``fit.fit_ols``) by default, or ``bayes.posterior_mean_fit``.
    With ``checks``, a quality report (``quality.report``), a failed error-level
    check stops the run before anything is fitted.
    """
    if checks is not None:
        quality.gate(checks)
    fitter = fitter or fit.fit_ols
    # The fit and its scoring both read the weeks; stored, they are put together from the landed rows once.
    used = [GEO, "market", "week", "revenue", *(f"{ch}_spend" for ch in CHANNELS), *CONTROLS]
    split = splits.temporal_split(cut_lineage(panel.select(used)), test_ratio)
    feats = fit.fit_features(fit.carried(split, decays), [GEO])
    # Several branches read the fit; checkpointed, it runs once and survives a lost executor.
    coefs = cut_lineage(fitter(feats, [GEO]))
    scored = _predicted(feats, coefs, [GEO])
    # One pass over the scored weeks gives everything the report says of a geo.
    train = F.col("split") == "train"
    sums = []
    for ch in CHANNELS:
        sums.append(F.sum(F.when(train, F.col(f"beta_{ch}") * F.col(f"h_{ch}") * F.col("scale_revenue"))).alias(f"earned_{ch}"))
        sums.append(F.sum(F.when(train, F.col(f"x_{ch}"))).alias(f"spent_{ch}"))
    fitted = F.bool_or(F.col("intercept").isNotNull()).alias("fitted")
    per_geo = scored.groupBy(GEO).agg(F.max("market").alias("market"), fitted, *_test_accuracy(), *sums)
    each = []
    for i, ch in enumerate(CHANNELS):
        roi = div_or_null(F.col(f"earned_{ch}"), F.col(f"spent_{ch}"))
        each.append(F.when(roi.isNotNull(), F.struct(roi.alias("roi"), F.lit(-i).alias("order"), F.lit(ch).alias("channel"))))
    out = per_geo.withColumn("b", F.array_max(F.array(*each)))
    ok = F.col("fitted") & F.coalesce((F.col("n") > 0) & ~F.isnan("rmse"), F.lit(False))

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return out.select(
        GEO,
        "market",
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        when_ok(F.col("r2")).alias("r2"),
        when_ok(F.col("mape")).alias("mape"),
        when_ok(F.col("rmse")).alias("rmse"),
        when_ok(F.col("nrmse")).alias("nrmse"),
        when_ok(F.col("b.channel")).alias("best_channel"),
        when_ok(F.col("b.roi")).alias("best_roi"),
    )


def run_summary(report: DataFrame) -> DataFrame:
    """Summarise a training report per market and over all markets (market null).

    Counts ok and error geos, averages r2 and MAPE over the ok geos, counts
    those meeting every accuracy target, and names the ok geo with the highest
    r2 (ties to the lowest geo_id). One rollup aggregate gives both levels;
    the targets are those of ``metrics.on_target``.
    """
    ok = F.col("status") == "ok"
    on_target = ok & metrics.on_target(F.col("r2"), F.col("mape"), F.col("nrmse"))
    rank = F.when(ok & F.col("r2").isNotNull(), F.struct(F.col("r2"), -F.col(GEO)))
    return report.rollup("market").agg(
        F.count_if(ok).alias("n_ok"),
        F.count_if(~ok).alias("n_error"),
        F.avg(F.when(ok, F.col("r2"))).alias("mean_r2"),
        F.avg(F.when(ok, F.col("mape"))).alias("mean_mape"),
        F.count_if(F.coalesce(on_target, F.lit(False))).alias("n_on_target"),
        F.max_by(F.col(GEO), rank).alias("best_geo"),
    )


def write_run_report(report: DataFrame, path: str, run_id: str) -> None:
    """Append a training report stamped with ``run_id``, one folder per run."""
    report.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(path)


def _weeks_by_geo(panel: DataFrame) -> DataFrame:
    """One row per geo with lists over its weeks in order: revenue, controls and clean spend ``x_<ch>``; missing numbers are NaN."""
    numbers = {c: F.coalesce(F.col(c), F.lit(float("nan"))) for c in ("revenue", *CONTROLS)}
    numbers |= {f"x_{ch}": clean_spend(F.col(f"{ch}_spend")) for ch in CHANNELS}
    week = F.struct("week", *(number.alias(name) for name, number in numbers.items()))
    weeks = panel.groupBy(GEO).agg(F.array_sort(F.collect_list(week)).alias("weeks"))
    return weeks.select(GEO, *(F.col(f"weeks.{name}").alias(name) for name in numbers))


def _stacked_weeks(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Revenue, controls and clean spend of the geos of ``part`` as arrays, see ``holdout``."""
    controls, spend = (np.stack([holdout.stacked(part[c]) for c in names], axis=2) for names in (CONTROLS, [f"x_{ch}" for ch in CHANNELS]))
    return holdout.stacked(part["revenue"]), controls, spend


def train_stats(panel: DataFrame, decays: dict[str, float], test_ratio: float = 0.2) -> DataFrame:
    """``fit.sufficient_stats`` of every geo's training weeks (see ``splits.temporal_split``), with its scales.

    A geo's weeks are gathered in one row and summed there, so that no week
    passes through the windows that build a table of features.
    """
    ship_package(panel.sparkSession)
    decay = np.array([float(decays[ch]) for ch in CHANNELS])
    series = _weeks_by_geo(panel).withColumn("n_train", F.size("revenue") - splits.test_rows(F.size("revenue"), test_ratio))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GEOS_AT_ONCE):
                part = batch.slice(start, GEOS_AT_ONCE)
                revenue, controls, spend = _stacked_weeks(part)
                train = np.arange(revenue.shape[1]) < part["n_train"].to_numpy()[:, None]
                with np.errstate(all="ignore"):
                    sums = holdout.train_sums(revenue, controls, holdout.carry(spend, decay), train)
                found = pa.RecordBatch.from_pydict({GEO: part[GEO], **sums})
                yield found.filter(pa.array(sums["n"] > 0))

    return series.mapInArrow(add_up, f"{GEO} long, n long, " + ", ".join(f"{name} double" for name in holdout.SUMS))


def backtest(panel: DataFrame, decays: dict[str, float], n_splits: int = 5, min_train: int = 100) -> DataFrame:
    """Refit each geo on every expanding fold (see ``splits.walk_forward_folds``) and score the block that follows.

    A geo's weeks are gathered once and serve all its folds, so the weeks are
    shuffled as they are and not once per fold.
    """
    ship_package(panel.sparkSession)
    step = splits.fold_step(F.size("revenue"), n_splits, min_train)
    series = _weeks_by_geo(panel).withColumn("step", step).where(F.col("step") > 0)
    decay = np.array([float(decays[ch]) for ch in CHANNELS])
    scores = ("r2", "mape", "smape", "rmse", "nrmse")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GEOS_AT_ONCE):
                part = batch.slice(start, GEOS_AT_ONCE)
                revenue, controls, spend = _stacked_weeks(part)
                step = np.repeat(part["step"].to_numpy(), n_splits)
                fold = np.tile(np.arange(n_splits), part.num_rows)
                n_train = min_train + fold * step
                week = np.arange(revenue.shape[1])
                train = week < n_train[:, None]
                test = ~train & (week < (n_train + step)[:, None])
                with np.errstate(all="ignore"):
                    carried = holdout.carry(spend, decay)
                    each = (np.repeat(a, n_splits, axis=0) for a in (revenue, controls, carried))
                    found = holdout.held_out_accuracy(
                        *each, train, test, np.arange(len(CHANNELS))[None], np.array([2.0]), len(fit.REGRESSORS) + 1, with_smape=True
                    )
                fitted = found["fitted"][:, 0]
                unknown = ~fitted | ~found["tested"][:, 0]
                columns = {
                    GEO: part[GEO].take(pa.array(np.repeat(np.arange(part.num_rows), n_splits))),
                    "fold": pa.array(fold + 1, pa.int32()),
                    "n_train": pa.array(n_train, pa.int32()),
                    "n_test": pa.array(step, pa.int32()),
                    "status": pa.array(np.where(fitted, "ok", "error").tolist(), pa.string()),
                    **{m: pa.array(found[m][:, 0], pa.float64(), mask=unknown) for m in scores},
                }
                yield pa.RecordBatch.from_pydict(columns)

    kinds = ", ".join(f"{m} double" for m in scores)
    return series.mapInArrow(score, f"{GEO} long, fold int, n_train int, n_test int, status string, {kinds}")


# ------------------------------------------------------------- grid search


#: Candidates solved at once for a geo, and such solves per task.
BLOCK_CANDIDATES = 1000
BLOCKS_PER_TASK = 500


def _best_first(r2: np.ndarray, ranked: np.ndarray, places: int) -> np.ndarray:
    """Places from 1 of each row's highest ``r2`` among the ``ranked``, the first of equals first; 0 for all others."""
    order = np.argsort(np.where(ranked, np.minimum(-r2, np.finfo(float).max), np.inf), axis=1, kind="stable")[:, :places]
    out = np.zeros(r2.shape, dtype=np.int32)
    np.put_along_axis(out, order, np.arange(1, order.shape[1] + 1, dtype=np.int32)[None], axis=1)
    return np.where(ranked, out, 0)


def grid_search(
    panel: DataFrame, grid: DataFrame, test_ratio: float = 0.2, min_rows: int | None = None, places: int | None = None
) -> DataFrame:
    """Held-out accuracy of every candidate for every geo.

    Candidates are gathered in blocks of bounded size, geos as one row with
    their weeks. Each geo meets each block in a row of its own and is solved for
    all its candidates with batched linear algebra, so neither the length of
    the grid nor the number of geos is limited.

    With ``places``, a column ``place`` numbers so many of each geo's best
    candidates, see ``tuning_report``. A geo solved in one block has them at
    hand; only longer grids need the results brought together.
    """
    spark = panel.sparkSession
    ship_package(spark)
    decay = {ch: F.coalesce(F.max(F.when(F.col("channel") == ch, F.col("decay"))), F.lit(0.0)) for ch in CHANNELS}
    candidates = cut_lineage(grid.groupBy("config_id").agg(*(d.alias(f"decay_{ch}") for ch, d in decay.items()), F.max("hill_s").alias("hill_s")))
    length = candidates.count()
    blocks = length // BLOCK_CANDIDATES + 1
    block = F.pmod(F.xxhash64("config_id"), F.lit(blocks)).cast("int").alias("block")
    gathered = candidates.groupBy(block).agg(F.array_sort(F.collect_list(F.struct(*candidates.columns))).alias("candidates"))

    stored = cut_lineage(_weeks_by_geo(panel).withColumn("held_out", splits.test_rows(F.size("revenue"), test_ratio)))
    pairs = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    geos = stored.count()
    tasks = max(geos * blocks // BLOCKS_PER_TASK + 1, min(geos, spark.sparkContext.defaultParallelism))
    if length <= BROADCAST_ROW_LIMIT:
        dealt = pairs.repartition(tasks, GEO, "block").join(F.broadcast(gathered), "block")
    else:
        dealt = pairs.join(gathered, "block").repartition(tasks, GEO, "block")
    need = 1 + len(CHANNELS) + len(CONTROLS) if min_rows is None else min_rows
    kept = places or 0

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["block"].to_numpy()
            for number in np.unique(numbers):
                rows = batch.filter(pa.array(numbers == number))
                ids = rows["config_id"].slice(0, 1).flatten()
                shapes = rows["hill_s"].slice(0, 1).flatten().to_numpy()
                # Candidates share most of their decays: each is carried over once per channel.
                channel, decays, used = [], [], []
                for i, ch in enumerate(CHANNELS):
                    each, at = np.unique(rows[f"decay_{ch}"].slice(0, 1).flatten().to_numpy(), return_inverse=True)
                    used.append(at + len(channel))
                    channel += [i] * len(each)
                    decays += each.tolist()
                for start in range(0, rows.num_rows, GEOS_AT_ONCE):
                    part = rows.slice(start, GEOS_AT_ONCE)
                    revenue, controls, spend = _stacked_weeks(part)
                    n_train = part["revenue"].value_lengths().to_numpy() - part["held_out"].to_numpy()
                    train = np.arange(revenue.shape[1]) < n_train[:, None]
                    with np.errstate(all="ignore"):
                        carried = holdout.carry(spend[:, :, channel], np.array(decays))
                        found = holdout.held_out_accuracy(
                            revenue, controls, carried, train, ~train, np.stack(used, axis=1), shapes, need
                        )
                    fitted = found["fitted"]
                    place = _best_first(found["r2"], fitted & ~np.isnan(found["r2"]), kept).reshape(-1)
                    columns = {
                        GEO: part[GEO].take(pa.array(np.repeat(np.arange(part.num_rows), len(ids)))),
                        "config_id": pa.concat_arrays([ids] * part.num_rows),
                        "fitted": pa.array(fitted.reshape(-1)),
                        # A geo without a usable test week has no accuracy: null, not NaN, which would sort above every number.
                        **{m: pa.array(v := found[m].reshape(-1), mask=np.isnan(v) | ~fitted.reshape(-1)) for m in ("r2", "mape", "nrmse")},
                        "place": pa.array(place, mask=place == 0),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    names = [c for c in stored.columns if c != GEO]
    each = dealt.select(GEO, "block", *names, *(F.col(f"candidates.{c}").alias(c) for c in candidates.columns))
    solved = each.mapInArrow(solve, f"{GEO} long, config_id int, fitted boolean, r2 double, mape double, nrmse double, place int")
    status = F.when(F.col("fitted"), "ok").otherwise("error").alias("status")
    scored = solved.select(GEO, "config_id", status, "r2", "mape", "nrmse", "place")
    if places is None:
        return scored.drop("place")
    return scored if blocks == 1 else _placed(scored.drop("place"), places)


def tune(panel: DataFrame, results: DataFrame, min_r2: float = 0.70, metric: str = "r2") -> DataFrame:
    """Each geo's best successful candidate, ties to the lowest config_id.

    ``metric`` ranks the candidates: ``r2`` (highest wins), ``mape`` or
    ``nrmse`` (lowest wins). ``meets_min_r2`` flags a winner below ``min_r2``
    instead of dropping it.
    """
    if metric not in ("r2", "mape", "nrmse"):
        raise ValueError(f"unknown tuning metric {metric!r}")
    ok = results.where((F.col("status") == "ok") & F.col(metric).isNotNull())
    score = F.col(metric) if metric == "r2" else -F.col(metric)
    best = ok.groupBy(GEO).agg(
        F.max_by(F.struct("config_id", "r2", "mape", "nrmse"), F.struct(score, -F.col("config_id"))).alias("b")
    )
    geos = panel.select(GEO).distinct()
    out = geos.join(best, GEO, "left")
    found = F.col("b").isNotNull()
    return out.select(
        GEO,
        F.when(found, F.lit("ok")).otherwise(F.lit("no_valid_config")).alias("status"),
        F.col("b.config_id").alias("config_id"),
        F.col("b.r2").alias("r2"),
        F.col("b.mape").alias("mape"),
        F.col("b.nrmse").alias("nrmse"),
        F.when(found, F.col("b.r2") >= min_r2).alias("meets_min_r2"),
    )


def _placed(results: DataFrame, places: int) -> DataFrame:
    """Search results with the ``place`` of each geo's best ones."""
    ranked = (F.col("status") == "ok") & F.col("r2").isNotNull()
    best_first = Window.partitionBy(GEO).orderBy(F.when(ranked, F.col("r2")).desc_nulls_last(), "config_id")
    place = F.row_number().over(best_first)
    return results.withColumn("place", F.when(ranked & (place <= places), place))


def tuning_report(results: DataFrame, grid: DataFrame, places: int = 3) -> DataFrame:
    """Every candidate's held-out accuracy per geo beside its settings, the geo's best ones numbered.

    ``place`` counts from 1 by highest r2 over the ok candidates, ties to the
    lowest config_id, and is null beyond ``places``. Results that come with a
    ``place``, as ``grid_search`` gives them on request, keep it.
    """
    settings = grid.groupBy("config_id").agg(
        *(F.max(F.when(F.col("channel") == ch, F.col("decay"))).alias(f"decay_{ch}") for ch in CHANNELS),
        F.max("hill_s").alias("hill_s"),
    )
    placed = results if "place" in results.columns else _placed(results, places)
    return placed.join(small_side(settings), "config_id").select(
        GEO, "config_id", "status", "r2", "mape", "nrmse", *(f"decay_{ch}" for ch in CHANNELS), "hill_s", "place"
    )


def write_tuning(results: DataFrame, path: str) -> None:
    """Store the tuning winners per geo; a rerun replaces the table."""
    results.write.mode("overwrite").parquet(path)


# ----------------------------------------------------------- dashboard bundle


def fitted_bundle(panel: DataFrame, decays: dict[str, float], test_ratio: float = 0.2) -> dict[str, DataFrame]:
    """Fit every geo once and derive the dashboard tables from that one fit.

    The coefficients and then the weeks joined to them are checkpointed first, with
    only the columns that the six tables below need, so these neither rebuild the
    panel nor shuffle its weeks again.
    """
    from mixcast.operators.roi import channel_roi, channel_totals
    from mixcast.operators.scoring import contributions_long

    split = splits.temporal_split(panel, test_ratio)
    feats = fit.fit_features(fit.carried(split, decays), [GEO])
    coefs = cut_lineage(fit.fit_ols(feats, [GEO]))
    per_channel = [name for c in CHANNELS for name in (f"{c}_spend", f"h_{c}")]
    used = [GEO, "week", "market", "split", "revenue", *per_channel, *CONTROLS, "scale_revenue", *COEFFICIENTS]
    weeks = cut_lineage(_predicted(feats, coefs, [GEO]).select(used))
    scored = weeks.where(F.col("intercept").isNotNull()).withColumn("y_pred", linear_predictor() * F.col("scale_revenue"))
    acc = metrics.accuracy(scored, [GEO, "split"])
    train = scored.where(F.col("split") == "train")
    return {
        "coefficients": coefs,
        "metrics": metrics.rounded(acc, [GEO, "split"]),
        "roi": channel_roi(channel_totals(train, [GEO]), [GEO]),
        "contributions": contributions_long(scored, [GEO, "week"]),
        "test_predictions": scored.where(F.col("split") == "test").select(GEO, "week", "revenue", "y_pred"),
        "split_rows": weeks.select(GEO, "week", "split"),
    }


def stored_bundle_summary(spark, path: str) -> DataFrame:
    """One row per geo from the newest bundle published at ``path``: train and test accuracy, best channel and row counts."""

    def read(name: str) -> DataFrame:
        return versions.newest(spark, path, name)

    acc = read("metrics")
    wide = acc.groupBy(GEO).agg(
        *(
            F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}")
            for s in ("train", "test")
            for m in ("r2", "mape", "nrmse")
        )
    )
    roi = read("roi").where(F.col("roi").isNotNull())
    best = roi.groupBy(GEO).agg(
        F.max_by(F.struct("channel", "roi"), F.struct(F.col("roi"), -channel_rank(F.col("channel")))).alias("b")
    )
    preds = read("test_predictions").groupBy(GEO).agg(F.count(F.lit(1)).alias("n_test_predictions"))
    contrib = read("contributions").groupBy(GEO).agg(F.count(F.lit(1)).alias("n_contribution_rows"))
    splits_ = read("split_rows").groupBy(GEO).agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    )
    out = splits_.join(wide, GEO, "left").join(best, GEO, "left").join(preds, GEO, "left").join(contrib, GEO, "left")
    return out.select(
        GEO,
        "n_train",
        "n_test",
        *(f"{s}_{m}" for s in ("train", "test") for m in ("r2", "mape", "nrmse")),
        F.col("b.channel").alias("best_channel"),
        F.col("b.roi").alias("best_roi"),
        F.coalesce(F.col("n_test_predictions"), F.lit(0)).alias("n_test_predictions"),
        F.coalesce(F.col("n_contribution_rows"), F.lit(0)).alias("n_contribution_rows"),
        F.lit(path).alias("stored_at"),
    )


def backtest_summary(folds: DataFrame) -> DataFrame:
    """Per geo over its walk-forward folds: ok and failed folds, and the mean and
    sample standard deviation of r2, MAPE and NRMSE over the ok folds."""
    ok = F.col("status") == "ok"
    aggs = [F.count_if(ok).alias("n_ok"), F.count_if(~ok).alias("n_error")]
    for m in ("r2", "mape", "nrmse"):
        aggs += [F.avg(F.when(ok, F.col(m))).alias(f"mean_{m}"), F.stddev_samp(F.when(ok, F.col(m))).alias(f"sd_{m}")]
    return folds.groupBy(GEO).agg(*aggs)


def next_versions(fitted: DataFrame, model_params: DataFrame) -> DataFrame:
    """One row per fitted geo with the model version it is stored as: one above its newest."""
    newest = model_params.groupBy(GEO).agg(F.max("model_version").alias("newest"))
    geos = fitted.select(GEO).distinct()
    return geos.join(newest, GEO, "left").select(
        GEO, (F.coalesce(F.col("newest"), F.lit(0)) + 1).cast("int").alias("model_version")
    )


def with_decays(coefs: DataFrame, decays: dict[str, float]) -> DataFrame:
    """Fitted parameters with the decays they were fitted under, as scoring needs them."""
    each = F.array(*(F.struct(F.lit(f"decay_{ch}").alias("param"), F.lit(float(d)).alias("value")) for ch, d in decays.items()))
    return coefs.unionByName(coefs.select(GEO).distinct().select(GEO, F.inline(each)))


def retrain(
    panel: DataFrame, decays: dict[str, float], model_params: DataFrame, folder: str, test_ratio: float = 0.2, only_better: bool = False
) -> DataFrame:
    """Refit every geo whose data pass their checks and publish the fits as new model versions.

    The models so far are those of ``model_params`` and of the runs published in
    ``folder``. The checks are stored before anything is fitted. Geos that fail
    them are ``blocked``, geos without a fit or a testable week ``failed``; all
    others are ``published`` as the geo's next version. ``nrmse`` is the new
    fit's on the held-out weeks, ``stored_nrmse`` that of the model it replaces
    on the same weeks. With ``only_better``, a fit that is worse than the model
    it would replace is not published and the geo's status is ``kept``.

    Models and report become visible together at the end of the run, as tables
    ``models`` and ``report`` of ``folder`` (see ``versions``). A run that stops
    before leaves the models as they were.
    """
    from mixcast.operators import scoring

    models = model_params.unionByName(versions.all_runs(panel.sparkSession, folder, "models", MODEL_PARAMS_TABLE))
    panel = cut_lineage(panel)
    checked = cut_lineage(quality.broken_rules(panel))
    sound = join_per_series(panel, checked.where(F.size("reasons") == 0).select(GEO), GEO, "left_semi")
    split = splits.temporal_split(sound, test_ratio)
    feats = fit.fit_features(fit.carried(split, decays), [GEO])
    coefs = cut_lineage(fit.fit_ols(feats, [GEO]))
    test = _predicted(feats, coefs, [GEO]).where(F.col("split") == "test").select(GEO, "week", "revenue", "y_pred")
    # Both models are scored in one job. Their rows keep the revenue, so they need the same columns of the panel and share its shuffle.
    before = scoring.predict_stored(sound, models).select(
        GEO, "week", F.col("revenue").alias("revenue_before"), F.col("y_pred").alias("y_before")
    )
    tested = cut_lineage(test.join(before, [GEO, "week"], "left"))
    new = metrics.accuracy(tested, [GEO]).where(~F.isnan("rmse"))
    old = metrics.accuracy(tested, [GEO], y="revenue_before", p="y_before")
    fitted = cut_lineage(
        new.select(GEO, "nrmse")
        .join(old.select(GEO, F.col("nrmse").alias("stored_nrmse")), GEO, "left")
        .join(next_versions(new, models).withColumnRenamed("model_version", "new_version"), GEO)
    )
    worse = F.coalesce(F.col("nrmse") > F.col("stored_nrmse"), F.lit(False)) if only_better else F.lit(False)
    published = fitted.where(~worse)
    rows = join_per_series(with_decays(coefs, decays), published.select(GEO, "new_version"), GEO)
    newest = models.groupBy(GEO).agg(F.max("model_version").alias("newest"))
    status = (
        F.when(F.size("reasons") > 0, "blocked").when(F.col("new_version").isNull(), "failed").when(worse, "kept").otherwise("published")
    )
    report = checked.join(fitted, GEO, "left").join(newest, GEO, "left").select(
        GEO,
        "market",
        status.alias("status"),
        "reasons",
        F.when(worse, F.col("newest")).otherwise(F.coalesce("new_version", "newest")).alias("model_version"),
        "nrmse",
        "stored_nrmse",
    )
    run = versions.new_run()
    stored = {"models": scoring.model_versions(rows, "ols", F.col("new_version")), "report": report.withColumn("run_id", F.lit(run))}
    versions.publish(stored, folder, run)
    return panel.sparkSession.read.parquet(os.path.join(folder, run, "report")).drop("run_id")


def store_roundtrip(
    panel: DataFrame, model_params: DataFrame, decays: dict[str, float], store: str, test_ratio: float = 0.2
) -> DataFrame:
    """Fit every geo, append the fit to a model store as each geo's next version,
    reload the latest versions and score them.

    The store at ``store`` starts as a copy of ``model_params``. Returns per geo
    the stored version and the largest difference between the predictions of
    the reloaded model and those of the fit itself, which is 0 when storing
    keeps everything scoring needs (coefficients, scales and decays).
    """
    from mixcast.operators import scoring

    split = splits.temporal_split(panel, test_ratio)
    feats = fit.fit_features(fit.carried(split, decays), [GEO])
    coefs = cut_lineage(fit.fit_ols(feats, [GEO]))
    params = with_decays(coefs, decays)
    versions = next_versions(coefs, model_params)
    rows = scoring.model_versions(join_per_series(params, versions, GEO), "ols", F.col("model_version"))
    model_params.dropDuplicates().write.mode("overwrite").parquet(store)
    scoring.write_models(rows, store)
    reloaded = scoring.predict_stored(panel, panel.sparkSession.read.parquet(store))
    direct = _predicted(feats, coefs, [GEO]).select(GEO, "week", F.col("y_pred").alias("y_fit"))
    both = reloaded.join(direct, [GEO, "week"])
    diff = both.groupBy(GEO).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.max(F.abs(F.col("y_pred") - F.col("y_fit"))).alias("max_abs_diff"),
    )
    return versions.join(diff, GEO, "left")


def holdout_per_split(panel: DataFrame, decays: dict[str, float], test_ratio: float = 0.2) -> DataFrame:
    """Held-out predictions under two scoring conventions, side by side.

    ``y_pred`` scores the test weeks with the training fit, the training scales
    and carryover continued from the training weeks (the default everywhere in
    this library). ``y_pred_per_split`` scores them with the same coefficients
    but with carryover restarted at the first test week and every scale,
    revenue's included, recomputed from the test rows, so test revenue leaks
    into its own prediction. The gap between them measures that leak.
    """
    split = splits.temporal_split(panel, test_ratio)
    feats = fit.fit_features(fit.carried(split, decays), [GEO])
    coefs = cut_lineage(fit.fit_ols(feats, [GEO]))
    default = _predicted(feats, coefs, [GEO]).where(F.col("split") == "test").select(GEO, "week", "revenue", "y_pred")
    test = split.where(F.col("split") == "test")
    restarted = fit.carried(test, decays).withColumn("split", F.lit("train"))
    rescaled = fit.fit_features(restarted, [GEO])
    per_split = _predicted(rescaled, coefs, [GEO]).select(GEO, "week", F.col("y_pred").alias("y_pred_per_split"))
    return default.join(per_split, [GEO, "week"])
