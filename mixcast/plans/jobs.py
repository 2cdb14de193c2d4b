"""Jobs over a directory of tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs with their
explicit schemas, and returns a DataFrame; some store stages on the way. The
current panel is rebuilt from the landed rows in each job, so every result
follows the latest restatements.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.operators import budget, calendar, describe, features, fit, history, metrics, posterior, quality, reallocation, roi, scoring, shared, splits, training
from mixcast.schema import CHANNELS
from mixcast.session import cut_lineage
from mixcast.sources import panel as panel_src
from mixcast.sources import versions
from mixcast.sources.dims import channel_config
from mixcast.sources.tables import read_table, table_path


def _landed(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "geo_weeks")


def _panel(spark: SparkSession, d: str) -> DataFrame:
    return panel_src.current_panel(_landed(spark, d))


def _config(spark: SparkSession, d: str) -> dict[str, dict]:
    return channel_config(read_table(spark, d, "channels"))


# ------------------------------------------------------------------ panel


def panel_current(spark: SparkSession, d: str) -> DataFrame:
    """The current panel: latest load per (geo_id, week), normalised."""
    return _panel(spark, d)


def panel_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Landed rows that break a row rule, with the rule."""
    return panel_src.quarantine(_landed(spark, d), read_table(spark, d, "markets"))


def restatement_log(spark: SparkSession, d: str) -> DataFrame:
    """First and last version of every restated (geo_id, week)."""
    return panel_src.restatements(_landed(spark, d))


MARKET_SELECTION = [" vald", "Celt", "XOLA"]


def market_filter(spark: SparkSession, d: str, names: list[str] | None = None) -> DataFrame:
    """Current panel of the named markets; case and spacing of names do not matter."""
    from mixcast.operators.describe import select_markets

    return select_markets(_panel(spark, d), MARKET_SELECTION if names is None else names)


def spend_long(spark: SparkSession, d: str) -> DataFrame:
    return features.spend_long(_panel(spark, d))


def temporal_split(spark: SparkSession, d: str) -> DataFrame:
    return splits.temporal_split(_panel(spark, d)).select("geo_id", "week", "split")


def walk_forward_folds(spark: SparkSession, d: str) -> DataFrame:
    return splits.walk_forward_folds(_panel(spark, d)).select("geo_id", "fold", "week", "split")


# --------------------------------------------------------------- features


def adstock_geometric(spark: SparkSession, d: str) -> DataFrame:
    return features.adstock_geometric(_panel(spark, d), _config(spark, d))


def adstock_normalized(spark: SparkSession, d: str) -> DataFrame:
    return features.adstock_normalized(_panel(spark, d), _config(spark, d))


def adstock_delayed(spark: SparkSession, d: str) -> DataFrame:
    return features.adstock_delayed(_panel(spark, d), _config(spark, d))


def adstock_by_channel(spark: SparkSession, d: str) -> DataFrame:
    return features.adstock_by_channel(_panel(spark, d), _config(spark, d))


def adstock_profile(spark: SparkSession, d: str) -> DataFrame:
    return features.adstock_profile(read_table(spark, d, "channels"), read_table(spark, d, "search_grid"))


def saturation_hill(spark: SparkSession, d: str) -> DataFrame:
    return features.saturation_hill(_panel(spark, d), _config(spark, d))


def saturation_hill_auto(spark: SparkSession, d: str) -> DataFrame:
    return features.saturation_hill_auto(_panel(spark, d), _config(spark, d))


def saturation_logistic(spark: SparkSession, d: str) -> DataFrame:
    return features.saturation_logistic(_panel(spark, d), _config(spark, d))


def saturation_by_channel(spark: SparkSession, d: str) -> DataFrame:
    return features.saturation_by_channel(_panel(spark, d), _config(spark, d))


def hill_marginal(spark: SparkSession, d: str) -> DataFrame:
    return features.hill_marginal(_panel(spark, d), _config(spark, d))


def response_curve(spark: SparkSession, d: str) -> DataFrame:
    return features.response_curve(_panel(spark, d))


def normalize_scalers(spark: SparkSession, d: str) -> DataFrame:
    return features.normalize_scalers(_panel(spark, d))


def feature_table(spark: SparkSession, d: str) -> DataFrame:
    return features.feature_table(_panel(spark, d), _config(spark, d))


def seasonality_index(spark: SparkSession, d: str) -> DataFrame:
    return calendar.seasonality_index(read_table(spark, d, "markets"))


def calendar_spine(spark: SparkSession, d: str) -> DataFrame:
    return calendar.calendar_spine(read_table(spark, d, "markets"))


def design_matrix(spark: SparkSession, d: str) -> DataFrame:
    return features.design_matrix(_panel(spark, d), _config(spark, d))


# ------------------------------------------------------------------ models


def training_features(panel: DataFrame, config: dict[str, dict], test_ratio: float = 0.2) -> DataFrame:
    """Split, carry over with the channels' decays, and scale on the train rows."""
    split = splits.temporal_split(panel, test_ratio)
    rows = fit.carried(split, {ch: config[ch]["decay"] for ch in CHANNELS})
    return fit.fit_features(rows, ["geo_id"])


def fit_ols(spark: SparkSession, d: str) -> DataFrame:
    """Least-squares coefficients and scales per geo from its training weeks."""
    feats = training_features(_panel(spark, d), _config(spark, d))
    return fit.fit_ols(feats, ["geo_id"])


def fit_ols_unclamped(spark: SparkSession, d: str) -> DataFrame:
    """Least-squares coefficients per geo as fitted, negative base and media effects kept."""
    feats = training_features(_panel(spark, d), _config(spark, d))
    return fit.fit_ols(feats, ["geo_id"], clamp=False)


def model_store_latest(spark: SparkSession, d: str) -> DataFrame:
    return scoring.latest_models(read_table(spark, d, "model_params"))


def predict_stored(spark: SparkSession, d: str) -> DataFrame:
    return scoring.predict_stored(_panel(spark, d), read_table(spark, d, "model_params"))


def contributions(spark: SparkSession, d: str) -> DataFrame:
    return scoring.contributions(_panel(spark, d), read_table(spark, d, "model_params"))


def contribution_residual(spark: SparkSession, d: str) -> DataFrame:
    return scoring.contribution_residual(_panel(spark, d), read_table(spark, d, "model_params"))


def revenue_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Weekly revenue per geo over the coming year if last year's spending is repeated."""
    return scoring.forecast(_panel(spark, d), read_table(spark, d, "model_params"))


def model_aging(spark: SparkSession, d: str) -> DataFrame:
    """Accuracy of every stored model version as it ages, to decide how often to retrain."""
    return history.model_aging(_panel(spark, d), read_table(spark, d, "model_params"))


def revenue_change_drivers(spark: SparkSession, d: str) -> DataFrame:
    """What drove each market's revenue change against the year before."""
    return history.revenue_change(_panel(spark, d), read_table(spark, d, "model_params"))


def coef_to_currency(spark: SparkSession, d: str) -> DataFrame:
    return scoring.coef_to_currency(read_table(spark, d, "model_params"))


# --------------------------------------------------------------------- ROI


def _scored(spark: SparkSession, d: str) -> DataFrame:
    models = scoring.stored_models(read_table(spark, d, "model_params"))
    return scoring.scored_panel(_panel(spark, d), models)


def _roi_totals(spark: SparkSession, d: str) -> DataFrame:
    return roi.channel_totals(_scored(spark, d), ["geo_id"])


def _channel_roi(spark: SparkSession, d: str) -> DataFrame:
    return roi.channel_roi(_roi_totals(spark, d), ["geo_id"])


def channel_roi(spark: SparkSession, d: str) -> DataFrame:
    """Return on spend of each channel of each geo under its stored model."""
    return _channel_roi(spark, d)


def channel_summary(spark: SparkSession, d: str) -> DataFrame:
    return roi.channel_summary(_roi_totals(spark, d))


def contribution_mix(spark: SparkSession, d: str) -> DataFrame:
    return roi.contribution_mix(contributions(spark, d))


def marginal_roi(spark: SparkSession, d: str) -> DataFrame:
    return roi.marginal_roi(_scored(spark, d))


def marginal_roi_lookup(spark: SparkSession, d: str) -> DataFrame:
    models = scoring.stored_models(read_table(spark, d, "model_params"))
    return roi.marginal_roi_lookup(_panel(spark, d), models)


def roi_all_geos(spark: SparkSession, d: str) -> DataFrame:
    """Every geo's channel ROI with its market and the channel's rank within the geo."""
    return roi.roi_all_geos(_roi_totals(spark, d))


def roi_by_market(spark: SparkSession, d: str) -> DataFrame:
    return roi.roi_by_market(_roi_totals(spark, d))


def roi_by_channel(spark: SparkSession, d: str) -> DataFrame:
    return roi.roi_by_channel(_channel_roi(spark, d))


def roi_matrix(spark: SparkSession, d: str) -> DataFrame:
    return roi.roi_matrix(roi_by_market(spark, d))


def roi_tiers(spark: SparkSession, d: str) -> DataFrame:
    return roi.roi_tiers(_channel_roi(spark, d))


# ----------------------------------------------------------------- accuracy


def _metrics(spark: SparkSession, d: str) -> DataFrame:
    return metrics.rounded(metrics.accuracy(predict_stored(spark, d), ["geo_id"]), ["geo_id"])


def metrics_by_geo(spark: SparkSession, d: str) -> DataFrame:
    """Accuracy of every geo's stored model on its weeks."""
    return _metrics(spark, d)


def metric_targets(spark: SparkSession, d: str) -> DataFrame:
    return metrics.metric_targets(_metrics(spark, d))


def residual_profile(spark: SparkSession, d: str) -> DataFrame:
    return metrics.residual_profile(predict_stored(spark, d))


def geo_consistency(spark: SparkSession, d: str) -> DataFrame:
    """Accuracy of each geo against its market's other geos; the panel is scored once for all parts."""
    scored = _scored(spark, d).withColumn("y_pred", scoring.linear_predictor() * F.col("scale_revenue"))
    needed = ["geo_id", "week", "market", "revenue", "y_pred", "scale_revenue"]
    needed += [f"{part}{ch}{end}" for ch in CHANNELS for part, end in (("beta_", ""), ("h_", ""), ("", "_spend"))]
    stored = cut_lineage(scored.select(needed))
    geo_market = stored.groupBy("geo_id").agg(F.max("market").alias("market"))
    accuracy = metrics.rounded(metrics.accuracy(stored, ["geo_id"]), ["geo_id"])
    return metrics.geo_consistency(accuracy, geo_market, roi.channel_roi(roi.channel_totals(stored, ["geo_id"]), ["geo_id"]))


# ------------------------------------------------------------------ quality


def dq_required_columns(spark: SparkSession, d: str) -> DataFrame:
    """Checks the columns that the stored table has, not those that readers expect."""
    return quality.required_columns(spark, spark.read.parquet(table_path(d, "geo_weeks")).schema)


def dq_date_parsable(spark: SparkSession, d: str) -> DataFrame:
    return quality.date_parsable(_landed(spark, d))


def dq_counts_by_market(spark: SparkSession, d: str) -> DataFrame:
    return quality.counts_by_market(_panel(spark, d))


def dq_row_counts(spark: SparkSession, d: str) -> DataFrame:
    """The landed table's rows, markets and weeks per market against a full panel's."""
    return quality.row_counts(_landed(spark, d), read_table(spark, d, "markets"))


def dq_null_counts(spark: SparkSession, d: str) -> DataFrame:
    return quality.null_counts(_landed(spark, d))


def dq_value_rules(spark: SparkSession, d: str) -> DataFrame:
    return quality.value_rules(_panel(spark, d))


def dq_unique_key(spark: SparkSession, d: str) -> DataFrame:
    return quality.unique_key(_landed(spark, d))


def dq_expected_markets(spark: SparkSession, d: str) -> DataFrame:
    return quality.expected_markets(_landed(spark, d), read_table(spark, d, "markets"))


def dq_revenue_covers_spend(spark: SparkSession, d: str) -> DataFrame:
    return quality.revenue_covers_spend(_panel(spark, d))


def dq_revenue_varies(spark: SparkSession, d: str) -> DataFrame:
    return quality.revenue_varies(_panel(spark, d))


def dq_spend_correlation(spark: SparkSession, d: str) -> DataFrame:
    out = quality.spend_correlation(_panel(spark, d), ["market"])
    return out.withColumn("passed", F.coalesce(F.col("correlation") > 0, F.lit(False)))


def dq_dominant_channel(spark: SparkSession, d: str) -> DataFrame:
    return quality.dominant_channel(_panel(spark, d))


def dq_consecutive_weeks(spark: SparkSession, d: str) -> DataFrame:
    return quality.consecutive_weeks(_panel(spark, d))


def dq_market_dispersion(spark: SparkSession, d: str) -> DataFrame:
    return quality.market_dispersion(_panel(spark, d))


def dq_report(spark: SparkSession, d: str) -> DataFrame:
    """All quality checks as one report; ``quality.gate`` stops on an error row."""
    landed = _landed(spark, d)
    panel = cut_lineage(panel_src.current_panel(landed))
    return quality.quality_report(spark, landed, panel, read_table(spark, d, "markets"))


# --------------------------------------------------------------- describe


def market_list(spark: SparkSession, d: str) -> DataFrame:
    return describe.market_list(_panel(spark, d))


def dataset_info(spark: SparkSession, d: str) -> DataFrame:
    return describe.dataset_info(_panel(spark, d))


def describe_panel(spark: SparkSession, d: str) -> DataFrame:
    return describe.describe_panel(_panel(spark, d))


def describe_panel_approx(spark: SparkSession, d: str) -> DataFrame:
    return describe.describe_panel_approx(_panel(spark, d))


def market_kpis(spark: SparkSession, d: str) -> DataFrame:
    return describe.market_kpis(_panel(spark, d))


def spend_mix(spark: SparkSession, d: str) -> DataFrame:
    return describe.spend_mix(_panel(spark, d))


def spend_revenue_correlation(spark: SparkSession, d: str) -> DataFrame:
    return quality.spend_correlation(_panel(spark, d), ["geo_id"])


def market_ranking(spark: SparkSession, d: str) -> DataFrame:
    return describe.market_ranking(market_kpis(spark, d), read_table(spark, d, "markets"))


def spend_intensity(spark: SparkSession, d: str) -> DataFrame:
    return describe.spend_intensity(_panel(spark, d))


# ------------------------------------------------------------------ budgets


def budget_request_intake(spark: SparkSession, d: str) -> DataFrame:
    checked = budget.intake(read_table(spark, d, "budget_requests"), read_table(spark, d, "markets"))
    return checked.select("request_id", "market", "geo_id", "total_budget", "status")


def _accepted(spark: SparkSession, d: str) -> DataFrame:
    checked = budget.intake(read_table(spark, d, "budget_requests"), read_table(spark, d, "markets"))
    return checked.where(F.col("status") == "accepted")


def _request_roi(spark: SparkSession, d: str, accepted: DataFrame) -> DataFrame:
    totals = cut_lineage(_roi_totals(spark, d))
    return budget.request_roi(accepted, roi.channel_roi(totals, ["geo_id"]), roi.roi_by_market(totals))


def budget_proportional(spark: SparkSession, d: str) -> DataFrame:
    accepted = _accepted(spark, d)
    return budget.proportional(_request_roi(spark, d, accepted))


def _floors(spark: SparkSession, d: str) -> dict[str, float]:
    return {ch: cfg["floor_share"] for ch, cfg in _config(spark, d).items()}


def budget_with_floors(spark: SparkSession, d: str) -> DataFrame:
    accepted = _accepted(spark, d)
    alloc = budget.with_floors(accepted, _request_roi(spark, d, accepted), _floors(spark, d))
    return alloc.drop("total_budget")


def budget_uplift(spark: SparkSession, d: str) -> DataFrame:
    accepted = _accepted(spark, d)
    alloc = budget.with_floors(accepted, _request_roi(spark, d, accepted), _floors(spark, d))
    return budget.uplift(alloc, accepted, _panel(spark, d))


def budget_optimum(spark: SparkSession, d: str) -> DataFrame:
    """The channel split of each accepted request that earns most under the stored models."""
    models = scoring.stored_models(read_table(spark, d, "model_params"))
    return budget.optimum(_accepted(spark, d), _panel(spark, d), models)


def budget_across_geos(spark: SparkSession, d: str) -> DataFrame:
    """The whole weekly budget moved between geos and channels so that it earns most under the stored models."""
    models = scoring.stored_models(read_table(spark, d, "model_params"))
    return reallocation.reallocate(_panel(spark, d), models)


# ---------------------------------------------------------------- posterior


def _draws(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "posterior_draws")


def rhat(spark: SparkSession, d: str) -> DataFrame:
    return posterior.rhat(_draws(spark, d))


def ess_bulk(spark: SparkSession, d: str) -> DataFrame:
    return posterior.ess_bulk(_draws(spark, d))


def posterior_summary(spark: SparkSession, d: str) -> DataFrame:
    draws = _draws(spark, d)
    return posterior.posterior_summary(draws, posterior.rhat(draws), posterior.ess_bulk(draws))


def divergences(spark: SparkSession, d: str) -> DataFrame:
    return posterior.divergences(read_table(spark, d, "draw_stats"))


def convergence_report(spark: SparkSession, d: str) -> DataFrame:
    draws = _draws(spark, d)
    return posterior.convergence_report(
        draws.select("geo_id").distinct(),
        posterior.rhat(draws),
        posterior.ess_bulk(draws),
        posterior.divergences(read_table(spark, d, "draw_stats")),
    )


def posterior_histogram(spark: SparkSession, d: str) -> DataFrame:
    return posterior.posterior_histogram(_draws(spark, d))


def posterior_import(spark: SparkSession, d: str) -> DataFrame:
    return posterior.import_report(_draws(spark, d), read_table(spark, d, "draw_stats"))


def ppc_coverage(spark: SparkSession, d: str) -> DataFrame:
    return posterior.ppc_coverage(read_table(spark, d, "ppc_samples"), _panel(spark, d))


def ppc_pvalues(spark: SparkSession, d: str) -> DataFrame:
    return posterior.ppc_pvalues(read_table(spark, d, "ppc_samples"), _panel(spark, d))


def roi_interval(spark: SparkSession, d: str) -> DataFrame:
    models = scoring.stored_models(read_table(spark, d, "model_params"))
    return posterior.roi_interval(_draws(spark, d), _panel(spark, d), models)


# ---------------------------------------------------------------- training


def _decays(spark: SparkSession, d: str) -> dict[str, float]:
    return {ch: cfg["decay"] for ch, cfg in _config(spark, d).items()}


def train_all_geos(spark: SparkSession, d: str) -> DataFrame:
    """Fit and test one model per geo; failing geos are reported, not fatal."""
    return training.train_report(_panel(spark, d), _decays(spark, d))


def train_all_geos_bayes(spark: SparkSession, d: str) -> DataFrame:
    """As train_all_geos with the Bayesian fit's posterior means (2 chains x (300 + 300))."""
    from mixcast.operators import bayes

    return training.train_report(_panel(spark, d), _decays(spark, d), fitter=bayes.posterior_mean_fit)


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per market and overall: ok and failed geos, mean accuracy, geos on target, best geo."""
    return training.run_summary(train_all_geos(spark, d))


def walk_forward_backtest(spark: SparkSession, d: str) -> DataFrame:
    return training.backtest(_panel(spark, d), _decays(spark, d))


def predict_holdout_per_split(spark: SparkSession, d: str) -> DataFrame:
    """Test-week predictions with training scales beside those with scales recomputed on the test rows."""
    return training.holdout_per_split(_panel(spark, d), _decays(spark, d))


def backtest_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per geo: mean and spread of the walk-forward fold metrics."""
    return training.backtest_summary(walk_forward_backtest(spark, d))


def model_store_roundtrip(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    """Fit, store as each geo's next model version, reload and score; report the difference."""
    import uuid

    from mixcast.session import scratch_path

    target = store or scratch_path(spark, f"model-store-{uuid.uuid4().hex}")
    return training.store_roundtrip(_panel(spark, d), read_table(spark, d, "model_params"), _decays(spark, d), target)


def weekly_retrain(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Check, refit and publish every geo's model; return the run's report.

    Models and report are published in ``out_dir``, by default a fresh folder
    under the session's checkpoint folder. Later runs into the same folder
    continue from the versions it holds.
    """
    import uuid

    from mixcast.session import scratch_path

    quality.require_columns(spark.read.parquet(table_path(d, "geo_weeks")).schema)
    target = out_dir or scratch_path(spark, f"retrain-{uuid.uuid4().hex}")
    return training.retrain(_panel(spark, d), _decays(spark, d), read_table(spark, d, "model_params"), target)


def fit_market_shared(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Held-out error of one model per market, with shared effects, beside each geo's own fit.

    The shared models are published in ``out_dir``, by default a fresh folder
    under the session's checkpoint folder.
    """
    import uuid

    from mixcast.session import scratch_path

    target = out_dir or scratch_path(spark, f"shared-{uuid.uuid4().hex}")
    return shared.compare(_panel(spark, d), _decays(spark, d), target)


def grid_search(spark: SparkSession, d: str) -> DataFrame:
    return training.grid_search(_panel(spark, d), read_table(spark, d, "search_grid"))


def tune_report(spark: SparkSession, d: str) -> DataFrame:
    """All candidates' accuracy per geo with their settings and the geo's three best."""
    grid = read_table(spark, d, "search_grid")
    return training.tuning_report(training.grid_search(_panel(spark, d), grid, places=3), grid)


def tune_all_geos(spark: SparkSession, d: str) -> DataFrame:
    panel = _panel(spark, d)
    fast = read_table(spark, d, "search_grid").where("fast")
    return training.tune(panel, training.grid_search(panel, fast))


# ---------------------------------------------------------------- streaming


def panel_upsert_stream(spark: SparkSession, d: str) -> DataFrame:
    """Merge the landed rows as a stream into a fresh panel store; return the merged panel."""
    import uuid

    from mixcast.session import scratch_path
    from mixcast.streaming import upsert

    work = scratch_path(spark, f"panel-upsert-{uuid.uuid4().hex}")
    # A pattern that fits only the table itself: the stream then reads a single file and a folder of parts alike.
    return upsert.run_to_end(spark, os.path.join(d, "geo_weeks.parque[t]"), work)


def fit_bayes(spark: SparkSession, d: str) -> DataFrame:
    """Posterior draws per geo from its training weeks (4 chains x 250 draws after 250 tuning)."""
    from mixcast.operators import bayes

    return bayes.fit_bayes(training.train_stats(_panel(spark, d), _decays(spark, d)))


def fit_bayes_diagnostics(spark: SparkSession, d: str) -> DataFrame:
    """Posterior summary and convergence of every geo's own Bayesian fit (4 chains x 1000 draws)."""
    from mixcast.operators import bayes

    return bayes.fit_diagnostics(training.train_stats(_panel(spark, d), _decays(spark, d)))


def posterior_predictive(spark: SparkSession, d: str) -> DataFrame:
    """Replicated weekly revenue per geo, draw and week from the imported draws."""
    from mixcast.operators import predictive

    models = scoring.stored_models(read_table(spark, d, "model_params"))
    return predictive.replicates(_draws(spark, d), _panel(spark, d), models)


def loo(spark: SparkSession, d: str) -> DataFrame:
    """PSIS leave-one-out accuracy per geo from the imported draws."""
    from mixcast.operators import predictive

    models = scoring.stored_models(read_table(spark, d, "model_params"))
    return predictive.loo(_draws(spark, d), _panel(spark, d), models)


def validation_report(spark: SparkSession, d: str) -> DataFrame:
    """Per geo: stored-model accuracy, posterior convergence, predictive coverage, summary."""
    draws = _draws(spark, d)
    conv = posterior.convergence_report(
        draws.select("geo_id").distinct(),
        posterior.rhat(draws),
        posterior.ess_bulk(draws),
        posterior.divergences(read_table(spark, d, "draw_stats")),
    )
    acc = _metrics(spark, d)
    cover = posterior.ppc_coverage(read_table(spark, d, "ppc_samples"), _panel(spark, d))
    geos = acc.select("geo_id").unionByName(draws.select("geo_id")).distinct()
    return posterior.validation_report(geos, acc, conv, cover)


def precompute_results(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Fit every geo once, store the dashboard tables, and return one row per geo read back from them.

    The tables (coefficients, metrics, roi, contributions, test_predictions,
    split_rows) go to ``out_dir``, by default a fresh folder under the
    session's checkpoint folder. The returned rows come from the stored
    tables, so they show what a dashboard would load.
    """
    import uuid

    from mixcast.session import scratch_path

    target = out_dir or scratch_path(spark, f"precompute-{uuid.uuid4().hex}")
    bundle = training.fitted_bundle(_panel(spark, d), _decays(spark, d))
    versions.publish(bundle, target)
    return training.stored_bundle_summary(spark, target)
