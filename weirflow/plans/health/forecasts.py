"""Models fitted to streaming progress reports to predict state growth, batch duration and alert risk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.operators.logistic import fit_probability
from weirflow.operators.running import (
    max_before,
    min_after,
    running_count,
    running_sum,
    with_running_aggregates,
)
from weirflow.plans.health import metrics
from weirflow.plans.health.metrics import AlertLimits

MIN_REPORTS = 10
REPORTS_PER_HOUR = 720
WARNING_HORIZON = 6

_RISK_REG_PARAM = 1e-4
_WEIGHT_DIGITS = 2


def _slope(y: Column | str, x: Column | str) -> Column:
    """Return the least-squares slope, or exactly 0 for constant ``y`` so floating-point error cannot imply a trend."""
    return F.when(F.min(y) == F.max(y), 0.0).otherwise(F.regr_slope(y, x))


def forecast_state_growth(
    reports: DataFrame, horizon: int = REPORTS_PER_HOUR
) -> DataFrame:
    """Fit a least-squares trend to each run's state size and extrapolate it ``horizon`` reports ahead."""
    state_sizes = reports.select("run_id", "log_id", "state_rows_total")
    numbered = with_running_aggregates(
        state_sizes, ["run_id"], ["log_id"], {"report_no": running_count()}
    )
    trends = numbered.groupBy("run_id").agg(
        F.count("*").alias("report_count"),
        _slope("state_rows_total", "report_no").alias("rows_per_report"),
        F.avg("state_rows_total").alias("mean_rows"),
    )
    slope = F.col("rows_per_report")
    fitted_last_rows = F.col("mean_rows") + slope * (F.col("report_count") - 1) / 2
    return trends.filter(F.col("report_count") >= MIN_REPORTS).select(
        "run_id",
        "report_count",
        slope,
        fitted_last_rows.alias("fitted_last_rows"),
        (fitted_last_rows + slope * horizon).alias("projected_rows"),
    )


def estimate_trigger_capacity(
    reports: DataFrame, thresholds: AlertLimits = AlertLimits()
) -> DataFrame:
    """Estimate each query's fixed batch overhead, time per row, and the batch size that would raise a latency alert."""
    duration = F.col("trigger_execution_ms")
    input_rows = F.col("input_rows")
    cost_models = (
        reports.filter(
            F.col("query_id").isNotNull() & (duration > 0) & (input_rows > 0)
        )
        .groupBy("query_id")
        .agg(
            F.count("*").alias("report_count"),
            F.regr_intercept(duration, input_rows).alias("overhead_ms"),
            _slope(duration, input_rows).alias("ms_per_row"),
            (F.min(input_rows) < F.max(input_rows)).alias("sizes_vary"),
        )
    )
    slope = F.col("ms_per_row")
    rows_at_alert = F.when(
        slope > 0, (thresholds.max_trigger_ms - F.col("overhead_ms")) / slope
    )
    valid_models = cost_models.filter(
        (F.col("report_count") >= MIN_REPORTS) & F.col("sizes_vary")
    ).drop("sizes_vary")
    return valid_models.withColumn("rows_at_alert", rows_at_alert)


def predict_alert_risk(
    reports: DataFrame,
    training_cutoff: datetime,
    horizon: int = WARNING_HORIZON,
    thresholds: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Predict the risk that a run raises an alert within the next ``horizon`` reports.

    Scores each non-alerting report logged at or after ``training_cutoff``; ``alert_soon`` is the actual outcome.
    To prevent data leakage, training features and labels use only data logged before the cutoff, and a report's
    features depend only on that report and earlier ones in its run. If no model can be fitted, the risk falls
    back to the larger of the streak and latency ratios to their thresholds.
    """
    is_training = F.col("logged_at") < training_cutoff
    history = _with_alert_window_stats(reports, is_training, thresholds)
    features = _warning_features(thresholds)

    def has_alert_within_horizon(next_alert_col: str) -> Column:
        return F.coalesce(
            F.col(next_alert_col) - F.col("report_no") <= horizon, F.lit(False)
        )

    non_alerting = history.filter(~_has_alert(thresholds)).withColumns(features)
    training_df = non_alerting.filter(is_training).withColumn(
        "label", has_alert_within_horizon("next_past_alert_no")
    )
    risk = fit_probability(
        training_df, list(features), "label", _RISK_REG_PARAM, _WEIGHT_DIGITS
    )
    if risk is None:
        risk = F.greatest("streak_share", "latency_share")
    alert_soon = has_alert_within_horizon("next_alert_no")
    return non_alerting.filter(~is_training).select(
        "log_id", "run_id", alert_soon.alias("alert_soon"), risk.alias("risk")
    )


def _has_alert(thresholds: AlertLimits) -> Column:
    return F.greatest(
        *metrics.breach_flags(metrics.streak_length(), thresholds).values()
    )


def _log_duration() -> Column:
    """Return log1p of the trigger duration as a decimal, so its running sum does not depend on partitioning."""
    return F.log1p(F.greatest("trigger_execution_ms", F.lit(0))).cast("decimal(8,6)")


def _with_alert_window_stats(
    reports: DataFrame, is_training: Column, thresholds: AlertLimits
) -> DataFrame:
    alert_no = F.when(_has_alert(thresholds), F.col("report_no"))
    window_aggregates = {
        "last_alert_no": max_before(alert_no),
        "next_alert_no": min_after(alert_no),
        "next_past_alert_no": min_after(F.when(is_training, alert_no)),
        "behind_reports": running_count(F.col("is_behind")),
        "log_duration_sum": running_sum(_log_duration()),
    }
    rate_columns = ["input_rows_per_second", "processed_rows_per_second"]
    projected = reports.select(
        "run_id",
        "log_id",
        "logged_at",
        "is_behind",
        "trigger_execution_ms",
        *rate_columns,
    )
    return with_running_aggregates(
        projected,
        ["run_id"],
        ["log_id"],
        *metrics.streak_window_passes(),
        window_aggregates,
    )


def _warning_features(thresholds: AlertLimits) -> dict[str, Column]:
    def log_rate(rate_col: str) -> Column:
        return F.log1p(F.abs(rate_col))

    log_load_ratio = log_rate("input_rows_per_second") - log_rate(
        "processed_rows_per_second"
    )
    report_no = F.col("report_no")
    return {
        "streak_share": metrics.streak_length() / thresholds.max_streak,
        "latency_share": F.greatest("trigger_execution_ms", F.lit(0))
        / thresholds.max_trigger_ms,
        "load": F.coalesce(F.tanh(log_load_ratio), F.lit(0.0)),
        "slowdown": (_log_duration() - F.col("log_duration_sum") / report_no).cast(
            "double"
        ),
        "behind_share": F.col("behind_reports") / report_no,
        "alert_recency": F.coalesce(
            1 / (report_no - F.col("last_alert_no")), F.lit(0.0)
        ),
    }
