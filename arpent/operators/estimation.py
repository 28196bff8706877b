"""Estimate a positive quantity, such as building height, from two predictors and a category.

Within each category the quantity is modelled as a power law of the two predictors, that is, a
log-log linear regression. The fit needs only means and covariances, so training is a single
aggregation regardless of the number of rows or categories. Log-scale estimates target the
median, which keeps the absolute error low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from arpent.functions.columns import is_finite
from arpent.plans.lookups import salted_lookup_join

# Shrink slopes as if this many extra rows showed no effect, to avoid overfitting small categories.
_PRIOR_ROWS = 10
# Clip predictors to this many standard deviations from the category mean.
_MAX_DEVIATIONS = 3.0


def estimate_by_category(
    table: DataFrame,
    label_col: str,
    is_training: Column,
    category_col: str,
    predictors: tuple[str, str],
) -> DataFrame:
    """Add an ``estimate`` of ``label_col`` to every row, and the category median as ``baseline``.

    The model is fitted on training rows only. A null or non-positive predictor is ignored for that row,
    and unseen categories fall back to the global median. Estimates are clipped to the training range.
    """
    log_cols = {
        name: when(is_finite(col(predictor)), log(predictor))
        for name, predictor in zip(("_u", "_v"), predictors)
    }
    features_df = table.withColumns(log_cols)
    training_df = features_df.where(is_training).withColumn("_y", log(label_col))
    global_stats = (
        table.where(is_training)
        .agg(F.min(label_col), percentile_approx(label_col, 0.5), F.max(label_col))
        .first()
    )
    minimum, median, maximum = (lit(value).cast("double") for value in global_stats)

    model_df = training_df.groupBy(category_col).agg(_fit(label_col).alias("_fit"))
    fit = col("_fit")
    baseline = coalesce(fit["median"], median)
    estimate = baseline * exp(coalesce(_predict_log_ratio(fit), lit(0.0)))
    output_cols = {
        "baseline": baseline,
        "estimate": least(greatest(estimate, minimum), maximum),
    }
    return (
        salted_lookup_join(features_df, model_df, [category_col], "left")
        .withColumns(output_cols)
        .drop("_fit", *log_cols)
    )


def compute_mean_absolute_errors(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the mean absolute errors of ``estimate`` and ``baseline`` against ``label_col``."""
    mae_cols = (
        avg(F.abs(col(name) - col(label_col))).alias(f"{name}_error")
        for name in ("estimate", "baseline")
    )
    return predictions.agg(count(label_col).alias("n_rows"), *mae_cols)


def _fit(label_col: str) -> Column:
    def compute_shrunk_correlation(a: str, b: str) -> Column:
        n_pairs = least(count(a), count(b))
        raw_correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        return coalesce(
            raw_correlation * n_pairs / (n_pairs + _PRIOR_ROWS), lit(0.0)
        ).alias(f"r{a}{b}")

    return struct(
        percentile_approx(label_col, 0.5).alias("median"),
        *(avg(name).alias(f"mean{name}") for name in ("_u", "_v")),
        *(stddev_pop(name).alias(f"spread{name}") for name in ("_u", "_v", "_y")),
        *(
            compute_shrunk_correlation(a, b)
            for a, b in (("_u", "_v"), ("_u", "_y"), ("_v", "_y"))
        ),
    )


def _predict_log_ratio(fit: Column) -> Column:
    """Predict the log ratio to the baseline from the available standardized predictors; null if there are none."""

    def standardize(name: str) -> Column:
        z = try_divide(col(name) - fit[f"mean{name}"], fit[f"spread{name}"])
        return signum(z) * least(F.abs(z), lit(_MAX_DEVIATIONS))

    u = standardize("_u")
    v = standardize("_v")
    r_uv = fit["r_u_v"]
    r_uy = fit["r_u_y"]
    r_vy = fit["r_v_y"]
    joint_prediction = when(
        F.abs(r_uv) < 0.99,
        ((r_uy - r_uv * r_vy) * u + (r_vy - r_uv * r_uy) * v) / (1 - r_uv * r_uv),
    )
    return coalesce(joint_prediction, r_uy * u, r_vy * v) * fit["spread_y"]
