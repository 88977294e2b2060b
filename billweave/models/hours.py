"""Imputation of missing hours in time entries."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnan, lit, try_divide, when

from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import finite_or_null, is_finite, sum_or_zero
from billweave.operators.joins import join_skewed
from billweave.sources.schemas import PROJECT_KEY
from billweave.sources.scratch import materialize


def impute_hours(time_entries: DataFrame) -> DataFrame:
    """Return known hours, expected hours per entry and the imputed total for each employee, project and client.

    The expected value is the mean of the known entries, shrunk towards the employee's mean, more so
    for small samples. The prior strength is estimated from the data (empirical Bayes). Employees
    with no known hours fall back to the project mean, then to the global mean.
    Negative and infinite hours are excluded rather than treated as missing.
    """
    hours = col("hours")
    is_known = is_finite(hours) & (hours >= 0)
    is_missing = hours.isNull() | isnan(hours)
    assignments = materialize(
        time_entries.filter(
            all_not_null("employee_name", *PROJECT_KEY) & (is_missing | is_known)
        )
        .groupBy("employee_name", *PROJECT_KEY)
        .agg(
            count_if(is_known).alias("known_count"),
            count_if(is_missing).alias("missing_count"),
            sum_or_zero(when(is_known, hours)).alias("known_hours"),
            sum_or_zero(when(is_known, hours * hours)).alias("squares"),
        )
    )
    count = col("known_count")
    total = col("known_hours")
    observed = assignments.filter(count > 0)
    mean = finite_or_null(F.sum(total) / F.sum(count))
    moments = _compute_anova_moments(observed)
    prior_strength = _estimate_prior_strength(moments)

    enriched = assignments
    for key, alias in [
        (["employee_name"], "employee_mean"),
        (PROJECT_KEY, "project_mean"),
    ]:
        enriched = join_skewed(
            enriched, observed.groupBy(*key).agg(mean.alias(alias)), key, "left"
        )
    prior = coalesce("employee_mean", "project_mean", lit(moments.mean or 0.0))
    expected = coalesce(
        finite_or_null(
            try_divide(total + prior_strength * prior, count + prior_strength)
        ),
        prior,
    )
    return enriched.select(
        *assignments.drop("squares").columns,
        expected.alias("expected_hours"),
        (total + col("missing_count") * expected).alias("completed_hours"),
    )


def _compute_anova_moments(observed: DataFrame) -> Row:
    """Compute the ANOVA sums of squares, with assignments nested within employees."""
    count = col("known_count").cast("double")
    total = col("known_hours")
    employee_stats = observed.groupBy("employee_name").agg(
        F.sum(count).alias("entries"),
        F.sum(total).alias("hours"),
        F.sum(col("squares") - total * total / count).alias("within"),
        F.sum(count - 1).alias("within_freedom"),
        (F.sum(total * total / count) - F.pow(F.sum(total), 2) / F.sum(count)).alias(
            "between"
        ),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(count) - F.sum(count * count) / F.sum(count)).alias("between_weight"),
    )
    sum_columns = employee_stats.drop("employee_name", "entries", "hours").columns
    mean = finite_or_null(F.sum("hours") / F.sum("entries")).alias("mean")
    return employee_stats.agg(
        mean, *[sum_or_zero(name).alias(name) for name in sum_columns]
    ).first()


def _estimate_prior_strength(moments: Row) -> float:
    """Estimate the prior's effective sample size: within-assignment over between-assignment variance."""
    within_variance = max(moments.within, 0.0) / max(moments.within_freedom, 1)
    between_variance = (
        moments.between - moments.between_freedom * within_variance
    ) / max(moments.between_weight, 1)
    return within_variance / between_variance if between_variance > 0 else math.inf
