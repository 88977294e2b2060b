"""Billing forecasts and churn risk for each active client after a cutoff date.

Both models use the same point-in-time client snapshots, taken at the cutoff and at earlier quarters:
features from the trailing twelve months, and the subsequent outcome. They are trained only on earlier
snapshots whose outcome was known by the cutoff. The post-cutoff outcome is returned for evaluation only.
"""

import logging
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    signum,
    try_divide,
    when,
)

from billweave.functions.dates import month_index
from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import (
    finite_or_null,
    is_positive,
    zero_if_null,
    sum_or_zero,
)
from billweave.operators.joins import union_all
from billweave.operators.ordered import exact_median
from billweave.sources.scratch import materialize

FORECAST_CUTOFF = date(2024, 10, 1)
CHURN_CUTOFF = date(2024, 7, 1)

DAYS_PER_QUARTER = 91.3
DAYS_PER_YEAR = 365

# For a client that started within the year, the invoice rate is measured from shortly before its first invoice.
LEAD_IN_DAYS = 15
MIN_ACTIVE_DAYS = 45

REGULARISATION = 1e-3

logger = logging.getLogger(__name__)


def forecast_billing(
    invoices: DataFrame, expenses: DataFrame, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return each active client's trailing-year billing, and its actual and forecast billing for the next quarter.

    The forecast is the invoice count predicted by a linear model, times the client's typical invoice
    amount, times a seasonal factor: the median ratio of actual to typical amounts in the same quarter
    a year earlier. The typical amount is a geometric mean, so both it and the seasonal factor are
    robust to outliers such as a missing decimal point.
    """
    snapshots = materialize(
        _build_snapshots(invoices, expenses, cutoff, horizon_months=3)
    )
    train_df = snapshots.filter(col("months_back") > 0)
    baseline = col("pace") * _billing_activity_score()
    features = [
        baseline,
        baseline * _momentum("invoices"),
        baseline * _momentum("expenses"),
        col("recent_invoices"),
    ]

    amount_ratio = try_divide(
        "later_billed", col("later_invoices") * col("usual_amount")
    )
    seasonality = exact_median(
        train_df.filter(col("months_back") == 12), [], finite_or_null(amount_ratio)
    ).first()["median"]
    # The variance of a count grows with its mean, so down-weight high-volume clients.
    weighted = train_df.withColumn("weight", 1 / (col("pace") + 1))
    predicted_count = _fit_glm(weighted, features, col("later_invoices"), "gaussian")
    forecast = (
        (baseline if predicted_count is None else predicted_count)
        * col("usual_amount")
        * (seasonality or 1.0)
    )
    return snapshots.filter(col("months_back") == 0).select(
        "customer_name",
        col("billed").alias("trailing_billed"),
        col("later_billed").alias("actual_billed"),
        greatest(finite_or_null(forecast), lit(0.0)).alias("forecast"),
    )


def churn_risk(
    invoices: DataFrame, expenses: DataFrame, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Return each active client's churn ``risk`` and actual outcome.

    Churn means no invoices in the six months after the cutoff. A logistic regression uses how overdue
    the next invoice is relative to the client's invoice rate, and whether invoices and business
    development expenses have been declining.
    """
    snapshots = materialize(
        _build_snapshots(invoices, expenses, cutoff, horizon_months=6)
    )
    train_df = snapshots.filter(col("months_back") > 0)
    churned = col("later_invoices") == 0
    features = [
        log1p("idle_days"),
        log1p("overdue_invoices"),
        log("invoices"),
        log(_momentum("invoices")),
        log(_momentum("expenses")),
        signum("expenses"),
    ]
    log_odds = _fit_glm(
        train_df.withColumn("weight", lit(1.0)), features, churned, "binomial"
    )
    risk = (
        1 - _billing_activity_score() if log_odds is None else 1 / (1 + exp(-log_odds))
    )
    return snapshots.filter(col("months_back") == 0).select(
        "customer_name", "idle_days", churned.alias("churned"), risk.alias("risk")
    )


def _build_snapshots(
    invoices: DataFrame, expenses: DataFrame, cutoff: date, horizon_months: int
) -> DataFrame:
    """Build one row per client and snapshot date (``months_back`` from the cutoff) with an invoice in the prior year."""
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}")
    log_amount = when(is_positive("amount"), log("amount"))
    month = month_index(coalesce("invoice_date", "expense_date")) - month_index(
        lit(cutoff)
    )
    monthly_totals = (
        union_all([invoices, expenses.drop("amount")])
        .filter(all_not_null("customer_name"))
        .groupBy("customer_name", month.alias("month"))
        .agg(
            count("invoice_date").alias("invoices"),
            count("expense_date").alias("expenses"),
            F.sum(finite_or_null("amount")).alias("billed"),
            F.sum(log_amount).alias("log_sum"),
            count(log_amount).alias("log_count"),
            F.min("invoice_date").alias("first_day"),
            F.max("invoice_date").alias("last_day"),
        )
    )

    # Each month contributes to snapshots taken up to a year after it, or up to the horizon before it.
    snapshot_offsets = sequence(-12 - col("month"), horizon_months - 1 - col("month"))
    months_since_outcome = col("months_back") - horizon_months
    is_snapshot = (col("months_back") == 0) | (
        (months_since_outcome >= 0) & (months_since_outcome % 3 == 0)
    )
    offset = col("month") + col("months_back")
    snapshot_date = add_months(lit(cutoff), -col("months_back"))

    def trailing_value(name: str) -> Column:
        return when(offset < 0, col(name))

    def sum_months(name: str, start: int, end: int) -> Column:
        return sum_or_zero(when(offset.between(start, end), col(name)))

    days_active = least(
        greatest(col("age_days") + LEAD_IN_DAYS, lit(MIN_ACTIVE_DAYS)),
        lit(DAYS_PER_YEAR),
    )
    return (
        monthly_totals.withColumn("months_back", explode(snapshot_offsets))
        .filter(is_snapshot)
        .groupBy("customer_name", "months_back")
        .agg(
            *[
                sum_months(name, -12, -1).alias(name)
                for name in ("invoices", "expenses", "billed")
            ],
            *[
                sum_months(name, -3, -1).alias(f"recent_{name}")
                for name in ("invoices", "expenses")
            ],
            *[
                sum_months(name, 0, horizon_months).alias(f"later_{name}")
                for name in ("invoices", "billed")
            ],
            exp(
                try_divide(
                    sum_months("log_sum", -12, -1), sum_months("log_count", -12, -1)
                )
            ).alias("usual_amount"),
            datediff(snapshot_date, F.min(trailing_value("first_day"))).alias(
                "age_days"
            ),
            datediff(snapshot_date, F.max(trailing_value("last_day"))).alias(
                "idle_days"
            ),
        )
        .filter(col("invoices") > 0)
        .withColumn("usual_amount", zero_if_null("usual_amount"))
        .withColumn("pace", col("invoices") * DAYS_PER_QUARTER / days_active)
        .withColumn(
            "overdue_invoices", col("pace") * col("idle_days") / DAYS_PER_QUARTER
        )
    )


def _momentum(count_column: str) -> Column:
    """Return the smoothed ratio of the last quarter's count to the year's quarterly average, capped at 1."""
    return least(
        (col(f"recent_{count_column}") + 1) / (col(count_column) / 4 + 1), lit(1.0)
    )


def _billing_activity_score() -> Column:
    """Return a heuristic score from 0 to 1 that is lower for short histories and decays as expected invoices are missed."""
    history_weight = col("invoices") / (col("invoices") + 1)
    return history_weight * exp(-greatest(col("overdue_invoices") - 1, lit(0.0)) / 3)


def _fit_glm(
    train_df: DataFrame, features: list[Column], label: Column, family: str
) -> Column | None:
    """Fit a generalised linear model weighted by ``weight`` and return its linear predictor as a column.

    Return None if the label has fewer than two distinct values.
    """
    if train_df.agg(count_distinct(label)).first()[0] < 2:
        logger.warning(
            "The history shows no two different outcomes, so a rule of thumb stands in for the model"
        )
        return None
    feature_columns = {f"feature_{i}": feature for i, feature in enumerate(features)}
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    assembled = assembler.transform(
        train_df.withColumns({**feature_columns, "label": label.cast("double")})
    )
    model = GeneralizedLinearRegression(
        family=family,
        fitIntercept=family == "binomial",
        weightCol="weight",
        regParam=REGULARISATION,
        tol=1e-4,
    ).fit(assembled)
    return sum(
        (float(w) * feature for w, feature in zip(model.coefficients, features)),
        lit(model.intercept),
    )
