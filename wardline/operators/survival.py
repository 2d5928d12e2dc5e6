"""Time-to-event estimates. Input is first aggregated to one row per distinct time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.ordered_columns import overall, running_product, running_sum
from wardline.operators.timeline import Timeline

# The 97.5% quantile of the standard normal distribution.
Z_95 = 1.959963984540054


def _with_risk_sets(
    counts: DataFrame, strata: Sequence[str], count_columns: Sequence[str]
) -> Timeline:
    """Add ``<name>_risk`` for each count column: its sum over the current and all later times."""
    timeline = Timeline.of_result(counts, strata, ["time"]).with_columns(
        **{f"{name}_all": overall(F.sum, name) for name in count_columns},
        **{f"{name}_so_far": running_sum(name) for name in count_columns},
    )
    at_risk = {
        f"{name}_risk": F.expr(f"{name}_all - {name}_so_far + {name}")
        for name in count_columns
    }
    return timeline.transform(lambda df: df.withColumns(at_risk))


def kaplan_meier(
    rows: DataFrame,
    time: str = "days_between",
    event: str = "revisit_30day",
    strata: Sequence[str] = (),
) -> DataFrame:
    """Estimate the survival curve (Kaplan and Meier, 1958) per stratum, ignoring rows with a null time.

    ``std_err`` uses Greenwood's formula, and the 95% confidence interval is symmetric on the log
    scale. Both are null once the curve reaches 0.
    """
    counts = (
        rows.filter(F.isnotnull(time))
        .groupBy(*strata, F.col(time).alias("time"))
        .agg(F.count("*").alias("n"), F.count_if(F.col(event) == 1).alias("n_event"))
    )
    curve = _with_risk_sets(counts, strata, ["n"]).with_columns(
        surv=running_product(F.expr("1 - n_event / n_risk")),
        greenwood=running_sum(F.expr("try_divide(n_event / n_risk, n_risk - n_event)")),
    )
    surv = F.col("surv")
    log_std_err = F.when(surv > 0, F.sqrt("greenwood"))
    return curve.rows.select(
        *strata,
        "time",
        "n_risk",
        "n_event",
        F.expr("n - n_event").alias("n_censor"),
        "surv",
        (surv * log_std_err).alias("std_err"),
        (surv * F.exp(-Z_95 * log_std_err)).alias("ci_lower"),
        F.when(surv > 0, F.least(surv * F.exp(Z_95 * log_std_err), F.lit(1.0))).alias(
            "ci_upper"
        ),
    )


def logrank_test(
    rows: DataFrame,
    is_exposed: Column,
    time: str = "days_between",
    event: str = "revisit_30day",
) -> DataFrame:
    """Return one row with the log-rank test (Mantel, 1966) comparing the exposed and unexposed groups."""
    is_event = F.col(event) == 1
    counts = (
        rows.filter(F.isnotnull(time))
        .withColumn("is_exposed", is_exposed)
        .groupBy(F.col(time).alias("time"))
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_exposed").alias("exposed"),
            F.count_if(is_event).alias("events"),
            F.count_if(is_event & F.col("is_exposed")).alias("exposed_events"),
        )
    )
    risk_df = _with_risk_sets(counts, [], ["n", "exposed"]).rows.withColumn(
        "share", F.expr("exposed_risk / n_risk")
    )
    terms = {
        "n_exposed": "exposed",
        "n_other": "n - exposed",
        "observed": "exposed_events",
        "expected": "events * share",
        "variance": "try_divide(events * share * (1 - share) * (n_risk - events), n_risk - 1)",
    }
    totals = risk_df.selectExpr(
        *[f"coalesce(sum({term}), 0) AS {name}" for name, term in terms.items()]
    )
    return totals.withColumn(
        "chi_square", F.expr("try_divide(pow(observed - expected, 2), variance)")
    )
