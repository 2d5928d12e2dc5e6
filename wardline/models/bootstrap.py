"""Standard errors of revisit rates that account for correlation between a patient's visits."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 400


def bootstrap_revisit_rates(
    flagged_visits: DataFrame,
    group_col: str,
    n_resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each group's revisit rate and its standard error, estimated by resampling patients.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006), which gives every patient a Poisson(1)
    weight. The m patients in a group with the same visit and revisit counts share one Poisson(m)
    draw, so the cost of resampling does not grow with the number of patients.
    """

    @F.pandas_udf("array<bigint>")
    def draw_weights(counts: pd.Series, seeds: pd.Series) -> pd.Series:
        """Return the observed patient count, followed by the count drawn in each resample."""
        weights = [
            np.random.default_rng(row_seed).poisson(count, n_resamples)
            for count, row_seed in zip(counts, seeds)
        ]
        return pd.Series(map(np.append, counts, weights))

    patients = flagged_visits.groupBy("visitlink", group_col).agg(
        F.count("*").alias("visits"), F.sum("revisit_30day").alias("revisits")
    )
    pattern_counts = patients.groupBy(group_col, "visits", "revisits").count()
    row_seed = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), group_col, "visits", "revisits"), 1
    )
    rates = (
        pattern_counts.select(
            "*",
            F.posexplode(draw_weights("count", row_seed)).alias("resample", "drawn"),
        )
        .groupBy(group_col, "resample")
        .agg(
            F.expr("sum(drawn * visits) AS visits"),
            F.expr("try_divide(sum(drawn * revisits), sum(drawn * visits)) AS rate"),
        )
    )
    return rates.groupBy(group_col).agg(
        F.min_by("visits", "resample").alias("visits"),
        F.min_by("rate", "resample").alias("revisit_rate"),
        # Round so that floating-point noise from the partition merge order does not affect the result.
        F.expr("round(stddev(IF(resample > 0, rate, NULL)), 12) AS std_err"),
    )
