"""Compare patients who had a procedure with matched controls.

Uses 1:1 propensity score matching (Rosenbaum and Rubin, 1983).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import BYPASS_PATTERN, REVISIT_DAYS
from wardline.models.covariates import (
    COVARIATES,
    count_patterns,
    fit_logistic,
    linear_predictor_sql,
    with_covariates,
)
from wardline.operators.cohorts import Procedure, flag_procedure
from wardline.operators.ordered_columns import position
from wardline.operators.survival import Z_95
from wardline.operators.time_joins import RangeSum, add_range_sums
from wardline.operators.timeline import Timeline
from wardline.sources.scratch import materialize

CONFOUNDERS = (*COVARIATES, "prior_use")
OUTCOMES = ("returned_30d", "visits_30d", "visits_365d")
# Maximum difference within a pair, in standard deviations of the propensity score's logit (Austin, 2011).
CALIPER = 0.2
BANDS_PER_CALIPER = 4


def study_patients(
    visits: DataFrame, pattern: str = BYPASS_PATTERN, seed: int = 0
) -> DataFrame:
    """Return one row per patient with a ``treated`` flag, confounders at the index visit and subsequent outcomes.

    The index visit is the first visit with the procedure for treated patients and a random visit
    otherwise. Patients whose index visit has a null day or confounder are excluded.
    """
    flagged = flag_procedure(with_covariates(visits), Procedure(pattern))
    sort_key = F.expr(
        f"(NOT proc_flag, day IS NULL, IF(proc_flag, day, 0), xxhash64({seed}, source, record_key))"
    )
    index_visit = F.min_by(
        F.struct("record_key", "day", F.col("proc_flag").alias("treated"), *COVARIATES),
        sort_key,
    )
    index_visits = (
        flagged.groupBy("visitlink")
        .agg(index_visit.alias("visit"))
        .select("visitlink", "visit.*")
        .dropna()
    )
    range_sums = {
        "prior_visits": RangeSum(F.lit(1), -365, 0, includes_end=False),
        "visits_30d": RangeSum(F.lit(1), 1, REVISIT_DAYS),
        "visits_365d": RangeSum(F.lit(1), 1, 365),
    }
    counted = add_range_sums(
        materialize(index_visits), visits.filter("day IS NOT NULL"), range_sums
    )
    return counted.withColumns(
        {
            "prior_use": F.log1p("prior_visits"),
            "returned_30d": F.expr("int(visits_30d > 0)"),
        }
    )


def match_patients(patients: DataFrame, seed: int = 0) -> DataFrame:
    """Return a ``patient`` struct and a ``control`` struct (null if unmatched) for each treated patient.

    Scores are bucketed into bands narrower than the caliper. Within each band, both groups are randomly
    ordered and joined on row number. This matches without replacement and avoids enumerating candidate pairs.
    """
    patients = materialize(patients)
    patterns = count_patterns(
        patients.withColumn("label", F.col("treated").cast("int")),
        [*CONFOUNDERS, "label"],
    )
    logit, band_width = "0D", 1.0
    if patterns.select("label").distinct().count() == 2:
        logit = linear_predictor_sql(fit_logistic(patterns, CONFOUNDERS))
        band_width = (
            CALIPER
            / BANDS_PER_CALIPER
            * patients.selectExpr(f"stddev({logit})").first()[0]
            or band_width
        )
    scored = patients.selectExpr(
        "*",
        f"1 / (1 + exp(-({logit}))) AS propensity",
        f"floor(({logit}) / {band_width!r}D) AS band",
        f"xxhash64({seed}, visitlink) AS lot",
    )
    ranked = (
        Timeline.of(scored, ["band", "treated"], ["lot", "visitlink"])
        .with_columns(turn=position())
        .rows
    )
    patient_struct = F.struct("visitlink", "propensity", *CONFOUNDERS, *OUTCOMES)
    treated = ranked.filter("treated").select(
        "band", "turn", patient_struct.alias("patient")
    )
    controls = ranked.filter("NOT treated").select(
        "band", "turn", patient_struct.alias("control")
    )
    return treated.join(controls, ["band", "turn"], "left").select("patient", "control")


def pair_outcomes(pairs: DataFrame) -> DataFrame:
    """Flatten each pair into one row with the IDs, scores and outcomes of the treated patient and the control."""
    columns = [
        column
        for name in ("visitlink", "propensity", *OUTCOMES)
        for column in (f"patient.{name} AS {name}", f"control.{name} AS control_{name}")
    ]
    return pairs.selectExpr(
        *columns, "patient.visits_30d - control.visits_30d AS extra_visits_30d"
    )


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute group means and the paired difference with a 95% confidence interval per confounder and outcome.

    A confounder is considered balanced when its absolute standardized difference is at most 0.1.
    """
    roles = dict.fromkeys(CONFOUNDERS, "confounder") | dict.fromkeys(
        OUTCOMES, "outcome"
    )
    measures = ", ".join(
        f"('{name}' AS measure, '{role}' AS role, double(patient.{name}) AS treated, double(control.{name}) AS control)"
        for name, role in roles.items()
    )
    margin = f"{Z_95}D * stddev(treated - control) / sqrt(count(*))"
    pooled_sd = "sqrt((variance(treated) + variance(control)) / 2)"
    agg_exprs = [
        "count(*) AS pairs",
        "avg(treated) AS treated_mean",
        "avg(control) AS control_mean",
        "avg(treated - control) AS difference",
        f"avg(treated - control) - {margin} AS ci_lower",
        f"avg(treated - control) + {margin} AS ci_upper",
        f"try_divide(avg(treated - control), {pooled_sd}) AS standardized_difference",
    ]
    matched = pairs.filter("control IS NOT NULL").selectExpr(
        f"inline(array({measures}))"
    )
    return matched.groupBy("measure", "role").agg(*[F.expr(expr) for expr in agg_exprs])
