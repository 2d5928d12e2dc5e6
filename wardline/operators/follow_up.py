"""Prior utilization and follow-up measures across care settings. All inputs are dated visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import (
    CLEAN_DAYS,
    DIABETES_PATTERN,
    EMERGENCY,
    INPATIENT,
    REVISIT_DAYS,
    TRANSFER_CODE,
)
from wardline.operators.cohorts import filter_to_cohort
from wardline.operators.ordered_columns import following, previous
from wardline.operators.revisits import flag_clean_period, flag_condition
from wardline.operators.time_joins import RangeSum, as_of_join, add_range_sums
from wardline.operators.visits import build_visit_timeline
from wardline.sources.scratch import materialize

ADMISSION_DAYS = 7
LOOK_BACK_DAYS = 365


def _source_indicator(source: str) -> Column:
    return (F.col("source") == source).cast("int")


def index_stays(stays: DataFrame) -> DataFrame:
    """Return stays eligible for readmission: valid length of stay and no recorded death or transfer."""
    return stays.filter(
        f"los >= 0 AND dispuniform IS DISTINCT FROM {TRANSFER_CODE} AND died IS DISTINCT FROM 1"
    )


def flag_readmissions(
    stays: DataFrame, same_hospital: bool = False, window_days: float = REVISIT_DAYS
) -> DataFrame:
    """Return index stays, flagged as ``readmitted`` if a stay starts 1 to ``window_days`` days after discharge."""
    join_keys = ["visitlink", "dshospid"] if same_hospital else ["visitlink"]
    discharge_day = F.expr("day + los")
    matched = as_of_join(
        index_stays(stays),
        stays.select(*join_keys, "day", "record_key"),
        join_keys,
        discharge_day + 1,
        "forward",
    )
    readmitted = F.coalesce(
        F.col("match.day") - discharge_day <= window_days, F.lit(False)
    )
    return matched.withColumn("readmitted", readmitted).drop("match")


def readmission_rates(stays: DataFrame, window_days: float = REVISIT_DAYS) -> DataFrame:
    """Compute any-hospital and same-hospital readmission counts and the overall rate per discharging hospital."""
    any_hospital_flags = flag_readmissions(stays, False, window_days).select(
        "dshospid", "readmitted"
    )
    same_hospital_flags = flag_readmissions(stays, True, window_days).selectExpr(
        "dshospid", "readmitted AS readmitted_here"
    )
    counts = (
        any_hospital_flags.unionByName(same_hospital_flags, allowMissingColumns=True)
        .groupBy("dshospid")
        .agg(
            F.count("readmitted").alias("index_stays"),
            F.count_if("readmitted").alias("readmitted"),
            F.count_if("readmitted_here").alias("readmitted_here"),
        )
    )
    return counts.withColumn("readmission_rate", F.expr("readmitted / index_stays"))


def next_admission(
    visits: DataFrame, stays: DataFrame, window_days: float = ADMISSION_DAYS
) -> DataFrame:
    """Match each visit to the patient's first stay starting 0 to ``window_days`` days later, if any."""
    admissions = stays.select("visitlink", "day", "record_key", "dshospid")
    matched = as_of_join(visits, admissions, ["visitlink"], F.col("day"), "forward")
    matched_in_window = matched.withColumn(
        "match", F.when(F.expr("match.day - day") <= window_days, F.col("match"))
    )
    return matched_in_window.selectExpr(
        "record_key",
        "visitlink",
        "match.record_key AS stay_key",
        "match.day - day AS days_to_admission",
        "match.dshospid = dshospid AS same_hospital",
    )


def discharges(stays: DataFrame) -> DataFrame:
    """Return stays that have a valid length of stay, with ``day`` set to the discharge day."""
    return stays.filter("los >= 0").selectExpr(
        "visitlink", "day + los AS day", "record_key", "dshospid"
    )


def visits_after_discharge(
    visits: DataFrame, discharge_records: DataFrame, window_days: float = REVISIT_DAYS
) -> DataFrame:
    """Return visits 1 to ``window_days`` days after a discharge, each matched to the latest such discharge."""
    matched = as_of_join(
        visits, discharge_records, ["visitlink"], F.col("day") - 1, "backward"
    ).selectExpr(
        "record_key",
        "visitlink",
        "match.record_key AS stay_key",
        "match.dshospid AS discharging_hospital",
        "day - match.day AS days_since_discharge",
    )
    return matched.filter(F.col("days_since_discharge") <= window_days)


def surgery_follow_ups(
    surgeries: DataFrame, visits: DataFrame, window_days: float = REVISIT_DAYS
) -> DataFrame:
    """Summarize emergency and inpatient visits 1 to ``window_days`` days after surgery, per procedure."""
    follow_up_counts = add_range_sums(
        surgeries,
        visits,
        {
            "emergency": RangeSum(_source_indicator(EMERGENCY), 1, window_days),
            "stays": RangeSum(_source_indicator(INPATIENT), 1, window_days),
        },
    )
    procedure_counts = follow_up_counts.groupBy("pr1").agg(
        F.count("*").alias("surgeries"),
        F.expr("count_if(emergency > 0)").alias("with_emergency"),
        F.expr("count_if(stays > 0)").alias("with_stay"),
        F.expr("count_if(emergency + stays > 0)").alias("with_any"),
        F.expr("sum(emergency + stays)").alias("follow_ups"),
    )
    return procedure_counts.withColumn("follow_up_rate", F.expr("with_any / surgeries"))


def prior_utilization(
    anchors: DataFrame, visits: DataFrame, look_back_days: float = LOOK_BACK_DAYS
) -> DataFrame:
    """Sum the patient's emergency visits, stays and inpatient days over the look-back window before each anchor day."""
    metrics = {
        "prior_emergency": _source_indicator(EMERGENCY),
        "prior_stays": _source_indicator(INPATIENT),
        "prior_stay_days": _source_indicator(INPATIENT) * F.greatest("los", F.lit(0.0)),
    }
    range_sums = {
        name: RangeSum(value, -look_back_days, 0, includes_end=False)
        for name, value in metrics.items()
    }
    return add_range_sums(anchors, visits, range_sums).select(
        "record_key", "visitlink", *range_sums
    )


def condition_outcomes(
    visits: DataFrame, pattern: str = DIABETES_PATTERN, clean_days: float = CLEAN_DAYS
) -> DataFrame:
    """Compute follow-up outcomes for each visit that matches the condition and follows a clean period.

    Returns the next visit's gap and care setting, and counts of subsequent visits within 30 days
    (any cause) and 180 days (same condition).
    """
    if clean_days <= 0:
        raise ValueError("A clean period must be longer than 0 days.")
    flagged = filter_to_cohort(flag_condition(visits, pattern), F.col("condition_flag"))
    timeline = build_visit_timeline(flagged).with_columns(
        prev_day=previous("day"),
        next_day=following("day"),
        next_source=following("source"),
    )
    index_visits = (
        flag_clean_period(
            timeline.rows.withColumn("days_between", F.expr("day - prev_day")),
            clean_days,
        )
        .filter("condition_flag AND clean_period")
        .selectExpr(
            "visitlink",
            "day",
            "source",
            "record_key",
            "next_day - day AS days_to_next",
            "next_source",
        )
    )
    range_sums = {
        "visits_30d": RangeSum(F.lit(1), 0, 30),
        "condition_visits_180d": RangeSum(F.col("condition_flag").cast("int"), 0, 180),
    }
    follow_up_counts = add_range_sums(
        materialize(index_visits), flagged, range_sums, count_copies=True
    )
    # Subtract the index visit itself. It is the first of its day, so all other visits in the range are later.
    return follow_up_counts.withColumns({name: F.col(name) - 1 for name in range_sums})
