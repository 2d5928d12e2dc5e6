"""Group each patient's dated visits into care episodes, hospital spells and follow-up periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import INPATIENT, REVISIT_DAYS, within_days
from wardline.operators.lookups import join_lookup
from wardline.operators.ordered_columns import (
    preceding_max,
    last_non_null,
    overall,
    previous,
    running_sum,
)
from wardline.operators.timeline import Timeline
from wardline.operators.visits import build_visit_timeline
from wardline.sources.scratch import materialize

PATIENT_DAY_KEY = ["visitlink", "day"]


def care_episodes(visits: DataFrame, gap_days: float = REVISIT_DAYS) -> DataFrame:
    """Sessionize deduplicated visits into one row per episode, with at most ``gap_days`` between consecutive visits."""
    numbered = (
        build_visit_timeline(visits)
        .with_columns(prev_day=previous("day"))
        .distinct()
        .with_columns(
            episode_no=running_sum(1 - within_days(F.expr("day - prev_day"), gap_days))
        )
    )
    return numbered.rows.groupBy("visitlink", F.col("episode_no").cast("int")).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("visits"),
        F.count_if(F.col("source") == INPATIENT).alias("stays"),
        F.count_distinct("dshospid").alias("hospitals"),
        F.sum(F.greatest("totchg", F.lit(0.0))).alias("total_charge"),
    )


def continuous_stays(stays: DataFrame) -> DataFrame:
    """Merge stays that overlap on at least one day, directly or transitively, into one row per hospital spell."""
    numbered = (
        build_visit_timeline(
            stays.withColumn("end_day", F.expr("day + greatest(los, 0)"))
        )
        .with_columns(covered_until=preceding_max("end_day"))
        .transform(
            lambda df: df.withColumn(
                "starts_spell", F.expr("covered_until IS NULL OR day > covered_until")
            )
        )
        .with_columns(spell_no=running_sum(F.col("starts_spell").cast("int")))
    )
    return numbered.rows.groupBy("visitlink", F.col("spell_no").cast("int")).agg(
        F.min("day").alias("start_day"),
        F.max("end_day").alias("end_day"),
        F.count("*").alias("stays"),
        F.count_distinct("dshospid").alias("hospitals"),
        F.min(F.expr("IF(starts_spell, record_key, NULL)")).alias("first_record_key"),
    )


def index_visit_windows(
    visits: DataFrame, period_days: float = REVISIT_DAYS
) -> DataFrame:
    """Select index visits with non-overlapping follow-up periods and count the distinct revisits in each.

    Each index visit depends on the previous one, so selection uses pointer doubling. Each patient-day
    points to the first visit day after its follow-up period. Starting from the first day, each iteration
    doubles the number of known index visits. Patients drop out once their pointer chain is exhausted.
    """
    if period_days < 0:
        raise ValueError("A follow-up period cannot be negative.")
    periods = materialize(_candidate_periods(visits, period_days))
    index_days = periods.filter("is_first").select(
        *PATIENT_DAY_KEY, F.lit(1).alias("index_no")
    )
    pointers = periods.filter("target IS NOT NULL").select(*PATIENT_DAY_KEY, "target")
    stride = 1
    while not pointers.isEmpty():
        next_days = index_days.join(pointers, PATIENT_DAY_KEY).select(
            "visitlink", "target", F.col("index_no") + stride
        )
        index_days = index_days.union(materialize(next_days.toDF(*index_days.columns)))
        next_pointers = pointers.toDF("visitlink", "target", "beyond")
        doubled = join_lookup(
            pointers, next_pointers, ["visitlink", "target"], ["day"], "inner"
        )
        pointers = materialize(doubled.selectExpr(*PATIENT_DAY_KEY, "beyond AS target"))
        stride = 2 * stride
    return index_days.join(periods, PATIENT_DAY_KEY).select(
        "visitlink", "index_no", "record_key", "day", "n_returns"
    )


def _candidate_periods(visits: DataFrame, period_days: float) -> DataFrame:
    """For each patient-day, count revisits in its follow-up period and find the first visit day after it (``target``).

    Uses a sweep line over visit days and period ends in reverse chronological order.
    """
    patient_days = visits.groupBy(PATIENT_DAY_KEY).agg(
        F.min("record_key").alias("record_key"),
        F.count_distinct("record_key").alias("visits"),
    )
    events = materialize(patient_days).withColumn(
        "is_day", F.explode(F.lit([False, True]))
    )
    events = events.withColumn(
        "latest_first",
        -F.col("day") - F.when(F.col("is_day"), 0).otherwise(period_days),
    )
    visit_count = F.expr("IF(is_day, visits, 0)")
    timeline = Timeline.of(
        events, ["visitlink"], ["latest_first", "is_day", "day"]
    ).with_columns(
        visits_so_far=running_sum(visit_count),
        all_visits=overall(F.sum, visit_count),
        last_day=last_non_null(F.expr("IF(is_day, day, NULL)")),
    )
    return timeline.rows.groupBy(*PATIENT_DAY_KEY, "record_key").agg(
        F.expr("sum(IF(is_day, visits_so_far, -visits_so_far)) - 1 AS n_returns"),
        F.expr("max(IF(is_day, NULL, last_day)) AS target"),
        F.expr("max(is_day AND visits_so_far = all_visits) AS is_first"),
    )
