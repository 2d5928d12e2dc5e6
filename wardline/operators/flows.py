"""Patient flows between years, care settings, diagnoses and hospitals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import REVISIT_DAYS
from wardline.operators.ordered_columns import following, overall, position, previous
from wardline.operators.revisits import revisits_only
from wardline.operators.timeline import Timeline

TOP_DIAGNOSES = 5


def cross_year_revisits(flagged: Timeline) -> DataFrame:
    """Return revisits filed in a different year from the patient's previous revisit, regardless of the gap."""
    revisits = flagged.transform(revisits_only).with_columns(
        prev_year=previous("file_year")
    )
    return revisits.rows.filter("prev_year <> file_year")


def cross_year_flows(flagged: Timeline) -> DataFrame:
    """Count cross-year revisits per pair of years."""
    year_pairs = cross_year_revisits(flagged).selectExpr(
        "prev_year AS from_year", "file_year AS to_year"
    )
    return year_pairs.groupBy("from_year", "to_year").agg(F.count("*").alias("n"))


def year_end_flows(flagged: DataFrame) -> DataFrame:
    """Aggregate revisits whose immediately preceding visit was filed in a different year, per pair of years."""
    return (
        revisits_only(flagged)
        .filter("prev_file_year <> file_year")
        .groupBy(
            F.col("prev_file_year").alias("from_year"),
            F.col("file_year").alias("to_year"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("visitlink").alias("patients"),
            F.avg("days_between").alias("mean_gap"),
        )
    )


def source_transitions(flagged: DataFrame) -> DataFrame:
    """Count revisits by previous and current care setting."""
    return (
        revisits_only(flagged)
        .groupBy("prev_source", "source")
        .agg(F.count("*").alias("n"))
    )


def transition_strata(transitions: DataFrame) -> DataFrame:
    """Sum transitions per care setting for the two axes of a pathway chart."""
    axis_counts = transitions.selectExpr(
        "prev_source AS Previous", "source AS Current", "n"
    )
    return (
        axis_counts.unpivot("n", None, "axis", "stratum")
        .groupBy("axis", "stratum")
        .agg(F.sum("n").alias("n"))
    )


def care_pathways(timeline: Timeline, max_gap_days: float = REVISIT_DAYS) -> DataFrame:
    """Aggregate sequences of three consecutive visits by care setting, with gaps of at most ``max_gap_days``."""
    visit_triples = timeline.with_columns(
        first_day=previous("day"),
        first_source=previous("source"),
        third_day=following("day"),
        third_source=following("source"),
    ).rows
    return (
        visit_triples.filter(
            (F.expr("day - first_day") <= max_gap_days)
            & (F.expr("third_day - day") <= max_gap_days)
        )
        .groupBy("first_source", F.col("source").alias("second_source"), "third_source")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("visitlink").alias("patients"),
            F.avg(F.expr("third_day - first_day")).alias("mean_days"),
        )
    )


def diagnosis_transitions(flagged: DataFrame, top_n: int = TOP_DIAGNOSES) -> DataFrame:
    """Return the ``top_n`` most frequent revisit diagnoses for each previous diagnosis."""
    pair_counts = (
        revisits_only(flagged)
        .filter("prev_dx1 IS NOT NULL AND dx1 IS NOT NULL")
        .groupBy("prev_dx1", "dx1")
        .agg(F.count("*").alias("n"))
    )
    by_count = Timeline.of_result(
        pair_counts.withColumn("falling_n", -F.col("n")),
        ["prev_dx1"],
        ["falling_n", "dx1"],
    )
    ranked = by_count.with_columns(
        place=position(), total=overall(F.sum, "n")
    ).rows.filter(F.col("place") <= top_n)
    return ranked.selectExpr(
        "prev_dx1", "int(place) AS place", "dx1", "n", "n / total AS share"
    )
