"""Measure cost concentration and the year-over-year persistence of high-cost patients."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.harmonize import with_file_year
from wardline.operators.lookups import join_lookup
from wardline.operators.ordered_columns import overall, running_sum
from wardline.operators.timeline import Timeline
from wardline.sources.scratch import materialize

TOP_PERCENTS = (1, 5, 10, 50)


def yearly_charges(records: DataFrame) -> DataFrame:
    """Deduplicate records and sum positive charges per patient and ``file_year``, rounded to cents."""
    billed = with_file_year(records).filter(
        "visitlink IS NOT NULL AND totchg > 0 AND file_year IS NOT NULL"
    )
    deduplicated = billed.select(
        "source", "record_key", "visitlink", "file_year", "totchg"
    ).distinct()
    return deduplicated.groupBy("visitlink", "file_year").agg(
        F.round(F.sum("totchg"), 2).alias("charge")
    )


def cost_tiers(
    charges: DataFrame, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute the exact charge threshold, patient count and share of charges per year and ``top_percent`` tier.

    Ties at the ``threshold`` are included. Only distinct charges are ranked, and they are
    summed in whole cents so that the shares do not depend on summation order.
    """
    if not top_percents or not all(0 < percent <= 100 for percent in top_percents):
        raise ValueError(
            f"Give percentages above 0 and up to 100, not {top_percents!r}."
        )
    counts = charges.groupBy("file_year", "charge").agg(F.count("*").alias("n"))
    counts = counts.selectExpr(
        "*", "-charge AS falling_charge", "n * rint(100 * charge) AS cents"
    )
    ranked = Timeline.of_result(counts, ["file_year"], ["falling_charge"]).with_columns(
        top_patients=running_sum("n"),
        patients=overall(F.sum, "n"),
        top_cents=running_sum("cents"),
        all_cents=overall(F.sum, "cents"),
    )
    return (
        ranked.rows.withColumn(
            "top_percent", F.explode(F.lit(sorted(set(top_percents))))
        )
        .filter(
            "100 * (top_patients - n) < patients * top_percent AND patients * top_percent <= 100 * top_patients"
        )
        .withColumns(
            {
                "threshold": F.col("charge"),
                "charge_share": F.try_divide("top_cents", "all_cents"),
            }
        )
        .select(
            "file_year",
            "top_percent",
            "patients",
            "threshold",
            "top_patients",
            "charge_share",
        )
    )


def cost_persistence(
    records: DataFrame, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Extend :func:`cost_tiers` with counts of members who are billed the next year and who remain in the tier.

    Both counts are null if the next year has no patients.
    """
    charges = materialize(
        yearly_charges(records).withColumn(
            "next_charge", _next_year_value("charge", "visitlink")
        )
    )
    tiers = cost_tiers(charges, top_percents)
    tiers = materialize(
        tiers.withColumn("next_threshold", _next_year_value("threshold", "top_percent"))
    )
    members = join_lookup(charges, tiers, ["file_year"], ["visitlink"], "inner").filter(
        "charge >= threshold"
    )
    has_next_year = F.isnotnull("next_threshold")
    return (
        members.groupBy(tiers.columns)
        .agg(
            F.when(has_next_year, F.count("next_charge")).alias("seen_next_year"),
            F.when(
                has_next_year, F.expr("count_if(next_charge >= next_threshold)")
            ).alias("top_next_year"),
        )
        .drop("next_threshold")
    )


def _next_year_value(column: str, partition_key: str) -> Column:
    """Return next year's value of ``column``. Each key has one row per year, so window partitions stay small."""
    return F.max(column).over(
        Window.partitionBy(partition_key).orderBy("file_year").rangeBetween(1, 1)
    )
