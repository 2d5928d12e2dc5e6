"""Data quality checks for errors in encounter records that would distort a revisit study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import DIED_CODE
from wardline.functions.numbers import as_number, is_number
from wardline.operators.harmonize import with_file_year
from wardline.operators.ordered_columns import overall
from wardline.operators.visits import build_visit_timeline

LINKAGE_CLASSES = ("no_patient", "no_day", "unreadable_day", "usable")
# Ages are whole years, so implied birth dates can differ by a year even in valid data.
AGE_SPREAD_DAYS = 730


def with_linkage_class(records: DataFrame) -> DataFrame:
    """Add ``reason``: "usable", or the first failed check that excludes the record from a patient's timeline."""
    reason = (
        F.when(F.isnull("visitlink"), "no_patient")
        .when(F.isnull("daystoevent"), "no_day")
        .when(~is_number(records, "daystoevent"), "unreadable_day")
        .otherwise("usable")
    )
    return records.withColumn("reason", reason)


def linkage_counts(classified_df: DataFrame) -> DataFrame:
    """Count each dataset's records by linkage class, along with duplicates and file year mismatches."""
    return (
        with_file_year(classified_df)
        .groupBy("source", "file_name")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(F.col("reason") == name).alias(name)
                for name in LINKAGE_CLASSES
            ],
            (F.count("*") - F.count_distinct("record_key")).alias("repeated_rows"),
            F.count_if(
                as_number(classified_df, "data_year") != F.col("file_year")
            ).alias("other_year"),
        )
    )


def duplicate_visits(visits: DataFrame) -> DataFrame:
    """Find groups of dated visits with the same patient, day, hospital and diagnosis."""
    grouped = visits.filter("dshospid IS NOT NULL").groupBy(
        "visitlink", "day", "dshospid", "dx1"
    )
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("record_key").alias("n_records"),
        F.min("record_key").alias("first_record_key"),
    ).filter("n_rows > 1")


def attribute_conflicts(
    visits: DataFrame, tolerance_days: float = AGE_SPREAD_DAYS
) -> DataFrame:
    """Find patients whose sex, race or implied birth date differs across their deduplicated, dated visits."""
    birth_offset = F.expr("IF(age >= 0, 365D * age - day, NULL)")
    demographics = visits.groupBy("visitlink", "female", "race").agg(
        F.count("*").alias("visits"),
        F.min(birth_offset).alias("earliest"),
        F.max(birth_offset).alias("latest"),
    )
    patients = demographics.groupBy("visitlink").agg(
        F.sum("visits").alias("visits"),
        F.count_distinct("female").cast("int").alias("n_sexes"),
        F.count_distinct("race").cast("int").alias("n_races"),
        (F.max("latest") - F.min("earliest")).alias("age_spread_days"),
    )
    return patients.filter(
        F.expr("n_sexes > 1 OR n_races > 1")
        | (F.col("age_spread_days") > tolerance_days)
    )


def visits_after_death(visits: DataFrame) -> DataFrame:
    """Return deduplicated, dated visits that start after the patient's earliest recorded day of death."""
    death_day = F.expr(f"IF(dispuniform = {DIED_CODE}, day + greatest(los, 0), NULL)")
    timeline = build_visit_timeline(visits).with_columns(
        death_day=overall(F.min, death_day)
    )
    after_death_df = (
        timeline.transform(lambda df: df.filter("day > death_day")).distinct().rows
    )
    return after_death_df.selectExpr(
        "source",
        "record_key",
        "visitlink",
        "day",
        "day - death_day AS days_after_death",
    )
