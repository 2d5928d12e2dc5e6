"""Counts and rates over flagged visits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.numbers import as_text, as_text_sql
from wardline.operators.harmonize import with_file_year
from wardline.operators.ordered_columns import position
from wardline.operators.revisits import revisit_timeline, revisits_only
from wardline.operators.timeline import Timeline

HISTORY_COLUMNS = (
    "visitlink",
    "visit_no",
    "data_year",
    "file_name",
    "day",
    "days_between",
    "revisit_30day",
)
TOP_PATIENTS = 6
BIN_DAYS = 2
# A diagnosis is reported only if its visit count exceeds this threshold.
COMMON_DIAGNOSIS_VISITS = 100
DAY_LIMITS = (3, 7, 14, 30, 60, 90, 180)


def _visits() -> Column:
    return F.count("*")


def _count_revisits() -> Column:
    return F.expr("count_if(revisit_30day = 1)")


def _with_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("revisit_rate", F.expr("revisits / visits"))


def revisit_summary(flagged: DataFrame) -> DataFrame:
    """Return one row with total visits (including first visits), total revisits and the revisit percentage."""
    totals = flagged.agg(
        _visits().alias("total_visits"), _count_revisits().alias("total_revisits_30d")
    )
    return totals.withColumn(
        "percent_revisit",
        F.expr("bround(try_divide(100 * total_revisits_30d, total_visits), 2)"),
    )


def patient_history(flagged: DataFrame) -> DataFrame:
    """Select the available history columns, ordered by patient and visit number."""
    columns = [name for name in HISTORY_COLUMNS if name in flagged.columns]
    return flagged.select(columns).orderBy("visitlink", "visit_no")


def patient_utilization(flagged: DataFrame) -> DataFrame:
    """Count distinct years, visits and revisits per patient. A null year counts as a distinct year."""
    yearly = flagged.groupBy("visitlink", "data_year").agg(
        _visits().alias("visits"), _count_revisits().alias("revisits")
    )
    return yearly.groupBy("visitlink").agg(
        F.count("*").alias("years_seen"),
        F.sum("visits").alias("total_visits"),
        F.sum("revisits").alias("total_revisits_30d"),
    )


def top_patients(utilization: DataFrame, n: int = TOP_PATIENTS) -> DataFrame:
    """Return the top ``n`` patients by visit count, ranked in ``place``; break ties by patient ID as a string."""
    sort_columns = [F.desc("total_visits"), as_text(utilization, "visitlink")]
    top_df = utilization.orderBy(*sort_columns).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_columns)).alias("place"), "*"
    )


def gap_histogram(flagged: DataFrame, bin_days: float = BIN_DAYS) -> DataFrame:
    """Build a histogram of revisit gaps, including empty bins within the observed range.

    Bins are centred on multiples of ``bin_days`` and are right-closed; the first also includes
    its lower edge. The revisit limit bounds the number of bins.
    """
    scaled_gap = F.col("days_between") / bin_days + 0.5
    counts = (
        revisits_only(flagged)
        .groupBy((F.ceil(scaled_gap) - 1).alias("bin"))
        .agg(F.count("*").alias("n"), F.min(F.floor(scaled_gap)).alias("first_bin"))
        .selectExpr(
            "min(first_bin) AS first_bin",
            "max(bin) AS last_bin",
            "map_from_entries(collect_list((bin, n))) AS counts",
        )
    )
    bins = counts.withColumn(
        "bin", F.expr("explode(sequence(first_bin, greatest(first_bin, last_bin)))")
    )
    return bins.select(
        ((F.col("bin") - 0.5) * bin_days).alias("bin_lower"),
        ((F.col("bin") + 0.5) * bin_days).alias("bin_upper"),
        F.expr(
            "coalesce(counts[bin], 0) + IF(bin = first_bin, coalesce(counts[bin - 1], 0), 0)"
        ).alias("n"),
    )


def revisit_rates(
    flagged: DataFrame, by: str, count_patients: bool = False
) -> DataFrame:
    """Compute visits, revisits and the revisit rate, grouped by the given column.

    A revisit is attributed to its own hospital, diagnosis or area, not to that of the previous visit.
    """
    patients = (
        [F.count_distinct("visitlink").alias("patients")] if count_patients else []
    )
    return _with_rate(
        flagged.groupBy(by).agg(
            *patients, _visits().alias("visits"), _count_revisits().alias("revisits")
        )
    )


def diagnosis_rates(
    flagged: DataFrame, visit_threshold: int = COMMON_DIAGNOSIS_VISITS
) -> DataFrame:
    """Compute the revisit rate for each primary diagnosis with more than ``visit_threshold`` visits."""
    return (
        revisit_rates(flagged, "dx1")
        .filter(F.col("visits") > visit_threshold)
        .drop("revisits")
    )


def rank_diagnoses(rates: DataFrame) -> DataFrame:
    """Add ``rate_rank`` by descending revisit rate, breaking ties by diagnosis code."""
    timeline = Timeline.of_result(
        rates.withColumn("falling_rate", -F.col("revisit_rate")),
        [],
        ["falling_rate", "dx1"],
    )
    ranked_df = timeline.with_columns(rate_rank=position()).rows
    return ranked_df.select(*rates.columns, F.col("rate_rank").cast("int"))


def yearly_revisits(flagged: DataFrame) -> DataFrame:
    """Count revisits by the year of their source file."""
    file_counts = flagged.groupBy("file_name").agg(_count_revisits().alias("revisits"))
    return (
        with_file_year(file_counts)
        .groupBy("file_year")
        .agg(F.sum("revisits").alias("revisits"))
    )


def rates_by_day_limit(
    visits: DataFrame, limits: Sequence[int] = DAY_LIMITS
) -> DataFrame:
    """Count revisits per care setting and day limit, measured from both the previous admission and discharge."""
    limit_aggs = [
        F.struct(
            F.lit(limit).alias("limit_days"),
            _visits().alias("visits"),
            F.count_if(F.col("days_between") <= limit).alias("revisits"),
            F.count_if(F.col("gap_discharge_to_next_admit") <= limit).alias(
                "discharge_revisits"
            ),
        )
        for limit in limits
    ]
    counts = visits.groupBy("source").agg(F.array(*limit_aggs).alias("per_limit"))
    return _with_rate(counts.select("source", F.inline("per_limit")))


def rate_cube(visits: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute revisit rates and exact patient counts for every subset of the dimensions, from unflagged visits.

    Nulls are labelled "unknown" and rolled-up dimensions "all". A cube with a distinct count would
    shuffle every patient once per grouping set. Instead, patients with the same set of dimension
    combinations are pre-aggregated, and only those few profiles are expanded per grouping set.
    """
    cell = F.struct(*dimensions)
    totals = (
        revisit_timeline(visits)
        .rows.groupBy(*dimensions)
        .agg(_visits().alias("visits"), _count_revisits().alias("revisits"))
        .select(F.array(cell).alias("cells"), "visits", "revisits")
    )
    profiles = (
        visits.groupBy("visitlink")
        .agg(F.sort_array(F.collect_set(cell)).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias("patients"))
    )
    string_exprs = {
        name: as_text_sql(visits.schema[name], "cell") for name in dimensions
    }
    label_exprs = [
        f"IF(bit_get(subset, {index}) = 1, 'all', coalesce({string_exprs[name]}, 'unknown')) AS {name}"
        for index, name in enumerate(dimensions)
    ]
    cube = (
        totals.unionByName(profiles, allowMissingColumns=True)
        .withColumn(
            "subset", F.expr(f"explode(sequence(0, {2 ** len(dimensions) - 1}))")
        )
        .selectExpr(
            "*",
            f"inline(array_distinct(transform(cells, cell -> struct({', '.join(label_exprs)}))))",
        )
        .groupBy(*dimensions)
        .agg(*[F.sum(name).alias(name) for name in ("visits", "revisits", "patients")])
    )
    return _with_rate(cube)


def standardized_ratios(
    visits: DataFrame, outcome: Column, strata: Sequence[str]
) -> DataFrame:
    """Compute each hospital's observed-to-expected ratio for a 0/1 outcome, adjusted for case mix by ``strata``."""
    counts = visits.groupBy("dshospid", *strata).agg(
        _visits().alias("visits"), F.sum(outcome).alias("observed")
    )
    # After aggregation, each window partition has only one row per hospital.
    stratum_window = Window.partitionBy(*strata)
    stratum_rate = F.sum("observed").over(stratum_window) / F.sum("visits").over(
        stratum_window
    )
    hospitals = (
        counts.withColumn("expected", F.col("visits") * stratum_rate)
        .filter("dshospid IS NOT NULL")
        .groupBy("dshospid")
        .agg(*[F.sum(name).alias(name) for name in ("visits", "observed", "expected")])
    )
    return hospitals.withColumn("ratio", F.try_divide("observed", "expected"))


def mean_age(records: DataFrame) -> DataFrame:
    """Compute mean age by race and sex; a null race or sex forms its own group."""
    return records.groupBy("race", "female").agg(F.avg("age").alias("avg_age"))
