"""Queries that summarise revisits: totals, rates, flows and survival curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.codes import within_days
from wardline.jobs.revisit_reports import run_revisit_analysis, write_chart_tables
from wardline.operators import flows, reports, survival
from wardline.operators.harmonize import (
    stack_by_name,
    stringify,
    union_all,
    with_file_year,
)
from wardline.operators.revisits import (
    add_discharge_gap,
    flag_condition,
    flag_revisits,
    revisit_gaps,
    revisit_timeline,
)
from wardline.operators.timeline import Timeline
from wardline.operators.visits import (
    add_lead_columns,
    add_lag_columns,
    build_visit_timeline,
)
from wardline.plans.inputs import (
    COMBINED,
    COMBINED_VISITS_SQL,
    EMERGENCY_ONLY,
    EMERGENCY_VISITS_SQL,
    load_flagged_visits,
    load_visits,
    get_source_paths,
)
from wardline.plans.revisit_tables import select_visit_columns
from wardline.sources.scratch import create_scratch_folder

_RATE_SQL = "count(*) AS visits, sum(revisit_30day)::BIGINT AS revisits, sum(revisit_30day) / count(*) AS revisit_rate"

REVISIT_SUMMARY_SQL = f"""WITH {EMERGENCY_VISITS_SQL}
SELECT count(*) AS total_visits, count(*) FILTER (revisit_30day = 1) AS total_revisits_30d,
       round_even(10000 * total_revisits_30d / nullif(total_visits, 0), 0) / 100 AS percent_revisit
FROM visits"""


def revisit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of emergency visits that are 30-day revisits."""
    return reports.revisit_summary(
        revisit_gaps(load_visits(spark, data_dir, EMERGENCY_ONLY))
    )


def _load_emergency_timeline(
    spark: SparkSession, data_dir: str, previous: tuple[str, ...] = ()
) -> Timeline:
    return revisit_timeline(
        with_file_year(load_visits(spark, data_dir, EMERGENCY_ONLY, "file_name")),
        previous,
    )


_CROSS_YEAR_SQL = """
cross_year AS (
    SELECT visitlink, visit_no, record_key, days_between,
           lag(file_year) OVER (PARTITION BY visitlink ORDER BY visit_no) AS prev_year, file_year
    FROM visits WHERE revisit_30day = 1 QUALIFY prev_year <> file_year)"""

CROSS_YEAR_REVISITS_SQL = (
    f"WITH {EMERGENCY_VISITS_SQL}, {_CROSS_YEAR_SQL} FROM cross_year"
)


def cross_year_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emergency revisits whose file year differs from that of the patient's previous revisit."""
    cross_year_df = flows.cross_year_revisits(_load_emergency_timeline(spark, data_dir))
    return select_visit_columns(
        cross_year_df, "record_key", "days_between", "prev_year", "file_year"
    )


CROSS_YEAR_FLOWS_SQL = f"""WITH {EMERGENCY_VISITS_SQL}, {_CROSS_YEAR_SQL}
SELECT prev_year AS from_year, file_year AS to_year, count(*) AS n FROM cross_year GROUP BY ALL"""


def cross_year_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count file year transitions between consecutive emergency revisits."""
    return flows.cross_year_flows(_load_emergency_timeline(spark, data_dir))


YEAR_END_REVISIT_FLOWS_SQL = f"""WITH {EMERGENCY_VISITS_SQL}
SELECT prev_file_year AS from_year, file_year AS to_year, count(*) AS n, count(DISTINCT visitlink) AS patients,
       avg(days_between) AS mean_gap
FROM visits WHERE revisit_30day = 1 AND prev_file_year <> file_year GROUP BY ALL"""


def year_end_revisit_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate emergency revisits that cross a year boundary, which a single-year analysis would miss."""
    return flows.year_end_flows(
        _load_emergency_timeline(spark, data_dir, previous=("file_year",)).rows
    )


_CURVE_SQL = """
times AS (
    SELECT days_between AS time, sum(count(*)) OVER (ORDER BY days_between DESC)::BIGINT AS n_risk,
           sum(revisit_30day)::BIGINT AS n_event, sum(1 - revisit_30day)::BIGINT AS n_censor
    FROM visits WHERE days_between IS NOT NULL GROUP BY days_between),
steps AS (
    SELECT *, product(1 - n_event / n_risk) OVER (ORDER BY time) AS surv,
           sqrt(sum(n_event / n_risk / nullif(n_risk - n_event, 0)) OVER (ORDER BY time)) AS spread
    FROM times),
curve AS (
    SELECT * EXCLUDE spread, if(surv > 0, surv * spread, NULL) AS std_err,
           if(surv > 0, surv * exp(-1.959963984540054 * spread), NULL) AS ci_lower,
           if(surv > 0, least(surv * exp(1.959963984540054 * spread), 1), NULL) AS ci_upper
    FROM steps)"""

KAPLAN_MEIER_SQL = f"WITH {COMBINED_VISITS_SQL}, {_CURVE_SQL} FROM curve"


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier curve and 95% CI for days to revisit across inpatient and emergency visits."""
    return survival.kaplan_meier(revisit_gaps(load_visits(spark, data_dir, COMBINED)))


KAPLAN_MEIER_CI_SQL = f"""WITH {EMERGENCY_VISITS_SQL}, {_CURVE_SQL}
SELECT time, surv, std_err, ci_lower, ci_upper FROM curve"""


def kaplan_meier_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier curve and 95% confidence interval for emergency visits only."""
    curve_df = survival.kaplan_meier(
        revisit_gaps(load_visits(spark, data_dir, EMERGENCY_ONLY))
    )
    return curve_df.select("time", "surv", "std_err", "ci_lower", "ci_upper")


KAPLAN_MEIER_BY_PAYER_SQL = f"""WITH {COMBINED_VISITS_SQL},
times AS (
    SELECT first_payer, days_between AS time,
           sum(count(*)) OVER (PARTITION BY first_payer ORDER BY days_between DESC)::BIGINT AS n_risk,
           sum(revisit_30day)::BIGINT AS n_event, sum(1 - revisit_30day)::BIGINT AS n_censor
    FROM visits JOIN firsts USING (visitlink) WHERE days_between IS NOT NULL GROUP BY first_payer, days_between)
SELECT *, product(1 - n_event / n_risk) OVER (PARTITION BY first_payer ORDER BY time) AS surv FROM times"""


def kaplan_meier_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier curves stratified by each patient's first payer."""
    timeline = build_visit_timeline(load_visits(spark, data_dir, COMBINED, "pay1"))
    flagged_df = flag_revisits(
        add_lag_columns(timeline, firsts={"first_payer": "pay1"}).rows
    )
    curves_df = survival.kaplan_meier(flagged_df, strata=["first_payer"])
    return stringify(curves_df.drop("std_err", "ci_lower", "ci_upper"), ["first_payer"])


LOGRANK_BY_CONDITION_SQL = f"""WITH {COMBINED_VISITS_SQL},
gaps AS (
    SELECT *, coalesce(starts_with(prev_dx1, '250'), false)::INTEGER AS exposed FROM visits
    WHERE days_between NOT NULL),
times AS (
    SELECT sum(exposed) AS exposed_here, sum(1 - exposed) AS other_here, sum(exposed * revisit_30day) AS exposed_events,
           sum(revisit_30day) AS d, sum(count(*)) OVER later AS n, sum(sum(exposed)) OVER later / n AS p
    FROM gaps GROUP BY days_between WINDOW later AS (ORDER BY days_between DESC))
SELECT coalesce(sum(exposed_here), 0)::BIGINT AS n_exposed, coalesce(sum(other_here), 0)::BIGINT AS n_other,
       coalesce(sum(exposed_events), 0)::BIGINT AS observed, coalesce(sum(d * p), 0) AS expected,
       coalesce(sum(d * p * (1 - p) * (n - d) / (n - 1)) FILTER (n > 1), 0) AS variance,
       pow(observed - expected, 2) / nullif(variance, 0) AS chi_square
FROM times"""


def logrank_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test comparing time to revisit after diabetes visits and after other visits."""
    visits_df = flag_condition(load_visits(spark, data_dir, COMBINED, "dx1"))
    return survival.logrank_test(
        revisit_timeline(visits_df, ["condition_flag"]).rows,
        F.col("prev_condition_flag"),
    )


_HISTOGRAM_SQL = """
gaps AS (
    SELECT days_between AS gap, 2 * floor((min(days_between) OVER () - 1) / 2) + 1 AS origin
    FROM visits WHERE revisit_30day = 1),
histogram AS (
    SELECT edge::DOUBLE AS bin_lower, edge::DOUBLE + 2 AS bin_upper,
           count(*) FILTER (gap > edge AND gap <= edge + 2 OR gap = edge AND edge = origin) AS n
    FROM range(-1, 31, 2) AS edges(edge) JOIN gaps ON edge = origin OR edge > origin AND edge < gap GROUP BY edge)"""

GAP_HISTOGRAM_SQL = f"WITH {COMBINED_VISITS_SQL}, {_HISTOGRAM_SQL} FROM histogram"


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisits by days since the previous visit, in two-day bins."""
    return reports.gap_histogram(revisit_gaps(load_visits(spark, data_dir, COMBINED)))


SOURCE_TRANSITIONS_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT prev_source, source, count(*) AS n FROM visits WHERE revisit_30day = 1 GROUP BY ALL"""


def source_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisits by previous and current care setting."""
    return flows.source_transitions(
        load_flagged_visits(spark, data_dir, COMBINED, previous=["source"])
    )


TRANSITION_STRATA_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT 'Previous' AS axis, prev_source AS stratum, count(*) AS n FROM visits WHERE revisit_30day = 1 GROUP BY ALL
UNION ALL SELECT 'Current', source, count(*) FROM visits WHERE revisit_30day = 1 GROUP BY ALL"""


def transition_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisits per care setting for the previous and current axes of the pathway chart."""
    return flows.transition_strata(source_transitions(spark, data_dir))


HOSPITAL_REVISIT_RATE_SQL = (
    f"WITH {COMBINED_VISITS_SQL} SELECT hosp_nis, {_RATE_SQL} FROM visits GROUP BY ALL"
)


def hospital_revisit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each hospital's visits that are revisits."""
    return reports.revisit_rates(
        load_flagged_visits(spark, data_dir, COMBINED, "hosp_nis"), "hosp_nis"
    )


ZIP_REVISIT_RATE_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT zip, count(DISTINCT visitlink) AS patients, {_RATE_SQL} FROM visits GROUP BY ALL"""


def zip_revisit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient counts and revisit rates by ZIP code, for plotting on a map."""
    return reports.revisit_rates(
        load_flagged_visits(spark, data_dir, COMBINED, "zip"),
        "zip",
        count_patients=True,
    )


_RANKING_SQL = """
ranking AS (
    SELECT dx1, count(*) AS visits, sum(revisit_30day) / count(*) AS revisit_rate,
           row_number() OVER (ORDER BY revisit_rate DESC, dx1 NULLS LAST)::INTEGER AS rate_rank
    FROM visits GROUP BY dx1 HAVING count(*) > 100)"""

DIAGNOSIS_REVISIT_RATE_SQL = f"""WITH {EMERGENCY_VISITS_SQL}, {_RANKING_SQL}
SELECT dx1, visits, revisit_rate FROM ranking"""


def diagnosis_revisit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the emergency revisit rate for each common primary diagnosis."""
    return reports.diagnosis_rates(
        load_flagged_visits(spark, data_dir, EMERGENCY_ONLY, "dx1")
    )


DIAGNOSIS_RANKING_SQL = f"WITH {EMERGENCY_VISITS_SQL}, {_RANKING_SQL} FROM ranking"


def diagnosis_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank common primary diagnoses by emergency revisit rate."""
    return reports.rank_diagnoses(diagnosis_revisit_rate(spark, data_dir))


DIAGNOSIS_REVISIT_RANKING_SQL = (
    f"WITH {COMBINED_VISITS_SQL}, {_RANKING_SQL} FROM ranking"
)


def diagnosis_revisit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank common primary diagnoses by revisit rate across inpatient and emergency visits."""
    return reports.rank_diagnoses(
        reports.diagnosis_rates(load_flagged_visits(spark, data_dir, COMBINED, "dx1"))
    )


YEARLY_REVISITS_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT file_year, sum(revisit_30day)::BIGINT AS revisits FROM visits GROUP BY ALL"""


def yearly_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisits by file year."""
    return reports.yearly_revisits(
        load_flagged_visits(spark, data_dir, COMBINED, "file_name")
    )


REVISIT_WINDOW_RATES_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT source, limit_days, count(*) AS visits, count(*) FILTER (days_between <= limit_days) AS revisits,
       count(*) FILTER (days_between - prev_los <= limit_days) AS discharge_revisits,
       revisits / count(*) AS revisit_rate
FROM (SELECT *, unnest([3, 7, 14, 30, 60, 90, 180]) AS limit_days FROM visits) GROUP BY source, limit_days"""


def revisit_window_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revisit counts across window lengths, measured from both the previous admission and discharge."""
    visits_df = load_flagged_visits(spark, data_dir, COMBINED, "los", previous=["los"])
    return reports.rates_by_day_limit(add_discharge_gap(visits_df))


REVISIT_RATE_CUBE_SQL = f"""WITH {COMBINED_VISITS_SQL},
labelled AS (
    SELECT visitlink, revisit_30day, source AS setting, coalesce(pay1::BIGINT::VARCHAR, 'unknown') AS payer,
           coalesce(race::BIGINT::VARCHAR, 'unknown') AS race_group, coalesce(female::BIGINT::VARCHAR, 'unknown') AS sex
    FROM visits)
SELECT coalesce(setting, 'all') AS source, coalesce(payer, 'all') AS pay1, coalesce(race_group, 'all') AS race,
       coalesce(sex, 'all') AS female, count(*) AS visits, sum(revisit_30day)::BIGINT AS revisits,
       count(DISTINCT visitlink) AS patients, sum(revisit_30day) / count(*) AS revisit_rate
FROM labelled GROUP BY CUBE (setting, payer, race_group, sex) HAVING count(*) > 0"""


def revisit_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of revisit rates by care setting, payer, race and sex, including all subtotals."""
    visits_df = load_visits(spark, data_dir, COMBINED, "pay1", "race", "female")
    return reports.rate_cube(visits_df, ["source", "pay1", "race", "female"])


HOSPITAL_STANDARDIZED_RATIO_SQL = f"""WITH {COMBINED_VISITS_SQL},
outcomes AS (
    SELECT *, lead(revisit_30day, 1, 0) OVER (PARTITION BY visitlink ORDER BY visit_no) AS returned FROM visits),
rated AS (SELECT *, avg(returned) OVER (PARTITION BY source, floor(age / 10), female, pay1) AS rate FROM outcomes)
SELECT dshospid, count(*) AS visits, sum(returned)::BIGINT AS observed, sum(rate) AS expected,
       observed / nullif(expected, 0) AS ratio
FROM rated WHERE dshospid IS NOT NULL GROUP BY dshospid"""


def hospital_standardized_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's observed-to-expected revisit ratio, adjusted for case mix."""
    visits_df = load_visits(
        spark, data_dir, COMBINED, "dshospid", "age", "female", "pay1"
    )
    enriched_df = add_lead_columns(build_visit_timeline(visits_df)).rows.withColumn(
        "age_decade", F.expr("floor(age / 10)")
    )
    strata = ["source", "age_decade", "female", "pay1"]
    return reports.standardized_ratios(
        enriched_df, within_days(F.col("days_to_next")), strata
    )


REVISIT_ANALYSIS_RUN_SQL = f"""WITH {EMERGENCY_VISITS_SQL}, {_CROSS_YEAR_SQL},
patients AS (
    SELECT visitlink, count(*) AS n_visits, sum(revisit_30day) AS n_revisits, count(DISTINCT [data_year]) AS n_years
    FROM visits GROUP BY visitlink)
SELECT coalesce(sum(n_visits), 0)::BIGINT AS total_visits, coalesce(sum(n_revisits), 0)::BIGINT AS total_revisits_30d,
       count(*) AS patients, count(*) FILTER (n_years > 1) AS multi_year_patients,
       coalesce(max(n_visits), 0) AS most_visits,
       coalesce(arg_min(n_visits, md5('42' || visitlink)), 0) AS history_visits,
       (SELECT count(DISTINCT (prev_year, file_year)) FROM cross_year) AS year_pairs,
       (SELECT count(*) FROM cross_year) AS cross_year_revisits
FROM patients"""


def revisit_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four emergency revisit reports and return their key metrics as a single row."""
    report_dfs = run_revisit_analysis(
        spark,
        get_source_paths(data_dir, EMERGENCY_ONLY),
        create_scratch_folder(spark, "analysis"),
    )
    metric_exprs = {
        "revisit_summary": ["total_visits", "total_revisits_30d"],
        "patient_utilization": [
            "count(*) AS patients",
            "count_if(years_seen > 1) AS multi_year_patients",
            "max(total_visits) AS most_visits",
        ],
        "sample_patient_history": ["count(*) AS history_visits"],
        "cross_year_flows": ["count(*) AS year_pairs", "sum(n) AS cross_year_revisits"],
    }
    metrics_df = stack_by_name(
        [
            report_dfs[report].selectExpr(*exprs)
            for report, exprs in metric_exprs.items()
        ]
    )
    return metrics_df.selectExpr(
        *[f"coalesce(max({name}), 0) AS {name}" for name in metrics_df.columns]
    )


REVISIT_CHART_TABLES_SQL = f"""WITH {COMBINED_VISITS_SQL}, {_CURVE_SQL}, {_HISTOGRAM_SQL}, {_RANKING_SQL}
SELECT 'kaplan_meier' AS chart, NULL::VARCHAR AS label, time AS x, surv AS y FROM curve
UNION ALL SELECT 'gap_histogram', NULL, bin_lower + 1, n FROM histogram
UNION ALL SELECT 'source_transitions', prev_source || '>' || source, NULL, count(*)
          FROM visits WHERE revisit_30day = 1 GROUP BY prev_source, source
UNION ALL SELECT 'hospital_revisit_rate', hosp_nis, NULL, avg(revisit_30day) FROM visits GROUP BY hosp_nis
UNION ALL SELECT 'diagnosis_revisit_ranking', dx1, rate_rank, revisit_rate FROM ranking
UNION ALL SELECT 'yearly_revisits', NULL, file_year, sum(revisit_30day) FROM visits GROUP BY file_year"""

# SQL expressions for each chart's (label, x, y) values.
CHART_POINTS = {
    "kaplan_meier": ("NULL", "time", "surv"),
    "gap_histogram": ("NULL", "(bin_lower + bin_upper) / 2", "n"),
    "source_transitions": ("concat(prev_source, '>', source)", "NULL", "n"),
    "hospital_revisit_rate": ("hosp_nis", "NULL", "revisit_rate"),
    "diagnosis_revisit_ranking": ("dx1", "rate_rank", "revisit_rate"),
    "yearly_revisits": ("NULL", "file_year", "revisits"),
}


def revisit_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables for the six revisit charts and return their data points."""
    flagged_df = load_flagged_visits(
        spark, data_dir, COMBINED, "hosp_nis", "dx1", "file_name", previous=["source"]
    )
    chart_dfs = write_chart_tables(flagged_df, create_scratch_folder(spark, "charts"))
    return union_all(
        [
            chart_dfs[chart]
            .selectExpr(
                f"'{chart}'", f"string({label})", f"double({x})", f"double({y})"
            )
            .toDF("chart", "label", "x", "y")
            for chart, (label, x, y) in CHART_POINTS.items()
        ]
    )
