"""Longitudinal patient queries: readmissions, lookback windows, episodes and pathways."""

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.codes import EMERGENCY, INPATIENT, SURGERY
from wardline.operators import episodes, flows, follow_up
from wardline.operators.visits import build_visit_timeline
from wardline.plans.inputs import (
    ALL_SETTINGS,
    COMBINED,
    COMBINED_VISITS_SQL,
    DATED_VISITS_SQL,
    EMERGENCY_ONLY,
    INPATIENT_ONLY,
    IS_DIABETES_SQL,
    load_flagged_visits,
    load_visits,
)

SETTINGS_SQL = f"""{DATED_VISITS_SQL},
stays AS (FROM dated WHERE source = 'SID'),
emergencies AS (FROM dated WHERE source = 'SEDD'),
acute AS (FROM dated WHERE source <> 'SASD')"""

READMISSION_RATES_SQL = f"""WITH {SETTINGS_SQL},
outcomes AS (
    SELECT stay.dshospid, count(later.record_key) > 0 AS anywhere, bool_or(later.dshospid = stay.dshospid) AS here
    FROM stays stay
    LEFT JOIN stays later ON later.visitlink = stay.visitlink AND later.day - (stay.day + stay.los) BETWEEN 1 AND 30
    WHERE stay.los >= 0 AND stay.dispuniform IS DISTINCT FROM 2 AND stay.died IS DISTINCT FROM 1
    GROUP BY stay.record_key, stay.dshospid)
SELECT dshospid, count(*) AS index_stays, count(*) FILTER (anywhere) AS readmitted,
       count(*) FILTER (here) AS readmitted_here, readmitted / index_stays AS readmission_rate
FROM outcomes GROUP BY dshospid"""


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day readmission rates, measured from discharge and attributed to the discharging hospital."""
    stays = load_visits(
        spark,
        data_dir,
        INPATIENT_ONLY,
        "dshospid",
        "los",
        "dispuniform",
        "died",
        dated=True,
    )
    return follow_up.readmission_rates(stays)


EMERGENCY_TO_ADMISSION_SQL = f"""WITH {SETTINGS_SQL}
SELECT visit.record_key, visit.visitlink, stay.record_key AS stay_key, stay.day - visit.day AS days_to_admission,
       stay.dshospid = visit.dshospid AS same_hospital
FROM emergencies visit LEFT JOIN stays stay ON stay.visitlink = visit.visitlink AND stay.day - visit.day BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY visit.record_key ORDER BY stay.day, stay.record_key) = 1"""


def emergency_to_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each emergency visit to the patient's next admission within seven days, if any."""
    return follow_up.next_admission(
        load_visits(spark, data_dir, EMERGENCY_ONLY, "dshospid", dated=True),
        load_visits(spark, data_dir, INPATIENT_ONLY, "dshospid", dated=True),
    )


POST_SURGERY_REVISITS_SQL = f"""WITH {SETTINGS_SQL},
outcomes AS (
    SELECT surgery.pr1, count(*) FILTER (later.source = 'SEDD') AS n_emergency,
           count(*) FILTER (later.source = 'SID') AS n_stays
    FROM dated surgery
    LEFT JOIN acute later ON later.visitlink = surgery.visitlink AND later.day - surgery.day BETWEEN 1 AND 30
    WHERE surgery.source = 'SASD' GROUP BY surgery.record_key, surgery.pr1)
SELECT pr1, count(*) AS surgeries, count(*) FILTER (n_emergency > 0) AS with_emergency,
       count(*) FILTER (n_stays > 0) AS with_stay, count(*) FILTER (n_emergency + n_stays > 0) AS with_any,
       sum(n_emergency + n_stays)::BIGINT AS follow_ups, with_any / surgeries AS follow_up_rate
FROM outcomes GROUP BY pr1"""


def post_surgery_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day acute care revisit rate for each ambulatory surgery procedure."""
    return follow_up.surgery_follow_ups(
        load_visits(spark, data_dir, [SURGERY], "pr1", dated=True),
        load_visits(spark, data_dir, COMBINED, dated=True),
    )


PRIOR_YEAR_UTILIZATION_SQL = f"""WITH {SETTINGS_SQL}
SELECT visit.record_key, visit.visitlink, count(*) FILTER (prior.source = 'SEDD') AS prior_emergency,
       count(*) FILTER (prior.source = 'SID') AS prior_stays,
       coalesce(sum(prior.los) FILTER (prior.source = 'SID' AND prior.los > 0), 0) AS prior_stay_days
FROM emergencies visit
LEFT JOIN acute prior ON prior.visitlink = visit.visitlink AND prior.day >= visit.day - 365 AND prior.day < visit.day
GROUP BY ALL"""


def prior_year_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the patient's hospital utilization in the 365 days before each emergency visit."""
    return follow_up.prior_utilization(
        load_visits(spark, data_dir, EMERGENCY_ONLY, dated=True),
        load_visits(spark, data_dir, COMBINED, "los", dated=True),
    )


CONDITION_INDEX_OUTCOMES_SQL = f"""WITH {COMBINED_VISITS_SQL},
known AS (SELECT *, {IS_DIABETES_SQL} AS is_condition FROM visits WHERE day IS NOT NULL)
SELECT visit.visitlink, visit.day, visit.source, visit.record_key, min(later.day) - visit.day AS days_to_next,
       arg_min(later.source, later.visit_no) AS next_source,
       count(*) FILTER (later.day - visit.day <= 30) AS visits_30d,
       count(*) FILTER (later.is_condition AND later.day - visit.day <= 180) AS condition_visits_180d
FROM known visit LEFT JOIN known later ON later.visitlink = visit.visitlink AND later.visit_no > visit.visit_no
WHERE visit.is_condition AND (visit.visit_no = 1 OR visit.days_between >= 180)
GROUP BY visit.visitlink, visit.day, visit.source, visit.record_key"""


def condition_index_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcomes for diabetes index visits, which follow a 180-day washout period with no visits."""
    return follow_up.condition_outcomes(
        load_visits(spark, data_dir, COMBINED, "dx1", dated=True)
    )


CARE_EPISODES_SQL = f"""WITH {DATED_VISITS_SQL},
starts AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY visitlink ORDER BY day) > 30, true) AS is_start FROM dated),
numbered AS (
    SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY visitlink ORDER BY day)::INTEGER AS episode_no FROM starts)
SELECT visitlink, episode_no, min(day) AS first_day, max(day) AS last_day, count(*) AS visits,
       count(*) FILTER (source = 'SID') AS stays, count(DISTINCT dshospid) AS hospitals,
       coalesce(sum(totchg) FILTER (totchg > 0), 0) AS total_charge
FROM numbered GROUP BY ALL"""


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's visits across all settings into care episodes, with a maximum gap of 30 days."""
    return episodes.care_episodes(
        load_visits(spark, data_dir, ALL_SETTINGS, "dshospid", "totchg", dated=True)
    )


CONTINUOUS_STAYS_SQL = f"""WITH {SETTINGS_SQL},
spans AS (SELECT *, day + greatest(coalesce(los, 0), 0) AS last_day FROM stays),
starts AS (
    SELECT DISTINCT visitlink, day FROM spans stay
    WHERE NOT EXISTS (FROM spans other WHERE other.visitlink = stay.visitlink AND other.day < stay.day
                                         AND other.last_day >= stay.day)),
spells AS (SELECT *, row_number() OVER (PARTITION BY visitlink ORDER BY day)::INTEGER AS spell_no FROM starts)
SELECT spans.visitlink, spell_no, min(spans.day) AS start_day, max(last_day) AS end_day, count(*) AS stays,
       count(DISTINCT dshospid) AS hospitals, first(record_key ORDER BY spans.day, record_key) AS first_record_key
FROM spans ASOF JOIN spells ON spells.visitlink = spans.visitlink AND spans.day >= spells.day GROUP BY ALL"""


def continuous_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and contiguous stays into continuous inpatient spells."""
    return episodes.continuous_stays(
        load_visits(spark, data_dir, INPATIENT_ONLY, "dshospid", "los", dated=True)
    )


INDEX_VISIT_WINDOWS_SQL = f"""WITH RECURSIVE {SETTINGS_SQL},
periods AS (
    SELECT visitlink, 1 AS index_no, min(day) AS day FROM emergencies GROUP BY visitlink
    UNION ALL
    SELECT visitlink, index_no + 1, min(later.day) FROM periods JOIN emergencies later USING (visitlink)
    WHERE later.day - periods.day > 30 GROUP BY visitlink, index_no)
SELECT visitlink, index_no, first(record_key ORDER BY visit.day, record_key) AS record_key, periods.day,
       count(*) - 1 AS n_returns
FROM periods JOIN emergencies visit USING (visitlink) WHERE visit.day - periods.day BETWEEN 0 AND 30 GROUP BY ALL"""


def index_visit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select emergency index visits with non-overlapping 30-day follow-up windows and count their revisits."""
    return episodes.index_visit_windows(
        load_visits(spark, data_dir, EMERGENCY_ONLY, dated=True)
    )


CARE_PATHWAYS_SQL = f"""WITH {DATED_VISITS_SQL},
runs AS (
    SELECT visitlink, source AS first_source, lead(source) OVER course AS second_source,
           lead(source, 2) OVER course AS third_source, lead(day) OVER course - day AS first_gap,
           lead(day, 2) OVER course - lead(day) OVER course AS second_gap
    FROM dated WINDOW course AS (PARTITION BY visitlink ORDER BY day, source, record_key))
SELECT first_source, second_source, third_source, count(*) AS n, count(DISTINCT visitlink) AS patients,
       avg(first_gap + second_gap) AS mean_days
FROM runs WHERE first_gap <= 30 AND second_gap <= 30 GROUP BY ALL"""


def care_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize three-visit pathways across ambulatory surgery, emergency and inpatient care."""
    visits = load_visits(spark, data_dir, [SURGERY, EMERGENCY, INPATIENT], dated=True)
    return flows.care_pathways(build_visit_timeline(visits).distinct())


DIAGNOSIS_TRANSITIONS_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT prev_dx1, row_number() OVER (PARTITION BY prev_dx1 ORDER BY count(*) DESC, dx1)::INTEGER AS place, dx1,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY prev_dx1) AS share
FROM visits WHERE revisit_30day = 1 AND prev_dx1 IS NOT NULL AND dx1 IS NOT NULL GROUP BY prev_dx1, dx1
QUALIFY place <= 5"""


def diagnosis_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent revisit diagnoses following each primary diagnosis."""
    return flows.diagnosis_transitions(
        load_flagged_visits(spark, data_dir, COMBINED, "dx1", previous=["dx1"])
    )
