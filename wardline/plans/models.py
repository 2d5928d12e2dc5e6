"""Queries that fit a model to the encounters and return its estimates or predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.codes import EMERGENCY, INPATIENT, SURGERY
from wardline.models import (
    associations,
    bootstrap,
    hazard,
    hospital_effects,
    matching,
    odds,
    risk,
    segments,
    stay_length,
)
from wardline.operators.follow_up import flag_readmissions
from wardline.plans.inputs import (
    ALL_SETTINGS,
    COMBINED,
    EMERGENCY_ONLY,
    INPATIENT_ONLY,
    load_flagged_visits,
    load_records,
    load_visits,
    read_source,
)
from wardline.sources.scratch import create_scratch_folder

COVARIATE_COLUMNS = ("age", "female", "pay1", "dx1")


def revisit_rate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate emergency revisit rates by payer, with standard errors from a patient-level cluster bootstrap."""
    return bootstrap.bootstrap_revisit_rates(
        load_flagged_visits(spark, data_dir, EMERGENCY_ONLY, "pay1"), "pay1"
    )


def revisit_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of age, sex, payer, care setting and diabetes on the odds of a 30-day revisit."""
    return odds.revisit_odds(load_visits(spark, data_dir, COMBINED, *COVARIATE_COLUMNS))


def revisit_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of age, sex, payer, care setting and diabetes on the revisit hazard."""
    return hazard.revisit_hazards(
        load_visits(spark, data_dir, COMBINED, *COVARIATE_COLUMNS)
    )


def revisit_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score revisit risk for the latest year's emergency visits with a model trained on earlier years."""
    visits = load_visits(
        spark, data_dir, EMERGENCY_ONLY, "file_name", *COVARIATE_COLUMNS, dated=True
    )
    return risk.score_latest_year(visits, create_scratch_folder(spark, "risk"))


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict length of stay for the latest year's inpatient stays with a model trained on earlier years."""
    stays = read_source(spark, data_dir, INPATIENT)
    return stay_length.predict_latest_year(
        stays, create_scratch_folder(spark, "stay-length")
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by emergency, inpatient and ambulatory surgery utilization."""
    source_by_feature = {
        "n_emergency": EMERGENCY,
        "n_inpatient": INPATIENT,
        "n_surgery": SURGERY,
    }
    records = load_records(
        spark, data_dir, ALL_SETTINGS, "visitlink", "record_key"
    ).filter("visitlink IS NOT NULL")
    utilization = (
        records.distinct()
        .groupBy("visitlink")
        .agg(
            *[
                F.count_if(F.col("source") == source).alias(name)
                for name, source in source_by_feature.items()
            ]
        )
    )
    return segments.segment_patients(
        utilization, list(source_by_feature), create_scratch_folder(spark, "segments")
    )


DIAGNOSIS_RULES_SQL = """WITH RECURSIVE
items AS (
    SELECT DISTINCT * FROM (SELECT record_key, unnest([dx1, dx2, dx3, dx4, dx5, dx6]) AS code FROM inpatient_stays)
    WHERE code <> ''),
subsets AS (
    SELECT record_key, [code] AS codes FROM items
    UNION ALL SELECT record_key, list_append(codes, code) FROM subsets JOIN items USING (record_key)
    WHERE code > codes[-1]),
itemsets AS (
    SELECT codes, count(*) AS stays, (SELECT count(DISTINCT record_key) FROM items) AS n FROM subsets GROUP BY codes),
candidates AS (SELECT *, unnest(codes) AS consequent FROM itemsets WHERE stays >= 3 AND 500 * stays >= n)
SELECT given.codes AS antecedent, consequent, rule.stays, rule.stays / given.stays AS confidence,
       confidence / (single.stays / rule.n) AS lift
FROM (SELECT *, [code FOR code IN codes IF code <> consequent] AS rest FROM candidates) rule
JOIN itemsets given ON given.codes = rest JOIN itemsets single ON single.codes = [consequent]
WHERE confidence >= 0.25"""


def diagnosis_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for diagnoses that co-occur in inpatient stays."""
    diagnosis_columns = [f"dx{i}" for i in range(1, 7)]
    return associations.diagnosis_rules(
        read_source(spark, data_dir, INPATIENT), diagnosis_columns
    )


def _build_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_patients(
        matching.study_patients(
            load_visits(spark, data_dir, COMBINED, "pr1", *COVARIATE_COLUMNS)
        )
    )


def matched_procedure_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each bypass patient with a matched control and report follow-up visits for both."""
    return matching.pair_outcomes(_build_matched_pairs(spark, data_dir))


def matched_cohort_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report covariate balance and the difference in revisits between bypass patients and matched controls."""
    return matching.compare_pairs(_build_matched_pairs(spark, data_dir))


def hospital_random_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate risk-standardized readmission rates per hospital, shrinking low-volume estimates toward the mean."""
    stays = load_visits(
        spark,
        data_dir,
        INPATIENT_ONLY,
        "dshospid",
        "los",
        "dispuniform",
        "died",
        *COVARIATE_COLUMNS,
        dated=True,
    )
    return hospital_effects.standardized_readmission_rates(flag_readmissions(stays))
