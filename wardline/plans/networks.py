"""Graph queries for hospital networks and patient ID linkage."""

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.codes import EMERGENCY, INPATIENT
from wardline.operators import networks
from wardline.operators.reports import revisit_summary
from wardline.operators.revisits import flag_transfers, revisit_timeline
from wardline.plans.inputs import (
    ALL_SETTINGS,
    COMBINED,
    COMBINED_VISITS_SQL,
    DATED_VISITS_SQL,
    RECORDS_SQL,
    load_flagged_visits,
    load_records,
    load_visits,
)
from wardline.sources.scratch import materialize

TRANSFER_NETWORK_SQL = f"""WITH {RECORDS_SQL},
moves AS (
    SELECT visitlink, lag(dshospid) OVER course AS from_hospital, dshospid AS to_hospital,
           lag(source) OVER course AS origin
    FROM records WHERE source <> 'SASD' AND visitlink IS NOT NULL AND daystoevent IS NOT NULL
    WINDOW course AS (PARTITION BY visitlink ORDER BY day NULLS LAST, source, record_key)
    QUALIFY from_hospital <> to_hospital AND day = lag(day + los) OVER course AND asource = 2
        AND lag(dispuniform) OVER course = 2)
SELECT from_hospital, to_hospital, count(*) AS transfers, count(DISTINCT visitlink) AS patients,
       count(*) FILTER (origin = 'SEDD') AS from_emergency,
       count(*) / sum(count(*)) OVER (PARTITION BY from_hospital) AS share_of_outgoing
FROM moves GROUP BY from_hospital, to_hospital"""


def transfer_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between each pair of hospitals. Emergency visits sort before same-day inpatient stays."""
    lag_columns = ["los", "dshospid", "dispuniform"]
    visits = load_flagged_visits(
        spark,
        data_dir,
        [EMERGENCY, INPATIENT],
        "asource",
        *lag_columns,
        previous=["source", *lag_columns],
    )
    return networks.transfer_network(flag_transfers(visits))


HOSPITAL_SHARED_PATIENTS_SQL = f"""WITH {RECORDS_SQL},
seen AS (
    SELECT *, count(*) OVER (PARTITION BY dshospid) AS patients
    FROM (SELECT DISTINCT visitlink, dshospid FROM records WHERE visitlink IS NOT NULL AND dshospid IS NOT NULL))
SELECT a.dshospid AS hospital_a, b.dshospid AS hospital_b, count(*) AS shared_patients, a.patients AS patients_a,
       b.patients AS patients_b, count(*) / (a.patients + b.patients - count(*)) AS jaccard
FROM seen a JOIN seen b ON a.visitlink = b.visitlink AND a.dshospid < b.dshospid
GROUP BY a.dshospid, b.dshospid, a.patients, b.patients"""


def hospital_shared_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients shared by each pair of hospitals."""
    return networks.shared_patients(
        load_records(spark, data_dir, ALL_SETTINGS, "visitlink", "dshospid")
    )


REFERRAL_FLOWS_SQL = f"""{COMBINED_VISITS_SQL},
flows AS (
    SELECT prev_dshospid AS src, dshospid AS dst, count(DISTINCT visitlink) AS weight
    FROM visits WHERE revisit_30day = 1 AND prev_dshospid <> dshospid GROUP BY ALL)"""


def hospital_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's centrality in the graph of inter-hospital revisits."""
    return networks.referral_rank(
        load_flagged_visits(
            spark, data_dir, COMBINED, "dshospid", previous=["dshospid"]
        )
    )


HOSPITAL_REFERRAL_REGIONS_SQL = f"""WITH RECURSIVE {REFERRAL_FLOWS_SQL},
main AS (SELECT src, first(dst ORDER BY weight DESC, dst) AS dst FROM flows GROUP BY src),
links AS (FROM main UNION SELECT dst, src FROM main),
reach(dshospid, other) AS (
    SELECT dshospid, dshospid FROM visits WHERE dshospid IS NOT NULL
    UNION SELECT dshospid, dst FROM reach JOIN links ON src = other)
SELECT dshospid, dst AS main_destination, min(other) AS region_id, count(*) AS region_size
FROM reach LEFT JOIN main ON src = dshospid GROUP BY ALL"""


def hospital_referral_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospitals into referral regions by linking each to the top destination of its outgoing patients."""
    return networks.referral_regions(
        load_flagged_visits(
            spark, data_dir, COMBINED, "dshospid", previous=["dshospid"]
        )
    )


_PERSONS_SQL = """
links AS (
    SELECT DISTINCT a.visitlink AS src, b.visitlink AS dst FROM charts a JOIN charts b USING (dshospid, mrn)
    WHERE dshospid <> '' AND mrn <> ''),
reach(visitlink, other) AS (
    SELECT visitlink, visitlink FROM charts UNION SELECT visitlink, dst FROM reach JOIN links ON src = other),
persons AS (SELECT visitlink, min(other) AS person_id, count(*) AS group_size FROM reach GROUP BY visitlink)"""

PATIENT_LINK_COMPONENTS_SQL = f"""WITH RECURSIVE {RECORDS_SQL},
charts AS (SELECT DISTINCT visitlink, dshospid, mrn FROM records WHERE source <> 'SASD' AND visitlink IS NOT NULL),
{_PERSONS_SQL}
FROM persons"""


def patient_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of patient IDs that share a medical record number at the same hospital.

    IDs in one component may belong to the same person.
    """
    return networks.link_patients(
        load_records(spark, data_dir, COMBINED, "visitlink", "dshospid", "mrn")
    )


PERSON_REVISIT_SUMMARY_SQL = f"""WITH RECURSIVE {DATED_VISITS_SQL},
charts AS (SELECT DISTINCT visitlink, dshospid, mrn FROM dated WHERE source = 'SEDD'),
{_PERSONS_SQL},
gaps AS (
    SELECT day - lag(day) OVER (PARTITION BY person_id ORDER BY day) AS gap
    FROM dated JOIN persons USING (visitlink) WHERE source = 'SEDD')
SELECT count(*) AS total_visits, count(*) FILTER (gap <= 30) AS total_revisits_30d,
       round_even(10000 * total_revisits_30d / nullif(total_visits, 0), 0) / 100 AS percent_revisit
FROM gaps"""


def person_revisit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the emergency revisit rate after merging linked patient IDs and dropping duplicate or undated visits."""
    visits = networks.merge_patient_numbers(
        load_visits(spark, data_dir, [EMERGENCY], "dshospid", "mrn", dated=True)
    )
    return revisit_summary(
        revisit_timeline(materialize(visits.drop("dshospid", "mrn"))).distinct().rows
    )
