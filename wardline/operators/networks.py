"""Hospital network analysis and patient record linkage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.codes import EMERGENCY
from wardline.operators.cohorts import distinct_patients
from wardline.operators.graphs import connected_components, pagerank
from wardline.operators.lookups import join_lookup
from wardline.operators.visits import join_patients
from wardline.sources.scratch import materialize

IS_MOVE = "revisit_30day = 1 AND prev_dshospid <> dshospid"


def transfer_network(visits: DataFrame) -> DataFrame:
    """Aggregate potential transfers per hospital pair from visits with transfer flags."""
    pair_counts = (
        visits.filter("is_potential_transfer")
        .groupBy(
            F.col("prev_dshospid").alias("from_hospital"),
            F.col("dshospid").alias("to_hospital"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("visitlink").alias("patients"),
            F.count_if(F.col("prev_source") == EMERGENCY).alias("from_emergency"),
        )
    )
    # Window partitions are small: each sending hospital has one row per destination.
    total_outgoing = F.sum("transfers").over(Window.partitionBy("from_hospital"))
    return pair_counts.withColumn(
        "share_of_outgoing", F.col("transfers") / total_outgoing
    )


def _count_patients_per_edge(visits: DataFrame) -> DataFrame:
    return visits.groupBy(
        F.col("prev_dshospid").alias("src"), F.col("dshospid").alias("dst")
    ).agg(F.count_distinct("visitlink").alias("weight"))


def referral_rank(flagged: DataFrame) -> DataFrame:
    """Compute each hospital's PageRank over cross-hospital revisits, weighted by distinct patients."""
    return pagerank(_count_patients_per_edge(flagged.filter(IS_MOVE))).toDF(
        "dshospid", "score"
    )


def referral_regions(flagged: DataFrame) -> DataFrame:
    """Group hospitals into connected regions by linking each to its top destination by patient count."""
    # Keep visits that are not cross-hospital revisits, with a null origin, so that every hospital is listed.
    arrivals = flagged.filter("dshospid IS NOT NULL").selectExpr(
        "dshospid",
        *[
            f"IF({IS_MOVE}, {name}, NULL) AS {name}"
            for name in ("prev_dshospid", "visitlink")
        ],
    )
    flows = materialize(_count_patients_per_edge(arrivals))
    top_destinations = (
        flows.filter("src IS NOT NULL")
        .groupBy("src")
        .agg(F.expr("min_by(dst, (-weight, dst)) AS dst"))
    )
    return (
        flows.selectExpr("dst AS dshospid")
        .distinct()
        .join(top_destinations.toDF("dshospid", "main_destination"), "dshospid", "left")
        .join(
            connected_components(top_destinations).withColumnRenamed(
                "node", "dshospid"
            ),
            "dshospid",
            "left",
        )
        .selectExpr(
            "dshospid",
            "main_destination",
            "coalesce(component, dshospid) AS region_id",
            "coalesce(size, 1) AS region_size",
        )
    )


def shared_patients(records: DataFrame) -> DataFrame:
    """Compute the shared patient count and Jaccard similarity for each pair of hospitals.

    To avoid a self-join on records, each patient is reduced to a set of hospitals and identical sets
    are aggregated. Each set contributes to a given pair at most once.
    """
    hospital_sets = materialize(
        records.dropna(subset=["visitlink", "dshospid"])
        .groupBy("visitlink")
        .agg(F.sort_array(F.collect_set("dshospid")).alias("hospitals"))
        .groupBy("hospitals")
        .agg(F.count("*").alias("patients"))
    )
    exploded = hospital_sets.select(
        "*", F.posexplode("hospitals").alias("index", "hospital_a")
    )
    patient_counts = exploded.groupBy("hospital_a").agg(
        F.sum("patients").alias("patients_a")
    )
    # Aggregating identical array suffixes also distributes large hospital sets across tasks.
    suffix_counts = exploded.groupBy(
        "hospital_a", F.expr("slice(hospitals, index + 2, size(hospitals)) AS later")
    ).agg(F.sum("patients").alias("patients"))
    pair_counts = (
        suffix_counts.select(
            "hospital_a", F.explode("later").alias("hospital_b"), "patients"
        )
        .groupBy("hospital_a", "hospital_b")
        .agg(F.sum("patients").alias("shared_patients"))
    )
    return (
        pair_counts.join(patient_counts, "hospital_a")
        .join(patient_counts.toDF("hospital_b", "patients_b"), "hospital_b")
        .selectExpr(
            *pair_counts.columns,
            "patients_a",
            "patients_b",
            "shared_patients / (patients_a + patients_b - shared_patients) AS jaccard",
        )
    )


def _patient_number_components(records: DataFrame) -> DataFrame:
    """Return ``visitlink, component, size`` for patient IDs that share a medical record number (MRN) at a hospital.

    Each ID is linked only to the smallest ID for that hospital and MRN, so the edge count grows
    linearly rather than quadratically.
    """
    mrn_keys = ["dshospid", "mrn"]
    valid_records = records.filter(
        "visitlink IS NOT NULL AND dshospid <> '' AND mrn <> ''"
    )
    id_ranges = valid_records.groupBy(mrn_keys).agg(
        F.min("visitlink").alias("dst"), F.max("visitlink").alias("largest")
    )
    shared_mrns = materialize(id_ranges.filter("dst < largest").drop("largest"))
    patient_mrns = valid_records.select(*mrn_keys, "visitlink").distinct()
    edges = join_lookup(
        patient_mrns, shared_mrns, mrn_keys, ["visitlink"], "inner"
    ).selectExpr("visitlink AS src", "dst")
    return connected_components(edges.distinct()).withColumnRenamed("node", "visitlink")


def link_patients(records: DataFrame) -> DataFrame:
    """Group patient IDs linked directly or transitively by a shared hospital and medical record number."""
    linked = distinct_patients(records).join(
        _patient_number_components(records), "visitlink", "left"
    )
    return linked.selectExpr(
        "visitlink",
        "coalesce(component, visitlink) AS person_id",
        "coalesce(size, 1) AS group_size",
    )


def merge_patient_numbers(visits: DataFrame) -> DataFrame:
    """Replace each ``visitlink`` with the smallest patient ID linked to it through shared medical record numbers."""
    linked = join_patients(
        visits, materialize(_patient_number_components(visits)), "left"
    )
    return linked.withColumn("visitlink", F.coalesce("component", "visitlink")).select(
        visits.columns
    )
