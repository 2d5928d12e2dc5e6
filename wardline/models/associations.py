"""Association rules (Agrawal, Imielinski and Swami, 1993) between the diagnoses of a stay."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.scratch import materialize
from wardline.sources.sizes import collect_metadata

MIN_STAYS = 3
MIN_SUPPORT = Fraction(1, 500)
MIN_CONFIDENCE = 0.25


def diagnosis_rules(
    stays: DataFrame,
    columns: Sequence[str],
    min_stays: int = MIN_STAYS,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules from a small number of code columns, returning ``antecedent, consequent, stays, confidence, lift``.

    Infrequent codes are dropped and identical baskets aggregated before their subsets are enumerated.
    This avoids the skew of FP-growth, which sends all baskets with a common code to one task.
    """
    codes_sql = ", ".join(f"nullif({name}, '')" for name in columns)
    baskets = stays.selectExpr(f"array_distinct(array({codes_sql})) AS codes").filter(
        "array_max(codes) IS NOT NULL"
    )
    n_baskets = baskets.count()
    min_count = max(min_stays, math.ceil(min_support * n_baskets))

    # Upper bound on the number of codes that can reach the minimum support.
    max_frequent_codes = math.floor(len(columns) / min_support)
    code_counts = (
        baskets.select(F.explode("codes").alias("code"))
        .dropna()
        .groupBy("code")
        .count()
    )
    frequent_hashes = collect_metadata(
        code_counts.filter(F.col("count") >= min_count).select(F.xxhash64("code")),
        max_frequent_codes,
    )
    is_frequent = f"xxhash64(code) IN ({', '.join(f'{row[0]}L' for row in frequent_hashes) or 'NULL'})"
    basket_counts = baskets.groupBy(
        F.expr(f"sort_array(filter(codes, code -> {is_frequent})) AS codes")
    ).count()

    subsets = (
        basket_counts.filter("size(codes) > 0")
        .selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(codes)) - 1)) AS chosen"
        )
        .selectExpr(
            "filter(codes, (code, index) -> bit_get(chosen, index) = 1) AS codes",
            "count",
        )
    )
    subset_counts = subsets.groupBy("codes").agg(F.sum("count").alias("stays"))
    itemsets = materialize(subset_counts.filter(F.col("stays") >= min_count))
    singletons = itemsets.filter("size(codes) = 1").selectExpr(
        "codes[0] AS consequent", "stays AS with_consequent"
    )
    rules = (
        itemsets.select("*", F.explode("codes").alias("consequent"))
        .withColumn("antecedent", F.expr("array_remove(codes, consequent)"))
        .join(itemsets.toDF("antecedent", "with_antecedent"), "antecedent")
        .join(singletons, "consequent")
        .withColumn("confidence", F.expr("stays / with_antecedent"))
        .withColumn("lift", F.col("confidence") * n_baskets / F.col("with_consequent"))
        .filter(F.col("confidence") >= min_confidence)
    )
    return rules.select("antecedent", "consequent", "stays", "confidence", "lift")
