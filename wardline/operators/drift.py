"""Measure distribution drift for each variable between consecutive datasets.

Specs show that a variable was renamed or widened, but not that it became null or was recoded.
Those changes only appear in the data, so check for drift before pooling years.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.names import quoted
from wardline.operators.harmonize import stringify, tag_source, union_all
from wardline.operators.lookups import join_lookup
from wardline.sources.scratch import materialize

DATASET_KEY = ("source", "file_name")
# Identifiers, times, lists and amounts, which are expected to differ between any two periods.
EXCLUDED_COLUMNS = (
    "record_key",
    "row_no",
    "visitlink",
    "daystoevent",
    "data_year",
    "mrn",
    "service_codes",
    "totchg",
)


def value_frequencies(
    records: DataFrame, excluded_columns: Collection[str] = EXCLUDED_COLUMNS
) -> DataFrame:
    """Return the row count ``n`` per ``file_name``, ``variable`` and ``value``, including nulls.

    Values are counted in their native types before the shuffle; only distinct values are cast to string.
    """
    excluded_names = {"file_name", *map(str.lower, excluded_columns)}
    columns_by_type = defaultdict(list)
    for field in records.schema:
        if field.name.lower() not in excluded_names:
            columns_by_type[field.dataType].append(quoted(field.name))
    if not columns_by_type:
        raise ValueError("The records have no variable to compare.")
    unpivoted = [
        records.unpivot("file_name", names, "variable", "value")
        for names in columns_by_type.values()
    ]
    return union_all(
        [
            stringify(df.groupBy(df.columns).agg(F.count("*").alias("n")), ["value"])
            for df in unpivoted
        ]
    )


def value_drift(
    by_source: Mapping[str, DataFrame],
    excluded_columns: Collection[str] = EXCLUDED_COLUMNS,
) -> DataFrame:
    """Compare each variable's distribution with the previous dataset from the same source, in file name order.

    ``unseen_share`` is the fraction of rows with a non-null value absent from the previous dataset.
    ``distance`` is the total variation distance between the distributions, treating null as a value:
    0 if they are identical and 1 if they are disjoint. Both are null for a source's first dataset.
    """
    counts = [
        tag_source(value_frequencies(df, excluded_columns), source)
        for source, df in by_source.items()
    ]
    frequencies = materialize(union_all(counts))
    joined = join_lookup(
        frequencies,
        _dataset_sequence(frequencies),
        DATASET_KEY,
        ["variable", "value"],
        "inner",
    )
    # Emit each frequency for its own dataset and as the baseline for the next, then group to align the two.
    current = joined.selectExpr(
        *DATASET_KEY,
        "variable",
        "previous_file",
        "value",
        "n / n_rows AS share",
        "0D AS baseline"
    )
    baseline = joined.filter("next_file IS NOT NULL").selectExpr(
        "source", "next_file", "variable", "file_name", "value", "0D", "n / n_rows"
    )
    group_columns = [*DATASET_KEY, "variable", "previous_file"]
    shares = (
        current.union(baseline)
        .groupBy(*group_columns, "value")
        .agg(F.sum("share").alias("share"), F.sum("baseline").alias("baseline"))
    )
    has_baseline = F.isnotnull("previous_file")
    return shares.groupBy(group_columns).agg(
        F.expr("count_if(value IS NOT NULL AND share > 0) AS n_distinct"),
        F.expr("sum(IF(value IS NULL, share, 0)) AS null_share"),
        F.when(
            has_baseline,
            F.expr("sum(IF(value IS NOT NULL AND baseline = 0, share, 0))"),
        ).alias("unseen_share"),
        F.when(has_baseline, F.expr("sum(abs(share - baseline)) / 2")).alias(
            "distance"
        ),
    )


def _dataset_sequence(frequencies: DataFrame) -> DataFrame:
    """Return each dataset's row count and the previous and next file names within its source."""
    sizes = (
        frequencies.groupBy(*DATASET_KEY, "variable")
        .agg(F.sum("n").alias("n_rows"))
        .drop("variable")
        .distinct()
    )
    window = Window.partitionBy("source").orderBy("file_name")
    adjacent_files = {
        "previous_file": F.lag("file_name").over(window),
        "next_file": F.lead("file_name").over(window),
    }
    return materialize(sizes.withColumns(adjacent_files))
