"""Detect skewed keys that are too large for one task and compute their slice boundaries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from wardline.functions.names import quoted
from wardline.session import shuffle_partitions
from wardline.sources.sizes import collect_metadata

# Minimum average number of rows per slice when splitting a key.
MIN_ROWS_SETTING = "spark.wardline.slicing.minRows"
MIN_SLICE_ROWS = 16_384

SLICES_PER_PARTITION = 16
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16
SAMPLE_SEED = 1


@dataclass(frozen=True)
class SliceBoundaries:
    """The ordered sort keys that mark the inclusive upper bounds of slices.

    They are stored as JSON, which is far cheaper to pass to the JVM than thousands of struct literals.
    """

    points: Sequence[str]
    point_type: DataType
    sort_key: Column
    is_cut_key: Column

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice ID: the number of boundaries before it, or null for keys that are not split.

        The binary search is unrolled into one projection per step, each containing only the boundaries
        reachable at that step. A higher-order function would be interpreted and many times slower.
        """
        slice_id = F.col(output_col)
        df = df.withColumn(output_col, F.when(self.is_cut_key, 0))
        df = df.withColumn("_sort_key", F.when(slice_id.isNotNull(), self.sort_key))
        for bit in reversed(range(len(self.points).bit_length())):
            stride = 1 << bit
            midpoint = F.get(
                self._literal(self.points[stride - 1 :: 2 * stride]),
                F.shiftright(slice_id, bit + 1),
            )
            df = df.withColumn(
                output_col,
                F.when(midpoint < F.col("_sort_key"), slice_id + stride).otherwise(
                    slice_id
                ),
            )
        # The generator stops the optimizer from expanding the join key's aliases, which triples its size per step.
        return df.drop("_sort_key").withColumn(output_col, F.explode(F.array(slice_id)))

    def ties_with_cut_before(self, slice_id: Column) -> Column:
        """Return whether a row duplicates the last row of the previous slice."""
        is_tie = (
            F.get(self._literal(self.points), slice_id - 1)["place"]
            == self.sort_key["place"]
        )
        return F.coalesce(is_tie, F.lit(False))

    def _literal(self, points: Sequence[str]) -> Column:
        return F.from_json(F.lit(f"[{','.join(points)}]"), ArrayType(self.point_type))


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], tiebreaker: str | None
) -> SliceBoundaries | None:
    """Compute boundaries for keys that exceed the target slice size, or return None if there are no such keys.

    The key and order columns are scanned once for a sample, whose size also estimates the total row count.
    Slice size scales with the data, so the number of boundaries stays bounded.
    """
    spark = df.sparkSession
    num_slices = min(SLICES_PER_PARTITION * shuffle_partitions(spark), MAX_SLICES)
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    samples_per_slice = min(SAMPLES_PER_SLICE, min_rows)
    sort_key = _sort_key(keys, order, tiebreaker)
    key_hash = f"xxhash64({', '.join(map(quoted, keys)) or 0})"
    first_key = F.col(quoted(keys[0])) if keys else F.lit(0)
    sample_columns = [
        sort_key.alias("point"),
        F.expr(key_hash).alias("key_hash"),
        first_key.alias("first_key"),
    ]
    sample_df = (
        df.sample(samples_per_slice / min_rows, SAMPLE_SEED)
        .select(sample_columns)
        .persist()
    )
    try:
        sample_size = sample_df.count()
        if sample_size <= samples_per_slice:
            return None
        boundaries_df = (
            sample_df.sample(
                min(1.0, num_slices * samples_per_slice / sample_size), SAMPLE_SEED + 1
            )
            .withColumn(
                "sample_no",
                F.row_number().over(Window.partitionBy("key_hash").orderBy("point")),
            )
            .filter(F.col("sample_no") % samples_per_slice == 0)
            .orderBy("point")
        )
        rows = collect_metadata(
            boundaries_df.select(F.to_json("point"), "key_hash", "first_key"),
            2 * num_slices + 64,
        )
    finally:
        sample_df.unpersist()
    if not rows:
        return None
    points, hashes, key_values = zip(*rows)
    # The first-key filter is implied by the hash filter, but unlike it can be pushed down to a Parquet scan.
    key_filter = first_key.isin(list(set(key_values) - {None})) | (
        first_key.isNull() & F.lit(None in key_values)
    )
    is_skewed_key = key_filter & F.expr(
        f"{key_hash} IN ({', '.join(f'{value}L' for value in sorted(set(hashes)))})"
    )
    return SliceBoundaries(
        points, sample_df.schema["point"].dataType, sort_key, is_skewed_key
    )


def _sort_key(
    keys: Sequence[str], order: Sequence[str], tiebreaker: str | None
) -> Column:
    """Build a struct matching the window's sort order. Structs sort nulls first, so null flags force them last."""
    fields = [F.col(name) for name in keys]
    for name in order:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(
        F.struct(*fields).alias("place"), *([tiebreaker] if tiebreaker else [])
    )
