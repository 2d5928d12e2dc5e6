"""Compare sliced timelines with native window functions and check their physical plans."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from wardline.operators import cohorts
from wardline.operators import ordered_columns as ordered
from wardline.operators.slicing import MIN_ROWS_SETTING
from wardline.operators.timeline import SLICE_COLUMN, Timeline
from wardline.plans import follow_up, patients, reports, revisit_tables
from wardline.plans.inputs import COMBINED, load_visits
from wardline.session import INITIAL_PARTITIONS_SETTING, session_settings
from wardline.sources.sizes import create_metadata_df

SCHEMA = "key STRING, day DOUBLE, id BIGINT, value BIGINT"


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["crowd"] * 10 + [None] * 6 + ['"odd"'] * 4 + list("abcdefghij")
    days = [None, None, -0.5, 0.0, 1.0, 1.0, 1.0, 2.25, 1e300, float("inf")]
    values = [None] * 12 + [-3, 1, 2, 7]
    return create_metadata_df(
        spark,
        [
            (rng.choice(keys), rng.choice(days), n, rng.choice(values))
            for n in range(600)
        ],
        SCHEMA,
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_sliced_columns_match_native_window_functions(rows, slicing, keys):
    timeline = Timeline.of(rows, keys, ["day", "id"])
    factor = 1 + F.col("id") / 1000
    sliced = timeline.with_columns(
        position=ordered.position(),
        previous=ordered.previous("value"),
        following=ordered.following("value"),
        first_known=ordered.first_non_null("value"),
        latest_known=ordered.last_non_null("value"),
        running_sum=ordered.running_sum("value"),
        running_product=ordered.running_product(factor),
        earlier_max=ordered.preceding_max("value"),
        smallest=ordered.overall(F.min, "value"),
    )
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("day"), "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_df = rows.select(
        "*",
        F.row_number().over(window),
        F.lag("value").over(window),
        F.lead("value").over(window),
        F.first("value", ignorenulls=True).over(unbounded_window),
        F.last("value", ignorenulls=True).over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.product(factor).over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(unbounded_window),
    )
    assert len(timeline.cuts.points) > 10
    assert_same_rows(sliced.rows.collect(), expected_df.collect())


def test_handles_empty_slices_after_filter(rows, slicing):
    selective_filter = "value = 7"
    sliced = Timeline.of(rows, ["key"], ["day", "id"]).transform(
        lambda df: df.filter(selective_filter)
    )
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last("day"), "id")
    assert_same_rows(
        sliced.with_columns(previous=ordered.previous("id")).rows.collect(),
        rows.filter(selective_filter).select("*", F.lag("id").over(window)).collect(),
    )


def test_duplicates_are_distributed_across_slices_and_deduplicated(spark, slicing):
    duplicates_df = create_metadata_df(
        spark,
        [("crowd", 5.0, n, 1) for n in range(500)] + [("other", 5.0, 500, 1)],
        SCHEMA,
    )
    timeline = Timeline.of(duplicates_df, ["key"], ["day"], spread="id")
    assert (
        timeline.sliced.groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 60
    )
    assert_same_rows(
        timeline.distinct().rows.select("key", "day").collect(),
        [("crowd", 5.0), ("other", 5.0)],
    )


def test_slicing_scales_to_large_partition_counts(spark, slicing):
    skewed_df = spark.range(40_000).selectExpr("'crowd' AS key", "id")
    with session_settings(
        spark, {INITIAL_PARTITIONS_SETTING: "4096", MIN_ROWS_SETTING: "1"}
    ):
        timeline = Timeline.of(skewed_df, ["key"], ["id"])
    assert len(timeline.cuts.points) == 40_000
    assert (
        timeline.with_columns(place=ordered.position())
        .rows.filter("place = id + 1")
        .count()
        == 40_000
    )


def test_unskewed_keys_are_not_sliced(rows, slicing):
    assert Timeline.of(rows, ["id"], ["day"]).cuts is None


def get_physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_all_flags_share_one_shuffle_and_one_sort(spark, small_tables, capsys):
    plan = get_physical_plan(revisit_tables.index_events(spark, small_tables), capsys)
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, capsys):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(reports.revisit_summary(spark, small_tables), capsys)
    assert "PushedFilters: [IsNotNull(visitlink), IsNotNull(daystoevent)]" in plan
    assert re.findall(r"[<,]([a-z]\w*):", plan.split("ReadSchema")[1]) == [
        "visitlink",
        "daystoevent",
    ]


def test_sliced_timeline_shuffles_rows_once(spark, small_tables, slicing, capsys):
    plan = get_physical_plan(revisit_tables.revisit_flags(spark, small_tables), capsys)
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "SortMergeJoin" not in plan and "NestedLoop" not in plan


def count_table_scans(df, table: str, capsys) -> int:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return get_physical_plan(df, capsys).count(f"/{table}.parquet")


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (reports.cross_year_flows, "emergency_visits"),
        (follow_up.care_episodes, "emergency_visits"),
        (follow_up.continuous_stays, "inpatient_stays"),
        (revisit_tables.timeline_order, "emergency_visits"),
    ],
)
def test_chained_steps_read_boundary_state_from_materialized_rows(
    spark, medium_tables, slicing, capsys, query, table
):
    with session_settings(spark, {INITIAL_PARTITIONS_SETTING: "16"}):
        result = query(spark, medium_tables)
    assert SLICE_COLUMN in get_physical_plan(result, capsys)
    assert count_table_scans(result, table, capsys) == 1


def test_scan_count_is_constant_and_skewed_key_filter_is_pushed_down(
    spark, rows, slicing, tmp_path, capsys
):
    rows.write.parquet(f"{tmp_path}/rows.parquet")
    timeline = Timeline.of(
        spark.read.parquet(f"{tmp_path}/rows.parquet"), ["key"], ["day", "id"]
    )
    timeline = timeline.with_columns(back=ordered.previous("id"))
    assert "In(key" in get_physical_plan(timeline.rows, capsys)
    for _ in range(2):
        timeline = timeline.with_columns(back=ordered.previous("back"))
        assert count_table_scans(timeline.rows, "rows", capsys) == 1
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last("day"), "id")
    assert_same_rows(
        timeline.rows.collect(), rows.select("*", F.lag("id", 3).over(window)).collect()
    )


def test_large_cohort_uses_semi_join(
    spark, small_tables, shuffled_lookups, capsys, monkeypatch
):
    monkeypatch.setattr(cohorts, "materialize", lambda df: df)
    visits = load_visits(spark, small_tables, COMBINED, "pr1")
    cohort_visits = cohorts.filter_to_cohort(visits, F.col("record_key") % 7 == 0)
    assert re.search(
        r"SortMergeJoin \[visitlink\S+ _lookup_salt.*LeftSemi",
        get_physical_plan(cohort_visits, capsys),
    )
    all_rows = visits.collect()
    cohort_ids = {row.visitlink for row in all_rows if row.record_key % 7 == 0}
    assert_same_rows(
        cohort_visits.collect(),
        [row for row in all_rows if row.visitlink in cohort_ids],
    )


def test_top_patients_are_selected_without_window_or_global_sort(
    spark, small_tables, capsys, monkeypatch
):
    captured_inputs, original_of = [], Timeline.of
    monkeypatch.setattr(
        Timeline,
        "of",
        lambda df, *args: captured_inputs.append(df) or original_of(df, *args),
    )
    assert "rangepartitioning" not in get_physical_plan(
        patients.patient_history(spark, small_tables), capsys
    )
    assert [df.select("visitlink").distinct().count() for df in captured_inputs] == [6]
