"""Tests for readers, writers and scratch storage."""

import csv
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.made_up_tables import write_text_files
from wardline.jobs.dataset_scans import read_datasets
from wardline.jobs.state_ingest import StateArchive
from wardline.operators.lookups import join_lookup
from wardline.operators.national_files import csv_records
from wardline.session import session_settings
from wardline.sources import datasets
from wardline.sources.csv_files import export_csv, read_export, read_headerless_csv
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.scratch import create_scratch_folder, shared_folder
from wardline.sources.sizes import collect_metadata, create_metadata_df
from wardline.sources.tables import LINE_SCHEMA
from wardline.sources.text_files import read_data_lines


def test_header_is_skipped_once_across_input_partitions(spark, tmp_path):
    records = [f"record {i}" for i in range(3000)] + ["notice"]
    write_text_files(tmp_path, {"one.asc": ["notice", "notice", *records]})
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_data_lines(spark, str(tmp_path / "one.asc"), skip=2)
        assert lines_df.rdd.getNumPartitions() > 5
        assert sorted(row.line_text for row in lines_df.collect()) == sorted(records)


def test_header_is_skipped_in_first_nonempty_part_file(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "parts.asc",
        {"part-0": [], "part-1": ["n1", "n2", "a"], "part-2": ["b", "c"]},
    )
    assert sorted(
        row.line_text for row in read_data_lines(spark, input_dir, skip=2).collect()
    ) == ["a", "b", "c"]


def test_csv_file_and_line_parsing_match_stdlib_csv(spark, tmp_path):
    rng = random.Random(5)

    def generate_field(is_last: bool) -> str:
        text = "".join(rng.choices('ab é"",,\\#\'', k=rng.randrange(5)))
        unterminated = '"' + text.replace('"', '""')
        return rng.choice(
            [
                unterminated + '"',
                text.replace(",", "").lstrip('"'),
                *[unterminated] * is_last,
            ]
        )

    lines = [
        f"{i},{generate_field(False)},{generate_field(False)},{generate_field(True)}"
        for i in range(3000)
    ]
    expected = [
        [field.strip(" ") or None for field in next(csv.reader([line]))]
        for line in lines
    ]
    input_dir = write_text_files(tmp_path, {"lines.csv": lines})
    lines_df = create_metadata_df(
        spark, [("lines.csv", *line) for line in enumerate(lines)], LINE_SCHEMA
    )
    assert_same_rows(
        [row.field_values for row in csv_records(lines_df).collect()], expected
    )
    assert_same_rows(read_headerless_csv(spark, input_dir, "abcd").collect(), expected)


def test_csv_export_round_trip_preserves_strings(spark, tmp_path):
    values = [
        "007",
        " a ",
        "",
        " ",
        None,
        "a,b",
        '"',
        '""',
        'say "hi"',
        "#",
        "é𝄞",
        "NA ",
    ]
    values += ["back\\", '\\"', "a\nb", "a\r\nb", "a\r"]
    df = create_metadata_df(
        spark,
        [(value, i, value) for i, value in enumerate(values)],
        "a STRING, n INT, b STRING",
    )
    export_csv(df.limit(1), str(tmp_path))
    export_csv(df.coalesce(1), str(tmp_path))
    assert_same_rows(
        read_export(spark, str(tmp_path), df.schema).collect(), df.collect()
    )
    (csv_text,) = [path.read_text() for path in tmp_path.glob("*.csv")]
    assert csv_text.startswith("a,n,b\n") and "\nNA,4,NA\n" in csv_text


def test_list_datasets_filters_by_year_in_file_name(spark, tmp_path):
    file_names = [
        "B_2013.parquet",
        "A_2015q4.parquet",
        "A_2015q1q3.parquet",
        "A_2016.parquet",
        "undated.parquet",
        "A_2014.csv",
    ]
    write_text_files(tmp_path, dict.fromkeys(file_names, ["never opened"]))
    (tmp_path / "half_2014.parquet" / "_temporary").mkdir(parents=True)
    paths = datasets.list_datasets(spark, str(tmp_path), (2013, 2015))
    assert [datasets.dataset_name(path) for path in paths] == [
        "B_2013",
        "A_2015q1q3",
        "A_2015q4",
    ]


def test_write_by_file_name_overwrites_only_incoming_datasets(spark, tmp_path):
    schema = "file_name STRING, n INT"
    datasets.write_datasets_by_file_name(
        create_metadata_df(spark, [("a/2015.parquet", 1), ("b 2016", 2)], schema),
        str(tmp_path),
    )
    datasets.write_datasets_by_file_name(
        create_metadata_df(spark, [("b 2016", 3)], schema), str(tmp_path)
    )
    stored_rows = [
        datasets.read_dataset(spark, path).first()
        for path in datasets.list_datasets(spark, str(tmp_path))
    ]
    assert [(row.file_name, row.n) for row in stored_rows] == [
        ("a/2015.parquet", 1),
        ("b 2016", 3),
    ]


def test_publish_table_resolves_relative_path(spark, tmp_path):
    path = os.path.relpath(tmp_path / "with space")
    datasets.write_dataset(spark.range(0, 3, 1, 1), path)
    datasets.publish_table(spark, "by_relative_path", path)
    assert spark.table("by_relative_path").count() == 3


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=3)
    steps = [
        (
            [(1, "a", False), (2, "b", False), (None, "n", False)],
            {1: "a", 2: "b", None: "n"},
        ),
        ([(1, "A", False), (2, None, True), (None, "N", False)], {1: "A", None: "N"}),
        (
            [(1, None, True), (2, "back", False), (9, None, True)],
            {2: "back", None: "N"},
        ),
        ([(3, "c", False)], {2: "back", 3: "c", None: "N"}),
    ]
    for changes, expected in steps:
        table.apply(
            create_metadata_df(
                spark, changes, "key INT, value STRING, is_deleted BOOLEAN"
            ).coalesce(1)
        )
        assert_same_rows(table.read().collect(), expected.items())
    assert len(table.superseded_folders()) == 4


def test_small_change_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=2)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        table.replace(spark.range(0, 400, 1, 1).selectExpr("id", "'old' AS value"))
    update_df = spark.range(7, 8, 1, 1).selectExpr("id", "'new' AS value")
    assert (
        len(table.read().inputFiles()),
        len(table.read(near=update_df).inputFiles()),
    ) == (16, 1)
    for _ in range(2):
        table.upsert(update_df)
    assert len(list(tmp_path.glob("00000004-snapshot/*/*.parquet"))) == 1
    assert dict(table.read().collect()) == dict.fromkeys(range(400), "old") | {7: "new"}


def test_upsert_allows_new_columns_but_rejects_missing_columns_and_type_changes(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    single_row_df = spark.range(0, 1, 1, 1)
    table.replace(single_row_df.selectExpr("id", "5 AS value"))
    for mismatched_df in (single_row_df, single_row_df.selectExpr("id", "5D AS value")):
        with pytest.raises(ValueError, match="value:int"):
            table.upsert(mismatched_df)
    table.upsert(single_row_df.selectExpr("'x' AS note", "6 AS value", "id + 1 AS id"))
    assert_same_rows(table.read().collect(), [(0, 5, None), (1, 6, "x")])


@pytest.mark.parametrize(
    "parts",
    [["n1", "n2 a", "b"], ["n1", "n2", "a b"], ["", "n2 a b"], ["n1 n2 a", "b"]],
)
def test_header_is_skipped_across_part_file_boundaries(spark, tmp_path, parts):
    for i, lines in enumerate(parts):
        (tmp_path / f"part-{i}").write_text(lines.replace(" ", "\n") + "\n")
    assert sorted(
        row.line_text for row in read_data_lines(spark, str(tmp_path), skip=2).collect()
    ) == ["a", "b"]


def test_interrupted_publish_hides_partial_output_and_preserves_previous_version(
    spark, tmp_path
):
    class FailingArchive(StateArchive):
        def write(self, records, path):
            super().write(records.limit(1), path)
            raise InterruptedError(path)

    def simulate_interrupted_publish(n_rows):
        with pytest.raises(InterruptedError):
            FailingArchive(spark, str(tmp_path)).publish(
                "XS_SID_2020_CORE", spark.range(0, n_rows, 1, 1), "a"
            )

    def get_published_counts():
        dataset_counts = [
            spark.read.parquet(path).count()
            for path in datasets.list_datasets(spark, f"{tmp_path}/XS/SID")
        ]
        return (
            dataset_counts,
            spark.catalog.tableExists("xs_sid_2020_core")
            and spark.table("xs_sid_2020_core").count(),
        )

    simulate_interrupted_publish(3)
    assert get_published_counts() == ([], False)
    for n_rows in (4, 5):
        StateArchive(spark, str(tmp_path)).publish(
            "XS_SID_2020_CORE", spark.range(0, n_rows, 1, 1), "a"
        )
        simulate_interrupted_publish(9)
        assert get_published_counts() == ([n_rows], n_rows)


def test_concurrent_reads_preserve_session_config(spark, tmp_path):
    paths = [
        str(tmp_path / f"XS_SID_{year}_CORE.parquet") for year in range(2010, 2016)
    ]
    for path in paths:
        pq.write_table(pa.table({"AGE": [1], "age": [2]}), path)
    assert [row.age for row in read_datasets(spark, paths).collect()] == [1] * 6
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_lookup_join_spreads_skewed_key_across_partitions(spark, shuffled_lookups):
    skewed_df = spark.range(0, 3000, 1, 2).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(0, 40, 1, 1).selectExpr("id AS key", "-id AS value")
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        joined_rows = (
            join_lookup(skewed_df, lookup_df, ["key"], ["id"])
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert_same_rows(
        [row[:3] for row in joined_rows],
        skewed_df.join(lookup_df, "key", "left").collect(),
    )
    assert max(Counter(row.task for row in joined_rows if row.key == 0).values()) < 300


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(0, 3, 1, 1))
    spark.range(10, 12, 1, 1).write.parquet(str(tmp_path / "00000002-snapshot"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(3, 9, 1, 2).filter("id < 8 OR raise_error('stopped') IS NULL")
        )
    assert table.read().count() == 3
    table.upsert(spark.range(2, 9, 1, 1))
    assert table.read().count() == 9


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_dir = create_scratch_folder(spark, "test")
    second_dir = create_scratch_folder(spark, "test")
    assert first_dir != second_dir and Path(first_dir).parent == Path(
        shared_folder(spark)
    )


def test_collect_metadata_enforces_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3"):
        collect_metadata(spark.range(4), limit=3)


@pytest.mark.parametrize("write", [datasets.write_dataset, export_csv])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    output_dir = write_text_files(tmp_path, {"notes.txt": ["keep me"]})
    with pytest.raises(ValueError, match="notes.txt"):
        write(spark.range(1), output_dir)
    assert (tmp_path / "notes.txt").exists()
