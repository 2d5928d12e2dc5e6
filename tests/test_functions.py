"""Tests for column expressions, using hand-picked values."""

from decimal import Decimal

import pytest

from wardline.functions.missing import MISSING_VALUE_CODES, missing_to_null_sql
from wardline.functions.names import file_year, parse_year
from wardline.functions.numbers import as_number
from wardline.operators.harmonize import stack_by_name, union_common_columns, stringify
from wardline.operators.layouts import with_unique_names
from wardline.sources.sizes import create_metadata_df


def make_single_column_df(spark, data_type, values):
    return create_metadata_df(
        spark, [(value,) for value in values], f"value {data_type}"
    )


def collect_values(df):
    return [row[0] for row in df.collect()]


def test_as_number_parses_only_decimal_strings(spark):
    valid = {
        " 812 ": 812,
        "0812": 812,
        "812.0": 812,
        "+8.12e2": 812,
        "-.5": -0.5,
        "5.": 5,
    }
    invalid = [
        *"A . 1203F 12D 7,311 NaN Infinity 0x10 1e".split(),
        "",
        " ",
        "12\n",
        "\t12",
        "1 2",
        None,
    ]
    df = make_single_column_df(spark, "STRING", [*valid, *invalid])
    assert collect_values(df.select(as_number(df, "value"))) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    ("data_type", "printed"),
    [
        (
            "DOUBLE",
            {
                2.0: "2",
                12.5: "12.5",
                1.25e7: "12500000",
                12345678.25: "12345678.25",
                -0.0: "0",
                None: None,
            },
        ),
        (
            "DOUBLE",
            {
                1e-7: "0.0000001",
                -0.25: "-0.25",
                1e22: "1" + "0" * 22,
                0.1 + 0.2: "0.30000000000000004",
            },
        ),
        ("FLOAT", {0.1: "0.1", 3.0: "3"}),
        ("DECIMAL(6, 2)", {Decimal("12.50"): "12.5", Decimal("100.00"): "100"}),
        ("BOOLEAN", {True: "TRUE", False: "FALSE"}),
        ("STRING", {" 02.0 ": " 02.0 "}),
    ],
)
def test_stringify_is_consistent_across_types(spark, data_type, printed):
    assert collect_values(
        stringify(make_single_column_df(spark, data_type, printed))
    ) == list(printed.values())


def test_values_resembling_missing_codes_are_preserved(spark):
    non_missing = ["-7", "-9.0", "-99999", "-88888888", "NA", "9", "c"]
    df = make_single_column_df(
        spark, "STRING", [*MISSING_VALUE_CODES, "", None, *non_missing]
    )
    assert (
        collect_values(df.selectExpr(missing_to_null_sql("value")))
        == [None] * 22 + non_missing
    )


def test_file_year_is_first_four_consecutive_digits(spark):
    years = {"XA_SID_2015q4_CORE": 2015, "a123_20169": 2016, "undated": None}
    assert collect_values(
        make_single_column_df(spark, "STRING", years).select(file_year("value"))
    ) == list(years.values())
    assert [parse_year(name) for name in years] == list(years.values())


def test_duplicate_column_names_skip_existing_suffixes(spark):
    names = ["a", "a", "a.1", "a", "a.1", "a.03", "A"]
    columns_df = create_metadata_df(
        spark,
        [("d", *entry) for entry in enumerate(names)],
        "dataset STRING, position INT, column_name STRING",
    )
    unique_names_df = (
        with_unique_names(columns_df, ["dataset"])
        .orderBy("position")
        .select("column_name")
    )
    assert collect_values(unique_names_df) == [
        "a",
        "a.2",
        "a.1",
        "a.3",
        "a.1.1",
        "a.03",
        "A",
    ]


def test_union_matches_names_case_insensitively_and_stringifies_mismatched_types(spark):
    earlier_df = create_metadata_df(
        spark,
        [(12345678.0, 2, 1)],
        "VisitLink DOUBLE, DISPuniform INT, `only.here` INT",
    )
    later_df = create_metadata_df(
        spark, [("x", 5, 12345678)], "added STRING, DISPUNIFORM INT, VISITLINK BIGINT"
    )
    assert stack_by_name([earlier_df, later_df]).collect() == [
        ("12345678", 2, 1, None),
        ("12345678", 5, None, "x"),
    ]
    assert union_common_columns([earlier_df, later_df]).columns == [
        "VisitLink",
        "DISPuniform",
    ]
