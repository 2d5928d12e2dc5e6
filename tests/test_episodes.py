"""Tests for episodes, continuous stays and follow-up windows, using hand-picked visit days."""

from tests.comparison import assert_same_rows
from wardline.operators import episodes
from wardline.operators.episodes import continuous_stays, index_visit_windows
from wardline.sources.scratch import materialize
from wardline.sources.sizes import create_metadata_df


def test_revisits_do_not_extend_follow_up_window(spark, slicing):
    visits = [(1, 0, 5), (1, 20, 6), (1, 40, 8), (1, 40, 7), (1, 40, 7), (1, 60, 9)]
    visits += [(2, 0.5, 1), (2, 30.5, 2), (2, 30.75, 3)]
    visits = create_metadata_df(
        spark, visits, "visitlink BIGINT, day DOUBLE, record_key BIGINT"
    )
    expected = [
        (1, 1, 5, 0.0, 1),
        (1, 2, 7, 40.0, 2),
        (2, 1, 1, 0.5, 1),
        (2, 2, 3, 30.75, 0),
    ]
    assert_same_rows(index_visit_windows(visits).collect(), expected)


def test_long_visit_history_requires_few_materializations(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        episodes,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    visits_df = spark.range(0, 300, 1, 1).selectExpr(
        "1L AS visitlink", "id * 10.25D AS day", "id AS record_key"
    )
    expected = [(1, i + 1, 3 * i, 30.75 * i, 2) for i in range(100)]
    assert_same_rows(index_visit_windows(visits_df).collect(), expected)
    assert len(materialized_dfs) < 20


def test_short_stays_merge_into_overlapping_long_stay(spark):
    stays = [
        (1, 0, 10, 4, "A"),
        (1, 2, 1, 3, "B"),
        (1, 10, None, 2, None),
        (1, 11, -3, 1, "A"),
    ]
    stays = create_metadata_df(
        spark,
        stays,
        "visitlink BIGINT, day DOUBLE, los DOUBLE, record_key BIGINT, dshospid STRING",
    )
    assert_same_rows(
        continuous_stays(stays).collect(),
        [(1, 1, 0.0, 10.0, 3, 2, 4), (1, 2, 11.0, 11.0, 1, 1, 1)],
    )
