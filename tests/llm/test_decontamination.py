"""Test benchmark decontamination and compare positional index searches with a brute-force scan."""

import random
import re

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import corpus, edge_case_rows, table
from wardline.llm.decontamination import drop_contaminated, find_contamination
from wardline.llm.positional_index import build_index, find_phrases, read_index
from wardline.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap

QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "Short, item!"),
    (8, None),
    (7, "?!"),
    (None, "nameless words"),
]
CONTAMINATION_ROWS = [
    (1, f"Intro: {QUESTION.upper()}; outro"),
    (
        2,
        "two-three-four five six seven eight nine ten eleven and a short item short item",
    ),
    (3, "one two three four five six seven eight nine"),
    (4, "ten eleven twelve short"),
    (5, "item one two three four five and six seven eight nine ten"),
    (6, "some nameless words"),
    (None, "short item"),
]


def benchmark(spark, items):
    return table(spark, items, "item_id BIGINT, text STRING")


def scan(words: list[str], phrase: list[str], slop: int):
    for start in (pos for pos, word in enumerate(words) if [word] == phrase[:1]):
        n_matched = 0
        for pos in range(start, min(len(words), start + len(phrase) + slop)):
            n_matched += words[pos] == phrase[n_matched]
            if n_matched == len(phrase):
                yield start, pos + 1
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_exact_and_proximity_matches_in_persisted_index(
    spark, shuffled_lookups, tmp_path, slop
):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [9, 5, 3, 1, 0.2], k=rng.randint(0, 60)) for _ in range(30)
    ]
    phrases = [rng.choices("abcde", k=rng.randint(1, 4)) for _ in range(25)] + [
        [],
        ["a", "z"],
        ["a"] * 3,
    ]
    path = str(tmp_path / "index")
    build_index(
        corpus(spark, list(enumerate(map(" ".join, texts)))), path, segment_bytes=500
    )
    phrases_df = table(
        spark, list(enumerate(phrases)), "phrase_id INT, words ARRAY<STRING>"
    )
    matches_df = find_phrases(
        read_index(spark, path), phrases_df, slop, phrases_per_block=10
    )
    expected = [
        (phrase_id, doc_id, *span)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for span in scan(words, phrase, slop)
    ]
    assert_same_rows(
        matches_df.select("phrase_id", "doc_id", "start", "end").collect(), expected
    )


def test_find_contamination_handles_injected_overlaps_and_edge_cases(spark):
    index = build_index(corpus(spark, CONTAMINATION_ROWS + edge_case_rows()))
    result = find_contamination(index, benchmark(spark, BENCHMARK_ITEMS)).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            list(map(tuple, row.hit_spans)),
            row.item_ids,
        )
        for row in result
    ]
    expected = [
        (1, 14, 12, [(1, 13)], [10]),
        (2, 16, 14, [(0, 10), (12, 16)], [9, 10]),
        (3, 9, 0, [], []),
        (4, 4, 0, [], []),
        (5, 12, 0, [], []),
        (6, 3, 2, [(1, 3)], []),
        (None, 2, 2, [(0, 2)], [9]),
    ]
    for doc_id, text in edge_case_rows():
        expected.append(
            (
                doc_id,
                len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")),
                0,
                [],
                [],
            )
        )
    assert_same_rows(actual, expected)


def test_drop_contaminated_detects_inserted_word_with_slop(spark):
    documents = corpus(spark, CONTAMINATION_ROWS + edge_case_rows())
    clean_df = drop_contaminated(documents, benchmark(spark, BENCHMARK_ITEMS), slop=1)
    assert clean_df.dtypes == documents.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(),
        CONTAMINATION_ROWS[2:4] + edge_case_rows(),
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (CONTAMINATION_ROWS, []), ([(1, None)], BENCHMARK_ITEMS)],
)
def test_drops_no_rows_for_empty_inputs(spark, rows, items):
    assert drop_contaminated(
        corpus(spark, rows), benchmark(spark, items)
    ).count() == len(rows)


def test_benchmark_overlap_matches_sql(spark, small_tables):
    assert_matches_sql(
        benchmark_overlap(spark, small_tables), BENCHMARK_OVERLAP_SQL, small_tables
    )
