"""Detect and remove benchmark contamination in a training corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.documents import document_key, unwrap_rows, wrap_rows
from wardline.llm.positional_index import (
    PositionalIndex,
    build_index,
    find_phrases,
    tokenize_words,
)
from wardline.operators.lookups import join_lookup
from wardline.sources.scratch import materialize
from wardline.sources.sizes import broadcast_if_small

WINDOW_WORDS = 10
DOCUMENT_KEY_COLUMNS = ["segment", "doc_no"]


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id, phrase_id`` for each distinct sliding window of ``window_words`` words in an item.

    ``phrase_id`` is the window's words joined by spaces. An item shorter than the window size
    produces a single window, and an item with no words produces none.
    """
    items_df = benchmark.select(
        "item_id", tokenize_words("text").alias("words")
    ).filter("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return items_df.select("item_id", F.explode(windows).alias("phrase_id")).distinct()


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id, doc_key, n_words, n_hit, hit_spans, item_ids`` for every indexed document.

    A word is a hit if it falls within a match for a window of a benchmark item (``item_id, text``).
    A match may contain up to ``slop`` inserted words. ``hit_spans`` holds the merged spans of hit
    words, and ``item_ids`` holds the items with a matching window. Both are sorted.

    Null and empty texts have no words. Duplicate documents each produce a row, while duplicate items
    count once. An item with a null id produces hits but is omitted from ``item_ids``. Other columns
    are ignored, and long texts are not truncated. An empty benchmark produces no hits, and an empty
    corpus returns no rows.
    """
    windows_df = materialize(build_benchmark_windows(benchmark, window_words))
    phrases_df = (
        windows_df.select("phrase_id")
        .distinct()
        .withColumn("words", F.split("phrase_id", " "))
    )
    matches_df = materialize(
        find_phrases(index, phrases_df, slop).select(
            *DOCUMENT_KEY_COLUMNS, "phrase_id", "start", "end"
        )
    )
    item_ids_df = (
        join_lookup(
            matches_df.select(*DOCUMENT_KEY_COLUMNS, "phrase_id").distinct(),
            windows_df,
            ["phrase_id"],
            DOCUMENT_KEY_COLUMNS,
            "inner",
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    joined_df = index.documents.join(
        _aggregate_hit_spans(matches_df), DOCUMENT_KEY_COLUMNS, "left"
    ).join(item_ids_df, DOCUMENT_KEY_COLUMNS, "left")
    return joined_df.selectExpr(
        "doc_id",
        "doc_key",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(hit_spans, array()) AS hit_spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def _aggregate_hit_spans(matches_df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_starts_df = matches_df.withColumn(
        "opening",
        F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start")),
    )
    spans_df = (
        span_starts_df.withColumn("start", F.max("opening").over(window_spec))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"))
    )
    return spans_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_spans"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns."""
    contamination_df = find_contamination(
        build_index(documents), benchmark, window_words, slop
    )
    contaminated_keys_df = broadcast_if_small(
        materialize(contamination_df.filter("n_hit > 0").select("doc_key").distinct())
    )
    return unwrap_rows(
        wrap_rows(documents, document_key()).join(
            contaminated_keys_df, "doc_key", "anti"
        ),
        documents,
    )
