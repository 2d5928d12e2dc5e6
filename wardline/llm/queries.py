"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import byte_bpe, quality
from wardline.llm.additive_model import AdditiveModel
from wardline.llm.decontamination import find_contamination
from wardline.llm.licenses import scan_licenses
from wardline.llm.main_text import extract_main_text
from wardline.llm.pii_surrogates import replace_personal_data
from wardline.llm.positional_index import build_index
from wardline.llm.repeated_passages import remove_repeated_passages
from wardline.llm.simhash import near_duplicate_groups
from wardline.llm.top_k import quantize, top_k_inner_products
from wardline.llm.warc_captures import (
    PAGE_ID_FIELD,
    archive_pages,
    assemble_captures,
    resolve_revisits,
)
from wardline.llm.warc_files import read_warc
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.tables import read_table

# Set your own secret for real data: surrogates generated with the public default key are open to dictionary attacks.
SURROGATE_KEY_SETTING = "spark.wardline.surrogates.secret"
PUBLIC_SURROGATE_KEY = "public key for trials"

FOLDS = 5
VECTOR_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NEIGHBOURS = 5

ARCHIVED_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest, url
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM measured
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to, url, 1 AS n_requests
FROM linked
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each capture's payload metadata and revisit reference."""
    archive_dir = f"{create_scratch_folder(spark, 'archives')}/pages"
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    captures = resolve_revisits(
        assemble_captures(read_warc(spark, archive_dir, payloads=False))
    )

    def extract_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0)["fields"][PAGE_ID_FIELD].cast("long")

    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        F.coalesce("original.response.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.response.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        F.col("response.target_uri").alias("url"),
        F.size("requests").alias("n_requests"),
    )


def tokenize_and_verify(documents: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, with SHA-256 digests of the ids and of the decoded bytes."""
    return byte_bpe.encode(
        documents, byte_bpe.read_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of both results."""
    return tokenize_and_verify(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to the public default."""
    return spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and report the number and kinds of replacements."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, surrogate_key(spark)).select(
        "doc_id",
        "text",
        F.size("replacements").cast("long").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("replacements.kind")), ",").alias(
            "kinds"
        ),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their most restrictive category, and the match locations."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("license_ids", ",").alias("licenses"),
        "category",
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        "matches",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT id AS item_id, len(run) AS size, array_to_string(run, ' ') AS phrase
    FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), passages AS (
    SELECT id, place, array_to_string(run[:size], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(run) WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM passages JOIN windows USING (phrase)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching items."""
    index = build_index(read_table(spark, data_dir, "documents"))
    sorted_item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return find_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(
        F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0
    ).withColumnRenamed("vec_id", "query_id")
    return top_k_inner_products(queries, vectors, NEIGHBOURS)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% test split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def fit_quality_on_train_split(documents: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality model on the labels in ``data_dir``, excluding the held-out split."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return quality.train_quality_model(documents, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    score = quality.quality_score(fit_quality_on_train_split(documents, data_dir))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )
