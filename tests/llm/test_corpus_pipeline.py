"""Test that every stage is reflected in the pipeline output. All texts and the email address are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import edge_case_rows, generate_text, table
from wardline.llm.byte_bpe import read_vocabulary

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, n_chars BIGINT"


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    documents = table(
        spark,
        [(doc_id, text, text and len(text) or None) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return documents


def test_pipeline_handles_injected_issues_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {seed: generate_text(seed, 30 + 9 * seed) for seed in range(40)}
    spam = {
        seed: generate_text(seed, 30 + 9 * (seed - 100)).upper().replace(" ", "!! ")
        for seed in range(100, 140)
    }
    question = generate_text(200, 20)
    injected = {
        50: clean[39],
        51: clean[38].replace(" ", "  ", 1),
        52: f"{generate_text(52, 90)} {question}",
    }
    injected[53] = f"{generate_text(53, 200)} jo@mail.example {generate_text(54, 9)}"
    labels = [(seed, int(seed < 100)) for seed in clean | spam if seed % 4]
    write_tables(
        spark,
        tmp_path,
        [*(clean | spam | injected).items(), *edge_case_rows()],
        labels,
        [(1, question)],
    )

    tokens_by_id = {rank: token for token, rank in read_vocabulary().ranks.items()}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [row.doc_id for row in result].count(905) == 1
    texts = {
        row.doc_id: b"".join(map(tokens_by_id.get, row.token_ids)).decode()
        for row in result
    }
    texts = {doc_id: text for doc_id, text in texts.items() if doc_id in range(900)}
    pseudonymized = texts.pop(53)
    assert "jo@mail" not in pseudonymized and len(pseudonymized) == len(injected[53])
    assert texts == clean


def test_pseudonymize_updates_n_chars_only_for_modified_text(spark, tmp_path):
    rows = [(1, "Mr. Xu", 6), (2, "unchanged", None)]
    result = corpus_pipeline.pseudonymize(
        spark, table(spark, rows, DOCUMENT_SCHEMA), str(tmp_path)
    )
    changed, unchanged = result.orderBy("doc_id").collect()
    assert changed.n_chars == len(changed.text) > 6 and unchanged.n_chars is None
    assert changed.replacements == "extra replacements"


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_preserves_schema(spark, tmp_path, name, stage):
    documents = write_tables(spark, tmp_path, [], [], [])
    result = stage(spark, documents, str(tmp_path))
    assert result.isEmpty()
    assert result.dtypes == documents.dtypes or name == corpus_pipeline.STAGES[-1][0]
