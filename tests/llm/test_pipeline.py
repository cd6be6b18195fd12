import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    CLASHING_COLUMNS,
    replace_random_words,
    sort_rows,
    generate_text,
)
from tests.support import make_arrow_table, rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string, n_chars long, " + ", ".join(
    f"{name} string" for name in CLASHING_COLUMNS
)


def write_tables(data_dir, documents, benchmark_items):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, documents), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id long, text string", benchmark_items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text("original", 300)
    question = generate_text("question", 15)
    unique_text = generate_text("own", 60)
    documents = [
        (10, original, "b"),
        (11, "too short", "b"),
        (12, f"{original}\n{unique_text}", "b"),
        (13, replace_random_words(original, 1, 2), "b"),
        (14, f"{generate_text('leak', 60)} {question.upper()} {question}", "b"),
        *EDGE_CASE_ROWS,
    ]
    result_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents, [(1, question), (2, None)])
    )
    assert sort_rows(rows(result_df, "doc_id")) == sort_rows(
        (doc_id,) for doc_id in (4, 5, 6, 6, 10, 12, None)
    )
    assert rows(
        result_df.filter(
            f"decoded_sha256 = sha2('{unique_text}', 256) AND n_tokens = size(ids)"
        ),
        "doc_id",
    ) == [(12,)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
