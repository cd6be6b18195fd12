import random
import re

import duckdb
import numpy as np
import pyarrow as pa

from hearthline.catalog import get_equivalent_sql
from hearthline.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
from hearthline.llm.hashing import hash_words
from hearthline.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import assert_same_rows, make_df, rows

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1) if item_words else ():
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


def test_find_contamination_matches_brute_force(spark, large_table_plans):
    rng = random.Random(3)

    def generate_repetitive_text(num_words):
        return "".join(
            rng.choice(["Ja", "ja", "ÉÉ"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    passage = generate_text("passage", 30).split()
    items = [
        (item_id, generate_repetitive_text(size))
        for item_id, size in enumerate([7, 9, 10, 11, 25])
    ]
    items += [
        (10, " ".join(passage)),
        (10, " ".join(passage)),
        (11, None),
        (12, "?!"),
        (13, "solo"),
        (None, "no id"),
    ]
    texts = [generate_repetitive_text(rng.randint(0, 150)) for _ in range(60)] + [
        "Solo, with no ID",
        "ja " * 300,
    ]
    texts += [
        f"{generate_text(size, 5)} {' '.join(passage[start:][:size])} end"
        for start in range(12)
        for size in (9, 10, 14)
    ]
    texts += [" ".join(passage[:5]), " ".join(passage[5:10])]
    input_rows = [*enumerate(texts, 10), *(row[:2] for row in EDGE_CASE_ROWS)]
    result_df = find_contamination(
        make_documents_df(spark, input_rows), make_df(spark, ITEM_SCHEMA, items)
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in input_rows
    ]
    assert sort_rows(
        rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
    ) == sort_rows(expected)


def test_winnowing_selects_a_third_of_ngrams_and_covers_every_window():
    positions, _ = Winnowing().select(
        *hash_words(pa.array([generate_text("dense", 5000)]))
    )
    assert 0.3 < len(positions) / 5000 < 0.37 and np.diff(positions).max() <= 5


def test_drops_contaminated_documents_and_preserves_columns(spark, awkward):
    clean_df = drop_contaminated(
        awkward, make_df(spark, ITEM_SCHEMA, [(1, generate_text("one", 12))])
    )
    assert clean_df.columns == awkward.columns
    assert sort_rows(rows(clean_df, "doc_id", "text", "source")) == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] != generate_text("one", 60)
    )


def test_handles_empty_inputs(spark, awkward, empty):
    assert find_contamination(
        empty, make_df(spark, ITEM_SCHEMA, [(1, "a b")])
    ).isEmpty()
    assert rows(
        find_contamination(awkward, make_df(spark, ITEM_SCHEMA, [])), "n_hit"
    ) == [(0,)] * len(EDGE_CASE_ROWS)


def test_benchmark_overlap_matches_equivalent_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_equivalent_sql(benchmark_overlap)).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(rows(benchmark_overlap(spark, sample_dir)), expected)
