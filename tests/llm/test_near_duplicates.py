import itertools
import math
from collections import Counter

import numpy as np
import pytest

from hearthline.llm import near_duplicates, tallies
from hearthline.llm.hashing import mix64
from hearthline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from hearthline.llm.weighted_sampling import consistent_weighted_samples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_numbered_documents_df,
    generate_text,
)
from tests.support import rows


def brute_force_classes(texts):
    """Label each text with the lowest index in its connected component, linking pairs with weighted Jaccard >= 0.8."""
    shingles = {}
    for text in set(texts):
        words = text.lower().split()
        shingles[text] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(shingle for counts in shingles.values() for shingle in counts)
    idf = {
        shingle: round(1024 * (2 - math.log(count, len(shingles))))
        for shingle, count in doc_freq.items()
    }
    weights = [
        Counter(
            {shingle: count * idf[shingle] for shingle, count in shingles[text].items()}
        )
        for text in texts
    ]
    labels = list(range(len(texts)))
    for left, right in itertools.combinations(range(len(texts)), 2):
        intersection = sum(
            min(weights[left][shingle], weights[right][shingle])
            for shingle in weights[left].keys() & weights[right]
        )
        if (
            intersection
            / (weights[left].total() + weights[right].total() - intersection)
            >= 0.8
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("factor", [1, 1.25, 2, 5])
def test_sample_collision_rate_approximates_weighted_jaccard(factor):
    hashes = mix64(np.arange(1, 301, dtype=np.uint64))
    left_weights = np.random.default_rng(0).integers(1000, 3000, 300)
    right_weights = left_weights[:270] * np.where(np.arange(270) % 2, factor, 1)
    similarity = left_weights[:270].sum() / (
        right_weights.sum() + left_weights[270:].sum()
    )
    collision_rate = np.mean(
        consistent_weighted_samples(hashes, left_weights, 4000)
        == consistent_weighted_samples(hashes[:270], right_weights, 4000)
    )
    assert collision_rate == pytest.approx(similarity, abs=0.03)


def test_clusters_match_brute_force_when_candidate_groups_are_split(
    spark, monkeypatch, large_table_plans
):
    monkeypatch.setattr(near_duplicates, "TILE_LOAD", 4096)
    monkeypatch.setattr(tallies, "MIN_BLOCK_BYTES", 20_000)
    base_text = generate_text("family", 200)
    pair_text = generate_text("pair", 300)
    texts = [replace_random_words(base_text, seed, seed % 7) for seed in range(70)]
    chain = [generate_text("chain", 200)]
    for seed in range(100, 112):
        chain.append(replace_random_words(chain[-1], seed, 3))
    texts += (
        chain[::2]
        + chain[1::2]
        + [
            pair_text,
            replace_random_words(pair_text, 200, 5),
            replace_random_words(pair_text, 201, 40),
            pair_text + " " + pair_text,
        ]
    )
    texts += [
        f"{generate_text('shared', 60)} {generate_text(seed, 60)}" for seed in range(20)
    ] + ["two words", "Two  WORDS", "two"]
    expected = brute_force_classes(texts)
    actual = rows(
        cluster_near_duplicates(make_numbered_documents_df(spark, texts)).orderBy(
            "doc_id"
        ),
        "class_id",
        "class_size",
    )
    assert actual == [(label, expected.count(label)) for label in expected]
    assert len(set(expected[:70])) > 5 and len(set(expected[70:83])) == 1


def test_keeps_exactly_one_row_per_cluster(spark):
    df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (0, replace_random_words(LONG_TEXT, 1, 20), "c")]
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    expected = [
        (0, "c"),
        (1, "a"),
        (3, None),
        (5, "b"),
        (6, None),
        (6, "b"),
        (None, "b"),
    ]
    assert sort_rows(rows(deduped_df, "doc_id", "source")) == sort_rows(expected)


def test_empty_input_returns_no_clusters(empty):
    assert cluster_near_duplicates(empty).collect() == []
