import random
import re
from collections import Counter

import numpy as np
import pytest

from hearthline.llm import repeated_spans, tallies
from hearthline.llm.repeated_spans import parse_phrases, remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
)
from tests.support import rows


def brute_force_span_dedup(documents, length):
    texts = [(text or "").encode() for _, text in documents]
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(documents, texts, windows):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def assert_equals_brute_force(spark, documents, length):
    result_rows = rows(
        remove_repeated_spans(make_documents_df(spark, documents), length),
        "doc_id",
        "removed_spans",
        "kept_bytes",
    )
    actual = [
        (doc_id, [tuple(span) for span in spans], bytes(kept_bytes))
        for doc_id, spans, kept_bytes in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_span_dedup(documents, length))


def test_removes_repeated_spans_within_and_across_documents(spark):
    base = generate_text("base", 400)
    passage = "".join(random.Random(0).choices("abcdefgh ", k=1000))
    texts = [
        base,
        replace_random_words(base, 1, 8),
        "a" * 200,
        "b" * 201,
        "xyz" * 100,
        "short",
        "short",
        f"{passage[700:]}|" * 2,
    ]
    texts += [
        f"{marker}{passage[start : start + size]}{marker}"
        for start, size in ((0, 199), (300, 200))
        for marker in "12"
    ]
    texts += [f"{letter}{generate_text('cut', 50)}{letter}" for letter in "éè"] + [
        base[:150],
        base[150:300],
    ]
    assert_equals_brute_force(
        spark, [*enumerate(texts, 10), *(row[:2] for row in EDGE_CASE_ROWS)], 200
    )


@pytest.mark.parametrize("length", [20, 200])
def test_high_frequency_phrases_are_matched_across_partitions(
    spark, monkeypatch, large_table_plans, length
):
    monkeypatch.setattr(repeated_spans, "CROWD", 4)
    monkeypatch.setattr(tallies, "MIN_BLOCK_BYTES", 10_000)
    rng = random.Random(length)
    passage = generate_text("crowd", 100)[: length * 9 // 10]

    def generate_noise():
        return "".join(rng.choices(["\0\0\0\0", "abab", "aaaa"], k=rng.randint(0, 12)))

    assert_equals_brute_force(
        spark,
        [
            (doc_id, generate_noise() + passage + generate_noise())
            for doc_id in range(300)
        ],
        length,
    )


def test_every_window_is_covered_by_exactly_one_phrase():
    data = np.frombuffer((generate_text("cover", 2000) + "=" * 500).encode(), np.uint8)
    phrases = parse_phrases(data, np.array([0, len(data)]), 200)
    covered_offsets = np.concatenate(
        [
            np.arange(start - lead, start + 1)
            for start, lead in zip(phrases.starts, phrases.leads)
        ]
    )
    assert covered_offsets[: len(data) - 199].tolist() == list(range(len(data) - 199))
    assert len(phrases.starts) < len(data) / 15


def test_empty_input_returns_no_rows(empty):
    assert remove_repeated_spans(empty).collect() == []
