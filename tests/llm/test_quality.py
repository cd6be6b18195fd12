import random
import re
from collections import Counter

import numpy as np
import pytest

from hearthline.llm.quality import fit_beta_prior, drop_low_quality, evaluate_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "😀$ ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\u2028",
        "<|>",
        " ",
    ]
    texts = [
        "".join(rng.choices(rng.sample(fragments, 4), k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    documents = [
        *enumerate([*texts, "a a a", "a a a a"], 10),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    actual = rows(
        evaluate_documents(make_documents_df(spark, documents)),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_metrics(text or "")) for doc_id, text in documents
    )


def test_low_quality_host_is_rejected_only_with_enough_documents(
    spark, large_table_plans
):
    def make_host_rows(host, n_good, n_bad):
        return [(generate_text(f"{host}{i}", 60), host) for i in range(n_good)] + [
            ("$$$ buy", host)
        ] * n_bad

    documents = (
        make_host_rows("farm", 5, 45)
        + make_host_rows("tiny", 1, 2)
        + make_host_rows(None, 1, 20)
    )
    documents += [row for i in range(40) for row in make_host_rows(f"site{i}", 18, 2)]
    evaluated_df = evaluate_documents(
        make_documents_df(
            spark, [(doc_id, *row) for doc_id, row in enumerate(documents)]
        )
    )
    kept_counts = Counter(host for (host,) in rows(evaluated_df.filter("kept"), "host"))
    assert (
        kept_counts["farm"],
        kept_counts["tiny"],
        kept_counts[None],
        kept_counts["site0"],
    ) == (0, 1, 1, 18)


def test_beta_prior_recovers_host_failure_rate_distribution():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    prior = fit_beta_prior(
        len(sizes),
        sizes.sum(),
        failures.sum(),
        (sizes**2).sum(),
        (failures**2 / sizes).sum(),
    )
    assert prior == pytest.approx((2, 8), rel=0.05)


def test_drops_low_quality_documents_and_preserves_columns(spark):
    low_quality_rows = [
        (7, " | ".join(generate_text("menu", 60).split()), None),
        (8, "buy it now " * 30, None),
    ]
    df = make_documents_df(spark, EDGE_CASE_ROWS + low_quality_rows)
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert sort_rows(rows(filtered_df, "doc_id", "text", "source")) == sort_rows(
        EDGE_CASE_ROWS[3:]
    )


def test_empty_input_returns_no_rows(empty):
    assert evaluate_documents(empty).collect() == []
