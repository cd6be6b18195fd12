"""Tests on the full sample tables for reports whose values are not already checked by the operator tests."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from hearthline.llm import queries
from tests.llm import test_quality, test_repeated_spans
from tests.llm.test_sharding import assert_balanced_and_contiguous

REPORTS = "duplicate_classes url_verdicts repeated_bytes deduplicated_lines quality_verdicts shuffled_shards".split()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def report(spark, sample_dir):
    """Yield a lookup from report name to rows keyed by ID. Reports run concurrently because they mostly wait."""

    def run_report(name):
        report_rows = getattr(queries, name)(spark.newSession(), sample_dir).collect()
        assert len({row[0] for row in report_rows}) == len(report_rows)
        return {row[0]: row for row in report_rows}

    with ThreadPoolExecutor(len(REPORTS)) as pool:
        futures = {name: pool.submit(run_report, name) for name in REPORTS}
        yield lambda name: futures[name].result()


def test_duplicates_share_class_labelled_by_lowest_doc_id(report, texts):
    classes = {
        doc_id: row.class_id for doc_id, row in report("duplicate_classes").items()
    }
    assert set(classes) == set(texts) and all(
        classes[label] == label <= doc_id for doc_id, label in classes.items()
    )
    assert (
        len({(text, classes[doc_id]) for doc_id, text in texts.items()})
        == len(set(texts.values()))
        < len(texts)
    )


def test_every_url_is_classified_and_rules_take_precedence(report, sample_dir):
    verdicts_by_rule = {
        rule.host + rule.path: [rule.verdict] for rule in queries.URL_RULES
    } | {None: ["allow", "block"]}
    assert len(report("url_verdicts")) == len(
        pq.read_table(f"{sample_dir}/pages.parquet")
    )
    assert all(
        row.verdict in verdicts_by_rule[row.rule]
        for row in report("url_verdicts").values()
    )


def test_repeated_bytes_match_brute_force(report, texts):
    for doc_id, spans, kept_bytes in test_repeated_spans.brute_force_span_dedup(
        list(texts.items()), 200
    ):
        size = len(texts[doc_id].encode())
        expected = (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        assert report("repeated_bytes")[doc_id] == expected


def test_line_dedup_removes_duplicates_and_preserves_distinct_lines(report, texts):
    before = Counter("\n".join(texts.values()).split("\n"))
    after = Counter(
        "\n".join(
            row.text for row in report("deduplicated_lines").values() if row.text
        ).split("\n")
    )
    n_removed = sum(
        row.n_removed_lines for row in report("deduplicated_lines").values()
    )
    assert set(after) == set(before) and before.total() - after.total() == n_removed > 0


def test_quality_metrics_match_brute_force_and_verdicts_match_labels(
    report, texts, sample_dir
):
    verdicts = report("quality_verdicts")
    for doc_id, text in texts.items():
        metrics = test_quality.brute_force_metrics(text)
        assert verdicts[doc_id][1:7] == (
            *metrics,
            metrics[0] < 50 or 2 * metrics[4] > metrics[0],
        )
    for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist():
        row = verdicts[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_shard_files_contain_each_document_exactly_once(report, texts):
    shard_rows = report("shuffled_shards")
    assert_balanced_and_contiguous(
        [(row.shard, row.slot) for row in shard_rows.values()], queries.SHARDS
    )
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row.size, row.text_crc32) for doc_id, row in shard_rows.items()
    } == expected
