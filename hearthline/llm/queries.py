"""Predefined queries over a directory containing the Parquet tables ``documents``, ``benchmark`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.llm.decontamination import find_contamination
from hearthline.llm.expressions import TEXT_EXPR
from hearthline.llm.line_dedup import dedup_lines
from hearthline.llm.main_text import extract_main_text
from hearthline.llm.near_duplicates import cluster_near_duplicates
from hearthline.llm.personal_data import PII_KINDS, find_personal_data
from hearthline.llm.quality import evaluate_documents
from hearthline.llm.repeated_spans import remove_repeated_spans
from hearthline.llm.sentence_pieces import PieceModel, encode
from hearthline.llm.sharding import write_shards
from hearthline.llm.spans import covered_length_sql
from hearthline.llm.url_filter import UrlRule, apply_rules, filter_urls, train_url_model
from hearthline.scratch import new_scratch_path

SHARDS = 16
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
TOKEN_DIGESTS = (
    "bigint(size(ids)) AS n_tokens",
    "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize the matching items."""
    contamination = find_contamination(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plain-text PII counts by kind, and all its spans including obfuscated ones."""

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')"

    plain_spans = "filter(personal_spans, span -> NOT span.disguised)"
    return find_personal_data(_read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({plain_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans(plain_spans)}, 256) AS base_sha256",
        f"{format_spans('personal_spans')} AS spans",
        f"bigint(size(personal_spans) - size({plain_spans})) AS n_disguised",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its representative document."""
    return cluster_near_duplicates(_read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(_read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with checksums of the token ids and the decoded text."""
    encoded = encode(
        _read_table(spark, data_dir, "documents"), PieceModel.load(), decode_again=True
    )
    return encoded.selectExpr("doc_id", *TOKEN_DIGESTS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL. URLs matched by a rule are the training data for classifying the rest."""
    pages = _read_table(spark, data_dir, "pages")
    model = train_url_model(
        apply_rules(pages, URL_RULES).selectExpr("url", "verdict = 'block' AS blocked")
    )
    return filter_urls(pages, URL_RULES, model).drop("url")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and checksum the remaining bytes."""
    return remove_repeated_spans(_read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        f"bigint(octet_length({TEXT_EXPR})) AS n_bytes",
        f"{covered_length_sql('removed_spans')} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing blocks of lines that appear in earlier documents."""
    return dedup_lines(_read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_removed_lines",
        "bigint(size(removed_lines)) AS n_removed_blocks",
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and host-level result."""
    return evaluate_documents(_read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 16 shuffled shards in the shared scratch directory, and list the rows written."""
    written = write_shards(
        _read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "shards"),
        SHARDS,
    )
    return written.selectExpr(
        "doc_id",
        f"octet_length({TEXT_EXPR}) + 1L AS size",
        f"crc32({TEXT_EXPR}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
