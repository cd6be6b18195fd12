"""Corpus preprocessing pipeline: quality filtering, line dedup, near-dedup, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. See each stage's operator for how it handles null texts and ids, duplicate rows
and empty tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.llm.decontamination import drop_contaminated
from hearthline.llm.line_dedup import drop_repeated_blocks
from hearthline.llm.near_duplicates import drop_near_duplicates
from hearthline.llm.quality import drop_low_quality
from hearthline.llm.queries import TOKEN_DIGESTS
from hearthline.llm.sentence_pieces import PieceModel, encode
from hearthline.scratch import materialize_and_clean_up, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or whose source mostly fails."""
    return drop_low_quality(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text blocks already seen in earlier documents, and drop documents that end up empty."""
    return drop_repeated_blocks(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with checksums of the ids and the decoded text."""
    return encode(docs, PieceModel.load(), decode_again=True).selectExpr(
        "doc_id", *TOKEN_DIGESTS, "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
