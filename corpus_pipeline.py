"""Corpus preprocessing pipeline: filter, deduplicate, redact and pack raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from scoutlake.checkpoints import materialize_parquet_with_count
from scoutlake.llm.jobs import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    fit_toxicity_chain,
    read_corpus,
)
from scoutlake.llm.minhash_dedup import MinHashSettings, drop_near_duplicates
from scoutlake.llm.packing import pack_mixture
from scoutlake.llm.quality_rules import filter_by_quality
from scoutlake.llm.secret_scan import redact_secrets
from scoutlake.llm.tokenizing import resolve_tokenizer_path
from scoutlake.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``.

    Documents with null or empty text cannot be classified and are kept. If there are no labels, nothing is dropped.
    """
    return drop_toxic(docs, fit_toxicity_chain(spark, sf_dir), "toxic")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality threshold. Null or empty text is too short; there is no maximum length."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest id in each cluster.

    If that id is repeated, only one of its rows is kept. Rows with no words or a null id form singleton clusters.
    """
    return drop_near_duplicates(docs, MinHashSettings(shingle_words=5, similarity=0.8))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences that preserve the source mixture.

    Returns one row per segment, with its token ids. Null or empty text yields only the end-of-document token.
    """
    segments = pack_mixture(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty corpus produces an empty result.

    Each stage's output is written to the checkpoint directory as Parquet and read back, so losing an executor
    recomputes at most the current stage.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs, _ = materialize_parquet_with_count(stage(spark, docs, sf_dir))
    return docs
