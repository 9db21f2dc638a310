"""Jobs that apply the operators to corpus tables and return results compact enough to store and compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, col, crc32, lit

from scoutlake.llm.chat_tree import format_as_trees, read_trees
from scoutlake.llm.embedding_dedup import embedding_duplicate_groups
from scoutlake.llm.expressions import span_report
from scoutlake.llm.minhash_dedup import MinHashSettings, near_duplicate_groups
from scoutlake.llm.packing import pack_mixture
from scoutlake.llm.personal_data import CERTAIN_KINDS, find_personal_data
from scoutlake.llm.quality_rules import REPEATED_PHRASES, TOO_SHORT, apply_quality_rules
from scoutlake.llm.secret_scan import PATTERNS, find_secrets
from scoutlake.llm.sentence_pieces import decode_pieces, encode_pieces
from scoutlake.llm.tokenizing import resolve_tokenizer_path
from scoutlake.llm.toxicity import ToxicityChain, score_toxicity, train_chain
from scoutlake.sources.dataset import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
CHAT_TOKENIZER = "byte_bpe_50k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a full table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, table))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences that each match the corpus's source distribution.

    Returns one row per document chunk, with a checksum in place of its token ids.
    """
    chunks_df = pack_mixture(
        read_corpus(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and return each document's main counts and failed rules.

    ``base_failed`` flags documents that are too short or highly repetitive.
    """
    quality_df = apply_quality_rules(read_corpus(spark, data_dir))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id",
        *(f"quality.counts.{name}" for name in count_fields),
        arrays_overlap(
            "quality.failed", lit([TOO_SHORT.name, REPEATED_PHRASES.name])
        ).alias("base_failed"),
        "quality.kept",
        array_join("quality.failed", ",").alias("failed_rules"),
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.95, marking each group's minimum id as kept."""
    return embedding_duplicate_groups(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def round_trip_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning hashes of the token ids and decoded text.

    ``aligned_bytes`` is the length of the original text's byte range covered by the token spans.
    """
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded_df = decode_pieces(
        encode_pieces(read_corpus(spark, data_dir), model_path), model_path
    )
    # to_json serializes the array into a single buffer, whereas joining it would allocate a string per id.
    return decoded_df.selectExpr(
        "*", "binary(to_json(pieces.ids)) AS _listed"
    ).selectExpr(
        "doc_id",
        "bigint(size(pieces.ids)) AS n_tokens",
        "sha2(substring(_listed, 2, length(_listed) - 2), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(pieces.ends, -1) - get(pieces.starts, 0), 0)) AS aligned_bytes",
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles, marking each group's minimum id as kept."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), MinHashSettings(shingle_words=3, similarity=0.85)
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts and a hash of those matching known patterns."""
    secrets_df = find_secrets(read_corpus(spark, data_dir))
    return secrets_df.select(
        "doc_id",
        *span_report(
            col("secrets"), lambda span: span["kind"].isin(*PATTERNS), [*PATTERNS]
        ),
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a hash of those flagged as ``certain``."""
    pii_df = find_personal_data(read_corpus(spark, data_dir))
    return pii_df.select(
        "doc_id",
        *span_report(col("personal_data"), lambda span: span["certain"], CERTAIN_KINDS),
    )


def judge_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict spam and toxicity probabilities for each document, marking non-toxic documents as kept."""
    scored_df = score_toxicity(
        read_corpus(spark, data_dir), fit_toxicity_chain(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        col("toxicity.spam").alias("spam_probability"),
        col("toxicity.toxic").alias("toxic_probability"),
        (col("toxicity.toxic") > threshold).alias("toxic"),
        (col("toxicity.toxic") <= threshold).alias("kept"),
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Train a classifier chain on the corpus's ``labels`` table: ``spam`` (low quality), then ``toxic``."""
    labels_df = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    return train_chain(read_corpus(spark, data_dir), labels_df, ["spam", "toxic"])


def round_trip_conversations(
    turns_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations as prefix trees, read them back, and hash each conversation's turns and loss text."""
    tokenizer_path = resolve_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
    return read_trees(
        format_as_trees(turns_df, tokenizer_path), tokenizer_path
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
