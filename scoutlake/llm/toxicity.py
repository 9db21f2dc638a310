"""Toxicity scoring with a classifier chain: each linear model also uses earlier categories' probabilities."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from scoutlake.functions.sql import sql_name
from scoutlake.llm.expressions import sanitize_text
from scoutlake.llm.linear import SparseMatrix, fit_logistic, sigmoid
from scoutlake.llm.ragged import (
    Ragged,
    isin_bytes,
    find_runs,
    fingerprints,
    lengths_to_offsets,
    lengths_to_row_ids,
)
from scoutlake.llm.superminhash import shingle_sets
from scoutlake.llm.tasks import map_column

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
_STEM_BYTES = 5
# Term frequency (occurrences per word) at which a feature value saturates at 1.
_SATURATION_DENSITY = 0.02
# Feature selection thresholds: minimum document frequency among positive examples, and minimum G statistic.
_MIN_TEXTS, _MIN_EVIDENCE = 3, 12.0
# Assumed cost of a false negative relative to a false positive.
_FALSE_NEGATIVE_COST = 3.0
_SAMPLE_SCHEMA = "struct<hashes: array<int>, strengths: array<float>, family: bigint>"


class TermFeatures(NamedTuple):
    """The 32-bit hashes and feature values of each text's distinct terms."""

    hashes: pa.Array
    strengths: np.ndarray
    offsets: np.ndarray

    def matrix(self, vocabulary: np.ndarray) -> SparseMatrix:
        """Build a document-term matrix with one row per text and one column per term in ``vocabulary``."""
        columns = pc.index_in(self.hashes, pa.array(vocabulary))
        matched = pc.indices_nonzero(columns.is_valid()).to_numpy().astype(np.int64)
        rows = np.searchsorted(self.offsets, matched, "right") - 1
        shape = (len(self.offsets) - 1, len(vocabulary))
        return SparseMatrix(
            rows, columns.drop_null().to_numpy(), self.strengths[matched], shape
        )


@dataclass(frozen=True)
class CategoryModel:
    """Model for one category. ``weights`` covers ``vocabulary``, then earlier categories, then the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, terms: TermFeatures, previous_probs: np.ndarray) -> np.ndarray:
        return sigmoid(
            _build_feature_matrix(terms, self.vocabulary, previous_probs).times(
                self.weights
            )
        )


@dataclass(frozen=True)
class ToxicityChain:
    """Per-category models in chain order (``links``) and their cross-validated ``accuracy``."""

    links: dict[str, CategoryModel]
    accuracy: dict[str, float]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        terms = _terms(texts)
        probabilities = np.empty((len(texts), 0))
        for model in self.links.values():
            probabilities = np.column_stack(
                [probabilities, model.predict(terms, probabilities)]
            )
        return pa.StructArray.from_arrays(list(probabilities.T), list(self.links))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 10_000,
    folds: int = 5,
    max_terms: int = 1000,
    penalty: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityChain:
    """Fit one model per binary ``labels`` column in ``categories``, in order, on at most ``max_rows`` documents.

    Documents are sampled by id hash and are not truncated. Each model is trained on the earlier categories'
    *out-of-fold* probabilities, so their weights reflect performance on unseen texts. It uses up to ``max_terms``
    terms most strongly associated with its category, selected separately in each fold.

    A null label excludes the text from that category only. Exact duplicates and most near duplicates count once, and
    an id with several labels takes the maximum. A category with no labels predicts 0.5, which rejects nothing.
    """
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    label_aggs = [
        F.max(col(sql_name(name)).cast("double")).alias(f"label_{n}")
        for n, name in enumerate(categories)
    ]
    sample = _sample_training_data(
        texts, labels.groupBy(col(id_col).alias("id")).agg(*label_aggs), max_rows
    )
    hashes, strengths = (
        sample[name].combine_chunks() for name in ("hashes", "strengths")
    )
    terms = TermFeatures(hashes.flatten(), *Ragged.of_lists(strengths))
    fold_ids = np.arange(len(sample)) % folds

    chain = ToxicityChain({}, {})
    previous_probs = np.empty((len(sample), 0))
    for index, category in enumerate(categories):
        targets = sample[f"label_{index}"].to_numpy()
        has_label = ~np.isnan(targets)
        oof_probs = np.zeros(len(sample))
        trainer = _Trainer(terms, previous_probs, targets > 0.5, max_terms, penalty)
        for fold in range(folds):
            oof_probs[fold_ids == fold] = trainer.fit(
                has_label & (fold_ids != fold)
            ).predict(terms, previous_probs)[fold_ids == fold]
        chain.links[category] = trainer.fit(has_label)
        chain.accuracy[category] = float(
            np.sum(has_label & ((oof_probs > 0.5) == (targets > 0.5)))
            / max(has_label.sum(), 1)
        )
        previous_probs = np.column_stack([previous_probs, oof_probs])
    return chain


def score_toxicity(
    docs: DataFrame,
    chain: ToxicityChain,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add the struct ``output_col`` with each category's probability for the whole text.

    A null or empty text has no terms and gets the baseline probabilities. Long texts are scored by term density, so
    a single word does not flag them as toxic. Duplicate rows get identical results and empty input gives empty output.
    An existing ``output_col`` is overwritten; other columns are unchanged. No shuffle is required.
    """
    return docs.withColumn(output_col, _predict_probabilities(docs, chain, text_col))


def drop_toxic(
    docs: DataFrame,
    chain: ToxicityChain,
    category: str,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose probability for ``category`` is at most ``threshold``, leaving columns unchanged."""
    return docs.filter(
        _predict_probabilities(docs, chain, text_col)[category] <= threshold
    )


def _predict_probabilities(
    docs: DataFrame, chain: ToxicityChain, text_col: str
) -> Column:
    ddl = f"struct<{', '.join(f'{sql_name(category)}: double' for category in chain.links)}>"
    return map_column(docs.sparkSession, chain.predict, sanitize_text(text_col), ddl)


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> pa.Table:
    """Collect terms and labels for a sample, keeping one text per near-duplicate group to avoid overfitting."""
    sampled_labels = labels.orderBy(xxhash64("id"), "id").limit(max_rows)
    texts = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy(*labels.columns)
        .agg(F.min("text").alias("text"))
    )
    features_df = texts.withColumn(
        "terms",
        map_column(texts.sparkSession, _extract_features, col("text"), _SAMPLE_SCHEMA),
    )
    sample = features_df.select(*labels.columns, "terms.*").toArrow()
    id_order = np.argsort(sample["id"].to_numpy())
    return sample.take(
        id_order[np.unique(sample["family"].to_numpy()[id_order], return_index=True)[1]]
    )


class _Trainer:
    """Fits one category's model on any subset of the sample."""

    def __init__(
        self,
        terms: TermFeatures,
        previous_probs: np.ndarray,
        is_positive: np.ndarray,
        max_terms: int,
        penalty: float,
    ):
        self._terms = terms
        self._earlier = previous_probs
        self._positive = is_positive
        self._max_terms = max_terms
        self._penalty = penalty
        hashes, counts = np.unique_counts(
            terms.hashes.filter(
                np.repeat(is_positive, np.diff(terms.offsets))
            ).to_numpy()
        )
        self._candidates = hashes[counts >= _MIN_TEXTS]
        self._holders = terms.matrix(self._candidates)

    def fit(self, train_mask: np.ndarray) -> CategoryModel:
        vocabulary = self._telling_terms(
            train_mask & self._positive, train_mask & ~self._positive
        )
        # With an empty vocabulary, upweighting the positive class could only reject all texts indiscriminately.
        sample_weights = train_mask * np.where(
            self._positive, _FALSE_NEGATIVE_COST if len(vocabulary) else 1, 1
        )
        features = _build_feature_matrix(self._terms, vocabulary, self._earlier)
        return CategoryModel(
            vocabulary,
            fit_logistic(
                features, self._positive.astype(float), sample_weights, self._penalty
            ),
        )

    def _telling_terms(
        self, is_positive: np.ndarray, is_negative: np.ndarray
    ) -> np.ndarray:
        """Select the terms that are overrepresented in positive examples, ranked by G statistic."""
        rows, columns, _, (_, num_terms) = self._holders
        doc_freqs = np.stack(
            [
                np.bincount(columns[mask[rows]], minlength=num_terms)
                for mask in (is_positive, is_negative)
            ]
        )
        class_sizes = np.array([[is_positive.sum()], [is_negative.sum()]])
        observed = np.stack([doc_freqs, class_sizes - doc_freqs]) + 1e-9
        expected = (
            observed.sum(axis=0)
            * observed.sum(axis=1, keepdims=True)
            / observed.sum(axis=(0, 1))
        )
        g_scores = (
            2
            * np.sum(observed * np.log(observed / expected), axis=(0, 1))
            * (observed[0, 0] > expected[0, 0])
        )
        top_indices = np.argsort(-g_scores, kind="stable")[: self._max_terms]
        return self._candidates[top_indices[g_scores[top_indices] >= _MIN_EVIDENCE]]


def _build_feature_matrix(
    terms: TermFeatures, vocabulary: np.ndarray, previous_probs: np.ndarray
) -> SparseMatrix:
    return terms.matrix(vocabulary).beside(
        np.column_stack([previous_probs, np.ones(len(previous_probs))])
    )


def _terms(column: pa.Array) -> TermFeatures:
    """Extract hashed features for lowercased words, stems of long words, and runs of punctuation."""
    texts = Ragged.of_bytes(
        pc.utf8_lower(pc.replace_substring_regex(column, _WIDE_PUNCTUATION, " "))
    )
    words = find_runs(texts, isin_bytes(texts.values, _WORD_BYTES))
    punct_runs = find_runs(texts, isin_bytes(texts.values, string.punctuation.encode()))
    word_counts = np.diff(words.offsets)
    is_long = words.ends - words.starts > _STEM_BYTES
    starts = np.concatenate([words.starts, words.starts[is_long], punct_runs.starts])
    ends = np.concatenate(
        [words.ends, words.starts[is_long] + _STEM_BYTES, punct_runs.ends]
    )
    row_ids = np.concatenate(
        [
            lengths_to_row_ids(word_counts),
            lengths_to_row_ids(word_counts)[is_long],
            lengths_to_row_ids(np.diff(punct_runs.offsets)),
        ]
    )
    keys, counts = np.unique_counts(
        row_ids << 32 | (fingerprints(texts.values, starts, ends) >> 32).view(np.int64)
    )
    strengths = np.sqrt(
        np.minimum(
            counts / np.maximum(word_counts, 1)[keys >> 32] / _SATURATION_DENSITY, 1
        )
    )
    offsets = lengths_to_offsets(np.bincount(keys >> 32, minlength=len(column)))
    return TermFeatures(
        pa.array(keys.astype(np.int32)), strengths.astype(np.float32), offsets
    )


def _extract_features(column: pa.Array) -> pa.StructArray:
    """Extract each text's terms and ``family``, an approximate near-duplicate key from its two smallest shingles."""
    hashes, strengths, offsets = _terms(column)
    dedup_keys = np.array(
        [row[:2].sum() for row in shingle_sets(column, 3).rows()], np.uint64
    ).view(np.int64)
    list_arrays = [
        Ragged(values, offsets).to_lists() for values in (hashes.to_numpy(), strengths)
    ]
    return pa.StructArray.from_arrays(
        [*list_arrays, dedup_keys], ["hashes", "strengths", "family"]
    )
