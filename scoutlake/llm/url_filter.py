"""URL filtering: explicit allow and block rules first, then logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from scoutlake.llm.expressions import let, sanitize_text
from scoutlake.llm.linear import SparseMatrix, fit_logistic, sigmoid
from scoutlake.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    fingerprints,
    mix64,
    lengths_to_row_ids,
    concat_ranges,
)
from scoutlake.llm.tasks import map_column

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_GRAM_SIZES = (3, 4, 5)
_FEATURE_BITS = 18


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with weights for 2 ** 18 hash buckets followed by the intercept (2 MB)."""

    weights: np.ndarray

    def block_probabilities(self, addresses: pa.Array) -> pa.Array:
        return pa.array(sigmoid(_extract_features(addresses).times(self.weights)))


def train_url_model(
    labelled_df: DataFrame,
    max_rows: int = 20_000,
    penalty: float = 0.1,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Fit the classifier on at most ``max_rows`` distinct labelled addresses, sampled by hash.

    Rows with a null URL or label are ignored, and duplicates count once. With no training rows, every probability is
    0.5, so the model allows all URLs.
    """
    valid_df = labelled_df.filter(col(url_col).isNotNull() & col(label_col).isNotNull())
    examples = valid_df.select(
        _normalize_address(url_col).alias("address"),
        col(label_col).cast("double").alias("label"),
    )
    sample = (
        examples.distinct()
        .orderBy(xxhash64("address"), "label")
        .limit(max_rows)
        .toArrow()
    )
    features = _extract_features(sample["address"].combine_chunks())
    return UrlModel(
        fit_logistic(
            features, sample["label"].to_numpy(), np.ones(len(sample)), penalty
        )
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
    output_col: str = "url_check",
) -> DataFrame:
    """Add the struct ``output_col`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. The longest matching
    rule determines the verdict, with ties broken by list order. If no rule matches, the URL is blocked when its
    probability exceeds ``threshold``.

    A URL that is null, empty or missing ``://`` has an empty host and path and is scored by the intercept alone.
    Long URLs are not truncated. Duplicate rows get identical results and empty input gives empty output. An existing
    ``output_col`` is overwritten; other columns are unchanged. There is no shuffle, so frequent hosts cause no skew.
    """

    def classify(url: Column) -> Column:
        rule_results = [
            when(
                rule.fits(url["host"], url["path"]),
                build_result(url, lit(rule.name), lit(rule.verdict)),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
        predicted = when(url["probability"] > threshold, "block").otherwise("allow")
        return coalesce(
            *rule_results, build_result(url, lit(None).cast("string"), predicted)
        )

    def build_result(url: Column, rule: Column, verdict: Column) -> Column:
        fields = {
            "host": url["host"],
            "path": url["path"],
            "rule": rule,
            "verdict": verdict,
        }
        return struct(
            *(v.alias(name) for name, v in fields.items()),
            url["probability"].alias("block_probability"),
        )

    probability = map_column(
        pages.sparkSession,
        model.block_probabilities,
        _normalize_address(url_col),
        "double",
    )
    url = struct(
        _extract_host(url_col).alias("host"),
        _path(url_col).alias("path"),
        probability.alias("probability"),
    )
    return pages.withColumn(output_col, let(url, classify))


def _extract_host(url_col: str) -> Column:
    return translate(
        regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def _path(url_col: str) -> Column:
    return regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, 2)


def _normalize_address(url_col: str) -> Column:
    """Join host and path with ``#``, which neither can contain. Pad the host so every label is delimited by dots."""
    return concat(lit("."), _extract_host(url_col), lit(".#"), lower(_path(url_col)))


def _extract_features(addresses: pa.Array) -> SparseMatrix:
    """Build host and path n-gram features, hashed and L2-normalized separately, plus an intercept column."""
    parts, rows, columns, values = pc.split_pattern(addresses, "#"), [], [], []
    for part_index in (0, 1):
        texts = Ragged.of_bytes(pc.list_element(parts, part_index))
        keys = []
        for size in _GRAM_SIZES:
            counts = np.maximum(texts.lengths - size + 1, 0)
            starts = concat_ranges(texts.offsets[:-1], counts)
            buckets = mix64(
                fingerprints(texts.values, starts, starts + size)
                + GOLDEN_GAMMA * part_index
            ) >> (64 - _FEATURE_BITS)
            keys.append(
                lengths_to_row_ids(counts) << _FEATURE_BITS | buckets.view(np.int64)
            )
        row_ids, column_ids = np.divmod(
            np.unique_counts(np.concatenate(keys)).values, 1 << _FEATURE_BITS
        )
        rows.append(row_ids)
        columns.append(column_ids)
        values.append(1 / np.sqrt(np.bincount(row_ids)[row_ids]))
    ngrams = SparseMatrix(
        *map(np.concatenate, (rows, columns, values)),
        (len(addresses), 1 << _FEATURE_BITS),
    )
    return ngrams.beside(np.ones((len(addresses), 1)))
