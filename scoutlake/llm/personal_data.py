"""PII detection using weak supervision, with no labelled training data.

Labelers vote on every candidate span in the corpus, and Spark counts the occurrences of each vote pattern. Training
needs only these counts, whose number is bounded by the labelers rather than the corpus size. Expectation-maximisation
(EM) uses them to estimate each labeler's reliability and a probability for each vote pattern. A logistic span
classifier is trained on these soft labels and compiled into a Spark expression, so executors run no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    explode_outer,
    format_string,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from scoutlake.llm.expressions import (
    find_matches,
    let,
    replace_spans,
    running,
    sanitize_text,
)
from scoutlake.llm.labelers import (
    LABELERS,
    PII_PATTERNS,
    CANDIDATE_FEATURES,
    PiiPattern,
)
from scoutlake.llm.linear import SparseMatrix, fit_logistic, sigmoid

CERTAIN_KINDS = tuple(
    pii_pattern.kind for pii_pattern in PII_PATTERNS if pii_pattern.certain
)

_CONTEXT_CHARS = 32
# A labeler's prior (``trust``) counts as this many votes. Estimates are clipped so none is treated as random or perfect.
_PRIOR_PSEUDO_COUNT = 50
_RELIABILITY_RANGE = (0.6, 0.99)
_MAX_EM_STEPS = 20_000


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies, and classifier weights for PII patterns, labeler votes and candidate features."""

    reliabilities: dict[str, float]
    shape_weights: list[float]
    signal_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        terms = zip_with(
            _span_features(candidate),
            lit(self.signal_weights),
            lambda signal, weight: signal * weight,
        )
        logit = aggregate(
            terms,
            lit(self.shape_weights)[candidate["shape"]],
            lambda acc, term: acc + term,
        )
        return 1 / (1 + exp(-logit))


def fit_span_model(
    docs: DataFrame, penalty: float = 0.01, text_col: str = "text"
) -> SpanModel:
    """Fit the labeler reliabilities and the span classifier on all candidates in ``docs``.

    At most six labelers vote on any PII pattern, so fewer than 10,000 aggregated rows are collected to the driver. If
    there are no candidates, the reliabilities equal their priors and the classifier accepts nothing.
    """
    candidates = docs.select(
        explode_outer(_candidates(text_col)).alias("candidate")
    ).filter("candidate IS NOT NULL")
    signal_counts = candidates.groupBy(
        col("candidate.shape"), _span_features(col("candidate")).alias("signals")
    ).count()
    table = np.array(
        sorted(
            (count, pattern_id, *signals)
            for pattern_id, signals, count in signal_counts.collect()
        ),
        float,
    )
    table = table.reshape(-1, 2 + len(LABELERS) + len(CANDIDATE_FEATURES))
    counts = table[:, 0]
    pattern_ids = table[:, 1].astype(int)
    signals = table[:, 2:]

    priors = np.array([labeler.trust for labeler in LABELERS])
    reliabilities, probabilities = estimate_reliabilities(
        signals[:, : len(LABELERS)], counts, priors
    )
    features = SparseMatrix(
        np.arange(len(table)),
        pattern_ids,
        np.ones(len(table)),
        (len(table), len(PII_PATTERNS)),
    )
    weights = fit_logistic(
        features.beside(signals), probabilities, counts, penalty
    ).tolist()
    names = [labeler.name for labeler in LABELERS]
    return SpanModel(
        dict(zip(names, reliabilities.tolist())),
        weights[: len(PII_PATTERNS)],
        weights[len(PII_PATTERNS) :],
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability of each pattern of ``votes`` (1, -1 or 0).

    Assumes independent labeler errors and a uniform class prior. The E-step weights the votes by the log odds of the
    accuracies; the M-step re-estimates each labeler's accuracy against the resulting probabilities.
    """
    accuracies = priors
    n_votes = counts @ np.abs(votes)
    for _ in range(_MAX_EM_STEPS):
        probabilities = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        n_correct = (n_votes + (counts * (2 * probabilities - 1)) @ votes) / 2
        prev_accuracies = accuracies
        accuracies = np.clip(
            (n_correct + _PRIOR_PSEUDO_COUNT * priors)
            / (n_votes + _PRIOR_PSEUDO_COUNT),
            *_RELIABILITY_RANGE,
        )
        if np.abs(accuracies - prev_accuracies).max() < 1e-8:
            break
    return accuracies, probabilities


def find_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    threshold: float = 0.5,
    text_col: str = "text",
    output_col: str = "personal_data",
) -> DataFrame:
    """Add ``output_col`` with the ``start``, ``end``, ``kind``, ``certain`` and ``probability`` of each PII span.

    Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are ``certain`` and always
    reported. Any other candidate is reported if its probability exceeds ``threshold`` and it is not contained in an
    earlier span. If ``model`` is omitted, one is first fitted on ``docs``. Offsets are in code points, with an
    exclusive end. Spans are sorted by start, with ties broken by the order of ``PII_PATTERNS``.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows get identical results, and
    empty input produces no rows. An existing ``output_col`` is overwritten; other columns are unchanged. No text is
    shuffled.
    """
    return docs.withColumn(
        output_col,
        _detect_spans(
            model or fit_span_model(docs, text_col=text_col), threshold, text_col
        ),
    )


def redact_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are replaced by the first span's placeholder. All rows and other columns are preserved, and null
    texts and texts without spans are unchanged.
    """
    spans = _detect_spans(
        model or fit_span_model(docs, text_col=text_col), threshold, text_col
    )
    redacted = replace_spans(
        sanitize_text(text_col),
        spans,
        lambda span: format_string("[%s]", upper(span["kind"])),
    )
    return docs.withColumn(text_col, when(col(text_col).isNotNull(), redacted))


def _detect_spans(model: SpanModel, threshold: float, text_col: str) -> Column:
    def score_candidate(candidate: Column) -> Column:
        fields = [
            candidate[name].alias(name)
            for name in ("start", "shape", "end", "kind", "certain")
        ]
        return struct(*fields, model.probability(candidate).alias("probability"))

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda s, i: s["certain"]
                | (s["end"] > coalesce(get(max_ends, i - 1), lit(0))),
            )

        return transform(
            let(running(spans["end"], greatest), filter_spans),
            lambda span: span.dropFields("shape"),
        )

    accepted = F.filter(
        transform(_candidates(text_col), score_candidate),
        lambda s: s["certain"] | (s["probability"] > threshold),
    )
    return let(sort_array(accepted), drop_nested_spans)


def _candidates(text_col: str) -> Column:
    prefilters = list(dict.fromkeys(pii_pattern.needs for pii_pattern in PII_PATTERNS))

    def match_pattern(
        text: Column, prefilter_hits: Column, pattern_id: int, pii_pattern: PiiPattern
    ) -> Column:
        def annotate_match(match: Column, well_formed: Column) -> Column:
            fields = {
                "shape": lit(pattern_id),
                "kind": lit(pii_pattern.kind),
                "well_formed": well_formed,
            }
            for name, value in (
                fields | {"certain": well_formed if pii_pattern.certain else lit(False)}
            ).items():
                match = match.withField(name, value)
            return match

        def validate_match(match: Column) -> Column:
            well_formed = (
                pii_pattern.well_formed(match["value"])
                if pii_pattern.well_formed
                else lit(None).cast("boolean")
            )
            return let(well_formed, lambda is_valid: annotate_match(match, is_valid))

        matches = transform(
            find_matches(text, pii_pattern.pattern, _CONTEXT_CHARS), validate_match
        )
        return when(
            prefilter_hits[prefilters.index(pii_pattern.needs)], matches
        ).otherwise(array())

    def match_all_patterns(text: Column) -> Column:
        hits = array(*(text.rlike(prefilter) for prefilter in prefilters))
        return let(
            hits,
            lambda hits: concat(
                *(
                    match_pattern(text, hits, *entry)
                    for entry in enumerate(PII_PATTERNS)
                )
            ),
        )

    return let(sanitize_text(text_col), match_all_patterns)


def _span_features(candidate: Column) -> Column:
    """Build the feature vector: labeler votes (1, -1 or 0) followed by binary candidate features (1 or 0)."""
    votes = [
        coalesce(labeler.vote(candidate).cast("int") * 2 - 1, lit(0))
        for labeler in LABELERS
    ]
    return array(
        *votes,
        *(
            feature_fn(candidate).cast("int")
            for feature_fn in CANDIDATE_FEATURES.values()
        ),
    )
