"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from scoutlake.llm import jobs
from scoutlake.llm.personal_data import (
    CERTAIN_KINDS,
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_EXAMPLES = {
    "Yesterday Maria Garcia left.": [("name", "Maria Garcia")],
    "Ask Dr. Zovan Quillet today.": [("name", "Zovan Quillet")],
    "Write to someone [at] example [dot] org soon.": [
        ("spelled_email", "someone [at] example [dot] org")
    ],
    "Call (202) 555-0147 now.": [("local_phone", "(202) 555-0147")],
    "Call +1 (202) 555-0147 now.": [("phone", "+1 (202) 555-0147")],
    "SSN: 123-45-6789": [("national_id", "123-45-6789")],
    "Pay to XX42 MADE 0000 0000 0001 today.": [("iban", "XX42 MADE 0000 0000 0001")],
    "She was born on 1990-04-12.": [("birth_date", "1990-04-12")],
    "He lives at 12 Imaginary Lane now.": [("address", "12 Imaginary Lane")],
    "The match was on 2024-04-12.": [],
    "Order number 202-555-0147 has shipped.": [],
    "They met at George Mason University and Quiet Meadow.": [],
    "Neither 4000000000000001 nor 000-12-3456 nor XX00 MADE 0000 0000 0001 is well formed.": [],
    "Anna Anna Anna Anna " + generate_text(1): [],
}


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_reference_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[0])


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.65, 0.65, 0.7])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.7)
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimated, probabilities = estimate_reliabilities(
        patterns.astype(float), counts, np.full(5, 0.75)
    )
    assert estimated == pytest.approx(accuracies, abs=0.015)
    weighted_vote = probabilities[pattern_indices] > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert (
        np.mean(weighted_vote == (true_labels[:, 0] > 0))
        > np.mean(majority_vote == (true_labels[:, 0] > 0)) + 0.03
    )


def test_detects_pii_in_labelled_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1.2",
        "255",
        "256",
        "0",
        "00",
        "+1",
        " ",
        "-",
        "(",
        "4242 4242",
        "😀",
        "é",
        "\n",
    ]
    edge_cases = [None, "", "a@b.c_d@e.f", "a@b.c_d@e.f", "0000255.1.1.1.1.2.3.4"]
    edge_cases += [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)
    ]
    long_texts = [
        "7" * 200_000 + " 1.2.3.4",
        "a" * 200_000 + " @",
        "x@y" + ".z" * 50_000,
        "1.2.3.4, " * 5000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*LABELLED_EXAMPLES, *edge_cases, *long_texts]),
        "personal_data",
    )
    result_df = find_personal_data(docs_df)
    assert result_df.columns == docs_df.columns
    actual = collect_by_doc_id(result_df, "personal_data")

    assert {
        text: [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(LABELLED_EXAMPLES, actual)
    } == LABELLED_EXAMPLES
    certain_spans = [
        [span[:3] for span in spans if span.certain]
        for spans in actual[len(LABELLED_EXAMPLES) :]
    ]
    assert certain_spans[: len(edge_cases)] == [
        find_reference_spans(text) for text in edge_cases
    ]
    assert {
        span[2] for spans in certain_spans[: len(edge_cases)] for span in spans
    } == set(CERTAIN_KINDS)
    assert certain_spans[len(edge_cases) :] == [
        [(200_001, 200_008, "ip")],
        [],
        [(0, 100_003, "email")],
        find_reference_spans(long_texts[3]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_sample_corpus_is_scanned_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    def build_expected_row(row):
        spans = find_reference_spans(row.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in CERTAIN_KINDS]
        return (
            row.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    scanned_df = jobs.scan_personal_data(spark, sample_dir)
    assert sorted(scanned_df.collect()) == sorted(
        map(build_expected_row, jobs.read_corpus(spark, sample_dir).collect())
    )
    scanned_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_redacts_all_spans_and_preserves_surrounding_text(spark):
    cases = {
        None: None,
        "": "",
        "nothing to hide": "nothing to hide",
        "a@b.example": "[EMAIL]",
        "\ufeffé😀 a@b.example\ufeff at 192.0.2.1\x00.": "\ufeffé😀 [EMAIL]\ufeff at [IP]\x00.",
        "to me@192.0.2.1.example, +1 202 555 0100": "to [EMAIL], [PHONE]",
        "é a@b.example " * 5000: "é [EMAIL] " * 5000,
    }
    docs_df = documents(spark, [*cases, "a@b.example"])
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_by_doc_id(redacted_df, "text") == [*cases.values(), "[EMAIL]"]
    assert redact_personal_data(docs_df.limit(0)).collect() == []
