"""Tests for quality rules, checked against pure-Python counts, handcrafted texts and the sample labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from scoutlake.llm import jobs
from scoutlake.llm.quality_rules import (
    Threshold,
    apply_quality_rules,
    filter_by_quality,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_reference_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\xa0",
        "\x1c",
        "\x85",
        "😀",
        "#",
        "<|",
        "é",
    ]
    texts = [
        None,
        "",
        " ",
        "a a a",
        "a a a a",
        "x " * 100_000,
        generate_text(1, 100_000),
        "y" * 300_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    actual = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts)), "quality.counts"
    )
    assert [
        (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words)
        for c in actual
    ] == [compute_reference_counts(text) for text in texts]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide on a 32-bit hash.
    text = " ".join(f"w{i}" for i in range(300_000))
    assert collect_by_doc_id(
        apply_quality_rules(documents(spark, [text])), "quality.counts.n_repeat_words"
    ) == [0]


def test_reports_names_of_failed_rules(spark):
    valid_text = generate_text(1)
    lines = [generate_text(seed, 10) for seed in range(8)]
    # Every text after the first two deliberately violates at least one rule.
    cases = {
        valid_text: [],
        generate_text(2, 50): [],
        generate_text(2, 49): ["too_short"],
        f"{valid_text} {valid_text}": ["repeated_phrases"],
        f"{valid_text} {'z' * 900}": ["word_length"],
        valid_text.replace(" ", "## "): ["symbols"],
        valid_text.replace(" ", "! "): ["exclamations"],
        valid_text.upper(): ["capitals"],
        f"{valid_text} {' '.join(str(10**9 + n) for n in range(40))}": ["digits"],
        " ".join(word for word in generate_text(3, 120).split() if len(word) == 6): [
            "stop_words"
        ],
        "\n".join([valid_text, *["z" * 150] * 6]): ["word_length", "repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}…" for line in lines): ["ellipsis_lines"],
    }
    assert collect_by_doc_id(
        apply_quality_rules(documents(spark, list(cases))), "quality.failed"
    ) == list(cases.values())


def test_custom_rules_preserve_passing_rows_and_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a # b c", "a # b c", "a # b", None]), "quality", "counts"
    )
    rules = [Threshold("symbols", "n_symbols", "n_words", high=0.25)]
    assert sorted(filter_by_quality(docs_df, rules).collect()) == sorted(
        docs_df.filter("doc_id <> 2").collect()
    )
    assert apply_quality_rules(docs_df, rules).columns == docs_df.columns
    assert (
        filter_by_quality(docs_df, []).count() == 4
        and filter_by_quality(docs_df.limit(0)).collect() == []
    )


def test_plan_is_single_projection_without_python_udfs(spark, sample_dir, capsys):
    apply_quality_rules(jobs.read_corpus(spark, sample_dir)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Project") == 1 and not re.search(
        "Python|Exchange|Generate", plan
    )


def test_sample_corpus_matches_reference_counts_and_labels(spark, sample_dir):
    texts = dict(jobs.read_corpus(spark, sample_dir).select("doc_id", "text").collect())
    labels = dict(
        jobs.read_corpus(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    results = jobs.judge_quality(spark, sample_dir).collect()
    for row in results:
        assert row[1:6] == compute_reference_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in results
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)
