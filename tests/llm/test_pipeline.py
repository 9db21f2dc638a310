"""End-to-end tests for the five-stage corpus pipeline. The toxic word and the credential are synthetic."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from scoutlake.checkpoints import materialize_parquet_with_count
from scoutlake.llm import jobs
from scoutlake.llm.tokenizing import resolve_tokenizer_path
from scoutlake.session import create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns


def write_corpus(spark, corpus_dir, texts, toxicity_labels):
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2] if doc_id else None, len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = create_local_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    with_conflicting_columns(docs_df, "kept", "quality", "toxicity").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = create_local_df(
        spark,
        [(doc_id, 1, is_toxic) for doc_id, is_toxic in toxicity_labels],
        "doc_id bigint, quality int, toxic int",
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labelled = [
        (n, generate_text(n) + " grobnak grobnak" * (n < 20)) for n in range(60)
    ]
    text_with_secret = f'{generate_text(105)} token = "0123456789abcdef"'
    edge_cases = [
        (100, f"{generate_text(100)} grobnak grobnak"),
        (101, None),
        (102, ""),
        (103, generate_text(103).replace(" ", "### ")),
    ]
    edge_cases += [
        (104, f"{generate_text(30)} more"),
        (105, text_with_secret),
        (105, text_with_secret),
        (106, generate_text(106, 50_000)),
        (None, generate_text(107)),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, labelled + edge_cases, [(n, int(n < 20)) for n in range(60)]
    )

    docs_df, dropped_ids = jobs.read_corpus(spark, corpus_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df, _ = materialize_parquet_with_count(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs_df = output_df
    assert dropped_ids == [{*range(20), 100}, {101, 102, 103}, {104}, set()]
    rows = docs_df.collect()
    assert len(rows) == 43 and all(row.n_chars == len(row.text) for row in rows)
    assert [row.text for row in rows if row.doc_id == 105] == [
        f'{generate_text(105)} token = "[SECRET]"'
    ]

    packed_ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    for segment in sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect(),
        key=lambda segment: segment.start,
    ):
        packed_ids[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert packed_ids == {
        row.doc_id: [*tokenizer.encode(row.text).ids, 1] for row in rows
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
