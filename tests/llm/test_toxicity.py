"""Test the toxicity classifier chain on held-out texts. Nonsense words stand in for offensive terms."""

from __future__ import annotations

import numpy as np
import pytest

from scoutlake.llm import jobs
from scoutlake.llm.linear import SparseMatrix, fit_logistic, sigmoid
from scoutlake.llm.toxicity import drop_toxic, score_toxicity, train_chain
from scoutlake.session import create_local_df
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def labelled_text(number):
    is_insult = number % 5 == 0
    is_threat = number % 7 == 0
    words = [
        generate_text(number),
        *["Grobnak! “snerv”"] * is_insult,
        *["vexmar drool"] * is_threat,
    ]
    return " ".join(words), (
        number,
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = zip(*map(labelled_text, range(500)))
    dirty_labels = [
        *labels[3:],
        (0, None, None, None),
        (1, 0, None, 0),
        labels[5],
        (9999, 1, 1, 1),
        (None, 1, 1, 1),
    ]
    return train_chain(
        documents(spark, texts),
        create_local_df(spark, dirty_labels, LABELS_SCHEMA),
        CATEGORIES,
        max_rows=400,
    )


def test_fit_logistic_recovers_weights_from_soft_labels():
    dense = np.random.default_rng(0).normal(size=(200, 4))
    weights = np.array([2, -1, 0, 0.5])
    features = SparseMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
    assert fit_logistic(
        features, sigmoid(dense @ weights), np.ones(200), 1e-6
    ) == pytest.approx(weights, abs=1e-3)


def test_predicts_all_categories_on_unseen_texts(spark, chain):
    texts, labels = zip(*map(labelled_text, range(1000, 1200)))
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, texts), chain), "toxicity"
    )
    assert [tuple(int(p > 0.5) for p in row) for row in scores] == [
        row[1:] for row in labels
    ]
    assert min(chain.accuracy.values()) > 0.99


def test_downstream_model_uses_upstream_probabilities_as_features(chain):
    last_model = chain.links["toxic"]
    assert (
        len(last_model.weights) == len(last_model.vocabulary) + 3
        and (last_model.weights[-3:-1] > 1).all()
    )


def test_overfitted_upstream_model_gets_low_weight(spark):
    # Each marker token appears in only three texts, too few to learn from once one is held out.
    texts = [f"mark{doc_id // 3:03d}x {doc_id}" for doc_id in range(300)]
    labels = [
        (doc_id, int(doc_id // 3 % 12 == 0), 0, int(doc_id // 3 % 12 == 0))
        for doc_id in range(300)
    ]
    chain = train_chain(
        documents(spark, texts),
        create_local_df(spark, labels, LABELS_SCHEMA),
        ["insult", "toxic"],
        folds=2,
    )
    assert (
        len(chain.links["insult"].vocabulary) >= 9 and chain.accuracy["insult"] < 0.95
    )
    assert chain.links["toxic"].weights[-2] < chain.links["toxic"].weights[:9].min()


def test_drop_toxic_handles_edge_case_rows(spark, chain):
    toxic_text = labelled_text(35)[0]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                None,
                "",
                toxic_text,
                toxic_text,
                f"{generate_text(1, 100_000)} grobnak",
                f"{toxic_text} " * 900,
            ],
        ),
        "toxicity",
    )
    filtered_df = drop_toxic(docs_df, chain, "toxic")
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1, 4]
    assert (
        filtered_df.columns == score_toxicity(docs_df, chain).columns == docs_df.columns
    )
    assert drop_toxic(docs_df.limit(0), chain, "toxic").collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 0, 0, 0)], [(0, 1, 1, 1), (1, 0, 0, 0), (2, 0, 0, 0)]]
)
def test_drops_nothing_with_too_few_toxic_examples(spark, labels):
    docs_df = documents(spark, ["grobnak", None, "fine"])
    assert (
        drop_toxic(
            docs_df,
            train_chain(
                docs_df, create_local_df(spark, labels, LABELS_SCHEMA), CATEGORIES
            ),
            "toxic",
        ).count()
        == 3
    )


def test_recall_and_false_positive_rate_on_held_out_sample(spark, sample_dir):
    large_sample_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    docs_df = jobs.read_corpus(spark, large_sample_dir)
    labels_df = jobs.read_corpus(spark, large_sample_dir, "labels")
    chain = train_chain(docs_df, labels_df.filter("doc_id % 5 <> 0"), ["toxic"])
    held_out_df = score_toxicity(
        docs_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id"), chain
    )
    rejection_rates = dict(
        held_out_df.selectExpr("toxic", "int(toxicity.toxic > 0.5) AS hit")
        .groupBy("toxic")
        .avg("hit")
        .collect()
    )
    assert rejection_rates[1] > 0.92 and rejection_rates[0] < 0.005
