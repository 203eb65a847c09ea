"""Tests for the toxicity classifier, evaluated on held-out labels. All toxic text is synthetic."""

import pickle

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from epilake.llm import queries
from epilake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from epilake.llm.toxicity.label_model import fit_label_model
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents, table
from tests.support import assert_rows_equal


def precision_and_recall(labeled_scores) -> tuple[float, float]:
    true_positives = "sum(predicted * toxic)"
    return tuple(
        labeled_scores.selectExpr(
            f"{true_positives} / sum(predicted)", f"{true_positives} / sum(toxic)"
        ).first()
    )


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    return queries.build_toxicity_model(
        queries.read_table(spark, larger_dir, "documents"), larger_dir
    )


def test_precision_and_recall_on_held_out_documents(spark, largest_dir):
    scores = queries.toxicity_scores(spark, largest_dir).filter("held_out")
    labeled_scores = scores.join(
        queries.read_table(spark, largest_dir, "labels"), "doc_id"
    )
    precision, recall = precision_and_recall(labeled_scores)
    # The recall threshold is lower because about 5% of samples labeled toxic have no abusive terms.
    assert precision > 0.97 and recall > 0.92


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, larger_dir, model, tmp_path
):
    docs, labels = (
        queries.read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    actual = dict(
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    expected = dict(score_toxicity(docs, model).select("doc_id", "score").collect())
    assert actual == pytest.approx(expected, abs=1e-3)


def test_labeling_functions_detect_known_abuse_without_gold_labels(spark, larger_dir):
    docs = queries.read_table(spark, larger_dir, "documents").filter("lang = 'en'")
    abuse_pattern = r"(?i)\b(idiot|moron|stupid|loser|scum|clown|trash|pathetic|worthless|disgusting)\b"
    labels = docs.select(
        "doc_id", col("text").rlike(abuse_pattern).cast("int").alias("toxic")
    )
    scores = score_toxicity(docs, train_toxicity(docs, max_examples=500))
    assert min(precision_and_recall(scores.join(labels, "doc_id"))) > 0.9


def test_drops_long_text_with_toxic_suffix_and_keeps_edge_case_rows(
    spark, odd_docs, model
):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (99, f"{LONG_TEXT} “Worthless” IDIOT/loser!")]
    )
    scores = score_toxicity(docs, pickle.loads(pickle.dumps(model))).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.doc_id for row in scores if row.predicted] == [99]
    assert_rows_equal(drop_toxic(docs, model), odd_docs.collect())


def test_training_handles_edge_case_rows_and_labels(spark):
    toxic_rows = [
        (100 + n, f"{filler} zorblat{filler}") for n, filler in enumerate("abcdef")
    ]
    labels = [(doc_id, 1) for doc_id, _ in toxic_rows[:4]] * 2 + [
        (n, 0) for n in range(14)
    ]
    labels += [(None, 1), (4, None), (5, 7), (7, 1), (999, 1)]
    docs = documents(spark, EDGE_CASE_TEXTS + toxic_rows)
    model = train_toxicity(docs, table(spark, labels, "doc_id long, toxic int"))
    flagged = score_toxicity(docs, model).filter("predicted = 1").select("doc_id")
    assert_rows_equal(flagged, [row[:1] for row in toxic_rows])


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], EDGE_CASE_TEXTS], ids=["none", "null", "clean"]
)
def test_keeps_all_rows_of_non_toxic_corpus(spark, rows):
    docs = documents(spark, rows)
    model = train_toxicity(docs, table(spark, [], "doc_id long, toxic int"))
    assert drop_toxic(docs, model).count() == len(rows)


def test_label_model_learns_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.15
    rates = np.where(
        is_toxic[:, None], [0.7, 0.5, 0.6, 0.4, 0.1], [0.01, 0.02, 0.005, 0.1, 0.1]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)
    votes = np.column_stack(
        [votes, votes[:, 3], votes[:, 3] * (rng.random(len(votes)) < 0.9)]
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, 0 * counts, 0 * counts, np.full(7, 0.5)
    )
    assert model.accuracies == pytest.approx(
        is_toxic @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.correlations[3, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.05
    correlated_prob, independent_prob = model.posterior(
        np.array([[0, 0, 0, 1, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_prob < 0.1 and independent_prob > 0.9
