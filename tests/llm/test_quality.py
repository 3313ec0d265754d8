"""Tests for the quality rules and their label model."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from noticemill.llm.label_model import ABSTAIN, fit_label_model
from noticemill.llm.quality import score_quality
from noticemill.llm.queries import quality_verdicts
from noticemill.llm.statements import TEXT_METRICS_SQL
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_matches_reference_sql,
    add_colliding_columns,
    corpus,
    random_prose,
)
from tests.support import sample_dir, read_table_rows, to_sorted_tuples

# Probability that each simulated labeling function flags a [good, bad] document.
RATES = np.array([[0.02, 0.9], [0.05, 0.7], [0.1, 0.8], [0.3, 0.6], [0.2, 0.7]])


def simulate_votes(count=20_000):
    rng = np.random.default_rng(0)
    is_bad = rng.random(count) < 0.25
    return (rng.random((count, len(RATES))) < RATES[:, is_bad.astype(int)].T).astype(
        int
    )


def make_votes_df(spark, votes):
    return spark.createDataFrame(
        [(row,) for row in np.asarray(votes).tolist()], "votes array<int>"
    )


def test_label_model_estimates_accuracies_without_labels(spark):
    votes = simulate_votes()
    votes[::3, 0] = ABSTAIN
    model = fit_label_model(make_votes_df(spark, votes), col("votes"))
    assert model.share == pytest.approx(0.25, abs=0.02)
    assert model.rates[:, 0] == pytest.approx(RATES, abs=0.04)


def test_duplicate_labeling_function_is_not_double_counted(spark):
    votes = simulate_votes()
    train_df = make_votes_df(spark, np.column_stack([votes, votes[:, -1]]))
    duplicate_flags_df = make_votes_df(spark, [[0, 0, ABSTAIN, 0, 1, 1]])
    correlated, independent = (
        fit_label_model(train_df, col("votes"), correlated=c) for c in (True, False)
    )
    posteriors_df = duplicate_flags_df.select(
        *(m.posterior(col("votes")) for m in (correlated, independent))
    )
    odds = (0.25 / 0.75) * (0.1 / 0.98) * (0.3 / 0.95) * (0.4 / 0.7) * (0.7 / 0.2)
    assert correlated.parents[5] == 4 or correlated.parents[4] == 5
    assert posteriors_df.first()[0] == pytest.approx(odds / (1 + odds), abs=0.05)
    assert posteriors_df.first()[1] > 3 * posteriors_df.first()[0]


def test_metrics_match_hand_computed_values(spark):
    docs = [(1, "a b c x a b c\n \n<é> #\n \n<é> #"), (2, "a a a a"), (3, "a a a")]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = [(1, 11, 15, 6, 1, 6), (2, 4, 4, 0, 0, 4), (3, 3, 3, 0, 0, 0)]
    assert (
        to_sorted_tuples(score_quality(corpus(spark, docs)).select(columns)) == expected
    )


def test_edge_cases_and_long_documents_match_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    noise_docs = [(n, "".join(rng.choices("ab  \n#", k=n))) for n in range(10, 200)]
    docs_df = corpus(
        spark,
        [
            *EDGE_CASE_DOCS,
            *noise_docs,
            (1, "x y z " * 5000),
            (2, random_prose(rng, 15_000)),
        ],
    )
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    scored_df = score_quality(add_colliding_columns(docs_df))
    assert_matches_reference_sql(scored_df, str(tmp_path), TEXT_METRICS_SQL)
    assert scored_df.filter(
        "base_failed AND kept OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_rejects_very_long_repetitive_document(spark):
    row = score_quality(corpus(spark, [(1, "x y z " * 200_000)])).first()
    assert (row.n_repeat_words, row.kept) == (600_000, False)


def test_keeps_documents_with_one_flag_and_rejects_those_with_several(spark):
    rng = random.Random(4)
    clean_texts = [random_prose(rng, 150) for _ in range(300)]
    price_texts = [text.replace(".", " $5 & 7%.") for text in clean_texts[:30]]
    all_caps_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:40]]
    scored_df = score_quality(
        corpus(spark, enumerate(clean_texts + price_texts + all_caps_texts))
    )
    rows = scored_df.orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * 330 + [False] * 40
    assert all(row.flags == ["symbols"] for row in rows[300:330])


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(5)
    docs_df = corpus(
        spark, [(n, random_prose(rng, rng.randint(60, 900))) for n in range(200)]
    )
    assert score_quality(docs_df).filter("NOT kept").isEmpty()


def test_handles_empty_input(spark):
    assert score_quality(corpus(spark, [])).select("kept").collect() == []


def test_query_agrees_with_held_out_labels(spark):
    data_dir = sample_dir("sf0.01")
    verdicts_df = quality_verdicts(spark, data_dir)
    assert_matches_reference_sql(verdicts_df, data_dir, TEXT_METRICS_SQL)
    predictions = {
        row.doc_id: row.kept for row in verdicts_df.filter("NOT base_failed").collect()
    }
    labels = [
        label
        for label in read_table_rows(data_dir, "labels")
        if label["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[label["doc_id"]] == label["quality"] for label in labels])
        > 0.97
    )
