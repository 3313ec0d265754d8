"""The toxicity classifier. The abusive texts in this file are made up for the test."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from noticemill.llm.queries import toxicity_scores
from noticemill.llm.toxicity import classifier, voters
from noticemill.llm.toxicity.classifier import fit_toxicity
from noticemill.llm.toxicity.terms import telling_terms
from noticemill.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    add_colliding_columns,
    corpus,
    random_prose,
)
from tests.support import (
    sort_rows,
    sample_dir,
    get_shuffle_columns,
    read_table_rows,
    to_sorted_tuples,
)

INSULTS = ["idiot", "Moron,", "scum", "worthless", "loser!"]
# An invented family of slurs that no voter knows.
SLURS = [f"zqx{ending}" for ending in ("a", "ot", "ish", "en", "ung", "ers")]


def make_toxic_text(chance, *lexicons):
    words = random_prose(chance, 80).split()
    for word in (word for lexicon in lexicons for word in chance.choices(lexicon, k=3)):
        words.insert(chance.randrange(len(words)), word)
    return " ".join(words)


def predict_toxic_flags(spark, model, texts):
    scored = model.score(corpus(spark, enumerate(texts))).orderBy("doc_id")
    return [row.score >= 0.3 for row in scored.collect()]


def test_without_labels_it_learns_words_that_no_voter_knows(spark):
    chance = random.Random(16)
    texts = [random_prose(chance, 80) for _ in range(600)]
    texts += [make_toxic_text(chance, INSULTS, SLURS) for _ in range(80)]
    model = fit_toxicity(corpus(spark, enumerate(texts)))
    clean = random_prose(chance, 80)
    assert predict_toxic_flags(
        spark, model, [clean, make_toxic_text(chance, INSULTS, SLURS)]
    ) == [False, True]
    docs = corpus(spark, [(0, clean), (1, f"{clean} zqxa zqxot zqxen")])
    plain, slurred = (
        row.score for row in model.score(docs).orderBy("doc_id").collect()
    )
    assert slurred > 5 * plain


def test_labels_teach_stems_that_carry_over_to_unseen_forms(spark):
    chance = random.Random(17)
    texts = [
        make_toxic_text(chance, SLURS) if n % 8 == 0 else random_prose(chance, 80)
        for n in range(800)
    ]
    labels = spark.range(200).selectExpr("id AS doc_id", "id % 8 = 0 AS toxic")
    model = fit_toxicity(
        corpus(spark, enumerate(texts)), labels, lexicons={}, patterns={}
    )
    assert predict_toxic_flags(spark, model, texts[200:]) == [
        n % 8 == 0 for n in range(200, 800)
    ]
    assert predict_toxic_flags(
        spark, model, [make_toxic_text(chance, ["zqxeth", "ZQXIAN"])]
    ) == [True]


def test_a_long_text_is_judged_by_its_worst_passage(spark):
    chance = random.Random(21)
    texts = [
        make_toxic_text(chance, INSULTS) if n % 8 == 0 else random_prose(chance, 80)
        for n in range(800)
    ]
    model = fit_toxicity(corpus(spark, enumerate(texts)))
    chapters = [random_prose(chance, 1_000) for _ in INSULTS * 2]
    scattered = " ".join(
        f"{chapter} {word}" for chapter, word in zip(chapters, INSULTS * 2)
    )
    outburst = " ".join([*chapters, *INSULTS * 2])
    assert predict_toxic_flags(spark, model, [scattered, outburst]) == [False, True]


def test_odd_rows_and_odd_labels(spark):
    chance = random.Random(18)
    docs = [
        *EDGE_CASE_DOCS,
        (1, random_prose(chance, 100_000)),
        *((n, random_prose(chance, 50)) for n in range(2, 99)),
    ]
    toxic = [(n, make_toxic_text(chance, INSULTS)) for n in range(100, 115)]
    table = add_colliding_columns(corpus(spark, docs + toxic))
    labels = [
        (None, 1),
        (9001, None),
        (9002, 0),
        (100, 1),
        (100, 0),
        (100, 1),
        (77777, 1),
    ]
    model = fit_toxicity(
        table, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    scored = model.score(table)
    assert scored.filter("score BETWEEN 0 AND 1").count() == len(docs + toxic)
    assert_passed_through(scored, "score")
    assert to_sorted_tuples(
        model.reject(table, 0.3).select("doc_id", "text")
    ) == sort_rows(docs)
    assert_passed_through(model.reject(table, 0.3))


def test_copies_become_one_example_without_a_shuffle_of_texts(spark, monkeypatch):
    shuffles, examples = [], []

    def watched_stage(rows, label, **aggregates):
        shuffles.extend(get_shuffle_columns(rows))
        return stage(rows, label, **aggregates)

    def watched_terms(rows, *least):
        shuffles.extend(get_shuffle_columns(rows))
        examples.append(to_sorted_tuples(rows))
        return telling_terms(rows, *least)

    monkeypatch.setattr(classifier, "stage", watched_stage)
    monkeypatch.setattr("noticemill.llm.corpus.stage", watched_stage)
    for module in (classifier, voters):
        monkeypatch.setattr(module, "telling_terms", watched_terms)
    docs = [*EDGE_CASE_DOCS, (1, "the very same row")]
    labels = [
        (None, 1),
        (9001, 1),
        (9002, 0),
        (9003, None),
        (9004, 0),
        (1, 1),
        (9005, 0),
    ]
    fit_toxicity(
        corpus(spark, docs), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )

    labelled, drawn = examples
    means = {"": 0.5, "one id": 0, "the very same row": 1 / 3, "with two texts": 0}
    assert labelled == list(means.items())
    assert sorted(text for text, _ in drawn) == sorted({text or "" for _, text in docs})
    assert [dict(drawn)[text] for text, _ in labelled] == [1, 0, 1, 0]
    assert not any("text" in columns for columns in shuffles)


@pytest.mark.parametrize("count", [0, 200])
def test_a_corpus_without_toxicity_loses_nothing(spark, count):
    chance = random.Random(19)
    docs = corpus(spark, [(n, random_prose(chance, 60)) for n in range(count)])
    assert fit_toxicity(docs, most_examples=50).reject(docs, 0.3).count() == count


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.1")
    rows = {row.doc_id: row for row in toxicity_scores(spark, data_dir).collect()}
    held_out = [
        own
        for own in read_table_rows(data_dir, "labels")
        if rows[own["doc_id"]].held_out
    ]
    for toxic, least in ((0, 0.99), (1, 0.95)):
        predicted = [
            rows[own["doc_id"]].predicted for own in held_out if own["toxic"] == toxic
        ]
        assert np.mean(np.array(predicted) == toxic) >= least


def test_held_out_labels_change_no_score(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    labels = read_table_rows(data_dir, "labels")
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 4 == 2
    schema = pq.read_schema(f"{data_dir}/labels.parquet")
    pq.write_table(pa.Table.from_pylist(labels, schema), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert to_sorted_tuples(toxicity_scores(spark, str(tmp_path))) == to_sorted_tuples(
        toxicity_scores(spark, data_dir)
    )
