"""Tests for the corpus pipeline, comparing each stage's output with its input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from noticemill.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from noticemill.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCS,
    add_colliding_columns,
    random_prose,
    build_shingles,
    brute_force_similar_pairs,
)


def write_data_dir(spark, folder, docs):
    sources = ["web", "books", None]
    rows = [
        (*doc, None, sources[n % 3], len(doc[1] or "")) for n, doc in enumerate(docs)
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rng = random.Random(20)
    clean = [
        (n, "\n".join(random_prose(rng, 40) for _ in range(4))) for n in range(120)
    ]
    # The toxic text is synthetic test data.
    toxic = [
        (n, f"{random_prose(rng, 60)} you idiot, worthless scum")
        for n in range(200, 215)
    ]
    quoting_doc = (300, f"an own line\n{clean[0][1]}")
    exact_duplicate = (301, clean[1][1])
    near_duplicate = (302, clean[2][1].replace("\n", " ") + " more")
    docs = [
        *clean,
        *toxic,
        quoting_doc,
        exact_duplicate,
        near_duplicate,
        *EDGE_CASE_DOCS,
    ]
    data_dir = write_data_dir(spark, tmp_path, docs)

    stage_dfs = [
        add_colliding_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    ]
    for name, run_stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(run_stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    raw, non_toxic, stripped, deduplicated, mixed, encoded = stage_rows = [
        df.collect() for df in stage_dfs
    ]
    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_rows]

    assert sorted(id_counts[0] - id_counts[1]) == [doc_id for doc_id, _ in toxic]
    assert set(non_toxic) <= set(raw)
    assert id_counts[1] - id_counts[2] == {301: 1}
    assert [(row.text, row.n_chars) for row in set(stripped) - set(non_toxic)] == [
        ("an own line", 11)
    ]
    assert id_counts[2] - id_counts[3] == {302: 1, 9004: 1}
    assert not brute_force_similar_pairs(
        [build_shingles(row.text) for row in deduplicated]
    )
    assert set(mixed) < set(deduplicated) and max(id_counts[4].values()) == 2
    assert id_counts[5] == id_counts[4] and all(
        row.lossless and row.n_tokens for row in encoded
    )


def test_isolated_short_lines_are_deduplicated(spark, tmp_path):
    docs = [(1, "one\nRead more"), (2, "two\nRead more\nthree\ntwo"), (3, "Read more")]
    data_dir = write_data_dir(spark, tmp_path, docs)
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stripped = corpus_pipeline.strip_repeated_lines(spark, input_df, data_dir).collect()
    actual = sorted((row.doc_id, row.text, row.n_chars) for row in stripped)
    assert actual == [(1, "one\nRead more", 13), (2, "two\nthree", 9)]


@pytest.mark.parametrize(
    "docs, tokens", [([], []), ([(1, "Hello world")], [[15496, 995]])]
)
def test_pipeline_end_to_end(spark, tmp_path, docs, tokens):
    result = corpus_pipeline.run_pipeline(spark, write_data_dir(spark, tmp_path, docs))
    assert [row.token_ids for row in result.collect()] == tokens
