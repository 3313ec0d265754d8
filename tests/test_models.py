"""Test model accuracy on held-out data, absence of data leakage, and reloading of saved models."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from noticemill.jobs import JOBS
from noticemill.plans.models.classifier import predict_event_types
from noticemill.plans.models.closure import predict_closure_risk
from noticemill.plans.models.hindsight import get_training_cutoffs
from noticemill.sources.tables import read_table
from tests.odd_tables import VOCABULARY, make_edge_case_tables
from tests.support import (
    run_sql,
    sample_dir,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)

OUTLOOK_TABLES = ("company_scores", "landed_events", "event_types")
ISO_DATED_SCORES_SQL = r"""
    SELECT * FROM company_scores
    WHERE qiye_id <> '' AND regexp_full_match(pub_date, '\d{4}-\d\d-\d\d')
      AND try_cast(pub_date AS DATE) >= DATE '0001-01-01'
"""


def read_metrics(out_dir):
    (metrics_path,) = out_dir.glob("*/metrics.json")
    return json.loads(metrics_path.read_text())


def first_known_types(data_dir):
    known_types = {
        row["event_type"] for row in read_table_rows(data_dir, "event_types")
    }
    events = sorted(
        read_table_rows(data_dir, "announcement_events"),
        key=lambda row: -row["auto_inc"],
    )
    labels = {
        row["news_id"]: row["event_type"]
        for row in events
        if row["event_type"] in known_types
    }
    lines = read_table_rows(data_dir, "announcement_lines")
    return {row["news_id"]: labels.get(row["news_id"]) for row in lines}


def held_out(news_id):
    return news_id.endswith(("0", "1", "2"))


def test_classifier_beats_majority_baseline_and_can_be_reloaded(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    rows = to_sorted_tuples(
        JOBS["event_type_classifier"](spark, data_dir, str(tmp_path))
    )
    labels = first_known_types(data_dir)
    to_predict = {
        news_id: label
        for news_id, label in labels.items()
        if held_out(news_id) or label is None
    }
    assert {row[0]: row[1] for row in rows} == to_predict

    train_label_counts = Counter(
        label for news_id, label in labels.items() if news_id not in to_predict
    )
    ((majority_label, _),) = train_label_counts.most_common(1)
    labeled_rows = [row for row in rows if row[1]]
    accuracy = np.mean(
        [actual == predicted for _, actual, predicted, _ in labeled_rows]
    )
    assert (
        accuracy >= np.mean([row[1] == majority_label for row in labeled_rows]) + 0.25
    )
    assert read_metrics(tmp_path)["accuracy"] == pytest.approx(accuracy)

    lines_df = read_table(spark, data_dir, "announcement_lines")
    reloaded_rows = to_sorted_tuples(
        predict_event_types(str(tmp_path / "event_type_classifier/model"), lines_df)
    )
    assert [row for row in reloaded_rows if row[0] in to_predict] == [
        (row[0], *row[2:]) for row in rows
    ]


def test_held_out_labels_do_not_leak_into_classifier(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    for event in tables["announcement_events"]:
        if held_out(event["news_id"] or ""):
            event["event_type"] = "投资"
    original, altered = (
        to_sorted_tuples(
            JOBS["event_type_classifier"](spark, data_dir).drop("known_type")
        )
        for data_dir in (odd_dir, write_tables(tmp_path, **tables))
    )
    assert original == altered
    assert all(
        label in VOCABULARY and 0 <= confidence <= 1
        for _, label, confidence in original
    )


def create_announcement_tables(data_dir, documents):
    """Write input tables for synthetic announcements given as (news_id, event_type, lines)."""
    lines = [
        {"news_id": news_id, "line_no": line_no, "line_text": text}
        for news_id, _, texts in documents
        for line_no, text in enumerate(texts, 1)
    ]
    events = [
        {"auto_inc": index, "news_id": news_id, "event_type": event_type}
        for index, (news_id, event_type, _) in enumerate(documents)
    ]
    tables = {"announcement_lines": lines, "announcement_events": events}
    return write_tables(
        data_dir, **tables, event_types=make_edge_case_tables()["event_types"]
    )


def test_classifier_uses_rare_and_short_terms_in_large_vocabulary(spark, tmp_path):
    def make_line(prefix):
        return "，".join(f"{prefix}{term_id:03x}" for term_id in range(2500))

    documents = [(f"g{n}x", "盈利", [make_line("甲")]) for n in range(7)]
    documents += [
        (f"b{n}x", "处罚", [make_line("乙"), "责令改正。罚款" * (n < 3)])
        for n in range(5)
    ]
    documents += [
        ("rare", None, ["责令改正"]),
        ("short", None, ["罚款"]),
        ("blank", None, [""]),
    ]
    result_df = JOBS["event_type_classifier"](
        spark, create_announcement_tables(tmp_path, documents)
    )
    predicted = dict(to_sorted_tuples(result_df.select("news_id", "predicted_type")))
    assert predicted == {"rare": "处罚", "short": "处罚", "blank": "盈利"}


def test_detects_topic_absent_from_titles(spark, tmp_path):
    documents = [
        (f"k{n}", "盈利" if n % 2 else None, ["净利上升", "净利上升"])
        for n in range(60)
    ]
    documents += [(f"u{n}", None, [f"第{n}号", "碳排交易。"]) for n in range(30)]
    topics_df = JOBS["announcement_topics"](
        spark, create_announcement_tables(tmp_path, documents)
    )
    actual = to_sorted_tuples(
        topics_df.select("top_terms", "announcement_count", "closest_type")
    )
    assert actual == [(["净利上升"], 30, "盈利"), (["碳排交易"], 30, None)]


def test_training_cutoffs_span_history_and_ignore_outlier_date(spark):
    as_of = date(2021, 4, 30)
    days = [as_of - timedelta(days=age) for age in range(-40, 731, 10)] + [
        date(1500, 2, 28)
    ]
    daily_df = spark.createDataFrame([(day,) for day in days], "record_date date")
    assert get_training_cutoffs(daily_df, as_of) == [
        as_of - timedelta(days=30 * n) for n in range(1, 27)
    ]


def test_closure_risk_ranks_closing_companies_higher_and_can_be_reloaded(
    spark, tmp_path
):
    data_dir = sample_dir("sf0.1")
    rows = to_sorted_tuples(JOBS["closure_risk_model"](spark, data_dir, str(tmp_path)))
    closed_risks = np.array([risk for _, closed_later, risk in rows if closed_later])
    active_risks = np.array(
        [risk for _, closed_later, risk in rows if not closed_later]
    )
    auc = np.mean(np.sign(closed_risks[:, None] - active_risks[None, :]) + 1) / 2
    assert auc >= 0.7
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.005)

    input_dfs = (read_table(spark, data_dir, name) for name in OUTLOOK_TABLES)
    reloaded_df = predict_closure_risk(
        str(tmp_path / "closure_risk/model"), *input_dfs, date(2021, 4, 30)
    )
    assert dict(to_sorted_tuples(reloaded_df)) == pytest.approx(
        {company: risk for company, _, risk in rows}
    )


def test_forecast_beats_last_score_baseline(spark, tmp_path):
    rows = to_sorted_tuples(
        JOBS["score_forecast"](spark, sample_dir("sf0.1"), str(tmp_path))
    )
    baseline, actual, predicted = np.array(
        [row[1:] for row in rows if row[2] is not None]
    ).T
    rmses = [
        math.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, baseline)
    ]
    assert rmses[0] <= 0.9 * rmses[1]
    metrics = read_metrics(tmp_path)
    assert [metrics["forecast_rmse"], metrics["last_score_rmse"]] == pytest.approx(
        rmses
    )


EXPECTED_FACTS_SQL = {
    "closure_risk_model": f"""
        SELECT qiye_id, NOT bool_and(contains(qiye_status, '存续'))
        FROM ({ISO_DATED_SCORES_SQL}) WHERE qiye_status <> '' GROUP BY qiye_id
        HAVING bool_and(contains(qiye_status, '存续')) FILTER (pub_date <= '2021-04-30')
    """,
    "score_forecast": rf"""
        SELECT qiye_id, avg(score::DOUBLE) FILTER (pub_date = last_date),
               avg(score::DOUBLE) FILTER (pub_date > '2021-04-30')
        FROM (
            SELECT *, max(pub_date) FILTER (pub_date <= '2021-04-30')
                      OVER (PARTITION BY qiye_id) AS last_date
            FROM ({ISO_DATED_SCORES_SQL})
            WHERE regexp_full_match(score, '\d+(\.\d+)?') AND try_cast(score AS DOUBLE) <= 100
        )
        WHERE last_date IS NOT NULL GROUP BY qiye_id
    """,
}


@pytest.mark.parametrize("name", EXPECTED_FACTS_SQL)
def test_future_data_does_not_leak_into_predictions(spark, tmp_path, name):
    edge_case_tables = make_edge_case_tables()
    sample_path = sample_dir("sf0.01")
    tables = {
        table: read_table_rows(sample_path, table) + edge_case_tables[table]
        for table in OUTLOOK_TABLES
    }
    data_dir = write_tables(tmp_path / "original", **tables)
    original = to_sorted_tuples(JOBS[name](spark, data_dir))
    expected = to_sorted_tuples(run_sql(data_dir, EXPECTED_FACTS_SQL[name]))
    assert [row[:-1] for row in original] == [pytest.approx(row) for row in expected]

    for record in tables["company_scores"]:
        if (record.get("pub_date") or "") > "2021-04-30":
            record.update(qiye_status="注销", score="1")
    tables["landed_events"] += [
        {**row, "dt": "20210501"} for row in tables["landed_events"][:2000]
    ]
    altered = to_sorted_tuples(
        JOBS[name](spark, write_tables(tmp_path / "altered", **tables))
    )
    assert [row[-1] for row in altered] == pytest.approx(
        [row[-1] for row in original], abs=1e-6
    )


@pytest.mark.parametrize("name", EXPECTED_FACTS_SQL)
@pytest.mark.parametrize("dates", [["2021-04-30"], ["2021-03-15", "2021-04-15"]])
def test_returns_prediction_with_insufficient_training_history(
    spark, tmp_path, name, dates
):
    record = {"qiye_id": "c", "qiye_status": "存续", "score": "1"}
    records = [{**record, "pub_date": day} for day in dates]
    ((*_, prediction),) = to_sorted_tuples(
        JOBS[name](spark, write_tables(tmp_path, company_scores=records))
    )
    assert 0 <= prediction <= 1


def profiles_by_brute_force(data_dir):
    event_types = [
        row["event_type"] for row in read_table_rows(data_dir, "event_types")
    ]
    landed_rows = read_table_rows(data_dir, "landed_events")
    events = {(row["subject_id"], row["event_type"], row["dt"]) for row in landed_rows}
    counts = defaultdict(lambda: np.zeros(len(event_types)))
    for subject, event_type, _ in events:
        if subject and event_type in event_types:
            counts[subject][event_types.index(event_type)] += 1
    return {
        subject: type_counts
        for subject, type_counts in counts.items()
        if type_counts.sum() >= 10
    }


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_within_segment_variance_is_below_total_variance(spark, size):
    counts = profiles_by_brute_force(sample_dir(size))
    rows = to_sorted_tuples(JOBS["company_segments"](spark, sample_dir(size)))
    subjects, totals, segments, distances = zip(*rows)
    assert dict(zip(subjects, totals)) == {
        subject: type_counts.sum() for subject, type_counts in counts.items()
    }
    profiles = np.array(
        [counts[subject] / counts[subject].sum() for subject in subjects]
    )
    segment_profiles = (profiles[np.array(segments) == segment] for segment in segments)
    centroids = np.array([members.mean(axis=0) for members in segment_profiles])
    assert distances == pytest.approx(np.linalg.norm(profiles - centroids, axis=1))
    assert set(segments) == set(range(6))
    assert (
        np.square(distances).sum()
        <= 0.8 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_new_topic_is_detected_and_distinguished_from_known_types(spark, tmp_path):
    # Synthetic announcements on three topics, only two of which are known event types.
    terms_by_type = {
        "盈利": ["净利上升", "毛利改善"],
        "处罚": ["罚款金额", "责令改正"],
        None: ["碳排交易", "配额清缴"],
    }
    rng, lines, events = random.Random(0), [], []
    for index in range(240):
        event_type = list(terms_by_type)[index % 3]
        title, body = rng.sample(terms_by_type[event_type], 2)
        texts = [
            f"甲乙丙丁：关于{title}的公告",
            f"甲乙丙丁公司董事会已经审阅，{body}详见下文。",
        ]
        lines += [
            {"news_id": f"n{index}", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(texts, 1)
        ]
        label = event_type if index % 4 else None
        event = {"auto_inc": index, "news_id": f"n{index}", "event_type": label}
        events.append({**event, "event_subject": "甲乙丙丁公司"})
    data_dir = write_tables(
        tmp_path,
        announcement_lines=lines,
        announcement_events=events,
        event_types=make_edge_case_tables()["event_types"],
    )
    topics = JOBS["announcement_topics"](spark, data_dir).collect()
    assert {row.closest_type: sorted(row.top_terms) for row in topics} == {
        event_type: sorted(terms) for event_type, terms in terms_by_type.items()
    }
    assert sorted(row.announcement_count for row in topics) == [20, 20, 80]


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_topics_cover_all_unlabeled_announcements(spark, odd_dir, tables):
    data_dir = odd_dir if tables == "odd" else sample_dir("sf0.01")
    unlabeled_ids = [
        news_id
        for news_id, label in first_known_types(data_dir).items()
        if label is None
    ]
    topics = JOBS["announcement_topics"](spark, data_dir).collect()
    assert sum(row.announcement_count for row in topics) == len(unlabeled_ids)


@pytest.mark.parametrize(
    "name", [*EXPECTED_FACTS_SQL, "company_segments", "announcement_topics"]
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, event_types=make_edge_case_tables()["event_types"]
    )
    assert JOBS[name](spark, data_dir).isEmpty()
