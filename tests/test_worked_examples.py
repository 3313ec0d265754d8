"""Edge case tests for each report's business rules, with hand-computed expected rows."""

from datetime import date, datetime

import pytest

from noticemill.jobs import JOBS
from noticemill.plans.results.restatement import find_restated_events
from noticemill.sources.tables import read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import make_input_df, sort_rows, to_sorted_tuples, write_tables


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, options=None, **tables):
        data_dir = write_tables(
            tmp_path, event_types=make_edge_case_tables()["event_types"], **tables
        )
        return to_sorted_tuples(JOBS[name](spark, data_dir, **(options or {})))

    return run_job


def test_change_in_any_exported_column_is_a_revision(spark):
    first = {
        "id": 1,
        "event_subject": "甲",
        "stock_name": "甲",
        "news_type": 5,
        "unique_id": "s",
    }
    second = {"id": 2, "url": "u"}
    updates = {"id": 0, "event_subject": "乙", "stock_name": None, "news_type": 6}
    updates |= {"url": "v", "unique_id": "t"}
    reloaded = {
        column: [{**first, column: value}, second] for column, value in updates.items()
    }
    reloaded |= {
        "repeated source": [first, first, second],
        "unseen row": [first, second, second],
        "unseen name": [first, {**second, "event_subject": "乙"}],
    }
    old_rows = [
        {**row, "subject_id": key}
        for key in [*reloaded, "gone"]
        for row in (first, second)
    ]
    new_rows = [
        {**row, "subject_id": key}
        for key, subject_rows in reloaded.items()
        for row in subject_rows
    ] + [first]
    restated_df = find_restated_events(
        *(
            make_input_df(spark, "landed_events", snapshot)
            for snapshot in (old_rows, new_rows)
        )
    )
    expected_revisions = dict.fromkeys([*updates, "repeated source"], "revised")
    changes = dict(to_sorted_tuples(restated_df.select("subject_id", "change")))
    assert changes == expected_revisions | {"gone": "dropped", None: "added"}


def test_volume_check_detects_ongoing_outage(run):
    landed = rows("dt", *[["20210401"]] * 5, ["20210408"], ["20210411"])
    result = run(
        "landing_volume_check", {"run_date": date(2021, 4, 10)}, landed_events=landed
    )
    assert result[0] == ("20210401", 5, None, "no_baseline")
    assert result[7:] == [
        ("20210408", 1, 5.0, "low"),
        ("20210409", 0, None, "missing"),
        ("20210410", 0, None, "missing"),
    ]


def test_company_rename_is_not_treated_as_delisting(run):
    listings = rows(
        "company_name dt",
        *((name, "20210301") for name in ("old name", "leaver")),
        *(("new name", dt) for dt in ("20210315", "20210430")),
    )
    landed = rows(
        "subject_id event_subject event_type dt",
        ("c1", "old name", "亏损", "20210302"),
        ("c1", "new name", "亏损", "20210316"),
        ("c2", "leaver", "亏损", "20210302"),
        ("c2", "leaver", "处罚", "20210303"),
    )
    result = run("delisting_precursors", landed_events=landed, listed_a=listings)
    assert result == [("a", "亏损", 2, 1, 0.5, 1.0), ("a", "处罚", 1, 1, 1.0, 2.0)]


def test_reconciliation_ignores_duplicates_and_control_characters(run):
    announcements = rows(
        "news_id news_type pubdate", ("n", 5, datetime(2021, 4, 28, 16, 20))
    )
    events = rows(
        "auto_inc news_id event_type", (1, "n", "a\n"), (2, "n", "a"), (3, "n", "")
    )
    landed = rows("id event_type", (1, "a"), (1, "a"), (3, None), (4, "a"), (None, "a"))
    landed = [{**row, "news_type": 5, "dt": "20210429"} for row in landed]
    tables = {"announcements": announcements, "announcement_events": events}
    assert run("landing_reconcile", landed_events=landed, **tables) == [
        ("20210429", 2, "missing", 1, 0),
        ("20210429", 3, "changed", 1, 1),
        ("20210429", 4, "withdrawn", 0, 1),
    ]


def test_spike_requires_five_sources_over_3x_baseline_and_two_weeks_of_history(run):
    source_counts = [
        ("over", "01", 23),
        ("over", "15", 5),
        ("level", "01", 28),
        ("level", "15", 6),
    ]
    source_counts += [
        ("few", "15", 4),
        ("early", "14", 9),
        ("old", "01", 99),
        ("old", "16", 5),
    ]
    values = (
        (key, f"202104{day}", str(n))
        for key, day, count in source_counts
        for n in range(count)
    )
    result = run(
        "event_spikes", landed_events=rows("subject_id dt unique_id", *values) * 2
    )
    assert result == [("old", "20210416", 5, 0), ("over", "20210415", 5, 23)]


def test_watchlist_uses_30_day_lookback_and_latest_listing_snapshots(run):
    landed = rows(
        "event_subject event_type dt",
        *[("B", "亏损", "20210401")] * 2,
        ("B", "处罚", "20210331"),
        ("A", "处罚", "20210429"),
        ("A", "盈利", "20210430"),
        ("C", "亏损", "20210430"),
    )
    a_share_listings = rows(
        "company_name dt", ("A", "20210429"), ("B", "20210429"), ("C", "20210422")
    )
    hk_listings = rows("company_name dt", ("B", "20210101"))
    tables = {
        "landed_events": landed,
        "listed_a": a_share_listings,
        "listed_h": hk_listings,
    }
    assert run("negative_watchlist", **tables) == [
        ("a", 1, "A", 1, "20210429", ["处罚"]),
        ("a", 2, "B", 1, "20210401", ["亏损"]),
        ("h", 1, "B", 1, "20210401", ["亏损"]),
    ]


def test_rollup_distinguishes_null_event_type_from_subtotal(run):
    dt = "20210401"
    values = [("亏损", "c"), ("亏损", "c"), ("处罚", "c"), (None, ""), (None, None)]
    landed = rows("event_type subject_id dt", *((*row, dt) for row in values))
    assert run("event_type_rollup", landed_events=landed) == sort_rows(
        [
            ("type", dt, "利空", "亏损", 2, 1, 1),
            ("type", dt, "利空", "处罚", 1, 1, 1),
            ("type", dt, "", None, 2, 2, 0),
            ("property", dt, "利空", None, 3, 2, 1),
            ("property", dt, "", None, 2, 2, 0),
            ("date", dt, None, None, 5, 4, 1),
            ("total", None, None, None, 5, 4, 1),
        ]
    )


def test_score_summary_counts_duplicates_and_gives_ties_same_percentile(run):
    scores = [
        ("a", "01", "10"),
        ("a", "01", "10"),
        ("a", "03", "20"),
        ("a", "03", "100"),
    ]
    scores += [
        ("a", "04", "101"),
        ("a", "32", "5"),
        ("b", "02", "100.0"),
        ("c", "02", "7"),
    ]
    records = rows(
        "qiye_id pub_date score",
        *((company, f"2021-01-{day}", score) for company, day, score in scores),
    )
    jan_1, jan_2, jan_3 = (date(2021, 1, day) for day in (1, 2, 3))
    assert run("company_score_summary", company_scores=records) == [
        ("a", 4, jan_1, jan_3, 35.0, 15.0, 100.0, 1 / 3),
        ("b", 1, jan_2, jan_2, 100.0, 100.0, 100.0, 1 / 3),
        ("c", 1, jan_2, jan_2, 7.0, 7.0, 7.0, 0.0),
    ]


def test_event_type_phrase_requires_three_announcements(run):
    texts = ["罚款，罚款。公告：少见", "罚款。公告，少见", "罚款，公告", "公告"]
    lines = rows(
        "news_id line_no line_text",
        *((str(n), 1, text) for n, text in enumerate(texts)),
    )
    events = rows(
        "auto_inc news_id event_type", *((n, str(n % 3), "处罚") for n in range(4))
    )
    assert run(
        "event_type_phrases", announcement_lines=lines, announcement_events=events
    ) == [
        ("处罚", 1, "罚款", 3, 3, 1.0),
        ("处罚", 2, "公告", 3, 4, 0.75),
    ]


def test_ignores_malformed_amounts(run):
    texts = ["12,50万元，1.2.3元，8万股", "1,250万元和-0.5亿元", "3元3元"]
    lines = rows(
        "news_id line_no line_text", *(("n", *line) for line in enumerate(texts, 1))
    )
    result = run("announcement_amounts", announcement_lines=lines)
    assert result == [("current", "n", 4, 62_500_006.0, 50_000_000.0, 2)]


def test_group_score_aggregates_top_record_per_member(run):
    company_groups = rows(
        "qiye_id parent_id", ("b", "a"), ("c", "a"), ("d", "c"), ("alone", None)
    )
    scores = rows(
        "qiye_id qiye_status pub_date score",
        ("a", "存续", "2020", "N/A"),
        ("a", "注销", "2021", "1"),
        ("b", "注销", "2021", "40"),
        ("c", "存续", None, "40.0"),
    )
    assert run(
        "group_score_report", company_groups=company_groups, company_scores=scores
    ) == [
        ("a", 4, 3, 2, 2, 40.0, 40.0, "b"),
        ("alone", 1, 0, 0, 0, None, None, None),
    ]


def test_related_party_events_report_counterparty_role(run):
    company_groups = rows(
        "qiye_id parent_id", ("b", "a"), ("c", "a"), ("a", "c"), ("x", None)
    )
    events = (
        ("合作", *pair, "s", "20210401")
        for pair in ("ba", "ab", "ac", "bc", "ax", "aa")
    )
    landed = rows("event_type subject_id object_id unique_id dt", *events)
    result = run(
        "related_party_events", company_groups=company_groups, landed_events=landed
    )
    assert [row[2:] for row in result] == [
        ("a", "b", "a", "subsidiary", 1),
        ("a", "c", "a", "cross_holding", 1),
        ("b", "a", "a", "owner", 1),
        ("b", "c", "a", "affiliate", 1),
    ]


def test_recovers_missing_subject_id_by_normalized_name(run):
    rows_with_id = [
        ("甲（Ａ）", "c2"),
        ("甲(a)", "c2"),
        ("甲(a)", "c2"),
        ("甲(a)", "c1"),
    ]
    landed = rows(
        "event_subject subject_id",
        *rows_with_id,
        ("甲 (A)", ""),
        ("甲 (A)", None),
        ("乙", None),
    )
    result = run("subject_id_recovery", landed_events=landed)
    assert result == [("乙", 1, None, None, None), ("甲 (A)", 2, "c2", 3, 0.75)]


def test_unknown_event_types_are_fuzzy_matched_to_vocabulary(run):
    landed = rows(
        "event_type dt",
        *((name, "20210401") for name in ("亏损", "亏 损", "处分", "新类型")),
    )
    result = run("event_type_suggestions", landed_events=landed)
    assert {row[0]: row[4:] for row in result} == {
        "亏 损": ("亏损", "spelling"),
        "处分": ("处罚", "typo"),
        "新类型": (None, None),
    }


def test_short_name_is_chosen_by_distinct_sources_not_row_count(run):
    values = [
        *[("c", "乙", "s1")] * 5,
        ("c", "甲", "s2"),
        ("c", "甲", "s3"),
        ("c", "甲", "s4"),
    ]
    landed = rows("subject_id stock_name unique_id", *values)
    assert run("company_short_names", landed_events=landed) == [("c", "甲", 3, 0.75, 2)]


def test_search_yield_counts_events_exclusive_to_each_search(run):
    values = [
        ("x", "c1", "s1"),
        ("x", "c1", "s2"),
        ("x", "c2", "s3"),
        ("y", "c2", "s3"),
    ]
    landed = rows("search_id subject_id unique_id", *values, (None, "c3", "s4"))
    assert run("search_yield", landed_events=landed) == [
        ("x", 3, 2, 1, 1.0),
        ("y", 1, 1, 0, 0.5),
    ]


def test_event_links_are_numbered_in_url_order(run):
    landed = rows("id url", (3, "b"), (2, "b"), (4, "a"), (1, None))
    result = [row[3:] for row in run("event_links", landed_events=landed)]
    assert result == [(1, 2, "a", 1, "GG4"), (2, 2, "b", 2, "GG2")]


def test_ownership_cycle_counts_distinct_external_owners(run):
    closed_cycle_edges = ["ab", "ba", "ba", "aa"]
    owned_cycle_edges = ["xy", "yz", "zx", "xm", "ym", "zb"]
    other_edges = ["ma", "kx", "ss", ("a", ""), ("", "a"), ("b", None), (None, "b")]
    company_groups = rows(
        "qiye_id parent_id", *closed_cycle_edges, *owned_cycle_edges, *other_edges
    )
    assert run("cross_holding_circles", company_groups=company_groups) == [
        ("a", "a", 2, 0),
        ("b", "a", 2, 0),
        ("x", "x", 3, 2),
        ("y", "x", 3, 2),
        ("z", "x", 3, 2),
    ]


def test_enriched_result_separates_events_by_counterparty(run):
    dt = "20210402"
    a_share_label = "A股上市公司"
    hk_label = "港股上市公司"
    landed = rows(
        "id stock_name event_subject subject_id event_object object_id url unique_id dt",
        (1, "乙", "乙公司", "b", None, None, "old", "s0", "20210401"),
        *[(2, "甲", "甲公司", "a", "乙公司", "b", "u2", "s1", dt)] * 2,
        (3, "甲", "甲公司", "a", "乙公司", "b", "u1", "s2", dt),
        (4, "甲", "甲公司", "a", None, None, "u3", "s3", dt),
        (5, "甲", "甲公司", "a", None, "", "u3", "s4", dt),
    )
    companies = [
        ("a", "甲公司", "top", "子公司"),
        ("b", "乙公司", "a", "参股"),
        ("top", "母公司"),
    ]
    result = run(
        "event_result_enriched",
        landed_events=[{**row, "news_type": 5, "event_type": "亏损"} for row in landed],
        company_groups=rows("qiye_id qiye_name parent_id relation", *companies),
        listed_a=rows("company_name dt", ("母公司", dt)),
        listed_h=rows("company_name dt", ("乙公司", dt)),
        announcement_events=rows("auto_inc news_id", (2, "n"), (5, "n")),
        announcement_lines=rows(
            "news_id line_no line_text", ("n", 2, "正文"), ("n", 1, "标题")
        ),
    )
    subject = ("甲", "甲公司", "a", a_share_label, "母公司", "子公司")
    counterparty = ("乙", "乙公司", "b", hk_label, "母公司", "")
    empty_counterparty = ("",) * 6
    event = ("亏损", "利空", "2", "公告")
    assert result == [
        (
            "GG2",
            *subject,
            *counterparty,
            *event,
            ["u1", "u2"],
            ["s1", "s1", "s2"],
            "标题\n正文",
            dt,
        ),
        ("GG4", *subject, *empty_counterparty, *event, ["u3"], ["s3", "s4"], "", dt),
    ]
