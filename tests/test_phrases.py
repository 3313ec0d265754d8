"""Test extraction of the phrases that indicate an event type, using synthetic announcements."""

from noticemill.plans.text.phrases import event_type_phrases
from tests.support import (
    sort_rows,
    settings,
    get_shuffle_columns,
    to_sorted_tuples,
    write_tables,
)


def test_announcements_are_not_shuffled_per_phrase(spark, odd_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffles = get_shuffle_columns(event_type_phrases(spark, odd_dir))
    assert not any({"news_id", "token"} <= columns for columns in shuffles)
    # One shuffle for the announcement texts and one for their event types.
    assert sum("news_id" in columns for columns in shuffles) == 2


def test_phrase_is_counted_once_per_announcement(spark, at_any_size, tmp_path):
    texts_by_id = {
        "long": ["亏损，亏损。", "公告："] * 5,
        "split": ["亏损", "公告", "亏损"],
        "": ["，公告。。亏损， 亏损", None],
        "without events": ["公告", ""],
        "without text": [None],
        None: ["公告", "公告，亏损"],
    }
    lines = [
        {"news_id": news_id, "line_text": text}
        for news_id, texts in texts_by_id.items()
        for text in texts
    ]
    events = [
        (news_id, "预亏")
        for news_id in ("long", "long", "split", "", "without text", "unseen", None)
    ]
    events += [("long", "诉讼"), ("split", "诉讼"), ("", None), ("", "未知")]
    data_dir = write_tables(
        tmp_path,
        announcement_lines=lines,
        announcement_events=[
            {"news_id": news_id, "event_type": event_type}
            for news_id, event_type in events
        ],
        event_types=[
            {"event_type": event_type, "event_property": "利空"}
            for event_type in ("预亏", "诉讼")
        ],
    )
    assert to_sorted_tuples(event_type_phrases(spark, data_dir)) == sort_rows(
        [("预亏", 1, "亏损", 3, 4, 0.75), ("预亏", 2, "公告", 3, 5, 0.6)]
    )
