"""Declared schemas of the input tables and the daily job's output tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP_NTZ = TimestampNTZType()
TEXT_LIST = ArrayType(TEXT)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ANNOUNCEMENTS = schema_of(
    news_id=TEXT, stock_name=TEXT, news_type=INT, url=TEXT, pubdate=TIMESTAMP_NTZ
)

ANNOUNCEMENT_EVENTS = schema_of(
    auto_inc=BIGINT,
    event_subject=TEXT,
    subject_id=TEXT,
    event_object=TEXT,
    object_id=TEXT,
    event_type=TEXT,
    unique_id=TEXT,
    search_id=TEXT,
    news_id=TEXT,
    created_at=TIMESTAMP_NTZ,
)

LANDED_EVENTS = schema_of(
    id=BIGINT,
    stock_name=TEXT,
    event_subject=TEXT,
    subject_id=TEXT,
    news_type=INT,
    event_object=TEXT,
    object_id=TEXT,
    event_type=TEXT,
    url=TEXT,
    unique_id=TEXT,
    search_id=TEXT,
    dt=TEXT,
)

LISTED = schema_of(company_name=TEXT, dt=TEXT)

INPUT_TABLES = {
    "announcements": ANNOUNCEMENTS,
    "announcement_events": ANNOUNCEMENT_EVENTS,
    "announcement_lines": schema_of(news_id=TEXT, line_no=INT, line_text=TEXT),
    "archive_lines": schema_of(unique_id=TEXT, line_no=INT, line_text=TEXT),
    "landed_events": LANDED_EVENTS,
    "landing_lines": schema_of(line_id=BIGINT, dt=TEXT, line_text=TEXT),
    "listed_a": LISTED,
    "listed_h": LISTED,
    "company_scores": schema_of(
        qiye_id=TEXT, qiye_status=TEXT, pub_date=TEXT, score=TEXT
    ),
    "company_groups": schema_of(
        qiye_id=TEXT, qiye_name=TEXT, parent_id=TEXT, relation=TEXT
    ),
    "export_files": schema_of(file_id=BIGINT, dt=TEXT, csv_text=TEXT),
    "event_types": schema_of(event_type=TEXT, event_property=TEXT),
}

# The twenty result columns in table order, mapped to their CSV export headers.
EXPORT_HEADERS = {
    "id": "舆情事件ID",
    "event_subject_short": "公司1简称",
    "event_subject": "公司1",
    "subject_id": "公司1 ID",
    "subject_type": "公司1 类型",
    "subject_ass_public_company": "公司1 关联上市公司",
    "with_event_subject_relation": "与公司1的关系",
    "event_object_short": "公司2简称",
    "event_object": "公司2",
    "object_id": "公司2 ID",
    "object_type": "公司2类型",
    "object_ass_public_company": "公司2 关联上市公司",
    "with_event_object_relation": "与公司2的关系",
    "event_type": "事件类型",
    "event_property": "事件属性",
    "event_repeat_count": "事件热度",
    "source_type": "来源类型",
    "related_news_url": "事件网址",
    "news_source": "新闻来源",
    "event_main": "事件原文",
}
RESULT_ARRAY_COLUMNS = ("related_news_url", "news_source")

EVENT_RESULT = schema_of(
    **{
        name: TEXT_LIST if name in RESULT_ARRAY_COLUMNS else TEXT
        for name in EXPORT_HEADERS
    },
    dt=TEXT
)

EXPORT_MANIFEST = schema_of(
    dt=TEXT,
    file_count=BIGINT,
    row_count=BIGINT,
    skipped_count=BIGINT,
    subject=TEXT,
    message=TEXT,
)
