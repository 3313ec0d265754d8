"""Small input tables sampled from pools of edge-case values.

All data, including the corrupted lines and files, is synthetic. Nulls, empty strings, control
characters, duplicate rows and skewed keys that cover a third of a table are all common.
"""

import random
from datetime import date, datetime, timedelta

from noticemill.functions.dates import format_dt
from noticemill.sources.schemas import EXPORT_HEADERS

VOCABULARY = {
    "盈利": "利好",
    "合作": "利好",
    "亏损": "利空",
    "处罚": "利空",
    "诉讼": "利空",
    "停产": "利空",
    "投资": "中性",
}
TYPES = [*VOCABULARY, *VOCABULARY, "亏损 ", "其他", "", None]
NAMES = [
    *(
        "甲公司",
        "甲 公司",
        "甲公司\u3000",
        "申公司",
        "甲公",
        "甲甲公司",
        "乙（集团）ＡＩ",
        "乙(集团)ai",
        "丙𠮷公司",
    ),
    *(
        "丙吉公司",
        "丙Ｚ公司",
        '丁,"有限"',
        "É",
        "é",
        "戊" * 300,
        "戊" * 299 + "己",
        " ",
        "\\N",
        "",
        None,
    ),
]
COMPANIES = [*["c0"] * 9, *(f"c{number}" for number in range(1, 16)), "C1", "", None]
URLS = [
    *(f"https://a.example/{number}" for number in range(8)),
    *("HTTP://A.Example:80/x", "http://b.example?q", "http://É.example#f", "http:///x"),
    *("/relative", "", None),
]
STATUSES = ["存续", "存续（在营）", '存续,"迁址"', " 存续 ", "注销", "吊销", "", None]
DATES = [
    *(str(date(2021, 3, 1) + timedelta(days=5 * step)) for step in range(18)),
    *(
        "2021/3/5",
        "2021年3月5日",
        "20210305",
        "2021-02-30",
        "2021-3-5",
        "2021-03-05 ",
        "2021-03-05\n",
    ),
    *("0000-01-01", "1500-02-28", "2021/13/1", "", None),
]
SCORES = [
    *(
        "0",
        "100",
        "100.00",
        "071.5",
        "50",
        "50",
        "50.25",
        "12.5",
        "88",
        "63.75",
        "99.5",
        "7",
    ),
    *("100.01", "-1", "1e1", "71,5", "80分", ".5", "5.", "５", "5\n", "N/A", "", None),
]
AMOUNTS = [
    "1,250万元",
    "12,50万元",
    "-3.5亿元和.5元",
    "1,000,元",
    "1.2.3元",
    "５元 7 元",
    "0元007元",
    "",
]
TIMES = [
    *(
        datetime(2021, 4, day, 16, 20) + timedelta(seconds=offset)
        for day in (27, 28, 29, 30)
        for offset in (-1, 0)
    ),
    *(datetime(2021, 4, 30, hour) for hour in (0, 3, 9, 12)),
    *(
        datetime(2021, 3, 14, 1, 30),
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 3, 14, 3, 30),
    ),
    *(datetime(2021, 12, 31, 23, 59, 59), None),
]
NEWS_IDS = [*["n0"] * 12, *(f"n{number}" for number in range(1, 30)), "N1", "", None]
NEWS_TYPES = [5, 5, 5, 6, 6, 4, None]
LANDED_DATES = [
    format_dt(date(2021, 4, 29) - timedelta(days=days_ago))
    for days_ago in (0, 0, 0, 1, 4, 7, 8, 12, 29, 30, 43, 44)
]

HEADER = ",".join(EXPORT_HEADERS.values())
CSV_RECORDS = [
    'GG1,甲,甲公司,c1,A股上市公司,"","","","","","","","",盈利,"","",公告,"[u1, u2]",[s1],""',
    'GG2," a,""b"" ","line\nbreak\r\nagain",,,,,,,,,,,亏损,,,,[],"[, ]",',
    'GG3,"""","""""",c3,,,,,,,,,,,,,,u1,[s1,',
    *("GG4,short", "," * 19, "," * 20, "," * 21 + "x", '""', " ", "", ""),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def sample_rows(count: int, **pools: list) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def assign_ids(
        rows: list[dict], key: str, start: int = 1, step: int = 1
    ) -> list[dict]:
        return [{**row, key: start + step * index} for index, row in enumerate(rows)]

    shared_pools = {
        "object_id": [*COMPANIES, *[None] * 60],
        "event_object": NAMES,
        "unique_id": [*(f"u{number}" for number in range(12)), "", None],
        "search_id": ["s", "\\N", "", None],
    }
    events = sample_rows(
        150,
        **shared_pools,
        event_subject=[*NAMES, "甲\n公司", "\\\x01N", "\r"],
        subject_id=[*COMPANIES, "c\r1"],
        event_type=[*TYPES, "亏\x01损"],
        news_id=[*NEWS_IDS, "unknown"],
        created_at=TIMES,
    )
    landed_events = sample_rows(
        400,
        **shared_pools,
        id=[*range(1, 200), None, None],
        stock_name=NAMES,
        event_subject=NAMES,
        subject_id=COMPANIES,
        news_type=NEWS_TYPES,
        event_type=TYPES,
        url=URLS,
        dt=LANDED_DATES,
    )
    # Add an isolated chain of companies linked by both counterparty events and name changes.
    landed_events += [
        {
            "subject_id": f"d{n}",
            "object_id": f"d{n + 1}",
            "event_subject": f"链{n + offset}",
            "dt": "20210429",
        }
        for n in range(4)
        for offset in (0, 1)
    ]
    text_fragments = [*filter(None, NAMES), "关于", "公告", "a,b", *"，。：，。："]
    announcement_lines = [
        {
            "news_id": news_id,
            "line_no": line_no,
            "line_text": "".join(rng.choices(text_fragments, k=rng.randrange(9))),
        }
        for news_id in ("", *(f"n{number}" for number in range(24)))
        for line_no in rng.sample(range(1, 20_000), 40 if news_id == "n0" else 3)
    ]
    field_values = [
        "5",
        "5",
        "06",
        "-0",
        "-7",
        "+5",
        " 5",
        "5.0",
        "9" * 19,
        "2147483648",
    ]
    field_values += ["abc", "\\N", ""]
    landing_lines = [
        {
            "line_text": "\x01".join(rng.choices(field_values, k=field_count)),
            "dt": rng.choice(["20210201", "20210203"]),
        }
        for field_count in rng.choices([0, 1, 10, 12, 13, *[11] * 12], k=150)
    ]
    csv_texts = [
        rng.choice(["", "\ufeff", "\n", "\ufeff\r\n"])
        + line_sep.join([HEADER, *rng.choices(CSV_RECORDS, k=rng.randrange(8))])
        + rng.choice(["", line_sep, line_sep * 2])
        for line_sep in rng.choices(["\n", "\r\n"], k=30)
    ]
    scores = sample_rows(
        300, qiye_id=COMPANIES, qiye_status=STATUSES, pub_date=DATES, score=SCORES
    )
    scores += [
        {"qiye_id": company_id, "qiye_status": status}
        for company_id, status in (("d0", "注销"), ("x", ""), ("y", None))
    ]
    return {
        "announcements": add_duplicates(
            sample_rows(
                60,
                news_id=NEWS_IDS,
                stock_name=[*NAMES, "甲\r\n"],
                news_type=NEWS_TYPES,
                url=URLS,
                pubdate=TIMES,
            )
        ),
        "announcement_events": assign_ids(events, "auto_inc", start=90, step=2),
        "announcement_lines": announcement_lines,
        "archive_lines": [
            {"unique_id": f"u{line_no % 3}", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(AMOUNTS, 1)
        ],
        "landed_events": add_duplicates(landed_events),
        "landing_lines": assign_ids(landing_lines, "line_id"),
        "listed_a": sample_rows(
            45,
            company_name=NAMES,
            dt=["20210317", "20210401", "20210415", "20210422", "20210429"],
        ),
        "listed_h": sample_rows(
            25, company_name=NAMES, dt=["20210331", "20210412", "20210426"]
        ),
        "company_scores": add_duplicates(scores),
        "company_groups": add_duplicates(
            sample_rows(
                30,
                qiye_id=COMPANIES[8:],
                qiye_name=NAMES,
                parent_id=COMPANIES,
                relation=["子公司", "分公司", "", None],
            )
        ),
        "export_files": assign_ids(
            [
                {"csv_text": text, "dt": rng.choice(["20210104", "20210105"])}
                for text in csv_texts
            ]
            + [
                {"csv_text": text, "dt": "20210106"}
                for text in ("", "\ufeff", "\n\n", HEADER)
            ],
            "file_id",
        ),
        "event_types": [
            {"event_type": name, "event_property": value}
            for name, value in VOCABULARY.items()
        ],
    }
