"""Small tables of edge-case rows. All lines, texts and payloads here are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tastescope.sources.schemas import TABLES
from tastescope.sources.tables import table_path
from tests.support import table

FIRST_ARRIVAL = datetime(2024, 3, 9, 22, 30, tzinfo=UTC)


def make_line_rows(lines: list[str]) -> list[tuple]:
    """Assign lines round-robin to three files, one of which has a numeric-looking name."""
    file_names = ["day 1=a.txt", "007", "день-2.txt"]
    return [
        (line_id, file_names[line_id % 3], line) for line_id, line in enumerate(lines)
    ]


def make_visits(*urls: str | None) -> list[dict]:
    """Build one visit per URL, with timestamps one hour apart."""
    return [
        {"timestamp": 1_709_251_200_000 + 3_600_000 * hour, "url": url}
        for hour, url in enumerate(urls)
    ]


def make_payload(uid: str | None, *urls: str | None) -> bytes:
    """Build a well-formed JSON visit message."""
    return json.dumps({"uid": uid, "visits": make_visits(*urls)}).encode()


def make_message_rows(
    payloads: list[bytes | None], start_offset: int = 0
) -> list[tuple]:
    """Build message records that alternate between two shards and arrive 20 minutes apart."""
    return [
        (offset % 2, offset, FIRST_ARRIVAL + timedelta(minutes=20 * offset), payload)
        for offset, payload in enumerate(payloads, start_offset)
    ]


def write_tables(
    spark: SparkSession, data_dir: Path, rows_by_table: dict[str, list]
) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in rows_by_table.items():
        table(spark, rows, TABLES[name]).coalesce(2).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


EDGE_CASE_URLS = [
    "http://www.a.example/",
    "https://a.example",
    "http%3A%2F%2Fwww.b.example%2Fpath",
    "http%3a%2f%2fb.example%2f",
    "http://A.example./x,y",
    "http://www.example/",
    "http://www.www.c.example/",
    "http://пример.рф/",
    "http://ёж.рф/",
    "http://%D0%BF%D1%80%D0%B8%D0%BC%D0%B5%D1%80.%d1%80%d1%84/",
    "http://a%D0.example/",
    "http://50%off.example/",
    "http://a%-0.example/",
    "http://a.example:8080/",
    "http://guest@a.example/",
    "http://a_b.example/",
    "http://a..example/",
    "http://a.example?q=1",
    "http://[::1]:80/",
    "http://http://a.example/",
    "HTTP://a.example/",
    "ftp://a.example/",
    "sport.example",
]

EDGE_CASE_ROWS = {
    "ratings": [
        (1, 302, 5, 1_710_037_800),
        (1, 302, 5, 1_710_037_800),
        (2, 302, None, 0),
        (None, 302, -1, 1_709_251_200_000),
        (3, None, 4, None),
        (3, 7, 10, -62_135_596_800),
        (3, 7, 1, -62_135_596_801),
        (4, 8, 2, 253_402_300_799),
        (4, 9, 3, 2**63 - 1),
        (4, 9, 3, -1),
    ],
    "films": [
        (302, "B", "07-Mar-1996"),
        (302, "B", None),
        (302, None, "1950"),
        (7, "Ёлка", "unknown"),
        (8, "x", "123456"),
        (11, None, None),
        (None, "No id", "2001"),
    ],
    "rating_lines": make_line_rows(
        [
            "1\t302\t5\t100",
            "+1\t0302\t-0\t100\textra",
            "1\t302\t4.5\t100",
            "1\t302\t 4\t100",
            "1\t302\t4\t100\r",
            "1\t7\t2147483648\t9223372036854775808",
            "\t7\t3",
            "1,302,5,100",
            "user_id\titem_id\trating\ttime",
            "1\t8\t٣\t",
            "",
            " \t\x0b",
        ]
    ),
    "film_lines": make_line_rows(
        [
            '302|"Cut | Uncut"|1996|link|0|1',
            '0302|The "Best" One|',
            "7",
            "12| spaced | 1999 ",
            '13|""|',
            "f1|No id|2000",
            "id|title|date",
            "||",
            " ",
        ]
    ),
    "weblog": make_line_rows(
        [
            f"{n % 5}\t{1_709_251_199 + 40_000 * n}.9999\t{url}"
            for n, url in enumerate(2 * EDGE_CASE_URLS)
        ]
        + [
            "-\t-\thttp://a.example/",
            "007  1709251200   http://b.example/ extra",
            "99999999999999999999\t1709251200000\thttp://b.example/",
            "-3\t0.5\thttp://d.example/\r",
            "\t1709251200\thttp://c.example/",
            " 1\t1709251200\thttp://c.example/",
            "1\t1709251200.\thttp://c.example/",
            "1\t1709251200\t",
            "1",
            "",
        ]
    ),
    "audience": [
        (["1", " 001 ", "+7", "\t2", "x", "", None, "404"],),
        (["1"],),
        ([],),
        (None,),
    ],
    "courses": [
        (13702, "en", "Red apple, the e-mail café"),
        (23126, "en", "red  APPLE, the e-mail café "),
        (1, "en", "red pear\u00a0tree\n🍐 the"),
        (2, "en", "blue sky sky sky"),
        (3, "en", ""),
        (4, "en", None),
        (-5, "en", " \t\x0b"),
        (6, "EN", "red apple"),
        (7, None, "red apple"),
        (8, "", "same"),
        (9, "", "same"),
        (21617, "ru", "Café x_1, ЁЖик abcгде"),
        (10, "ru", "ёжик в тумане 1975"),
        (11, "ru", "ёжик ёжик в в тумане тумане 1975 1975"),
        (12, "ru", "..."),
    ],
    "new_courses": [
        (2, "en", "red apple sky, unseen", 'A "title"\n🍐', "school", ["a", None, "a"]),
        (7, "en", "red apple", None, None, None),
        (9, None, "same", "", None, []),
        (20, "en", "Red apple", " padded ", "school", ["b"]),
        (21, "en", None, None, None, None),
        (22, "fi", "omena", None, None, None),
        (23, "", "same", None, None, None),
    ],
    "course_requests": [
        (13702,),
        (13702,),
        (4,),
        (6,),
        (7,),
        (8,),
        (10,),
        (None,),
        (999,),
    ],
    "stop_words": [("The",), ("the",), (" sky",), ("В",)],
    "labelled_visits": [
        ("u0", "F:18-24", make_visits(*EDGE_CASE_URLS)),
        ("u0", "F:18-24", make_visits(*EDGE_CASE_URLS)),
        ("u0", "M:>=55", make_visits("http://a.example/", None, "")),
        ("u0", None, make_visits("http://c.example/")),
        ("u4", "M:>=55", [None, {"timestamp": None, "url": "http://b.example/\n"}]),
        ("u5", "f:18-24", []),
        ("u6", "F:18-24", None),
        ("", "", make_visits("http://a.example\n")),
        ("u7", None, make_visits("http://a.example/", "http://new.example/")),
        ("u8", None, None),
        (None, "F:18-24", make_visits("http://a.example/")),
        (None, None, None),
    ],
    "visit_messages": make_message_rows(
        [
            make_payload("u0", *EDGE_CASE_URLS),
            make_payload("u0", *EDGE_CASE_URLS),
            make_payload("u4", "http://b.example/", None, "http://new.example/"),
            make_payload('quote " and\nnewline', "http://a.example/"),
            make_payload(""),
            make_payload(None, "http://a.example/"),
            b'{"visits": [null, {}, {"url": "http:\\/\\/a.example", "timestamp": -5}],"uid":"u5"}',
            b' {\n "uid": "\\u0443", "extra": {"uid": 1}, "visits": null } ',
            b'{"UID": "u6"}',
            b'{"uid": "u6", "visits": [{"url": "http://a.example/"',
            b'{"uid": "u6"} trailing',
            b'{"uid": "u6"},{"uid": "u7"}',
            b"{'uid': 'u6'}",
            b'{"uid": "\xff"}',
            b'[{"uid": "u6"}]',
            b"null",
            b"",
            None,
        ]
    ),
}
