"""Rating and catalogue jobs. Input lines are synthetic, and some are deliberately malformed."""

import json

import pytest

from tastescope.jobs import ratings as jobs
from tastescope.operators.ratings import STARS, build_histogram_report
from tastescope.sources import schemas
from tests.support import assert_same_rows, table, write_files

RATINGS = [
    (1, 7, 5, 0),
    (2, 7, 5, 0),
    (3, 7, 2, 0),
    (1, 8, 1, 0),
    (2, 8, 2, 0),
    (3, 9, 4, 0),
]
FILMS = [(7, "Seven", "1995"), (8, "Eight", None), (8, "Acht", None)]


@pytest.mark.parametrize(
    ("film_id", "extra", "levels", "expected"),
    [
        (7, [], None, ([1, 2], [1, 2, 1, 2])),
        (7, [], STARS, ([0, 1, 0, 0, 2], [1, 2, 0, 1, 2])),
        (7, [(4, 7, None, 0)], None, ([0, 1, 2], [0, 1, 2, 1, 2])),
        (8, [(4, 8, 2, 0)], None, ([1, 1, 2, 2], [1, 3, 1, 2])),
        (9, [], None, ([], [1, 2, 1, 2])),
    ],
    ids=["plain", "fixed levels", "null rating", "listed twice", "not listed"],
)
def test_histogram_report(spark, film_id, extra, levels, expected):
    ratings = table(spark, RATINGS + extra, schemas.RATINGS)
    report = build_histogram_report(
        ratings, table(spark, FILMS, schemas.FILMS), film_id, levels
    )
    assert_same_rows(report, [expected])


def test_report_from_files_overwrites_previous_output(spark, tmp_path):
    ratings = write_files(
        tmp_path / "r", {"a.tsv": "1\t7\t5\t0\n2\t8\t3\t0\nrubbish\n\n"}
    )
    films = write_files(tmp_path / "f", {"a.psv": "7|Seven|1995|x\n8\n"})
    output = tmp_path / "report.json"
    for film_id, hist_film in ((7, [1]), (9, [])):
        report = jobs.report_histograms_from_files(
            spark, ratings, films, str(output), film_id
        )
        expected = {"hist_film": hist_film, "hist_all": [0, 1, 1]}
        assert json.loads(output.read_text()) == report.first().asDict() == expected


def test_load_ratings_preserves_valid_fields_of_malformed_lines(spark, tmp_path):
    expected = {
        "1\t+07\t5\t100": (1, 7, 5, 100, False),
        "1\t\t5\t": (1, None, 5, None, False),
        "1\t7\t4.5\t100": (1, 7, None, 100, True),
        "1\t7\t2147483648\t 100": (1, 7, None, None, True),
        "1\t7": (1, 7, None, None, True),
        "1\t7\t5\t100\t": (1, 7, 5, 100, True),
        "1,7,5,100": (None, None, None, None, True),
    }
    source = write_files(tmp_path / "in", {"a.tsv": "\n".join([*expected, "", " \t"])})
    loaded = jobs.load_ratings(spark, source, str(tmp_path / "out"))
    assert_same_rows(loaded, [("a.tsv", *row) for row in expected.values()])


def test_load_films_parses_quoted_fields(spark, tmp_path):
    expected = {
        '1|"A | B"|1996|link|0': (1, "A | B", "1996"),
        '2|The "C" Tapes|': (2, 'The "C" Tapes', None),
        '3|""| 1996 ': (3, None, " 1996 "),
        '4|"Open|1996': (4, '"Open', "1996"),
        "x|Ёлка": (None, "Ёлка", None),
    }
    source = write_files(tmp_path / "in", {"a.psv": "\n".join(expected)})
    assert_same_rows(
        jobs.load_films(spark, source, str(tmp_path / "out")), expected.values()
    )


def test_rating_files_are_merged_once(spark, tmp_path):
    history = str(tmp_path / "history")
    store = str(tmp_path / "store")
    table(spark, [*RATINGS[:3], (1, None, 5, 0)], schemas.RATINGS).write.parquet(
        history
    )
    write_files(tmp_path / "in", {"a.tsv": "9\t7\t5\t0\n9\t7\t\t0\n"})
    jobs.merge_rating_files(spark, str(tmp_path / "in"), store, history)
    batch_dir = write_files(tmp_path / "in", {"b.tsv": "x\t8\t10\n"})
    merged = jobs.merge_rating_files(spark, batch_dir, store, history)
    assert_same_rows(merged, [(7, 5, 3, 1), (7, 2, 1, 0), (8, 10, 1, 1)])


def test_catalogue_merge_keeps_latest_record_regardless_of_arrival_order(
    spark, tmp_path
):
    films = str(tmp_path / "films")
    store = str(tmp_path / "store")
    table(spark, FILMS, schemas.FILMS).write.parquet(films)
    day1_dir = write_files(tmp_path / "early", {"day-1.psv": "7|Old|1\n9|Z|1\n9|A|2\n"})
    day2_dir = write_files(tmp_path / "late", {"day-2.psv": "7||\n"})
    for batch_dir in (day2_dir, day1_dir, day1_dir):
        merged = jobs.merge_film_files(spark, films, batch_dir, store)
    expected = [
        (7, None, None, "updated"),
        (8, "Acht", None, "kept"),
        (9, "A", "2", "inserted"),
    ]
    assert_same_rows(merged, expected)


def test_catalogue_merge_applies_latest_file_version_and_ignores_replays(
    spark, tmp_path
):
    films = str(tmp_path / "films")
    store = str(tmp_path / "store")
    table(spark, FILMS, schemas.FILMS).write.parquet(films)
    old = "9|Nine|\n7|Old title|\n"
    new = "7|New title|\n"
    for batch_id, content in enumerate([old, new, old]):
        batch_dir = write_files(
            tmp_path / f"delivery-{batch_id}", {"films.psv": content}
        )
        merged = jobs.merge_film_files(spark, films, batch_dir, store)
    assert merged.filter("item_id = 7").first().item_title == "New title"
    assert_same_rows(
        spark.read.parquet(f"{store}/current").select("item_id"), [(7,), (8,), (9,)]
    )
