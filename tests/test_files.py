"""Readers and report writers. Test files are synthetic, and some are deliberately malformed."""

import json

import pytest

from tastescope.sources import files, reports
from tastescope.sources.tables import write_table
from tests.support import assert_same_rows, settings, table, write_files


def test_read_lines_strips_only_line_endings(spark, tmp_path):
    folder = write_files(tmp_path, {"a.log": 'x,"y"\r\n\nin\rside\nпоследняя'})
    lines = ['x,"y"', "", "in\rside", "последняя"]
    assert_same_rows(
        files.read_lines(spark, folder), [("a.log", line) for line in lines]
    )


def test_file_names_preserve_special_characters(spark, tmp_path):
    folder = write_files(tmp_path, {"день 1+2%.log": "x\n"})
    assert_same_rows(files.read_lines(spark, folder), [("день 1+2%.log", "x")])


def test_part_files_use_file_name_from_partition_directory(spark, tmp_path):
    folder = write_files(
        tmp_path, {"file_name=007/part-0": "x\n", "file_name=007/part-1": "y\n"}
    )
    assert_same_rows(files.read_lines(spark, folder), [("007", "x"), ("007", "y")])
    assert_same_rows(files.list_file_names(spark, folder), [("007",)])


def test_read_courses_ignores_extra_fields_and_malformed_records(spark, tmp_path):
    records = (
        '{"id": 1, "lang": "en", "desc": "text", "cat": "x"}\n{"id": 2}\n{"id": \n'
    )
    courses = files.read_courses(
        spark, write_files(tmp_path, {"courses.json": records})
    )
    assert_same_rows(courses, [(1, "en", "text"), (2, None, None)])


def test_read_audience_accepts_numeric_ids(spark, tmp_path):
    folder = write_files(tmp_path, {"users.json": '{"autousers": [7, "8", null]}'})
    assert_same_rows(files.read_audience(spark, folder), [(["7", "8", None],)])


def test_visit_timestamps_are_64_bit(spark, tmp_path):
    record = '{"uid": "u", "visits": [{"url": "http://a.example/", "timestamp": 1419688144068}]}'
    histories = files.read_histories(
        spark, write_files(tmp_path, {"visits.json": record})
    )
    assert_same_rows(histories, [("u", None, [(1419688144068, "http://a.example/")])])


def test_write_ranking_overwrites_single_file_in_rank_order(spark, tmp_path):
    path = tmp_path / "ranking.tsv"
    rows = [(3, "c.example", None), (1, "пример.рф", 0.5), (2, "b.example", 1.25e-7)]
    ranking = table(spark, rows, "rank int, domain string, metric double").repartition(
        3
    )
    reports.write_ranking(ranking, str(path), decimals=20)
    assert path.read_text("utf-8").splitlines() == [
        "пример.рф\t0.50000000000000000000",
        "b.example\t0.00000012500000000000",
        "c.example\t",
    ]
    reports.write_ranking(ranking.filter("rank = 1"), str(path))
    assert path.read_text("utf-8") == "пример.рф\t0.5\n"


@pytest.mark.parametrize("n_seeds", [0, 6, 10_001])
def test_neighbour_map_is_single_json_object_at_any_size(spark, tmp_path, n_seeds):
    rows = [(seed - 3, [seed + 2, seed + 1]) for seed in range(n_seeds)]
    neighbours = table(
        spark, rows, "seed_id bigint, neighbour_ids array<bigint>"
    ).repartition(3)
    path = tmp_path / "map.json"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(reports.write_neighbour_map(neighbours, str(path)), rows)
    assert json.loads(path.read_text()) == {str(seed): ids for seed, ids in rows}


def test_malformed_record_counts_are_logged(spark, tmp_path, caplog):
    courses_dir = write_files(
        tmp_path / "courses", {"a.json": '{"id": 1}\n{"id": \n{"lang": "en"}\n'}
    )
    audience_dir = write_files(
        tmp_path / "audience", {"a.json": '{"autousers":\n["7"]}\n{}\n'}
    )
    assert files.read_courses(spark, courses_dir).count() == 1
    files.read_audience(spark, audience_dir)
    assert [message for message in caplog.messages if "unreadable" in message] == [
        f"2 of 3 records in {path} are unreadable and left out"
        for path in (courses_dir, audience_dir)
    ]


def test_rerun_overwrites_all_table_partitions(spark, tmp_path):
    write_table(
        table(spark, [(1, "a"), (2, "b")], "day int, x string"), str(tmp_path), "day"
    )
    stored = write_table(
        table(spark, [(2, "c")], "day int, x string"), str(tmp_path), "day"
    )
    assert_same_rows(stored, [(2, "c")])


def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"part-0": "", "notes.txt": "keep"})
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    with pytest.raises(IsADirectoryError):
        reports.write_json_report(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
