"""Tests for upserts, incremental file ingestion and the shared scratch directory."""

import gzip
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastescope.operators import leaderboard
from tastescope.sources.deliveries import merge_new_files
from tastescope.sources.keyed_table import KeyedTable, latest
from tastescope.sources.scratch import materialize, get_shared_folder
from tests.support import assert_same_rows, table, write_files

SCHEMA = "key string, n bigint, note string"


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating a job restart."""
    return lambda: KeyedTable(
        spark, str(tmp_path / "store"), SCHEMA, {"n": F.sum, "note": latest}
    )


def count_lines(lines):
    grouped = lines.groupBy(F.col("line").alias("key"))
    return grouped.agg(F.count("*").alias("n"), F.lit("").alias("note"))


def fail(lines):
    return count_lines(lines).withColumn("note", F.raise_error(F.lit("stopped")))


def test_new_table_is_empty(open_table):
    assert open_table().read().columns == ["key", "n", "note"]
    assert open_table().read().isEmpty()


def test_compaction_preserves_upserts(spark, open_table):
    totals, notes = Counter(), {}
    for commit in range(18):
        rows = [
            (None, commit, str(commit) if commit % 3 else None),
            (f"k{commit % 5}", 1, "x"),
        ]
        assert open_table().upsert(table(spark, rows, SCHEMA), commit)
        for key, n, note in rows:
            totals[key] += n
            notes[key] = note
        if commit in (0, 6, 7, 8, 17):
            assert_same_rows(
                open_table().read(), [(key, totals[key], notes[key]) for key in notes]
            )
    active_dirs = {path.split("/")[-2] for path in open_table().read().inputFiles()}
    superseded = {path.split("/")[-1] for path in open_table().superseded_folders()}
    assert (
        len(active_dirs) == 4 and len(superseded) == 14 and not active_dirs & superseded
    )


def test_writer_deletes_only_its_own_compacted_commits(spark, open_table):
    updates_df = table(spark, [("a", 1, "x")], SCHEMA)
    open_table().upsert(updates_df, 0)
    writer = open_table()
    for commit in range(1, 17):
        writer.upsert(updates_df, commit)
    assert len(writer.superseded_folders()) == 1 + 7
    assert_same_rows(writer.publish(), [("a", 17, "x")])
    assert [path[-3:] for path in writer.superseded_folders()] == ["000"]


def test_leaderboard_rescans_only_when_untracked_domain_could_rank_first(spark):
    def make_counts(rows):
        return table(spark, rows, "domain string, n bigint, a bigint")

    def get_top_domain(state):
        return leaderboard.ranking(state).select("domain", "metric")

    stored = [
        ("first", 100, 100),
        *((f"d{n}", 10, 10) for n in range(10)),
        ("late", 1, 1),
    ]
    empty_df = table(spark, [], leaderboard.SCHEMA)
    state = leaderboard.update_leaderboard(
        empty_df, make_counts(stored), lambda: make_counts(stored), 1
    )
    changes = make_counts([("late", 49, 49), ("first", 50, 50)])
    state = leaderboard.update_leaderboard(
        state, changes, lambda: pytest.fail("rescanned"), 1
    )
    assert_same_rows(get_top_domain(state), [("first", 150 / 300)])
    stored = [("first", 150, 150), *stored[1:-1], ("late", 160, 160)]
    state = leaderboard.update_leaderboard(
        state, make_counts([("late", 110, 110)]), lambda: make_counts(stored), 1
    )
    assert_same_rows(get_top_domain(state), [("late", 160 / 410)])


def test_upsert_ignores_replayed_commit_and_rejects_out_of_order_commits(
    spark, open_table
):
    updates_df = table(spark, [("a", 1, "x")], SCHEMA)
    for commit in (0, 1):
        open_table().upsert(updates_df, commit)
    assert not open_table().upsert(updates_df, 1)
    for commit in (0, 3):
        with pytest.raises(ValueError, match="is at commit 1"):
            open_table().upsert(updates_df, commit)
    assert_same_rows(open_table().read(), [("a", 2, "x")])


def test_files_are_deduplicated_across_deliveries(open_table, tmp_path):
    first = write_files(
        tmp_path / "first", {"a b.log": "x\ny\n", "c.log": "x\n", "d.log": "z\n"}
    )
    second = write_files(tmp_path / "second", {"a b.log": "x\ny\n", "e.log": "y\n"})
    assert merge_new_files(open_table(), first, count_lines, files_per_commit=2) == 3
    assert merge_new_files(open_table(), first, count_lines) == 0
    assert merge_new_files(open_table(), second, count_lines) == 1
    assert_same_rows(open_table().read().drop("note"), [("x", 2), ("y", 2), ("z", 1)])


def test_merged_files_are_not_read_again(open_table, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "old.gz").write_bytes(gzip.compress(b"x\n"))
    merge_new_files(open_table(), str(input_dir), count_lines)
    # Corrupt the already merged file so that reading it again would fail.
    write_files(input_dir, {"old.gz": "no longer an archive", "new.log": "x\n"})
    merge_new_files(open_table(), str(input_dir), count_lines)
    assert_same_rows(open_table().read().drop("note"), [("x", 2)])


def test_failed_merge_can_be_retried_after_another_merge(open_table, tmp_path):
    first = write_files(tmp_path / "first", {"a.log": "x\n"})
    second = write_files(tmp_path / "second", {"b.log": "x\n"})
    with pytest.raises(PySparkException, match="stopped"):
        merge_new_files(open_table(), first, fail)
    assert open_table().read().isEmpty()
    for input_dir in (second, first):
        assert merge_new_files(open_table(), input_dir, count_lines) == 1
    assert_same_rows(open_table().read().drop("note"), [("x", 2)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
