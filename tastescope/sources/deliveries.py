"""Incremental, exactly-once ingestion of text files into a keyed table."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastescope.sources.files import list_file_names, read_lines
from tastescope.sources.filesystem import glob_paths
from tastescope.sources.keyed_table import KeyedTable
from tastescope.sources.tables import write_table

FILES_PER_COMMIT = 5_000


def merge_new_files(
    table: KeyedTable,
    source_path: str,
    transform: Callable[[DataFrame], DataFrame],
    files_per_commit: int = FILES_PER_COMMIT,
) -> int:
    """Upsert ``transform(lines)`` for unprocessed files and return the number of files merged.

    Files are tracked by name, and those already merged are not read. Names are written to a ledger
    before their commit and take effect only once that commit exists, so a merge can be interrupted
    at any point and safely rerun.
    """
    source_files = list_file_names(table.spark, source_path)
    lines = read_lines(table.spark, source_path)
    merged_count = 0
    while True:
        commit_id = table.last_commit() + 1
        pending_files = _exclude_merged_files(source_files, table, commit_id).orderBy(
            "file_name"
        )
        file_names = [row.file_name for row in pending_files.take(files_per_commit)]
        if file_names:
            ledger_entries = table.spark.createDataFrame(
                pa.table({"file_name": file_names})
            ).coalesce(1)
            write_table(ledger_entries, f"{table.path}/files/commit={commit_id}")
            table.upsert(
                transform(lines.filter(F.col("file_name").isin(file_names))), commit_id
            )
        merged_count += len(file_names)
        if len(file_names) < files_per_commit:
            return merged_count


def _exclude_merged_files(
    source_files: DataFrame, table: KeyedTable, next_commit: int
) -> DataFrame:
    ledger_path = f"{table.path}/files"
    if not glob_paths(table.spark, ledger_path):
        return source_files
    ledger = table.spark.read.schema("file_name string, commit bigint").parquet(
        ledger_path
    )
    return source_files.join(
        ledger.filter(F.col("commit") < next_commit), "file_name", "left_anti"
    )
