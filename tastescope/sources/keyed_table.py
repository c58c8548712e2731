"""Upserts on plain Parquet, for tables maintained through many small incremental updates."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.sources.filesystem import glob_paths, remove_own_folder
from tastescope.sources.tables import write_table

MergeRule = Callable[[str], Column]

# Number of commit directories in one tier that are compacted into one in the next tier.
COMPACTION_FACTOR = 8


def latest(column: str) -> Column:
    """Merge rule: keep the value from the latest commit."""
    return F.max_by(column, "commit")


class KeyedTable:
    """A single-writer, merge-on-read table with numbered commits and one current row per key.

    ``merge`` maps each value column to the aggregate that combines its existing and new values,
    such as ``latest`` or ``F.sum``. The remaining columns of ``schema`` form the key. ``view``
    transforms the merged rows before they are returned to readers.

    A commit writes only its changed rows to a new directory, so its cost is independent of table
    size and a failed commit is invisible to readers. Every 8th commit compacts the last 8 into one
    directory, every 64th the last 64, and so on, which limits read amplification. A writer defers
    deleting its own superseded commits until the next compaction, so in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Mapping[str, MergeRule],
        view: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._merge = merge
        self._view = view
        self._written: list[int] = []

    def last_commit(self) -> int:
        """Return the ID of the latest completed commit, or -1 for a new table."""
        return max(self._written or self._stored_commits(), default=-1)

    def read(self) -> DataFrame:
        """Return the current snapshot with the view applied."""
        return self._view(self.merged())

    def merged(self) -> DataFrame:
        """Return the merged row for each key, without applying the view."""
        commit_ids = _covering_commits(0, self.last_commit())
        df = self._read(commit_ids)
        return self._combine(df) if len(commit_ids) > 1 else df.drop("commit")

    def publish(self) -> DataFrame:
        """Write the current snapshot to ``<path>/current`` as plain Parquet and return it."""
        self._remove_own_folded_commits()
        return write_table(self.read(), f"{self.path}/current")

    def upsert(self, changes: DataFrame, commit_id: int) -> bool:
        """Insert new keys and merge existing ones. ``changes`` must have at most one row per key.

        Commit IDs are sequential from 0. Replaying the latest commit is a no-op that returns
        False, so retries are idempotent.
        """
        last_id = self.last_commit()
        if commit_id == last_id:
            return False
        if commit_id != last_id + 1:
            raise ValueError(
                f"{self.path} is at commit {last_id} and cannot take commit {commit_id}"
            )
        df = changes.withColumn("commit", F.lit(commit_id))
        ids_to_compact = _covering_commits(_first_compacted_commit(commit_id), last_id)
        stored_df = self._read(ids_to_compact)
        if ids_to_compact:
            self._remove_own_folded_commits()
            df = self._combine(stored_df.unionByName(df)).withColumn(
                "commit", F.lit(commit_id)
            )
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in stored_df.schema)
        )
        writer = typed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._folder(commit_id))
        self._written.append(commit_id)
        return True

    def superseded_folders(self) -> list[str]:
        """List superseded commit directories from earlier runs for a retention policy to expire."""
        commit_ids = self._stored_commits()
        live_ids = _covering_commits(0, max(commit_ids, default=-1))
        return [self._folder(id_) for id_ in sorted(commit_ids) if id_ not in live_ids]

    def _remove_own_folded_commits(self) -> None:
        live_ids = _covering_commits(0, self.last_commit())
        for commit_id in set(self._written) - set(live_ids):
            remove_own_folder(self.spark, self._folder(commit_id))
            self._written.remove(commit_id)

    def _folder(self, commit_id: int) -> str:
        return f"{self.path}/commits/{commit_id:010d}"

    def _stored_commits(self) -> list[int]:
        markers = glob_paths(self.spark, f"{self.path}/commits/*/_SUCCESS")
        return [int(marker.split("/")[-2]) for marker in markers]

    def _read(self, commit_ids: list[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self._schema}, commit bigint")
        return reader.parquet(*map(self._folder, commit_ids))

    def _combine(self, df: DataFrame) -> DataFrame:
        columns = df.drop("commit").columns
        key_columns = [name for name in columns if name not in self._merge]
        agg_exprs = [rule(name).alias(name) for name, rule in self._merge.items()]
        return df.groupBy(*key_columns).agg(*agg_exprs).select(*columns)


def _first_compacted_commit(commit_id: int) -> int:
    """Return the earliest commit compacted into the directory of ``commit_id``."""
    span = 1
    while (commit_id + 1) % (span * COMPACTION_FACTOR) == 0:
        span *= COMPACTION_FACTOR
    return commit_id + 1 - span


def _covering_commits(first_id: int, last_id: int) -> list[int]:
    """Return the commits whose directories cover ``first_id`` through ``last_id`` exactly once."""
    commit_ids = []
    while last_id >= first_id:
        commit_ids.append(last_id)
        last_id = _first_compacted_commit(last_id) - 1
    return commit_ids
