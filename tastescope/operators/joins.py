"""Skew-resistant joins using broadcasting or hot-key salting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastescope.session import get_shuffle_partitions
from tastescope.sources.filesystem import total_bytes
from tastescope.sources.scratch import materialize, new_temp_path

BROADCAST_SETTING = "spark.tastescope.broadcastBytes"
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024

# Fraction of rows sampled to detect hot keys. The join itself always processes every row.
PROBE_SAMPLE_FRACTION = 0.01

# Salt at most MAX_HOT_KEYS keys, and only those with at least ROWS_PER_SALT rows per salt value.
MAX_HOT_KEYS = 1_000
ROWS_PER_SALT = 100


class LookupTable:
    """The smaller side of a join, materialized once and measured to choose a join strategy.

    The table is written uncompressed, so its size on disk reflects its actual size. Up to
    ``spark.tastescope.broadcastBytes`` it is broadcast, and the other side is never shuffled.
    Above that threshold both sides are shuffled, with the other side's hot keys salted.

    Detecting hot keys takes an extra scan, so the other side is materialized first. ``reread``
    scans it twice instead, which suits a materialized table or a micro-batch. With
    ``broadcast=False`` both sides are shuffled at any size, and the table stays on the executors.
    """

    def __init__(
        self, table: DataFrame, *keys: str, reread: bool = False, broadcast: bool = True
    ):
        spark = table.sparkSession
        path = new_temp_path(spark)
        table.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="none"
        )
        threshold_bytes = int(
            spark.conf.get(BROADCAST_SETTING, str(BROADCAST_THRESHOLD_BYTES))
        )
        self.keys = list(keys)
        materialized = spark.read.schema(table.schema).parquet(path)
        self.table = materialized if broadcast else materialized.hint("shuffle_hash")
        self.is_small = broadcast and total_bytes(spark, path) <= threshold_bytes
        self._reread = reread

    def attach(
        self,
        df: DataFrame,
        how: str = "inner",
        probe: DataFrame | None = None,
        screen: str | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti.

        Pass a ``PROBE_SAMPLE_FRACTION`` sample as ``probe`` to avoid materializing or rescanning
        ``df``. ``screen`` names a join key column that is cheap to scan: if it has no hot values,
        the full key has none either, and the remaining key columns are not probed.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        if probe is None:
            df = df if self._reread else materialize(df)
            probe = df.sample(PROBE_SAMPLE_FRACTION, seed=0)
        n_partitions = get_shuffle_partitions(df.sparkSession)
        may_be_skewed = screen is None or _find_hot_key_hashes(
            probe, [screen], n_partitions
        )
        hot_key_hashes = (
            _find_hot_key_hashes(probe, self.keys, n_partitions)
            if may_be_skewed
            else []
        )
        n_salts = F.when(
            F.xxhash64(*self.keys).isin(hot_key_hashes), n_partitions
        ).otherwise(1)
        # Salt by input partition id: it spreads even identical rows and is stable on task retry.
        salted = df.withColumn("salt", F.spark_partition_id() % n_salts)
        replicated = self.table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "salt"], how).drop("salt")


def _find_hot_key_hashes(probe: DataFrame, keys: list[str], n_salts: int) -> list[int]:
    """Return hashes of the most frequent keys (including null) with enough rows for ``n_salts``."""
    key_counts = probe.groupBy(F.xxhash64(*keys).alias("key")).count()
    hot_keys = key_counts.filter(
        F.col("count") >= PROBE_SAMPLE_FRACTION * n_salts * ROWS_PER_SALT
    )
    return [row.key for row in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]
