"""Top-k selection. Each partition is reduced to its local top rows before the shuffle."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastescope.sources.scratch import materialize

# Compare scores at this precision so that floating-point summation order cannot change a rank.
SCORE_DECIMAL_PLACES = 9

# Spark pushes a rank limit down to each partition only if the limit does not exceed this setting.
WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Number of ids that monotonically_increasing_id() reserves for each partition.
IDS_PER_PARTITION = 2**33

Ordering = Sequence[Column | str]


def score_sort_order(
    score_col: str, tie_break_col: str, places: int = SCORE_DECIMAL_PLACES
) -> list[Column]:
    """Return sort keys for rounded ``score_col`` descending, then ``tie_break_col`` ascending."""
    return [F.floor(F.col(score_col) * 10**places + 0.5).desc(), F.col(tie_break_col)]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``."""
    if k > int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_SETTING)):
        salted = df.withColumn("salt", F.spark_partition_id())
        df = _filter_by_row_number(salted, [*group_cols, "salt"], order_by, k).drop(
            "salt"
        )
    return _filter_by_row_number(df, group_cols, order_by, k)


def top_overall(df: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``; only those rows move to one partition."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def with_global_rank(
    df: DataFrame, order_by: Ordering, k: int | None = None
) -> DataFrame:
    """Materialize all rows, or the top ``k``, and add a 1-based ``rank``; suits large results.

    Rows are range-partitioned and numbered locally; only partition sizes are collected for offsets.
    """
    is_within_limit = F.lit(True) if k is None else F.col("rank") <= k
    local_rank = F.monotonically_increasing_id() % IDS_PER_PARTITION + 1
    partitioned = df.orderBy(*order_by).withColumns(
        {"range": F.spark_partition_id(), "rank": local_rank}
    )
    partitioned = materialize(partitioned.filter(is_within_limit))
    partition_sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    ranked = partitioned.withColumn(
        "rank", F.col("rank") + F.lit(list(offsets))[F.col("range")]
    )
    return (
        ranked.filter(is_within_limit)
        .withColumn("rank", F.col("rank").cast("int"))
        .drop("range")
    )


def _filter_by_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)
