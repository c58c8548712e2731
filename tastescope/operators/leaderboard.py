"""An affinity ranking that is updated incrementally to avoid rescanning historical counts.

A leaderboard is a single row: the audience's ``total`` hits, a ``reserve`` of candidate domains and
their counts in rank order, the number of ``top`` domains to report, and ``bar``, an upper bound on
``a^2 / n`` for all other domains. That score is subadditive, so a batch raises the bound by at most
the highest score that a domain outside the reserve has within that batch alone.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.functions.arrays import collect_in_order
from tastescope.operators.affinity import affinity_sort_order, affinity_metric
from tastescope.operators.ranking import top_overall

SCHEMA = "top int, total bigint, bar double, reserve array<struct<domain:string,n:bigint,a:bigint>>"
RESERVE_FACTOR = 10


def update_leaderboard(
    board: DataFrame,
    deltas: DataFrame,
    load_all_counts: Callable[[], DataFrame],
    k: int,
) -> DataFrame:
    """Apply ``deltas``, calling ``load_all_counts`` only if no bound guarantees the top ``k``."""
    spark = board.sparkSession
    if previous := board.first():
        reserve = board.select(F.inline("reserve"))
        untracked_deltas = deltas.join(F.broadcast(reserve), "domain", "left_anti")
        reserve_deltas = deltas.join(F.broadcast(reserve), "domain", "left_semi")
        counts = (
            reserve.unionByName(reserve_deltas)
            .groupBy("domain")
            .sum("n", "a")
            .toDF(*reserve.columns)
        )
        total = previous.total + _aggregate_or_zero(deltas, F.sum("a"))
        upper_bound = previous.bar + _aggregate_or_zero(
            untracked_deltas, F.max(_score())
        )
        updated = _build_leaderboard(
            counts, max(len(previous.reserve), k), k, total, upper_bound
        )
        updated = spark.createDataFrame(updated.toArrow())
        above_bound = updated.select("bar", F.inline("reserve")).filter(
            _score() > F.col("bar") * 1.000001
        )
        if above_bound.count() >= k:
            return updated
    counts = load_all_counts()
    return _build_leaderboard(
        counts,
        RESERVE_FACTOR * k,
        k,
        _aggregate_or_zero(counts, F.sum("a")),
        F.lit(0.0),
    )


def ranking(board: DataFrame) -> DataFrame:
    """Return the leaderboard's top domains as ``(rank, domain, metric)``."""
    top_entries = board.select(
        "total", F.posexplode(F.slice("reserve", 1, F.col("top")))
    )
    ranked = top_entries.select("total", (F.col("pos") + 1).alias("rank"), "col.*")
    return ranked.select("rank", "domain", affinity_metric().alias("metric"))


def _build_leaderboard(
    counts: DataFrame, reserve_size: int, k: int, total: Column, upper_bound: Column
) -> DataFrame:
    """Keep the top ``reserve_size`` domains; the first one excluded may raise the upper bound."""
    is_in_reserve = F.col("rank") <= reserve_size
    entry = F.when(is_in_reserve, F.struct("domain", "n", "a"))
    board = top_overall(counts, affinity_sort_order(), reserve_size + 1).agg(
        F.array_compact(collect_in_order(entry, "rank")).alias("reserve"),
        F.max(F.when(~is_in_reserve, _score())).alias("bar"),
    )
    return board.withColumns(
        {"top": F.lit(k), "total": total, "bar": F.greatest("bar", upper_bound)}
    )


def _aggregate_or_zero(df: DataFrame, agg_expr: Column) -> Column:
    return F.coalesce(df.agg(agg_expr).scalar(), F.lit(0))


def _score() -> Column:
    return F.pow("a", 2) / F.col("n")
