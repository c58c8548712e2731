"""Audience expansion: label propagation over the bipartite graph of users and visited domains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastescope.operators.audience import Audience
from tastescope.operators.joins import LookupTable
from tastescope.sources.scratch import materialize

# Users or domains with more edges than this are split into slices to spread the load across tasks.
EDGES_PER_SLICE = 50_000

# Iterations within one query plan reuse the shuffled edges; checkpoints bound the recovery cost.
CHECKPOINT_INTERVAL = 5


def expand_audience(
    user_counts: DataFrame,
    audience: Audience,
    sweeps: int = 10,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Return ``(id, autouser, score)`` for every user in the ``(id, domain, n)`` hit counts.

    Members always score 1 and non-members start at 0. Each iteration assigns every domain the
    hit-weighted mean score of its users, then every non-member that of their domains.
    """
    counts = materialize(user_counts)
    users = _BipartiteSide(counts, "id", "domain", edges_per_slice, audience)
    domains = _BipartiteSide(counts, "domain", "id", edges_per_slice)
    score_sums = counts.select("id", F.lit(0.0).alias("received")).limit(0)
    for iteration in range(sweeps):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            score_sums = materialize(score_sums)
        score_sums = domains.pass_on(users.pass_on(score_sums))
    return (
        users.scored(score_sums)
        .select("id", "autouser", "score")
        .dropDuplicates(["id"])
    )


class _BipartiteSide:
    """One side of the graph (users or domains), materialized as adjacency lists.

    Scores are joined to these lists, not individual edges, so an iteration shuffles a row per node.
    """

    def __init__(
        self,
        counts: DataFrame,
        node_col: str,
        neighbor_col: str,
        size: int,
        audience: Audience | None = None,
    ):
        self.other = neighbor_col
        node_stats = counts.groupBy(node_col).agg(
            F.ceil(F.count("*") / size).alias("slices"), F.sum("n").alias("hits")
        )
        self.crowded = LookupTable(
            node_stats.filter(F.col("slices") > 1), node_col, reread=True
        )
        self.keys = [node_col] if self.crowded.table.isEmpty() else [node_col, "slice"]
        adjacency_lists = (
            self.crowded.attach(counts, "left")
            .withColumn(
                "slice",
                F.pmod(F.xxhash64(neighbor_col), F.coalesce("slices", F.lit(1))),
            )
            .groupBy(*self.keys)
            .agg(
                F.coalesce(F.max("hits"), F.sum("n")).alias("hits"),
                F.collect_list(F.struct(neighbor_col, "n")).alias("edges"),
            )
        )
        flagged = (
            audience.flag(adjacency_lists)
            if audience
            else adjacency_lists.withColumn("autouser", F.lit(0))
        )
        self.lists = materialize(flagged)

    def scored(self, score_sums: DataFrame) -> DataFrame:
        """Add each node's ``score`` to its adjacency lists, given its hit-weighted score sum."""
        if "slice" in self.keys:
            slice_ids = F.explode(
                F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)
            )
            with_slice_counts = score_sums.join(
                self.crowded.table, self.crowded.keys, "left"
            )
            score_sums = with_slice_counts.withColumn("slice", slice_ids)
        sums_by_key = score_sums.select(*self.keys, "received")
        mean = F.coalesce("received", F.lit(0.0)) / F.col("hits")
        score = F.when(F.col("autouser") == 1, 1.0).otherwise(mean)
        return self.lists.join(sums_by_key, self.keys, "left").withColumn(
            "score", score
        )

    def pass_on(self, score_sums: DataFrame) -> DataFrame:
        """Propagate scores along the edges and return the hit-weighted sum per destination node."""
        edge_scores = self.scored(score_sums).select("score", F.inline("edges"))
        return edge_scores.groupBy(self.other).agg(
            F.sum(F.col("n") * F.col("score")).alias("received")
        )
