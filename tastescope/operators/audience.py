"""Audience membership flags and traffic counts for users and members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastescope.functions.numbers import parse_integer
from tastescope.operators.joins import LookupTable


def extract_members(member_lists: DataFrame) -> DataFrame:
    """Return ``(id, autouser=1)`` for each distinct integer in the ``autousers`` arrays."""
    entries = member_lists.select(F.explode("autousers").alias("entry"))
    ids = entries.select(parse_integer(F.trim("entry")).alias("id")).dropna().distinct()
    return ids.withColumn("autouser", F.lit(1))


class Audience(LookupTable):
    """Lookup table of the members in the ``autousers`` arrays, keyed by user ``id``."""

    def __init__(self, member_lists: DataFrame, reread: bool = False):
        super().__init__(extract_members(member_lists), "id", reread=reread)

    def flag(self, df: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        """Add the ``autouser`` flag: 1 for a member's rows, 0 otherwise."""
        return self.attach(df, "left", probe).fillna(0, "autouser")

    def flagged_counts(self, hits: DataFrame, *keys: str) -> DataFrame:
        """Return partial hit counts as ``(id, *keys, autouser, n)`` for further aggregation.

        If the join requires a shuffle, hits are pre-aggregated to reduce the shuffle volume.
        """
        if self.is_small:
            return self.flag(
                hits.select("id", *keys, F.lit(1).cast("bigint").alias("n"))
            )
        return self.flag(hits.groupBy("id", *keys).agg(F.count("*").alias("n")))


def compute_member_coverage(hits: DataFrame, audience: Audience) -> DataFrame:
    """Count hits and distinct domains per member, with zeros for members absent from the log."""
    member_activity = (
        audience.flagged_counts(hits, "domain")
        .filter(F.col("autouser") == 1)
        .groupBy("id")
        .agg(F.sum("n").alias("n_hits"), F.count_distinct("domain").alias("n_domains"))
    )
    return audience.table.select("id").join(member_activity, "id", "left").fillna(0)
