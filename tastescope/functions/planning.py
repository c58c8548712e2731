"""Expressions that influence the query plan without changing the result."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator, which must be selected as a top-level column.

    Predicate pushdown inlines a projected expression into each filter on its result, so an
    expensive parse would be re-evaluated for every filter. A generator blocks that pushdown.
    """
    return F.explode(F.array(expr))
