"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node merges into its leader: the node with the smallest hash among itself
and its neighbours. This shrinks every component by a constant fraction on average, so a chain of
n nodes takes about log n iterations, each on fewer edges than the last. Every iteration is
materialised to the shared workspace directory.

The first iteration ranks by node ID instead of by hash. Most components are stars centred on their
smallest ID, so it resolves all of those at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from salestrata.operators.skew import left_join_lookup
from salestrata.storage.workspace import Measured, materialize, materialize_with_stats


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(column: str) -> Column:
        return xxhash64(lit(iteration), column) if iteration else lit(0)

    ranked = [
        struct(rank(column).alias("rank"), col(column).alias("leader"))
        for column in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("bid")
    )
    return candidates.groupBy("node").agg(F.min("bid")["leader"].alias("leader"))


def _replace_with_leaders(df: DataFrame, column: str, leaders: Measured) -> DataFrame:
    """Replace each node in the column with its leader, if it has one."""
    joined = left_join_lookup(df.withColumn("node", col(column)), leaders, ["node"])
    return joined.withColumn(column, coalesce("leader", "node")).select(df.columns)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each linked node (``member``) with its ``component``, given edges between ``a`` and ``b``.

    The component ID is the ID of one of its members, chosen independently of row order.
    """
    edges = materialize_with_stats(_normalize_edges(input_edges).distinct())
    members = edges.rows.toDF("member", "component")
    iteration = 0
    while edges.row_count:
        leaders = materialize_with_stats(_choose_leaders(edges.rows, iteration))
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges.rows, "a", leaders), "b", leaders
        )
        edges = materialize_with_stats(_normalize_edges(contracted).distinct())
        if iteration == 0:
            members = leaders.rows.toDF("member", "component")
        else:
            members = _replace_with_leaders(members, "component", leaders)
            members = members if leaders.fits_broadcast else materialize(members)
        iteration += 1
    return members
