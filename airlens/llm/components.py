"""Distributed connected components."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from airlens.operators.relational import skew_aware_join
from airlens.scratch import materialize


@dataclass(frozen=True)
class Components:
    """Maps each node to its root, the smallest node in its component. Nodes start as singletons.

    ``roots`` has ``node`` and ``root`` columns, with a row for each of the ``n_rows`` non-root nodes.
    """

    roots: DataFrame | None = None
    n_rows: int = 0

    def relabel(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the node ids in ``columns`` with their roots."""
        for column in columns if self.n_rows else ():
            roots = self.roots.toDF(column, "_root")
            df = skew_aware_join(df, roots, [column], "left", n_rows=self.n_rows)
            df = df.withColumn(column, coalesce("_root", column)).drop("_root")
        return df

    def joined_by(self, edges: DataFrame) -> "Components":
        """Return the components after adding ``edges``, a two-column DataFrame of node pairs.

        Each iteration hooks every root to its smallest neighbour, compresses paths by pointer
        jumping, and carries over the edges between different roots. The number of iterations is
        logarithmic in the component size. No step collects a node's adjacency list.
        """
        components, edges = self, edges.toDF("a", "b")
        while True:
            edges = materialize(components.relabel(edges, "a", "b").filter("a != b"))
            if not edges.count():
                return components
            parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
                F.min(least("a", "b")).alias("root")
            )
            components = _compress_paths(
                parents.union(components.roots) if components.n_rows else parents
            )


def _compress_paths(parents: DataFrame) -> Components:
    parents = materialize(parents)
    forest = Components(parents, parents.count())
    while True:
        grandparents = forest.relabel(
            forest.roots.withColumn("parent", col("root")), "root"
        )
        if not grandparents.filter("root != parent").count():
            return forest
        forest = Components(
            materialize(grandparents.select("node", "root")), forest.n_rows
        )
