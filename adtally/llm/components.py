"""Distributed connected components for document graphs that may not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import join_dimension
from adtally.scratch import materialize


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in ``id_pairs`` to the smallest id in its connected component, as ``class_id``.

    The smallest id in a component has no output row. Each iteration links a node to its smallest parent's smallest
    parent and defers its other parents to be merged higher up, halving long chains. Every iteration is materialized.
    """
    while True:
        endpoints = F.greatest(*id_pairs.columns).alias("child"), F.least(
            *id_pairs.columns
        ).alias("parent")
        edges = materialize(
            id_pairs.select(*endpoints).filter("child > parent").distinct()
        )
        node_parents = edges.selectExpr(
            "stack(2, child, parent, parent, null) AS (node, parent)"
        )
        # A node has converged once it has exactly one parent and no children.
        nodes = node_parents.groupBy("node").agg(
            F.min("parent").alias("lowest"), (F.count("*") == 1).alias("settled")
        )
        nodes = materialize(nodes.filter(F.isnotnull("lowest")))
        min_parents = nodes.drop("settled")
        if nodes.filter(~F.col("settled")).isEmpty():
            return min_parents.toDF("doc_id", "class_id")
        edges = join_dimension(edges, min_parents.toDF("child", "lowest"), ["child"])
        edges = join_dimension(
            edges, min_parents.toDF("parent", "grandparent"), ["parent"], "left"
        )
        source_node = F.when(
            F.col("parent") == F.col("lowest"), F.col("child")
        ).otherwise(F.col("lowest"))
        id_pairs = edges.select(
            source_node.alias("near"), F.coalesce("grandparent", "parent").alias("far")
        )
