"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from linkcast.llm.frames import materialize_lookup, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for edges ``left, right``; a component's id is its smallest node.

    That root node has no output row. Alternating large-star and small-star steps (Kiveris et al.,
    2014) reduce the graph to stars in a logarithmic number of iterations. Each step is a partial
    aggregate and a join, so a high-degree node's edges are never collected in a single task.
    """
    graph = edges.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    while True:
        graph = materialize(graph.filter(col("high") != col("low")).distinct(), "graph")
        endpoints = array(
            struct(col("high").alias("node"), col("low").alias("lower")),
            struct(col("low").alias("node"), lit(None).cast("long").alias("lower")),
        )
        # In a star, any node with a smaller neighbour has degree 1.
        unconverged_nodes = materialize_lookup(
            graph.select(inline(endpoints))
            .groupBy("node")
            .agg(F.min("lower").alias("lowest"), count("*").alias("degree"))
            .filter(col("lowest").isNotNull() & (col("degree") > 1))
            .select(col("node").alias("low"), "lowest"),
            "junctions",
        )
        if unconverged_nodes.isEmpty():
            return graph.select(
                col("high").alias("node"), col("low").alias("component")
            )

        rewired = graph.join(unconverged_nodes, "low", "left").select(
            "high", coalesce("lowest", "low").alias("low")
        )
        min_parents = rewired.groupBy("high").agg(
            F.min("low").alias("lowest"), F.max("low").alias("top")
        )
        min_parents = materialize_lookup(
            min_parents.filter("lowest < top").drop("top"), "forks"
        )
        lowest = coalesce("lowest", "low")
        graph = rewired.join(min_parents, "high", "left").select(
            when(col("low") == lowest, col("high")).otherwise(col("low")).alias("high"),
            lowest.alias("low"),
        )
