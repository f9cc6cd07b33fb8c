"""Distributed connected components for graphs too large for one machine."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from fareloom.llm.corpus import settle
from fareloom.scale.lookup import join_lookup

_EDGE_COLUMNS = ["high", "low"]


def find_connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al.,
    2014). The edge count never grows, and even long chains converge in few iterations.
    Intermediate results are written to ``folder``.
    """
    src, dst = map(col, edges.columns)
    edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    for step in cycle([_large_star, _small_star]):
        edges = settle(edges.distinct(), folder)
        nodes = settle(_summarise_neighbourhoods(edges), folder)
        if not nodes.filter(~col("in_star")).count():
            return nodes.select("node", "root")
        edges = step(edges, nodes.drop("in_star"))


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and whether it is a leaf or star centre."""
    endpoints = edges.select(explode(array(*_EDGE_COLUMNS)).alias("node"), "low")
    in_star = (F.min("low") == col("node")) | (count("*") == 1)
    return endpoints.groupBy("node").agg(
        F.min("low").alias("root"), in_star.alias("in_star")
    )


def _join_endpoint_root(
    endpoint_col: str, edges: DataFrame, nodes: DataFrame
) -> DataFrame:
    return join_lookup(
        edges,
        nodes.withColumnRenamed("node", endpoint_col),
        [endpoint_col],
        "inner",
        _EDGE_COLUMNS,
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its root."""
    return (
        _join_endpoint_root("low", edges, nodes)
        .select("high", "root")
        .toDF(*_EDGE_COLUMNS)
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its root."""
    new_high = when(col("low") == col("root"), col("high")).otherwise(col("low"))
    return (
        _join_endpoint_root("high", edges, nodes)
        .select(new_high, "root")
        .toDF(*_EDGE_COLUMNS)
    )
