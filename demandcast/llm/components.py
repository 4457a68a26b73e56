"""Connected components of link tables, as joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.staging import staged


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them.

    Upward, larger neighbours move from a node to its smallest neighbour; otherwise
    the smaller ones, and the node itself, do.
    """
    pairs = edges.selectExpr("greatest(a, b) as u", "least(a, b) as v")
    if upward:
        pairs = pairs.unionByName(pairs.selectExpr("v as u", "u as v"))
    lowest = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low") if upward else F.min("v").alias("low"))
    if upward:
        return pairs.join(lowest, "u").where("v > u").selectExpr("v as a", "low as b")
    moved = pairs.join(lowest, "u").where("v <> low").selectExpr("v as a", "low as b")
    return moved.unionByName(lowest.selectExpr("u as a", "low as b")).distinct()


def _is_star(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and none if it has larger ones."""
    ends = edges.selectExpr("a as node", "1 as lower", "0 as upper").unionByName(edges.selectExpr("b as node", "0 as lower", "1 as upper"))
    ends = ends.groupBy("node").agg(F.sum("lower").alias("lower"), F.max("upper").alias("upper"))
    return ends.where("lower > 1 or lower = 1 and upper = 1").isEmpty()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges(a, b)`` that has a smaller one.

    Self-links and repeated links change nothing. Each round halves the distance to
    the smallest node at least, and is written to ``folder`` before the next. Links that
    already lead straight to the smallest node need no round.
    """
    edges = staged(edges.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), folder, "links-0")
    step = 0
    while not _is_star(edges):
        step += 1
        turned = _star(_star(edges, True), False)
        edges = staged(turned.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), folder, f"links-{step}")
    return edges.selectExpr("a as node", "b as component")
