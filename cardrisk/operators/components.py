"""Distributed connected components for graphs that are too large for one machine."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cardrisk.operators.joins import lookup_join, estimate_fixed_row_bytes
from cardrisk.sources.workspace import ScratchSpace, materialize


class _Step(NamedTuple):
    """A contraction step's node-to-representative mapping, with an upper bound on its size."""

    leaders: DataFrame
    max_bytes: int


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for a two-column undirected edge list of integer IDs.

    A component is identified by its lowest node ID. Uses randomised contraction (Bögeholz, Brand and
    Todor, ICDE 2020). In each step every node merges into the neighbour with the lowest hash,
    itself included, which removes a constant fraction of the nodes regardless of graph topology.
    A chain of n nodes takes about log2(n) steps, each on a smaller table. The first step ranks by
    node ID instead of hash, so star graphs centred on their lowest node converge in one step.
    """
    with ScratchSpace() as scratch:
        edges, edge_count = scratch.materialize_counted(
            edges.toDF("node", "neighbour"), "edges"
        )
        steps = []
        while edge_count or not steps:
            mapping = scratch.materialize(
                _choose_representatives(edges, seed=len(steps)), "leaders"
            )
            # Each edge has two nodes, which bounds the mapping's size without measuring it.
            steps.append(
                _Step(mapping, 2 * edge_count * estimate_fixed_row_bytes(mapping))
            )
            previous_edges = edges
            edges, edge_count = scratch.materialize_counted(
                _contract_edges(edges, steps[-1]), "edges"
            )
            scratch.release(previous_edges)

        merged = steps.pop()
        for step in reversed(steps):
            merged = _Step(
                _map_to_representatives(step.leaders, "leader", merged), step.max_bytes
            )
        members = (
            scratch.materialize(merged.leaders, "members") if steps else merged.leaders
        )
        components = members.groupBy(col("leader").alias("root")).agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
        joined = lookup_join(
            members, components, {"leader": "root"}, lookup_bytes=2 * merged.max_bytes
        )
        return materialize(joined.select("node", "component", "size"), "components")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank(column: str) -> Column:
        return xxhash64(lit(seed), column) if seed else col(column)

    min_rank_node = when(rank("node") < rank("neighbour"), col("node")).otherwise(
        col("neighbour")
    )
    candidates = edges.select(
        min_rank_node.alias("leader"), explode(array("node", "neighbour")).alias("node")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", rank("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, step: _Step) -> DataFrame:
    remapped = _map_to_representatives(
        _map_to_representatives(edges, "node", step),
        "neighbour",
        step,
        skewed_like=edges,
    )
    return (
        remapped.filter(col("node") != col("neighbour"))
        .select(least(*edges.columns), greatest(*edges.columns))
        .toDF(*edges.columns)
        .distinct()
    )


def _map_to_representatives(
    df: DataFrame, column: str, step: _Step, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its representative. Unmapped nodes are unchanged."""
    mapping = step.leaders.toDF("moved_from", "moved_to")
    joined = lookup_join(
        df,
        mapping,
        {column: "moved_from"},
        lookup_bytes=step.max_bytes,
        skewed_like=skewed_like,
    )
    return joined.withColumn(column, coalesce("moved_to", column)).select(*df.columns)
