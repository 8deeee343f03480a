"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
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
    xxhash64,
)

from settlebook.llm.frames import stage, stage_with_metric
from settlebook.llm.tasks import map_batches
from settlebook.operators.joins import lookup

EDGES_PER_TASK = 250_000


class DisjointSets:
    """Union-find that uses the smallest member of each set as its representative."""

    def __init__(self) -> None:
        self.parents: dict[Hashable, Hashable] = {}

    def find(self, member: Hashable) -> Hashable:
        while (parent := self.parents.get(member)) is not None:
            self.parents[member] = self.parents.get(parent, parent)
            member = parent
        return member

    def join(self, first: Hashable, second: Hashable) -> None:
        min_root, max_root = sorted((self.find(first), self.find(second)))
        if min_root != max_root:
            self.parents[max_root] = min_root


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (smallest reachable id) for each node in the staged ``left``-``right`` edges.

    Each node is assigned to its lowest-hash neighbour, which shrinks any graph, including long chains, by a
    constant factor. This repeats until at most ``links_per_task`` edges remain between clusters, which a single
    task then resolves. High-degree nodes are safe: their edges only go through partial aggregates and salted joins.
    """
    endpoints = array("left", "right")
    neighbours = edges.select(
        explode(endpoints).alias("doc_id"), "left", "right"
    ).withColumn("other", explode(endpoints))
    leaders = stage(
        neighbours.groupBy("doc_id").agg(
            F.min(xxhash64(lit(seed), "other")).alias("leader")
        )
    )
    cluster_ids = leaders.groupBy("leader").agg(F.min("doc_id").alias("component_id"))
    clusters = stage(lookup(leaders, cluster_ids, "leader").drop("leader"))

    cluster_edges = map_to_components(
        map_to_components(edges, "left", clusters), "right", clusters
    ).where("left != right")
    cluster_edges = cluster_edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    cluster_edges, edge_count = stage_with_metric(cluster_edges.distinct(), count("*"))
    if edge_count == 0:
        return clusters
    if edge_count <= links_per_task:
        components = stage(
            map_batches(
                cluster_edges.coalesce(1),
                _find_local_components,
                "doc_id long, component_id long",
            )
        )
    else:
        components = connected_components(cluster_edges, links_per_task, seed + 1)
    return stage(map_to_components(clusters, "component_id", components))


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component ids, leaving unmatched ids unchanged."""
    labels = components.select(
        col("doc_id").alias(column), col("component_id").alias("new_label")
    )
    return (
        lookup(df, labels, column, "left")
        .withColumn(column, coalesce("new_label", column))
        .select(df.columns)
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    union_find = DisjointSets()
    for batch in batches:
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            union_find.join(left, right)
    members = list(union_find.parents)
    yield pa.record_batch(
        {
            "doc_id": pa.array(members, pa.int64()),
            "component_id": pa.array(map(union_find.find, members), pa.int64()),
        }
    )
