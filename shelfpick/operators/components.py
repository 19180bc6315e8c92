"""Connected components for graphs of any size, using only joins and aggregations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.operators.joins import lookup_each, lookup_join
from shelfpick.sources.scratch import IterationCheckpoint, materialize

_HUB_ITERATIONS = 4


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in the edge list (``a``, ``b``).

    Each iteration contracts the graph by merging every node into a representative from its
    neighbourhood. Early iterations pick the lowest id, which collapses most of the graph into its
    hubs if they have low ids. Later iterations pick the lowest hash, reseeded each time. This shrinks
    even a long chain by a constant factor, so the iteration count scales with the logarithm of the
    graph size, not its diameter (randomised contraction: Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    mappings, checkpoint = [], IterationCheckpoint()
    for iteration in count():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        if iteration < _HUB_ITERATIONS:
            representative = F.min("neighbour")
        else:
            representative = F.min_by(
                "neighbour", F.xxhash64(F.lit(iteration), "neighbour")
            )
        mapping = materialize(
            neighbours.groupBy("node").agg(representative.alias("label"))
        )
        mappings.append(mapping)
        edges = checkpoint.store(
            lookup_each(
                edges, a=mapping.toDF("a", "new_a"), b=mapping.toDF("b", "new_b")
            )
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for prev_mapping in reversed(mappings):
        joined = lookup_join(
            prev_mapping, labels.toDF("label", "later"), "label", "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(later, label) AS label")
        )
    return labels
