"""The bipartite customer-product rating graph: k-core, connected components and biases.

Each iteration uses only joins and aggregations, so no task holds all the ratings of one id.
Progress is checkpointed to scratch tables, so losing an executor costs at most a few iterations.
``ratings`` is read many times and should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.operators.als import CUSTOMER, GOOD, Side
from shelfpick.operators.components import label_connected_components
from shelfpick.operators.joins import HotKeys, lookup_each, lookup_join
from shelfpick.sources.scratch import IterationCheckpoint, materialize

_VERTEX_KEY = ["side", "id"]
# A node id encodes the log2 of its degree above this many low-order bits.
_SERIAL_BITS = 56
_BIAS_CHECKPOINT_INTERVAL = 2
_COMPACTION_THRESHOLD = 0.75


def _build_bidirectional_edges(ratings: DataFrame) -> DataFrame:
    """Return two directed edges per rating: customer to product and product to customer."""
    return ratings.selectExpr(
        "stack(2, 'customer', cust_id, 'good', good_id, 'good', good_id, 'customer', cust_id)"
        " AS (side, id, partner_side, partner)"
    )


def _compute_vertex_degrees(ratings: DataFrame) -> DataFrame:
    """Count the ``ratings`` of each customer and product in the graph."""
    return (
        _build_bidirectional_edges(ratings)
        .groupBy(_VERTEX_KEY)
        .agg(F.count("*").alias("ratings"))
    )


def _select_side(vertices: DataFrame, side: Side, *columns: str) -> DataFrame:
    return vertices.filter(F.col("side") == side.name).selectExpr(
        f"id AS {side.id}", *columns
    )


def compute_k_core(ratings: DataFrame, k: int) -> DataFrame:
    """Return the largest subset of ``ratings`` with at least ``k`` per customer and per product.

    Each iteration prunes vertices with degree below ``k`` and decrements their neighbors' degrees,
    until none are left to prune. The pruned set soon becomes small enough to broadcast, which
    avoids shuffling the ratings. Whenever a quarter of the ratings has been removed, the rest are
    checkpointed so that scans shrink too.
    """

    def induced_subgraph(vertices: DataFrame) -> DataFrame:
        goods = _select_side(vertices, GOOD)
        customers = _select_side(vertices, CUSTOMER)
        filtered = lookup_each(ratings, "left_semi", good_id=goods, cust_id=customers)
        return filtered.select(ratings.columns)

    degree_checkpoint = IterationCheckpoint()
    pruned_checkpoint = IterationCheckpoint()
    ratings_checkpoint = IterationCheckpoint()
    vertices, has_min_degree = (
        degree_checkpoint.store(_compute_vertex_degrees(ratings)),
        F.col("ratings") >= k,
    )
    hot_keys = HotKeys(_build_bidirectional_edges(ratings), _VERTEX_KEY)
    stored_edge_count = None
    while True:
        prune_count, active_edge_count = vertices.agg(
            F.count_if(~has_min_degree), F.sum("ratings")
        ).first()
        if not prune_count:
            return induced_subgraph(vertices)
        stored_edge_count = stored_edge_count or active_edge_count
        if active_edge_count < _COMPACTION_THRESHOLD * stored_edge_count:
            ratings, stored_edge_count = (
                ratings_checkpoint.store(induced_subgraph(vertices)),
                active_edge_count,
            )
            hot_keys = HotKeys(_build_bidirectional_edges(ratings), _VERTEX_KEY)
        pruned = pruned_checkpoint.store(
            vertices.filter(~has_min_degree).select(_VERTEX_KEY)
        )
        removed_edges = hot_keys.join(
            _build_bidirectional_edges(ratings), pruned, "left_semi"
        )
        decrements = (
            removed_edges.groupBy("partner_side", "partner")
            .count()
            .toDF(*_VERTEX_KEY, "lost")
        )
        vertices = degree_checkpoint.store(
            vertices.filter(has_min_degree)
            .join(decrements, _VERTEX_KEY, "left")
            .selectExpr(*_VERTEX_KEY, "ratings - coalesce(lost, 0) AS ratings")
        )


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return the connected ``component`` and its size for each customer and product in the graph.

    A component is identified by its lowest ``cust_id``.
    """
    degree_prefix = F.shiftleft(F.floor(F.log2("ratings")), _SERIAL_BITS)
    degree_ordered_id = (F.monotonically_increasing_id() - degree_prefix).alias("node")
    nodes = materialize(
        _compute_vertex_degrees(ratings).select(*_VERTEX_KEY, degree_ordered_id)
    )
    edges = lookup_each(
        ratings.select(CUSTOMER.id, GOOD.id),
        cust_id=_select_side(nodes, CUSTOMER, "node AS a"),
        good_id=_select_side(nodes, GOOD, "node AS b"),
    )
    labels = label_connected_components(materialize(edges.select("a", "b")))
    labeled_vertices = materialize(nodes.join(labels, "node").drop("node"))
    is_customer = F.col("side") == CUSTOMER.name
    components = labeled_vertices.groupBy("label").agg(
        F.min(F.when(is_customer, F.col("id"))).alias("component"),
        F.count_if(is_customer).alias("customers"),
        F.count_if(~is_customer).alias("goods"),
    )
    return lookup_join(labeled_vertices, materialize(components), "label").drop("label")


def compute_biases(ratings: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Fit customer and product biases relative to ``mean_score``, each controlling for the other.

    Product and customer updates alternate. ``damping`` acts as that many extra zero-bias ratings,
    which shrinks biases based on few ratings toward 0. The ratings are shuffled once per side;
    after that, only biases and their partial sums are shuffled.
    """
    if iterations < 1:
        raise ValueError("Biases need at least one iteration")
    mean = F.lit(ratings.agg(F.avg("score")).first()[0]).cast("double")
    bias = F.sum(F.col("score") - mean - F.col("bias")) / (F.count("*") + damping)
    agg_exprs = [F.count("*").alias("ratings"), bias.alias("bias")]

    with (
        HotKeys(ratings, GOOD.id).repeated_joins() as join_goods,
        HotKeys(ratings, CUSTOMER.id).repeated_joins() as join_customers,
    ):
        ratings_with_bias, checkpoint = (
            ratings.withColumn("bias", F.lit(0.0)),
            IterationCheckpoint(),
        )
        for remaining in reversed(range(iterations)):
            goods = ratings_with_bias.groupBy(GOOD.id).agg(*agg_exprs)
            if remaining % _BIAS_CHECKPOINT_INTERVAL == 0:
                goods = checkpoint.store(goods)
            customers = join_goods(goods).groupBy(CUSTOMER.id).agg(*agg_exprs)
            ratings_with_bias = join_customers(customers)
        customers = materialize(customers)

    customers, goods = (
        df.selectExpr(f"'{side.name}' AS side", f"{side.id} AS id", "ratings", "bias")
        for side, df in ((CUSTOMER, customers), (GOOD, goods))
    )
    return customers.unionByName(goods).withColumn("mean_score", mean)
