"""Jobs that cluster customers with k-means and recommend each peer group's most ordered products.

Clustering is deterministic for the same tables and date. A report given a ``groups_dir`` (the
output directory of a batch run) uses the groups saved there, even if the tables have since changed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.defaults import (
    AS_OF,
    FIRST_CLUSTERING_DATE,
    KMEANS_ITERATIONS,
    LIST_SIZE,
    NUM_PEER_GROUPS,
    SEED,
)
from shelfpick.functions.cells import VoronoiCells
from shelfpick.functions.columns import null_or_before
from shelfpick.operators import kmeans, peer_groups
from shelfpick.operators.features import FEATURES
from shelfpick.operators.probing import find_approximate_matches
from shelfpick.operators.search import find_top_k_matches
from shelfpick.operators.segments import group_candidates, group_lists
from shelfpick.plans.catalogue import publish_sellable
from shelfpick.plans.customers import build_customer_vectors
from shelfpick.session import create_small_df, run_concurrently
from shelfpick.sizing import spread
from shelfpick.sources.files import MissingInputError
from shelfpick.sources.scratch import materialize
from shelfpick.sources.shop import Shop
from shelfpick.sources.versioned import VersionedTable
from shelfpick.sources.warehouse import Warehouse

GROUP_RECALL_FOLDER = "peer_group_recall"
MEMBERS_FOLDER = "peer_group_members"


def cluster_customers(shop: Shop, as_of: date, k: int = NUM_PEER_GROUPS) -> DataFrame:
    """Cluster active customers, returning features, vectors, ``groups`` and ``sq_distance``."""
    vectors = build_customer_vectors(shop, as_of)
    return kmeans.assign(
        vectors, kmeans.fit_centres(vectors, k, KMEANS_ITERATIONS, SEED)
    )


def _get_group_members(
    shop: Shop, groups_dir: str | None, as_of: date, k: int
) -> DataFrame:
    if not groups_dir:
        return cluster_customers(shop, as_of, k)
    warehouse = Warehouse(shop.spark, groups_dir)
    if not warehouse.holds(MEMBERS_FOLDER):
        raise MissingInputError(
            f"No peer groups are saved in {warehouse.root}; run the batch first"
        )
    return warehouse.read(MEMBERS_FOLDER)


def publish_group_recall(
    shop: Shop,
    warehouse: Warehouse,
    as_of: date,
    k: int = NUM_PEER_GROUPS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Cluster active customers and publish their assignments, features and candidate lists."""
    clustered = warehouse.publish(MEMBERS_FOLDER, cluster_customers(shop, as_of, k))
    members = clustered.select("cust_id", "groups")
    candidates = group_candidates(members, shop.orders, shop.order_items, size)
    return warehouse.publish(GROUP_RECALL_FOLDER, candidates)


def peer_group_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    k: int = NUM_PEER_GROUPS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Publish the products most often ordered by each active customer's peer group.

    ``group_buy_count`` counts order lines, not units, so one bulk order cannot skew the ranking.
    Members without orders also receive the list.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    shop = shop.replace(goods=publish_sellable(shop, warehouse))
    return publish_group_recall(shop, warehouse, as_of, k, size)


def group_top_goods(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    k: int = NUM_PEER_GROUPS,
    size: int = LIST_SIZE,
    groups_dir: str | None = None,
) -> DataFrame:
    """List the most ordered products per peer group, as a report for merchandisers.

    These are the same lists that ``peer_group_recall`` publishes for each member.
    """
    shop = Shop(spark, data_dir)
    return group_lists(
        _get_group_members(shop, groups_dir, as_of, k),
        shop.orders,
        shop.order_items,
        size,
    )


def kmeans_groups(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, k: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Assign every active customer to one of ``k`` clusters based on profile and spending.

    ``sq_distance`` is the squared distance to the centroid. Fewer than ``k`` distinct vectors
    produce fewer than ``k`` clusters.
    """
    members = cluster_customers(Shop(spark, data_dir), as_of, k)
    return members.select("cust_id", "groups", "sq_distance")


def kmeans_elbow(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    sizes: Sequence[int] = range(2, NUM_PEER_GROUPS + 1),
) -> DataFrame:
    """Report the clustering cost for each k in ``sizes``, to choose k with the elbow method.

    ``ssd`` is the sum of squared distances to the assigned centroids. Once it levels off, more
    clusters add little. All values of k share each pass over the data.
    """
    vectors = build_customer_vectors(Shop(spark, data_dir), as_of)
    costs = kmeans.sweep_costs(
        spread(vectors, "cust_id"), sizes, KMEANS_ITERATIONS, SEED
    )
    return create_small_df(spark, costs, "k int, ssd double")


def kmeans_fixed_start(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, k: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Compute peer groups that are reproducible across runs and Spark clusters.

    Centroids are initialised deterministically from the first ``k`` customers by ID.
    """
    vectors = build_customer_vectors(Shop(spark, data_dir), as_of)
    centroids = kmeans.first_vectors(vectors, ["cust_id"], k)
    if len(centroids):
        (centroids,), _ = kmeans.refine_centres(vectors, [centroids], KMEANS_ITERATIONS)
    members = kmeans.assign(vectors, centroids)
    return members.select(
        "cust_id", "groups", F.round("sq_distance", 9).alias("sq_distance")
    )


def peer_group_profiles(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    k: int = NUM_PEER_GROUPS,
    groups_dir: str | None = None,
) -> DataFrame:
    """Summarise each peer group's size, centroid, dispersion and spending for evaluation.

    ``centre`` is the members' mean vector and ``ssd`` is their sum of squared distances to it;
    ``buycount`` and ``pay`` are unscaled totals.
    """
    members = _get_group_members(Shop(spark, data_dir), groups_dir, as_of, k)
    totals = [F.sum(name).alias(name) for name in ("buycount", "pay")]
    return peer_groups.summarise_groups(members, len(FEATURES), *totals)


def peer_group_silhouette(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    k: int = NUM_PEER_GROUPS,
    groups_dir: str | None = None,
) -> DataFrame:
    """Compute each customer's silhouette score, to gauge how reliable their group's list is.

    ``silhouette`` is near 1 well inside a cluster, near 0 on a boundary, and negative for a
    customer who is closer to the members of another cluster.
    """
    members = _get_group_members(Shop(spark, data_dir), groups_dir, as_of, k)
    scored = peer_groups.with_silhouette(members, len(FEATURES))
    return scored.select("cust_id", "groups", "silhouette")


def group_assignment_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of current peer group assignments, which each training run overwrites."""
    return warehouse.table("peer_groups", "cust_id string, groups int")


def peer_group_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    k: int = NUM_PEER_GROUPS,
    first_grouped: date = FIRST_CLUSTERING_DATE,
) -> DataFrame:
    """Retrain the peer groups, align labels with the stored ones, and flag reassigned customers.

    If no groups are stored yet, the table is initialised from the data before ``first_grouped``.
    """
    shop = Shop(spark, data_dir)
    table = group_assignment_table(Warehouse(spark, output_dir))

    def load_or_init_groups() -> DataFrame:
        if not table.has(0):
            snapshot = shop.replace(
                customers=shop.customers.filter(
                    null_or_before("create_at", first_grouped)
                ),
                orders=shop.orders.filter(null_or_before("ord_time", first_grouped)),
            )
            table.replace(0, cluster_customers(snapshot, as_of, k))
        return table.read()

    def retrain_groups() -> DataFrame:
        return materialize(
            cluster_customers(shop, as_of, k).select("cust_id", "groups")
        )

    assignments = peer_groups.align_group_labels(
        *run_concurrently(spark, retrain_groups, load_or_init_groups), k
    )
    table.replace(
        table.next_version(), assignments.withColumnRenamed("new_group", "groups")
    )
    return assignments.withColumn("moved", F.col("old_group") != F.col("new_group"))


def lookalike_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    size: int = 10,
    exact: bool = False,
) -> DataFrame:
    """Find each active customer's nearest neighbours, a finer-grained match than their peer group.

    The default approximate search probes a few Voronoi cells and finds nearly all true neighbours;
    ``exact`` finds all of them at a higher cost.
    """
    vectors = build_customer_vectors(Shop(spark, data_dir), as_of)
    customers = vectors.selectExpr("cust_id", "feature AS vector")
    peers = customers.withColumnRenamed("cust_id", "peer_id")
    if exact:
        self_pairs = vectors.selectExpr("cust_id", "cust_id AS peer_id")
        matches = find_top_k_matches(
            customers, peers, size, VoronoiCells, barred=self_pairs
        )
    else:
        matches = find_approximate_matches(
            customers, peers, size, VoronoiCells, others_only=True
        )
    return matches.selectExpr(
        "cust_id", "rank", "peer_id", "sqrt(abs(score)) AS distance"
    )
