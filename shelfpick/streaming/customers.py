"""Streaming purchase totals and peer group assignment for newly registered customers."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfpick.defaults import (
    AS_OF,
    KMEANS_ITERATIONS,
    NEW_SINCE,
    NUM_PEER_GROUPS,
    SEED,
)
from shelfpick.functions.columns import doubles, null_or_before
from shelfpick.operators import kmeans
from shelfpick.operators.catalogue import active, filter_sellable
from shelfpick.operators.features import FeatureModel
from shelfpick.operators.purchases import MONEY_TYPE, money_or_zero, order_amounts
from shelfpick.plans import shared_sql
from shelfpick.plans.customers import (
    FEATURE_MODEL_FOLDER,
    fit_features,
    compute_shop_totals,
)
from shelfpick.sources import files
from shelfpick.sources.scratch import materialize
from shelfpick.sources.shop import Shop
from shelfpick.sources.versioned import (
    VersionedTable,
    partition_by_hash,
    partition_by_id_range,
)
from shelfpick.sources.warehouse import Warehouse
from shelfpick.streaming.batches import store_each_batch
from shelfpick.streaming.feeds import open_feed

CENTRES_FILE = "centres.json"


def purchase_totals_table(warehouse: Warehouse) -> VersionedTable:
    schema = f"cust_id string, buycount bigint, pay {MONEY_TYPE}"
    partition_expr = partition_by_hash(warehouse.spark, "cust_id")
    return warehouse.table("purchase_totals", schema, ["cust_id"], partition_expr)


def assignments_table(warehouse: Warehouse) -> VersionedTable:
    schema = "cust_id string, feature array<double>, groups int, centre array<double>"
    return warehouse.table("placements", schema)


def build_purchase_totals_writer(
    orders: DataFrame, order_items: DataFrame, shop: Shop, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that upserts order count and spend for customers affected by either stream.

    An order item can arrive arbitrarily long before or after its order. A stream-stream join would
    keep every item in state indefinitely, so a ledger table instead holds one row per order, with
    its customer (once known) and its running amount.
    """
    totals = purchase_totals_table(warehouse)
    ledger_schema = f"ord_id bigint, cust_id string, amount {MONEY_TYPE}"
    partition_expr = partition_by_id_range(warehouse.spark, "ord_id")
    ledger = warehouse.table("order_ledger", ledger_schema, ["ord_id"], partition_expr)

    def aggregate_by_order(events: DataFrame) -> DataFrame:
        order_headers = events.filter("cust_id IS NOT NULL").select("ord_id", "cust_id")
        amounts = order_amounts(events.drop("cust_id"), filter_sellable(shop.goods))
        return order_headers.join(amounts, "ord_id", "full")

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        existing = ledger.read(updates.select("ord_id")).toDF(
            "ord_id", "known_buyer", "known_amount"
        )
        has_header = F.col("cust_id").isNotNull()
        amount = money_or_zero(money_or_zero("amount") + money_or_zero("known_amount"))
        entries = materialize(
            updates.join(existing, "ord_id", "left").select(
                "ord_id",
                F.coalesce("cust_id", "known_buyer").alias("cust_id"),
                amount.alias("amount"),
                has_header.cast("bigint").alias("buycount"),
                F.when(has_header, amount)
                .otherwise(money_or_zero("amount"))
                .alias("pay"),
            )
        )
        deltas = entries.filter("cust_id IS NOT NULL").select(totals.columns)
        updated_totals = (
            deltas.unionByName(totals.read(deltas.select("cust_id").distinct()))
            .groupBy("cust_id")
            .agg(F.sum("buycount").alias("buycount"), F.sum("pay").alias("pay"))
        )
        # Write totals first: if the job fails between the writes, a retry yields the same entries.
        totals.upsert(batch_id, updated_totals)
        ledger.upsert(batch_id, entries)

    events = order_items.select("ord_id", "good_id", "buy_num").unionByName(
        orders.select("ord_id", "cust_id"), allowMissingColumns=True
    )
    return store_each_batch(events, write_batch, summarise=aggregate_by_order)


def save_group_model(
    model: FeatureModel,
    vectors: DataFrame,
    warehouse: Warehouse,
    k: int = NUM_PEER_GROUPS,
) -> None:
    """Save the feature model, then fit and save ``k`` k-means centroids for ``vectors``."""
    model.save(warehouse.path(FEATURE_MODEL_FOLDER))
    centroids = kmeans.fit_centres(vectors, k, KMEANS_ITERATIONS, SEED)
    files.create_json_atomically(
        warehouse.spark, warehouse.path(CENTRES_FILE), centroids.tolist()
    )


def build_assignments_writer(
    registrations: DataFrame, totals: DataFrame, warehouse: Warehouse, as_of: date
) -> DataStreamWriter:
    """Build a writer that appends new customers' features and peer groups from the saved model."""
    table = assignments_table(warehouse)
    model = FeatureModel.load(warehouse.spark, warehouse.path(FEATURE_MODEL_FOLDER))
    centroids = np.array(files.read_json(warehouse.spark, warehouse.path(CENTRES_FILE)))
    centroid = F.array(*map(doubles, centroids)).cast("array<array<double>>")[
        F.col("groups")
    ]

    def write_batch(customers: DataFrame, batch_id: int) -> None:
        assignments = kmeans.assign(
            model.transform(customers, totals, as_of), centroids
        )
        table.upsert(batch_id, assignments.withColumn("centre", centroid))

    return store_each_batch(registrations, write_batch)


def stream_purchase_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain each customer's order count and spend from the order and order item streams.

    An item is counted once its order has arrived, regardless of which came first.
    """
    shop = Shop(spark, data_dir)
    feed = open_feed(shop, "live_purchase_totals", output_dir, inbox_dir)
    orders = feed.table("shop_orders")
    order_items = feed.table("order_items")
    feed.run(build_purchase_totals_writer(orders, order_items, shop, feed.warehouse))
    return purchase_totals_table(feed.warehouse).read()


def stream_new_customer_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    as_of: date = AS_OF,
    new_since: date = NEW_SINCE,
) -> DataFrame:
    """Assign new customers to saved peer groups so they get group recommendations immediately.

    If no saved model exists, one is trained on customers registered before ``new_since``.
    """
    shop = Shop(spark, data_dir)
    is_existing = null_or_before("create_at", new_since)
    feed = open_feed(shop, "live_customer_groups", output_dir, inbox_dir)
    if files.exists(spark, feed.warehouse.path(CENTRES_FILE)):
        totals = materialize(compute_shop_totals(shop))
    else:
        existing_customers = active(shop.customers).filter(is_existing)
        model, vectors, totals = fit_features(shop, existing_customers, as_of)
        save_group_model(model, vectors, feed.warehouse)
    new_customers = active(feed.table("customs")).filter(~is_existing)
    feed.run(build_assignments_writer(new_customers, totals, feed.warehouse, as_of))
    return assignments_table(feed.warehouse).read()


BUYER_TOTALS_SQL = f"""
WITH {shared_sql.PRICED_ORDERS_CTE}
SELECT cust_id, count(*) AS buycount, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS pay
FROM priced_orders WHERE cust_id IS NOT NULL GROUP BY cust_id
"""
