"""Jobs that build the sellable catalogue and the dense integer ID mappings for the model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.defaults import NEW_SINCE
from shelfpick.functions.columns import null_or_before
from shelfpick.operators.catalogue import dense_ids, assign_new_ids, filter_sellable
from shelfpick.sources.shop import Shop
from shelfpick.sources.versioned import VersionedTable
from shelfpick.sources.warehouse import Warehouse

SELLABLE_FOLDER = "sellable_goods"


def publish_sellable(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Write the sellable catalogue for downstream stages."""
    return warehouse.publish(SELLABLE_FOLDER, filter_sellable(shop.goods))


def sellable_goods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the goods eligible for recommendation, for use by downstream stages.

    Filters on ``is_sale`` only, so goods with a null price are kept. All columns are preserved.
    """
    return publish_sellable(Shop(spark, data_dir), Warehouse(spark, output_dir))


def dense_ids_goods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign dense IDs to the published sellable goods, as the factor model needs integer IDs.

    IDs start at 1 and follow the code point order of ``good_id``, so they are deterministic.
    """
    return dense_ids(sellable_goods(spark, data_dir, output_dir), "good_id", "gid")


def dense_ids_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense IDs to all customers, as the factor model needs integer IDs.

    Closed accounts are included. IDs start at 1 and follow the code point order of ``cust_id``.
    """
    return dense_ids(Shop(spark, data_dir).customers, "cust_id", "uid")


def customer_id_map(warehouse: Warehouse) -> VersionedTable:
    """Return the customer ID mapping table; ``is_new`` flags rows added after the initial load."""
    return warehouse.table("customer_ids", "cust_id string, uid int, is_new boolean")


def extend_id_map(id_map: VersionedTable, customers: DataFrame) -> None:
    """Upsert unmapped customers into the ID mapping, preserving existing IDs."""
    version = id_map.next_version()
    new_ids = assign_new_ids(id_map.read(), customers, "cust_id", "uid")
    id_map.upsert(version, new_ids.withColumn("is_new", F.lit(version > 0)))


def dense_ids_extend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_since: date = NEW_SINCE,
) -> DataFrame:
    """Assign IDs to new customers, preserving existing IDs so that saved factors stay valid.

    If no mapping exists, it is initialised with the customers registered before ``new_since``.
    New IDs continue from the highest stored ID, in ``cust_id`` order.
    """
    customers = Shop(spark, data_dir).customers
    id_map = customer_id_map(Warehouse(spark, output_dir))
    if not id_map.has(0):
        extend_id_map(id_map, customers.filter(null_or_before("create_at", new_since)))
    extend_id_map(id_map, customers)
    return id_map.read()


SELLABLE_GOODS_SQL = (
    "SELECT good_id, price, is_sale, good_name FROM goods WHERE is_sale = 1"
)

DENSE_IDS_GOODS_SQL = """
SELECT good_id, row_number() OVER (ORDER BY good_id)::INT AS gid FROM goods WHERE is_sale = 1
"""

DENSE_IDS_USERS_SQL = """
SELECT cust_id, row_number() OVER (ORDER BY cust_id)::INT AS uid FROM customs
"""

DENSE_IDS_EXTEND_SQL = f"""
SELECT cust_id, row_number() OVER (ORDER BY is_new, cust_id)::INT AS uid, is_new
FROM (SELECT cust_id, coalesce(create_at >= '{NEW_SINCE}', false) AS is_new FROM customs)
"""
