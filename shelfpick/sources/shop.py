"""The shop's tables and their schemas."""

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfpick.sources import files
from shelfpick.sources.files import MissingInputError
from shelfpick.sources.logs import LOG_SCHEMA, log_lines_table, read_log_files

LOG_FOLDER = "logs"
SCHEMAS = {
    "goods": "good_id string, price decimal(12,2), is_sale int, good_name string",
    "customs": (
        "cust_id string, active int, company string, province_id int, city_id int, "
        "district_id int, membership_level int, create_at timestamp_ntz, "
        "last_login_time timestamp_ntz, idno string, biz_point int, sex int, marital_status int, "
        "education_id int, login_count int, vocation int, post int"
    ),
    "shop_orders": "ord_id bigint, cust_id string, ord_time timestamp_ntz",
    "order_items": "ord_id bigint, good_id string, buy_num int",
    "action_log": LOG_SCHEMA,
    "impressions": (
        "imp_id bigint, cust_id string, good_id string, source string, rank int, "
        "shown_at timestamp_ntz"
    ),
}


class Shop:
    """Source tables under ``data_dir``, each a Parquet file or directory named ``<table>.parquet``.

    Tables are loaded lazily, so a job needs only those it reads. ``good_id``, ``cust_id`` and
    ``ord_id`` are the primary keys of their tables. No other constraints are assumed: all other
    columns are nullable, and foreign keys may have no matching row.
    """

    def __init__(self, spark: SparkSession, data_dir: str, log_dir: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.log_dir = log_dir and str(log_dir)

    @cached_property
    def goods(self) -> DataFrame:
        return self.table("goods")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customs")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def log(self) -> DataFrame:
        """The raw log lines, each with its source file name and date.

        Reads the files in ``log_dir`` if set. Otherwise uses the first available source in
        ``data_dir``: the table loaded from log files, the Parquet archive, then ``logs``.
        """
        if self.log_dir:
            return read_log_files(self.spark, self.log_dir)
        if (log_table := log_lines_table(self.spark, self.data_dir)).has(0):
            return log_table.read()
        raw_log_dir = f"{self.data_dir}/{LOG_FOLDER}"
        if not self.holds("action_log") and files.exists(self.spark, raw_log_dir):
            return read_log_files(self.spark, raw_log_dir)
        return self.table("action_log")

    def holds(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.data_dir}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        path = f"{self.data_dir}/{name}.parquet"
        if not self.holds(name):
            raise MissingInputError(
                f"The table '{name}' is missing: there is nothing at {path}"
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def replace(self, **tables: DataFrame) -> "Shop":
        """Return a copy of the shop with the given DataFrame attributes overridden."""
        shop_copy = copy(self)
        vars(shop_copy).update(tables)
        return shop_copy
