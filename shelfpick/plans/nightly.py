"""End-to-end nightly pipeline: recall, merge, filter, rank and serve."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfpick.defaults import AS_OF, LABEL_DAYS, LIST_SIZE
from shelfpick.plans.database import copy_shop_tables
from shelfpick.plans.ranking import ranked_lists
from shelfpick.sources.database import Database
from shelfpick.sources.scratch import working_files
from shelfpick.sources.shop import LOG_FOLDER, Shop
from shelfpick.sources.warehouse import Warehouse

RECOMMENDATIONS_FOLDER = "recommendations"


def nightly_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    as_of: date = AS_OF,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Build and publish recommendations using only the shop's tables and raw log files.

    Tables are read from the database if ``spark.shelfpick.jdbc.url`` is set, otherwise from
    ``data_dir``. Logs are read from ``log_dir``, which defaults to ``<data_dir>/logs``. Each row
    has the product's purchase ``probability`` and its rank in each candidate list. A failed run
    leaves the published recommendations intact.
    """
    warehouse = Warehouse(spark, output_dir)
    log_dir = log_dir or f"{data_dir}/{LOG_FOLDER}"
    with working_files(spark):
        if Database.is_configured(spark):
            staging = warehouse.section("tables")
            copy_shop_tables(Database.from_settings(spark), staging)
            data_dir = staging.root
        ranked = ranked_lists(
            Shop(spark, data_dir, log_dir), warehouse, as_of, LABEL_DAYS, size
        )
        return warehouse.publish(RECOMMENDATIONS_FOLDER, ranked)
