"""Streaming ingestion of log files into the actions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfpick.functions.actions import ACTION_FIELDS
from shelfpick.operators.actions import split_lines, with_time
from shelfpick.plans import shared_sql
from shelfpick.sources.shop import Shop
from shelfpick.sources.warehouse import Warehouse
from shelfpick.streaming.feeds import open_feed

ACTIONS_FOLDER = "actions"
QUARANTINE_FOLDER = "quarantine"


def read_committed_actions(warehouse: Warehouse) -> DataFrame:
    """Read the actions from all committed batches."""
    schema = ", ".join([*(f"{name} string" for name in ACTION_FIELDS), "act_date date"])
    return warehouse.spark.read.schema(schema).parquet(warehouse.path(ACTIONS_FOLDER))


def build_action_writers(
    lines: DataFrame, warehouse: Warehouse
) -> list[DataStreamWriter]:
    """Build two writers: one appends valid actions by date, the other quarantines invalid lines.

    Spark's file sink logs the files of each batch, so readers see every line exactly once.
    """
    parsed = with_time(split_lines(lines))
    is_valid = F.col("is_action") & F.col("time").isNotNull()
    actions = parsed.filter(is_valid).selectExpr(
        *ACTION_FIELDS, "date(time) AS act_date"
    )

    def build_writer(df: DataFrame, folder: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", warehouse.path(folder))

    # Rebalancing writes one file per batch for small date partitions and splits large ones.
    actions_writer = build_writer(
        actions.hint("rebalance", "act_date"), ACTIONS_FOLDER
    ).partitionBy("act_date")
    return [
        actions_writer,
        build_writer(parsed.filter(~is_valid).select("line"), QUARANTINE_FOLDER),
    ]


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest incoming log files into the actions table and return daily counts per action type.

    Actions are partitioned by event date. Lines that lack five fields or a valid timestamp are
    quarantined unchanged.
    """
    feed = open_feed(Shop(spark, data_dir), "log_ingest", output_dir, inbox_dir)
    feed.run(*build_action_writers(feed.log_files(), feed.warehouse))
    return (
        read_committed_actions(feed.warehouse)
        .groupBy("act_date", "act")
        .agg(
            F.count("*").alias("actions"),
            F.count_distinct("cust_id").alias("customers"),
        )
    )


ACTIONS_PER_DAY_SQL = f"""
WITH {shared_sql.ACTIONS_CTE}
SELECT time::DATE AS act_date, act, count(*) AS actions, count(DISTINCT cust_id) AS customers
FROM actions WHERE time IS NOT NULL GROUP BY ALL
"""
