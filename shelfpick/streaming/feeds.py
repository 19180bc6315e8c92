"""Streaming sources: a monitored inbox directory, or a replay of the archived tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from shelfpick.functions.columns import midnight
from shelfpick.operators.joins import lookup_join
from shelfpick.session import (
    STATE_STORE_SETTINGS,
    apply_default_settings,
    run_concurrently,
)
from shelfpick.sources import files
from shelfpick.sources.logs import stream_log_files, write_log_files
from shelfpick.sources.shop import SCHEMAS, MissingInputError, Shop
from shelfpick.sources.warehouse import Warehouse

NUM_DELIVERIES = 3
BATCH_BYTES_SETTING = "spark.shelfpick.stream.batchBytes"
_DEFAULT_BATCH_BYTES = 64 << 30
_LOGS_FOLDER = "logs"


class Inbox:
    """A landing directory where new data arrives as complete files.

    Table rows arrive as Parquet files under ``<folder>/<table>``, and raw log lines as ``*.log``
    files under ``<folder>/logs``. Output tables and checkpoints are stored in ``warehouse``. A
    backlog is read in batches of ``spark.shelfpick.stream.batchBytes`` per source (default 64 GB).
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Return a stream of incoming rows for the given shop table."""
        return self._watch_parquet(name, SCHEMAS[name])

    def log_files(self) -> DataFrame:
        """Return a stream of ``line`` values from incoming log files."""
        return stream_log_files(self._reader(), self._watched(_LOGS_FOLDER))

    def log_lines(self) -> DataFrame:
        """Return a stream of ``line`` values, for jobs that do not depend on the file format."""
        return self.log_files()

    def run(self, *writers: DataStreamWriter) -> None:
        """Resume the writers from their checkpoints, process all available data, and stop."""
        apply_default_settings(self.spark, STATE_STORE_SETTINGS)
        queries = []
        try:
            for index, writer in enumerate(writers):
                checkpoint = self.warehouse.path(f"checkpoints/{index}")
                writer = writer.trigger(availableNow=True).option(
                    "checkpointLocation", checkpoint
                )
                queries.append(writer.start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _reader(self) -> DataStreamReader:
        max_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
        return self.spark.readStream.option("maxBytesPerTrigger", max_bytes)

    def _watch_parquet(self, name: str, schema: str) -> DataFrame:
        reader = self._reader().schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(self._watched(name))

    def _watched(self, name: str) -> str:
        path = f"{self.folder}/{name}"
        if not files.exists(self.spark, path):
            raise MissingInputError(
                f"The inbox for '{name}' is missing: there is no {path}"
            )
        return path


class Replay(Inbox):
    """Splits the shop's archived tables into deliveries and replays them one at a time.

    Use this to backfill a job's tables or to test the job. The job stops after each delivery and
    resumes from its checkpoint for the next. Deliveries are staged in ``warehouse``, so a restarted
    replay continues where it left off.
    """

    def __init__(
        self, warehouse: Warehouse, shop: Shop, deliveries: int = NUM_DELIVERIES
    ):
        super().__init__(warehouse, warehouse.path("inbox"))
        self.shop = shop
        self.deliveries = deliveries
        self._waiting = warehouse.section("waiting")
        self._names: list[str] = []

    def table(self, name: str) -> DataFrame:
        return self.stream(name, self.shop.table(name))

    def log_lines(self) -> DataFrame:
        return self.stream("log_lines", self.shop.log.select("line"))

    def log_files(self) -> DataFrame:
        lines = self.shop.log.select("line")

        def write_delivery(folder: str, delivery_id: int) -> None:
            delivery_lines = lines.filter(self._scattered(lines) == delivery_id)
            write_log_files(delivery_lines, f"{folder}/delivery={delivery_id}")

        def write_all_deliveries(folder: str) -> None:
            tasks = (
                partial(write_delivery, folder, delivery_id)
                for delivery_id in range(self.deliveries)
            )
            run_concurrently(self.spark, *tasks)

        self._stage(_LOGS_FOLDER, write_all_deliveries)
        return super().log_files()

    def stream(
        self, name: str, df: DataFrame, delivery_id: Column | None = None
    ) -> DataFrame:
        """Replay ``df`` as a stream, split by ``delivery_id`` if given and otherwise by hash."""
        delivery_id = self._scattered(df) if delivery_id is None else delivery_id
        writer = df.withColumn("delivery", delivery_id).write.partitionBy("delivery")
        self._stage(name, writer.parquet)
        return self._watch_parquet(name, df.schema.toDDL())

    def run(self, *writers: DataStreamWriter) -> None:
        for delivery_id in range(self.deliveries):
            for name in self._names:
                staged_path = self._waiting.path(f"{name}/delivery={delivery_id}")
                if files.exists(self.spark, staged_path):
                    files.rename(
                        self.spark, staged_path, f"{self.folder}/{name}/{delivery_id}"
                    )
            super().run(*writers)

    def _scattered(self, df: DataFrame) -> Column:
        """Hash rows to deliveries, salting with the row ID so duplicates can arrive separately."""
        row_hash = F.xxhash64(F.monotonically_increasing_id(), *df.columns)
        return F.pmod(row_hash, F.lit(self.deliveries))

    def _stage(self, name: str, write: Callable[[str], None]) -> None:
        """Stage all deliveries before creating their inbox, unless a previous run already did."""
        if not files.exists(self.spark, f"{self.folder}/{name}"):
            self._waiting.swap_in(name, write)
        files.make_folder(self.spark, f"{self.folder}/{name}")
        self._names.append(name)


class ChronologicalReplay(Replay):
    """Replays the action log, orders and order items in chronological order.

    Deliveries cover equal intervals of the log's date range. Each is read as a single batch because
    its files are not ordered by time.
    """

    def __init__(
        self, warehouse: Warehouse, shop: Shop, deliveries: int = NUM_DELIVERIES
    ):
        super().__init__(warehouse, shop, deliveries)
        min_date, max_date = shop.log.agg(F.min("log_date"), F.max("log_date")).first()
        split_indices = range(1, deliveries if min_date else 0)
        self.pauses = [
            min_date + (max_date - min_date) * i / deliveries for i in split_indices
        ]

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream

    def table(self, name: str) -> DataFrame:
        df = self.shop.log if name == "action_log" else self.shop.table(name)
        if name == "order_items":
            df = lookup_join(df, self.shop.orders.drop("cust_id"), "ord_id", "left")
        time_col = F.col("log_date" if name == "action_log" else "ord_time")
        cutoffs_passed = (
            F.when(time_col >= midnight(day), 1).otherwise(0) for day in self.pauses
        )
        return self.stream(name, df, sum(cutoffs_passed, F.lit(0)))


def open_feed(
    shop: Shop, name: str, output_dir: str | None, inbox_dir: str | None
) -> Inbox:
    """Return the feed for a job whose tables are stored under ``name`` in the output location."""
    warehouse = Warehouse(shop.spark, output_dir).section(name)
    return Inbox(warehouse, inbox_dir) if inbox_dir else Replay(warehouse, shop)
