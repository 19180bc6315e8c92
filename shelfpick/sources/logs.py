"""Read and write the site's action log as ``*.log`` text files, and load them into a table."""

import logging
import re
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfpick.functions.columns import row_index_in_partition
from shelfpick.session import create_small_df
from shelfpick.sizing import estimate_partitions
from shelfpick.sources import files
from shelfpick.sources.files import MissingInputError
from shelfpick.sources.scratch import new_scratch_path
from shelfpick.sources.versioned import VersionedTable

LOG_SCHEMA = "log_file string, log_date date, line string"

_LINE_SCHEMA = "line string"
_LOG_READ_OPTIONS = {"pathGlobFilter": "*.log", "recursiveFileLookup": "true"}
_FILENAME_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.log$"
_BYTE_ORDER_MARK = "\ufeff"

logger = logging.getLogger(__name__)


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``*.log`` files in ``folder``, adding the file name and date to each line.

    ``log_date`` is null unless the name ends in a valid date, as in ``web1-2024-05-31.log``.
    """
    if not files.contains_file(spark, folder, ".log"):
        raise MissingInputError(
            f"The action log is missing: there are no *.log files in {folder}"
        )
    return _with_origin(
        spark.read.schema(_LINE_SCHEMA).options(**_LOG_READ_OPTIONS).text(folder)
    )


def stream_log_files(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream lines from ``*.log`` files as they arrive in ``folder`` or its subdirectories."""
    return reader.schema(_LINE_SCHEMA).options(**_LOG_READ_OPTIONS).text(folder)


def extract_log_date(log_file: Column | str) -> Column:
    return F.regexp_extract(log_file, _FILENAME_DATE_PATTERN, 1).try_cast("date")


def log_lines_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Return the shop's date-partitioned log table, which ``load_log_files`` maintains."""
    path = f"{data_dir}/action_log"
    return VersionedTable(spark, path, LOG_SCHEMA, partition_by="unix_date(log_date)")


def load_log_files(table: VersionedTable, folder: str) -> list[str]:
    """Incrementally load dated files from ``folder`` into ``table``; return undated file names.

    Each commit records file sizes and modification times, so only new and changed files are read,
    and only their date partitions are rewritten. Rows from deleted files are retained.
    """
    spark = table.spark
    file_stats = defaultdict(list)
    paths = defaultdict(list)
    if not files.exists(spark, folder):
        raise MissingInputError(f"The action log is missing: there is no {folder}")
    for status in files.list_files(spark, folder, ".log"):
        name = status.getPath().getName()
        file_stats[name] = sorted(
            [*file_stats[name], [status.getLen(), status.getModificationTime()]]
        )
        paths[name].append(
            re.sub(r"([*?\[\]{}\\])", r"\\\1", status.getPath().toString())
        )
    dates = {name: _parse_filename_date(name) for name in file_stats}
    loaded = table.note() or {}
    if changed := [
        name
        for name in file_stats
        if dates[name] and file_stats[name] != loaded.get(name)
    ]:
        changed_dates = sorted({dates[name] for name in changed})
        lines = spark.read.schema(_LINE_SCHEMA).text(
            [p for name in changed for p in paths[name]]
        )
        existing_df = table.read(
            create_small_df(spark, list(zip(changed_dates)), "log_date date")
        )
        table.replace(
            table.next_version(),
            _with_origin(lines).union(
                existing_df.filter(~F.col("log_file").isin(changed))
            ),
            note=loaded | {name: file_stats[name] for name in changed},
            only=[(log_date - date(1970, 1, 1)).days for log_date in changed_dates],
        )
    if undated := sorted(name for name in file_stats if not dates[name]):
        logger.warning(
            "%d log files have no valid date, such as %s", len(undated), undated[0]
        )
    return undated


def restore_log_files(archive_df: DataFrame) -> str:
    """Write archived lines as ``*.log`` files in a new scratch directory and return its path."""
    folder = new_scratch_path(archive_df.sparkSession, "logs")
    write_log_files(archive_df, folder)
    return folder


def write_log_files(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as ``*.log`` files in ``folder``, which must not exist yet.

    Each task writes its own file, so skew towards one server or date causes no bottleneck.
    """
    spark, line = lines.sparkSession, F.col("line")
    # Readers strip a file's leading BOM, so add an extra one if the first line starts with a BOM.
    needs_extra_bom = (row_index_in_partition() == 0) & line.startswith(
        _BYTE_ORDER_MARK
    )
    text = F.when(needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    writer = lines.coalesce(estimate_partitions(lines)).select(text).write
    writer.text(folder, compression="none")
    for path in files.glob_paths(spark, f"{folder}/part-*.txt"):
        files.rename(spark, path, path.removesuffix(".txt") + ".log")


def _with_origin(lines: DataFrame) -> DataFrame:
    # Spark URI-encodes the file name. Escape "+" so that url_decode does not turn it into a space.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines.select(
        name.alias("log_file"), extract_log_date(name).alias("log_date"), "line"
    )


def _parse_filename_date(name: str) -> date | None:
    match = re.search(_FILENAME_DATE_PATTERN, name)
    try:
        return match and date.fromisoformat(match[1])
    except ValueError:
        return None
