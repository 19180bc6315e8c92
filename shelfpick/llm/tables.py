"""Read a corpus stored as a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfpick.sources import files
from shelfpick.sources.files import MissingInputError


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the file or directory ``<name>.parquet`` under ``data_dir``."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(
            f"The table '{name}' is missing: there is nothing at {path}"
        )
    return spark.read.parquet(path)
