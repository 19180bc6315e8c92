"""Small edge-case corpora and sample table readers. All texts here are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "Two words",
    "12345 !!! ...",
    "  leading and trailing  ",
    ". starts with a stop,and^carets ^too\n\n\nends with a break\n",
    "İSTANBUL. Straße ǅ ﬁne ＡＢ café, ΣΊΣΥΦΟΣ.",
    "no break space　here ▁ marks▁too \x85 \x1f",
    "漢字と仮名。한국어 🙂🙂 عربي \x00 nul",
    "it's <s> </s><unk> <|endoftext|> <|startoftext|>x.\r\n;\r",
    "same same same same same same same same same same same same",
    "x" * 20_000,
    " " * 300 + "far",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_id key row count rate copy shuffle_key score rank found node spans _lane".split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def sample_dir(scale: str = "sf0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(*texts: str | None) -> list[tuple[int | None, str | None]]:
    """Enumerate ``texts`` and the edge cases, then add a duplicate row, duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 40_000)]))
    return [
        *rows,
        rows[0],
        (1, generate_text(-2, 30)),
        (None, generate_text(-3, 30)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, adding conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit("k"), F.lit(1))})


def tally(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_columns_untouched(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert set(tally(result, *CONFLICTING_COLUMNS)) <= {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }
