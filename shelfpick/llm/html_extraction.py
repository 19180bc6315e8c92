"""Extract the main text of web pages using wrapper induction over pages from the same host.

This module groups pages by host. ``dom`` parses them, ``wrappers`` aligns their trees, and
``articles`` separates the content from the template.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfpick.llm.articles import extract_article_texts
from shelfpick.llm.rows import sanitize_text
from shelfpick.llm.texts import slice_by_bytes
from shelfpick.operators.joins import lookup_join
from shelfpick.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame,
    group_size: int = 32,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, separated into paragraphs.

    Each host's pages are hash-partitioned into groups of about ``group_size``, and a wrapper is
    induced per group. This uses every page, takes one shuffle and spreads large hosts across tasks.

    Null or empty HTML yields empty text, and long pages are not truncated. Pages without a host are
    processed individually. Duplicate rows and rows with null ids are preserved, and duplicate pages
    do not cause their article to be treated as template. Other columns are not read.
    """
    sanitized = pages.select(
        pages[id_col].alias("page_id"),
        pages[url_col].alias("url"),
        sanitize_text(pages[html_col]).alias("text"),
    )
    with_host = sanitized.withColumn(
        "host", F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    )
    large_hosts = materialize(
        with_host.groupBy("host").count().where(F.col("count") > group_size)
    )
    n_groups = F.ceil(F.coalesce("count", F.lit(1)) / group_size)
    extract = partial(
        _extract_groups, 4 * group_size, to_arrow_schema(sanitized.schema)
    )
    return (
        lookup_join(with_host, large_hosts, "host", "left")
        .withColumn("draw", F.xxhash64(*sanitized.columns))
        .select(
            *sanitized.columns, "host", F.pmod("draw", n_groups).alias("group"), "draw"
        )
        .repartition("host", "group")
        .sortWithinPartitions("host", "group", "draw")
        .mapInArrow(extract, sanitized.schema)
    )


def _extract_groups(
    most_pages: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process one group at a time, splitting any that duplicate rows push over ``most_pages``."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for (host, _), group_rows in groupby(rows, itemgetter("host", "group")):
        for group in batched(group_rows, most_pages if host else 1):
            texts = extract_article_texts([row["text"] for row in group])
            output_rows = [row | {"text": text} for row, text in zip(group, texts)]
            yield pa.RecordBatch.from_pylist(output_rows, schema)
