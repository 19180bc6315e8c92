"""Count tokens from the corpus's distinct pre-tokens, without building per-document token ids."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.llm.rows import materialize_with_row_ids, sanitize_text
from shelfpick.llm.texts import (
    group_into_lists,
    map_texts,
    slice_by_bytes,
    to_struct_array,
)
from shelfpick.llm.tokenizer import Tokenizer
from shelfpick.operators.joins import lookup_join
from shelfpick.sources.scratch import materialize

_ENTRY_OVERHEAD = 12
_TOKEN_COUNTS_SCHEMA = (
    "common_tokens long, rare array<struct<pre_token: string, frequency: long>>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    broadcast_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row.

    Each distinct pre-token in the corpus is encoded once, and its piece count is joined to the
    per-document pre-token frequencies. The most common pre-tokens, up to ``broadcast_bytes``, use a
    map-side join and only the rest are shuffled. This threshold does not affect the counts.

    Null and empty texts have no tokens, and long texts are not truncated. Duplicate rows and rows
    with null or duplicate ids are counted separately. Other columns are not read.
    """
    texts = docs.select(
        docs[id_col].alias("doc_id"), sanitize_text(docs[text_col]).alias("text")
    )
    vocabulary = materialize(count_pre_token_pieces(texts, tokenizer))
    common = _select_common_pre_tokens(vocabulary, broadcast_bytes)
    counts_col = map_texts(
        "text", partial(_count_batch_tokens, tokenizer, common), _TOKEN_COUNTS_SCHEMA
    )
    partial_counts = materialize_with_row_ids(
        texts.select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            counts_col.alias("tally"),
        )
    )
    rare_counts = (
        lookup_join(
            partial_counts.select("row_id", F.inline("tally.rare")),
            vocabulary,
            "pre_token",
        )
        .groupBy("row_id")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("tally.common_tokens") + F.zeroifnull("rare_tokens")
    return partial_counts.join(rare_counts, "row_id", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def count_pre_token_pieces(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the ``occurrences`` and ``pieces`` of each distinct ``pre_token`` in ``text``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch[0]):
                values, counts = (
                    tokenizer.pre_tokenize(batch[0][chunk])[0].value_counts().flatten()
                )
                yield pa.record_batch(
                    {"pre_token": values.cast(pa.string()), "count": counts}
                )

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return tokenizer.encode_pre_tokens(pre_tokens).value_lengths()

    return (
        texts.select(sanitize_text("text"))
        .mapInArrow(count_occurrences, "pre_token string, count long")
        .groupBy("pre_token")
        .agg(F.sum("count").alias("occurrences"))
        .withColumn("pieces", map_texts("pre_token", count_pieces, "int"))
    )


def _select_common_pre_tokens(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the pre-tokens with the most occurrences per byte, up to ``max_bytes`` in total.

    The cutoff comes from a log-scale histogram, which avoids sorting the vocabulary.
    """
    entry_bytes = F.octet_length("pre_token") + _ENTRY_OVERHEAD
    score_bucket = F.floor(4 * F.log2(F.col("occurrences") / entry_bytes))
    histogram = vocabulary.groupBy(score_bucket).agg(F.sum(entry_bytes)).collect()
    buckets, bucket_bytes = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
    )
    top_buckets = buckets[np.cumsum(bucket_bytes) <= max_bytes].tolist()
    return (
        vocabulary.filter(score_bucket.isin(top_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_batch_tokens(
    tokenizer: Tokenizer, common: pa.Table, strings: pa.Array
) -> pa.Array:
    """Return each text's token count from common pre-tokens and the frequencies of its rare ones."""
    pre_tokens, text_indices = tokenizer.pre_tokenize(strings)
    dict_encoded = pre_tokens.dictionary_encode()
    distinct = dict_encoded.dictionary.cast(pa.string())
    pair_keys = text_indices * len(distinct) + dict_encoded.indices.to_numpy()
    pair_keys, frequency = np.unique(pair_keys, return_counts=True)
    row_indices, codes = np.divmod(pair_keys, len(distinct))
    common_pieces = common["pieces"].take(pc.index_in(distinct, common["pre_token"]))
    piece_counts = common_pieces.fill_null(-1).to_numpy()[codes]
    is_rare = piece_counts < 0
    common_tokens = np.bincount(
        row_indices, frequency * np.maximum(piece_counts, 0), len(strings)
    )
    rare = to_struct_array(
        pre_token=distinct.take(codes[is_rare]), frequency=frequency[is_rare]
    )
    return to_struct_array(
        common_tokens=common_tokens.astype(np.int64),
        rare=group_into_lists(rare, row_indices[is_rare], len(strings)),
    )
