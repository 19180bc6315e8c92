"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints within a given Hamming distance are both within half that distance (rounded up) of
some midpoint. Each distinct fingerprint therefore emits every variant in its Hamming ball, and close
fingerprints share a shuffle key. The ball size (65 for a maximum distance of 2) bounds the number
of fingerprints per key, regardless of data skew.
"""

from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfpick.functions.columns import long_array_literal
from shelfpick.llm.rows import document_key
from shelfpick.llm.texts import map_texts
from shelfpick.operators.components import label_connected_components
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.ranking import top_n_per_group
from shelfpick.sizing import spread
from shelfpick.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster rows into connected components, linking fingerprints within ``max_distance`` bits.

    Returns each row's ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest id
    in its component) and ``is_first`` (whether it is the component's canonical document).

    Null and blank texts have fingerprint zero, so they share a component. Long texts are not
    truncated, and duplicate rows are preserved. A null id is canonical only if the component has no
    other id, and ties on id are broken by the smallest text hash. Other columns are not read.
    """
    fingerprints = materialize(
        docs.select(
            document_key(docs[id_col], docs[text_col]).alias("key"),
            fingerprint(docs[text_col], shingle_words).alias("node"),
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    labels = label_connected_components(
        materialize(find_near_duplicate_edges(nodes.select("node"), max_distance))
    )
    canonical_by_label = (
        nodes.join(labels, "node").groupBy("label").agg(F.min("first").alias("head"))
    )
    canonical_by_node = nodes.join(
        lookup_join(labels, canonical_by_label, "label"), "node", "left"
    ).select("node", F.coalesce("head", "first")["key"].alias("head"))
    return lookup_join(fingerprints, canonical_by_node, "node").select(
        "key.*",
        F.col("node").alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"),
        (F.col("key") == F.col("head")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one canonical row, unchanged, per component from ``find_near_duplicates``.

    Ties between rows with the same id and text are broken by a hash of all columns.
    """
    components = find_near_duplicates(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys = components.filter("is_first").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    keyed_docs = docs.select(
        document_key(docs[id_col], docs[text_col]).alias("key"),
        F.struct("*").alias("row"),
    )
    deduplicated = top_n_per_group(
        keyed_docs, ["key"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return deduplicated.join(canonical_keys.distinct(), "key").select("row.*")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (``a``, ``b``) connecting distinct fingerprints within ``max_distance``.

    Fingerprints that share a variant are paired only with the one nearest to that variant, rather
    than all pairs. When the variant is the midpoint of a close pair, the nearest fingerprint is
    close to both, so connected components are preserved.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), n_bits)
    ]
    hamming_ball = long_array_literal(
        np.array(flip_masks, np.uint64).view(np.int64).tolist()
    )
    variant_window = (
        Window.partitionBy("variant")
        .orderBy(F.expr("bit_count(b ^ variant)"), "b")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spread(fingerprints.toDF("b"), "b")
        .select("b", F.explode(hamming_ball).alias("flip"))
        .selectExpr("b", "b ^ flip AS variant")
        .select(F.first("b").over(variant_window).alias("a"), "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        .filter(F.expr("bit_count(a ^ b)") <= max_distance)
    )


def _compute_fingerprints(shingle_words: int, strings: pa.Array) -> pa.Array:
    texts = strings.cast(pa.large_binary()).to_pylist()
    bits = np.array(
        [_majority_bits(text.lower().split(), shingle_words) for text in texts]
    )
    return pa.array(np.packbits(bits).view("<i8"))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(shingle_size)))
    )
    bit_votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return bit_votes > 0
