"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each word window.
The minimum depends only on the window, so a shared window always yields a shared fingerprint.
Fingerprints are joined and each match is extended word by word, which rules out hash collisions.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.llm.rows import document_key, materialize_with_row_ids
from shelfpick.llm.texts import TextBatch, group_into_lists, map_texts, to_struct_array
from shelfpick.operators.joins import lookup_join
from shelfpick.sources.scratch import materialize

WINDOW_WORDS = 10
NGRAM_WORDS = 5
# Lookup table of word bytes after ASCII lowercasing: digits, a-z and all non-ASCII bytes.
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# 2^64 divided by the golden ratio, the usual odd multiplier for hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS_PER_FINGERPRINT = 1024
_MAX_FILTER_BITS = 1 << 27
_WINNOWED_SCHEMA = """n_words long, fingerprints array<struct<
    hash: long, window: long, place: long, before: array<string>, onward: array<string>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report each document's word overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A word matches
    if it is part of ``window`` consecutive words shared with an item, or of a full match of a
    shorter item. Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the matched ``spans``
    (zero-based word offsets, end exclusive) and the sorted ``item_ids``. The k-gram size ``gram``
    affects performance only.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate
    rows and rows with null or duplicate ids each produce an output row. Item ids are deduplicated,
    and items with a null id match words but are not listed. An empty benchmark matches nothing.
    Other columns are not read.
    """
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least 1")
    winnowed_item = map_texts(
        "text", partial(_winnow_items, window, gram), _WINNOWED_SCHEMA
    )
    # Items often share text, so deduplicate passages to compare a document with each only once.
    passage_id = F.unhex(F.md5(F.to_json(F.struct("window", "before", "onward"))))
    items = materialize(
        benchmark.select("item_id", winnowed_item.alias("item"))
        .select("item_id", F.inline("item.fingerprints"))
        .withColumn("passage_id", passage_id)
    )
    n_fingerprints, windows = items.agg(F.count("*"), F.collect_set("window")).first()
    winnow = partial(
        _winnow_documents,
        windows or [window],
        gram,
        _build_fingerprint_filter(items, n_fingerprints),
    )
    winnowed_docs = materialize_with_row_ids(
        docs.select(
            document_key(docs[id_col], docs[text_col]).alias("key"),
            map_texts(docs[text_col], winnow, _WINNOWED_SCHEMA).alias("found"),
        ).select("key.*", "found.*")
    )
    matches = materialize(
        _extend_matches(winnowed_docs.select("row_id", F.inline("fingerprints")), items)
    )
    matches_by_row = (
        lookup_join(
            matches, items.select("passage_id", "item_id").distinct(), "passage_id"
        )
        .groupBy("row_id")
        .agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .withColumns(
            {
                "spans": _merge_spans(F.col("spans")),
                "item_ids": F.sort_array("item_ids"),
            }
        )
    )
    n_hit = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return (
        winnowed_docs.join(matches_by_row, "row_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .select(
            "doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no overlap."""
    report = find_contamination(
        docs, benchmark, window, id_col=id_col, text_col=text_col
    )
    contaminated = materialize(
        report.filter("n_hit > 0").selectExpr("struct(doc_id, text_hash) AS key")
    )
    return docs.join(
        contaminated,
        document_key(docs[id_col], docs[text_col]) == contaminated["key"],
        "left_anti",
    )


def _extend_matches(fingerprints: DataFrame, items: DataFrame) -> DataFrame:
    """Extend each fingerprint match in both directions and keep spans at least one window long."""
    passages = items.selectExpr(
        "hash", "window", "passage_id", "before AS item_before", "onward AS item_onward"
    ).distinct()

    def common_prefix_len(col_name: str) -> Column:
        is_equal = F.zip_with(
            col_name, f"item_{col_name}", lambda x, y: x.eqNullSafe(y)
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    return (
        lookup_join(fingerprints, passages, ["hash", "window"])
        .withColumns(
            {"back": common_prefix_len("before"), "ahead": common_prefix_len("onward")}
        )
        .filter("back + ahead >= window")
        .selectExpr(
            "row_id",
            "passage_id",
            "struct(place - back AS start, place + ahead AS end) AS span",
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, sorting starts and ends separately to find the gaps."""
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    n_pairs = F.size(spans) - 1
    gap_bounds = F.slice(ends, 1, n_pairs).alias("end"), F.slice(
        starts, 2, n_pairs
    ).alias("next")
    gaps = F.filter(F.arrays_zip(*gap_bounds), lambda gap: gap["end"] < gap["next"])
    return F.arrays_zip(
        F.concat(F.slice(starts, 1, 1), gaps["next"]).alias("start"),
        F.concat(gaps["end"], F.slice(ends, -1, 1)).alias("end"),
    )


def _build_fingerprint_filter(items: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a single-hash Bloom filter of at most 16 MB over the benchmark fingerprints.

    It prunes nearly all of the corpus before the join. Saturating it only adds false positives.
    """
    n_bits = min(
        max(n_fingerprints, 1) * _FILTER_BITS_PER_FINGERPRINT, _MAX_FILTER_BITS
    )
    bitmasks = (
        items.select(F.pmod("hash", F.lit(n_bits)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[bitmasks["place"].to_numpy()] = bitmasks["word"].to_numpy()
    return bloom_filter


def _winnow_items(window: int, gram: int, strings: pa.Array) -> pa.Array:
    words = _WordBatch(strings)
    item_windows = np.minimum(words.counts, window)
    fingerprints = []
    for window_size in np.unique(np.maximum(item_windows, 1)).tolist():
        positions, hashes = words.winnow(window_size, gram)
        mask = item_windows[words.owners[positions]] == window_size
        fingerprints.append(
            words.fingerprints(positions[mask], hashes[mask], window_size, gram)
        )
    return words.by_text(fingerprints)


def _winnow_documents(
    windows: Sequence[int], gram: int, sieve: np.ndarray, strings: pa.Array
) -> pa.Array:
    words = _WordBatch(strings)
    fingerprints = []
    for window_size in windows:
        positions, hashes = words.winnow(window_size, gram)
        bit_indices = hashes % (64 * len(sieve))
        mask = (sieve[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        fingerprints.append(
            words.fingerprints(positions[mask], hashes[mask], window_size, gram)
        )
    return words.by_text(fingerprints)


class _WordBatch:
    """The words in a batch of texts, indexed consecutively across the whole batch."""

    def __init__(self, strings: pa.Array):
        texts = TextBatch(pc.ascii_lower(strings))
        starts, ends = texts.runs(_IS_WORD_BYTE[texts.data])
        self.owners = texts.owners(starts)
        self._firsts = np.searchsorted(starts, texts.offsets)
        self.counts = np.diff(self._firsts)
        self._words = texts.between(starts, ends).cast(pa.string())
        self._hashes = _hash_words(texts.data, starts, ends)

    def winnow(self, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and hashes of each window's minimum-hash k-gram (leftmost on ties)."""
        gram = min(gram, window)
        n_grams, n_windows = (
            max(len(self.owners) - size + 1, 0) for size in (gram, window)
        )
        hashes = np.zeros(n_grams, np.uint64)
        for shift in range(gram):
            hashes = (hashes + self._hashes[shift : shift + n_grams]) * _HASH_MULTIPLIER
        min_hashes = hashes[:n_windows].copy()
        min_offsets = np.zeros(n_windows, np.int32)
        for shift in range(1, window - gram + 1):
            candidates = hashes[shift : shift + n_windows]
            np.maximum(
                min_offsets,
                (candidates < min_hashes) * np.int32(shift),
                out=min_offsets,
            )
            np.minimum(min_hashes, candidates, out=min_hashes)
        in_same_text = self.owners[:n_windows] == self.owners[window - 1 :]
        is_selected = np.zeros(n_grams, bool)
        is_selected[(np.arange(n_windows) + min_offsets)[in_same_text]] = True
        positions = np.flatnonzero(is_selected)
        return positions, hashes[positions].view(np.int64)

    def fingerprints(
        self, positions: np.ndarray, hashes: np.ndarray, window: int, gram: int
    ) -> pa.Array:
        """Build a struct per k-gram with its window context, ordered outward from its start."""
        starts = self._firsts[self.owners[positions]]
        ends = self._firsts[self.owners[positions] + 1]

        def get_context_words(offsets: np.ndarray) -> pa.Array:
            indices = positions[:, None] + offsets
            in_bounds = (indices >= starts[:, None]) & (indices < ends[:, None])
            return group_into_lists(
                self._words.take(indices[in_bounds]),
                in_bounds.nonzero()[0],
                len(positions),
            )

        return to_struct_array(
            hash=hashes,
            window=np.full(len(positions), window),
            place=positions,
            before=get_context_words(-np.arange(1, window - gram + 1)),
            onward=get_context_words(np.arange(window)),
        )

    def by_text(self, fingerprints: Sequence[pa.Array]) -> pa.Array:
        """Return each text's word count and fingerprints, with positions relative to that text."""
        combined = pa.concat_arrays(fingerprints).sort(by="place")
        fields = dict(zip(combined.type.names, combined.flatten()))
        positions = fields["place"].to_numpy()
        text_indices = self.owners[positions]
        combined = to_struct_array(
            **fields | {"place": positions - self._firsts[text_indices]}
        )
        return to_struct_array(
            n_words=self.counts,
            fingerprints=group_into_lists(combined, text_indices, len(self.counts)),
        )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words by their length and their first and last eight bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    lengths = (ends - starts).astype(np.uint64)
    unused_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = lengths
    for offsets in (starts, np.maximum(starts, ends - 8)):
        hashes = (
            hashes ^ (uint64_view[offsets] << unused_bits >> unused_bits)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
