"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A shard holds complete documents, each terminated by an end id and packed into fixed-length rows:

- ``input_ids``: a fixed-size list of uint16, or of uint32 for a larger vocabulary;
- ``mask``: a fixed-size list of booleans, false only on the padding of the shard's last row;
- ``documents``: the ``doc_id`` and exclusive ``end`` of each document that ends in the row. The end
  id is not a reliable boundary, because it can also occur in the encoded text.

The ``manifest`` Parquet table in the same directory lists the shards in order. It is written last,
so its presence marks the output as complete.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.llm.rows import sanitize_text
from shelfpick.llm.texts import group_into_lists, slice_by_bytes, to_struct_array
from shelfpick.llm.tokenizer import Tokenizer
from shelfpick.operators.ranking import with_position
from shelfpick.sizing import get_shuffle_partitions
from shelfpick.sources import files
from shelfpick.sources.scratch import materialize

_CACHE_BYTES = 40 << 20
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_SHARDS_SCHEMA = "origin string, file string, n_tokens long, n_sequences long"


@dataclass(frozen=True)
class ShardFormat:
    """Shard settings: the end-of-document token id, tokens per row and rows per record batch."""

    end_id: int
    sequence_length: int = 2048
    batch_rows: int = 256

    def __post_init__(self):
        if self.end_id < 0 or min(self.sequence_length, self.batch_rows) < 1:
            raise ValueError("Ids cannot be negative, nor rows and batches empty")


def write_token_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    layout: ShardFormat,
    keep_order: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize all rows into shards under ``folder``, which must not exist, and return the manifest.

    Documents are sorted by integer id, nulls first, with ties broken by a hash of the text.
    ``keep_order`` skips that shuffle and preserves storage order: by file name and offset, or
    otherwise by partition. A shard is renamed into place only once complete, so task retries are
    idempotent. ``folder`` must be on a file system that PyArrow can access.

    A null or empty text encodes to just the end id, and a long text spans as many rows as needed.
    Duplicate rows are preserved. Empty input gives an empty manifest. Other columns are not read.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"Token shards need a new folder, but {folder} exists")
    files.make_folder(spark, folder)
    folder = files.qualify_path(spark, folder)
    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        sanitize_text(docs[text_col]).alias("text"),
    )
    if keep_order:
        file_name = F.input_file_name()
        block_start = F.input_file_block_start()
        origin = F.format_string(
            "%05d %s %020d", F.length(file_name), file_name, block_start
        )
    else:
        texts = texts.orderBy("doc_id", F.xxhash64("text"))
        origin = F.lit("")
    # Workers reuse broadcast values across tasks, which keeps the encoder's cache warm.
    worker_state = spark.sparkContext.broadcast({})

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state.value.setdefault(
            "encoder", _CachingEncoder(tokenizer, layout.end_id)
        )
        return _write_partition(encoder, layout, folder, batches)

    shards = materialize(
        texts.withColumn("origin", origin).mapInArrow(write_shards, _SHARDS_SCHEMA)
    )
    worker_state.destroy()
    running_totals = {"token_end": "n_tokens", "sequence_end": "n_sequences"}
    with_position(shards, ["origin", "file"], running_totals).selectExpr(
        "position - 1 AS shard",
        "file",
        "token_end - n_tokens AS first_token",
        "n_tokens",
        "sequence_end - n_sequences AS first_sequence",
        "n_sequences",
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read shards in parallel into a DataFrame with one row per document.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``ids_crc32`` (a checksum
    of the ids as little-endian uint32) and, if ``with_ids`` is set, ``ids``. Offsets, counts,
    checksums and ``ids`` all include the end id.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest").select(
        "shard", "file", "first_token"
    )
    schema = f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            start = shard["first_token"]
            for doc_batch in batched(
                TokenShard(f"{folder}/{shard['file']}").documents(), 512
            ):
                doc_ids, token_ids = zip(*doc_batch)
                offsets = start + np.cumsum([0, *map(len, token_ids)])
                start = offsets[-1]
                columns = {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in token_ids],
                }
                if with_ids:
                    columns["ids"] = pa.array(
                        [ids.astype(np.int32) for ids in token_ids]
                    )
                yield pa.record_batch(columns)

    repartitioned = manifest.repartitionById(
        get_shuffle_partitions(spark), F.col("shard").cast("int")
    )
    return repartitioned.mapInArrow(read_shards, schema)


class TokenShard:
    """Random-access reader for one shard. Local files are memory-mapped for zero-copy access."""

    def __init__(self, path: str):
        file_system, location = _resolve_filesystem(path)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(location)
            if is_local
            else file_system.open_input_file(location)
        ) as file:
            self._batches = list(pa.ipc.open_stream(file))

    def __len__(self) -> int:
        return (len(self._batches) - 1) * len(self._batches[0]) + len(self._batches[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of the token ids and mask of the sequence at ``index``."""
        batch_index, row = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return batch["input_ids"][row].values.to_numpy(), batch["mask"][row].values

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each document's id and token ids, in order."""
        pending = []
        for batch in self._batches:
            ids = batch["input_ids"].flatten().to_numpy()
            doc_ids, ends = batch["documents"].flatten().flatten()
            row_indices = batch["documents"].value_parent_indices().to_numpy()
            *last_chunks, remainder = np.split(
                ids, row_indices * batch["input_ids"].type.list_size + ends.to_numpy()
            )
            for doc_id, last_chunk in zip(doc_ids.to_pylist(), last_chunks):
                yield doc_id, (
                    np.concatenate([*pending, last_chunk]) if pending else last_chunk
                )
                pending = []
            pending.append(remainder)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and a path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


@dataclass
class _Run:
    """Consecutive token ids, with the ids and end offsets of the documents that end within them."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray

    def followed_by(self, other: "_Run") -> "_Run":
        return _Run(
            np.append(self.ids, other.ids),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.append(self.ends, other.ends + len(self.ids)),
        )

    def split(self, size: int) -> tuple["_Run", "_Run"]:
        n_docs = np.searchsorted(self.ends, size, side="right")
        return (
            _Run(self.ids[:size], self.doc_ids[:n_docs], self.ends[:n_docs]),
            _Run(self.ids[size:], self.doc_ids[n_docs:], self.ends[n_docs:] - size),
        )

    def as_rows(self, length: int) -> pa.RecordBatch:
        padded = np.pad(self.ids, (0, -len(self.ids) % length))
        mask = np.pad(np.ones(len(self.ids), bool), (0, len(padded) - len(self.ids)))
        row_indices, last_positions = np.divmod(self.ends - 1, length)
        documents = to_struct_array(
            doc_id=self.doc_ids, end=(last_positions + 1).astype(np.int32)
        )
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
                "mask": pa.FixedSizeListArray.from_arrays(mask, length),
                "documents": group_into_lists(
                    documents, row_indices, len(padded) // length
                ),
            }
        )


class _CachingEncoder:
    """Text encoder with a size-bounded cache of token ids per pre-token."""

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self._tokenizer, self._end_id = tokenizer, end_id
        max_id = max(tokenizer.vocabulary_size - 1, end_id)
        self._type = np.uint16 if max_id < 1 << 16 else np.uint32
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, batch: pa.RecordBatch) -> _Run:
        pre_tokens, text_indices = self._tokenizer.pre_tokenize(batch["text"])
        dict_encoded = pre_tokens.dictionary_encode()
        id_lists = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        row_numbers = np.arange(1, len(batch) + 1)
        ends = id_lists.offsets.to_numpy()[np.searchsorted(text_indices, row_numbers)]
        ids = np.insert(
            id_lists.values.to_numpy().astype(self._type), ends, self._end_id
        )
        return _Run(ids, batch["doc_id"], ends + row_numbers)

    def _ids_of(self, pre_tokens: pa.Array) -> pa.Array:
        while self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half: pre-tokens seen first tend to be the most frequent.
            n_retained = len(self._known) // 2
            self._known, self._known_ids = (
                self._known[:n_retained],
                self._known_ids[:n_retained],
            )
        # Build the hash table on the batch, which is the smaller side, and probe it with the cache.
        matches = pc.index_in(self._known, pre_tokens)
        indices = np.full(len(pre_tokens), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = pre_tokens.filter(indices < 0)
        indices = np.where(
            indices < 0, len(self._known) + np.cumsum(indices < 0) - 1, indices
        )
        new_ids = self._tokenizer.encode_pre_tokens(cache_misses)
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(indices)


def _write_partition(
    encoder: _CachingEncoder,
    layout: ShardFormat,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a shard per group of consecutive rows with the same ``origin`` and yield its metadata."""
    for shard_index, (origin, chunks) in enumerate(
        groupby(_split_by_origin(batches), itemgetter(0))
    ):
        file_name = (
            f"shard-{TaskContext.get().partitionId():07d}-{shard_index:04d}.arrows"
        )
        runs = (encoder.encode(batch) for _, batch in chunks)
        n_tokens = _write_shard(
            f"{folder}/{file_name}", _to_record_batches(runs, layout)
        )
        sizes = {
            "n_tokens": n_tokens,
            "n_sequences": -(-n_tokens // layout.sequence_length),
        }
        yield pa.RecordBatch.from_pylist(
            [{"origin": origin, "file": file_name, **sizes}]
        )


def _split_by_origin(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["origin"]).run_ends.to_pylist()]
        ):
            rows = batch[start:end]
            yield from (
                (rows["origin"][0].as_py(), rows[chunk])
                for chunk in slice_by_bytes(rows["text"])
            )


def _to_record_batches(
    runs: Iterable[_Run], layout: ShardFormat
) -> Iterator[pa.RecordBatch]:
    """Yield equal-sized batches (except the last), so a row's index determines its batch."""
    tokens_per_batch = layout.sequence_length * layout.batch_rows
    buffer = None
    for run in runs:
        buffer = buffer.followed_by(run) if buffer else run
        while len(buffer.ids) > tokens_per_batch:
            full_batch, buffer = buffer.split(tokens_per_batch)
            yield full_batch.as_rows(layout.sequence_length)
    yield buffer.as_rows(layout.sequence_length)


def _write_shard(path: str, batches: Iterator[pa.RecordBatch]) -> int:
    """Write an Arrow stream file atomically and return its token count, excluding padding."""
    file_system, location = _resolve_filesystem(path)
    temp_path = f"{location}.{uuid.uuid4().hex}.draft"
    n_tokens = 0
    first_batch = next(batches)
    with (
        file_system.open_output_stream(temp_path) as file,
        pa.ipc.new_stream(file, first_batch.schema) as stream,
    ):
        for batch in chain([first_batch], batches):
            stream.write_batch(batch)
            n_tokens += batch["mask"].flatten().true_count
    file_system.move(temp_path, location)
    return n_tokens
