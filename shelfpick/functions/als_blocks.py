"""Task-level alternating least squares (ALS) over a few blocks of one side's ratings.

A block is a single row that is never shuffled. It gets the other side's factors from a receiver,
which it may share with other blocks. In each half-step it solves for its own ids and sends each
factor vector once to every receiver that needs it. An id split across blocks cannot be solved
locally, so its partial sums are sent instead and aggregated on arrival, with no extra shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa

from shelfpick.functions.packing import CompressedArrayReader, compress_array, restored
from shelfpick.functions.vectors import to_list_array

# The last three columns hold up to one value per rating, so they are decompressed chunk by chunk.
BLOCK_SCHEMA = """block int, partner_gaps binary, arrays array<binary>,
    partners array<binary>, scores array<binary>, routed_ids array<binary>"""
# A message holds either solved vectors or partial sums. ``grams`` is for implicit feedback only:
# the Gram matrices of the sender's factors and of the fixed side it solved against.
MESSAGE_SCHEMA = """receiver int, sender int, id_gaps binary, vectors binary,
    split_ids array<int>, split_sums array<double>, grams array<double>"""

_MESSAGE_FIELDS = pa.schema(
    {
        "receiver": pa.int32(),
        "sender": pa.int32(),
        "id_gaps": pa.binary(),
        "vectors": pa.binary(),
        "split_ids": pa.list_(pa.int32()),
        "split_sums": pa.list_(pa.float64()),
        "grams": pa.list_(pa.float64()),
    }
)
_SUM_FIELDS = ["sender", "split_ids", "split_sums", "grams"]
_BLOCK_ARRAYS = {
    "ids": np.int32,
    "draws": np.int64,
    "is_split": np.bool,
    "ends": np.int32,
    "routed_ends": np.int32,
}
_MAX_VECTORS_PER_MESSAGE = 32_768
_IDS_PER_BATCH = 2048
_IDS_PER_GRAM = 1 << 17
_RATINGS_PER_BATCH = 16_384
# The increment and multipliers of the SplitMix64 generator.
_SPLITMIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class NormalEquations:
    """Normal equations as one row of sums per id: rating count, upper triangle, right-hand side."""

    width: int
    regularisation: float
    implicit: bool

    def sums(
        self, fixed_factors: np.ndarray, scores: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return one row of sums per segment of ratings, given each rating's ``fixed_factors``."""
        weights, targets = (scores, 1 + scores) if self.implicit else (1.0, scores)
        components = np.ascontiguousarray(fixed_factors.T, np.float64)
        sums = [np.diff(starts, append=len(scores))]
        for i, component in enumerate(components):
            sums.extend(
                np.add.reduceat(weights * component * components[i:], starts, axis=1)
            )
        return np.column_stack(
            [*sums, *np.add.reduceat(targets * components, starts, axis=1)]
        )

    def solve(self, sums: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """Solve for the least-squares factors. ``gram`` is the whole fixed side's Gram matrix."""
        rows, columns = np.triu_indices(self.width)
        systems = np.empty((len(sums), self.width, self.width))
        systems[:, rows, columns] = systems[:, columns, rows] = sums[:, 1 : -self.width]
        systems += self.regularisation * sums[:, :1, None] * np.eye(self.width)
        if self.implicit:
            # Every pair, rated or not, adds a term with target 0 and weight 1; all ids share it.
            systems += gram
        return np.linalg.solve(systems, sums[:, -self.width :, None])[..., 0].astype(
            np.float32
        )


@dataclass(frozen=True)
class BlockSolver:
    """Packs and solves one side's blocks, which are assigned to ``receivers`` round-robin."""

    equations: NormalEquations
    receivers: int

    def pack(self, ratings: Iterable[pa.RecordBatch]) -> pa.Table:
        """Pack a block's ratings into one row. Input batches must be sorted by id and partner.

        Sorting makes the sums independent of the order in which the ratings arrived.
        """
        per_id = {name: [] for name in ("own", "draw", "is_split", "start")}
        partners, scores, routes = [], [], []
        num_rows, num_ids, last_id = 0, 0, None
        for batch in ratings:
            cols = _flatten_columns(pa.table(batch)) | {
                "start": num_rows + np.arange(len(batch))
            }
            ids = cols["own"]
            is_first = np.append(ids[0] != last_id, ids[1:] != ids[:-1])
            for name, values in per_id.items():
                values.append(cols[name][is_first])
            id_indices = num_ids - 1 + is_first.cumsum()
            receivers = cols["partner_block"].astype(np.int64) % self.receivers
            routes.append(_distinct(receivers << 32 | id_indices))
            # Copy, since a view would keep the whole batch in memory.
            partners.append(cols["partner"].copy())
            scores.append(compress_array(cols["score"].astype(np.float64, copy=False)))
            num_rows = num_rows + len(batch)
            num_ids = id_indices[-1] + 1
            last_id = ids[-1]
        routes = _distinct(np.concatenate(routes))
        partner_ids = _distinct(np.concatenate(partners))
        for i, chunk in enumerate(partners):
            partners[i] = compress_array(
                partner_ids.searchsorted(chunk).astype(np.int32)
            )
        ids, seeds, is_split, starts = map(np.concatenate, per_id.values())
        receivers = np.arange(self.receivers, dtype=np.int64)
        raw_arrays = {
            "ids": ids,
            "draws": seeds,
            "is_split": is_split,
            "ends": np.append(starts[1:], num_rows),
            "routed_ends": routes.searchsorted((receivers + 1) << 32),
        }
        arrays = [
            compress_array(raw_arrays[name].astype(dtype, copy=False))
            for name, dtype in _BLOCK_ARRAYS.items()
        ]
        route_chunks = (
            routes[span]
            for span in _batch_slices(len(routes), _MAX_VECTORS_PER_MESSAGE)
        )
        fields = {
            "partner_gaps": [_delta_encode_ids(partner_ids)],
            "arrays": [arrays],
            "partners": [partners],
            "scores": [scores],
            "routed_ids": [
                [compress_array(chunk.astype(np.int32)) for chunk in route_chunks]
            ],
        }
        return pa.table({"block": cols["block"][:1], **fields})

    def start(self, packed: pa.Table) -> pa.Table:
        """Build the initial messages, with random factors seeded by the id hashes."""
        return pa.concat_tables(map(self._drawn, _decompress_blocks(packed)))

    def step(self, packed: pa.Table, messages: pa.Table) -> pa.Table:
        """Solve each block against its receiver's factors and return the outgoing messages."""
        return (
            self._answered(packed, [messages]) if len(packed) else messages.slice(0, 0)
        )

    def read(self, batches: Iterator[pa.RecordBatch]) -> pa.Table:
        """Like ``step``, but read blocks and messages from a single stream of ``batches``.

        Block rows must be contiguous. Messages after them are streamed, retaining only the factors
        that the blocks need.
        """
        rows = (
            pa.table(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        )
        packed, buffered_messages = [], []
        for row in rows:
            is_block = row["block"][0].is_valid
            (packed if is_block else buffered_messages).append(row)
            if packed and not is_block:
                break
        if not packed:
            return _MESSAGE_FIELDS.empty_table()
        return self._answered(pa.concat_tables(packed), chain(buffered_messages, rows))

    def unpack(self, messages: pa.Table) -> pa.Table:
        """Decode messages into one row of factors per distinct id."""
        unsplit_ids = map(_delta_decode_ids, messages["id_gaps"].drop_null())
        split_ids = _flatten_columns(messages.select(["split_ids"])).values()
        ids = _distinct(np.concatenate([*unsplit_ids, *split_ids]))
        return pa.table(
            {
                "number": ids,
                "factors": to_list_array(self._received([messages], ids)[0]),
            }
        )

    def _answered(self, packed: pa.Table, messages: Iterable[pa.Table]) -> pa.Table:
        required_ids = np.zeros(0, np.int32)
        for gaps in packed["partner_gaps"]:
            required_ids = _distinct(np.append(required_ids, _delta_decode_ids(gaps)))
        solve = partial(
            self._solved, required_ids, *self._received(messages, required_ids)
        )
        return pa.concat_tables(map(solve, _decompress_blocks(packed)))

    def _drawn(self, block: dict) -> pa.Table:
        rank = self.equations.width
        seeds = block["draws"].view(np.uint64)
        factors = np.empty((len(seeds), rank), np.float32)
        for span in _batch_slices(len(seeds)):
            bits = seeds[span, None] + np.arange(rank, dtype="u8") * _SPLITMIX[0]
            for shift, multiplier in zip((30, 27), _SPLITMIX[1:]):
                bits = (bits ^ bits >> shift) * multiplier
            factors[span] = bits / 2.0**64 - 0.5
        unsplit_block = block | {"is_split": np.zeros(len(factors), bool)}
        return self._messages(
            unsplit_block, factors, np.zeros(0), np.zeros((rank, rank))
        )

    def _solved(
        self,
        fixed_ids: np.ndarray,
        fixed_factors: np.ndarray,
        gram: np.ndarray,
        block: dict,
    ) -> pa.Table:
        fixed_indices = _delta_decode_ids(block["partner_gaps"])
        for span in _batch_slices(len(fixed_indices)):
            fixed_indices[span] = fixed_ids.searchsorted(fixed_indices[span])
        factors = np.empty((len(block["ids"]), self.equations.width), np.float32)
        split_sums = []
        for id_slice, sums in self._sums(block, fixed_factors, fixed_indices):
            factors[id_slice] = self.equations.solve(sums, gram)
            split_sums.append(sums[block["is_split"][id_slice]])
        return self._messages(block, factors, np.vstack(split_sums), gram)

    def _sums(
        self, block: dict, fixed_factors: np.ndarray, fixed_indices: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield normal equations per batch of ids. Ids with many ratings are summed in chunks."""
        offsets, start = np.append(0, block["ends"]), 0
        while start < len(block["ids"]):
            max_end = (
                offsets.searchsorted(offsets[start] + _RATINGS_PER_BATCH, side="right")
                - 1
            )
            end = min(max(max_end, start + 1), start + _IDS_PER_BATCH)
            sums = 0
            segment_starts = offsets[start:end] - offsets[start]
            for offset in range(offsets[start], offsets[end], _RATINGS_PER_BATCH):
                count = min(_RATINGS_PER_BATCH, offsets[end] - offset)
                partners = block["partners"].take(count)
                scores = block["scores"].take(count)
                sums = sums + self.equations.sums(
                    fixed_factors[fixed_indices[partners]], scores, segment_starts
                )
            yield slice(start, end), sums
            start = end

    def _messages(
        self,
        block: dict,
        factors: np.ndarray,
        split_sums: np.ndarray,
        fixed_gram: np.ndarray,
    ) -> pa.Table:
        is_split, grams = block["is_split"], np.zeros(0)
        if self.equations.implicit:
            grams = np.append(_gram_matrix(factors, ~is_split), fixed_gram)
        sums_payload = {
            "split_ids": block["ids"][is_split],
            "split_sums": split_sums.ravel(),
            "grams": grams,
        }
        messages = []
        for receiver, count in enumerate(np.diff(block["routed_ends"], prepend=0)):
            header = {"receiver": receiver, "sender": block["block"]}
            if len(grams) or split_sums.size:
                messages.append(_to_message_batch(header | sums_payload))
            indices = block["routed_ids"].take(count)
            indices = indices[~is_split[indices]]
            for start in range(0, len(indices), _MAX_VECTORS_PER_MESSAGE):
                chunk = indices[start : start + _MAX_VECTORS_PER_MESSAGE]
                payload = {
                    "id_gaps": _delta_encode_ids(block["ids"][chunk]),
                    "vectors": compress_array(factors[chunk]),
                }
                messages.append(_to_message_batch(header | payload))
        return pa.Table.from_batches(messages, _MESSAGE_FIELDS)

    def _received(
        self, messages: Iterable[pa.Table], ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the factors received for the sorted ``ids`` and their whole side's Gram matrix."""
        rank = self.equations.width
        factors = np.zeros((len(ids), rank), np.float32)
        partial_sums = []

        def store_factors(received_ids: np.ndarray, values: np.ndarray) -> None:
            rows = ids.searchsorted(received_ids)
            is_required = ids.take(rows, mode="clip") == received_ids
            factors[rows[is_required]] = values.reshape(-1, rank)[is_required]

        for batch in messages:
            for gaps, values in zip(batch["id_gaps"], batch["vectors"]):
                if values.is_valid:
                    store_factors(_delta_decode_ids(gaps), restored(values, np.float32))
            # Copy, since a view would keep the whole batch in memory.
            partial_sums.append(batch.select(_SUM_FIELDS).take(np.arange(len(batch))))
        received = _flatten_columns(pa.concat_tables(partial_sums).sort_by("sender"))
        sender_grams, fixed_grams = (
            received["grams"].reshape(-1, 2, rank, rank).swapaxes(0, 1)
        )
        split_ids, inverse = np.unique(received["split_ids"], return_inverse=True)
        sums = np.zeros((len(split_ids), (rank + 1) * (rank + 2) // 2))
        np.add.at(sums, inverse, received["split_sums"].reshape(-1, sums.shape[1]))
        split_factors = self.equations.solve(sums, fixed_grams[:1])
        store_factors(split_ids, split_factors)
        return factors, sender_grams.sum(
            axis=0
        ) + split_factors.T @ split_factors.astype(np.float64)


def _decompress_blocks(packed: pa.Table) -> Iterator[dict]:
    """Yield each block's arrays, lazily decompressing one block at a time."""
    for row in range(len(packed)):
        arrays = map(restored, packed["arrays"][row].values, _BLOCK_ARRAYS.values())
        yield {
            "block": packed["block"][row].as_py(),
            "partner_gaps": packed["partner_gaps"][row],
            "partners": CompressedArrayReader(packed["partners"][row], np.int32),
            "scores": CompressedArrayReader(packed["scores"][row], np.float64),
            "routed_ids": CompressedArrayReader(packed["routed_ids"][row], np.int32),
            **dict(zip(_BLOCK_ARRAYS, arrays)),
        }


def _to_message_batch(fields: dict) -> pa.RecordBatch:
    """Wrap a message in its own batch, so Python and Spark never copy all of a block's at once."""
    return pa.RecordBatch.from_pylist([fields], _MESSAGE_FIELDS)


def _batch_slices(num_ids: int, batch_size: int = _IDS_PER_BATCH) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, num_ids, batch_size))


def _gram_matrix(vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of ``vectors[mask]`` in chunks, avoiding a full float64 copy."""
    spans = _batch_slices(len(vectors), _IDS_PER_GRAM)
    chunks = (vectors[span][mask[span]].astype(np.float64) for span in spans)
    return sum(chunk.T @ chunk for chunk in chunks)


def _delta_encode_ids(ids: np.ndarray) -> bytes:
    return compress_array(np.diff(ids, prepend=np.int32(0)))


def _delta_decode_ids(gaps: pa.BinaryScalar) -> np.ndarray:
    ids = restored(gaps, np.int32)
    return ids.cumsum(dtype=np.int32, out=ids)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, but sort ``values`` in place instead of copying or hashing them."""
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _flatten_columns(table: pa.Table) -> dict[str, np.ndarray]:
    """Convert each column to a NumPy array, concatenating list values across rows."""
    columns = (
        c.chunk(0) if c.num_chunks == 1 else c.combine_chunks() for c in table.columns
    )
    flat = (
        column.flatten() if pa.types.is_list(column.type) else column
        for column in columns
    )
    return dict(
        zip(
            table.column_names, (array.to_numpy(zero_copy_only=False) for array in flat)
        )
    )
