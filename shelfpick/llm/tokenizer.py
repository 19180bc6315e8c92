"""Load pretrained tokenizers and split texts into pre-tokens that can be encoded independently.

Words repeat across a corpus, so encoding each distinct pre-token once saves most of the work.
Concatenating the ids of a text's pre-tokens gives the same result as encoding the full text.
"""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from shelfpick.llm.texts import TextBatch, group_into_lists

_OTHER, _LETTER, _VISIBLE, _STOP, _SPACE, _NEWLINE = range(6)
# Boundaries that most tokenizers never merge across: (preceding character classes, next class).
_SPLIT_RULES = (
    ([_LETTER, _VISIBLE, _STOP], _SPACE),
    ([_LETTER, _VISIBLE, _STOP], _NEWLINE),
    ([_LETTER], _STOP),
)
# Tokenizers treat the start of a text specially, so the first pre-token gets a marker and the
# others are encoded with a dummy prefix in place of the preceding text.
_FIRST, _STAND_IN = "^", "a"
_ENCODED_AT_ONCE, _CHAIN_LENGTH = 4096, 64
_PROBE_TEXTS = [
    "".join(parts)
    for parts in product(
        ["", " It's", "é", "42", "end.", "(x)", "中"],
        [" ", "   ", "\n", "\n\n ", " \n", "\r\n", ", ", "...", ".\n"],
        ["", "Word", "7", "'s"],
    )
]


class Tokenizer:
    """A picklable ``tokenizers`` or ``sentencepiece`` model, shipped to executors with the task."""

    def __init__(self, model: bytes, is_sentencepiece: bool):
        self._model = model
        self._is_sentencepiece = is_sentencepiece
        pieces = self._pieces()
        self.vocabulary_size = len(pieces)
        self._stand_in_ids = len(self.encode([_STAND_IN])[0])
        self._divider, self._divider_id = self._rare_word(pieces)
        self._cuts = np.zeros((6, 6), bool)
        for prev_classes, next_class in _SPLIT_RULES:
            self._cuts[prev_classes, next_class] = True
            self._cuts[prev_classes, next_class] = self._cuts_are_safe(pieces)

    @staticmethod
    def load(name: str, directory: str | None = None) -> "Tokenizer":
        """Load a ``.json`` or ``.model`` file from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a tokenizers nor a sentencepiece file")
        return Tokenizer(path.read_bytes(), path.suffix == ".model")

    def __getstate__(self) -> dict:
        cached_attrs = ("_library", "_classes")
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_attrs
        }

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode full texts with the library, without added special tokens, truncation or padding."""
        if self._is_sentencepiece:
            return self._library.encode(texts, num_threads=1) if texts else []
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def pre_tokenize(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order, with their text indices. Every text has at least one."""
        texts = TextBatch(pc.binary_replace_slice(strings, 0, 0, _FIRST))
        code_points, byte_offsets = texts.characters()
        classes = self._classes[code_points]
        is_start = np.zeros(len(texts.data) + 1, bool)
        is_start[
            byte_offsets[1:][self._cuts.ravel()[classes[:-1] * 6 + classes[1:]]]
        ] = True
        is_start[texts.offsets[:-1] + 1] = False
        is_start[texts.offsets] = True
        boundaries = np.flatnonzero(is_start)
        return texts.cut_at(boundaries), texts.owners(boundaries[:-1])

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids that each pre-token has in the context of its source text."""
        strings = pre_tokens.to_numpy(zero_copy_only=False)
        last_code_points = np.fromiter(
            (ord(s[-1]) for s in strings), np.int32, len(strings)
        )
        is_first = pc.starts_with(pre_tokens, _FIRST).to_numpy(zero_copy_only=False)
        can_chain = self._cuts[self._classes[last_code_points], _SPACE] & ~is_first
        chained = map(
            self._encode_chained, batched(strings[can_chain], _ENCODED_AT_ONCE)
        )
        encoded = pa.concat_arrays([self._encode_each(strings[~can_chain]), *chained])
        return encoded.take(np.argsort(np.argsort(can_chain, kind="stable")))

    def _encode_each(self, pre_tokens: Sequence[str]) -> pa.Array:
        encoded = self.encode(
            [p[1:] if p[0] == _FIRST else _STAND_IN + p for p in pre_tokens]
        )
        prefix_lengths = (
            0 if p[0] == _FIRST else self._stand_in_ids for p in pre_tokens
        )
        return pa.array(
            [ids[n:] for ids, n in zip(encoded, prefix_lengths)], pa.list_(pa.uint32())
        )

    def _encode_chained(self, pre_tokens: Sequence[str]) -> pa.Array:
        """Encode pre-tokens joined by a rare delimiter word to amortize per-call overhead."""
        chains = (
            self._divider.join([*chunk, ""])
            for chunk in batched(pre_tokens, _CHAIN_LENGTH)
        )
        encoded = self.encode([_STAND_IN + text for text in chains])
        ids = np.fromiter(
            chain(*(ids[self._stand_in_ids :] for ids in encoded)), np.uint32
        )
        is_delimiter = ids == self._divider_id
        if is_delimiter.sum() != len(pre_tokens):
            return self._encode_each(pre_tokens)
        return group_into_lists(
            pa.array(ids[~is_delimiter]),
            np.cumsum(is_delimiter)[~is_delimiter],
            len(pre_tokens),
        )

    def _rare_word(self, pieces: list[str]) -> tuple[str, int]:
        """Return the last vocabulary word that encodes to one token after a space, and its id."""
        for word in map(str.strip, reversed(pieces)):
            if word.isascii() and word.isalpha() and len(word) > 3:
                ids = self.encode([f"{_STAND_IN} {word}"])[0][self._stand_in_ids :]
                if len(ids) == 1:
                    return f" {word}", ids[0]
        return "", -1

    def _cuts_are_safe(self, pieces: list[str]) -> bool:
        """Check that the active rules split no vocabulary piece and preserve the probe texts' ids."""
        if len(self.pre_tokenize(pa.array(pieces))[0]) > len(pieces):
            return False
        pre_token_ids = self.encode_pre_tokens(
            self.pre_tokenize(pa.array(_PROBE_TEXTS))[0]
        )
        return pre_token_ids.flatten().to_pylist() == list(
            chain(*self.encode(_PROBE_TEXTS))
        )

    def _pieces(self) -> list[str]:
        backend = self._library
        if self._is_sentencepiece:
            pieces = backend.id_to_piece(list(range(backend.get_piece_size())))
            return [piece.replace("▁", " ") for piece in pieces]
        all_ids = [[token_id] for token_id in range(backend.get_vocab_size())]
        return backend.decode_batch(all_ids, skip_special_tokens=False)

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor | tokenizers.Tokenizer:
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self._model)
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend = tokenizers.Tokenizer.from_buffer(self._model)
        backend.no_truncation()
        backend.no_padding()
        return backend

    @cached_property
    def _classes(self) -> np.ndarray:
        characters = np.arange(0x110000, dtype="<u4").view("<U1")
        classes = np.where(np.strings.isalnum(characters), _VISIBLE, _OTHER).astype(
            np.uint8
        )
        classes[0x21:0x7F] = np.where(
            np.strings.isalpha(characters[0x21:0x7F]), _LETTER, _VISIBLE
        )
        classes[list(b"., \n")] = _STOP, _STOP, _SPACE, _NEWLINE
        return classes
