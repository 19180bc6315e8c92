"""Test pre-tokenization, token counts and token shards against the tokenizer libraries."""

import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, chain

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, strategies
from hypothesis import settings as search_settings

from shelfpick.llm import jobs, token_shards
from shelfpick.llm.token_counts import count_tokens
from shelfpick.llm.token_shards import (
    ShardFormat,
    TokenShard,
    read_documents,
    write_token_shards,
)
from shelfpick.llm.tokenizer import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    sample_dir,
    read_sample_rows,
    tally,
)

PIECES = jobs.COUNTING_TOKENIZER
WORDS = jobs.SHARD_TOKENIZER
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\r\t.,'^a7Zé中İ́ ▁;", "  ", "'s", "word", "<|endoftext|>", "</s>"]

load = cache(Tokenizer.load)


@cache
def library(name: str):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_in_chunks(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    pre_tokens, text_indices = tokenizer.pre_tokenize(pa.array(texts, pa.string()))
    ids_per_text = [[] for _ in texts]
    for text_index, ids in zip(
        text_indices, tokenizer.encode_pre_tokens(pre_tokens).to_pylist()
    ):
        ids_per_text[text_index] += ids
    return ids_per_text


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
@search_settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join))
)
def test_encoding_pre_tokens_matches_encoding_full_text(name, texts):
    assert encode_in_chunks(load(name), texts) == [
        library(name)(text) for text in texts
    ]


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
def test_splits_into_words_and_handles_separator_token_in_text(name):
    tokenizer = load(name)
    assert len(tokenizer.pre_tokenize(pa.array(["One, two.\nThree"]))[0]) == 5
    texts = [
        f"a{tokenizer._divider}{tokenizer._divider} b",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    assert encode_in_chunks(tokenizer, texts) == [library(name)(text) for text in texts]


def test_does_not_split_on_spaces_when_bpe_merges_span_them():
    # Synthetic vocabulary for this test.
    vocabulary = {
        token: token_id for token_id, token in enumerate(["x", "y", " ", "x ", "x y"])
    }
    model = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("x", " "), ("x ", "y")])
    )
    tokenizer = Tokenizer(model.to_str().encode(), is_sentencepiece=False)
    assert encode_in_chunks(tokenizer, ["x y y"]) == [[4, 2, 1]]


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"), [(PIECES, 2000), (BYTES, 0), (WORDS, 10**6)]
)
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, no_broadcast, name, broadcast_bytes
):
    rows = make_edge_case_rows(generate_text(1, 200), generate_text(2, 200))
    counts = count_tokens(documents(spark, rows), load(name), broadcast_bytes)
    expected = (
        (i, len((t or "").encode()), len(library(name)(t or ""))) for i, t in rows
    )
    assert tally(counts, "doc_id", "n_bytes", "n_tokens") == Counter(expected)


def test_token_counts_match_reference_on_sample_data(spark):
    counts = {
        row.doc_id: row
        for row in jobs.document_token_counts(spark, sample_dir()).collect()
    }
    for row in read_sample_rows("documents"):
        n_tokens = len(library(PIECES)(row["text"]))
        assert counts.pop(row["doc_id"])[2:] == (n_tokens, n_tokens > 4096)
    assert not counts


def test_empty_input_produces_no_counts_or_shards(spark, tmp_path):
    docs = documents(spark, [])
    shard_dir = str(tmp_path / "shards")
    assert count_tokens(docs, load(PIECES)).isEmpty()
    assert write_token_shards(docs, load(WORDS), shard_dir, ShardFormat(2)).isEmpty()
    assert read_documents(spark, shard_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(docs, load(WORDS), shard_dir, ShardFormat(2))


@pytest.mark.parametrize(
    "layout", [ShardFormat(2, 16, 3), ShardFormat(70_000, 1, 1000)]
)
def test_shards_round_trip_edge_case_rows(spark, settings, tmp_path, layout):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows, shard_dir = make_edge_case_rows("###### encodes to the end id: #$#%#&"), str(
        tmp_path / "new shards"
    )
    assert 2 in library(WORDS)(rows[0][1])
    manifest = write_token_shards(
        documents(spark, rows), load(WORDS), shard_dir, layout
    ).collect()

    actual = sorted(
        read_documents(spark, shard_dir).collect(), key=lambda row: row.start
    )
    expected = [(i, (*library(WORDS)(text or ""), layout.end_id)) for i, text in rows]
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows[:-2]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    token_stream, n_sequences = [], 0
    for entry in sorted(manifest):
        shard = TokenShard(f"{shard_dir}/{entry.file}")
        assert (entry.first_token, entry.first_sequence) == (
            len(token_stream),
            n_sequences,
        )
        n_sequences += len(shard)
        for ids, mask in map(shard.__getitem__, range(len(shard))):
            assert (
                len(ids) == len(mask) == layout.sequence_length
                and not ids.flags.owndata
            )
            token_stream += ids[mask.to_pylist()].tolist()
    assert len(manifest) > 1
    assert token_stream == list(chain(*(row.ids for row in actual)))


def test_shard_reads_are_zero_copy_and_keep_order_preserves_input_order(
    spark, settings, tmp_path
):
    doc_ids = [i * 7 % 50 for i in range(50)]
    rows = [
        (i, doc_id, generate_text(doc_id, 20 * i)) for i, doc_id in enumerate(doc_ids)
    ]
    input_df = spark.createDataFrame(rows, "place int, doc_id long, text string")
    sorted_df = input_df.repartitionByRange(5, "place").sortWithinPartitions("place")
    sorted_df.write.parquet(f"{tmp_path}/in")
    settings("spark.sql.files.maxPartitionNum", 2)
    docs = spark.read.parquet(f"{tmp_path}/in")
    shard_dir = f"{tmp_path}/out"
    manifest = write_token_shards(
        docs, load(WORDS), shard_dir, ShardFormat(2), keep_order=True
    )
    assert [
        row.doc_id
        for row in read_documents(spark, shard_dir).orderBy("start").collect()
    ] == doc_ids

    path = f"{shard_dir}/{manifest.first().file}"
    bytes_before = pa.total_allocated_bytes()
    sequence, _ = TokenShard(path)[-1]
    assert pa.total_allocated_bytes() - bytes_before < sequence.nbytes


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_shards, "_CACHE_BYTES", 2000)
    encoder = token_shards._CachingEncoder(load(WORDS), 2)
    for text in (generate_text(seed, 300) for seed in range(4)):
        encoded = encoder.encode(pa.record_batch({"doc_id": [1], "text": [text]}))
        assert encoded.ids.tolist() == [*library(WORDS)(text), 2]


def test_token_export_matches_reference_on_sample_data(spark):
    expected, offset = [], 0
    for row in sorted(
        read_sample_rows("documents", "sf0.001"), key=lambda row: row["doc_id"]
    ):
        ids = [*library(WORDS)(row["text"]), 2]
        packed = b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(packed)))
        offset += len(ids)
    assert sorted(jobs.token_export(spark, sample_dir("sf0.001")).collect()) == expected
