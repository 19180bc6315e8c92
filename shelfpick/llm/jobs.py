"""Jobs that run each operator on a full corpus table and return an easily audited result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.llm import (
    decontamination,
    html_extraction,
    language,
    mixing,
    multi_index,
    quotations,
    secret_scan,
    simhash,
    token_counts,
    token_shards,
)
from shelfpick.llm.tables import read_table
from shelfpick.llm.tokenizer import Tokenizer
from shelfpick.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
SHARD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def source_mix(
    spark: SparkSession,
    data_dir: str,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents, weighting each source by its size raised to ``exponent``."""
    docs = read_table(spark, data_dir, "documents")
    rates = mixing.compute_sampling_rates(docs, exponent=exponent, epochs=epochs)
    return mixing.mix_sources(docs, rates, seed)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    tokenizer_dir: str | None = None,
    context_length: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed ``context_length``."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, Tokenizer.load(tokenizer, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > context_length)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Report each document's benchmark word overlap, with a count and hash of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, detected by known patterns and a randomness model.

    ``base_sha256`` covers only the pattern matches, so it stays the same when the model changes.
    """
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(docs)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with 20% held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return simhash.find_near_duplicates(docs, shingle_words, max_distance).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = SHARD_TOKENIZER,
    tokenizer_dir: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Write the documents' token ids as Arrow shards in id order, and read them back."""
    shard_dir = output_dir or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    shard_format = token_shards.ShardFormat(end_id)
    token_shards.write_token_shards(
        docs, Tokenizer.load(tokenizer, tokenizer_dir), shard_dir, shard_format
    )
    return token_shards.read_documents(spark, shard_dir, with_ids=False)


def reply_chats(
    spark: SparkSession, data_dir: str, follow_on: bool = False
) -> DataFrame:
    """Rebuild chats from ``conversations`` by linking replies on quoted text, then strip quotes."""
    messages = read_table(spark, data_dir, "conversations")
    return quotations.format_conversations(quotations.link_replies(messages, follow_on))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, excluding the site template, ads and comments."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    query_every: int = 20,
    k: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find the k nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return multi_index.find_nearest_neighbours(vectors, queries, k, recall)


# Brute-force DuckDB reference query for ``benchmark_overlap``: compares every window of every text.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest(list_transform(range(1, len(words) - size + 2),
            lambda place: array_to_string(words[place:place + size - 1], ' '))) AS passage
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hit_words AS (
    SELECT doc.id AS doc_id, item.id::VARCHAR AS item,
        unnest(range(doc.start, doc.start + doc.size)) AS word
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
"""
