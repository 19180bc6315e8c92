"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages but the last preserve their input columns, including extra ones, and all return an empty
result for empty input. Other edge cases are defined by the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfpick.cli import main
from shelfpick.llm.decontamination import drop_contaminated
from shelfpick.llm.jobs import EOS_TOKEN_ID, SHARD_TOKENIZER
from shelfpick.llm.language import filter_by_language, train_language_model
from shelfpick.llm.mixing import mix_sources, compute_sampling_rates
from shelfpick.llm.simhash import drop_near_duplicates
from shelfpick.llm.tables import read_table
from shelfpick.llm.token_shards import ShardFormat, read_documents, write_token_shards
from shelfpick.llm.tokenizer import Tokenizer
from shelfpick.sources.scratch import new_scratch_path, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a labelled language; drop null texts."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage; keep null texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources (including null) weighted by the square root of their size, then shuffle."""
    return mix_sources(docs, compute_sampling_rates(docs), annotate=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards in the shuffled order and return the documents read back from them.

    Shards go to the new directory set in ``spark.shelfpick.tokens.dir``, or to a scratch directory.
    """
    output_dir = spark.conf.get("spark.shelfpick.tokens.dir", None) or new_scratch_path(
        spark, "tokens"
    )
    tokenizer = Tokenizer.load(SHARD_TOKENIZER)
    write_token_shards(
        docs, tokenizer, output_dir, ShardFormat(EOS_TOKEN_ID), keep_order=True
    )
    return read_documents(spark, output_dir, with_ids=False)


STAGES = [
    ("language_id", identify_language),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_shards", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
