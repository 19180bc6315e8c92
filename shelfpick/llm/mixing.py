"""Mix sources to target weights by Poisson sampling, using only native Spark expressions."""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.llm.rows import deterministic_uniform
from shelfpick.operators.joins import lookup_join
from shelfpick.session import create_small_df
from shelfpick.sizing import get_shuffle_partitions
from shelfpick.sources.scratch import materialize

# Counts more than this many standard deviations from the mean are too unlikely to be sampled.
_MAX_STDDEVS = 9
# Below this mean, exp(-mean) is far from underflow and the sum can start at a count of zero.
_SMALL_MEAN = 200


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source_col: str = "source",
    size_col: str | None = None,
) -> DataFrame:
    """Return the ``size``, target ``share`` and required sampling ``rate`` of each ``source``.

    Size is the document count or the sum of ``size_col``, treating null and negative values as
    zero. The mix is ``epochs`` times as large as the corpus. The default weight is size to the
    power of ``exponent``, which upsamples small sources. With ``weights``, unlisted sources get
    zero weight, and the weight of missing or zero-size sources is redistributed to the others.
    """
    if not all(
        isfinite(value) and value >= 0 for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    size = F.greatest(docs[size_col], F.lit(0)) if size_col else F.lit(1)
    sources = docs.groupBy(docs[source_col].alias("source")).agg(
        F.sum(size).alias("size")
    )
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        weight_rows = [(source, float(value)) for source, value in weights.items()]
        weights_df = create_small_df(
            docs.sparkSession, weight_rows, "name string, value double"
        )
        sources = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        weight = F.zeroifnull("value")
    weight = F.when(F.col("size") > 0, weight).otherwise(0.0)
    sources = materialize(sources.select("source", "size", weight.alias("weight")))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.zeroifnull(F.try_divide(share * (epochs * float(total_size or 0)), "size"))
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    annotate: bool = True,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each document a Poisson number of times and randomly reorder, in one exchange.

    The Poisson mean is the ``rate`` of the document's ``source`` in ``rates``. Input columns are
    preserved. ``annotate`` adds ``copy`` (zero-based) and the sort key ``shuffle_key``, replacing
    any columns with those names. Random values are hashes of ``seed``, id and text, so the result
    is independent of partitioning and task retries.

    Null sources, ids and texts are treated as regular values. Duplicate rows each get the same
    number of copies. Texts are never truncated, and empty input produces empty output.
    """
    input_df = docs.drop("copy", "shuffle_key") if annotate else docs
    keyed_df = input_df.select(
        F.struct("*").alias("row"),
        F.struct(input_df[source_col].alias("source")).alias("source"),
        F.xxhash64(input_df[id_col], input_df[text_col]).alias("identity"),
    )
    rates = rates.filter(F.col("rate") > 0).select(
        F.struct("source").alias("source"), "rate"
    )
    n_copies = poisson_quantile(F.col("rate"), deterministic_uniform(seed, "identity"))
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    return (
        lookup_join(keyed_df, rates, "source")
        .withColumn("count", n_copies)
        .withColumn(
            "copy", F.explode(F.expr("if(count > 0, sequence(0, count - 1), null)"))
        )
        .select(
            "row",
            "copy",
            deterministic_uniform(seed, "identity", "copy").alias("shuffle_key"),
        )
        # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
        .repartitionById(
            n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
        .select("row.*", *(["copy", "shuffle_key"] if annotate else []))
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``, for ``mean`` > 0."""
    margin = _MAX_STDDEVS * F.sqrt(mean)
    min_count = (
        F.when(mean < _SMALL_MEAN, 0).otherwise(F.floor(mean - margin)).cast("int")
    )
    max_count = F.ceil(mean + margin + _MAX_STDDEVS).cast("int")
    log_pmf = F.when(min_count == 0, -mean).otherwise(
        min_count * F.log(mean) - mean - _log_factorial(min_count.cast("double"))
    )

    def make_state(count: Column, pmf: Column, prev_cdf: Column) -> Column:
        return F.struct(
            count.alias("count"), pmf.alias("chance"), prev_cdf.alias("below")
        )

    def accumulate(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + acc["chance"]
        increment = (cdf <= probability).cast("int")
        return make_state(
            acc["count"] + increment, acc["chance"] * mean / (count + 1), cdf
        )

    initial = make_state(min_count, F.exp(log_pmf), F.lit(0.0))
    return F.aggregate(
        F.sequence(min_count, max_count), initial, accumulate, lambda acc: acc["count"]
    )


def _log_factorial(n: Column) -> Column:
    """Approximate log(n!) by Stirling's series, accurate to 12 digits for the counts used here."""
    return (
        n * F.log(n) - n + F.log(2 * F.pi() * n) / 2 + 1 / (12 * n) - 1 / (360 * n**3)
    )
