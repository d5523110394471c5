"""Resample sources to target weights with Poisson replication, using only built-in Spark functions.

A source's *rate* is the average number of copies of each document needed for the source to reach
its target share of the mix. Each document's copy count is sampled from a Poisson distribution with
that mean. Sampling is hash-based, so it needs no per-source ranks or quotas and is deterministic
across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.llm.frames import unique_column_name
from rationcast.sources.workspace import stage, stage_with_metrics


def source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    ``weights`` are relative, and omitted sources get zero weight. By default, each source is
    weighted by ``size ** (1 / temperature)``, which upsamples small sources. The mix is ``epochs``
    times the size of the corpus. ``size`` is the per-document size expression and defaults to the
    byte length plus one for the document boundary, so empty texts also count. A null source is
    treated as a separate source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative")
    if not temperature > 0:
        raise ValueError("The temperature must be positive")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1 if size is None else size
    source_sizes = documents.groupBy("source").agg(F.sum(size).alias("size"))

    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weighted_sources, totals = stage_with_metrics(
        source_sizes.withColumn(
            "weight", F.when(F.col("size") > 0, weight).otherwise(0.0)
        ),
        size=F.sum("size").cast("double"),
        weight=F.sum("weight"),
    )
    target_share = F.col("weight") / (totals["weight"] or 1.0)
    rate = F.when(
        target_share > 0,
        target_share * epochs * (totals["size"] or 0.0) / F.col("size"),
    )
    return weighted_sources.select(
        "source",
        "size",
        target_share.alias("target_share"),
        rate.otherwise(0.0).alias("rate"),
    )


def replicate(documents: DataFrame, rates: DataFrame, *, seed: int = 42) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, in a global random order.

    Adds ``copy`` (1-based), ``copies`` and the sort key ``shuffle_key``. Sampling depends only on
    the seed, ``doc_id``, ``source`` and ``text``. All three columns are nullable, and rows that
    match on them get the same copy count and sort keys. Texts are never truncated. Existing columns
    with the added names are overwritten and all others are preserved. Empty input returns an empty
    DataFrame.
    """
    source_col, cdf_col = (
        unique_column_name(documents, name) for name in ("rated_source", "poisson")
    )
    cdfs = stage(_build_poisson_cdfs(rates)).toDF(source_col, cdf_col)
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    uniform = F.shiftrightunsigned(row_hash, 11) / 2.0**53
    cdf_index = F.size(
        F.filter(F.col(cdf_col)["steps"], lambda cum_prob: cum_prob <= uniform)
    )
    return (
        documents.join(cdfs, F.col("source").eqNullSafe(F.col(source_col)))
        .withColumns(
            {"copies": F.col(cdf_col)["least"] + cdf_index, "shuffle_key": row_hash}
        )
        .drop(source_col, cdf_col)
        .withColumn(
            "copy",
            F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))),
        )
        .withColumn("shuffle_key", F.xxhash64("shuffle_key", "copy"))
        # The secondary sort key spreads duplicate rows across tasks to avoid skew.
        .orderBy("shuffle_key", F.spark_partition_id())
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Build the shuffled mix by computing ``source_rates`` and passing them to ``replicate``."""
    rates = source_rates(documents, weights, temperature=temperature, epochs=epochs)
    return replicate(documents, rates, seed=seed)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
    for source, value in weights.items():
        weight = weight.when(F.col("source") == source, float(value))
    return weight.otherwise(0.0)


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF lookup table for each source with a positive rate.

    Each table starts at count ``least`` and covers ten standard deviations on either side of the
    mean; no 53-bit sample can fall outside that range. Probabilities are computed in log space
    because ``exp(-rate)`` underflows at high rates.
    """
    rate, count = F.col("rate"), F.col("count")
    margin = 10 * F.sqrt(rate) + 15
    counts = F.sequence(
        F.greatest(F.floor(rate - margin), F.lit(0)), F.ceil(rate + margin)
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy(count)
    cdf = F.sort_array(F.collect_list("step")).alias("steps")
    return (
        rates.filter(rate > 0)
        .select("source", rate, F.explode(counts).alias("count"))
        .withColumn(
            "log_mass",
            F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(running_window),
        )
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "step",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(F.struct(F.min(count).alias("least"), cdf).alias("table"))
    )
