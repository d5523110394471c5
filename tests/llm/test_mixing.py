"""Tests for Poisson replication and for mixing sources to target weights."""

import math
import struct
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rationcast.llm import queries
from rationcast.llm.mixing import mix_sources, replicate, source_rates
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, collect_sorted_tuples, documents


def corpus(spark, **doc_counts):
    """Build a corpus with the given number of equal-length documents per source."""
    sources = [name for name, doc_count in doc_counts.items() for _ in range(doc_count)]
    rows = [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def poisson_draw(doc_id, text, source, rate):
    """Return the expected copy count by inverting the Poisson CDF at the row's hash.

    Spark hashes multiple columns by using each column's hash as the seed for the next.
    """
    row_hash = 42
    for column_bytes in (
        struct.pack("<i", 42),
        struct.pack("<q", doc_id),
        source.encode(),
        text.encode(),
    ):
        row_hash = xxh64_intdigest(column_bytes, row_hash)
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(
        k for k, cdf in enumerate(accumulate(pmf)) if cdf > (row_hash >> 11) / 2**53
    )


def test_copy_counts_match_inverse_poisson_cdf_at_low_and_high_rates(spark):
    rates = {"rare": 0.05, "even": 1.0, "often": 7.5, "huge": 2000.0, "never": 0.0}
    docs_df = corpus(spark, rare=300, even=300, often=100, huge=5, never=9)
    replicated_df = replicate(
        docs_df, spark.createDataFrame(rates.items(), "source string, rate double")
    )
    expected = [
        (row.doc_id, copy, copies)
        for row in docs_df.filter("source <> 'never'").collect()
        for copies in [poisson_draw(*row, rates[row.source])]
        for copy in range(1, copies + 1)
    ]
    assert (
        sorted(collect_sorted_tuples(replicated_df.select("doc_id", "copy", "copies")))
        == expected
    )


def test_computes_rates_from_source_sizes_and_target_weights(spark):
    docs_df = corpus(spark, large=90, small=10)
    temperature_rates = source_rates(docs_df).sort("source").collect()
    assert [row.target_share for row in temperature_rates] == pytest.approx(
        [0.75, 0.25]
    )
    assert [row.rate for row in temperature_rates] == pytest.approx([75 / 90, 2.5])
    weighted_rates_df = source_rates(docs_df, {"small": 3, "absent": 1}, epochs=2)
    assert collect_sorted_tuples(weighted_rates_df) == [
        ("large", 450, 0.0, 0.0),
        ("small", 50, 1.0, 20.0),
    ]
    with pytest.raises(ValueError, match="negative"):
        source_rates(docs_df, {"small": -1})


def test_mix_matches_target_weights_throughout_output(spark, many_partitions):
    docs_df = corpus(spark, hot=6000, cold=500)
    weights = {"hot": 1, "cold": 3}
    mixed_rows = mix_sources(docs_df, weights).collect()
    assert len(mixed_rows) == pytest.approx(6500, rel=0.05)
    for chunk in (mixed_rows[:1000], mixed_rows[-1000:]):
        assert Counter(row.source for row in chunk)["cold"] == pytest.approx(
            750, abs=50
        )
    assert mixed_rows == sorted(mixed_rows, key=lambda row: row.shuffle_key)
    assert mix_sources(docs_df.repartition(5), weights).collect() == mixed_rows
    assert mix_sources(docs_df, weights, seed=1).collect() != mixed_rows


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, "rate", "poisson", "size", "COPY")
    docs_df = docs_df.withColumn("source", F.when(F.col("doc_id") > 3, "named"))
    mixed_df = mix_sources(docs_df, epochs=12)
    expected_df = docs_df.drop("copy")
    assert collect_sorted_tuples(
        mixed_df.select(expected_df.columns).distinct()
    ) == collect_sorted_tuples(expected_df.distinct())
    assert mixed_df.filter("copy NOT BETWEEN 1 AND copies").isEmpty()
    assert mix_sources(docs_df.filter("doc_id > 99")).isEmpty()


def test_query_plan_has_no_python_udfs(spark, sample_dir, capsys):
    mixed_df = queries.source_mix(spark, sample_dir)
    mixed_df.explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning" in plan and "Python" not in plan and "Arrow" not in plan
    assert mixed_df.count() == pytest.approx(1000, rel=0.15)
