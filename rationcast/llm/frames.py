"""Shared Spark helpers for the operators: text columns, row keys, sampling and broadcasts."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.llm.arrays import CHUNK_BYTES, chunk_ranges

MAX_BROADCAST_BYTES = 256 << 20


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of non-null texts, producing one value per text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_ranges(texts, chunk_bytes):
                yield func(texts[chunk])

    return apply_in_chunks(text_or_empty(column))


def row_key() -> Column:
    """Build a short, non-null composite key from ``doc_id`` and a hash of ``text``."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that doesn't collide with any in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest values of ``hash_col``, a 64-bit hash.

    Rows are prefiltered by a hash threshold so that each task doesn't have to emit ``limit`` rows.
    """
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(hash_col < (2 * fraction - 1) * 2.0**63)
        .orderBy(hash_col)
        .limit(limit)
    )


class _Pickled:
    """Wrapper for an already pickled payload that unpickles as the original value."""

    def __init__(self, payload: bytes) -> None:
        self.payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model whose size depends on its settings rather than on the corpus."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_BROADCAST_BYTES:
        name = type(model).__name__
        raise ValueError(
            f"These settings make the {name} too large: {len(payload)} bytes"
        )
    return spark.sparkContext.broadcast(_Pickled(payload))
