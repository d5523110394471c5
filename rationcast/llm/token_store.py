"""Store a corpus as a single stream of Simple-8b encoded token ids.

Directory layout::

    segments/       one record per segment: the ids of whole documents, encoded with ``simple8b``
    runs/           the token count and global start offset of each run
    manifest.json   the format, tokenizer and totals; written last as the success marker

A *run* is a contiguous range of the stream written by one task, and a *segment* is the part of a
run produced from a few megabytes of text. Offsets are relative to the start of the run, so tasks
are independent and each text is tokenized only once. Words and escapes are little-endian bytes.
Uncompressed Parquet is only a container, which lets Spark commit or retry tasks on any file system.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rationcast.llm.arrays import chunk_ranges, lengths_to_offsets
from rationcast.llm.frames import share, text_or_empty
from rationcast.llm.simple8b import BLOCK_IDS, PackedIds, pack, unpack
from rationcast.llm.tokenizer import ENCODER_CHUNK_BYTES, Encoder
from rationcast.operators.ordering import with_running_totals
from rationcast.sources import files

FORMAT = {"coding": "simple-8b", "version": 1, "block_ids": BLOCK_IDS}

_SEGMENT_SCHEMA = pa.schema(
    {
        "run": pa.string(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "word_offsets": pa.list_(pa.int32()),
        "escape_offsets": pa.list_(pa.int32()),
        "escape_bytes": pa.int32(),
        "escapes": pa.binary(),
        "words": pa.binary(),
    }
)

# Records are large, so the Parquet writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}

# Above this many runs, join them to segments with a shuffle instead of a broadcast.
_MAX_BROADCAST_RUNS = 1_000_000


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    order_by: Sequence[Column | str] | None = ("doc_id",),
    slot_bits: int = 15,
) -> dict:
    """Tokenize each text in full, append ``end_id``, write a new store and return its manifest.

    Documents are sorted by ``order_by``, nulls first, with ties broken by a hash of the text. Pass
    None to preserve input file order and avoid a shuffle. A null or empty text is stored as just
    ``end_id``, duplicate rows are preserved, and empty input produces an empty store. Columns other
    than ``doc_id`` and ``text`` are not stored. Set ``slot_bits`` to 15 for vocabularies of up to
    65,536 tokens and to 20 for larger ones.
    """
    spark = documents.sparkSession
    encoder = Encoder(tokenizer_path)
    broadcast_encoder = share(spark, encoder)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written: Counter[str] = Counter()
        for run, rows in _segment_rows(batches):
            ids, lengths = broadcast_encoder.value.encode(rows["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            record = {"run": run, "offset": tokens_written[run], "n_tokens": len(ids)}
            record |= {"doc_ids": rows["doc_id"].to_pylist(), "lengths": lengths + 1}
            tokens_written[run] += len(ids)
            yield pa.RecordBatch.from_pylist(
                [record | _serialize_packed(pack(ids, slot_bits))], _SEGMENT_SCHEMA
            )

    segments = _sort_into_runs(documents, order_by).mapInArrow(
        encode_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")
    manifest = {"format": FORMAT, "tokenizer": encoder.version, "end_id": end_id}
    manifest |= _write_runs(spark, path)
    files.create_text_file_atomically(
        spark, f"{path}/manifest.json", json.dumps(manifest, indent=2)
    )
    return manifest


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers and includes the trailing ``end_id``.
    """
    runs, manifest = _read_runs(spark, path)
    if manifest["runs"] <= _MAX_BROADCAST_RUNS:
        runs = F.broadcast(runs)
    segments = _read_segments(spark, path).join(runs.drop("n_tokens"), "run")
    return segments.mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as chunks of ``ids``, each with its ``start`` offset.

    Only overlapping segments are read, and only overlapping blocks are decoded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, segment_start, packed in _deserialize_segments(batches):
            n_tokens = segment["n_tokens"].as_py()
            first = max(start - segment_start, 0)
            last = min(stop - segment_start, n_tokens) - 1
            decoded = unpack(packed, first // BLOCK_IDS, last // BLOCK_IDS + 1)
            ids = decoded[first % BLOCK_IDS :][: last + 1 - first].astype("<u4")
            yield pa.record_batch(
                {"start": [segment_start + first], "ids": [ids.tobytes()]}
            )

    def overlaps_range(offset: Column) -> Column:
        return F.greatest(offset, F.lit(start)) < F.least(
            offset + F.col("n_tokens"), F.lit(stop)
        )

    runs = _read_runs(spark, path)[0].where(overlaps_range(F.col("run_start")))
    run_filter = F.col("run").between(*runs.agg(F.min("run"), F.max("run")).first())
    segments = (
        _read_segments(spark, path).where(run_filter).join(runs.drop("n_tokens"), "run")
    )
    overlapping_segments = segments.where(
        overlaps_range(F.col("run_start") + F.col("offset"))
    )
    return overlapping_segments.mapInArrow(decode_range, "start long, ids binary")


def _sort_into_runs(
    documents: DataFrame, order_by: Sequence[Column | str] | None
) -> DataFrame:
    """Order the documents and assign ``run`` keys that sort in stream order."""
    partition_id = F.spark_partition_id()
    doc_cols = F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias(
        "text"
    )
    if order_by is None:
        # Spark bin-packs files into partitions by size, so the order must come from file names.
        # input_file_name() is rejected for multi-table joins; fall back to partition order there.
        file_name = F.input_file_name()
        block_start = F.input_file_block_start()
        run = F.format_string(
            "%05d %s %019d %010d",
            F.length(file_name),
            file_name,
            block_start,
            partition_id,
        )
        with suppress(AnalysisException):
            return documents.select(run.alias("run"), *doc_cols)
    else:
        # The partition id tiebreaker spreads duplicates of a row across tasks to avoid skew.
        documents = documents.orderBy(*order_by, F.xxhash64("text"), partition_id)
    return documents.select(
        F.format_string("%010d", partition_id).alias("run"), *doc_cols
    )


def _segment_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["run"])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for run, (start, stop) in zip(runs.values.to_pylist(), bounds):
            rows = batch[start:stop]
            for chunk in chunk_ranges(rows["text"], ENCODER_CHUNK_BYTES):
                yield run, rows[chunk]


def _serialize_packed(packed: PackedIds) -> dict:
    escape_bytes = packed.escapes.itemsize
    return {
        "word_offsets": packed.word_offsets.astype(np.int32),
        "escape_offsets": packed.escape_offsets.astype(np.int32),
        "escape_bytes": escape_bytes,
        "escapes": packed.escapes.astype(f"<u{escape_bytes}").tobytes(),
        "words": packed.words.astype("<u8").tobytes(),
    }


def _deserialize_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, int, PackedIds]]:
    """Yield each segment with its global start offset and packed ids."""
    for segment in (record for batch in batches for record in batch.to_struct_array()):
        packed = PackedIds(
            np.frombuffer(segment["words"].as_py(), "<u8"),
            np.frombuffer(segment["escapes"].as_py(), f"<u{segment['escape_bytes']}"),
            segment["word_offsets"].values.to_numpy(),
            segment["escape_offsets"].values.to_numpy(),
        )
        yield segment, segment["run_start"].as_py() + segment["offset"].as_py(), packed


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, segment_start, packed in _deserialize_segments(batches):
        lengths = segment["lengths"].values
        doc_offsets = lengths_to_offsets(lengths.to_numpy())
        arrays = (4 * doc_offsets).astype(np.int32), unpack(packed).astype(
            "<u4", copy=False
        )
        buffers = [None, *map(pa.py_buffer, arrays)]
        columns = {
            "doc_id": segment["doc_ids"].values,
            "start": segment_start + doc_offsets[:-1],
            "n_tokens": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
        yield pa.record_batch(columns)


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _read_runs(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Return the runs table and manifest, validating that the store is complete and compatible."""
    if not files.exists(spark, f"{path}/manifest.json"):
        raise FileNotFoundError(f"There is no finished token store at {path}")
    manifest = json.loads(files.read_text(spark, f"{path}/manifest.json"))
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} has the format {manifest['format']}, not {FORMAT}")
    reader = spark.read.schema("run string, run_start long, n_tokens long")
    return reader.parquet(f"{path}/runs"), manifest


def _write_runs(spark: SparkSession, path: str) -> dict[str, int]:
    """Write run start offsets, using only segment token counts, and return the store's totals."""
    run_sizes = (
        _read_segments(spark, path)
        .groupBy("run")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    runs = with_running_totals(run_sizes, ["run"], {"end": F.col("n_tokens")})
    observation = Observation()
    total_tokens = F.coalesce(F.max("end"), F.lit(0)).alias("n_tokens")
    runs = runs.observe(observation, F.count("*").alias("runs"), total_tokens)
    runs.selectExpr("run", "end - n_tokens AS run_start", "n_tokens").write.parquet(
        f"{path}/runs"
    )
    return observation.get
