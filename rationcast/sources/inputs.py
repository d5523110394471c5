"""Readers for input tables and CSV source files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from rationcast.columns import (
    OPTIONAL_COLUMNS,
    REQUIRED_SOURCE_COLUMNS,
    find_missing_columns,
    require_columns,
)
from rationcast.operators.ordering import with_row_number
from rationcast.sources import files, schemas
from rationcast.sources.keyed_table import open_table
from rationcast.sources.outputs import (
    CSV_OPTIONS,
    current_version,
    empty_table,
    has_line_breaks,
    resolve_version,
    read_parquet,
)

# Codegen fuses a table's casts into one method; many more than this make it too large for the JIT.
_MAX_FUSED_CASTS = 24


class MissingInputError(FileNotFoundError):
    """Raised when a job's input path does not exist."""


def _require_input_path(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise MissingInputError(f"The input {path} does not exist")
    return path


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    path = table_path(data_dir, name)
    schema = schemas.INPUT_TABLES[name]
    is_flood_records = schema == schemas.FLOOD_RECORDS
    return (
        read_records(spark, path)
        if is_flood_records
        else read_input(spark, path, schema)
    )


def validate_and_extend_schema(
    spark: SparkSession, path: str, schema: StructType
) -> StructType:
    """Return the declared schema with any extra columns of the Parquet table appended.

    Raises an error listing all missing required columns. Spark would otherwise read them as
    nulls, which cleaning would then fill with zeros.
    """
    stored_df = spark.read.parquet(_require_input_path(spark, path))
    required_cols = [name for name in schema.names if name not in OPTIONAL_COLUMNS]
    require_columns(
        stored_df.toDF(*map(str.lower, stored_df.columns)), required_cols, path
    )
    known_cols = set(schema.names)
    return StructType(
        [*schema, *(f for f in stored_df.schema if f.name.lower() not in known_cols)]
    )


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema, or CSV with a header if the path ends in ``.csv``."""
    if not _is_csv(path):
        validate_and_extend_schema(spark, path, schema)
        return spark.read.schema(schema).parquet(path)
    df = _read_typed_csv(spark, path, schema)
    require_columns(df, schema.names, path)
    return df.select(*schema.names)


def read_headered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header as string columns with lowercase, underscored names.

    Large files are split across tasks unless a field contains a line break.
    """
    version = resolve_version(spark, _require_input_path(spark, path))
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=has_line_breaks(spark, version)
    )
    df = reader.csv(version.path, enforceSchema=False)
    return df.toDF(*(name.lower().replace(" ", "_") for name in df.columns))


def _read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df, casts = read_headered_csv(spark, path), {}
    for i, field in enumerate((f for f in schema if f.name in df.columns), 1):
        col, dtype = df[field.name], field.dataType
        casts[field.name] = (
            col.cast(dtype)
            if i % _MAX_FUSED_CASTS
            else _cast_without_codegen_fusion(col, dtype)
        )
    return df.withColumns(casts)


def _cast_without_codegen_fusion(col: Column, dtype: DataType) -> Column:
    """Cast inside a lambda so that Spark splits the projection's code into short methods."""
    return F.transform(F.array(col), lambda value: value.cast(dtype))[0]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly records from a Parquet table, a stored panel or a CSV export.

    Extra numeric or string columns in a table or export are preserved. If an export has no version
    columns and duplicates a circle-month, the last such line in the newest file takes precedence.
    """
    if not _is_csv(path):
        if current_version(spark, path):
            return open_table(spark, path).read().select(*schemas.FLOOD_RECORDS.names)
        schema = validate_and_extend_schema(spark, path, schemas.FLOOD_RECORDS)
        known_cols = set(schemas.FLOOD_RECORDS.names)
        allowed_types = (NumericType, StringType, BooleanType)
        fields = [
            f
            for f in schema
            if f.name in known_cols or isinstance(f.dataType, allowed_types)
        ]
        return spark.read.schema(StructType(fields)).parquet(path)
    df = _read_typed_csv(spark, path, schemas.RECORD_VERSION)
    require_columns(df, REQUIRED_SOURCE_COLUMNS, path)
    # A file split has fewer lines than bytes, so this increases monotonically within a file.
    position = (
        F.col("_metadata.file_block_start") + F.monotonically_increasing_id() % 2**33
    )
    defaults = {
        "record_id": position * 2**20
        + F.pmod(F.xxhash64(F.to_json(F.struct("*"))), 2**20),
        "received_at": F.col("_metadata.file_modification_time").cast(
            schemas.TIMESTAMP
        ),
    }
    missing_cols = find_missing_columns(df, schemas.FLOOD_RECORDS.names)
    null_string = F.lit(None).cast("string")
    return df.select(
        "*", *(defaults.get(name, null_string).alias(name) for name in missing_cols)
    )


def read_stage_table(
    spark: SparkSession, path: str, schema: StructType, *, optional: bool = False
) -> DataFrame:
    """Read a published stage table, or an external CSV if the path ends in ``.csv``.

    Missing columns are not added, so the calling job can report them.
    """
    version = resolve_version(spark, path, optional=optional)
    if version is None:
        return empty_table(spark, schema)
    if _is_csv(path):
        df = _read_typed_csv(spark, path, schema)
        for name, metadata in version.note.get("metadata", {}).items():
            df = df.withMetadata(name, metadata)
        return df
    return (
        open_table(spark, path).read()
        if "key" in version.note
        else read_parquet(spark, path)
    )


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered files as numbered lines from a ``.parquet`` table or a folder of CSVs."""
    if path.rstrip("/").endswith(".parquet"):
        return read_input(spark, path, schemas.DELIVERY_LINES)
    lines_df = spark.read.text(
        _require_input_path(spark, path), pathGlobFilter="*.csv"
    ).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    # Spark splits large files into blocks and preserves line order within each block.
    numbered_df = with_row_number(
        lines_df, ["block", "read_order"], within=["file_name"]
    )
    return numbered_df.select(
        "file_name", F.col("place").cast("int").alias("line_no"), "line_text"
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file under the path is added, removed or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(reader.load(_require_input_path(spark, path)).agg(digest).first()[0])
