"""Parse and validate delivered CSV files that were read as numbered lines.

Spark's CSV reader assumes one column order for all files and silently repairs malformed quoting.
Here every file has its own header and every invalid line must be reported, so lines are split with
a regex and joined to their file's header metadata. No file has to fit into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.columns import (
    CIRCLE_MONTH,
    MEASURES,
    REQUIRED_SOURCE_COLUMNS,
    SOURCE_KEYS,
)
from rationcast.functions.months import period_start
from rationcast.operators.joins import skew_join
from rationcast.operators.latest import keep_latest
from rationcast.operators.panel import clean_values, normalize_keys, rejection_reason
from rationcast.operators.shapes import string_array_literal

LINE_KEY = ("file_name", "line_no")

_KNOWN_COLUMNS = (*SOURCE_KEYS, "dtname", *MEASURES)

# One RFC 4180 field: quoted with inner quotes doubled, or free of commas and quotes.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), F.transform(fields, unquote)
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each header's column positions and missing required columns (nulls if malformed)."""
    normalized_header = F.translate(F.lower("line_text"), " ", "_")
    headers = lines.filter(F.col("line_no") == 1).withColumn(
        "headings", split_fields(normalized_header)
    )
    header_cols = F.col("headings")

    def get_positions(col_names: Column) -> Column:
        return F.transform(
            col_names, lambda name: F.array_position(header_cols, name).cast("int") - 1
        )

    known_cols = string_array_literal(_KNOWN_COLUMNS)
    unknown_cols = F.array_except(header_cols, known_cols)
    missing_cols = F.array_except(
        string_array_literal(sorted(REQUIRED_SOURCE_COLUMNS)), header_cols
    )
    return headers.select(
        "file_name",
        F.size(header_cols).alias("width"),
        get_positions(known_cols).alias("positions"),
        F.map_from_arrays(unknown_cols, get_positions(unknown_cols)).alias(
            "other_positions"
        ),
        F.array_join(missing_cols, ",").alias("missing_columns"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into named string columns and validate it.

    ``is_data`` is false for headers and empty lines. ``reason`` says why a data line is rejected.
    Columns outside the panel schema are kept in the map ``other_columns``.
    """
    all_missing = ",".join(sorted(REQUIRED_SOURCE_COLUMNS))
    fields = F.col("fields")
    split_df = skew_join(
        lines, _parse_headers(lines), ["file_name"], "left"
    ).withColumns(
        {
            "fields": split_fields(F.col("line_text")),
            "missing_columns": F.coalesce("missing_columns", F.lit(all_missing)),
            "is_data": (F.col("line_no") != 1) & (F.col("line_text") != ""),
        }
    )
    parsed_df = split_df.selectExpr(
        "*",
        *(
            f"get(fields, positions[{n}]) AS {name}"
            for n, name in enumerate(_KNOWN_COLUMNS)
        ),
        "transform_values(other_positions, (name, n) -> get(fields, n)) AS other_columns",
    )
    reason = (
        F.when(F.col("missing_columns") != "", "refused_file")
        .when(fields.isNull(), "broken_quoting")
        .when(F.size(fields) != F.col("width"), "wrong_field_count")
        .otherwise(rejection_reason())
    )
    validated_df = parsed_df.withColumn("reason", F.when(F.col("is_data"), reason))
    return validated_df.drop("fields", "width", "positions", "other_positions")


def _is_accepted() -> Column:
    return F.col("is_data") & F.col("reason").isNull()


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines, cleaned like panel rows but not deduplicated."""
    accepted_df = parsed_df.filter(_is_accepted()).select(
        *LINE_KEY, *_KNOWN_COLUMNS, "other_columns"
    )
    return clean_values(normalize_keys(accepted_df))


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines, including the header of each rejected file."""
    is_rejected_header = (F.col("line_no") == 1) & (F.col("missing_columns") != "")
    reason = F.coalesce("reason", F.when(is_rejected_header, "refused_file"))
    return parsed_df.filter(reason.isNotNull()).select(
        *LINE_KEY, "line_text", reason.alias("reason")
    )


def build_file_manifest(parsed_df: DataFrame) -> DataFrame:
    """Summarize each file's line counts, missing required columns, circle count and date range."""
    is_accepted = _is_accepted()
    month = F.when(is_accepted, period_start("timeperiod"))
    manifest = parsed_df.groupBy("file_name", "missing_columns").agg(
        F.count_if("is_data").alias("data_lines"),
        F.count_if(is_accepted).alias("accepted_lines"),
        F.count("reason").alias("rejected_lines"),
        F.count_distinct(F.when(is_accepted, F.col("object_id"))).alias("circles"),
        F.min(month).alias("first_date"),
        F.max(month).alias("last_date"),
    )
    return manifest.select(
        "file_name",
        "data_lines",
        "accepted_lines",
        "rejected_lines",
        (F.col("missing_columns") != "").alias("refused"),
        "missing_columns",
        "circles",
        "first_date",
        "last_date",
    )


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Keep the last line of the latest file per circle-month. File names sort by delivery date."""
    return keep_latest(df, CIRCLE_MONTH, LINE_KEY)
