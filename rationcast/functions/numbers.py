"""Parse numbers from dirty columns and round them to whole kits.

The parsers are applied to dozens of columns at a time, so each is a single SQL expression. With
``Column`` calls, the round trips to the JVM would take longer than a small job itself.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rationcast.settings import PEOPLE_PER_KIT

# Plain or scientific decimals. A cast alone would also accept Java's "1d", "12f" and "0x1p3".
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL = rf"\A\p{{IsWhite_Space}}*+({_DECIMAL})\p{{IsWhite_Space}}*+\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it may contain dots or other punctuation."""
    return "`" + name.replace("`", "``") + "`"


def finite_number(
    name: str, *, is_text: bool = False, default: float | None = None
) -> Column:
    """Cast the column to double, using ``default`` for null, NaN, infinite or malformed values."""
    column = quoted(name)
    default_sql = "NULL" if default is None else f"{default!r}D"

    def finite_or_default(value: str) -> str:
        # Spark orders NaN above infinity, so this one comparison rules out both.
        return f"IF(abs({value}) < double('Infinity'), {value}, {default_sql})"

    if not is_text:
        return F.expr(finite_or_default(f"double({column})"))
    # Fast path: nearly all manually entered values are "0". The lambda avoids reparsing the rest.
    parsed = f"try_cast(regexp_extract({column}, r'{_PADDED_DECIMAL}') AS DOUBLE)"
    return F.expr(
        f"IF({column} = '0', 0D, transform(array({parsed}), x -> {finite_or_default('x')})[0])"
    )


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value <= 0, 0).otherwise(value)


def round_to_kits(value: Column) -> Column:
    """Convert a fractional amount to a non-negative kit count, rounding half to even."""
    return F.rint(clip_at_zero(value)).cast("long")


def kits_for_population(population: Column) -> Column:
    """Return the number of kits needed for a population, rounded up."""
    return F.ceil(population / PEOPLE_PER_KIT)


def total(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
