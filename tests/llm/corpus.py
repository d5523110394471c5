"""Small test corpora. All text is synthetic."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = [
    "".join(parts)
    for parts in product("bdklmnprst", "aeiou", "lmnrs", ["", "a", "en", "ó"])
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    sampled_words = rng.choices(
        WORDS, [1 / (rank + 3) for rank in range(len(WORDS))], k=num_words
    )
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(word + rng.choice(separators) for word in sampled_words).strip()


# Null, empty, blank and very long texts; a duplicate row, id and text; and null ids.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_prose(4, 200_000)),
    (5, generate_prose(5, 40)),
    (5, generate_prose(5, 40)),
    (6, generate_prose(6, 40)),
    (6, generate_prose(7, 40)),
    (-7, generate_prose(6, 40)),
    (8, "x" * 70_000),
    (9, "Größe 中文\N{NO-BREAK SPACE}\N{SNOWMAN} \N{GRINNING FACE}\0 <|endoftext|>"),
    (None, generate_prose(10, 30)),
    (None, None),
]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns set to the literal ``mine``."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.select("*", *(F.lit("mine").alias(name) for name in extra_columns))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_null_safe(map(tuple, df.collect()))


def sort_null_safe(rows) -> list[tuple]:
    """Sort tuples that may contain nulls."""
    return sorted(rows, key=repr)
