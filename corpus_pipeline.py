"""Pipeline that converts raw documents into a shuffled stream of token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data folder containing the ``labels`` and ``benchmark`` tables. Every stage
except the last preserves its input columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rationcast.llm import queries
from rationcast.llm.decontamination import drop_contaminated
from rationcast.llm.mixing import mix_sources
from rationcast.llm.simhash import drop_near_duplicates
from rationcast.llm.toxicity import drop_toxic, fit_toxicity
from rationcast.session import build_session
from rationcast.sources.workspace import release_staged, stage_and_release_intermediates


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours."""
    model = fit_toxicity(docs, queries.training_labels(spark, sf_dir))
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest id in each group."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source by the root of its size."""
    nested_df = docs.selectExpr("doc_id", "source", "text", "struct(*) AS document")
    return mix_sources(nested_df).select("document.*")


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write each document copy's token ids in mix order and return its position and checksum."""
    return queries.store_and_check_tokens(docs, order_by=None, path=store_path)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    The token store is written to ``store_path``, or by default to temporary storage that lasts
    until the application exits.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"store_path": store_path} if stage is write_token_ids else {}
        previous = docs
        docs = stage_and_release_intermediates(
            partial(stage, spark, docs, sf_dir, **options)
        )
        release_staged(previous)
    return docs


def main() -> None:
    """Build a token store from a data folder's documents and print its size."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("store", help="folder for the new token store")
    args = parser.parse_args()
    tokens_df = run(build_session("corpus-pipeline"), args.data, args.store)
    tokens_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
