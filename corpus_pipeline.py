"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. Its result is materialized in the shared directory and read back.

Every stage processes texts of any length without truncation, passes extra columns through regardless
of their names, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.llm.decontamination import flag_contaminated
from candlemill.llm.documents import filter_by_ids
from candlemill.llm.minhash import find_near_duplicates
from candlemill.llm.mixing import (
    document_sizes,
    apply_mix_plan,
    plan_mix,
    repeating_weights,
)
from candlemill.llm.quality import score_quality, train_quality_model
from candlemill.llm.queries import SHARDS, SOURCE_WEIGHTS, read_corpus_table
from candlemill.llm.sharding import shuffle_into_shards, write_shards
from candlemill.session import build_session, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and blank documents, and rows with a null ID.

    The quality model is trained on the tables in `sf_dir`. Null text is treated as blank, a null source or
    language forms its own group, and duplicate rows are kept or dropped together.
    """
    model = train_quality_model(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return filter_by_ids(
        docs, score_quality(docs, model, col("source"), col("lang")).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a similarity threshold of 0.8 over five-word shingles, keeping the smallest ID per cluster.

    Duplicate rows are collapsed to one. Documents with null or blank text match nothing and are kept.
    Rows with a null ID are dropped.
    """
    return filter_by_ids(
        docs, find_near_duplicates(docs).filter("kept")
    ).dropDuplicates(["doc_id"])


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, and rows with a null ID.

    Null or empty text is treated as uncontaminated, and duplicate rows are kept or dropped together.
    """
    flags = flag_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return filter_by_ids(docs, flags.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero, one or two times.

    Duplicate rows count as one document, and a null source forms its own group. Rows with no words or a
    null ID are dropped.
    """
    sizes = document_sizes(docs)
    return apply_mix_plan(
        docs, plan_mix(sizes, repeating_weights(sizes, SOURCE_WEIGHTS))
    )


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a position (`slot`) within it, overwriting any columns with those names.

    Duplicate rows and rows containing nulls, including a null ID, are treated like any other row.
    """
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the `documents` table in `sf_dir`. Empty input produces empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into shuffled training shards."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
