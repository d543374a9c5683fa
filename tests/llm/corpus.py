"""Synthetic test documents, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "size",
    "line",
    "words",
    "kept",
    "node",
    "start",
    "row",
    "host",
    "rank",
    "odd.`name",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "one",
    "İ K É ß 😀 x\r\n",
    "\x00",
    "very long " * 30_000,
]


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 10)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def documents(
    spark: SparkSession, texts: Sequence[str | None], sources: Sequence[str | None] = ()
) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
        **{
            name: pa.array(["extra"] * len(texts), pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3, "doc_id")


def with_duplicate_and_null_ids(docs_df: DataFrame) -> DataFrame:
    """Append an exact duplicate and a null-ID copy of each of the first three documents."""
    head_df = docs_df.filter("doc_id < 3")
    return docs_df.union(head_df).union(
        head_df.withColumn("doc_id", head_df["lang"].cast("bigint"))
    )


def index_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the first column of `df`. Rows with the same ID must have equal values."""
    values_by_id = {}
    for key, *values in df.select(df.columns[0], *columns).collect():
        value = values[0] if len(values) == 1 else tuple(values)
        assert values_by_id.setdefault(key, value) == value
    return values_by_id


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
