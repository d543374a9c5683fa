"""Tests that shards have exact sizes and that the shuffle is uniform and deterministic."""

from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from candlemill.llm.sharding import (
    MIN_PARTITIONS,
    assign_senders,
    sample_without_replacement,
    sample_matrix_rows,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_duplicate_and_null_ids


def test_each_row_gets_a_unique_slot_in_balanced_shards(spark, tmp_path):
    docs = with_duplicate_and_null_ids(
        documents(spark, [*EDGE_CASE_TEXTS, *["copy"] * 1000])
    )
    write_shards(
        shuffle_into_shards(docs.withColumn("slot", docs["lang"]), 7),
        str(tmp_path / "shards"),
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, docs.collect()))
    positions = [(row.shard, row.slot) for row in rows]
    assert sorted(positions) == sorted((i % 7, i // 7) for i in range(len(rows)))

    rerun_rows = shuffle_into_shards(docs.repartition(5), 7).collect()
    assert {(row.doc_id, row.shard, row.slot) for row in rerun_rows} == {
        (row.doc_id, row.shard, row.slot) for row in rows
    }
    assignments = np.array(
        [(row.doc_id, row.shard, row.slot) for row in rows if row.doc_id is not None]
    )
    assert np.abs(np.corrcoef(assignments.T)[0, 1:]).max() < 0.1

    reseeded = {
        (row.doc_id, row.shard)
        for row in shuffle_into_shards(docs, 7, seed=1).collect()
    }
    assert np.mean(
        [(row.doc_id, row.shard) in reseeded for row in rows]
    ) == pytest.approx(1 / 7, abs=0.04)


def test_null_keys_and_duplicate_rows_do_not_skew_partitions(spark):
    docs = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id",
        "IF(id % 3 = 1, 'copy', string(id)) AS text",
        "map('made', 'up') AS `odd.``name`",
    )
    assigned_df, sender_sizes = assign_senders(docs, ["doc_id"], 60)
    assert Counter(row.sender for row in assigned_df.collect()) == dict(
        enumerate(sender_sizes)
    )
    assert sender_sizes.max() < 1.5 * sender_sizes.mean()

    def collect_assignments(df):
        return {
            (row.shard, row.slot): (row.doc_id, row.text)
            for row in shuffle_into_shards(df, 4).collect()
        }

    assignments = collect_assignments(docs)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(4) for slot in range(1500)
    ]
    assert Counter(assignments.values()) == Counter(
        (row.doc_id, row.text) for row in docs.collect()
    )
    assert collect_assignments(docs.repartition(5)) == assignments


def test_shuffle_matches_reference_using_same_transfer_matrix(spark):
    num_shards, seed, rows_per_receiver = 4, 5, 3

    def spark_hash(*fields: np.generic) -> int:
        value = 42
        for field in fields:
            value = xxh64_intdigest(field.tobytes(), value)
        return (value + 2**63) % 2**64 - 2**63

    def permute(records: list[tuple], salt: bytes) -> list[tuple]:
        return sorted(
            records,
            key=lambda record: spark_hash(np.int64(seed), np.bytes_(salt), *record[:2]),
        )

    sender_partitions = [[] for _ in range(MIN_PARTITIONS)]
    receiver_partitions = [[] for _ in range(MIN_PARTITIONS)]
    for doc_id in range(rows_per_receiver * MIN_PARTITIONS):
        sender = spark_hash(np.int64(doc_id)) % MIN_PARTITIONS
        sender_partitions[sender].append(
            (np.int64(sender), np.int32(len(sender_partitions[sender]) + 1), doc_id)
        )
    sender_sizes = np.array([len(partition) for partition in sender_partitions])
    receiver_sizes = np.full(MIN_PARTITIONS, rows_per_receiver)
    for partition, counts in zip(
        sender_partitions,
        sample_matrix_rows(sender_sizes, receiver_sizes, seed, range(MIN_PARTITIONS)),
        strict=True,
    ):
        for record, receiver in zip(
            permute(partition, b"sender"),
            np.repeat(np.arange(MIN_PARTITIONS), counts),
            strict=True,
        ):
            receiver_partitions[receiver].append(record)

    result = shuffle_into_shards(
        spark.range(sender_sizes.sum()).toDF("doc_id"), num_shards, seed
    ).collect()
    actual_ids = [
        row.doc_id for row in sorted(result, key=lambda row: (row.shard, row.slot))
    ]
    assert actual_ids == [
        doc_id
        for records in receiver_partitions
        for *_, doc_id in permute(records, b"receiver")
    ]


def test_sampled_matrix_has_exact_margins_and_is_consistent_across_tasks():
    row_sums = np.array([5, 0, 40, 7, 8])
    col_sums = np.array([20, 21, 19, 0])
    matrix = np.stack(list(sample_matrix_rows(row_sums, col_sums, 3, range(5))))
    assert (matrix.sum(axis=1) == row_sums).all() and (
        matrix.sum(axis=0) == col_sums
    ).all()
    assert (
        np.stack(list(sample_matrix_rows(row_sums, col_sums, 3, range(2, 4))))
        == matrix[2:4]
    ).all()


@pytest.mark.parametrize("scale", [1, 10**10])
def test_samples_are_hypergeometric_for_any_population_size(scale):
    rng = np.random.default_rng(0)
    samples = np.array(
        [
            sample_without_replacement(rng, np.array([3, 7]) * scale, 4 * scale)[0]
            for _ in range(3000)
        ]
    )
    variance = 4 * scale * 0.3 * 0.7 * 6 * scale / (10 * scale - 1)
    assert samples.mean() == pytest.approx(1.2 * scale, abs=0.08 * variance**0.5)
    assert samples.var() == pytest.approx(variance, rel=0.1)
