"""End-to-end tests for the corpus queries and pipeline on full data directories."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from candlemill.llm import queries, queries_sql
from candlemill.session import staged
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_duplicate_and_null_ids


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in (
        "documents.parquet",
        "labels.parquet",
        "benchmark.parquet",
        "embeddings.parquet",
    ):
        pq.write_table(
            pq.read_schema(Path(sample_dir) / name).empty_table(), data_dir / name
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query, definition",
    [
        (queries.license_scan, queries_sql.LICENSE_NAME_POSITIONS),
        (queries.minhash_dedup, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.line_dedup, queries_sql.DEDUPLICATED_LINES),
    ],
    ids=["licenses", "near duplicates", "lines"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, definition):
    expected = run_sql(definition, sample_dir)
    assert_same_rows(query(spark, sample_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [
        *(
            queries.license_scan,
            queries.minhash_dedup,
            queries.shard_manifest,
            queries.passage_dedup,
        ),
        *(
            queries.benchmark_leaks,
            queries.embedding_dedup,
            queries.source_mix,
            queries.document_quality,
        ),
        *(queries.line_dedup, queries.personal_data, corpus_pipeline.run),
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, sample_dir, name, stage):
    docs, labels, benchmark = (
        queries.read_corpus_table(spark, sample_dir, table)
        for table in ("documents", "labels", "benchmark")
    )
    good_doc = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND toxic = 0 AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
    )
    edge_case_df = with_duplicate_and_null_ids(
        with_duplicate_and_null_ids(
            documents(spark, [good_doc.text, *EDGE_CASE_TEXTS, benchmark.first().text])
        )
    )
    result = stage(spark, edge_case_df, sample_dir)
    assert result.columns == edge_case_df.columns + ["shard", "slot"] * (
        name == "sharding"
    )

    input_counts, output_counts = (
        Counter(row[: len(edge_case_df.columns)] for row in df.collect())
        for df in (edge_case_df, result)
    )
    rows_with_id = {
        row: count for row, count in input_counts.items() if row[0] is not None
    }
    (duplicated_row,) = (row for row in rows_with_id if row[0] == 0)
    non_blank_rows = {row for row in rows_with_id if (row[1] or "").strip()}
    assert {
        "quality": output_counts[duplicated_row] == 4
        and set(output_counts) <= non_blank_rows,
        "near_dedup": output_counts == dict.fromkeys(rows_with_id, 1),
        "decontamination": output_counts
        == {
            row: count
            for row, count in rows_with_id.items()
            if row[0] <= len(EDGE_CASE_TEXTS)
        },
        "mixing": set(output_counts) == non_blank_rows
        and set(output_counts.values()) <= {1, 2},
        "sharding": output_counts == input_counts,
    }[name]


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    edge_case_df = with_duplicate_and_null_ids(documents(spark, EDGE_CASE_TEXTS[::-1]))
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    docs = docs.unionByName(
        edge_case_df.withColumn("doc_id", -1 - edge_case_df["doc_id"]),
        allowMissingColumns=True,
    )
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = staged(stage(spark, docs, sample_dir), name)
        outputs[name] = sorted(docs.select("doc_id", "text").collect())

    labels = queries.read_corpus_table(spark, sample_dir, "labels").collect()
    misclassified = [
        row
        for row in labels
        if (row.doc_id in dict(outputs["quality"]))
        != (row.quality == 1 and row.toxic == 0)
    ]
    assert len(misclassified) <= 0.02 * len(labels)
    assert (
        set(outputs["decontamination"])
        < set(outputs["near_dedup"])
        < set(outputs["quality"])
    )
    assert len({text for _, text in outputs["near_dedup"]}) == len(
        outputs["near_dedup"]
    )
    benchmark_texts = [
        row.text
        for row in queries.read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    uncontaminated = [
        row
        for row in outputs["near_dedup"]
        if not any(item in row.text for item in benchmark_texts)
    ]
    assert outputs["decontamination"] == uncontaminated
    assert set(outputs["mixing"]) < set(outputs["decontamination"])
    word_counts = {
        name: sum(len(text.split()) for _, text in rows)
        for name, rows in outputs.items()
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["decontamination"], rel=0.03
    )
    assert outputs["sharding"] == outputs["mixing"]
