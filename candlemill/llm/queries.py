"""Queries that run each operator with its standard settings on the full tables in a data directory.

The results are intended for auditing, so text outputs are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.llm.chat import extract_loss_text, parse_turns
from candlemill.llm.decontamination import flag_contaminated
from candlemill.llm.embedding_dedup import find_near_duplicate_vectors
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from candlemill.llm.minhash import MinHashConfig, find_near_duplicates
from candlemill.llm.mixing import document_sizes, plan_mix, repeating_weights
from candlemill.llm.personal_data import STRICT_REGEXES, find_personal_data
from candlemill.llm.quality import score_quality, train_quality_model
from candlemill.llm.sharding import shuffle_into_shards

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).drop("spans")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHashConfig(threshold=0.85)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 16 shards balanced by row count."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and return per-document counts and digests."""
    # Import lazily: only this operator needs zstandard, so the other queries work without it.
    from candlemill.llm.suffix_dedup import remove_spans, repeated_spans

    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = remove_spans(docs, repeated_spans(docs))
    return cleaned.selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are contaminated with benchmark items."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and toxicity. The table has no URLs, so `source` and `lang` serve as host and path."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model, col("source"), col("lang"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 150% of the corpus, capped at two epochs per source."""
    sizes = document_sizes(read_corpus_table(spark, data_dir, "documents"))
    plan = plan_mix(sizes, repeating_weights(sizes, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines of ten or more characters that occur in an earlier document, and return counts and digests."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Compute digests of the turns and the loss text, both parsed from the output of `format_chats`."""
    parsed = chats.withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "trained": extract_loss_text(col("segments")),
        }
    )
    serialized_turns = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return parsed.selectExpr(
        "conv_id",
        "CAST(size(turns) AS BIGINT) AS n_turns",
        f"sha2({serialized_turns}, 256) AS turns_sha256",
        "CAST(length(trained) AS BIGINT) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "CAST(length(formatted) AS BIGINT) AS formatted_chars",
        "is_valid",
        "is_complete",
    )


def run_digests(doc_runs: DataFrame) -> DataFrame:
    """Return each document's longest run (the earliest on ties) and digests of the `find_periodic_runs` output."""
    longest_run = "array_min(transform(runs, run -> struct(-run.length AS shortness, run.start, run.period, run))).run"
    serialized_runs = r"array_join(transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\n')), '')"
    return doc_runs.selectExpr("*", f"{longest_run} AS longest").selectExpr(
        "doc_id",
        "CAST(size(runs) AS BIGINT) AS n_runs",
        "longest.*",
        "1000 * longest.length div longest.period AS exponent_milli",
        f"sha2({serialized_runs}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strict PII matches by kind, and list all of its spans as `kind:start:end`."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    scanned = find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).documents
    return scanned.selectExpr(
        "*", "filter(spans, span -> span.is_strict) AS strict"
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(strict, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in STRICT_REGEXES
        ),
        f"sha2({serialize_spans('strict')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )
