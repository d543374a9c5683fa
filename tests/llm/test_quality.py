"""Tests for quality classifier accuracy on held-out labels and the effect of site priors on ambiguous documents."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from candlemill.llm.arrays import Texts
from candlemill.llm.quality import (
    score_quality,
    train_quality_model,
    parse_url_site,
    with_site_means,
)
from candlemill.llm.queries import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_duplicate_and_null_ids,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def test_predictions_match_held_out_labels(spark, sample_dir):
    # The largest sample is the only one with enough toxic examples in every language.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    scores = index_by_id(
        score_quality(docs, model, col("source"), col("lang")),
        "quality",
        "toxicity",
        "kept",
    )
    held_out = labels.filter("doc_id % 3 = 0").collect()
    assert (
        np.mean([(scores[row.doc_id][0] >= 0.5) == row.quality for row in held_out])
        >= 0.97
    )
    assert (
        np.mean([(scores[row.doc_id][1] > 0.5) == row.toxic for row in held_out])
        >= 0.97
    )
    assert (
        np.mean(
            [scores[row.doc_id][2] for row in held_out if row.quality and not row.toxic]
        )
        >= 0.98
    )


def test_model_learns_every_word_in_large_toxic_vocabulary(spark):
    # The "toxic" words are synthetic and differ from the harmless ones only in their characters.
    toxic, harmless = ([f"{letter}{n:04}madeup" for n in range(400)] for letter in "xy")
    texts = [
        f"{generate_text(n, 12)} {word}" for word in toxic + harmless for n in range(10)
    ]
    labels = spark.createDataFrame(
        [(n, 1, int(n < len(texts) / 2)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = train_quality_model(documents(spark, texts), labels)
    unseen = Texts.of(
        pa.array([f"{generate_text('unseen', 12)} {word}" for word in toxic + harmless])
    )
    log_odds = model.log_odds(unseen)[:, 1]
    assert ((log_odds[:400] > 0).sum(), (log_odds[400:] > 0).sum()) == (400, 0)


def test_site_prior_determines_score_of_ambiguous_text(spark):
    good = [generate_text(n, 60) for n in range(40)]
    spam = [f"BUY!! $$$ {n} " * 20 for n in range(40)]
    ambiguous = "So so, 12"
    texts = [*good, *spam, *[ambiguous] * 20, *EDGE_CASE_TEXTS]
    hosts = (
        ["good"] * 40
        + ["bad"] * 40
        + ["good", "bad", *(f"lone {n}" for n in range(18))]
        + [None] * len(EDGE_CASE_TEXTS)
    )
    quality_labels = [1] * 40 + [0] * 40 + [0, 1] * 10
    labels = spark.createDataFrame(
        [(n, quality, None) for n, quality in enumerate([*quality_labels, None])],
        LABELS_SCHEMA,
    )
    docs = with_duplicate_and_null_ids(documents(spark, texts, hosts))
    scored_df = score_quality(
        docs, train_quality_model(docs, labels), col("source"), col("lang")
    )
    scores = index_by_id(scored_df, "text_quality", "quality", "kept")
    assert len(scores) == len(texts)
    assert [scores[n][2] for n in range(80)] == [True] * 40 + [False] * 40
    assert scores[80][0] == scores[81][0] == pytest.approx(0.5, abs=0.05)
    assert scores[80][1] > 0.9 > 0.6 > scores[82][1] > 0.4 > 0.1 > scores[81][1]
    assert [scores[n] for n in range(100, 104)] == [(0, 0, False)] * 4


def test_training_deduplicates_documents_and_labels(spark):
    docs = documents(spark, [generate_text(n, 30) for n in range(8)])
    rows = [(n, int(n > 1), 0) for n in range(8)]
    duplicates = (
        docs.filter("doc_id = 0")
        .withColumn("copy", explode(sequence(lit(1), lit(500))))
        .drop("copy")
    )
    labels = spark.createDataFrame([*rows, *[(0, 1, None)] * 20], LABELS_SCHEMA)
    model = train_quality_model(docs.union(duplicates), labels, max_examples=8)
    assert model.prior_odds[0] == pytest.approx(np.log(2 / 6))


def test_sparse_hosts_shrink_to_global_mean_and_sparse_paths_to_host_mean(spark):
    sites = [
        (1, 0, 0.9, 200),
        (2, 0, 0.3, 200),
        (2, 1, 0.6, 200),
        (2, 2, 0.9, 1),
        (3, 0, 0.1, 1),
    ]
    rows = [
        (host, path, mean + 0.1 * (-1) ** n)
        for host, path, mean, count in sites
        for n in range(count)
    ]
    scored_df = with_site_means(
        spark.createDataFrame(rows, "host BIGINT, path BIGINT, chance DOUBLE")
    )
    means = {(row.host, row.path): row.site_mean for row in scored_df.collect()}
    assert means == pytest.approx(
        {(1, 0): 0.9, (2, 0): 0.3, (2, 1): 0.6, (2, 2): 0.45, (3, 0): 0.6}, abs=0.01
    )


def test_posteriors_match_per_document_reference(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels)
    table = docs.toArrow()
    low_quality_log_odds = model.log_odds(Texts.of(table["text"]))[:, 0]
    probs = 1 / (1 + np.exp(low_quality_log_odds))
    rng = np.random.default_rng(0)
    host, path = (
        rng.integers(count, size=len(table)) * (probs > 0.5) for count in (7, 3)
    )

    def estimate_prior_weight(group: np.ndarray, parent: np.ndarray) -> float:
        """Estimate the shrinkage weight by one-way ANOVA, with groups nested in their parents."""
        same_group = group[:, None] == group
        same_parent = parent[:, None] == parent
        group_mean = same_group @ probs / same_group.sum(axis=1)
        parent_mean = same_parent @ probs / same_parent.sum(axis=1)
        within_var = ((probs - group_mean) ** 2).sum() / (len(probs) - len(set(group)))
        excess_sum_sq = ((group_mean - parent_mean) ** 2).sum() - (
            len(set(group)) - len(set(parent))
        ) * within_var
        return max(
            within_var
            * (len(probs) - (same_group.sum(axis=1) / same_parent.sum(axis=1)).sum())
            / excess_sum_sq,
            1,
        )

    prior = probs.mean()
    for group, parent in ((host, 0 * host), (10 * host + path, host)):
        peer_mask = (group[:, None] == group) & ~np.eye(len(group), dtype=bool)
        weight = estimate_prior_weight(group, parent)
        prior = (peer_mask @ probs + weight * prior) / (peer_mask.sum(axis=1) + weight)
    prior = prior.clip(0.01, 0.99)
    odds = prior / (1 - prior) * np.exp(model.prior_odds[0] - low_quality_log_odds)

    docs_with_sites = spark.createDataFrame(
        table.append_column("host", [host]).append_column("path", [path])
    )
    scores = index_by_id(
        score_quality(docs_with_sites, model, col("host"), col("path")),
        "site_quality",
        "quality",
    )
    actual = np.array([scores[doc_id] for doc_id in table["doc_id"].to_pylist()])
    assert actual == pytest.approx(
        np.column_stack([prior, odds / (1 + odds)]), abs=1e-5
    )


def test_parses_host_and_path_from_url(spark):
    urls = spark.createDataFrame(
        [("https://Blog.example.org/en/12?x=1",), ("not a url",), (None,)], "url STRING"
    )
    assert urls.select(*parse_url_site(col("url"))).collect() == [
        ("blog.example.org", "en"),
        (None, None),
        (None, None),
    ]
