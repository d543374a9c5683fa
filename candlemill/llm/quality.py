"""Score document quality from the text and a site-level prior, using hierarchical empirical Bayes.

A text classifier produces a likelihood ratio for each document. This updates a prior estimated from
the other documents under the same path, shrunk towards the host mean, which is in turn shrunk towards
the corpus mean. The shrinkage strength at each level is estimated from its between-group variance, so
small sites fall back to the global prior and large sites get their own. The priors need only a grouped
aggregation over three sums, so skew adds no cost, even if one host has a third of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    lower,
    regexp_extract,
    try_parse_url,
    xxhash64,
)

from candlemill.functions.sql import exprs, literal
from candlemill.llm.arrays import Texts
from candlemill.llm.documents import TOKEN, select_texts
from candlemill.llm.text_classifier import Classifier, fit_classifier
from candlemill.operators.joins import join_totals
from candlemill.session import staged

DEFECT_LABELS = ["is_junk", "is_toxic"]
# Clamp the site prior so that strong evidence from the text can always override it.
PRIOR_RANGE = (0.01, 0.99)
# Bounds on the prior strength, as a pseudo-count of documents at the parent mean.
STRENGTH_RANGE = (1.0, 1e6)


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and first path segment for `score_quality`. Both are null for a malformed URL."""
    path = regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
    return lower(try_parse_url(url, lit("HOST"))), path


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> Classifier:
    """Train a classifier on up to `max_examples` documents that have `labels` (`doc_id`, `quality`, `toxic`; 0 or 1).

    Documents are sampled by a hash of their id and deduplicated, so repeated rows or labels yield one
    example. Null labels are treated as unknown, and conflicting labels resolve to the defect. A defect that
    lacks either positive or negative examples, as with empty inputs, is never predicted.
    """
    texts = select_texts(docs)
    doc_labels = labels.groupBy("doc_id").agg(
        *exprs("bool_or(quality = 0) AS is_junk", "bool_or(toxic != 0) AS is_toxic")
    )
    matched = doc_labels.filter("coalesce(is_junk, is_toxic) IS NOT NULL").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = (
        texts.join(broadcast(sampled), "doc_id")
        .groupBy(*sampled.columns)
        .agg(F.min("text").alias("text"))
    )
    return fit_classifier(staged(examples, "quality-examples"), DEFECT_LABELS)


def score_quality(
    docs: DataFrame, model: Classifier, host: Column, path: Column
) -> DataFrame:
    """Return `doc_id`, quality and toxicity probabilities, and a `kept` flag for each row of `docs`.

    `text_quality` uses only the text, `site_quality` only the site's other documents, and `quality`
    combines both. `toxicity` uses only the text. A document is `kept` if `quality` >= 0.5 and
    `toxicity` <= 0.5. Null or blank texts get quality 0 and are excluded from the site prior. A null
    host or path forms its own group. Texts are never truncated. Duplicate rows get identical scores,
    rows with a null id are dropped, and empty input returns an empty result.
    """
    site_docs = select_texts(
        docs, xxhash64(host).alias("host"), xxhash64(path).alias("path")
    )
    scored = staged(_score_texts(site_docs, model), "quality-evidence")
    scored = scored.selectExpr(
        "*", "IF(is_blank, NULL, 1 / (1 + exp(junk_odds))) AS chance"
    )
    site_prior = expr(
        f"least(greatest(site_mean, {PRIOR_RANGE[0]}D), {PRIOR_RANGE[1]}D)"
    )
    posterior_log_odds = f"ln(site_quality / (1 - site_quality)) - (junk_odds - {model.prior_odds[0]:.9f}D)"
    with_priors = with_site_means(scored).withColumn("site_quality", site_prior)
    return with_priors.selectExpr(
        "doc_id",
        "round(coalesce(chance, 0), 6) AS text_quality",
        "round(site_quality, 6) AS site_quality",
        f"round(IF(is_blank, 0, 1 / (1 + exp(-({posterior_log_odds})))), 6) AS quality",
        "round(IF(is_blank, 0, 1 / (1 + exp(-toxic_odds))), 6) AS toxicity",
    ).withColumn("kept", expr("quality >= 0.5 AND toxicity <= 0.5"))


def with_site_means(scored: DataFrame) -> DataFrame:
    """Add `site_mean`, the leave-one-out posterior mean of `chance` for each row's `host` and `path`."""
    aggregates = exprs(
        "count(chance) AS n", "sum(chance) AS total", "sum(chance * chance) AS squares"
    )
    paths = staged(
        scored.groupBy("host", "path").agg(*aggregates).fillna(0, ["total", "squares"]),
        "quality-paths",
    )
    hosts = paths.groupBy("host").agg(
        *exprs("sum(n) AS n", "sum(total) AS total", "sum(squares) AS squares")
    )
    global_mean = hosts.selectExpr(
        "coalesce(try_divide(sum(total), sum(n)), 0.5D)"
    ).first()[0]
    host_strength = _estimate_prior_strength(hosts, lit(True))
    path_strength = _estimate_prior_strength(paths, col("host"))

    def shrunk_mean_sql(prefix: str, strength: float, parent_mean: str) -> str:
        total = f"{prefix}total - coalesce(chance, 0)"
        n = f"{prefix}n - nvl2(chance, 1, 0)"
        return f"({total} + {strength}D * {parent_mean}) / ({n} + {strength}D)"

    site_stats = join_totals(
        paths, hosts.selectExpr("host", "n AS host_n", "total AS host_total"), ["host"]
    )
    site_mean = shrunk_mean_sql(
        "", path_strength, shrunk_mean_sql("host_", host_strength, f"{global_mean}D")
    )
    return scored.join(site_stats, ["host", "path"]).selectExpr(
        *scored.columns, f"{site_mean} AS site_mean"
    )


def _estimate_prior_strength(group_stats: DataFrame, parent_key: Column) -> float:
    """Estimate the ratio of within-group to between-group variance among sibling groups, by the method of moments."""
    by_parent = group_stats.filter("n > 0").groupBy(parent_key)
    parent_stats = by_parent.agg(
        *exprs(
            "sum(squares - total * total / n) AS within",
            "sum(n - 1) AS within_freedom",
            "sum(total * total / n) - pow(sum(total), 2) / sum(n) AS between",
            "count(*) - 1 AS between_freedom",
            "sum(n) - sum(pow(n, 2)) / sum(n) AS exposure",
        )
    )
    moments = parent_stats.select(
        *(F.sum(name).alias(name) for name in parent_stats.columns[1:])
    ).first()
    min_strength, max_strength = STRENGTH_RANGE
    if not moments.within_freedom or not moments.between_freedom:
        return max_strength
    within_var = moments.within / moments.within_freedom
    between_var = (
        moments.between - moments.between_freedom * within_var
    ) / moments.exposure
    return (
        min(max(within_var / between_var, min_strength), max_strength)
        if between_var > 0
        else max_strength
    )


def _score_texts(site_docs: DataFrame, model: Classifier) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            junk, toxic = model.log_odds(Texts.of(batch["text"])).T
            yield batch.drop_columns("text").append_column(
                "junk_odds", junk
            ).append_column("toxic_odds", toxic)

    flagged = site_docs.selectExpr("*", f"NOT text RLIKE {literal(TOKEN)} AS is_blank")
    schema = "doc_id BIGINT, host BIGINT, path BIGINT, is_blank BOOLEAN, junk_odds DOUBLE, toxic_odds DOUBLE"
    return flagged.mapInArrow(score_batches, schema)
