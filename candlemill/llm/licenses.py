"""Detect license names and notices in documents using n-gram matching and diagonal voting.

Each document's word n-grams are hashed and joined to a positional index of the templates. Each
match votes for a diagonal: its document position minus its template offset. A verbatim copy puts
all its votes on one diagonal, while an inserted or deleted word shifts later votes to a nearby
one, so nearby diagonals are merged into bands. Matches include their words, so spans are verified
without rereading or shuffling the document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from candlemill.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    exprs,
    evaluate_once,
    over,
)
from candlemill.llm.documents import ascii_lower, extract_matches, select_texts
from candlemill.llm.license_templates import TEMPLATES, Template
from candlemill.session import staged

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3

_CANDIDATE = ("doc_id", "template")
_SPAN = (*_CANDIDATE, "band")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    max_shift: int = 8,
) -> DataFrame:
    """Return one row per `doc_id` with `n_words`, the detected `labels`, the best `score` and the verified `spans`.

    A span (`first_word`, `last_word`, `label`, `score`) uses zero-based word positions. Its score is the
    number of template words matched in order, divided by the greater of the template and span lengths.
    `max_shift` is the maximum number of words that one edit may insert or delete. When several notices match
    the same region, only the top-scoring ones are kept, so similarly worded licenses are not also reported.

    `n_base`, `first_word`, `last_word` and `base_labels` cover exact templates only: the match count,
    the minimum and maximum start position, and the labels. Labels are deduplicated, sorted and
    comma-separated. If nothing matches, as with null or empty text, labels are empty, start positions are
    null and the score is 0. Text is never truncated. Duplicate rows count once, rows with a null id are
    dropped, and empty input gives an empty result.
    """
    matches = staged(_find_ngram_matches(select_texts(docs), templates), "license-hits")
    spans = _verify_spans(
        _group_diagonals_into_bands(matches.filter("template IS NOT NULL"), max_shift),
        min_score,
    )
    word_counts = matches.filter("position = 0").select("doc_id", "n_words")

    def aggregate_labels(condition: str) -> str:
        return f"array_join(sort_array(collect_set(label) FILTER (WHERE {condition})), ',')"

    span_struct = "struct(start AS first_word, stop - 1 AS last_word, label, score)"
    aggs = exprs(
        "CAST(max(n_words) AS BIGINT) AS n_words",
        "count_if(exact) AS n_base",
        "min(start) FILTER (WHERE exact) AS first_word",
        "max(start) FILTER (WHERE exact) AS last_word",
        f"{aggregate_labels('exact')} AS base_labels",
        f"{aggregate_labels('true')} AS labels",
        "coalesce(max(score), 0D) AS score",
        f"sort_array(collect_list({span_struct}) FILTER (WHERE label IS NOT NULL)) AS spans",
    )
    return (
        word_counts.unionByName(spans, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*aggs)
    )


def _build_template_ngrams(templates: Sequence[Template]) -> list[dict]:
    """Return the n-grams of every template. A template shorter than `NGRAM_SIZE` yields a single, shorter n-gram."""
    ngrams = []
    for index, (label, text, exact) in enumerate(templates):
        words = re.findall(WORD, text.encode().lower().decode())
        width = min(NGRAM_SIZE, len(words))
        metadata = {
            "template": index,
            "label": label,
            "exact": exact,
            "template_words": len(words),
            "width": width,
        }
        for offset in range(len(words) - width + 1 if words else 0):
            ngrams.append(
                {
                    **metadata,
                    "offset": offset,
                    "expected": words[offset : offset + width],
                }
            )
    if not ngrams:
        raise ValueError("at least one template must hold a word")
    return ngrams


def _hash_ngram(words: str, start: str, width: str, widths: Sequence[int]) -> str:
    def build_hash_expr(n: int) -> str:
        return f"xxhash64({', '.join(f'get({words}, {start} + {i})' for i in range(n))}, {n})"

    return f"CASE {width} {' '.join(f'WHEN {n} THEN {build_hash_expr(n)}' for n in widths)} END"


def _build_template_index(
    spark: SparkSession, ngrams: list[dict], widths: Sequence[int]
) -> DataFrame:
    """Build the template n-gram lookup table. It does not grow with the corpus, so it is safe to broadcast."""
    index = spark.createDataFrame(pa.Table.from_pylist(ngrams))
    return broadcast(
        index.selectExpr(
            "*", f"{_hash_ngram('expected', '0', 'width', widths)} AS hash"
        )
    )


def _find_ngram_matches(texts: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return the document n-grams whose hash is in the template index, with their words in `found`.

    Position 0 is always kept, so that every document has a row with `n_words`.
    """
    ngrams = _build_template_ngrams(templates)
    widths = sorted({ngram["width"] for ngram in ngrams})
    doc_ngrams = (
        texts.selectExpr(
            "doc_id",
            f"{evaluate_once(extract_matches(ascii_lower('text'), WORD))} AS words",
        )
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position"
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, widths))})) AS k")
        .selectExpr("*", f"{_hash_ngram('words', 'position', 'k', widths)} AS hash")
    )
    joined = doc_ngrams.join(
        _build_template_index(texts.sparkSession, ngrams, widths), "hash", "left"
    )
    return joined.filter("template IS NOT NULL OR position = 0").selectExpr(
        "doc_id",
        "size(words) AS n_words",
        "position",
        "slice(words, position + 1, k) AS found",
        *ngrams[0],
    )


def _group_diagonals_into_bands(matches: DataFrame, max_shift: int) -> DataFrame:
    """Collect the `votes` for each diagonal and assign nearby diagonals to the same `band`.

    Diagonals are never merged for exact templates, or when they are more than half the template length apart.
    """
    diagonals = (
        matches.repartition("doc_id")
        .groupBy(
            *_CANDIDATE,
            "label",
            "exact",
            "template_words",
            "width",
            expr("position - offset AS diagonal"),
        )
        .agg(
            expr(
                "collect_set(struct(position, offset, found = expected AS is_genuine)) AS votes"
            )
        )
    )
    max_gap = f"IF(exact, 0, least({max_shift}, template_words div 2))"
    prev_diagonal = f"lag(diagonal) {over(_CANDIDATE, 'diagonal')}"
    with_band_starts = diagonals.selectExpr(
        "*", f"IF(diagonal - {prev_diagonal} <= {max_gap}, NULL, diagonal) AS opens"
    )
    return with_band_starts.selectExpr(
        "*", f"max(opens) {over(_CANDIDATE, 'diagonal', CUMULATIVE_FRAME)} AS band"
    )


def _verify_spans(bands: DataFrame, min_score: float) -> DataFrame:
    """Score each band by the words that match in both document and template order, and return the qualifying spans."""
    votes = bands.selectExpr(
        *_SPAN, "label", "exact", "template_words", "width", "inline(votes)"
    ).filter("is_genuine")
    preceding = over(_SPAN, "position, offset", PRECEDING_FRAME)
    new_words = f"least(width, position - max(position) {preceding}, offset - max(offset) {preceding})"
    spans = (
        votes.selectExpr("*", f"greatest({new_words}, 0) AS gained")
        .groupBy(*_SPAN, "label", "exact", "template_words")
        .agg(
            *exprs(
                "CAST(min(position) AS BIGINT) AS start",
                "max(position + width) AS stop",
                "sum(gained) AS held",
            )
        )
    )
    # Short license names must match in full, because one missing word changes their meaning.
    is_name = f"exact OR template_words <= {2 * NGRAM_SIZE} AS is_name"
    scored = spans.selectExpr(
        "*", "held / greatest(template_words, stop - start) AS score", is_name
    )
    return _resolve_overlapping_spans(
        scored.filter(f"score >= IF(is_name, 1, {min_score})")
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all license names, and the top-scoring notices in each overlapping group.

    Two notices count as overlapping if the midpoint of the later one falls inside the earlier one.
    """
    keys = ["doc_id", "is_name"]
    order = "start, stop, template"
    overlaps_earlier = (
        f"(start + stop) / 2 < max(stop) {over(keys, order, PRECEDING_FRAME)}"
    )
    with_best_score = (
        spans.selectExpr("*", f"IF({overlaps_earlier}, NULL, start) AS opens")
        .selectExpr("*", f"max(opens) {over(keys, order, CUMULATIVE_FRAME)} AS stretch")
        .selectExpr("*", f"max(score) {over([*keys, 'stretch'], 'score DESC')} AS best")
    )
    return with_best_score.filter("is_name OR score = best").select(
        "doc_id", "label", "exact", "start", "stop", "score"
    )
