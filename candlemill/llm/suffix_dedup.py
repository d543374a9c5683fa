"""Deduplicate exact substrings across documents using suffix arrays.

Suffixes only match if they share a long prefix, so no global sort is needed. Spark partitions the
suffixes into buckets so that equal prefixes are co-located (`suffix_pieces`). Each bucket is sorted
with the difference-cover algorithm (`difference_cover`), adjacent prefixes are compared, and each
duplicate is kept only in the document with the lowest ID. Matches compare bytes, never just hashes.

The same step runs as a map-side combine before each shuffle, so a task emits a passage for only one
document, however many contain it. If the bucket count exceeds the fan-out limit, the shuffle takes several hops.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from candlemill.functions.sql import exprs, evaluate_once
from candlemill.llm.arrays import (
    Texts,
    changes,
    mix,
    batch_slices,
    concat_ranges,
    runs,
    start_offsets,
)
from candlemill.llm.difference_cover import prefix_changes, build_suffix_array
from candlemill.llm.documents import gaps, join_by_id, select_texts
from candlemill.llm.suffix_pieces import TextSplitter, Pieces
from candlemill.session import get_shuffle_partitions, staged

_SEGMENT_BYTES = 2**20
_CUT_AT_ONCE = 2**23
_SORTED_AT_ONCE = 2**17
# The list of skewed anchors is only used to balance buckets, so truncating it does not change the result.
_MAX_CROWDED_ANCHORS = 2**20

# A message holds either serialized pieces for a bucket or a confirmed duplicate span.
_MESSAGE = pa.schema(
    {
        "bucket": "int32",
        "doc_id": "int64",
        "start": "int64",
        "stop": "int64",
        "numbers": "binary",
        "content": "binary",
    }
)
_MESSAGE_DDL = "bucket INT, doc_id BIGINT, start BIGINT, stop BIGINT, numbers BINARY, content BINARY"


def repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 2**23,
    max_fan_out: int = 512,
) -> DataFrame:
    """Return each `doc_id` with duplicate text and the sorted `starts` and `stops` of its merged duplicate spans.

    A byte of the UTF-8 text is a duplicate if it is in a substring of `min_bytes` bytes that also occurs in
    a lower `doc_id`. Repeats within one document are kept. Null, empty and shorter texts yield no spans, and
    very long texts are searched in full, in overlapping segments. Duplicate rows count as one document, rows
    with a null ID are ignored, and empty input gives an empty result. `bucket_bytes` is the target input size
    per bucket and `max_fan_out` is the maximum number of buckets a task writes to; neither affects the result.
    """
    if not 8 <= min_bytes <= 4096 or max_fan_out < 2:
        raise ValueError(
            "min_bytes must lie between 8 and 4096, and max_fan_out must be at least 2"
        )
    segments = _split_into_segments(_encode_texts(docs), min_bytes)
    total_bytes = segments.selectExpr("coalesce(sum(length(content)), 0)").first()[0]
    num_buckets = max(
        -(-total_bytes // bucket_bytes), min(get_shuffle_partitions(docs), max_fan_out)
    )
    num_hops = max(1, math.ceil(math.log(num_buckets, max_fan_out)))
    splitter = TextSplitter(
        min_bytes, _find_skewed_anchors(segments, min_bytes, bucket_bytes // 256)
    )
    router = _Router(splitter, math.ceil(num_buckets ** (1 / num_hops)), num_hops)

    messages = segments.mapInArrow(router.send, _MESSAGE_DDL)
    for hop in range(1, num_hops + 1):
        partitioned = messages.repartitionById(get_shuffle_partitions(docs), "bucket")
        messages = partitioned.groupBy("bucket").applyInArrow(
            router.relay(hop), _MESSAGE_DDL
        )
    return _merge_spans(
        staged(messages.select("doc_id", "start", "stop"), "repeated-spans")
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `spans` from each row of `docs`, returning `doc_id`, `n_bytes`, `n_removed`, `n_spans` and `kept`.

    `kept` holds the remaining text as binary, because a span may start or end inside a multi-byte character.
    """
    joined = join_by_id(_encode_texts(docs), spans, "left")
    with_gaps = joined.selectExpr(
        "doc_id",
        "content",
        "CAST(coalesce(array_size(starts), 0) AS BIGINT) AS n_spans",
        f"{gaps('coalesce(starts, array())', 'coalesce(stops, array())', 'length(content)')} AS gaps",
    )
    parts_expr = "transform(gaps, gap -> CAST(substring(whole, gap.start + 1, gap.length) AS STRING))"
    # Bind the content to a lambda variable, because Spark copies a binary column on every read.
    kept_expr = f"transform(array(content), whole -> array_join({parts_expr}, ''))[0]"
    return with_gaps.selectExpr("*", f"CAST({kept_expr} AS BINARY) AS kept").selectExpr(
        "doc_id",
        "CAST(length(content) AS BIGINT) AS n_bytes",
        "CAST(length(content) - length(kept) AS BIGINT) AS n_removed",
        "n_spans",
        "kept",
    )


def _encode_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).selectExpr(
        "doc_id", f"{evaluate_once('CAST(text AS BINARY)')} AS content"
    )


def _split_into_segments(contents: DataFrame, window: int) -> DataFrame:
    """Split long texts into overlapping segments so that each window is contained in exactly one segment."""
    start_expr = (
        f"explode(sequence(0L, length(content) - {window}, {_SEGMENT_BYTES})) AS start"
    )
    segment_expr = f"substring(content, CAST(start AS INT) + 1, {_SEGMENT_BYTES + window - 1}) AS content"
    return (
        contents.filter(f"length(content) >= {window}")
        .selectExpr("*", start_expr)
        .selectExpr("doc_id", "start", segment_expr)
    )


def _find_skewed_anchors(
    segments: DataFrame, window: int, max_pieces: int
) -> np.ndarray:
    """Return the anchor keys estimated from a sample to have more than `max_pieces` distinct pieces."""
    min_sample_count = 40

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer, pieces in _split_into_pieces(batches, TextSplitter(window)):
            content = pieces.texts(buffer).to_arrow().cast(pa.binary())
            yield pa.record_batch(
                {"key": pieces.key.astype(np.int64), "content": content}
            )

    sample = segments.sample(min(1.0, min_sample_count / max(max_pieces, 1)), seed=0)
    distinct_counts = (
        sample.mapInArrow(extract_pieces, "key BIGINT, content BINARY")
        .groupBy("key")
        .agg(expr("count(DISTINCT xxhash64(content)) AS pieces"))
    )
    skewed = (
        distinct_counts.filter(f"pieces >= {min_sample_count}")
        .orderBy(desc("pieces"))
        .limit(_MAX_CROWDED_ANCHORS)
    )
    return np.sort(np.array([row.key for row in skewed.collect()], np.uint64))


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], splitter: TextSplitter
) -> Iterator[tuple[np.ndarray, Pieces]]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        starts = batch["start"].to_numpy()
        for rows, texts in Texts.of(batch["content"]).split(_CUT_AT_ONCE):
            yield splitter.cut(texts, doc_ids[rows], starts[rows])


@dataclass(frozen=True)
class _Router:
    """Routes pieces to buckets in a multi-hop shuffle.

    A bucket ID has `hops` digits in base `fan_out`. Each hop shifts in one digit of the piece's hashed key.
    """

    cutter: TextSplitter
    fan_out: int
    hops: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer, pieces in _split_into_pieces(batches, self.cutter):
            source_bucket = int(
                mix((pieces.doc[:1] + pieces.start[:1]).astype(np.uint64))[0]
            )
            yield from self._settle_and_forward(buffer, pieces, source_bucket, 0)

    def relay(self, hop: int):
        def process_bucket(messages: pa.Table) -> pa.Table:
            spans = messages.filter(messages["content"].is_null())
            payload_rows = np.flatnonzero(messages["content"].is_valid())
            if not len(payload_rows):
                return spans
            packed = (
                [messages[name][row] for row in payload_rows]
                for name in ("numbers", "content")
            )
            outgoing = self._settle_and_forward(
                *self.cutter.unpack(*packed), messages["bucket"][0].as_py(), hop
            )
            return pa.Table.from_batches(
                [*spans.cast(_MESSAGE).to_batches(), *outgoing], _MESSAGE
            )

        return process_bucket

    def _settle_and_forward(
        self, buffer: np.ndarray, pieces: Pieces, source_bucket: int, hop: int
    ) -> Iterator[pa.RecordBatch]:
        num_buckets = self.fan_out**self.hops
        (doc_ids, starts, stops), unresolved = _resolve_duplicates(
            buffer, pieces, self.cutter.window
        )
        yield _build_message_batch(
            bucket=mix(doc_ids.astype(np.uint64)) % num_buckets,
            doc_id=doc_ids,
            start=starts,
            stop=stops,
        )
        if hop < self.hops:
            digits = (
                mix(pieces.key[unresolved]) // self.fan_out**hop % self.fan_out
            ).astype(np.uint32)
            order = digits.argsort(kind="stable")
            for first, count in zip(*runs(changes(digits[order])), strict=True):
                metadata, content = self.cutter.pack(
                    buffer, pieces.take(unresolved[order[first : first + count]])
                )
                target_bucket = (
                    source_bucket * self.fan_out + int(digits[order[first]])
                ) % num_buckets
                yield _build_message_batch(
                    bucket=[target_bucket], numbers=[metadata], content=[content]
                )


def _build_message_batch(**columns) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["bucket"]), field.type) for field in _MESSAGE
    }
    return pa.record_batch(null_columns | columns, _MESSAGE)


def _resolve_duplicates(
    buffer: np.ndarray, pieces: Pieces, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return confirmed duplicate spans and the indices of pieces that may still hold a window's first occurrence.

    Keys that occur in only one document cannot match across documents, so their suffixes are not sorted.
    """
    order = pieces.key.argsort()
    key_starts, key_counts = runs(changes(pieces.key[order]))
    doc_ids = pieces.doc[order]
    is_shared = np.minimum.reduceat(doc_ids, key_starts) < np.maximum.reduceat(
        doc_ids, key_starts
    )
    bytes_per_key = np.add.reduceat(pieces.length[order], key_starts)[is_shared]
    key_starts = key_starts[is_shared]
    key_counts = key_counts[is_shared]

    spans = [np.empty((3, 0), np.int64)]
    is_unresolved = np.ones(len(order), bool)
    for key_slice in batch_slices(bytes_per_key, _SORTED_AT_ONCE):
        indices = order[concat_ranges(key_starts[key_slice], key_counts[key_slice])]
        batch = pieces.take(indices)
        window_counts = batch.length - window + 1
        window_offsets = start_offsets(window_counts)
        is_duplicate = _find_first_doc_ids(
            batch.texts(buffer), batch.doc, window
        ) < np.repeat(batch.doc, window_counts)
        is_unresolved[indices] = ~np.logical_and.reduceat(is_duplicate, window_offsets)

        is_run_start = changes(is_duplicate)
        is_run_start[window_offsets] = True
        run_starts, run_lengths = (
            column[is_duplicate[is_run_start]] for column in runs(is_run_start)
        )
        piece_indices = np.searchsorted(window_offsets, run_starts, "right") - 1
        span_starts = (
            batch.start[piece_indices] + run_starts - window_offsets[piece_indices]
        )
        spans.append(
            np.stack(
                [
                    batch.doc[piece_indices],
                    span_starts,
                    span_starts + run_lengths + window - 1,
                ]
            )
        )
    return _merge_local_spans(np.concatenate(spans, axis=1)), np.flatnonzero(
        is_unresolved
    )


def _find_first_doc_ids(texts: Texts, doc_ids: np.ndarray, window: int) -> np.ndarray:
    """Return, for each window of each text, the lowest document ID that contains the same bytes."""
    encoded = texts.to_arrow().dictionary_encode()
    codes, (data, lengths) = encoded.indices.to_numpy(), Texts.of(encoded.dictionary)
    min_doc_ids = np.full(len(lengths), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    min_doc_by_offset = np.repeat(min_doc_ids, lengths)
    offsets = start_offsets(lengths)

    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets, lengths - window + 1)] = True
    suffixes = build_suffix_array(data.astype(np.int64) + 1, window)
    suffixes = suffixes[is_window_start[suffixes]]
    run_starts, run_lengths = runs(prefix_changes(data, suffixes, window))
    min_doc_by_offset[suffixes] = np.repeat(
        np.minimum.reduceat(min_doc_by_offset[suffixes], run_starts), run_lengths
    )
    return min_doc_by_offset[concat_ranges(offsets[codes], texts.lengths - window + 1)]


def _merge_local_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (doc_id, start, stop) spans."""
    doc_ids, starts, stops = spans[:, np.lexsort((spans[1], spans[0]))]
    group_starts = np.flatnonzero(changes(doc_ids) | (starts > np.roll(stops, 1)))
    return np.stack(
        [
            doc_ids[group_starts],
            starts[group_starts],
            np.maximum.reduceat(stops, group_starts),
        ]
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Starts and stops are sorted independently; a merged span ends wherever the next start exceeds the current stop.
    """
    bounds = spans.groupBy("doc_id").agg(
        *exprs(
            *(
                f"sort_array(collect_list(CAST({bound} AS INT))) AS all_{bound}s"
                for bound in ("start", "stop")
            )
        )
    )
    return bounds.selectExpr(
        "doc_id",
        "filter(all_starts, (start, i) -> i = 0 OR start > all_stops[i - 1]) AS starts",
        "filter(all_stops, (stop, i) -> coalesce(get(all_starts, i + 1) > stop, true)) AS stops",
    )
