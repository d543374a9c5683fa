"""Tests for suffix sorting against Python's sort and for passage deduplication against a brute-force window scan."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import suffix_dedup
from candlemill.llm.difference_cover import build_suffix_array
from candlemill.llm.suffix_dedup import remove_spans, repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_duplicate_and_null_ids,
)


def brute_force_suffix_dedup(texts, window=50):
    first_doc_by_window, result = {}, {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + window], doc_id)
                < doc_id
            ):
                removal_mask[start : start + window] = b"x" * window
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            len(data) - len(deduplicated),
            len(re.findall(b"x+", removal_mask)),
            deduplicated,
        )
    return result


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 1, 2, 2**30]), min_size=1, max_size=30),
    st.integers(1, 6),
    st.integers(1, 200),
)
def test_suffixes_are_sorted_to_the_given_depth(motif, repeats, depth):
    symbols = motif * repeats
    suffixes = build_suffix_array(np.array(symbols), depth).tolist()
    assert sorted(suffixes) == list(range(len(symbols)))
    prefixes = [symbols[start : start + depth] for start in suffixes]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    "window, layout", [(50, {}), (23, {"bucket_bytes": 20_000, "max_fan_out": 5})]
)
def test_removed_bytes_match_brute_force(spark, monkeypatch, window, layout):
    monkeypatch.setattr(suffix_dedup, "_SEGMENT_BYTES", 5000)
    digits = "".join(map(str, range(100, 140)))
    long_text = generate_text("long", 12_000)
    texts = [
        f"{digits}-{digits}",
        f"<{digits[:49]}|{digits[60:110]}>",
        digits[70:] + digits[:50],
        *("A" * 30, "A" * 30, "A" * 60, "A" * 200),
        *("é" + "ü" * 30, "©" + "ü" * 30),
        *EDGE_CASE_TEXTS * 2,
        *(long_text, long_text.replace("ab", "ba")),
        *(
            f"{generate_text(n, 12)} a line that nearly every page has {generate_text(-n, 12)} {generate_text(n % 5, 30)}"
            for n in range(200)
        ),
    ]
    docs = with_duplicate_and_null_ids(documents(spark, texts))
    cleaned = remove_spans(docs, repeated_spans(docs, window, **layout))
    assert index_by_id(
        cleaned, "n_bytes", "n_removed", "n_spans", "kept"
    ) == brute_force_suffix_dedup(texts, window)


def test_removes_many_spans_from_very_long_text(spark):
    docs = documents(spark, ["keptLOST" * 200_000])
    span_exprs = "sequence(4, 1600000, 8) AS starts", "sequence(8, 1600000, 8) AS stops"
    cleaned = remove_spans(docs, spark.range(1).selectExpr("id AS doc_id", *span_exprs))
    assert index_by_id(cleaned, "n_removed", "n_spans", "kept") == {
        0: (800_000, 200_000, b"kept" * 200_000)
    }
