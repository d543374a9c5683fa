"""Tests for line deduplication against a reference that tracks the first document containing each line."""

from candlemill.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_duplicate_and_null_ids,
)


def brute_force_line_dedup(texts):
    first_seen, result = {}, {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_seen.setdefault(key, doc_id) == doc_id
        ]
        result[doc_id] = (
            len(lines),
            len(lines) - len(kept_lines),
            "\n".join(kept_lines),
        )
    return result


def test_keeps_duplicate_lines_only_in_first_document(spark):
    texts = [
        "Accept all cookies\nshort\nAccept all cookies\nÉÉÉÉÉÉÉÉÉÉ\nninechars",
        "\x0b ACCEPT ALL COOKIES\r\nshort\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ\nninechars\n",
        "Accept all cookies",
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(n, 5)}\nA footer on most pages\n{generate_text(n % 7, 4)}"
            for n in range(300)
        ),
        *(
            "\n".join(f"line number {n}" for n in range(0, 20_000, step))
            for step in (3, 2)
        ),
    ]
    docs_df = with_duplicate_and_null_ids(documents(spark, texts))
    assert index_by_id(
        apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)),
        "n_lines",
        "n_dropped",
        "text",
    ) == brute_force_line_dedup(texts)


def test_keep_bitmap_is_run_length_encoded(spark):
    bitmaps_df = build_keep_bitmaps(
        documents(spark, ["the same long line", "a\nb\nthe same long line\nc"])
    )
    assert index_by_id(bitmaps_df, "keep") == {0: [(0, 1)], 1: [(0, 2), (3, 1)]}
