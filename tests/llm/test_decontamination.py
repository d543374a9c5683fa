"""Tests that injected benchmark items are detected at any offset, with no false positives."""

import math
import random
import re
from collections import Counter

import pytest

from candlemill.llm import decontamination, queries
from candlemill.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    flag_contaminated,
)
from candlemill.session import staged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_duplicate_and_null_ids,
    words,
)


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id BIGINT, text STRING")


def expected_leaks(texts, items):
    """Return the weighted containment of each (text, item) pair scoring at least 0.8. Both inputs are tokenized."""
    doc_sets, item_sets = (
        [set(zip(*(text[n:] for n in range(5)))) for text in corpus]
        for corpus in (texts, items)
    )
    shingle_counts = Counter(shingle for item in item_sets for shingle in item)

    def sum_idf(shingles):
        return sum(
            math.log(1 + len(items) / shingle_counts[shingle]) for shingle in shingles
        )

    pairs = (
        (doc_id, item_id)
        for doc_id in range(len(texts))
        for item_id in range(len(items))
    )
    scores = {
        (doc, item): sum_idf(doc_sets[doc] & item_sets[item]) / sum_idf(item_sets[item])
        for doc, item in pairs
    }
    return {pair: score for pair, score in scores.items() if round(score, 9) >= 0.8}


def test_detects_items_across_lengths_and_offsets(spark):
    items = [
        generate_text(("item", length), length)
        for length in (7, 10, 11, 16, 17, 27, 43, 66, 67, 300)
    ]
    cases = [(item, offset) for item in range(len(items)) for offset in range(5)]
    texts = [
        f"{generate_text(item, offset)} {items[item].upper()}! {generate_text(offset, 3 * item)}"
        for item, offset in cases
    ]
    windows_only_config = LeakSearchConfig(index_rows=8000, backstop=False)
    leaks_df = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, items), windows_only_config
    )
    assert index_by_id(leaks_df, "item_id", "first_word", "similarity") == {
        n: (*case, 1) for n, case in enumerate(cases)
    }


def test_flags_edited_copies_but_not_fragments(spark):
    item = words("item", 54)
    boilerplate = generate_text("wording", 40)
    questions = [
        f"{boilerplate} {generate_text(('question', n), 8)}" for n in range(20)
    ]
    texts = [
        " ".join([*item[:25], "changed", *item[26:]]),
        " ".join(item[:46]),
        f"{generate_text(0, 30_000)} {questions[3]} {' '.join(item)}",
        " ".join(item[:30]),
        " ".join(reversed(item)),
        f"{boilerplate} {generate_text('other', 8)} yes or no",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark_df(
        spark, [" ".join(item), " ".join(item), None, "", "yes or no", *questions]
    )
    actual = index_by_id(
        flag_contaminated(
            with_duplicate_and_null_ids(documents(spark, texts)), benchmark_df
        ),
        "n_items",
        "similarity",
    )
    assert actual == {
        0: (1, 0.9),
        1: (1, 0.84),
        2: (2, 1),
        **dict.fromkeys(range(3, len(texts)), (0, 0)),
        5: (1, 1),
    }


def test_edits_at_every_position_and_offset_match_brute_force(spark):
    # The items and their corrupted copies are synthetic. Shared prefixes produce unequal shingle weights.
    items = [
        words(("edited", length), length)
        for length in (9, 15, 19, 24, 25, 26, 27, 28, 44)
    ]
    items += [
        words(("opening", n % 2), 17) + words(("ending", n), 5)
        for n in (*range(8), *range(8, 20, 2))
    ]
    variants = [
        item[:pos] + suffix
        for item in items[:11]
        for pos in range(1, len(item))
        for suffix in (
            ["inserted", *item[pos:]],
            ["inserted", *item[pos : pos + 15], "inserted", *item[pos + 15 :]],
            ["changed", *item[pos + 1 :]],
            item[pos + 1 :],
            item[pos - 1 :],
            item[max(pos - len(item) // 4, 0) :],
        )
    ]
    texts = [
        words("before", offset) + variant + words("after", 3)
        for variant in variants
        for offset in range(4)
    ]
    input_dfs = documents(spark, list(map(" ".join, texts))), make_benchmark_df(
        spark, map(" ".join, items)
    )
    actual = {leak[:2]: leak.similarity for leak in find_leaks(*input_dfs).collect()}
    expected = expected_leaks(texts, items)
    assert len(actual) == len(expected)
    assert actual == pytest.approx(expected)

    window_leaks = find_leaks(
        *input_dfs, LeakSearchConfig(backstop=False, crowd_items=len(items))
    ).collect()
    assert all(leak.by_windows and leak[:2] in expected for leak in window_leaks)
    assert len(window_leaks) >= 0.95 * len(expected)


def test_detects_item_split_by_insertion_of_any_length(spark):
    item = words("item", 40)
    texts = [
        " ".join(item[:20] + words("between", count) + item[20:])
        for count in (8, 16, 5000)
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, [" ".join(item)]),
        LeakSearchConfig(backstop=False),
    )
    assert index_by_id(leaks_df, "similarity") == dict.fromkeys(
        range(3), pytest.approx(32 / 36)
    )


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contaminated(
        documents(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
    )
    assert index_by_id(flags_df, "contaminated") == dict.fromkeys(
        range(len(EDGE_CASE_TEXTS)), False
    )


def test_query_matches_brute_force(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    benchmark = queries.read_corpus_table(spark, sample_dir, "benchmark").collect()
    texts, items = (
        [re.findall(r"[^\W_]+", row.text.lower()) for row in table]
        for table in (docs, benchmark)
    )
    leak_counts = Counter(docs[doc].doc_id for doc, _ in expected_leaks(texts, items))
    actual = index_by_id(
        queries.benchmark_leaks(spark, sample_dir), "n_items", "n_by_windows"
    )
    assert leak_counts and actual == {
        row.doc_id: (leak_counts[row.doc_id],) * 2 for row in docs
    }


def test_detects_long_and_repetitive_items(spark):
    long_item = words("essay", 20_000)
    phrase = generate_text("refrain", 40)
    repetitive_item = " ".join(
        f"{phrase} {generate_text(('verse', n), 9)}" for n in range(4)
    )
    texts = [
        f"{generate_text(0, 5)} {' '.join(long_item[:18_000])}",
        "very long " * 30_000,
        f"{generate_text(1, 301)} {repetitive_item} {generate_text(2, 300)}",
        " ".join(long_item[:15_000]),
        f"{phrase} " * 50,
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(
            spark, [" ".join(long_item), "very long " * 20_000, repetitive_item]
        ),
    )
    assert index_by_id(leaks_df, "item_id", "first_word", "similarity") == {
        0: (0, 5, pytest.approx(17_996 / 19_996)),
        1: (1, 0, 1),
        2: (2, 301, 1),
    }


def test_detects_short_items_at_every_offset(spark):
    items = [
        generate_text(("short", length), length) for length in (5, 6, 30, 4, 3, 2, 1)
    ]
    cases = [(item, offset) for item in range(len(items)) for offset in range(5)]
    texts = [
        f"{generate_text(item, offset)} {items[item]} {generate_text(offset, offset % 2)}"
        for item, offset in cases
    ]
    leaks_df = find_leaks(
        documents(spark, [*texts, items[3].partition(" ")[2]]),
        make_benchmark_df(spark, items),
    )
    assert index_by_id(leaks_df, "item_id", "first_word") == dict(enumerate(cases))
    with pytest.raises(ValueError, match="shingle_words"):
        LeakSearchConfig(shingle_words=1)


def test_shared_boilerplate_does_not_cause_cartesian_product(spark, monkeypatch):
    staged_dfs = {}

    def spy_staged(df, stage_name):
        staged_dfs[stage_name] = staged(df, stage_name)
        return staged_dfs[stage_name]

    monkeypatch.setattr(decontamination, "staged", spy_staged)
    boilerplate = generate_text("wording", 40)
    questions = [
        f"{boilerplate} {generate_text(('question', n), 8)}" for n in range(60)
    ]
    texts = [
        f"{generate_text(0, 9)} {questions[7]}",
        questions[8].rpartition(" ")[0],
        questions[9].split(" ", 8)[-1],
        *(f"{boilerplate} {generate_text(('own', n), 30)}" for n in range(50)),
    ]
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, questions)

    def run_search(config):
        leaks = sorted(
            find_leaks(docs_df, benchmark_df, config).drop("by_windows").collect()
        )
        return (
            leaks,
            staged_dfs["leak-candidates"].select("doc_id", "item").distinct().count(),
        )

    leaks, num_candidates = run_search(LeakSearchConfig())
    assert [leak[:2] for leak in leaks] == [
        (0, 7),
        (1, 8),
        (2, 9),
    ] and num_candidates == 3
    assert run_search(LeakSearchConfig(crowd_items=60)) == (
        leaks,
        len(texts) * len(questions),
    )


@pytest.mark.parametrize("radius", [0, 4, 6])
def test_fingerprints_within_hamming_radius_share_a_key(radius):
    masks = LeakSearchConfig(radius=radius).masks
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(flipped_bits & mask == 0 for mask in masks)
