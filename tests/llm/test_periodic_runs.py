"""Tests for periodic run detection and Lyndon arrays against brute-force reference implementations."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from candlemill.llm.periodic_runs import lyndon_array, find_periodic_runs
from candlemill.llm.queries import run_digests
from tests.frames import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_duplicate_and_null_ids,
)


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_periodic_runs(
    words: list[str], min_words: int = 12
) -> tuple[list[tuple], str]:
    word_ids = {word: index for index, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, 2 * period)
        for run in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            periods.setdefault(run, period)
    runs = sorted(
        ((*run, period) for run, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def test_lyndon_array_matches_definition_for_all_short_strings():
    for symbols in (
        symbols for size in range(9) for symbols in product(range(3), repeat=size)
    ):
        size = len(symbols)
        next_smaller = [
            next(j for j in range(i + 1, size + 1) if symbols[j:] < symbols[i:])
            for i in range(size)
        ]
        assert lyndon_array(symbols) == [j - i for i, j in enumerate(next_smaller)]


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")

    def generate_repeats(depth: int) -> list[str]:
        if not depth:
            return rng.choices(["a", "A", "é", "a\xa0b"], k=rng.randint(1, 3))
        repeated = (generate_repeats(depth - 1) + generate_repeats(0)) * rng.randint(
            1, 4
        )
        return (
            generate_repeats(0)
            + repeated[: rng.randint(1, len(repeated))]
            + generate_repeats(depth - 1)
        )

    texts = fibonacci + [
        rng.choice([" ", "\n\t", "\x0b"]).join(generate_repeats(3)) for _ in range(300)
    ]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(100)] + [
        "x " * 11,
        " x" * 12,
        generate_text(1, 50),
    ] * 2
    actual = index_by_id(
        find_periodic_runs(documents(spark, texts), min_words), "runs", "collapsed"
    )
    assert actual == {
        doc_id: brute_force_periodic_runs(tokens(text), min_words)
        for doc_id, text in enumerate(texts)
    }


def test_handles_edge_case_documents(spark):
    result_df = find_periodic_runs(
        with_duplicate_and_null_ids(documents(spark, EDGE_CASE_TEXTS))
    )
    actual = index_by_id(result_df, "n_words", "runs", "collapsed")
    assert actual.pop(len(EDGE_CASE_TEXTS) - 1) == (
        60_000,
        [(0, 60_000, 2)],
        "very long",
    )
    assert actual == {
        n: (len(tokens(text)), [], " ".join(tokens(text)))
        for n, text in enumerate(EDGE_CASE_TEXTS[:-1])
    }
    assert result_df.count() == len(EDGE_CASE_TEXTS) + 3
    assert find_periodic_runs(documents(spark, [])).collect() == []
    assert index_by_id(find_periodic_runs(documents(spark, [None])), "runs") == {0: []}


def test_keep_layout_preserves_whitespace_outside_runs(spark):
    cases = {
        "Title\n\n"
        + "buy é now\n" * 5
        + "\n\tThe end. \n": "Title\n\nbuy é now\n\n\tThe end. \n",
        " " + "a\xa0b\x0b" * 12 + "c\x1cd " * 12: " a\xa0b\x0bc\x1cd ",
        " ".join("x" * 12): "x",
        **{
            text: text or ""
            for text in ["one\n\n  two\r\n", " \n", *EDGE_CASE_TEXTS[:-1]]
        },
    }
    docs_df = with_duplicate_and_null_ids(documents(spark, list(cases))).coalesce(1)
    preserved, normalized = (
        index_by_id(find_periodic_runs(docs_df, keep_layout=keep), "collapsed")
        for keep in (True, False)
    )
    assert preserved == dict(enumerate(cases.values()))
    assert {
        doc_id: " ".join(tokens(text)) for doc_id, text in preserved.items()
    } == normalized
    assert find_periodic_runs(documents(spark, []), keep_layout=True).collect() == []


def test_longest_run_ties_break_by_earliest_start(spark):
    digests_df = run_digests(
        find_periodic_runs(
            documents(spark, ["z " + "a b c d e " * 3 + "x " * 15, None])
        )
    )
    hashes = [
        sha256(text.encode()).hexdigest()
        for text in ("1,15,5\n16,15,1\n", "z a b c d e x", "", "")
    ]
    assert sorted(rows(digests_df)) == [
        (0, 2, 1, 15, 5, 3000, *hashes[:2]),
        (1, 0, None, None, None, None, *hashes[2:]),
    ]
