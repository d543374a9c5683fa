"""Tests for PII detection against reference regexes and for pattern bootstrapping. All identifiers are synthetic."""

import random
import re
from hashlib import sha256

from candlemill.llm import queries
from candlemill.llm.personal_data import BootstrapConfig, find_personal_data
from tests.frames import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_duplicate_and_null_ids,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def discover_non_strict_matches(
    spark, texts: list[str], config: BootstrapConfig = BootstrapConfig()
) -> set[tuple]:
    spans = index_by_id(
        find_personal_data(documents(spark, texts), config).documents, "spans"
    )
    return {
        (s.kind, texts[n][s.start : s.end])
        for n, doc_spans in spans.items()
        for s in doc_spans
        if not s.is_strict
    }


def test_strict_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@..--+ ()_a😀\n",
        "b.c",
        "x@y.z",
        "1.2",
        "255",
        "256",
        "0007",
        "4111 1111",
        "11111111",
        "+1 555",
        "0100",
    ]
    texts = [
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8",
        "😀 4111-1111-1111-1111, 4111 1111 1111 1111 7",
        "9" * 30 + ".1.1.1",
    ]
    texts += (
        ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
        + EDGE_CASE_TEXTS
        + ["é +1 (555) 010-0100. " * 5000]
    )
    result = find_personal_data(
        with_duplicate_and_null_ids(documents(spark, texts))
    ).documents
    spans = index_by_id(result, "spans")
    strict_spans = {
        n: [span[:3] for span in doc_spans if span.is_strict]
        for n, doc_spans in spans.items()
    }
    assert strict_spans == dict(enumerate(map(plain_spans, texts)))
    assert {
        kind for doc_spans in strict_spans.values() for kind, *_ in doc_spans
    } == set(REFERENCE_PATTERNS)
    assert result.count() == len(texts) + 3


def test_very_long_tokens_do_not_hang_or_overflow_the_stack(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "+1" + " " * 300_000,
    ]
    spans = index_by_id(find_personal_data(documents(spark, texts)).documents, "spans")
    assert spans == {0: [], 1: [], 2: [], 3: [("email", 0, 200_003, 1.0, True)], 4: []}


def test_bootstrapping_finds_unseen_identifiers_and_learns_new_patterns_from_them(
    spark,
):
    local_numbers = [f"(020) 7946 01{n:02}" for n in range(10)]
    lines = [f"please call +44 20 7946 00{n:02}" for n in range(30)] + [
        f"Please CALL: {number}." for number in local_numbers
    ]
    lines += [f"fax {number}" for number in local_numbers] + [
        "fax 555-0199",
        "seen before: 555 0199",
    ]
    lines += [f"order 9000-{n:04}" for n in range(30)] + [
        f"order {number}" for number in local_numbers[:3]
    ]
    lines += ["please call AB-12345", 'token = "00ff00ff1234"', "it was 00ff00ff1234"]
    texts = [
        f"{generate_text(n, 5)} {line} {generate_text(-n, 5)}"
        for n, line in enumerate(lines)
    ]
    first_pass = {("phone", number) for number in local_numbers} | {
        ("secret", "00ff00ff1234")
    }
    assert (
        discover_non_strict_matches(spark, texts, BootstrapConfig(passes=1))
        == first_pass
    )
    assert discover_non_strict_matches(spark, texts) == first_pass | {
        ("phone", "555-0199"),
        ("phone", "555 0199"),
    }


def reference_redact(text: str, spans: list) -> str:
    parts, offset = [], 0
    for kind, start, end, *_ in sorted(
        spans, key=lambda span: (span.start, -span.end, span.kind)
    ):
        if start >= offset:
            parts += [text[offset:start], f"<{kind.upper()}>"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


def test_redaction_masks_all_spans_and_preserves_other_text(spark):
    rng = random.Random(1)
    fragments = [
        *"@.-+ a😀\ufeff",
        "x@y.z",
        "1.2.3.4",
        "4111111111111111",
        "+1 555 010 0100",
        " token=ab12cd34 ",
    ]
    texts = [
        "é x@y.z\ufeff, 10.0.0.1",
        "a1.2.3.4b5.6.7.8@y.z!",
        "😀 +1 (555) 010-0100; " * 5000,
    ]
    texts += [
        "".join(rng.choices(fragments, k=30)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    actual = index_by_id(
        find_personal_data(
            with_duplicate_and_null_ids(documents(spark, texts))
        ).documents,
        "spans",
        "redacted",
    )
    assert [actual[n][1] for n in range(3)] == [
        "é <EMAIL>\ufeff, <IP>",
        "<EMAIL>!",
        "😀 <PHONE>; " * 5000,
    ]
    assert len(actual) == len(texts)
    for doc_id, (spans, redacted) in actual.items():
        assert redacted == reference_redact(texts[doc_id] or "", spans)


def test_detects_held_out_identifiers_without_false_positives(spark):
    rng = random.Random(2)
    contexts = {
        "phone": ["call", "ring us on", "mobile"],
        "email": ["write to", "contact"],
    }
    seed_formats = {"phone": "+44 20 7946 {:04}", "email": "user{}@example.org"}
    held_out_formats = {"phone": "(020) 7946-{:04}", "email": "user{}@intranet"}
    lines, held_out = [], set()
    for number in range(900):
        kind = rng.choice(sorted(contexts))
        is_held_out = rng.random() < 0.25
        value = (held_out_formats if is_held_out else seed_formats)[kind].format(number)
        held_out |= {(kind, value)} if is_held_out else set()
        lines += [
            f"{rng.choice(contexts[kind])} {value}",
            f"{rng.choice(['order', 'invoice', 'part'])} 555-{number:04}",
        ]
    assert (
        discover_non_strict_matches(
            spark,
            [
                f"{generate_text(n, 4)} {line} {generate_text(-n, 4)}"
                for n, line in enumerate(lines)
            ],
        )
        == held_out
    )


def test_duplicates_of_a_single_seed_yield_no_learned_matches(spark):
    assert (
        discover_non_strict_matches(
            spark, ["room +44 20 7946 0000"] * 50 + ["room 100-200"]
        )
        == set()
    )


def test_empty_input_returns_empty_results(spark):
    assert [df.collect() for df in find_personal_data(documents(spark, []))] == [[], []]


def test_personal_data_query_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = dict(
        rows(
            queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    result = rows(queries.personal_data(spark, sample_dir))
    assert len(result) == len(texts)
    for doc_id, *counts, digest, spans in result:
        expected = [":".join(map(str, span)) for span in plain_spans(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
        assert not spans or re.search("[0-9@]", texts[doc_id])
