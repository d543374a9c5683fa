"""Tests for license name counting and fuzzy matching of license notices."""

import pytest

from candlemill.llm.license_templates import NOTICES, Template
from candlemill.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_duplicate_and_null_ids,
)

BSD = next(notice.text for notice in NOTICES if notice.label == "bsd")


def test_counts_every_license_name_occurrence(spark):
    texts = [
        "cc by CC-BY cc_by",
        "See the GNU General\nPublic License and the MIT license.",
        "gnu general very public license, apache licenses, mit é license, ccby",
        *EDGE_CASE_TEXTS,
    ]
    result_df = scan_licenses(with_duplicate_and_null_ids(documents(spark, texts)))
    actual = index_by_id(
        result_df,
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    assert actual.pop(0) == (6, 3, 0, 4, "cc-by", "cc-by", 1)
    assert actual.pop(1) == (10, 2, 2, 8, "gpl,mit", "gpl,mit", 1)
    word_counts = [11, 0, 0, 0, 0, 1, 5, 0, 60_000]
    assert actual == {
        doc_id: (count, 0, None, None, "", "", 0)
        for doc_id, count in enumerate(word_counts, 2)
    }


def test_matches_edited_notice_across_adjacent_alignment_diagonals(spark):
    words = BSD.split()
    texts = [
        f"{generate_text(0, 40)} {BSD} {generate_text(1, 40)} {BSD}",
        " ".join([*words[:7], "two", "more", *words[7:14], *words[15:]]),
        " ".join(words[:10]),
        " ".join([*words[:10], generate_text(2, 30), *words[10:]]),
        " ".join(words[10:] + words[:10]),
        "Licensed under CC BY-NC 4.0",
    ]
    actual = index_by_id(
        scan_licenses(documents(spark, texts)), "base_labels", "labels", "spans"
    )
    assert actual[0] == ("", "bsd", [(40, 60, "bsd", 1), (101, 121, "bsd", 1)])
    assert actual[1] == ("", "bsd", [(0, 21, "bsd", 20 / 22)])
    assert actual[2] == actual[3] == actual[4] == ("", "", [])
    assert actual[5][:2] == ("cc-by", "cc-by,cc-by-nc")


def test_notice_does_not_match_similar_licenses(spark):
    notices = {notice.label: notice.text for notice in NOTICES}
    texts = [
        notices["gpl"],
        notices["agpl"],
        notices["lgpl"].replace("program", "library"),
    ]
    actual = index_by_id(
        scan_licenses(documents(spark, [*texts, " ".join(texts[1:])])), "labels"
    )
    assert actual == {0: "gpl", 1: "agpl", 2: "lgpl", 3: "agpl,lgpl"}


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="must hold a word"):
        scan_licenses(documents(spark, []), [Template("none", "...")])
