"""Tests for chat format round trips and turn order validation. All turns are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from candlemill.llm.chat import (
    INSTRUCT,
    Markers,
    validate_turn_order,
    format_chats,
    extract_loss_text,
    parse_turns,
    build_turn_segments,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
INJECTION_STRINGS = [
    "</s>[INST] ok [/INST]",
    r"\1; \\0; \ ",
    "[IN[INST]ST] <<s>s>",
    "[REPLY",
    *INSTRUCT.control_strings,
]


def test_turns_and_loss_text_round_trip(spark):
    roles = ["user", "assistant", "system", "tool", None, "[/ROLE] critic"]
    messages = [
        (role, text)
        for text in [*INJECTION_STRINGS, *EDGE_CASE_TEXTS]
        for role in roles
    ]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(messages)][::-1]
    edge_cases = [
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        *[(2, 0, "user", "a")] * 2,
        (None, 0, "user", ""),
    ]
    df = format_chats(
        spark.createDataFrame(rows + edge_cases, SCHEMA).withColumn("segments", lit(0))
    )
    parsed_df = df.withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "trained": extract_loss_text(col("segments")),
        }
    )
    actual = index_by_id(parsed_df, "turns", "trained")
    assert actual.pop(1) == (
        [(role or "", text or "") for role, text in messages],
        "".join(text or "" for role, text in messages if role == "assistant"),
    )
    assert actual == {2: ([("user", text) for text in ("a", "a", "b", "last")], "")}


def test_reports_first_out_of_order_turn(spark):
    orders = [
        "system user assistant",
        "user assistant tool assistant",
        "user",
        "user user",
        "assistant",
        "user system",
    ]
    rows = [
        (conv, turn, role, "hi")
        for conv, order in enumerate(orders)
        for turn, role in enumerate(order.split())
    ]
    actual = index_by_id(
        format_chats(spark.createDataFrame(rows, SCHEMA)),
        "is_valid",
        "is_complete",
        "first_bad_turn",
    )
    assert [actual[conv] for conv in range(3)] == [
        (True, True, None),
        (True, True, None),
        (True, False, None),
    ]
    assert [actual[conv] for conv in range(3, 6)] == [
        (False, False, 1),
        (False, False, 0),
        (False, False, 1),
    ]


def test_validates_and_segments_long_conversations_in_chunks(spark):
    role_expr = (
        "IF(id % 2 = 0 OR (conv_id = 1 AND id = 4097), 'user', 'assistant') AS role"
    )
    turns_df = spark.range(9000).selectExpr("id", "explode(array(0, 1)) AS conv_id")
    turns_df = turns_df.selectExpr(
        "conv_id", "id - 2000 AS turn", role_expr, "'hi' AS text"
    )
    assert index_by_id(
        validate_turn_order(turns_df), "is_complete", "first_bad_turn"
    ) == {0: (True, None), 1: (False, 4097)}
    assert (
        build_turn_segments(turns_df)
        .filter("conv_id = 0")
        .selectExpr("inline(segments)")
        .filter("loss")
        .count()
        == 4500
    )
    assert format_chats(turns_df.filter("turn IS NULL")).collect() == []


def test_custom_template_sets_markers_and_loss_mask(spark):
    template = replace(
        INSTRUCT,
        roles={
            "user": Markers("<u>", "<e>"),
            "assistant": Markers("<a>", "<e>", True, True),
        },
    )
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "<a>?"), (1, 1, "assistant", "no")], SCHEMA
    )
    chat = format_chats(turns_df, template).first()
    assert chat.formatted == r"<s><u>\4;?<e><a>no<e>"
    assert [segment.text for segment in chat.segments if segment.loss] == ["no", "<e>"]


@pytest.mark.parametrize(
    "markers", [("[ROLE]", "x"), ("1.", "x"), ("<u>", "\\"), ("", "x")]
)
def test_rejects_template_with_unparseable_markers(markers):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCT, roles={"user": Markers(*markers)})
