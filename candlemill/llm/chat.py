"""Format conversations as training text with a per-segment loss mask.

Templates are declarative: markers for each role, plus a finite-state machine that defines which role
may speak next. A turn's markers depend only on its role, so each row is rendered independently.
Validation sorts only the roles, one chunk of turns at a time. Control strings in message text are
escaped, so a speaker cannot inject a turn and formatted text can be parsed back losslessly. Everything
runs in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    expr,
    flatten,
    get,
    lit,
    map_from_arrays,
    map_keys,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

_ESCAPE = "\\"
_REJECT_STATE = ""
_CHUNK_BITS = 10


@dataclass(frozen=True)
class Markers:
    """The delimiters around a role's text, and whether the loss applies to the text and to the closing marker."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template. `transitions` maps a state and a role to the next state, beginning at `start`.

    A role without its own markers is rendered by name, between the `unknown_role` markers.
    """

    prologue: str
    roles: Mapping[str, Markers]
    unknown_role: Markers
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    complete: tuple[str, ...]

    def __post_init__(self) -> None:
        markers = [*self.roles.values(), self.unknown_role]
        openings = [marker.opening for marker in markers]
        delimiters = [self.prologue, *openings, *(marker.closing for marker in markers)]
        if not self.unknown_role.closing or any(
            sum(opening in text for text in delimiters) > 1 for opening in openings
        ):
            raise ValueError(
                "each opening marker must be unlike all other markers, and a role's name needs an end"
            )
        if any(
            _ESCAPE in text or text[0] in "0123456789;" for text in self.control_strings
        ):
            raise ValueError(
                "a marker must hold no backslash and start with neither a digit nor a semicolon"
            )

    @property
    def control_strings(self) -> list[str]:
        markers = [*self.roles.values(), self.unknown_role]
        delimiters = [
            self.prologue,
            *(text for marker in markers for text in (marker.opening, marker.closing)),
        ]
        return [text for text in dict.fromkeys(map(str.strip, delimiters)) if text]

    @property
    def escapes(self) -> list[tuple[str, str]]:
        """The backslash and each control string, paired with their escape sequences."""
        return [
            (text, f"{_ESCAPE}{index};")
            for index, text in enumerate([_ESCAPE, *self.control_strings])
        ]


INSTRUCT = Template(
    prologue="<s>",
    roles={
        "system": Markers("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": Markers("[INST] ", " [/INST]"),
        "assistant": Markers("[REPLY] ", "</s>", loss=True),
        "tool": Markers("[TOOL] ", " [/TOOL]"),
    },
    unknown_role=Markers("[ROLE]", "[/ROLE]"),
    transitions={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    start="new",
    complete=("answered",),
)


def build_turn_segments(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Return `conv_id`, `turn` and `segments` (`text`, `loss`) for each input row (`conv_id`, `turn`, `role`, `text`).

    This needs no shuffle and handles conversations of any length. A null role or text is treated as
    empty, rows with a null `conv_id` are dropped, and other columns are ignored.
    """
    return _pack_turns(turns).select(
        "conv_id",
        "spoken.turn",
        _render_turn(col("spoken"), template).alias("segments"),
    )


def validate_turn_order(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Validate each conversation's role sequence against the state machine, returning one row per `conv_id`.

    Roles are ordered by `turn` (nulls last), then by name. `first_bad_turn` is the zero-based position of the
    first rejected turn, and `is_valid` is true if there is none. `is_complete` is true if the conversation also
    ends in a complete state. Each chunk of turns is evaluated from every state and the results are composed,
    so a conversation of any length can be split across tasks.
    """
    transitions = _map_literal(
        {
            state: _map_literal(edges)
            for state, edges in template.transitions.items()
            if edges
        }
    )

    def make_state(state: Column, accepted_count: Column) -> Column:
        return struct(
            coalesce(state, lit(_REJECT_STATE)).alias("state"),
            accepted_count.cast("bigint").alias("accepted"),
        )

    def apply_turn(acc: Column, turn: Column) -> Column:
        next_state = try_element_at(
            try_element_at(transitions, acc["state"]), turn["role"]
        )
        return make_state(
            next_state, acc["accepted"] + next_state.isNotNull().cast("int")
        )

    def apply_chunk(acc: Column, chunk: Column) -> Column:
        outcome = try_element_at(
            map_from_arrays(map_keys(transitions), chunk["outcomes"]), acc["state"]
        )
        return make_state(
            outcome["state"], acc["accepted"] + coalesce(outcome["accepted"], lit(0))
        )

    chunk_key = expr(
        f"struct(spoken.unnumbered, shiftright(spoken.turn, {_CHUNK_BITS}) AS number) AS stretch"
    )
    roles = expr("sort_array(collect_list(struct(spoken.turn, spoken.role))) AS roles")
    outcomes = transform(
        map_keys(transitions),
        lambda state: aggregate("roles", make_state(state, lit(0)), apply_turn),
    )
    chunks = (
        _pack_turns(turns)
        .groupBy("conv_id", chunk_key)
        .agg(roles)
        .withColumn("outcomes", outcomes)
    )
    chats = chunks.groupBy("conv_id").agg(
        expr("sort_array(collect_list(struct(stretch, outcomes))) AS stretches")
    )
    evaluated = chats.withColumn(
        "end",
        aggregate("stretches", make_state(lit(template.start), lit(0)), apply_chunk),
    )
    final_state = col("end.state")
    return evaluated.select(
        "conv_id",
        (final_state != _REJECT_STATE).alias("is_valid"),
        final_state.isin(*template.complete).alias("is_complete"),
        when(final_state == _REJECT_STATE, col("end.accepted")).alias("first_bad_turn"),
    )


def format_chats(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Build one training example per `conv_id`.

    Each row has `segments`, their concatenation `formatted`, and the `validate_turn_order` columns. Invalid
    conversations are still formatted in full, so the caller decides how to handle them. Turns are ordered
    by `turn` (nulls last), then by role and text. Duplicate rows count as separate turns, and empty input
    gives an empty result. Each example is a single value, which Spark limits to 2 GB; use
    `build_turn_segments` for longer conversations.
    """
    chats = (
        _pack_turns(turns)
        .groupBy("conv_id")
        .agg(sort_array(collect_list("spoken")).alias("turns"))
    )
    segments = flatten(transform("turns", lambda turn: _render_turn(turn, template)))
    segmented = chats.select(
        "conv_id",
        array_prepend(segments, _make_segment(lit(template.prologue))).alias(
            "segments"
        ),
    )
    formatted = segmented.withColumn("formatted", array_join("segments.text", ""))
    return formatted.join(
        validate_turn_order(turns, template).hint("shuffle_hash"), "conv_id"
    )


def parse_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """Parse formatted text back into turns (`role`, `text`) using only its markers."""
    openings = [
        markers.opening for markers in (*template.roles.values(), template.unknown_role)
    ]
    body = substr(formatted, lit(len(template.prologue) + 1))
    rendered_turns = split(body, f"(?={'|'.join(map(re.escape, openings))})")

    def make_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), unescape(text, template).alias("text"))

    def parse_turn(rendered: Column) -> Column:
        fallback = template.unknown_role
        role_and_text = split(
            substr(rendered, lit(len(fallback.opening) + 1)),
            re.escape(fallback.closing),
            2,
        )
        result = make_turn(
            unescape(get(role_and_text, 0), template), get(role_and_text, 1)
        )
        for role, markers in template.roles.items():
            length = F.length(rendered) - len(markers.opening) - len(markers.closing)
            text = substr(rendered, lit(len(markers.opening) + 1), length)
            result = when(
                rendered.startswith(markers.opening), make_turn(lit(role), text)
            ).otherwise(result)
        return result

    return transform(rendered_turns, parse_turn)


def extract_loss_text(segments: Column, template: Template = INSTRUCT) -> Column:
    """Concatenate the segments that contribute to the loss, in order, and unescape the result."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return unescape(array_join(loss_segments["text"], ""), template)


def escape(text: Column, template: Template) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])),
        template.escapes,
        text,
    )


def unescape(text: Column, template: Template) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[1]), lit(pair[0])),
        template.escapes[::-1],
        text,
    )


def _make_segment(text: Column, loss: bool = False) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _render_turn(turn: Column, template: Template) -> Column:
    text = escape(turn["text"], template)
    fallback = template.unknown_role
    header = concat(
        lit(fallback.opening), escape(turn["role"], template), lit(fallback.closing)
    )
    result = array(_make_segment(header), _make_segment(text))
    for role, markers in template.roles.items():
        opening = _make_segment(lit(markers.opening))
        closing = _make_segment(lit(markers.closing), markers.closing_loss)
        result = when(
            turn["role"] == role,
            array(opening, _make_segment(text, markers.loss), closing),
        ).otherwise(result)
    return result


def _pack_turns(turns: DataFrame) -> DataFrame:
    """Pack each turn into a `spoken` struct that sorts in conversation order."""
    fields = "turn IS NULL AS unnumbered, turn, coalesce(role, '') AS role, coalesce(text, '') AS text"
    return turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id", f"struct({fields}) AS spoken"
    )


def _map_literal(entries: Mapping[str, Column | str]) -> Column:
    return create_map(*(lit(part) for entry in entries.items() for part in entry))
