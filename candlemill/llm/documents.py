"""Shared helpers for document operators: input normalization, joins and SQL text expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.sql import literal

WHITE_SPACE = " \t\n\x0b\x0c\r"
TOKEN = r"[^\x20\x09-\x0D]+"


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, dropping rows with a null id and treating null text as empty."""
    columns = expr("CAST(doc_id AS BIGINT) AS doc_id"), expr(
        "coalesce(text, '') AS text"
    )
    return docs.filter("doc_id IS NOT NULL").select(*columns, *extra_columns)


def join_by_id(docs: DataFrame, metadata: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to narrow `metadata` rows on `doc_id`, using a shuffle hash join to avoid sorting the text.

    `metadata` grows with the corpus and must not be broadcast. Without the hint, Spark would decide
    based on its compressed size.
    """
    return docs.join(metadata.hint("shuffle_hash"), "doc_id", how)


def filter_by_ids(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `doc_id` appears in `selected_ids`."""
    return join_by_id(docs, selected_ids.select("doc_id"), "left_semi").select(
        *map(quoted, docs.columns)
    )


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def ascii_lower(text: str) -> str:
    """Return a SQL expression that lowercases only A-Z. Pure ASCII text uses the equivalent, much faster `lower`."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(length({text}) = octet_length({text}), lower({text}), {translated})"


def extract_matches(text: str, pattern: str) -> str:
    """Return a SQL expression for the array of all matches of `pattern` in `text`."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def gaps(starts: str, ends: str, length: str) -> str:
    """Return a SQL array of the (`start`, `length`) ranges in `[0, length)` not covered by sorted, disjoint spans."""
    gap_lambda = "(start, stop) -> named_struct('start', start, 'length', stop - start)"
    all_gaps = f"zip_with(array_prepend({ends}, 0), array_append({starts}, {length}), {gap_lambda})"
    return f"filter({all_gaps}, gap -> gap.length > 0)"
