"""Deduplicate lines across documents to remove boilerplate such as menus, footers and cookie notices.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position,
so each line's first occurrence precedes its duplicates. The result for each document is a run-length
encoded bitmap of the lines to keep. Everything runs in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from candlemill.functions.sql import (
    CUMULATIVE_FRAME,
    exprs,
    literal,
    evaluate_once,
    over,
)
from candlemill.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    gaps,
    join_by_id,
    select_texts,
)
from candlemill.session import get_shuffle_partitions, staged

# Two 64-bit hashes give 128 bits, so a collision is unlikely even with 10^13 lines.
_HASH_COLUMNS = ("high", "low")
_LINES = r"split(text, '\n')"
_SAMPLED_LINES_PER_PARTITION = 1000


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return one row per `doc_id` with `n_lines`, `n_dropped` and `keep`, the (`start`, `length`) runs of kept lines.

    The deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased. A key of at
    least `min_length` code points is kept only in the smallest `doc_id` that contains it, including any
    repeats within that document. Null or empty text counts as one empty line, and text is never truncated.
    Duplicate rows count once, rows with a null id are dropped, and empty input gives an empty result.
    """
    lines = staged(_hash_lines(select_texts(docs), min_length), "line-hashes")
    duplicates = _find_duplicate_lines(lines.filter("high IS NOT NULL").drop("n_lines"))
    line_counts = lines.filter("line = 0").select("doc_id", "n_lines")
    per_document = (
        line_counts.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            *exprs(
                "max(n_lines) AS n_lines", "sort_array(collect_set(line)) AS dropped"
            )
        )
    )
    return per_document.selectExpr(
        "doc_id",
        "CAST(n_lines AS BIGINT) AS n_lines",
        "CAST(size(dropped) AS BIGINT) AS n_dropped",
        f"{gaps('dropped', 'transform(dropped, line -> line + 1)', 'n_lines')} AS keep",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Join `docs` to `bitmaps` and return the bitmap columns along with the deduplicated `text`."""
    joined = join_by_id(select_texts(docs), bitmaps).selectExpr(
        *bitmaps.columns, f"{evaluate_once(_LINES)} AS lines"
    )
    retained_lines = (
        "flatten(transform(keep, run -> slice(lines, run.start + 1, run.length)))"
    )
    return joined.selectExpr(
        *bitmaps.columns, rf"array_join({retained_lines}, '\n') AS text"
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Hash the normalized lines that have at least `min_length` code points.

    A shorter first line is kept with a null `high` hash, so that every document has a row.
    """
    lines = texts.selectExpr("doc_id", f"{_LINES} AS lines").selectExpr(
        "doc_id", "size(lines) AS n_lines", "posexplode(lines) AS (line, content)"
    )
    position_cols = ("doc_id", "n_lines", "line")
    stripped = lines.selectExpr(
        *position_cols, f"btrim(content, {literal(WHITE_SPACE)}) AS content"
    )
    keys = stripped.filter(f"line = 0 OR length(content) >= {min_length}").selectExpr(
        *position_cols,
        f"IF(length(content) >= {min_length}, {ascii_lower('content')}, NULL) AS key",
    )
    return keys.selectExpr(
        *position_cols,
        "nvl2(key, xxhash64(key), NULL) AS high",
        "xxhash64(1, key) AS low",
    )


def _find_skewed_lines(lines: DataFrame) -> DataFrame:
    """Return the line hashes that would fill at least a tenth of a partition, each with its smallest `doc_id`.

    These hot keys are detected by sampling, and there are at most ten per partition. The selection
    affects only load balancing, not the result.
    """
    num_partitions = get_shuffle_partitions(lines)
    total = max(lines.count(), 1)
    sample_size = min(total, _SAMPLED_LINES_PER_PARTITION * num_partitions)
    counts = lines.sample(sample_size / total, seed=0).groupBy(*_HASH_COLUMNS).count()
    hot_keys = counts.filter(
        col("count") > max(1, sample_size / (10 * num_partitions))
    ).drop("count")
    return (
        lines.join(broadcast(hot_keys), list(_HASH_COLUMNS))
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("doc_id").alias("known_owner"))
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the `doc_id` and `line` of each line that also appears in a smaller `doc_id`.

    To avoid skew, hot keys are further range-partitioned by document, so one may span many partitions.
    """
    with_hot_keys = lines.join(
        broadcast(_find_skewed_lines(lines)), list(_HASH_COLUMNS), "left"
    )
    partitioned = with_hot_keys.selectExpr(
        "*", "nvl2(known_owner, doc_id, 0) AS cut"
    ).repartitionByRange(*_HASH_COLUMNS, "cut")
    first_doc_id = f"first(doc_id) {over([*_HASH_COLUMNS, 'cut'], 'doc_id, line', CUMULATIVE_FRAME)}"
    with_first_doc = partitioned.selectExpr(
        "doc_id", "line", f"coalesce(known_owner, {first_doc_id}) AS owner"
    )
    return with_first_doc.filter("doc_id > owner").drop("owner")
