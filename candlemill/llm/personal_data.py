"""Detect personal data (PII) with regexes, then bootstrap context patterns from the matches to find more.

1. Strict rules find the *seeds*: email and IP addresses, card and phone numbers, and values assigned
   to a credential name. Any other token that could be an identifier is a *candidate*.
2. The words around each mention, combined with the identifier's coarse shape, form its *patterns*,
   such as "call <number>". Patterns and distinct identifiers, the *instances*, form a bipartite graph.
3. A pattern is scored by the fraction of its instances known to be of one kind. Trusted patterns propagate
   their kind to their other instances, which provide evidence for more patterns in the next pass (based on
   Agichtein and Gravano, "Snowball", 2000). This catches numbers in local formats and mistyped card numbers.

Everything runs in Spark SQL. Only mentions are shuffled, plus the texts if redacted output is requested.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from candlemill.functions.sql import CUMULATIVE_FRAME, exprs, literal, over
from candlemill.llm.documents import extract_matches, select_texts
from candlemill.operators.joins import join_totals
from candlemill.session import staged

# These regexes never backtrack or restart inside a token, so long tokens match in linear time without growing the stack.
STRICT_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Matches a token containing a digit or an at sign, or groups of digits separated by single spaces.
CANDIDATE_REGEX = r"(?<![\w.%+@/-])(?=\(?[A-Za-z_.%+/-]*+[0-9@])(?:[\w.%+@/-]++|\([0-9]++\)|(?<=[0-9)])\x20(?=\(?[0-9]))++"
CREDENTIAL_NAMES = (
    "token",
    "secret",
    "password",
    "passwd",
    "api_key",
    "apikey",
    "access_key",
)

_CANDIDATE = "candidate"
_TEXT_KEY = ["doc_id", "version"]
_CONTEXT_CHARS = 64
_DIGIT = "int(substr(digits, -place, 1))"
_LUHN_TERM = f"IF(place % 2 = 1, {_DIGIT}, 2 * {_DIGIT} - IF({_DIGIT} > 4, 9, 0))"
_IS_VALID = {
    "email": "true",
    "ip": "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    "card": "IF(length(digits) BETWEEN 16 AND 19, "
    f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {_LUHN_TERM}) % 10 = 0, false)",
    "phone": "length(digits) BETWEEN 8 AND 15",
    _CANDIDATE: "length(value) >= 6 AND (length(digits) >= 4 OR contains(value, '@'))",
}
_SHAPE = """CASE WHEN contains(value, '@') THEN '<address>'
                 WHEN value RLIKE '[A-Za-z]' THEN '<code>'
                 WHEN length(digits) >= 14 THEN '<long number>'
                 WHEN value RLIKE '^[0-9]++[.][0-9.]++$' THEN '<dotted number>'
                 ELSE '<number>' END"""
# Context window sizes: the number of words before and after the identifier in each pattern.
_PATTERN_WORDS = ((1, 0), (2, 0), (1, 1), (0, 2))


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern is trusted if at least `min_support` known instances of one kind give it a score of at least
    `min_score`. The instances it discovers get a confidence of `damping` times its score, so confidence decays
    with distance from the seeds. Bootstrapping stops when a pass finds nothing new, or after `passes` iterations.
    """

    min_score: float = 0.5
    min_support: int = 3
    damping: float = 0.9
    passes: int = 5

    def __post_init__(self) -> None:
        if (
            not (0 < self.min_score <= 1 and 0 < self.damping <= 1)
            or min(self.min_support, self.passes) < 1
        ):
            raise ValueError(
                f"min_score and damping must lie in (0, 1], and the counts must be at least 1: {self}"
            )


class Findings(NamedTuple):
    """Each row's `doc_id`, `spans` and `redacted` text, and each trusted `pattern` with its `kind` and `score`."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> Findings:
    """Detect and redact personal data in each text, and return the results with the learned patterns.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `confidence`, and `is_strict`, which
    is true if it matches one of the `STRICT_REGEXES`. Strict matches are leftmost and non-overlapping within a
    kind, and substrings of a match that fails validation are not retried. Non-strict spans never overlap strict
    ones. Spans are sorted by kind, in `STRICT_REGEXES` order, then by start. Every occurrence of a discovered
    identifier is marked, and ties between kinds go to the one that sorts last alphabetically.

    Redaction replaces each span with a placeholder such as `<EMAIL>`. Overlapping spans share the placeholder
    of the first span, or of the longest if they have the same start. All other code points are unchanged.

    Null or empty texts have no spans and are redacted to the empty string. Texts are never truncated.
    Duplicate rows each get the same result and do not inflate pattern scores. Rows without an id are
    dropped, other columns are ignored, and empty input produces empty results.
    """
    texts = select_texts(docs).selectExpr("*", "xxhash64(text) AS version")
    mentions = staged(_extract_mentions(texts), "personal-mentions")
    labeled, patterns = _bootstrap_patterns(mentions, config)

    strict = mentions.filter("is_strict").withColumn("confidence", lit(1.0))
    non_strict = join_totals(
        mentions.filter("NOT is_strict").drop("kind"), labeled, ["instance"]
    )
    rank = f"nullif(array_position(array({', '.join(map(literal, STRICT_REGEXES))}), kind), 0)"
    span = "struct(kind, start, end, confidence, is_strict) AS span"
    sorted_spans = f"sort_array(collect_list(struct(coalesce({rank}, {len(STRICT_REGEXES) + 1}), {span}))).span AS spans"
    doc_spans = (
        strict.unionByName(non_strict).groupBy(*_TEXT_KEY).agg(expr(sorted_spans))
    )
    documents = texts.join(doc_spans.hint("merge"), _TEXT_KEY, "left").withColumn(
        "redacted", expr(_redact_text())
    )
    return Findings(
        documents.selectExpr("doc_id", "coalesce(spans, array()) AS spans", "redacted"),
        patterns,
    )


def _redact_text() -> str:
    """Build a SQL expression that replaces the nullable `spans` in `text` with placeholders.

    Runs in time linear in the text length. The text is sliced as UTF-32 bytes because taking substrings
    directly would recount code points for every span.
    """
    sorted_spans = "sort_array(transform(spans, span -> struct(span.start, -span.end AS brevity, span.end, span.kind)))"
    # A span opens a new placeholder if the number of spans ended by its start equals the number that precede it.
    opening = (
        "filter(ordered, (span, place) -> place = 0 OR ends[place - 1] <= span.start)"
    )
    closing = "filter(ends, (stop, place) -> coalesce(get(ordered, place + 1).start >= stop, true))"
    gap_end = "coalesce(4 * get(opening, place).start, length(wide))"
    # The decoder strips a leading byte order mark, so prepend one to each slice to preserve any in the text itself.
    gap_text = f"decode(X'0000FEFF' || substr(wide, int(4 * since + 1), int({gap_end} - 4 * since)), 'UTF-32')"
    segment = (
        f"concat_ws('', {gap_text}, '<' || upper(get(opening, place).kind) || '>')"
    )
    redacted = f"array_join(transform(array_prepend(closing, 0L), (since, place) -> {segment}), '')"
    bindings = {
        "ordered": sorted_spans,
        "ends": "sort_array(spans.end)",
        "opening": opening,
        "closing": closing,
    }
    # Bind each subexpression to a lambda argument so that it is evaluated once rather than per span.
    for name, value in reversed(
        (bindings | {"wide": "encode(text, 'UTF-32')"}).items()
    ):
        redacted = f"transform(array({value}), {name} -> {redacted})[0]"
    return f"IF(spans IS NULL, text, {redacted})"


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return every regex match with its regex name (`form`), its `start` and the context `before` and `after` it."""

    def split_expr(regex: str) -> str:
        return f"named_struct('found', {extract_matches('text', regex)}, 'gaps', split(text, {literal(regex)}, -1))"

    regexes = STRICT_REGEXES | {_CANDIDATE: CANDIDATE_REGEX}
    split_texts = texts.filter("text RLIKE '[0-9@]'").selectExpr(
        *_TEXT_KEY,
        f"explode(map({', '.join(f'{literal(name)}, {split_expr(regex)}' for name, regex in regexes.items())}))",
    )
    match_structs = f"""transform(value.found, (found, number) -> named_struct(
        'number', number, 'found', found, 'skipped', length(value.gaps[number]),
        'before', right(value.gaps[number], {_CONTEXT_CHARS}),
        'after', left(value.gaps[number + 1], {_CONTEXT_CHARS})))"""
    matches = (
        split_texts.selectExpr(*_TEXT_KEY, "key AS form", f"inline({match_structs})")
        .distinct()
        .repartition(*_TEXT_KEY)
    )
    end = f"sum(skipped + length(found)) {over([*_TEXT_KEY, 'form'], 'number', CUMULATIVE_FRAME)}"
    return matches.selectExpr("*", f"{end} - length(found) AS start")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return the valid matches with their `instance` and `patterns`. `kind` is null except for seeds."""
    checks = " ".join(
        f"WHEN '{name}' THEN {check}" for name, check in _IS_VALID.items()
    )
    valid = (
        _extract_matches(texts)
        .selectExpr("*", f"form != '{_CANDIDATE}' AS is_strict")
        .selectExpr(
            "*", "IF(is_strict, found, trim(TRAILING ' ._%+@/-' FROM found)) AS value"
        )
        .selectExpr(
            "*",
            "start + length(value) AS end",
            "regexp_replace(value, '[^0-9]+', '') AS digits",
        )
        .filter(f"CASE form {checks} END")
    )
    prev_strict_end = f"max(IF(is_strict, end, NULL)) {over(_TEXT_KEY, 'start')}"
    next_strict_start = (
        f"min(IF(is_strict, start, NULL)) {over(_TEXT_KEY, 'start DESC')}"
    )
    flagged = valid.selectExpr(
        "*",
        f"coalesce({prev_strict_end} > start OR {next_strict_start} < end, false) AS is_taken",
    )
    credential_regex = literal(
        rf"""(?i)(?:{"|".join(CREDENTIAL_NAMES)})["']?\s*[:=]\s*["']?\z"""
    )
    return flagged.filter("is_strict OR NOT is_taken").selectExpr(
        *_TEXT_KEY,
        "start",
        "end",
        "is_strict",
        f"CASE WHEN is_strict THEN form WHEN before RLIKE {credential_regex} THEN 'secret' END AS kind",
        "xxhash64(lower(translate(value, ' ()-', ''))) AS instance",
        f"array_compact(array({', '.join(_context_pattern(*window) for window in _PATTERN_WORDS)})) AS patterns",
    )


def _context_pattern(words_before: int, words_after: int) -> str:
    """Build a SQL expression for an identifier's shape surrounded by the given number of context words.

    Words are lowercased and stripped of punctuation. The result is null if there are too few words.
    """
    before, after = (
        extract_matches(f"lower({side})", r"\p{L}+") for side in ("before", "after")
    )
    parts = f"concat(slice({before}, {-max(words_before, 1)}, {words_before}), array({_SHAPE}), "
    parts += f"slice({after}, 1, {words_after}))"
    return f"IF(size({parts}) = {words_before + 1 + words_after}, array_join({parts}, ' '), NULL)"


def _bootstrap_patterns(
    mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each labeled `instance` with its `kind` and `confidence`, along with the trusted patterns.

    Both steps of a pass are a join and an aggregation over the distinct edges, so partial aggregation
    handles the skew from patterns or instances that appear in most documents.
    """
    edges = staged(
        mentions.selectExpr("instance", "explode(patterns) AS pattern").distinct(),
        "personal-edges",
    )
    instance_counts = edges.groupBy("pattern").agg(expr("count(*) AS instances"))
    instance_counts = staged(
        instance_counts.filter(f"instances >= {config.min_support}"),
        "personal-patterns",
    )

    def select_best_labels(labels: DataFrame) -> DataFrame:
        best = labels.groupBy("instance").agg(
            expr("max(struct(confidence, kind)) AS best")
        )
        return staged(
            best.selectExpr("instance", "best.kind", "best.confidence"),
            "personal-instances",
        )

    labeled = select_best_labels(
        mentions.filter("kind IS NOT NULL").selectExpr(
            "instance", "kind", "1D AS confidence"
        )
    )
    count = labeled.count()
    for _ in range(config.passes):
        # Decimal sums are order-independent. Adding 1 to the denominator keeps the scores of rare patterns low.
        votes = join_totals(edges, labeled, ["instance"]).groupBy("pattern", "kind")
        evidence = votes.agg(
            *exprs(
                "count(*) AS support", "sum(CAST(confidence AS DECIMAL(7,6))) AS belief"
            )
        )
        scored = evidence.join(instance_counts, "pattern").selectExpr(
            "*", "double(belief) / (instances + 1) AS score"
        )
        is_trusted = f"support >= {config.min_support} AND score >= {config.min_score}D"
        trusted = staged(scored.filter(is_trusted).drop("belief"), "personal-trusted")
        inferred = join_totals(edges, trusted, ["pattern"]).selectExpr(
            "instance", "kind", f"{config.damping} * score"
        )
        labeled = select_best_labels(labeled.union(inferred))
        prev_count, count = count, labeled.count()
        if count == prev_count:
            break
    return labeled, trusted
