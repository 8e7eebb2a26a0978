"""PII detection and redaction using only native Spark expressions.

Validated regex matches identify email addresses, IP addresses, card numbers, phone numbers and secrets. These
seed a bootstrapping algorithm (Brin, 1998; Agichtein and Gravano, 2000). The words around a seed become
context patterns, each linked to every identifier that occurs in that context. A pattern's confidence depends on
the share of its identifiers that are known, and an identifier takes the confidence of its best pattern. Scores
propagate over this graph until they converge, which detects identifiers in formats the regexes do not cover.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.sql import aliased_columns
from tillstream.llm.columns import (
    bind_once,
    extract_substrings,
    temp_column_name,
    sanitize_text,
)
from tillstream.operators.groups import last_row_per_key
from tillstream.session import materialize

# Possessive quantifiers and lookbehinds don't change the matches. They prevent quadratic time and deep recursion on long runs.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Matches values assigned to credential-like names (either quoted, or long and containing a digit) and well-known key formats.
SECRET_PATTERN = (
    r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)[\"']?[ \t]*+[:=][ \t]*+"
    r"(?:\"[^\"\s]{8,}+\"|'[^'\s]{8,}+'|(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+=*+)"
    r"|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}+"
    r"|-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,16}PRIVATE KEY-----"
)
LEARNED_PREFIX = "likely_"

# Matches candidate identifiers: a word containing a digit or an at sign, plus any digit groups that follow it.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9._%+@/-])(?=\(?[\p{L}._%+/-]*+[0-9@])[+(]?[\p{L}0-9]++"
    r"(?:(?:[._%+@/-]{1,2}|(?<=[0-9])[ ()]{1,2}(?=[0-9]))[\p{L}0-9]++)*+"
)
# Every built-in pattern requires at least one of these characters.
_PREFILTER_PATTERN = "[0-9@:=_K]"
_DIGITS_EXPR = "regexp_replace(value, '[^0-9]', '')"
_VALIDATION_EXPRS = {
    "email": "true",
    "ip": "forall(split(value, '[.]'), part -> CAST(part AS double) <= 255)",
    "card": f"length({_DIGITS_EXPR}) BETWEEN 14 AND 19 AND luhn_check({_DIGITS_EXPR})",
    "phone": f"length({_DIGITS_EXPR}) BETWEEN 10 AND 15",
    "secret": "true",
}
# Pseudocount of unknown identifiers added to each pattern when computing its confidence.
_CONFIDENCE_SMOOTHING = 2


@dataclass(frozen=True)
class _DetectionConfig:
    min_confidence: float
    passes: int | None
    candidate: str
    least_chars: int


def _document_key(text: str) -> Column:
    """Build a non-null join key that uses the text hash to distinguish rows with the same id."""
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(sanitize_text(text)).alias("text_hash"),
    )


def _extract_matches(kind: str, pattern: str) -> Column:
    """Extract all matches in `text` and the gaps around them, which provide their offsets and context."""
    return F.struct(
        F.lit(kind).alias("kind"),
        F.regexp_extract_all("text", F.lit(pattern), 0).alias("values"),
        F.split("text", pattern).alias("gaps"),
    )


def _context_patterns(text_before: Column, text_after: Column) -> Column:
    """Return a mention's context patterns: the previous word, the previous two words, and one word on each side.

    Words are runs of letters. They count as adjacent if separated by at most four other characters.
    """

    def extract_prefix(text: Column, pattern: str) -> Column:
        return bind_once(
            F.regexp_extract(text, rf"\A{pattern}", 0),
            lambda prefix: F.when(prefix != "", prefix),
        )

    def build_contexts(reversed_text: Column) -> Column:
        prev_word, prev_two_words = (
            F.reverse(extract_prefix(reversed_text, pattern))
            for pattern in (first_word_regex, first_word_regex + next_word_regex)
        )
        contexts = F.array(
            prev_word,
            prev_two_words,
            F.concat(
                prev_word, F.lit("\t"), extract_prefix(text_after, next_word_regex)
            ),
        )
        return F.transform(F.array_compact(contexts), F.lower)

    # Reverse the preceding text so the regex can anchor at the start instead of scanning all of it.
    first_word_regex = r"\P{L}{0,4}+\p{L}++"
    next_word_regex = r"\P{L}{1,4}+\p{L}++"
    return bind_once(
        extract_prefix(
            F.reverse(text_before), f"{first_word_regex}(?:{next_word_regex})?"
        ),
        build_contexts,
    )


def _extract_mentions(
    docs: DataFrame, text: str, config: _DetectionConfig
) -> DataFrame:
    """Return (document, kind, start, end, value, patterns) for seeds and for candidates that do not overlap a seed."""
    regexes = {**PII_PATTERNS, "secret": SECRET_PATTERN, "candidate": config.candidate}
    validation_exprs = {
        **_VALIDATION_EXPRS,
        "candidate": f"length(value) >= {config.least_chars:d}",
    }
    matches_by_kind = F.array(
        *(_extract_matches(kind, pattern) for kind, pattern in regexes.items())
    )
    matches = (
        docs.select(
            _document_key(text).alias("document"), sanitize_text(text).alias("text")
        )
        .filter(
            F.col("text").rlike(_PREFILTER_PATTERN)
            if config.candidate == CANDIDATE_PATTERN
            else F.lit(True)
        )
        .select("document", F.inline(matches_by_kind))
        .selectExpr(
            "document",
            "kind",
            "posexplode(arrays_zip(values, gaps, slice(gaps, 2, size(gaps))))",
        )
        .filter("col.values IS NOT NULL")
        .select(
            "document",
            "kind",
            "pos",
            *aliased_columns(value="col.values", gap="length(col.gaps)"),
            _context_patterns(F.col("col.gaps"), F.col("col.2")).alias("patterns"),
        )
        .distinct()
    )
    # Each window covers a single document's matches. Matches that fail validation still count towards the offsets.
    end_offset = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("document", "kind").orderBy("pos")
    )
    valid_matches = (
        matches.repartition("document")
        .withColumn("end", end_offset.cast("int"))
        .filter(
            f"CASE kind {' '.join(f'WHEN {kind!r} THEN {check}' for kind, check in validation_exprs.items())} END"
        )
        .withColumn("start", F.col("end") - F.length("value"))
    )
    is_seed = F.col("kind") != "candidate"
    document_window = Window.partitionBy("document")
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        document_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        document_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    return (
        valid_matches.withColumn("keep", is_seed | ~overlaps_seed)
        .filter("keep")
        .select("document", "kind", "start", "end", "value", "patterns")
    )


def _bootstrap_identifiers(mentions: DataFrame, config: _DetectionConfig) -> DataFrame:
    """Return (value, kind, score) for non-seed identifiers that occur in high-confidence context patterns.

    Scores are computed as integer percentages that never decrease, which guarantees convergence.
    """
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "value", "kind")
        .groupBy("pattern", "value")
        .agg(*aliased_columns(seed_kind="min(nullif(kind, 'candidate'))"))
    )
    learned_identifiers = mentions.selectExpr("value", "kind", "0L AS score").limit(0)
    for _ in count() if config.passes is None else range(config.passes):
        scored_edges = edges.join(learned_identifiers, "value", "left").selectExpr(
            "pattern",
            "coalesce(seed_kind, kind) AS kind",
            "if(seed_kind IS NULL, score, 100) AS score",
        )
        pattern_stats = scored_edges.groupBy("pattern", "kind").agg(
            *aliased_columns(identifiers="count(*)", score="sum(score)")
        )
        confident_patterns = materialize(
            pattern_stats.groupBy("pattern")
            .agg(
                *aliased_columns(
                    kind="max(struct(score, kind)).kind",
                    score=f"max(score) div (sum(identifiers) + {_CONFIDENCE_SMOOTHING})",
                )
            )
            .filter(F.col("score") / 100 >= config.min_confidence)
        )
        if confident_patterns.isEmpty():
            break
        matched_candidates = edges.filter("seed_kind IS NULL").join(
            confident_patterns, "pattern"
        )
        candidate_scores = matched_candidates.selectExpr(
            "value", "kind", "score", "false AS is_old"
        ).union(learned_identifiers.selectExpr("*", "true"))
        best_scores = materialize(
            last_row_per_key(candidate_scores, ["value"], ["score", "is_old", "kind"])
        )
        if best_scores.filter("NOT is_old").isEmpty():
            break
        learned_identifiers = best_scores.select(*learned_identifiers.columns)
    return learned_identifiers.withColumn("score", F.col("score") / 100)


def _with_pii_spans(
    docs: DataFrame, spans_col: str, text: str, config: _DetectionConfig
) -> DataFrame:
    """Add the sorted PII spans as `spans_col`, or null if there are none. `covered` is the maximum end of preceding spans."""
    if not 0.5 < config.min_confidence <= 1:
        raise ValueError("a pattern must be right more often than not")
    mentions = materialize(_extract_mentions(docs, text, config))
    learned_identifiers = _bootstrap_identifiers(mentions, config)
    learned_spans = (
        mentions.filter("kind = 'candidate'")
        .drop("kind")
        .join(learned_identifiers, "value")
        .select(
            "document",
            F.concat(F.lit(LEARNED_PREFIX), "kind").alias("kind"),
            "start",
            "end",
            "score",
        )
    )
    seed_spans = mentions.filter("kind != 'candidate'").selectExpr(
        "document", "kind", "start", "end", "1D AS score"
    )
    spans = seed_spans.unionByName(learned_spans).withColumn(
        "order", F.array_position(F.lit([*PII_PATTERNS]), F.col("kind"))
    )
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", "order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "order", "end", "kind", "score", "covered")
    key_col = temp_column_name()
    spans_by_document = (
        spans.withColumn(
            "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .groupBy(F.col("document").alias(key_col))
        .agg(F.sort_array(F.collect_list(span)).alias(spans_col))
    )
    # Compute the join key first so the text is shuffled only if the caller selects it. The hash join avoids sorting it.
    keyed_docs = docs.withColumn(key_col, _document_key(text))
    return keyed_docs.join(
        materialize(spans_by_document).hint("shuffle_hash"), key_col, "left"
    ).drop(key_col)


def detect_pii(
    docs: DataFrame,
    min_confidence: float = 0.75,
    passes: int | None = None,
    text: str = "text",
    candidate: str = CANDIDATE_PATTERN,
    min_chars: int = 6,
) -> DataFrame:
    """Add a `pii` column of (kind, start, end, score) spans, sorted by start and then by kind in PII_PATTERNS order.

    Offsets are in code points and `end` is exclusive. Within a kind, matches are leftmost and non-overlapping,
    and those that fail validation are dropped. A learned span takes the kind of its patterns' seeds, prefixed with
    `likely_`. It has a score below 1 and never overlaps a seed. Patterns are learned from all of `docs`.

    Only matches of `candidate` with at least `min_chars` code points can be learned: by default, words with a digit
    or an at sign that are longer than a year or a price. Bootstrapping runs to convergence unless `passes` limits it.

    Null or empty text has no spans. `doc_id` may be null or non-unique; duplicates do not increase confidence.
    An existing `pii` column is overwritten.
    """
    spans_col = temp_column_name()
    fields = ("kind", "start", "end", "score")
    spans = F.transform(
        spans_col,
        lambda span: F.struct(*(span[field].alias(field) for field in fields)),
    )
    empty_spans = F.array().cast(
        "array<struct<kind: string, start: int, end: int, score: double>>"
    )
    docs_with_spans = _with_pii_spans(
        docs,
        spans_col,
        text,
        _DetectionConfig(min_confidence, passes, candidate, min_chars),
    )
    return docs_with_spans.withColumn("pii", F.coalesce(spans, empty_spans)).drop(
        spans_col
    )


def redact_pii(
    docs: DataFrame,
    min_confidence: float = 0.75,
    passes: int | None = None,
    text: str = "text",
    candidate: str = CANDIDATE_PATTERN,
    min_chars: int = 6,
) -> DataFrame:
    """Replace each span found by `detect_pii` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and labelled with the first span's kind. Null texts and texts without PII are unchanged.
    """
    spans_col = temp_column_name()
    source_text = sanitize_text(text)
    leading_spans = F.filter(spans_col, lambda span: span["start"] >= span["covered"])
    gaps = F.transform(
        leading_spans,
        lambda span: F.struct(
            span["covered"].alias("start"), span["start"].alias("end")
        ),
    )
    last_end = F.array_max(F.transform(spans_col, lambda span: span["end"]))
    trailing_gap = F.struct(last_end.alias("start"), F.length(source_text).alias("end"))
    non_pii_segments = extract_substrings(
        source_text, F.array_append(gaps, trailing_gap)
    )
    placeholders = F.transform(
        leading_spans, lambda span: F.format_string("[%s]", F.upper(span["kind"]))
    )
    redacted_text = F.array_join(
        F.zip_with(
            non_pii_segments,
            placeholders,
            lambda segment, placeholder: F.concat_ws("", segment, placeholder),
        ),
        "",
    )
    docs_with_spans = _with_pii_spans(
        docs,
        spans_col,
        text,
        _DetectionConfig(min_confidence, passes, candidate, min_chars),
    )
    return docs_with_spans.withColumn(
        text, F.when(F.col(spans_col).isNull(), F.col(text)).otherwise(redacted_text)
    ).drop(spans_col)
