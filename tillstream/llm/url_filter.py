"""URL allowlists and blocklists, applied with a sort-merge range join.

Reversing a rule's host labels and appending its path makes it a prefix of every key it matches,
and therefore a range in key order. These ranges are either nested or disjoint, so a scan over sorted
rules and keys needs only a stack, with the longest matching rule on top.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import map_batches, checkpoint_to_storage
from tillstream.llm.blocks import KeyRangePartitioner
from tillstream.llm.columns import temp_column_name, sanitize_text

VERDICTS = ("allow", "block")
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _prefix_key(labels: Column, path: Column) -> Column:
    """Build the prefix-match key. Hosts contain no slashes, so one key prefixes another only if their hosts are equal."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _scan_prefix_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the longest matching rule for each URL key. Rows must be sorted by block and key, with rules first on ties."""
    rule_stack, current_block = [], None
    for batch in batches:
        row_indices, rules, verdicts = [], [], []
        columns = (
            batch[name].to_pylist() for name in ("block", "key", "rule", "verdict")
        )
        for row_index, (block, key, rule, verdict) in enumerate(
            zip(*columns, strict=True)
        ):
            if block != current_block:
                rule_stack, current_block = [], block
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if rule is not None:
                rule_stack.append((key, rule, verdict))
            elif rule_stack:
                row_indices.append(row_index)
                rules.append(rule_stack[-1][1])
                verdicts.append(rule_stack[-1][2])
        matches = batch.select(["host", "stem"]).take(pa.array(row_indices, pa.int32()))
        yield matches.append_column("rule", pa.array(rules, pa.string())).append_column(
            "verdict", pa.array(verdicts, pa.string())
        )


def _match_longest_rules(
    targets: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Return (host, stem, rule, verdict) with the longest matching rule for each distinct target that has one."""
    labels = _reversed_labels(F.col("host"))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    # Look up each URL under its host and every parent domain.
    probes = targets.withColumn("depth", F.explode(depths)).select(
        "host",
        "stem",
        _prefix_key(F.slice(labels, 1, F.col("depth")), F.col("stem")).alias("key"),
    )
    partitioner = KeyRangePartitioner(probes.select("key").union(rules.select("key")))
    key = F.col("key")
    # Replicate each rule to every block its key range overlaps, so blocks can be scanned independently.
    overlapping_blocks = F.sequence(
        partitioner.block_of(key),
        partitioner.last_where(lambda bound: F.left(bound, F.length(key)) <= key),
    )
    merged = (
        probes.withColumn("block", partitioner.block_of(key))
        .unionByName(
            rules.withColumn("block", F.explode(overlapping_blocks)),
            allowMissingColumns=True,
        )
        .repartition("block")
        .sortWithinPartitions("block", "key", F.col("rule").isNull())
    )
    matches = map_batches(
        merged,
        _scan_prefix_matches,
        "host string, stem string, rule string, verdict string",
    )
    longest_match = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")
    return (
        matches.groupBy("host", "stem")
        .agg(longest_match)
        .select("host", "stem", "best.rule", "best.verdict")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Add the `host` and `path` of each page's URL, its matching `rule`, and the `verdict`.

    `rules` has any number of (host, path, verdict) rows. A rule matches its host and all subdomains
    when the URL path starts with the rule's path. The longest rule (host plus path) takes precedence,
    and block wins ties. If no rule matches, `rule` is null and the verdict is `default`.

    Host and path are empty for a null URL or one without `://`. A null rule path is treated as empty. A rule is
    skipped if its host is null, empty or contains a slash, or its verdict is neither allow nor block.
    Existing columns with the same names as the output columns are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host = _lower_ascii(sanitize_text("host"))
    path = sanitize_text("path")
    rules = rules.filter(
        host.rlike(r"\A[^/]+\z") & F.col("verdict").isin(*VERDICTS)
    ).select(host.alias("host"), path.alias("path"), "verdict")
    max_labels, max_path_length = rules.agg(
        F.max(F.size(_reversed_labels(host))), F.max(F.length(path))
    ).first()
    rules = rules.groupBy(
        _prefix_key(_reversed_labels(host), path).alias("key"),
        F.concat(host, path).alias("rule"),
    ).agg(F.max("verdict").alias("verdict"))

    pages = pages.withColumns(
        {
            "host": _lower_ascii(
                F.regexp_extract(sanitize_text(url_col), _HOST_PATH_PATTERN, 1)
            ),
            "path": F.regexp_extract(sanitize_text(url_col), _HOST_PATH_PATTERN, 2),
        }
    )
    # No rule matches beyond this path length, and truncating deduplicates most lookups for a large site.
    path_prefix = F.left("path", F.lit(max_path_length or 0))
    targets = checkpoint_to_storage(
        pages.select("host", path_prefix.alias("stem")).distinct()
    )
    match_col = temp_column_name()
    matches = checkpoint_to_storage(
        _match_longest_rules(targets, rules, max_labels or 1)
    ).select(F.struct("*").alias(match_col))
    rule_match = F.col(match_col)
    return (
        pages.join(
            matches,
            (F.col("host") == rule_match["host"]) & (path_prefix == rule_match["stem"]),
            "left",
        )
        .withColumns(
            {
                "rule": rule_match["rule"],
                "verdict": F.coalesce(rule_match["verdict"], F.lit(default)),
            }
        )
        .drop(match_col)
    )
