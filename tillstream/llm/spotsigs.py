"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stopwords are frequent in prose but rare in menus, tables and advertisements. A signature is a stopword
(the anchor) plus the chain of content words that follows it, and a document's fingerprint is the set
of its signatures. The fingerprint therefore captures a page's prose and mostly ignores boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillstream.functions.sql import aliased_columns
from tillstream.llm.batches import (
    pack_list_array,
    map_batches,
    mix64,
    apply_slice_udf,
    checkpoint_to_storage,
    iter_slices,
)
from tillstream.llm.columns import bind_once, sanitize_text
from tillstream.llm.letters import TokenizedTexts, to_lowercase_letters
from tillstream.llm.tiles import cluster_similar_sets
from tillstream.operators.joins import lookup_join

# Articles, prepositions, conjunctions and forms of "to be" in English, German, French and Spanish.
DEFAULT_ANCHORS = tuple("""
    a an and are as at be by for from in is it of on or that the this to was were with
    auf das dem den der des die ein eine einen für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())
# Maximum anchor votes per text, and the minimum term frequency a word needs to receive a vote.
_VOTES, _LEAST_REPEATS = 3, 4


def _count_anchor_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_slices(batch["text"]):
            words = TokenizedTexts(texts)
            hashes, row_ids = words.hashes(), words.owners()
            _, first_pos, counts = np.unique(
                hashes + row_ids.astype(np.uint64),
                return_index=True,
                return_counts=True,
            )
            first_pos = first_pos[counts >= _LEAST_REPEATS]
            counts = counts[counts >= _LEAST_REPEATS]
            first_pos = first_pos[np.lexsort((first_pos, -counts, row_ids[first_pos]))]
            top_pos = first_pos[
                np.arange(len(first_pos))
                - np.searchsorted(row_ids[first_pos], row_ids[first_pos])
                < _VOTES
            ]
            code_points = (
                to_lowercase_letters(words.points[words.starts[pos] : words.ends[pos]])
                for pos in top_pos
            )
            top_words = [word.tobytes().decode("utf-32-le") for word in code_points]
            yield pa.record_batch({"word": pa.array(top_words, pa.string())})


def learn_anchors(
    docs: DataFrame, count: int = 200, text_col: str = "text"
) -> tuple[str, ...]:
    """Return `DEFAULT_ANCHORS` plus the `count` words that most often rank among a text's three most frequent.

    Votes concentrate on a few words per language, so rare languages also get anchors, which raw word counts
    would miss. Every row votes, including duplicates, and ties are broken alphabetically.
    """
    votes = (
        map_batches(
            docs.select(sanitize_text(text_col).alias("text")),
            _count_anchor_votes,
            "word string",
        )
        .groupBy("word")
        .count()
    )
    return tuple(
        sorted(
            {
                *DEFAULT_ANCHORS,
                *(
                    row.word
                    for row in votes.orderBy(F.desc("count"), "word").take(count)
                ),
            }
        )
    )


def _signature_sets(
    texts: pa.Array, anchors: Sequence[str], chain: int, distance: int
) -> pa.Array:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    is_anchor = np.isin(hashes, TokenizedTexts([" ".join(anchors)]).hashes())
    anchor_pos = np.flatnonzero(is_anchor)
    content_pos = np.flatnonzero(~is_anchor)
    text_ends = words.offsets[1:][words.owners()[anchor_pos]]
    # Position of the first content word at or after each word, with a sentinel for positions past the end.
    next_content_pos = np.append(content_pos, len(hashes))[
        np.append(np.cumsum(~is_anchor) - ~is_anchor, len(content_pos))
    ]
    signatures = hashes[anchor_pos]
    positions = anchor_pos
    has_chain = np.zeros(len(anchor_pos), bool)
    for _ in range(chain):
        positions = next_content_pos[np.minimum(positions + distance, len(hashes))]
        in_bounds = positions < text_ends
        signatures[in_bounds] = (
            mix64(signatures[in_bounds]) + hashes[positions[in_bounds]]
        )
        has_chain |= in_bounds
    fingerprints = np.split(
        signatures[has_chain].view(np.int64),
        np.searchsorted(anchor_pos[has_chain], words.offsets[1:-1]),
    )
    for row, fingerprint in enumerate(fingerprints):
        fallback_text = b"" if len(fingerprint) else texts[row].as_py().encode()
        fingerprints[row] = (
            np.array([xxh3_64_intdigest(fallback_text) >> 1])
            if fallback_text
            else np.unique(fingerprint)
        )
    return pack_list_array(fingerprints)


def spot_signatures(
    text: str | Column,
    anchors: Sequence[str] = DEFAULT_ANCHORS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Compute the fingerprint of a full text: its distinct signatures, as sorted 64-bit hashes.

    A chain has `chain` words, each the first content word at least `distance` words after the previous one,
    and is truncated at the end of the text. Case and non-letters are ignored. A text with no signatures falls
    back to its own hash, so it only matches exact duplicates. Null and empty texts get an empty fingerprint.
    """
    if chain < 1 or distance < 1:
        raise ValueError("a chain has at least one word, at a distance of at least one")
    compute_signatures = partial(
        _signature_sets, anchors=tuple(anchors), chain=chain, distance=distance
    )
    return apply_slice_udf(compute_signatures, "array<long>", sanitize_text(text))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Their length ratio is an upper bound. If it is below `threshold`, the comparison is skipped and 0 is returned.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    jaccard = bind_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size < threshold * max_size, 0.0)
        .otherwise(jaccard)
    )


def _length_partition_bounds(percent: int) -> list[int]:
    """Return length partition lower bounds, spaced so that similar sets fall in the same or adjacent partitions."""
    bounds = [1]
    while bounds[-1] < 1 << 31:
        bounds.append(max(bounds[-1] * 100 // percent + 1, bounds[-1] * 11 // 10))
    return bounds


def length_partition(size: Column, percent: int) -> Column:
    """Return the length partition for a fingerprint with `size` signatures, or 0 if it is empty."""
    return (
        F.array_position(
            F.transform(
                F.lit(_length_partition_bounds(percent)), lambda bound: bound > size
            ),
            True,
        )
        - 1
    )


def is_match(left: Column, right: Column, percent: int = 80) -> Column:
    """Check whether two fingerprints have a Jaccard similarity of at least `percent`, applying cheap filters first.

    The full sets are only compared if they pass a length filter (same or adjacent length partitions) and a prefix
    filter (their sorted prefixes share a signature). An empty fingerprint never matches.
    """

    def get_prefix(signatures: Column) -> Column:
        size = F.size(signatures)
        return F.slice(
            signatures,
            1,
            (size - F.ceil(size.cast("long") * percent / 100) + 1).cast("int"),
        )

    passes_length_filter = (
        F.abs(
            length_partition(F.size(left), percent)
            - length_partition(F.size(right), percent)
        )
        <= 1
    )
    is_candidate = passes_length_filter & F.arrays_overlap(
        get_prefix(left), get_prefix(right)
    )
    return is_candidate & (jaccard_similarity(left, right) >= percent / 100)


def _length_filter_candidates(
    sets: list[np.ndarray], _: list[int], percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    sizes = np.array([len(signatures) for signatures in sets])
    for i, size in enumerate(sizes[:-1]):
        yield i, np.arange(
            i + 1, np.searchsorted(sizes, size * 100 // percent, "right")
        )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index each set's rarest signatures as (length_partition, token, node), excluding those unique to that set.

    Unique signatures always rank first, so they only shorten the remaining prefix and need not be collected.
    """
    postings = sets.selectExpr("node", "size", "explode(tokens) AS token")
    token_counts = checkpoint_to_storage(
        postings.groupBy("token")
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    shared_tokens = postings.join(token_counts, "token").groupBy("node", "size")
    shared_tokens = shared_tokens.agg(
        *aliased_columns(shared="collect_list(struct(holders, token))")
    )
    prefix_len = F.expr(f"size(shared) - (size * {percent}L + 99) div 100 + 1")
    partition = length_partition(F.col("size"), percent)
    return (
        shared_tokens.filter(prefix_len > 0)
        .select(
            "node",
            partition.alias("own"),
            F.slice(F.sort_array("shared"), 1, prefix_len.cast("int")).alias("rarest"),
        )
        .selectExpr(
            "node",
            "rarest.token AS tokens",
            "explode(array(own, own + 1)) AS length_partition",
        )
        .selectExpr("length_partition", "explode(tokens) AS token", "node")
    )


def cluster_fingerprints(
    docs: DataFrame, percent: int = 80, fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Return (doc_id, group_id) per row, where `group_id` is the minimum `doc_id` in its connected component.

    Fingerprints are connected if their similarity is at least `percent`. They are partitioned by length and indexed
    in their own partition and the next. Prefix filtering indexes only the rarest signatures: just enough that any
    match must share one. A null or empty fingerprint forms a singleton group. Null ids are ignored when choosing
    `group_id`. Other columns are not read, so their names cannot conflict.
    """
    if not 0 < percent <= 100:
        raise ValueError("the threshold is a percentage above 0")
    hashed_docs = checkpoint_to_storage(
        docs.select("doc_id", F.col(fingerprint_col).alias("tokens")).selectExpr(
            "*", "if(size(tokens) > 0, md5(to_json(tokens)), NULL) AS digest"
        )
    )
    distinct_sets = checkpoint_to_storage(
        hashed_docs.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*aliased_columns(first_id="min(doc_id)", tokens="first(tokens)"))
        .selectExpr(
            "*",
            "size(tokens) AS size",
            "monotonically_increasing_id() AS node",
            "0 AS hint",
        )
    )
    index = checkpoint_to_storage(_build_prefix_index(distinct_sets, percent))
    join_keys = ["length_partition", "token"]
    cell_ids = (
        index.groupBy(*join_keys)
        .agg(*aliased_columns(cell="min(node)", nodes="count(*)"))
        .filter("nodes > 1")
    )
    cells = checkpoint_to_storage(
        lookup_join(index, cell_ids, join_keys).select("cell", "node").distinct()
    )
    token_sets = distinct_sets.select("node", "size", "tokens", "hint")
    groups = cluster_similar_sets(
        cells, token_sets, partial(_length_filter_candidates, percent=percent), percent
    )

    members = distinct_sets.select("node", "digest", "first_id").join(groups, "node")
    group_ids = members.groupBy("group").agg(*aliased_columns(group_id="min(first_id)"))
    group_by_digest = lookup_join(members, group_ids, ["group"]).select(
        "digest", "group_id"
    )
    return lookup_join(
        hashed_docs.select("doc_id", "digest"), group_by_digest, ["digest"], "left"
    ).selectExpr("doc_id", "if(digest IS NULL, doc_id, group_id) AS group_id")
