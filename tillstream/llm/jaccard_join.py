"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, 2012).

Under a global shingle ordering, two similar sets must share at least one shingle in their prefixes.
Extending the prefixes by k shingles raises the required overlap by k. Each document picks the prefix
length that minimizes its estimated cost, so a passage shared by many documents is not enough on its
own to make them candidates. Overlap is counted on the prefixes only, and full sets are shuffled for
verification only for the remaining candidates.

Exact duplicates are collapsed first, and pairs are never materialized (see `tiles`). Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillstream.functions.sql import aliased_columns
from tillstream.llm.batches import (
    flatten_list_array,
    pack_list_array,
    map_batches,
    mix64,
    apply_slice_udf,
    concat_ranges,
    record,
    checkpoint_to_storage,
    iter_slices,
)
from tillstream.llm.columns import temp_column_name, sanitize_text
from tillstream.llm.tiles import (
    BLOCK_TOKENS,
    count_similarity_links,
    cluster_similar_sets,
)
from tillstream.operators.joins import lookup_join

# Width of the frequency sketch used to order shingles. The ordering affects performance, not correctness.
_SKETCH_WIDTH = 1 << 19
# A prefix can be extended by one shingle for every _GROWTH_FACTOR shingles in the set.
_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class _PrefixFilter:
    """Prefix filter for a similarity threshold. In each pair, the smaller set probes and the larger is indexed."""

    percent: int

    def probing(self, size: int) -> int:
        """Return the probe prefix length. At threshold t, a match of equal or larger size shares 2t / (1 + t) of the set."""
        return size + 1 + -2 * self.percent * size // (100 + self.percent)

    def most_matches(self, size: int) -> int:
        return min(
            1 + (size + _GROWTH_FACTOR - 1) // _GROWTH_FACTOR,
            -(-self.percent * size // 100),
        )

    def indexed(self, size: int) -> int:
        """Return the index prefix length for the largest overlap a probe can require. Any match shares t of the set."""
        return size + -self.percent * size // 100 + self.most_matches(size)

    def choose(
        self, size: int, positions: np.ndarray, other_doc_counts: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Return the lowest-cost required overlap and the prefix positions whose posting lists must be probed.

        `other_doc_counts` counts the other documents indexed under the shingles at `positions`; the rest have none.
        A candidate with k matches has at least one outside the k - 1 longest posting lists, so those are skipped.
        """
        base_length = self.probing(size)
        max_overlap = self.most_matches(size)
        posting_lengths = np.zeros(base_length + max_overlap - 1, np.int64)
        in_prefix = positions < len(posting_lengths)
        posting_lengths[positions[in_prefix]] = other_doc_counts[in_prefix]
        best = None
        for overlap in sorted(
            {
                min(1 << power, max_overlap)
                for power in range(max_overlap.bit_length() + 1)
            }
        ):
            prefix_counts = posting_lengths[: base_length + overlap - 1]
            probe_positions = np.argsort(prefix_counts, kind="stable")[:base_length]
            # Shared shingles come from shared passages, so their posting lists are mostly nested and the k-th longest
            # estimates the candidate count. Counting a posting costs one step; verifying a candidate costs `size`.
            estimated_candidates = prefix_counts[probe_positions[-1]]
            cost = (
                prefix_counts.sum() + estimated_candidates * size
                if estimated_candidates
                else 0
            )
            if best is None or cost < best[0]:
                best = (
                    cost,
                    overlap,
                    probe_positions[prefix_counts[probe_positions] > 0],
                )
        return best[1:]

    def candidates(
        self,
        sets: list[np.ndarray],
        required_overlaps: list[int],
        sizes: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each probe set in a tile, yield its index and those of later sets that pass the size and prefix filters.

        If `sizes` is given, `sets` only needs to hold the indexed prefixes. Candidate counts are exact here rather
        than estimated, so a prefix is extended when counting its remaining postings is cheaper than verification.
        """
        sizes = np.array([len(tokens) for tokens in sets]) if sizes is None else sizes
        prefixes = [
            tokens[: self.indexed(size)]
            for tokens, size in zip(sets, sizes.tolist(), strict=True)
        ]
        index_tokens = np.concatenate(prefixes)
        prefix_lengths = np.array([len(prefix) for prefix in prefixes])
        order = np.argsort(index_tokens)
        index_tokens = index_tokens[order]
        set_ids = np.repeat(np.arange(len(sets)), prefix_lengths)[order]
        for probe_id, (prefix, size, required_overlap) in enumerate(
            zip(prefixes[:-1], sizes.tolist(), required_overlaps, strict=False)
        ):
            if not required_overlap:
                continue
            probe_length = self.probing(size) + required_overlap - 1
            starts = np.searchsorted(index_tokens, prefix)
            ends = np.searchsorted(index_tokens, prefix, "right")
            overlaps = np.bincount(
                set_ids[concat_ranges(starts[:probe_length], ends[:probe_length])],
                minlength=len(sets),
            )
            candidate_ids = (
                np.flatnonzero(
                    (
                        (overlaps >= required_overlap)
                        & (self.percent * sizes <= 100 * size)
                    )[probe_id + 1 :]
                )
                + probe_id
                + 1
            )
            if (ends - starts)[probe_length:].sum() < len(candidate_ids) * size:
                overlaps += np.bincount(
                    set_ids[concat_ranges(starts[probe_length:], ends[probe_length:])],
                    minlength=len(sets),
                )
                # The overlap outside the prefixes is bounded by the length of the longer suffix.
                min_overlaps = -(
                    -self.percent
                    * (size + sizes[candidate_ids])
                    // (100 + self.percent)
                )
                candidate_ids = candidate_ids[
                    overlaps[candidate_ids]
                    >= min_overlaps
                    - np.maximum(
                        size - len(prefix), (sizes - prefix_lengths)[candidate_ids]
                    )
                ]
            yield probe_id, candidate_ids


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words, offsets = flatten_list_array(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = np.append(0, np.cumsum(is_nonempty))[offsets]
    words = words.cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.indices.to_numpy()[is_nonempty]]
    # ngram_hashes[n][i] is the hash of the n + 1 words starting at word i.
    ngram_hashes = [word_hashes]
    for shift in range(1, width):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[shift:])
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingle_width = min(end - start, width)
        shingles = np.sort(
            ngram_hashes[shingle_width - 1][start : end - shingle_width + 1]
            if shingle_width
            else word_hashes[:0]
        ).view(np.int64)
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)]]


def _count_sketch_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SKETCH_WIDTH, np.int64)
    for batch in batches:
        for _, texts in iter_slices(batch["text"]):
            shingles = np.concatenate([*_shingle_sets(texts, width)])
            counts += np.bincount(shingles % _SKETCH_WIDTH, minlength=_SKETCH_WIDTH)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _broadcast_frequency_ranks(texts: DataFrame, width: int) -> Broadcast:
    """Rank the sketch cells by ascending shingle frequency across all documents and broadcast the ranks."""
    partial_counts = map_batches(
        texts.select("text"),
        partial(_count_sketch_cells, width=width),
        "cell long, count long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_SKETCH_WIDTH, np.int64)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(
        np.argsort(np.argsort(counts, kind="stable")).astype(np.uint64)
    )


def _frequency_ordered_sets(
    texts: pa.Array, width: int, ranks: Broadcast, prefixes: _PrefixFilter | None
) -> pa.Array:
    """Return (digest, size, tokens) per text, rarest token first. With `prefixes`, keep only the indexed prefix."""
    rank_bits = np.uint64(_SKETCH_WIDTH.bit_length() - 1)
    digests, sizes, ordered_sets = [], [], []
    for shingles in _shingle_sets(texts, width):
        # Drop the shingle's low bits (its sketch cell) and put the cell's rank in the high bits. This adds no collisions.
        tokens = np.sort(
            ranks.value[shingles % _SKETCH_WIDTH] << (64 - rank_bits)
            | shingles.view(np.uint64) >> rank_bits
        )
        digests.append(xxh3_128_digest(shingles))
        sizes.append(len(tokens))
        ordered_sets.append(
            tokens[: prefixes.indexed(len(tokens)) if prefixes else None].view(np.int64)
        )
    return record(
        digest=pa.array(digests, pa.binary()),
        size=np.array(sizes, np.int64),
        tokens=pack_list_array(ordered_sets),
    )


def _select_prefixes(
    batches: Iterator[pa.RecordBatch], prefixes: _PrefixFilter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries, offsets = flatten_list_array(batch["entries"])
        positions, tokens, other_doc_counts = (
            entries.field(name).to_numpy() for name in ("position", "token", "others")
        )
        required_overlaps, probe_tokens = [], []
        for size, start, end in zip(
            batch["size"].to_pylist(), offsets[:-1], offsets[1:], strict=True
        ):
            overlap, probe_positions = prefixes.choose(
                size, positions[start:end], other_doc_counts[start:end]
            )
            required_overlaps.append(overlap)
            probe_tokens.append(
                tokens[start + np.searchsorted(positions[start:end], probe_positions)]
            )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "matches": np.array(required_overlaps),
                "visited": pack_list_array(probe_tokens),
            }
        )


def _plan_probes(
    distinct_sets: DataFrame, prefixes: _PrefixFilter
) -> tuple[DataFrame, DataFrame]:
    """Return (node, matches) for sets that may match an equal or larger set, and (cell, node) comparison assignments."""
    postings = distinct_sets.selectExpr(
        "node", "size", "posexplode(tokens) AS (position, token)"
    )
    token_counts = checkpoint_to_storage(
        postings.groupBy("token")
        .agg(*aliased_columns(others="count(*) - 1"))
        .filter("others > 0")
    )
    shared_postings = checkpoint_to_storage(postings.join(token_counts, "token"))
    postings_by_node = shared_postings.groupBy("node", "size").agg(
        *aliased_columns(
            entries="sort_array(collect_list(struct(position, token, others)))"
        )
    )
    selected_prefixes = map_batches(
        postings_by_node,
        partial(_select_prefixes, prefixes=prefixes),
        "node long, matches long, visited array<long>",
    )
    probes = checkpoint_to_storage(selected_prefixes.filter("size(visited) > 0"))
    # Near-duplicates share many posting lists. Lists with the same minimum probe node form one cell, so a set is shuffled there once.
    token_cells = (
        probes.selectExpr("node", "explode(visited) AS token")
        .groupBy("token")
        .agg(*aliased_columns(cell="min(node)"))
    )
    return probes.drop("visited"), checkpoint_to_storage(
        lookup_join(shared_postings, token_cells, ["token"])
        .select("cell", "node")
        .distinct()
    )


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
    count_links: bool = False,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per row, labelling each connected component by its minimum `doc_id`.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's set holds its distinct shingles of
    `width` words, or a single shingle of all its words if it has fewer. Two documents are linked if their Jaccard
    similarity is at least `percent` percent. A text that is null or has no words has no links and keeps its own id.

    Rows with the same id are compared independently, each by its own text. A row with a null id is linked as usual
    but never supplies the component id. `block_tokens` limits memory per task and does not affect the result.
    All other input columns are ignored, regardless of name.

    `count_links` adds `n_links`, the number of other rows linked to each row, including exact duplicates.
    This verifies every link between distinct sets, whereas finding components needs only a few links per cluster.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle has at least one word, and the threshold is a percentage above 0"
        )
    texts = docs.select("doc_id", sanitize_text(text).alias("text"))
    prefixes = _PrefixFilter(percent)
    ranks = _broadcast_frequency_ranks(texts, width)

    def build_set_column(prefixes: _PrefixFilter | None):
        compute_sets = partial(
            _frequency_ordered_sets, width=width, ranks=ranks, prefixes=prefixes
        )
        return apply_slice_udf(
            compute_sets, "digest binary, size long, tokens array<long>", F.col("text")
        ).alias("set")

    doc_prefixes = checkpoint_to_storage(
        texts.select("doc_id", build_set_column(prefixes)).selectExpr("doc_id", "set.*")
    )
    distinct_sets = checkpoint_to_storage(
        doc_prefixes.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            *aliased_columns(
                first_id="min(doc_id)", copies="count(*)", tokens="first(tokens)"
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    probes, cells = _plan_probes(distinct_sets, prefixes)

    # Full shingle sets are larger than their texts, so recompute them for the few candidates instead of storing them all.
    candidates = distinct_sets.join(cells.select("node").distinct(), "node").join(
        probes, "node", "left"
    )
    candidates = candidates.selectExpr(
        "node",
        "first_id AS doc_id",
        "digest",
        "copies",
        "coalesce(matches, 0) AS hint",
        "size(tokens) AS prefix",
    )
    full_sets = checkpoint_to_storage(
        lookup_join(texts, candidates, ["doc_id"])
        .select("node", "digest", "copies", "hint", "prefix", build_set_column(None))
        .filter("digest = set.digest")
        .select("node", "copies", "hint", "prefix", "set.size", "set.tokens")
        .dropDuplicates(["node"])
        .withColumn("prefix", F.slice("tokens", 1, F.col("prefix")))
    )
    clusters = cluster_similar_sets(
        cells,
        full_sets,
        prefixes.candidates,
        percent,
        block_tokens,
        screen=prefixes.candidates,
    )

    distinct_sets = distinct_sets.drop("size", "tokens").join(clusters, "node", "left")
    distinct_sets = distinct_sets.withColumn("group", F.coalesce("group", "node"))
    component_ids = distinct_sets.groupBy("group").agg(
        *aliased_columns(component_id="min(first_id)")
    )
    distinct_sets = lookup_join(distinct_sets, component_ids, ["group"])
    output_columns = [
        "doc_id",
        "size AS n_shingles",
        "if(size > 0, component_id, doc_id) AS component_id",
    ]
    if count_links:
        distinct_sets = distinct_sets.join(
            count_similarity_links(
                cells, full_sets, prefixes.candidates, percent, block_tokens
            ),
            "node",
            "left",
        )
        output_columns.append("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
    return lookup_join(
        doc_prefixes.select("doc_id", "digest", "size"),
        distinct_sets,
        ["digest"],
        "left",
    ).selectExpr(*output_columns)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text"
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the minimum `doc_id` in each connected component.

    Texts without words are kept, but rows with the same id and text are always deduplicated. Null ids sort last,
    and ties between different texts with the same id are broken by text hash. All columns are preserved.
    """
    key_col = temp_column_name()
    doc_id = F.col("doc_id")
    # Most corpora have unique, non-null ids. Only those that don't need their texts hashed and sorted.
    has_unique_ids = (
        docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty()
    )
    row_key = (
        doc_id
        if has_unique_ids
        else F.struct(doc_id.isNull(), doc_id, F.xxhash64(sanitize_text(text)))
    )
    components = jaccard_components(
        docs.withColumn("doc_id", row_key), width, percent, text
    )
    # The duplicate keys grow with the corpus. A shuffle hash join handles that without sorting the texts.
    duplicate_keys = checkpoint_to_storage(
        components.filter("component_id < doc_id")
        .select(doc_id.alias(key_col))
        .distinct()
    )
    keyed_docs = docs.withColumn(key_col, row_key)
    deduplicated_docs = (
        keyed_docs if has_unique_ids else keyed_docs.dropDuplicates([key_col])
    ).join(duplicate_keys.hint("shuffle_hash"), key_col, "anti")
    return deduplicated_docs.drop(key_col)
