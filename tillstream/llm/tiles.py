"""Cluster similar sets without materializing all pairs within a cluster.

A similarity join assigns nodes to cells: buckets such that any two similar nodes share at least one. Cells
are compared within tasks, in bounded-size tiles, and each tile emits only enough edges to keep its groups
connected. A cell that is too large for one tile takes two passes. The first hash-partitions it into tiles
with two different seeds, which merges near-duplicates in linear time. The second covers every pair of its
nodes that are still in different groups, so no edge that affects the clustering is missed.

Tiles can be prefiltered using only set prefixes. A full set is then shuffled only to the tiles in which it
has a candidate match.

Edges can also be counted. Every pair in a cell is then assigned to a tile, which emits a partial sum per set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.functions.sql import aliased_columns
from tillstream.llm.batches import (
    flatten_list_array,
    map_batches,
    checkpoint_to_storage,
)
from tillstream.operators.graph import connected_components
from tillstream.operators.joins import lookup_join

BLOCK_TOKENS = 1 << 19
# Minimum weight of a set, which also bounds the number of pairs in a tile.
_MIN_WEIGHT = 1 << 12

# Takes a tile's sets in ascending size order and a hint for each. Yields (set index, later indices to verify).
CandidateGenerator = Callable[
    [list[np.ndarray], list[int]], Iterator[tuple[int, np.ndarray]]
]
# Like CandidateGenerator, but takes set prefixes, plus the sizes of the full sets.
CandidateFilter = Callable[
    [list[np.ndarray], list[int], np.ndarray], Iterator[tuple[int, np.ndarray]]
]


class _Tile:
    """The sets of one tile in ascending size order, with their other columns in `fields`."""

    def __init__(
        self,
        rows: Iterable[tuple],
        names: Sequence[str],
        candidate_generator: CandidateGenerator,
        percent: int,
    ):
        _, hints, *fields, sets = zip(
            *sorted(rows, key=lambda row: len(row[-1])), strict=True
        )
        tokens, token_indices = np.unique(np.concatenate(sets), return_inverse=True)
        self.fields = dict(zip(names, fields, strict=True))
        self._sets = np.split(
            token_indices,
            np.cumsum([len(token_set) for token_set in sets[:-1]], dtype=np.int64),
        )
        self._present = np.zeros(len(tokens), bool)
        self._proposed = candidate_generator(self._sets, hints)
        self._percent = percent

    def probes(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (probe index, candidate indices). `is_similar` compares against the most recently yielded probe."""
        for probe, candidates in self._proposed:
            self._probe = self._sets[probe]
            self._present[self._probe] = True
            yield probe, candidates
            self._present[self._probe] = False

    def is_similar(self, candidate: int) -> bool:
        overlap = np.count_nonzero(self._present[self._sets[candidate]])
        return 100 * overlap >= self._percent * (
            len(self._probe) + len(self._sets[candidate]) - overlap
        )


def _link_tile(tile: _Tile) -> set[tuple[int, int]]:
    """Verify unconnected candidates and return edges from each merged group to the smallest id in its component."""
    initial_groups = tile.fields["group"]
    groups = np.array(initial_groups)
    for probe, candidates in tile.probes():
        for candidate in candidates[groups[candidates] != groups[probe]]:
            if groups[candidate] != groups[probe] and tile.is_similar(candidate):
                min_group, max_group = sorted(groups[[probe, candidate]])
                groups[groups == max_group] = min_group
    return {
        (old, new)
        for old, new in zip(initial_groups, groups.tolist(), strict=True)
        if old != new
    }


def _count_tile_links(tile: _Tile) -> list[tuple[int, int]]:
    """Return (node, total copies of its similar sets), excluding pairs that another tile counts."""
    copies = tile.fields["copies"]
    sides = np.array(tile.fields["side"])
    earlier_cells = [set(cells) for cells in tile.fields["earlier_cells"]]
    link_counts = [0] * len(copies)
    for probe, candidates in tile.probes():
        for candidate in candidates[sides[candidates] == -sides[probe]].tolist():
            if earlier_cells[probe].isdisjoint(
                earlier_cells[candidate]
            ) and tile.is_similar(candidate):
                link_counts[probe] += copies[candidate]
                link_counts[candidate] += copies[probe]
    return [
        (node, count)
        for node, count in zip(tile.fields["node"], link_counts, strict=True)
        if count
    ]


def _iter_tile_rows(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[tuple]:
    for batch in batches:
        tokens, offsets = flatten_list_array(batch["tokens"])
        columns = (batch[name].to_pylist() for name in ("tile", "hint", *names))
        yield from zip(
            *columns, np.split(tokens.to_numpy(), offsets[1:-1]), strict=True
        )


def _pairs_to_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
    return pa.record_batch({"left": left, "right": right})


def _map_tile_rows(
    tile_rows: DataFrame,
    tile_func: Callable[[Iterable[tuple], list[str]], Iterable[tuple[int, int]]],
) -> DataFrame:
    """Apply `tile_func` to each tile's (tile, hint, tokens, ...) rows and return its integer pairs as (left, right)."""
    names = [
        name for name in tile_rows.columns if name not in ("tile", "hint", "tokens")
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = []
        for _, rows in groupby(_iter_tile_rows(batches, names), itemgetter(0)):
            pairs += tile_func(rows, names)
            if len(pairs) >= 10_000:
                yield _pairs_to_batch(pairs)
                pairs = []
        yield _pairs_to_batch(pairs)

    return map_batches(
        tile_rows.repartition("tile").sortWithinPartitions("tile"),
        process_partition,
        "left long, right long",
    )


def _map_tiles(
    tile_rows: DataFrame,
    tile_func: Callable[[_Tile], Iterable[tuple[int, int]]],
    candidate_generator: CandidateGenerator,
    percent: int,
) -> DataFrame:
    return _map_tile_rows(
        tile_rows,
        lambda rows, names: tile_func(_Tile(rows, names, candidate_generator, percent)),
    )


def _prefilter_tile_members(
    tiles: DataFrame, sets: DataFrame, screen: CandidateFilter
) -> DataFrame:
    """Return (tile, node) for members that still have a candidate in another group after prefix filtering."""

    def filter_members(rows: Iterable[tuple], _: list[str]) -> list[tuple[int, int]]:
        (tile, *_), hints, sizes, nodes, groups, prefixes = zip(
            *sorted(rows, key=itemgetter(2)), strict=True
        )
        groups = np.array(groups)
        has_candidate = np.zeros(len(nodes), bool)
        for probe, candidates in screen(prefixes, hints, np.array(sizes)):
            candidates = candidates[groups[candidates] != groups[probe]]
            has_candidate[candidates] = True
            has_candidate[probe] |= len(candidates) > 0
        return [(tile, nodes[index]) for index in np.flatnonzero(has_candidate)]

    tile_rows = tiles.join(sets, "node").selectExpr(
        "tile", "hint", "size", "node", "`group`", "prefix AS tokens"
    )
    return _map_tile_rows(tile_rows, filter_members).toDF("tile", "node")


def _block_count_expr(weight_col: str, block_tokens: int) -> str:
    """Build the SQL aggregate for the number of blocks to partition a group of nodes into."""
    return f"least(count(*), ceil(sum({weight_col}) / {block_tokens}))"


def _cell_members(cells: DataFrame, sets: DataFrame, block_tokens: int) -> DataFrame:
    """Return (cell, node, weight, blocks) for cells with more than one node."""
    min_weight = min(_MIN_WEIGHT, block_tokens // 2)
    members = cells.join(
        sets.selectExpr("node", f"greatest(size, {min_weight}) AS weight"), "node"
    )
    sizes = members.groupBy("cell").agg(
        *aliased_columns(
            nodes="count(*)", blocks=_block_count_expr("weight", block_tokens)
        )
    )
    return checkpoint_to_storage(
        lookup_join(members, sizes.filter("nodes > 1").drop("nodes"), ["cell"])
    )


def _relabel_groups(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each row's `group` with the id of its connected component in `edges`."""
    components = checkpoint_to_storage(connected_components(edges)).withColumnRenamed(
        "node", "group"
    )
    return rows.join(components, "group", "left").selectExpr(
        "node", "coalesce(component, `group`) AS `group`"
    )


def _cross_group_tiles(members: DataFrame, block_tokens: int) -> DataFrame:
    """Return (tile, node, group) such that any two members of a cell in different groups share a tile.

    A group larger than one block gets its own join side, while smaller groups share side -1. Each block
    is paired with every block of the other sides, and the shared side is also self-joined.
    """
    large_groups = (
        members.groupBy("cell", "group")
        .agg(*aliased_columns(weight="sum(weight)"))
        .filter(f"weight > {block_tokens}")
    )
    members = lookup_join(
        members,
        large_groups.selectExpr("cell", "`group`", "`group` AS side"),
        ["cell", "group"],
        "left",
    )
    members = checkpoint_to_storage(members.fillna({"side": -1}))
    sides = members.groupBy("cell", "side").agg(
        *aliased_columns(blocks=_block_count_expr("weight", block_tokens))
    )
    other_sides = sides.toDF("cell", "other_side", "other_blocks")
    side_pairs = sides.join(other_sides, "cell").filter(
        "side != other_side OR side = -1"
    )
    block_keys = [
        "struct(side AS s, pmod(xxhash64(node), blocks) AS b)",
        "struct(other_side AS s, other_block AS b)",
    ]
    return (
        lookup_join(members, side_pairs, ["cell", "side"])
        .selectExpr("*", "explode(sequence(0L, other_blocks - 1)) AS other_block")
        .selectExpr(
            f"xxhash64(cell, least({', '.join(block_keys)}), greatest({', '.join(block_keys)})) AS tile",
            "node",
            "`group`",
        )
    )


def cluster_similar_sets(
    cells: DataFrame,
    sets: DataFrame,
    candidate_generator: CandidateGenerator,
    percent: int,
    block_tokens: int = BLOCK_TOKENS,
    screen: CandidateFilter | None = None,
) -> DataFrame:
    """Return (node, group) for each set, clustering sets connected by edges of at least `percent` Jaccard similarity.

    `cells` has distinct (cell, node) rows and `sets` has (node, size, tokens, hint); both must be materialized.
    Node ids must be non-negative. `candidate_generator` receives each set's `hint` and must yield every similar pair.
    The optional `screen` prefilter receives the `prefix` column of `sets` and must also yield every similar pair.
    """

    def merge_groups(groups: DataFrame, tiles: DataFrame) -> DataFrame:
        if screen:
            tiles = checkpoint_to_storage(_prefilter_tile_members(tiles, sets, screen))
            if tiles.isEmpty():
                return groups
            tiles = tiles.join(groups, "node")
        tile_rows = tiles.join(sets, "node").select("tile", "hint", "tokens", "group")
        return checkpoint_to_storage(
            _relabel_groups(
                groups, _map_tiles(tile_rows, _link_tile, candidate_generator, percent)
            )
        )

    members = _cell_members(cells, sets, block_tokens)
    initial_tiles = members.selectExpr(
        "*", "explode(if(blocks > 1, array(0, 1), array(0))) AS deal"
    ).selectExpr(
        "xxhash64(cell, deal, pmod(xxhash64(deal, node), blocks)) AS tile",
        "node",
        "node AS `group`",
    )
    groups = merge_groups(sets.selectExpr("node", "node AS `group`"), initial_tiles)
    split_cell_members = members.filter("blocks > 1")
    if split_cell_members.isEmpty():
        return groups
    labeled_members = checkpoint_to_storage(
        split_cell_members.join(groups, "node").select(
            "cell", "node", "group", "weight"
        )
    )
    return merge_groups(groups, _cross_group_tiles(labeled_members, block_tokens))


def count_similarity_links(
    cells: DataFrame,
    sets: DataFrame,
    candidate_generator: CandidateGenerator,
    percent: int,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return (node, links) for each set with a match, where `links` sums the `copies` of all sets similar to it.

    Arguments are as for `cluster_similar_sets`, but `sets` also needs `copies`. Each pair is counted once, in its
    lowest shared cell and the tile for its two blocks. For near-duplicates, cost grows with the number of links.
    """
    members = _cell_members(cells, sets, block_tokens)
    sets_with_cells = sets.join(
        members.groupBy("node").agg(*aliased_columns(cells="collect_list(cell)")),
        "node",
    )
    block_pairs = members.selectExpr(
        "cell",
        "node",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0L, blocks - 1)) AS other_block",
    )
    tile_rows = block_pairs.join(sets_with_cells, "node").selectExpr(
        "array(cell, least(block, other_block), greatest(block, other_block)) AS tile",
        "hint",
        "tokens",
        "node",
        "copies",
        # A block paired with itself gets side 0; two distinct blocks get sides 1 and -1.
        "int(sign(block - other_block)) AS side",
        "filter(cells, other -> other < cell) AS earlier_cells",
    )
    partial_counts = _map_tiles(
        tile_rows, _count_tile_links, candidate_generator, percent
    ).toDF("node", "links")
    return checkpoint_to_storage(
        partial_counts.groupBy("node").agg(*aliased_columns(links="sum(links)"))
    )
