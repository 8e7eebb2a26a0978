"""Build a trie of shared conversation prefixes and measure the training tokens saved by computing each once.

Each conversation is encoded as a path of 128-bit digests, one per turn, so no text is shuffled. Sampled paths
act as splitters that range-partition the sorted paths into shards. A node whose conversations span several shards
has a splitter among them, so it belongs to the skeleton: a broadcast trie of just the splitters. A single scan of
a sorted shard finalizes every other node and emits partial metrics for skeleton nodes, which are then summed.

Ties between paths are broken by id, so hot prefixes and heavily duplicated conversations also split across shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import map_batches, checkpoint_to_storage
from tillstream.llm.columns import sanitize_text
from tillstream.operators.groups import first_row_per_key, union_all

_DIGEST_BYTES = 16
_SHARDS_PER_PARTITION, _MOST_SHARDS = 8, 1 << 14
# Splitters are truncated to this many turns in total. Any path is a valid splitter, so results are unaffected.
_MOST_SKELETON_NODES = 1 << 21
_BATCH_ROWS = 4096
_ROOT_INDEX = 0

_METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SCAN_COLUMNS = (
    "place",
    "parent_place",
    "conv_id",
    "depth",
    "parent_conv_id",
    *_METRIC_COLUMNS,
)


class _SplitterTrie:
    """Trie of the (path, conv_id) splitters. Nodes are identified by their index in `last_shards`."""

    def __init__(self, splitters: Iterable[tuple[bytes, int]]):
        self.splitters = sorted(splitters)
        self.children: dict[tuple[int, bytes], int] = {}
        # The last shard containing each node. A splitter is the inclusive lower bound of its shard.
        self.last_shards = [len(self.splitters)]
        for shard, (path, _) in enumerate(self.splitters, 1):
            node_index = _ROOT_INDEX
            for digest in _split_digests(path):
                node_index = self.children.setdefault(
                    (node_index, digest), len(self.last_shards)
                )
                self.last_shards[node_index : node_index + 1] = [shard]


@dataclass(slots=True)
class _TrieNode:
    """Shard-local state of a trie node. `place` is its skeleton index, or None if it is not in the skeleton."""

    digest: bytes
    weight: int
    depth: int
    place: int | None
    parent_place: int | None
    conv_id: int
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    # Finalized children, buffered until this node's minimum conv_id is known.
    waiting: list[_TrieNode] = field(default_factory=list)


def _split_digests(path: bytes) -> list[bytes]:
    return [
        path[start : start + _DIGEST_BYTES]
        for start in range(0, len(path), _DIGEST_BYTES)
    ]


def _finalize_nodes(
    stack: list[_TrieNode], depth: int, shard: int, skeleton: _SplitterTrie
) -> Iterator[_TrieNode]:
    """Pop and finalize the nodes at `depth` or deeper, rolling their metrics up into their parents."""
    while len(stack) > depth:
        node = stack.pop()
        # Only a node's last shard contributes its once-per-node counts. Conversations that end at a node sort
        # before those that continue, so that shard also knows whether the node is a leaf.
        is_last_shard = node.place is None or skeleton.last_shards[node.place] == shard
        node.n_convs += len(node.ends)
        node.n_leaves += is_last_shard and not node.n_children
        node.saved_tokens += (node.n_convs - is_last_shard) * node.weight
        while node.waiting:
            node.waiting[-1].parent_conv_id = node.conv_id
            yield node.waiting.pop()
        if stack:
            parent = stack[-1]
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += is_last_shard
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens
        if stack and node.parent_place is None:
            stack[-1].waiting.append(node)
        else:
            yield node


def _scan_shard(
    shard: int, conversations: Iterable[tuple], skeleton: _SplitterTrie
) -> Iterator[_TrieNode]:
    stack: list[_TrieNode] = []
    for _, conv_id, path, weights in conversations:
        stack = stack or [_TrieNode(b"", 0, 0, _ROOT_INDEX, None, conv_id)]
        digests, prefix_len = _split_digests(path), 0
        while (
            prefix_len < min(len(digests), len(stack) - 1)
            and stack[prefix_len + 1].digest == digests[prefix_len]
        ):
            prefix_len += 1
        yield from _finalize_nodes(stack, prefix_len + 1, shard, skeleton)
        for digest, weight in zip(
            digests[prefix_len:], weights[prefix_len:], strict=True
        ):
            parent_index = stack[-1].place
            stack.append(
                _TrieNode(
                    digest,
                    weight,
                    len(stack),
                    skeleton.children.get((parent_index, digest)),
                    parent_index,
                    conv_id,
                )
            )
        stack[-1].ends.append(conv_id)
    yield from _finalize_nodes(stack, 0, shard, skeleton)


def _iter_rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names), strict=True)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), schema)


def _assign_shards(
    batches: Iterator[pa.RecordBatch], skeleton: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = [
            bisect_right(skeleton.value.splitters, key)
            for key in _iter_rows([batch], "path", "conv_id")
        ]
        yield batch.append_column("shard", pa.array(shards, pa.int32()))


def _scan_shards(
    batches: Iterator[pa.RecordBatch], skeleton: Broadcast
) -> Iterator[pa.RecordBatch]:
    shards = groupby(
        _iter_rows(batches, "shard", "conv_id", "path", "weights"), itemgetter(0)
    )
    nodes = (
        node
        for shard, rows in shards
        for node in _scan_shard(shard, rows, skeleton.value)
    )
    schema = pa.schema(
        {**dict.fromkeys(_SCAN_COLUMNS, pa.int64()), "ends": pa.list_(pa.int64())}
    )
    return _to_record_batches(map(attrgetter(*schema.names), nodes), schema)


def _turn_digest() -> Column:
    role = sanitize_text("role")
    text = sanitize_text("text")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    return F.substring(digest, 1, _DIGEST_BYTES).alias("digest")


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, weight: Column | None
) -> DataFrame:
    """Return one (conv_id, path, weights) row per conversation."""
    text = sanitize_text("text")
    conv_id = F.col("conv_id").cast("long")
    weight = F.coalesce(
        (F.length(text) if weight is None else weight).cast("long"), F.lit(0)
    )
    steps = turns.select(
        conv_id, F.struct("turn", _turn_digest(), weight.alias("weight")).alias("step")
    )
    if conversations is not None:
        steps = union_all([steps, conversations.select(conv_id)])
    ordered = (
        steps.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("s"))
    )
    return ordered.selectExpr(
        "conv_id",
        "unhex(array_join(transform(s, step -> hex(step.digest)), '')) AS path",
        "s.weight AS weights",
    )


def _sample_splitter_trie(paths: DataFrame, shards: int) -> _SplitterTrie:
    """Build a trie from at most `shards` - 1 splitters, sampled by a hash of `conv_id`."""
    truncated_path = F.substring(
        "path", 1, _MOST_SKELETON_NODES // shards * _DIGEST_BYTES
    )
    hashed = paths.select(F.xxhash64("conv_id").alias("lot"), truncated_path, "conv_id")
    # The filter oversamples by about 2x, regardless of the number of tasks.
    sampled = hashed.filter(
        F.pmod("lot", F.lit(max(paths.count() // (2 * shards), 1))) == 0
    ).orderBy("lot")
    return _SplitterTrie(
        (bytes(path), conv_id) for _, path, conv_id in sampled.take(shards - 1)
    )


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        for node_key, runs in groupby(
            _iter_rows(batches, "conv_id", "depth", "run"), itemgetter(0, 1)
        ):
            hasher = hashlib.sha256()
            for i, (*_, run) in enumerate(runs):
                hasher.update(f"{',' if i else ''}{run}".encode())
            yield *node_key, hasher.hexdigest()

    return _to_record_batches(
        iter_digests(),
        pa.schema(
            {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
        ),
    )


@dataclass(frozen=True)
class PrefixTrie:
    """Trie with one node per distinct prefix, keyed by its turn count (`depth`) and minimum `conv_id`.

    `nodes` also has `parent_conv_id` (null for the root), the conversation count `n_convs`, `n_children`, and two
    totals over the node and its descendants: `n_leaves` and `saved_tokens`, the sum of weight * (n_convs - 1).

    `ends` has (conv_id, depth, ends), the ids of the conversations that end at a node. Ids are stored in sorted,
    non-overlapping runs, one per shard, so no single row has to hold every duplicate of a very common conversation.
    `paths` has each conversation's `conv_id` and `path`, its concatenated turn digests.
    """

    nodes: DataFrame
    ends: DataFrame
    paths: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the `role` and `text` of its last turn, given the rows the trie was built from.

        Together with `ends`, this is the full corpus with shared prefixes deduplicated. The root gets nulls; a turn's
        null role or text becomes an empty string. Texts are joined on each node's minimum `conv_id` to avoid skew.
        """
        join_keys = ["conv_id", "digest"]
        digests = F.regexp_extract_all(
            F.hex("path"), F.lit(f".{{{2 * _DIGEST_BYTES}}}"), 0
        )
        steps = self.paths.select("conv_id", F.posexplode(digests)).selectExpr(
            "conv_id", "bigint(pos + 1) AS depth", "unhex(col) AS digest"
        )
        texts = turns.select(
            F.col("conv_id").cast("long"),
            _turn_digest(),
            *(sanitize_text(name).alias(name) for name in ("role", "text")),
        )
        texts = texts.filter("conv_id IS NOT NULL").dropDuplicates(join_keys)
        node_digests = self.nodes.join(
            steps.hint("merge"), ["conv_id", "depth"], "left"
        )
        return node_digests.join(texts.hint("merge"), join_keys, "left").select(
            *self.nodes.columns, "role", "text"
        )

    def shared_openings(self) -> DataFrame:
        """Return each conversation's longest shared prefix as (conv_id, opening_conv_id, shared_turns).

        Batching conversations by this node lets their prefix be computed once. A conversation with no shared prefix
        maps to the root. No path traversal is needed, since all of a conversation's deeper nodes are unique to it.
        """
        is_unique = F.expr("n_convs = 1 AND depth > 0")
        unique_nodes = self.nodes.filter(is_unique).select(
            "conv_id", "depth", "parent_conv_id"
        )
        branch_points = first_row_per_key(
            unique_nodes, ["conv_id"], ["depth"]
        ).selectExpr("conv_id", "parent_conv_id", "depth - 1")
        shared_nodes = self.nodes.filter(~is_unique).hint("merge")
        fully_shared = self.ends.join(
            shared_nodes, ["conv_id", "depth"], "semi"
        ).select(F.explode("ends"), "conv_id", "depth")
        return branch_points.union(fully_shared).toDF(
            "conv_id", "opening_conv_id", "shared_turns"
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the sorted, comma-separated ids that end at each node.

        Partial hashes cannot be merged, so a node's runs are streamed through a single hasher in order.
        """
        node_key = ["conv_id", "depth"]
        runs = self.ends.repartition(*node_key).sortWithinPartitions(
            *node_key, F.col("ends")[0]
        )
        serialized = runs.select(
            *node_key,
            F.array_join(F.col("ends").cast("array<string>"), ",").alias("run"),
        )
        digests = map_batches(
            serialized, _hash_runs, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests.hint("merge"), node_key, "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    weight: Column | None = None,
    shards: int | None = None,
) -> PrefixTrie:
    """Build a prefix trie from (conv_id, turn, role, text) rows. Other columns are ignored.

    Turns are compared by role and full text, treating nulls as empty strings, and ordered by `turn`, nulls first.
    Rows with the same turn number are all kept, including duplicates, with ties broken by content alone. Rows with
    a null `conv_id` are dropped. Ids in `conversations` are included even if they have no turns, in which case
    they end at the root. If there are no conversations, the trie is empty and has no root.

    `weight` is the cost of a turn, such as its token count, and must depend only on its role and text. It defaults
    to the text length in code points. The number of `shards` does not affect the result. Each path is sorted as
    a single row of 24 bytes per turn, regardless of text length.
    """
    spark = turns.sparkSession
    shards = min(
        shards
        or _SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MOST_SHARDS,
    )
    paths = checkpoint_to_storage(
        _build_conversation_paths(turns, conversations, weight)
    )
    skeleton = spark.sparkContext.broadcast(_sample_splitter_trie(paths, shards))
    sharded = map_batches(
        paths,
        partial(_assign_shards, skeleton=skeleton),
        f"{paths.schema.toDDL()}, shard int",
    )
    shard_nodes = checkpoint_to_storage(
        map_batches(
            sharded.repartition("shard").sortWithinPartitions(
                "shard", "path", "conv_id"
            ),
            partial(_scan_shards, skeleton=skeleton),
            ", ".join(
                [*(f"{name} long" for name in _SCAN_COLUMNS), "ends array<long>"]
            ),
        )
    )
    skeleton_nodes = checkpoint_to_storage(
        shard_nodes.filter("place IS NOT NULL")
        .groupBy("place", "parent_place", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
        )
    )

    def with_min_conv_id(rows: DataFrame, index_col: str, id_col: str) -> DataFrame:
        min_ids = F.broadcast(
            skeleton_nodes.select(
                F.col("place").alias(index_col), F.col("conv_id").alias("least")
            )
        )
        return rows.join(min_ids, index_col, "left").withColumn(
            id_col, F.coalesce("least", id_col)
        )

    nodes = with_min_conv_id(
        union_all([shard_nodes.filter("place IS NULL"), skeleton_nodes]),
        "parent_place",
        "parent_conv_id",
    )
    ends = with_min_conv_id(shard_nodes.filter("size(ends) > 0"), "place", "conv_id")
    return PrefixTrie(
        nodes.select("conv_id", "depth", "parent_conv_id", *_METRIC_COLUMNS),
        ends.select("conv_id", "depth", "ends"),
        paths,
    )
