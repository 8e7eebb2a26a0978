"""Synthetic documents, sample corpus readers and brute-force reference implementations."""

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Whitespace variants, plus the character classes that a byte-level pre-tokenizer distinguishes.
TRICKY_CHARACTERS = "ab 'st\n\r\t1.é\u00a0\u0085\u2003\u3000\x1c\x7f日😀"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "trailing blank \n ",
    "a\n \nb  c \u00a0 d\u2003 e\u0085 \x1c f",
    "it's we'll 'Re 12345 3.14 !!! ...",
    "\ufeffÉté İstanbul STRASSE ß 日本語のテキスト 😀😀 \x00 e\u0301",
    "<|endoftext|> and <|endoftext|>",
    "x" * 30_000,
    "word " * 20_000,
]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in rows],
            DOCUMENT_SCHEMA,
        )
    )


def create_numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def read_sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_sample_rows(data_dir, "documents")
    }


def generate_random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghklmnprstvaeiou", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def brute_force_components(sets, percent):
    """Map each ID to the lowest ID in its connected component, linking sets with Jaccard similarity >= `percent`%."""
    components = {key: key for key in sets}
    ids = sorted((key for key in sets if sets[key]), key=lambda key: len(sets[key]))
    for i, left in enumerate(ids):
        for right in ids[i + 1 :]:
            if 100 * len(sets[left]) < percent * len(sets[right]):
                break
            overlap = len(sets[left] & sets[right])
            if components[left] != components[right] and 100 * overlap >= percent * (
                len(sets[left]) + len(sets[right]) - overlap
            ):
                min_id, max_id = sorted((components[left], components[right]))
                components = {
                    key: min_id if value == max_id else value
                    for key, value in components.items()
                }
    return components


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow", "ExistingRDD"))


def brute_force_trie(conversations):
    """Compute the expected `with_end_digests` rows for {conv_id: [(role, text), ...]} by enumerating all prefixes."""
    ids_by_prefix, children = {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in filter(None, ids_by_prefix):
        children.setdefault(node[:-1], []).append(node)
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [node]
        for descendant in subtree:
            subtree += children.get(descendant, [])
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        rows.append(
            (
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                len(children.get(node, [])),
                sum(descendant not in children for descendant in subtree),
                sum(
                    (len(ids_by_prefix[descendant]) - 1) * len(descendant[-1][1])
                    for descendant in subtree
                    if descendant
                ),
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)
