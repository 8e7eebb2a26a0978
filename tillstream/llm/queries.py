"""Queries that run the operators on a directory of exported tables and summarize the result for each row.

The directory holds `documents`, `labels`, `benchmark`, `pages` and `embeddings` as `<name>.parquet`. Tokenizer
files are loaded from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.bpe import encode_texts
from tillstream.llm.chat import format_conversations, extract_masked_texts, parse_turns
from tillstream.llm.columns import sanitize_text
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.exact_dedup import ExactDedupIndex
from tillstream.llm.jaccard_join import jaccard_components
from tillstream.llm.language import identify_languages, train_language_profiles
from tillstream.llm.pii import PII_PATTERNS, detect_pii
from tillstream.llm.spotsigs import (
    cluster_fingerprints,
    is_match,
    learn_anchors,
    jaccard_similarity,
    spot_signatures,
)
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.toxicity import score_toxicity, train_toxicity
from tillstream.llm.url_filter import apply_url_rules
from tillstream.llm.whitening import fit_whitening, identity_error, whiten
from tillstream.session import configure_session, materialize, new_scratch_path

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
SHARD_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _hash_array(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to seekable token files, then read back each one's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_dir, tokenizer_path(SHARD_TOKENIZER, tokenizer_dir), END_ID
    )
    stored = read_token_files(spark, output_dir, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails, IP addresses, card numbers and phone numbers in each document, and list all PII spans."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    detections = detect_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        _hash_array(format_spans(filter_spans(*PII_PATTERNS))).alias("base_sha256"),
        F.array_join(format_spans(F.col("pii")), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels, then score every document and locate its toxic sentences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(
            F.transform(
                "toxic_sentences",
                lambda span: F.concat_ws(":", span["start"], span["end"]),
            ),
            ",",
        ).alias("toxic_sentences"),
    )


def same_prose_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% SpotSigs similarity, ignoring boilerplate such as menus and tables."""
    docs = read_table(spark, data_dir, "documents")
    fingerprint = spot_signatures("text", learn_anchors(docs))
    return cluster_fingerprints(
        docs.select("doc_id", fingerprint.alias("fingerprint")), percent=80
    )


def compare_fingerprints(texts: DataFrame, anchors: Sequence[str]) -> DataFrame:
    """Return each row's `doc_id` with similarities and match flags for `text` against `edited` and `next_text`.

    Null texts are treated as empty. There is one output row per input row regardless of id, and none for empty input.
    """

    def format_signatures(signatures: Column) -> Column:
        return F.array_join(F.transform(signatures, F.hex), ",")

    fingerprinted = texts.select(
        "doc_id",
        F.length(sanitize_text("text")).cast("long").alias("n_chars"),
        F.sha2(sanitize_text("edited"), 256).alias("edited_sha256"),
        *(
            spot_signatures(name, anchors).alias(name)
            for name in ("text", "edited", "next_text")
        ),
    )
    original = F.col("text")
    candidates = {"edited": F.col("edited"), "next": F.col("next_text")}
    return fingerprinted.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        format_signatures(original).alias("fingerprint"),
        format_signatures(candidates["edited"]).alias("edited_fingerprint"),
        *(
            jaccard_similarity(original, candidate).alias(f"near_{name}")
            for name, candidate in candidates.items()
        ),
        *(
            is_match(original, candidate).alias(f"matches_{name}")
            for name, candidate in candidates.items()
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity over four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents, then predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        train_language_profiles(docs.filter(~_is_holdout())),
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return hashes of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_texts(
        docs, tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hash_array(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _hash_array(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows, parse them back, and hash the turns and the loss-masked text."""
    parsed = format_conversations(turns).select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_masked_texts(F.col("formatted"), F.col("loss_mask")), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents through a new exact deduplication index, and return the canonical document for each."""
    index = ExactDedupIndex(
        spark, f"{data_dir}/documents.parquet", new_scratch_path(spark, "copies")
    )
    index.start().awaitTermination()
    return index.groups().drop("locator")


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 8
) -> DataFrame:
    """Whiten the embeddings in fixed point, and return one row per valid vector and leading component.

    `deviation` is the vector's squared distance from the mean, times the squared vector count. It is exact,
    or null on 64-bit overflow. Values too large for fixed point are treated as infinite.
    """
    fixed_point_expr = "transform(embedding, c -> IF(abs(c) < pow(2, 52), floor(1024 * double(c)) + 100000, NULL))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{fixed_point_expr} AS embedding"
    )
    model = fit_whitening(vectors, n_components)
    sums = F.lit(model.sums.tolist()).try_cast("array<long>")
    diffs = F.zip_with(
        "embedding",
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(model.count)), total),
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    whitened = materialize(
        whiten(vectors, model).select(
            "vec_id", deviation.alias("deviation"), "whitened"
        )
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )
