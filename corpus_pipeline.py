"""Pipeline that turns raw documents into training-ready token IDs.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. Every stage
except the last preserves its input columns. Empty tables pass through; see the operator docstrings for
how nulls and duplicate rows are handled.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.bpe import encode_texts
from tillstream.llm.columns import temp_column_name, sanitize_text
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.language import (
    UNDETERMINED_LANGUAGE,
    LanguageProfiles,
    identify_languages,
    train_language_profiles,
)
from tillstream.llm.pii import redact_pii
from tillstream.llm.queries import MULTILINGUAL_RANKS, read_table, tokenizer_path
from tillstream.session import configure_session, materialize

# Prose in a profiled language scores at least 0.4, other scripts 0, and encoded data or random letters about 0.2.
MIN_LANGUAGE_SCORE = 0.25


def _pack_input_columns(docs: DataFrame) -> tuple[DataFrame, str]:
    """Pack each row into a struct alongside `text` to avoid collisions with columns an operator adds.

    Return the packed DataFrame and the select expression that restores the original columns.
    """
    struct_col = temp_column_name()
    return docs.select("text", F.struct("*").alias(struct_col)), f"{struct_col}.*"


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    profiles: LanguageProfiles | None = None,
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches no language in `profiles`.

    By default, profiles are trained on the rows that have a `lang` label, so a raw crawl needs pretrained
    profiles. If no profile is available, emit a warning and drop only the documents without letters.
    """
    configure_session(spark)
    if profiles is None and "lang" in docs.columns:
        profiles = train_language_profiles(docs)
    if profiles is None or not profiles.languages:
        warnings.warn(
            "there is no language profile, so no text is dropped for its language",
            stacklevel=2,
        )
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    packed_df, input_cols = _pack_input_columns(docs)
    scored_df = identify_languages(packed_df, profiles)
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED_LANGUAGE)
        & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select(input_cols)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Duplicate rows collapse to one, and null IDs sort last. Texts without words are never linked.
    """
    configure_session(spark)
    return drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item."""
    packed_df, input_cols = _pack_input_columns(docs)
    return (
        find_contamination(packed_df, read_table(spark, data_dir, "benchmark"))
        .filter("NOT contaminated")
        .select(input_cols)
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII and secrets with their type labels and recompute `n_chars` if present. No rows are dropped."""
    configure_session(spark)
    redacted_df = redact_pii(docs)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast(n_chars_type))
        if n_chars_type in ("int", "bigint")
        else redacted_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids` and `n_tokens`. Null text produces no tokens.

    Existing columns with those names are overwritten.
    """
    configure_session(spark)
    encoded_df = encode_texts(docs, tokenizer_path(MULTILINGUAL_RANKS))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("tokenization", tokenize),
]


def run(
    spark: SparkSession, data_dir: str, profiles: LanguageProfiles | None = None
) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        options = {"profiles": profiles} if name == "language" else {}
        docs = materialize(stage(spark, docs, data_dir, **options))
    return docs
