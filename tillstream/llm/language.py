"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three letters in descending order of count. A document
is assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import map_batches, apply_slice_udf, record, iter_slices
from tillstream.llm.columns import sanitize_text, with_struct_fields
from tillstream.llm.letters import to_code_points, to_lowercase_letters

UNDETERMINED_LANGUAGE = "und"
# Capped because the profiles are serialized with every task.
MAX_LANGUAGES = 2000
_BLANK, _POINT_BITS = 0x20, 21


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams of the space-padded words as packed code points, and their counts."""
    letters = to_lowercase_letters(to_code_points(f" {text} "))
    is_letter = letters != 0
    code_points = np.maximum(letters, _BLANK).astype(np.int64)
    bigrams = code_points[:-1] << _POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _POINT_BITS | code_points[2:]
    ngrams = [
        code_points[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, texts in iter_slices(batch["text"]):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"][offset : offset + len(texts)].to_pylist(),
                texts,
                strict=True,
            ):
                texts_by_language[language].append(text.as_py())
            for language, language_texts in texts_by_language.items():
                ngrams, counts = _count_ngrams(" ".join(language_texts))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


@dataclass(frozen=True)
class LanguageProfiles:
    """`ranks[i, j]` is the rank of `grams[i]` in `languages[j]`, or -1 if absent. The last row is for unknown n-grams."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        ngram_indices = np.searchsorted(self.grams, profile)
        ranks = self.ranks[
            np.where(
                self.grams.take(ngram_indices, mode="clip") == profile,
                ngram_indices,
                -1,
            )
        ]
        rank_distances = np.where(
            ranks < 0, self.size, np.abs(ranks - np.arange(len(profile))[:, None])
        )
        distances = rank_distances.sum(axis=0)
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            len(profile) * self.size
        )


def train_language_profiles(
    labelled_docs: DataFrame, size: int = 400, text: str = "text", lang: str = "lang"
) -> LanguageProfiles:
    """Build a profile of the top `size` n-grams per language from all labelled rows. Ties go to the smaller n-gram."""
    training_docs = labelled_docs.filter(F.col(lang).isNotNull()).select(
        sanitize_text(lang).alias("lang"), sanitize_text(text).alias("text")
    )
    counts = (
        map_batches(
            training_docs,
            _count_ngrams_by_language,
            "lang string, gram long, count long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    # Spark applies the top-k limit within each partition before shuffling a language's n-grams to a single task.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = counts.select("lang", "gram", rank.alias("rank")).filter(
        F.col("rank") <= size
    )
    entries = top_ngrams.limit(MAX_LANGUAGES * size + 1).toArrow()
    languages, language_indices = np.unique(
        np.array(entries["lang"].to_pylist(), object), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")
    ngrams, ngram_indices = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_indices, language_indices] = entries["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and a `score` from 0 (no shared n-grams) to 1 (identical n-gram ranks).

    Texts that are null or have no letters get `und` with score 0, as do all texts if `profiles` has no
    languages. Ties between languages are broken alphabetically. Existing `lang_pred` and `score`
    columns are overwritten.
    """

    def predict_languages(texts: pa.Array) -> pa.Array:
        languages, scores = zip(*map(profiles.closest, texts.to_pylist()), strict=True)
        return record(
            lang_pred=pa.array(languages, pa.string()),
            score=np.array(scores, np.float64),
        )

    prediction = apply_slice_udf(
        predict_languages, "lang_pred string, score double", sanitize_text(text)
    )
    return with_struct_fields(docs, prediction, "lang_pred", "score")
