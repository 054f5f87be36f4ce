"""Exact word-level unigram model, used as a baseline for evaluating language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a fixed number of the most
frequent words are sent to executors; the rest are looked up with a join. That join has no hot
keys, because any word outside the k most frequent makes up less than 1/k of the training text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.blocks import (
    Words,
    to_list_array,
    split_into_blocks,
    reduce_segments,
    split_words,
)
from cartlake.runtime import as_scratch_table

FREQUENT_WORDS = 1 << 18
LOOKUP_FIELDS = (
    "n_words long, n_frequent long, frequent_sum double, other_words array<string>"
)

_SMOOTHING = 0.5
_COUNTING_BYTES = 48 << 20


@dataclass(frozen=True)
class WordCounts:
    """Word frequencies after ASCII lowercasing, including one end-of-text token per text."""

    counts: DataFrame
    frequent: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(
        cls, texts: DataFrame, max_frequent_words: int = FREQUENT_WORDS
    ) -> "WordCounts":
        """Count the words in a single-column DataFrame of non-null texts."""
        # Counts are already aggregated per block, so map-side aggregation would save nothing.
        partial_counts = texts.mapInArrow(
            _count_words, "word string, n long"
        ).repartition("word")
        counts = as_scratch_table(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "words"
        )
        totals = counts.selectExpr(
            "sum(n) FILTER (WHERE word = '')", "sum(n)", "count(*)"
        ).first()
        n_texts, n_tokens, n_distinct = (total or 0 for total in totals)
        min_count = _min_count_threshold(counts, max_frequent_words)
        frequent = counts.filter(F.col("n") >= min_count).toArrow().combine_chunks()
        return cls(counts, frequent, n_texts, n_tokens, n_distinct)

    def other_sums(self, df: DataFrame, id_col: str, lookup_col: str) -> DataFrame:
        """Count each row's in-vocabulary ``other_words`` and sum their log-probability gains.

        Gains are relative to an unknown word.
        """
        rare_words = df.select(
            id_col, F.explode(F.col(lookup_col).other_words).alias("word")
        )
        return (
            rare_words.join(self.counts.hint("shuffle_hash"), "word")
            .groupBy(id_col)
            .agg(
                F.struct(
                    F.count("*").alias("n"),
                    F.sum(F.log10(F.col("n") / _SMOOTHING + 1)).alias("sum"),
                ).alias(f"{lookup_col}_others")
            )
        )

    def scores(self, lookup_col: str) -> dict[str, Column]:
        """Return the baseline score columns for rows already joined with ``other_sums``."""
        lookup = F.col(lookup_col)
        rare_totals = F.col(f"{lookup_col}_others")
        n_tokens = lookup.n_words + 1
        oov_log_prob = np.log10(
            _SMOOTHING / (self.n_tokens + _SMOOTHING * (self.n_distinct + 1))
        )
        total_gain = (
            lookup.frequent_sum
            + F.coalesce(rare_totals["sum"], F.lit(0.0))
            + _log_prob_gain(self.n_texts)
        )
        return {
            "n_tokens": n_tokens,
            "n_known": lookup.n_frequent
            + F.coalesce(rare_totals.n, F.lit(0))
            + min(self.n_texts, 1),
            "train_tokens": F.lit(self.n_tokens).cast("long"),
            "base_score": total_gain + n_tokens * float(oov_log_prob),
        }


def look_up_frequent_words(words: Words, frequent: pa.Table) -> dict[str, pa.Array]:
    """Compute ``LOOKUP_FIELDS`` per text, aggregating frequent words and listing the rest."""
    indices = pc.index_in(words.distinct, frequent["word"])
    counts = frequent["n"].take(indices).fill_null(0).to_numpy()
    is_frequent = (counts > 0)[words.codes]
    n_frequent = reduce_segments(np.add, is_frequent.astype(np.int64), words.per_text)
    rare_words = words.distinct.take(words.codes[~is_frequent])
    gains = reduce_segments(np.add, _log_prob_gain(counts)[words.codes], words.per_text)
    return {
        "n_words": pa.array(words.per_text, pa.int64()),
        "n_frequent": pa.array(n_frequent),
        "frequent_sum": pa.array(gains),
        "other_words": to_list_array(rare_words, words.per_text - n_frequent),
    }


def _log_prob_gain(count):
    """Return a token's log10 probability minus that of an unknown token."""
    return np.log10(count / _SMOOTHING + 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per block, using the empty string as the end-of-text token."""
    for batch in batches:
        for texts in split_into_blocks(batch[0], _COUNTING_BYTES):
            words = [
                split_words(pc.ascii_lower(block))[0]
                for block in split_into_blocks(texts)
            ]
            counts = pc.value_counts(pa.chunked_array(words))
            yield pa.record_batch(counts.flatten(), names=["word", "n"])
            yield pa.record_batch({"word": [""], "n": [len(texts)]})


def _min_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return the lowest count threshold that retains at most ``limit`` words.

    A corpus of N tokens has at most sqrt(2N) distinct counts, so they fit in a single task.
    """
    cumulative_counts = (
        counts.groupBy("n")
        .count()
        .selectExpr(
            "n", "sum(count) OVER (PARTITION BY n > 0 ORDER BY n DESC) AS words"
        )
    )
    return (
        cumulative_counts.filter(F.col("words") > limit).agg(F.max("n")).first()[0] or 0
    ) + 1
