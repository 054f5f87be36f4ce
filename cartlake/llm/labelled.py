"""Size-limited, stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.expressions import text_or_empty
from cartlake.runtime import (
    BROADCAST_ROWS,
    materialize,
    create_small_dataframe,
    union_all,
)


@dataclass(frozen=True)
class SampleBounds:
    """Limits a training sample to at most ``rows_per_class`` distinct texts per label.

    Texts larger than ``max_bytes`` are skipped, so the two limits together cap memory usage.
    """

    rows_per_class: int = 2000
    max_bytes: int = 20_000


@dataclass(frozen=True)
class LabelledSample:
    """Sampled texts, labels and weights (labelled rows per sampled row of the same class)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_texts(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label: str,
    bounds: SampleBounds,
    key: str,
    text: str,
) -> LabelledSample:
    """Sample distinct, untruncated texts for labels 0 and 1, subject to ``bounds``.

    Keys are sampled from ``labels_df`` in hash order, regardless of row order or partitioning,
    until each class reaches its limit or is exhausted. Duplicate, missing and oversized texts do
    not count towards the limit. Keys are broadcast in batches, so only matching texts are shuffled.
    Null keys and other labels are ignored. If a key has several texts, the minimum is used.
    """
    keys_df = labels_df.select(
        F.col(key).alias("key"), F.col(label).try_cast("int").alias("label")
    )
    texts_df = docs_df.select(
        F.col(key).alias("key"), text_or_empty(text).alias("text")
    )
    texts_df = texts_df.filter(F.octet_length("text") <= bounds.max_bytes)
    sampled_keys_df = _sample_distinct_text_keys(
        keys_df, texts_df, bounds.rows_per_class
    )
    sample = _lookup_texts(sampled_keys_df, texts_df).select("text", "label").toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    totals = np.array(
        keys_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    classes = sample["label"].to_numpy()
    weights = totals[classes] / np.bincount(classes, minlength=2)[classes]
    return LabelledSample(sample["text"].combine_chunks(), classes, weights)


def _sample_distinct_text_keys(
    labels_df: DataFrame, texts_df: DataFrame, limit: int
) -> DataFrame:
    """Return one key for each of the first ``limit`` distinct texts per class, in key hash order.

    Each batch requires a scan of the texts, so the batch size doubles up to the broadcast limit.
    """
    key_hash = F.xxhash64("key")
    sampled_keys = {0: {}, 1: {}}
    class_dfs = {
        c: labels_df.filter(f"key IS NOT NULL AND label = {c}") for c in sampled_keys
    }
    pending, batch_size = class_dfs, limit
    while pending:
        batch_size = min(2 * batch_size, BROADCAST_ROWS // len(sampled_keys))
        candidate_dfs = [
            df.orderBy(key_hash, "key").limit(batch_size) for df in pending.values()
        ]
        batch_df = materialize(union_all(candidate_dfs))
        by_text = _lookup_texts(batch_df, texts_df).groupBy(
            "label", F.sha2("text", 256)
        )
        deduped = by_text.agg(
            F.min_by("key", key_hash), F.min(key_hash).alias("draw")
        ).collect()
        for label, digest, key, _ in sorted(deduped, key=lambda row: row.draw):
            if len(sampled_keys[label]) < limit:
                sampled_keys[label].setdefault(digest, key)
        batch_stats = (
            batch_df.groupBy("label").agg(F.count("*"), F.max(key_hash)).collect()
        )
        pending = {
            label: class_dfs[label].filter(key_hash > max_hash)
            for label, n_rows, max_hash in batch_stats
            if n_rows == batch_size and len(sampled_keys[label]) < limit
        }
    rows = [
        (key, label) for label, keys in sampled_keys.items() for key in keys.values()
    ]
    return create_small_dataframe(
        labels_df.sparkSession, rows, labels_df.schema.toDDL()
    )


def _lookup_texts(keys_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    matched_df = texts_df.join(F.broadcast(keys_df), "key")
    return matched_df.groupBy("key", "label").agg(F.min("text").alias("text"))
