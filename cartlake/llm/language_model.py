"""Document scoring with a self-attention language model trained on the corpus itself.

Training runs for one epoch over every token of every training text. Texts are hash-partitioned
into shards of a fixed target size; tasks train a model replica per shard, and Spark averages the
weight deltas (McDonald, Hall and Mann 2010). Each round uses eight times as many shards as the
previous one, so most replicas start from a model that has stabilized. Shards, seeds and fixed-point
sums depend only on the data, so cluster size and executor failures do not affect the model.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.attention import Architecture, AttentionModel
from cartlake.llm.blocks import (
    BlockFunction,
    MemoCache,
    Words,
    to_binary_array,
    from_binary_array,
    map_blocks,
    reduce_segments,
)
from cartlake.llm.expressions import temp_column_name, text_or_empty
from cartlake.llm.unigram import (
    FREQUENT_WORDS,
    LOOKUP_FIELDS,
    WordCounts,
    look_up_frequent_words,
)
from cartlake.llm.vocabularies import split_ids_by_string
from cartlake.runtime import BROADCAST_ROWS, as_scratch_table

# Letters, digits and other symbols form separate pre-tokens, which never cross a word boundary.
_SPLIT_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"
_PREPROCESS_BLOCK_BYTES = 18 << 20
_SCORING_BLOCK_BYTES = 1 << 20
_ROUND_GROWTH_FACTOR = 8
_DUPLICATES_PER_BATCH = 1024
_FIXED_POINT_SCALE = 2.0**20


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters. No setting excludes any text."""

    architecture: Architecture = Architecture()
    shard_tokens: int = 1 << 22
    steps_per_shard: int = 600
    learning_rate: float = 0.2
    frequent_words: int = FREQUENT_WORDS
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A subword vocabulary, its attention network, and word counts for the unigram baseline."""

    ranks: Mapping[bytes, int]
    network: AttentionModel
    words: WordCounts

    def score(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Score each document in full, replacing the text column with score columns.

        Each text is split into ASCII-lowercased words followed by an end token. ``score`` is the
        network's log10 probability of the ``n_subwords`` subword ids. ``base_score`` is the log10
        probability of the ``n_tokens`` words under a unigram model with add-half smoothing, fitted
        on ``train_tokens`` tokens. ``n_known`` counts the words that were seen in training.

        A null or empty text consists of only the end token. All rows are kept, including
        duplicates. Other columns are preserved unless they share a name with an output column.
        Empty input produces empty output.
        """
        return self._score(_Prepared.of(docs_df, text, self.ranks, self.words))

    def _score(self, prepared: "_Prepared") -> DataFrame:
        network = self.network
        id_type = _token_id_dtype(self.ranks)
        df = prepared.rows
        row_id_col = prepared.row_id
        lookup_col = prepared.found

        def score_block(subwords: pa.Array) -> pa.Array:
            return pa.array(
                network.log10_probabilities(*from_binary_array(subwords, id_type))
            )

        score = map_blocks(
            F.col(prepared.subwords),
            lambda: score_block,
            "double",
            _SCORING_BLOCK_BYTES,
        )
        other_sums_df = self.words.other_sums(df, row_id_col, lookup_col)
        pruned_lookup = F.col(lookup_col).dropFields("other_words")
        return (
            df.withColumns({prepared.subwords: score, lookup_col: pruned_lookup})
            .join(other_sums_df, row_id_col, "left")
            .withColumns(self.words.scores(lookup_col))
            .withColumns(
                {
                    "score": F.col(prepared.subwords),
                    "n_subwords": F.col(lookup_col).n_subwords,
                }
            )
            .drop(*other_sums_df.columns, lookup_col, prepared.subwords)
        )


def train_and_score(
    docs_df: DataFrame,
    train_filter: Column,
    ranks: Mapping[bytes, int],
    config: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on the rows matching ``train_filter``, then score all rows with it.

    Combining both steps tokenizes the corpus only once. Rows are sharded by a hash of ``key`` and
    text, and every occurrence of a duplicate row is sharded and trained on. With no training rows,
    all subwords are equally likely and every word is out of vocabulary.
    """
    train_texts_df = docs_df.filter(train_filter).select(
        text_or_empty(text).alias("text")
    )
    counts = WordCounts.of(train_texts_df, config.frequent_words)
    hash_col = temp_column_name("draw")
    hashed_df = docs_df.withColumn(
        hash_col, F.when(train_filter, F.xxhash64(key, text))
    )
    prepared = _Prepared.of(hashed_df, text, ranks, counts)
    train_df = prepared.rows.filter(F.col(hash_col).isNotNull()).select(
        F.col(hash_col).alias("draw"), F.col(prepared.subwords).alias("subwords")
    )
    model = LanguageModel(
        ranks, _train_network(salt_duplicates(train_df), ranks, config), counts
    )
    return model, model._score(prepared).drop(hash_col)


def salt_duplicates(df: DataFrame) -> DataFrame:
    """Salt the ``draw`` hash of duplicate rows to prevent shard skew, keeping every row.

    Duplicates are counted and then re-expanded with sequence numbers, which avoids sorting or
    moving a whole group into one task.
    """
    duplicate_keys_df = df.groupBy("draw").count().filter("count > 1").select("draw")
    if not (n_duplicate_keys := duplicate_keys_df.count()):
        return df
    if n_duplicate_keys <= BROADCAST_ROWS:
        duplicate_keys_df = F.broadcast(duplicate_keys_df)
    counts_df = (
        df.join(duplicate_keys_df, "draw", "left_semi").groupBy(*df.columns).count()
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_index_expr = f"least(first + {_DUPLICATES_PER_BATCH}, count) - 1"
    numbered_df = (
        counts_df.selectExpr(
            "*", f"explode(sequence(0, count - 1, {_DUPLICATES_PER_BATCH})) AS first"
        )
        .repartition(n_partitions, "draw", "first")
        .selectExpr("*", f"explode(sequence(first, {last_index_expr})) AS n")
    )
    salted_df = numbered_df.withColumn("draw", F.xxhash64("draw", "n")).select(
        df.columns
    )
    unique_df = df.join(duplicate_keys_df, "draw", "left_anti")
    return as_scratch_table(unique_df.unionByName(salted_df), "examples")


@dataclass(frozen=True)
class _Prepared:
    """Materialized rows with text replaced by subword ids and word lookups in temporary columns."""

    rows: DataFrame
    row_id: str
    subwords: str
    found: str

    @classmethod
    def of(
        cls,
        docs_df: DataFrame,
        text: str,
        ranks: Mapping[bytes, int],
        word_counts: WordCounts,
    ):
        row_id_col, subwords_col, lookup_col = map(
            temp_column_name, ("row", "subwords", "found")
        )
        frequent_words = word_counts.frequent
        preprocessed = map_blocks(
            text_or_empty(text),
            lambda: _make_preprocessor(ranks, frequent_words),
            f"subwords binary, n_subwords long, {LOOKUP_FIELDS}",
            _PREPROCESS_BLOCK_BYTES,
        )
        columns = {
            row_id_col: F.monotonically_increasing_id(),
            subwords_col: F.col(lookup_col).subwords,
            lookup_col: F.col(lookup_col).dropFields("subwords"),
        }
        tokenized_df = (
            docs_df.withColumn(lookup_col, preprocessed).drop(text).withColumns(columns)
        )
        return cls(
            as_scratch_table(tokenized_df, "subwords"),
            row_id_col,
            subwords_col,
            lookup_col,
        )


def _train_network(
    train_df: DataFrame, ranks: Mapping, config: TrainingConfig
) -> AttentionModel:
    counts = _count_subwords(train_df, ranks)
    network = AttentionModel.from_counts(counts, config.architecture, config.seed)
    n_shards = math.ceil(counts.sum() / config.shard_tokens)
    start, round_size = 0, 1
    while start < n_shards:
        # Merge a small final round into this one; on its own it would only add noise to the average.
        end = start + round_size if start + 2 * round_size <= n_shards else n_shards
        sharded_df = train_df.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        round_df = sharded_df.filter(F.col("shard").between(start, end - 1))
        delta = _sum_weight_deltas(
            network, round_df, _token_id_dtype(ranks), config
        ) / (end - start)
        network = network.with_state(network.state() + delta.astype(np.float32))
        start = end
        round_size = round_size * _ROUND_GROWTH_FACTOR
    return network


def _sum_weight_deltas(
    network: AttentionModel, round_df: DataFrame, id_type: str, config: TrainingConfig
) -> np.ndarray:
    """Train a replica per shard and sum the deltas. Result size is independent of shard count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        subwords = shard.sort_by("draw")["subwords"].combine_chunks()
        windows = network.windows(*from_binary_array(subwords, id_type))
        seed = [config.seed, shard["shard"][0].as_py()]
        replica = network.trained(
            windows, config.steps_per_shard, config.learning_rate, seed
        )
        delta = np.rint(
            (replica.state() - network.state()) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        return pa.Table.from_batches([_to_sparse(delta)])

    deltas_df = round_df.groupBy("shard").applyInArrow(
        train_shard, "place long, value long"
    )
    return _sum_to_dense(deltas_df, len(network.state())) / _FIXED_POINT_SCALE


def _count_subwords(train_df: DataFrame, ranks: Mapping[bytes, int]) -> np.ndarray:
    id_type = _token_id_dtype(ranks)
    end_id = max(ranks.values()) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            np.add.at(counts, from_binary_array(batch["subwords"], id_type)[0], 1)
            counts[end_id] += len(batch)
        yield _to_sparse(counts)

    counts_df = train_df.select("subwords").mapInArrow(
        count_partition, "place long, value long"
    )
    return _sum_to_dense(counts_df, end_id + 1)


def _to_sparse(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"place": indices, "value": vector[indices]})


def _sum_to_dense(sparse_df: DataFrame, size: int) -> np.ndarray:
    sums = sparse_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)


def _token_id_dtype(ranks: Mapping[bytes, int]) -> str:
    return "<u2" if max(ranks.values()) < 2**16 else "<u4"


def _make_preprocessor(ranks: Mapping[bytes, int], frequent: pa.Table) -> BlockFunction:
    """Build a block function that splits text into words once for both network and baseline."""
    encoding = tiktoken.Encoding(
        "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={}
    )
    id_type = _token_id_dtype(ranks)
    token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
    token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode_words(words: pa.Array) -> pa.Array:
        prefixed = pc.binary_join_element_wise(" ", words, "")
        text = from_binary_array(prefixed, "u1")[0].tobytes().decode()
        return split_ids_by_string(
            prefixed, encoding.encode_to_numpy(text).astype(id_type), token_bytes
        )

    encode_cached = MemoCache(encode_words)

    def preprocess_block(texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        ids = encode_cached(words.distinct).take(words.codes)
        lengths = reduce_segments(
            np.add, pc.list_value_length(ids).to_numpy(), words.per_text
        )
        fields = {
            "subwords": to_binary_array(ids.flatten().to_numpy(), lengths),
            "n_subwords": pa.array(lengths + 1, pa.int64()),
        }
        return pa.record_batch(
            fields | look_up_frequent_words(words, frequent)
        ).to_struct_array()

    return preprocess_block
