"""Pack documents into fixed-length training sequences, splitting only oversized documents.

Spark computes a small histogram of piece lengths, which ``patterns.plan_packing`` turns into a
table of slots. Each piece is assigned a slot by its rank among pieces of the same length.
Token IDs are stored as little-endian unsigned 32-bit integers in a binary column.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlake.llm.blocks import (
    BlockFunction,
    MemoCache,
    to_binary_array,
    split_into_blocks,
    from_binary_array,
    map_blocks,
    segment_offsets,
)
from cartlake.llm.expressions import temp_column_name, text_or_empty, with_struct_fields
from cartlake.llm.patterns import PackingPlan, plan_packing
from cartlake.llm.vocabularies import split_ids_by_string
from cartlake.operators.skew import HotKeys
from cartlake.runtime import as_scratch_table, create_small_dataframe

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

_ID_BYTES = 4
_BLOCK_BYTES = 4 << 20
_BUCKETS_PER_PARTITION = 4
_BYTES_PER_CALL = 1 << 14
# Lead bytes of UTF-8 characters above 0x20 that may be whitespace.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_token_id: int = EOS_TOKEN_ID,
    text: str = "text",
) -> DataFrame:
    """Encode each full text into ``ids`` using a byte-level ``tokenizers`` file.

    ``eos_token_id`` is appended to every document, so null or empty text yields only that ID.
    Special token strings are encoded as ordinary text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_factory = partial(_make_encoder, tokenizer_json, eos_token_id)
    return docs.withColumn(
        "ids", map_blocks(text_or_empty(text), encoder_factory, "binary", _BLOCK_BYTES)
    )


def split_into_pieces(
    docs: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, key: str = "doc_id"
) -> DataFrame:
    """Split documents into rows of ``key, piece, start, length, ids``.

    Only documents longer than ``capacity`` produce multiple pieces. The first piece holds the
    remainder, so each later piece fills a sequence exactly.
    """
    with_lengths = docs.select(
        F.col(key).alias("key"), "ids", F.expr(f"length(ids) div {_ID_BYTES} AS total")
    )
    # Check total > 0 inline: a filter would be pushed down and run the tokenizer a second time.
    ends_expr = f"if(total > 0, sequence((total - 1) % {capacity} + 1, total, {capacity}), NULL)"
    exploded = with_lengths.selectExpr("*", f"posexplode({ends_expr}) AS (piece, end)")
    return exploded.selectExpr(
        "key",
        "piece",
        f"greatest(end - {capacity}, 0) AS start",
        "end - start AS length",
        f"substring(ids, int(start * {_ID_BYTES} + 1), int(length * {_ID_BYTES})) AS ids",
    ).withColumnRenamed("key", key)


def pack_pieces(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, key: str = "doc_id"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both contiguous from 0.

    Requires the ``key``, ``piece`` and ``length`` columns. Pieces without a length between 1 and
    ``capacity`` get null assignments. Pieces of equal length are assigned in hash order, regardless
    of input partitioning. Duplicate rows and rows with null keys each get their own slot. Existing
    columns are preserved unless an added column has the same name. Empty input returns an empty
    DataFrame.
    """
    spark = pieces.sparkSession
    materialized = as_scratch_table(pieces, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_pieces = materialized.filter(F.col("length").between(1, capacity))
    for length, count in valid_pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots = create_small_dataframe(
        spark,
        _iter_slots(plan_packing(histogram)),
        "size long, first_rank long, end_rank long, each long, first_sequence long, base long",
    )
    join_condition = F.expr(
        "row.length = size AND rank >= first_rank AND rank < end_rank"
    )
    with_slots = _rank_within_length(materialized, histogram, key).join(
        F.broadcast(slots), join_condition, "left"
    )
    assignment_col = temp_column_name("place")
    assigned = with_slots.selectExpr(
        "row.*",
        "struct(first_sequence + (rank - first_rank) div each AS sequence_id, "
        f"base + (rank - first_rank) % each * size AS offset) AS {assignment_col}",
    )
    return with_struct_fields(assigned, F.col(assignment_col)).drop(assignment_col)


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``keys`` and ``offsets``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", F.col(key).alias("key"), "ids"))
    )
    sequences = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(parts.alias("parts")).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.key AS keys",
        "parts.offset AS offsets",
    )


def _iter_slots(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Yield the piece rank range and target position for each length in each pattern."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, pieces_per_sequence in Counter(pattern).items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += pieces_per_sequence * num_sequences
            yield length, first_rank, assigned_counts[
                length
            ], pieces_per_sequence, first_sequence, offset
            offset += pieces_per_sequence * length
        first_sequence += num_sequences


def _rank_within_length(
    pieces: DataFrame, histogram: np.ndarray, key: str
) -> DataFrame:
    """Return each materialized piece as ``row``, with its zero-based ``rank`` within its length.

    Lengths can be heavily skewed, so each length is split into hash-range buckets (the ``lane``
    column), each a fraction of a partition in size. The bucket table has at most one row per
    length plus a few per partition.
    """
    spark = pieces.sparkSession
    total_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_per_length = np.ceil(
        histogram / max(histogram.sum(), 1) * total_buckets
    ).astype(int)
    num_buckets = F.expr(
        f"get(array({', '.join(map(str, buckets_per_length))}), try_cast(length AS int))"
    )
    piece_hash = F.shiftrightunsigned(F.xxhash64(key, "piece"), 32)
    bucket = F.shiftright(
        piece_hash * F.when(num_buckets > 0, num_buckets).otherwise(total_buckets), 32
    )
    length = F.when(num_buckets > 0, F.col("length")).otherwise(0)
    file_metadata = pieces.metadataColumn("_metadata")
    hashed = pieces.select(
        F.struct("*").alias("row"),
        length.alias("length"),
        bucket.alias("lane"),
        (length * 2**32 + piece_hash).alias("draw"),
        F.xxhash64(file_metadata.file_name, file_metadata.row_index).alias("origin"),
    )
    bucketed = hashed.withColumn(
        "lane", _split_skewed_bucket(HotKeys.of(hashed, "draw"))
    )
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .selectExpr(
            "length",
            "lane",
            "sum(count) OVER (PARTITION BY length ORDER BY lane) - count earlier",
        )
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "draw", F.col("row")[key], "row.piece"
    )
    return (
        bucketed.withColumn("place", F.row_number().over(bucket_window) - 1)
        .join(F.broadcast(bucket_offsets), ["length", "lane"])
        .selectExpr("row", "earlier + place AS rank")
    )


def _split_skewed_bucket(hot_keys: HotKeys) -> Column:
    """Split a bucket before and after each hot hash value, and salt the rows with that value.

    Sub-buckets preserve the bucket's sort order, so the ranks of other pieces are unchanged.
    """
    if not hot_keys.slices:
        return F.col("lane")
    signs = F.transform(
        F.lit(sorted(hot_keys.slices)),
        lambda hot_key: F.signum(F.col("draw") - hot_key),
    )
    range_id = F.aggregate(signs, F.lit(0.0), lambda acc, sign: acc + sign)
    return F.struct("lane", range_id, F.pmod("origin", hot_keys.slice_count()))


def _make_encoder(tokenizer_json: str, eos_token_id: int) -> BlockFunction:
    """Build a caching block encoder that tokenizes each distinct chunk once per task."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        ids = []
        for batch in split_into_blocks(chunks, _BYTES_PER_CALL):
            [encoded] = tokenizer.encode_batch_fast(
                [_merge_chunks(batch).to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoded.ids
        return split_ids_by_string(chunks, np.array(ids, "<u4"), token_byte_lengths)

    encode_cached = MemoCache(encode_chunks, capacity=1 << 20)

    def encode_block(texts: pa.Array) -> pa.Array:
        chunks, chunk_offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        id_lists = encode_cached(encoded.dictionary).take(encoded.indices)
        token_offsets = segment_offsets(pc.list_value_length(id_lists).to_numpy())[
            chunk_offsets
        ]
        ids = np.insert(id_lists.flatten().to_numpy(), token_offsets[1:], eos_token_id)
        return to_binary_array(ids, np.diff(token_offsets) + 1)

    return encode_block


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at pre-token boundaries that do not depend on the wider context.

    Splits occur before a space or newline followed by a visible character, after such a newline,
    and at the end of a run of ASCII letters. Returns the chunks and an offsets array holding the
    index of each text's first chunk, followed by the total chunk count.
    """
    content, sizes = from_binary_array(texts, "u1")
    is_letter = (content | 0x20) - ord("a") < 26
    is_newline = _precedes_visible(content, sizes, "\n")
    is_boundary = (
        _precedes_visible(content, sizes, " ") | is_newline | np.roll(is_newline, 1)
    )
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_boundary[segment_offsets(sizes)] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = to_binary_array(content, np.diff(boundaries)).view(pa.string())
    return chunks, np.searchsorted(boundaries, segment_offsets(sizes))


def _merge_chunks(chunks: pa.Array) -> pa.Array:
    """Merge chunks into fewer strings without changing their tokenization.

    A chunk starting with a space and a visible character can safely be appended to any other.
    """
    content, sizes = from_binary_array(chunks, "u1")
    offsets = segment_offsets(sizes)
    boundaries = offsets[
        (offsets == 0) | ~_precedes_visible(content, sizes, " ")[offsets]
    ]
    return to_binary_array(content, np.diff(boundaries)).view(pa.string())


def _precedes_visible(
    content: np.ndarray, sizes: np.ndarray, whitespace: str
) -> np.ndarray:
    """Return a mask of ``whitespace`` bytes followed by a visible character in the same text.

    The mask has one entry per byte, plus one for the end position.
    """
    is_visible = np.arange(256) > ord(" ")
    is_visible[list(_SPACE_LEAD_BYTES)] = False
    mask = np.zeros(len(content) + 1, bool)
    positions = np.flatnonzero(content[:-1] == ord(whitespace))
    mask[positions] = is_visible[content[positions + 1]]
    mask[segment_offsets(sizes) - 1] = False
    return mask
