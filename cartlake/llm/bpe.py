"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens in the vocabulary are looked up with a minimal perfect hash. All others are merged using
a linked list of bytes and a heap of candidate merges, which takes O(n log n) time even for a
megabyte of text without spaces. Neither encoding nor decoding requires a shuffle.
"""

from array import array
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.blocks import BlockFunction, to_list_array, map_blocks
from cartlake.llm.expressions import text_or_empty
from cartlake.llm.perfect_hash import MinimalPerfectHash

# Pre-tokenizer regex used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PRE_TOKENS = 400_000
_MAX_CACHED_LENGTH = 64
_IDS_PER_BLOCK = 1 << 19


class BytePairCodec:
    """BPE codec for a vocabulary of ranked byte strings, which must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self._split_pattern = split_pattern
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._hash = MinimalPerfectHash(ranks)
        self._slot_ids = [0] * len(ranks)
        self._tokens = [None] * (max(ranks.values()) + 1)
        # Merge table: left token id -> {right token id: merged token id}.
        self._merges = [{} for _ in self._tokens]
        for token, rank in ranks.items():
            self._tokens[rank] = token
            self._slot_ids[self._hash.slot(token)] = rank
            for split_pos in range(1, len(token)):
                if token[:split_pos] in ranks and token[split_pos:] in ranks:
                    self._merges[ranks[token[:split_pos]]][
                        ranks[token[split_pos:]]
                    ] = rank

    def encode_pre_token(self, pre_token: bytes) -> list[int]:
        """Encode one match of the split pattern as token ids."""
        candidate_id = self._slot_ids[self._hash.slot(pre_token)]
        return (
            [candidate_id]
            if self._tokens[candidate_id] == pre_token
            else self._merge(pre_token)
        )

    def encoder(self) -> BlockFunction:
        """Return a function that encodes texts as lists of token ids, using its own cache."""
        pre_tokenize = regex.compile(self._split_pattern).findall
        get_packed_ids = _TokenIdCache(self.encode_pre_token).__getitem__

        def encode_block(texts: pa.Array) -> pa.Array:
            packed_rows = [
                b"".join(map(get_packed_ids, pre_tokenize(text)))
                for text in texts.to_pylist()
            ]
            ids = np.frombuffer(b"".join(packed_rows), np.int32)
            return to_list_array(
                ids, np.array([len(row) // ids.itemsize for row in packed_rows])
            )

        return encode_block

    def decoder(self) -> BlockFunction:
        """Return a function that decodes lists of token ids to bytes."""
        tokens = pa.array(self._tokens, pa.binary())

        def decode_block(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten()
            in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            return pc.binary_join(
                to_list_array(tokens.take(pc.if_else(in_range, ids, None)), lengths),
                b"",
            )

        return decode_block

    def _merge(self, pre_token: bytes) -> list[int]:
        """Merge adjacent tokens until no merge applies, lowest rank first and leftmost on ties."""
        merges, n_bytes = self._merges, len(pre_token)
        # None is the end sentinel and also marks tokens merged into their left neighbour.
        ids = [*map(self._byte_ids.__getitem__, pre_token), None]
        next_pos = list(range(1, n_bytes + 2))
        prev_pos = list(range(-1, n_bytes))
        heap = [
            (rank, pos)
            for pos in range(n_bytes - 1)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            if ids[pos] is None or merges[ids[pos]].get(ids[right]) != rank:
                continue
            ids[pos], ids[right] = rank, None
            predecessor = prev_pos[pos]
            successor = next_pos[right]
            next_pos[pos], prev_pos[successor] = successor, pos
            if (merge_rank := merges[rank].get(ids[successor])) is not None:
                heappush(heap, (merge_rank, pos))
            if (
                predecessor >= 0
                and (merge_rank := merges[ids[predecessor]].get(rank)) is not None
            ):
                heappush(heap, (merge_rank, predecessor))
        return [token_id for token_id in ids if token_id is not None]


class _TokenIdCache(dict):
    """Bounded cache mapping pre-tokens to their token ids, packed as 32-bit integers."""

    def __init__(self, encode_pre_token: Callable[[bytes], list[int]]):
        self._encode = encode_pre_token

    def __missing__(self, pre_token: str) -> bytes:
        packed_ids = array("i", self._encode(pre_token.encode())).tobytes()
        if len(self) < _MAX_CACHED_PRE_TOKENS and len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed_ids
        return packed_ids


def encode(
    df: DataFrame, codec: BytePairCodec, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add an ``array<int>`` column with the token ids of each text, without truncation.

    Special tokens are treated as ordinary text. Null or empty text produces an empty array. All
    rows, including duplicates, and all columns are preserved, except that an existing
    ``output_col`` is overwritten. Empty input returns an empty DataFrame.
    """
    return df.withColumn(
        output_col, map_blocks(text_or_empty(text_col), codec.encoder, "array<int>")
    )


def decode(
    df: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded bytes of each token id list, which may not be valid UTF-8.

    A null or empty list decodes to empty bytes; a list containing a null or unknown id decodes to
    null. Rows and other columns are handled as in ``encode``.
    """
    return df.withColumn(
        output_col, map_blocks(F.col(ids_col), codec.decoder, "binary", _IDS_PER_BLOCK)
    )
