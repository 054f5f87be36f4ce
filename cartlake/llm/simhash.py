"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh 2016).

Fingerprints are bucketed under 2^(radius + 1) - 1 bitmasks, built so that any set of ``radius``
bits is excluded by at least one mask. Two fingerprints within that Hamming distance are therefore
guaranteed to share a bucket. Fingerprints are deduplicated first, and oversized buckets are split
by applying the same scheme to their remaining bits, so no match is lost and no task has to
compare a large group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlake.llm.blocks import (
    map_blocks,
    segment_offsets,
    segment_ids,
    segment_positions,
    find_run_starts,
    split_words,
    rebatch_by_key,
)
from cartlake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from cartlake.llm.expressions import temp_column_name, text_or_empty
from cartlake.operators.skew import HotKeys
from cartlake.runtime import BROADCAST_ROWS, materialize, union_all

SHINGLE_WORDS = 3
RADIUS = 3
BUCKET_ROWS = 4096

_SEED = 42
_ROWS_PER_BATCH = 1 << 14


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a non-null text as a signed long.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words``
    words (or all words, if there are fewer) is joined with spaces and hashed using XXH64 with seed
    42. A bit is set if it is set in more than half of the hashes. Texts with no words hash to 0.
    """

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        return _majority_bits(*_shingle_hashes(texts, shingle_words))

    return map_blocks(text, lambda: fingerprint_block, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its ``key``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    minimum key in the connected component. Null and blank texts share fingerprint 0 and are
    grouped together. Duplicate rows are preserved. Rows with null keys are grouped as usual, but
    ``component_id`` is null only if every key in the group is null. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    fingerprint_col = fingerprint(text_or_empty(text), shingle_words).alias(
        "fingerprint"
    )
    hashed_docs = materialize(docs.select(F.col(key).alias("id"), fingerprint_col))
    distinct = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    roots = connected_components(
        build_hamming_edges(distinct.select("fingerprint"), radius)
    )
    members = materialize(
        distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids = members.groupBy("root").agg(F.min("id").alias("component_id"))
    assignments = HotKeys.of(members, "root").join(
        members, component_ids, spread_by="fingerprint"
    )
    groups = HotKeys.of(hashed_docs, "fingerprint").join(
        hashed_docs, assignments.select("fingerprint", "component_id"), spread_by="id"
    )
    return groups.select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate by ``near_duplicate_groups``, keeping the full row with the minimum key.

    Null keys sort last. Ties on the key are broken by a hash of the text. If rows have the same
    key and text, only one is kept.
    """
    row_key = temp_column_name("identity")
    fields = (F.col(key).isNull(), F.col(key), F.xxhash64(text))
    keyed = docs.withColumn(
        row_key, F.struct(*[c.alias(f"f{n}") for n, c in enumerate(fields)])
    )
    groups = near_duplicate_groups(keyed, shingle_words, radius, row_key, text)
    canonical_keys = (
        groups.filter(F.col(row_key) == F.col("component_id"))
        .select(row_key)
        .distinct()
    )
    return (
        keyed.dropDuplicates([row_key])
        .join(canonical_keys, row_key, "left_semi")
        .drop(row_key)
    )


def build_hamming_edges(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Build edges with the same connectivity as all distinct fingerprint pairs within ``radius``.

    Each bucket emits a spanning forest rather than all pairs. Buckets larger than ``bucket_rows``
    are split; this setting affects performance but not the connected components.
    """
    # Buckets below 2**radius rows may have too few free bits to be split again.
    buckets = _build_bounded_buckets(fingerprints, radius, max(bucket_rows, 2**radius))
    sorted_buckets = buckets.repartition("mask", "bits").sortWithinPartitions(
        *buckets.columns
    )
    return sorted_buckets.mapInArrow(
        partial(_build_bucket_edges, radius=radius), EDGE_SCHEMA
    )


def covering_masks(free_bits: int, radius: int) -> list[int]:
    """Return signed long masks over ``free_bits`` so any ``radius`` bits are excluded by one mask.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``. Each such vector v
    defines a mask of the bits whose vectors have an odd dot product with v. The vectors of
    ``radius`` bits cannot span the space, so some v has an even dot product with all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [
        bit for bit in [*(1 << n for n in range(63)), -(1 << 63)] if bit & free_bits
    ]
    bit_vectors = [(bit, vectors[n % len(vectors)]) for n, bit in enumerate(bits)]
    return [
        sum(bit for bit, vec in bit_vectors if (vec & v).bit_count() % 2)
        for v in vectors
    ]


def _build_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_rows: int
) -> DataFrame:
    """Return ``mask, bits, fingerprint`` rows, with at most ``max_rows`` per (mask, bits) key."""
    pending, masks, completed = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    bucket_keys = ["mask", "bits"]
    while True:
        map_entries = [f"{m}L, array({_refined_masks_sql(m, radius)})" for m in masks]
        bucketed = pending.selectExpr(
            f"explode(map({', '.join(map_entries)})[mask]) AS mask", "fingerprint"
        ).selectExpr("mask", "fingerprint & mask AS bits", "fingerprint")
        bucket_sizes = bucketed.groupBy(*bucket_keys).count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > max_rows).select(*bucket_keys)
        )
        n_oversized, masks = oversized.agg(F.count("*"), F.collect_set("mask")).first()
        if not n_oversized:
            return union_all([*completed, bucketed])
        if n_oversized <= BROADCAST_ROWS:
            oversized = F.broadcast(oversized)
        completed.append(bucketed.join(oversized, bucket_keys, "left_anti"))
        pending = materialize(bucketed.join(oversized, bucket_keys, "left_semi"))


def _refined_masks_sql(mask: int, radius: int) -> str:
    return ", ".join(
        f"{mask | submask}L" for submask in sorted(set(covering_masks(~mask, radius)))
    )


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, ["mask", "bits"], _ROWS_PER_BATCH):
        values = table["fingerprint"].to_numpy()
        starts = find_run_starts(table["mask"].to_numpy(), table["bits"].to_numpy())
        bucket_starts = np.repeat(starts, np.diff(starts, append=len(values)))
        roots = np.arange(len(values))
        rows = np.arange(len(values))
        lag = 1
        while len(rows := rows[rows - lag >= bucket_starts[rows]]):
            differing_bits = (values[rows] ^ values[rows - lag]).view(np.uint64)
            matches = rows[np.bitwise_count(differing_bits) <= radius]
            roots = union_sets(roots, matches, matches - lag)
            lag += 1
        yield build_star_edges(values, roots)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order and the shingle count per text."""
    words, n_words = split_words(pc.ascii_lower(texts))
    sizes = np.maximum(n_words - shingle_words + 1, n_words > 0)
    offsets = segment_offsets(n_words)
    text_ids = segment_ids(sizes)
    starts = offsets[text_ids] + segment_positions(sizes)
    ends = offsets[text_ids + 1]
    positions = (starts + n for n in range(shingle_words))
    parts = [
        words.take(pa.array(position, mask=position >= ends)) for position in positions
    ]
    shingles = pc.binary_join_element_wise(*parts, " ", null_handling="skip").cast(
        pa.binary()
    )
    hashes = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    return np.fromiter(hashes, "<u8", len(shingles)), sizes


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return the bitwise majority of each text's hashes.

    Building per-text byte histograms first takes 8 steps per hash instead of 64.
    """
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = segment_ids(sizes) * 256
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=256 * len(sizes)).reshape(-1, 256)
        @ byte_to_bits
        for column in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > sizes[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
