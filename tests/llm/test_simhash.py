"""Tests for SimHash grouping against brute force, including oversized buckets and large duplicate groups."""

import itertools
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cartlake.llm import queries, simhash
from cartlake.llm.components import EDGE_SCHEMA, connected_components
from cartlake.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    write_documents,
)


def compute_reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(fingerprints, labels):
    values = np.array(fingerprints, np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    while (
        (next_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return labels.tolist()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("bits", [range(64), range(1, 64, 7)])
def test_at_least_one_mask_excludes_all_flipped_bits_within_radius(bits, radius):
    free_bits = sum(1 << bit for bit in bits)
    masks = [mask % 2**64 for mask in simhash.covering_masks(free_bits, radius)]
    assert len(masks) == 2 ** (radius + 1) - 1 and all(
        0 < mask == mask & free_bits for mask in masks
    )
    for flipped_bits in itertools.combinations([1 << bit for bit in bits], radius):
        assert any(not mask & sum(flipped_bits) for mask in masks)


def test_simhash_groups_match_brute_force(spark, tmp_path):
    near_duplicates = [
        generate_prose(seed, 600) + " extra" * n
        for seed in range(8)
        for n in range(0, 12, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        near_duplicates[0].upper(),
        generate_prose(9, 400_000),
    ]
    fingerprints = list(map(compute_reference_simhash, texts))
    group_ids = label_connected_components(fingerprints, range(len(texts)))
    assert len(set(group_ids)) < len(set(fingerprints)) < len(texts)
    actual = collect_sorted_rows(
        queries.simhash_groups(spark, write_documents(tmp_path, texts))
    )
    assert actual == [
        (n, f"{fingerprints[n]:016x}", group_ids[n]) for n in range(len(texts))
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randrange(2, 7)) for _ in range(600))
    fingerprints = list(
        {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_dataframe(
        spark, zip(signed_fingerprints), "fingerprint long"
    )
    bucket_sizes_df = (
        simhash._build_bounded_buckets(fingerprints_df, 3, 8)
        .groupBy("mask", "bits")
        .count()
    )
    max_bucket_size, num_masks = bucket_sizes_df.selectExpr(
        "max(count)", "count(DISTINCT mask)"
    ).first()
    assert max_bucket_size <= 8 and num_masks > 15
    components_df = connected_components(
        simhash.build_hamming_edges(fingerprints_df, bucket_rows=8)
    )
    expected = zip(
        signed_fingerprints,
        label_connected_components(fingerprints, signed_fingerprints),
        strict=True,
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected if node != root
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_connected_components_handles_large_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(500), 500)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path)]
    edges += [(9000, n) for n in range(1000, 3000)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, EDGE_SCHEMA)
    )
    expected = [(n, 0) for n in range(1, 500)] + [
        (n, 1000) for n in [*range(1001, 3000), 9000]
    ]
    assert collect_sorted_rows(components_df) == expected


@pytest.mark.usefixtures("like_a_cluster")
def test_large_duplicate_group_is_split_across_partitions(spark):
    docs_df = spark.range(18_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    groups_df = simhash.near_duplicate_groups(docs_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_ids = [
        partition_id
        for group_id, partition_id in collect_sorted_rows(
            groups_df, "component_id", "task"
        )
        if group_id == 0
    ]
    assert len(partition_ids) == 6000 and len(set(partition_ids)) > 1


def test_keeps_one_row_per_group_with_duplicates_nulls_and_column_collisions(spark):
    rows = [
        (5, "a"),
        (3, "A"),
        (3, "A"),
        (3, "b"),
        (None, "b"),
        (None, "c"),
        (8, None),
        (9, " "),
    ]
    docs_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 fingerprint", "2 component_id"
    )
    expected = [(3, "A"), (3, "b"), (8, None), (None, "c")]
    assert collect_sorted_rows(simhash.drop_near_duplicates(docs_df)) == [
        (*row, 1, 2) for row in expected
    ]
    groups = collect_sorted_rows(
        simhash.near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == [*[(3, 3)] * 3, (5, 3), (8, 8), (9, 8), (None, 3), (None, None)]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert (
        collect_sorted_rows(simhash.drop_near_duplicates(make_documents_df(spark, [])))
        == []
    )
