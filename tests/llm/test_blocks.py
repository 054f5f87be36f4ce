"""Tests for the Arrow batch helpers."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm import blocks
from tests.llm.helpers import EDGE_CASE_TEXTS


def test_splits_words_on_ascii_whitespace_only():
    texts = EDGE_CASE_TEXTS[1:]
    words, sizes = blocks.split_words(pa.array(texts))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert blocks.to_list_array(words, sizes).to_pylist() == expected


def test_split_into_blocks_keeps_values_intact():
    texts = ["ab", "", "cdefgh", "i", "jk"]
    actual = [
        block.to_pylist() for block in blocks.split_into_blocks(pa.array(texts), 3)
    ]
    assert actual == [["ab", "", "cdefgh"], ["i"], ["jk"]]
    assert list(blocks.split_into_blocks(pa.array([], pa.string()))) == []


def test_full_memo_cache_returns_results_without_recomputing_cached_keys():
    computed_keys = []
    cache = blocks.MemoCache(
        lambda keys: computed_keys.extend(keys.to_pylist()) or pc.utf8_upper(keys), 3
    )
    for keys in ("ab", "cb", "dca", "d", ""):
        assert cache(pa.array(list(keys), pa.string())).to_pylist() == list(
            keys.upper()
        )
    assert computed_keys == list("abcdd")


def test_rebatch_by_key_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"k": keys}) for keys in ([1, 1], [1, 1], [1, 2], [2, 3], [4])
    ]
    tables = blocks.rebatch_by_key(batches, ["k"], rows=2)
    assert [table["k"].to_pylist() for table in tables] == [[1] * 5, [2, 2], [3], [4]]


def test_binary_array_round_trips_after_slicing():
    packed = blocks.to_binary_array(np.arange(6, dtype="<u2"), np.array([2, 0, 3, 1]))
    values, sizes = blocks.from_binary_array(packed[1:3], "<u2")
    assert (values.tolist(), sizes.tolist()) == ([2, 3, 4], [0, 3])
