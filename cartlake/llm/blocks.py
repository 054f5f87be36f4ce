"""Working on Arrow batches inside a task, in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20

BlockFunction = Callable[[pa.Array], pa.Array]


def map_blocks(
    values: Column,
    start_task: Callable[[], BlockFunction],
    returns: str,
    size: int = BLOCK_BYTES,
) -> Column:
    """Apply a function to a string, binary or array column, one block of rows at a time.

    ``start_task`` runs once in each task and returns the function, so that it can set up caches.
    """

    def per_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start_task()
        for batch in batches:
            yield from map(function, split_into_blocks(batch, size))

    return F.arrow_udf(per_block, returns)(values)


def split_into_blocks(values: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of about ``size`` bytes or list elements. A value is never divided."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = measure(values).fill_null(0).to_numpy()
    starts = find_run_starts(segment_offsets(sizes)[:-1] // size)
    for start, end in zip(starts, [*starts[1:], len(values)], strict=False):
        yield values[start:end]


class Words(NamedTuple):
    """The words of several texts: each distinct word once, and the texts as codes into those."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts at ASCII white space."""
        words, per_text = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), per_text)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space, text after text, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy()


class MemoCache:
    """Remembers what a costly function of distinct strings gave in the task's earlier blocks.

    The first ``capacity`` strings are kept, and the frequent ones are sure to be among them.
    """

    def __init__(self, function: BlockFunction, capacity: int = 1 << 19):
        self._function = function
        self._capacity = capacity
        self._keys = self._results = None

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._keys is None:
            self._keys, self._results = keys, self._function(keys)
            return self._results
        places = pc.index_in(keys, self._keys).fill_null(-1).to_numpy().copy()
        unseen = np.flatnonzero(places < 0)
        places[unseen] = len(self._keys) + np.arange(len(unseen))
        new_keys = keys.take(unseen)
        results = pa.concat_arrays([self._results, self._function(new_keys)])
        if len(self._keys) < self._capacity:
            self._keys, self._results = (
                pa.concat_arrays([self._keys, new_keys]),
                results,
            )
        return results.take(places)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of about ``rows`` rows that divide no run of a key."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += len(batch)
        if count >= rows:
            table = pa.Table.from_batches(waiting)
            last = find_run_starts(*[table[key].to_numpy() for key in keys])[-1]
            waiting = table[last:].to_batches()
            count = count - last
            if last:
                yield table[:last]
    if count:
        yield pa.Table.from_batches(waiting)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return begins.nonzero()[0]


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive segments starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of several consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """For each element of several consecutive segments, its place in its segment."""
    offsets = segment_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, sizes: np.ndarray, empty: float = 0
) -> np.ndarray:
    """Reduce each of several consecutive segments; one without elements gives ``empty``."""
    result = np.full((len(sizes), *values.shape[1:]), empty, values.dtype)
    filled = sizes > 0
    result[filled] = operation.reduceat(values, segment_offsets(sizes)[:-1][filled])
    return result


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive segments as a list array."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Consecutive segments of numbers as one binary value each."""
    offsets = pa.array(segment_offsets(sizes) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def from_binary_array(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``as_binary``, without copying. Strings are read as their UTF-8 bytes."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return content, np.diff(bounds) // content.itemsize


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of the strings, each between two spaces, and how many that makes for each."""
    padded = pc.binary_join_element_wise(" ", strings, " ", "")
    joined = from_binary_array(padded, "u1")[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), pc.utf8_length(padded).to_numpy()
