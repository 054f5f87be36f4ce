"""An append-only log that supports key lookups without a full scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.runtime import create_small_dataframe
from cartlake.storage.folders import partition_folder, partition_values
from cartlake.storage.snapshots import SUCCESS_MARKER, write_with_success_marker

_PART = "_part"
_KEY_RANGES = 32


class _Segment(NamedTuple):
    """A directory holding appends ``[first, end)``. Only single-batch segments have a batch ID."""

    first: int
    end: int
    batch_id: str = ""


@dataclass(frozen=True)
class SortedLog:
    """A log of batches in arrival order, each stored as an immutable segment.

    Every ``fan_in`` segments of the same level are compacted into one, sorted by ``keys`` and
    reduced by ``combine``; the originals are retained. After n batches, a read therefore opens
    fewer than ``fan_in`` segments per level and a row has been copied once per level, with one
    level per digit of n in base ``fan_in``. An interrupted write leaves the previous state
    readable. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 8

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("Compaction takes at least two folders")

    def batch_ids(self) -> list[str]:
        """Return the IDs of the appended batches, in arrival order."""
        return [segment.batch_id for segment in _single_batch_segments(self._parts())]

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch and compact if needed. Appending the same batch again is a no-op."""
        segments = self._parts()
        committed_ids = [
            segment.batch_id for segment in _single_batch_segments(segments)
        ]
        if batch_id in committed_ids:
            return
        new_segment = _Segment(len(committed_ids), len(committed_ids) + 1, batch_id)
        self._write(df, new_segment)
        merge_size = 1
        while new_segment.end % (merge_size * self.fan_in) == 0:
            merge_size *= self.fan_in
        if merge_size > 1:
            merged = _Segment(new_segment.end - merge_size, new_segment.end)
            df = self._read(
                _covering_segments([*segments, new_segment], merged.first, merged.end)
            )
            df = self.combine(df) if self.combine else df
            self._write(df.repartitionByRange(*self.keys), merged)

    def read(self, first_batches: int | None = None) -> DataFrame:
        """Read all batches, or only the first ``first_batches``. Some may already be compacted."""
        segments = self._parts()
        end = (
            len(_single_batch_segments(segments))
            if first_batches is None
            else first_batches
        )
        return self._read(_covering_segments(segments, 0, end))

    def read_near(
        self, lookup_df: DataFrame, first_batches: int | None = None
    ) -> DataFrame:
        """Like ``read``, but pruned to a superset of rows whose leading key is in ``lookup_df``.

        The lookup keys are summarized as a few range predicates, so Parquet statistics can be
        used to skip the pages between the ranges.
        """
        key = F.col(self.keys[0])
        key_ranges = (
            lookup_df.select(key)
            .distinct()
            .repartitionByRange(_KEY_RANGES, key)
            .groupBy(F.spark_partition_id(), key.isNull())
            .agg(F.min(key), F.max(key))
        )
        conditions = [
            key.isNull() if is_null else key.between(low, high)
            for _, is_null, low, high in key_ranges.collect()
        ]
        return self.read(first_batches).filter(reduce(or_, conditions, F.lit(False)))

    def read_as_appended(self) -> DataFrame:
        """Read all rows from the original, uncompacted segments."""
        return self._read(_single_batch_segments(self._parts()))

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        write_with_success_marker(
            df.sortWithinPartitions(*self.keys), self._folder(segment)
        )

    def _read(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, segments))

    def _parts(self) -> list[_Segment]:
        names = [
            n.split("-", 2)
            for n in partition_values(self.spark, self.path, _PART, SUCCESS_MARKER)
        ]
        return [
            _Segment(int(start), int(end), batch_id) for start, end, batch_id in names
        ]

    def _folder(self, segment: _Segment) -> str:
        return partition_folder(self.path, _PART, "{:09d}-{:09d}-{}".format(*segment))


def _single_batch_segments(segments: list[_Segment]) -> list[_Segment]:
    return [segment for segment in segments if segment.end == segment.first + 1]


def _covering_segments(
    segments: list[_Segment], start: int, end: int
) -> list[_Segment]:
    """Return the fewest segments that exactly cover appends ``[start, end)``."""
    longest_by_start = {s.first: s for s in sorted(segments) if s.end <= end}
    selected = []
    while start < end:
        selected.append(longest_by_start[start])
        start = longest_by_start[start].end
    return selected
