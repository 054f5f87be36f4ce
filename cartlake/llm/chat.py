"""Chat formatting with round-trip validation against the template grammar.

Turns are rendered verbatim, the text is parsed back, and the parsed turns are compared with the
input. The first mismatched turn is escaped, and this repeats until all turns match. This prevents
a message from injecting a turn while leaving safe messages unchanged.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.llm.expressions import text_or_empty
from cartlake.runtime import union_all

ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

_PART_SCHEMA = "section bigint, part int, text string, loss_spans array<struct<start: int, end: int>>"
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_ROWS_PER_BATCH = 128


class GrammarError(ValueError):
    """Raised when a text does not match the chat template's grammar."""


class Turn(NamedTuple):
    """A parsed turn with the start and end offsets of its text, in code points."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """A chat template with the grammar ``begin (open text close)*`` and a marker pair per role.

    Unknown roles are rendered as ``other[0] role other[1] text other[2]``. A marker is escaped by
    inserting a backslash after its first character, in addition to any backslashes already there.
    """

    def __init__(
        self,
        roles: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        begin: str = "<s>",
        other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]"),
    ):
        self._roles = dict(roles)
        self._begin = begin
        self._other = other
        self._opened_by = {opening: role for role, (opening, _) in roles.items()}
        markers = {
            begin,
            *other,
            *[marker for pair in roles.values() for marker in pair],
        }
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("A marker needs two or more characters and no backslash")
        parts = [
            (re.escape(m[0]), re.escape(m[1:])) for m in sorted(markers, reverse=True)
        ]
        self._marker = re.compile("|".join(head + tail for head, tail in parts))
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in parts)
        )

    def escape(self, text: str) -> str:
        """Escape all markers in the text."""
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``."""
        return (
            self._escaped.sub(lambda match: match[0][0], text) if "\\" in text else text
        )

    def parse(self, text: str) -> Iterator[Turn]:
        """Parse formatted text into turns, from left to right without backtracking."""
        if not text.startswith(self._begin):
            raise GrammarError(f"Expected {self._begin} at the start")
        pos = len(self._begin)
        while pos < len(text):
            opening = self._marker.match(text, pos)
            if opening and opening[0] in self._opened_by:
                role = self._opened_by[opening[0]]
                start = opening.end()
                closing = self._roles[role][1]
            elif opening and opening[0] == self._other[0]:
                role, start = self._read_until(self._other[1], text, opening.end())
                closing = self._other[2]
            else:
                raise GrammarError(f"Expected a turn at {pos}")
            content, pos = self._read_until(closing, text, start)
            yield Turn(role, content, start, pos - len(closing))

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn], int]:
        """Return text that round-trips to ``turns``, its parsed turns and the number escaped."""
        rendered_turns = [self._write(*turn) for turn in turns]
        escaped_indices = set()
        while True:
            text = self._begin + "".join(rendered_turns)
            parsed_turns = self._recover(text, turns)
            mismatch_index = len(parsed_turns)
            if mismatch_index == len(turns):
                return text, parsed_turns, len(escaped_indices)
            if mismatch_index in escaped_indices:
                raise GrammarError("The template's markers cannot be told apart")
            escaped_indices.add(mismatch_index)
            rendered_turns[mismatch_index] = self._write(
                *map(self.escape, turns[mismatch_index])
            )

    def _write(self, role: str, text: str) -> str:
        if role in self._roles:
            return text.join(self._roles[role])
        return f"{self._other[0]}{role}{self._other[1]}{text}{self._other[2]}"

    def _read_until(self, closing: str, text: str, start: int) -> tuple[str, int]:
        match = self._marker.search(text, start)
        if not match or match[0] != closing:
            raise GrammarError(f"Expected {closing} after {start}")
        return self.unescape(text[start : match.start()]), match.end()

    def _recover(
        self, text: str, expected_turns: Sequence[tuple[str, str]]
    ) -> list[Turn]:
        """Return the turns parsed before the first mismatch or parse error."""
        parsed_turns = []
        try:
            for turn, expected in zip(self.parse(text), expected_turns, strict=False):
                if (turn.role, turn.text) != expected:
                    break
                parsed_turns.append(turn)
        except GrammarError:
            pass
        return parsed_turns


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    target_role: str = "assistant",
    max_turns: int = 256,
    max_chars: int = 1 << 18,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as training texts with a loss mask.

    Returns ``conv_id, section, part, text, loss_spans, n_escaped, is_whole``. Loss spans are the
    code point ranges of ``target_role`` messages. A typical conversation yields one row in section
    0 with ``is_whole`` set. Longer ones are split into rows ordered by ``section`` and ``part``:
    each range of ``max_turns`` turn numbers is a section that can be formatted independently, and a
    part ends once it reaches ``max_turns`` turns or ``max_chars`` characters. No turn is split.

    Null roles and texts are treated as empty, rows with a null ``conv_id`` form one conversation,
    and null turn numbers sort last. Ties are broken by role, then text; duplicate rows are all
    rendered. Other columns are ignored, and empty input produces empty output.
    """
    section = F.coalesce(F.floor(F.col("turn") / max_turns), F.lit(2**63 - 1)).alias(
        "section"
    )
    filled_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    sections_df = turns_df.select("conv_id", section, "turn", *filled_cols)
    # A sentinel row with a null role sorts first in section 0 and signals that more sections exist.
    flags_df = (
        sections_df.where("section != 0")
        .selectExpr("conv_id", "0L AS section")
        .distinct()
    )
    sorted_df = (
        union_all([sections_df, flags_df])
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .drop("turn")
    )

    def render_sections(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, section), group in groupby(rows, itemgetter(0, 1)):
            turns = map(itemgetter(2, 3), group)
            first = next(turns)
            is_split = first[0] is None
            parts = _chunk_turns(
                turns if is_split else chain([first], turns), max_turns, max_chars
            )
            for part_index, (part, next_part) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                text, parsed, n_escaped = template.render(part)
                spans = [
                    (turn.start, turn.end)
                    for turn in parsed
                    if turn.role == target_role
                ]
                is_whole = section == part_index == 0 and not (is_split or next_part)
                yield conv_id, section, part_index, text, spans, n_escaped, is_whole

    columns_ddl = f"{_PART_SCHEMA}, n_escaped int, is_whole boolean"
    return _map_partition_rows(sorted_df, render_sections, columns_ddl)


def audit_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute one audit row per conversation using only its formatted text and loss mask.

    ``turns_sha256`` hashes role, newline, text, newline for every parsed turn; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Rows with ``is_whole`` set are
    audited before the shuffle and are not deduplicated. Partial SHA-256 digests cannot be merged,
    so the parts of a split conversation stream through a single task, one batch at a time.
    """

    def audit_whole(rows: Iterable[tuple]) -> Iterator[tuple]:
        for *part_key, text, spans, is_whole in rows:
            if is_whole:
                yield *part_key, None, None, _compute_digests([(text, spans)], template)
            else:
                yield *part_key, text, spans, None

    def finalize_audit(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, digests), parts in groupby(rows, itemgetter(0, 1)):
            if digests:
                yield from ((conv_id, *digests.values()) for _ in parts)
            else:
                yield conv_id, *_compute_digests(map(itemgetter(2, 3), parts), template)

    df = formatted_df.select(
        "conv_id", "section", "part", "text", "loss_spans", "is_whole"
    )
    sorted_df = (
        _map_partition_rows(
            df, audit_whole, f"{_PART_SCHEMA}, digests struct<{_DIGEST_SCHEMA}>"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .select("conv_id", "digests", "text", "loss_spans")
    )
    return _map_partition_rows(sorted_df, finalize_audit, _DIGEST_SCHEMA)


def _compute_digests(parts: Iterable[tuple], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans in parts:
        formatted_chars += len(text)
        for turn in template.parse(text):
            n_turns += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in spans:
            loss_text = template.unescape(text[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _chunk_turns(
    turns: Iterable[tuple], max_turns: int, max_chars: int
) -> Iterator[list]:
    chunk, n_chars = [], 0
    for role, text in turns:
        chunk.append((role, text))
        n_chars += len(role) + len(text)
        if len(chunk) >= max_turns or n_chars >= max_chars:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def _map_partition_rows(df: DataFrame, transform, columns_ddl: str) -> DataFrame:
    """Apply a row generator to each partition; it must yield ``conv_id`` plus ``columns_ddl``."""
    id_type = df.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {id_type}, {columns_ddl}")
    row_type = pa.struct(to_arrow_schema(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for results in batched(transform(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_partition, schema)
