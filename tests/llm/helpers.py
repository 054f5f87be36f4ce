"""Helpers for building synthetic corpora and comparing results with reference SQL queries."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cartlake.definitions import resolve_statement
from cartlake.runtime import create_small_dataframe
from tests.helpers import assert_same_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Synthetic texts, some deliberately corrupted, that tend to break text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS\n",
    "ÉCOLE İstanbul \u212a ß ǅ",
    "no\u00a0break\u2003em\u0085next\u2028line\x1cfile \u00a0x \u3000",
    "😊 好 e\u0301 \x00 \ufffd 𝔘 ½ ٣",
    "it's I'LL 'd''ve  12,345.6e7\n\n\nx \n y\r\n<|endoftext|> a\n",
    "a a a a a a a",
    "x" * 5000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of pseudo-words from a Markov chain with a few likely successors per word."""
    rng = random.Random(seed)
    word_id = seed % 400
    parts = []
    syllables = (
        "ba de ki lo mu na pe ri so tu va we zan mel tor fin gar hul jes ol".split()
    )
    for position in range(1, num_words + 1):
        word_id = (
            (7 * word_id + rng.randrange(4)) % 400
            if rng.random() < 0.7
            else rng.randrange(400)
        )
        parts.append(
            syllables[word_id // 20]
            + syllables[word_id % 20]
            + (" " if position % 9 else ".\n")
        )
    return "".join(parts).strip()


def make_documents_df(spark, texts):
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_small_dataframe(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def write_documents(corpus_dir: Path, texts) -> str:
    """Write the texts to ``documents.parquet`` and return the corpus directory."""
    columns = {
        "doc_id": pa.array(range(len(texts)), "int64"),
        "text": pa.array(texts, "string"),
    }
    pq.write_table(pa.table(columns), corpus_dir / "documents.parquet")
    return str(corpus_dir)


def assert_matches_named_query(df, corpus_dir: str, query_name: str) -> None:
    """Assert that the DataFrame's leading columns match the named query's columns and rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), [str], int
        )
        for file in Path(corpus_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.sql(resolve_statement(query_name))
        assert df.columns[: len(result.columns)] == result.columns
        assert_same_rows(collect_sorted_rows(df, *result.columns), result.fetchall())


def assert_preserves_rows_and_columns(spark, operator, *added_cols: str) -> None:
    """Assert that a column-adding operator handles name collisions, duplicates, null IDs and empty input."""
    rows = [(1, generate_prose(1, 70))] * 2 + [(None, "a b c"), (2, None)]
    base_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(1)
    colliding_exprs = [f"'old' AS {name.upper()}" for name in added_cols]
    colliding_df = base_df.selectExpr(
        "*", "map(1, 2) AS `odd.name`", "7 AS words", *colliding_exprs
    )
    expected = collect_sorted_rows(operator(base_df), "doc_id", *added_cols)
    result_df = operator(colliding_df)
    assert len(expected) == len(rows)
    assert_same_rows(expected[:1], expected[1:2])
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", *added_cols, "words"),
        [(*row, 7) for row in expected],
    )
    assert "odd.name" in result_df.columns
    assert collect_sorted_rows(operator(base_df.limit(0)), *added_cols) == []
