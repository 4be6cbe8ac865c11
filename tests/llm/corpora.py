"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.session import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key _key __key key_rows document row rank words host fingerprint result a.b".split()

_SYLLABLES = "ka lo mi ne ru sa ti vo ber den gal hun".split()


def generate_text(seed: int, num_words: int, line_words: int = 25) -> str:
    """Generate deterministic text from random pseudo-words, with one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, num_words, line_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, a duplicate row and a duplicate id."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n\x0b\x0c\r", "b"),
        (903, "one", "b"),
        (904, "İK ÄB\u00a0c \U0001f600 x\x00y\u2028z", "é"),
        (905, generate_text(905, 60_000), "a"),
        (906, generate_text(906, 80), "a"),
        (906, generate_text(906, 80), "a"),
        (907, generate_text(907, 70), "b"),
        (907, generate_text(908, 90), "b"),
        (None, generate_text(909, 60), "b"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of (id, text, source) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(output_dir: Path, **tables: DataFrame) -> str:
    """Write each table to ``output_dir`` as Parquet and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)
