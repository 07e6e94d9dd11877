"""Synthetic test texts and the edge-case rows that every operator must handle."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def words(n: int, seed: int) -> list[str]:
    """Generate ``n`` random words that are almost always unique, both within and across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n)]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and long texts, and a duplicate."""
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\n\x0b", "en", None),
        (4, "12 345 !?", None, "web"),
        (5, generate_text(150_000, 5), "en", "web"),
        (6, "x" * 70_000 + " é😀\u00a0\u2014\x00", "en", "web"),
        (7, generate_text(30, 7), "en", "web"),
        (7, generate_text(30, 7), "en", "web"),
        (None, generate_text(30, 8), "en", "web"),
    ]


def run_statement(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()
