"""Helpers for building small test corpora. All text is synthetic."""

import contextlib
import io
import random

import duckdb
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta tu".split(),
    "bb": "brel drov frond glim krest plov strel vond zwem".split(),
    "cc": "éau ièr oux çon ain eil ouv ère".split(),
}


def generate_text(seed, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{seed}/{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, texts, source: str = "web"):
    """Create a DataFrame with one document per text and IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, "aa", source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df, *names: str):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("clutter") for name in (*names, "row", "dotted.name")}
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(table, sql: str):
    """Run a DuckDB query against an Arrow table loaded as ``documents``."""
    with duckdb.connect() as connection:
        connection.from_arrow(table).create("documents")
        return connection.sql(sql).to_arrow_table()


def least_relatives(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}
