"""Synthetic text generators and an edge-case dataset that every corpus operator must handle."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from clickrank import llm

# Names that collide with operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "count row size key block line lines words token rank position shard epoch keep leaks kept "
    "removed_lines removed_spans toxicity passages marginals labels component draw grade toxic a.b"
).split()


def vocabulary(size=3000, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9)))
        for _ in range(size)
    ]


WORDS = vocabulary()


def generate_text(rng, n_words):
    return " ".join(rng.choices(WORDS, k=n_words))


def apply_random_edits(rng, items, n_edits, alphabet):
    """Return a copy of `items` with `n_edits` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(n_edits):
        index = rng.randrange(len(items) + 1)
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[index : index + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return items


def table(spark, rows, **column_types):
    """Create a DataFrame with three partitions from `rows`, using the given Arrow types."""
    columns = {
        name: pa.array([row[i] for row in rows], data_type)
        for i, (name, data_type) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def documents(spark, texts):
    return table(spark, list(enumerate(texts)), doc_id=pa.int64(), text=pa.string())


LONG_TEXT = generate_text(random.Random(1), 150_000)
DUPLICATE_TEXT = generate_text(random.Random(2), 60)
EDGE_CASE_ROWS = [
    (None, "a row without an id", "a"),
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\n", None),
    (4, DUPLICATE_TEXT, "b"),
    (4, DUPLICATE_TEXT, "b"),
    (5, "an early version", "b"),
    (5, "the version that stays \x00 😀", "b"),
    (-6, LONG_TEXT, None),
    (2**62, DUPLICATE_TEXT, ""),
]
EDGE_CASE_IDS = [-6, 1, 2, 3, 4, 5, 2**62]


def make_edge_case_documents(spark):
    """Create documents with nulls, blanks, duplicate rows and IDs, a 1 MB line and name clashes."""
    docs = table(
        spark, EDGE_CASE_ROWS, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_named_sql(data_dir, query_name):
    """Run one of the package's SQL queries in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for view in "documents", "benchmark", "embeddings":
            connection.sql(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
        return sorted(
            connection.sql(
                Path(llm.__file__).with_name(f"{query_name}.sql").read_text()
            ).fetchall()
        )
