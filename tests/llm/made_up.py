"""Synthetic text and table helpers for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ids start length offset score spans kept node parent size band bucket label count topic "
    "n_tokens probability sampled row_key fingerprint core doc toxic key path messages "
    "hash rank salt digest slice phrase part mask split is_unique quality words factor"
).split()


def words(seed, count, vocab_size=5000):
    rng = random.Random(seed)
    return [number_to_word(rng.randrange(vocab_size)) for _ in range(count)]


def number_to_word(number):
    return "".join(
        "ba de ki lo mu na pé ri so tu".split()[int(digit)] for digit in str(number)
    )


def generate_text(seed, count, vocab_size=5000):
    return " ".join(words(seed, count, vocab_size))


def make_edge_case_documents():
    """Return rows covering null, blank and very long text, duplicates, and null or repeated IDs."""
    return [
        (-5, None),
        (1000, ""),
        (1001, " \n\t "),
        (1002, "Ünï 語 😀 \0 <|endoftext|>"),
        (1003, generate_text(1, 30_000, 10**6)),
        (1004, generate_text(2, 80)),
        (1004, generate_text(2, 80)),
        (1005, generate_text(3, 70)),
        (1005, generate_text(4, 70)),
        (None, generate_text(5, 60)),
        (None, None),
        (2**62, generate_text(6, 60)),
    ]


def table(spark, rows, schema, n_partitions=3):
    """Create a repartitioned DataFrame with null-padded rows and extra conflicting columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(rows).repartition(n_partitions)
    return df.withColumns(
        {
            name: F.lit("x")
            for name in CONFLICTING_COLUMNS
            if name not in arrow_schema.names
        }
    )


def create_documents_df(spark, rows, n_partitions=3):
    return table(spark, rows, DOCUMENTS_SCHEMA, n_partitions)


def write_table(folder, name, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    pq.write_table(rows, Path(folder) / f"{name}.parquet")
    return str(folder)


def read_rows(folder, name, *columns):
    arrow_table = pq.read_table(Path(folder) / f"{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def run_sql(folder, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "labels"):
            conn.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(name)
        return conn.sql(statement).to_arrow_table()


def sort_rows(rows):
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def brute_force_components(node_ids, edges):
    """Compute connected components by brute force, labelling each with its minimum node ID."""
    labels = {node: node for node in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
