"""Test data and helpers for the corpus operators. All texts in this module are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "Hello, world. It's   fine\n\n\nisn't it?  ",
    "a\N{NO-BREAK SPACE} b \N{IDEOGRAPHIC SPACE}\n c\x85 d\x1c e\x00f caf\xe9 \xe0 la",
    "\xc9COLE \xe9cole \N{GREEK CAPITAL LETTER SIGMA}. İstanbul 漢字と仮名 \N{GRINNING FACE}\N{GRINNING FACE}",
    "before <|endoftext|> after<|endoftext|><|endoftext|>.",
    "12345 3.14159 ... ---- 'll 'S",
]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "_work _workkey digest node count position range size words names kind value row a.b".split()


def table(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents_df(spark, texts):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as the ID."""
    rows = [
        entry if isinstance(entry, tuple) else (index, entry)
        for index, entry in enumerate(texts)
    ]
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    """Add columns that could collide with an operator's intermediate columns. Each column's value is its name."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def generate_text(seed, num_words, syllables="ka lo mi ne su ta ri po fe gu"):
    """Generate a text of ``num_words`` random words built from ``syllables``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def read_corpus_table(corpus_dir, name):
    """Read a corpus table as a list of dictionaries."""
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def reference_connected_components(num_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def assert_no_python_udfs(df):
    """Assert that the physical plan has no Python operators, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
