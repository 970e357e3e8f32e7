"""Test helpers for generating synthetic documents and comparing results regardless of row order."""

import hashlib
import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = """
    row doc_rank doc_hash block lines spans removed tokens template hash votes counts quality kept n_words first copy
    set_id region match start earlier ids mentions value label margin _salt a.b
""".split()


def generate_text(seed, n_words):
    """Generate a text of random words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(f"{seed}/{position}", 1)
    return " ".join(words)


def make_edge_case_documents():
    """Return rows with nulls, empty and very long texts, extreme ids, duplicates, and ids with two different texts."""
    long_text = "\n".join(generate_text(f"long {line}", 200) for line in range(150))
    three_lines = "\n".join(generate_text(f"odd {line}", 30) for line in range(3))
    return [
        (None, None),
        (None, None),
        (None, three_lines),
        (None, generate_text("no id", 60)),
        (901, None),
        (902, ""),
        (903, " \t\r\n\n\x0b\x0c \n"),
        (904, "x"),
        (905, long_text),
        (906, f"{generate_text('lead', 5)}\n{long_text}"),
        (907, three_lines),
        (907, three_lines),
        (907, generate_text("same id", 70)),
        (-(2**63), "\x00 😀 \u3000 ÀÉ \u0085 " * 30),
        (2**63 - 2, "w" * 70_000),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    docs = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return with_clashing_columns(docs)


def with_clashing_columns(df):
    names = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select(
        "*",
        *(
            F.lit(None if len(name) % 2 else "extra").cast("string").alias(name)
            for name in names
        ),
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of possibly nested rows to a multiset."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).fetchall()


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
