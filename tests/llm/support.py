"""Synthetic test data and shared test helpers."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    "row key block bucket chunks unique first removed number word doc term position label metadata "
    "draw salt rank place slot slots ids payload sha1 original kind value region digest rest a.b"
).split()


def make_text(seed, n_words):
    """Generate a deterministic sequence of random words specific to ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiklmnorstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def edge_case_documents():
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "Één Wort 😀"),
        (5, make_text(5, 40)),
        (5, make_text(5, 40)),
        (6, make_text(5, 40)),
        (7, make_text(7, 30)),
        (7, make_text(8, 30)),
        (None, make_text(9, 30)),
        (None, None),
        (2**62 + 1, "\n".join(make_text(seed, 30) for seed in range(100, 2100))),
        (-4, "one"),
    ]


def documents(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df):
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns),
    )


def preserves_clashing_columns(rows):
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def to_multiset(rows):
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows))


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
