"""Small tables for the corpus operators, and plain union-find to compare with."""

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq

# Made up for the tests: nulls, empty and long texts, repeated rows and repeated ids.
ODD_DOCUMENTS = [
    (1, "One plain text. It has two lines.\nAnd a third."),
    (1, "One plain text. It has two lines.\nAnd a third."),
    (1, "The same id with another text"),
    (None, "A text without an id"),
    (None, None),
    (2, None),
    (3, ""),
    (4, " \t\n"),
    (5, "word " * 30_000),
    (6, "émigré ½ \U0001f600 'tis <|endoftext|> x́​"),
]


def documents(spark, rows=ODD_DOCUMENTS):
    """The rows as a table whose other columns clash with names the operators use."""
    return spark.createDataFrame(
        [(i, t, 7, "x", 0, "y") for i, t in rows],
        "doc_id bigint, text string, sequence_id int, key string, item int, passage string")


def read(location, name):
    path = os.path.join(location, f"{name}.parquet")
    files = sorted(glob.glob(f"{path}/*.parquet")) if os.path.isdir(path) else [path]
    return pa.concat_tables([pq.read_table(f) for f in files]).to_pylist()


def roots(count, links):
    """The smallest linked index of each index."""
    parent = list(range(count))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return [find(x) for x in range(count)]


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))
