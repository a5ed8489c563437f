"""Typed scans of the table files.

Every table is read under its declared schema, so a job never depends on what a
file happens to say about itself. A file whose columns are missing or typed
differently is refused before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.schema import TABLES, spec


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or stores it under another type."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(actual, name: str) -> None:
    declared = spec(name).schema
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def scan_table(spark: SparkSession, location: str, name: str, *,
               validate: bool = True) -> DataFrame:
    """Read one table under its declared schema.

    ``validate`` compares the file's own schema (read from the footer only) with
    the declared one first and raises :class:`SchemaMismatch` on a difference.
    """
    path = table_path(location, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, name)
    return spark.read.schema(spec(name).schema).parquet(path)


class Tables:
    """Lazy access to the tables under one location, each scanned once.

    ``Tables(spark, location)["purchase_order"]`` returns the same DataFrame on every
    call, so a job that uses a table in several reports plans one scan per use
    without re-reading footers.
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: dict[str, DataFrame] | None = None, validate: bool = True):
        self.spark = spark
        self.location = location
        self.validate = validate
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLES:
                raise KeyError(f"unknown table {name!r}")
            if self.location is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = scan_table(self.spark, self.location, name,
                                            validate=self.validate)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return self[name]


def read_tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)
