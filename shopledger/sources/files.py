"""Writing tables and reports: typed appends, raw ingest and CSV reports.

CSV reports use a dialect in which every value survives a round trip: a header
line, NULL as an empty field and the empty string as a quoted empty field, quotes
doubled, no trimming, timestamps with microseconds and decimals in plain
notation. Each report is a folder of part files written by the executors; no
rows pass through the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.schema import spec

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

# Reading back: an unquoted empty field is NULL, a quoted one the empty string.
# The NUL character never occurs in a field, so it marks "no NULL spelling".
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in when ``df`` is written."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a CSV folder (replacing earlier output, creating missing
    folders) and return its row count, observed during the write."""
    observed, obs = counted(df, f"csv:{path}")
    observed.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def write_csv_reports(reports: list[tuple[str, DataFrame]], out: str,
                      parallel: int = 4) -> list[tuple[str, int]]:
    """Write several reports as CSV folders ``out/<name>`` and return
    ``(name, rows)`` in the given order. Up to ``parallel`` writes run as
    concurrent Spark jobs, so small reports do not leave the cluster idle while
    one of them runs a narrow final stage."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(reports)))) as pool:
        rows = list(pool.map(lambda r: write_csv(r[1], f"{out}/{r[0]}"), reports))
    return [(name, n) for (name, _), n in zip(reports, rows)]


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV report back with every field as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def append_rows(spark: SparkSession, path: str, table: str, rows: DataFrame) -> int:
    """Append a batch to the typed table at ``path``, creating it with its declared
    schema when missing. Stored rows are never rewritten. Returns rows appended."""
    schema = spec(table).schema
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    observed, obs = counted(rows.to(schema), f"append:{path}")
    observed.write.mode("append").parquet(path)
    return int(obs.get["rows"])


def read_stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(spec(table).schema).parquet(path)
