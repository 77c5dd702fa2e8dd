"""Gzip CSV extract files: one folder per table, each part with one header line.

Fields holding the separator, a quote or a line break are quoted with inner quotes
doubled; NULL is an empty field; nothing is trimmed. gzip is not splittable, so the writer
keeps Spark's parallel parts rather than funnelling a table into one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WRITE_OPTIONS = {
    "header": "true", "compression": "gzip", "sep": ",", "quote": '"', "escape": '"',
    "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}
READ_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
    "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "enforceSchema": "true",
}


def write_csv_gzip(df: DataFrame, path: str) -> int:
    """Replace the files at ``path`` with ``df`` as gzip CSV; returns the rows written.

    The count comes from an ``Observation`` on the write itself, not a second pass.
    """
    seen = Observation("csv_rows")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return int(seen.get["rows"])


def read_csv_gzip(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by ``write_csv_gzip`` (or any header CSV in this format) with a fixed schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
