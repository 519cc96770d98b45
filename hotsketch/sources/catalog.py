"""The product list: scanning, cleaning and loading.

The list may be a Parquet table or a CSV export with a header row.  Only
``product_id``, ``product_name`` and ``category`` are bound, by header name
(the category header matches in any case); other columns are dropped.  Values
are kept exactly as written, and repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotsketch.functions.text import clean_category
from hotsketch.sources.tables import CATALOG_BOUND_COLUMNS


class MissingInputError(FileNotFoundError):
    """The product list, or one of its bound columns, is missing."""


def _bind(df: DataFrame, source: str) -> DataFrame:
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in CATALOG_BOUND_COLUMNS if c not in by_lower]
    if missing:
        raise MissingInputError(f"{source}: bound column(s) {missing} not found in header {df.columns}")
    return df.select(*[F.col(f"`{by_lower[c]}`").cast("string").alias(c) for c in CATALOG_BOUND_COLUMNS])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def catalog_scan(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw product rows from a Parquet table or a headered CSV file.

    CSV values may be quoted, with doubled inner quotes, and may span lines.
    A missing input or a missing bound column raises ``MissingInputError``.
    """
    if not _exists(spark, path):
        raise MissingInputError(f"product list not found: {path}")
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        # Every column is read as text; only the header is used to bind names.
        df = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            # An unquoted empty field is null and a quoted one ("") the empty
            # string; the null marker is set to a control character so that
            # the two stay apart.
            .option("nullValue", "\u0001")
            .option("mode", "FAILFAST")
            .csv(path)
        )
    else:
        df = spark.read.parquet(path)
    return _bind(df, path)


def cleaned_catalog(raw: DataFrame) -> DataFrame:
    """Catalog rows with ``category`` replaced by its display name."""
    return raw.withColumn("category", clean_category(F.col("category")))


def catalog_load(spark: SparkSession, path: str, out_path: str, fmt: str | None = None) -> DataFrame:
    """Scan the list, clean every category and write the cleaned catalog to
    ``out_path`` (replacing any previous version); returns the written table."""
    cleaned = cleaned_catalog(catalog_scan(spark, path, fmt))
    cleaned.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def write_csv_export(df: DataFrame, out_path: str) -> None:
    """Write a product list as a headered CSV folder with doubled-quote escaping,
    readable again by ``catalog_scan``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_path)
    )
