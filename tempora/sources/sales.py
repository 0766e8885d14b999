"""Daily sales files: read with an explicit schema, validate and quarantine.

The landed file carries text dates, repeated rows, NaN measures and
occasional conflicting rows for one (product, store, date).  ``validate``
splits it into clean per-series daily rows and a quarantine with a reason.

Exact copies are removed by a hash aggregate (partial aggregation collapses
them before the shuffle).  The distinct rows are then hash-partitioned once
by the series key; the conflict check (a window on product, store and date)
and every later feature window on (product, store) reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tempora.config import SERIES_KEYS
from tempora.functions.dates import parse_strict_date
from tempora.session import new_run_dir

SALES_FILE_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("quantity_sold", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("is_promotion", T.BooleanType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
    ]
)

MEASURES = ("quantity_sold", "revenue", "temperature", "precipitation", "humidity", "wind_speed")

CLEAN_COLUMNS = (
    "product_id",
    "store_id",
    "date",
    "quantity_sold",
    "revenue",
    "is_promotion",
    "temperature",
    "precipitation",
    "humidity",
    "wind_speed",
)


def _csv_lines(spark: SparkSession, path: str, width: int) -> DataFrame:
    """The first ``width`` cells of every record, its file, and whether it is a header line."""
    names = SALES_FILE_SCHEMA.fieldNames()
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    lines = spark.read.schema(cells).options(multiLine=True, quote='"', escape='"').csv(path)
    lines = lines.select(F.array(*cells.fieldNames()).alias("_cells"), F.col("_metadata.file_path").alias("_file"))
    # Few records hold even one name; only these are compared with all of them.
    one = F.coalesce(F.array_contains("_cells", names[0]), F.lit(False))
    return lines.withColumn("_header", one & (F.size(F.array_intersect("_cells", F.array(*map(F.lit, names)))) == len(names)))


def _read_csv(spark: SparkSession, path: str, widths: tuple[int, ...] = (24, 256)) -> DataFrame:
    """Sales rows of CSV files, each with a header line that names its columns in any order.

    Every file is read without a header; the line that holds all expected
    names is the file's header and says where each column stands.  Quoted
    text may hold commas, quotes and line breaks.  A field that isn't of its
    column's type is NULL.  A file without such a line among its first 256
    columns is an error.  Records of hundreds of cells are slow to handle, so
    the files are read that wide only if some header needs it.
    """
    fields = SALES_FILE_SCHEMA.fields
    for width in widths:
        lines = _csv_lines(spark, path, width)
        found = f"{new_run_dir(spark, 'csv_headers')}/headers"  # one row for each file
        lines.where("_header").groupBy("_file").agg(F.min("_cells").alias("_names")).write.parquet(found)
        headers = spark.read.parquet(found)
        if headers.count() == len(lines.inputFiles()):
            break
    places = [(F.array_position("_names", F.lit(f.name)) - 1).cast("int").alias(f"_{f.name}") for f in fields]
    rows = lines.where("NOT _header").join(headers.select("_file", *places), "_file", "left")
    missing = F.raise_error(F.concat(F.lit("no header line with the sales columns in "), F.col("_file"))).cast("int")
    return rows.select(
        *[F.get("_cells", F.coalesce(f"_{f.name}", missing)).try_cast(f.dataType).alias(f.name) for f in fields]
    )


def read_sales_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a landed sales file; '.parquet' selects Parquet, anything else CSV with header lines."""
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "parquet":
        return spark.read.schema(SALES_FILE_SCHEMA).parquet(path)
    return _read_csv(spark, path)


def validate_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw sales rows into (clean, quarantine).

    Clean: one row per (product, store, date) with a strict YYYY-MM-DD date,
    identical raw rows counted once, NaN measures as NULL.  Quarantine: the
    raw columns plus ``reason`` = 'bad_date' or 'conflicting_duplicate'.
    """
    cols = [F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in MEASURES else F.col(c)
            for c in raw.columns]
    # Identity is over all raw columns, the date text included.  Copies are
    # collapsed by a hash aggregate, which combines them map-side, so even a
    # group of copies holding a large share of the file never meets in one task.
    distinct = raw.select(*cols).dropDuplicates().withColumn("date", parse_strict_date(F.col("sale_date")))
    # After de-duplication a (series, date) holds only its few distinct variants.
    day = Window.partitionBy(*SERIES_KEYS, "date")
    marked = distinct.repartition(*SERIES_KEYS).withColumn("_variants", F.count(F.lit(1)).over(day))
    bad_date = F.col("date").isNull()
    conflict = F.col("_variants") > 1
    clean = marked.filter(~bad_date & ~conflict).select(*CLEAN_COLUMNS)
    quarantine = marked.filter(bad_date | conflict).withColumn(
        "reason", F.when(bad_date, F.lit("bad_date")).otherwise(F.lit("conflicting_duplicate"))
    )
    quarantine = quarantine.select(*raw.columns, "reason")
    return clean, quarantine


def load_sales_history(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read and validate a landed sales file: (clean rows, quarantined rows)."""
    return validate_sales(read_sales_file(spark, path))


# Clean rows of the landed ``sales_history`` table, as DuckDB SQL.
CLEAN_SALES_SQL = r"""
WITH raw AS (
  SELECT sale_date, product_id, store_id,
         CASE WHEN isnan(quantity_sold) THEN NULL ELSE quantity_sold END AS quantity_sold,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, is_promotion,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed
  FROM sales_history),
d AS (SELECT DISTINCT * FROM raw),
p AS (SELECT *, CASE WHEN regexp_full_match(trim(sale_date), '\d{4}-\d{2}-\d{2}')
                     THEN TRY_CAST(trim(sale_date) AS DATE) END AS date FROM d)
SELECT product_id, store_id, date, quantity_sold, revenue, is_promotion, temperature,
       precipitation, humidity, wind_speed
FROM p WHERE date IS NOT NULL
QUALIFY COUNT(*) OVER (PARTITION BY product_id, store_id, date) = 1
"""
