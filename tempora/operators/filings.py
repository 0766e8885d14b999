"""Company filing lists: raw JSON fetch responses to filing rows and features.

Responses are parsed as VARIANT, so elements with differing keys need no
fixed schema; each element becomes a row through ``posexplode``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.functions.dates import utc_timestamp_lit


def _field(element: Column, key: str) -> Column:
    """The element's value under ``key`` as VARIANT; SQL NULL if the key is absent."""
    return F.try_variant_get(element, F.lit(f"$.{key}"), "variant")


def _text(element: Column, key: str) -> Column:
    return F.try_variant_get(element, F.lit(f"$.{key}"), "string")


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 text to an instant: 'Z' or an offset as given, a bare date at midnight UTC."""
    t = F.trim(text)
    with_zone = F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mmXXX")),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mmXXX")),
    )
    bare = F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}$"),
        F.timestamp_seconds(F.unix_date(F.try_to_date(t, "yyyy-MM-dd")).cast("long") * F.lit(86400)),
    )
    return F.coalesce(with_zone, bare)


def latest_fetch(responses: DataFrame) -> DataFrame:
    """Each ticker's latest fetch (ties: the longer, then greater, response text)."""
    w = Window.partitionBy("ticker").orderBy(
        F.col("fetched_at").desc(), F.length("response").desc(), F.col("response").desc()
    )
    return responses.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def flatten_filings(responses: DataFrame) -> DataFrame:
    """One row per filing of each ticker's latest successful fetch."""
    latest = latest_fetch(responses).filter(F.col("http_status") == F.lit(200))
    data = F.try_variant_get(F.try_parse_json(F.col("response")), F.lit("$.data"), "array<variant>")
    rows = latest.select("ticker", F.posexplode(data).alias("position", "e"))
    e = F.col("e")
    filing_type = (
        F.when(_field(e, "filing_type").isNotNull(), _text(e, "filing_type"))
        .when(_field(e, "type").isNotNull(), _text(e, "type"))
        .otherwise(F.lit("unknown"))
    )

    def non_empty(key: str) -> Column:
        v = F.try_variant_get(e, F.lit(f"$.{key}"), "string")
        is_text = F.schema_of_variant(_field(e, key)) == F.lit("STRING")
        return F.when(is_text & (v != F.lit("")), v)

    date_text = F.coalesce(non_empty("filed_at"), non_empty("filing_date"), non_empty("date"))
    return rows.select(
        "ticker",
        F.col("position").cast("int"),
        filing_type.alias("filing_type"),
        parse_iso_instant(date_text).alias("filed_at"),
    )


def filings_by_ticker(filings: DataFrame) -> DataFrame:
    """Filing count and sorted distinct filing types per ticker with filings."""
    return filings.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("filing_count"),
        F.array_sort(F.collect_set("filing_type")).alias("filing_types"),
    )


def filing_features(filings: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Model inputs from all filings: counts, latest date and whole days since it."""
    as_of_ts = utc_timestamp_lit(as_of)
    agg = filings.agg(
        F.count(F.lit(1)).cast("double").alias("filing_count"),
        F.countDistinct("ticker").cast("double").alias("tickers_filed"),
        F.max("filed_at").alias("latest_filed_at"),
    )
    seconds = F.unix_micros(as_of_ts) - F.unix_micros(F.col("latest_filed_at"))
    days = F.floor(seconds / F.lit(86_400_000_000)).cast("double")
    return agg.select(
        "filing_count",
        "tickers_filed",
        "latest_filed_at",
        F.coalesce(days, F.lit(-1.0)).alias("days_since_latest"),
    )
