"""Landed daily-price lines: vendor-code mapping, typed parsing and the loader's rules.

A landed price file is one vendor response: CSV lines ``timestamp, open, high, low, close,
volume`` (newest first) tagged with the requested vendor code, the download id and the landing
time. A failed request lands as a short JSON error message spread over a few lines. Parsing is
permissive (every line gets typed fields, ``null`` where a field does not parse) and the rules
are applied afterwards, so rejected lines can be quarantined with a reason instead of lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(20, 6)
PRICE_FIELDS = ("open", "high", "low", "close")

# A trading day written as yyyy-MM-dd, nothing before or after.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A plain decimal that fits decimal(20,6) exactly: at most 14 integer and 6 fraction digits.
DECIMAL_TEXT = r"^[+-]?[0-9]{1,14}(\.[0-9]{1,6})?$"
# A plain integer; the cast below rejects values outside bigint.
INTEGER_TEXT = r"^[+-]?[0-9]{1,19}$"

REASON_UNKNOWN_CODE = "unknown_vendor_code"
REASON_BAD_DATE = "bad_date"
REASON_BAD_NUMBER = "bad_number"


def asset_universe(assets: DataFrame) -> DataFrame:
    """Vendor codes to download, each with the ticker it feeds.

    One row per distinct non-null ``vendor_code`` (exact text). When several assets share a
    code the one with the highest ``asset_id`` wins. The result has one row per asset at most,
    so joins against it are planned as broadcast joins by the optimizer's size estimate, and
    as shuffle joins should the asset list ever outgrow the broadcast threshold.
    """
    return (
        assets.where(F.col("vendor_code").isNotNull())
        .groupBy("vendor_code")
        .agg(F.max_by("ticker", "asset_id").alias("ticker"))
    )


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def parse_decimal(c: Column) -> Column:
    """decimal(20,6) of a plain decimal text, null when empty or not an exact fit."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(PRICE_TYPE))


def parse_bigint(c: Column) -> Column:
    """bigint of a plain integer text, null when empty, malformed or out of range."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(T.LongType()))


def parse_trading_day(c: Column) -> Column:
    """date of a ``yyyy-MM-dd`` text, null when malformed or not a calendar day."""
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def parse_price_lines(landing: DataFrame, universe: DataFrame) -> DataFrame:
    """Type every landed line and tag it with its ticker; no line is dropped.

    Adds ``ticker`` (null for an unknown vendor code), ``date``, the four prices as
    decimal(20,6), ``volume`` as bigint and ``reason``: the first rule the line breaks, or null
    when the loader accepts it. Rules in order: the vendor code maps to an asset; the timestamp
    is a yyyy-MM-dd date; every non-empty price is a decimal fitting decimal(20,6) and a
    non-empty volume a bigint (an empty field is a missing value, not an error).
    """
    # No hint: the optimizer broadcasts the universe while its estimated size is below the
    # broadcast threshold (it has one row per vendor code) and shuffles both sides beyond it.
    typed = landing.join(universe, "vendor_code", "left")
    cols = {name: parse_decimal(F.col(name)) for name in PRICE_FIELDS}
    cols["volume"] = parse_bigint(F.col("volume"))
    numbers_ok = None
    for name in (*PRICE_FIELDS, "volume"):
        ok = _empty(F.col(name)) | cols[name].isNotNull()
        numbers_ok = ok if numbers_ok is None else numbers_ok & ok
    day = parse_trading_day(F.col("timestamp"))
    reason = (
        F.when(F.col("ticker").isNull(), F.lit(REASON_UNKNOWN_CODE))
        .when(day.isNull(), F.lit(REASON_BAD_DATE))
        .when(~numbers_ok, F.lit(REASON_BAD_NUMBER))
    )
    return typed.select(
        "download_id", "line_no", "vendor_code", "ticker", "landed_at",
        day.alias("date"),
        *[cols[n].alias(n) for n in PRICE_FIELDS],
        cols["volume"].alias("volume"),
        reason.alias("reason"),
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Lines that pass every rule of the loader."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine view: one row per rejected line with the first failing rule."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "download_id", "line_no", "vendor_code", "reason"
    )


def _csv_fields(line: Column) -> Column:
    """The comma-separated fields of a line, without the quotes that may enclose them."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'), 1)
    return F.transform(fields, lambda f: F.regexp_replace(f, '^"|"$', ""))


def response_lines(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw vendor responses as landing lines, and what of them can't be one.

    A response is a price file if its first line names every needed column once, in any order. Other
    responses (error texts, null) are rejected whole, as line 0, and lines with more fields than the
    header singly. Blank lines don't count, and missing fields at a line's end are empty.
    """
    columns = ("timestamp", *PRICE_FIELDS, "volume")
    lines = F.filter(F.split("body", "\r?\n"), lambda line: line != "")
    cut = responses.select(F.col("response_id").alias("download_id"), "vendor_code",
                           F.col("received_at").alias("landed_at"), lines.alias("lines"))
    cut = cut.withColumn("header", _csv_fields(F.get("lines", F.lit(0))))
    is_file = F.lit(True)
    for name in columns:
        is_file &= F.size("header") - F.size(F.array_remove("header", name)) == 1
    is_file = F.coalesce(is_file, F.lit(False))
    rows = cut.where(is_file).select("download_id", "vendor_code", "landed_at", "header", F.posexplode("lines").alias("line_no", "line"))
    rows = rows.where("line_no > 0").withColumn("fields", _csv_fields(F.col("line")))
    fits = F.size("fields") <= F.size("header")
    fields = [F.get("fields", (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c) for c in columns]
    key = ["download_id", "line_no", "vendor_code"]
    rejected = cut.where(~is_file).select("download_id", F.lit(0).alias("line_no"), "vendor_code", F.lit("not_a_price_file").alias("reason"))
    long_lines = rows.where(~fits).select(*key, F.lit("too_many_fields").alias("reason"))
    return rows.where(fits).select(*key, "landed_at", *fields), rejected.unionByName(long_lines)


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed vendor CSV files into the landing-line shape of ``price_landing``.

    Layout: ``{path}/vendor_code=CODE/download_id=N/<file>.csv``, one file per vendor response
    with a header line. Partition discovery supplies ``vendor_code`` and ``download_id``; the
    file's modification time stands for ``landed_at``. A response is small (at most one bar
    per trading day), so each file is read whole and cut into numbered lines; columns are
    bound by the header names, not by position. Every field stays text so that the loader's
    rules decide validity: a JSON error body becomes lines whose date does not parse.
    """
    raw = (
        spark.read.text(path, wholetext=True)
        .select(
            F.col("vendor_code").cast("string").alias("vendor_code"),
            F.col("download_id").cast("bigint").alias("download_id"),
            F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()).alias("landed_at"),
            F.split(F.regexp_replace("value", "\r", ""), "\n").alias("lines"),
        )
    )
    header = F.transform(F.split(F.element_at("lines", 1), ","), lambda h: F.lower(F.trim(h)))
    rows = raw.select(
        "vendor_code", "download_id", "landed_at", header.alias("header"),
        F.posexplode(F.slice("lines", F.lit(2), F.size("lines"))).alias("pos", "line"),
    ).where(F.col("line") != "")
    fields = F.split("line", ",")

    def field(name: str) -> Column:
        idx = F.array_position(F.col("header"), F.lit(name))
        return F.when(idx > 0, F.get(fields, (idx - 1).cast("int")))

    return rows.select(
        "download_id", "vendor_code", "landed_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.when(F.size(fields) >= 2, field("timestamp")).otherwise(F.col("line")).alias("timestamp"),
        *[F.when(F.size(fields) >= 2, field(n)).alias(n) for n in (*PRICE_FIELDS, "volume")],
    )
