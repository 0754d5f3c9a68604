"""The price job: landed vendor lines to one stored bar per ticker and trading day.

Plan: scan the landing lines (only the needed columns), map vendor code to ticker through a
broadcast of the asset universe, type the fields, split accepted from rejected lines, and keep
the first landed line per ``(ticker, date)`` by ``landed_at, download_id, line_no``. The
first-wins step is a partial aggregate, so the fund whose history is downloaded again and again
is collapsed map-side before the only shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import catalog, storage
from tidemark.operators.dedup import first_wins, insert_if_absent
from tidemark.operators.ids import assign_ids, max_id
from tidemark.sources import prices as src

BAR_KEYS = ("ticker", "date")
LANDING_ORDER = ("landed_at", "download_id", "line_no")
BAR_FIELDS = ("open", "high", "low", "close", "volume")

PRICE_TABLE = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", src.PRICE_TYPE),
    T.StructField("high", src.PRICE_TYPE),
    T.StructField("low", src.PRICE_TYPE),
    T.StructField("close", src.PRICE_TYPE),
    T.StructField("volume", T.LongType()),
])


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    landing = catalog.price_landing(spark, root)
    universe = src.asset_universe(catalog.asset_master(spark, root))
    return src.parse_price_lines(landing, universe)


def bars_from_lines(accepted: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the first accepted line by landing order wins."""
    firsts = first_wins(accepted, BAR_KEYS, LANDING_ORDER, BAR_FIELDS)
    return firsts.select(*BAR_KEYS, *BAR_FIELDS)


def bars(spark: SparkSession, root: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Stored bars without ids: ``ticker, date, open, high, low, close, volume``.

    ``tickers`` restricts the work to some assets; lines of others never reach the shuffle.
    """
    lines = src.accepted_lines(parsed_lines(spark, root))
    return bars_from_lines(lines if tickers is None else lines.where(F.col("ticker").isin(list(tickers))))


@dataclass
class PriceJobResult:
    prices: DataFrame
    rejects: DataFrame


def price_job(landing: DataFrame, assets: DataFrame) -> PriceJobResult:
    """Landing lines to the price table (with surrogate ids) and the quarantined lines."""
    parsed = src.parse_price_lines(landing, src.asset_universe(assets))
    fresh = bars_from_lines(src.accepted_lines(parsed))
    prices = assign_ids(fresh, "ticker", "date", 0, "price_id")
    return PriceJobResult(prices.select(*PRICE_TABLE.fieldNames()), src.rejected_lines(parsed))


def load_prices(spark: SparkSession, landing: DataFrame, assets: DataFrame,
                target: str, quarantine: str) -> DataFrame:
    """Insert-if-absent of a landing batch into the stored price table at ``target``.

    Rejected lines are appended to ``quarantine``; accepted bars whose key is new are given ids
    above the stored maximum and appended. Returns the rows added. Replaying a batch adds
    nothing.
    """
    # The typed lines feed both the bars and the quarantine: parse them once. A lost cached
    # block is recomputed from the landing lines.
    parsed = src.parse_price_lines(landing, src.asset_universe(assets)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        stored = storage.read_or_empty(spark, target, PRICE_TABLE)
        added = insert_if_absent(src.accepted_lines(parsed), stored, BAR_KEYS, LANDING_ORDER,
                                 BAR_FIELDS)
        added = assign_ids(added.select(*BAR_KEYS, *BAR_FIELDS), "ticker", "date",
                           max_id(stored, "price_id"), "price_id")
        added = storage.materialize(added.select(*PRICE_TABLE.fieldNames()), spark, "price-batch")
        storage.append_new(spark, src.rejected_lines(parsed), quarantine, ["download_id", "line_no"])
    finally:
        parsed.unpersist()
    storage.append(added, target)
    return added


def load_responses(spark: SparkSession, responses: DataFrame, assets: DataFrame,
                   target: str, quarantine: str) -> DataFrame:
    """Insert-if-absent of raw vendor responses into the price table at ``target``.

    Rejected responses and lines go to two tables under ``quarantine``. Returns the rows added.
    """
    lines, unread = src.response_lines(responses)
    storage.append_new(spark, unread, f"{quarantine}/unread", ["download_id", "line_no"])
    return load_prices(spark, lines, assets, target, f"{quarantine}/lines")


# ----------------------------------------------------------------------------- queries


def price_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily price table, one bar per ticker and trading day, first landing wins."""
    return price_job(catalog.price_landing(spark, root), catalog.asset_master(spark, root)).prices


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line typed and tagged with its ticker; no line dropped."""
    return parsed_lines(spark, root).select(
        "download_id", "line_no", "vendor_code", "ticker", "landed_at", "date",
        "open", "high", "low", "close", "volume",
    )


def rejected_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines the loader rejects, with the first rule each one breaks."""
    return src.rejected_lines(parsed_lines(spark, root))


def vendor_universe(spark: SparkSession, root: str) -> DataFrame:
    """Vendor codes to download, each with the ticker it feeds."""
    return src.asset_universe(catalog.asset_master(spark, root))


def _landing_cutoff(landing: DataFrame):
    """Midnight starting the day of the latest landing, as a scalar subquery."""
    return landing.select(F.max("landed_at").cast("date").cast(T.TimestampNTZType())).scalar()


def _stored_and_batch(spark: SparkSession, root: str):
    parsed = parsed_lines(spark, root)
    cutoff = _landing_cutoff(catalog.price_landing(spark, root))
    accepted = src.accepted_lines(parsed)
    stored = bars_from_lines(accepted.where(F.col("landed_at") < cutoff))
    batch = accepted.where(F.col("landed_at") >= cutoff)
    return stored, batch



def stored_and_full_bars(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Bars stored before the latest landing day, and the bars after loading that day.

    Stored rows never change, so the table after the load is the stored bars plus the bars
    whose keys are new: first-wins over every accepted line.
    """
    stored, batch = _stored_and_batch(spark, root)
    added = insert_if_absent(batch, stored, BAR_KEYS, LANDING_ORDER, BAR_FIELDS)
    full = stored.select(*BAR_KEYS, *BAR_FIELDS).unionByName(added.select(*BAR_KEYS, *BAR_FIELDS))
    return stored.select(*BAR_KEYS, *BAR_FIELDS), full


def new_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store the bars of earlier landings, then append and return those the latest day adds."""
    landing, assets = catalog.price_landing(spark, root), catalog.asset_master(spark, root)
    latest = F.col("landed_at") >= _landing_cutoff(landing)
    folder = storage.run_dir(spark, "new-prices")
    target = (f"{folder}/prices", f"{folder}/rejects")
    load_prices(spark, landing.where(~latest), assets, *target)
    return load_prices(spark, landing.where(latest), assets, *target).select(*BAR_KEYS, *BAR_FIELDS)


def new_response_bars(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed bars, then append and return those that the raw vendor responses bring."""
    assets, folder = catalog.asset_master(spark, root), storage.run_dir(spark, "price-responses")
    load_prices(spark, catalog.price_landing(spark, root), assets, f"{folder}/prices", f"{folder}/price_rejects")
    added = load_responses(spark, catalog.price_responses(spark, root), assets, f"{folder}/prices", f"{folder}/response_rejects")
    return added.select(*BAR_KEYS, *BAR_FIELDS)


def new_price_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the bars of the latest landing day, above the stored ids 1..n."""
    stored, batch = _stored_and_batch(spark, root)
    stored = assign_ids(stored, "ticker", "date", 0, "price_id")
    added = insert_if_absent(batch, stored, BAR_KEYS, LANDING_ORDER, BAR_FIELDS)
    ids = assign_ids(added.select(*BAR_KEYS), "ticker", "date", max_id(stored, "price_id"),
                     "price_id")
    return ids.select("ticker", "date", "price_id")


def duplicate_bar_keys(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, date) keys claimed by several accepted lines, with their distinct closes."""
    accepted = src.accepted_lines(parsed_lines(spark, root))
    return (
        accepted.groupBy(*BAR_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("close").alias("n_closes"),
            F.countDistinct("download_id").alias("n_downloads"),
        )
        .where(F.col("n_lines") > 1)
    )


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose close a later download changed: kept close, latest close, versions."""
    accepted = src.accepted_lines(parsed_lines(spark, root))
    # Nulls count as a version: count distinct over a struct, whose null field is a value.
    per_key = accepted.groupBy(*BAR_KEYS).agg(
        F.min(F.struct(*LANDING_ORDER, "close")).alias("_first"),
        F.max(F.struct(*LANDING_ORDER, "close")).alias("_last"),
        F.countDistinct(F.struct("close")).alias("n_versions"),
    )
    return per_key.where(F.col("n_versions") > 1).select(
        *BAR_KEYS,
        F.col("_first.close").alias("stored_close"),
        F.col("_last.close").alias("latest_close"),
        "n_versions",
    )


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per vendor code and reason, with the downloads they came from."""
    return rejected_price_lines(spark, root).groupBy("vendor_code", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("download_id").alias("n_downloads"),
    )


def ticker_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per asset ticker: first and last stored day, bar count and the last landing time."""
    assets = catalog.asset_master(spark, root)
    tickers = assets.select("ticker").distinct()
    per_bar = bars(spark, root).groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    landed = (
        catalog.price_landing(spark, root)
        .join(src.asset_universe(assets), "vendor_code")
        .groupBy("ticker").agg(F.max("landed_at").alias("last_landed_at"))
    )
    return (
        tickers.join(per_bar, "ticker", "left").join(landed, "ticker", "left")
        .select("ticker", "first_date", "last_date",
                F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"),
                "last_landed_at")
    )




def run_price_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed line into a fresh price table and return the stored table.

    Rejected lines go to the quarantine table beside it; bars are inserted if absent with
    surrogate ids. Both tables live in a new folder under the shared folder.
    """
    folder = storage.run_dir(spark, "price-job")
    load_prices(spark, catalog.price_landing(spark, root), catalog.asset_master(spark, root),
                f"{folder}/prices", f"{folder}/price_rejects")
    return storage.read_or_empty(spark, f"{folder}/prices", PRICE_TABLE)


# ----------------------------------------------------------------------------- SQL statements
# DuckDB statements over the input tables (registered as views under their names) that state
# what the price queries return; the tests compare each query with its statement.

PARSED_LINES_SQL_CTE = r"""
universe AS (
    SELECT vendor_code, arg_max(ticker, asset_id) AS ticker
    FROM asset_master WHERE vendor_code IS NOT NULL GROUP BY vendor_code
),
typed AS (
    SELECT l.download_id, l.line_no, l.vendor_code, u.ticker, l.landed_at,
           CASE WHEN regexp_full_match(l.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(l.timestamp, '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN regexp_full_match(l.open, '[+-]?[0-9]{1,14}(\.[0-9]{1,6})?')
                THEN TRY_CAST(l.open AS DECIMAL(20,6)) END AS open,
           CASE WHEN regexp_full_match(l.high, '[+-]?[0-9]{1,14}(\.[0-9]{1,6})?')
                THEN TRY_CAST(l.high AS DECIMAL(20,6)) END AS high,
           CASE WHEN regexp_full_match(l.low, '[+-]?[0-9]{1,14}(\.[0-9]{1,6})?')
                THEN TRY_CAST(l.low AS DECIMAL(20,6)) END AS low,
           CASE WHEN regexp_full_match(l.close, '[+-]?[0-9]{1,14}(\.[0-9]{1,6})?')
                THEN TRY_CAST(l.close AS DECIMAL(20,6)) END AS close,
           CASE WHEN regexp_full_match(l.volume, '[+-]?[0-9]{1,19}')
                THEN TRY_CAST(l.volume AS BIGINT) END AS volume,
           l.open AS raw_open, l.high AS raw_high, l.low AS raw_low, l.close AS raw_close,
           l.volume AS raw_volume
    FROM price_landing l LEFT JOIN universe u ON l.vendor_code = u.vendor_code
),
parsed AS (
    SELECT *,
           CASE WHEN ticker IS NULL THEN 'unknown_vendor_code'
                WHEN date IS NULL THEN 'bad_date'
                WHEN (coalesce(raw_open, '') <> '' AND open IS NULL)
                  OR (coalesce(raw_high, '') <> '' AND high IS NULL)
                  OR (coalesce(raw_low, '') <> '' AND low IS NULL)
                  OR (coalesce(raw_close, '') <> '' AND close IS NULL)
                  OR (coalesce(raw_volume, '') <> '' AND volume IS NULL) THEN 'bad_number'
           END AS reason
    FROM typed
),
accepted AS (SELECT * FROM parsed WHERE reason IS NULL)"""

BARS_SQL_CTE = PARSED_LINES_SQL_CTE + r""",
bars AS (
    SELECT ticker, date, open, high, low, close, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date
                                     ORDER BY landed_at, download_id, line_no) AS rn
        FROM accepted) WHERE rn = 1
)"""

PRICE_LINES_SQL = "WITH " + PARSED_LINES_SQL_CTE + """
SELECT download_id, line_no, vendor_code, ticker, landed_at, date, open, high, low, close, volume
FROM parsed"""

REJECTED_LINES_SQL = "WITH " + PARSED_LINES_SQL_CTE + """
SELECT download_id, line_no, vendor_code, reason FROM parsed WHERE reason IS NOT NULL"""

VENDOR_UNIVERSE_SQL = """
SELECT vendor_code, arg_max(ticker, asset_id) AS ticker
FROM asset_master WHERE vendor_code IS NOT NULL GROUP BY vendor_code"""

PRICE_TABLE_SQL = "WITH " + BARS_SQL_CTE + """
SELECT row_number() OVER (ORDER BY ticker, date) AS price_id,
       ticker, date, open, high, low, close, volume
FROM bars"""

_CUTOFF_SQL = "(SELECT CAST(CAST(max(landed_at) AS DATE) AS TIMESTAMP) FROM price_landing)"

NEW_BARS_SQL_CTE = PARSED_LINES_SQL_CTE + f""",
stored AS (
    SELECT ticker, date, open, high, low, close, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date
                                     ORDER BY landed_at, download_id, line_no) AS rn
        FROM accepted WHERE landed_at < {_CUTOFF_SQL}) WHERE rn = 1
),
added AS (
    SELECT ticker, date, open, high, low, close, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date
                                     ORDER BY landed_at, download_id, line_no) AS rn
        FROM accepted WHERE landed_at >= {_CUTOFF_SQL}) b
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.ticker = b.ticker AND s.date = b.date)
)"""

NEW_PRICE_ROWS_SQL = "WITH " + NEW_BARS_SQL_CTE + """
SELECT ticker, date, open, high, low, close, volume FROM added"""

NEW_PRICE_IDS_SQL = "WITH " + NEW_BARS_SQL_CTE + """
SELECT ticker, date,
       (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY ticker, date) AS price_id
FROM added"""

DUPLICATE_BAR_KEYS_SQL = "WITH " + PARSED_LINES_SQL_CTE + """
SELECT ticker, date, count(*) AS n_lines, count(DISTINCT close) AS n_closes,
       count(DISTINCT download_id) AS n_downloads
FROM accepted GROUP BY ticker, date HAVING count(*) > 1"""

PRICE_REVISIONS_SQL = "WITH " + PARSED_LINES_SQL_CTE + """,
ordered AS (
    SELECT ticker, date, close,
           row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at, download_id, line_no) AS first_rn,
           row_number() OVER (PARTITION BY ticker, date
                              ORDER BY landed_at DESC, download_id DESC, line_no DESC) AS last_rn
    FROM accepted
)
SELECT ticker, date,
       max(close) FILTER (WHERE first_rn = 1) AS stored_close,
       max(close) FILTER (WHERE last_rn = 1) AS latest_close,
       count(DISTINCT coalesce(CAST(close AS VARCHAR), '<null>')) AS n_versions
FROM ordered GROUP BY ticker, date
HAVING count(DISTINCT coalesce(CAST(close AS VARCHAR), '<null>')) > 1"""

REJECT_SUMMARY_SQL = "WITH " + PARSED_LINES_SQL_CTE + """
SELECT vendor_code, reason, count(*) AS n_lines, count(DISTINCT download_id) AS n_downloads
FROM parsed WHERE reason IS NOT NULL GROUP BY vendor_code, reason"""

TICKER_FRESHNESS_SQL = "WITH " + BARS_SQL_CTE + """,
per_bar AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars
    FROM bars GROUP BY ticker
),
landed AS (
    SELECT u.ticker, max(l.landed_at) AS last_landed_at
    FROM price_landing l JOIN universe u ON l.vendor_code = u.vendor_code GROUP BY u.ticker
)
SELECT a.ticker, p.first_date, p.last_date, coalesce(p.n_bars, 0) AS n_bars, d.last_landed_at
FROM (SELECT DISTINCT ticker FROM asset_master) a
LEFT JOIN per_bar p ON a.ticker = p.ticker LEFT JOIN landed d ON a.ticker = d.ticker"""
