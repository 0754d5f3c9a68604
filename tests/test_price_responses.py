"""Raw vendor responses: what counts as a price file, and which bars are added."""

import csv
import datetime as dt
from decimal import Decimal

from tidemark import catalog, storage
from tidemark.plans import prices

# Made-up responses: reordered and quoted columns, both line ends, a long line, errors.
BODIES = [
    'timestamp,open,high,low,close,volume\r\n2026-01-02,1,2,0.5,1.5,10\r\n\r\n2026-01-05,1,2,0.5,,',
    '"volume","close","extra","low","high","open","timestamp"\n"7","3.5","a,b","3","4","3","2026-01-06"\n1,1,1,1,1,1,2026-01-07,9\n',
    'timestamp,open,high,low,close\n2026-01-08,1,1,1,1\n',
    'timestamp,open,high,low,close,volume\n2026-01-02,9,9,9,9,9\n2026-01-09,9\n2026-01-10,x,1,1,1,1\n',
    '{"Information": "quota reached"}', "", None,
]


def test_bars_of_responses_are_added_once(spark):
    rows = [(k, "V", dt.datetime(2026, 2, 1 + k), body) for k, body in enumerate(BODIES)]
    responses = spark.createDataFrame(rows, catalog.PRICE_RESPONSES)
    assets = spark.createDataFrame([(1, "T", "Name", None, "stock", "V")], catalog.ASSET_MASTER)
    folder = storage.run_dir(spark, "test-responses")
    args = (spark, responses, assets, f"{folder}/prices", f"{folder}/rejects")
    added = {r["date"].day: (r["open"], r["close"], r["volume"]) for r in prices.load_responses(*args).collect()}
    assert added == {2: (1, Decimal("1.5"), 10), 5: (1, None, None), 6: (3, Decimal("3.5"), 7), 9: (9, None, None)}
    unread = {(r["download_id"], r["line_no"]): r["reason"] for r in spark.read.parquet(f"{folder}/rejects/unread").collect()}
    assert unread == {(1, 2): "too_many_fields"} | {(k, 0): "not_a_price_file" for k in (2, 4, 5, 6)}
    assert [r["reason"] for r in spark.read.parquet(f"{folder}/rejects/lines").collect()] == ["bad_number"]
    assert prices.load_responses(*args).count() == 0


def test_added_bars_match_a_plain_reader(spark, odd):
    codes = {r["vendor_code"]: r["ticker"] for r in prices.vendor_universe(spark, odd).collect()}
    stored = {(r["ticker"], r["date"]) for r in prices.bars(spark, odd).collect()}
    wanted = set()
    for response in catalog.price_responses(spark, odd).collect():
        lines = list(csv.reader((response["body"] or "").splitlines()))
        if lines and {"timestamp", "open", "high", "low", "close", "volume"} <= set(lines[0]):
            for line in lines[1:]:
                row = dict(zip(lines[0], line))
                try:
                    key = codes.get(response["vendor_code"]), dt.date.fromisoformat(row.get("timestamp", ""))
                    [Decimal(row[c]) for c in ("open", "high", "low", "close", "volume") if row.get(c)]
                except (ValueError, ArithmeticError):
                    continue
                if key[0] and len(line) <= len(lines[0]) and key not in stored:
                    wanted.add(key)
    found = [(r["ticker"], r["date"]) for r in prices.new_response_bars(spark, odd).collect()]
    assert wanted and len(found) == len(wanted) and set(found) == wanted
