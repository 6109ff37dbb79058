"""Builders for test input rows and tables. All names, URLs and text are synthetic."""

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope.sources.tables import SCHEMAS

FIRST_SUNDAY = date(2010, 1, 3)


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


NOON = parse_utc("2025-08-01T12:00")


def line(row_id: int, price: object = "₹100", **changes: object) -> dict:
    """Build a listing feed row whose default link is unique to its `row_id`."""
    return {
        "row_id": row_id,
        "name": f"Gadget {row_id}",
        "main_category": "audio",
        "link": f"https://shop.example/p/{row_id}",
        "discount_price": None if price is None else str(price),
        "scraped_at": NOON,
    } | changes


def snapshot(
    snapshot_id: int, fetched_at: str = "2025-07-01", **changes: object
) -> dict:
    """Build an FX snapshot row, defaulting to 1 USD = 500 KZT and 1 INR = 5 KZT."""
    rates = changes.pop("rates", {"USD": 1, "KZT": 500, "INR": 100})
    return (
        _call(
            {"rates": rates}, snapshot_id=snapshot_id, fetched_at=parse_utc(fetched_at)
        )
        | changes
    )


def catalog_call(response_id: int, api: str, body: object, **changes: object) -> dict:
    """Build a product catalog API response row."""
    fields = {"api": api, "endpoint": f"https://{api}.example", "fetched_at": NOON}
    return _call(body, response_id=response_id, **fields) | changes


def review_call(response_id: int, source: str, body: object, **changes: object) -> dict:
    """Build a review API response row."""
    fields = {"source": source, "competitor": "Acme Store", "collected_at": NOON}
    return _call(body, response_id=response_id, **fields) | changes


def social_response(response_id: int, *texts: str, **changes: object) -> dict:
    """Build a social search response row with one post per text."""
    return review_call(
        response_id, "social", {"data": [{"text": t} for t in texts]}, **changes
    )


def page(fetch_id: int, url: str, html: str | None, **changes: object) -> dict:
    """Build a row for a fetched store page."""
    fields = {"url": url, "http_status": 200, "html": html, "fetched_at": NOON}
    return {"fetch_id": fetch_id} | fields | changes


def watched_product(watch_id: int, url: str, *patterns: str) -> dict:
    """Build a watched product row."""
    return {
        "watch_id": watch_id,
        "source": "acme_store",
        "brand": "Acme",
        "product_name": f"Acme Slate {watch_id}",
        "category": "tablets",
        "url": url,
        "price_patterns": list(patterns),
        "currency_original": "USD",
    }


def review(
    review_id: int, text: str | None, rating: object = None, **changes: object
) -> dict:
    """Build a raw review row."""
    return {
        "review_id": review_id,
        "source": "maps",
        "competitor": "Acme Store",
        "rating": None if rating is None else str(rating),
        "text": text,
        "created_at": "2025-03-10",
        "collected_at": NOON,
    } | changes


def request(series_id: int, freq: str = "W", **changes: object) -> dict:
    """Build a request row for a search-interest time series."""
    date_range = {"start_date": date(2005, 1, 1), "end_date": date(2025, 12, 31)}
    fields = {
        "series_id": series_id,
        "term": f"term {series_id}",
        "geo": "KZ",
        "freq": freq,
    }
    return fields | date_range | changes


def point(
    series_id: int, day: str, interest: int | None, fetched_at: datetime = NOON
) -> dict:
    """Build a row for one search-interest data point."""
    fields = {
        "point_date": date.fromisoformat(day),
        "interest": interest,
        "fetched_at": fetched_at,
    }
    return {"series_id": series_id} | fields


def weekly_points(series_id: int, values: Sequence[int | None]) -> list[dict]:
    """Build one data point per week, starting at `FIRST_SUNDAY`."""
    days = (FIRST_SUNDAY + timedelta(weeks=week) for week in range(len(values)))
    return [
        point(series_id, day.isoformat(), value) for day, value in zip(days, values)
    ]


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples; `schema` is a DDL string or input table name."""
    return spark.createDataFrame(
        _arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_inputs(folder: Path, **tables: Sequence[dict | Sequence]) -> str:
    """Write all input tables; omitted tables are empty, except for one valid FX snapshot."""
    folder.mkdir(exist_ok=True)
    tables = {"fx_snapshots": [snapshot(1)]} | tables
    for name in SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(folder: Path, table: str, rows: Sequence[dict]) -> str:
    """Write an input table's rows to a new Parquet file in a landing directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(_arrow_table(table, rows), folder / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def _call(body: object, **fields: object) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"http_status": 200, "body": text} | fields


def _arrow_table(schema: str, rows: Sequence[dict | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
