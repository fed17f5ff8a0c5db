"""Builders for small test inputs. All names, tax ids and malformed response bodies in the tests are synthetic."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceflow.sources.inputs import SCHEMAS

_id_counter = itertools.count(1)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def write_tables(input_dir: str, **tables: Iterable[tuple | dict]) -> None:
    """Append the given rows to each named input table as a new Parquet file."""
    for name, rows in tables.items():
        table_dir = Path(input_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows),
            table_dir / f"part-{next(_id_counter):06d}.parquet",
        )


def read_table(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(input_dir) / f"{name}.parquet").to_pylist()


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def make_response(feed: str, subject: str, body: object, **overrides: object) -> dict:
    """Build a feed response whose id and fetch time increase with each call."""
    response_id = next(_id_counter)
    return {
        "response_id": response_id,
        "feed": feed,
        "subject": subject,
        "request_url": f"https://feeds.invalid/{feed}",
        "fetched_at": utc_timestamp("2026-11-01") + timedelta(seconds=response_id),
        "http_status": 200,
        "body": body if isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def make_price_cells(
    period: str, value: str = "0.5", categories: Iterable[int] = (10,)
) -> list[dict]:
    """Build a complete month of source 7060 cells for the national region."""
    return [
        {
            "NC": "1",
            "MC": "2",
            "V": value,
            "D1C": "1",
            "D2C": str(variable),
            "D3C": period,
            "D4C": str(category),
        }
        for variable in (63, 66, 69, 2265)
        for category in categories
    ]


def make_price_response(
    body: object, period: str = "202610", subject: str = "7060", **overrides: object
) -> dict:
    request_fields = {
        "asked_period": period,
        "asked_keys": ["1"],
        "expected_count": 1,
        **overrides,
    }
    return make_response("price_index", subject, body, **request_fields)


def make_observation(ref_month: date, value: object, **overrides: object) -> dict:
    """Build a stored observation, by default a national monthly change from source 7060."""
    return {
        "source_id": 7060,
        "ref_month": ref_month,
        "territory_level": 1,
        "region_id": 1,
        "variable_id": 63,
        "category_id": 10,
        "obs_value": value,
        "raw_value": "..." if value is None else str(value),
        "response_id": next(_id_counter),
        "ingested_at": utc_timestamp("2026-10-10"),
        **overrides,
    }


def make_category(
    category_id: int, code: str, name: str, level: str = "leaf", **overrides: object
) -> dict:
    attributes = {
        "category_id": category_id,
        "category_code": code,
        "category_name": name,
        "category_level": level,
    }
    return {
        "source_id": 7060,
        **attributes,
        "ingested_at": utc_timestamp("2020-02-10"),
        **overrides,
    }


def make_change(
    table: str,
    op: str,
    record_id: int | None,
    after: dict | None = None,
    **overrides: object,
) -> dict:
    """Build a CDC event whose LSN and commit time increase with each call."""
    lsn = next(_id_counter)
    return {
        "lsn": lsn,
        "commit_lsn": lsn,
        "txn_id": lsn,
        "table_name": table,
        "op": op,
        "record_id": record_id,
        "after_image": after and make_row_image(id=record_id, **after),
        "committed_at": utc_timestamp("2026-06-01") + timedelta(seconds=lsn),
        **overrides,
    }


def make_row_image(**fields: object) -> str:
    return json.dumps(
        {name: None if value is None else str(value) for name, value in fields.items()}
    )


def make_product_insert(
    product_id: int,
    created_at: str,
    price: int = 2500,
    cost: int = 1800,
    **overrides: object,
) -> dict:
    row = {
        "shop_id": 1,
        "name": "Rice 5 kg",
        "item_code": "1101002",
        "created_at": created_at,
        **overrides,
    }
    return make_change(
        "product",
        "I",
        product_id,
        {**row, "initial_price_cents": price, "initial_cost_cents": cost},
    )


def make_amount_change(
    amount_type: str, product_id: int, applied_at: str, cents: int
) -> dict:
    row = {
        "product_id": product_id,
        f"new_{amount_type}_cents": cents,
        "applied_at": applied_at,
    }
    return make_change(f"{amount_type}_change", "I", next(_id_counter), row)
