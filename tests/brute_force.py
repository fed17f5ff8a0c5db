"""Slow, row-by-row reference implementations for verifying Spark jobs that cannot be expressed in SQL."""

import copy
import csv
import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

from priceflow.functions.dates import shift_month


def parse_price_list(text: str) -> list[dict] | None:
    """Parse a CSV price list into deduplicated prices, or return None if the file is rejected."""
    text = text.lstrip("\ufeff\r\n")
    delimiter = ";" if ";" in text.partition("\n")[0] else ","
    rows = [
        [field.strip() for field in row]
        for row in csv.reader(io.StringIO(text), delimiter=delimiter)
        if row
    ]
    prices = {}
    for line_no, row in enumerate(rows[1:], 1):
        fields = {name.lower(): value for name, value in zip(rows[0], row) if value}
        try:
            key = {
                "product_name": fields["produto"],
                "valid_from": _parse_date(fields["vigente_desde"], "%d/%m/%Y"),
            }
            attributes = {
                "pack": fields["unidade"],
                "price_cents": _cents(fields["preco"]),
                "item_code": fields["codigo_subitem"],
            }
        except (KeyError, ValueError):
            return None
        first_record = prices.setdefault(
            tuple(key.values()), {**key, **attributes, "line_no": line_no}
        )
        if any(row[len(rows[0]) :]) or first_record | attributes != first_record:
            return None
    return list(prices.values()) or None


def _cents(text: str) -> int:
    text = text.replace("R$", "").replace(" ", "")
    normalized = text.replace(".", "").replace(",", ".") if "," in text else text
    if not re.fullmatch(r"\d+\.?\d{0,2}|\.\d{1,2}", normalized) or not Decimal(
        normalized
    ):
        raise ValueError(text)
    return int(Decimal(normalized) * 100)


def _parse_date(text: str, slash_format: str) -> date:
    if len(text) != 10:
        raise ValueError(text)
    return datetime.strptime(text, slash_format if "/" in text else "%Y-%m-%d").date()


def build_wholesale_history(files: list[dict], item_codes: set[str]) -> list[dict]:
    """Apply each file atomically: update a copy of the supplier's state and commit it only if validation passes."""
    suppliers = {}
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        file_metadata = file["region_id"], file["is_demo"]
        supplier_metadata, products = copy.deepcopy(
            suppliers.get(file["supplier_name"], (file_metadata, defaultdict(dict)))
        )
        rows = parse_price_list(file["file_text"])
        if (
            rows
            and supplier_metadata == file_metadata
            and all(_try_apply_row(row, file, products, item_codes) for row in rows)
        ):
            suppliers[file["supplier_name"]] = supplier_metadata, products
    return [
        price
        for _, products in suppliers.values()
        for prices in products.values()
        for price in prices.values()
    ]


def _try_apply_row(row: dict, file: dict, products: dict, item_codes: set[str]) -> bool:
    prices = products[row["product_name"]]
    if row["item_code"] not in item_codes:
        return False
    if any(
        (existing["pack"], existing["item_code"]) != (row["pack"], row["item_code"])
        for existing in prices.values()
    ):
        return False
    effective_dates = [day for day in prices if day <= row["valid_from"]]
    if (
        effective_dates
        and prices[max(effective_dates)]["price_cents"] == row["price_cents"]
    ):
        return True
    entry = {name: value for name, value in row.items() if name != "line_no"}
    entry |= {name: file[name] for name in ("supplier_name", "region_id", "file_id")}
    return prices.setdefault(row["valid_from"], entry) is entry


def basket_history(snapshots: list[dict]) -> list[dict]:
    """Merge decoded snapshot entries into an SCD Type 2 history, one response at a time."""
    sorted_entries = sorted(
        snapshots,
        key=lambda entry: (entry["fetched_at"], entry["response_id"], entry["place"]),
    )
    deduplicated_entries = {
        (entry["response_id"], entry["category_code"]): entry
        for entry in sorted_entries
    }
    history = defaultdict(list)
    for entry in deduplicated_entries.values():
        attributes = {
            name: entry[name]
            for name in ("source_id", "category_code", "category_name", "parent_code")
        }
        versions = history[entry["source_id"], entry["category_code"]]
        if not versions:
            versions.append(
                attributes | {"valid_from": entry["first_month"], "valid_through": None}
            )
        elif versions[-1] | attributes != versions[-1]:
            valid_from = max(
                entry["last_month"], shift_month(versions[-1]["valid_from"], 1)
            )
            versions[-1]["valid_through"] = shift_month(valid_from, -1)
            versions.append(
                attributes | {"valid_from": valid_from, "valid_through": None}
            )
    return [version for versions in history.values() for version in versions]
