"""Generators for small synthetic tables dense in edge cases: ties, gaps, nulls and invalid values."""

import itertools
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from priceflow.functions.dates import shift_month
from priceflow.sources.weather import DAILY_MEASURES
from tests.building import (
    utc_timestamp,
    make_category,
    make_change,
    make_row_image,
    make_observation,
    write_tables,
)

_CODES = {
    10: ("7169", "headline"),
    11: ("1", "group"),
    12: ("1101002", "leaf"),
    13: ("1201002", "leaf"),
}
_NAMES = ("Pão", " Pão ", "PÃO doce", "Pa\u0303o", "50% off_", "")
# Timestamps around month boundaries in the shops' time zone, with different UTC offsets.
_INSTANTS = (
    *(
        "2024-02-01 02:59:59.999999+00",
        "2024-02-01 00:00:00-03",
        "2024-02-01 03:00:00+00",
    ),
    *("2024-07-15 12:00:00-03", "2025-03-31 23:59:59-03", "2025-09-09 09:09:09+00"),
    *("2026-10-02 10:00:00+00", "2027-02-01 10:00:00+00", "soon", None),
)


def write_edge_case_tables(output_dir: str, seed: int) -> None:
    rng = Random(seed)
    write_tables(
        output_dir,
        index_observations=_generate_observations(rng),
        basket_categories=_generate_categories(rng),
        survey_regions=[
            (1, "Country", "national", ["AA", None]),
            (2, "Port", "city", None),
            (9, "Port", "town", ["AA"]),
        ],
        shop_changes=generate_changes(rng),
        station_days=_generate_station_days(rng),
        weather_stations=[
            ("A", 1, "Valley", ["1101002", "1101002", None], "AA", 0.0, 0.0),
            ("B", 1, None, None, None, 0.0, 0.0),
            ("C", 7, "Valley", [], "AA", 0.0, 0.0),
        ],
        price_requests=[
            (request_id, utc_timestamp("2026-11-01"), "aa", text, "1101002", None)
            for request_id, text in [
                *enumerate(
                    (
                        "",
                        " pão",
                        "PAO",
                        "a\u0303o",
                        "%",
                        "_",
                        "ão doce",
                        "pão dock",
                        None,
                    )
                )
            ]
            * 2
        ],
    )


def _generate_observations(rng: Random) -> list[dict]:
    date_ranges = {
        1737: ("2005-12", 250),
        1419: ("2021-01", 30),
        7060: ("2023-04", 42),
        7063: ("2025-01", 21),
        5: ("2026-01", 2),
    }
    rows = []
    for source, (start_month, num_months) in date_ranges.items():
        categories = [None] if source == 1737 else [*_CODES, 14, 99]
        variables = (44, 45, 2292) if source == 7063 else (63, 66, 2263, 2265, 2266, 1)
        for region, category_id, variable, month_offset in itertools.product(
            (1, 2, 3), categories, variables, range(num_months)
        ):
            # Region 3 switches baskets early, so the sources' date ranges overlap.
            if (source, region) == (1419, 3) and month_offset > 26:
                continue
            # The national monthly change has few gaps, so long rolling windows are sometimes complete.
            is_national_monthly = region == 1 and variable in (63, 44)
            for _ in range(
                rng.choices(
                    (0, 1, 2, 3),
                    (1, 120, 8, 4) if is_national_monthly else (8, 8, 2, 1),
                )[0]
            ):
                typical_value = Decimal(rng.randint(-300, 600)) / 100
                value = rng.choices(
                    (typical_value, None, Decimal(0), Decimal(-100), Decimal(-250)),
                    (300, 2, 3, 1, 1),
                )[0]
                series_key = {
                    "source_id": source,
                    "region_id": region,
                    "category_id": category_id,
                    "variable_id": variable,
                }
                ingested_at = utc_timestamp(rng.choice(("2026-10-10", "2026-10-11")))
                ref_month = shift_month(
                    date.fromisoformat(f"{start_month}-01"), month_offset
                )
                rows.append(
                    make_observation(
                        ref_month, value, **series_key, ingested_at=ingested_at
                    )
                )
    return rng.sample(rows, len(rows))


def _generate_categories(rng: Random) -> list[dict]:
    ingestion_times = (
        "2019-01-01",
        "2023-06-01T02:00",
        "2023-06-01T04:00",
        "2023-06-20",
        "2025-05-05",
        "2026-11-01",
    )
    rows = []
    for source, (category_id, (code, level)) in itertools.product(
        (1419, 7060, 7063), [*_CODES.items(), (14, _CODES[12])]
    ):
        for name in rng.sample(_NAMES, rng.randint(1, 3)):
            parent_code = rng.choice((None, code[:1]))
            ingested_at = utc_timestamp(rng.choice(ingestion_times))
            rows.append(
                make_category(
                    category_id,
                    code,
                    name,
                    level,
                    source_id=source,
                    parent_code=parent_code,
                    ingested_at=ingested_at,
                )
            )
    return rows


def generate_changes(rng: Random) -> list[dict]:
    """Generate a change log with duplicate, conflicting and out-of-order events."""

    def generate_cents() -> object:
        return rng.choice((0, 100, 100, 250, 999, 1200, None, "n/a"))

    def generate_row(table: str) -> dict:
        event_time = rng.choice(_INSTANTS)
        product_id = rng.choice((*range(1, 15), None))
        if table == "shop":
            return {
                "region_id": rng.choice((1, 2, 9, None)),
                "tax_id": rng.choice(("00000000000191", None)),
            }
        if table == "product":
            product_fields = {
                "name": rng.choice((*_NAMES, None, "__unchanged__")),
                "shop_id": rng.choice((1, 2, 3, None)),
            }
            item_code = rng.choice(("1101002", "1101002", "1201002", "9"))
            return product_fields | {
                "item_code": item_code,
                "created_at": event_time,
                "initial_price_cents": generate_cents(),
                "initial_cost_cents": generate_cents(),
            }
        if table == "monthly_sale":
            sale_fields = {
                "ref_month": rng.choice(("2024-07-01", "2025-03-01")),
                "registered_at": event_time,
            }
            return sale_fields | {
                "product_id": product_id,
                "quantity": rng.choice(("1.5", "x")),
                "revenue_cents": generate_cents(),
            }
        return {
            "product_id": product_id,
            "applied_at": event_time,
            "new_price_cents": generate_cents(),
            "new_cost_cents": generate_cents(),
        }

    record_counts = {
        "shop": 3,
        "product": 12,
        "price_change": 70,
        "cost_change": 40,
        "monthly_sale": 40,
    }
    rows = []
    for table in rng.choices(list(record_counts), (1, 5, 8, 4, 4), k=260):
        op = rng.choices("rIUDT", (3, 8, 4, 1, 0.2))[0]
        row_images = {
            "before_image": (
                make_row_image(**generate_row(table))
                if op in "UD" and rng.random() < 0.8
                else None
            ),
            "after_image": (
                rng.choices(
                    (make_row_image(**generate_row(table)), '{"cut": "o', None),
                    (30, 1, 1),
                )[0]
                if op in "rIU"
                else None
            ),
        }
        committed_at = utc_timestamp(
            rng.choice(
                ("2024-02-01T03:00", "2025-09-09T09:09:09", "2026-05-01", "2026-12-24")
            )
        )
        record_id = None if op == "T" else rng.randint(1, record_counts[table])
        rows.append(
            make_change(table, op, record_id, **row_images, committed_at=committed_at)
        )
    return rng.sample(rows + rows[::7], len(rows + rows[::7]))


def _generate_station_days(rng: Random) -> list[dict]:
    date_ranges = {
        "A": (date(2013, 1, 20), 5040),
        "B": (date(2019, 3, 1), 1700),
        "C": (date(2025, 8, 1), 470),
        "D": (date(2026, 11, 8), 3),
    }
    rows = []
    for station, (start_date, num_days) in date_ranges.items():
        for day in (
            start_date + timedelta(day_offset) for day_offset in range(num_days)
        ):
            is_missing = (day.year, day.month) == (2025, 10) or rng.random() < (
                0.02 if station == "A" else 0.12
            )
            for _ in range(0 if is_missing else rng.choices((1, 2), (20, 1))[0]):
                measures = {
                    name: rng.choices(
                        (rng.randint(-20, 1100) / 10, None, float("nan")), (150, 1, 1)
                    )[0]
                    for name in DAILY_MEASURES
                }
                if day.month in (6, 7, 8) and day.year % 3:
                    measures["rain_mm"] = 0.0
                is_official = day <= date(2026, 10, 28) and rng.random() < 0.99
                reading = {
                    "station_id": station,
                    "obs_date": day,
                    "is_official": is_official,
                    "reading_id": len(rows),
                }
                rows.append(
                    reading
                    | measures
                    | {
                        "ingested_at": utc_timestamp(
                            rng.choice(("2026-11-01", "2026-11-02"))
                        )
                    }
                )
    return rows
