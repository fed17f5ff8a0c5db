"""Decoders for JSON weather responses: station catalogs, daily readings and gridded model data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import (
    all_fields_non_null,
    all_of,
    has_duplicates,
    is_true,
    named_struct,
)
from priceflow.functions.documents import is_json_array, parse_json_strict
from priceflow.functions.parsing import parse_date, parse_number
from priceflow.functions.rates import is_within_tolerance
from priceflow.functions.text import null_if_empty, trim_whitespace
from priceflow.sources.responses import MALFORMED, validate

DAILY_MEASURES = (
    "temp_min",
    "temp_max",
    "temp_mean",
    "rain_mm",
    "humidity_mean",
    "humidity_min",
)

# Field aliases used by the station networks, in priority order.
STATION_STRING_FIELDS = {
    "station_id": ("CD_ESTACAO", "estacao_id"),
    "station_name": ("DC_NOME", "nome"),
    "state_code": ("SG_ESTADO", "estado"),
    "station_type": ("TP_ESTACAO", "tipo"),
    "status": ("CD_SITUACAO", "situacao"),
}
STATION_NUMERIC_FIELDS = {
    "latitude": ("VL_LATITUDE", "latitude"),
    "longitude": ("VL_LONGITUDE", "longitude"),
    "altitude_m": ("VL_ALTITUDE", "altitude_m"),
}
READING_FIELDS = {
    "station_id": ("CD_ESTACAO", "estacao_id", "STATION_ID"),
    "obs_date": ("DT_MEDICAO", "data_referencia", "DATE", "DATETIME"),
    "temp_min": ("TEM_MIN", "temp_min", "MIN_TEMP"),
    "temp_max": ("TEM_MAX", "temp_max", "MAX_TEMP"),
    "temp_mean": ("TEM_MED", "temp_media", "TEMP"),
    "rain_mm": ("CHUVA", "precipitacao_total_mm", "PRECIPITACAO_TOTAL", "RAIN"),
    "humidity_mean": ("UMD_MED", "umidade_relativa_media_pct", "HUMI"),
    "humidity_min": ("UMD_MIN", "umidade_relativa_min_pct", "MIN_RH"),
}
# Maps each measure to its array field in the weather model response.
GRID_ARRAYS = {
    "temp_min": "temperature_2m_min",
    "temp_max": "temperature_2m_max",
    "temp_mean": "temperature_2m_mean",
    "rain_mm": "precipitation_sum",
    "humidity_mean": "relative_humidity_2m_mean",
    "humidity_min": "relative_humidity_2m_min",
}

# Sentinel values that stations report for missing readings.
MISSING_READING_SENTINELS = (-9999.0, 9999.0, 9999.9)
STATION_COUNT_TOLERANCE_PCT = 10
LATITUDE_RANGE = (-36, 7)
LONGITUDE_RANGE = (-76, -28)

_GRID_BLOCK_SCHEMA = f"""struct<latitude: double, longitude: double, daily: struct<
    time: array<string>, {", ".join(f"{name}: array<double>" for name in GRID_ARRAYS.values())}>>"""


def decode_station_catalog(responses: DataFrame) -> DataFrame:
    """Decode station catalogs, dropping entries with a missing ID, name or state.

    The station count must be within tolerance, IDs unique, and coordinates inside the country's bounding box.
    """

    def parse_station(entry: Column) -> Column:
        return named_struct(
            **{
                name: trim_whitespace(_coalesce_aliases(entry, aliases))
                for name, aliases in STATION_STRING_FIELDS.items()
            },
            **{
                name: parse_number(_coalesce_aliases(entry, aliases))
                for name, aliases in STATION_NUMERIC_FIELDS.items()
            },
        )

    def has_required_fields(row: Column) -> Column:
        return all_of(
            row[name].isNotNull()
            for name in ("station_id", "station_name", "state_code")
        )

    def is_out_of_bounds(row: Column) -> Column:
        return is_true(
            ~(
                row["latitude"].between(*LATITUDE_RANGE)
                & row["longitude"].between(*LONGITUDE_RANGE)
            )
        )

    rejection_rules = {
        MALFORMED: _has_non_object_entries(),
        "repeated_station": has_duplicates("records", "station_id"),
        "wrong_count": ~is_within_tolerance(
            F.size("records"), "expected_count", STATION_COUNT_TOLERANCE_PCT
        ),
        "implausible_position": F.exists("records", is_out_of_bounds),
    }
    records = F.filter(F.transform("entries", parse_station), has_required_fields)
    return validate(
        _parse_entries(responses).withColumn("records", records), rejection_rules
    )


def decode_daily_readings(responses: DataFrame) -> DataFrame:
    """Normalize daily readings to a common schema, dropping those with a missing station ID or date.

    A missing mean temperature is imputed as the midpoint of the daily minimum and maximum. `precedence`
    decreases with position in the response, so the first entry per station and date takes priority.
    """

    def parse_measure(text: Column) -> Column:
        number = parse_number(text)
        return F.when(~number.isin(*MISSING_READING_SENTINELS), number)

    def resolve_aliases(entry: Column) -> Column:
        return named_struct(
            **{
                name: _coalesce_aliases(entry, aliases)
                for name, aliases in READING_FIELDS.items()
            }
        )

    def parse_reading(raw_fields: Column, position: Column) -> Column:
        return named_struct(
            station_id=null_if_empty(trim_whitespace(raw_fields["station_id"])),
            obs_date=parse_date(
                F.substring(raw_fields["obs_date"], 1, 10), "yyyy-MM-dd"
            ),
            **{name: parse_measure(raw_fields[name]) for name in DAILY_MEASURES},
            precedence=-position,
        )

    def impute_mean_temp(row: Column) -> Column:
        low, high = row["temp_min"], row["temp_max"]
        decimal_midpoint = F.round(
            (low.try_cast("decimal(30,15)") + high.try_cast("decimal(30,15)")) / 2, 2
        )
        return row.withField(
            "temp_mean",
            F.coalesce(
                row["temp_mean"], decimal_midpoint.cast("double"), low / 2 + high / 2
            ),
        )

    readings = F.transform(F.transform("entries", resolve_aliases), parse_reading)
    valid_readings = F.filter(
        readings,
        lambda row: row["station_id"].isNotNull() & row["obs_date"].isNotNull(),
    )
    typed_df = _parse_entries(responses).withColumn(
        "records", F.transform(valid_readings, impute_mean_temp)
    )
    return validate(typed_df, {MALFORMED: _has_non_object_entries()})


def _parse_entries(responses: DataFrame) -> DataFrame:
    return responses.withColumn(
        "entries", parse_json_strict("body", "array<map<string, string>>")
    )


def _has_non_object_entries() -> Column:
    return F.exists("entries", lambda entry: entry.isNull())


def _coalesce_aliases(entry: Column, aliases: Sequence[str]) -> Column:
    return F.coalesce(*[null_if_empty(entry[alias]) for alias in aliases])


def decode_gridded_weather(responses: DataFrame) -> DataFrame:
    """Decode daily model data, delivered as one block of parallel arrays per station in request order.

    Days on which every measure is null are dropped.
    """

    def parse_block(block: Column, station_index: Column) -> Column:
        return F.transform(
            block["daily"]["time"],
            lambda day, position: named_struct(
                station_id=F.get("asked_keys", station_index),
                obs_date=parse_date(day, "yyyy-MM-dd"),
                **{
                    name: F.get(block["daily"][array_field], position)
                    for name, array_field in GRID_ARRAYS.items()
                },
                grid_latitude=block["latitude"],
                grid_longitude=block["longitude"],
            ),
        )

    def has_aligned_arrays(daily: Column) -> Column:
        arrays = [
            F.array_distinct(daily["time"]),
            *[daily[array_field] for array_field in GRID_ARRAYS.values()],
        ]
        return all_of(
            F.array_size(values) == F.array_size(daily["time"]) for values in arrays
        )

    json_array = F.when(is_json_array("body"), F.col("body")).otherwise(
        F.concat(F.lit("["), "body", F.lit("]"))
    )
    station_count = F.array_size("asked_keys")
    is_well_formed = (
        F.forall("blocks.daily", has_aligned_arrays)
        & all_fields_non_null("days", "obs_date")
        & (
            F.array_size(F.array_distinct(F.array_compact("asked_keys")))
            == station_count
        )
    )
    days_with_data = F.filter(
        "days",
        lambda row: F.coalesce(*[row[name] for name in DAILY_MEASURES]).isNotNull(),
    )
    typed_df = (
        responses.withColumn(
            "blocks", parse_json_strict(json_array, f"array<{_GRID_BLOCK_SCHEMA}>")
        )
        .withColumn("days", F.flatten(F.transform("blocks", parse_block)))
        .withColumn("records", days_with_data)
    )
    return validate(
        typed_df,
        {MALFORMED: ~is_well_formed, "wrong_count": F.size("blocks") != station_count},
    )
