"""Feed definitions: the decoder for each feed and the tables built from its responses."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from priceflow.operators.versions import first_version
from priceflow.runtime import materialize
from priceflow.sources import countries, markets, ocean, statistics, wages, weather
from priceflow.sources.inputs import Inputs
from priceflow.sources.responses import INGESTION_ORDER, get_accepted_rows

Decoder = Callable[[DataFrame, Inputs], DataFrame]

DECODERS: dict[str, Decoder] = {
    "price_index": lambda responses, _: statistics.decode_price_observations(responses),
    "basket": lambda responses, _: statistics.decode_category_tree(responses),
    "accounts": lambda responses, inputs: statistics.decode_quarterly_accounts(
        responses, inputs.settings.as_of.year
    ),
    "commodity": lambda responses, inputs: markets.decode_commodity_quotes(
        responses, inputs.table("commodity_catalog")
    ),
    "fx": lambda responses, _: markets.decode_fx_bulletins(responses),
    "policy_rate": lambda responses, _: markets.decode_daily_rates(responses),
    "country": lambda responses, _: countries.decode_country_indicators(responses),
    "wage": lambda responses, _: wages.decode_wage_pages(responses),
    "ocean": lambda responses, _: ocean.decode_seasonal_index(responses),
    "station_list": lambda responses, _: weather.decode_station_catalog(responses),
    "station_daily": lambda responses, _: weather.decode_daily_readings(responses),
    "grid_weather": lambda responses, _: weather.decode_gridded_weather(responses),
}


def decode_feed(
    inputs: Inputs, feed: str, responses: DataFrame | None = None
) -> DataFrame:
    """Decode the given responses, or all of the feed's responses by default."""
    return DECODERS[feed](
        inputs.responses(feed) if responses is None else responses, inputs
    )


@dataclass(frozen=True)
class VersionedFeed:
    """A feed whose table keeps revisions: rows with the same business key (`identity`) but different `values`."""

    name: str
    table: str
    identity: tuple[str, ...]
    values: tuple[str, ...]
    period: str

    @property
    def key(self) -> tuple[str, ...]:
        return (*self.identity, *self.values)


PRICE_INDEX = VersionedFeed(
    "price_index",
    table="index_observations",
    identity=("source_id", "ref_month", "region_id", "variable_id", "category_id"),
    values=("raw_value",),
    period="ref_month",
)
ACCOUNTS = VersionedFeed(
    "accounts",
    table="quarterly_accounts",
    identity=("region_id", "quarter_start", "sector_code"),
    values=("raw_value",),
    period="quarter_start",
)
FX = VersionedFeed(
    "fx",
    table="fx_bulletins",
    identity=("market", "quoted_at", "bulletin_type"),
    values=("bid", "ask"),
    period="quote_date",
)
POLICY_RATE = VersionedFeed(
    "policy_rate",
    table="policy_rates",
    identity=("market", "rate_date"),
    values=("daily_pct",),
    period="rate_date",
)
COUNTRY = VersionedFeed(
    "country",
    table="country_indicators",
    identity=("country_code", "indicator", "ref_year"),
    values=("obs_value",),
    period="ref_year",
)
WAGE = VersionedFeed(
    "wage",
    table="wages",
    identity=("region_id", "ref_month"),
    values=("nominal_wage", "living_wage"),
    period="ref_month",
)
OCEAN = VersionedFeed(
    "ocean",
    table="ocean_index",
    identity=("ocean_zone", "ref_month"),
    values=("anomaly",),
    period="ref_month",
)

# Tables populated entirely from a single feed.
SERIES_FEEDS = {
    feed.table: feed for feed in (ACCOUNTS, FX, POLICY_RATE, COUNTRY, WAGE, OCEAN)
}
COMMODITY_QUOTES = "commodity_quotes"


def source_table(inputs: Inputs, name: str) -> DataFrame:
    """Return an input table or, for a feed's table, the rows that loading its responses would store."""
    if name in SERIES_FEEDS:
        feed = SERIES_FEEDS[name]
        return first_version(
            get_accepted_rows(decode_feed(inputs, feed.name)), feed.key, INGESTION_ORDER
        )
    if name == COMMODITY_QUOTES:
        return get_accepted_rows(
            markets.select_current_series(
                materialize(decode_feed(inputs, "commodity"), "commodity")
            )
        )
    return inputs.table(name)
