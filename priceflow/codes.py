"""Data provider codes for sources, variables and well-known series."""

from datetime import date

BROAD = "broad"
LOW_INCOME = "low_income"

NATIONAL = 1
HEADLINE = "7169"
FOOD = "1"
CATEGORY_LEVELS = ("headline", "group", "subgroup", "item", "leaf")

LONG_SERIES_SOURCE = 1737
LOW_INCOME_SOURCE = 7063

# Variable codes published by each price-index source.
SOURCE_VARIABLES = {
    1419: (63, 66, 69, 2265),
    1737: (63, 69, 2263, 2264, 2265, 2266),
    2938: (63, 66, 69),
    7060: (63, 66, 69, 2265),
    7063: (44, 45, 68, 2292),
}

# Variable codes for each measure, as (broad index, low-income index).
MEASURE_VARIABLES = {
    "change_pct": (63, 44),
    "ytd_pct": (69, 68),
    "published_12m_pct": (2265, 2292),
    "weight_pct": (66, 45),
    "index_level": (2266,),
}

# Basket vintages of the broad index as (source, first month, last month); the latest is open-ended.
BASKET_VINTAGES = (
    (2938, date(2006, 7, 1), date(2011, 12, 1)),
    (1419, date(2012, 1, 1), date(2019, 12, 1)),
    (7060, date(2020, 1, 1), None),
)
FIRST_BASKET_MONTH = BASKET_VINTAGES[0][1]

# Placeholders the statistics office uses for missing values.
MISSING_MARKERS = ("...", "..", "-", "X")

TOTAL_GDP_SECTOR = "90707"
HOME_MARKET = "HOME"
MAIN_OCEAN_ZONE = "MAIN"
