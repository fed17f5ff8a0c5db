"""Build the catalog of forecastable items and run batch searches against it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.codes import BROAD, NATIONAL
from priceflow.functions.columns import ColumnOrName, first_matching_key
from priceflow.functions.text import fold_text, trim_whitespace
from priceflow.operators.ranking import substring_join, top_n_per_group
from priceflow.operators.versions import get_latest_records
from priceflow.runtime import materialize

# Foods priced in both shops and restaurants share a name, so a suffix per subgroup disambiguates them.
NAME_SUFFIXES = {"11": " (at home)", "12": " (eating out)"}

MATCHES_PER_REQUEST = 10
MIN_SEARCH_LENGTH = 2


def build_item_catalog(named_inflation: DataFrame, basket: DataFrame) -> DataFrame:
    """Return the current items that are still being priced, with their group and latest national inflation."""
    broad_index = named_inflation.filter(
        F.col("index_name") == BROAD
    ).withColumnRenamed("category_code", "item_code")
    priced_items = broad_index.filter(
        "category_level = 'leaf' and change_pct is not null"
    )
    active_items = priced_items.filter(
        F.col("ref_month") == priced_items.select(F.max("ref_month")).scalar()
    )
    latest_national = broad_index.filter(F.col("region_id") == NATIONAL).filter(
        F.col("ref_month") == broad_index.select(F.max("ref_month")).scalar()
    )

    open_versions = basket.filter(
        (F.col("index_name") == BROAD) & F.col("valid_to").isNull()
    )
    current_versions = get_latest_records(
        open_versions, ["category_code"], ["valid_from", "version_id"]
    )
    items = current_versions.filter("category_level = 'leaf'").selectExpr(
        "category_code as item_code",
        "category_name as item_name",
        "left(category_code, 1) as group_code",
    )
    groups = current_versions.filter("category_level = 'group'").selectExpr(
        "category_code as group_code", "category_name as group_name"
    )

    suffix = first_matching_key(
        {
            text: F.col("item_code").startswith(code)
            for code, text in NAME_SUFFIXES.items()
        }
    )
    is_duplicate_name = F.count("*").over(Window.partitionBy("item_name")) > 1
    return (
        items.join(active_items, "item_code", "left_semi")
        .join(groups, "group_code")
        .join(
            latest_national.select("item_code", "change_pct", "rate_12m_pct"),
            "item_code",
            "left",
        )
        .withColumn(
            "display_name",
            F.concat_ws("", "item_name", F.when(is_duplicate_name, suffix)),
        )
        .select(
            "item_code",
            "item_name",
            "display_name",
            "group_code",
            "group_name",
            "change_pct",
            "rate_12m_pct",
        )
    )


def search_catalog(
    catalog: DataFrame, requests: DataFrame, limit: int = MATCHES_PER_REQUEST
) -> DataFrame:
    """Return items whose name contains each request's search text (case-insensitive), shortest names first."""
    terms = _distinct_search_texts(requests).withColumn(
        "term", F.lower(trim_whitespace("search_text"))
    )
    matches = substring_join(
        terms, "term", catalog.withColumn("name", F.lower("item_name")), "name"
    )
    results = _join_top_matches(
        requests, matches, [F.length("item_name"), "item_name", "item_code"], limit
    )
    return results.select(
        "request_id", "position", "item_code", "item_name", "group_name"
    )


def suggest_items(
    catalog: DataFrame, requests: DataFrame, limit: int = MATCHES_PER_REQUEST
) -> DataFrame:
    """Return autocomplete suggestions for each request, ignoring case and accents, ranked by match position."""
    terms = materialize(
        _distinct_search_texts(requests).withColumn(
            "term", fold_text(trim_whitespace("search_text"))
        ),
        "terms",
    )
    names = materialize(
        catalog.withColumn("name", fold_text("display_name")), "folded-names"
    )
    matches = substring_join(
        terms.filter(F.length("term") >= MIN_SEARCH_LENGTH), "term", names, "name"
    )
    results = _join_top_matches(
        requests,
        matches,
        ["match_at", F.length("display_name"), "item_name", "item_code"],
        limit,
    )
    return results.select(
        "request_id", "position", "item_code", "display_name", "match_at"
    )


def _distinct_search_texts(requests: DataFrame) -> DataFrame:
    """Deduplicate non-null search texts so each is searched only once."""
    return requests.select("search_text").dropna().distinct()


def _join_top_matches(
    requests: DataFrame, matches: DataFrame, order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    top_matches = materialize(
        top_n_per_group(matches.drop("term", "name"), ["search_text"], order, limit),
        "matches",
    )
    return (
        requests.select("request_id", "search_text")
        .distinct()
        .join(top_matches, "search_text")
    )
