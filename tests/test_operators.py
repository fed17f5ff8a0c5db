from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from priceflow.functions.columns import alias_columns
from priceflow.operators import grids, joins, ranking, sequences, skew, versions
from priceflow.operators.history import scd2_merge_snapshots
from priceflow.operators.matching import union_sources
from priceflow.operators.resample import missing_day_stats
from priceflow.operators.windows import MonthlySeries
from tests.building import utc_timestamp, month
from tests.comparing import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    collect_records,
)


def events(seed, count=200):
    """Generate random events over 25 hours for a hot key, a low-volume key and the null key."""
    rng = Random(seed)
    minutes = rng.sample(range(1500), count)
    return [
        {
            "key": rng.choice((1, 1, 1, 1, 2, None)),
            "at": utc_timestamp("2026-01-01") + timedelta(minutes=minute),
            "value": value,
        }
        for minute, value in zip(
            minutes, rng.choices((None, 1, 2), (12, 1, 1), k=count)
        )
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_ordered_scan_matches_brute_force_with_and_without_slicing(frame, sliced):
    rows = events(1)
    result_df = sequences.Ordering(["key"], ["at"], sliced).scan(
        frame("key int, at timestamp, value int", rows),
        previous={"before": F.col("value")},
        following={"next_at": F.col("at")},
        totals={"total": F.col("value")},
    )

    def build_expected_row(row):
        key_rows = sorted(
            (other for other in rows if other["key"] == row["key"]),
            key=lambda other: other["at"],
        )
        prior_values = [
            other["value"]
            for other in key_rows
            if other["at"] < row["at"] and other["value"]
        ]
        next_at = min(
            (other["at"] for other in key_rows if other["at"] > row["at"]), default=None
        )
        return row | {
            "before": prior_values[-1] if prior_values else None,
            "next_at": next_at,
            "total": sum(prior_values),
        }

    assert_same_rows(result_df, map(build_expected_row, rows))


@pytest.fixture(scope="module")
def skewed(frame):
    low_volume_rows = [
        row | {"key": key} for key in range(10, 40) for row in events(key, 20)
    ]
    return frame("key int, at timestamp, value int", events(2) + low_volume_rows)


def test_slicing_targets_only_hot_keys_and_preserves_rows(skewed):
    assert collect_column(skew.find_hot_keys(skewed, ["key"], limit=80), "key") == [1]
    for transform in (sequences.forward_fill, sequences.keep_changes):
        args = skewed, ["key"], ["at"], ["value"]
        assert_same_rows(transform(*args, hot_key_rows=80), transform(*args))


def test_colocate_skips_shuffle_when_hot_key_exists(skewed):
    assert "Exchange" in get_physical_plan(skew.colocate(skewed, ["key"]))
    assert "Exchange" not in get_physical_plan(skew.colocate(skewed, ["key"], limit=80))


def test_detects_hot_key_covering_one_third_of_large_table(spark):
    df = spark.range(3_000_000).selectExpr("if(id < 1000000, -1, id div 1000) as key")
    assert collect_column(skew.find_hot_keys(df, ["key"]), "key") == [-1]


def test_keep_changes_removes_only_consecutive_duplicates(frame):
    rows = [
        (1, date(2026, 1, day), value)
        for day, value in enumerate(["A", "A", "B", None, None, "A"], 1)
    ]
    changes_df = sequences.keep_changes(
        frame("key int, day date, value string", rows), ["key"], ["day"], ["value"]
    )
    assert collect_column(changes_df.orderBy("day"), "value") == ["A", "B", None, "A"]


@pytest.mark.parametrize(
    ("strict", "sliced"), [(False, False), (True, False), (True, True)]
)
def test_asof_join_takes_all_columns_from_latest_match(frame, strict, sliced):
    left, right = events(4, 60) * 2, events(4, 30)
    result_df = joins.asof_join(
        frame("key int, at timestamp", left),
        frame(
            "key int, since timestamp, value int",
            [tuple(row.values()) for row in right],
        ),
        ["key"],
        "at",
        "since",
        strict,
        sliced,
    )

    def build_expected_row(row):
        key_rows = [
            other
            for other in right
            if row["key"] is not None and other["key"] == row["key"]
        ]
        candidates = [
            other
            for other in key_rows
            if other["at"] < row["at"] or (other["at"] == row["at"] and not strict)
        ]
        match = max(candidates, key=lambda other: other["at"], default={})
        return {
            "key": row["key"],
            "at": row["at"],
            "since": match.get("at"),
            "value": match.get("value"),
        }

    assert_same_rows(result_df, map(build_expected_row, left))


def test_interval_join_is_half_open_and_does_not_duplicate_facts(frame):
    intervals_df = frame(
        "key int, valid_from int, valid_to int, name string",
        [(1, 2, 5, "a"), (1, 4, 6, "b"), (1, 7, None, "c")],
    )
    facts_df = frame("key int, at int", [(1, event_time) for event_time in range(1, 9)])
    result_df = joins.interval_join(facts_df, intervals_df, ["key"], "at").orderBy("at")
    assert collect_column(result_df, "name") == [
        None,
        "a",
        "a",
        "b",
        "b",
        None,
        "c",
        "c",
    ]


def test_fallback_join_also_falls_back_on_null_value(frame):
    lookup_df = frame(
        "item string, region int, rate double",
        [("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, None), ("b", 2, 5.0)],
    )
    facts_df = frame(
        "id int, item string, region int",
        [(1, "a", 2), (2, "a", 3), (3, "a", None), (4, "b", 3)],
    )
    result_df = joins.fallback_join(
        facts_df, lookup_df, ["item"], "region", 1, "used"
    ).orderBy("id")
    assert [(row["rate"], row["used"]) for row in collect_records(result_df)] == [
        (2.0, 2),
        (1.0, 1),
        (1.0, 1),
        (None, None),
    ]


def test_latest_record_is_kept_intact_and_versions_are_numbered(frame):
    df = frame(
        "key int, seen int, value string",
        [(1, 1, "a"), (1, 2, None), (1, None, "c"), (None, 1, "d")],
    )
    assert_same_rows(
        versions.get_latest_records(df, ["key"], ["seen"], count_as="n"),
        [
            {"key": 1, "seen": 2, "value": None, "n": 3},
            {"key": None, "seen": 1, "value": "d", "n": 1},
        ],
    )
    numbered_df = versions.number_versions(
        df.where("key = 1"), ["key"], ["seen"]
    ).orderBy("version_no")
    assert [
        (row["value"], row["is_current"]) for row in collect_records(numbered_df)
    ] == [("c", False), ("a", False), (None, True)]


def test_fills_missing_months_within_bounds(frame):
    df = frame(
        "key int, ref_month date, value int, days int, label string",
        [
            (1, month("2026-02"), 5, 3, "a"),
            (1, month("2026-04"), 6, 4, "b"),
            (1, month("2026-09"), 7, 5, "c"),
        ],
    )
    bounds = {"since": F.lit(month("2026-01")), "until": F.lit(month("2026-05"))}
    filled_df = grids.fill_missing_months(
        df, ["key"], **bounds, counts=["days"], carried=["label"]
    ).orderBy("ref_month")
    expected = [
        (None, 0, "a"),
        (5, 3, "a"),
        (None, 0, "a"),
        (6, 4, "b"),
        (None, 0, "b"),
    ]
    assert [
        (row["value"], row["days"], row["label"]) for row in collect_records(filled_df)
    ] == expected
    assert grids.fill_missing_months(df, ["key"]).count() == 8


def test_window_frames_use_calendar_months_instead_of_row_offsets(frame):
    pct_changes = {"2026-01": 1.0, "2026-02": 2.0, "2026-04": -100.0, "2026-05": 4.0}
    df = frame(
        "key int, ref_month date, y double",
        [(1, month(period), y) for period, y in pct_changes.items()],
    )
    series = MonthlySeries("key")
    metrics = {
        "lag": series.calendar_lag("y", 1),
        "moving": series.moving_average("y", 2),
        "rolling": series.rolling_mean("y", 2),
        "compound": series.rolling_compound("y", 2),
        "level": series.chain_index("y"),
    }
    actual = (
        df.select("ref_month", *alias_columns(metrics))
        .orderBy("ref_month")
        .toArrow()
        .to_pydict()
    )
    assert actual["lag"] == [None, 1.0, None, -100.0]
    assert actual["moving"] == [1.0, 1.5, -100.0, -48.0]
    assert actual["rolling"] == [None, 1.5, None, -48.0]
    assert actual["compound"] == pytest.approx([None, 3.02, None, -100.0])
    assert actual["level"] == pytest.approx([101.0, 103.02, None, None])


def test_missing_day_stats_considers_only_expected_days(frame):
    df = frame(
        "id int, present bigint, due int",
        [(1, 0b1100010, 7), (2, None, 31), (3, 2**31 - 1, 31), (4, 0b1011, 2)],
    )
    result_df = df.orderBy("id").select(
        F.array(*missing_day_stats("present", F.col("due"))).alias("gaps")
    )
    assert collect_column(result_df, "gaps") == [[4, 3], [31, 31], [0, 0], [0, 0]]


def test_incremental_scd2_merge_matches_full_merge(frame):
    schema = "code string, name string, seen date, first_month date, last_month date"
    snapshots = [
        ("Rice", "2026-03"),
        ("Rice", "2026-04"),
        ("White rice", "2026-05"),
        ("Rice", "2026-05"),
        (None, "2026-01"),
    ]
    rows = [
        ("1", name, date(2026, 6, day), month("2020-01"), month(last_month))
        for day, (name, last_month) in enumerate(snapshots, 1)
    ]
    full_df = scd2_merge_snapshots(
        None, frame(schema, rows), ["code"], ["name"], ["seen"]
    )
    expected_starts = [
        month(period) for period in ("2020-01", "2026-05", "2026-06", "2026-07")
    ]
    assert (
        collect_column(full_df.orderBy("valid_from"), "valid_from") == expected_starts
    )
    initial_df = scd2_merge_snapshots(
        None, frame(schema, rows[:3]), ["code"], ["name"], ["seen"]
    )
    assert_same_rows(
        scd2_merge_snapshots(
            initial_df, frame(schema, rows[3:]), ["code"], ["name"], ["seen"]
        ),
        full_df,
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(200_000).select("id", F.xxhash64("id").alias("score"))
    numbered_pdf = (
        ranking.add_global_row_number(df, [F.desc("score")])
        .toPandas()
        .sort_values("score", ascending=False)
    )
    assert numbered_pdf["position"].tolist() == list(range(1, 200_001))
    assert ranking.add_global_row_number(df.limit(0), ["id"]).isEmpty()


def test_substring_join_matches_brute_force(frame):
    rng = Random(6)
    names = list({"".join(rng.choices("ab", k=rng.randint(0, 14))) for _ in range(40)})
    terms = list({"".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(80)})
    result_df = ranking.substring_join(
        frame("term string", zip(terms)),
        "term",
        frame("name string", zip(names)),
        "name",
    )
    pairs = [
        {"term": term, "name": name, "match_at": name.find(term) + 1}
        for term in terms
        for name in names
    ]
    assert_same_rows(result_df, [pair for pair in pairs if pair["match_at"]])


def test_union_skips_missing_sources_and_requires_at_least_one(frame):
    union_df = union_sources(
        {"BR": frame("year int", [(2025,)]), "AR": None}, "country"
    )
    assert collect_records(union_df) == [{"country": "BR", "year": 2025}]
    with pytest.raises(ValueError, match="no table"):
        union_sources({"AR": None}, "country")


def test_rows_with_same_timestamp_are_split_across_slices(spark):
    burst_df = spark.range(4000).select(
        F.lit(1).alias("key"), F.lit(utc_timestamp("2026-01-01")).alias("at"), "id"
    )
    result_df = sequences.Ordering(["key"], ["at", "id"], sliced=True).scan(
        burst_df, totals={"earlier": F.lit(1)}
    )
    assert collect_column(result_df.orderBy("id"), "earlier") == list(range(4000))
    assert (
        max(
            collect_column(
                spark.read.parquet(*result_df.inputFiles()).groupBy("_slice").count(),
                "count",
            )
        )
        < 1000
    )
