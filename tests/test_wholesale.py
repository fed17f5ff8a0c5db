"""Test price list imports against a sequential reference implementation. The invalid files are synthetic."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from priceflow.loads import price_replay, queries, wholesale
from priceflow.runtime import materialize
from priceflow.sources.files import read_price_list_folder
from priceflow.sources.price_lists import (
    get_accepted_prices,
    read_price_lists,
    rejected_files,
)
from tests import brute_force
from tests.building import utc_timestamp, make_category, read_table
from tests.comparing import assert_same_rows, collect_column, collect_records

HEADER = "produto;unidade;preco;codigo_subitem;vigente_desde"


def make_price_list_file(file_id, *lines, supplier="Depot", region=1):
    text = "\n".join([HEADER, *lines])
    received_at = utc_timestamp("2026-01-01") + timedelta(days=file_id // 2)
    metadata = {"supplier_name": supplier, "region_id": region, "is_demo": False}
    return {
        "file_id": file_id,
        "received_at": received_at,
        "file_text": text,
        **metadata,
    }


def make_csv_line(product, price, day=1, pack="kg", item="1"):
    return f"{product};{pack};{price};{item};2026-03-{day:02d}"


def test_validation_errors_report_reason_and_line_number(frame):
    valid_line = make_csv_line("Rice", "1,50")
    cases = [
        ("produto;preco\nRice;1", 1, "missing_column"),
        ("", None, "missing_column"),
        (f"{HEADER}\r\n\r\n", None, "no_lines"),
        (f"{HEADER}\n{valid_line}\n{valid_line};surplus", 2, "extra_field"),
        (f"{HEADER}\n{valid_line}\n\n ;kg;1;1;2026-03-01", 2, "blank_value"),
        (f"{HEADER}\nRice;kg", 1, "blank_value"),
        (f"{HEADER}\n{make_csv_line('Rice', '0,00')}", 1, "bad_price"),
        (f"{HEADER}\n{make_csv_line('Rice', '1.250')}", 1, "bad_price"),
        (f"{HEADER}\n{make_csv_line('Rice', 1, day=32)}", 1, "bad_date"),
        (
            f"{HEADER}\n{valid_line}\n{valid_line}\n{make_csv_line('Rice', 2)}",
            3,
            "conflicting_lines",
        ),
    ]
    lines_df = read_price_lists(
        frame(
            "file_id bigint, file_text string",
            [(n, case[0]) for n, case in enumerate(cases)],
        )
    )
    expected = [
        {"file_id": n, "line_no": line_no, "reason": reason}
        for n, (_, line_no, reason) in enumerate(cases)
    ]
    assert_same_rows(rejected_files(lines_df), expected)
    assert get_accepted_prices(lines_df).isEmpty()


def test_parses_quoted_fields_with_delimiters_quotes_and_newlines(spark, tmp_path):
    long_name = 'x"' * 20_000
    text = (
        '\ufeff PRECO ,"produto",unidade,codigo_subitem,vigente_desde\r\n'
        '"R$ 1.234,5","Rice, ""gold""\r\nextra", kg ,1,01/03/2026,,\r\n'
        '1234.50,"Rice, ""gold""\r\nextra",kg,1,2026-03-01\r\n'
        f'2,"{long_name.replace('"', '""')}",5" tin,1,2026-03-01'
    )
    (tmp_path / "list.CSV").write_bytes(text.encode())
    accepted_df = get_accepted_prices(
        read_price_lists(read_price_list_folder(spark, tmp_path, "Depot", 1))
    ).orderBy("line_no")
    assert [
        (row["line_no"], row["product_name"], row["pack"], row["price_cents"])
        for row in collect_records(accepted_df)
    ] == [
        (1, 'Rice, "gold"\r\nextra', "kg", 123450),
        (3, long_name, '5" tin', 200),
    ]


def test_rejected_file_does_not_affect_later_files(store, deliver):
    files = [
        make_price_list_file(0, make_csv_line("Salt", 1, item="404"), region=9),
        make_price_list_file(
            1, make_csv_line("Rice", 1), make_csv_line("Rice", 1, day=5)
        ),
        make_price_list_file(2, make_csv_line("Beans", 1), make_csv_line("Rice", 2)),
        make_price_list_file(3, make_csv_line("Beans", 2), make_csv_line("Oil", 1)),
        make_price_list_file(
            4, make_csv_line("Oil", 1, pack="tin"), make_csv_line("Salt", 1)
        ),
        make_price_list_file(
            5, make_csv_line("Salt", 2), make_csv_line("Rice", 3, day=3)
        ),
        make_price_list_file(6, make_csv_line("Sugar", 1), region=9),
    ]
    deliver(basket_categories=[make_category(1, "1", "Food")], price_list_files=files)
    import_log = collect_records(
        wholesale.import_price_lists(store)["imports"].orderBy("file_id")
    )
    assert [
        (row["reason"], row["new_products"], row["new_prices"]) for row in import_log
    ] == [
        ("unknown_item", 0, 0),
        (None, 1, 1),
        ("conflicting_price", 0, 0),
        (None, 2, 2),
        ("changed_product", 0, 0),
        (None, 1, 2),
        ("changed_supplier", 0, 0),
    ]


def test_incremental_import_of_random_files_matches_sequential_reference(
    store, deliver
):
    rng = Random(7)

    def make_random_line():
        pack = rng.choices(("kg", "tin"), (25, 1))[0]
        return make_csv_line(
            rng.choice("ABCDE"), rng.randint(1, 2), rng.randint(1, 12), pack
        )

    files = [
        make_price_list_file(
            file_id,
            *[make_random_line() for _ in range(3)],
            supplier=rng.choice("XXXYZ"),
            region=rng.choice((1, 1, 1, 2)),
        )
        for file_id in range(90)
    ]
    deliver(basket_categories=[make_category(1, "1", "Food")])
    for batch in (files[:40], files[40:]):
        deliver(price_list_files=batch)
        tables = wholesale.import_price_lists(store)
    assert_same_rows(
        wholesale.price_history(tables),
        brute_force.build_wholesale_history(files, {"1"}),
    )
    assert sorted(collect_column(tables["imports"], "file_id")) == list(range(90))


def test_only_irregular_products_are_replayed(store, deliver, monkeypatch):
    replayed_products = set()

    def spy_replay_prices(df, previous_df):
        replayed_products.update(
            collect_column(df.select("product_name"), "product_name")
        )
        return price_replay.replay_prices(df, previous_df)

    monkeypatch.setattr(wholesale, "replay_prices", spy_replay_prices)
    files = [
        make_price_list_file(
            0,
            make_csv_line("Rice", 1),
            make_csv_line("Beans", 1, day=5),
            make_csv_line("Oil", 1),
            make_csv_line("Salt", 1),
        ),
        make_price_list_file(
            1,
            make_csv_line("Rice", 2, day=2),
            make_csv_line("Sugar", 1),
            make_csv_line("Oil", 2),
        ),
        make_price_list_file(
            2,
            make_csv_line("Rice", 2, day=3),
            make_csv_line("Sugar", 1),
            make_csv_line("Beans", 2, day=3),
        ),
        make_price_list_file(
            3, make_csv_line("Rice", 3, day=4), make_csv_line("Salt", 1, pack="tin")
        ),
        make_price_list_file(
            4, make_csv_line("Rice", 2, day=5), make_csv_line("Rice", 1, day=6)
        ),
    ]
    deliver(basket_categories=[make_category(1, "1", "Food")], price_list_files=files)
    tables = wholesale.import_price_lists(store)
    assert_same_rows(
        wholesale.price_history(tables),
        brute_force.build_wholesale_history(files, {"1"}),
    )
    assert replayed_products == {"Beans", "Oil", "Salt"}


def test_sliced_hot_key_price_changes_match_full_replay(frame):
    rng = Random(5)
    schema = """supplier_name string, product_name string, valid_from date, price_cents bigint, pack string,
        item_code string, file_no int, line_no int, is_left_out boolean"""

    def make_price_row(product, index, day):
        source_fields = (0, 0, False) if index < 20 else (index // 3, index % 3, False)
        return (
            "Depot",
            product,
            date(2026, 1, 1) + timedelta(days=day),
            rng.randint(1, 2),
            "kg",
            "1",
            *source_fields,
        )

    rice = [make_price_row("Rice", index, index) for index in range(300)]
    oil = [make_price_row("Oil", index, index) for index in range(20, 200)]
    beans = [
        make_price_row("Beans", index, index if index < 20 else index - 5)
        for index in range(100)
    ]
    irregular_df = price_replay.find_irregular_products(
        frame(schema, rice + oil + beans), hot_key_rows=10
    )
    assert collect_column(irregular_df, "product_name") == ["Beans"]
    regular_df = materialize(frame(schema, rice + oil), "regular")
    changes_df = price_replay.extract_price_changes(regular_df, hot_key_rows=10)
    assert "_slice" in changes_df._jdf.queryExecution().analyzed().toString()
    replay_input_df = price_replay.assign_date_ranges(regular_df)
    assert_same_rows(
        changes_df,
        price_replay.replay_prices(replay_input_df, replay_input_df.limit(0)).select(
            *price_replay.PRICE_ROW_COLUMNS
        ),
    )


@pytest.fixture
def replays(monkeypatch):
    """Capture the input DataFrame of each `replay_prices` call made during an import."""
    replay_inputs = []

    def spy_replay_prices(df, previous_df):
        replay_inputs.append(df)
        return price_replay.replay_prices(df, previous_df)

    monkeypatch.setattr(wholesale, "replay_prices", spy_replay_prices)
    return replay_inputs


def test_chain_of_forty_conflicts_resolves_in_two_replays(store, deliver, replays):
    """Each file conflicts with the previous one on price or pack, so every second file is rejected."""
    files = [
        make_price_list_file(
            file_id,
            (
                make_csv_line(file_id, 2)
                if file_id % 3
                else make_csv_line(file_id, 1, pack="tin")
            ),
            make_csv_line(file_id + 1, 1),
        )
        for file_id in range(40)
    ]
    deliver(basket_categories=[make_category(1, "1", "Food")], price_list_files=files)
    tables = wholesale.import_price_lists(store)
    assert_same_rows(
        wholesale.price_history(tables),
        brute_force.build_wholesale_history(files, {"1"}),
    )
    assert sorted(
        collect_column(tables["imports"].filter("reason is null"), "file_id")
    ) == list(range(0, 40, 2))
    assert len(replays) == 2


def test_backdated_hot_key_is_replayed_in_multiple_date_ranges(
    store, deliver, replays, monkeypatch
):
    rng = Random(2)

    def make_backdated_lines(file_id):
        days = rng.sample(range(max(0, 10 * file_id - 150), 10 * file_id + 10), 8)
        prices = [day // 40 % 2 + 1 if rng.random() < 0.95 else 3 for day in days]
        return [
            f"Rice;kg;{price};1;{date(2025, 1, 1) + timedelta(days=day)}"
            for day, price in zip(days, prices)
        ]

    files = [
        make_price_list_file(file_id, *make_backdated_lines(file_id))
        for file_id in range(50)
    ]
    deliver(basket_categories=[make_category(1, "1", "Food")])
    monkeypatch.setattr(wholesale, "MAX_FOLDERS", 1)
    for batch in (files[:5], files[5:]):
        deliver(price_list_files=batch)
        tables = wholesale.import_price_lists(store, hot_key_rows=100)
    assert_same_rows(
        wholesale.price_history(tables),
        brute_force.build_wholesale_history(files, {"1"}),
    )
    assert "conflicting_price" in collect_column(tables["imports"], "reason")
    rows_per_range = Counter(collect_column(replays[-1], "range"))
    assert max(rows_per_range.values()) < rows_per_range.total() / 4


@pytest.fixture(scope="module")
def history(data_dir):
    category_codes = {
        row["category_code"] for row in read_table(data_dir, "basket_categories")
    }
    return brute_force.build_wholesale_history(
        read_table(data_dir, "price_list_files"), category_codes
    )


def test_parsing_matches_csv_module(spark, data_dir):
    files = read_table(data_dir, "price_list_files")
    expected = [
        row | {"file_id": file["file_id"]}
        for file in files
        for row in brute_force.parse_price_list(file["file_text"]) or []
    ]
    assert_same_rows(queries.parse_price_lists(spark, data_dir), expected)


def test_import_matches_sequential_reference(spark, data_dir, history):
    assert_same_rows(queries.import_price_lists(spark, data_dir), history)


def test_current_prices_exclude_future_dated_prices(spark, data_dir, history):
    effective_prices = sorted(
        (row for row in history if row["valid_from"] <= date(2026, 11, 15)),
        key=lambda row: row["valid_from"],
    )
    latest_prices = {
        (row["supplier_name"], row["product_name"]): row for row in effective_prices
    }
    expected = [
        {name: row[name] for name in row.keys() - {"region_id", "file_id"}}
        for row in latest_prices.values()
    ]
    assert len(effective_prices) < len(history)
    assert_same_rows(queries.current_wholesale_prices(spark, data_dir), expected)


def test_import_log_reports_new_price_count_for_every_file(spark, data_dir, history):
    new_price_counts = Counter(row["file_id"] for row in history)
    import_log = collect_records(queries.price_list_import_log(spark, data_dir))
    files = read_table(data_dir, "price_list_files")
    assert {row["file_id"]: row["new_prices"] for row in import_log} == {
        file["file_id"]: new_price_counts[file["file_id"]] for file in files
    }
    assert not any(row["reason"] and row["new_prices"] for row in import_log)
