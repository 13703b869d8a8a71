"""Cleaning rules on hand-made raw lines, including malformed values."""

from __future__ import annotations

import datetime as dt

from demandkit.functions.parsing import epoch_seconds_to_timestamp, parse_order_time, truncated_quantity, whole_number
from demandkit.operators.cleaning import clean_order_lines, filter_date_range, order_baskets, quarantine_order_lines
from demandkit.sources.tables import type_item_catalog
from tests.builders import catalog, pos_lines


def _times(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(parse_order_time("t")).collect()]


def test_order_time_formats(spark):
    got = _times(
        spark,
        [
            "12/02/2021 14:17",
            "1/2/2021 4:17",
            "1609459200",
            "  13/02/2021 16:00 ",
            "2023-08-21T12:31:01.000000",
            "2023-08-21 12:31",
            "31/02/2022 14:17",
            "29/02/2023 12:00",
            "13/13/2022 10:00",
            "n/a",
            "",
            None,
            "\t12/02/2021 14:17\n",
        ],
    )
    assert got == [
        dt.datetime(2021, 2, 12, 14, 17),
        dt.datetime(2021, 2, 1, 4, 17),
        dt.datetime(2021, 1, 1, 0, 0),
        dt.datetime(2021, 2, 13, 16, 0),
        dt.datetime(2023, 8, 21, 12, 31, 1),
        dt.datetime(2023, 8, 21, 12, 31),
        None,
        None,
        None,
        None,
        None,
        None,
        dt.datetime(2021, 2, 12, 14, 17),
    ]


def test_epoch_column_nulls_everything_else(spark):
    df = spark.createDataFrame([("1609459200",), ("12/02/2021 14:17",), ("abc",), ("99999999999999",), (None,)], "t string")
    got = [r[0] for r in df.select(epoch_seconds_to_timestamp("t")).collect()]
    assert got == [dt.datetime(2021, 1, 1), None, None, None, None]


def test_clean_rules_and_quarantine_partition_the_input(spark):
    raw = pos_lines(
        spark,
        [
            {"status_order": " CLOSED ", "quantity": "2.9"},
            {"status_order": "closed\t", "quantity": "x"},
            {"status_order": "Pending"},
            {"status_order": None},
            {"item_id": "7.0", "quantity": "-1"},
            {"item_id": "abc"},
            {"created_order": "31/02/2021 14:17"},
            {"created_order": "1/2/2021 4:17", "place_id": "NA", "price": "NaN"},
            # a made-up free-text title with quotes and a line break
            {"title": 'Custom "cake"\nno nuts', "place_id": "12.0", "total_amount": None},
        ],
    )
    clean = clean_order_lines(raw).orderBy("id_item").collect()
    rejected = {r["id_item"]: r["reason"] for r in quarantine_order_lines(raw).collect()}
    assert [r["quantity"] for r in clean] == [2, 0, -1, 1, 1]
    assert [r["item_id"] for r in clean] == [100, 100, 7, 100, 100]
    assert clean[3]["order_date"] == dt.datetime(2021, 2, 1, 4, 17)
    assert clean[3]["place_id"] is None and clean[3]["price"] is None
    assert clean[4]["title"] == 'Custom "cake"\nno nuts' and clean[4]["place_id"] == 12
    assert rejected == {1002: "not_closed", 1003: "not_closed", 1005: "bad_item_id", 1006: "unparseable_date"}
    assert len(clean) + len(rejected) == raw.count()


def test_repeated_rows_are_kept(spark):
    raw = pos_lines(spark, [{"id_item": 1}, {"id_item": 1}])
    assert clean_order_lines(raw).count() == 2
    assert order_baskets(clean_order_lines(raw)).count() == 1


def test_date_range_is_inclusive(spark):
    raw = pos_lines(
        spark,
        [
            {"created_order": "31/12/2021 23:59"},
            {"created_order": "01/01/2022 00:00"},
            {"created_order": "31/03/2022 23:59"},
            {"created_order": "01/04/2022 00:00"},
        ],
    )
    kept = filter_date_range(clean_order_lines(raw), "2022-01-01", "2022-03-31").count()
    assert kept == 2
    assert filter_date_range(clean_order_lines(raw), "2022-04-01", "2022-03-31").count() == 0


def test_catalog_ids(spark):
    cat = catalog(spark, [("449644", "A", 1), ("7.0", "B", None), ("NaN", "C", 3), ("n/a", None, 4), ("10O234", "D", 5), (" 12 ", "E", 6)])
    got = [r["item_id"] for r in type_item_catalog(cat).collect()]
    assert got == [449644, 7, None, None, None, 12]


def test_clean_plan_prunes_columns(spark, sf0001, capsys):
    from demandkit.plans import common
    from demandkit.operators.demand import daily_demand

    df = daily_demand(common.clean_lines(spark, sf0001))
    df.explain("formatted")
    plan = capsys.readouterr().out
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "title" not in read_schema and "created_order" in read_schema
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_parsing_ignores_the_session_time_zone(spark):
    values = ["1609459200", "28/03/2021 02:30", "2021-03-14T02:30:00", "12/02/2021 14:17"]
    before = _times(spark, values)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = _times(spark, values)
        spark.conf.set("spark.sql.session.timeZone", "Europe/Copenhagen")
        dst = _times(spark, values)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == shifted == dst
    assert before[1] == dt.datetime(2021, 3, 28, 2, 30)


def test_numbers_keep_all_their_digits(spark):
    from demandkit.functions.parsing import numeric_text, truncated_quantity, whole_number

    df = spark.createDataFrame([("1e30",), ("0.123456789012",), ("0.99999999999",), ("1234.00000000001",), ("1234.0",), ("-1.5",), ("NaN",)], "t string")
    got = df.select(numeric_text("t").alias("n"), truncated_quantity("t").alias("q"), whole_number("t").alias("w")).collect()
    assert [r.n for r in got] == [1e30, 0.123456789012, 0.99999999999, 1234.00000000001, 1234.0, -1.5, None]
    assert [r.q for r in got][1:] == [0, 0, 1234, 1234, -1, 0]
    assert [r.w for r in got][1:] == [None, None, None, 1234, None, None]


def test_scientific_notation_is_not_rounded(spark):
    cases = {
        "1.00000000001e0": (None, 1), "1e-11": (None, 0), "9.99999999999e-1": (None, 0), "12.340e2": (1234, 1234), "-1.5E1": (-15, -15),
        "0e0": (0, 0), "1e30": (None, 0), "1e-40": (None, 0), "0.000000000000000000000001e24": (1, 1), "9223372036854775807e0": (2**63 - 1, 2**63 - 1),
        "-129e-1": (None, -12), "1e": (None, 0), "e5": (None, 0),
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: (r.w, r.q) for r in df.select("t", whole_number("t").alias("w"), truncated_quantity("t").alias("q")).collect()} == cases
