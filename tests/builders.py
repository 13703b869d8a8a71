"""Small raw tables built inside the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

POS_SCHEMA = (
    "id_item bigint, order_id bigint, item_id string, title string, quantity string, price string, cost string, "
    "total_amount string, created_order string, place_id string, status_order string, type string, channel string, "
    "payment_method string, source string, exported_at timestamp_ntz"
)
FIELDS = [f.split()[0] for f in POS_SCHEMA.split(", ")]


def pos_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw order lines; unspecified fields get plausible defaults."""
    out = []
    for i, r in enumerate(rows):
        base = {
            "id_item": 1000 + i,
            "order_id": 1,
            "item_id": "100",
            "title": "Item",
            "quantity": "1",
            "price": "10.00",
            "cost": "0.00",
            "total_amount": "10.00",
            "created_order": "01/01/2024 12:00",
            "place_id": "1",
            "status_order": "Closed",
            "type": "Takeaway",
            "channel": "App",
            "payment_method": "card",
            "source": "pos",
            "exported_at": dt.datetime(2024, 1, 1, 12, 30),
        }
        base.update(r)
        out.append(tuple(base[f] for f in FIELDS))
    return spark.createDataFrame(out, POS_SCHEMA)


def catalog(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "item_id string, item_name string, order_count bigint")


def demand(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Daily demand rows (date text, item_id, quantity)."""
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), int(i), int(q)) for d, i, q in rows], "date date, item_id bigint, quantity bigint"
    )


def day_first(d: str, hour: int = 12) -> str:
    y, m, day = d.split("-")
    return f"{day}/{m}/{y} {hour:02d}:00"
