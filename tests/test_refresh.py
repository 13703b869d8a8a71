"""Marts that take in new exports equal marts rebuilt from all of them."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from demandkit.sources import marts, refresh
from demandkit.sources.versions import current_version
from tests.builders import catalog, day_first, pos_lines


def _rows(df) -> list[str]:
    return sorted(json.dumps(r.asDict(recursive=True), default=str, sort_keys=True) for r in df.collect())


def _datasets(spark, folder: str) -> dict[str, list[str]]:
    """All eight datasets; lists inside the reports are compared without regard to order."""
    out = {}
    for name in marts.DATASETS:
        paths = marts.published_paths(spark, folder, name)
        if name not in marts.DOCUMENTS:
            out[name] = _rows(spark.read.parquet(*paths))
            continue
        report = spark.read.json(paths).first().asDict(recursive=True)
        out[name] = {k: sorted(json.dumps(x, sort_keys=True) for x in v) if isinstance(v, list) else v for k, v in report.items()}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_marts_equal_a_rebuild(spark, data_root, tmp_path, scale):
    lines = spark.read.parquet(str(data_root / scale / "pos_lines.parquet"))
    items = spark.read.parquet(str(data_root / scale / "item_catalog.parquet"))
    cuts = [dt.datetime(2000, 1, 1), dt.datetime(2023, 6, 30), dt.datetime(2023, 12, 31), dt.datetime(2100, 1, 1)]
    exports, target = [], str(tmp_path / "refreshed")
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        exports.append(str(tmp_path / f"export-{i}"))
        lines.filter((F.col("exported_at") > F.lit(start)) & (F.col("exported_at") <= F.lit(end))).write.parquet(exports[-1])
        months = refresh.refresh_marts(spark, exports, items, target)
    marts.publish_marts(lines, items, str(tmp_path / "rebuilt"))
    assert _datasets(spark, target) == _datasets(spark, str(tmp_path / "rebuilt"))

    clean = refresh.read_lines(spark, target)
    assert months.agg(F.sum("line_count")).first()[0] == clean.count()
    assert {r.rebuilt for r in months.collect()} == {True, False}
    before = current_version(spark, target)
    assert not refresh.refresh_marts(spark, exports, items, target).filter("rebuilt").count()
    assert current_version(spark, target) == before


def test_only_touched_months_are_rebuilt_and_opened(spark, tmp_path):
    items = catalog(spark, [("1", "one", 3)])
    target = str(tmp_path / "marts")
    first = [{"order_id": o, "item_id": "1", "created_order": day_first(d), "quantity": "2"} for o, d in enumerate(["2023-01-05", "2023-01-31", "2023-02-01"])]
    pos_lines(spark, first).write.parquet(str(tmp_path / "a"))
    refresh.refresh_marts(spark, [str(tmp_path / "a")], items, target)
    late = [{"order_id": 2, "item_id": "1", "created_order": day_first("2023-02-01")}, {"order_id": 9, "item_id": "1", "created_order": day_first("2023-03-07")}]
    pos_lines(spark, late).write.parquet(str(tmp_path / "b"))
    months = refresh.refresh_marts(spark, [str(tmp_path / "a"), str(tmp_path / "b")], items, target)
    assert sorted(map(tuple, months.collect())) == [
        (dt.date(2023, 1, 1), 2, 4, 2, False),
        (dt.date(2023, 2, 1), 2, 3, 1, True),
        (dt.date(2023, 3, 1), 1, 1, 1, True),
    ]
    february = refresh.read_lines(spark, target, "2023-02-01", "2023-02-28")
    assert february.count() == 2 and all("month=2023-02" in f for f in february.inputFiles())
    assert refresh.read_lines(spark, target, end="2023-01-30").count() == 1


def test_exports_without_clean_lines(spark, tmp_path):
    pos_lines(spark, [{"status_order": "Pending"}]).write.parquet(str(tmp_path / "a"))
    items, target = catalog(spark, [("1", "one", 3)]), str(tmp_path / "marts")
    assert refresh.refresh_marts(spark, [str(tmp_path / "a")], items, target).count() == 0
    demand, _, baskets = marts.read_marts(spark, target, pos_lines(spark, [{}]), items)
    assert demand.count() == baskets.count() == refresh.read_lines(spark, target).count() == 0
