"""Written tables: ingest, shards, marts, streamed cleaning and the updatable demand table."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from demandkit.operators.cleaning import clean_order_lines
from demandkit.operators.demand import daily_demand
from demandkit.plans import storage
from demandkit.sources import exports, marts
from demandkit.streaming import demand_table, streams
from tests.builders import POS_SCHEMA, catalog, pos_lines


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="demandkit-io-")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _sample(spark):
    rows = []
    for i in range(40):
        rows.append(
            {
                "id_item": i,
                "order_id": i // 3,
                "item_id": str(100 + i % 4),
                # made-up titles, one with quotes and a line break
                "title": 'Note "a"\nline two' if i == 5 else f"Item {i % 4}",
                "quantity": str(1 + i % 3),
                "created_order": f"{1 + i % 28:02d}/0{1 + i % 9}/2023 1{i % 10}:15",
                "exported_at": dt.datetime(2023, 1, 1) + dt.timedelta(hours=i),
            }
        )
    return pos_lines(spark, rows)


def test_ingest_by_name_and_missing_columns(spark):
    base = _scratch()
    lines = _sample(spark)
    lines.write.parquet(f"{base}/a")
    lines.drop("source", "channel").write.parquet(f"{base}/b")
    out = exports.ingest_order_lines(spark, [f"{base}/a", f"{base}/b"], f"{base}/out")
    assert out.count() == 80
    assert out.filter(F.col("source").isNull()).count() == 40
    assert out.filter(F.col("title").contains('"a"\nline')).count() == 2
    csv_a = f"{base}/csv_a"
    lines.select("order_id", "title", "quantity", "item_id").write.options(**exports.CSV_OPTIONS).csv(csv_a)
    csv_b = f"{base}/csv_b"
    lines.select("item_id", "created_order", "order_id").write.options(**exports.CSV_OPTIONS).csv(csv_b)
    both = exports.read_order_lines(spark, [csv_a, csv_b], "csv")
    assert both.count() == 80 and both.filter(F.col("title").contains("line two")).count() == 1
    try:
        exports.project_used_columns(spark.createDataFrame([(1,)], "unrelated int"))
        raise AssertionError("expected a failure")
    except ValueError:
        pass


def test_shards_keep_orders_whole(spark):
    lines = _sample(spark)
    base = _scratch()
    counts = exports.shard_order_lines(lines, f"{base}/parts", 4, "csv").collect()
    assert len(counts) == 4 and sum(r.line_count for r in counts) == 40
    assert sum(r.order_count for r in counts) == lines.select("order_id").distinct().count()
    back = spark.read.options(**exports.CSV_READ_OPTIONS).schema(POS_SCHEMA).csv(f"{base}/parts")
    per_order = back.withColumn("f", F.input_file_name()).groupBy("order_id").agg(F.countDistinct("f").alias("files"))
    assert per_order.filter("files > 1").count() == 0
    assert back.filter(F.col("title") == 'Note "a"\nline two').count() == 1


def test_publish_and_read_marts(spark):
    lines = _sample(spark)
    cat = catalog(spark, [("100", "A", 3), ("101", "B", 2)])
    base = _scratch()
    written = {r.dataset: r.row_count for r in marts.publish_marts(lines, cat, f"{base}/marts").collect()}
    assert set(written) == set(marts.DATASETS) and written["summary"] == 1 and written["kpis"] == 1
    expected = _rows(daily_demand(clean_order_lines(lines)))
    demand, _, baskets = marts.read_marts(spark, f"{base}/marts", lines, cat)
    assert _rows(demand) == expected and baskets.count() > 0
    demand2, _, baskets2 = marts.read_marts(spark, f"{base}/empty", lines, cat)
    assert _rows(demand2) == expected and baskets2.count() == 0 and baskets2.columns == ["order_id", "item_id"]
    no_source = marts.publish_marts(lines.drop("source"), cat, f"{base}/marts2").collect()
    doc = spark.read.json(f"{base}/marts2/sales_analytics")
    assert "sources" not in doc.columns and "channels" in doc.columns and len(no_source) == 8


def test_stream_clean_lines_survives_restart(spark):
    lines = _sample(spark)
    base = _scratch()
    landing, table, ckpt = f"{base}/landing", f"{base}/clean", f"{base}/ckpt"
    lines.filter("id_item < 20").write.parquet(landing)
    streams.stream_clean_lines(spark, landing, lines.schema, table, ckpt, 1).awaitTermination()
    lines.filter("id_item >= 20").write.mode("append").parquet(landing)
    streams.stream_clean_lines(spark, landing, lines.schema, table, ckpt, 1).awaitTermination()
    streams.stream_clean_lines(spark, landing, lines.schema, table, ckpt, 1).awaitTermination()
    assert _rows(streams.read_clean_table(spark, table)) == _rows(clean_order_lines(lines))


def test_stream_daily_demand_survives_restart(spark):
    lines = _sample(spark)
    base = _scratch()
    landing, table, ckpt = f"{base}/landing", f"{base}/demand", f"{base}/ckpt"
    lines.filter("id_item < 25").write.parquet(landing)
    streams.stream_daily_demand(spark, landing, lines.schema, table, ckpt, max_files_per_trigger=1).awaitTermination()
    lines.filter("id_item >= 25").write.mode("append").parquet(landing)
    streams.stream_daily_demand(spark, landing, lines.schema, table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert _rows(demand_table.read_demand_table(spark, table)) == _rows(daily_demand(clean_order_lines(lines)))


def test_upsert_is_idempotent(spark):
    lines = _sample(spark)
    table = f"{_scratch()}/table"
    cutoff = F.lit("2023-01-01 20:00:00").cast("timestamp_ntz")
    demand_table.initialize_demand_table(daily_demand(clean_order_lines(lines.filter(F.col("exported_at") <= cutoff))), table)
    batch = daily_demand(clean_order_lines(lines.filter(F.col("exported_at") > cutoff)))
    assert demand_table.upsert_daily_demand(table, batch, "b1") is True
    assert demand_table.upsert_daily_demand(table, batch, "b1") is False
    assert _rows(demand_table.read_demand_table(spark, table)) == _rows(daily_demand(clean_order_lines(lines)))


def test_read_csv_table_parses_named_time_columns(spark):
    base = _scratch()
    lines = _sample(spark).select("order_id", "created_order", "quantity")
    lines.write.options(**exports.CSV_OPTIONS).csv(f"{base}/t")
    df = exports.read_csv_table(spark, f"{base}/t", ["created_order"])
    assert dict(df.dtypes)["created_order"] == "timestamp_ntz" and dict(df.dtypes)["order_id"] in ("int", "bigint")
    assert df.filter(F.col("created_order").isNull()).count() == 0


def test_marts_skip_sections_without_their_column_and_fallback_needs_both(spark):
    lines = _sample(spark)
    cat = catalog(spark, [("100", "A", 3)])
    base = _scratch()
    marts.publish_marts(lines.drop("total_amount"), cat, f"{base}/m").collect()
    doc = spark.read.json(f"{base}/m/sales_analytics")
    assert "revenue" not in doc.columns and "orders" in doc.columns
    # With only the demand dataset present, both demand and catalog come from the raw tables.
    daily_demand(clean_order_lines(lines)).write.parquet(f"{base}/only_demand/daily_demand")
    demand, typed_catalog, _ = marts.read_marts(spark, f"{base}/only_demand", lines, cat)
    assert _rows(demand) == _rows(daily_demand(clean_order_lines(lines))) and typed_catalog.count() == 1


def test_marts_as_csv_round_trip(spark):
    lines = _sample(spark)
    cat = catalog(spark, [("100", "A", 3)])
    base = _scratch()
    written = {r.dataset: r.row_count for r in marts.publish_marts(lines, cat, f"{base}/m", "csv").collect()}
    demand, typed_catalog, baskets = marts.read_marts(spark, f"{base}/m", lines, cat, "csv")
    assert _rows(demand) == _rows(daily_demand(clean_order_lines(lines)))
    assert written["baskets"] == baskets.count() and typed_catalog.count() == 1
    lines.filter("id_item < 10").write.options(**exports.CSV_OPTIONS).csv(f"{base}/part-a")
    lines.filter("id_item >= 10").write.options(**exports.CSV_OPTIONS).csv(f"{base}/part-b")
    whole = exports.read_order_lines(spark, [f"{base}/part-b", f"{base}/part-a"], "csv")
    assert whole.count() == lines.count()


DEMAND = "date date, item_id bigint, quantity bigint"


def _day(spark, *rows):
    return spark.createDataFrame([(dt.date(2024, m, 1), i, q) for m, i, q in rows], DEMAND)


def test_two_streams_feed_one_table(spark):
    lines, base = _sample(spark), _scratch()
    for name, part in (("a", "id_item < 17"), ("b", "id_item >= 17")):
        lines.filter(part).write.parquet(f"{base}/{name}")
        streams.stream_daily_demand(spark, f"{base}/{name}", lines.schema, f"{base}/t", f"{base}/ckpt-{name}").awaitTermination()
    assert _rows(demand_table.read_demand_table(spark, f"{base}/t")) == _rows(daily_demand(clean_order_lines(lines)))


def test_rebuilt_table_takes_batches_again(spark):
    table = f"{_scratch()}/t"
    for _ in range(2):
        demand_table.initialize_demand_table(_day(spark, (1, 5, 10)), table)
        assert demand_table.upsert_daily_demand(table, _day(spark, (1, 5, 1), (2, 5, 3)), "late lines")
        assert _rows(demand_table.read_demand_table(spark, table)) == [(dt.date(2024, 1, 1), 5, 11), (dt.date(2024, 2, 1), 5, 3)]


def test_failed_batch_is_added_to_what_came_since(spark, monkeypatch):
    table = f"{_scratch()}/t"
    with monkeypatch.context() as broken:
        # A made-up failure after all of the batch's files are written.
        broken.setattr(demand_table, "replace_note", lambda *_: (_ for _ in ()).throw(OSError("no connection")))
        with pytest.raises(OSError):
            demand_table.upsert_daily_demand(table, _day(spark, (1, 5, 1)), "a b")
    assert demand_table.read_demand_table(spark, table).count() == 0
    assert demand_table.upsert_daily_demand(table, _day(spark, (1, 5, 2)), "a_b")
    assert demand_table.upsert_daily_demand(table, _day(spark, (1, 5, 1)), "a b")
    assert _rows(demand_table.read_demand_table(spark, table)) == [(dt.date(2024, 1, 1), 5, 3)]


def test_second_publication_replaces_the_first(spark):
    base = _scratch()
    catalog(spark, [("100", "A\nand more", 3), ("101", " B ", 2)]).write.parquet(f"{base}/in/item_catalog.parquet")
    for part in ("id_item < 9", "id_item >= 9"):
        _sample(spark).filter(part).write.mode("overwrite").parquet(f"{base}/in/pos_lines.parquet")
        storage.publish_marts(spark, f"{base}/in", f"{base}/marts")
    empty = _sample(spark).limit(0)
    demand, names, _ = marts.read_marts(spark, f"{base}/marts", empty, catalog(spark, []))
    assert _rows(demand) == _rows(daily_demand(clean_order_lines(_sample(spark).filter("id_item >= 9"))))
    assert names.count() == 2


def test_csv_keeps_text_and_matches_headers(spark):
    base = _scratch()
    # Made-up texts with what CSV could lose.
    texts = [" outer ", "", None, 'a "b", c', "line\nbreak", "carriage\rreturn", "\\N", "é ", "null", '"', "x\\"]
    rows = spark.createDataFrame([(i, t, "2024-01-01", i + 0.5) for i, t in enumerate(texts)], "n bigint, t string, d string, x double")
    rows = rows.withColumn("some", F.when(F.col("n") % 2 == 0, F.col("n")))
    rows.write.options(**exports.CSV_OPTIONS).csv(f"{base}/t")
    rows.select("x", "some", "d", "t", "n").write.mode("append").options(**exports.CSV_OPTIONS).csv(f"{base}/t")
    back = exports.read_csv_table(spark, f"{base}/t", ["d"])
    assert dict(back.dtypes) == {"n": "bigint", "t": "string", "d": "timestamp_ntz", "x": "double", "some": "bigint"}
    got = [(r.n, r.t, r.d, r.x) for r in back.orderBy("n").collect()]
    assert got == [(i, t, dt.datetime(2024, 1, 1), i + 0.5) for i, t in enumerate(texts) for _ in range(2)]


def test_lines_come_to_their_part_without_a_shuffle(spark):
    lines = spark.range(200).select((F.col("id") % 40).alias("order_id"), F.col("id").cast("string").alias("title"))
    dealt = exports.in_parts(lines.unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS order_id, 'x' AS title")), 3)
    assert "Exchange" not in dealt._jdf.queryExecution().executedPlan().toString()
    rows = dealt.select("order_id", F.spark_partition_id().alias("part")).collect()
    assert len(rows) == 201
    assert len({part for _, part in rows}) == 3
    assert len({tuple(r) for r in rows}) == 41
