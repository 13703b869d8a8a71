"""Units to expect on each of the next days, with weekdays and days without sales taken into account."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_RATES = (0.01, 0.03, 0.1, 0.3)
WEEKDAY_RATES = (0.0, 0.01, 0.03, 0.1)


def forecast_next_days(demand: DataFrame, days: int = 14, level_rates=LEVEL_RATES, weekday_rates=WEEKDAY_RATES) -> DataFrame:
    """Expected units of each item on each of the ``days`` calendar days after the latest date of all items.

    An item has one value for each calendar day since its first sale, 0 without sales. Its level and the effect of each
    weekday follow the errors of the day-ahead forecast, each at its own rate; of all pairs of rates, the one with the
    smallest squared errors counts (ties: smaller rates). Each item is one row of sale days, and a task follows many items
    through the calendar at once, so that no idle day is stored.
    """
    latest = demand.agg(F.max("date")).scalar()
    dated = demand.withColumn("latest", latest)
    items = dated.groupBy("item_id").agg(
        F.first(F.unix_date("latest")).alias("latest"),
        F.collect_list(F.struct(F.datediff("latest", "date").alias("age"), F.col("quantity").cast("double").alias("units"))).alias("sales"),
    )
    rates = np.array([(a, g) for a in sorted(level_rates) for g in sorted(weekday_rates)]).T
    cells = 1_000_000

    def follow(ages: np.ndarray, units: np.ndarray, of_item: np.ndarray, count: int) -> np.ndarray:
        length = np.zeros(count, np.int64)
        np.maximum.at(length, of_item, ages + 1)
        series = np.zeros((length.max(), count))
        series[ages, of_item] = units
        level = np.repeat((series.sum(0) / length)[:, None], rates.shape[1], 1)
        effects = np.zeros((7, *level.shape))
        squares = np.zeros(level.shape)
        for age in range(len(series) - 1, -1, -1):
            error = np.where((age < length)[:, None], series[age][:, None] - level - effects[age % 7], 0)
            squares += error**2
            level += rates[0] * error
            effects[age % 7] += rates[1] * error
        best = np.arange(count), squares.argmin(1)
        return np.stack([np.maximum(level[best] + effects[(-ahead) % 7][best], 0) for ahead in range(1, days + 1)], 1)

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            longest = pc.max(batch.column("sales").flatten().field("age")).as_py() + 1
            size = max(1, cells // longest)
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                sales = part.column("sales")
                of_item = np.repeat(np.arange(len(sales)), pc.list_value_length(sales).to_numpy())
                ages, values = (sales.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("age", "units"))
                units = follow(ages.astype(np.int64), values, of_item, len(sales))
                date = part.column("latest").to_numpy()[:, None] + np.arange(1, days + 1)
                columns = [
                    pa.array(np.repeat(part.column("item_id").to_numpy(), days)),
                    pa.array(date.ravel().astype(np.int32)).cast(pa.date32()),
                    pa.array(units.ravel()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "date", "units"])

    return items.mapInArrow(forecast, "item_id bigint, date date, units double")
