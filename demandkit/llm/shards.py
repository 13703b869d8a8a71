"""Uniform shuffle of a table into shards whose sizes are exact.

Each input partition permutes its rows at random. A communication matrix then says how many rows
each partition sends to each shard: its entries are drawn from the multivariate hypergeometric
distribution, which is the law that the counts of a uniformly random permutation follow, so rows
need not be dealt one by one. Partitions cut their permuted rows by these counts, rows move once,
and each shard permutes what it got.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.frames import documents, let, numbered, stored, unpacked

#: Standard deviations around the mean that a draw covers; what lies outside is less likely than
#: the smallest uniform number that a double can tell from zero.
SPREAD = 12


def _uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends on the seed and keys alone, so a repeated task draws it again."""
    return F.xxhash64(F.lit(seed), *keys).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def hypergeometric(pool: Column, marked: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` rows taken from ``pool`` rows are among the ``marked`` ones.

    Inversion: weights of neighbouring counts differ by a simple ratio, so the sum of all weights
    and the count where their running sum passes ``uniform`` take no factorials.
    """
    total = F.greatest(pool, F.lit(1)).cast("double")
    mean = draws * marked / total
    deviation = F.sqrt(mean * (1 - marked / total) * (pool - draws) / F.greatest(pool - 1, F.lit(1)))
    reach = SPREAD * deviation + SPREAD
    low = F.greatest(F.lit(0), draws + marked - pool, F.floor(mean - reach)).cast("long")
    high = F.least(marked, draws, F.ceil(mean + reach)).cast("long")

    def count(box: Column) -> Column:
        steps = F.when(box.high > box.low, F.sequence(box.low, box.high - 1)).otherwise(F.array().cast("array<long>"))

        def following(weight: Column, k: Column) -> Column:
            return weight * (marked - k) * (draws - k) / ((k + 1).cast("double") * (pool - marked - draws + k + 1))

        def add(state: Column, k: Column) -> Column:
            weight = following(state.weight, k)
            return F.struct(weight.alias("weight"), (state.sum + weight).alias("sum"))

        one = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("sum"))

        def search(total_weight: Column) -> Column:
            def move(state: Column, k: Column) -> Column:
                weight = following(state.weight, k)
                further = F.struct(weight.alias("weight"), (state.sum + weight).alias("sum"), (k + 1).alias("count"))
                return F.when(state.sum <= uniform * total_weight, further).otherwise(state)

            start = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("sum"), box.low.alias("count"))
            return F.aggregate(steps, start, move, lambda state: state["count"])

        return let(F.aggregate(steps, one, add, lambda state: state.sum), search)

    return let(F.struct(low.alias("low"), high.alias("high")), count)


def _deal(senders: DataFrame, quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each parent's quota (rows for each shard) among its children by their row counts.

    ``senders``: parent, child, n; ``quotas``: parent, quota. Returns child, quota.
    """

    def draw(left: Column, child: Column) -> Column:
        """One row of the matrix, shard by shard, from what is left of the quota."""

        def one(state: Column, shard: Column) -> Column:
            marked = F.get(left, shard)
            taken = hypergeometric(state.pool, marked, state.need, _uniform(seed, child.child, shard))
            return let(
                taken,
                lambda x: F.struct(
                    (state.pool - marked).alias("pool"),
                    (state.need - x).alias("need"),
                    F.concat(state.row, F.array(x)).alias("row"),
                ),
            )

        start = F.struct(
            F.aggregate(left, F.lit(0).cast("long"), lambda a, b: a + b).alias("pool"),
            child.n.alias("need"),
            F.array().cast("array<long>").alias("row"),
        )
        return F.aggregate(F.sequence(F.lit(0), F.lit(shards - 1)), start, one, lambda state: state.row)

    def step(state: Column, child: Column) -> Column:
        return let(
            draw(state.left, child),
            lambda row: F.struct(
                F.zip_with(state.left, row, lambda a, b: a - b).alias("left"),
                F.concat(state.rows, F.array(F.struct(child.child.alias("child"), row.alias("quota")))).alias("rows"),
            ),
        )

    start = F.struct(
        F.col("quota").alias("left"), F.array().cast("array<struct<child:long,quota:array<long>>>").alias("rows")
    )
    return (
        senders.groupBy("parent")
        .agg(F.sort_array(F.collect_list(F.struct("child", "n"))).alias("children"))
        .join(quotas, "parent")
        .select(F.inline(F.aggregate("children", start, step, lambda state: state.rows)))
    )


def communication_matrix(counts: DataFrame, shards: int, seed: int = 0, fan_out: int = 1000) -> DataFrame:
    """Rows that each partition sends to each shard.

    ``counts`` holds part and n (rows of the partition). Returns part and quota, an array with one
    count for each shard. Quotas of a partition add up to its rows, those of a shard to its exact
    size. Partitions are dealt to in groups of ``fan_out``, so no chain of draws is long.
    """
    parts = counts.select(
        F.floor(F.col("part") / fan_out).alias("parent"), F.col("part").cast("long").alias("child"), F.col("n").cast("long").alias("n")
    )
    groups = parts.groupBy("parent").agg(F.sum("n").alias("n")).select(F.lit(0).alias("parent"), F.col("parent").alias("child"), "n")
    sizes = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor((F.sum("n") + (shards - 1) - s) / shards).cast("long")
    )
    whole = parts.agg(sizes.alias("quota")).select(F.lit(0).alias("parent"), "quota")
    grouped = _deal(groups, whole, shards, seed).select(F.col("child").alias("parent"), "quota")
    return _deal(parts, grouped, shards, seed + 1).select(F.col("child").alias("part"), "quota")


def uniform_shards(rows: DataFrame, shards: int, seed: int = 0, piece_rows: int = 10_000) -> DataFrame:
    """Put every row into one of ``shards`` shards by a uniformly random permutation.

    Returns the input's columns with ``shard`` (0 to shards - 1) and ``slot`` (the row's place in
    its shard, gapless from 0); input columns of these names are replaced. Shard sizes differ by
    one row at most. Repeated rows and nulls are rows like any other; an empty table stays empty.
    The permuted rows are stored before they move, so tasks that run again see the same rows.
    A shard is permuted in pieces of about ``piece_rows`` rows, so its size doesn't bound a task.
    """
    columns = rows.columns
    permuted = stored(
        rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
        .sortWithinPartitions(F.rand(seed))
        .select(
            "row",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("position"),
        ),
        "permuted-rows",
    )
    counts = permuted.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    matrix = stored(communication_matrix(counts, shards, seed), "communication-matrix")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pieces = max(1, -(-total // (shards * piece_rows)))

    ends = F.transform(
        F.sequence(F.lit(1), F.lit(shards)),
        lambda s: F.aggregate(F.slice("quota", 1, s), F.lit(0).cast("long"), lambda a, b: a + b),
    )
    placed = (
        permuted.join(matrix.select("part", ends.alias("ends")), "part")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("position"))))
        .withColumn("mix", F.xxhash64(F.lit(seed + 2), "part", "position"))
        .withColumn("piece", F.pmod("mix", F.lit(pieces)))
    )
    return numbered(placed, "shard", "piece", ["mix", "part", "position"], "piece-starts").select(
        *unpacked("row", columns, ("shard", "slot")), "shard", "slot"
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in shards of equal row counts, with the size and checksum of each text.

    A null text counts as an empty one. ``grown_shard`` is null: adding a shard deals all rows anew.
    """
    text = F.coalesce("text", F.lit(""))
    return uniform_shards(documents(spark, folder).select("doc_id", "text"), shards).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
