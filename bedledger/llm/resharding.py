"""Resharding that moves the fewest bytes.

The old shards hold more or fewer bytes than the new ones should. A minimum-cost
flow from old sizes to new capacities says how many bytes go from each old
shard to each new one, where staying costs nothing. Each old shard is then cut
at those amounts and only shards that gain or lose rows are written again.
"""

from __future__ import annotations

from collections import deque
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.llm.common import free_name, materialize

#: Rows of one old shard that are ordered in one task.
BLOCK_ROWS = 20_000
#: Rows of a new shard that one task writes.
FILE_ROWS = 10_000
#: Row ranges (one or more a file) that are sent to every task; more are joined by a shuffle.
BROADCAST_RANGES = 200_000


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """``flow[i][j]``: units from supply i to capacity j at the least total cost.

    Sends along the cheapest path that is left until all supply is placed;
    ``capacity`` must add up to at least ``supply``."""
    n, m = len(supply), len(capacity)
    flow = [[0] * m for _ in supply]
    left, room = list(supply), list(capacity)
    while any(left):
        # Nodes 0..n-1 are supplies, n..n+m-1 capacities; units already placed can go back.
        price = [0 if units else None for units in left] + [None] * m
        came: list[int | None] = [None] * (n + m)
        queue = deque(i for i in range(n) if left[i])
        while queue:
            a = queue.popleft()
            if a < n:
                steps = [(n + j, cost[a][j]) for j in range(m)]
            else:
                steps = [(i, -cost[i][a - n]) for i in range(n) if flow[i][a - n]]
            for b, c in steps:
                if price[b] is None or price[a] + c < price[b]:
                    price[b], came[b] = price[a] + c, a
                    queue.append(b)
        end = min((j for j in range(m) if room[j]), key=lambda j: price[n + j])
        path = [n + end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        path.reverse()
        back = [flow[b][a - n] for a, b in zip(path, path[1:]) if a >= n]
        units = min([left[path[0]], room[end], *back])
        for a, b in zip(path, path[1:]):
            if a < n:
                flow[a][b - n] += units
            else:
                flow[b][a - n] -= units
        left[path[0]] -= units
        room[end] -= units
    return flow


def even_capacities(total: int, shards: int) -> list[int]:
    """``total`` units over ``shards``, at most one apart."""
    return [total // shards + (k < total % shards) for k in range(shards)]


def _pick(old: Column, old_shards: int, values: list[list[int]]) -> Column:
    """The list that belongs to each old shard."""
    return F.get(F.array(*[F.array(*map(F.lit, values[i])) for i in range(old_shards)]), old)


def reshard(
    docs: DataFrame, shards: int, old: str = "old_shard", key: str = "doc_id", size: str = "size", block: Column | None = None
) -> DataFrame:
    """(``key``, ``size``, ``old``, shard, slot) for every row of ``docs``.

    New shards have near equal sizes: each cut between two of them falls within
    half a row of its place. ``old`` numbers the present shards from 0; rows of
    a shard that no longer exists (``shards`` or above, or NULL) form one pool.
    ``slot`` numbers the rows of a new shard from 0 without gaps. Rows are put
    in order block by block, so no task holds a whole shard. A NULL size counts
    as 0; rows that repeat a key each get a place. An empty table stays empty.
    ``block`` deals the rows into blocks that follow each other in its order,
    by default into random ones."""
    pool = F.least(F.coalesce(F.col(old), F.lit(shards)), F.lit(shards)).cast("int")
    given = [] if block is None else [block.alias("_block")]
    rows = materialize(docs.select(key, F.coalesce(size, F.lit(0)).cast("long").alias(size), F.col(old), pool.alias("_from"), *given))
    totals = {r["_from"]: r for r in rows.groupBy("_from").agg(F.sum(size).alias("bytes"), F.count("*").alias("n")).collect()}
    supply = [totals[i]["bytes"] if i in totals else 0 for i in range(shards + 1)]
    cost = [[int(i != j) for j in range(shards)] for i in range(shards + 1)]
    flow = cheapest_flow(supply, even_capacities(sum(supply), shards), cost)
    starts = [list(accumulate(amounts, initial=0))[:-1] for amounts in flow]
    # A shard may get nothing from here: its start equals the next one's and is passed over.
    if block is None:
        blocks = max((r["n"] for r in totals.values()), default=0) // BLOCK_ROWS + 1
        rows = rows.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("_from").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_from", "_block").agg(F.sum(size).alias("bytes")).select(
        "_from", "_block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("_from", "_block").orderBy(key, size).rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_offset") + F.coalesce(F.sum(size).over(inside), F.lit(0)) + F.col(size) / 2
    placed = rows.join(offsets, ["_from", "_block"]).withColumn("_middle", middle)
    shard = F.size(F.filter(_pick(F.col("_from"), shards + 1, starts), lambda s: s <= F.col("_middle"))) - 1
    placed = materialize(placed.withColumn("shard", shard.cast("int")))

    before = Window.partitionBy("shard").orderBy("_from", "_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "_from", "_block").agg(F.count("*").alias("n")).select(
        "shard", "_from", "_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first")
    )
    nth = F.row_number().over(Window.partitionBy("shard", "_from", "_block").orderBy("_middle", key)) - 1
    return placed.join(firsts, ["shard", "_from", "_block"]).select(key, size, old, "shard", (F.col("_first") + nth).cast("long").alias("slot"))


def affected_shards(places: DataFrame, old: str = "old_shard") -> list[int]:
    """Numbers of the shards that gain or lose rows."""
    moved = places.where(~F.col(old).eqNullSafe(F.col("shard")))
    return sorted({r[0] for r in moved.select(F.explode(F.array(old, "shard"))).distinct().collect() if r[0] is not None})


def write_shards(rows: DataFrame, folder: str) -> None:
    """Write ``rows``, which have a shard and a slot, to one subfolder ``shard=N``
    each. A task writes a range of slots, so none holds a whole shard."""
    part = F.floor(F.col("slot") / FILE_ROWS)
    rows.repartition("shard", part).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def rewrite_affected(docs: DataFrame, places: DataFrame, folder: str, old: str = "old_shard", key: str = "doc_id") -> list[int]:
    """Write the shards that gain or lose rows to ``folder``, one subfolder
    ``shard=N`` each, and return their numbers. Shards that keep exactly their
    rows are not written. ``key`` is unique and never NULL; ``reshard_files``
    does without a key."""
    affected = affected_shards(places, old)
    write_shards(docs.drop("shard", "slot", old).join(places.where(F.col("shard").isin(affected)).select(key, "shard", "slot"), key), folder)
    return affected


def reshard_files(docs: DataFrame, shards: int, size: Column, folder: str) -> DataFrame:
    """The rows of ``docs``, a table of Parquet files, with old_shard, shard and slot, read
    back from ``shards`` shards of near equal ``size``.

    The first files by name are the present shards, the rows of all others are
    dealt out. Affected shards are written to ``folder``; the others are read
    where they are, in the order of their rows. A file's rows that go to one shard
    follow each other, so a short list of row ranges says where each row goes and
    rows need no key: NULL and repeated ids stay as they are. Columns of ``docs``
    named old_shard, shard or slot give way to the new ones."""
    columns = [c for c in docs.columns if c.lower() not in ("old_shard", "shard", "slot")]
    file, row = free_name(docs, "_file"), free_name(docs, "_row")
    docs = docs.select(*columns, F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    files = [r[0] for r in docs.select(file).distinct().orderBy(file).limit(shards).collect()]
    number = F.array_position(F.array(*map(F.lit, files)).cast("array<string>"), F.col(file)) - 1
    docs = docs.withColumn("old_shard", F.when(number >= 0, number).otherwise(shards).cast("int"))
    at = docs.select(F.struct(F.col(file).alias("_file"), F.col(row).alias("_row")).alias("at"), "old_shard", size.cast("long").alias("size"))
    block = F.struct(F.col("at._file").alias("file"), F.floor(F.col("at._row") / BLOCK_ROWS).alias("nth"))
    places = materialize(reshard(at, shards, key="at", block=block))
    affected = affected_shards(places)
    ranges = places.groupBy(F.col("at._file").alias("_file"), "shard").agg(
        F.min("at._row").alias("_first"), F.max("at._row").alias("_last"), F.min("slot").alias("_slot")
    )
    inside = (F.col(f"d.{file}") == F.col("r._file")) & F.col(f"d.{row}").between(F.col("r._first"), F.col("r._last"))
    ranges = materialize(ranges.where(F.col("shard").isin(affected)))
    small = F.broadcast(ranges) if ranges.count() <= BROADCAST_RANGES else ranges
    moved = docs.alias("d").join(small.alias("r"), inside)
    slot = (F.col("r._slot") + F.col(f"d.{row}") - F.col("r._first")).alias("slot")
    moved = moved.select(*[F.col(f"d.`{c}`") for c in columns], "old_shard", "shard", slot)
    write_shards(moved, folder)
    written = docs.sparkSession.read.schema(moved.schema).parquet(folder)
    kept = docs.where((F.col("old_shard") < shards) & ~F.col("old_shard").isin(affected))
    return written.unionByName(kept.select(*columns, "old_shard", F.col("old_shard").alias("shard"), F.col(row).alias("slot")))
