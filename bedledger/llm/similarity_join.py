"""Texts linked by the Jaccard similarity of their word shingles, without
comparing all pairs.

Every text's shingles are put in one common order, rare ones first. Two sets that
are similar enough must share a shingle among the first few of each (the
prefix), so texts meet only at the shingles of their prefixes. Pairs that meet are
dropped if their sizes differ too much (length filter), if too few shingles
remain behind the place where they meet (positional filter) or if the counts of
their shingles by range of hashes differ too much (suffix filter). What is left
is verified on the whole sets, each pair once.

Only who is connected with whom matters, so large groups of near copies are not
expanded: texts that meet at a shingle are first compared with one of them, the
leader, and then only with texts that they are not yet connected with.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.llm.common import materialize, shared_folder, text_column
from bedledger.llm.near_duplicates import connected, shingles

SHINGLE_WORDS = 4
#: Least similarity of linked texts, in percent.
PERCENT = 85
#: Shingles are counted in 2**COUNTER_BITS counters by hash, whatever the corpus. Shared
#: counters can only change the order, which decides the work done, never the links.
COUNTER_BITS = 20
#: Ranges of hashes in which the suffix filter compares counts.
RANGES = 32
#: Pieces that the counters are summed in, and groups of tasks summed first.
PIECES, TASK_GROUPS = 16, 1_000
#: Leaders are chosen anew while comparing the unconnected texts pair by pair
#: would take more than this many pairs per text and shingle that meet, as long as
#: every round halves the pairs.
PAIRS_PER_MEMBER = 1
#: Rows of a table of row numbers that is broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 500_000
#: Parts into which the pairs of one text, or the texts of one shingle, are split,
#: and texts of a shingle for which one part is enough.
PARTS, PART_TEXTS = 16, 1_000


def _shingles(text: str | None) -> np.ndarray:
    return shingles((text or "").encode().lower().decode(), SHINGLE_WORDS)


def shingle_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often the shingles of each counter occur in all texts, each text's once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in batches:
            for value in batch.column(0):
                found = _shingles(value.as_py())
                np.add.at(total, (found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        if total.any():
            group = TaskContext.get().partitionId() % TASK_GROUPS
            yield pa.RecordBatch.from_pydict(
                {
                    "piece": pa.array(range(PIECES), pa.int32()),
                    "group": pa.array([group] * PIECES, pa.int32()),
                    "counts": [piece.tobytes() for piece in total.reshape(PIECES, -1)],
                }
            )

    def add(rows: pa.Table, kind: type) -> pa.Table:
        total = reduce(np.add, (np.frombuffer(c.as_py(), kind).astype(np.int64) for c in rows["counts"]))
        return pa.table({"piece": rows["piece"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts = docs.select(text).mapInArrow(count, "piece int, group int, counts binary")
    parts = parts.groupBy("piece", "group").applyInArrow(lambda rows: add(rows, np.int32), "piece int, counts binary")
    sums = parts.groupBy("piece").applyInArrow(lambda rows: add(rows, np.int64), "piece int, counts binary")
    found = {r.piece: np.frombuffer(r.counts, np.int64) for r in sums.collect()}
    none = np.zeros((1 << COUNTER_BITS) // PIECES, np.int64)
    return np.concatenate([found.get(k, none) for k in range(PIECES)])


def _least_shared(n: Column, percent: int) -> Column:
    """The shingles that two sets of ``n`` shingles together must share."""
    return F.ceil(n * percent / (100 + percent))


def prefixes(docs: DataFrame, counts: np.ndarray, percent: int = PERCENT, text: str = "text") -> DataFrame:
    """``docs`` with the size ``n`` of each text's shingle set, its ``digest``,
    its counts by range ``ranges`` and its rarest shingles ``prefix``."""
    rarity = docs.sparkSession.sparkContext.broadcast(counts)

    def read(texts: list[str | None]) -> pa.Array:
        sets = [_shingles(t) for t in texts]
        firsts = []
        for found in sets:
            n = len(found)
            order = np.lexsort([found, rarity.value[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]])
            firsts.append(found[order[: n - -(-percent * n // 100) + 1]].view(np.int64))
        ranges = [np.bincount((found % np.uint64(RANGES)).astype(np.int64), minlength=RANGES).astype(np.int32) for found in sets]
        columns = {
            "n": pa.array([len(found) for found in sets], pa.int32()),
            "digest": pa.array([hashlib.md5(found.tobytes()).digest() for found in sets], pa.binary()),
            "ranges": pa.array(ranges, pa.list_(pa.int32())),
            "prefix": pa.array(firsts, pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    found = text_column(read, "struct<n:int,digest:binary,ranges:array<int>,prefix:array<bigint>>")
    return docs.withColumn("_found", found(text)).drop(text).select("*", "_found.*").drop("_found")


def _may_link(percent: int) -> Column:
    """The length and the positional filter for texts x and y that meet at a
    shingle, ``n`` shingles each, at places ``pos``."""
    x, y = F.col("n"), F.col("other.n")
    behind = F.least(x - F.col("pos"), y - F.col("other.pos"))
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & (behind >= _least_shared(x + y, percent))


def _if_small(df: DataFrame) -> DataFrame:
    """``df``, which is computed already, to be broadcast if it has few enough rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def alike_in_ranges(pairs: DataFrame, ranges: DataFrame, percent: int) -> DataFrame:
    """The suffix filter: pairs (a, b) whose counts by range (row, ranges) leave
    room for the least number of common shingles."""
    side = lambda row, counts: ranges.select(F.col("row").alias(row), F.col("ranges").alias(counts))
    total = lambda counts: F.aggregate(counts, F.lit(0), lambda x, y: x + y)
    common = total(F.zip_with("ra", "rb", lambda x, y: F.least(x, y)))
    both = total(F.col("ra")) + total(F.col("rb"))
    return pairs.join(side("a", "ra"), "a").join(side("b", "rb"), "b").where(common >= _least_shared(both, percent)).select("a", "b")


def verified(pairs: DataFrame, rows: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least ``percent`` percent in
    common. ``rows`` gives the ``copy`` of each ``row``, ``texts`` the text of each copy,
    which may repeat.

    The pairs of one text are split into parts, as a leader may have very many."""
    wanted = materialize(rows.join(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "row"))
    sets = materialize(shingle_sets(texts.join(_if_small(wanted), "copy").drop("copy").dropDuplicates(["row"])))
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(PARTS)))
    left = sets.select(F.col("row").alias("a"), F.col("s").alias("sa"))
    right = pairs.select("b", "part").distinct().join(sets.select(F.col("row").alias("b"), F.col("s").alias("sb")), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    similar = 100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)
    return pairs.join(left, "a").join(right, ["b", "part"]).where(similar).select("a", "b")


def _pair(other: str) -> list[Column]:
    return [F.least("row", other).alias("a"), F.greatest("row", other).alias("b")]


def _open(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Members of the shingles whose texts are not all connected, with their
    ``root``; ``odd`` are those outside the shingle's most frequent root."""
    known = members.withColumn("root", F.col("row"))
    if roots is not None:
        known = members.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    groups = known.groupBy("shingle", "root").agg(F.count("*").alias("n_root"))
    largest = groups.groupBy("shingle").agg(F.max(F.struct("n_root", "root"))["root"].alias("main"), F.count("*").alias("n_roots"), F.sum("n_root").alias("met"))
    return known.join(largest.where("n_roots > 1"), "shingle").withColumn("odd", F.col("root") != F.col("main")).drop("main", "n_roots")


def shingle_sets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each text's shingles as an array ``s`` in its place."""
    read = text_column(lambda texts: pa.array([_shingles(t).view(np.int64) for t in texts], pa.list_(pa.int64())), "array<bigint>")
    return docs.withColumn("s", read(text)).drop(text)


def links(found: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame | None:
    """(node, root) as ``connected`` gives it for all pairs of ``found`` (row, copy,
    n, ranges, prefix) whose sets have at least ``percent`` percent of their union
    in common; None without such a pair. ``texts`` holds the text of each ``copy``."""
    members = found.select("row", "n", F.posexplode("prefix").alias("pos", "shingle"))
    sizes = members.groupBy("shingle").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(members.join(sizes, "shingle"))
    scores = members.groupBy("row").agg(F.sum("size").alias("score"))
    members = materialize(members.join(scores, "row").drop("size"))
    rows = found.select("row", "copy")
    ranges = materialize(found.select("row", "ranges").join(scores.select("row"), "row", "left_semi"))
    n_members = members.count()
    # All rounds add to two tables of pairs: those that met and those found similar.
    folder = f"{shared_folder(found.sparkSession)}/pairs-{uuid.uuid4().hex}"
    pairs_so_far = lambda name: found.sparkSession.read.schema("a long, b long").parquet(f"{folder}/{name}")
    roots, before = None, float("inf")
    while True:
        rest = materialize(_open(members, roots))
        pairs = rest.agg(F.sum(F.when(F.col("odd"), F.col("met")).otherwise(0))).first()[0] or 0
        if not pairs:
            return roots
        last = pairs <= PAIRS_PER_MEMBER * n_members or pairs > before / 2
        before = pairs
        if last:
            # Every unconnected text with all that it meets, in parts of the shingle's texts.
            parts = F.least(F.col("met") / PART_TEXTS, F.lit(PARTS - 1)).cast("int")
            odd = rest.where("odd").select("shingle", F.struct("row", "n", "pos", "root").alias("other"), F.explode(F.sequence(F.lit(0), parts)).alias("part"))
            met = rest.withColumn("part", F.pmod(F.xxhash64("row"), parts + 1).cast("int")).join(odd, ["shingle", "part"])
        else:
            led = rest if roots is None else rest.where("odd")
            leaders = led.groupBy("shingle").agg(F.max(F.struct("score", "row", "n", "pos", "root")).alias("other"))
            met = rest.join(leaders, "shingle")
        new = met.where(F.col("root") != F.col("other.root")).where(_may_link(percent)).select(*_pair("other.row")).distinct()
        if roots is not None:
            new = new.join(pairs_so_far("met"), ["a", "b"], "left_anti")
        new = materialize(new)
        new.write.mode("append").parquet(f"{folder}/met")
        near = materialize(alike_in_ranges(new, ranges, percent))
        verified(near, rows, texts, percent).write.mode("append").parquet(f"{folder}/similar")
        roots = connected(pairs_so_far("similar"))
        if last:
            return roots


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row (``key``, ``n_shingles``, ``component_id``) per document.

    Two documents are linked if the sets of their four-word shingles, A-Z in lower
    case, have at least ``percent`` percent of their union in common; ``component_id``
    is the smallest key reachable by links, the document's own included. A text of
    one to three words is one shingle. NULL and empty texts have none and are linked with
    nothing. Rows that repeat a key or have none give one row each; only a
    component without any key has a NULL ``component_id``. ``key`` is an integer column.
    Shingles are compared by 64-bit hashes."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.md5(text).alias("copy"), F.col(text).alias("text"))
    found = materialize(prefixes(rows, shingle_counts(rows), percent))

    # Texts of equal sets take part once.
    same = materialize(found.where("n > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("key").alias("least")))
    roots = links(found.join(_if_small(same.select("row")), "row", "left_semi"), rows.select("copy", "text"), percent)

    classes = same.select("digest", F.col("least").alias("component_id"))
    if roots is not None:
        ends = roots.select("node", "root").unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        linked = materialize(same.join(ends.withColumnRenamed("node", "row"), "row"))
        names = linked.groupBy("root").agg(F.min("least").alias("name"))
        named = linked.join(names, "root").select("digest", "name")
        classes = same.join(named, "digest", "left").select("digest", F.coalesce("name", "least").alias("component_id"))
    size = F.col("n").cast("long").alias("n_shingles")
    alone = found.where("n = 0").select("key", size, F.col("key").alias("component_id"))
    return found.where("n > 0").join(classes, "digest").select("key", size, "component_id").unionByName(alone).withColumnRenamed("key", key)
