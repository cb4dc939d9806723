"""Near-duplicate classes from DartMinHash signatures.

A text is the set of its five-word shingles, each with a weight. Every shingle
owns a region of the plane, as wide as its weight and open towards higher
ranks, into which hashing throws darts that are the same for every text. Each
signature coordinate keeps the dart of lowest rank that hits the text's region,
so two texts agree in a coordinate with the probability of their weighted
Jaccard similarity, at a cost that does not grow with the number of
coordinates times the number of shingles.

Signatures are cut into bands. Texts that agree in a whole band meet in a
bucket. Members are first compared with the bucket's leader, the one that shares
its bands with the most texts: the original of a group of copies. Members that
are not connected by then are compared with all others of the bucket, block by
block, so no similar pair of a bucket stays apart. Links are checked on the
exact shingle sets, and connected texts form a class.
"""

from __future__ import annotations

import uuid
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.llm.common import free_name, materialize, mix64, shared_folder, text_column

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts at similarity 0.8 share no band with probability below 0.0001.
BANDS, BAND_ROWS = 20, 4
COORDINATES = BANDS * BAND_ROWS
#: Ranks are searched strip by strip; the first strips suit texts of thousands of shingles.
FIRST_STRIPS = (0.0, 1 / 16, 1 / 4, 1.0, 4.0, 16.0)
STRIP = 32.0
#: Texts on each side of a block of comparisons.
BLOCK_TEXTS = 256

_BYTE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """Powers 0, 1, ... of ``base`` modulo 2**64, 2**bits of them."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full((1 << bits) - 1, base, np.uint64)]), dtype=np.uint64)


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of all windows of ``words`` words, in ascending order. A shorter text is one
    shingle of all its words, a text without words has none."""
    raw = b" ".join(text.encode().split())
    if not raw:
        return np.zeros(0, np.uint64)
    b = np.frombuffer(raw, np.uint8)
    bits = max(16, len(b).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[b] * _powers(_BASE, bits)[: len(b)], dtype=np.uint64)])
    space = np.flatnonzero(b == 32)
    starts = np.concatenate([[0], space + 1])
    ends = np.concatenate([space, [len(b)]])
    last = min(words, len(starts)) - 1
    starts, ends = starts[: len(starts) - last], ends[last:]
    window = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), bits)[starts]
    return np.unique(mix64(window))


@cache
def _poisson(area: float) -> np.ndarray:
    """Distribution function of the number of darts in a cell of ``area``."""
    k = np.arange(1, int(area + 12 * area**0.5 + 20))
    return np.cumsum(np.concatenate([[np.exp(-area)], np.exp(k * np.log(area) - area - np.cumsum(np.log(k)))]))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def signature(elements: np.ndarray, weights: np.ndarray | None = None, k: int = COORDINATES) -> np.ndarray:
    """The ``k`` coordinates of a non-empty weighted set: per coordinate, the
    identity of the dart of lowest rank inside the set's region. Weights are
    positive and default to 1."""
    weights = np.ones(len(elements)) if weights is None else weights
    best = np.zeros(k, np.uint64)
    found = np.zeros(k, bool)
    strip, low = 0, 0.0
    while not found.all():
        high = FIRST_STRIPS[strip + 1] if strip + 1 < len(FIRST_STRIPS) else low + STRIP
        ranks, darts = [], []
        level, left, right = 0, 0.0, 1.0
        while (inside := weights > left).any():
            own, w = elements[inside], weights[inside]
            cell = mix64(own ^ np.uint64((strip * 64 + level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            n = np.searchsorted(_poisson((high - low) * (right - left)), _unit(cell))
            first = np.cumsum(n) - n
            nth = np.arange(n.sum()) - np.repeat(first, n)
            dart = mix64(np.repeat(cell, n) + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
            hit = left + _unit(mix64(dart ^ np.uint64(0xA5A5A5A5))) * (right - left) < np.repeat(w, n)
            darts.append(dart[hit])
            ranks.append(_unit(mix64(dart[hit] ^ np.uint64(0x5A5A5A5A))))
            level, left, right = level + 1, right, 2 * right
        dart = np.concatenate(darts)
        dart = dart[np.argsort(np.concatenate(ranks), kind="stable")]
        coordinate, earliest = np.unique(dart % np.uint64(k), return_index=True)
        coordinate = coordinate.astype(np.int64)
        new = ~found[coordinate]
        best[coordinate[new]] = dart[earliest[new]]
        found[coordinate] = True
        strip, low = strip + 1, high
    return best


def band_keys(text: str | None) -> np.ndarray | None:
    """One 64-bit key per band of the text's signature; None without words."""
    elements = shingles(text or "")
    if not len(elements):
        return None
    rows = signature(elements).reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _shingle_sets(texts: list[str | None]) -> pa.Array:
    return pa.array([(shingles(t or "") & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32) for t in texts], pa.list_(pa.int32()))


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node is connected with.

    Alternates two steps over the links (a, b): every larger neighbour of a
    node moves to the node's smallest neighbour, then every node and its
    smaller neighbours do. Both are an aggregation and a join, so no
    neighbourhood is gathered in one place, and the number of rounds grows
    with the logarithm of the links."""
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = materialize(small.where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least ``similarity``."""
    shared = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(sets.select(F.col("id").alias("b"), F.col("s").alias("sb")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("s").alias("sa")), "a")
        .where(shared >= similarity * (F.size("sa") + F.size("sb") - shared))
        .select("a", "b")
    )


def links_in_block(block: pa.Table, similarity: float = SIMILARITY) -> pa.Table:
    """Links (a, b) that connect the texts of a block as all its similar pairs would.

    Rows are (id, root, odd, row_side, s): texts of the row side are compared with
    the others unless they have one root already. Odd texts lie on both sides
    and meet once."""
    ids, roots, odd, side = (block[c].to_numpy().copy() for c in ("id", "root", "odd", "row_side"))
    sets = block["s"].combine_chunks()
    lengths = sets.value_lengths().to_numpy()
    _, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    ends = np.cumsum(lengths)
    others = np.flatnonzero(~side)
    links = []
    if len(others):
        other_codes = codes[np.repeat(~side, lengths)]
        starts = np.cumsum(lengths[others]) - lengths[others]
        marked = np.zeros(codes.max() + 1, bool)
        for i in np.flatnonzero(side):
            open_ = (roots[others] != roots[i]) & (~odd[others] | (ids[others] > ids[i]))
            open_ &= np.minimum(lengths[others], lengths[i]) >= similarity * np.maximum(lengths[others], lengths[i])
            if not open_.any():
                continue
            own = codes[ends[i] - lengths[i] : ends[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[other_codes], starts, dtype=np.int64)
            marked[own] = False
            for j in others[open_ & (shared >= similarity * (lengths[others] + lengths[i] - shared))]:
                if roots[j] != roots[i]:
                    links.append((ids[i], ids[j]))
                    roots[roots == roots[j]] = roots[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _blocks(members: DataFrame) -> DataFrame:
    """(bucket, row_block, block, row_side, id, root, odd): the comparisons that
    ``members`` (bucket, id, root) of more than one root still need.

    Texts outside the bucket's most frequent root are odd and meet all members.
    Both sides are dealt into blocks, so a task's work does not grow with the bucket."""
    groups = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    buckets = (
        groups.groupBy("bucket")
        .agg(F.sum("n").alias("all"), F.max(F.struct("n", "root")).alias("main"))
        .where("all > main.n")
        .select(
            "bucket",
            F.col("main.root").alias("main"),
            F.ceil((F.col("all") - F.col("main.n")) / BLOCK_TEXTS).cast("int").alias("row_blocks"),
            F.ceil(F.col("all") / BLOCK_TEXTS).cast("int").alias("blocks"),
        )
    )
    members = members.join(buckets, "bucket").withColumn("odd", F.col("root") != F.col("main"))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["id", "root", "odd"]
    rows = members.where("odd").select("bucket", dealt("row_blocks").alias("row_block"), every("blocks").alias("block"), F.lit(True).alias("row_side"), *columns)
    return rows.unionByName(members.select("bucket", every("row_blocks").alias("row_block"), dealt("blocks").alias("block"), F.lit(False).alias("row_side"), *columns))


def similar_texts(texts: DataFrame, signatures: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, root) as ``connected`` gives it for all pairs of texts that share a
    bucket and whose shingle sets have at least ``similarity``. ``signatures``
    holds (id, copy, bands) and ``texts`` (copy, text), where ``copy`` names a
    text and may repeat in ``texts`` only."""
    members = signatures.select("id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(sizes, "bucket"))
    scores = members.groupBy("id").agg(F.sum("n").alias("score"))
    leaders = members.join(scores, "id").groupBy("bucket").agg(F.max(F.struct("score", "id"))["id"].alias("leader"))
    others = materialize(members.join(leaders, "bucket").where("id != leader").select("bucket", "id", "leader", "n"))
    pairs = others.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()

    wanted = signatures.join(scores, "id", "left_semi").select("id", "copy")
    found = texts.join(wanted, "copy").select("id", "text").dropDuplicates(["id"])
    sets = materialize(found.select("id", text_column(_shingle_sets, "array<int>")("text").alias("s")))
    roots = connected(_verified(pairs, sets, similarity))

    rest = others.where("n > 2").join(roots.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    blocks = _blocks(materialize(rest)).join(sets, "id")
    links = blocks.groupBy("bucket", "row_block", "block").applyInArrow(lambda block: links_in_block(block, similarity), "a long, b long")
    links = materialize(links)
    if links.isEmpty():
        return roots
    return connected(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``key``, ``class_id``) per document; ``class_id`` is the
    smallest key of its class, so a document without duplicates has its own.

    Equal texts are one class and take part in the search once. Texts without
    words are duplicates of equal texts only, NULL texts of nothing. Rows that
    repeat a key or have none give one row each; only a class without any key
    has a NULL ``class_id``. ``key`` is an integer column."""
    bands = text_column(lambda part: [band_keys(t) for t in part], "array<bigint>")
    keyed = materialize(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")).select(
            "key", F.monotonically_increasing_id().alias("id"), F.md5("text").alias("copy"), bands("text").alias("bands")
        )
    )
    firsts = keyed.where("copy IS NOT NULL").groupBy("copy").agg(F.min("id").alias("first"), F.min("key").alias("least"))
    signatures = keyed.where("bands IS NOT NULL").join(firsts.select(F.col("first").alias("id")), "id", "left_semi").select("id", "copy", "bands")
    texts = docs.select(F.md5(text).alias("copy"), F.col(text).alias("text"))
    roots = similar_texts(texts, signatures)
    linked = roots.select("root", F.col("node").alias("first")).unionByName(roots.select("root", F.col("root").alias("first")).distinct())
    linked = materialize(linked.join(firsts, "first").select("root", "first", "copy", "least"))
    names = linked.groupBy("root").agg(F.min("least").alias("name"))
    classes = firsts.join(linked.join(names, "root").select("copy", "name"), "copy", "left").select("copy", F.coalesce("name", "least").alias("class_id"))
    alone = keyed.where("copy IS NULL").select("key", F.col("key").alias("class_id"))
    return keyed.join(classes, "copy").select("key", "class_id").unionByName(alone).withColumnRenamed("key", key)


def one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, with all its columns: the one of smallest key,
    or any if several have it. Documents without a key count like all others.

    The documents are written to the shared folder with a row number each, as
    keys may be NULL or repeat."""
    folder, row = f"{shared_folder(docs.sparkSession)}/numbered-{uuid.uuid4().hex}", free_name(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    first = F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col(row).alias("row")))
    kept = duplicate_classes(rows, row, text).join(rows.select(row, key), row).groupBy("class_id").agg(first["row"].alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)
