"""The prefix trie of conversations: which openings are shared, and by how many.

Every distinct sequence of first turns is a node, the empty sequence the root.
Conversations are sorted by their turns and dealt to shards in that order, so a
shard holds a connected stretch of the trie. A shard writes its stretch as
balanced parentheses, one pair a node. The parenthesis that closes a node, found
through the minima of blocks of excess, delimits its subtree; pairs "()" counted
up to a place give its leaves, and running totals its savings.

Only nodes on the first and the last path of a shard can reach into other
shards. These spines are merged: what lies beside them is summed per node, and
what lies on them is counted once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.llm.common import materialize

#: Turns of distinct conversations that one shard takes, about 100 bytes each.
SHARD_TURNS = 1_000_000
#: Numbers under one minimum, at every level of the search.
BLOCK = 8
#: SHA-256 of nothing, for nodes at which no conversation ends.
NO_ENDS = hashlib.sha256().hexdigest()

ENDS = "node binary, n_ends long, least long, ends_sha256 string"
NODES = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved long, ends_sha256 string, chars long"
)


def with_turn_lists(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row (``key``, ``turns``) per conversation: its turns (role, text) in
    order of ``turn``, NULL first and equal ones by role and text. NULL roles and
    texts become empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    placed = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"), role, text)
    lists = turns.groupBy(key).agg(F.array_sort(F.collect_list(placed)).alias("turns"))
    return lists.select(key, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per node, the number of its rows (node, conv_id), the smallest id and the
    SHA-256 of all ids joined by commas. Rows come sorted; only one node's
    running digest is held, however many conversations end there."""
    node, count, least, sha = None, 0, 0, hashlib.sha256()
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [0, *(k for k in range(1, len(nodes)) if nodes[k] != nodes[k - 1])]
        done = []
        for start, end in zip(starts, [*starts[1:], len(nodes)]):
            if nodes[start] != node:
                if count:
                    done.append((node, count, least, sha.hexdigest()))
                node, count, least, sha = nodes[start], 0, ids[start], hashlib.sha256()
            sha.update((("," if count else "") + ",".join(map(str, ids[start:end]))).encode())
            count += end - start
        yield _ends(done)
    if count:
        yield _ends([(node, count, least, sha.hexdigest())])


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    types = {"node": pa.binary(), "n_ends": pa.int64(), "least": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_pydict({name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate(types.items())})


def findclose(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The places of the parentheses that close those at ``opens``.

    ``excess`` counts open parentheses after each place. A parenthesis closes
    where the excess first falls below its own. Minima of blocks, of blocks of
    blocks and so on tell which stretches to skip; all searches move together."""
    levels = [excess]
    while len(levels[-1]) > 1:
        padded = np.concatenate([levels[-1], np.full(-len(levels[-1]) % BLOCK, np.iinfo(np.int64).max)])
        levels.append(padded.reshape(-1, BLOCK).min(axis=1))
    first = np.cumsum([0, *map(len, levels)])
    minima = np.concatenate(levels)
    level, place, close = np.zeros(len(opens), np.int64), opens + 1, np.zeros(len(opens), np.int64)
    wanted = excess[opens] - 1
    active = np.arange(len(opens))
    while len(active):
        low = minima[first[level[active]] + place[active]] <= wanted[active]
        down = active[low]
        found = level[down] == 0
        close[down[found]] = place[down[found]]
        down = down[~found]
        level[down] -= 1
        place[down] *= BLOCK
        over = active[~low]
        place[over] += 1
        up = over[place[over] % BLOCK == 0]
        level[up] += 1
        place[up] //= BLOCK
        active = np.concatenate([down, over])
    return close


def _path_keys(path: np.ndarray) -> list[bytes]:
    """One key per node on a path, the root first: digests of ever longer beginnings."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for turn in path:
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of a shard's distinct sequences, which come sorted by ``path``.

    Rows are (path, chars, n_ends, least, ends_sha256). Nodes that other shards may
    share have a ``key``; their totals leave out all such nodes. A child of such
    a node names it by ``parent_key``, as its smallest member is not known here."""
    paths, chars = shard["path"].combine_chunks(), shard["chars"].combine_chunks()
    length = paths.value_lengths().to_numpy()
    turns, turn_chars = paths.flatten().to_numpy(), chars.flatten().to_numpy()
    end = np.cumsum(length)
    start = end - length

    # Turns that a sequence has in common with the one before it.
    of = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(turns)) - start[of]
    before = np.where((of > 0) & (depth < length[of - 1]), start[of - 1] + depth, -1)
    differs = (before < 0) | (turns[before] != turns)
    common = length.copy()
    np.minimum.at(common, of[differs], depth[differs])

    # Nodes in preorder: the root, then what each sequence adds.
    new = depth >= common[of]
    n = 1 + int(new.sum())
    depth = np.concatenate([[0], depth[new] + 1])
    text = np.concatenate([[0], turn_chars[new]]).astype(np.int64)
    last = np.cumsum(np.bincount(of[new], minlength=len(length)))  # each sequence's own node
    n_ends, least = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    n_ends[last], least[last] = shard["n_ends"].to_numpy(), shard["least"].to_numpy()
    ends = np.full(n, NO_ENDS, object)
    ends[last] = shard["ends_sha256"].to_numpy()

    # Node k opens after k opened before it, less those still open on its path.
    opens = 2 * np.arange(n) - depth
    brackets = np.full(2 * n, -1, np.int64)
    brackets[opens] = 1
    closes = findclose(np.cumsum(brackets), opens)
    after = np.arange(n) + (closes - opens + 1) // 2

    order = np.argsort(depth, kind="stable")
    ranked = depth[order] * n + order
    parent = order[np.searchsorted(ranked, (depth[1:] - 1) * n + np.arange(1, n)) - 1]
    bounds = np.searchsorted(depth[order], np.arange(depth.max() + 2))
    for d in range(int(depth.max()), 0, -1):
        level = order[bounds[d] : bounds[d + 1]]
        np.minimum.at(least, parent[level - 1], least[level])

    def within(amounts: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(amounts)])
        return total[after] - total[np.arange(n)]

    spine = np.zeros(n, bool)
    spine[: int(length[0]) + 1] = True
    keys = np.full(n, None, object)
    keys[: int(length[0]) + 1] = _path_keys(turns[: end[0]])
    last_path = np.flatnonzero((np.arange(n) <= last[-1]) & (after > last[-1]))
    spine[last_path] = True
    keys[last_path] = _path_keys(turns[start[-1] :])

    n_convs = within(n_ends)
    pairs = np.zeros(2 * n, np.int64)
    pairs[opens[(closes == opens + 1) & ~spine]] = 1
    rank = np.concatenate([[0], np.cumsum(pairs)])
    up = np.concatenate([[0], parent])
    children = np.bincount(up[1:][~spine[1:]], minlength=n)
    shared_parent = spine[up]
    return pa.table(
        {
            "key": pa.array(keys, pa.binary()),
            "parent_key": pa.array(np.where(shared_parent & (np.arange(n) > 0), keys[up], None), pa.binary()),
            "conv_id": least,
            "depth": depth,
            "parent_conv_id": pa.array(least[up], pa.int64(), mask=shared_parent),
            "n_convs": n_convs,
            "n_children": children,
            "n_leaves": rank[closes] - rank[opens],
            "saved": within(np.where(spine, 0, (n_convs - 1) * text)),
            "ends_sha256": pa.array(ends, pa.string()),
            "chars": text,
        }
    )


def merged_spines(spines: pa.Table) -> pa.Table:
    """Totals of the nodes that shards share, from the sums over the shards.

    To what lies beside the spines comes what lies on them: every level hands its
    totals to the level above. The nodes are those of two paths per shard."""
    depth = spines["depth"].to_numpy()
    keys = {key: k for k, key in enumerate(spines["key"].to_pylist())}
    parent = np.array([keys.get(key, -1) for key in spines["parent_key"].to_pylist()])
    n_convs, least = spines["n_convs"].to_numpy(), spines["conv_id"].to_numpy()
    children = spines["n_children"].to_numpy() + np.bincount(parent[parent >= 0], minlength=len(depth))
    leaves = spines["n_leaves"].to_numpy() + (children == 0)
    saved = spines["saved"].to_numpy() + np.where(depth > 0, (n_convs - 1) * spines["chars"].to_numpy(), 0)
    order = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[order], np.arange(depth.max() + 2))
    for d in range(int(depth.max()), 0, -1):
        level = order[bounds[d] : bounds[d + 1]]
        # What lies beside the spines was summed for every ancestor already.
        np.add.at(leaves, parent[level], leaves[level] - spines["n_leaves"].to_numpy()[level])
        np.add.at(saved, parent[level], saved[level] - spines["saved"].to_numpy()[level])
    return pa.table(
        {
            "key": spines["key"],
            "parent_key": spines["parent_key"],
            "conv_id": least,
            "depth": depth,
            "parent_conv_id": pa.array(least[parent], pa.int64(), mask=parent < 0),
            "n_convs": n_convs,
            "n_children": children,
            "n_leaves": leaves,
            "saved": saved,
            "ends_sha256": spines["ends_sha256"],
        }
    )


def _whole(fn, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``fn`` over all rows of a task as one table; nothing for none."""
    rows = [b for b in batches if b.num_rows]
    if rows:
        yield from fn(pa.Table.from_batches(rows)).to_batches()


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node of the trie of ``conversations`` (``key``, ``turns`` as
    lists of role and text; see ``with_turn_lists``).

    A node is named by its smallest member ``conv_id`` and its ``depth``;
    ``parent_conv_id`` is its parent's name (NULL for the root). ``n_convs``
    counts the conversations that begin with it, ``n_children`` and ``n_leaves``
    the nodes below it, ``saved_tokens`` sums, over its subtree, the characters
    of a node's last text times the conversations beyond the first, and
    ``ends_sha256`` digests the ids of the conversations that end there.

    A NULL or empty list of turns ends at the root; NULL roles and texts count as
    empty. Conversations without a key take no part, rows that repeat a key count each.
    Without any conversation there is no node. Turns are told apart
    by 64-bit hashes. ``key`` is an integer column."""
    turn_list = F.coalesce(F.col(turns), F.array().cast("array<struct<role:string,text:string>>"))
    read = lambda t, name: F.coalesce(t[name], F.lit(""))
    rows = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"),
        F.transform(turn_list, lambda t: F.xxhash64(read(t, "role"), read(t, "text"))).alias("path"),
        F.transform(turn_list, lambda t: F.char_length(read(t, "text"))).alias("chars"),
    )
    rows = materialize(rows.withColumn("node", F.unhex(F.md5(F.concat_ws(",", F.col("path").cast("array<string>"))))))

    sorted_ends = rows.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = sorted_ends.mapInArrow(digest_ends, ENDS)
    distinct = rows.groupBy("node").agg(F.first("path").alias("path"), F.first("chars").alias("chars"))
    n_turns = rows.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = (
        distinct.join(ends, "node").drop("node")
        .repartitionByRange(n_turns // SHARD_TURNS + 1, "path").sortWithinPartitions("path")
    )
    nodes = materialize(shards.mapInArrow(lambda batches: _whole(shard_nodes, batches), NODES))

    shared = nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
        F.first("chars").alias("chars"),
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256"]
    spines = materialize(shared.coalesce(1).mapInArrow(lambda batches: _whole(merged_spines, batches), NODES.removesuffix(", chars long")))
    own = nodes.where("key IS NULL")
    below = own.where("parent_key IS NOT NULL").drop("parent_conv_id").join(
        spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key"
    )
    return spines.select(*columns).unionByName(own.where("parent_key IS NULL").select(*columns)).unionByName(below.select(*columns))
