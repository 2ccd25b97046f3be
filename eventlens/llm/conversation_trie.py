"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.ranks import add_rank
from eventlens.session import cut_lineage

#: A turn in a path: 12 bytes of its hash, then 4 bytes with the length of its text.
TURN = 16
#: Copies joined into one row, and paths whose trie is built in memory at once.
COPIES, PATHS, PATH_BYTES = 1024, 50_000, 32 << 20

NODE = {
    "key": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(), "parent_key": pa.binary(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "all_bytes": pa.int64(), "once_bytes": pa.int64(),
    "ends": pa.string(), "first": pa.binary(), "last": pa.binary(), "place": pa.int64(),
}
NODE_KINDS = ", ".join(f"{name} {({pa.binary(): 'binary', pa.string(): 'string'}).get(kind, 'long')}" for name, kind in NODE.items())


def number_turns(turns: DataFrame, id_col: str, turn_col: str, *ties: str) -> DataFrame:
    """Add `place`, the number of turns before each one in its conversation, NULL turns first.

    A long conversation is ranked in stretches of its turn numbers.
    """
    stretch = F.coalesce(F.floor(F.col(turn_col) / 1024).cast("long"), F.lit(-(2**62)))
    order = [F.col(name).asc_nulls_first() for name in (turn_col, *ties)]
    return add_rank(turns.withColumn("_stretch", stretch), "place", "_stretch", order, [id_col]).drop("_stretch")


def shared_turns(left: bytes, right: bytes) -> int:
    """How many turns two paths have in common at their start."""
    low, high = 0, min(len(left), len(right)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if left[: middle * TURN] == right[: middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def turn_bytes(path: bytes, depth: int) -> int:
    return int.from_bytes(path[depth * TURN - 4 : depth * TURN])


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each prefix of a path, from the empty one on."""
    running, keys = hashlib.blake2b(digest_size=16), []
    for depth in range(len(path) // TURN + 1):
        running.update(path[(depth - 1) * TURN : depth * TURN] if depth else b"")
        keys.append(running.digest())
    return keys


def join_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows `path`, `conv_id`, `more` in this order to one row for each run of up to COPIES equal paths."""

    def row(path: bytes, ids: list[int], more: bool) -> tuple:
        return path, ids[0], len(ids), more, ",".join(map(str, ids))

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["path", "conv_id", "n", "more", "ids"])

    path, ids, has_more = None, [], False
    for batch in batches:
        rows = []
        for found, conv_id, more in zip(*(column.to_pylist() for column in batch.columns)):
            if ids and (found != path or len(ids) == COPIES):
                rows.append(row(path, ids, has_more))
                ids = []
            path, has_more = found, more
            ids.append(conv_id)
        if rows:
            yield packed(rows)
    if ids:
        yield packed([row(path, ids, has_more)])


class Tree:
    """A component of neighbouring paths, and the node at depth `top` under which they all are."""

    __slots__ = ("low", "high", "top", "conv_id", "n", "children", "leaves", "all_bytes", "once_bytes", "ends", "waiting")

    def __init__(self, at: int, path: bytes, conv_id: int, n: int, more: bool, ends: str | None):
        self.low = self.high = at
        self.top = len(path) // TURN
        self.conv_id, self.n, self.ends = conv_id, n, ends
        self.children = self.leaves = int(more)
        self.all_bytes = self.once_bytes = 0
        self.waiting: list[int] = []


def build_forest(paths: list[tuple]) -> dict[str, list]:
    """All nodes of the trie over some sorted, distinct paths (path, conv_id, n, more, ends).

    Edges between neighbours are taken from the deepest common prefix up.
    Each joins two components, whose tops rise to that depth and become one
    branching node.  Nodes above the first or the last path may go on in the
    neighbouring parts of the order; they carry a `key` by which they are
    added up, and so do the parents of their children.
    """
    nodes: dict[str, list] = {name: [] for name in NODE}
    trees = [Tree(at, *path) for at, path in enumerate(paths)]
    owner, last = list(range(len(paths))), len(paths) - 1
    edge_keys = {0: prefix_keys(paths[0][0]), last: prefix_keys(paths[last][0])}

    def find(at: int) -> int:
        while owner[at] != at:
            owner[at] = owner[owner[at]]
            at = owner[at]
        return at

    def rise(tree: Tree, depth: int) -> None:
        """Write the nodes from the tree's top down to just below `depth`."""
        while tree.top > depth:
            size = turn_bytes(paths[tree.low][0], tree.top) if tree.top else 0
            tree.all_bytes += tree.n * size
            tree.once_bytes += size
            tree.leaves += not tree.children
            edge = 0 if tree.low == 0 else last if tree.high == last else None
            key = None if edge is None else edge_keys[edge][tree.top]
            for child in tree.waiting:
                nodes["parent_conv_id"][child], nodes["parent_key"][child] = tree.conv_id, key
            tree.waiting = [len(nodes["key"])]
            values = (key, tree.top, tree.conv_id, None, None, tree.n, tree.children, tree.leaves)
            values += (tree.all_bytes, tree.once_bytes, tree.ends, None, None, None)
            for column, value in zip(nodes.values(), values):
                column.append(value)
            tree.top, tree.children, tree.ends = tree.top - 1, 1, None

    depths = [0, *(shared_turns(a[0], b[0]) for a, b in zip(paths, paths[1:]))]
    for right in sorted(range(1, len(paths)), key=lambda at: -depths[at]):
        one, other = find(right - 1), find(right)
        tree, joined = trees[one], trees[other]
        rise(tree, depths[right])
        rise(joined, depths[right])
        if len(tree.waiting) < len(joined.waiting):
            tree.waiting, joined.waiting = joined.waiting, tree.waiting
        tree.waiting += joined.waiting
        tree.high, tree.conv_id, tree.ends = joined.high, min(tree.conv_id, joined.conv_id), tree.ends or joined.ends
        for name in ("n", "children", "leaves", "all_bytes", "once_bytes"):
            setattr(tree, name, getattr(tree, name) + getattr(joined, name))
        owner[other] = one
        trees[other] = None
    rise(trees[find(0)], -1)
    return nodes


def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries over stretches of the sorted rows of `join_copies`, each followed by a row with its `first` and `last` path."""

    def packed(paths: list[tuple], number: int) -> pa.RecordBatch:
        nodes = build_forest(paths)
        for name, column in nodes.items():
            column.append({"first": paths[0][0], "last": paths[-1][0], "place": TaskContext.get().partitionId() << 32 | number}.get(name))
        return pa.RecordBatch.from_arrays([pa.array(nodes[name], kind) for name, kind in NODE.items()], list(NODE))

    def distinct() -> Iterator[tuple]:
        path, first, total, has_more, running = None, 0, 0, False, hashlib.sha256()
        for batch in batches:
            for found, conv_id, n, more, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if found != path:
                    if total:
                        yield path, first, total, has_more, None if has_more else running.hexdigest()
                    path, first, total, has_more, running = found, conv_id, 0, more, hashlib.sha256()
                running.update(("," if total else "").encode() + ids.encode())
                total += n
        if total:
            yield path, first, total, has_more, None if has_more else running.hexdigest()

    paths, size, number = [], 0, 0
    for path in distinct():
        paths.append(path)
        size += len(path[0])
        if len(paths) == PATHS or size > PATH_BYTES:
            yield packed(paths, number)
            paths, size, number = [], 0, number + 1
    if paths:
        yield packed(paths, number)


def seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring tries both counted, as negative nodes: `before` is the last path of one, `first` begins the next."""
    for batch in batches:
        for before, first in zip(*(column.to_pylist() for column in batch.columns)):
            shared = shared_turns(before, first)
            once, rows = 0, []
            for depth, key in reversed(list(enumerate(prefix_keys(first)[: shared + 1]))):
                once += turn_bytes(first, depth) if depth else 0
                rows.append((key, depth, 0, -int(depth < shared), -int(len(before) == shared * TURN), 0, -once))
            names = ["key", "depth", "n_convs", "n_children", "n_leaves", "all_bytes", "once_bytes"]
            columns = [pa.array(values, NODE[name]) for name, values in zip(names, zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, names)


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Every distinct opening of the conversations as a node of one trie.

    A node at depth d stands for a sequence of d turns (role and text); its
    members are the conversations that begin with it.  Turns that only one
    conversation has at their place end what it shares, so only the turns up
    to there are compared: as paths of hashes, sorted over all tasks.  Common
    prefixes of neighbours are the edges of a forest that a union-find joins
    from the deepest up (`build_forest`); the forests of all stretches are
    then added up along their seams.

    Returns per node: `conv_id` (its smallest member), `depth`,
    `parent_conv_id` (of the node above; NULL at the root), `n_convs`,
    `n_children`, `n_leaves`, `saved_tokens` (over the nodes below and
    itself, (`n_convs` - 1) times the UTF-8 bytes of the last text) and
    `ends_sha256` (of the ascending ids, joined by commas, of conversations
    that end here).  NULL roles and texts count as empty ones, rows without a
    conversation as none, and turns with equal numbers follow each other in a
    fixed order of their content.  `conversations` may name ids without any
    turn, which belong to the root alone.  No conversations give no nodes.

    A path takes 16 bytes a turn and must fit into a task's memory.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    hashed = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    content = F.concat(F.substring(hashed, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), content.alias("content"))
    rows = cut_lineage(rows.where("conv_id IS NOT NULL"), "turns")
    rows = cut_lineage(number_turns(rows, "conv_id", "turn", "content").drop("turn"), "places")

    alone = rows.groupBy("place", "content").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).where("n = 1")
    alone = alone.groupBy("conv_id").agg(F.min("place").alias("alone_from"))
    sizes = rows.groupBy("conv_id").agg(F.count("*").alias("turns")).join(alone, "conv_id", "left")
    rows = rows.join(sizes, "conv_id")
    shared = F.col("alone_from").isNull() | (F.col("place") <= F.col("alone_from"))
    path = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "content"))), lambda x: x["content"]), "")
    members = rows.where(shared).groupBy("conv_id").agg(
        F.unhex(path).alias("path"), (F.max("turns") > F.coalesce(F.max("alone_from") + 1, F.max("turns"))).alias("more")
    )
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        members = members.join(ids, "conv_id", "full")
    members = members.select(F.coalesce("path", F.lit(b"")).alias("path"), "conv_id", F.coalesce("more", F.lit(False)).alias("more"))

    members = cut_lineage(members, "paths").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    copies = cut_lineage(members.mapInArrow(join_copies, "path binary, conv_id long, n long, more boolean, ids string"), "copies")
    copies = copies.repartitionByRange("path").sortWithinPartitions("path", "conv_id")
    forests = cut_lineage(copies.mapInArrow(build_forests, NODE_KINDS), "forests")

    edges = forests.where("place IS NOT NULL").select("first", F.expr("lag(last) OVER (ORDER BY place)").alias("before"))
    counts = ["n_convs", "n_children", "n_leaves", "all_bytes", "once_bytes"]
    twice = edges.where("before IS NOT NULL").select("before", "first").mapInArrow(
        seams, "key binary, depth long, " + ", ".join(f"{name} long" for name in counts)
    )
    nodes = forests.where("place IS NULL").drop("first", "last", "place")
    spine = nodes.where("key IS NOT NULL").unionByName(twice, allowMissingColumns=True).groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), F.max("ends").alias("ends"),
        *(F.sum(name).alias(name) for name in counts),
    )
    spine = cut_lineage(spine, "spine")
    nodes = nodes.where("key IS NULL").unionByName(spine, allowMissingColumns=True)
    parents = spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    nodes = nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("all_bytes") - F.col("once_bytes")).alias("saved_tokens"), "ends",
    )
    last = F.col("place") + 1 == F.col("turns")
    chains = rows.where(~shared).select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        F.when(last, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends"),
    )
    ends = F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.unionByName(chains).select("*", ends).drop("ends")
