"""The trie of conversations that begin alike, as one row per distinct beginning.

Every turn becomes an id, a conversation becomes its row of ids, and rows are dealt to shards by ranges of their
order. A shard sorts its rows as a padded matrix and finds, column by column, where a new beginning starts;
all figures of a trie node are then sums over a run of rows. A node that spans a shard's edge is summed from the
parts of several shards. For that, each shard knows how much its edge rows share with the neighbouring shards'.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.text import stored
from barcast.session import cut_lineage, ship_code

#: Columns of the id matrix that one sort looks at; only rows still tied need the next ones.
SORT_COLUMNS = 16
#: Ids of conversations that end at a node travel in pieces of so many, if the node spans several shards.
ENDS_PER_ROW = 1 << 16
#: Turns that one shard sorts in memory; a longer conversation is still taken whole.
TURNS_PER_SHARD = 1 << 20
#: Nodes that leave a shard at once.
NODES_PER_BATCH = 1 << 14

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PARTS = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("shard", pa.int32()), ("piece", pa.int32())]
    + [(name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", *_SUMS)]
    + [("ends", pa.string()), ("ends_sha256", pa.string())]
)
_SPARK_TYPES = {pa.binary(): "binary", pa.int32(): "int", pa.int64(): "bigint", pa.string(): "string"}
_NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows (conv_id, path, sizes): two hashes per turn, in order, and the turns' lengths in code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.shiftrightunsigned(F.xxhash64(role, text), 1).alias("a"),
            F.shiftrightunsigned(F.xxhash64(F.lit(1), text, role), 1).alias("b"),
            F.char_length(text).alias("size"),
        ).alias("t"),
    ).where("conv_id is not null")
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return ordered.select(
        F.col("conv_id").cast("long"),
        F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("path"),
        F.transform("t", lambda t: t["size"]).alias("sizes"),
    )


def with_shared_edges(rows: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: turns that a shard's first and last row share with the neighbouring rows; -1 for none."""
    row = F.struct("path", "conv_id")
    edges = rows.groupBy("shard").agg(F.min(row)["path"].alias("first"), F.max(row)["path"].alias("last"))
    shared = lambda a, b: F.floor(F.array_position(F.concat(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.array(F.lit(False))), False) / 2 - 0.5)
    order = Window.orderBy("shard")  # one row per shard
    known = edges.select(
        "shard",
        F.coalesce(shared(F.lag("last").over(order), F.col("first")), F.lit(-1)).cast("int").alias("before"),
        F.coalesce(shared(F.col("last"), F.lead("first").over(order)), F.lit(-1)).cast("int").alias("after"),
    )
    return rows.join(F.broadcast(known), "shard")


def sorted_rows(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, convs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows by their turns, then by conversation, and how many turns each shares with the one before.

    ``ids`` holds two hashes per turn; row i has ``lengths[i]`` turns from ``starts[i]`` on. Rows are padded with
    -1, so a conversation comes before those that go on from it.
    """
    order = np.argsort(convs, kind="stable")
    shared, group = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    todo, column = np.arange(len(order)), 0  # places in the order whose rows aren't told apart yet, by group
    while len(todo) > 1:
        rows, at = order[todo], column + np.arange(SORT_COLUMNS)
        inside = at < lengths[rows][:, None]
        matrix = np.full((len(rows), SORT_COLUMNS, 2), -1, np.int64)
        matrix[inside] = ids[(starts[rows][:, None] + at)[inside]]
        longer = lengths[rows] > column + SORT_COLUMNS
        by = np.lexsort((longer, *matrix.reshape(len(rows), -1).T[::-1], group[todo]))
        order[todo], matrix, longer = rows[by], matrix[by], longer[by]
        changed = np.logical_or.accumulate((matrix[1:] != matrix[:-1]).any(axis=2), axis=1)
        together = group[todo[1:]] == group[todo[:-1]]
        left = np.minimum(lengths[order[todo[1:]]], lengths[order[todo[:-1]]]) - column
        shared[todo[1:]] += np.where(together, np.minimum((~changed).sum(axis=1), left), 0)
        tied = together & ~changed[:, -1] & longer[1:] & longer[:-1]
        group[todo] = np.concatenate(([0], np.cumsum(~tied)))
        todo = todo[np.concatenate((tied, [False])) | np.concatenate(([False], tied))]
        column += SORT_COLUMNS
    return order, shared


def shard_nodes(ids, starts, lengths, sizes, convs, before: int, after: int):
    """One shard's trie nodes, depth by depth, as (columns, conversations that end at each node).

    A column ``node`` names only the nodes that go on in a neighbouring shard.
    """
    order, shared = sorted_rows(ids, starts, lengths, convs)
    starts, lengths, convs, n = starts[order], lengths[order], convs[order], len(order)
    shared[0] = before
    leaf = np.concatenate((shared[1:], [after])) < lengths  # the last row of a childless node
    if after < 0:
        leaf[-1] = True
    totals = np.concatenate(([0], np.cumsum(sizes)))
    end = totals[starts + lengths]
    names = {row: hashlib.blake2b(digest_size=16) for row in {0, n - 1}}
    active, depth, above = np.arange(n), 0, None
    while len(active):
        starting = shared[active] < depth
        first = np.flatnonzero(starting | (active == 0))
        heads, last = active[first], active[np.concatenate((first[1:], [len(active)])) - 1]
        rest = end[active] - totals[starts[active] + max(0, depth - 1)]  # text from this depth on
        own = np.where(starting, rest, end[active] - totals[starts[active] + np.maximum(shared[active], 0)])
        total = lambda values: np.add.reduceat(values.astype(np.int64), first)
        node = np.full(len(first), None, object)
        for row, name in names.items():
            if depth <= lengths[row]:
                if depth:
                    name.update(ids[starts[row] + depth - 1].tobytes())
                at = np.searchsorted(heads, row, "right") - 1
                if (heads[at] == 0 and before >= depth) or (last[at] == n - 1 and after >= depth):
                    node[at] = name.digest()
        conv = np.minimum.reduceat(convs[active], first)
        parent, parent_conv = np.full(len(first), None, object), np.full(len(first), -1)
        if depth:
            up = np.searchsorted(above[0], heads, "right") - 1
            parent, parent_conv = above[1][up], above[2][up]
        columns = {
            "node": node,
            "parent": parent,
            "depth": np.full(len(first), depth),
            "conv_id": conv,
            "parent_conv_id": parent_conv,
            "n_convs": total(np.ones(len(active))),
            "n_children": total((lengths[active] > depth) & (shared[active] <= depth)),
            "n_leaves": total(leaf[active]),
            "saved_tokens": total(rest - own),
        }
        ending = total(lengths[active] == depth)
        yield columns, [convs[active[a : a + k]] for a, k in zip(first, ending, strict=True)]
        above, depth = (heads, node, conv), depth + 1
        active = active[lengths[active] >= depth]


def _pieces(shard: int, columns: dict, ends: list):
    """The rows of ``_PARTS`` for some nodes; where a node isn't complete, its ending conversations are listed."""
    text = lambda found: ",".join(map(str, found.tolist()))
    partial = np.array([name is not None for name in columns["node"]], bool)
    digests = [
        None if part else hashlib.sha256(text(e).encode()).hexdigest() if len(e) else _NO_ENDS
        for part, e in zip(partial, ends, strict=True)
    ]
    lists = [text(e[:ENDS_PER_ROW]) if part else None for part, e in zip(partial, ends, strict=True)]
    yield pa.RecordBatch.from_pydict(
        columns | {"shard": [shard] * len(ends), "piece": [0] * len(ends), "ends": lists, "ends_sha256": digests}, _PARTS
    )
    for i in np.flatnonzero(partial):
        for piece, at in enumerate(range(ENDS_PER_ROW, len(ends[i]), ENDS_PER_ROW), 1):
            row = {name: [None] for name in _PARTS.names} | {
                "node": [columns["node"][i]], "shard": [shard], "piece": [piece], "ends": [text(ends[i][at : at + ENDS_PER_ROW])]
            }
            yield pa.RecordBatch.from_pydict(row, _PARTS)


def _shard(batches):
    """Read one shard and give its nodes."""
    found = [batch for batch in batches if len(batch)]
    if not found:
        return
    rows = pa.Table.from_batches(found).combine_chunks()
    path, size = (rows[name].combine_chunks() for name in ("path", "sizes"))
    lengths = size.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    ids = path.flatten().to_numpy().reshape(-1, 2)
    shard, before, after = (rows[name][0].as_py() for name in ("shard", "before", "after"))
    waiting, ends = [], []
    for columns, ending in shard_nodes(ids, starts, lengths, size.flatten().to_numpy(), rows["conv_id"].to_numpy(), before, after):
        waiting.append(columns)
        ends += ending
        if len(ends) >= NODES_PER_BATCH:
            yield from _pieces(shard, {k: np.concatenate([c[k] for c in waiting]) for k in columns}, ends)
            waiting, ends = [], []
    if ends:
        yield from _pieces(shard, {k: np.concatenate([c[k] for c in waiting]) for k in waiting[0]}, ends)


def _list_digests(batches):
    """SHA-256 of each node's listed conversations, which arrive in order; nothing but the digest is kept."""
    node, digest, empty = None, None, True
    for batch in batches:
        for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if name != node:
                if node is not None:
                    yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest, empty = name, hashlib.sha256(), True
            if ends:
                digest.update(("" if empty else ",").encode() + ends.encode())
                empty = False
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    A beginning is the first ``depth`` turns; the root has none. Its members are the conversations that start with
    it. Per node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``, the same of the node above (null
    for the root); ``n_convs``, its members; ``n_children``; ``n_leaves``, childless nodes from it on down;
    ``saved_tokens``, the characters from it on down that needn't be stored again for members that share them; and
    ``ends_sha256``, a digest of the members that end there, listed by id with commas.

    Turns without a number come first; a null role or text is empty. Turns with the same number follow each other
    in an order given by their content, and a repeated row is a turn of its own. ``conversations(conv_id)`` may
    name conversations without turns, which belong to the root. Ids must be whole numbers; rows without one are left
    out, other columns are ignored, and without conversations there is no node.
    """
    ship_code()
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    shards = 1 + (paths.agg(F.sum(F.size("sizes"))).first()[0] or 0) // TURNS_PER_SHARD
    shards = max(shards, paths.sparkSession.sparkContext.defaultParallelism)
    dealt = cut_lineage(paths.repartitionByRange(shards, "path", "conv_id")).withColumn("shard", F.spark_partition_id())
    schema = ", ".join(f"{f.name} {_SPARK_TYPES[f.type]}" for f in _PARTS)
    nodes = stored(with_shared_edges(dealt).mapInArrow(_shard, schema), "trie-nodes")

    parts = nodes.where("node is not null")
    listed = parts.select("node", "shard", "piece", "ends").repartition("node").sortWithinPartitions("node", "shard", "piece")
    digests = listed.mapInArrow(_list_digests, "node binary, ends_sha256 string")
    sums = parts.groupBy("node").agg(
        *[F.min(name).alias(name) for name in ("parent", "depth", "conv_id")], *[F.sum(name).alias(name) for name in _SUMS]
    )
    joined = stored(sums.join(digests, "node"), "trie-nodes-joined")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    whole = nodes.where("node is null")
    below = whole.drop("node", "shard", "piece", "ends", "parent_conv_id").unionByName(joined.drop("node"))
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        whole.where("parent is null and depth > 0").select(*columns)
        .unionByName(below.where("parent is not null").join(above, "parent").select(*columns))
        .unionByName(below.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    )
