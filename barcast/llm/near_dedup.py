"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct runs of ``words`` consecutive words. Each of ``TREES``
independent trees sends a document down a path chosen by its minwise shingles: the branch taken at a
node is the shingle with the smallest hash under that node's hash function, so two documents take the
same branch with a probability equal to their similarity. Nodes with more than ``LEAF`` documents
branch further, down to ``DEPTH`` steps. Documents that share a leaf are compared; links are
confirmed on the complete shingle sets.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.components import connected_components
from barcast.llm.text import SPACED, hash_words, mixed, passes, prepare_python, stored

#: Independent trees. A pair at the threshold shares one tree's leaf with a probability of at least 0.26.
TREES = 16
#: Branchings taken before nodes are first counted, and at most.
STEM, DEPTH = 3, 6
#: Documents in a node that needs no more branching.
LEAF = 32
#: Shingles of the sets that a task compares with each other, or with those of another block.
BLOCK = 1 << 20

_SETS = "doc_id {id}, content bigint, check int, n_shingles bigint, shingles binary, stems array<bigint>, steps array<bigint>"
_FACTORS = np.random.default_rng(31).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's runs of ``words`` words, and the rows' offsets in them.

    A row with fewer words has its whole sequence as one run; a row without words has none.
    """
    hashes, offsets = hash_words(column, SPACED)
    counts = np.diff(offsets)
    runs = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], runs)
    length = np.repeat(np.minimum(counts, words), runs)
    out = length.astype(np.uint64)
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    for k in range(words):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + np.where(k < length, padded[at + k], np.uint64(0)))
    return out, ends


def _describe(words: int, id_type: pa.DataType):
    schema = pa.schema(
        [("doc_id", id_type), ("content", pa.int64()), ("check", pa.int32()), ("n_shingles", pa.int64())]
        + [("shingles", pa.binary()), ("stems", pa.list_(pa.int64())), ("steps", pa.list_(pa.int64()))]
    )

    def rows(ids, content, check, column):
        hashes, ends = shingle_hashes(column, words)
        some = np.flatnonzero(np.diff(ends))
        sizes, keys = np.zeros(len(column), np.int64), [None] * len(column)
        for i in some:
            own = np.sort(hashes[ends[i] : ends[i + 1]])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            sizes[i], keys[i] = len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest()
        least = np.zeros((TREES * DEPTH, len(column)), np.uint64)
        if len(some):
            for k, factor in enumerate(_FACTORS):
                least[k, some] = np.minimum.reduceat(hashes * factor, ends[some])
        least = mixed(least)
        levels = least.reshape(TREES, DEPTH, -1)
        path = np.repeat(np.arange(1, TREES + 1, dtype=np.uint64)[:, None], len(column), 1)
        nodes = []
        for level in range(DEPTH):
            path = mixed(path * np.uint64(0x9E3779B97F4A7C15) + levels[:, level])
            nodes.append(path)
        stems = nodes[STEM - 1].T.copy().view(np.int64)
        steps = np.stack(nodes[STEM:], axis=1).reshape(-1, len(column)).T.copy().view(np.int64)
        lists = lambda x: pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
        columns = [ids, content, check, sizes, pa.array(keys, pa.binary()), lists(stems), lists(steps)]
        return pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=schema)

    def run(batches):
        for batch in batches:
            for start, column in passes(batch.column(3), 1 << 20):
                yield rows(*(batch.column(k).slice(start, len(column)) for k in range(3)), column)

    return run


def _shingle_sets(words: int):
    """Rows (shingles, n, hashes) from rows (shingles, text): the distinct shingle hashes, sorted."""
    schema = pa.schema([("shingles", pa.binary()), ("n", pa.int64()), ("hashes", pa.binary())])

    def run(batches):
        for batch in batches:
            for start, column in passes(batch.column(1), 1 << 20):
                hashes, ends = shingle_hashes(column, words)
                own = [np.unique(hashes[i:j]) for i, j in pairwise(ends)]
                sizes = pa.array([len(x) for x in own], pa.int64())
                columns = [batch.column(0).slice(start, len(column)), sizes, pa.array([x.tobytes() for x in own], pa.binary())]
                yield pa.record_batch(columns, schema=schema)

    return run


def _confirm(percent: int):
    """Keep pairs (a, b) whose complete shingle sets reach the similarity."""

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _groups(batches):
    """The rows of each run of equal values in the first column, as one batch."""
    held = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(keys)] if len(keys) else []):
            if held and held[0].column(0)[0].as_py() != keys[start]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)


def _spanning_links(sizes: np.ndarray, hashes: np.ndarray, parts: np.ndarray, percent: int):
    """Compare all sets of a node; yield links (i, j) until no further link could join two ``parts``.

    Sets of the largest part come last, so the comparison ends once only they are left.
    """
    tokens = np.unique(hashes, return_inverse=True)[1]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(len(hashes), np.int32)
    for i in range(len(sizes) - 1):
        if (parts[i:] == parts[i]).all():
            continue
        own = tokens[ends[i] : ends[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[tokens[ends[i + 1] :]], ends[i + 1 : -1] - ends[i + 1])
        marked[own] = 0
        alike = 100 * common.astype(np.int64) >= percent * (sizes[i] + sizes[i + 1 :] - common)
        for j in np.flatnonzero(alike) + i + 1:
            if parts[i] != parts[j]:
                yield i, j
                parts[parts == parts[j]] = parts[i]


def _compare_nodes(percent: int):
    """Links (a, b) between the sets of every group of rows (group, shingles, component, n, hashes)."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def run(batches):
        for group in _groups(batches):
            parts = group.column(2).dictionary_encode().indices.to_numpy()
            order = np.argsort(np.bincount(parts)[parts], kind="stable")
            group, parts = group.take(pa.array(order)), parts[order].copy()
            hashes = np.frombuffer(b"".join(x.as_buffer() for x in group.column(4)), np.uint64)
            links = list(_spanning_links(group.column(3).to_numpy(), hashes, parts, percent))
            if links:
                yield pa.record_batch([group.column(1).take(pa.array(end)) for end in zip(*links, strict=True)], schema=schema)

    return run


def _leaves(sets: DataFrame) -> DataFrame:
    """Rows (node, shingles) of all leaves that hold more than one distinct set."""
    below = [F.slice("steps", F.col("tree") * (DEPTH - STEM) + 1, DEPTH - STEM).alias("steps")]
    rows = sets.select("shingles", "steps", F.posexplode("stems").alias("tree", "node")).select("node", "shingles", *below)
    rows = rows.dropDuplicates(["node", "shingles"])
    leaves = None
    for level in range(STEM, DEPTH + 1):
        sizes = rows.groupBy("node").count().where("count > 1")
        rows = stored(rows.join(sizes, "node"), "nodes")
        small = rows.where(F.col("count") <= LEAF) if level < DEPTH else rows
        leaves = small.select("node", "shingles") if leaves is None else leaves.union(small.select("node", "shingles"))
        crowded = rows.where(F.col("count") > LEAF)
        if level == DEPTH or crowded.isEmpty():
            return leaves
        rows = crowded.select(F.element_at("steps", level - STEM + 1).alias("node"), "shingles", "steps")


def duplicate_sets(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Components (node, component) of distinct shingle sets that are linked to another one.

    First every set is compared with the smallest set of the leaves it is in. This joins most copies at
    a cost that grows with a leaf's size, not its square. Leaves that still hold several components are
    then compared exhaustively, each inside a task that returns only links between components.
    """
    leaves = _leaves(sets)
    heads = leaves.groupBy("node").agg(F.min("shingles").alias("a"))
    near = leaves.join(heads, "node").where("shingles <> a").groupBy("a", F.col("shingles").alias("b")).count()
    near = stored(near.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")), "pairs")

    members = leaves.select("shingles").distinct()
    chosen = sets.join(members, "shingles", "left_semi").groupBy("shingles").agg(F.min(F.struct("content", "check")).alias("of"))
    texts = docs.join(chosen.select("shingles", "of.*"), ["content", "check"]).select("shingles", "text")
    texts = texts.dropDuplicates(["shingles"])
    hashed = stored(texts.mapInArrow(_shingle_sets(words), "shingles binary, n bigint, hashes binary"), "sets")

    pairs = near.select("a", "b")
    for end in ("a", "b"):
        pairs = pairs.join(hashed.select(F.col("shingles").alias(end), F.col("hashes").alias(f"hashes_{end}")), end)
    pairs = pairs.select("a", "b", "hashes_a", "hashes_b").mapInArrow(_confirm(percent), "a binary, b binary")
    joined = connected_components(stored(pairs, "links"))

    rows = _undecided(leaves, hashed.select("shingles", "n"), joined)
    rows = rows.join(hashed.select("shingles", "n", "hashes"), "shingles").select("group", "shingles", "component", "n", "hashes")
    rows = rows.repartition("group").sortWithinPartitions("group")
    return _merged(joined, stored(rows.mapInArrow(_compare_nodes(percent), "a binary, b binary"), "links"))


def _undecided(leaves: DataFrame, sizes: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows (group, shingles, component) of the leaves that hold several components.

    Leaves with the same members count once. A leaf with more than ``BLOCK`` shingles is cut into blocks,
    and every two blocks form a group, so that no task holds a whole crowd.
    """
    parts = sizes.join(joined, sizes["shingles"] == joined["node"], "left")
    parts = parts.select("shingles", "n", F.coalesce("component", "shingles").alias("component"))
    rows = stored(leaves.join(parts, "shingles"), "open")
    members = [F.bit_xor(F.xxhash64("shingles", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    nodes = rows.groupBy("node").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.sum("n").alias("total"), *members
    )
    nodes = nodes.where("least <> most").groupBy("members_0", "members_1", "total").agg(F.min("node").alias("node"))
    nodes = nodes.select("node", F.ceil(F.col("total") / BLOCK).alias("blocks"))
    rows = rows.join(nodes, "node").withColumn("block", F.pmod(F.xxhash64("shingles"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    group = F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("group")
    return rows.where("blocks = 1 or block <> other").select(group, "shingles", "component")


def _merged(joined: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links: the graph of the old components is contracted, not that of their sets."""
    if links.isEmpty():
        return joined
    for end in ("a", "b"):
        links = links.join(joined.withColumnRenamed("node", end), end, "left")
        links = links.withColumn(end, F.coalesce("component", end)).drop("component")
    larger = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("larger"))
    moved = joined.join(larger, "component", "left").select("node", F.coalesce("larger", "component").alias("component"))
    return stored(moved.union(larger.select("component", "larger")).distinct(), "components")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept) for every row of ``docs(doc_id, text)``.

    Two documents are linked when their sets share at least ``percent`` per cent of their union.
    ``component_id`` is the smallest ``doc_id`` reachable over links, ``kept`` marks that document.
    Documents without words (null, empty or blank texts) have ``n_shingles`` 0, are linked to nothing
    and are kept. Equal sets are always linked. Rows that repeat an id each get a row of their own; a
    row with a null id belongs to its component but never names it unless all its ids are null.
    Columns other than the two are ignored.
    """
    prepare_python(docs.sparkSession)
    docs = docs.select("doc_id", F.xxhash64("text").alias("content"), F.hash("text").alias("check"), "text")
    id_type = dict(docs.dtypes)["doc_id"]
    arrow_id = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    sets = stored(docs.mapInArrow(_describe(words, arrow_id), _SETS.format(id=id_type)), "shingles")
    filled = sets.where("shingles is not null")
    parts = duplicate_sets(docs, filled, words, percent)
    named = filled.groupBy("shingles").agg(F.min("doc_id").alias("first"))
    named = named.join(parts, named["shingles"] == parts["node"], "left").select(
        "shingles", "first", F.coalesce("component", "shingles").alias("component")
    )
    named = stored(named, "named")
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(names, "component").select("shingles", "component_id")
    out = sets.select("doc_id", "n_shingles", "shingles").join(named, "shingles", "left")
    component = F.when(F.col("shingles").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
