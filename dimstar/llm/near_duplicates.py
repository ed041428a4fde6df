"""Find near-duplicate texts by a chosen-path similarity join.

Each distinct text takes part in several trees. In a tree, a text's minwise
tokens name the branches it follows; texts on the same branch form a node and
are compared there. Sketches propose the likeliest pairs that hold a node
together, and full shingle sets decide on them. Texts that may have more links
are then compared by their full shingle sets with all of their node that are in
other groups, so no estimate leaves a link out between groups still apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.llm import text as tx
from dimstar.llm.components import connected_components
from dimstar.llm.shared import checkpoint

#: Minwise tokens in a sketch; one byte of each is kept.
TOKENS = 128
#: A pair of similarity 0.8 misses one tree's first branch with probability 0.2, all eight with 3e-6.
TREES = 8
#: Rows whose sketches are all compared; larger nodes branch further first.
SMALL_NODE = 256
#: Branches that each text follows from a node that is branched further. With two, a pair of
#: similarity 0.8 stays together in a tree with probability 0.75, however deep the tree is.
BRANCHES = 2
#: Shingles that one task holds of a node, a row counting as so many besides its own.
NODE_SIZE, ROW_SIZE = 2_000_000, 500
#: Estimates have a standard error of 0.035. A pair this much below the limit is no link.
LEAST = 0.12

_random = np.random.Generator(np.random.PCG64(5))
_FACTORS = _random.integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FEATURES = "n_shingles bigint, key_a bigint, key_b bigint, sketch binary, paths array<bigint>"


def shingle_set(data: np.ndarray | None, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, A-Z lower-cased; a shorter text is one run."""
    if data is None:
        return np.zeros(0, np.uint64)
    words = tx.word_hashes(tx.LOWER[data])
    return np.unique(tx.hash_windows(words, min(size, len(words)))) if len(words) else words


def _minwise(shingles: np.ndarray) -> np.ndarray:
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        block = shingles[start:start + 1024, None] * _FACTORS
        np.minimum(least, block.min(axis=0), out=least)
    return tx.mix(least)


def _features(texts: pa.Array, size: int) -> dict:
    out = {name: [] for name in ("n_shingles", "key_a", "key_b", "sketch", "paths")}
    for data in tx.byte_texts(texts):
        shingles = shingle_set(data, size)
        tokens = _minwise(shingles)
        out["n_shingles"].append(len(shingles))
        out["key_a"].append(int(shingles.sum(dtype=np.uint64).astype(np.int64)))
        out["key_b"].append(int(tx.mix(shingles).sum(dtype=np.uint64).astype(np.int64)))
        out["sketch"].append(tokens.astype(np.uint8).tobytes())
        out["paths"].append(tokens[:TREES].astype(np.int64))
    return out


def _similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity of each pair of sketches, corrected for bytes that agree by chance."""
    equal = np.empty((len(left), len(right)), np.float32)
    for start in range(0, len(left), 32):
        block = left[start:start + 32, None, :] == right[None, :, :]
        equal[start:start + 32] = np.count_nonzero(block, axis=2)
    return (equal / TOKENS - 1 / 256) / (1 - 1 / 256)


def _best_forest(similarity: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """The likeliest pairs that join all rows which pairs of at least ``least`` join."""
    best, nearest = similarity[0].copy(), np.zeros(len(similarity), np.int64)
    left = np.ones(len(similarity), bool)
    left[0] = False
    while left.any():
        row = int(np.where(left, best, -np.inf).argmax())
        if best[row] >= least:
            yield int(nearest[row]), row
        left[row] = False
        closer = similarity[row] > best
        best[closer], nearest[closer] = similarity[row][closer], row


def _compare(ids: np.ndarray, sketches: np.ndarray, limit: float) -> Iterator[tuple[int, int, bool]]:
    """The likeliest pairs that hold the rows together, and whether there may be links besides them."""
    similarity = _similarity(sketches, sketches)
    np.fill_diagonal(similarity, 0)
    some = np.flatnonzero((similarity >= limit - LEAST).any(axis=0))
    if not len(some):
        return
    some = some[np.argsort(ids[some], kind="stable")]
    ids, similarity = ids[some], similarity[np.ix_(some, some)]
    forest = list(_best_forest(similarity, limit - LEAST))
    more = np.count_nonzero(similarity >= limit - LEAST) > 2 * len(forest)
    for a, b in forest:
        yield ids[a], ids[b], more


def _search(ids: np.ndarray, sketches: np.ndarray, limit: float, seed: int) -> Iterator[tuple[int, int, bool]]:
    """Branch a node until its parts are small or of one kind, and compare those."""
    if len(ids) <= SMALL_NODE:
        yield from _compare(ids, sketches, limit)
        return
    for token in np.random.Generator(np.random.PCG64(seed)).choice(TOKENS, BRANCHES, replace=False):
        order = np.argsort(sketches[:, token], kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(sketches[order, token])) + 1):
            if len(part) > len(ids) // 2:
                yield from _compare(ids[part], sketches[part], limit)
            elif len(part) > 1:
                yield from _search(ids[part], sketches[part], limit, seed + 1 + int(token))


def _nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of each node of two or more; the first column names the node, whose rows follow each other."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(nodes)) + 1).tolist(), len(nodes)]
        for start, end in zip(cuts, cuts[1:]):
            if start or nodes[0] != last:
                if len(held) > 1 or held and held[0].num_rows > 1:
                    yield pa.concat_batches(held)
                held = []
            if end - start > 1 or start == 0 or end == len(nodes):
                held.append(batch.slice(start, end - start))
        last = nodes[-1]
    if len(held) > 1 or held and held[0].num_rows > 1:
        yield pa.concat_batches(held)


def _likeliest(batches: Iterable[pa.RecordBatch], limit: float) -> Iterator[pa.RecordBatch]:
    """Pairs to confirm first among rows (node, id, sketch)."""
    for node in _nodes(batches):
        found: dict[tuple[int, int], bool] = {}
        sketches = np.frombuffer(b"".join(node.column(2).to_pylist()), np.uint8).reshape(-1, TOKENS)
        for a, b, more in _search(node.column(1).to_numpy(), sketches, limit, abs(node.column(0)[0].as_py())):
            pair = min(a, b), max(a, b)
            found[pair] = found.get(pair, False) or more
        if found:
            a, b = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(map(bool, found.values()), pa.bool_())],
                names=["a", "b", "more"])


def _between_groups(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all groups with a link between any of their rows.

    Each row is led by its shingles to all rows that hold some of them. Those of
    the largest group are reached from the others.
    """
    group = np.unique(groups, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingles, kind="stable")]
    count = np.bincount(shingles)
    first = np.cumsum(count) - count
    for row in np.flatnonzero(group != np.bincount(group).argmax()).tolist():
        if (group == group[row]).all():
            return
        own = shingles[ends[row] - sizes[row]:ends[row]]
        n = count[own]
        at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        linked = (common > 0) & (100 * common >= percent * (sizes[row] + sizes - common))
        for other in np.flatnonzero(linked & (group != group[row])).tolist():
            if group[other] != group[row]:
                yield row, other
                group[group == group[other]] = group[row]


def _remaining(batches: Iterable[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between groups still apart among rows (node, id, group, text)."""
    for node in _nodes(batches):
        ids, groups = node.column(1).to_numpy(), node.column(2).to_numpy()
        if (groups == groups[0]).all():
            continue
        sets = [shingle_set(data, size) for data in tx.byte_texts(node.column(3))]
        links = np.array(list(_between_groups(groups, sets, percent)), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], names=["a", "b"])


def _confirm(left: pa.Array, right: pa.Array, size: int, percent: int) -> dict:
    linked = []
    for a, b in zip(tx.byte_texts(left), tx.byte_texts(right)):
        a, b = shingle_set(a, size), shingle_set(b, size)
        common = len(np.intersect1d(a, b, assume_unique=True))
        linked.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
    return {"linked": linked}


def _placed(texts: DataFrame) -> DataFrame:
    """``texts`` once for each ``node`` that a text is compared in, none of which is too large for a task.

    Larger nodes branch by further tokens. One that a token leaves mostly whole
    is cut into blocks, and each two blocks make a node, so all its rows meet.
    """
    rows = (texts.select("*", F.posexplode("paths").alias("_tree", "_path"))
            .withColumns({"node": F.xxhash64("_tree", "_path"), "_above": F.lit(None).cast("bigint")})
            .drop("_tree", "_path", "paths"))
    placed = []
    while True:
        large = checkpoint(rows.groupBy("node").agg(F.sum(F.col("n_shingles") + ROW_SIZE).alias("_size"))
                           .where(F.col("_size") > NODE_SIZE))
        if large.isEmpty():
            return reduce(DataFrame.union, placed, rows.drop("_above"))
        rows = rows.join(F.broadcast(large), "node", "left").select(*rows.columns, "_size")
        whole = F.coalesce(2 * F.col("_size") > F.col("_above"), F.lit(False))
        blocks = F.ceil(2 * F.col("_size") / NODE_SIZE).cast("int")
        cut = (rows.where(F.col("_size").isNotNull() & whole)
               .withColumn("_block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
               .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1))).where("_block != _other")
               .withColumn("node", F.xxhash64("node", F.least("_block", "_other"), F.greatest("_block", "_other"))))
        placed += [part.drop("_above", "_size", "_block", "_other") for part in (rows.where("_size is null"), cut)]
        token = F.pmod(F.pmod(F.xxhash64("node"), F.lit(TOKENS - TREES)) + 37 * F.col("_branch"),
                       F.lit(TOKENS - TREES)).cast("int") + TREES
        # written once a round, or each round would repeat all earlier ones in its plan
        rows = checkpoint(
            rows.where(F.col("_size").isNotNull() & ~whole)
            .withColumn("_branch", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))))
            .withColumn("node", F.xxhash64("node", token, F.substring("sketch", token + 1, F.lit(1))))
            .withColumn("_above", F.col("_size")).drop("_size", "_branch"))


def find_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of each document.

    Two texts are linked if their sets of ``shingle``-word runs share at least
    ``percent`` of their union; a group is all that links reach. Returned for
    each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of its group) and ``kept`` (whether that is its own). Null texts
    and texts without words have no shingles and are groups of their own, as
    are rows without an id. Equal texts are compared once. Ids are whole numbers.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    features = checkpoint(tx.add_columns(source, ["text"], partial(_features, size=shingle), FEATURES,
                                         drop=["text"]))
    key = ["key_a", "key_b", "n_shingles"]
    distinct = checkpoint(features.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("first"), F.first("sketch").alias("sketch"), F.first("paths").alias("paths")))
    texts = distinct.where("first is not null").select(F.col("first").alias("id"), "n_shingles", "sketch", "paths")

    pairs = (_placed(texts).select("node", "id", "sketch").repartition("node").sortWithinPartitions("node")
             .mapInArrow(partial(_likeliest, limit=percent / 100), "a bigint, b bigint, more boolean")
             .groupBy("a", "b").agg(F.max("more").alias("more")))
    sides = pairs.join(source.toDF("a", "text_a"), "a").join(source.toDF("b", "text_b"), "b")
    likeliest = checkpoint(tx.add_columns(sides, ["text_a", "text_b"], partial(_confirm, size=shingle, percent=percent),
                                          "linked boolean", drop=["text_a", "text_b"]))
    groups = connected_components(likeliest.where("linked").select("a", "b"))
    unsettled = likeliest.where("more").select(F.explode(F.array("a", "b")).alias("id")).distinct()
    unsettled = (unsettled.join(groups.withColumnRenamed("node", "id"), "id", "left")
                 .select("id", F.coalesce("component", "id").alias("group")))
    members = checkpoint(_placed(texts.join(unsettled, "id")).select("id", "node", "group"))
    apart = members.groupBy("node").agg(F.min("group").alias("_a"), F.max("group").alias("_b")).where("_a < _b")
    others = checkpoint(members.join(apart, "node", "left_semi").join(source.toDF("id", "text"), "id")
                        .select("node", "id", "group", "text").repartition("node").sortWithinPartitions("node")
                        .mapInArrow(partial(_remaining, size=shingle, percent=percent), "a bigint, b bigint"))
    groups = connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(others))
    firsts = (distinct.select(*key, "first").join(groups.withColumnRenamed("node", "first"), "first", "left")
              .select(*key, F.coalesce("component", "first").alias("_component")))
    return (features.select("doc_id", *key).join(firsts, key, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
