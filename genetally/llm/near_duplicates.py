"""Near-duplicate documents through a chosen-path set similarity join.

Documents are sets of word shingles. Every set starts at the root of several independent
trees; each tree node picks one or two positions of the sets' minwise signature, and a set
goes on to the child named by its own minwise token there. Sets of Jaccard similarity s
agree in a token with probability s, so with slightly more than one choice per node similar
sets keep meeting while others part. Nodes that have become small are compared exhaustively
on the full shingle sets; larger ones branch further.

Many copies of one text make a large node whose members are often alike only through that
text. So every set of a large node is first compared with the node's most central set; nodes
whose sets are all connected by then need no further work, and copies leave the nodes whose
other sets are too far from their central set to be like any of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genetally.llm.components import components
from genetally.llm.storage import documents_of, stored
from genetally.llm.words import mix, shingle_sets, slices

SIGNATURE = 128          # minwise tokens per set
MISSED = 1e-5            # odds, for tokens that agree independently, that a pair at the threshold meets in no tree
FIRST_DEPTH = 3          # levels before node sizes are looked at, and one more for every factor of five ...
FIRST_SETS = 50_000      # ... beyond so many sets: sets that meet by chance then stay in proportion
MORE_DEPTH = 6           # levels that large nodes go on for; what is still large then is compared in blocks
NODE_SETS = 1000         # most sets in a node that is compared exhaustively ...
NODE_SHINGLES = 1 << 21  # ... and most shingles, so that a node fits a task's memory
JUDGES = 32              # members whose tokens tell what is usual in a large node
BROADCAST_IDS = 2_000_000  # ids that a semi-join may broadcast; beyond, it shuffles
_SEEDS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), size)
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                tokens = np.zeros((part.num_rows, SIGNATURE), dtype=np.uint16)
                keys = np.zeros((2, part.num_rows), dtype=np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    for at, seed in enumerate(_SEEDS):
                        tokens[full, at] = mix(np.minimum.reduceat(values * seed, starts)) >> np.uint64(48)
                    for at in (0, 1):
                        keys[at, full] = np.add.reduceat(mix(values + np.uint64(at + 1)), starts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), *(pa.array(k.view(np.int64)) for k in keys),
                     pa.array([row.tobytes() for row in tokens], pa.binary())],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "tokens"])
    return run


def _branch(paths: np.ndarray, rows: np.ndarray, tokens: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow each path some levels down: one chosen position at every node, a second at one node in four."""
    for _ in range(levels):
        choice = mix(paths)
        first = (choice % np.uint64(SIGNATURE)).astype(np.int64)
        more = (choice >> np.uint64(40)) % np.uint64(4) == 0
        other = (first[more] + 1 + ((choice[more] >> np.uint64(8)) % np.uint64(SIGNATURE - 1)).astype(np.int64)) % SIGNATURE
        rows, position, paths = (np.concatenate(x) for x in ((rows, rows[more]), (first, other), (choice, choice[more])))
        paths = mix(paths ^ (position.astype(np.uint64) << np.uint64(20)) ^ (tokens[rows, position].astype(np.uint64) + np.uint64(1)))
    return paths, rows


def trees_for(depth: int, percent: int) -> int:
    """Trees in which a pair of such similarity still meets ``depth`` levels down, but for odds of ``MISSED``."""
    agree, parted = percent / 100, 0.0
    for _ in range(depth):
        one = 1 - agree + agree * parted
        parted = 0.75 * one + 0.25 * one * one
    return math.ceil(math.log(MISSED) / math.log(parted)) if parted else 1


def _descend(levels: int, trees: range | None = None):
    """Follow the paths of the rows, or those from the roots of ``trees``, some levels down."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), dtype=np.uint16).reshape(-1, SIGNATURE)
            rows = np.arange(batch.num_rows)
            if trees is not None:
                rows, paths = np.tile(rows, len(trees)), np.repeat(np.array(trees, dtype=np.uint64) + np.uint64(1), batch.num_rows)
            else:
                paths = np.asarray(batch.column("path")).view(np.uint64)
            paths, rows = _branch(paths, rows, tokens, levels)
            taken = batch.select(["set_id", "n_shingles"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), *taken.columns], names=["path", "set_id", "n_shingles"])
    return run


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                    names=["set_id", "shingles"])
    return run


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted arrays of distinct values reaches ``percent``."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    at[at == len(large)] = 0
    shared = int(np.count_nonzero(large[at] == small))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def node_links(ids: list, sets: list[np.ndarray], percent: int, groups: list | None = None) -> list[tuple]:
    """Links that join all sets of a node that similar pairs connect; every pair is settled, few are written.

    Pairs of the same one of the ``groups`` are connected already and not compared.
    """
    group, links = np.array(groups or ids), []
    for i in range(1, len(ids)):
        for j in range(i):
            if group[i] != group[j] and similar(sets[i], sets[j], percent):
                links.append((ids[i], ids[j]))
                group[group == group[i]] = group[j]
    return links


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column("members"):
                rows = members.as_py()
                links += node_links([r["set_id"] for r in rows], [np.frombuffer(r["shingles"], dtype=np.uint64) for r in rows],
                                    percent, [r["component"] for r in rows])
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])
    return run


def _compare_central(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("shingles"), batch.column("central_shingles"))
            alike = [similar(*(np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in pair), percent) for pair in pairs]
            yield batch.select(["set_id", "central"]).filter(pa.array(alike, pa.bool_())).rename_columns(["a", "b"])
    return run


def _usual_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        usual = []
        for judges in batch.column("judges"):
            tokens = np.frombuffer(b"".join(judges.as_py()), dtype=np.uint16).reshape(-1, SIGNATURE)
            votes = np.stack([(tokens == row).sum(axis=0) for row in tokens])
            usual.append(tokens[votes.argmax(axis=0), np.arange(SIGNATURE)].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(usual, pa.binary())], names=["path", "usual"])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, usual = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, SIGNATURE) for c in ("tokens", "usual"))
        yield pa.RecordBatch.from_arrays([batch.column("kind"), batch.column("set_id"), pa.array((own == usual).sum(axis=1))], names=["kind", "set_id", "same"])


def _central_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Every set of a large node with the most central set of its nodes: ``(set_id, central)``.

    ``members`` are ``(path, set_id, n)``, n being the node's size. Central is the set with most of a node's usual tokens.
    Nodes of the same usual tokens, as copies of one text make in every tree, are of one kind and looked at once.
    """
    judges = members.where(F.pmod(F.xxhash64("set_id"), F.greatest(F.lit(1), F.floor(F.col("n") / JUDGES))) == 0)
    usual = stored(judges.join(sets.select("set_id", "tokens"), "set_id").groupBy("path").agg(F.collect_list("tokens").alias("judges"))
                   .mapInArrow(_usual_tokens, "path long, usual binary").withColumn("kind", F.xxhash64("usual")), "usual_tokens")
    kinds = stored(usual.groupBy("kind").agg(F.first("usual").alias("usual")), "kinds")
    scored = stored(members.join(usual.select("path", "kind"), "path").select("set_id", "kind").distinct()
                    .join(sets.select("set_id", "tokens"), "set_id").join(kinds, "kind").select("kind", "set_id", "tokens", "usual")
                    .mapInArrow(_agreement, "kind long, set_id long, same long"), "agreement")
    central = (scored.groupBy("kind").agg(F.max(F.struct("same", (-F.col("set_id")).alias("minus"))).alias("x"))
               .select("kind", F.col("x.same").alias("usual"), (-F.col("x.minus")).alias("central")))
    # Copies that lack the same word meet in nodes without their source; its own nodes have the more central set.
    best = scored.join(central, "kind").groupBy("set_id").agg(F.max(F.struct("usual", "same", "central")).alias("x"))
    return best.select("set_id", "x.central").where("set_id <> central")


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``(set_id, shingles)`` of the documents named by ``ids``."""
    wanted = stored(ids.select(F.col("set_id").alias("doc_id")).distinct(), "wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    return docs.join(wanted, "doc_id", "left_semi").mapInArrow(_shingles(size), "set_id long, shingles binary")


def _central_links(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that are similar on their full shingle sets."""
    central = stored(_full_sets(docs, pairs.select(F.col("central").alias("set_id")), size), "central_shingles")
    return (pairs.join(_full_sets(docs, pairs, size), "set_id")
            .join(central.select(F.col("set_id").alias("central"), F.col("shingles").alias("central_shingles")), "central")
            .select("set_id", "central", "shingles", "central_shingles").mapInArrow(_compare_central(percent), "a long, b long"))


def _meeting(paths: DataFrame) -> DataFrame:
    """The rows of ``paths`` whose node other sets reach too, with the node's sets ``n`` and shingles ``weight``."""
    paths = stored(paths, "paths")
    nodes = paths.groupBy("path").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight")).where("n > 1")
    return stored(paths.join(nodes, "path"), "meeting_sets")


def _joined_nodes(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Descend all trees until every node is small or connected.

    Returns the nodes to compare, ``(node, set_id, component)``, repeats of a node left out, and the links found on the way.
    """
    depth = FIRST_DEPTH + max(0, round(math.log(max(1, sets.count()) / FIRST_SETS, 5)))
    deepest, trees = depth + MORE_DEPTH, trees_for(depth, percent)
    columns = "path long, set_id long, n_shingles long"
    small = (F.col("n") <= NODE_SETS) & ((F.col("weight") <= NODE_SHINGLES) | (F.col("n") == 2))
    meeting = _meeting(sets.mapInArrow(_descend(depth, range(trees)), columns))
    pairs = stored(_central_pairs(meeting.where(~small).select("path", "set_id", "n"), sets), "central_pairs")
    links = stored(_central_links(docs, pairs, size, percent), "central_links")
    groups = stored(components(links), "central_groups")
    rows = stored(_with_groups(meeting, groups), "grouped_sets")
    settled, blocks = _settled_copies(docs, sets, rows, groups, links, trees, size, percent)
    rows = _meeting(rows.join(settled, "set_id", "left_anti").select("path", "set_id", "n_shingles", "component"))
    lists = None
    while True:
        apart = (F.min("component") != F.max("component")).alias("apart")
        found = (rows.where(small).groupBy("path").agg(F.sort_array(F.collect_list(F.struct("set_id", "component"))).alias("members"), apart)
                 .where("apart").select("members"))
        lists = lists.union(found) if lists else found
        rest = rows.where(~small)
        unconnected = stored(rest.groupBy("path").agg(apart).where("apart").select("path"), "unconnected_nodes")
        if unconnected.isEmpty():
            break
        rest = stored(rest.join(unconnected, "path"), "large_rest")
        if depth >= deepest:
            blocks = blocks.union(_blocks(rest))
            break
        # Pairs part with every level, so the sets of large nodes also go down new trees.
        depth, before, trees = depth + 3, trees, trees_for(depth + 3, percent)
        further = (rest.select("path", "set_id").join(sets, "set_id").select("path", "set_id", "n_shingles", "tokens")
                   .mapInArrow(_descend(3), columns))
        rows = _with_groups(_meeting(further.union(sets.join(rest.select("set_id").distinct(), "set_id").mapInArrow(_descend(depth, range(before, trees)), columns))), groups)
    node = F.xxhash64("members").alias("node")
    nodes = lists.distinct().select(node, F.explode("members").alias("x")).select("node", "x.set_id", "x.component")
    dealt = _with_groups(blocks.distinct().select(node, F.explode("members").alias("set_id")), groups)
    return nodes.union(dealt.select("node", "set_id", "component")), links


def _settled_copies(docs: DataFrame, sets: DataFrame, rows: DataFrame, groups: DataFrame, links: DataFrame, trees: int,
                    size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Copies of central sets that need no trees, ``(set_id)``, and lists of ``members`` in which they meet all sets that can be like them.

    The Jaccard distance obeys the triangle inequality: with copies at most d from their central set, a
    set further than 2d from it is further than d from each copy. So what shares a node with copies is
    compared with their central set, and only sets near it meet the copies, once, in blocks. Where so many
    are near that a copy would be in more blocks than trees, its copies stay in the trees.
    """
    central = links.select(F.col("b").alias("set_id"), F.col("b").alias("central")).distinct()
    copies = stored(links.select(F.col("a").alias("set_id"), F.col("b").alias("central")).join(central.select("set_id"), "set_id", "left_anti").union(central), "copies")
    held = rows.join(copies, "set_id").select(F.col("path").alias("at"), "central", F.col("component").alias("joined")).distinct()
    others = stored(rows.join(held, (F.col("path") == F.col("at")) & (F.col("component") != F.col("joined"))).select("set_id", "central").distinct(), "others")
    near = stored(_central_links(docs, others, size, 2 * percent - 100).select(F.col("a").alias("set_id"), F.col("b").alias("central")), "near_central")
    counts = stored(near.groupBy("central").agg((F.ceil(2 * F.count("*") / NODE_SETS) > trees).alias("crowded")), "near_counts")
    settled = stored(copies.join(counts.where("crowded"), "central", "left_anti").select("set_id"), "settled_copies")
    whole = copies.union(near.select("set_id", "central")).join(counts.where("not crowded").select("central"), "central").join(sets.select("set_id", "n_shingles"), "set_id")
    return settled, _blocks(stored(_with_groups(whole.withColumnRenamed("central", "path"), groups), "copies_and_near_sets"))


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    return (members.join(groups.select(F.col("id").alias("set_id"), "component"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))


def _blocks(rest: DataFrame) -> DataFrame:
    """Lists of ``members`` in which every set outside a node's largest component meets the whole node.

    Both sides are dealt into blocks of half a small node, and every list is a pair of blocks.
    """
    largest = rest.groupBy("path", "component").agg(F.count("*").alias("n")).groupBy("path").agg(F.max(F.struct("n", "component")).alias("x"))
    rest = rest.join(largest.select("path", F.col("x.component").alias("largest")), "path").withColumn("outside", F.col("component") != F.col("largest"))

    def blocks(side):
        sets, shingles = F.count_if(side), F.sum(F.when(side, F.col("n_shingles")))
        return F.ceil(F.greatest(2 * sets / NODE_SETS, 2 * shingles / NODE_SHINGLES)).cast("int")

    sizes = rest.groupBy("path").agg(blocks(F.col("outside")).alias("few"), blocks(~F.col("outside")).alias("many"))
    block = F.pmod(F.xxhash64("set_id"), F.when(F.col("outside"), F.col("few")).otherwise(F.col("many"))).cast("int")
    each = lambda count, pair: F.transform(F.sequence(F.lit(0), F.col(count) - 1), pair)
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    own = F.col("block")
    pairs = F.when(F.col("outside"), F.concat(each("few", lambda x: pair(F.least(x, own), F.greatest(x, own))), each("many", lambda x: pair(own, F.col("few") + x)))
                   ).otherwise(each("few", lambda x: pair(x, F.col("few") + own)))
    return (rest.join(sizes, "path").withColumn("block", block).select("path", "set_id", F.explode(pairs).alias("pair"))
            .groupBy("path", "pair").agg(F.sort_array(F.collect_list("set_id")).alias("members")).select("members"))


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the smallest
    doc_id that links reach) and ``kept`` (whether that is the document itself), one row per
    row of ``documents``. Words are lower-cased (A-Z) runs between white space. A text with
    fewer words than a shingle is one shingle; a null or empty text has none and is linked
    with nothing. Equal sets are one set from the start, so copies add no comparisons.
    Other columns are ignored; rows with the same doc_id share a component.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = stored(docs.mapInArrow(_sketch(shingle), "doc_id long, n_shingles long, key_a long, key_b long, tokens binary"), "sketch")
    keys = ["n_shingles", "key_a", "key_b"]
    sets = stored(sketch.where("n_shingles > 0").groupBy(*keys).agg(F.min(F.struct("doc_id", "tokens")).alias("x"))
                  .select(*keys, F.col("x.doc_id").alias("set_id"), F.col("x.tokens").alias("tokens")), "sets")
    nodes, links = _joined_nodes(docs, sets.select("set_id", "n_shingles", "tokens"), shingle, percent)
    nodes = stored(nodes, "unconnected_sets")
    members = F.collect_list(F.struct("set_id", "component", "shingles")).alias("members")
    links = links.union(nodes.join(_full_sets(docs, nodes, shingle), "set_id").groupBy("node").agg(members)
                        .select("members").mapInArrow(_compare(percent), "a long, b long"))
    groups = components(links)
    labels = sets.join(groups, sets.set_id == groups.id, "left").select(*keys, F.coalesce("component", "set_id").alias("component"))
    return (sketch.drop("tokens").join(labels, keys, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def word_pair_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table over shingles of two words."""
    return near_duplicates(documents_of(spark, folder), shingle=2)


def without_near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one, that of the smallest doc_id, left of every near-duplicate group."""
    found = near_duplicates(documents, shingle, percent)
    return documents.join(stored(found.where(~F.col("kept")).select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*documents.columns)
