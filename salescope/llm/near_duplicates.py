"""Near-duplicate documents through an LSH forest.

Every document gets a MinHash signature of its word shingles.  The signature
is cut into several labels, one for each tree of the forest, and a tree is the
sorted order of its labels.  Documents that are similar share a long prefix of
a label and so stand next to each other: a document is compared with its next
few neighbours in each order, however deep their common prefix is, provided it
has a least depth.  How deep a region is split thus follows from how crowded it
is.  Orders are range-partitioned by the whole label and a document hash, so a
crowded region spreads over many tasks.

Candidates whose signatures agree far less than the threshold are left out;
the rest are confirmed on the full shingle sets, and documents linked directly
or through others form one component.  Documents with equal shingle sets are
compared once, through the one with the smallest id.

A region, the documents that share the least depth, may hold more of them than
the neighbours reach.  Where such a region still has several components, its
documents are parted again at full depth, by the labels and by further keys
of the signature, and compared with all others of the same part, block by
block.  Copies of one original so find it even if they are not near each other,
while documents that merely share a template rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm import wordscan
from salescope.llm.staging import components, map_texts, stage

TREES = 16
DEPTH = 6
LEAST_DEPTH = 3
NEIGHBOURS = 8
# Keys by which the documents of crowded regions are parted.
PARTS = 3 * TREES
# Signatures of true links agree in fewer places than the threshold less this
# about once in ten million pairs.
SIGNATURE_SLACK = 0.2
# Shingles in one block of a crowded region; a document counts as DOCUMENT_COST more.
BLOCK_SHINGLES = 1 << 19
DOCUMENT_COST = 256

_MULTIPLIERS = np.random.default_rng(6).integers(
    1, 1 << 32, TREES * DEPTH, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct ``width``-word shingles of every text.  A
    shorter text has its whole word sequence as its one shingle; a text without
    words has none."""
    hashes, at = wordscan.words(column)
    shingles = wordscan.windows(hashes, width)
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - begin >= width:
            yield np.unique(shingles[begin:end - width + 1])
        elif end > begin:
            yield wordscan.windows(hashes[begin:end], end - begin) + np.uint64(end - begin)
        else:
            yield np.zeros(0, np.uint64)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values (documents by functions); all ones for an empty set."""
    signed = np.full((len(sets), len(_MULTIPLIERS)), 0xFFFFFFFF, np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        values = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
        for j, multiplier in enumerate(_MULTIPLIERS):
            signed[full, j] = np.minimum.reduceat(
                values * multiplier ^ (multiplier >> np.uint32(7)), starts)
    return signed


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a byte matrix."""
    n, width = rows.shape
    return pa.Array.from_buffers(pa.binary(), n, [
        None, pa.py_buffer((np.arange(n + 1, dtype=np.int32) * width).tobytes()),
        pa.py_buffer(np.ascontiguousarray(rows).tobytes())])


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in wordscan.blocks(batches):
            sets = list(shingle_sets(block.column("text"), width))
            signed = _signatures(sets)
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64)) - (1 << 63) for s in sets], pa.int64()),
                _binary(signed.astype(">u4").view(np.uint8)),
                _binary((signed & np.uint32(0xFF)).astype(np.uint8)),
            ], ["doc_id", "n_shingles", "set_key", "labels", "digest"])
    return run


def _neighbours(least: float):
    """Pairs of near rows in a sorted order of (tree, label, tie)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if last is None else [last, batch])
            carried = 0 if last is None else last.num_rows
            last = table.slice(max(0, len(table) - NEIGHBOURS)).combine_chunks().to_batches()[0]
            ids = table["doc_id"].to_numpy()
            tree = table["tree"].to_numpy()
            label = np.frombuffer(b"".join(table["label"].to_pylist()), ">u4").reshape(-1, DEPTH)
            digest = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(
                len(ids), -1)
            found = []
            for step in range(1, min(NEIGHBOURS + 1, len(ids))):
                near = ((tree[step:] == tree[:-step])
                        & (label[step:, :LEAST_DEPTH] == label[:-step, :LEAST_DEPTH]).all(1))
                at = np.flatnonzero(near)
                at = at[at + step >= carried]
                at = at[(digest[at] == digest[at + step]).mean(1) >= least]
                found.append((ids[at], ids[at + step]))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return run


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in wordscan.blocks(batches, "text_a"):
            keep = []
            for one, two in zip(shingle_sets(block.column("text_a"), width),
                                shingle_sets(block.column("text_b"), width)):
                shared = len(one) + len(two) - len(np.union1d(one, two))
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield block.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _matches(cell: pa.Table, group: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each ``moving`` row of a cell with the ``standing`` rows whose signatures agree
    with its own and that ``group``, which may change meanwhile, keeps apart."""
    ids = cell["doc_id"].to_numpy()
    moving, standing, main = (cell[name].to_numpy() for name in ("moving", "standing", "main"))
    digest = np.frombuffer(b"".join(cell["digest"].to_pylist()), np.uint8).reshape(len(ids), -1)
    other = np.flatnonzero(standing)
    for i in np.flatnonzero(moving):
        # Two documents outside the main component meet twice.
        near = other[(group[other] != group[i]) & (main[other] | (ids[other] > ids[i]))]
        near = near[(digest[near] == digest[i]).mean(1) >= least]
        if len(near):
            yield i, near


def _candidates(least: float):
    """The documents of a cell that match one of another component which they do not
    meet in an earlier part too."""
    def run(cell: pa.Table) -> pa.Table:
        found = np.zeros(len(cell), bool)
        marks = cell["marks"].combine_chunks().flatten().to_numpy().reshape(len(cell), PARTS)
        earlier = marks[:, :cell["place"][0].as_py()]
        for i, near in _matches(cell, cell["component"].to_numpy(), least):
            near = near[~(earlier[near] == earlier[i]).any(1)]
            if len(near):
                found[i] = found[near] = True
        return cell.select(["region", "doc_id"]).filter(pa.array(found))
    return run


def _compare(width: int, percent: int, least: float):
    """Links between the components of a cell, confirmed on the shingle sets.
    Components that a link joins count as one from then on, so there are fewer
    links than documents."""
    def run(cell: pa.Table) -> pa.Table:
        sets = list(shingle_sets(cell["text"].cast(pa.large_string()).combine_chunks(), width))
        cell = cell.filter(pa.array([len(s) > 0 for s in sets], pa.bool_()))
        sets = [s for s in sets if len(s)]
        links = []
        if sets:
            region, component = cell["region"][0].as_py(), cell["component"].to_numpy()
            # Regions of a lower number, where a pair that shares them is compared.
            lower = np.full((len(sets), PARTS), region)
            for i, regions in enumerate(cell["regions"].to_pylist()):
                found = [r for r in regions if r < region]
                lower[i, :len(found)] = found
            sizes = np.array([len(s) for s in sets])
            ends = np.cumsum(sizes)
            _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
            held = np.zeros(shingles.max() + 1, np.int32)
            group = component.copy()
            for i, near in _matches(cell, group, least):
                near = near[~np.isin(lower[near], lower[i][lower[i] < region]).any(1)]
                if not len(near):
                    continue
                own = shingles[ends[i] - sizes[i]:ends[i]]
                held[own] = 1
                shared = np.add.reduceat(held[shingles], ends - sizes)[near]
                held[own] = 0
                near = near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]
                joined, first = np.unique(group[near], return_index=True)
                links += [(component[i], component[j]) for j in near[first]]
                group[np.isin(group, joined)] = group[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _cells(members: DataFrame) -> DataFrame:
    """Deal the documents of every region over blocks of a bounded size, and pair
    the blocks: those outside the region's main component (``moving``) meet all."""
    costs = members.groupBy("region", "component").agg(F.sum("cost").alias("cost")).groupBy(
        "region").agg(
        F.max_by("component", "cost").alias("largest"),
        F.expr(f"sum(cost) div {BLOCK_SHINGLES} + 1").alias("blocks"),
        F.expr(f"(sum(cost) - max(cost)) div {BLOCK_SHINGLES} + 1").alias("moving_blocks"))
    return members.join(costs, "region").withColumns({
        "main": F.col("component") == F.col("largest"),
        "own_moving": F.expr("pmod(xxhash64(doc_id), moving_blocks)"),
        "own": F.expr("pmod(xxhash64(doc_id), blocks)")}).withColumn("cell", F.explode(F.expr("""
            concat(
                transform(sequence(0, moving_blocks - 1), i -> struct(
                    i as moving_block, own as block, true as standing,
                    not main and i = own_moving as moving)),
                if(main, array(), transform(filter(sequence(0, blocks - 1), i -> i != own), i -> struct(
                    own_moving as moving_block, i as block, false as standing, true as moving))))
            """))).select(*[c for c in members.columns if c != "cost"], "main", "cell.*")


def _label(tree: int, depth: int) -> Column:
    """The first ``depth`` values of a tree's label."""
    return F.substring("labels", 4 * DEPTH * tree + 1, 4 * depth)


def _regions() -> Column:
    """The regions of a document, one in each tree."""
    return F.array(*[F.xxhash64(F.lit(tree), _label(tree, LEAST_DEPTH)) for tree in range(TREES)])


def _parts() -> list[list[Column]]:
    """What parts crowded regions: every full label, and twice as many keys that take
    each value from another label.  Few similar documents share none of them: at a
    similarity of 0.8, about one pair in 20,000."""
    return [[_label(tree, DEPTH)] for tree in range(TREES)] + [
        [F.substring("labels", 4 * (TREES * i + (first + shift * i) % TREES) + 1, 4)
         for i in range(DEPTH)] for shift in (0, 1) for first in range(TREES)]


def _split(members: DataFrame, least: int) -> DataFrame:
    """Regions with ``least`` documents or more that are of several components."""
    return members.groupBy("region").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where((F.col("n") >= least) & (F.col("low") < F.col("high"))).select("region")


def crowded_members(signed: DataFrame, leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of regions with more of them than neighbours reach, once for each
    part (``region``) in which they meet another component.

    ``signed`` has doc_id, n_shingles, labels and digest, ``leaders`` the documents that
    stand for all with the same shingles, and ``groups`` the components so far.
    """
    placed = stage(
        signed.select("doc_id", _regions().alias("regions"))
        .join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"), "regions"), "placed")
    placed = placed.select("doc_id", "component", F.explode("regions").alias("region"))
    crowded = stage(_split(placed, NEIGHBOURS + 2), "crowded")
    inside = stage(placed.join(crowded, "region", "left_semi").select("doc_id", "component").distinct(),
                   "crowded-ids")
    members = stage(signed.join(inside, "doc_id").select(
        "doc_id", (F.col("n_shingles") + DOCUMENT_COST).alias("cost"), "digest", "component",
        F.array(*[F.xxhash64(F.lit(i), *part) for i, part in enumerate(_parts())]).alias("parts"),
        F.array(*[F.hash(*part) for part in _parts()]).alias("marks")), "crowded-documents")
    # Signatures join late: most parts hold one document only.
    parts = members.select("doc_id", "component", F.posexplode("parts").alias("place", "region"))
    met = parts.join(stage(_split(parts, 2), "parts"), "region", "left_semi")
    return stage(met.select("region", "place", "doc_id").join(members.drop("parts"), "doc_id"),
                 "crowded-members")


def _crowded_links(docs: DataFrame, members: DataFrame, width: int, percent: int
                   ) -> DataFrame | None:
    """Links between the components of ``crowded_members``; None if no signatures match.

    Signatures are compared first, so that only texts with a match are read again.
    """
    least = percent / 100 - SIGNATURE_SLACK
    cell = ["region", "moving_block", "block"]
    # Dealt by cell: the joins before leave all cells of a region in one task.
    matched = stage(_cells(members).repartition(*cell).groupBy(*cell).applyInArrow(
        _candidates(least), "region long, doc_id long").distinct(), "matched")
    if matched.isEmpty():
        return None
    members = stage(members.drop("place", "marks").join(matched, ["region", "doc_id"], "left_semi"),
                    "matched-members")
    places = stage(matched.groupBy("doc_id").agg(F.collect_set("region").alias("regions")), "places")
    texts = stage(docs.join(places, "doc_id"), "matched-texts")
    return _cells(members).join(texts, "doc_id").repartition(*cell).groupBy(*cell).applyInArrow(
        _compare(width, percent, least), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through other documents.

    ``docs`` has doc_id (an integer) and text; other columns are ignored.
    Returns one row for each input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable) and kept (whether it is that document).  A null
    or empty text is linked with nothing and kept.  A row without doc_id takes
    part in no group: component_id is null, and it is kept.  Rows that repeat a
    doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage(map_texts(
        docs, _sign(width), "doc_id long, n_shingles long, set_key long, labels binary, digest binary"),
        "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    leaders = stage(full.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("leader")),
                    "leaders")
    distinct = full.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
    trees = distinct.select(
        "doc_id", "digest", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"),
        "labels").select(
        "tree", F.expr(f"substring(labels, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("label"),
        F.xxhash64("doc_id", "tree").alias("tie"), "doc_id", "digest")
    ordered = (trees.repartitionByRange("tree", "label", "tie")
               .sortWithinPartitions("tree", "label", "tie"))
    pairs = ordered.mapInArrow(_neighbours(percent / 100 - SIGNATURE_SLACK),
                               "a long, b long").where("a < b").distinct()
    links = stage(
        map_texts(
            pairs.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"),
            _confirm(width, percent), "a long, b long"), "confirmed")
    groups = components(links)
    found = leaders.join(groups, F.col("leader") == F.col("node"), "left").select(
        "set_key", "n_shingles", F.coalesce("component", "leader").alias("found"))
    further = _crowded_links(docs, crowded_members(full, leaders, groups), width, percent)
    if further is not None:
        found = found.join(components(further), F.col("found") == F.col("node"), "left").select(
            "set_key", "n_shingles", F.coalesce("component", "found").alias("found"))
    return (signed.select("doc_id", "n_shingles", "set_key")
            .join(found, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .when(F.col("doc_id").isNotNull(), F.col("found")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
