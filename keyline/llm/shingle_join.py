"""Groups of near-duplicate documents: an exact join on shared word shingles.

A document is the set of its runs of ``width`` words. Two documents link when their sets have a
Jaccard similarity of at least ``threshold`` percent; a component holds all documents that links
connect.

- All shingles have one global order, the rare ones first. Documents that link must share a shingle
  among the first few of each, so only those are compared. How often a shingle occurs is counted over
  all documents in a table of fixed size, which every task gets.
- The order is cut into fragments. Each fragment of two documents is compared on its own, and the
  partial overlaps are summed per pair. How many shingles each has in finer slices of the order
  bounds the overlap from above, so most pairs that differ are never compared. Long texts have more
  slices: in a few large ones, any two of them have about equally many shingles.
- Equal sets are one node. The nodes that share a shingle are first compared with one of them: the one
  with the fewest rarer shingles, which is the least edited of a group of near copies. That joins a
  large group by as many links as it has nodes. Only nodes of different components are then compared
  with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.common import documents, id_and_text, map_batches, stored
from keyline.llm.components import connected_components

BLOCK_BYTES = 1 << 19
FRAGMENTS = 8
SLICE_BITS = 6
COUNT_ROW = 1 << 12
SLOTS = 1 << 20

_random = np.random.default_rng(2024)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
STEP, PLACE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
UNSTEP = np.uint64(pow(int(STEP), -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash, start) of each word of UTF-8 bytes."""
    white = np.concatenate([[True], WHITE[data], [True]])
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data), STEP))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers)])
    back = np.cumprod(np.full(len(data), UNSTEP))
    return mixed((sums[ends] - sums[starts]) * back[starts]), starts


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    out, group, size = [], [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if size + len(data) > BLOCK_BYTES and group:
            out += _sets(group, width)
            group, size = [], 0
        group.append(data)
        size += len(data)
    return out + (_sets(group, width) if group else [])


def _sets(group: list[bytes], width: int) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join(group), np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(data):  # a long text is cut between words
        end = at + BLOCK_BYTES * 2
        if end < len(data):
            white = np.flatnonzero(WHITE[data[at:end]])
            while not len(white) and end < len(data):
                end += BLOCK_BYTES * 2
                white = np.flatnonzero(WHITE[data[at:end]])
            end = at + int(white[-1]) + 1 if len(white) and end < len(data) else len(data)
        h, s = word_hashes(data[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    words, starts = np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate([*starts, np.zeros(0, int)])
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in group)]))
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        n = max(1, b - a - width + 1) if b > a else 0
        h = np.full(n, b - a < width, np.uint64)
        for k in range(min(width, b - a)):
            h = h * PLACE + words[a + k : a + k + n]
        sets.append(np.unique(mixed(h)).view(np.int64))
    return sets


def node_of(shingles: np.ndarray) -> int:
    """One 64-bit number for a set: equal sets have the same."""
    h = shingles.view(np.uint64)
    return int(mixed(np.array([mixed(h + STEP).sum(dtype=np.uint64) ^ np.uint64(len(h))]))[0].view(np.int64))


def slice_sizes(shingles: np.ndarray) -> np.ndarray:
    """How many of a set's shingles lie in each of 64 equal slices of all hashes, or about a sixteenth of its size."""
    bits = max(SLICE_BITS, (len(shingles) - 1).bit_length() - 4)
    return np.bincount((shingles.view(np.uint64) >> np.uint64(64 - bits)).astype(np.intp), minlength=1 << bits)


def most_common(a: Column, b: Column) -> Column:
    """The most shingles two sets can share, from their :func:`slice_sizes`."""
    slices = F.least(F.size(a), F.size(b))

    def merged(sizes: Column) -> Column:
        width = (F.size(sizes) / slices).cast("int")
        sums = F.transform(F.sequence(F.lit(0), slices - 1), lambda i: _total(F.slice(sizes, i * width + 1, width)))
        return F.when(width == 1, sizes).otherwise(sums)

    return _total(F.zip_with(merged(a), merged(b), lambda x, y: F.least(x, y)))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def shingle_counts(df: DataFrame, width: int, bits: int) -> np.ndarray:
    """How many texts hold a shingle of each of 2^bits hash buckets."""

    def counted(batches):
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0).to_pylist(), width):
                np.add.at(counts, shingles.view(np.uint64) >> np.uint64(64 - bits), 1)
        rows = counts.reshape(-1, COUNT_ROW)
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(rows)), pa.int32()), "counts": pa.array(list(rows), pa.list_(pa.int64()))})

    def summed(batches):
        row, total = None, np.zeros(COUNT_ROW, np.int64)
        for batch in batches:
            row = batch.column(0)[0].as_py()
            total += batch.column(1).flatten().to_numpy().reshape(-1, COUNT_ROW).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "counts": pa.array([total], pa.list_(pa.int64()))})

    schema = "row int, counts array<long>"
    partial = df.select("text").mapInArrow(counted, schema)
    rows = partial.groupBy("row").applyInArrow(_streamed(summed), schema).collect()  # 2^bits numbers
    counts = np.zeros((1 << bits) // COUNT_ROW * COUNT_ROW, np.int64).reshape(-1, COUNT_ROW)
    for row in rows:
        counts[row["row"]] = row["counts"]
    return counts.ravel()


def _streamed(function):
    """Annotated so that Spark hands a group over batch by batch."""
    from collections.abc import Iterator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(batches)

    run.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return run


def near_duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: int = 80, bits: int = 20
) -> DataFrame:
    """For each row: (<id_col>, n_shingles, component_id), by links of at least ``threshold`` percent.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text with fewer than
    ``width`` words has one shingle, its words. A null, empty or blank text has none and links with
    nothing. ``component_id`` is the smallest id of the component. Ids are integers and unique;
    a repeated row links with its twin. An empty table gives an empty result.
    """
    rows = id_and_text(df, id_col, text_col)
    commonness = np.minimum(shingle_counts(rows, width, bits), (1 << 31) - 1).astype(np.int32)

    def prefixes():
        def first_shingles(batch: dict) -> dict:
            nodes, sizes, firsts, slices = [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                n = len(shingles)
                order = np.lexsort((shingles, commonness[shingles.view(np.uint64) >> np.uint64(64 - bits)]))
                nodes.append(node_of(shingles) if n else None)
                sizes.append(n)
                firsts.append(shingles[order[: n + (threshold * n) // -100 + 1]].tolist() if n else [])
                slices.append(slice_sizes(shingles))
            return {"id": batch["id"], "node": nodes, "n": sizes, "first": firsts, "slices": slices}

        return first_shingles

    id_type = rows.schema["id"].dataType.simpleString()
    sets = stored(map_batches(rows, prefixes, f"id {id_type}, node long, n int, first array<long>, slices array<int>"), "shingle-prefixes")
    nodes = sets.filter("n > 0").groupBy("node").agg(F.min(F.struct("id", "slices")).alias("of")).select("node", "of.*")
    nodes = stored(nodes, "shingle-nodes")
    repeated = _repeated_shingles(sets.filter("n > 0").select("id", "node", "n", F.posexplode("first").alias("pos", "shingle")))
    hubs = repeated.groupBy("shingle").agg(
        F.min(F.struct("pos", "node", "n")).alias("hub"), F.min("node").alias("low"), F.max("node").alias("high")
    )
    hubs = hubs.filter("low < high").select("shingle", "hub")
    shared = stored(repeated.join(hubs, "shingle"), "shared-shingles")

    starred = shared.select(F.col("hub.node").alias("a"), F.col("hub.n").alias("n_a"), F.col("hub.pos").alias("pos_a"),
                            F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("pos").alias("pos_b"))
    links = linked_pairs(rows, nodes, starred.filter("a <> b"), width, threshold)
    groups = connected_components(links)

    labelled = shared.drop("hub").filter(_may_link_to(threshold, larger=False)).join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    mixed_up = labelled.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    open_rows = labelled.join(mixed_up.select("shingle"), "shingle", "left_semi")
    smaller = open_rows.filter(_may_link_to(threshold, larger=True))
    left = smaller.select("shingle", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("pos").alias("pos_a"), F.col("group").alias("group_a"))
    right = open_rows.select("shingle", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("pos").alias("pos_b"), F.col("group").alias("group_b"))
    in_order = F.struct("n_a", "a") < F.struct("n_b", "b")
    apart = left.join(right, (left["shingle"] == right["shingle"]) & in_order & (F.col("group_a") != F.col("group_b")) & _may_link(threshold))
    groups = connected_components(links.unionByName(linked_pairs(rows, nodes, apart, width, threshold)))

    smallest = nodes.join(groups, "node").groupBy("group").agg(F.min("id").alias("component_id"))
    of_node = nodes.join(groups, "node", "left").join(smallest, "group", "left").select("node", F.coalesce("component_id", "id").alias("component_id"))
    out = sets.select("id", "node", F.col("n").cast("long").alias("n_shingles")).join(of_node, "node", "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _may_link(threshold: int) -> Column:
    """Whether two sets can be similar enough, from their sizes and the places of the first shared shingle.

    Of a pair that links, the first shingle in the global order that both hold passes.
    """
    most = F.least(F.col("n_a") - F.col("pos_a"), F.col("n_b") - F.col("pos_b"))
    return most * (100 + threshold) >= (F.col("n_a") + F.col("n_b")) * threshold


def _may_link_to(threshold: int, larger: bool) -> Column:
    """As :func:`_may_link` for one set alone: whether any set that is as large or larger (or smaller) could link with it.

    Texts with a passage in common and too much of their own fail, so a shared passage makes no pairs of them.
    """
    least = F.col("n") if larger else F.ceil(F.col("n") * threshold / 100)
    return (F.col("n") - F.col("pos")) * (100 + threshold) >= (F.col("n") + least) * threshold


def _repeated_shingles(postings: DataFrame) -> DataFrame:
    """Rows (shingle, node, n, pos) of ``postings`` without most of those whose shingle no other node has.

    Sorted by shingle, such a row has no equal neighbour. At the ends of a batch some are kept. The
    ids spread the copies of one text over several tasks.
    """

    def with_equal_neighbour(batches):
        for batch in filter(len, batches):
            shingle, node = batch.column("shingle").to_numpy(), batch.column("node").to_numpy()
            first = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])))
            equal = shingle[first[1:]] == shingle[first[:-1]]
            yield batch.take(pa.array(first[np.append(True, equal) | np.append(equal, True)]))

    copy = F.pmod(F.xxhash64("id"), F.lit(256)).cast("int").alias("copy")
    order = ["shingle", "node", "copy"]
    ordered = postings.select("shingle", "node", "n", "pos", copy).repartitionByRange(*order).sortWithinPartitions(*order)
    found = ordered.mapInArrow(with_equal_neighbour, "shingle long, node long, n int, pos int, copy int")
    return stored(found.drop("copy"), "repeated-shingles")


def _fragments(rows: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The shingles of the texts in ``pairs`` (id_a, id_b) in ``FRAGMENTS`` parts of the global order.

    Returns (id, in_a, in_b, part, shingles), with the sides on which a text stands. A table of fixed
    size tells most other texts apart before they are hashed, so that texts needn't be shuffled. A few
    others come along.
    """

    def slot(id_col: str) -> Column:
        return F.pmod(F.xxhash64(id_col), F.lit(SLOTS)).cast("int").alias("slot")

    sides = np.zeros((SLOTS, 2), bool)
    for side, id_col in enumerate(["id_a", "id_b"]):
        sides[pairs.select(slot(id_col)).distinct().toPandas()["slot"], side] = True

    def fragments():
        def cut(batch: dict) -> dict:
            out = {"id": [], "in_a": [], "in_b": [], "part": [], "shingles": []}
            found = zip(batch["id"].to_pylist(), batch["text"], sides[batch["slot"]].tolist(), strict=True)
            chosen = [(i, t, s) for i, t, s in found if any(s)]
            for (number, _, (in_a, in_b)), shingles in zip(chosen, shingle_sets([t for _, t, _ in chosen], width), strict=True):
                ends = np.searchsorted(shingles.view(np.uint64), np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(61))
                for part, own in enumerate(np.split(shingles, ends)):
                    out["id"].append(number)
                    out["in_a"].append(in_a)
                    out["in_b"].append(in_b)
                    out["part"].append(part)
                    out["shingles"].append(own)
            return out

        return cut

    id_type = rows.schema["id"].dataType.simpleString()
    return map_batches(rows.select("id", "text", slot("id")), fragments, f"id {id_type}, in_a boolean, in_b boolean, part int, shingles array<long>")


def linked_pairs(rows: DataFrame, nodes: DataFrame, shared: DataFrame, width: int, threshold: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough: overlaps are counted per fragment, then summed.

    ``shared`` holds a row (a, n_a, pos_a, b, n_b, pos_b) for each early shingle that two nodes share;
    ``nodes`` has a text's id and its number of shingles per slice for each node.
    """

    def alike(common: Column) -> Column:
        return common * (100 + threshold) >= (F.col("n_a") + F.col("n_b")) * threshold

    pairs = shared.filter(_may_link(threshold)).select("a", "b", "n_a", "n_b").distinct()
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("id").alias(f"id_{side}"), F.col("slices").alias(f"slices_{side}")), side)
    most = most_common(F.col("slices_a"), F.col("slices_b"))
    pairs = stored(pairs.filter(alike(most)).drop("slices_a", "slices_b"), "pairs-to-compare")
    parts = stored(_fragments(rows, pairs, width), "shingle-fragments")
    of_b = pairs.join(parts.filter("in_b").select(F.col("id").alias("id_b"), "part", F.col("shingles").alias("of_b")), "id_b")
    both = of_b.join(parts.filter("in_a").select(F.col("id").alias("id_a"), "part", F.col("shingles").alias("of_a")), ["id_a", "part"])
    common = F.max(F.size(F.array_intersect("of_a", "of_b"))).alias("common")  # once, if a row is repeated
    partial = both.groupBy("id_a", "part", "a", "b", "n_a", "n_b").agg(common)
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return stored(total.filter(alike(F.col("common"))).select("a", "b"), "similar-pairs")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 85 percent alike."""
    return near_duplicate_groups(documents(spark, data_dir), width=4, threshold=85)
