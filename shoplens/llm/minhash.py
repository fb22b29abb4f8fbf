"""Near-duplicate documents by b-bit MinHash.

Each document becomes the set of its word shingles. Documents with equal sets are one
node from then on, whatever their number. A node has 128 minima; groups of four are band
keys, and the low four bits of each minimum are packed into bit planes. Nodes that share
a band key are candidates; the bits that differ, corrected for chance agreement, estimate
their similarity, and likely pairs are confirmed on the full sets.

Large groups need no pair for each two of their members. First every member of a band is
compared with the band's smallest node and with its hub, the node that shares most bands
with others, which joins most of a group into one component. Members that stayed outside are
then compared with those others of the band that can still be similar, given what each shares
with the hub, so no link between components is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.graph import connected_components
from shoplens.llm.batches import lower_table, raw_texts, slices, small_enough, stored, word_codes

SHINGLE = 5
ROWS, BANDS, BITS = 4, 32, 4
MINIMA = ROWS * BANDS
MARGIN = 0.2  # five standard errors of the estimated similarity
BROADCAST_ROWS = 1_000_000  # 16 MB of ids; more are joined by a shuffle
WORDS = lower_table()
FACTORS = np.random.default_rng(20).integers(1, 1 << 62, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; of all its words if they are fewer."""
    codes = word_codes(text.translate(WORDS))
    if not len(codes):
        return codes
    size = min(SHINGLE, len(codes))
    total = np.full(len(codes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = (total ^ (total >> np.uint64(32))) * STEP + codes[k:len(codes) - size + 1 + k]
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(total ^ (total >> np.uint64(32)))


def signature(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys, and the minima's low bits as bit planes: word ``2 * k + h`` has bit ``k`` of half ``h``."""
    minima = np.full(MINIMA, ~np.uint64(0))
    for at in range(0, len(found), 4096):
        block = found[at:at + 4096, None] * FACTORS
        np.minimum(minima, block.min(axis=0), out=minima)
    minima = (minima ^ (minima >> np.uint64(31))) * STEP  # the low bits of a minimum are not random enough
    minima ^= minima >> np.uint64(33)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in minima.reshape(BANDS, ROWS).T:
        keys = (keys ^ (keys >> np.uint64(30))) * STEP + row
    planes = [np.packbits((minima >> np.uint64(k)) & np.uint64(1) != 0).view(np.int64) for k in range(BITS)]
    return keys.view(np.int64), np.concatenate(planes)


def row_key(doc_id: Column, text: Column) -> Column:
    """Hash of a row's id and text; only rows equal in both share it."""
    return F.xxhash64(F.coalesce(doc_id.cast("string"), F.lit("")), F.coalesce(text, F.lit("")))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows = []
            for text in raw_texts(part.column(1)):
                found = shingles(text)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                node = int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
                keys, planes = signature(found)
                rows.append((len(found), node, keys, planes))
            n, node, keys, planes = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(n, pa.int64()), pa.array(node, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(planes, pa.list_(pa.int64()))],
                ["doc_id", "key", "n_shingles", "node", "bands", "planes"])


def estimated(a: Column, b: Column) -> Column:
    """Similarity from the share of minima whose low bits agree, less what agrees by chance."""
    differing = F.lit(0)
    for half in range(MINIMA // 64):
        bits = None
        for k in range(BITS):
            at = k * (MINIMA // 64) + half
            plane = a[at].bitwiseXOR(b[at])
            bits = plane if bits is None else bits.bitwiseOR(plane)
        differing = differing + F.bit_count(bits)
    chance = 2.0 ** -BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _likely(x: str, y: str, percent: int) -> Column:
    """Whether two nodes may be similar enough, by the sizes of their sets and by their signatures."""
    n, m = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & (estimated(F.col(f"{x}.planes"), F.col(f"{y}.planes")) >= percent / 100 - MARGIN))


def _full_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``found``, its full shingle set, for the distinct nodes of ``wanted``, from one text each."""
    wanted = stored(wanted.distinct().join(nodes.select("node", "key"), "node").select("key", F.col("node").alias("wanted")), "ends")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 128):
                found = [shingles(t) for t in raw_texts(part.column(1))]
                node = [int.from_bytes(hashlib.blake2b(f.tobytes(), digest_size=8).digest(), "little", signed=True)
                        for f in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(node, pa.int64()),
                                                  pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))],
                                                 ["wanted", "node", "found"])

    return (docs.join(small_enough(wanted, BROADCAST_ROWS), "key").select("wanted", "text")
            .mapInArrow(sets, "wanted bigint, node bigint, found array<bigint>")
            .where("node = wanted").select("node", "found").dropDuplicates(["node"]))


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes whose full shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    full = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, docs)
    both = (pairs.join(full.select(F.col("node").alias("a"), F.col("found").alias("of_a")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("found").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
            .where(F.col("common") * 100 >= percent * (F.col("total") - F.col("common"))).select("a", "b"))


def _size_class(n: Column) -> Column:
    """Classes of set sizes that differ by about 2 %."""
    return F.floor(F.log(n) * 50)


def _telling_shingles(rows: DataFrame) -> DataFrame:
    """Rows of ``hub``, ``node`` and ``shingle`` with ``place``, the shingle's number from the node's most common one.

    Shingles of one node alone are left out, as are each node's ``least`` - 1 most common ones. Two nodes
    that share at least as many as the ``least`` of each still have their rarest common one.
    """
    times = rows.groupBy("hub", "shingle").agg(F.count("*").alias("times")).where("times > 1")
    by_times = Window.partitionBy("hub", "node").orderBy(F.desc("times"), "shingle")
    return rows.join(times, ["hub", "shingle"]).withColumn("place", F.row_number().over(by_times)).where("place >= least")


def _beside_hubs(placed: DataFrame, hubs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that share a band and may still be similar enough.

    What two sets share lies inside the set of their band's hub or outside of it. Inside, they
    share no more than the smaller of their own overlaps with the hub. So a similar pair either
    has a shingle in common that the hub lacks, or both overlaps are large enough by themselves.
    Copies of one text differ from it in few shingles, which other documents rarely have.

    Shingles outside of the hub are numbered from the most common one. What two documents share
    there is no more than the number of their rarest common one, so pairs that have only a
    widespread passage in common are not sought by it.
    """
    near = placed.join(hubs, "band").select("hub", "node", "component").distinct()
    own = near.where("hub = node").select("hub", F.col("component").alias("hub_component"))
    near = near.where("hub <> node").join(own, "hub").withColumn("outside", F.col("component") != F.col("hub_component"))
    open_hubs = near.where("outside").select("hub").distinct()
    near = stored(near.join(open_hubs, "hub").select("hub", "node", "component", "outside"), "near")
    full = stored(_full_sets(near.select(F.explode(F.array("hub", "node")).alias("node")), nodes, docs), "sets")
    rows = stored(near.join(full, "node").join(full.select(F.col("node").alias("hub"), F.col("found").alias("of_hub")), "hub")
                  .select("hub", "node", "component", "outside", F.size("found").cast("bigint").alias("n"),
                          F.size(F.array_intersect("found", "of_hub")).alias("inside"),
                          F.array_except("found", "of_hub").alias("rest"))
                  .join(nodes.select("node", "planes", "n_shingles"), "node"), "beside")

    pair = [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")]
    apart = (F.col("x.component") != F.col("y.component")) & _likely("x", "y", percent)
    kept = ["hub", "node", "component", "planes", "n_shingles"]
    shared = _telling_shingles(rows.select(*kept, "n", "inside", "outside", F.ceil((percent * F.col("n") - 100 * F.col("inside")) / 100).alias("least"),
                                           F.explode("rest").alias("shingle")))
    enough_from_here = ((100 + percent) * (F.least("x.inside", "y.inside") + F.least("x.place", "y.place"))
                        >= percent * (F.col("x.n") + F.col("y.n")))
    by_shingle = (shared.where("outside").alias("x").join(shared.alias("y"), (F.col("x.hub") == F.col("y.hub"))
                                                          & (F.col("x.shingle") == F.col("y.shingle"))
                                                          & enough_from_here & apart).select(*pair))

    least, most = F.col("n") * percent / 100, F.col("inside") * (100 + percent) / percent - F.col("n")
    sized = (rows.where("outside").where(most >= least - 0.001)
             .select(*kept, "n", "inside", F.explode(F.sequence(_size_class(least * 0.999), _size_class(most * 1.001))).alias("class")))
    enough = (100 + percent) * F.least("x.inside", "y.inside") >= percent * (F.col("x.n") + F.col("y.n"))
    others = rows.select(*kept, "n", "inside", _size_class(F.col("n")).alias("class"))
    by_size = (sized.alias("x").join(others.alias("y"), (F.col("x.hub") == F.col("y.hub")) & (F.col("x.class") == F.col("y.class"))
                                     & enough & apart).select(*pair))
    return by_shingle.union(by_size).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` % shingle similarity.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the group), ``kept`` (whether this is that document), ``key`` (see
    ``row_key``) and ``group``, which tells groups apart also if they share ids. Documents
    without words are linked with nothing. Those without an id can link others, and are
    kept only if no document of their group has an id. A pair right at 75 % has a chance
    of 5 in a million to share no band.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("key", row_key(F.col("doc_id"), F.col("text")))
    described = stored(docs.mapInArrow(_describe, "doc_id bigint, key bigint, n_shingles bigint, node bigint, bands array<bigint>, "
                                                  "planes array<bigint>"), "described")
    nodes = stored(described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("key").alias("key"), F.first(F.struct("bands", "planes", "n_shingles")).alias("s"))
        .select("node", "doc_id", "key", "s.*"), "nodes")

    members = nodes.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "band"), "members")  # most bands hold a single node and end here
    # An original shares more bands with its edited copies than these do with each other.
    degrees = members.groupBy("node").agg(F.sum("size").alias("degree"))
    ends = members.join(degrees, "node").groupBy("band").agg(
        F.min("node").alias("low"), F.max(F.struct("degree", "node")).alias("hub"))
    stars = (members.join(ends, "band").select("node", F.explode(F.array("low", "hub.node")).alias("end")).where("node <> end")
             .select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct())
    signs = nodes.select("node", F.struct("planes", "n_shingles").alias("sign"))
    stars = (stars.join(signs.toDF("a", "x"), "a").join(signs.toDF("b", "y"), "b").where(_likely("x", "y", percent))
             .select("a", "b"))
    links = stored(_confirmed(stars, nodes, docs, percent), "links")
    groups = connected_components(links)

    placed = (members.select("band", "node").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    rest = _beside_hubs(placed, ends.select("band", "hub.node").toDF("band", "hub"), nodes, docs, percent)
    more = stored(_confirmed(rest, nodes, docs, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    smallest = (nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    of_group = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = smallest.join(of_group, "component").select("node", "component_id", "component")
    return (described.select("doc_id", "key", "n_shingles", "node").join(of_node, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                    "key", F.coalesce("component", "key").alias("group")))
