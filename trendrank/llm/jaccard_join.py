"""Exact Jaccard join of word-shingle sets by pivots, and the groups of documents that it links.

Jaccard distance is a metric, so a document's distance to a pivot bounds its
distance to the pivot's other neighbours.  In sets of shingles nearly all
distances are 1, and a pivot only tells apart what lies near it.  So regions
form around shared shingles: with all shingles in one order, two sets that link
have one of each other's first ones in common, and the documents with such a
shingle are its region.  Shingles that are frequent in a sample come last in
that order, which keeps regions small.  The sizes of two sets, and how many of
their shingles come before the shared one, rule out most pairs of a region.

A document that has the region's shingle earliest has few shingles of its own,
so it is the region's pivot.  All others are compared with it and with the next
few.  This decides small regions, and those whose documents form one group.  In
the others, documents of different groups are compared.  Regions too large for
that are joined again in smaller ones, pivot after pivot, until no region holds
an undecided pair.  So large groups of near copies cost about as many comparisons
as they have documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.llm.shingles import run_codes, spaced_word_codes
from trendrank.session import scratch_path

#: Pivots that a region's documents are compared with in the first round; each round has twice as many as the one before.
PIVOTS = 8
#: Documents that follow a document in its region and are compared with it.
NEXT = 7
#: Documents of a region up to which those of different groups are compared directly.
DIRECT = 2_000
#: About how many documents tell which shingles are frequent.  Any choice finds the same links.
SAMPLE = 5_000
#: Bits that tell which texts a join needs, a power of two.
KEY_BITS = 1 << 24

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    codes = np.sort(run_codes(spaced_word_codes((text or "").encode()), words))
    return codes[np.concatenate(([True], codes[1:] != codes[:-1]))] if len(codes) else codes


def set_node(codes: np.ndarray) -> int | None:
    """One number for all documents with the same set."""
    return xxhash.xxh3_64_intdigest(codes.tobytes()) - 2**63 if len(codes) else None


def set_parts(codes: np.ndarray, percent: int, frequent: np.ndarray = np.empty(0, np.uint64), levels: np.ndarray = np.empty(0, np.uint64)) -> tuple[np.ndarray, int]:
    """The first shingles of a set in order, as numbers of their regions, and the size of the set.

    Linked sets have at least ``percent`` of the larger one in common.  So a
    set can miss all but the last of its first shingles, one more than it may
    lack, and still meets each linked set in one of them.  ``frequent`` has the
    sorted codes of shingles that come later, those of higher level last.
    """
    place = (codes * _FACTOR) >> np.uint64(4)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
        place |= np.where(frequent[at] == codes, levels[at], np.uint64(0)) << np.uint64(60)
    count = len(codes) + 1 + -len(codes) * percent // 100
    return np.sort(np.partition(place, count - 1)[:count] if count < len(codes) else place).view(np.int64), len(codes)


def set_marks(codes: np.ndarray) -> np.ndarray:
    """Whether an odd number of elements falls in each of some bins, as 64-bit integers.

    Two sets with as many bins differ in at least as many elements as their marks
    do in bits.  Large sets have more bins, 4,096 or 32,768 instead of 512, since
    the bits of few bins would say nothing about them.
    """
    power = 9 if len(codes) <= 1024 else 12 if len(codes) <= 8192 else 15
    bins = ((codes * _FACTOR) >> np.uint64(64 - power)).astype(np.int64)
    return np.packbits((np.bincount(bins, minlength=1 << power) & 1).astype(np.uint8)).view(np.int64)


def _linked(shared: Column, size: Column, other_size: Column, percent: int) -> Column:
    return shared * 100 >= (size + other_size - shared) * percent


def groups(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, root.  ``links`` has columns a and b.

    Alternates between tying each node's larger neighbours, and its smaller
    ones, to the smallest neighbour, which halves long chains each time.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        edges.where("a != b").distinct().write.parquet(path)
        kept = spark.read.parquet(path)
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges, mark = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges, after = stored(small)
        if after == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = after


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id for each document.

    Two documents link when their sets of ``words``-word shingles have at least
    ``percent`` of their union in common; component_id is the smallest doc_id
    that links lead to.  Words are parted by ASCII white space, A-Z count as
    lower case.  A text with fewer words is one shingle.  Null and empty texts
    have no shingle and link with nothing, so their component is their own id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    key = F.xxhash64("text").alias("key")
    frequent, levels = _frequent_shingles(rows.select(key, "text"), words)

    @F.arrow_udf("struct<node: bigint, n_shingles: bigint, parts: array<bigint>, marks: array<bigint>>")
    def parts_of(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            codes = shingle_set(value.as_py(), words)
            parts, size = set_parts(codes, percent, frequent, levels)
            found.append((set_node(codes), size, parts if size else None, set_marks(codes)))
        kinds = {"node": pa.int64(), "n_shingles": pa.int64(), "parts": pa.list_(pa.int64()), "marks": pa.list_(pa.int64())}
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    @F.arrow_udf("array<bigint>")
    def set_of(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(value.as_py(), words).view(np.int64) for value in texts], pa.list_(pa.int64()))

    @F.arrow_udf("bigint")
    def in_common(texts: pa.Array, others: pa.Array) -> pa.Array:
        pairs = ((shingle_set(x.as_py(), words), shingle_set(y.as_py(), words)) for x, y in zip(texts, others))
        return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs], pa.int64())

    nodes = stored(rows.select("doc_id", key, parts_of("text").alias("s")).select("doc_id", "key", "s.*").where("node is not null"), "nodes")

    known = stored(nodes.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("marks").alias("marks"), F.min("key").alias("key")), "sets")

    def may_link(n: Column, before: Column, m: Column, before_there: Column) -> Column:
        """Whether sets of n and m shingles can link if they share none of those before a place in the order."""
        return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (F.least(n - before, m - before_there) * (100 + percent) >= (n + m) * percent)

    # Regions around shared shingles; the document that has the shingle earliest is the pivot.
    filed = nodes.groupBy("node").agg(F.first("n_shingles").cast("int").alias("n"), F.first("parts").alias("parts"))
    filed = filed.select("node", "n", F.posexplode("parts").alias("before", "part")).withColumn("members", F.count("*").over(Window.partitionBy("part"))).where("members > 1")
    region = Window.partitionBy("part").orderBy("before", "node")
    member = F.struct("node", "n", "before")
    others = F.array(F.first(member).over(region.rowsBetween(Window.unboundedPreceding, Window.currentRow)), *[F.lead(member, i).over(region) for i in range(1, NEXT + 1)])
    possible = F.filter("others", lambda o: (o["node"] != F.col("node")) & may_link(F.col("n"), F.col("before"), o["n"], o["before"]))
    members = filed.withColumn("others", others).select("node", "n", "before", "part", "members", F.transform(possible, lambda o: o["node"]).alias("others"))
    members = stored(members.where((F.size("others") > 0) | (F.col("members") > NEXT + 1)), "regions")

    def near(pairs: DataFrame) -> DataFrame:
        """The distinct pairs, with their sizes, whose sizes and marks don't rule out a link."""
        pairs = pairs.select(F.least("node", "pivot").alias("node"), F.greatest("node", "pivot").alias("pivot")).distinct()
        one = known.select("node", "n", F.col("marks").alias("x")).join(pairs, "node")
        rough = one.join(known.select(F.col("node").alias("pivot"), F.col("n").alias("m"), F.col("marks").alias("y")), "pivot").where(F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
        differ = F.expr("aggregate(zip_with(x, y, (a, b) -> bit_count(a ^ b)), 0, (total, bits) -> total + bits)")
        # Marks of different length say nothing.
        alike = (F.size("x") != F.size("y")) | (differ * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent))
        return stored(rough.where(alike).select("node", "pivot", "n", "m"), "near")

    def texts_of(which: DataFrame) -> DataFrame:
        """node and text for some nodes, each with one text that has its set."""
        wanted = stored(known.join(which.distinct(), "node", "left_semi").select("node", "key"), "wanted")
        return rows.select(key, "text").where(maybe_in(wanted)("key")).groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key").select("node", "text")

    def compared(pairs: DataFrame) -> DataFrame:
        """node, pivot, distance and linked for each pair that is near."""
        close = near(pairs)
        texts = stored(texts_of(close.select("node").union(close.select("pivot"))), "texts")
        both = close.join(texts.toDF("node", "x"), "node").join(texts.toDF("pivot", "y"), "pivot")
        exact = stored(both.select("node", "pivot", "n", "m", in_common("x", "y").alias("shared")), "compared")
        return exact.select(
            "node", "pivot", (1 - F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))).alias("distance"),
            _linked(F.col("shared"), F.col("n"), F.col("m"), percent).alias("linked"))

    def links_in(tested: DataFrame) -> DataFrame:
        return tested.where("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b"))

    links = links_in(compared(members.select("node", F.explode("others").alias("pivot"))))
    roots = groups(links)

    # In a large region with documents of several groups, others may link than those compared.
    grouped = members.where(F.col("members") > NEXT + 1).drop("others").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = stored(grouped, "grouped")
    mixed = grouped.groupBy("part").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("part")
    one = grouped.where(F.col("members") <= DIRECT).join(mixed, "part")
    other = grouped.where(F.col("members") <= DIRECT).select("part", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "before", "root")])
    apart = (F.col("node") < F.col("other_node")) & (F.col("root") != F.col("other_root")) & may_link(F.col("n"), F.col("before"), F.col("other_n"), F.col("other_before"))
    fresh = links_in(compared(one.join(other, (one["part"] == other["part"]) & apart).select("node", F.col("other_node").alias("pivot"))))
    if not fresh.isEmpty():
        links = links.union(fresh)
        roots = groups(links)

    undecided = stored(grouped.where(F.col("members") > DIRECT).join(mixed, "part").select("node").distinct(), "undecided")
    if not undecided.isEmpty():
        regions = stored(_rare_regions(texts_of(undecided).select("node", set_of("text").alias("codes")), percent), "regions")
        radius = 1 - percent / 100 + 1e-9
        count = PIVOTS
        while True:
            # A region within one group is decided.  Elsewhere the next pivots come from the groups with the fewest members.
            labelled = regions.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            sizes = labelled.groupBy("region", "root").agg(F.count("*").alias("n"))
            mixed = sizes.groupBy("region").agg(F.count("*").alias("roots")).where("roots > 1").select("region")
            left = stored(labelled.join(mixed, "region").join(sizes, ["region", "root"]), "left")
            if left.isEmpty():
                break
            place = F.row_number().over(Window.partitionBy("region").orderBy("n", "node"))
            pivots = left.withColumn("place", place).where(F.col("place") <= count)
            # By the triangle inequality, linked documents are about as far from the last first pivot.
            around = left.join(pivots.select("region", F.col("node").alias("pivot"), F.col("root").alias("pivot_root"), F.col("distance").alias("pivot_distance")), "region")
            window = F.coalesce(F.abs(F.col("distance") - F.col("pivot_distance")) <= radius, F.lit(True))
            tested = compared(around.where(window & (F.col("root") != F.col("pivot_root"))).select("node", "pivot"))
            fresh = links_in(tested)
            if not fresh.isEmpty():
                links = links.union(fresh)
                roots = groups(links)
            # The pivots are done with; the distances to the first one serve the next round.
            rest = left.join(pivots.select("region", "node"), ["region", "node"], "left_anti")
            first = pivots.where("place = 1").select("region", F.col("node").alias("pivot"))
            distances = tested.select("node", "pivot", "distance").union(tested.select("pivot", "node", "distance"))
            regions = rest.select("region", "node").join(first, "region").join(distances, ["node", "pivot"], "left").select("region", "node", "distance")
            count *= 2

    own = nodes.groupBy("node").agg(F.min("doc_id").alias("least")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    own = stored(own, "groups")
    least = own.groupBy("root").agg(F.min("least").alias("component_id"))
    by_node = own.join(least, "root").select("node", "component_id")
    linked_rows = nodes.join(by_node, "node").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    without = rows.where(~F.coalesce("text", F.lit("")).rlike("[^ \\t\\n\\x0B\\f\\r]")).select("doc_id", F.lit(0).cast("bigint").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked_rows.union(without)


def maybe_in(keys: DataFrame):
    """A function of key columns that is true for each key of a table, and for others the rarer, the smaller the table is.

    With it most rows can be left out before a join.  It takes 2 MB for a table of any size.
    """
    bit = F.pmod("key", F.lit(KEY_BITS)) + 1
    blocks = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow()
    found = np.zeros((KEY_BITS >> 15, 4096), np.uint8)
    for block, bits in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist()):
        found[block - 1] = np.frombuffer(bits, np.uint8)
    found = found.ravel()

    @F.arrow_udf("boolean")
    def maybe(keys: pa.Array) -> pa.Array:
        at = keys.to_numpy() & (KEY_BITS - 1)
        return pa.array((found[at >> 3] >> (at & 7) & 1).astype(bool))

    return maybe


def _frequent_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes of the shingles that three or more of about ``SAMPLE`` different texts have, and a level for each.

    ``texts`` has the columns key and text.  The sample is chosen by the key.
    """

    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(value.as_py(), words).view(np.int64) for value in texts], pa.list_(pa.int64()))

    one_in = texts.count() // SAMPLE + 1
    sample = texts.where(F.pmod("key", F.lit(one_in)) == 0).dropDuplicates(["key"])
    counted = sample.select(F.explode(shingles("text")).alias("code")).groupBy("code").agg(F.count("*").alias("n")).where("n > 2").toArrow()
    codes = counted["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], np.minimum(np.log2(counted["n"].to_numpy()[order]), 7).astype(np.uint64)


def _rare_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Regions around the rarest shingles of each set: region, node, distance (null at first).

    Linked sets of n elements have one of each other's ``n - share + 1`` first
    elements in common, in any order.  With rare ones first, a passage that
    many documents have brings together only those that consist of it.
    """
    spread = sets.select("node", F.size("codes").alias("n"), F.explode("codes").alias("region"))
    often = F.count("*").over(Window.partitionBy("region"))
    common = spread.withColumn("often", often).where("often > 1")
    # A set's own elements come first; they make no region.
    own = F.col("n") - F.count("*").over(Window.partitionBy("node"))
    place = own + F.row_number().over(Window.partitionBy("node").orderBy("often", "region"))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return common.withColumn("place", place).where(F.col("place") <= first).select("region", "node", F.lit(None).cast("double").alias("distance"))
