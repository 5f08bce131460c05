"""Cluster near-duplicates from their LSH band hashes, using only DataFrame operations.

Two texts are linked if they share a band and their exact Jaccard similarity meets the
threshold. Clusters are the connected components of these links, computed without
materialising all pairs in a bucket:

1. Exact duplicates are collapsed into a single node.
2. Every member of a bucket is verified against the bucket's most central member, and
   matches are merged with union-find. This resolves nearly all members in linear time.
3. A member outside its centre's component may still be linked to any other member. These
   pairs are compared in tiles of bounded size, using a parity sketch to get a lower bound
   on their distance. Only pairs that the bound cannot prune are emitted and verified.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.components import connected_components
from ordermill.llm.documents import CountedDataFrame, materialise, materialise_counted
from ordermill.operators import skew
from ordermill.session import get_shuffle_parallelism

FINGERPRINT = ("high", "low")
TILE_MEMBERS = 256
TEXTS_PER_SHARD = 4096
TEXTS_PER_PROBE = 1024
_MIN_SKETCH_WORDS = 16
_WORDS_PER_SUM = 8
# The low bits of a bucket id are reserved for a salt, with a large-bucket flag in the next bit up.
_LARGE_BUCKET_SIZE = 64
_BUCKET_BITS = -2 * _LARGE_BUCKET_SIZE


@dataclass(frozen=True)
class SimilaritySpec:
    """Defines how texts are compared.

    ``contents`` maps ``(id, text)`` to ``(id, content, size)``, where ``size`` is the approximate shingle
    count. ``shingles`` is a SQL template for the array of 64-bit shingle hashes of ``{content}``.
    """

    contents: Callable[[DataFrame], DataFrame]
    shingles: str
    threshold: float


def miss_probability(similarity: float, bands: int, rows: int) -> float:
    """Return the probability that two texts with the given similarity share no LSH band."""
    return (1 - similarity**rows) ** bands


def with_fingerprint(items: DataFrame) -> DataFrame:
    """Add a 128-bit hash of ``text`` and a salt. ``items`` must have an orderable ``place`` column."""
    hashes = {name: F.xxhash64(F.lit(name), "text") for name in FINGERPRINT}
    return skew.with_salt(items.withColumns(hashes), ["place"])


def dedup_by_fingerprint(items: DataFrame, *columns: str) -> DataFrame:
    """Return one row per fingerprint: the smallest ``place``, that row's ``columns`` and the count as ``copies``."""
    first_row = F.min(F.struct("place", *columns)).alias("first")
    grouped = items.groupBy(*FINGERPRINT).agg(
        first_row, F.count("*").alias("copies"), skew.collect_salts()
    )
    return grouped.select(*FINGERPRINT, "copies", skew.SALTS, "first.*")


def find_cluster_representatives(
    items: DataFrame, signatures: DataFrame, spec: SimilaritySpec
) -> CountedDataFrame:
    """Map each fingerprint in a non-singleton cluster to the cluster's smallest ``place``, as ``leader``.

    ``signatures`` is the output of ``dedup_by_fingerprint`` on ``items``, with an array of band hashes in ``bands``.
    """
    banded = _BandedTexts.of(signatures)
    return banded.leaders(
        banded.with_ids(
            skew.bloom_prefilter(items, banded.nodes, FINGERPRINT[0], banded.size)
        ),
        spec,
    )


def followers(
    items: DataFrame, signatures: DataFrame, spec: SimilaritySpec
) -> DataFrame:
    """Return ``place`` and ``leader`` for each item that is not its cluster's representative.

    Intended for items that are expensive to recompute: a single pass materialises both the
    exact duplicates and the texts to verify.
    """
    banded = _BandedTexts.of(signatures)
    hashes = (
        banded.signed.filter("copies > 1")
        .select(FINGERPRINT[0])
        .union(banded.nodes.select(FINGERPRINT[0]))
    )
    candidates = banded.with_ids(
        skew.bloom_prefilter(items, hashes, FINGERPRINT[0], skew.MAX_SIEVE_WORDS),
        "left",
    )
    candidates = materialise(
        candidates.withColumn("text", F.expr("nvl2(id, text, NULL)"))
    )
    representatives = banded.leaders(candidates.filter("id IS NOT NULL"), spec)
    return (
        with_representatives(candidates, representatives)
        .filter("place != leader")
        .select("place", "leader")
    )


def with_representatives(
    items: DataFrame, representatives: CountedDataFrame
) -> DataFrame:
    """Add each item's cluster representative as ``leader``, defaulting to its own ``place`` for singletons."""
    joined = skew.salted_join(
        items, representatives.rows, FINGERPRINT, "left", representatives.size
    )
    return joined.withColumn("leader", F.coalesce("leader", "place"))


@dataclass(frozen=True)
class _BandedTexts:
    """Distinct texts and their LSH bucket collisions.

    ``signed`` has the bands and an ``id`` for each distinct text. ``nodes`` holds the ``size`` texts
    that share a bucket with another, and ``buckets`` is the number of shared buckets.
    """

    signed: DataFrame
    nodes: DataFrame
    size: int
    buckets: int

    @classmethod
    def of(cls, signatures: DataFrame) -> _BandedTexts:
        signatures, num_texts = materialise_counted(
            signatures.withColumn("id", F.monotonically_increasing_id())
        )
        bands = skew.with_salt(signatures, ["id"]).withColumn(
            "band", F.explode("bands")
        )
        bands = bands.withColumn("bucket", F.xxhash64("band").bitwiseAND(_BUCKET_BITS))
        bucket_sizes = (
            _find_colliding_bands(bands, num_texts)
            .groupBy("bucket")
            .agg(F.count("*").alias("crowd"), skew.collect_salts())
        )
        shared_buckets, num_buckets = materialise_counted(
            bucket_sizes.filter("crowd > 1")
        )
        prefiltered = skew.bloom_prefilter(bands, shared_buckets, "bucket", num_buckets)
        members = skew.salted_join(
            prefiltered, shared_buckets, ["bucket"], at_most=num_buckets
        )
        # Total bucket size approximates centrality: a text near its cluster's centre is in most bands' largest bucket.
        aggregations = (
            F.collect_list("bucket").alias("buckets"),
            F.sum("crowd").alias("centrality"),
        )
        nodes, num_nodes = materialise_counted(
            members.groupBy("id", *FINGERPRINT, "place").agg(*aggregations)
        )
        return cls(signatures, nodes, num_nodes, num_buckets)

    def with_ids(self, items: DataFrame, how: str = "inner") -> DataFrame:
        """Join each node's ``id`` onto its first occurrence in ``items``."""
        node_ids = skew.broadcast_if_small(
            self.nodes.select("id", *FINGERPRINT, "place"), self.size
        )
        return items.join(node_ids, [*FINGERPRINT, "place"], how)

    def leaders(self, texts: DataFrame, spec: SimilaritySpec) -> CountedDataFrame:
        """Compute the result of ``find_cluster_representatives`` from each node's ``id`` and ``text``."""
        contents = materialise(
            spec.contents(texts.select("id", "text").dropDuplicates(["id"]))
        )
        roots = _Candidates(
            self.nodes, contents, spec, self.size, self.buckets
        ).components()

        clustered = self.nodes.join(skew.broadcast_if_small(*roots), "id", "left")
        clustered = clustered.selectExpr("id", "place", "nvl(root, id) AS root")
        representatives = skew.with_group_totals(
            clustered, ["root"], ["id"], ["min(place) AS leader"], self.size
        )
        representatives = representatives.filter("leader != place").select(
            "id", "leader"
        )
        joined = self.signed.join(
            skew.broadcast_if_small(representatives, self.size), "id", "left"
        )
        joined = joined.filter("copies > 1 OR leader IS NOT NULL")
        return materialise_counted(
            joined.selectExpr(*FINGERPRINT, skew.SALTS, "nvl(leader, place) AS leader")
        )


@dataclass(frozen=True)
class _Candidates:
    """Near-duplicate candidates: the ``size`` distinct texts that collide in one of ``buckets`` LSH buckets."""

    nodes: DataFrame
    contents: DataFrame
    likeness: SimilaritySpec
    size: int
    buckets: int

    def components(self) -> CountedDataFrame:
        members = self.nodes.selectExpr(
            "id", "centrality", "explode(buckets) AS bucket"
        )
        centre_expr = "max(struct(centrality, id)).id AS centre"
        star_edges = skew.with_group_totals(
            members, ["bucket"], ["id"], [centre_expr], self.buckets
        )
        star_edges = materialise(star_edges.filter("id != centre").drop("centrality"))
        roots = connected_components(
            self._verified(star_edges.selectExpr("id AS a", "centre AS b").distinct())
        )

        unresolved = materialise_counted(self._unsettled_members(star_edges, roots))
        if not unresolved.size:
            return roots
        cross_edges = self._verified(
            _find_cross_component_pairs(unresolved.rows, self.contents, self.likeness)
        )
        if not cross_edges.size:
            return roots
        return connected_components(
            CountedDataFrame(
                cross_edges.rows.union(roots.rows), cross_edges.size + roots.size
            )
        )

    def _verified(self, pairs: DataFrame) -> CountedDataFrame:
        """Return the pairs ``(a, b)`` that meet the Jaccard threshold. ``pairs`` may be heavily skewed on ``b``."""
        joined = skew.lookup_join(
            pairs,
            self.contents.selectExpr("id AS b", "content AS second"),
            ["b"],
            ["a"],
        )
        joined = joined.join(
            self.contents.selectExpr("id AS a", "content AS first"), "a"
        )
        shingle_exprs = (
            f"{self.likeness.shingles.format(content=side)} AS {side}"
            for side in ("first", "second")
        )
        shingled = joined.selectExpr("a", "b", *shingle_exprs).withColumn(
            "shared", F.size(F.array_intersect("first", "second"))
        )
        # Counting duplicate shingles can only overestimate the union, so pairs passing that check skip the exact union.
        union_sizes = (
            "size(first) + size(second) - shared",
            "size(array_union(first, second))",
        )
        meets_threshold = " OR ".join(
            f"shared / ({union_size}) >= {self.likeness.threshold}D"
            for union_size in union_sizes
        )
        flagged = shingled.withColumn("linked", F.expr(meets_threshold))
        # Materialise before filtering; otherwise the predicate is pushed into the join and each text is shingled twice.
        results, num_links = materialise_counted(
            flagged.select("a", "b", "linked"), counting="linked"
        )
        return CountedDataFrame(results.filter("linked").drop("linked"), num_links)

    def _unsettled_members(
        self, star_edges: DataFrame, roots: CountedDataFrame
    ) -> DataFrame:
        """Return the non-centre members of each bucket where those members still span multiple components."""
        labelled = skew.lookup_join(
            star_edges,
            roots.rows.toDF("centre", "centre_root"),
            ["centre"],
            ["id"],
            roots.size,
        )
        labelled = labelled.join(skew.broadcast_if_small(*roots), "id", "left")
        labelled = labelled.join(
            skew.broadcast_if_small(self.contents.select("id", "size"), self.size), "id"
        ).selectExpr(
            "bucket",
            "id",
            "size",
            "nvl(root, id) AS root",
            "nvl(root, id) != nvl(centre_root, centre) AS outside",
        )
        aggregations = [
            "min(root) != max(root) AS divided",
            f"int(ceil(count(*) / {TILE_MEMBERS})) AS member_tiles",
            f"int(ceil(count_if(outside) / {TILE_MEMBERS})) AS outsider_tiles",
            # Use at least two bits per shingle to keep the sketch's bound tight near the threshold.
            f"int(pow(2, ceil(log2(greatest(avg(size) / 32, {_MIN_SKETCH_WORDS}))))) AS width",
        ]
        members = skew.with_group_totals(
            labelled, ["bucket"], ["id"], aggregations, self.buckets
        )
        return members.filter("divided").drop("divided", "size")


def _find_colliding_bands(bands: DataFrame, num_texts: int) -> DataFrame:
    """Return the ``bucket`` and salt of each band that shares its bucket with another.

    Most bands have no collision, so they are shuffled as packed integers in per-shard arrays instead of
    as rows. Sorting a shard makes each bucket's entries adjacent. Large buckets, detected by sampling, are
    spread across all shards and always kept, so sampling affects only shard sizes, never the result.
    """
    sample_counts = (
        bands.filter(f"pmod(xxhash64(id), {TEXTS_PER_PROBE}) = 0")
        .groupBy("bucket")
        .count()
    )
    large_buckets = materialise_counted(
        sample_counts.filter("count > 1").selectExpr(
            "bucket", f"{_LARGE_BUCKET_SIZE} AS mark"
        )
    )
    flagged = skew.lookup_join(
        bands, large_buckets.rows, ["bucket"], ["id"], large_buckets.size
    )
    num_shards = max(
        ceil(num_texts / TEXTS_PER_SHARD),
        8 * get_shuffle_parallelism(bands.sparkSession),
    )
    entries = skew.with_salt(flagged, ["id"]).selectExpr(
        f"pmod(hash(nvl2(mark, id, bucket)), {num_shards}) AS pile",
        f"bucket | nvl(mark, 0) | {skew.SALT} AS entry",
    )
    shards = entries.groupBy("pile").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    exploded = shards.selectExpr("entries", "posexplode(entries) AS (place, entry)")
    adjacent_matches = (
        f"(get(entries, place + {offset}) ^ entry) & {_BUCKET_BITS} = 0"
        for offset in (-1, 1)
    )
    collisions = exploded.filter(
        f"entry & {_LARGE_BUCKET_SIZE} != 0 OR {' OR '.join(adjacent_matches)}"
    )
    return collisions.selectExpr(
        f"entry & {_BUCKET_BITS} AS bucket",
        f"int(entry & {_LARGE_BUCKET_SIZE - 1}) AS {skew.SALT}",
    )


def _find_cross_component_pairs(
    members: DataFrame, contents: DataFrame, spec: SimilaritySpec
) -> DataFrame:
    """Return same-bucket pairs from different components, pruning those that provably cannot meet the threshold."""
    sketched = members.join(
        materialise(_compute_parity_sketches(members, contents, spec)), ["id", "width"]
    )

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.selectExpr(
            "bucket",
            f"pmod(hash(id), {side}_tiles) AS {side}_tile",
            f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
            f"struct(id, root, outside, size, sketch) AS {side}",
        )

    unmatched = assign_tiles(sketched.filter("outside"), "outsider", "member")
    # Higher-order functions are interpreted, so unroll the comparison for narrow sketches to use codegen.
    first_words, next_words = (
        " + ".join(
            f"bit_count(outsider.sketch[{word}] ^ member.sketch[{word}])"
            for word in words
        )
        for words in (
            range(_MIN_SKETCH_WORDS),
            range(_MIN_SKETCH_WORDS, 2 * _MIN_SKETCH_WORDS),
        )
    )
    hamming_distance = f"""CASE WHEN size(member.sketch) <= {2 * _MIN_SKETCH_WORDS}
        THEN {first_words} + if(size(member.sketch) > {_MIN_SKETCH_WORDS}, {next_words}, 0)
        ELSE aggregate(
            zip_with(outsider.sketch, member.sketch, (x, y) -> bit_count(x ^ y)), 0, (total, bits) -> total + bits)
        END"""
    # Upper bound on the symmetric difference of sets that meet the threshold; the 0.5 allows for rounding error.
    max_distance = f"(outsider.size + member.size) * {(1 - spec.threshold) / (1 + spec.threshold)}D + 0.5D"
    is_candidate = f"""CASE WHEN member.outside AND member.root <= outsider.root THEN false
        WHEN abs(outsider.size - member.size) > {max_distance} THEN false
        ELSE {hamming_distance} <= {max_distance} END"""
    pairs = unmatched.join(
        assign_tiles(sketched, "member", "outsider"),
        ["bucket", "outsider_tile", "member_tile"],
    )
    return materialise(
        pairs.filter(is_candidate)
        .selectExpr("member.id AS a", "outsider.id AS b")
        .distinct()
    )


def _compute_parity_sketches(
    members: DataFrame, contents: DataFrame, spec: SimilaritySpec
) -> DataFrame:
    """Compute parity sketches of ``width`` 64-bit words, in which each distinct shingle flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    member_contents = members.select("id", "width").distinct().join(contents, "id")
    shingles_expr = (
        f"array_distinct({spec.shingles.format(content='content')}) AS shingles"
    )
    # A plain explode would add a filter for empty arrays, which would shingle each text again.
    exploded = member_contents.selectExpr("id", "width", shingles_expr).withColumn(
        "shingle", F.explode_outer("shingles")
    )
    # The high bits of a shingle hash select the word, and the low bits select the bit within it.
    words = exploded.groupBy(
        "id", "width", F.expr("shiftright(shingle, 64 - bit_count(width - 1)) AS word")
    ).agg(
        F.expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits"),
        F.count("shingle").alias("size"),
    )
    sparse_sketches = words.groupBy("id", "width").agg(
        F.expr("int(sum(size)) AS size"),
        F.expr("collect_list(nvl2(word, struct(word, bits), NULL)) AS words"),
    )
    missing_words = "array_except(sequence(-width div 2, width div 2 - 1), words.word)"
    sketch_expr = f"sort_array(concat(words, transform({missing_words}, empty -> struct(empty AS word, 0L AS bits)))).bits"
    return sparse_sketches.selectExpr("id", "width", "size", f"{sketch_expr} AS sketch")
