"""Cluster near-duplicate documents with ProbMinHash, LSH banding, exact verification and connected components.

Candidate pairs are never shuffled. LSH buckets with the same minimum id (the leader) form a candidate group. Each
group is verified in one task, which skips pairs that are already connected. A group that is too large for one task is
first verified in overlapping salt buckets, which merges most of a large duplicate cluster in linear time. Texts still
outside the group's largest cluster are then screened against all others using compact bitmaps that give an upper bound
on similarity. Only texts with a possible match are fetched and compared exactly, one tile at a time.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import Columns, with_batch_columns, map_groups, map_slices
from adtally.llm.components import connected_components
from adtally.llm.frames import all_salt_buckets, salt_bucket, salted_join
from adtally.llm.probminhash import (
    BitmapSummaries,
    ShingleBags,
    probability_jaccard,
    similarity_upper_bound,
)
from adtally.llm.words import chain_hashes, concat_ranges
from adtally.operators.joins import (
    broadcast_if_small,
    join_dimension,
    get_unused_column_name,
)
from adtally.scratch import materialize

# Prevents floating-point error from dropping pairs exactly at the threshold.
TOLERANCE = 1e-9

# Bitmaps get one uint64 per this many bytes of text, based on the average length of the texts being compared.
BYTES_PER_NUMBER = 64
# Tiles per side of a square block. Bitmaps are much smaller than texts, so one task can screen a whole block.
BLOCK_SIDE = 16

SKETCH = "doc_id bigint, digest binary, size bigint, buckets array<bigint>"
OUTLINE = "size bigint, total double, bitmap binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and task sizing settings for near-duplicate detection.

    With the default bands, the LSH false negative rate is 6 in 100,000 at the 0.8 threshold and negligible at 0.9.
    A salt bucket holds about ``share_texts`` texts or ``share_shingles`` shingles; neither setting affects the
    result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    share_texts: int = 256
    share_shingles: int = 500_000

    def load(self) -> Column:
        """Return the fraction of a salt bucket's capacity used by a text with ``size`` shingles."""
        return F.least(
            F.greatest(
                F.col("size") / self.share_shingles, F.lit(1 / self.share_texts)
            ),
            F.lit(1.0),
        )


def with_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``: the minimum ``doc_id`` among the row and its transitive near duplicates.

    Texts are compared by the probability Jaccard similarity of their weighted, lowercased word shingles. A text
    shorter than a shingle counts as one shingle, so null, empty and blank texts are duplicates of each other. Rows
    with the same ``doc_id`` count as one document and share a cluster. Rows with a null id are not compared and get
    a null ``class_id``.
    """
    clustered = join_dimension(
        docs.drop("class_id"), find_duplicates(docs, likeness), ["doc_id"], "left"
    )
    return clustered.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``with_duplicate_classes`` cluster, plus all rows with a null id.

    The row with the smallest ``doc_id`` is kept. Ties are broken by the text that sorts last.
    """
    deduped = join_dimension(
        docs, find_duplicates(docs, likeness).select("doc_id"), ["doc_id"], "anti"
    )
    dup_ids = materialize(
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if dup_ids.isEmpty():
        return deduped
    row_col = get_unused_column_name(docs, "row")
    ties = join_dimension(deduped, dup_ids, ["doc_id"], "semi").select(
        "doc_id", "text", F.struct("*").alias(row_col)
    )
    resolved = ties.groupBy("doc_id").agg(
        F.max_by(row_col, F.struct("text", F.col(row_col).cast("string"))).alias(
            row_col
        )
    )
    return join_dimension(deduped, dup_ids, ["doc_id"], "anti").union(
        resolved.select(f"{row_col}.*")
    )


def find_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the one with the smallest id in each cluster."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).dropna()
    sketches = materialize(
        map_slices(texts, partial(_compute_sketches, likeness=likeness), SKETCH)
    )
    exact_dups = materialize(
        _with_leaders(sketches.select("digest", "doc_id"), "digest").filter(
            "doc_id > leader"
        )
    )
    unique_sketches = sketches.join(
        broadcast_if_small(exact_dups.drop("leader")), ["digest", "doc_id"], "anti"
    )
    banded = unique_sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id", likeness.load().alias("load")
    )
    candidates = (
        _with_leaders(banded, "bucket")
        .groupBy("leader", "doc_id")
        .agg(F.max("load").alias("load"))
    )
    members = _with_salt_counts(materialize(candidates))
    members = _deduplicate_members(
        materialize(texts.join(broadcast_if_small(members), "doc_id"))
    )

    clusters = connected_components(
        exact_dups.select("doc_id", "leader").union(
            _verify(_assign_salt_buckets(members), likeness)
        )
    )
    large_groups = members.filter("shares > 1")
    if large_groups.isEmpty():
        return clusters
    new_edges = materialize(
        _verify(
            _assign_tiles(
                _prune_candidates(large_groups, likeness), clusters, likeness
            ),
            likeness,
        )
    )
    return (
        clusters
        if new_edges.isEmpty()
        else connected_components(clusters.union(new_edges))
    )


def _compute_sketches(part: pa.RecordBatch, likeness: SimilarityConfig) -> Columns:
    bags = ShingleBags(part["text"], likeness.shingle_words)
    bands = bags.signatures(likeness.bands * likeness.band_rows).reshape(
        len(part), likeness.bands, -1
    )
    buckets = reduce(
        chain_hashes,
        [*np.moveaxis(bands, 2, 0), np.arange(likeness.bands, dtype=np.uint64)],
    )
    contents = np.split(
        np.column_stack([bags.shingles, bags.weights.view(np.uint64)]), bags.first[1:-1]
    )
    return {
        "doc_id": part["doc_id"],
        "digest": [hashlib.sha256(content).digest() for content in contents],
        "size": bags.sizes,
        "buckets": pa.FixedSizeListArray.from_arrays(
            buckets.ravel().view(np.int64), likeness.bands
        ),
    }


def _with_leaders(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, and add the minimum ``doc_id`` per key as ``leader``."""
    totals = rows.groupBy(key).agg(
        F.count("*").alias("count"), F.min("doc_id").alias("leader")
    )
    return salted_join(rows, materialize(totals.filter("count > 1")), key).drop("count")


def _with_salt_counts(candidates: DataFrame) -> DataFrame:
    totals = candidates.groupBy("leader").agg(
        F.count("*").alias("count"), F.ceil(F.sum("load")).alias("shares")
    )
    return materialize(
        salted_join(candidates, materialize(totals), "leader").drop("count")
    )


def _deduplicate_members(members: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would all land in one task. Texts are only shuffled if an id repeats in a group."""
    dup_ids = members.groupBy("leader", "doc_id").count().filter("count > 1")
    return members if dup_ids.isEmpty() else materialize(members.distinct())


def _assign_salt_buckets(members: DataFrame) -> DataFrame:
    """Assign each text to up to two salt buckets and the leader to all, so edges connect across a group's buckets."""
    salts = F.array_distinct(
        F.array(*(salt_bucket("shares", "doc_id", F.lit(seed)) for seed in range(2)))
    )
    buckets = F.when(
        F.col("doc_id") == F.col("leader"), all_salt_buckets(F.col("shares"))
    ).otherwise(salts)
    return members.withColumns(
        {
            "tile": F.explode(buckets),
            "passive": F.lit(False),
            "class_id": F.col("doc_id"),
        }
    )


def _prune_candidates(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Drop texts that cannot reach the threshold because too much of their weight is in shingles unique to them.

    This eliminates candidate groups whose texts share only boilerplate.
    """

    def count_shingles(part: pa.RecordBatch) -> Columns:
        bags = ShingleBags(part["text"], likeness.shingle_words)
        shingles, first_idx, doc_freqs = np.unique(
            bags.shingles, return_index=True, return_counts=True
        )
        rows = bags.row[first_idx]
        fractions = bags.weights[first_idx] / bags.totals[rows]
        return {
            "shingle": shingles,
            "holders": doc_freqs,
            "owner": part["owner"].take(rows),
            "fraction": fractions,
        }

    keyed = members.withColumn(
        "owner", F.struct("doc_id", F.xxhash64("text").alias("revision"))
    )
    schema = "shingle bigint, holders bigint, owner struct<doc_id: bigint, revision: bigint>, fraction double"
    counts = map_slices(
        keyed.select("owner", "text").distinct(), count_shingles, schema
    )
    cols = {
        "doc_id": "owner.doc_id",
        "revision": "owner.revision",
        "fraction": "fraction",
    }
    totals = counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), *(F.min(cols[c]).alias(c) for c in cols)
    )
    unshared_by_doc = totals.filter("holders = 1").groupBy(
        F.struct("doc_id", "revision").alias("owner")
    )
    prunable = unshared_by_doc.agg(F.sum("fraction").alias("private")).filter(
        F.col("private") > 1 - likeness.threshold + TOLERANCE
    )
    return keyed.join(prunable, "owner", "anti").drop("owner")


def _assign_tiles(
    members: DataFrame, clusters: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Split each group into a grid of tiles that pairs each text outside its largest cluster with every text.

    A text is only sent to the tiles where bitmap screening finds a possible match for it.
    """
    members = join_dimension(members, clusters, ["doc_id"], "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )
    members = materialize(members)
    grids = (
        members.groupBy("leader", "class_id")
        .agg(
            F.sum("load").alias("load"),
            F.count("*").alias("count"),
            F.sum(F.octet_length("text")).alias("bytes"),
        )
        .groupBy("leader")
        .agg(
            F.max_by("class_id", F.struct("load", "class_id")).alias("largest"),
            F.ceil(F.sum("load") - F.max("load")).alias("height"),
            F.ceil(F.sum("load")).alias("width"),
            (F.floor(F.sum("bytes") / F.sum("count") / BYTES_PER_NUMBER) + 1).alias(
                "length"
            ),
        )
    )
    with_grid = join_dimension(
        members, materialize(grids.filter("height > 0")), ["leader"]
    )
    blocks = _assign_blocks(
        materialize(
            with_batch_columns(
                with_grid,
                partial(_compute_bitmap_summaries, likeness=likeness),
                OUTLINE,
            ).drop("text")
        )
    )
    keys = F.col("leader").alias("grid"), F.col("block").alias("place")
    rows = blocks.select(
        *keys,
        "leader",
        "block",
        "doc_id",
        "passive",
        "bitmap",
        "lane",
        "class_id",
        "size",
        "total",
    )
    schema = "leader bigint, tile bigint, doc_id bigint, passive boolean"
    assignments = map_groups(
        rows,
        ["grid", "place"],
        ["passive"],
        partial(_screen_block, likeness=likeness),
        schema,
    )
    return assignments.join(members, ["leader", "doc_id"])


def _compute_bitmap_summaries(
    part: pa.RecordBatch, likeness: SimilarityConfig
) -> Columns:
    bags = ShingleBags(part["text"], likeness.shingle_words)
    lengths = part["length"].to_numpy()
    bitmaps = np.split(bags.bitmaps(lengths), np.cumsum(lengths)[:-1])
    return {
        "size": bags.sizes,
        "total": bags.totals,
        "bitmap": [bitmap.tobytes() for bitmap in bitmaps],
    }


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Replicate texts outside the largest cluster across their block row, and all texts down their block column.

    ``lane`` is the text's tile row (active) or tile column (passive) within the block.
    """
    height, width = (F.ceil(F.col(dim) / BLOCK_SIDE) for dim in ("height", "width"))
    row, column = (salt_bucket(dim, "doc_id") for dim in ("height", "width"))
    row_blocks = F.transform(
        all_salt_buckets(width), lambda i: F.floor(row / BLOCK_SIDE) * width + i
    )
    column_blocks = F.transform(
        all_salt_buckets(height), lambda i: i * width + F.floor(column / BLOCK_SIDE)
    )
    active = {
        "block": F.explode(row_blocks),
        "lane": row % BLOCK_SIDE,
        "passive": F.lit(False),
    }
    passive = {
        "block": F.explode(column_blocks),
        "lane": column % BLOCK_SIDE,
        "passive": F.lit(True),
    }
    return (
        members.filter("class_id != largest")
        .withColumns(active)
        .unionByName(members.withColumns(passive))
    )


def _screen_block(
    block: Iterator[tuple], likeness: SimilarityConfig
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield a tile assignment wherever a document in the block may match a text from another cluster."""
    leaders, block_ids, doc_ids, passive, bitmaps, *numeric_cols = zip(
        *block, strict=True
    )
    offsets, clusters, sizes, totals = map(np.array, numeric_cols)
    summaries = BitmapSummaries(
        sizes,
        totals,
        np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(doc_ids), -1),
    )
    num_active = passive.count(False)
    tile_mask = np.zeros((len(doc_ids), BLOCK_SIDE), bool)
    for probe in range(num_active):
        may_match = (
            summaries.ceilings(probe, slice(num_active, None))
            >= likeness.threshold - TOLERANCE
        )
        candidates = num_active + np.flatnonzero(
            may_match & (clusters[num_active:] != clusters[probe])
        )
        tile_mask[probe, offsets[candidates]] = tile_mask[
            candidates, offsets[probe]
        ] = True

    rows, cols = np.nonzero(tile_mask)
    local_tiles = np.where(
        rows < num_active,
        offsets[rows] * BLOCK_SIDE + cols,
        cols * BLOCK_SIDE + offsets[rows],
    )
    tiles = (block_ids[0] * BLOCK_SIDE**2 + local_tiles).tolist()
    yield from {
        (leaders[0], tile, doc_ids[row], passive[row])
        for row, tile in zip(rows, tiles, strict=True)
    }


def _verify(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    rows = tiles.select("leader", "tile", "passive", "class_id", "text")
    link_fn = partial(_link_duplicates, likeness=likeness)
    return map_groups(
        rows,
        ["leader", "tile"],
        ["passive", "class_id"],
        link_fn,
        "doc_id bigint, class_id bigint",
    )


def _link_duplicates(
    tile: Iterator[tuple], likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Compare each active text with later texts from other clusters, and yield the pairs of cluster ids to merge."""
    passive, clusters, texts = zip(*tile, strict=True)
    clusters = np.array(clusters)
    threshold = likeness.threshold - TOLERANCE
    texts = pa.array(texts, pa.large_string())
    bags = ShingleBags(texts, likeness.shingle_words)
    lengths = np.full(len(texts), texts.nbytes // len(texts) // BYTES_PER_NUMBER + 1)
    summaries = BitmapSummaries(
        bags.sizes, bags.totals, bags.bitmaps(lengths).reshape(len(texts), -1)
    )
    vocabulary, term_ids = np.unique(bags.shingles, return_inverse=True)
    probe_weights = np.zeros(len(vocabulary))

    for probe in range(passive.count(False)):
        candidates = probe + np.flatnonzero(clusters[probe:] != clusters[probe])
        if len(candidates):
            candidates = candidates[summaries.ceilings(probe, candidates) >= threshold]
        if not len(candidates):
            continue
        probe_entries = bags.entries(probe)
        sizes = bags.sizes[candidates]
        entries = concat_ranges(bags.first[candidates], sizes)
        starts = np.cumsum(sizes) - sizes
        probe_weights[term_ids[probe_entries]] = bags.weights[probe_entries]
        left = probe_weights[term_ids[entries]]
        probe_weights[term_ids[probe_entries]] = 0
        right = bags.weights[entries] * (left > 0)
        upper_bounds = similarity_upper_bound(
            np.add.reduceat(left, starts) / bags.totals[probe],
            np.add.reduceat(right, starts) / bags.totals[candidates],
        )
        for index in np.flatnonzero(upper_bounds >= threshold):
            candidate = candidates[index]
            min_id, max_id = sorted((int(clusters[probe]), int(clusters[candidate])))
            if min_id == max_id:
                continue
            common = starts[index] + np.flatnonzero(
                left[starts[index] : starts[index] + sizes[index]]
            )
            if (
                probability_jaccard(
                    left[common],
                    right[common],
                    bags.totals[probe],
                    bags.totals[candidate],
                )
                >= threshold
            ):
                clusters[clusters == max_id] = min_id
                yield max_id, min_id
