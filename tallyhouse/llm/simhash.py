"""Group near-duplicate documents by SimHash, using exact tiled Hamming distance comparisons.

A tile holds distinct fingerprints with the same popcount. The popcount difference is a lower bound
on the Hamming distance, so only tiles whose popcounts are within the radius are joined. Each task
compares a pair of tiles using XOR and popcount, and emits only the edges needed to preserve the
connected components.

To avoid quadratic comparisons on a large corpus, tiles are also sharded using the pigeonhole
principle: when split into ``radius + k`` bands, two fingerprints within the radius match exactly
on at least ``k`` bands.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    nvl,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tallyhouse.llm.arrays import parent_indices, concat_ranges
from tallyhouse.llm.stores import store, select_text_columns
from tallyhouse.llm.words import Words, map_text_slices
from tallyhouse.operators.graph import connected_groups
from tallyhouse.operators.joins import (
    find_hot_keys_from_counts,
    salted_join,
    adaptive_skew_join,
    repartition_for_fanout,
)
from tallyhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 8192

# Approximate number of fingerprints per shard before more matching bands are required. Below this
# size, the many small tiles from an extra band cost more than the comparisons they save.
SHARD_SIZE = 1 << 20

_SHINGLE_SEED = 42
_PAIR_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle. Null texts and texts with no words hash to 0.
    """
    return map_text_slices(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and empty texts are duplicates of each other, and long texts are not truncated. Each input
    row is matched on its own text and produces one output row, even with a null or duplicate id.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return group_fingerprints(
        store(select_text_columns(documents).select("doc_id", fingerprint_col)),
        max_distance,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document in each group from :func:`find_near_duplicate_groups`.

    Exactly one row per group is returned, with all its columns, even if rows are duplicated.
    Documents are ordered by id with nulls last, and ties are broken by a digest of the text.
    """
    id_and_text = concat_ws(" ", nvl(col("doc_id").cast("string"), lit("none")), "text")
    digest = unhex(sha2(id_and_text, 256)).alias("digest")
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = select_text_columns(documents, digest).select(
        "doc_id", "digest", fingerprint_col
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    representatives = _min_by_component(
        _min_by_fingerprint(fingerprints, sort_key), max_distance
    )
    # Shuffle the texts only once, on a key that is unique except for duplicate rows.
    distinct_docs = documents.select(
        digest, struct("*").alias("document")
    ).dropDuplicates(["digest"])
    deduplicated = distinct_docs.join(
        representatives.select("least.digest").distinct(), "digest", "semi"
    )
    return deduplicated.select("document.*")


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, fingerprint)``. The sizes affect only performance."""
    fingerprint_stats = _min_by_fingerprint(fingerprints, col("doc_id"))
    groups = _min_by_component(fingerprint_stats, radius, tile_size, shard_size)
    hot_keys = find_hot_keys_from_counts(fingerprint_stats, ["fingerprint"], "copies")
    joined = salted_join(
        hot_keys, fingerprints, groups, ["fingerprint"], deal_by="doc_id"
    )
    return joined.select("doc_id", "fingerprint", col("least").alias("component_id"))


def build_band_masks(radius: int, shards: float) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one.

    Uses the fewest matching bands that split the fingerprints into at least ``shards`` shards.
    """
    valid_band_counts = (
        k for k in range(64 - radius) if 2 ** (64 * k / max(radius + k, 1)) >= shards
    )
    n_matching_bands = next(valid_band_counts, 0)
    band_bounds = np.linspace(0, 64, radius + n_matching_bands + 1).astype(int).tolist()
    bands = [(1 << stop) - (1 << start) for start, stop in pairwise(band_bounds)]
    masks = [sum(subset) for subset in combinations(bands, n_matching_bands)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, lower=True)
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    text_indices = parent_indices(counts)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], counts), lengths[text_indices]
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, _SHINGLE_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _min_by_fingerprint(fingerprints: DataFrame, value: Column) -> DataFrame:
    """Return the row count (``copies``) and minimum ``value`` (``least``) per fingerprint."""
    aggregations = F.min(value).alias("least"), count("*").alias("copies")
    return materialize(fingerprints.groupBy("fingerprint").agg(*aggregations))


def _min_by_component(
    fingerprint_stats: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each distinct fingerprint with the minimum ``least`` in its connected component."""
    masks = build_band_masks(radius, fingerprint_stats.count() / shard_size)
    pairs = _build_tile_pairs(
        store(_build_tiles(fingerprint_stats, masks, tile_size)), radius
    )
    edges = pairs.mapInArrow(
        partial(_emit_component_edges, radius=radius), "src long, dst long"
    )
    components = connected_groups(edges).withColumnRenamed("node", "fingerprint")
    component_mins = (
        fingerprint_stats.join(components, "fingerprint")
        .groupBy("label")
        .agg(F.min("least").alias("best"))
    )
    joined = fingerprint_stats.join(
        adaptive_skew_join(components, component_mins, ["label"]), "fingerprint", "left"
    )
    return joined.select("fingerprint", coalesce("best", "least").alias("least"))


def _build_tiles(
    fingerprint_stats: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints by shard and popcount, hash-partitioning each group into tiles."""
    fingerprint_col = col("fingerprint")
    group_keys = ["shard", "ones"]
    shard = explode(
        array(
            *(xxhash64(lit(mask), fingerprint_col.bitwiseAND(mask)) for mask in masks)
        )
    )
    sharded = fingerprint_stats.select(
        fingerprint_col, shard.alias("shard"), bit_count(fingerprint_col).alias("ones")
    )
    group_sizes = store(sharded.groupBy(group_keys).count())
    hot_keys = find_hot_keys_from_counts(group_sizes, group_keys, "count")
    return (
        salted_join(hot_keys, sharded, group_sizes, group_keys, deal_by="fingerprint")
        .withColumn("pieces", ceil(col("count") / tile_size))
        .groupBy(
            *group_keys,
            "pieces",
            pmod(F.hash(fingerprint_col), "pieces").alias("piece"),
        )
        .agg(collect_list(fingerprint_col).alias("tile"))
    )


def _build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return each unordered pair of tiles in a shard whose popcounts differ by at most ``radius``.

    Each tile is replicated in the ``guest`` column and joined to itself and to every later tile
    in range.
    """
    popcount = col("ones")
    join_keys = ["shard", "ones", "piece"]
    tile_id = struct("ones", "piece")
    replicated_tiles = (
        tiles.select(
            "shard", popcount, tile_id.alias("origin"), col("tile").alias("guest")
        )
        .withColumn("ones", explode(sequence(popcount, popcount + radius)))
        .join(tiles.select("shard", popcount, "pieces").distinct(), ["shard", "ones"])
        .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
        .filter(col("origin") <= tile_id)
    )
    return (
        repartition_for_fanout(replicated_tiles, *join_keys)
        .join(tiles, join_keys)
        .select("guest", "tile")
    )


def _emit_component_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """For each tile pair, emit an edge from every non-root fingerprint to its component's root."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for pair in zip(batch["guest"], batch["tile"], strict=True):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            nodes = np.concatenate([left, right]).view(np.int64)
            roots = nodes[_find_component_roots(left, right, radius)]
            edges.append(np.stack([nodes, roots])[:, nodes != roots])
        yield pa.record_batch(list(np.unique(np.hstack(edges), axis=1)), ["src", "dst"])


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return the component root (lowest index) of each fingerprint in the concatenated tiles."""
    roots = np.arange(len(left) + len(right))
    step = max(_PAIR_BATCH_SIZE // len(right), 1)
    for start in range(0, len(left), step):
        distances = np.bitwise_count(left[start : start + step, None] ^ right)
        if distances.min() <= radius:
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            roots = _union_components(
                roots, start + left_indices, len(left) + right_indices
            )
    return roots


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
