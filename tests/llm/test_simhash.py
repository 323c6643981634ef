"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyhouse.llm import queries, simhash
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    ascii_lower,
    make_prose,
    sample_table,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_rows, sample_dir


def reference_fingerprint(text):
    words = words_of(ascii_lower(text))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(fingerprints, radius=4):
    """Return ``(doc_id, fingerprint, component_id)``, linking pairs within the Hamming radius."""
    components = {bits: bits for _, bits in fingerprints}
    for left, right in combinations(list(components), 2):
        if (
            components[left] != components[right]
            and (left ^ right).bit_count() <= radius
        ):
            target, source = components[left], components[right]
            components = {
                member: target if root == source else root
                for member, root in components.items()
            }
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {components[bits]: doc_id for doc_id, bits in rows_with_id}
    return [
        (doc_id, bits, min_doc_ids.get(components[bits]))
        for doc_id, bits in fingerprints
    ]


def to_signed_fingerprints(rows):
    return [(doc_id, bits - (bits >> 63 << 64), *rest) for doc_id, bits, *rest in rows]


def make_clustered_fingerprints():
    """Build a long chain, a dense cluster, and pairs at and beyond the Hamming radius.

    A third of the fingerprints are exact duplicates.
    """
    rng = Random(3)

    def flip_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(25):
        fingerprints.append(flip_bits(fingerprints[-1], 4))
    centers = [rng.getrandbits(64) for _ in range(60)]
    fingerprints += [flip_bits(centers[0], rng.randint(1, 3)) for _ in range(150)] + [
        centers[1]
    ] * 150
    fingerprints += [
        *centers,
        *(flip_bits(bits, 4 + i % 2) for i, bits in enumerate(centers)),
    ]
    fingerprints += [0, 0b1111, 0b11111 << 20, 2**64 - 1, 2**64 - 16]
    return list(
        zip(rng.sample(range(-99, 999), len(fingerprints)), fingerprints, strict=True)
    )


def make_fingerprints_df(spark, fingerprints):
    ids, bits = zip(*to_signed_fingerprints(fingerprints), strict=True)
    return spark.createDataFrame(pa.table({"doc_id": ids, "fingerprint": bits}))


@pytest.mark.parametrize(
    "shard_size", [10**6, 10, 0.001], ids=["no band", "one band", "two bands"]
)
def test_tiling_preserves_connected_components(session, shard_size):
    fingerprints = make_clustered_fingerprints()
    groups = simhash.group_fingerprints(
        make_fingerprints_df(session, fingerprints), 4, 16, shard_size
    )
    assert_rows(groups, to_signed_fingerprints(reference_components(fingerprints)))


def test_tile_pairs_beyond_radius_are_pruned(session):
    fingerprints_df = make_fingerprints_df(
        session, [(popcount, 2**popcount - 1) for popcount in (0, 4, 5, 30)]
    )
    tiles = simhash._build_tiles(fingerprints_df, [0], 16)
    pairs = simhash._build_tile_pairs(tiles, 4).selectExpr(
        "bit_count(guest[0])", "bit_count(tile[0])"
    )
    assert_rows(pairs, [(0, 0), (0, 4), (4, 4), (4, 5), (5, 5), (30, 30)])


def test_groups_match_reference_on_edge_cases(session):
    base = make_prose(0, 3000)
    texts = [
        *(make_prose(seed, 40) for seed in range(1, 9)),
        base,
        base.upper(),
        base + " more",
    ]
    rows = with_edge_case_rows(texts)
    expected = reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert_rows(
        simhash.find_near_duplicate_groups(make_documents_df(session, rows)),
        to_signed_fingerprints(expected),
    )


def test_keeps_one_document_per_group(session):
    base = make_prose(0, 3000)
    other = make_prose(1, 50)
    rows = [
        (5, base),
        (2, base + " more"),
        (7, other),
        (7, other),
        (8, None),
        (9, ""),
        (None, "x"),
    ]
    deduped_df = simhash.drop_near_duplicates(make_documents_df(session, rows))
    assert_rows(deduped_df, [(*rows[i], *CONFLICTING_COLUMNS) for i in (1, 2, 4, 6)])


def test_null_id_row_links_components_but_duplicate_id_does_not(session):
    distant_a, distant_b = 0xFFFF << 20, 0xFFFF << 40
    fingerprints = [(1, 0), (None, 0xF), (2, 0xFF), (2, distant_a), (None, distant_b)]
    groups = simhash.group_fingerprints(make_fingerprints_df(session, fingerprints), 4)
    assert_rows(
        groups,
        [
            (*row, component_id)
            for row, component_id in zip(fingerprints, [1, 1, 1, 2, None], strict=True)
        ],
    )


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(session):
    first, second, third, fourth = (make_prose(seed, 50) for seed in range(4))
    rows = [
        (1, first),
        (2, first),
        (2, second),
        (None, first),
        (None, third),
        (None, third),
    ]
    rows += [(3, fourth), (3, fourth.upper())]
    deduped_df = simhash.drop_near_duplicates(make_documents_df(session, rows))
    expected = [(1, first), (2, second), (None, third), (3, fourth)]
    assert_rows(
        deduped_df.selectExpr("doc_id", "lower(text)"),
        [(doc_id, text.lower()) for doc_id, text in expected],
    )


def test_empty_table(session):
    assert simhash.find_near_duplicate_groups(make_documents_df(session, [])).isEmpty()


def test_sample_matches_brute_force(spark):
    fingerprints = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in sample_table("documents")
    ]
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in reference_components(fingerprints)
    ]
    assert_rows(queries.near_duplicates(spark, sample_dir("0.01")), expected)
