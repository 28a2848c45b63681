"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gatecast.llm import batches, components, queries
from gatecast.llm.bit_planes import find_hamming_pairs
from gatecast.llm.simhash import SimHash
from gatecast.sources.tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows


def reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    """Label each fingerprint with the smallest index in its connected component."""
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius and labels[
            i
        ] != labels[j]:
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_clustered_fingerprints(n, max_flips):
    rng = random.Random(n)
    centers = [rng.getrandbits(64) for _ in range(2)] + [0, 2**64 - 1]
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(n))
    return [rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in flips]


def signed(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = make_clustered_fingerprints(300, 5)
    bucket_ends = np.repeat([1, 64, 129, 131, 300], [1, 63, 65, 2, 169])
    actual = find_hamming_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius)
    candidate_pairs = [(i, j) for i in range(300) for j in range(i + 1, bucket_ends[i])]
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert sorted(zip(*actual)) == expected


def test_splitting_oversized_buckets_preserves_components(spark, tiny_batches):
    fingerprints = make_clustered_fingerprints(600, 4)
    members_df = create_local_dataframe(
        spark, enumerate(map(signed, fingerprints)), "member long, fingerprint long"
    )
    result_df = (
        SimHash(bucket_size=16).with_leaders(members_df).select("member", "leader")
    )
    assert_same_rows(
        result_df.collect(), enumerate(reference_connected_components(fingerprints, 2))
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, either_plan):
    nodes = random.Random(1).sample(range(-(10**9), 10**9), 400)
    chain, star = nodes[:100], nodes[100:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    labels = dict(
        components.label_connected_components(
            create_local_dataframe(spark, edges, components.EDGE_SCHEMA)
        ).collect()
    )
    assert labels == dict.fromkeys(chain, min(chain)) | dict.fromkeys(star, min(star))


def test_text_blocks_split_on_word_boundaries(monkeypatch):
    monkeypatch.setattr(batches, "BLOCK_BYTES", 3)
    assert list(batches.iter_text_blocks(b"a bc defg\nh ij")) == [
        b"a bc",
        b" defg",
        b"\nh ij",
    ]


def test_handles_edge_case_rows(odd_docs):
    actual = SimHash().components(odd_docs).collect()
    component_ids = [1, 1, 1, -9, 5, 5, 5, None, 7, 8, -9]
    expected = [
        (i, signed(reference_fingerprint(text)), c)
        for (i, text), c in zip(EDGE_CASE_DOCUMENTS, component_ids)
    ]
    assert_same_rows(actual, expected)


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(
    odd_docs, either_plan
):
    deduped_df = SimHash().deduplicate(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "member").collect(),
        [(i, "extra") for i in (1, -9, 5, None, 7, 8)],
    )


def test_handles_empty_input(odd_docs):
    assert SimHash().components(odd_docs.limit(0)).collect() == []


def test_near_duplicates_job_matches_brute_force(spark, small_data, small_texts):
    ids = sorted(small_texts)
    fingerprints = [reference_fingerprint(small_texts[doc_id]) for doc_id in ids]
    labels = reference_connected_components(fingerprints, 2)
    expected = [
        (doc_id, f"{bits:016x}", ids[label])
        for doc_id, bits, label in zip(ids, fingerprints, labels)
    ]
    assert len(set(labels)) < len(ids)
    assert_same_rows(queries.near_duplicates(spark, small_data).collect(), expected)
