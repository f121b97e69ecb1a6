"""Tests for SimHash fingerprints and the trie join against a brute-force all-pairs comparison."""

import random

import pytest

from namesake.llm import hamming_trie
from namesake.llm.queries import near_duplicates
from namesake.llm.simhash import drop_near_copies
from namesake.plans.staging import stage
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, write_corpus
from tests.support.compare import assert_same_rows, frame, read_table_rows
from tests.support.settings import session_settings


def flip_random_bits(rng, fingerprint, n_bits, bit_positions=range(64)):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


def collect_edges(spark, fingerprints, max_distance):
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges_df = hamming_trie.find_hamming_edges(
        stage(frame(spark, signed_rows, "fingerprint bigint")), max_distance
    )
    return [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]


@pytest.mark.parametrize(
    "budget, limits",
    [
        (0, {}),
        (4, {}),
        (7, {}),
        (4, {"EXPECTED_SUBTRIE": 0}),
        (4, {"FINGERPRINTS_PER_PAIR": 40, "_PAIRS_PER_STEP": 64}),
    ],
)
def test_trie_connected_components_match_brute_force(
    spark, monkeypatch, budget, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(hamming_trie, name, value)
    rng = random.Random(budget)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    # Each center has a neighbor at or just past the max distance; one also has a sparse cluster.
    neighbors = [
        flip_random_bits(rng, center, budget + n % 2)
        for n, center in enumerate(centers)
    ]
    cluster = [flip_random_bits(rng, centers[-1], 6, range(30, 51)) for _ in range(150)]
    fingerprints = {*centers, *neighbors, *cluster}

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        actual = brute_force.find_connected_components(
            fingerprints, collect_edges(spark, fingerprints, budget)
        )
    assert actual == brute_force.find_near_duplicate_components(fingerprints, budget)


def test_dense_cluster_is_connected_with_few_edges(spark):
    cluster = [n << 20 for n in range(4096)]
    edges = collect_edges(spark, cluster, 4)
    assert set(brute_force.find_connected_components(cluster, edges).values()) == {0}
    assert len(edges) <= 5 * len(cluster)


def test_matches_brute_force_on_sample_and_edge_case_documents(
    spark, small_dir, tmp_path
):
    sample_rows = [
        (row["doc_id"] + 100, row["text"])
        for row in read_table_rows(small_dir, "documents")
    ]
    edited_rows = [(20 + n, f"{prose(1, 3000)} {prose(n, 10 * n)}") for n in range(5)]
    short_text_rows = [(30, "ÉA b"), (31, "Éa\nB"), (32, "éa b"), (33, "a b c d e")]
    rows = [
        *(row[:2] for row in EDGE_CASE_ROWS),
        *sample_rows,
        *edited_rows,
        *short_text_rows,
    ]
    fingerprints = [(doc_id, brute_force.fingerprint(text)) for doc_id, text in rows]
    components = brute_force.find_near_duplicate_components(
        (value for _, value in fingerprints), 4
    )

    def get_min_doc_id(fingerprint):
        ids = (
            n
            for n, other in fingerprints
            if components[other] == components[fingerprint] and n is not None
        )
        return min(ids, default=None)

    expected = [
        (n, f"{v:016x}", get_min_doc_id(v), n == get_min_doc_id(v))
        for n, v in fingerprints
    ]
    assert len({row[1] for row in expected if row[2] == 20}) > 1
    assert_same_rows(
        near_duplicates(spark, write_corpus(tmp_path, documents=rows)), expected
    )


def test_deduplication_keeps_one_original_row_per_cluster(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (21, prose(1, 3000)), (20, prose(1, 3000) + " more")]
    )
    deduplicated_rows = drop_near_copies(docs).collect()
    assert set(deduplicated_rows) <= set(docs.collect())
    expected = [-(2**63), 1, 4, 5, 6, 7, 7, 20, None, None]
    assert_same_rows((row[:1] for row in deduplicated_rows), zip(expected))
