"""Test SimHash fingerprints, the grid join and near-duplicate groups against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from keytide.llm import queries, simhash
from keytide.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_pairs,
    drop_near_copies,
    assign_grid_cells,
    find_near_duplicate_groups,
)
from keytide.session import materialize
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, prose, load_texts_by_id


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(crowd=3),
        SimHashConfig(max_distance=1, segment_bits=32),
        SimHashConfig(max_distance=3, segment_bits=8),
    ],
)
def test_grid_join_finds_exactly_the_pairs_within_max_hamming_distance(spark, settings):
    rng, values = random.Random(5), {0, 2**64 - 1}
    for center in [*values, *(rng.getrandbits(64) for _ in range(4))]:
        for _ in range(40):
            values.add(
                center
                ^ sum(
                    1 << bit
                    for bit in rng.sample(
                        [0, 1, 2, 3, 17, 31, 32, 62, 63], rng.randrange(5)
                    )
                )
            )
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in values] * 2, "fingerprint bigint"
    )
    expected_pairs = [
        pair
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= settings.max_distance
    ]
    assert_rows_equal(
        find_near_duplicate_pairs(fingerprints_df, settings).distinct(),
        [tuple(sorted(map(signed, pair))) for pair in expected_pairs],
    )


def test_cell_assignments_are_balanced_across_shuffle_partitions(spark):
    assignments_df = assign_grid_cells(
        spark.range(2000, numPartitions=1).select(xxhash64("id").alias("fingerprint")),
        SimHashConfig(),
    )
    partition_sizes = [
        row["count"]
        for row in assignments_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(partition_sizes) < 2 * min(partition_sizes)


def test_splits_skewed_cells_without_counting_rows(spark, tiny_stretches, monkeypatch):
    def materialize_and_capture(df, label):
        captured_dfs.append(materialize(df, label))
        return captured_dfs[-1]

    captured_dfs, rng = [], random.Random(7)
    monkeypatch.setattr(simhash, "materialize", materialize_and_capture)
    skewed_values = {
        sum(1 << bit for bit in bits) for bits in combinations(range(12), 3)
    }
    random_values = {
        bits ^ mask for bits in map(rng.getrandbits, [63] * 10) for mask in (0, 3)
    }
    values = sorted(skewed_values | random_values | {0b1, 0b11, 0b1111, 0b11111})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    pairs_df = find_near_duplicate_pairs(
        fingerprints_df, SimHashConfig(segment_bits=32, crowd=len(values))
    ).distinct()
    assert_rows_equal(
        pairs_df,
        [
            pair
            for pair in combinations(values, 2)
            if (pair[0] ^ pair[1]).bit_count() <= 2
        ],
    )
    assert_rows_equal(
        captured_dfs[0].select("is_crowded").distinct(), [(False,), (True,)]
    )


def test_groups_transitive_near_duplicates_and_many_exact_duplicates(
    spark, tiny_stretches
):
    words = prose(1, 1500).split()
    edited_texts = [
        " ".join(["changed"] * 2 + words[start:]) for start in range(0, 120, 3)
    ]
    texts = dict(
        enumerate(
            [
                *edited_texts,
                *[prose(2)] * 40,
                *map(prose, range(3, 20)),
                *EDGE_CASE_TEXTS,
            ],
            -7,
        )
    )
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    components = brute_force.find_connected_components(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in components.items()
    )
    expected = [
        (doc_id, signed(fingerprints[doc_id]), component_id)
        for doc_id, component_id in components.items()
    ]
    assert_rows_equal(find_near_duplicate_groups(documents(spark, texts)), expected)
    assert_rows_equal(
        drop_near_copies(documents(spark, texts)),
        [
            (component_id, texts[component_id])
            for component_id in set(components.values())
        ],
    )


def test_simhash_groups_on_sample_data(spark, small_dir):
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in load_texts_by_id(small_dir).items()
    }
    components = brute_force.find_connected_components(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, small_dir), expected)
