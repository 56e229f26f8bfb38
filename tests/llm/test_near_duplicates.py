from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import sketches
from quayside.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import make_dataframe, make_prose


def make_numbered_text(prefix: int, start: int, end: int) -> str:
    return " ".join(f"{prefix}.{n}" for n in range(start, end))


@pytest.mark.parametrize("size", [5, 50, 1000])
def test_sketches_fill_all_bins_estimate_jaccard_and_share_bands_at_threshold(size):
    texts = [
        make_numbered_text(prefix, 0, end)
        for prefix in range(300)
        for end in (size, size * 4 // 5)
    ]
    bins = sketches.fast_sketches(sketches.hashed_shingles(pa.array(texts), 1), 288)
    assert (bins != sketches.EMPTY_BIN).all()
    estimates = (bins[::2] == bins[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.std() < 1.1 * (0.8 * 0.2 / 288) ** 0.5
    bands = np.array(sketches.band_keys(bins, 48).to_pylist())
    assert (bands[::2] == bands[1::2]).any(
        axis=1
    ).all() and SimilaritySettings().miss_chance < 1e-6


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = ["lone", None, make_prose(1, 3000), make_prose(2, 7)]

    def compute_sketches(batch: list) -> list:
        shingle_sets = sketches.hashed_shingles(pa.array(batch, pa.string()), 5)
        return sketches.fast_sketches(shingle_sets, 64).tolist()

    assert compute_sketches(texts) == [compute_sketches([text])[0] for text in texts]
    assert sketches.EMPTY_BIN not in compute_sketches(texts)[0]


def test_parities_give_close_lower_bound_on_symmetric_difference():
    sizes = [60, 64, 65, 70, 130]
    shingle_sets = sketches.hashed_shingles(
        pa.array([make_numbered_text(0, 0, size) for size in sizes]), 1
    )
    parities = sketches.parities(shingle_sets).to_pylist()
    for size, parity in zip(sizes, parities):
        bound = sketches.symmetric_difference_lower_bounds(
            parities[:1], [parity]
        ).item()
        assert (size - 60) / 2 <= bound <= size - 60


# With a few low-selectivity LSH buckets, nearly all edges must come from the tiled comparison.
@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(2), SimilaritySettings(2, 80, 10, 1, tile_nodes=16)],
)
def test_finds_exact_components_for_chains_dense_clusters_and_borderline_pairs(
    spark, similarity
):
    rng = random.Random(3)
    base_words = make_numbered_text(0, 0, 100).split()
    noisy_copies = [
        " ".join(
            f"{rng.random()}" if rng.random() < 0.06 else word for word in base_words
        )
        for _ in range(120)
    ]
    chain = [make_numbered_text(1, start, start + 60) for start in range(0, 150, 5)]
    borderline_texts = [
        make_numbered_text(p, 0, end)
        for p, end in [(2, 101), (2, 81), (3, 101), (3, 80)]
    ]
    texts = [*noisy_copies, *chain, *borderline_texts, *[make_prose(4)] * 50]
    rng.shuffle(texts)
    # Each pair shares every bucket with a lower-ID text that is a near-duplicate of neither.
    false_candidates = [
        make_numbered_text(p, start, start + 66)
        for p in range(4, 9)
        for start in (0, 17, 35)
    ]
    texts = [
        *false_candidates,
        *texts,
        *(make_numbered_text(p, 0, end) for p in range(4, 9) for end in (100, 101)),
    ]
    components = find_near_duplicates(
        make_dataframe(spark, "documents", list(enumerate(texts))), similarity
    )
    assert_same_rows(
        components, brute_force.duplicate_clusters(dict(enumerate(texts)), width=2)
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = make_prose(1, 200)
    other_text = make_prose(2)
    rows = [
        (5, text),
        (2, text + " more"),
        (9, text),
        (3, other_text),
        (3, other_text),
        (None, text),
    ]
    docs = make_dataframe(spark, "documents", [*rows, (6, None), (7, ""), (8, "")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"), [(2,), (3,), (None,), (6,), (7,), (8,)]
    )
