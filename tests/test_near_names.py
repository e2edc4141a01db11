"""Test near-duplicate name detection against an all-pairs comparison on synthetic names."""

import random

import pytest

from raisebook.operators.near_names import near_duplicate_names
from raisebook.plans import inputs
from tests.support import assert_matches_reference_sql, filing, write_landing_tables


def apply_random_edits(name, num_edits, rng):
    for _ in range(num_edits):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index] + rng.choice(["", *"AB1"]) + name[index + rng.randrange(2) :]
        )
    return name


def generate_similar_names():
    """Generate names with a common prefix, repeated characters, edits at both ends, or typos."""
    rng = random.Random(1)
    series = [f"ZOV MASTER SERIES {n}" for n in range(250)]
    repetitive = [
        "".join(rng.choices("AAAB", k=rng.randint(9, 13))) for _ in range(300)
    ]
    differing_ends = [
        f"{a}{' SHARED WORDING' * 8} {b}" for a in range(5, 17) for b in range(95, 105)
    ]
    typos = [
        apply_random_edits("QUILLBANK TIMBER", rng.randrange(4), rng)
        for _ in range(300)
    ]
    return series + repetitive + differing_ends + typos


@pytest.mark.parametrize("comparisons_per_cell", [30, 10**9])
def test_splitting_blocks_preserves_all_pairs(spark, tmp_path, comparisons_per_cell):
    rows = [
        filing(seq, issuer_name=name)
        for seq, name in enumerate(generate_similar_names())
    ]
    landing_dir = write_landing_tables(tmp_path, raw_filings=rows)
    pairs_df = near_duplicate_names(
        inputs.load_with_name_keys(spark, landing_dir), 10, comparisons_per_cell
    )
    assert_matches_reference_sql(pairs_df, "near_duplicate_names", landing_dir)
