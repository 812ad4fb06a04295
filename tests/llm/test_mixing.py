from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeatlas.llm.mixing import (
    mix_sources,
    compute_pfair_period,
    iter_pfair_schedule,
    to_integer_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"web": 300, "books": 41, "code": 7, None: 12}
ROWS = [
    (i, f"text {i}", source)
    for source, size in SOURCE_SIZES.items()
    for i in range(size)
]
SOURCE_WEIGHTS = {
    "web": Fraction(1, 2),
    "books": Fraction(1, 3),
    "code": Fraction(1, 7),
    None: Fraction(1, 42),
}


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=9))
def test_every_source_stays_within_one_block_of_its_share(weights):
    period = sum(weights)
    slots_by_source = compute_pfair_period(weights)
    assert sorted(slot for slots in slots_by_source for slot in slots) == list(
        range(period)
    )
    for weight, slots in zip(weights, slots_by_source):
        assert all(
            abs(sum(slot < time for slot in slots) * period - weight * time) < period
            for time in range(period + 1)
        )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(1, 40) | st.integers(1, 1000), min_size=1, max_size=9),
    st.integers(0, 2000),
)
def test_schedule_is_consistent_from_any_start_offset(weights, start):
    assert (
        list(iter_pfair_schedule(weights, start, start + 100))
        == list(iter_pfair_schedule(weights, 0, start + 100))[start:]
    )


def test_integer_weights_preserve_simple_ratios_and_tiny_weights():
    assert to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_weights(list(SOURCE_WEIGHTS.values())) == [21, 14, 6, 1]
    assert to_integer_weights([1, 1e-12]) == [10**12, 1]


def test_mix_respects_weights_in_every_prefix_and_includes_all_documents(spark):
    mixed_rows = (
        mix_sources(table(spark, ROWS, SCHEMA), SOURCE_WEIGHTS, block_documents=4)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    source_counts = Counter()
    for row in mixed_rows:
        assert row.release <= row.slot == row.position // 4 < row.deadline
        assert (row.block, row.epoch) == (
            source_counts[row.source] // 4,
            source_counts[row.source] // SOURCE_SIZES[row.source],
        )
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[source] - weight * (row.position + 1)) < 4
            for source, weight in SOURCE_WEIGHTS.items()
        )
    assert (
        {row[:3] for row in mixed_rows}
        == set(ROWS)
        != {row[:3] for row in mixed_rows[:-4]}
    )
    assert (
        max(
            to_multiset(
                (row.doc_id, row.source, row.epoch) for row in mixed_rows
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize("smallest", [1e-5, 0.3])
def test_long_schedule_does_not_drift_from_target_weights(
    spark, nothing_is_small, smallest
):
    weights = {"web": 300**0.7, "books": 41**0.7, "code": 7**0.7, None: smallest}
    targets = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    mixed_df = mix_sources(
        table(spark, ROWS, SCHEMA), weights, block_documents=1, total_blocks=120_000
    )
    mixed_rows = sorted(
        mixed_df.select("position", "source", "target_weight").collect()
    )
    assert [row.position for row in mixed_rows] == list(range(120_000))
    source_counts = Counter()
    for position, source, target_weight in mixed_rows:
        source_counts[source] += 1
        assert all(
            abs(source_counts[name] - target * (position + 1)) < 1
            for name, target in targets.items()
        )
        assert abs(target_weight - targets[source]) < 1e-15


def test_total_blocks_limits_output_and_unweighted_sources_are_excluded(spark):
    weights = {"web": 3, "code": 1, "absent": 9}
    mixed_df = mix_sources(
        table(spark, ROWS, SCHEMA), weights, block_documents=1, total_blocks=40
    )
    assert to_multiset(mixed_df.select("source")) == {("web",): 30, ("code",): 10}


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = table(spark, ROWS, SCHEMA)
    assert (
        to_multiset(mix_sources(docs_df))
        == to_multiset(mix_sources(docs_df.repartition(7)))
        != to_multiset(mix_sources(docs_df, seed=1))
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_single_source_emits_each_distinct_row_once(spark, rows):
    docs_df = with_conflicting_columns(
        table(spark, [(*row, None) for row in rows], SCHEMA)
    )
    mixed_rows = mix_sources(docs_df, block_documents=1).collect()
    assert to_multiset(row[:2] for row in mixed_rows) == to_multiset(set(rows))
    assert sorted(row.position for row in mixed_rows) == list(range(len(mixed_rows)))
    assert all((row["a.b"], row.key) == ("a.b", "key") for row in mixed_rows)
