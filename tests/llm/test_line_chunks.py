import random

import pytest
from pyspark.sql import functions as F

from chargeatlas.llm.line_chunks import (
    ChunkingConfig,
    remove_repeated_chunks,
    apply_chunk_deduplication,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    table,
    text_of,
    split_on_whitespace,
    with_conflicting_columns,
)


def generate_lines(seed, count):
    return [text_of((seed, line_number), 4) for line_number in range(count)]


def collect_chunks(spark, rows, chunking=ChunkingConfig()):
    return (
        table(spark, rows)
        .select("*", F.xxhash64("text"), chunking.chunks(F.col("text")))
        .collect()
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, radius=2)]
)
def test_chunks_cover_text_and_are_shift_resistant(spark, chunking):
    block = generate_lines("block", 200)
    rows = [
        (shift, "\n".join(generate_lines(shift, shift) + block)) for shift in range(5)
    ]
    chunked_rows = collect_chunks(spark, rows, chunking)
    for _, text, _, chunks in chunked_rows:
        assert "\n".join(line for chunk in chunks for line in chunk) == text
        assert min(map(len, chunks)) > chunking.radius
    common_chunks = set.intersection(
        *({tuple(chunk) for chunk in chunks} for *_, chunks in chunked_rows)
    )
    assert sum(map(len, common_chunks)) > 180 and len(common_chunks) > 25


def test_deduplication_matches_sequential_reference(spark, nothing_is_small):
    rng = random.Random(3)
    blocks = [generate_lines(seed, 14) for seed in range(4)] + [
        ["", " ", "same", "", "same"] * 3
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            "\n".join(
                generate_lines(i, i % 4) + rng.choice(blocks) + rng.choice(blocks)
            ),
        )
        for i in range(60)
    ]
    rows += EDGE_CASE_ROWS + rows[:5]
    seen, expected = set(), {}
    sorted_rows = sorted(
        collect_chunks(spark, set(rows)),
        key=lambda row: (row[0] is None, row[0] or 0, row[2]),
    )
    for doc_id, text, _, chunks in sorted_rows:
        retained, removed = [], []
        for chunk in map(tuple, chunks or []):
            is_duplicate = (
                chunk in seen
                and sum(bool(split_on_whitespace(line)) for line in chunk) >= 2
            )
            (removed if is_duplicate else retained).append(chunk)
            seen.add(chunk)
        deduplicated_text = text and "\n".join(
            line for chunk in retained for line in chunk
        )
        expected[doc_id, text] = (
            doc_id,
            deduplicated_text,
            sum(map(len, retained + removed)),
            sum(map(len, removed)),
            len(removed),
        )
    assert sum(expected_row[-1] for expected_row in expected.values()) > 100
    assert to_multiset(
        remove_repeated_chunks(with_conflicting_columns(table(spark, rows)))
    ) == to_multiset(expected[row] for row in rows)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *values: original_xxhash64(*values) % 3)
    rows = [(i, "\n".join(generate_lines(i, 6))) for i in range(30)]
    assert to_multiset(apply_chunk_deduplication(table(spark, rows))) == to_multiset(
        rows
    )


def test_filter_drops_fully_duplicated_docs_and_preserves_single_lines_and_extra_columns(
    spark,
):
    page = "\n".join(generate_lines("page", 9))
    expected_rows = [(1, page), (3, "one line"), (4, "one line"), (5, None), (6, "")]
    deduplicated_df = apply_chunk_deduplication(
        with_conflicting_columns(table(spark, [*expected_rows, (2, page)]))
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(table(spark, [])).collect() == []
