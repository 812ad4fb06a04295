import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chargeatlas.crosscheck import build_query
from chargeatlas.llm import jobs
from chargeatlas.llm.bundles import BundleStore
from chargeatlas.llm.substrings import remove_repeated_passages
from chargeatlas.llm.words import TokenizedBatch
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    random_words,
    table,
    text_of,
    split_on_whitespace,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, width):
    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split_on_whitespace(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + i for start in duplicate_starts for i in range(width)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, width):
    results = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows)), width, bundle_bytes=2000
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in results
    )
    assert to_multiset(actual) == to_multiset(brute_force_substring_dedup(rows, width))
    assert all(
        sum(span.length for span in row.removed) == row.n_removed for row in results
    )


def make_overlapping_texts(count):
    """Build texts from overlapping excerpts, some cyclic, so that the n-gram graph branches and merges."""
    rng = random.Random(1)
    passages = [
        random_words("shared", 90),
        ["tick", "tock"] * 30,
        random_words("dense", 90, vocabulary=3),
    ]

    def sample_excerpt():
        start = rng.randrange(50)
        return rng.choice(passages)[start : start + rng.randrange(45)] + random_words(
            rng.random(), rng.randrange(3)
        )

    return [
        (
            rng.randrange(count),
            rng.choice([" ", "\n", " \t"]).join(sample_excerpt() + sample_excerpt()),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("width", [2, 13])
def test_deduplication_matches_brute_force(spark, width):
    assert_matches_brute_force(
        spark,
        [*make_overlapping_texts(150), *EDGE_CASE_ROWS, (5, text_of("no id", 30))],
        width,
    )


def test_hash_collisions_do_not_remove_distinct_passages(spark, monkeypatch):
    original_window_hashes = TokenizedBatch.window_hashes
    monkeypatch.setattr(
        TokenizedBatch,
        "window_hashes",
        lambda batch, width: original_window_hashes(batch, width) >> 54 << 54,
    )
    assert_matches_brute_force(
        spark,
        [*make_overlapping_texts(40), *((i, text_of(i, 40)) for i in range(100, 130))],
        13,
    )


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, " x\ta b\nc  y b c d\n"), (3, "a b c"), (4, None)]
    actual = {
        row.doc_id: (row.text, row.removed)
        for row in remove_repeated_passages(table(spark, rows), 3).collect()
    }
    assert actual == {
        1: ("a b c d", []),
        2: (" x\ty ", [(1, 3), (5, 3)]),
        3: ("", [(0, 3)]),
        4: (None, []),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "one"), (2, "")]])
def test_handles_input_without_ngrams(spark, rows):
    assert_matches_brute_force(spark, rows, 13)


def test_job_matches_reference_sql(spark, tables, nothing_is_small):
    source = str(tables / "sf0.001")
    assert_matches_sql(
        jobs.repeated_passages(spark, source), build_query("repeated_passages"), source
    )


def test_document_frequencies_are_aggregated_across_bundles(spark):
    def to_frequency_table(_, ngrams, frequencies):
        phrases = ngrams.words.phrases(
            ngrams.positions, np.full(len(ngrams.positions), 2)
        )
        return pa.table(
            {
                "phrase": [phrase.decode() for phrase in phrases],
                "frequency": frequencies[ngrams.key_at],
            }
        )

    texts = [random_words(i, 30, vocabulary=12) for i in range(60)]
    bundles = BundleStore(
        table(spark, enumerate(map(" ".join, texts))), bundle_bytes=300
    )
    result_df = (
        bundles.map_with_frequencies(
            2, False, to_frequency_table, "phrase string, frequency long"
        )
        .drop("bundle")
        .distinct()
    )
    expected = Counter(
        " ".join(bigram) for words in texts for bigram in set(zip(words, words[1:]))
    )
    assert to_multiset(result_df) == to_multiset(expected.items())


@given(
    st.lists(st.none() | st.text("ab\x00é \n\x0c", max_size=40), min_size=1, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    batch = TokenizedBatch(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert np.diff(batch.bounds).tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, batch.hashes)))
        == len(set(expected))
        == len(set(batch.hashes))
    )
