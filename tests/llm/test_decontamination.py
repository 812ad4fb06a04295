import random
import re

import pytest

from chargeatlas.crosscheck import build_query
from chargeatlas.llm import jobs
from chargeatlas.llm.decontamination import drop_contaminated, find_contamination
from chargeatlas.llm.positional_index import PositionalIndex
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    random_words,
    table,
    text_of,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def contains_phrase(phrase, words, max_gap):
    def matches_at(start):
        window = iter(words[start : start + len(phrase) + max_gap])
        return all(term in window for term in phrase)

    return any(
        matches_at(start) for start, word in enumerate(words) if word == phrase[0]
    )


def brute_force_contamination(rows, items, width, max_gap):
    item_ngrams = [
        (item_id, words[start : start + width])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items)
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    for doc_id, text in rows:
        words = tokenize(text)
        near_matches = [
            (item_id, phrase)
            for item_id, phrase in item_ngrams
            if contains_phrase(phrase, words, max_gap)
        ]
        exact_matches = [
            (item_id, range(start, start + len(phrase)))
            for item_id, phrase in near_matches
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        exact_ids = {item_id for item_id, _ in exact_matches} - {None}
        covered_positions = {position for _, span in exact_matches for position in span}
        yield doc_id, len(words), len(covered_positions), sorted(exact_ids), sorted(
            {item_id for item_id, _ in near_matches} - exact_ids - {None}
        )


def test_contamination_matches_brute_force(spark, tmp_path):
    rng = random.Random(2)

    def make_noisy_text(seed, count):
        words = random_words(seed, count, vocabulary=7)
        return "".join(
            rng.choice([word, word.upper()]) + rng.choice([" ", ", ", "_", "\n"])
            for word in words
        )

    rows = [
        (i, make_noisy_text(i, rng.randrange(80))) for i in range(120)
    ] + EDGE_CASE_ROWS
    items = [(i % 14, make_noisy_text(-i, rng.randrange(3, 10))) for i in range(1, 20)]
    items += [
        (None, text_of("repeated", 9)),
        (50, None),
        (51, "..."),
        (52, "École NAïVE"),
        (53, "école"),
        (54, "日本語"),
    ]
    index = PositionalIndex.build(
        with_conflicting_columns(table(spark, rows)), f"{tmp_path}/index"
    )
    result_df = find_contamination(
        index,
        with_conflicting_columns(table(spark, items, ITEM_SCHEMA)),
        window=5,
        max_gap=2,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_contamination(rows, items, 5, 2)
    )


def test_persisted_index_returns_positions_of_exact_and_near_matches(spark, tmp_path):
    rows = [
        (1, "x a rare b x"),
        (2, "a x rare x b"),
        (3, "a x x rare x b"),
        (4, "b rare a"),
        (5, "a a b b " * 3),
    ]
    PositionalIndex.build(table(spark, rows), f"{tmp_path}/index")
    phrases_df = table(
        spark,
        [(7, ["a", "rare", "b"]), (8, ["a", "unknown"])],
        "phrase long, terms array<string>",
    )
    matches_df = PositionalIndex(spark, f"{tmp_path}/index").search(
        phrases_df, max_gap=2
    )
    assert to_multiset(
        matches_df.select("doc.doc_id", "phrase", "first", "last", "gap")
    ) == to_multiset([(1, 7, 1, 3, 0), (2, 7, 0, 4, 2)])


def test_filter_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    item_words = random_words("item", 25)
    clean_rows = [
        (1, " ".join(item_words[:9])),
        (None, "harmless"),
        (2, None),
        (2, None),
    ]
    contaminated_rows = [
        (1, " ".join(["intro", *item_words[5:15]])),
        (None, " ".join(item_words).upper()),
    ]
    filtered_df = drop_contaminated(
        with_conflicting_columns(table(spark, clean_rows + contaminated_rows)),
        table(spark, [(0, " ".join(item_words))], ITEM_SCHEMA),
    )
    assert to_multiset(filtered_df) == to_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, tmp_path, rows, items):
    index = PositionalIndex.build(table(spark, rows), f"{tmp_path}/index")
    assert to_multiset(
        find_contamination(index, table(spark, items, ITEM_SCHEMA))
    ) == to_multiset(brute_force_contamination(rows, items, 10, 2))


def test_job_matches_reference_sql(spark, tables):
    source = str(tables / "sf0.001")
    result_df = jobs.benchmark_overlap(spark, source).drop("n_near_items")
    assert_matches_sql(result_df, build_query("benchmark_overlap"), source)
