import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from chargeatlas.llm import near_duplicates
from chargeatlas.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_classes,
    drop_near_duplicates,
)
from chargeatlas.llm.weighted_sampling import consistent_samples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    random_words,
    table,
    text_of,
    split_on_whitespace,
    with_conflicting_columns,
)


def apply_random_edits(words, seed, n_edits):
    edit_positions = random.Random(str(seed)).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def brute_force_clusters(rows):
    shingles = {}
    for text in {text for _, text in rows if text is not None}:
        words = split_on_whitespace(text.lower())
        shingles[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
    doc_frequency = Counter(
        shingle for counts in shingles.values() for shingle in counts
    )
    n_docs = max(len(shingles), 2)
    idf = {
        key: 1 + math.log(n_docs / max(count - 1, 1), n_docs)
        for key, count in doc_frequency.items()
    }
    weights = {
        text: {key: (1 + math.log(counts[key])) * idf[key] for key in counts}
        for text, counts in shingles.items()
    }
    totals = {text: sum(doc_weights.values()) for text, doc_weights in weights.items()}
    clusters = {text: {text} for text in weights}
    for a, b in combinations(weights, 2):
        intersection = sum(
            min(weights[a][key], weights[b][key])
            for key in weights[a].keys() & weights[b].keys()
        )
        if (
            intersection
            and intersection / (totals[a] + totals[b] - intersection) >= 0.8
        ):
            clusters.update(
                dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
            )
    for doc_id, text in rows:
        members = (
            [doc_id]
            if text is None
            else [
                other_id
                for other_id, other_text in rows
                if other_text in clusters[text]
            ]
        )
        yield doc_id, min(
            (member for member in members if member is not None), default=None
        ), len(members)


def make_near_duplicate_corpus():
    """Build variants above and below the similarity threshold, a transitive chain of edits, and texts sharing only a passage."""
    texts = [
        apply_random_edits(random_words(group, 120), (group, i), i % 5)
        for group in range(6)
        for i in range(group, 12)
    ]
    texts.append(random_words("chain", 120))
    for step in range(15):
        texts.append(apply_random_edits(texts[-1], step, 2))
    texts += [
        random_words("passage", 80)
        + apply_random_edits(random_words(("own", i // 2), 15), i, 1)
        for i in range(20)
    ]
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=8, samples_per_band=1)],
    ids=["usual", "mixed"],
)
def test_clusters_match_brute_force(spark, similarity):
    rows = [
        *make_near_duplicate_corpus(),
        *EDGE_CASE_ROWS,
        (910, ""),
        (911, "Two  words"),
        (912, "two\nWORDS"),
        (913, "two"),
        (914, None),
    ]
    assert to_multiset(
        find_duplicate_classes(with_conflicting_columns(table(spark, rows)), similarity)
    ) == to_multiset(brute_force_clusters(rows))


def test_keeps_exactly_one_complete_row_per_cluster(spark, nothing_is_small):
    words = random_words("original", 200)
    expected_rows = [
        (1, " ".join(words)),
        (None, text_of("no id", 30)),
        (7, text_of("alone", 30)),
        (8, None),
        (8, None),
    ]
    duplicate_rows = [
        expected_rows[0],
        expected_rows[1],
        (2, " ".join(apply_random_edits(words, 2, 1))),
        (None, " ".join(words)),
        (3, " ".join(words)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, expected_rows + duplicate_rows))
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected_rows
    )


def test_large_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    original_compare = near_duplicates._compared
    pair_counts = []

    def compare_spy(pairs, profiles):
        pair_counts.append(pairs.count())
        return original_compare(pairs, profiles)

    monkeypatch.setattr(near_duplicates, "_compared", compare_spy)
    base_texts = [
        random_words("common", 220) + random_words(cluster, 60) for cluster in range(2)
    ]
    rows = [
        (i, " ".join(apply_random_edits(base_texts[i % 2], i, 1))) for i in range(1200)
    ]
    assert to_multiset(find_duplicate_classes(table(spark, rows))) == to_multiset(
        (i, i % 2, 600) for i in range(1200)
    )
    assert sum(pair_counts) < 6 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_handles_input_without_shingles(spark, rows):
    assert to_multiset(find_duplicate_classes(table(spark, rows))) == to_multiset(
        brute_force_clusters(rows)
    )


@pytest.mark.parametrize("spread", [0.1, 0.5, 2])
def test_sample_match_rate_approximates_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 2**64, 700, np.uint64)
    weights_a = rng.lognormal(0, 1, 700)
    weights_b = weights_a * rng.lognormal(0, spread, 700)
    match_rate = np.mean(
        consistent_samples(keys, weights_a, 4000)
        == consistent_samples(keys[::-1], weights_b[::-1], 4000)
    )
    assert match_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )
