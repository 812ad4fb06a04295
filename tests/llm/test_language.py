import math
import random
from collections import Counter

import numpy as np
import pytest

from chargeatlas.llm import jobs
from chargeatlas.llm.character_models import ALPHABET_SIZE, compute_surprisals
from chargeatlas.llm.language import LanguageIdentifier
from chargeatlas.llm.stored_models import StoredModels
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
# Syllables for each synthetic test language.
SYLLABLES = {
    "ka": "ka ki ta na mo ri",
    "lu": "lu le ta no ém ri",
    "zh": "жа ши ку ро ма",
    "qx": "qx ak ir om zz",
}


def generate_text(lang, seed, count):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(count)
    )


def reference_cross_entropy(training_texts, text, order, discount=0.75):
    def extract_ngrams(document):
        padded = f"{' ' * (order - 1)}{document} "
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {
        order: Counter(
            ngram for document in training_texts for ngram in extract_ngrams(document)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def compute_probability(ngram):
        lower_order_prob = (
            compute_probability(ngram[1:]) if len(ngram) > 1 else 1 / ALPHABET_SIZE
        )
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            (discounted_count + discount * len(context_counts) * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return np.mean(
        [-math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(lang, i, 30))
        for lang in ("ka", "lu", "zh")
        for i in range(1500)
    ]
    rows += [(None, generate_text("qx", 0, 30)), ("ka", None), ("digits", "123")]
    return LanguageIdentifier.train(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA)),
        false_rejections=0.05,
    )


@pytest.mark.parametrize("count", [5, 100])
def test_cross_entropy_matches_interpolated_kneser_ney_on_full_training_set(
    spark, count
):
    training_texts = [generate_text("lu", i, 25) for i in range(count)]
    texts = [generate_text("lu", "new", 10), generate_text("ka", "new", 10), "жa"]
    model = LanguageIdentifier.train(
        table(spark, [("lu", text) for text in training_texts], LABELLED_SCHEMA)
    )
    noisy_rows = [
        (i, f"  {text.upper().replace(' ', ', 1 ')}!") for i, text in enumerate(texts)
    ]
    actual = [
        row.cross_entropy
        for row in sorted(model.identify(table(spark, noisy_rows)).collect())
    ]
    assert actual == pytest.approx(
        [reference_cross_entropy(training_texts, text, 4) for text in texts]
    )


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    labels = [lang for lang in SYLLABLES for _ in range(300)]
    predictions = identifier.identify(
        table(
            spark, [(i, generate_text(lang, -i, 30)) for i, lang in enumerate(labels)]
        )
    ).collect()
    known_lang_rows = [row for row in predictions if labels[row.doc_id] != "qx"]
    assert list(identifier.models) == ["ka", "lu", "zh"]
    assert all(
        row.best_lang == labels[row.doc_id] and row.probability > 0.99
        for row in known_lang_rows
    )
    assert 0.005 < np.mean([row.rejected for row in known_lang_rows]) < 0.1
    assert all(row.lang == "und" for row in predictions if labels[row.doc_id] == "qx")


def test_long_text_is_scored_without_truncation(spark, identifier):
    text = f"{generate_text('ka', 0, 1000) * 190} {generate_text('lu', 0, 1000) * 400}"
    assert identifier.identify(table(spark, [(1, text)])).first().best_lang == "lu"


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (1, "12 + 3 ́")]], ids=["empty", "odd"]
)
def test_best_lang_is_undetermined_only_for_texts_without_letters(
    spark, identifier, rows
):
    predictions = identifier.identify(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    expected = to_multiset(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        to_multiset((row.doc_id, row.best_lang == "und") for row in predictions)
        == expected
    )
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = table(spark, [(1, "abc")])
    tied_result = (
        LanguageIdentifier.train(
            table(spark, [("b", "abc"), ("a", "abc")], LABELLED_SCHEMA)
        )
        .identify(docs_df)
        .first()
    )
    empty_model_result = (
        LanguageIdentifier.train(table(spark, [], LABELLED_SCHEMA))
        .identify(docs_df)
        .first()
    )
    assert (
        tied_result.lang,
        tied_result.probability,
        empty_model_result.lang,
        empty_model_result.probability,
    ) == ("a", 0.5, "und", 0)


def test_many_rare_labels_do_not_cause_pruning_of_large_language(spark):
    # Synthetic data: one text of random Chinese characters plus 1,000 rare labels.
    text = "".join(
        random.Random(1).choices([chr(0x4E00 + i) for i in range(50)], k=3000)
    )
    rows = [("large", text), *((f"rare{i}", "abc") for i in range(1000))]
    prediction = (
        LanguageIdentifier.train(table(spark, rows, LABELLED_SCHEMA))
        .identify(table(spark, [(1, text[:20])]))
        .first()
    )
    assert prediction.best_lang == "large"
    assert prediction.cross_entropy == pytest.approx(
        reference_cross_entropy([text], text[:20], 4)
    )


def test_stored_models_match_broadcast_models(spark, request):
    rows = [
        (lang, generate_text(lang, i, 30))
        for lang in ("ka", "lu", "zh")
        for i in range(400)
    ]
    labelled_df = table(
        spark,
        rows + [("twin", text) for lang, text in rows if lang == "ka"],
        LABELLED_SCHEMA,
    )
    texts = [
        generate_text(lang, -count, count) for lang in SYLLABLES for count in (1, 5, 30)
    ]
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                *enumerate(texts),
                *EDGE_CASE_ROWS,
                (50, "12 + 3"),
                (51, generate_text("lu", 0, 1000) * 200),
            ],
        )
    )

    def collect_predictions(model):
        return sorted(
            model.identify(docs_df).collect(),
            key=lambda row: (str(row.doc_id), row.cross_entropy or 0),
        )

    broadcast_model = LanguageIdentifier.train(labelled_df, false_rejections=0.1)
    request.getfixturevalue("nothing_is_small")
    stored_model = LanguageIdentifier.train(labelled_df, false_rejections=0.1)
    assert isinstance(broadcast_model.models, dict) and isinstance(
        stored_model.models, StoredModels
    )
    assert stored_model.limits == broadcast_model.limits and any(
        stored_model.limits["ka"]
    )
    for row, expected in zip(
        collect_predictions(stored_model),
        collect_predictions(broadcast_model),
        strict=True,
    ):
        assert list(row) == [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected
        ]
    assert stored_model.identify(table(spark, [])).collect() == []


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one(spark):
    pruned_model = LanguageIdentifier.train(
        table(spark, [("ka", generate_text("ka", 0, 2000))], LABELLED_SCHEMA),
        max_grams=100,
    )
    continuations = np.array(
        [[*map(ord, "kat"), code_point] for code_point in range(1, ALPHABET_SIZE + 1)],
        np.uint32,
    )
    assert 10 < np.count_nonzero(pruned_model.models["ka"].probabilities.values) <= 100
    assert np.exp2(
        -next(compute_surprisals([pruned_model.models["ka"]], continuations))
    ).sum() == pytest.approx(1)


def test_held_out_documents_are_predicted_accurately(spark, tables):
    source = str(tables / "sf0.01")
    predictions_df = jobs.document_languages(spark, source).join(
        jobs.read_table(spark, source, "documents"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    assert (
        len(held_out) > 200
        and np.mean([row.lang == row.lang_pred for row in held_out]) > 0.97
    )
