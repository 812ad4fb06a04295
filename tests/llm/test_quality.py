import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chargeatlas.llm import jobs, quality
from tests.comparison import get_physical_plan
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

# Synthetic low-quality texts, each keyed by the single rule it is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": text_of(1, 19),
    "repeated_passages": f"{text_of(2, 20)} {text_of(3, 60)} {text_of(2, 20)}",
    "symbols": "# ".join(random_words(4, 40)),
    "repeated_lines": "\nsubscribe\nshare\nprint\n".join(
        text_of(line, 12) for line in range(8)
    ),
    "word_length": " ".join(word * 4 for word in random_words(5, 30)),
    "capitals": text_of(6, 30).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "small_vocabulary": " ".join(random_words(7, 100, vocabulary=12)),
}


def reference_quality_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )


def test_metrics_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "\n", "<é>\t", "a\r\n", "\x0b"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(90)))) for i in range(200)
    ] + EDGE_CASE_ROWS
    results = quality.assess_quality(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        reference_quality_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_each_rule_rejects_low_quality_text_and_accepts_valid_text(spark):
    rows = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (100, text_of("good", 20)),
        (101, text_of("good and long", 20_000)),
    ]
    rejection_reasons = {
        row.doc_id: row.rejected_by
        for row in quality.assess_quality(table(spark, rows)).collect()
    }
    assert rejection_reasons == {
        **dict(enumerate(LOW_QUALITY_TEXTS)),
        100: None,
        101: None,
    }


def test_filter_preserves_valid_rows_for_any_sample_size_without_shuffling(
    spark, tmp_path
):
    valid_rows = [(1, text_of(1, 50)), (1, text_of(1, 50)), (None, text_of(2, 50))]
    with_conflicting_columns(
        table(spark, [*valid_rows, (2, None), *enumerate(LOW_QUALITY_TEXTS.values())])
    ).write.parquet(f"{tmp_path}/docs")
    for sample_rows in (0, 1000):
        filtered_df = quality.filter_by_quality(
            spark.read.parquet(f"{tmp_path}/docs"), sample_rows=sample_rows
        )
        assert to_multiset(filtered_df) == to_multiset(
            (*row, *CONFLICTING_COLUMN_NAMES) for row in valid_rows
        )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(filtered_df))


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"dear": 100, "twin": 2, "cheap": 1, "other": 5, "idle": 1}
    failures = {
        frozenset({"cheap", "twin"}): 30,
        frozenset({"dear"}): 50,
        frozenset({"other"}): 10,
        frozenset(): 10,
    }
    cascade = quality.order_rules(costs, failures)
    assert [step.name for step in cascade] == ["cheap", "other", "dear", "idle", "twin"]
    assert [step.rejection_rate for step in cascade] == [0.3, 10 / 70, 50 / 60, 0, 0]


def test_equivalent_rules_are_ordered_by_measured_cost(spark):
    def slow_too_short_rule(doc):
        return (
            F.aggregate(
                F.sequence(F.lit(1), doc.n_words * 20_000),
                doc.n_words,
                lambda acc, _: acc,
            )
            < 20
        )

    docs_df = table(spark, [(i, text_of(i, 10)) for i in range(60)])
    cascade = quality.plan_cascade(
        docs_df, {"slow": slow_too_short_rule, "quick": quality.BASE_RULES["too_short"]}
    )
    assert [(step.name, step.rejection_rate) for step in cascade] == [
        ("quick", 1),
        ("slow", 0),
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = {
        "too_short": quality.BASE_RULES["too_short"],
        "divides": lambda doc: 1 / doc.n_words > 1,
    }
    assert (
        quality.filter_by_quality(
            table(spark, [(1, ""), (2, text_of(2, 30))]), rules, sample_rows=0
        ).count()
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.assess_quality(table(spark, [])).collect()
        == quality.filter_by_quality(table(spark, [])).collect()
        == []
    )


def test_results_agree_with_quality_labels(spark, tables):
    source = str(tables / "sf0.01")
    result_df = jobs.quality_verdicts(spark, source).join(
        jobs.read_table(spark, source, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        result_df.filter("n_words >= 20")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.02
