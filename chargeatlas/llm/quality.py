"""Quality rules as a short-circuit cascade, in built-in functions only.

Every rule is timed and tried on a sample. The rules are then chained in one ``CASE`` expression, those that
reject most per unit of cost first, so a rejected document never pays for the rules after the one it fails.
The sample decides the order alone: which documents are kept does not depend on it. No document is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.columns import (
    NON_WHITESPACE_PATTERN,
    index_range,
    let,
    split_words,
)
from chargeatlas.operators.frames import named

REPEAT_WINDOW = 8
SAMPLE_ROWS = 2000
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class DocumentMetrics:
    """What a rule may look at. These are expressions: each costs nothing until a rule that uses it is reached."""

    text: Column
    words: Column
    lines: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    def occurrences(self, pattern: str) -> Column:
        return F.regexp_count(self.text, F.lit(pattern)).cast("long")


Rules = Mapping[str, Callable[[DocumentMetrics], Column]]

# Each rule is true for the documents that it rejects.
BASE_RULES: Rules = {
    "too_short": lambda doc: doc.n_words < 20,
    "repeated_passages": lambda doc: 100 * doc.n_repeat_words > 30 * doc.n_words,
}
STANDARD_RULES: Rules = {
    **BASE_RULES,
    "symbols": lambda doc: 10 * doc.n_symbols > doc.n_words,
    "repeated_lines": lambda doc: 2 * doc.n_dup_lines > F.size(doc.lines),
    "word_length": lambda doc: ~doc.word_chars.between(
        2 * doc.n_words, 15 * doc.n_words
    ),
    "capitals": lambda doc: 2 * doc.occurrences(r"\p{Lu}") > doc.word_chars,
    "few_letters": lambda doc: 2 * doc.occurrences(r"[^\p{L}\s\p{M}]") > doc.word_chars,
    # The vocabulary of prose grows at least as fast as the root of its length, so this is fair to long texts.
    "small_vocabulary": lambda doc: F.size(F.array_distinct(doc.words))
    < 2 * F.sqrt(doc.n_words),
}


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean time per sampled document, and the share it rejects of those that the rules before it pass."""

    name: str
    nanoseconds: float
    rejection_rate: float


def plan_cascade(
    docs: DataFrame, rules: Rules = STANDARD_RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Estimate the rules on about ``sample_rows`` documents from all over the table, and put them in order."""
    clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def timed(doc: DocumentMetrics) -> Column:
        outcomes = (
            F.coalesce(rule(doc), F.lit(False)).alias("rejects")
            for rule in rules.values()
        )
        return F.array(
            *(
                F.struct(clock.alias("began"), outcome, clock.alias("ended"))
                for outcome in outcomes
            )
        )

    trials = F.col("trials")
    # One row per combination of failed rules, so at most one per sampled document.
    patterns = (
        docs.select("text")
        .sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
        .select(_apply_to_metrics(timed).alias("trials"))
        .groupBy(trials["rejects"].alias("rejects"))
        .agg(
            F.count("*").alias("documents"),
            F.array(
                *(
                    F.sum(trials[i]["ended"] - trials[i]["began"])
                    for i in range(len(rules))
                )
            ).alias("spent"),
        )
        .collect()
    )
    sampled = max(sum(row.documents for row in patterns), 1)
    costs = {
        name: max(sum(row.spent[i] for row in patterns) / sampled, 1.0)
        for i, name in enumerate(rules)
    }
    failures = {
        frozenset(name for name, hit in zip(rules, row.rejects) if hit): row.documents
        for row in patterns
    }
    return order_rules(costs, failures)


def order_rules(
    costs: Mapping[str, float], failures: Mapping[frozenset[str], int]
) -> list[RuleEstimate]:
    """Repeatedly take the rule that rejects most of the remaining documents per cost; the cheaper one on a tie.

    ``failures`` counts documents by the set of rules they fail, so a rule gets no credit for what is already gone.
    """
    order, waiting = [], list(costs)
    while waiting:
        rejected = {
            name: sum(count for failed, count in failures.items() if name in failed)
            for name in waiting
        }
        best = max(
            waiting, key=lambda name: (rejected[name] / costs[name], -costs[name])
        )
        order.append(
            RuleEstimate(
                best, costs[best], rejected[best] / max(sum(failures.values()), 1)
            )
        )
        waiting.remove(best)
        failures = {
            failed: count for failed, count in failures.items() if best not in failed
        }
    return order


def filter_by_quality(
    docs: DataFrame, rules: Rules = STANDARD_RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows that pass every rule, unchanged. Each row is judged alone; a null or empty text is too short."""
    order = plan_cascade(docs, rules, sample_rows)
    return docs.filter(
        _apply_to_metrics(lambda doc: _first_failed_rule(doc, rules, order)).isNull()
    )


def assess_quality(
    docs: DataFrame, rules: Rules = STANDARD_RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """One row per input row, also where ids are null or repeated: its counts and the cascade's verdict.

    Beside ``doc_id`` and ``n_words``, the counts are ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words inside an
    eight-word window that the text has twice or more). All are 0 for a null or empty text. ``base_failed``
    tells whether one of ``BASE_RULES`` fails, and ``kept`` that neither those nor ``rules`` do. ``rejected_by``
    is the rule at which the cascade stopped; if several would reject, it depends on the measured order.
    """
    order = plan_cascade(docs, rules, sample_rows)

    def verdict(doc: DocumentMetrics, counted: Column) -> Column:
        counts = {name: counted[name] for name in COUNT_COLUMNS}
        doc = replace(doc, **counts)
        base_failed = F.array_contains(
            F.array(*(rule(doc) for rule in BASE_RULES.values())), True
        )
        rejected_by = _first_failed_rule(doc, rules, order)
        return F.struct(
            *named({**counts, "base_failed": base_failed, "rejected_by": rejected_by})
        )

    def report(doc: DocumentMetrics) -> Column:
        counts = F.struct(*(getattr(doc, name).alias(name) for name in COUNT_COLUMNS))
        return let(counts, lambda counted: verdict(doc, counted))

    kept = ~F.col("base_failed") & F.isnull("rejected_by")
    return docs.select("doc_id", F.inline(F.array(_apply_to_metrics(report)))).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", kept.alias("kept"), "rejected_by"
    )


def _first_failed_rule(
    doc: DocumentMetrics, rules: Rules, order: Sequence[RuleEstimate]
) -> Column:
    cascade = F.when(F.lit(False), "")
    for step in order:
        cascade = cascade.when(rules[step.name](doc), step.name)
    return cascade


def _apply_to_metrics(body: Callable[[DocumentMetrics], Column]) -> Column:
    """Apply ``body`` to the measures of the column ``text``, which is split into words only once."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )

    def with_words(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return body(
            DocumentMetrics(
                text,
                words,
                lines,
                **{name: count.cast("long") for name, count in counts.items()},
            )
        )

    return let(split_words(text), with_words)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _words_in_repeated_windows(words: Column) -> Column:
    """Hashes clear most texts at once. In the others the windows are sorted, which puts equal ones side by side."""
    starts = index_range(F.size(words) - (REPEAT_WINDOW - 1))

    def window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                F.get(ordered, i - 1)["words"], F.get(ordered, i + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        added = F.transform(
            found,
            lambda start, i: F.least(start - F.get(found, i - 1), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(added, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    windows = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", window(at)).alias("words"), at.alias("start")
        ),
    )
    return F.when(let(hashes, _count_duplicates) == 0, 0).otherwise(
        let(let(F.sort_array(windows), repeated_starts), covered)
    )
