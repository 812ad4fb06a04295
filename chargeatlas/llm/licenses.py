"""Finding licence texts and notices by their Dice coefficient with templates, in built-in functions only.

A licence may be a whole file, a block in it or one line of a page, so the text is cut into pieces at the ends of
lines and sentences, and every run of consecutive pieces is a passage. Exact bounds spare nearly all comparisons.
For a coefficient of at least t, the shared bigrams must be ``t / (2 - t)`` of either set. That prunes the templates
for a text and for a passage, and ends a run once it is too large for all of them. And as a match can lack only so
many of a template's bigrams, the text must contain one of its long words.
Each row is scanned where it is read; nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chargeatlas.llm.columns import index_range, let, nested_literal, split_words
from chargeatlas.llm.license_templates import TEMPLATES
from chargeatlas.operators.frames import evaluate_once, literal_table, named

DEFAULT_MATCH_THRESHOLD = 0.8
MAX_CATALOGUE_CHARACTERS = 4_000_000
_CATALOGUE_SCHEMA = "array<struct<license: string, bigrams: array<string>>>"
_ROUNDING_TOLERANCE = 1e-9
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_SEGMENT_END_PATTERN = r"(?<=\n)|(?<=[.!?]\s)"
_PREFIX_WORD_COUNT = 4
# ``first`` and ``last`` count pieces, ``start`` and ``end`` count words. ``before`` is a run's size one piece earlier.
_SCAN_STATE_SCHEMA = """struct<
    runs: array<struct<first: int, start: int, before: int, bigrams: array<string>>>,
    last: int, end: int, last_word: array<string>,
    matches: array<struct<rank: array<double>, license: string, dice: double, passage: string, start: int, end: int>>
>"""
# What differs between copies of one licence: the holder's copyright statement, and the markers of list items.
_VARIABLE_TEXT_PATTERN = r"(?:copyright|\(c\)|©)[ (c)©]{0,8}\d{4}[^\n.]*|(?m:^)[ \t*#/]*+(?:\d{1,2}|[a-z])[.)](?=[ \t])"
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
    "v": "version",
}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = DEFAULT_MATCH_THRESHOLD,
) -> DataFrame:
    """Compare each text with ``templates``, pairs of a licence's name and one of its wordings.

    Returns one row per input row, also where ids are null or repeated: ``doc_id``, ``licenses`` (the sorted
    names that are the best match of some passage), and the best ``license`` with its ``dice`` and ``passage``.
    Of passages that are mostly the same words only the best counts, since part of one licence may resemble another.
    Ties go to the longer template, then to the first name. Without a match, as for a null or empty text, the
    list is empty and the rest is null. Case, punctuation, copyright statements and list markers are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies in (0, 1]")
    if sum(len(wording) for _, wording in templates) > MAX_CATALOGUE_CHARACTERS:
        raise ValueError(
            f"templates go to every task, so they may have {MAX_CATALOGUE_CHARACTERS} characters at most"
        )
    records = ({"license": name, "text": wording} for name, wording in templates)
    catalogue = (
        literal_table(docs.sparkSession, records, "license string, text string")
        .select("license", word_bigrams(F.col("text")).alias("bigrams"))
        .collect()
    )
    size_ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE
    known = nested_literal(
        [row.asDict() for row in catalogue if row.bigrams], _CATALOGUE_SCHEMA
    )
    telltales = _select_prefilter_words(catalogue, size_ratio)
    vocabulary = nested_literal(
        sorted({bigram for row in catalogue for bigram in row.bigrams}), "array<string>"
    )

    def has_telltale(text: Column) -> Column:
        return F.exists(
            F.split(F.lower(text), _WORD_SEPARATOR_PATTERN),
            lambda word: word.isin(telltales),
        )

    def within_reach(shared: Column) -> Column:
        def is_shared_enough(template: Column) -> Column:
            return F.size(
                F.array_intersect(shared, template["bigrams"])
            ) >= size_ratio * F.size(template["bigrams"])

        return F.filter(known, is_shared_enough)

    def matches_in(pieces: Column) -> Column:
        def scan(worded: Column) -> Column:
            candidates = let(
                F.array_intersect(
                    vocabulary, _distinct_bigrams(F.flatten(worded["words"]))
                ),
                within_reach,
            )
            return let(
                candidates,
                lambda some: _find_matching_spans(
                    pieces, worded, some, threshold, size_ratio
                ),
            )

        return let(_tokenise_segments(pieces), scan)

    text = F.col("text")
    matches = F.when(
        has_telltale(text),
        F.sort_array(let(F.split(text, _build_split_pattern(templates)), matches_in)),
    )
    scanned = docs.select(
        "doc_id", evaluate_once(F.coalesce(matches, F.array())).alias("matches")
    )
    return scanned.select(
        "doc_id",
        _resolve_matched_licenses(F.col("matches")).alias("licenses"),
        *(
            F.get("matches", 0)[field].alias(field)
            for field in ("license", "dice", "passage")
        ),
    )


def word_bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words of the normalised text."""
    return _distinct_bigrams(_tokenise(text))


def _tokenise(text: Column) -> Column:
    spellings = nested_literal(_CANONICAL_SPELLINGS, "map<string, string>")
    written = split_words(
        F.regexp_replace(F.lower(text), _VARIABLE_TEXT_PATTERN, " "),
        _WORD_SEPARATOR_PATTERN,
    )
    return F.transform(written, lambda word: F.coalesce(spellings[word], word))


def _distinct_bigrams(words: Column) -> Column:
    def pairs(bound: Column) -> Column:
        return F.transform(
            index_range(F.size(bound) - 1),
            lambda i: F.concat_ws(" ", bound[i], bound[i + 1]),
        )

    return F.array_distinct(let(words, pairs))


def _build_split_pattern(templates: Sequence[tuple[str, str]]) -> str:
    """Where lines and sentences end, and where a template of several opens: the text before it may lack a full stop."""
    longer = (
        wording
        for _, wording in templates
        if re.search(_SEGMENT_END_PATTERN, wording.strip())
    )
    openings = {
        _WORD_SEPARATOR_PATTERN.join(
            re.findall(r"[^\W_]+", wording)[:_PREFIX_WORD_COUNT]
        )
        for wording in longer
    }
    return "|".join(
        [
            _SEGMENT_END_PATTERN,
            *(
                rf"(?<=\s)(?=(?iu:{opening}))"
                for opening in sorted(openings)
                if opening
            ),
        ]
    )


def _tokenise_segments(pieces: Column) -> Column:
    """The ``number`` and the ``words`` of each piece that has any."""

    def numbered(piece: Column, i: Column) -> Column:
        # Without its space, a lone number inside a line, as in "v. 3. ", is not taken for a list marker.
        written = F.when(
            ~F.get(pieces, i - 1).endswith("\n"), F.rtrim(piece)
        ).otherwise(piece)
        return F.struct(i.alias("number"), _tokenise(written).alias("words"))

    return F.filter(
        F.transform(pieces, numbered), lambda piece: F.size(piece["words"]) > 0
    )


def _find_matching_spans(
    pieces: Column,
    worded: Column,
    templates: Column,
    threshold: float,
    size_ratio: float,
) -> Column:
    """The runs that reach the threshold, from one pass that adds each piece to all open runs; null without templates.

    Of nested runs with the same bigrams only the shortest is kept, so repetition cannot pile up open runs.
    """
    largest = F.array_max(
        F.transform(templates, lambda template: F.size(template["bigrams"]))
    )

    def still_open(runs: Column) -> Column:
        def is_open(run: Column, i: Column) -> Column:
            size = F.size(run["bigrams"])
            return (size_ratio * size <= largest) & ~size.eqNullSafe(
                F.array_size(F.get(runs, i + 1)["bigrams"])
            )

        return F.filter(runs, is_open)

    def matches_so_far(scan: Column) -> Column:
        def match(run: Column) -> Column:
            def located(best: Column) -> Column:
                written = F.array_join(
                    F.slice(pieces, run["first"] + 1, scan["last"] - run["first"] + 1),
                    "",
                )
                found = best.withField("passage", F.btrim(written, F.lit(" \t\r\n")))
                found = found.withField("start", run["start"]).withField(
                    "end", scan["end"]
                )
                return F.when(best["dice"] >= threshold - _ROUNDING_TOLERANCE, found)

            return let(
                _find_best_template(run["bigrams"], templates, size_ratio), located
            )

        grown = F.filter(
            scan["runs"], lambda run: F.size(run["bigrams"]) > run["before"]
        )
        return F.concat(
            scan["matches"],
            F.filter(F.transform(grown, match), lambda found: found.isNotNull()),
        )

    def advance(scan: Column, piece: Column) -> Column:
        def run_of(
            first: Column, start: Column, before: Column, bigrams: Column
        ) -> Column:
            return F.struct(
                *named(
                    {
                        "first": first,
                        "start": start,
                        "before": before,
                        "bigrams": bigrams,
                    }
                )
            )

        def extended(added: Column) -> Column:
            def longer(run: Column) -> Column:
                return run_of(
                    run["first"],
                    run["start"],
                    F.size(run["bigrams"]),
                    F.array_union(run["bigrams"], added),
                )

            return F.transform(scan["runs"], longer)

        words = piece["words"]
        older = let(_distinct_bigrams(F.concat(scan["last_word"], words)), extended)
        newest = run_of(
            piece["number"], scan["end"], F.lit(0), _distinct_bigrams(words)
        )
        return F.struct(
            let(F.concat(older, F.array(newest)), still_open).alias("runs"),
            piece["number"].alias("last"),
            (scan["end"] + F.size(words)).alias("end"),
            F.slice(words, -1, 1).alias("last_word"),
            matches_so_far(scan).alias("matches"),
        )

    empty = nested_literal(
        {"runs": [], "last": 0, "end": 0, "last_word": [], "matches": []},
        _SCAN_STATE_SCHEMA,
    )
    return F.when(
        F.size(templates) > 0, F.aggregate(worded, empty, advance, matches_so_far)
    )


def _find_best_template(
    bigrams: Column, templates: Column, size_ratio: float
) -> Column:
    """The closest of the templates whose size allows a match, in a struct that sorts best first."""

    def fits(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template["bigrams"])
        return F.least(*sizes) >= size_ratio * F.greatest(*sizes)

    def scored(template: Column) -> Column:
        size = F.size(template["bigrams"])
        return let(
            2
            * F.size(F.array_intersect(bigrams, template["bigrams"]))
            / (F.size(bigrams) + size),
            lambda dice: F.struct(
                F.array(-dice, -size).alias("rank"),
                template["license"].alias("license"),
                dice.alias("dice"),
            ),
        )

    return F.array_min(F.transform(F.filter(templates, fits), scored))


def _resolve_matched_licenses(matches: Column) -> Column:
    """The licences of the matches that no better one displaces, by sharing more than half of the words of both."""

    def stands(match: Column) -> Column:
        def displaces(other: Column) -> Column:
            shared = F.least(match["end"], other["end"]) - F.greatest(
                match["start"], other["start"]
            )
            longer = F.greatest(
                match["end"] - match["start"], other["end"] - other["start"]
            )
            return (2 * shared > longer) & (other["rank"] < match["rank"])

        return ~F.exists(matches, displaces)

    def is_found(name: Column) -> Column:
        return F.exists(
            matches, lambda match: (match["license"] == name) & stands(match)
        )

    return F.sort_array(F.filter(F.array_distinct(matches["license"]), is_found))


def _select_prefilter_words(catalogue: Sequence[Row], size_ratio: float) -> list[str]:
    """Words of which every match has one: a word from each of more bigrams than a match can lack."""
    words = set()
    for template in catalogue:
        longer_words = sorted(
            (max(bigram.split(" "), key=len) for bigram in template.bigrams),
            key=len,
            reverse=True,
        )
        words.update(
            longer_words[
                : len(longer_words) - math.ceil(size_ratio * len(longer_words)) + 1
            ]
        )
    return sorted(
        words
        | {
            written
            for written, standard in _CANONICAL_SPELLINGS.items()
            if standard in words
        }
    )
