import random
import re
import textwrap
from itertools import pairwise

import pytest

from chargeatlas.llm import jobs, license_templates
from chargeatlas.llm.licenses import scan_licenses
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    random_words,
    table,
    text_of,
    with_conflicting_columns,
)


def format_as_comment(text):
    return "\n#\n".join(
        textwrap.indent(textwrap.fill(paragraph, 60), "# ")
        for paragraph in text.split("\n\n")
    )


# The copyright holders and surrounding texts are synthetic.
CASES = [
    (
        f"MIT License\n\nCopyright (c) 2021 Made Up Ltd\n\n{license_templates.MIT}",
        ["MIT"],
    ),
    (
        f"Copyright 1999 Nobody\n\n{license_templates.BSD_2_CLAUSE.replace('1.', '*')}",
        ["BSD-2-Clause"],
    ),
    (
        license_templates.BSD_3_CLAUSE.replace("the copyright holder", "Made Up Ltd"),
        ["BSD-3-Clause"],
    ),
    (
        f"{format_as_comment(license_templates.APACHE_HEADER)}\n\n{text_of('code', 500)}",
        ["Apache-2.0"],
    ),
    (f"{format_as_comment(license_templates.ISC)}\n\n{text_of('code', 500)}", ["ISC"]),
    (f"{text_of(1, 300)}\n\n{license_templates.MIT}\n\n{text_of(2, 300)}", ["MIT"]),
    (f"{text_of(1, 40_000)}\nRELEASED UNDER THE MIT LICENCE!", ["MIT"]),
    (
        f"{text_of(2, 40)}. Licensed under CC BY-NC 4.0. {text_of(3, 40)}",
        ["CC-BY-NC-4.0"],
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    (
        "© 2020 Nobody. All rights reserved.\nSPDX-License-Identifier: ISC",
        ["ISC", "LicenseRef-All-Rights-Reserved"],
    ),
    (
        "She was licensed to drive, and all the rights of way were reserved for buses.",
        [],
    ),
    ("This work is licensed under the Made Up License.", []),
]


def test_detects_license_files_headers_and_notices_without_false_positives(spark):
    results = scan_licenses(
        table(spark, [(i, text) for i, (text, _) in enumerate(CASES)])
    ).collect()
    assert {row.doc_id: row.licenses for row in results} == {
        i: names for i, (_, names) in enumerate(CASES)
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_matches_brute_force_over_all_templates(spark, threshold):
    rng = random.Random(5)
    templates = {
        f"terms{i}": random_words(i % 6, 4 + 3 * i, vocabulary=200) for i in range(14)
    }
    texts = [
        [word for word in rng.choice(list(templates.values())) if rng.random() > 0.08]
        + random_words(i, rng.randrange(12))
        for i in range(300)
    ]

    def find_best_match(words):
        doc_bigrams = set(pairwise(words))
        template_bigrams = {
            name: set(pairwise(template)) for name, template in templates.items()
        }
        dice = {
            name: 2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams))
            for name, bigrams in template_bigrams.items()
        }
        name = min(
            dice, key=lambda name: (-dice[name], -len(template_bigrams[name]), name)
        )
        return (name, dice[name]) if dice[name] >= threshold else (None, None)

    catalogue = [(name, " ".join(template)) for name, template in templates.items()]
    result_df = scan_licenses(
        table(spark, enumerate(map(" ".join, texts))), catalogue, threshold
    )
    assert to_multiset(result_df.select("doc_id", "license", "dice")) == to_multiset(
        (i, *find_best_match(words)) for i, words in enumerate(texts)
    )


def test_detects_only_embedded_licenses_in_long_text_without_blank_lines(spark):
    templates = {
        "MIT": license_templates.MIT,
        "ISC": license_templates.ISC,
        "BSD-2-Clause": license_templates.BSD_2_CLAUSE,
        "BSD-3-Clause": license_templates.BSD_3_CLAUSE,
        "GPL-3.0-or-later": license_templates.GNU_HEADER.format(
            "GNU General Public License", 3
        ),
    }
    # Synthetic text to surround each license.
    filler = [text_of(i, 40) for i in range(20)]
    cases = [
        (
            separator.join(
                [*filler[:10], textwrap.fill(template, width), *filler[10:]]
            ),
            [name],
        )
        for name, template in templates.items()
        for separator in ("\n", ". ", " ")
        for width in (20, 70, 10_000)
    ]
    cases.append(
        (
            "\n".join([*filler, *map(textwrap.fill, templates.values()), *filler]),
            sorted(templates),
        )
    )
    cases.append(("All rights reserved.\n" * 5000, ["LicenseRef-All-Rights-Reserved"]))
    results = sorted(
        scan_licenses(
            table(spark, [(i, text) for i, (text, _) in enumerate(cases)])
        ).collect()
    )
    assert [row.licenses for row in results] == [names for _, names in cases]
    assert all(
        row.dice > 0.96 and row.passage in cases[row.doc_id][0] for row in results
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_matches_brute_force_over_all_segment_spans(spark, threshold):
    rng = random.Random(7)
    templates = {
        f"terms{i}": random_words(i, 5 + 6 * i, vocabulary=30) for i in range(6)
    }
    texts, expected = [], []
    for i in range(150):
        noisy_template = [
            word for word in rng.choice(list(templates.values())) if rng.random() > 0.08
        ]
        words = (
            random_words(("before", i), 15, vocabulary=30)
            + noisy_template
            + random_words(("after", i), 15, vocabulary=30)
        )
        boundaries = [0, *sorted(rng.sample(range(1, len(words)), 9)), len(words)]
        segments = [
            words[start:end]
            for start, end in pairwise(boundaries)
            for _ in range(rng.choice([1, 1, 1, 4]))
        ]
        texts.append(
            "".join(
                " ".join(segment) + rng.choice(["\n", ". ", "!\n\n"])
                for segment in segments
            )
        )
        span_bigrams = [
            set(pairwise(sum(segments[start:end], [])))
            for end in range(len(segments) + 1)
            for start in range(end)
        ]
        template_bigrams = [set(pairwise(template)) for template in templates.values()]
        dice = max(
            2 * len(span & bigrams) / (len(span) + len(bigrams))
            for span in span_bigrams
            for bigrams in template_bigrams
        )
        expected.append((i, dice if dice >= threshold else None))
    catalogue = [(name, " ".join(template)) for name, template in templates.items()]
    result_df = scan_licenses(table(spark, enumerate(texts)), catalogue, threshold)
    assert to_multiset(result_df.select("doc_id", "dice")) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_edge_case_rows_have_no_license(spark, rows):
    result_df = scan_licenses(with_conflicting_columns(table(spark, rows)))
    assert to_multiset(result_df) == to_multiset(
        (doc_id, [], None, None, None) for doc_id, _ in rows
    )


def test_job_runs_without_shuffles_or_python_udfs(spark, tables):
    result_df = jobs.document_licenses(spark, str(tables / "sf0.001"))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    assert 0 < result_df.filter("dice = 1").count() < result_df.count() / 4
