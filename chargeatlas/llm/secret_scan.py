"""Secret detection in text: high-recall patterns find candidates and a random forest filters out false positives.

The model is trained on labelled findings. Its features are a candidate's length, character class transitions,
dictionary word coverage, file path and surrounding words.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chargeatlas.llm.columns import split_words
from chargeatlas.llm.words import split_batches
from chargeatlas.operators.lineage import materialise_with_metrics

CONTEXT_CHARACTERS = 40
MAX_FINDINGS_PER_BATCH = 5000
_CHUNK_BYTES = 1 << 20
_CANDIDATE_PATTERN = re.compile(
    r"""
      (?P<private_key>-----BEGIN[A-Z ]{1,20}PRIVATE\ KEY-----[A-Za-z0-9+/=\s]{16,}+)
    | ://[^\s:/@]{1,64}:(?P<url_password>[^\s/@]{4,}+)(?=@)
    | [:=][ \t]{0,8}["'`]?(?![a-z+]{0,20}:?//)(?P<assigned>[^\s"'`,;]{6,}+)
    | (?<![\w+/-])(?P<token>[A-Za-z0-9_+/-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+)*+={0,2})
    """,
    re.VERBOSE,
)
# Never matches a plain word, but matches within or just before every candidate.
_NON_WORD_PATTERN = re.compile(r"[0-9:=_+/-]|[a-z][A-Z]|[A-Z]{20}")
_CANDIDATE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "start", "length"), pa.int64()),
        **dict.fromkeys(("kind", "value", "before", "after", "path"), pa.string()),
    }
)

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")
# Common words in identifiers, placeholders and paths.
_COMMON_WORDS = """
    abstract access account admin api application auth base buffer build cache change class client code config
    connection context control count create data default demo dummy element enter environment error event example
    factory fake false field file format function get handler here home host index input insert instance item key
    length library list load local main manager message method model name none null number object option output
    pass path place holder private process project provider public read redacted replace request resource response
    result sample secret server service session set settings size source static status string system table test
    text time todo token true type update user value version view window word write your
""".split()
# Words that tend to appear near credentials, near benign random strings, and in the paths of benign files.
_CREDENTIAL_WORDS = "auth|bearer|credential|key|passw|pwd|secret|token"
_BENIGN_WORDS = "checksum|commit|digest|etag|example|hash|integrity|md5|revision|sample|sha[0-9-]|uuid"
_BENIGN_PATHS = "docs?/|example|fixture|lock|mock|readme|sample|test"
# Number of hashed bag-of-words features for each context column.
_BAG_OF_WORDS_SIZES = {"before": 64, "after": 16, "path": 16}


def find_candidates(docs: DataFrame, path_column: str = "path") -> DataFrame:
    """Extract candidate secrets: private keys, URL passwords, assigned values and long tokens other than plain words.

    Returns ``doc_id``, ``start`` (zero-based character offset), ``length``, ``kind``, the ``value``, the context
    ``before`` and ``after`` it, and the ``path``. Each row is scanned independently and in full, so duplicate rows
    produce duplicate candidates. A null id or path stays null, and a null or empty text has no candidates.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            candidates = [
                {**row, **candidate}
                for row in chunk.to_pylist()
                for candidate in _iter_candidates(row["text"])
            ]
            yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)

    columns = (
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text"),
        F.col(path_column).cast("string"),
    )
    return (
        docs.select(*columns)
        .toDF("doc_id", "text", "path")
        .where(F.col("text").rlike(_NON_WORD_PATTERN.pattern))
        .mapInArrow(scan_batches, from_arrow_schema(_CANDIDATE_SCHEMA))
    )


def _iter_candidates(text: str) -> Iterator[dict[str, object]]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        if _NON_WORD_PATTERN.search(match[0]):
            start, end = match.span(match.lastgroup)
            yield {
                "start": start,
                "length": end - start,
                "kind": match.lastgroup,
                "value": text[start:end],
                "before": text[max(start - CONTEXT_CHARACTERS, 0) : start],
                "after": text[end : end + CONTEXT_CHARACTERS],
            }


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest classifier for candidate secrets.

    If ``forest`` is None, as when the training data lacks either class, every candidate is classified as a secret.
    """

    forest: RandomForestClassificationModel | None

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        max_findings: int = MAX_FINDINGS_PER_BATCH,
        num_trees: int = 40,
        max_depth: int = 10,
    ) -> SecretClassifier:
        """Train on the ``value``, ``before``, ``after`` and ``path`` of findings with a boolean ``is_secret`` label.

        At most ``max_findings`` are used, sampled by hash. Findings without a label or a value are ignored.
        """
        labelled = findings.select(
            "value",
            "before",
            "after",
            "path",
            F.col("is_secret").cast("double").alias("label"),
        )
        valid_findings = labelled.where(F.isnotnull("label") & (F.col("value") != ""))
        # Downsample first: a limit alone would send max_findings rows from every partition to a single task.
        row_hash = F.xxhash64(*valid_findings.columns)
        stride = max(valid_findings.count() // (2 * max_findings), 1)
        sampled_findings = (
            valid_findings.where(F.pmod(row_hash, stride) == 0)
            .orderBy(row_hash)
            .limit(max_findings)
        )
        training_data, metrics = materialise_with_metrics(
            _with_features(sampled_findings).select("features", "label"),
            has_both=F.min("label") < F.max("label"),
        )
        estimator = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=0,
        )
        # Copying the model drops the training summary, which references the session and cannot be serialised to tasks.
        return cls(estimator.fit(training_data).copy() if metrics["has_both"] else None)

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each candidate's ``probability`` of being a secret, and set ``is_secret`` at or above ``threshold``."""
        passthrough_columns = [
            name
            for name in candidates.columns
            if name not in ("probability", "is_secret")
        ]
        df = candidates.select(
            F.struct(*passthrough_columns).alias("row"), "value", *_BAG_OF_WORDS_SIZES
        )
        probability = F.lit(1.0)
        if self.forest:
            df = self.forest.transform(_with_features(df))
            probability = vector_to_array(F.col("probability"))[1]
        return df.select(
            "row.*",
            probability.alias("probability"),
            (probability >= threshold).alias("is_secret"),
        )


def scan_secrets(
    docs: DataFrame, classifier: SecretClassifier, path_column: str = "path"
) -> DataFrame:
    """Classify every candidate from ``find_candidates``, reporting its location but omitting its value."""
    predictions = classifier.judge(find_candidates(docs, path_column))
    return predictions.select(
        "doc_id", "start", "length", "kind", "probability", "is_secret"
    )


def _with_features(findings: DataFrame) -> DataFrame:
    context = {
        name: F.lower(F.coalesce(name, F.lit(""))) for name in _BAG_OF_WORDS_SIZES
    }
    scalar_features = [
        *_value_features(F.coalesce("value", F.lit(""))),
        context["before"].rlike(f"({_CREDENTIAL_WORDS})[a-z_]*[^a-z0-9]*$"),
        context["before"].rlike("[:=][^a-z0-9]*$"),
        context["before"].rlike(_CREDENTIAL_WORDS),
        context["before"].rlike(_BENIGN_WORDS),
        context["after"].rlike(_BENIGN_WORDS),
        context["after"].startswith("@"),
        context["path"].rlike(_BENIGN_PATHS),
    ]
    df = findings.withColumn(
        "measures",
        array_to_vector(
            F.array(*(feature.cast("double") for feature in scalar_features))
        ),
    )
    df = VectorSizeHint(
        inputCol="measures", size=len(scalar_features), handleInvalid="optimistic"
    ).transform(df)
    for name, size in _BAG_OF_WORDS_SIZES.items():
        hashing_tf = HashingTF(
            inputCol=f"{name}_words",
            outputCol=f"{name}_bag",
            numFeatures=size,
            binary=True,
        )
        df = hashing_tf.transform(
            df.withColumn(f"{name}_words", split_words(context[name], "[^a-z]+"))
        )
    feature_columns = ["measures", *(f"{name}_bag" for name in _BAG_OF_WORDS_SIZES)]
    return VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
        df
    )


def _value_features(value: Column) -> list[Column]:
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    sequences = (string.digits, string.ascii_lowercase)
    common_words_pattern = "|".join(sorted(_COMMON_WORDS, key=len, reverse=True))
    return [
        length,
        *(
            match_rate(f"{first}(?={second})")
            for first in _CHARACTER_CLASSES
            for second in _CHARACTER_CLASSES
        ),
        match_rate(r"(.)(?=\1)"),
        match_rate(
            "(?i)"
            + "|".join(
                f"{first}(?={second})"
                for sequence in sequences
                for first, second in pairwise(sequence)
            )
        ),
        match_rate("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        match_rate("[0-9a-fA-F]"),
        1
        - F.length(F.regexp_replace(F.lower(value), common_words_pattern, "")) / length,
    ]
