"""A positional inverted index with phrase and proximity search, using only built-in Spark functions.

The index is a Parquet table of postings, partitioned into shards by term. Each input split adds a file to every
shard, in document and position order. Building the index therefore needs no shuffle or sort, the posting list
of a frequent term is spread over many files, and a search reads only the shards that contain its terms.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.llm.columns import document_key, split_words
from chargeatlas.llm.staging import checkpoint_and_release_shuffle
from chargeatlas.operators.joins import broadcast_if_small, materialise_with_size_check
from chargeatlas.session import default_settings

# Every ASCII character except letters and digits.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Postings are joined within position buckets of this size, so a long document does not become a skewed join key.
_POSITION_BUCKET_SIZE = 32
_TERM_SHARDS = 16
_LENGTHS_SHARD = -1
_POSTINGS_SCHEMA = "term string, doc_id long, text_hash long, position int, shard int"
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(2 * _TERM_SHARDS)
}


def extract_terms(text: Column) -> Column:
    """Tokenise a text into index terms, lowercasing ASCII letters only."""
    return F.transform(split_words(text, _WORD_SEPARATOR_PATTERN), _normalise_term)


def _normalise_term(word: Column) -> Column:
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def _shard_id() -> Column:
    return F.when(F.isnull("term"), _LENGTHS_SHARD).otherwise(
        F.pmod(F.hash("term"), _TERM_SHARDS)
    )


class PositionalIndex:
    """Postings stored in Parquet. Each document ends with a null-term sentinel posting that records its length."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        doc_key = F.struct("doc_id", "text_hash").alias("doc")
        self.postings = (
            spark.read.schema(_POSTINGS_SCHEMA)
            .parquet(path)
            .select("shard", "term", doc_key, "position")
        )

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every word of every row and write the postings to the new directory ``path``."""
        words = F.concat(
            split_words(F.col("text"), _WORD_SEPARATOR_PATTERN),
            F.array(F.lit(None).cast("string")),
        )
        postings = (
            docs.select(document_key().alias("doc"), "text")
            .select("doc.*", "text")
            .select(
                "doc_id", "text_hash", F.posexplode(words).alias("position", "word")
            )
            .select(
                _normalise_term(F.col("word")).alias("term"),
                "doc_id",
                "text_hash",
                "position",
            )
            .withColumn("shard", _shard_id())
        )
        with default_settings(docs.sparkSession, _CONCURRENT_WRITERS_CONF):
            postings.write.parquet(path, partitionBy="shard", compression="zstd")
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc`` and ``n_words`` for each indexed row."""
        sentinels = self.postings.filter(F.col("shard") == _LENGTHS_SHARD)
        return sentinels.select("doc", F.col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, max_gap: int = 0) -> DataFrame:
        """Match the ``terms`` of each unique ``phrase`` id in order, allowing up to ``max_gap`` intervening words.

        Candidates come from the postings of a phrase's rarest term. The second rarest term filters out nearly all
        false positives, and the longer posting lists are joined only for the remaining documents.
        Returns the tightest match around each occurrence of the rarest term: ``doc``, ``phrase``, the positions
        ``first`` and ``last``, and ``gap``, which is 0 for an exact phrase. Duplicate rows match once.
        """
        query_terms = phrases.select(
            "phrase", F.posexplode("terms").alias("offset", "term")
        )
        query_postings = self._lists_of(query_terms.select("term"))
        phrase_plans = broadcast_if_small(
            _order_by_term_frequency(query_terms, query_postings)
        )
        rarest = F.col("slots")[0]
        second_rarest = F.coalesce(F.get("slots", 1), F.col("slots")[0])

        rarest_postings = self._lists_of(
            phrase_plans.select(rarest["term"].alias("term"))
        )
        initial_candidates = rarest_postings.join(
            phrase_plans, F.col("term") == rarest["term"]
        ).select(
            "doc",
            "phrase",
            (F.col("position") - rarest["offset"]).alias("origin"),
            second_rarest["term"].alias("term"),
            second_rarest["offset"].alias("offset"),
        )
        pair_matches = _intersect_postings(
            initial_candidates,
            self._lists_of(phrase_plans.select(second_rarest["term"].alias("term"))),
            max_gap,
        )
        candidates = checkpoint_and_release_shuffle(
            pair_matches.select("doc", "phrase", "origin").distinct()
        )

        candidate_terms = (
            candidates.join(phrase_plans, "phrase")
            .withColumns({"anchor": rarest["offset"], "length": F.size("slots")})
            .select("doc", "phrase", "origin", "anchor", "length", F.inline("slots"))
        )
        candidate_postings = query_postings.join(
            broadcast_if_small(candidates.select("doc").distinct()), "doc", "left_semi"
        )
        return _find_min_gap_matches(
            _intersect_postings(candidate_terms, candidate_postings, max_gap)
        ).filter(F.col("gap") <= max_gap)

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        distinct_terms, is_small, metrics = materialise_with_size_check(
            terms.distinct(), shards=F.collect_set(_shard_id())
        )
        shard_postings = self.postings.filter(
            F.col("shard").isin(metrics["shards"])
        ).drop("shard")
        return shard_postings.join(
            F.broadcast(distinct_terms) if is_small else distinct_terms,
            "term",
            "left_semi",
        )


def _order_by_term_frequency(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Sort each phrase's terms by corpus frequency, rarest first. Phrases with an unindexed term are dropped."""
    term_entry = F.struct(
        F.coalesce("count", F.lit(0)).alias("frequency"), "offset", "term"
    )
    return (
        query_terms.join(
            broadcast_if_small(postings.groupBy("term").count()), "term", "left"
        )
        .groupBy("phrase")
        .agg(F.sort_array(F.collect_list(term_entry)).alias("slots"))
        .filter(F.col("slots")[0]["frequency"] > 0)
    )


def _intersect_postings(
    candidate_terms: DataFrame, postings: DataFrame, max_gap: int
) -> DataFrame:
    """Join each term to its postings within ``max_gap`` of ``origin + offset``; ``shift`` is the signed distance."""
    expected_pos = F.col("origin") + F.col("offset")
    buckets = F.sequence(
        F.floor((expected_pos - max_gap) / _POSITION_BUCKET_SIZE),
        F.floor((expected_pos + max_gap) / _POSITION_BUCKET_SIZE),
    )
    return (
        candidate_terms.withColumn("stretch", F.explode(buckets))
        .join(
            postings.withColumn(
                "stretch", F.floor(F.col("position") / _POSITION_BUCKET_SIZE)
            ),
            ["term", "doc", "stretch"],
        )
        .withColumn("shift", F.col("position") - expected_pos)
        .filter(F.abs("shift") <= max_gap)
    )


def _find_min_gap_matches(term_matches: DataFrame) -> DataFrame:
    """Greedily extend each match from the rarest term to both ends of the phrase. Incomplete matches get a null gap."""
    anchor = F.col("anchor")
    last_offset = F.col("length") - 1

    def make_hit(offset: Column, shift: Column) -> Column:
        return F.struct(offset.alias("offset"), shift.alias("shift"))

    def find_end_shift(end_offset: Column, direction: int) -> Column:
        def extend_match(acc: Column, hit: Column) -> Column:
            is_next_term = hit["offset"] == acc["offset"] + direction
            return F.when(
                is_next_term & (direction * (hit["shift"] - acc["shift"]) >= 0), hit
            ).otherwise(acc)

        hits = F.sort_array("hits", asc=direction > 0)
        return F.aggregate(
            hits,
            make_hit(anchor, F.lit(0)),
            extend_match,
            lambda acc: F.when(acc["offset"] == end_offset, acc["shift"]),
        )

    return (
        term_matches.groupBy("doc", "phrase", "origin", "anchor", "length")
        .agg(F.collect_set(make_hit(F.col("offset"), F.col("shift"))).alias("hits"))
        .withColumns(
            {
                "before": find_end_shift(F.lit(0), -1),
                "after": find_end_shift(last_offset, 1),
            }
        )
        .select(
            "doc",
            "phrase",
            (F.col("origin") + F.col("before")).alias("first"),
            (F.col("origin") + last_offset + F.col("after")).alias("last"),
            (F.col("after") - F.col("before")).alias("gap"),
        )
    )
