"""Mix sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source is randomly ordered and split into fixed-size blocks of documents. For weight w, block j (zero-based) is
released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released
block with the earliest deadline. After any t slots, every source is then less than one block from ``w * t``.

Weights are not rounded. The schedule can be computed from any slot, so tasks generate its segments in parallel.
Spark ranks the documents and joins their blocks to the schedule.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeatlas.llm.columns import (
    wrap_rows_in_struct,
    document_key,
    replicate_rows,
    deduplicate_by_key,
)
from chargeatlas.llm.staging import checkpoint_and_release_shuffle
from chargeatlas.operators.frames import literal_table
from chargeatlas.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialise_with_size_check,
    get_shuffle_partitions,
)

MAX_SOURCES = 10_000
_SLOTS_PER_SEGMENT = 25_000
_DOCUMENTS_PER_BUCKET = 100_000
_SCHEDULE_COLUMNS = ("slot", "number", "block", "release", "deadline")
_PLACEMENT_COLUMNS = (
    "position",
    "slot",
    "block",
    "epoch",
    "release",
    "deadline",
    "target_weight",
)


def iter_pfair_schedule(
    shares: Sequence[int], start: int, end: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(slot, source, block, release, deadline)`` for each slot in ``[start, end)``.

    Ties go to the lower source index. Blocks due by ``start`` take priority over all others, so later blocks depend
    only on how many of them are pending, not which. The result is therefore exact when the simulation begins at the
    earliest release of a block due after ``start``, whichever sources are initially ahead. This warm-up takes at
    most ``1 / w`` slots, where w is the smallest weight.
    """
    period = sum(shares)
    warmup_start = min(start * share // period * period // share for share in shares)
    next_blocks = [warmup_start * share // period for share in shares]
    fractional_sources = [
        source for source, share in enumerate(shares) if warmup_start * share % period
    ]
    for source in fractional_sources[: warmup_start - sum(next_blocks)]:
        next_blocks[source] += 1
    release_queue = sorted(
        (next_blocks[source] * period // share, source)
        for source, share in enumerate(shares)
    )
    ready_queue = []
    for slot in range(warmup_start, end):
        while release_queue and release_queue[0][0] <= slot:
            release, source = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue,
                (
                    -(-(next_blocks[source] + 1) * period // shares[source]),
                    source,
                    release,
                ),
            )
        deadline, source, release = heapq.heappop(ready_queue)
        if slot >= start:
            yield slot, source, next_blocks[source], release, deadline
        next_blocks[source] += 1
        heapq.heappush(
            release_queue, (next_blocks[source] * period // shares[source], source)
        )


def compute_pfair_period(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one earliest-deadline-first period. Ties go to the lower source index."""
    slots = [[] for _ in shares]
    for slot, source, *_ in (
        iter_pfair_schedule(shares, 0, sum(shares)) if shares else ()
    ):
        slots[source].append(slot)
    return slots


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to the smallest integers in exactly the ratio of their decimal representations."""
    rational_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in rational_weights))
    shares = [int(weight * scale) for weight in rational_weights]
    divisor = math.gcd(*shares)
    return [share // divisor for share in shares]


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    size_exponent: float = 0.7,
    block_documents: int = 8,
    total_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign documents a training order in which every prefix follows the target ``source`` weights.

    Weights are proportions of documents and default to a source's size raised to ``size_exponent``. They are
    normalised over the sources that have documents; sources without a positive weight are excluded. An exhausted
    source starts a new epoch. The schedule ends after ``total_blocks`` or, by default, as soon as every document
    has been scheduled, so the weights are met without dropping documents. A source of weight w gets one block in
    every ``1 / w``, so a tiny weight makes the default schedule very long.

    Returns one row per position: the input columns, then ``position`` (0, 1, 2, ... without gaps), ``slot``, the
    source's ``block`` and ``epoch``, the block's ``release`` and ``deadline``, and its ``target_weight``.
    These replace input columns of the same names. A null source is treated as a separate source, null ids and texts
    are scheduled normally, and rows are deduplicated by source, id and text. Empty input gives empty output.
    """
    if block_documents < 1:
        raise ValueError("a block has at least one document")
    key = F.struct(
        F.col("source").cast("string").alias("source"), document_key().alias("doc")
    )
    documents = checkpoint_and_release_shuffle(
        docs.groupBy(key.alias("key")).agg(F.count("*").alias("copies"))
    )
    sizes = dict(
        documents.groupBy("key.source")
        .count()
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; group the small ones first"
        )
    if weights is None:
        weights = {source: size**size_exponent for source, size in sizes.items()}
    sizes = {
        source: size for source, size in sizes.items() if weights.get(source, 0) > 0
    }
    shares = to_integer_weights([weights[source] for source in sizes])
    last_blocks = [(size - 1) // block_documents for size in sizes.values()]
    slot_count = (
        _count_required_slots(shares, last_blocks)
        if total_blocks is None
        else total_blocks
    )
    schedule, is_small, _ = materialise_with_size_check(
        _build_schedule(docs.sparkSession, shares, slot_count)
    )
    period = sum(shares)
    block_counts = dict(schedule.groupBy("number").count().collect())
    quotas = (
        {
            "source": source,
            "number": source_index,
            "size": size,
            "weight": shares[source_index] / period,
            "quota": block_documents * block_counts.get(source_index, 0),
        }
        for source_index, (source, size) in enumerate(sizes.items())
    )
    schema = "source string, number long, size long, weight double, quota long"
    sources = literal_table(docs.sparkSession, quotas, schema)

    ranks = _assign_random_ranks(documents, max(sizes.values(), default=0), seed)
    ranked = lookup_join(
        wrap_rows_in_struct(docs, key=key), ranks, "key", "inner", uses="copies"
    )
    ranked = deduplicate_by_key(ranked, "key", F.col("copies") > 1)
    with_quotas = ranked.join(
        F.broadcast(sources), F.col("key.source").eqNullSafe(F.col("source"))
    )
    scheduled_docs = (
        replicate_rows(
            with_quotas, F.expr("(quota - rank + size - 1) DIV size"), "epoch"
        )
        .withColumn("drawn", F.expr("epoch * size + rank"))
        .withColumn("block", F.expr(f"drawn DIV {block_documents}"))
        .join(schedule.hint("broadcast" if is_small else "merge"), ["number", "block"])
        .withColumn(
            "position", F.expr(f"slot * {block_documents} + drawn % {block_documents}")
        )
        .withColumn("target_weight", F.col("weight"))
    )
    input_columns = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _PLACEMENT_COLUMNS
    )
    return scheduled_docs.select(*input_columns, *_PLACEMENT_COLUMNS)


def _count_required_slots(shares: Sequence[int], last_blocks: Sequence[int]) -> int:
    """Return the number of slots needed to schedule every source's last block."""
    if not shares:
        return 0
    period = sum(shares)
    start = max(block * period // share for block, share in zip(last_blocks, shares))
    end = max(
        -(-(block + 1) * period // share) for block, share in zip(last_blocks, shares)
    )
    return 1 + max(
        slot
        for slot, source, block, *_ in iter_pfair_schedule(shares, start, end)
        if block == last_blocks[source]
    )


def _build_schedule(
    spark: SparkSession, shares: Sequence[int], slot_count: int
) -> DataFrame:
    """Build the first ``slot_count`` slots in parallel, with a segment size no smaller than the longest warm-up."""
    segment_size = max(_SLOTS_PER_SEGMENT, sum(shares) // min(shares, default=1))
    segment_starts = range(0, slot_count if shares else 0, segment_size)

    def generate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start in (
            segment_starts[segment_id]
            for batch in batches
            for segment_id in batch["id"].to_pylist()
        ):
            for rows in batched(
                iter_pfair_schedule(
                    shares, start, min(start + segment_size, slot_count)
                ),
                _SLOTS_PER_SEGMENT,
            ):
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    list(_SCHEDULE_COLUMNS),
                )

    segments = spark.range(
        len(segment_starts),
        numPartitions=min(len(segment_starts), 4 * get_shuffle_partitions(spark)) or 1,
    )
    return segments.mapInArrow(
        generate_segments, ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    )


def _assign_random_ranks(
    documents: DataFrame, max_source_size: int, seed: int
) -> DataFrame:
    """Assign random zero-based ranks within each source, bucketed so that no task sorts a whole source."""
    bucket_count = max(
        4 * get_shuffle_partitions(documents.sparkSession),
        max_source_size // _DOCUMENTS_PER_BUCKET,
    )
    hashed = documents.withColumns(
        {"origin": F.struct("key.source"), "draw": F.xxhash64("key", F.lit(seed))}
    )
    # Buckets are contiguous hash ranges, so the order does not depend on the bucket count.
    hashed = hashed.withColumn(
        "lane", F.shiftright(F.shiftright("draw", 32) * bucket_count, 32)
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("origin").orderBy("lane")
    ) - F.col("count")
    offsets = broadcast_if_small(
        hashed.groupBy("origin", "lane").count().withColumn("before", bucket_offset)
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("origin", "lane").orderBy("draw", "key"))
        - 1
    )
    return hashed.join(offsets, ["origin", "lane"]).select(
        "key", "copies", (F.col("before") + rank_in_bucket).alias("rank")
    )
