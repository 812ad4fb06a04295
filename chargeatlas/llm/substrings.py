"""Cross-document substring deduplication using a compacted de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk.

1. Keep only the edges that occur in multiple documents.
2. Mark a node as a junction if walks enter or leave it by more than one edge, or if a walk starts or ends there.
3. Join the junctions to the walks to split them into non-branching paths. A walk that enters such a path follows
   it to the end, so a shared passage of any length is a single path and can be found without iteration.
4. Read each occurrence of a path from its source position, and remove it only if an earlier document has
   a path whose words have the same SHA-256 digest.

A 64-bit hash collision between unrelated edges or nodes only adds a spurious edge or junction. The verification
in step 4 prevents it from causing a false match.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.bundles import BUNDLE_BYTES, BundleStore
from chargeatlas.llm.staging import checkpoint_and_release_shuffle
from chargeatlas.llm.words import NGrams, TokenizedBatch, lengths_to_offsets, mix64
from chargeatlas.operators.joins import lookup_join

WINDOW = 13
# Sentinel transition hash (``way``) for a node already known to be a junction within a single bundle.
_JUNCTION = 0
_WALK_SCHEMA = "is_repeated binary, node array<long>, way array<long>"
_PATH_SCHEMA = "digest binary, length long, first_doc_id long, positions array<long>"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, length: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the original input.
    Returns one row per input row: ``doc_id``, the remaining ``text`` (words are removed with their trailing
    whitespace), ``n_words``, ``n_removed`` and the ``removed`` spans, in zero-based word offsets. A null text stays
    null and has no words. Rows with the same id are not deduplicated against each other, and a row with a null id
    is left unchanged and causes no removals from other rows.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    bundles = BundleStore(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text AS text"), bundle_bytes
    )
    walks = checkpoint_and_release_shuffle(
        bundles.map_with_frequencies(
            window, False, partial(_build_walks, window), _WALK_SCHEMA
        )
    )

    node_visits = walks.select("bundle", F.inline(F.arrays_zip("node", "way")))
    is_junction = (F.min("way") != F.max("way")) | (F.min("way") == _JUNCTION)
    nodes = node_visits.groupBy("node").agg(
        is_junction.alias("is_junction"), F.count("*").alias("bundles")
    )
    junctions = checkpoint_and_release_shuffle(
        nodes.filter("is_junction").drop("is_junction")
    )
    cuts = (
        lookup_join(node_visits, junctions, "node", "left_semi", uses="bundles")
        .groupBy("bundle")
        .agg(F.collect_list("node").alias("junctions"))
        .join(walks.select("bundle", "is_repeated"), "bundle")
    )
    paths = checkpoint_and_release_shuffle(
        bundles.map_with(cuts, partial(_extract_paths, window), _PATH_SCHEMA)
    )

    first_occurrences = paths.groupBy("digest").agg(
        F.min("first_doc_id").alias("origin"), F.count("*").alias("bundles")
    )
    verified_paths = lookup_join(
        paths, first_occurrences, "digest", "inner", uses="bundles"
    ).drop("digest", "first_doc_id", "bundles")
    return bundles.map_with(
        verified_paths, _remove_later_occurrences, _RESULT_SCHEMA
    ).drop("bundle")


def _build_walks(
    window: int, _: pa.RecordBatch, edges: NGrams, frequencies: np.ndarray
) -> pa.Table:
    """Return one row with a bitmap of the words that start a repeated edge, and those edges' nodes and transitions."""
    words = edges.words
    has_out_edge = np.zeros(len(words), bool)
    has_out_edge[edges.positions] = frequencies[edges.key_at] > 1
    has_in_edge = np.roll(has_out_edge, 1)
    node_positions = np.flatnonzero(has_in_edge | has_out_edge)
    # The words before and after a node identify the transition: the walk's incoming and outgoing edges.
    prev_hashes = words.hashes[node_positions - 1]
    next_hashes = words.hashes.take(node_positions + window - 1, mode="clip")
    transitions = np.where(
        (has_in_edge & has_out_edge)[node_positions],
        mix64(prev_hashes) + next_hashes,
        np.uint64(_JUNCTION),
    )

    nodes, node_indices = np.unique(
        words.window_hashes(window - 1)[node_positions], return_inverse=True
    )
    transition_by_node = np.empty(len(nodes), np.uint64)
    transition_by_node[node_indices] = transitions
    transition_by_node[
        node_indices[transitions != transition_by_node[node_indices]]
    ] = _JUNCTION
    bitmap = np.packbits(has_out_edge).tobytes()
    return pa.table(
        {
            "is_repeated": [bitmap],
            "node": [nodes.view(np.int64)],
            "way": [transition_by_node.view(np.int64)],
        }
    )


def _extract_paths(window: int, rows: pa.RecordBatch, cuts: pa.Table) -> pa.Table:
    """Return the distinct paths in a bundle, each with the word positions at which it occurs."""
    words = TokenizedBatch(rows["text"])
    edges = np.flatnonzero(
        np.unpackbits(
            np.frombuffer(b"".join(cuts["is_repeated"].to_pylist()), np.uint8)
        )
    )
    source_nodes = words.window_hashes(window - 1)[edges].view(np.int64)
    path_starts = np.flatnonzero(
        pc.is_in(source_nodes, pc.list_flatten(cuts["junctions"]))
    )
    positions = edges[path_starts]
    lengths = np.diff(path_starts, append=len(edges)) + window - 1
    digests = [
        hashlib.sha256(phrase).digest() for phrase in words.phrases(positions, lengths)
    ]
    occurrences = {
        "digest": pa.array(digests, pa.binary()),
        "length": lengths,
        "doc_id": rows["doc_id"].take(words.text_of[positions]),
        "position": positions,
    }
    return (
        pa.table(occurrences)
        .group_by(["digest", "length"], use_threads=False)
        .aggregate([("doc_id", "min"), ("position", "list")])
        .rename_columns({"doc_id_min": "first_doc_id", "position_list": "positions"})
    )


def _remove_later_occurrences(rows: pa.RecordBatch, paths: pa.Table) -> pa.Table:
    words = TokenizedBatch(rows["text"])
    positions = pc.list_flatten(paths["positions"]).to_numpy()
    path_indices = np.repeat(
        np.arange(len(paths)), pc.list_value_length(paths["positions"]).to_numpy()
    )
    is_duplicate = pc.greater(
        rows["doc_id"].take(words.text_of[positions]),
        paths["origin"].take(path_indices),
    )
    duplicate_indices = np.flatnonzero(is_duplicate.fill_null(False))
    start_counts = np.bincount(positions[duplicate_indices], minlength=len(words) + 1)
    end_counts = np.bincount(
        positions[duplicate_indices]
        + paths["length"].to_numpy()[path_indices[duplicate_indices]],
        minlength=len(words) + 1,
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    span_continues = is_removed & np.roll(is_removed, -1) & (words.remaining > 1)
    first_positions = np.flatnonzero(is_removed & ~np.roll(span_continues, 1))
    last_positions = np.flatnonzero(is_removed & ~span_continues)
    starts_in_doc = first_positions - words.bounds[words.text_of[first_positions]]
    spans = pa.StructArray.from_arrays(
        [starts_in_doc, last_positions - first_positions + 1], ["start", "length"]
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text": pc.if_else(
                rows["text"].is_valid(),
                _remove_word_ranges(words, first_positions, last_positions),
                None,
            ),
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(first_positions, words.bounds), spans
            ),
        }
    )


def _remove_word_ranges(
    words: TokenizedBatch, first_positions: np.ndarray, last_positions: np.ndarray
) -> pa.Array:
    """Return the texts with the given disjoint, inclusive word ranges removed."""
    text_ends = words.text_offsets[1:] - 1
    text_indices = words.text_of[first_positions]
    byte_starts = words.starts[first_positions]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.bytes))[last_positions + 1],
        text_ends[text_indices],
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.bytes),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[text_ends] = False
    output_sizes = (
        np.diff(words.text_offsets)
        - 1
        - np.bincount(text_indices, byte_ends - byte_starts, len(text_ends))
    )
    offsets = lengths_to_offsets(output_sizes).astype(np.int32)
    content = words.bytes[keep_mask]
    return pa.StringArray.from_buffers(
        len(output_sizes), pa.py_buffer(offsets), pa.py_buffer(content)
    )
