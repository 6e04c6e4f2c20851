"""Remove passages that already appear in an earlier document, using Aho-Corasick phrase matching.

A window is a fixed number of consecutive words. Its anchor (minimizer) is the shorter n-gram within it
that has the lowest hash, so identical windows have the same anchor and adjacent windows usually do too.
Each document is split into segments, the runs of consecutive windows that share an anchor. Then:

1. Windows are counted in the segments whose anchor recurs, which confirms the shared phrases.
2. The phrases are sharded by anchor, and each shard is compiled into an Aho-Corasick automaton.
3. Each segment is streamed through the automaton of the only shard that can match it.

No document has to be checked against every shard, so the work scales linearly with the corpus.
"""

from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256
from itertools import compress
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from millwright.llm.batches import (
    arrow_schema,
    rows_to_columns,
    flat_map_rows,
    map_slices,
    iter_rows,
)
from millwright.llm.staging import StagingStore, keep, scratch
from millwright.llm.text import single_bit, select_texts
from millwright.operators.frames import join_lookup

_OCCURRENCES_SCHEMA = "doc_id long, start int, end int, first_doc_id long"

# Window offsets within a segment fit in this many bits, so a bitmask of offsets fits in a long.
_OFFSET_BITS = 6
# Longer words are matched by their digest, which bounds the depth of an automaton.
_LONG_WORD_BYTES = 64
# Odd base for the rolling hash of word n-grams, and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def find_repeated_passages(
    docs: DataFrame, window: int = 50, shard_chars: int = 1 << 19
) -> DataFrame:
    """Find every occurrence of the phrases of at least ``window`` words that appear in multiple documents.

    Returns ``doc_id``, ``start`` and ``end`` (0-based word offsets, end exclusive) and ``first_doc_id``, the
    smallest id containing the phrase. Occurrences may overlap, and together cover exactly the shared windows.
    Words are split on ASCII whitespace and compared without normalisation. Rows with a null id are ignored.
    Each automaton holds about ``shard_chars`` characters; this setting does not affect the result.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    texts = _encoded(docs).filter(F.col("doc_id").isNotNull())
    with scratch(docs.sparkSession) as store:
        segments = store(_find_candidate_segments(texts, window, store))
        phrases = store(_find_shared_phrases(segments, window, store))
        return keep(_locate_phrases(phrases, segments, shard_chars, store))


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_chars: int = 1 << 19
) -> DataFrame:
    """Remove from each row the words of any window that also appears in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges, and ``text`` (the remaining
    words joined by single spaces). Windows are matched against the original input. Repeats within a single
    document are kept, as are texts shorter than a window and rows with a null id. A null text has no words.
    Duplicate rows get the same result, and other columns are ignored. Very long texts are searched in full,
    segment by segment. Empty input returns no rows.
    """
    duplicates = find_repeated_passages(docs, window, shard_chars).filter(
        F.col("first_doc_id") < F.col("doc_id")
    )
    ranges_by_doc = duplicates.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )
    joined = (
        _encoded(docs)
        .join(ranges_by_doc, "doc_id", "left")
        .select("doc_id", "text", "cuts.start", "cuts.end")
    )
    ranges_type = "array<struct<start: int, end: int>>"
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {ranges_type}, text string"
    )
    return flat_map_rows(joined, _remove_word_ranges, schema)


def _encoded(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", F.col("text").cast("binary"))


def _find_candidate_segments(
    texts: DataFrame, window: int, store: StagingStore
) -> DataFrame:
    """Return ``doc_id``, ``anchor``, ``text`` and ``starts`` (word offsets) for segments with a shared anchor."""

    def extract_anchors(batch: pa.RecordBatch) -> list:
        doc_anchors = [
            _compute_anchors(text.split(), window) for text in batch["text"].to_pylist()
        ]
        doc_ids = (
            batch["doc_id"]
            .to_numpy()
            .repeat([len(anchors) for anchors, _, _ in doc_anchors])
        )
        return [doc_ids, *map(np.concatenate, zip(*doc_anchors))]

    anchors = store(
        map_slices(
            texts, extract_anchors, "doc_id long, anchor long, start int, end int"
        )
    )
    doc_id_bounds = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_anchors = doc_id_bounds.filter(F.col("first") < F.col("last")).select(
        "anchor"
    )
    candidates = anchors.join(store(shared_anchors), "anchor", "semi").groupBy("doc_id")
    candidates = store(
        candidates.agg(F.collect_set(F.struct("start", "end", "anchor")).alias("at"))
    )
    joined = texts.join(candidates, "doc_id").select(
        "doc_id", "text", "at.start", "at.end", "at.anchor"
    )
    return flat_map_rows(
        joined,
        _extract_segments,
        "doc_id long, anchor long, text string, starts array<int>",
    )


def _compute_anchors(
    words: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start and end of each segment. Hash ties within a window go to the leftmost n-gram."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    ngrams_per_window = min(window - window // 3, (1 << _OFFSET_BITS) - 1)
    ngram_size = window - ngrams_per_window + 1
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    sums = np.cumulative_sum(
        word_hashes * _powers(_HASH_BASE, len(words)), include_initial=True
    )
    min_hashes = (sums[ngram_size:] - sums[:-ngram_size]) * _powers(
        _HASH_BASE_INVERSE, len(sums) - ngram_size
    )

    min_positions = np.arange(len(min_hashes))
    span = 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_positions = np.where(
            min_hashes[:-step] <= min_hashes[step:],
            min_positions[:-step],
            min_positions[step:],
        )
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    starts = np.flatnonzero(np.diff(min_positions, prepend=-1))
    return (
        min_hashes[starts].view(np.int64),
        starts,
        np.append(starts[1:], len(min_positions)) + window - 1,
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _extract_segments(
    doc_id: int, text: bytes, starts: list, ends: list, anchors: list
) -> Iterable[tuple]:
    words = text.split()
    if max(map(len, words), default=0) > _LONG_WORD_BYTES:
        words = [
            b"\t" + sha256(w).hexdigest().encode() if len(w) > _LONG_WORD_BYTES else w
            for w in words
        ]
    starts_by_segment = defaultdict(list)
    for start, end, anchor in sorted(zip(starts, ends, anchors)):
        starts_by_segment[anchor, b" ".join(words[start:end])].append(start)
    return (
        (doc_id, anchor, segment, offsets)
        for (anchor, segment), offsets in starts_by_segment.items()
    )


def _find_shared_phrases(
    segments: DataFrame, window: int, store: StagingStore
) -> DataFrame:
    """Return ``anchor``, ``text`` and ``first_doc_id`` for phrases that cover each shared window once.

    Adjacent windows are merged into a phrase if they occur in exactly the same set of segments, which the
    ``company`` column fingerprints. Wherever one window of a phrase occurs, the whole phrase therefore
    occurs too, and an automaton can match it.
    """
    grouped = segments.groupBy("anchor", "text")
    distinct_segments = grouped.agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    distinct_segments = store(
        distinct_segments.withColumn(
            "stretch", F.shiftleft(F.xxhash64("text"), _OFFSET_BITS)
        )
    )
    windows = map_slices(
        distinct_segments,
        lambda batch: _hash_windows(batch, window),
        "anchor long, first long, last long, place long, digest long",
    )
    offset = F.col("place").bitwiseAND((1 << _OFFSET_BITS) - 1)
    window_stats = windows.groupBy("anchor", "digest").agg(
        F.min("first").alias("first_doc_id"),
        F.max("last").alias("last_doc_id"),
        F.bit_xor(F.col("place") - offset).alias("company"),
        F.min_by("place", "first").alias("place"),
    )
    offset_masks = (
        window_stats.filter(F.col("first_doc_id") < F.col("last_doc_id"))
        .groupBy(
            "anchor",
            (F.col("place") - offset).alias("stretch"),
            "company",
            "first_doc_id",
        )
        .agg(F.bit_or(single_bit(offset)).alias("offsets"))
    )

    def extract_phrases(
        anchor: int, text: str, offsets: int, first_doc_id: int
    ) -> Iterable[tuple]:
        words = text.split(" ")
        while offsets:
            end = offsets.bit_length()
            start = (~offsets & ((1 << end) - 1)).bit_length()
            yield anchor, " ".join(words[start : end + window - 1]), first_doc_id
            offsets &= (1 << start) - 1

    with_text = store(offset_masks).join(distinct_segments, ["anchor", "stretch"])
    with_text = with_text.select("anchor", "text", "offsets", "first_doc_id")
    return flat_map_rows(
        with_text, extract_phrases, "anchor long, text string, first_doc_id long"
    )


def _hash_windows(segments: pa.RecordBatch, window: int) -> list:
    """Return each window's segment fields, position (segment hash plus offset) and a digest of its words."""
    texts = segments["text"].cast(pa.binary()).to_pylist()
    window_counts = np.array([max(0, text.count(b" ") + 2 - window) for text in texts])
    joined = b" ".join([b"", *compress(texts, window_counts), b""])
    space_positions = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    row_idx = np.arange(len(texts)).repeat(window_counts)
    offset = np.arange(len(row_idx)) - (window_counts.cumsum() - window_counts)[row_idx]
    first_word = (
        np.arange(len(row_idx))
        + (window - 1) * (np.cumsum(window_counts > 0) - 1)[row_idx]
    )
    byte_ranges = zip(
        space_positions[first_word].tolist(),
        space_positions[first_word + window].tolist(),
    )
    digests = np.array(
        [xxh3_64_intdigest(joined[start:end]) for start, end in byte_ranges], np.uint64
    )
    fields = ("anchor", "first", "last", "stretch")
    anchor, first_doc_id, last_doc_id, segment_hash = (
        segments[name].to_numpy()[row_idx] for name in fields
    )
    return [
        anchor,
        first_doc_id,
        last_doc_id,
        segment_hash + offset,
        digests.view(np.int64),
    ]


def _locate_phrases(
    phrases: DataFrame, segments: DataFrame, shard_chars: int, store: StagingStore
) -> DataFrame:
    """Run each shard's segments through its automaton.

    A frequent anchor can skew a shard on either side. Its phrases are then salted by ``part`` and its
    segments by ``lane``, and every combination of the two is processed as a separate group.
    """
    total_bytes = F.sum(F.octet_length("text"))
    num_shards = max(1, ceil((phrases.agg(total_bytes).first()[0] or 0) / shard_chars))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(num_shards))
    phrases = phrases.withColumn("shard", shard)
    segments = segments.withColumn("shard", shard)
    phrase_salt_counts = phrases.groupBy("shard").agg(
        F.ceil(total_bytes / (2 * shard_chars)).alias("parts")
    )
    segment_salt_counts = segments.groupBy("shard").agg(
        F.ceil(total_bytes / (4 * shard_chars)).alias("lanes")
    )
    salt_counts = store(phrase_salt_counts.join(segment_salt_counts, "shard"))

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    salted_phrases = join_lookup(
        phrases, salt_counts, keys=["shard"], spread_by="text"
    ).select(
        "text",
        "first_doc_id",
        "shard",
        F.pmod(F.xxhash64("text"), "parts").alias("part"),
        explode_salts("lanes").alias("lane"),
    )
    salted_segments = join_lookup(
        segments, salt_counts, keys=["shard"], spread_by="doc_id"
    ).select(
        "doc_id",
        "text",
        "starts",
        "shard",
        explode_salts("parts").alias("part"),
        F.pmod(F.xxhash64("doc_id", "starts"), "lanes").alias("lane"),
    )
    schema = arrow_schema(_OCCURRENCES_SCHEMA)

    def match_group(phrase_table: pa.Table, segment_table: pa.Table) -> pa.Table:
        return pa.table(
            rows_to_columns(_match_phrases(phrase_table, segment_table), schema),
            schema=schema,
        )

    keys = ["shard", "part", "lane"]
    return (
        salted_phrases.groupBy(*keys)
        .cogroup(salted_segments.groupBy(*keys))
        .applyInArrow(match_group, _OCCURRENCES_SCHEMA)
    )


def _match_phrases(phrases: pa.Table, segments: pa.Table) -> Iterable[tuple]:
    if not phrases.num_rows:
        return
    automaton = ahocorasick.Automaton()
    for phrase, first_doc_id in iter_rows(phrases.select(["text", "first_doc_id"])):
        automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, first_doc_id))
    automaton.make_automaton()
    for doc_id, text, starts in iter_rows(
        segments.select(["doc_id", "text", "starts"])
    ):
        padded_text = f" {text} "
        for last_char_idx, (num_words, first_doc_id) in automaton.iter(padded_text):
            end = padded_text.count(" ", 0, last_char_idx)
            for start in starts:
                yield doc_id, start + end - num_words, start + end, first_doc_id


def _remove_word_ranges(
    doc_id: int, text: bytes, starts: list | None, ends: list | None
) -> Iterable[tuple]:
    words = text.split()
    retained_words = []
    removed_ranges = []
    cursor = 0
    for start, end in sorted(zip(starts or (), ends or ())):
        retained_words += words[cursor:start]
        if removed_ranges and start <= cursor:
            start = removed_ranges.pop()[0]
        cursor = max(cursor, end)
        removed_ranges.append((start, cursor))
    retained_words += words[cursor:]
    yield doc_id, len(words), len(words) - len(
        retained_words
    ), removed_ranges, b" ".join(retained_words)
