"""SimHash near-duplicate detection, using deletion-variant signatures to generate candidate pairs.

When fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs in
at most one bit. Its two values match either exactly or after one bit is replaced by a wildcard. Segments
are therefore twice as wide as standard pigeonhole blocks, so unrelated fingerprints rarely collide.
"""

from collections.abc import Iterable
from itertools import pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millwright.llm.batches import flat_map_rows
from millwright.llm.components import connected_components, relabel
from millwright.llm.staging import StagingStore, keep, scratch
from millwright.llm.text import single_bit, select_texts
from millwright.operators.frames import join_lookup

HASH_SEED = 42

_CELL_KEY = ["segment", "value"]
_TILE_KEY = [*_CELL_KEY, "tile"]
_NO_WILDCARD = -1


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each row's full text, as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 hash
    of more than half the shingles, counting duplicates. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null or blank text has fingerprint zero.
    """
    encoded = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    return flat_map_rows(
        encoded,
        lambda doc_id, text: [(doc_id, _compute_simhash(text, shingle_words))],
        "doc_id long, fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_bits`` are connected, and each component is labelled with
    its smallest id. Blank texts get no special treatment. Duplicate rows are preserved, rows with a null
    id are dropped, and other columns are ignored. Empty input returns no rows. ``tile_size`` does not
    affect the result.
    """
    with scratch(docs.sparkSession) as store:
        fingerprints = store(
            compute_fingerprints(
                docs.filter(F.col("doc_id").isNotNull()), shingle_words
            )
        )
        return keep(group_fingerprints(fingerprints, store, max_bits, tile_size))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id and preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_bits)
    duplicates = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.join(
        duplicates, valid_docs["doc_id"] == duplicates["doc_id"], "anti"
    ).dropDuplicates(["doc_id"])


def group_fingerprints(
    fingerprints: DataFrame, store: StagingStore, max_bits: int, tile_size: int
) -> DataFrame:
    """Add ``component_id`` to ``doc_id`` and ``fingerprint`` rows, searching only distinct fingerprints."""
    if not 0 <= max_bits < 64:
        raise ValueError(f"max_bits must be from 0 to 63, not {max_bits}")
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    )
    tiles = store(_build_tiles(distinct, max_bits // 2 + 1, tile_size, store))
    edges = flat_map_rows(
        _join_neighbouring_tiles(tiles),
        lambda *tile_pair: _find_spanning_edges(*tile_pair, max_bits),
        "a long, b long",
    )
    labelled = store(
        relabel(distinct, "component_id", connected_components(edges, store))
    )
    return fingerprints.join(labelled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _build_tiles(
    fingerprints: DataFrame, n_segments: int, tile_size: int, store: StagingStore
) -> DataFrame:
    """Group fingerprints by segment value, salting hot keys into tiles of up to roughly ``tile_size``."""
    segment_bounds = pairwise(64 * n // n_segments for n in range(n_segments + 1))
    cells = (
        F.struct(
            F.lit(segment).alias("segment"),
            F.shiftrightunsigned(
                F.shiftleft("fingerprint", low), 64 - (high - low)
            ).alias("value"),
            F.lit(high - low).alias("width"),
        )
        for segment, (low, high) in enumerate(segment_bounds)
    )
    members = fingerprints.select("*", F.inline(F.array(*cells)))
    hot_keys = store(
        members.groupBy(*_CELL_KEY).count().filter(F.col("count") > tile_size)
    )
    tile = F.pmod(
        F.xxhash64("fingerprint"), F.ceil(F.coalesce("count", F.lit(1)) / tile_size)
    )
    return (
        join_lookup(members, hot_keys, "left", _CELL_KEY, spread_by="fingerprint")
        .groupBy(*_CELL_KEY, "width", tile.alias("tile"))
        .agg(F.collect_list(F.struct("fingerprint", "component_id")).alias("members"))
    )


def _join_neighbouring_tiles(tiles: DataFrame) -> DataFrame:
    """Return the fingerprints and ids of each tile pair whose segment values differ in at most one bit.

    These joins must not be broadcast. Spark would estimate sizes from the stored tiles, which are hundreds
    of times smaller than their signatures in driver memory.
    """
    ones = _build_wildcard_signatures(tiles, hidden_bit=1).withColumnsRenamed(
        {"value": "other_value", "tile": "other_tile"}
    )
    zeros = _build_wildcard_signatures(tiles, hidden_bit=0)
    pairs = zeros.join(
        ones.drop("several").hint("merge"), ["segment", "wildcard", "variant"]
    )
    is_self_pair = (F.col("tile") == F.col("other_tile")) & F.col("several")
    pairs = pairs.filter(
        (F.col("wildcard") >= 0) | (F.col("tile") < F.col("other_tile")) | is_self_pair
    )
    members = tiles.select(*_TILE_KEY, "members")
    other_members = members.toDF("segment", "other_value", "other_tile", "others")
    joined = pairs.join(members.hint("merge"), _TILE_KEY).join(
        other_members.hint("merge"), other_members.columns[:3]
    )
    columns = (
        f"{side}.{field}"
        for side in ("members", "others")
        for field in ("fingerprint", "component_id")
    )
    return joined.select(*columns).toDF("prints", "ids", "other_prints", "other_ids")


def _build_wildcard_signatures(tiles: DataFrame, hidden_bit: int) -> DataFrame:
    """Return each tile's exact segment value, plus one wildcard variant per bit equal to ``hidden_bit``.

    Values that differ in one bit have a 0 and a 1 at the same wildcard position, so they join exactly once.
    """
    wildcard = F.explode(F.sequence(F.lit(_NO_WILDCARD), F.col("width") - 1)).alias(
        "wildcard"
    )
    mask = F.when(F.col("wildcard") >= 0, single_bit(F.col("wildcard"))).otherwise(0)
    masked_bit = F.col("value").bitwiseAND(mask)
    return (
        tiles.select(*_TILE_KEY, (F.size("members") > 1).alias("several"), wildcard)
        .filter(masked_bit == (mask if hidden_bit else 0))
        .withColumn("variant", F.col("value").bitwiseXOR(masked_bit))
    )


def _find_spanning_edges(
    fingerprints: list[int],
    ids: list[int],
    other_fingerprints: list[int],
    other_ids: list[int],
    max_bits: int,
) -> Iterable[tuple[int, int]]:
    """Verify Hamming distances between two tiles and return a spanning forest, at most one edge per node."""
    diff_bits = np.bitwise_xor.outer(
        np.array(fingerprints, np.int64), np.array(other_fingerprints, np.int64)
    )
    src, dst = np.nonzero(np.bitwise_count(diff_bits.view(np.uint64)) <= max_bits)
    nodes, node_index = np.unique(ids + other_ids, return_inverse=True)
    src = node_index[src]
    dst = node_index[len(ids) + dst]
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        min_root = np.minimum(root[src], root[dst])
        np.minimum.at(root, src, min_root)
        np.minimum.at(root, dst, min_root)
        root = root[root]
    is_non_root = nodes != nodes[root]
    return zip(nodes[is_non_root].tolist(), nodes[root[is_non_root]].tolist())
