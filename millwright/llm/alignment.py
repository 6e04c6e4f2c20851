"""Align two tokenizations of the same text by byte offset.

Tokenizer A is a byte-level BPE and tokenizer B is a SentencePiece model. For each batch of documents, an
as-of join matches every token to the other tokenizer's token that covers its first byte. When two tokens
overlap, one starts inside the other, so joining in both directions finds all alignment links. A group
ends at each token boundary that both tokenizations share.
"""

import json
import os
from array import array
from collections.abc import Iterable, Sequence
from itertools import islice
from operator import invert
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millwright.functions.numbers import null_to_zero
from millwright.llm.batches import to_list_array, map_slices
from millwright.llm.pieces import DEFAULT_MODEL
from millwright.llm.staging import keep, scratch
from millwright.llm.text import select_texts
from millwright.operators.frames import join_lookup

DEFAULT_BYTE_MODEL = "byte_bpe_50k.json"

_SPACE_MARKER = "▁"
_MAX_WHITESPACE_CODE_POINT = 0x3000
_CACHED_CHARACTERS = 1 << 22
_ID_BITS = 32
# Prefix for an id: within one side of a group, at the start of side B, of a later group, and of a text.
_SEPARATORS = (",", "|", ";", "")

_ALIGNMENT_SCHEMA = (
    "doc_id long, a_ids array<int>, b_ids array<int>, link_a array<int>, link_b array<int>, n_groups long, "
    "groups string, pairs array<long>, pair_links array<int>"
)


class TokenizerPair:
    """Two tokenizers and the bytes of their tokens. Raises ValueError for models that cannot be aligned."""

    def __init__(self, byte_model: str, piece_model: bytes):
        self._a = Tokenizer.from_str(byte_model)
        self._b = SentencePieceProcessor(model_proto=piece_model)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        vocab = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        pieces = self._b.id_to_piece(list(range(self._b.get_piece_size())))
        config = json.loads(byte_model)
        pre_tokenizer = {"type": None, "use_regex": True} | (
            config["pre_tokenizer"] or {}
        )
        if (
            config["normalizer"]
            or pre_tokenizer["type"] != "ByteLevel"
            or not pre_tokenizer["use_regex"]
        ):
            raise ValueError(
                "Side A must be a byte-level BPE that splits at words and does not normalise."
            )
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
            raise ValueError("The pieces of side B must not reach across words.")

        piece_bytes = (
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(piece_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        )
        self._surfaces = [
            pa.array(side, pa.large_binary())
            for side in (_decode_byte_level_vocab(vocab), piece_bytes)
        ]
        self.lengths = [pc.binary_length(side).to_numpy() for side in self._surfaces]
        # Precompute every separator/id combination so that formatting groups is one vectorised lookup.
        ids = range(max(map(len, self._surfaces)))
        self.written = pa.array(
            [f"{sep}{n}" for n in ids for sep in _SEPARATORS], pa.large_string()
        )
        self._ends_blank = _build_whitespace_suffix_table()
        # Seed the cache for a trailing space: B would receive an empty string and add no space marker.
        packed_space = _pack_token_ids(
            self._a.encode(" ", add_special_tokens=False).ids,
            [self._b.piece_to_id(_SPACE_MARKER)],
        )
        self._known = {" ": packed_space}
        self._characters = 0

    def encode(self, texts: Sequence[str]) -> list[pa.ListArray]:
        """Return the A and B ids of each space-prefixed text. Both are empty unless both round-trip exactly."""
        self._make_room()
        expected = pa.array(
            [f" {text}".encode() if text else b"" for text in texts], pa.large_binary()
        )
        segments, segment_counts = self._cut(expected)
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        self._learn(
            [segment for segment in unique_segments if segment not in self._known]
        )
        encodings = pa.array(
            list(map(self._known.__getitem__, unique_segments)), pa.large_binary()
        )
        packed = _concat_parts(
            encodings.take(segments.indices), segment_counts
        ).to_pylist()
        combined_ids = np.frombuffer(b"".join(packed), np.int32)
        doc_idx = np.arange(len(texts)).repeat(
            [len(doc_bytes) // combined_ids.itemsize for doc_bytes in packed]
        )
        sides = [
            (ids[ids >= 0], np.bincount(doc_idx[ids >= 0], minlength=len(texts)))
            for ids in (combined_ids, ~combined_ids)
        ]
        decoded = (
            _concat_parts(vocab.take(ids), sizes)
            for vocab, (ids, sizes) in zip(self._surfaces, sides)
        )
        is_lossless = np.all([pc.equal(side, expected) for side in decoded], axis=0)
        return [
            to_list_array(ids[is_lossless.repeat(sizes)], sizes * is_lossless)
            for ids, sizes in sides
        ]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into space-prefixed segments, and return the segments and their count per text.

        Neither tokenizer merges across a space that follows a word, so segments can be encoded independently.
        """
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        text_bytes = np.frombuffer(data, np.uint8, bounds[-1])
        spaces = np.flatnonzero(text_bytes == ord(" "))
        is_split = np.zeros(len(text_bytes) + 1, bool)
        is_split[spaces] = ~self._ends_blank[
            text_bytes[spaces - 2], text_bytes[spaces - 1]
        ]
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        segments = pa.Array.from_buffers(
            pa.large_string(), len(splits) - 1, [None, pa.py_buffer(splits), data]
        )
        return segments.dictionary_encode(), np.diff(splits.searchsorted(bounds))

    def _learn(self, segments: list[str]) -> None:
        a_ids = (
            encoding.ids
            for encoding in self._a.encode_batch_fast(
                segments, add_special_tokens=False
            )
        )
        b_ids = self._b.encode([segment[1:] for segment in segments], num_threads=1)
        self._known.update(zip(segments, map(_pack_token_ids, a_ids, b_ids)))
        self._characters += sum(map(len, segments))

    def _make_room(self) -> None:
        """Evict the newest entries until the cache fits. Frequent segments tend to be cached early and remain."""
        while self._characters > _CACHED_CHARACTERS:
            self._known = dict(islice(self._known.items(), (len(self._known) + 1) // 2))
            self._characters = sum(map(len, self._known))


def align_tokens(
    docs: DataFrame, byte_model: str | None = None, piece_model: str | None = None
) -> DataFrame:
    """Align both tokenizations of each row's full text, prefixed with a space. Returns ``doc_id`` and:

    - ``a_ids`` and ``b_ids``: token ids. Special tokens are not added, and are encoded as plain text if present.
    - ``link_a`` and ``link_b``: the zero-based positions of each pair of overlapping tokens, in order.
    - ``n_groups`` and ``groups``: the minimal aligned token spans, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``pairs`` and ``pair_links``: the distinct linked ids as ``a_id * 2**32 + b_id``, and their link counts.

    A text has no tokens if it is null, is empty or fails to round-trip through either tokenizer. All rows are
    aligned, including duplicates and null ids. Other columns are ignored, and empty input returns no rows.
    Model paths default to ``DEFAULT_BYTE_MODEL`` and ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.
    """

    def read_model(path: str | None, default: str) -> bytes:
        return Path(path or Path(os.environ["TOKENIZER_DIR"], default)).read_bytes()

    models = read_model(byte_model, DEFAULT_BYTE_MODEL).decode(), read_model(
        piece_model, DEFAULT_MODEL
    )
    broadcast_models = docs.sparkSession.sparkContext.broadcast({"models": models})

    def align(batch: pa.RecordBatch) -> list:
        # Workers retain broadcast values between tasks, so the tokenizers and their cache are reused.
        worker_state = broadcast_models.value
        if "tokenizers" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["tokenizers"] = TokenizerPair(*worker_state["models"])
        return [
            batch["doc_id"],
            *_align_batch(batch["text"].to_pylist(), worker_state["tokenizers"]),
        ]

    return map_slices(select_texts(docs), align, _ALIGNMENT_SCHEMA)


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Count ``links`` per (``a_id``, ``b_id``) and flag each B id's most frequent pairs with ``is_best``.

    The vocabulary sizes bound the output size, and vocabulary A bounds each ``b_id`` window partition.
    """
    totals = (
        _explode_pairs(aligned).groupBy("pair").agg(F.sum("pair_links").alias("links"))
    )
    a_id = F.shiftright("pair", _ID_BITS)
    b_id = F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
    unpacked = totals.select(
        a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), "links"
    )
    return unpacked.withColumn(
        "is_best", F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def with_link_support(
    aligned: DataFrame, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with corpus-wide frequency statistics for each row's links.

    ``n_best`` counts the links whose pair is flagged ``is_best``, and ``count_sum`` sums each link's pair count.
    Uses a broadcast join for up to ``max_broadcast_pairs`` pairs, and a salted join above that.
    """
    passthrough = F.struct("*").dropFields("pairs", "pair_links").alias("own")
    pair = (F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")).alias(
        "pair"
    )
    weights = {"n_best": F.col("is_best").cast("long"), "count_sum": F.col("links")}
    sums = (
        F.sum(weight * F.col("pair_links")).alias(name)
        for name, weight in weights.items()
    )
    with scratch(aligned.sparkSession) as store:
        indexed = store(
            aligned.select(
                F.monotonically_increasing_id().alias("row"),
                passthrough,
                "pairs",
                "pair_links",
            )
        )
        pair_counts = store(count_token_pairs(indexed).select(pair, "links", "is_best"))
        if pair_counts.count() <= max_broadcast_pairs:
            with_counts = _explode_pairs(indexed, "row").join(
                F.broadcast(pair_counts), "pair"
            )
        else:
            with_counts = join_lookup(
                _explode_pairs(indexed, "row"),
                pair_counts,
                keys=["pair"],
                spread_by="row",
            )
        with_support = indexed.join(
            with_counts.groupBy("row").agg(*sums), "row", "left"
        )
        return keep(
            with_support.select(
                "own.*", *(null_to_zero(name).alias(name) for name in weights)
            )
        )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        *prefix, last_byte = char.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


def _pack_token_ids(a_ids: list[int], b_ids: list[int]) -> bytes:
    """Pack both id lists into one value so that a segment needs one lookup. B ids are bitwise inverted."""
    return array("i", [*a_ids, *map(invert, b_ids)]).tobytes()


def _explode_pairs(aligned: DataFrame, *extra_cols: str) -> DataFrame:
    exploded = aligned.select(
        *extra_cols, "pair_links", F.posexplode("pairs").alias("at", "pair")
    )
    return exploded.select(
        *extra_cols, "pair", F.col("pair_links")[F.col("at")].alias("pair_links")
    )


def _align_batch(texts: Sequence[str], tokenizers: TokenizerPair) -> list:
    """Compute the output columns of ``align_tokens``, except ``doc_id``, for a batch of texts."""
    encoded = tokenizers.encode(texts)
    a, b = map(_build_token_offsets, encoded, tokenizers.lengths)
    link_a, link_b = _find_overlapping_tokens(a, b)
    doc_idx = a["doc"].to_numpy()[link_a]
    is_group_end = a["end"].to_numpy()[link_a] == b["end"].to_numpy()[link_b]

    def count_per_doc(doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, minlength=len(texts))

    link_positions = (
        link - ids.offsets.to_numpy()[doc_idx]
        for link, ids in zip((link_a, link_b), encoded)
    )
    codes, pairs = pd.factorize(
        a["id"].to_numpy(np.int64)[link_a] << _ID_BITS | b["id"].to_numpy()[link_b]
    )
    doc_pair_keys, pair_links = np.unique(
        doc_idx << _ID_BITS | codes, return_counts=True
    )
    pair_docs, pair_codes = np.divmod(doc_pair_keys, 1 << _ID_BITS)
    return [
        *encoded,
        *(
            to_list_array(positions.astype(np.int32), count_per_doc(doc_idx))
            for positions in link_positions
        ),
        count_per_doc(doc_idx[is_group_end]),
        _format_groups(
            encoded,
            link_a[is_group_end] + 1,
            link_b[is_group_end] + 1,
            tokenizers.written,
        ),
        *(
            to_list_array(values, count_per_doc(pair_docs))
            for values in (pairs[pair_codes], pair_links.astype(np.int32))
        ),
    ]


def _build_token_offsets(ids: pa.ListArray, lengths: np.ndarray) -> pd.DataFrame:
    """Compute token byte offsets, cumulative across the batch because the as-of join needs sorted keys."""
    token_ids = ids.values.to_numpy()
    doc_idx = ids.value_parent_indices().to_numpy()
    end = lengths[token_ids].cumsum()
    return pd.DataFrame(
        {"doc": doc_idx, "id": token_ids, "start": np.append(0, end)[:-1], "end": end},
        copy=False,
    )


def _find_overlapping_tokens(
    a: pd.DataFrame, b: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each pair of overlapping tokens, in order."""

    def find_covering_tokens(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        left_starts = left[["doc", "start"]]
        right_starts = right[["doc", "start"]].reset_index()
        return pd.merge_asof(left_starts, right_starts, on="start", by="doc")[
            "index"
        ].to_numpy(np.int64)

    a_to_b = find_covering_tokens(a, b)
    b_to_a = find_covering_tokens(b, a)
    # Tokens with the same start offset match in both directions, so drop the duplicate links.
    interior_b = np.flatnonzero(a["start"].to_numpy()[b_to_a] != b["start"].to_numpy())
    link_a = np.append(a.index, b_to_a[interior_b])
    link_b = np.append(a_to_b, interior_b)
    # The alignment is monotonic, so each side can be sorted independently.
    return np.sort(link_a, kind="stable"), np.sort(link_b, kind="stable")


def _format_groups(
    encoded: list, a_ends: np.ndarray, b_ends: np.ndarray, formatted_ids: pa.Array
) -> pa.Array:
    """Format each text's groups as a string, given each group's exclusive end token index in A and B."""
    a_starts = np.append(0, a_ends)[:-1]
    b_starts = np.append(0, b_ends)[:-1]
    run_lengths = np.column_stack([a_ends - a_starts, b_ends - b_starts]).ravel()
    is_b = np.tile([False, True], len(a_ends)).repeat(run_lengths)
    ids, sep_indices = np.zeros((2, len(is_b)), np.int32)
    ids[~is_b], ids[is_b] = (side.values.to_numpy() for side in encoded)
    bounds = sum(side.offsets.to_numpy() for side in encoded)
    for sep, positions in (
        ("|", a_ends + b_starts),
        (";", a_starts + b_starts),
        ("", np.unique(bounds)[:-1]),
    ):
        sep_indices[positions] = _SEPARATORS.index(sep)
    return _concat_parts(
        formatted_ids.take(len(_SEPARATORS) * ids + sep_indices), np.diff(bounds)
    ).cast(pa.string())


def _concat_parts(parts: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive parts in groups of ``sizes``. The data is contiguous, so only offsets change."""
    _, offsets, data = parts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[np.append(0, sizes.cumsum())]
    return pa.Array.from_buffers(
        parts.type, len(sizes), [None, pa.py_buffer(bounds), data]
    )


def _decode_byte_level_vocab(vocab: Iterable[str]) -> Iterable[bytes]:
    """Decode tokens to bytes. Printable bytes are stored as themselves, the rest as code points from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unicode_to_byte = dict(
        enumerate((byte for byte in range(0x100) if byte not in printable), 0x100)
    )
    return (
        token.translate(unicode_to_byte).encode("latin-1", "ignore") for token in vocab
    )
