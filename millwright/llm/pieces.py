"""SentencePiece encoding and decoding for BPE models, using a backtracking encoder.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is: running BPE on the
pair's characters alone must reproduce the same two pieces. The encoder therefore takes the longest match
at the current position, checks it against the previous piece, and on failure tries shorter matches or
backtracks. Each prefix has a unique encoding, so a failed position is never retried.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millwright.llm.batches import flat_map_rows
from millwright.llm.text import select_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_CACHED_CHARACTERS = 1 << 22
_PAIR_CACHE_SIZE = 1 << 18

# Sentinel for control ids during decoding. It never occurs in valid UTF-8, so it also ends a byte sequence.
_NO_TEXT_MARKER = b"\xff"
_INVALID_BYTE_REPLACEMENTS = {0xDC00 + byte: "�" for byte in range(0x80, 0xFF)} | {
    0xDCFF: None
}

# Detects models that normalise characters, strip whitespace or omit the leading space (dummy prefix).
_VALIDATION_TEXT = (
    "  ﬁ①  the unbelievably interconnected tokenization of 2048 items\t\n "
)


class PieceTokenizer:
    """Tokenizer for BPE models with byte fallback and no input normalisation.

    The sentencepiece library only loads and validates the model. Other model types raise ValueError.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        vocab_ids = range(processor.get_piece_size())
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        self._ids = {
            processor.id_to_piece(i): i
            for i in vocab_ids
            if not any(check(i) for check in special_checks)
        }
        self._scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._control_ids = {i for i in vocab_ids if processor.is_control(i)}
        self._spaced_ids = {
            i for piece, i in self._ids.items() if piece[0] == _SPACE_MARKER
        }
        self._surfaces = pa.array(
            [_piece_to_bytes(processor, i) for i in vocab_ids], pa.large_binary()
        )

        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._runs = _build_run_pattern(self._ids)
        self._encoded = _RunCache(self._encode_run)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        if any(map(processor.is_unused, vocab_ids)) or self.encode(
            _VALIDATION_TEXT
        ).tolist() != processor.encode(_VALIDATION_TEXT):
            raise ValueError(
                "The model must be BPE with byte fallback and without normalisation."
            )

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids, without BOS or EOS. Empty text returns an empty array."""
        runs = (
            self._runs.findall(_SPACE_MARKER + text.replace(" ", _SPACE_MARKER))
            if text
            else ()
        )
        return np.frombuffer(b"".join(map(self._encoded.__getitem__, runs)), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, skipping control ids and replacing each invalid UTF-8 byte with U+FFFD."""
        surfaces = self._surfaces.take(pa.array(ids, pa.int32()))
        data = surfaces.buffers()[2].to_pybytes()[: surfaces.total_values_length]
        if (
            next((i for i in ids if i not in self._control_ids), None)
            in self._spaced_ids
        ):
            data = data.replace(b" ", b"", 1)
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )

    def _encode_run(self, run: str) -> bytes:
        ids = array("i")
        for piece in self._backtrack(run):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def _backtrack(self, run: str) -> list[str]:
        longest_matches = list(run)
        for last_index, piece in self._automaton.iter(run):
            longest_matches[last_index + 1 - len(piece)] = piece

        failed_bitset = bytearray(len(run) // 8 + 1)
        stack, start, piece = [""], 0, longest_matches[0]
        while True:
            end = start + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                if end == len(run):
                    return stack[1:]
                start, piece = end, longest_matches[end]
                continue
            while len(piece) == 1:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                piece = stack.pop()
                start -= len(piece)
            piece = piece[:-1]
            while len(piece) > 1 and piece not in self._ids:
                piece = piece[:-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` (highest score first, then leftmost) reproduces the pair."""
        get_score = self._scores.get
        parts = list(left + right)
        merge_scores = [get_score(a + b, -inf) for a, b in zip(parts, parts[1:])]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            i = merge_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(parts[i - 1] + parts[i], -inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(parts[i] + parts[i + 1], -inf)
        return parts == ([left, right] if left else [right])


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, matching the sentencepiece library.

    Null or empty text has no tokens. Every row is encoded, including duplicates and rows with a null id.
    Other columns are ignored, and empty input returns no rows. The model defaults to ``DEFAULT_MODEL``
    in ``$TOKENIZER_DIR``.
    """
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, model_path)
    return flat_map_rows(
        select_texts(docs),
        lambda doc_id, text: [(doc_id, get_tokenizer().encode(text))],
        "doc_id long, ids array<int>",
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``.

    Null arrays decode to empty text and null elements are skipped. An out-of-vocabulary id fails the job.
    """
    get_tokenizer = _broadcast_tokenizer(encoded.sparkSession, model_path)
    token_ids = encoded.select(
        F.col("doc_id").cast("long"), F.array_compact("ids").alias("ids")
    )
    return flat_map_rows(
        token_ids,
        lambda doc_id, ids: [(doc_id, get_tokenizer().decode(ids or []))],
        "doc_id long, text string",
    )


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Like ``encode``, but also decode the ids into a ``decoded`` column in the same pass."""
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, model_path)

    def encode_and_decode(doc_id: int, text: str) -> Iterable[tuple]:
        ids = get_tokenizer().encode(text)
        yield doc_id, ids, get_tokenizer().decode(ids)

    return flat_map_rows(
        select_texts(docs),
        encode_and_decode,
        "doc_id long, ids array<int>, decoded string",
    )


class _RunCache(dict):
    """Cache of encoded runs, cleared when their total character count exceeds the limit."""

    def __init__(self, encode_run: Callable[[str], bytes]):
        self._encode_run, self._characters = encode_run, 0

    def __missing__(self, run: str) -> bytes:
        if self._characters > _CACHED_CHARACTERS:
            self.clear()
            self._characters = 0
        self._characters += len(run)
        return self.setdefault(run, self._encode_run(run))


def _broadcast_tokenizer(
    spark: SparkSession, model_path: str | None
) -> Callable[[], PieceTokenizer]:
    """Broadcast the model. The returned getter caches the tokenizer on the broadcast for reuse across tasks."""
    with open(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        model_broadcast = spark.sparkContext.broadcast({"model": file.read()})

    def get_tokenizer() -> PieceTokenizer:
        worker_cache = model_broadcast.value
        if "tokenizer" not in worker_cache:
            worker_cache["tokenizer"] = PieceTokenizer(worker_cache["model"])
        return worker_cache["tokenizer"]

    return get_tokenizer


def _build_run_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that splits text only at boundaries no piece can span, so runs encode independently.

    Characters that share a piece, directly or transitively, form an alphabet. A run consists of optional
    leading spaces followed by characters from a single alphabet.
    """
    alphabets: list[set[str]] = []
    for piece in pieces:
        body = piece.lstrip(_SPACE_MARKER)
        if _SPACE_MARKER in body:
            return re.compile(".+", re.DOTALL)
        if len(body) > 1 and not any(
            alphabet.issuperset(body) for alphabet in alphabets
        ):
            merged = set(body).union(
                *(existing for existing in alphabets if not existing.isdisjoint(body))
            )
            alphabets = [
                existing for existing in alphabets if existing.isdisjoint(body)
            ] + [merged]
    alphabets.sort(key=len, reverse=True)
    alternatives = "".join(
        f"[{re.escape(''.join(sorted(alphabet)))}]+|" for alphabet in alphabets
    )
    return re.compile(f"{_SPACE_MARKER}*(?:{alternatives}.)", re.DOTALL)


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_control(piece_id):
        return _NO_TEXT_MARKER
    if processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece[3:5]).replace(_NO_TEXT_MARKER, "�".encode())
    return piece.replace(_SPACE_MARKER, " ").encode()
