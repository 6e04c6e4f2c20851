"""Test the backtracking tokenizer against the sentencepiece library."""

import os
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from millwright.llm import pieces, queries
from tests.llm.corpus import assert_rows_equal, frame, read_documents

MODEL = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)
TOKENIZER = pieces.PieceTokenizer(MODEL)
PIECES = [
    REFERENCE_TOKENIZER.id_to_piece(i)
    for i in range(REFERENCE_TOKENIZER.get_piece_size())
]


@settings(max_examples=1500, deadline=None)
@given(
    st.text()
    | st.text(" ▁\n-=*.aeinrt", max_size=80)
    | st.lists(st.sampled_from(PIECES)).map("".join)
)
def test_encode_matches_sentencepiece(text):
    assert TOKENIZER.encode(text).tolist() == REFERENCE_TOKENIZER.encode(text)


@pytest.mark.parametrize("character", " -=*.a")
def test_repeated_characters_merge_leftmost_first(character):
    for length in range(100):
        for text in (
            character * length,
            character * length + "the",
            "x" + character * length + "\n",
        ):
            assert TOKENIZER.encode(text).tolist() == REFERENCE_TOKENIZER.encode(text)


def test_encode_matches_sentencepiece_on_full_vocabulary():
    for text in ("\n".join(PIECES), "".join(PIECES)):
        assert TOKENIZER.encode(text).tolist() == REFERENCE_TOKENIZER.encode(text)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.sampled_from([0, 1, 2, 229, 153, 132, 28705]),
        max_size=10,
    )
)
def test_decode_matches_sentencepiece(ids):
    assert TOKENIZER.decode(ids) == REFERENCE_TOKENIZER.decode(ids)


def test_rejects_model_without_dummy_prefix():
    # Appending these bytes to the serialized model disables its dummy prefix (the leading space).
    with pytest.raises(ValueError, match="must be BPE"):
        pieces.PieceTokenizer(MODEL + b"\x1a\x02\x18\x00")


def test_edge_case_rows_round_trip(spark, rows):
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "")) for doc_id, text, _ in rows
    ]
    encoded = pieces.encode(frame(spark, rows))
    assert_rows_equal(encoded, expected)
    assert_rows_equal(
        pieces.decode(encoded),
        [(doc_id, REFERENCE_TOKENIZER.decode(ids)) for doc_id, ids in expected],
    )


def test_decode_ignores_null_ids(spark):
    encoded = spark.createDataFrame(
        [(1, None), (2, [None, 264])], "doc_id long, ids array<int>"
    )
    assert_rows_equal(pieces.decode(encoded), [(1, ""), (2, "a")])


def test_sample_digests_match_reference(spark, sample_dir):
    def build_expected(doc_id, text, _):
        ids = REFERENCE_TOKENIZER.encode(text)
        texts = (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        return doc_id, len(ids), *(sha256(part.encode()).hexdigest() for part in texts)

    assert_rows_equal(
        queries.token_digests(spark, sample_dir),
        [build_expected(*row) for row in read_documents(sample_dir)],
    )
