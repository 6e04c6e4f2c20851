"""Test automaton-based passage removal against a brute-force index of all word windows."""

import random
from hashlib import sha256

import pytest

from millwright.llm import passages, queries
from tests.llm.corpus import (
    altered,
    assert_rows_equal,
    frame,
    random_sentence,
    read_documents,
)


def reference_passage_removal(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)

    def remove_repeats(doc_id: int | None, words: list[bytes]) -> tuple:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        repeat_starts = (
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        )
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        clean_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        return doc_id, len(words), len(removed_positions), clean_text.decode()

    return [remove_repeats(*row) for row in tokenized]


def test_sample_matches_reference(spark, sample_dir):
    cleaned = reference_passage_removal(read_documents(sample_dir), 50)
    expected = [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in cleaned
    ]
    assert_rows_equal(queries.deduplicated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("window", "shard_chars"), [(1, 10), (9, 150), (50, 2000), (120, 1 << 19)]
)
def test_overlapping_periodic_and_frequent_passages_match_reference(
    spark, window, shard_chars
):
    rng = random.Random(window)
    shared = (
        random_sentence(rng, 150) + " " + "y" * 100 + " " + random_sentence(rng, 30)
    )
    texts = [" ".join(rng.choices(["a", "aa"], k=60)) for _ in range(40)]
    texts += ["tick tock " * rng.randrange(90) + "tock" for _ in range(10)]
    texts += [
        f"{random_sentence(rng, n % 40)}\n{altered(rng, shared, n % 3)} {shared[:n]}"
        for n in range(60)
    ]
    texts += [shared.replace("y" * 100, "y" * 101), shared.upper()]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    cleaned = passages.remove_repeated_passages(frame(spark, rows), window, shard_chars)
    assert_rows_equal(cleaned.drop("removed"), reference_passage_removal(rows, window))


def test_windows_are_matched_against_original_text(spark):
    rows = [(1, "a b c"), (2, "a b c d e x y z x y z"), (3, "q c d e r a b c")]
    cleaned = passages.remove_repeated_passages(frame(spark, rows), window=3)
    expected = [
        (1, [], [], "a b c"),
        (2, [0], [3], "d e x y z x y z"),
        (3, [1, 5], [4, 8], "q r"),
    ]
    assert_rows_equal(
        cleaned.select("doc_id", "removed.start", "removed.end", "text"), expected
    )


def test_edge_case_rows_match_reference(spark, rows):
    rows = rows + [(100 + n, text) for n, (_, text, _) in enumerate(rows)]
    cleaned = passages.remove_repeated_passages(frame(spark, rows))
    assert_rows_equal(cleaned.drop("removed"), reference_passage_removal(rows, 50))
