"""Check token alignment against a byte-level reference built from the libraries' full-text encodings."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millwright.llm import alignment, queries
from tests.llm.corpus import assert_rows_equal, frame, read_documents


def model_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(str(model_file(alignment.DEFAULT_BYTE_MODEL)))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=str(model_file(alignment.DEFAULT_MODEL))
    )


def reference_alignment(text: str | None) -> tuple[list, list, list, str]:
    """Return both tokenizers' IDs, the links and the groups. Tokenizer B treats a literal U+2581 as a space."""
    if not text or "▁" in text:
        return [], [], [], ""
    tokenizer_a, tokenizer_b = libraries()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    byte_lengths = (
        [len(tokenizer_a.id_to_token(n)) for n in a_ids],
        [
            (
                1
                if tokenizer_b.is_byte(n)
                else len(tokenizer_b.id_to_piece(n).replace("▁", " ").encode())
            )
            for n in b_ids
        ],
    )
    byte_to_token = (
        [i for i, length in enumerate(lengths) for _ in range(length)]
        for lengths in byte_lengths
    )
    a_boundaries, b_boundaries = (
        {end: i for i, end in enumerate(accumulate(lengths, initial=0))}
        for lengths in byte_lengths
    )
    encodings = (a_ids, a_boundaries), (b_ids, b_boundaries)
    groups = (
        "|".join(
            ",".join(map(str, ids[boundaries[start] : boundaries[end]]))
            for ids, boundaries in encodings
        )
        for start, end in pairwise(sorted(a_boundaries.keys() & b_boundaries.keys()))
    )
    return a_ids, b_ids, sorted(set(zip(*byte_to_token, strict=True))), ";".join(groups)


def reference_report(rows: list[tuple]) -> list[tuple]:
    alignments = [reference_alignment(row[1]) for row in rows]
    counts = Counter((a[i], b[j]) for a, b, links, _ in alignments for i, j in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def build_report_row(
        doc_id: int, a_ids: list, b_ids: list, links: list, groups: str
    ) -> tuple:
        link_counts = [
            (counts[a_ids[i], b_ids[j]], max_counts[b_ids[j]]) for i, j in links
        ]
        support = sum(count == max_count for count, max_count in link_counts), sum(
            count for count, _ in link_counts
        )
        digest = groups and sha256(groups.encode()).hexdigest()
        return (
            doc_id,
            len(a_ids),
            len(b_ids),
            groups.count("|"),
            len(links),
            *support,
            digest,
        )

    return [
        build_report_row(row[0], *doc_alignment)
        for row, doc_alignment in zip(rows, alignments)
    ]


def edge_case_texts(count: int) -> list[tuple]:
    rng = random.Random(0)
    parts = [
        *"   \n\n\t\r\x00\x1c\x85\xa0\u180e\u3000'.,-é字😀�",
        "'s",
        "'ll",
        "12",
        "the",
        "Zü",
        "ing",
    ]
    parts += [
        "unbelievable",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "<unk>",
        "e\u0301",
        " " * 19,
    ]
    return [
        (n, "".join(rng.choices([*parts * 5, "▁"], k=rng.randint(0, 12))))
        for n in range(count)
    ]


def test_tokens_links_and_groups_match_reference(spark):
    rows = edge_case_texts(3000)
    actual_by_id = {
        row.doc_id: row for row in alignment.align_tokens(frame(spark, rows)).collect()
    }
    for doc_id, text in rows:
        row = actual_by_id[doc_id]
        links = list(zip(row.link_a, row.link_b))
        assert (row.a_ids, row.b_ids, links, row.groups) == reference_alignment(
            text
        ), repr(text)
        pair_counts = Counter(row.a_ids[i] << 32 | row.b_ids[j] for i, j in links)
        assert sorted(zip(row.pairs, row.pair_links)) == sorted(pair_counts.items())


def test_tokens_are_unchanged_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(alignment, "_CACHED_CHARACTERS", 40)
    byte_model = model_file(alignment.DEFAULT_BYTE_MODEL).read_text(encoding="utf-8")
    tokenizers = alignment.TokenizerPair(
        byte_model, model_file(alignment.DEFAULT_MODEL).read_bytes()
    )
    for text in [
        "",
        "x" * 100,
        "ends with a space ",
        " ",
        *(text for _, text in edge_case_texts(300)),
    ]:
        assert [ids[0].as_py() for ids in tokenizers.encode([text])] == list(
            reference_alignment(text)[:2]
        )


def test_link_support_matches_reference_without_broadcast_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = edge_case_texts(200)
    aligned_df = alignment.align_tokens(frame(session, rows))
    support_df = alignment.with_link_support(aligned_df, max_broadcast_pairs=0)
    expected = [(row[0], *row[5:7]) for row in reference_report(rows)]
    assert_rows_equal(support_df.select("doc_id", "n_best", "count_sum"), expected)


def test_tied_pairs_are_both_marked_best(spark):
    rows = [
        ([1 << 32 | 9, 2 << 32 | 9], [2, 3]),
        ([1 << 32 | 9, 3 << 32 | 9, 3 << 32], [1, 2, 1]),
    ]
    counts_df = alignment.count_token_pairs(
        spark.createDataFrame(rows, "pairs array<long>, pair_links array<int>")
    )
    assert_rows_equal(
        counts_df, [(1, 9, 3, True), (2, 9, 3, True), (3, 9, 2, False), (3, 0, 1, True)]
    )


def test_rejects_tokenizer_that_drops_whitespace():
    sentencepiece_model = model_file(alignment.DEFAULT_MODEL).read_bytes()
    with pytest.raises(ValueError, match="byte-level"):
        alignment.TokenizerPair(
            model_file("word_bpe_49k.json").read_text(encoding="utf-8"),
            sentencepiece_model,
        )


def test_handles_edge_case_rows(spark, rows, tmp_path):
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.tokenizer_alignment(spark, str(tmp_path)), reference_report(rows)
    )


def test_matches_reference_on_sample_data(spark, sample_dir):
    assert_rows_equal(
        queries.tokenizer_alignment(spark, sample_dir),
        reference_report(read_documents(sample_dir)),
    )
