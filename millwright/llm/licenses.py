"""Detect license notices with an exact set-similarity join between text blocks and templates.

A token is a word bigram. Tokens are ordered by corpus frequency, rarest first. A block that contains
enough of a template must share a token with it in the prefixes of both sorted sets, so only prefixes
are joined, and length and positional filters prune most pairs before verification (Xiao et al., 2008).
The corpus is processed with DataFrame operations only.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise, product
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.license_templates import PHRASES, TEMPLATES
from millwright.llm.staging import keep
from millwright.llm.text import (
    constant_table,
    let,
    select_texts,
    with_struct_fields,
    extract_words,
)

# Matches letters, digits and all non-ASCII characters, assuming A to Z are already lowercased.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NAME = re.compile(r"\{\{(.*?)\}\}", re.DOTALL)
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each row for licenses and return ``doc_id``, ``n_words``, ``mentions``, ``labels`` and ``score``.

    ``mentions`` holds the ``start`` (0-based word offset) and ``label`` of every phrase occurrence.
    ``labels`` is the sorted union of the labels of those mentions and of the ``find_template_matches``
    results that name their license: the block contains everything the template puts in double braces, and
    that name does not extend into another template's longer name. ``score`` is the highest containment
    among those matches, or 0 if there are none.

    A null text has no words, and very long texts are scanned in full. Duplicate rows get the same result,
    rows with a null id get only their mentions, and other columns are ignored. Empty input returns no rows.
    """
    matches = (
        _match_templates(docs, templates, threshold)
        .filter("is_named")
        .groupBy("doc_id")
    )
    matches = matches.agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("score")
    )

    def summarize_words(words: Column) -> Column:
        n_words = F.size(words).cast("long")
        return F.struct(
            n_words.alias("n_words"), _find_mentions(words, phrases).alias("mentions")
        )

    mentions_df = with_struct_fields(
        select_texts(docs), let(_tokenize_text_column(), summarize_words)
    ).drop("text")
    labels = F.array_union("mentions.label", F.coalesce("matched", F.array()))
    return mentions_df.join(matches, "doc_id", "left").select(
        *mentions_df.columns,
        F.sort_array(labels).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score")
    )


def find_template_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find every text block that contains at least a ``threshold`` fraction of a template's tokens.

    ``templates`` are (label, text) pairs whose texts have at least two words. If the longest has n words,
    blocks are 2n words long with a stride of n, so each notice fits in one block regardless of line breaks.
    Returns ``doc_id``, ``block_start`` (word offset), ``template`` (its index), ``label``, ``containment``.
    """
    return _match_templates(docs, templates, threshold).drop("is_named")


def _match_templates(
    docs: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    template_words = [_tokenize_string(text) for _, text in templates]
    if (
        not template_words
        or min(map(len, template_words)) < 2
        or not 0 < threshold <= 1
    ):
        raise ValueError(
            "Templates of two words or more and a threshold above 0, up to 1, are needed."
        )
    vocabulary = sorted(
        {bigram for words in template_words for bigram in pairwise(words)}
    )
    blocks_df = keep(_blocks(docs, vocabulary, stride=max(map(len, template_words))))

    # Collects at most one row per template token.
    token_counts = dict(
        blocks_df.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rarest_first = sorted(
        range(len(vocabulary)), key=lambda token: token_counts.get(token, 0)
    )
    bigram_ranks = {vocabulary[token]: rank for rank, token in enumerate(rarest_first)}
    names = [
        [_tokenize_string(name) for name in _NAME.findall(text)]
        for _, text in templates
    ]
    prefixes = [
        {"template": i, "label": templates[i][0]}
        | _get_name_tokens(names[i], names, bigram_ranks)
        | entry
        for i, words in enumerate(template_words)
        for entry in _get_prefix_tokens(
            sorted({bigram_ranks[bigram] for bigram in pairwise(words)}), threshold
        )
    ]
    index_df = constant_table(
        docs.sparkSession,
        prefixes,
        "template: int, label: string, rank: int, needed: int, template_left: int, wanted: array<int>, "
        "name: array<int>, sequels: array<int>",
    )

    ranks = F.from_json(
        F.lit(str([bigram_ranks[bigram] for bigram in vocabulary])), "array<int>"
    )
    block_ranks = F.sort_array(F.transform("tokens", lambda token: ranks[token]))
    min_overlap = min(entry["needed"] for entry in prefixes)
    probes_df = (
        blocks_df.filter(F.size("tokens") >= min_overlap)
        .withColumn("held", block_ranks)
        .select(
            "*",
            F.posexplode(F.slice("held", 1, F.size("held") - min_overlap + 1)).alias(
                "at", "rank"
            ),
        )
    )
    length_filter = F.size("held") >= F.col("needed")
    positional_filter = F.least(F.size("held") - F.col("at"), "template_left") >= F.col(
        "needed"
    )
    candidates_df = probes_df.join(F.broadcast(index_df), "rank").filter(
        length_filter & positional_filter
    )

    # Keep each pair only at its first common token, which the positional filter also assumes.
    overlap = F.array_intersect("held", "wanted")
    matches_df = candidates_df.filter(
        (F.array_min(overlap) == F.col("rank")) & (F.size(overlap) >= F.col("needed"))
    )
    containment = (F.size(overlap) / F.size("wanted")).alias("containment")
    is_named = (F.size(F.array_except("name", "held")) == 0) & ~F.arrays_overlap(
        "sequels", "held"
    )
    block_key = ("doc_id", "block_start")
    return matches_df.select(
        *block_key, "template", "label", containment, is_named.alias("is_named")
    )


def _get_name_tokens(
    names: list[list[str]],
    all_names: list[list[list[str]]],
    bigram_ranks: Mapping[tuple, int],
) -> dict:
    """Return the tokens of a template's license names, and those that extend them into longer names."""
    continuations = {
        (name[-1], other[len(name)])
        for name, other in product(names, chain(*all_names))
        if len(other) > len(name) > 0 and other[: len(name)] == name
    }
    tokens = {"name": chain(*map(pairwise, names)), "sequels": continuations}
    return {
        kind: sorted(bigram_ranks[bigram] for bigram in bigrams)
        for kind, bigrams in tokens.items()
    }


def _tokenize_text_column() -> Column:
    return extract_words(F.translate("text", ascii_uppercase, ascii_lowercase), _WORD)


def _tokenize_string(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_LOWER))


def _get_prefix_tokens(ranks: list[int], threshold: float) -> list[dict]:
    """Return index entries for a template's rarest tokens. A matching block must contain at least one."""
    min_overlap = max(1, ceil(threshold * len(ranks) - 1e-9))
    return [
        {
            "rank": rank,
            "needed": min_overlap,
            "template_left": len(ranks) - pos,
            "wanted": ranks,
        }
        for pos, rank in enumerate(ranks[: len(ranks) - min_overlap + 1])
    ]


def _blocks(
    docs: DataFrame, vocabulary: Sequence[tuple[str, str]], stride: int
) -> DataFrame:
    """Return each block's tokens that are in the template vocabulary. Other tokens cannot affect containment."""
    vocabulary_df = constant_table(
        docs.sparkSession,
        [
            {"word": word, "next": next_word, "token": n}
            for n, (word, next_word) in enumerate(vocabulary)
        ],
        "word: string, next: string, token: int",
    )

    def to_bigrams(words: Column) -> Column:
        return F.arrays_zip(
            words.alias("word"), F.slice(words, 2, F.size(words)).alias("next")
        )

    bigrams_df = select_texts(docs).select(
        "doc_id", let(_tokenize_text_column(), to_bigrams).alias("pairs")
    )
    bigrams_df = bigrams_df.select(
        "doc_id", F.posexplode_outer("pairs").alias("at", "pair")
    )
    block_start = F.col("at") - F.col("at") % stride
    return (
        bigrams_df.select("doc_id", "at", "pair.*")
        .join(F.broadcast(vocabulary_df), ["word", "next"])
        .withColumn(
            "block_start", F.explode(F.array(block_start - stride, block_start))
        )
        .filter(F.col("doc_id").isNotNull() & (F.col("block_start") >= 0))
        .groupBy("doc_id", "block_start")
        .agg(F.collect_set("token").alias("tokens"))
    )


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        positions = F.sequence(F.lit(0), F.size(words) - 1)
        starts = F.filter(
            positions, lambda pos: F.slice(words, pos + 1, len(phrase)) == F.lit(phrase)
        )
        mentions = F.transform(
            starts,
            lambda pos: F.struct(
                pos.cast("long").alias("start"), F.lit(label).alias("label")
            ),
        )
        return F.when(F.array_contains(words, phrase[0]), mentions)

    empty_mentions = F.array().cast("array<struct<start: long, label: string>>")
    phrase_mentions = (
        find_phrase(_tokenize_string(phrase), label)
        for phrase, label in phrases.items()
    )
    return F.sort_array(
        F.flatten(F.array_compact(F.array(empty_mentions, *phrase_mentions)))
    )
