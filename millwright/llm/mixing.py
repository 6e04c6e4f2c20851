"""Mix sources to target weights by hash-based sampling, using only DataFrame operations.

Each source is repeated in full as often as its target allows. To fill the remainder, documents whose hash
is below a threshold are included once more. The threshold comes from a histogram of word counts by hash
bucket. Only the boundary bucket is refined, so documents are never sorted. All budgets use the same hash,
so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.staging import keep, scratch
from millwright.llm.text import WORD, text_or_empty
from millwright.operators.frames import join_lookup, union_all

_HASH_BITS, _BUCKET_BITS = 60, 12
_QUOTA_KEY = ["source_key", "budget"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for allocating a budget across sources.

    ``weights`` maps source names to weights, and unlisted sources get zero. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_repeats: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig, budgets: Sequence[float] = (1.0,)
) -> DataFrame:
    """Compute each row's copy count in each nested mix. A budget is a fraction of the corpus word count.

    Returns ``doc_id``, ``source``, ``budget``, ``size`` in words, the source's ``source_size`` and
    ``target``, ``copies``, and ``taken`` (size times copies). A source misses its target by at most half
    a document, and the result is deterministic. Null is treated as a regular source. Texts without words
    get zero copies. Rows with the same id, or a null id, all count and are sampled together. Other columns
    are ignored. Very long texts are never split. Empty input returns no rows.
    """
    doc_sizes = keep(_compute_doc_sizes(docs, config.seed))
    with_quotas = join_lookup(
        doc_sizes,
        _compute_quotas(doc_sizes, config, budgets),
        keys=["source_key"],
        spread_by="draw",
    )
    copies = F.when(F.col("size") > 0, _num_copies()).otherwise(0)
    return with_quotas.select(
        "doc_id",
        "source",
        "budget",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(docs: DataFrame, config: MixConfig, budget: float = 1.0) -> DataFrame:
    """Return each input row as many times as ``plan_mix`` specifies, preserving its columns."""
    with scratch(docs.sparkSession) as store:
        quotas = _compute_quotas(
            store(_compute_doc_sizes(docs, config.seed)), config, [budget]
        )
    non_empty_docs = docs.filter(F.col("text").rlike(WORD)).select(
        F.struct("*").alias("row"), *_sampling_keys(config.seed)
    )
    with_quotas = join_lookup(
        non_empty_docs, quotas, keys=["source_key"], spread_by="draw"
    )
    return with_quotas.select(F.inline(F.array_repeat("row", _num_copies())))


def _sampling_keys(seed: int) -> tuple[Column, Column]:
    """Return a non-null source join key that sorts the null source last, and the document's sampling hash."""
    source_key = F.struct(
        F.col("source").isNull().alias("missing"),
        F.coalesce("source", F.lit("")).alias("name"),
    )
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 64 - _HASH_BITS
    )
    return source_key.alias("source_key"), doc_hash.alias("draw")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    return docs.select(
        "doc_id", "source", word_count.alias("size"), *_sampling_keys(seed)
    )


def _num_copies() -> Column:
    return (F.col("repeats") + (F.col("draw") < F.col("threshold")).cast("int")).cast(
        "int"
    )


def _compute_quotas(
    doc_sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Compute the target, full ``repeats`` and hash ``threshold`` for an extra copy, per source and budget."""
    with scratch(doc_sizes.sparkSession) as store:
        targets = store(_allocate_targets(doc_sizes, config, budgets))
        unresolved = targets.select(
            *_QUOTA_KEY, F.lit(0).cast("long").alias("prefix"), "wanted"
        )
        resolved = []
        for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
            boundaries = store(_find_boundary_buckets(doc_sizes, unresolved, shift))
            include_boundary = (2 * F.col("wanted") >= F.col("words")).cast("long")
            threshold = F.shiftleft(F.col("prefix") + include_boundary, shift).alias(
                "threshold"
            )
            resolved.append(
                boundaries.filter("indivisible").select(*_QUOTA_KEY, threshold)
            )
            unresolved = boundaries.filter("NOT indivisible").select(
                *unresolved.columns
            )
            if unresolved.isEmpty():
                break
        return keep(
            targets.join(union_all(resolved), _QUOTA_KEY, "left")
            .fillna({"threshold": 0})
            .drop("wanted")
        )


def _allocate_targets(
    doc_sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Allocate each budget by weight, subject to the source caps. Window partitions hold one row per source."""
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = sources.withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )
    sources = sources.withColumn("weight", _source_weight(config.weights))
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * config.max_repeats

    # Water-filling: sources saturate in order of cap / weight. Assuming all earlier sources are saturated
    # gives a level (words per unit weight) that never overestimates and is exact for the first unsaturated one.
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source_key"
    )
    desc_window = budget_window.orderBy(
        F.try_divide(cap, weight).desc_nulls_first(), F.desc("source_key")
    )
    remaining_budget = F.col("budget") * F.sum(size).over(budget_window) - (
        F.sum(cap).over(asc_window) - cap
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum(weight).over(desc_window))
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(budget_window), F.lit(0.0))
    )

    target_words = F.round("target").cast("long")
    divisor = F.greatest(size, F.lit(1))
    return levels.select(*_QUOTA_KEY, size, target.alias("target")).withColumns(
        {
            "repeats": F.call_function("div", target_words, divisor),
            "wanted": target_words % divisor,
        }
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    position = (
        F.row_number().over(Window.partitionBy("budget").orderBy("source_key")) - 1
    )
    return F.lit([float(value) for value in weights])[position % len(weights)]


def _find_boundary_buckets(
    doc_sizes: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Split each unresolved hash range into buckets and find where the cumulative word count passes the quota."""
    prefixed = doc_sizes.filter(F.col("size") > 0).withColumn(
        "prefix", F.shiftright("draw", shift + _BUCKET_BITS)
    )
    histogram = (
        join_lookup(
            prefixed, unresolved, keys=["source_key", "prefix"], spread_by="draw"
        )
        .groupBy(*_QUOTA_KEY, "wanted", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            (F.min("draw") == F.max("draw")).alias("indivisible"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy(*_QUOTA_KEY).orderBy("bucket")
    ) - F.col("words")
    remaining = histogram.withColumn(
        "wanted", F.col("wanted") - preceding_words
    ).withColumnRenamed("bucket", "prefix")
    return remaining.filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("words")))
