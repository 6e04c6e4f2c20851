"""Predefined jobs that run each corpus operator over the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.numbers import null_to_zero
from millwright.llm import (
    alignment,
    credentials,
    licenses,
    lines,
    mixing,
    neighbours,
    passages,
    personal_data,
    pieces,
    quality,
    simhash,
    toxicity,
    whitening,
)
from millwright.llm.staging import keep

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), max_repeats=3)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table, repartitioning it if it has too few partitions to use the whole cluster."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df._jdf.rdd().getNumPartitions() < parallelism
        else df
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return with_token_digests(pieces.round_trip(read_table(spark, data_dir))).drop(
        "ids"
    )


def with_token_digests(round_trips: DataFrame) -> DataFrame:
    """Return token counts and digests for comparing tokenizer runs, followed by the token ids."""
    return round_trips.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
        "ids",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=3, max_bits=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and the labels of its mentions and license notices."""
    return licenses.scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for each ``vec_id`` divisible by 20."""
    vectors = neighbours.quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return neighbours.top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and how much the line rules remove."""
    return quality.assess_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix the size of the corpus."""
    mix_plan = mixing.plan_mix(read_table(spark, data_dir), MIX_CONFIG)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = lines.dedup_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of plain spans, plus all spans, obfuscated or not."""
    detections = personal_data.find_personal_data(read_table(spark, data_dir))
    return _build_span_report(
        detections, F.filter("spans", lambda span: span["plain"]), personal_data.KINDS
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the kept text."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, data_dir), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind and a digest of plain spans, plus all spans.

    The full list includes matches of formats learned from credentials that the corpus itself labels with
    a keyword or prefix.
    """
    docs = read_table(spark, data_dir)
    formats = credentials.learn_formats(
        credentials.extract_labelled_credentials(docs), docs
    )
    plain_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*credentials.PLAIN_KINDS)
    )
    return _build_span_report(
        credentials.find_secrets(docs, formats), plain_spans, credentials.PLAIN_KINDS
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight whitened components of each embedding, after quantising and adding a large offset.

    ``deviation`` is n² times a row's squared distance from the mean. It is exact, or null on long overflow.
    """
    quantized = neighbours.quantize(
        read_table(spark, data_dir, "embeddings"), scale=1024
    )
    vectors = keep(
        quantized.withColumn("vector", F.transform("vector", _add_saturating_offset))
    )
    model = whitening.fit_whitening(vectors, components=8)
    whitened = whitening.whiten(vectors, model)

    dimension_totals = (
        vectors.select(F.posexplode("vector").alias("at", "x"))
        .groupBy("at")
        .agg(F.try_sum("x"))
    )
    sums = F.lit([total for _, total in sorted(dimension_totals.collect())]).cast(
        "array<long>"
    )
    n = F.lit(model.rows).cast("long")
    scaled_diffs = F.zip_with(
        "vector",
        sums,
        lambda x, s: F.try_subtract(F.try_multiply(n, null_to_zero(x)), s),
    )
    deviation = F.aggregate(
        scaled_diffs, n * 0, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    exploded = whitened.withColumn("deviation", deviation).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return exploded.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and return token, group and link counts with link support."""
    count_columns = {"n_a": "a_ids", "n_b": "b_ids", "n_links": "link_a"}
    summary = alignment.align_tokens(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(column).cast("long").alias(name)
            for name, column in count_columns.items()
        ),
        "n_groups",
        F.when(F.col("n_groups") > 0, _sha256(F.col("groups")))
        .otherwise("")
        .alias("groups_sha256"),
        "pairs",
        "pair_links",
    )
    return alignment.with_link_support(summary).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _add_saturating_offset(x: Column) -> Column:
    """Add 100,000 unless it would overflow, so the value stays within the long range as in quantisation."""
    return F.coalesce(F.try_add(x, F.lit(100_000)), x)


def _build_span_report(
    detections: DataFrame, plain_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    digest = _sha256(format_spans(plain_spans)).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
