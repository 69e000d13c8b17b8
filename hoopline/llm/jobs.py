"""Jobs that run a single corpus operator over full tables and return a row-level report.

Reports contain counts and hashes instead of raw text, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm import (
    decontamination,
    hamming_search,
    language,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from hoopline.llm.pii_patterns import PATTERN_KINDS
from hoopline.llm.sampling import is_held_out, training_rows
from hoopline.llm.tables import read_corpus
from hoopline.llm.tokenizing import read_tokenizer_json
from hoopline.llm.words import WHITESPACE_CHARS

_QUERY_ID_MODULUS = 50


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Shuffle the documents deterministically into k shards with equal row counts.

    If ``output`` is set, also write the shards to a new ``shards`` directory under it.
    """
    sharded_df = sharding.assign_shards(read_corpus(spark, data_dir), k, seed)
    if output:
        sharded_df = sharding.write_shards(sharded_df, f"{output}/shards")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    clusters_df = simhash.near_duplicate_clusters(read_corpus(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    docs = read_corpus(spark, data_dir)
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return decontamination.mark_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _list_digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the k nearest neighbours by sign-bit Hamming distance for each id divisible by 50."""
    codes_df = read_corpus(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        hamming_search.sign_code(F.col("embedding")).alias("code"),
    )
    queries_df = codes_df.filter(F.col("id") % _QUERY_ID_MODULUS == 0)
    return hamming_search.nearest_codes(codes_df, queries_df, k).withColumnRenamed(
        "id", "vec_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and report each document's removed word count and retained text hash."""
    normalised_text = F.trim(
        F.regexp_replace("kept_text", f"[{WHITESPACE_CHARS}]+", " ")
    )
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256).alias("kept_sha256")
    deduplicated_df = substrings.remove_repeated_passages(read_corpus(spark, data_dir))
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def _with_holdout_flag(scored_df: DataFrame, *columns: str) -> DataFrame:
    return scored_df.select("doc_id", is_held_out().alias("held_out"), *columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, excluding the 25% holdout set, and score every document."""
    docs = read_corpus(spark, data_dir)
    model = quality.fit_quality(
        docs, training_rows(read_corpus(spark, data_dir, "labels"))
    )
    return _with_holdout_flag(quality.score_quality(docs, model), "score", "predicted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with a count for each regex-detected kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return pii.mark_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        _list_digest(format_spans(filter_spans(*PATTERN_KINDS))).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier, excluding the 25% holdout set, and score every document."""
    docs = read_corpus(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs, training_rows(read_corpus(spark, data_dir, "labels"))
    )
    return _with_holdout_flag(
        toxicity.score_toxicity(docs, model), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and steps, and report each piece's position."""
    sequences_df = packing.pack_sequences(
        read_corpus(spark, data_dir), read_tokenizer_json(tokenizer)
    )
    pieces_df = packing.explode_pieces(sequences_df).drop("ids")
    steps_df = packing.balance_steps(sequences_df)
    return pieces_df.join(steps_df, "sequence_id").select(*pieces_df.columns, "step")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier, excluding the 25% holdout set, and classify every document."""
    docs = read_corpus(spark, data_dir)
    scored_df = language.identify_language(
        docs, language.fit_languages(training_rows(docs))
    )
    return _with_holdout_flag(scored_df, "lang_pred", "score", "rejected")
