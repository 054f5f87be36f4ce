"""Queries that run each operator over full corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import bpe, packing, quality_rules
from cartlake.llm.corpus import (
    CLASSIFIER_FOLD,
    in_fold,
    table,
    texts,
    load_training_tables,
)
from cartlake.llm.language_model import train_and_score
from cartlake.llm.license_rules import BASE_RULES, RULES
from cartlake.llm.licenses import scan_licenses
from cartlake.llm.quality_classifier import QUALITY_THRESHOLD, train_quality_classifier
from cartlake.llm.simhash import near_duplicate_groups
from cartlake.llm.topk import exact_top_k, quantize
from cartlake.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from cartlake.llm.vocabularies import (
    BYTE_BPE,
    MULTILINGUAL_RANKS,
    read_ranks,
    tokenizer_file,
)

_LANGUAGE_MODEL_FOLD = 1


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities from neural and baseline models fit on an 80% split."""
    docs = texts(spark, data_dir).withColumn("held_out", in_fold(_LANGUAGE_MODEL_FOLD))
    ranks = read_ranks(tokenizer_file(MULTILINGUAL_RANKS))
    return train_and_score(docs, ~F.col("held_out"), ranks)[1]


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and match positions for the three base phrases."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_rule_ids = [RULES.index(rule) for rule in BASE_RULES]
    base_matches = F.filter(
        "detections", lambda detection: detection.rule.isin(base_rule_ids)
    )
    return scan_licenses(texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first"]).cast("long").alias("first_word"),
        F.array_max(base_matches["first"]).cast("long").alias("last_word"),
        format_labels(base_matches.label).alias("base_labels"),
        format_labels(F.concat(base_matches.label, "licenses")).alias("labels"),
        "score",
        format_labels(F.col("licenses")).alias("resolved_labels"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training with a 20% holdout."""
    classifier = train_quality_classifier(*load_training_tables(spark, data_dir))
    return _predictions(classifier.score(texts(spark, data_dir)), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, training with a 20% holdout."""
    model = train_toxicity_model(*load_training_tables(spark, data_dir))
    return _predictions(model.score(texts(spark, data_dir)), TOXICITY_THRESHOLD)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by quantized inner product for every 50th embedding."""
    vectors = table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"))
    )
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask, and MINIMAL and STANDARD outcomes."""
    results = quality_rules.apply_policy(
        quality_rules.evaluate_rules(texts(spark, data_dir))
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words affected by toggling each rule in each policy."""
    return quality_rules.compute_ablations(
        quality_rules.evaluate_rules(texts(spark, data_dir))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's multilingual BPE token IDs and decoded text."""
    codec = bpe.BytePairCodec(read_ranks(tokenizer_file(MULTILINGUAL_RANKS)))
    return bpe.decode(bpe.encode(texts(spark, data_dir), codec), codec).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return their positions and checksums."""
    tokenized = packing.tokenize(texts(spark, data_dir), tokenizer_file(BYTE_BPE))
    pieces = packing.split_into_pieces(tokenized)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(CLASSIFIER_FOLD).alias("held_out"), "score", predicted
    )
