"""Jobs that run each operator with its production settings on the ``documents`` and ``labels`` tables of a directory.

Each job reports the operator's result for every document. Text and token id outputs are reported as digests; to get
the content, call the operator directly or use ``corpus_pipeline.py``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.chunking import fingerprint
from staycast.llm.language import LanguageIdentifier
from staycast.llm.mixing import cyclic_weights, mix_sources
from staycast.llm.packing import pack_documents
from staycast.llm.quality_rules import DecisionList
from staycast.llm.quality_score import QualityClassifier
from staycast.llm.repeats.dedup import find_repeats
from staycast.llm.repeats.spans import bytes_outside_spans
from staycast.llm.simhash import find_near_duplicate_groups
from staycast.llm.statistics import with_text_statistics
from staycast.llm.texts import to_utf8_bytes
from staycast.llm.token_files import read_token_files, write_token_files
from staycast.llm.tokens import Vocabulary, get_tokenizer_path
from staycast.llm.toxicity import SeverityModel
from staycast.operators.sizing import repartition_small_scan
from staycast.sources import files
from staycast.sources.workspace import materialise, new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: files.Location, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(
        files.require(spark, files.child(data_dir, f"{name}.parquet"), f"Table {name}")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training to measure accuracy."""
    docs_df = repartition_small_scan(
        read_table(spark, data_dir, "documents")
    ).withColumn("held_out", _in_hash_bucket(3, 1))
    predictions_df = LanguageIdentifier.fit(
        docs_df.filter(~F.col("held_out"))
    ).identify(docs_df)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits", "rejected"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 100+ bytes that duplicate earlier text; report the bytes removed and a digest of the rest."""
    n_removed = F.aggregate(
        "repeats", F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return find_repeats(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans("text", F.col("repeats")), 256).alias("kept_sha256"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the base rule and the rules learned from labels, and the deciding rule."""
    stats_df = _load_text_statistics(spark, data_dir)
    decisions_df = DecisionList.fit(_join_quality_labels(stats_df, data_dir)).apply(
        stats_df
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return decisions_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality. A fifth are ``held_out`` of training."""
    stats_df = _load_text_statistics(spark, data_dir).withColumn(
        "held_out", _in_hash_bucket(5, 0)
    )
    scored_df = QualityClassifier.fit(
        _join_quality_labels(stats_df.filter(~F.col("held_out")), data_dir)
    ).score(stats_df)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select("doc_id", "held_out", "score", predicted.alias("predicted"))


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity, on the scale of the grades in the ``toxic`` label column."""
    docs_df = repartition_small_scan(read_table(spark, data_dir, "documents"))
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return (
        SeverityModel.fit(docs_df, labels_df)
        .score(docs_df)
        .select("doc_id", "expected_severity", "grade", "toxic")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component of near-duplicates."""
    groups_df = find_near_duplicate_groups(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's set of content-defined chunks, for comparison with ``chunking.containment``."""
    return repartition_small_scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, with sources weighted 1, 2, 3, 1, ..."""
    docs_df = read_table(spark, data_dir, "documents")
    return mix_sources(docs_df, cyclic_weights(docs_df)).usage()


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of up to 4096 tokens and report the position of each segment."""
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    segments_df = pack_documents(
        repartition_small_scan(read_table(spark, data_dir, "documents")), vocabulary
    )
    placement_cols = "sequence_id", "offset", "context", "step_id", "replica"
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *placement_cols,
    )


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, then read them back and return a summary of each document."""
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path(FILE_TOKENIZER, tokenizer_dir), END_ID
    )
    export_dir = output_dir or new_scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), export_dir, vocabulary)
    return read_token_files(spark, export_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_hash_bucket(n_buckets: int, bucket: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``n_buckets`` equals ``bucket``. A null id yields false."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_buckets).eqNullSafe(bucket)


def _load_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs_df = repartition_small_scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
    return materialise(with_text_statistics(docs_df).drop("text"), "text-statistics")


def _join_quality_labels(stats_df: DataFrame, data_dir: str) -> DataFrame:
    """Inner-join the quality labels on ``doc_id``. A document with conflicting labels is treated as low quality."""
    labels_df = read_table(stats_df.sparkSession, data_dir, "labels")
    return stats_df.join(
        labels_df.groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id"
    )
