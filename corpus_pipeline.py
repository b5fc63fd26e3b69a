"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source table directory. All stages except the
last preserve the input columns. Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.sql import quoted
from staycast.llm.jobs import END_ID, PACKING_TOKENIZER, read_table
from staycast.llm.language import LanguageIdentifier
from staycast.llm.mixing import cyclic_weights, mix_sources
from staycast.llm.packing import pack_documents
from staycast.llm.repeats.dedup import find_repeats
from staycast.llm.repeats.spans import text_outside_spans
from staycast.llm.simhash import drop_near_duplicates
from staycast.llm.tokens import Vocabulary, get_tokenizer_path
from staycast.operators.sizing import repartition_small_scan
from staycast.session import build_session
from staycast.sources import files
from staycast.sources.workspace import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop texts with an unknown language or no letters."""
    docs = repartition_small_scan(docs)
    identified_df = LanguageIdentifier.fit(docs).identify(
        docs.select("text", _pack_row(docs))
    )
    return identified_df.filter(~F.col("rejected")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(repartition_small_scan(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 100 bytes or more that duplicate earlier text. Drop a document only if this leaves it empty."""
    repeats_df = find_repeats(
        repartition_small_scan(docs).select(
            "doc_id", "text", _pack_row(docs.drop("text"))
        )
    )
    stripped_df = repeats_df.select(
        "row",
        text_outside_spans("text", F.col("repeats")).alias("text"),
        F.size("repeats").alias("spans"),
    )
    deduped_df = stripped_df.filter("spans = 0 OR text != ''").select("row.*", "text")
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *map(quoted, docs.columns)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to the input word count with weights 1, 2, 3, 1, ...; a document appears up to three times."""
    return mix_sources(docs, cyclic_weights(docs)).documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids and positions in the training sequences."""
    return pack_documents(
        repartition_small_scan(docs),
        Vocabulary.load(spark, get_tokenizer_path(PACKING_TOKENIZER), END_ID),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, writing each stage's output under ``output_dir``."""
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            files.child(base_dir, name), compression="zstd"
        )
        docs = spark.read.parquet(files.child(base_dir, name))
    return docs


def _pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a struct so that an operator's output columns cannot overwrite them."""
    return F.struct(*map(quoted, docs.columns)).alias("row")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
