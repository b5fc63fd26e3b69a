"""Read and write a tokenised corpus: one stream of token ids in ascending ``doc_id`` order, compressed with ``rans``.

    FOLDER/blocks/shard=000000/*.parquet   a row per block of whole documents: first_token, doc_ids, doc_tokens, block
    FOLDER/manifest.json                   totals and the frequency table; written last, so it marks a complete corpus

Parquet is only an uncompressed container for the blocks. It makes the files splittable, lets readers seek to a
position, and leaves task retries and remote storage to Spark.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.errors import DataQualityError, OptionError, SchemaError
from staycast.llm.arrays import lengths_to_offsets
from staycast.llm.rans import PRECISION, FrequencyTable, decode_block, encode_block
from staycast.llm.texts import Texts, to_utf8_bytes
from staycast.llm.tokens import Vocabulary
from staycast.sources import files
from staycast.sources.workspace import releasing_shuffles, scratch_folder, ship_package

FORMAT = f"rans-{PRECISION}"
MANIFEST, BLOCKS = "manifest.json", "blocks"

_BLOCK_SCHEMA = "shard INT, first_token BIGINT, doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, block BINARY"
# Rows are megabytes in size, so Parquet must check its buffer sizes after every row, and dictionary encoding won't help.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    folder: files.Location,
    vocabulary: Vocabulary,
    block_tokens: int = 1 << 20,
) -> None:
    """Tokenise ``docs`` once and write them to a new or empty ``folder``, using one corpus-wide frequency table.

    A block ends with the document that brings it to at least ``block_tokens`` tokens. A null or empty text produces
    only the end-of-document id. No rows are dropped: null ``doc_id`` values sort last, and rows with the same
    ``doc_id`` are ordered by text hash.
    """
    spark = docs.sparkSession
    if files.list_entry_names(spark, folder):
        raise OptionError(f"Token files need a new or empty folder: {folder}")
    id_type = np.min_scalar_type(vocabulary.size - 1)
    with scratch_folder(spark, "tokens") as staging, releasing_shuffles(spark):
        build_blocks = partial(
            _build_raw_blocks,
            vocabulary=vocabulary,
            id_type=id_type,
            block_tokens=block_tokens,
        )
        _range_partition_docs(docs).mapInArrow(
            build_blocks, _BLOCK_SCHEMA
        ).write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(staging)
        raw = spark.read.schema(_BLOCK_SCHEMA).parquet(staging)

        table = FrequencyTable.from_counts(
            _count_token_ids(raw, id_type, vocabulary.size)
        )
        n_tokens = F.aggregate(
            "doc_tokens", F.lit(0).cast("long"), lambda acc, length: acc + length
        )
        shards = sorted(
            raw.groupBy("shard")
            .agg(F.sum(n_tokens).alias("tokens"), F.count("*").alias("blocks"))
            .collect()
        )
        token_offsets = [0, *accumulate(shard.tokens for shard in shards)]
        starts = dict(zip((shard.shard for shard in shards), token_offsets))
        encoded = raw.mapInArrow(
            partial(_encode_blocks, table=table, id_type=id_type, shard_starts=starts),
            _BLOCK_SCHEMA,
        )
        output = encoded.withColumn(
            "shard", F.format_string("%06d", "shard")
        ).sortWithinPartitions("shard", "first_token")
        output.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            files.child(folder, BLOCKS), partitionBy="shard", compression="none"
        )

    manifest = {
        "format": FORMAT,
        "end_id": vocabulary.end_id,
        "blocks": sum(shard.blocks for shard in shards),
        "tokens": token_offsets[-1],
        "frequencies": table.frequencies.tolist(),
    }
    files.write_json(spark, files.child(folder, MANIFEST), manifest, indent=None)


def read_token_files(spark: SparkSession, folder: files.Location) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (little-endian u32).

    Blocks are decoded in parallel. A missing block or a checksum mismatch fails the job.
    """
    manifest = files.read_json(spark, files.child(folder, MANIFEST))
    if manifest.get("format") != FORMAT:
        raise SchemaError(f"{folder} holds no token files of the format {FORMAT}")
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(files.child(folder, BLOCKS))
    if (n_blocks := blocks.count()) != manifest["blocks"]:
        raise DataQualityError(
            f"{folder} has {n_blocks} blocks of tokens instead of {manifest['blocks']}"
        )
    ship_package(spark)
    decode = partial(
        _decode_blocks,
        table=FrequencyTable(np.array(manifest["frequencies"], np.uint64)),
    )
    return blocks.mapInArrow(
        decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _range_partition_docs(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the documents by ``doc_id``, using the partition id as ``shard``.

    The source partition id is the final sort key, so identical rows can be split across shards.
    """
    order = F.asc_nulls_last("doc_id"), "text_hash", "origin"
    keys = (
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    partitioned = (
        docs.select(*keys, to_utf8_bytes("text").alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    return partitioned.select(F.spark_partition_id().alias("shard"), "doc_id", "text")


def _build_raw_blocks(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    id_type: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenise one shard into blocks of uncompressed ids, with ``first_token`` relative to the start of the shard."""
    shard, first_token, end, documents = None, 0, 0, []

    def build_block() -> pa.RecordBatch:
        doc_ids, ids = zip(*documents)
        list_columns = [
            pa.array([values], pa.list_(pa.int64()))
            for values in (doc_ids, list(map(len, ids)))
        ]
        columns = [
            shard,
            [first_token],
            *list_columns,
            [np.concatenate(ids).astype(id_type).tobytes()],
        ]
        return pa.record_batch(
            columns, ["shard", "first_token", "doc_ids", "doc_tokens", "block"]
        )

    for batch in batches:
        shard = batch["shard"].take([0])
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            vocabulary.encode(Texts.of(batch["text"])),
            strict=True,
        ):
            documents.append((doc_id, ids))
            end += len(ids)
            if end - first_token >= block_tokens:
                yield build_block()
                first_token, documents = end, []
    if documents:
        yield build_block()


def _count_token_ids(
    raw_blocks: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for block in batch["block"]:
                counts += np.bincount(
                    np.frombuffer(block.as_buffer(), id_type), minlength=vocab_size
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        raw_blocks.select("block")
        .mapInArrow(count_ids, "id BIGINT, n BIGINT")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), vocab_size)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    table: FrequencyTable,
    id_type: np.dtype,
    shard_starts: dict[int, int],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = dict(zip(batch.column_names, batch.columns))
        columns["first_token"] = batch["first_token"].to_numpy() + [
            shard_starts[n] for n in batch["shard"].to_pylist()
        ]
        columns["block"] = [
            encode_block(np.frombuffer(block.as_buffer(), id_type), table)
            for block in batch["block"]
        ]
        yield pa.record_batch(columns)


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], table: FrequencyTable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_token, doc_ids, doc_tokens, block in zip(
            *batch.drop_columns("shard").columns
        ):
            ids = decode_block(block.as_py(), table)
            offsets = lengths_to_offsets(doc_tokens.values.to_numpy())
            if len(ids) != offsets[-1]:
                raise DataQualityError(
                    "A block of tokens does not match the lengths of its documents"
                )
            id_bytes = (
                Texts(ids.view(np.uint8), offsets * ids.itemsize)
                .to_arrow()
                .cast(pa.binary())
            )
            columns = [
                doc_ids.values,
                first_token.as_py() + offsets[:-1],
                doc_tokens.values,
                id_bytes,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
