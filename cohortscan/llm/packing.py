"""Training sequences by power-of-two decomposition.

Every document is cut into pieces whose lengths are powers of two: as many of the greatest length
as fit, then one for each binary digit of the rest. Each piece is a sequence of its own, so none
crosses documents and none is padded. Sequences of equal length share a bucket, from which a
training batch takes as many as fill its token budget.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.byte_pairs import BytePairs, read_byte_pairs
from cohortscan.llm.words import text_blocks
from cohortscan.storage import new_output_dir

#: Tokens in the longest sequences, a power of two.
LONGEST = 1_024
#: The id after each document's last one.
END = 0

SEQUENCES = "doc_id long, start long, length int, doc_tokens long, ids array<int>"


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``tokens``, falling."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def sequences(docs: DataFrame, tokenizer: BytePairs, longest: int = LONGEST) -> DataFrame:
    """The sequences of ``docs`` (doc_id, text): doc_id, start, length, doc_tokens, ids.

    ``start`` counts the document's ids before the piece and ``doc_tokens`` all of them, the
    :data:`END` included, which is all that a null or empty text has. Repeated rows give
    repeated sequences; other columns are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequences need a length that is a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def batches(parts):
        for part in parts:
            for block in text_blocks(part.column("text")):
                own = part.slice(block.first, len(block.offsets) - 1)
                ids = [np.append(shared.value.encode(t or ""), np.uint32(END)) for t in own.column("text").to_pylist()]
                pieces = [piece_lengths(len(x), longest) for x in ids]
                count = [len(p) for p in pieces]
                length = np.concatenate(pieces).astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(length)])
                firsts = np.concatenate([[0], np.cumsum([len(x) for x in ids])[:-1]])
                yield pa.RecordBatch.from_arrays([
                    own.column("doc_id").take(pa.array(np.repeat(np.arange(len(ids)), count))),
                    pa.array(ends[:-1] - np.repeat(firsts, count)), pa.array(length),
                    pa.array(np.repeat([len(x) for x in ids], count)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(ids).view(np.int32))),
                ], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(batches, SEQUENCES)


def write_buckets(packed: DataFrame, path: str) -> DataFrame:
    """Write sequences with a ``sequence_id`` each, one folder per length, and read them back.

    Sequences are written by the tasks that made them, without a shuffle: each task adds at most
    one file to a bucket, so larger input splits give fewer files.
    """
    numbered = packed.withColumn("sequence_id", F.monotonically_increasing_id())
    numbered.write.partitionBy("length").option("compression", "zstd").parquet(path)
    return packed.sparkSession.read.schema(numbered.schema).parquet(path)


def with_checksums(packed: DataFrame) -> DataFrame:
    """``packed`` with ``ids_crc32`` in place of ``ids``: the CRC-32 of the ids as little-endian 32-bit numbers."""
    names = [c for c in packed.columns if c not in ("ids", "ids_crc32")]
    fields = ", ".join(f"`{c}` {packed.schema[c].dataType.simpleString()}" for c in names)

    def batches(parts):
        for part in parts:
            ids = part.column("ids")
            data = ids.values.to_numpy().astype("<u4", copy=False).view(np.uint8)
            ends = ids.offsets.to_numpy() * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(sums, pa.int64())], [*names, "ids_crc32"])

    return packed.select(*names, "ids").mapInArrow(batches, f"{fields}, ids_crc32 long")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies among the training sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = write_buckets(sequences(docs, read_byte_pairs()), new_output_dir(spark, "training-sequences"))
    return with_checksums(packed).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
