"""Token ids in compressed files that are decoded in parallel.

A file row is a segment: up to a few million ids of whole documents in
ascending order, coded by a static range asymmetric numeral system. Its blocks
share one frequency table and are independent of each other. Each block holds
many interleaved coder states, which numpy advances together, and starts from
the states stored with it; a checksum guards its ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.llm.packing import default_tokenizer
from dossier.llm.tokens import encoder
from dossier.session import scratch_path

SEGMENT_IDS = 3_000_000
BLOCK_IDS = 1 << 19
LANES = 1024
SCALE = 20               # frequencies add up to 2^SCALE
LOW = np.uint64(1 << 31)  # a state below this takes in 32 more bits
WORD = np.uint64(32)
BLOCK = "struct<ids: int, states: binary, words: binary, crc32: bigint>"
SCHEMA = ("part bigint, segment int, start bigint, doc_ids binary, known_ids binary, lengths binary, symbols binary, "
          f"frequencies binary, blocks array<{BLOCK}>")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, each at least 1, scaled to add up to 2^SCALE."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << (SCALE - 1):
        raise ValueError(f"{len(symbols)} distinct ids in one segment are too many for tables of 2^{SCALE}")
    scaled = 1 + (counts * (((1 << SCALE) - len(symbols)) / counts.sum())).astype(np.int64)
    scaled[np.argmax(scaled)] += (1 << SCALE) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_block(codes: np.ndarray, frequencies: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final states and 32-bit words of one block; ``codes`` number the ids in the frequency table."""
    lanes = min(LANES, 1 << (len(codes) // 64).bit_length())
    grid = np.zeros(-(-len(codes) // lanes) * lanes, np.int64)
    grid[:len(codes)] = codes
    grid = grid.reshape(-1, lanes)
    states, words = np.full(lanes, LOW), []
    for row in grid[::-1]:
        frequency = frequencies[row]
        full = states >= frequency << np.uint64(63 - SCALE)
        words.append(states[full].astype(np.uint32))
        states = np.where(full, states >> WORD, states)
        times = states // frequency
        states = (times << np.uint64(SCALE)) + (states - times * frequency) + before[row]
    return states, np.concatenate(words[::-1])


def decode_block(n: int, states: np.ndarray, words: np.ndarray, frequencies: np.ndarray, before: np.ndarray,
                 code_at: np.ndarray) -> np.ndarray:
    """The ``n`` codes of a block; ``code_at`` tells which code owns each of the 2^SCALE places."""
    grid, at = np.zeros((-(-n // len(states)), len(states)), np.int32), 0
    for row in grid:
        place = states & np.uint64((1 << SCALE) - 1)
        row[:] = code_at[place]
        states = frequencies[row] * (states >> np.uint64(SCALE)) + place - before[row]
        short = np.flatnonzero(states < LOW)
        states[short] = (states[short] << WORD) | words[at:at + len(short)]
        at += len(short)
    return grid.reshape(-1)[:n]


def _cumulated(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wide = frequencies.astype(np.uint64)
    return wide, np.cumsum(wide) - wide


def pack_segment(ids: np.ndarray) -> tuple[bytes, bytes, list[dict]]:
    """The shared table (ids and frequencies, compressed) and the coded blocks of a segment."""
    symbols, frequencies = frequency_table(ids)
    wide, before = _cumulated(frequencies)
    number = np.zeros(int(symbols[-1]) + 1, np.int32)
    number[symbols] = np.arange(len(symbols))
    blocks = []
    for at in range(0, len(ids), BLOCK_IDS):
        part = ids[at:at + BLOCK_IDS]
        states, words = encode_block(number[part], wide, before)
        blocks.append({"ids": len(part), "states": states.astype("<u8").tobytes(), "words": words.astype("<u4").tobytes(),
                       "crc32": zlib.crc32(part.astype("<u4").tobytes())})
    return (zlib.compress(np.diff(symbols, prepend=np.uint32(0)).astype("<u4").tobytes()),
            zlib.compress(frequencies.astype("<u4").tobytes()), blocks)


def unpack_segment(symbols: bytes, frequencies: bytes, blocks: list[dict]) -> np.ndarray:
    """All ids of a segment; a block whose ids do not match its checksum raises an error."""
    table = np.cumsum(np.frombuffer(zlib.decompress(symbols), "<u4"), dtype=np.uint32)
    wide, before = _cumulated(np.frombuffer(zlib.decompress(frequencies), "<u4"))
    code_at = np.repeat(np.arange(len(table), dtype=np.int32), wide.astype(np.int64))
    out = []
    for block in blocks:
        codes = decode_block(block["ids"], np.frombuffer(block["states"], "<u8").copy(),
                             np.frombuffer(block["words"], "<u4"), wide, before, code_at)
        out.append(table[codes].astype("<u4"))
        if zlib.crc32(out[-1].tobytes()) != block["crc32"]:
            raise ValueError("token file is damaged: a block does not match its checksum")
    return np.concatenate(out)


def write_segments(tokenizer: str, end_id: int):
    """Encode the texts of one task, which arrive in ascending ``doc_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, start = 0, 0, 0
        docs: list[int | None] = []
        ids: list[np.ndarray] = []

        def coded() -> pa.RecordBatch:
            lengths = np.array([len(i) for i in ids], "<i8")
            symbols, frequencies, blocks = pack_segment(np.concatenate(ids))
            row = {"part": part, "segment": segment, "start": start,
                   "doc_ids": np.array([d or 0 for d in docs], "<i8").tobytes(),
                   "known_ids": np.array([d is not None for d in docs]).tobytes(),
                   "lengths": lengths.tobytes(), "symbols": symbols, "frequencies": frequencies, "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int64()), ("segment", pa.int32()), ("start", pa.int64()),
                *[(c, pa.binary()) for c in ("doc_ids", "known_ids", "lengths", "symbols", "frequencies")],
                ("blocks", pa.list_(pa.struct([("ids", pa.int32()), ("states", pa.binary()), ("words", pa.binary()),
                                               ("crc32", pa.int64())])))]))

        waiting = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part, names, row = batch["part"][0].as_py(), batch["doc_id"].to_pylist(), 0
            for found, offsets in encoder(tokenizer).encode(batch["text"]):
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    docs.append(names[row])
                    ids.append(np.append(found[a:b], np.uint32(end_id)))
                    waiting += len(ids[-1])
                    row += 1
                if waiting >= SEGMENT_IDS:
                    yield coded()
                    segment, start = segment + 1, start + waiting
                    docs, ids, waiting = [], [], 0
        if docs:
            yield coded()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of all ``docs(doc_id, text)`` to the new folder ``path``, in ascending ``doc_id``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    A null ``doc_id`` comes first, and rows that repeat one are written each.
    """
    (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().cast("bigint").alias("part"), "doc_id", "text")
     .mapInArrow(write_segments(tokenizer, end_id), SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of the segments, with their place among the ids of their part."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch[name][at].as_py() for name in batch.schema.names}
            ids = unpack_segment(row["symbols"], row["frequencies"], row["blocks"])
            ends = np.cumsum(np.frombuffer(row["lengths"], "<i8"))
            pieces = np.split(ids, ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), row["part"])),
                 pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=~np.frombuffer(row["known_ids"], bool)),
                 pa.array(row["start"] + np.append(0, ends[:-1])),
                 pa.array([p.tobytes() for p in pieces], pa.binary())], ["part", "doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in a folder of token files.

    ``ids`` holds little-endian 32-bit numbers; ``start`` counts the ids of all
    documents before it.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.max(F.col("start") + F.aggregate(
        "blocks", F.lit(0).cast("bigint"), lambda n, b: n + b["ids"])).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = files.mapInArrow(read_tokens, "part bigint, doc_id bigint, start bigint, ids binary")
    # One row per written partition, so its size does not grow with the texts.
    return (found.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and list what they hold."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(os.path.join(base_dir, "documents.parquet")), path, default_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
