"""Packing tokenized documents into training sequences of even attention cost.

A piece of ``n`` tokens costs ``n + n * n / QUADRATIC`` to train on, since
attention grows with its square. Documents go in descending order to the
sequence that has cost least so far and still has room for them whole; what fits
nowhere whole is cut to fill the sequence with the most room. Each task packs its own documents a batch
at a time, so nothing is gathered.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.tokens import encoder

CAPACITY = 4096
QUADRATIC = 8192         # tokens at which the quadratic part of the cost equals the linear one
PACK_TOKENS = 2_000_000  # tokens packed together
SLICE_BYTES = 2_000_000  # text encoded at once, beside the tokens that wait to be packed
SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


def room_sizes(tokens: int, capacity: int) -> list[int]:
    """Sizes of the sequences that hold ``tokens``: full ones, then powers of two, so that nothing is padded."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece of documents with these token counts.

    Sequences have the sizes of ``room_sizes``; together they are exactly full.
    """
    room = np.array(room_sizes(sum(lengths), capacity), np.int64)
    offset, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    pieces = []
    waiting = [(-min(n, capacity), d, 0, n) for d, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    while waiting:
        _, document, start, left = heapq.heappop(waiting)
        want = min(left, capacity)
        fits = room >= want
        sequence = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
        length = min(want, int(room[sequence]))
        pieces.append((document, start, length, sequence, int(offset[sequence])))
        offset[sequence] += length
        room[sequence] -= length
        cost[sequence] += length + length * length / QUADRATIC
        if left > length:
            heapq.heappush(waiting, (-min(left - length, capacity), document, start + length, left - length))
    return pieces


def pack_texts(tokenizer: str, end_id: int, capacity: int):
    """Tokenize and pack the texts of one task; ``part`` is its number and begins the sequence numbers."""
    def packed(first: int, docs: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        pieces = pack([len(i) for i in ids], capacity)
        columns = np.array(pieces, np.int64).reshape(-1, 5).T
        sums = [zlib.crc32(ids[d][start:start + n].tobytes()) for d, start, n, _, _ in pieces]
        sizes = np.array([len(i) for i in ids])
        return pa.RecordBatch.from_arrays(
            [pa.array([docs[p[0]] for p in pieces], pa.int64()), pa.array(columns[1]), pa.array(columns[2]),
             pa.array(sums, pa.int64()), pa.array(sizes[columns[0]]), pa.array(columns[3] + first),
             pa.array(columns[4])], [c.split()[0] for c in SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, docs, ids, waiting = None, [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if first is None:
                first = batch["part"][0].as_py() << 40
            names, row = batch["doc_id"].to_pylist(), 0
            for found, offsets in encoder(tokenizer).encode(batch["text"], SLICE_BYTES):
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    docs.append(names[row])
                    ids.append(np.append(found[a:b], np.uint32(end_id)).astype("<u4"))
                    waiting += len(ids[-1])
                    row += 1
                if waiting >= PACK_TOKENS:
                    yield packed(first, docs, ids)
                    first += len(room_sizes(waiting, capacity))
                    docs, ids, waiting = [], [], 0
        if docs:
            yield packed(first, docs, ids)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all ``docs(doc_id, text)`` and the sequences that hold them.

    Each document's ids end with ``end_id``; a null or empty text is that id
    alone. Rows that repeat a ``doc_id`` are packed as documents of their own.
    ``ids_crc32`` is over a piece's ids as little-endian 32-bit numbers.
    """
    return (docs.select(F.spark_partition_id().cast("bigint").alias("part"), F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(pack_texts(tokenizer, end_id, capacity), SCHEMA))


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(os.path.join(base_dir, "documents.parquet")), default_tokenizer())
