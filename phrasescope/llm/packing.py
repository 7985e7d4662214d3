"""Pack tokenised documents into as few fixed-length training sequences as possible.

Packing is hierarchical. Each task packs the pieces it reads, longest first, each
into the sequence with the least room that still takes it. Sequences that are
nearly full are finished. The others go on as items of their own to a next
round with fewer tasks, where whole sequences are fitted into each other, until
one task has seen all that are left or a round brings no gain. The number of
tasks follows the number of open sequences, so no task gets more than
``OPEN_PER_TASK`` of them on average.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.session import stored

#: Tokens in a sequence.
CAPACITY = 2048
#: Written after every document.
END_OF_DOCUMENT = 0
#: A sequence with at least this share of its tokens in use is finished.
NEARLY_FULL = 0.995
OPEN_PER_TASK = 50_000
RANKS = "byte_bpe_50k.tiktoken"
#: Tokens that stand for a whole string, wherever a text contains it.
SPECIAL = {"<|endoftext|>": 50256}
#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long, open boolean"


@lru_cache(maxsize=2)
def encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer folder; loaded once by each worker."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def document_tokens(text: str | None, folder: str) -> np.ndarray:
    return np.array([*encoding(folder).encode(text or "", allowed_special="all"), END_OF_DOCUMENT], dtype="<u4")


def piece_starts(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document begin; all but the first have full length."""
    first = length % capacity or capacity
    return [0, *range(min(first, length), length, capacity)]


def _cut(folder: str, capacity: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = document_tokens(text.as_py(), folder)
                starts = piece_starts(len(ids), capacity)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    own = (ids[a:b].tolist(),) if with_ids else ()
                    rows.append((doc_id.as_py(), piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), *own))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return cut


def token_pieces(docs: DataFrame, folder: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The pieces of every whole document, each at most ``capacity`` tokens long; with_ids adds their token ids."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_cut(folder, capacity, with_ids), PIECES + ", ids array<int>" * with_ids)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item its bin and its offset there, placing the largest items first."""
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the room they have left
    rooms = made = 0  # bit r of rooms: some bin has r tokens of room
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, target, made = capacity, made, made + 1
        bins[i], offsets[i] = target, capacity - room
        if room > size:
            with_room[room - size].append(target)
            rooms |= 1 << room - size
    return bins, offsets


def _pack(level: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = list(batches)
        if not sum(map(len, read)):
            return
        rows = pa.Table.from_batches(read)
        length = rows["length"].to_numpy()
        if level:
            _, item = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
            offset = rows["offset"].to_numpy()
        else:
            item, offset = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        sizes = np.bincount(item, weights=length).astype(np.int64)
        target, begin = best_fit(sizes, capacity)
        used = np.bincount(target, weights=sizes)
        first_id = (level << 24 | TaskContext.get().partitionId()) << 32
        placed = {"sequence_id": first_id + target[item], "offset": begin[item] + offset,
                  "open": used[target[item]] < NEARLY_FULL * capacity}
        plain = rows.select([f.split()[0] for f in PIECES.split(", ")])
        yield from pa.table([*plain.columns, *placed.values()], names=[*plain.column_names, *placed]).to_batches()

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored pieces, filling each sequence without gaps from 0."""
    current = stored(pieces.mapInArrow(_pack(0, capacity), PLACED), "packing")
    finished, level, before = current.where(~F.col("open")), 0, None
    while True:
        left = current.where("open")
        sequences = left.where("offset = 0").count()
        if sequences < 2 or _settled(before, sequences):
            return finished.unionByName(left).drop("open")
        tasks = sequences // OPEN_PER_TASK + 1
        level, before = level + 1, (tasks, sequences)
        current = stored(left.repartition(tasks, "sequence_id").mapInArrow(_pack(level, capacity), PLACED), "packing")
        finished = finished.unionByName(current.where(~F.col("open")))


def _settled(before: tuple[int, int] | None, sequences: int) -> bool:
    """Whether the last round had all open sequences in one task, or joined fewer than one in a hundred."""
    return before is not None and (before[0] == 1 or sequences > 0.99 * before[1])


def pack_documents(docs: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Each document ends with END_OF_DOCUMENT, so null and empty texts are one token long. Only documents longer than a
    sequence are cut. Repeated rows are packed as often as they occur; further columns are ignored."""
    return pack_pieces(stored(token_pieces(docs, folder, capacity), "token-pieces"), capacity)


def sequence_tokens(docs: DataFrame, placed: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """sequence_id, ids: the token ids of each packed sequence, for documents with distinct doc_ids."""
    ids = token_pieces(docs, folder, capacity, with_ids=True).select("doc_id", "piece", "ids")
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(ids, ["doc_id", "piece"])
    return (parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))


def packed_sequences(spark, folder: str) -> DataFrame:
    """Pack every stored document with the vocabulary in TOKENIZER_DIR; see pack_documents."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
