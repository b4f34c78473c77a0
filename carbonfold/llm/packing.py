"""Packing of tokenized documents into training sequences of fixed length.

Documents become pieces of at most ``capacity`` tokens. Each partition packs
its pieces best-fit, longest first. Bins that are (nearly) full are final; the
others travel up a tree of partitions as single items and are packed again with
those of their neighbours.

After a best-fit round at most one bin of a partition is half full or less, so
a merge of ``FAN_IN`` partitions can drop at most ``FAN_IN`` bins into others.
Each partition therefore hands on at most ``FAN_IN`` bins of each fill level:
more could not change the outcome, and a merge never holds more than
``capacity * FAN_IN ** 2`` rows.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonfold.llm.text import saved

CAPACITY = 1024
END_ID = 2
FAN_IN = 32
#: Pieces that one best-fit round of a partition holds in memory.
ROUND_ITEMS = 500_000
#: Bytes of pieces that a round holds, which counts when they carry their ids.
ROUND_BYTES = 128 << 20
#: How byte-level BPE splits a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def encoder(path: str) -> tiktoken.Encoding:
    """An encoder for the byte-level BPE vocabulary in the ``tokenizers`` file at ``path``.

    Gives the ids that the file's own library gives, several times faster. A special
    token written out in a text becomes that token, as it does there.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file spells bytes as characters: printable ones as themselves, the others from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - printable))}
    ranks = {bytes(map(byte_of.get, w)): n for w, n in spec["model"]["vocab"].items() if w not in special}
    return tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def piece_starts(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start: only the first may be shorter than ``capacity``."""
    first = length % capacity or min(length, capacity)
    return [0, *range(first, length, capacity)]


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, and the ids if asked for.

    A document is its text's ids followed by the end id, so a NULL or empty text has one token.
    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.
    """
    kind = dict(docs.dtypes)[key]
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(tokenizer)
        for batch in batches:
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, t in enumerate(batch["text"].to_pylist()):
                data = np.append(encoding.encode_to_numpy(t or "", allowed_special="all"), END_ID).astype("<u4")
                starts = piece_starts(len(data), capacity)
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(data)])):
                    own = data[a:b]
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(own))
                    if with_ids:
                        ids.append(own.view("<i4"))
            columns = {
                key: batch["key"].take(pa.array(row, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and each bin's fill, placing the longest items first.

    Each item goes to the fullest bin that still has room for it, else to a new one.
    """
    order = np.argsort(-lengths, kind="stable")
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fills: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has r tokens of room
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, len(fills)
            fills.append(0)
        place[i], offset[i] = own, fills[own]
        fills[own] += size
        if left := room - size:
            with_room[left].append(own)
            rooms |= 1 << left
    return place, offset, np.array(fills, np.int64)


def _handed_on(fills: np.ndarray, capacity: int, slack: int) -> np.ndarray:
    """Which bins go up the tree: those not nearly full, at most ``FAN_IN`` of each fill level."""
    order = np.argsort(fills, kind="stable")
    level = fills[order]
    rank = np.arange(len(level)) - np.searchsorted(level, level)
    chosen = np.zeros(len(fills), bool)
    chosen[order] = (rank < FAN_IN) & (level < capacity - slack)
    return chosen


def pack(pieces: DataFrame, capacity: int = CAPACITY, slack: int = 0) -> DataFrame:
    """``pieces`` with sequence_id and offset: sequences of at most ``capacity`` tokens, filled without gaps.

    Reads the column ``length`` (1 to ``capacity``). Bins with at most ``slack`` tokens of
    room are not packed further.
    """
    taken = {"sequence_id", "offset", "_node", "_fill"}
    pieces = pieces.select(*(c for c in pieces.columns if c not in taken))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        node = TaskContext.get().partitionId()
        held: list[pa.RecordBatch] = []
        made = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal made
            place, offset, fills = best_fit(np.concatenate([b["length"].to_numpy() for b in held]), capacity)
            up = _handed_on(fills, capacity, slack)
            at = 0
            for b in held:
                own = slice(at, at + b.num_rows)
                at += b.num_rows
                more = {
                    "sequence_id": pa.array((node << 40) + made + place[own], pa.int64()),
                    "offset": pa.array(offset[own], pa.int64()),
                    "_node": pa.array(np.full(b.num_rows, node), pa.int64()),
                    "_fill": pa.array(np.where(up[place[own]], fills[place[own]], 0), pa.int64()),
                }
                yield pa.RecordBatch.from_pydict({c: b[c] for c in b.schema.names} | more)
            made += len(fills)
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROUND_ITEMS or sum(b.nbytes for b in held) >= ROUND_BYTES:
                yield from packed()
        if held:
            yield from packed()

    placed = saved(
        pieces.mapInArrow(pack_partition, f"{schema}, sequence_id long, offset long, _node long, _fill long")
    )

    def merge(bins: pd.DataFrame) -> pd.DataFrame:
        place, offset, fills = best_fit(bins["fill"].to_numpy(), capacity)
        up = _handed_on(fills, capacity, slack)
        host = np.zeros(len(fills), np.int64)
        host[place[offset == 0]] = bins["bin"].to_numpy()[offset == 0]
        return pd.DataFrame(
            {
                "bin": bins["bin"],
                "host": host[place],
                "shift": offset,
                "node": bins["node"],
                "fill": np.where(up[place] & (offset == 0), fills[place], 0),
            }
        )

    bins = placed.filter("_fill > 0 AND offset = 0").select(
        F.col("sequence_id").alias("bin"), F.col("_node").alias("node"), F.col("_fill").alias("fill")
    )
    last = placed.agg(F.max("_node")).first()[0] or 0
    while last > 0:
        last //= FAN_IN
        merged = saved(
            bins.withColumn("node", F.floor(F.col("node") / FAN_IN))
            .groupBy("node")
            .applyInPandas(merge, "bin long, host long, shift long, node long, fill long")
        )
        moved = merged.filter("shift > 0").select(F.col("bin").alias("sequence_id"), "host", "shift")
        placed = (
            placed.join(moved, "sequence_id", "left")
            .withColumn("sequence_id", F.coalesce("host", "sequence_id"))
            .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
            .drop("host", "shift")
        )
        bins = merged.filter("fill > 0").select("bin", "node", "fill")
    return placed.select(*pieces.columns, "sequence_id", "offset")
