"""Pack examples into training sequences under several limits at once.

Vector bin packing with the dot-product rule: a sequence takes, of the waiting
examples that fit, the one whose demand (tokens, one segment, loss-bearing tokens)
has the largest dot product with the room left, each measured against its limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: Examples that wait at a time in a task; a wider choice fills sequences better.
WAITING = 192


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. With ``cut``, examples may be split between sequences."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096
    cut: bool = True


@dataclass
class Piece:
    row: int
    start: int
    length: int


class Packer:
    """Packs one task's examples; finished sequences are lists of pieces."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.scale = 1.0 / np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.row, self.start = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.end, self.loss_from = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.sequences: list[list[Piece]] = []

    def add(self, rows: np.ndarray, lengths: np.ndarray, loss_from: np.ndarray) -> None:
        """Let examples wait; a cut example's whole sequences are taken off at once."""
        begin = np.zeros(len(rows), np.int64)
        if self.limits.cut:
            for at in np.flatnonzero(lengths > self.limits.tokens):
                while lengths[at] - begin[at] > self.limits.tokens:
                    step = self.room_for(begin[at], lengths[at], loss_from[at], self.limits.tokens, self.limits.loss_tokens)
                    self.close([Piece(int(rows[at]), int(begin[at]), step)])
                    begin[at] += step
        self.row, self.start = np.append(self.row, rows), np.append(self.start, begin)
        self.end, self.loss_from = np.append(self.end, lengths), np.append(self.loss_from, loss_from)

    @staticmethod
    def room_for(start: int, end: int, loss_from: int, tokens: int, loss_tokens: int) -> int:
        """Longest prefix of an example's rest within the room left."""
        return int(min(end - start, tokens, max(0, loss_from - start) + loss_tokens))

    def fill(self, keep: int) -> None:
        """Make sequences until at most ``keep`` examples wait."""
        while len(self.row) > keep:
            room = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
            pieces: list[Piece] = []
            while len(self.row) and room.min() > 0:
                demand = np.empty((len(self.row), 3), np.int64)
                demand[:, 0] = self.end - self.start
                demand[:, 1] = 1
                demand[:, 2] = self.end - np.maximum(self.start, self.loss_from)
                np.maximum(demand[:, 2], 0, out=demand[:, 2])
                score = np.minimum(demand, room) @ (room * self.scale * self.scale)
                fits = (demand <= room).all(1)
                if fits.any():
                    at = int(np.argmax(np.where(fits, score, -1)))
                    length = int(demand[at, 0])
                elif self.limits.cut:
                    at = int(np.argmax(score))
                    length = self.room_for(self.start[at], self.end[at], self.loss_from[at], room[0], room[2])
                elif not pieces:  # larger than any sequence: it stands alone
                    at = 0
                    length = int(demand[at, 0])
                else:
                    break
                pieces.append(Piece(int(self.row[at]), int(self.start[at]), length))
                loss = max(0, int(self.start[at]) + length - max(int(self.start[at]), int(self.loss_from[at])))
                room = room - (length, 1, loss)
                self.start[at] += length
                if self.start[at] >= self.end[at]:
                    last = len(self.row) - 1
                    for name in ("row", "start", "end", "loss_from"):
                        values = getattr(self, name)
                        values[at] = values[last]
                        setattr(self, name, values[:last])
            self.close(pieces)

    def close(self, pieces: list[Piece]) -> None:
        """Finish a sequence. Where cuts are allowed, one that is not full is split at powers of two, which need no padding."""
        used = sum(piece.length for piece in pieces)
        if not self.limits.cut or used == self.limits.tokens:
            self.sequences.append(pieces)
            return
        while used:
            size = 1 << (used.bit_length() - 1)
            used -= size
            part = []
            while size:
                piece = pieces[0]
                take = min(size, piece.length)
                part.append(Piece(piece.row, piece.start, take))
                piece.start, piece.length, size = piece.start + take, piece.length - take, size - take
                if not piece.length:
                    pieces.pop(0)
            self.sequences.append(part)


def pack(examples: DataFrame, example_id: str, ids: str, loss_from: str | None = None,
         limits: Limits = Limits(), encode: Callable[[pa.Array], Iterator[pa.Array]] | None = None) -> DataFrame:
    """One row per piece of an example: which tokens, and where they lie in which sequence.

    ``ids`` is a binary column of unsigned 32-bit ids. With ``encode`` it is any column that this function turns into
    such ids, a block of rows at a time; the ids then needn't pass between two Python processes. ``loss_from`` names a column
    with the position of the first token that bears loss (NULL or none: all do).
    Returns example_id, start, length, ids, example_tokens, sequence_id, offset.
    Each task packs its own rows, so nothing is shuffled and no group gathers in one
    place. An example without ids gives no row. Without ``cut``, an example larger
    than a limit gets a sequence of its own.
    """
    chosen = examples.select(
        F.col(example_id).alias("example_id"), F.col(ids).alias("ids"),
        (F.lit(0) if loss_from is None else F.coalesce(F.col(loss_from), F.lit(0))).cast("long").alias("loss_from"))
    schema = StructType([
        chosen.schema["example_id"], StructField("start", LongType()), StructField("length", LongType()),
        StructField("ids", BinaryType()), StructField("example_tokens", LongType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, held, seen = Packer(limits), {}, 0
        sequence = TaskContext.get().partitionId() << 33

        def finished() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(7)]
            size = 0
            for pieces in packer.sequences:
                offset = 0
                for piece in pieces:
                    name, data = held[piece.row]
                    part = data[piece.start * 4:(piece.start + piece.length) * 4]
                    for column, value in zip(columns, (name, piece.start, piece.length, part, len(data) // 4, sequence, offset), strict=True):
                        column.append(value)
                    offset, size = offset + piece.length, size + 4 * piece.length
                    if piece.start + piece.length == len(data) // 4:
                        del held[piece.row]
                sequence += 1
                if size > 4 << 20:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)
                    columns, size = [[] for _ in range(7)], 0
            packer.sequences = []
            if columns[0]:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        types, rows = None, []
        for batch in batches:
            types = types or [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names, losses = iter(batch.column(0)), iter(batch.column(2))
            for block in encode(batch.column(1)) if encode else [batch.column(1)]:
                for data, name, loss in zip(block, names, losses):  # the block first, so that its end takes no name
                    if tokens := data.as_py():
                        held[seen] = (name.as_py(), tokens)
                        rows.append((seen, len(tokens) // 4, loss.as_py()))
                        seen += 1
                    if len(rows) == WAITING:
                        packer.add(*np.array(rows, np.int64).T)
                        packer.fill(WAITING)
                        rows = []
                    if len(packer.sequences) > 256:
                        yield from finished()
        if rows:
            packer.add(*np.array(rows, np.int64).T)
        packer.fill(0)
        yield from finished()

    return chosen.mapInArrow(run, schema)


def padding(packed: DataFrame, tokens: int = Limits.tokens) -> DataFrame:
    """Sequences, tokens and padded places. A sequence whose length is a power of two needs no padding."""
    used = F.col("used")
    padded = F.when(F.bit_count(used) == 1, F.lit(0)).otherwise(F.greatest(F.lit(0), F.lit(tokens) - used))
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("used"))
            .agg(F.count("*").alias("sequences"), F.sum("used").alias("tokens"), F.sum(padded).alias("padding")))
