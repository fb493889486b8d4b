"""Packing token ids into training windows by multiway differencing.

Full windows are cut straight out of long documents.  What is left of them, in
short pieces, and all shorter documents, whole, are spread over a set number of
windows by the Karmarkar-Karp method: start with every piece as a partition of its
own (one filled window, the others empty), and keep merging the two most uneven
partitions, the fullest windows of one onto the emptiest of the other.  The windows
come out nearly equal.  Their number rises with every window's worth of ids, so
that they have room for all of them; the little that is over capacity in one window
is moved to others.

Every task packs the documents that it reads, so no text or token is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import documents
from adcredit.llm.token_ids import encoder, read_tokenizer, text_batches

WINDOW_TOKENS = 1024
END_ID = 0
POOL_WINDOWS = 96
PIECES_PER_WINDOW = 8
SPARE_TOKENS = 6

_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("tokens", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` dealt to ``windows`` groups of nearly equal sums."""
    if not sizes:
        return [[] for _ in range(windows)]
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums, [None] * (windows - 1) + [(i,)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, low, held = heapq.heappop(heap)
        _, _, other, others = heap[0]
        sums = low + other[::-1]
        joined = [b if a is None else a if b is None else (a, b) for a, b in zip(held, reversed(others))]
        order = sums.argsort(kind="stable")
        sums = sums[order]
        sums -= sums[0]
        heapq.heapreplace(heap, (-int(sums[-1]), tie, sums, [joined[i] for i in order.tolist()]))
    return [_leaves(node) for node in heap[0][3]]


def _leaves(node: tuple | None) -> list[int]:
    found, todo = [], [node] if node else []
    while todo:
        for part in todo.pop():
            todo.append(part) if isinstance(part, tuple) else found.append(part)
    return found


class Piece(NamedTuple):
    """Ids of a document from ``start`` on, as unsigned 32-bit integers; ``total`` counts all ids of the document."""

    doc: int | None
    start: int
    ids: bytes
    total: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


def level(groups: list[list[Piece]], window: int) -> None:
    """Moves what is over ``window`` ids in some groups to groups with room, cut where it has to be.

    Pieces of documents that are in several windows anyway are cut before whole ones.
    """
    over = []
    for group in groups:
        excess = sum(piece.length for piece in group) - window
        while excess > 0:
            piece = max(group, key=lambda p: (p.length < p.total, p.length))
            group.remove(piece)
            if piece.length > excess:
                piece, moved = piece.cut(piece.length - excess)
                group.append(piece)
            else:
                moved = piece
            over.append(moved)
            excess -= moved.length
    for group in groups if over else []:
        room = window - sum(piece.length for piece in group)
        while over and room > 0:
            piece = over.pop()
            if piece.length > room:
                piece, rest = piece.cut(room)
                over.append(rest)
            group.append(piece)
            room -= piece.length


class _Packer:
    """Collects one task's pieces and gives them places in windows."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.most = -(-window // PIECES_PER_WINDOW)
        self.pool, self.pooled = [], 0
        self.full = POOL_WINDOWS * (window - min(SPARE_TOKENS, window - 1))
        self.rows = []

    def add(self, doc: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        if total < self.window:
            self._keep(Piece(doc, 0, ids, total))
            return
        rest = total - total % self.window
        for start in range(0, rest, self.window):
            self._place([Piece(doc, start, ids[4 * start : 4 * (start + self.window)], total)])
        for start in range(rest, total, self.most):
            self._keep(Piece(doc, start, ids[4 * start : 4 * (start + self.most)], total))

    def _keep(self, piece: Piece) -> None:
        if self.pooled + piece.length > self.full:
            self.flush()
        self.pool.append(piece)
        self.pooled += piece.length

    def _place(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((piece.doc, piece.start, piece.length, piece.ids, piece.total, self.sequence, offset))
            offset += piece.length
        self.sequence += 1

    def flush(self) -> None:
        """Packs the pool into as many windows as its ids need."""
        if self.pool:
            groups = spread([piece.length for piece in self.pool], -(-self.pooled // self.window))
            groups = [[self.pool[i] for i in sorted(group)] for group in groups]
            level(groups, self.window)
            for group in filter(None, groups):
                self._place(group)
        self.pool, self.pooled = [], 0

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, _SCHEMA)], schema=_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_tokens: int = WINDOW_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece of a document, with its place in a window of ``window_tokens`` tokens.

    Columns: ``doc_id``; ``start`` and ``length`` of the piece within the
    document's ids; ``tokens``, the piece's ids as little-endian unsigned 32-bit
    integers; ``doc_tokens``, all ids of the document; ``sequence_id`` and
    ``offset``, the window and the piece's place there.  Each document ends with
    ``end_id``, so a NULL or empty text is one token long.  Repeated rows are
    packed one by one.  Other columns of ``docs`` are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        packer = _Packer(window_tokens, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_batches(batches):
            ids, texts = (column.to_pylist() for column in batch.columns)
            for doc, tokens in zip(ids, encode(texts)):
                packer.add(doc, tokens + end)
            yield packer.take()
        packer.flush()
        yield packer.take()

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        pack, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )


def document_windows(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into windows of 1024 byte-level BPE tokens, with a checksum of each piece's ids."""
    tokenizer = read_tokenizer(documents.tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return pack_documents(documents.read(spark, tables_dir), tokenizer).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
