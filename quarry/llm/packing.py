"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the plan, and there are no
more lengths than a sequence has places.  The plan is therefore made once from
these counts, whatever the size of the corpus; the pieces then find their places
by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_table, settled, text_slices
from quarry.llm.tokens import encoder


def complete_bin(room: int, lengths: list[int], counts: Mapping[int, int], effort: int = 3000) -> list[int]:
    """The lengths that fill ``room`` with least waste, larger ones first among equals.

    Branch and bound: the incumbent starts as the best fit.  A branch ends when
    a perfect filling is found, or when all smaller pieces together cannot beat
    the incumbent.  After ``effort`` branches the incumbent stands.
    """
    best, waste, steps = [], room, 0

    def search(room: int, at: int, chosen: list[tuple[int, int]]) -> None:
        """Fill ``room`` with pieces of the lengths up to place ``at``."""
        nonlocal best, waste, steps
        if room < waste:
            best, waste = chosen, room
        at = min(at, bisect_right(lengths, room) - 1)
        while at >= 0 and waste and steps < effort:
            length = lengths[at]
            # With only pieces up to this length, the rest of the room may be out of reach.
            if at < 8 and room - sum(x * counts[x] for x in lengths[: at + 1]) >= waste:
                return
            at -= 1
            for times in range(min(counts[length], room // length), 0, -1):
                steps += 1
                search(room - times * length, at, [*chosen, (length, times)])
                if not waste or steps >= effort:
                    return

    search(room, len(lengths) - 1, [])
    return [length for length, times in best for _ in range(times)]


def fillings(lengths: list[int], left: Mapping[int, int], capacity: int) -> list[list[int]]:
    """Undominated fillings around the largest piece, least waste first.

    There is one for each second piece that fits, completed with least waste.
    A filling that another piece would still fit is dominated and left out.
    """
    largest = lengths[-1]
    left = {**left, largest: left[largest] - 1}
    found = []
    for second in lengths[: bisect_right(lengths, capacity - largest)]:
        if left[second]:
            room = capacity - largest - second
            below = {**left, second: left[second] - 1}
            rest = complete_bin(room, lengths[: bisect_right(lengths, second)], below)
            taken = {n: rest.count(n) for n in rest}
            if not any(below[n] > taken.get(n, 0) for n in lengths[: bisect_right(lengths, room - sum(rest))]):
                found.append([largest, second, *rest])
    return sorted(found, key=sum, reverse=True) or [[largest]]


def plan_packing(counts: Mapping[int, int], capacity: int, effort: int = 4_000_000) -> list[tuple[list[int], int]]:
    """Fillings and how many sequences get each; together they hold every piece once.

    Branch and bound over fillings.  The first plan gives each largest piece the
    filling of least waste, as often as the pieces allow.  Unless it needs no more
    sequences than the total length does, plans follow that depart from it in
    one place, then in two, four and eight.  A branch ends when its waste
    rules out a better plan, and the search when about ``effort`` lengths have
    been looked at; the best plan so far then stands.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    total = sum(n * c for n, c in left.items())
    best, fewest = None, sum(left.values()) + 1
    for departures in (0, 1, 2, 4, 8):
        branches = [(left, 0, total, departures, None)]
        while branches and fewest > -(-total // capacity) and (effort > 0 or best is None):
            left_now, used, rest, may_depart, plan = branches.pop()
            if used + -(-rest // capacity) >= fewest:
                continue
            if not left_now:
                best, fewest = plan, used
                continue
            lengths = sorted(left_now)
            effort -= len(lengths)
            if may_depart:
                effort -= len(lengths) ** 2
                options = fillings(lengths, left_now, capacity)
            else:
                largest = lengths[-1]
                options = [[largest, *complete_bin(capacity - largest, lengths, {**left_now, largest: left_now[largest] - 1})]]
            for i, filling in reversed(list(enumerate(options))):
                need = {n: filling.count(n) for n in filling}
                times = min(left_now[n] // k for n, k in need.items())
                after = {n: c - need.get(n, 0) * times for n, c in left_now.items() if c > need.get(n, 0) * times}
                branches.append((after, used + times, rest - times * sum(filling), may_depart - (i > 0), (filling, times, plan)))
    steps = []
    while best:
        filling, times, best = best
        steps.append((filling, times))
    return steps[::-1]


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of at most ``capacity`` ids, with a checksum, and their rank among equals in their partition."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer).encode, TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in text_slices(batches):
            ids, bounds = encode(batch.column("text").to_pylist())
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            rows = []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                for i, at in enumerate(range(a, b, capacity)):
                    length = min(capacity, b - at)
                    rows.append((row, i, at - a, length, zlib.crc32(ids[at: at + length].tobytes()), seen[length]))
                    seen[length] += 1
            row, *rest = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, rest), pa.array(np.full(len(row), part, np.int64))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "part"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece long, start long, length long, ids_crc32 long, nth long, part long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty, and ``end_id`` ends every document.  Only documents
    longer than a sequence are cut.  Each row of ``docs`` is placed, repeated
    ones too.  Returns a row for each piece with its ``sequence_id`` and
    ``offset`` there.
    """
    pieces = settled(cut_pieces(docs, tokenizer, end_id, capacity))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = by_part.select(F.col("length").alias("of_length"), F.col("part").alias("of_part"), (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranked, sequence, slots = dict.fromkeys(counts, 0), 0, []
    for filling, times in plan_packing(counts, capacity):
        offset = 0
        for length in filling:
            slots.append((length, ranked[length], sequence, offset))
            ranked[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rank = np.asarray(rank)
        at = np.searchsorted(keys, (np.asarray(length) << 48) + rank, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])], ["sequence_id", "offset"])

    return (pieces.join(before, (F.col("length") == F.col("of_length")) & (F.col("part") == F.col("of_part")))
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def word_tokenizer() -> str:
    """The word-piece vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
