"""Group spelling variants: frequent words that differ by one letter.

One inserted, deleted or replaced letter moves a word's vector of letter counts
by a squared distance of at most two.  Words of equal and adjacent length are
compared block by block with a matrix product of those vectors, and the pairs
that remain are verified letter by letter.

A block holds the words with the same number of letters of each of a few
groups of the alphabet.  One edit changes at most two of these numbers, by one,
so each word visits only the few blocks that can hold a neighbour.  Large
blocks are split, and their parts are compared by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import settled

GROUPS = 5  # groups of the alphabet
_BITS = 12  # of a block's key for each group; counts wrap around, which keeps a word's blocks apart
_FOLDS = 64  # code points counted together; folding can only bring vectors closer
_CELLS = 1 << 22  # of a matrix held at a time


def document_words(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """``doc_id`` and ``word`` for each run of at least ``least_length`` Latin letters in whole texts; only A-Z are lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", upper, upper.lower()).alias("word"))


def letter_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word, padded with at least one zero, and the lengths."""
    lengths = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.zeros((len(words), int(lengths.max(initial=0)) + 1), np.uint32)
    rows = np.repeat(np.arange(len(words)), lengths)
    out[rows, np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = codes
    return out, lengths


def block_keys(words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The block of each word, and the other blocks it visits to meet each neighbour once.

    A word visits the blocks of words one letter longer, and of words that have
    a letter of an earlier group in place of one of a later group.
    """
    letters, lengths = letter_table(words)
    counts = np.stack([((letters % GROUPS == g) & (letters > 0)).sum(axis=1) for g in range(GROUPS)], axis=1)
    bits = np.arange(GROUPS) * _BITS
    key = lambda c: ((c % (1 << _BITS)) << bits).sum(axis=1)
    one = np.eye(GROUPS, dtype=np.int64)
    longer = [key(counts + one[g]) for g in range(GROUPS)]
    replaced = [np.where(counts[:, b] > 0, key(counts + one[a] - one[b]), -1) for a in range(GROUPS) for b in range(a + 1, GROUPS)]
    return key(counts), longer + replaced


def near_words(words: list[str], n: np.ndarray, visits: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words with neighbours in a block: position, number of neighbours, and position of the most frequent one.

    ``visits`` marks words that are compared with all others, the unmarked
    owners of the block; ``home`` marks visitors that are owners too.
    """
    rank = pc.rank(pa.array(words), tiebreaker="dense").to_numpy().astype(np.int64)
    letters, lengths = letter_table(words)
    ends, _ = letter_table([w[::-1] for w in words])
    counts = np.zeros((len(words), _FOLDS), np.float32)
    rows, places = np.nonzero(letters)
    np.add.at(counts, (rows, letters[rows, places] % _FOLDS), 1)
    squares = (counts * counts).sum(axis=1)
    owners, visitors = np.flatnonzero(~visits), np.flatnonzero(visits)
    pairs = [np.empty((2, 0), np.int64)]
    step, check = max(1, _CELLS // max(len(owners), 1)), max(1, _CELLS // letters.shape[1])
    for at in range(0, len(visitors), step):
        some = visitors[at: at + step]
        distance = squares[some][:, None] + squares[owners][None, :] - 2 * (counts[some] @ counts[owners].T)
        i, j = np.nonzero(distance < 2.5)
        i, j = some[i], owners[j]
        fresh = np.where(home[i], rank[i] < rank[j], True)
        i, j = i[fresh], j[fresh]
        for k in range(0, len(i), check):
            a, b = i[k: k + check], j[k: k + check]
            # The equal letters at both ends must cover all but one letter of the longer word.
            same = (letters[a] != letters[b]).argmax(axis=1) + (ends[a] != ends[b]).argmax(axis=1)
            near = same >= np.maximum(lengths[a], lengths[b]) - 1
            pairs.append(np.stack((a[near], b[near])))
    a, b = np.concatenate(pairs, axis=1)
    of, near = np.concatenate((a, b)), np.concatenate((b, a))
    order = np.lexsort((rank[near], -n[near], rank[of]))
    of, near = of[order], near[order]
    starts = np.flatnonzero(np.diff(rank[of], prepend=-1))
    return of[starts], np.diff(starts, append=len(of)), near[starts]


def neighbours(words: DataFrame, block: int = 4096) -> DataFrame:
    """``word``, ``n_near``, ``near`` and ``near_n`` of each word that is one edit away from another.

    ``words`` has distinct ``word`` and their frequency ``n``.  ``near`` is the
    most frequent neighbour, the first in code-point order of equal ones.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, others = block_keys(batch.column("word").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word"), batch.column("n"), pa.array(own), pa.array(np.stack((own, *others), axis=1).tolist(), pa.list_(pa.int64()))],
                    ["word", "n", "own", "visited"])

    placed = settled(words.select("word", "n").mapInArrow(place, "word string, n long, own long, visited array<long>"))
    visits = placed.select("word", "n", "own", F.explode("visited").alias("at"))
    parts = lambda rows, key, name, size: rows.groupBy(F.col(key).alias("block")).agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    split = parts(placed, "own", "owner_parts", block).join(parts(visits, "at", "visitor_parts", 4 * block), "block")
    part = lambda of: F.pmod(F.xxhash64("word"), F.col(of)).cast("int")
    each = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    rows = (visits.join(split, F.col("at") == F.col("block"))
            .select("block", each("owner_parts").alias("i"), part("visitor_parts").alias("j"), "word", "n",
                    F.lit(True).alias("visits"), (F.col("own") == F.col("at")).alias("home"))
            .unionByName(placed.join(split, F.col("own") == F.col("block"))
                         .select("block", part("owner_parts").alias("i"), each("visitor_parts").alias("j"), "word", "n",
                                 F.lit(False).alias("visits"), F.lit(False).alias("home"))))

    def compare(group: pa.Table) -> pa.Table:
        column = lambda name: group[name].to_numpy()
        words = group["word"].combine_chunks()
        of, count, near = near_words(words.to_pylist(), column("n"), column("visits"), column("home"))
        return pa.table({"word": words.take(pa.array(of)), "n_near": pa.array(count, pa.int64()),
                         "near": words.take(pa.array(near)), "near_n": pa.array(column("n")[near], pa.int64())})

    # Dealt by part: a shuffle by block alone would bring all parts of a large block to one task.
    return (rows.repartition("block", "i", "j").groupBy("block", "i", "j").applyInArrow(compare, "word string, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("m"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.m")).alias("near_n")))


def followed(links: DataFrame) -> DataFrame:
    """``of`` and ``root``: the end of the chain of ``word`` -> ``form`` that starts at each word."""
    ends = settled(links.select(F.col("word").alias("of"), F.col("form").alias("root")))
    while True:
        onward = ends.select(F.col("of").alias("via"), F.col("root").alias("beyond"))
        ends = settled(ends.join(onward, F.col("root") == F.col("via"), "left")
                       .select("of", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        if ends.filter("moved").isEmpty():
            return ends.drop("moved")


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each frequent word with the commoner word it is probably a variant of.

    ``words`` has one row per occurrence of ``word``; other columns are ignored,
    as are nulls and words of fewer than ``least_length`` letters or
    ``least_count`` occurrences.  ``form`` is the most frequent word one edit
    away (the first in code-point order of equal ones) if it is at least
    ``ratio`` times as frequent, else null.  ``root`` follows forms to the last,
    and is the word itself without a form.  No words give no rows.
    """
    counted = settled(words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                      .filter(F.col("n") >= least_count))
    found = neighbours(counted).withColumnRenamed("word", "of_word")
    is_form = F.col("near_n") >= ratio * F.col("n")
    formed = settled(counted.join(found, F.col("word") == F.col("of_word"), "left")
                     .select("word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                             F.when(is_form, F.col("near_n")).alias("form_n")))
    roots = followed(formed.filter("form is not null"))
    return (formed.join(roots, F.col("word") == F.col("of"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
