"""Ranked lexical search: the best documents for each query text.

Documents are vectors of term impacts over the queries' terms.  Each task orders
its vectors by length and cuts them into buckets.  A query skips a bucket when
the product of its own length and the longest vector's cannot reach its k-th
best score so far.  Inside a bucket the coordinates of the query's weightiest
terms bound each vector's score; whatever may still reach the k-th best is
scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_table, stored, text_slices
from quarry.llm.textarrays import word_hashes

LENGTH_SHARE = 75  # percent of a document's damping that depends on its length
_GAPS = np.ones(256, bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_BUCKET = 512  # vectors
_NO_ID = np.iinfo(np.int64).max  # stands for a null id while ranking, so it comes last


def term_lists(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of all texts, A-Z lower-cased, and where each text begins."""
    return word_hashes(texts, lower=True, spaces=_GAPS)


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_terms``, and place in ``vocabulary`` (sorted hashes) and count of each of its terms, for texts with a term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, bounds = term_lists(batch.column("text"))
            place = np.minimum(vocabulary.searchsorted(hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            cells, tf = np.unique(doc[known] * len(vocabulary) + place[known], return_counts=True)
            starts = np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = lambda values: pa.ListArray.from_arrays(pa.array(starts), pa.array(values.astype(np.int32)))
            some = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), lists(cells % len(vocabulary)), lists(tf)],
                                             ["doc_id", "n_terms", "terms", "counts"]).take(pa.array(some))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Ranking:
    """The k best documents of each query among all vectors seen."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int):
        """``queries`` holds the term places and integer weights of each query."""
        self.k, self.best = k, [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        self.least = np.ones(len(queries))  # scores must be above 0
        self.queries, self.lengths = [], np.zeros(len(queries))
        for q, (terms, weights) in enumerate(queries):
            order = np.argsort(-weights, kind="stable")
            terms, weights = terms[order], weights[order]
            squares = np.cumsum(weights.astype(float) ** 2)
            self.lengths[q] = math.sqrt(squares[-1]) if len(squares) else 0
            focus = int(np.searchsorted(squares, 0.99 * squares[-1])) + 1 if len(squares) else 0
            rest = math.sqrt(max(0.0, float((weights[focus:].astype(float) ** 2).sum())))
            self.queries.append((terms, weights, terms[:focus], weights[:focus].astype(np.float32), rest))

    def add(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Rank one bucket: a row of impacts for each document, whole numbers below 2**24."""
        squares = np.einsum("ij,ij->i", impacts, impacts, dtype=np.float64)
        longest = math.sqrt(squares.max(initial=0))
        for q in np.flatnonzero(self.lengths * longest * 1.0001 >= self.least):
            terms, weights, focus, focus_weights, rest = self.queries[q]
            at = impacts[:, focus]
            left = np.maximum(squares - np.einsum("ij,ij->i", at, at, dtype=np.float64), 0)
            bound = at @ focus_weights + rest * np.sqrt(left)
            some = np.flatnonzero(bound * 1.0001 >= self.least[q])
            if not len(some):
                continue
            scores = impacts[np.ix_(some, terms)].astype(np.int64) @ weights
            scores, found = np.concatenate((self.best[q][0], scores)), np.concatenate((self.best[q][1], ids[some]))
            order = np.lexsort((found, -scores))[: self.k]
            order = order[scores[order] > 0]
            self.best[q] = scores[order], found[order]
            if len(order) == self.k:
                self.least[q] = scores[order[-1]]


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query`` (place in ``texts``), ``doc_id`` and ``score`` of the k best documents of each task."""
    hashes, bounds = term_lists(pa.array(texts, pa.string()))
    vocabulary = np.unique(hashes) if len(hashes) else np.zeros(1, np.uint64)
    vectors = stored(term_vectors(docs, vocabulary))
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each query term at most
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) if df else 0 for df in held.tolist()], np.int64)
    queries = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        terms, times = np.unique(vocabulary.searchsorted(hashes[a:b]), return_counts=True)
        queries.append((terms, times * weight[terms]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(queries, k)
        for batch in batches:
            lists, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            terms, starts = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))).astype(np.int64)
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column("n_terms").to_numpy() * n_docs // n_terms
            doc = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            impact = 1_000_000_000 * counts // (1000 * counts + 8 * damping[doc])
            lengths = np.bincount(doc, impact.astype(float) ** 2, batch.num_rows)
            order, ids = np.argsort(-lengths, kind="stable"), batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for at in range(0, len(order), _BUCKET):
                some = order[at: at + _BUCKET]
                table = np.zeros((len(some), len(vocabulary)), np.float32)
                for i, d in enumerate(some.tolist()):
                    part = slice(starts[d], starts[d + 1])
                    table[i, terms[part]] = impact[part]
                ranking.add(ids[some], table)
        for q, (scores, found) in enumerate(ranking.best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), q)), pa.array(found, mask=found == _NO_ID), pa.array(scores)],
                                             ["query", "doc_id", "score"])

    return vectors.mapInArrow(rank, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 1 << 18) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for the text of each item.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A term weighs more the fewer documents hold it, and counts
    less in long documents.  Equal scores go to the smaller ``doc_id``; scores
    of 0 are left out, so null and empty texts on either side give no rows.
    Whole texts are read.  Repeated rows of ``items`` count once, and different
    texts under one ``item_id`` are ranked as one text; each row of ``docs``
    counts as a document of its own.  Items are answered in blocks of about
    ``block_bytes`` of text, each in one pass over the documents.
    """
    spark = docs.sparkSession
    items = (items.select("item_id", F.col("text").cast("string")).filter("text is not null").distinct()
             .groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = total // block_bytes + 1, None
    for i in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()
        if not rows:
            continue
        names = spark.createDataFrame([(q, r["item_id"]) for q, r in enumerate(rows)], f"of long, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        part = (_search_block(docs, [r["text"] for r in rows], k).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                .join(names, F.col("query") == F.col("of")).select("item_id", "rank", "doc_id", "score"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
