"""Find documents whose sets of word shingles are nearly equal.

Documents are first partitioned into groups that min-hash bands hold together.
Inside a group, a token-group matrix keeps the union of each subgroup's
shingles: a document opens only subgroups whose union overlaps it enough, and
compares itself there only with documents it is not yet connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, settled, text_slices, wrapped
from quarry.llm.components import connected
from quarry.llm.textarrays import mix, shingle_sets

#: A pair of similarity 0.8 shares none of the 40 bands of six with a probability of 6e-6, one of 0.85 with 6e-9.
BANDS, ROWS = 40, 6
_FACTORS = np.random.default_rng(11).integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """A hash for each band of min-hashes of a non-empty set."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(small), 4096):
        np.minimum(least, (_FACTORS[:, None] * small[None, at: at + 4096]).min(axis=1), out=least)
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return keys.view(np.int64)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label for each sorted, non-empty set; linked sets, directly or through others, share it."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    tokens, token = np.unique(np.concatenate(sets), return_inverse=True)
    firsts, group = np.unique([s[0] for s in sets], return_inverse=True)  # similar sets mostly share their smallest hash
    members = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])
    matrix = np.unique(token * len(firsts) + np.repeat(group, sizes))
    starts = np.searchsorted(matrix, np.arange(len(tokens) + 1) * len(firsts))
    matrix %= len(firsts)
    labels, mark = np.arange(n), np.zeros(len(tokens), bool)
    for q in range(n):
        own = token[bounds[q]: bounds[q + 1]]
        counts = starts[own + 1] - starts[own]
        ends = np.cumsum(counts)
        overlap = np.bincount(matrix[np.arange(ends[-1]) + np.repeat(starts[own] - ends + counts, counts)], minlength=len(firsts))
        mark[own] = True
        for g in np.flatnonzero(100 * overlap >= percent * sizes[q]):
            near = members[g][members[g] < q]
            near = near[(labels[near] != labels[q]) & (100 * np.minimum(sizes[near], sizes[q]) >= percent * np.maximum(sizes[near], sizes[q]))]
            for c in near:
                if labels[c] != labels[q]:
                    common = np.count_nonzero(mark[token[bounds[c]: bounds[c + 1]]])
                    if 100 * common >= percent * (sizes[q] + sizes[c] - common):
                        labels[labels == labels[c]] = labels[q]
        mark[own] = False
    return labels


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, block: int = 1_500_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents link when their distinct shingles of ``width`` words, without
    regard to the case of A-Z, have ``percent`` of their union in common.  The
    component is the smallest ``doc_id`` reachable by links.  Documents without
    words link with nothing.  Rows that repeat a ``doc_id`` count as one
    document.  Groups of more than ``block`` shingles are compared block against
    block, by separate tasks.
    """
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = list(shingle_sets(batch.column("text"), width))
            sums = np.array([(mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64)) for s in found], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in found], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                 pa.array([band_keys(s) if len(s) else [] for s in found], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    seen = settled(rows.mapInArrow(sketches, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>"))
    same = ["n_shingles", "sum_a", "sum_b"]
    firsts = seen.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min("bands").alias("bands"))
    firsts = settled(firsts)
    held = firsts.select("first_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = held.groupBy(F.col("band").alias("of_band")).agg(F.min("first_id").alias("b"), F.max("first_id").alias("last")).filter("b < last")
    groups = connected(held.join(hubs, F.col("band") == F.col("of_band")).select(F.col("first_id").alias("a"), "b"))
    sizes = (groups.join(firsts.select("first_id", "n_shingles"), F.col("node") == F.col("first_id"))
             .groupBy(F.col("component").alias("of")).agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks")))
    placed = (groups.join(sizes, F.col("component") == F.col("of"))
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def links(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table["text"], width))
        some = [i for i, s in enumerate(sets) if len(s)]
        ids = np.asarray(table["doc_id"])[some]
        labels = linked_sets([sets[i] for i in some], percent) if some else np.empty(0, np.int64)
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(ids[labels], pa.int64())})

    edges = (rows.join(placed, F.col("doc_id") == F.col("node")).groupBy("component", "i", "j")
             .applyInArrow(links, "a long, b long"))
    found = connected(edges)
    classes = (firsts.join(found, F.col("first_id") == F.col("node"), "left")
               .select(*(F.col(c).alias(f"of_{c}") for c in same), F.coalesce("component", "first_id").alias("component_id")))
    return (seen.drop("bands").join(classes, [F.col(c) == F.col(f"of_{c}") for c in same], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return near_copies(read_table(spark, data_dir, "documents"), width=4, percent=85)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of near copies, with unchanged columns.

    Different texts under one ``doc_id`` count as different documents, as do
    those without an id, which come after all others.  Rows that repeat both
    ``doc_id`` and text are reduced to one.
    """
    key = F.xxhash64("doc_id", "text")
    ids = docs.select(key.alias("key"), F.col("doc_id").alias("id")).distinct()
    groups = near_copies(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("of_key"), "component_id").distinct()
    stay = (groups.join(ids, F.col("of_key") == F.col("key")).groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")).select(F.col("first.key").alias("stays")))
    own = F.xxhash64("row.doc_id", "row.text")
    return wrapped(docs).join(stay, own == F.col("stays"), "left_semi").select("row.*").dropDuplicates(["doc_id", "text"])
