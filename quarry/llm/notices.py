"""Find license phrases and short license notices in texts, misspelt ones included.

A notice of length n may differ in up to n // 12 characters.  Cut into one piece
more than that, at least one piece stands unchanged in the text, so exact
pieces, all sought in one pass, locate every candidate.  The ``regex`` library
then matches the whole notice around it within the same number of errors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, text_slices

#: Words that name a license wherever they stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common license notices, lower-cased and without punctuation.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a creative commons": "creative commons",
    "licensed under cc by": "creative commons",
}
PLACE = "label string, kind string, first_word long, last_word long, edits int, similarity double"
_KEPT = set(range(0x30, 0x3A)) | set(range(0x41, 0x5B)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
_FOLD = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if b in _KEPT else 0x20 for b in range(256))


def allowed_edits(notice: str) -> int:
    """How many characters of a notice may be changed, missing or added."""
    return len(notice) // 12


class NoticeFinder:
    """Finds the places of phrases (exact) and notices (within their allowed edits) in one text at a time."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]):
        self.phrases, self.notices = list(phrases.items()), list(notices.items())
        seeds = defaultdict(list)
        for i, (phrase, _) in enumerate(self.phrases):
            seeds[f" {phrase} "].append((i, -1))
        for i, (notice, _) in enumerate(self.notices):
            cuts = np.linspace(0, len(notice), allowed_edits(notice) + 2).astype(int).tolist()
            for a, b in zip(cuts, cuts[1:]):
                seeds[notice[a:b]].append((i, a))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()
        patterns = [regex.compile(f"(?e)(?:{regex.escape(n, literal_spaces=True)}){{e<={allowed_edits(n)}}}") for n, _ in self.notices]
        # Copies of a passage bring the same stretch again and again.
        self.match = lru_cache(4096)(lambda i, part: [(*m.span(), sum(m.fuzzy_counts)) for m in patterns[i].finditer(part)])

    def places(self, text: str | None) -> tuple[int, list[tuple]]:
        """Number of words of a text, and its places, each shaped like ``PLACE``."""
        words = (text or "").encode().translate(_FOLD).split()
        line = f" {b' '.join(words).decode()} "
        found, starts = [], defaultdict(list)
        for end, (length, uses) in self.seeds.iter(line):
            for i, offset in uses:
                if offset < 0:
                    found.append((self.phrases[i][1], "phrase", end - length + 1, end, 0, 1.0))
                else:
                    starts[i].append(end - length + 1 - offset)
        for i, at in starts.items():
            notice, label = self.notices[i]
            slack = allowed_edits(notice)
            for a, b in _joined(sorted(at), len(notice), slack):
                a = max(a, 0)
                for first, last, edits in self.match(i, line[a:b]):
                    found.append((label, "notice", a + first, a + last, edits, 1 - edits / len(notice)))
        if not found:
            return len(words), []
        gaps = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
        firsts = np.searchsorted(gaps, [f[2] for f in found], side="right") - 1
        lasts = np.searchsorted(gaps, [f[3] for f in found], side="left") - 1
        return len(words), sorted((f[0], f[1], max(int(a), 0), int(b), f[4], f[5]) for f, a, b in zip(found, firsts, lasts))


def _joined(starts: list[int], length: int, slack: int) -> Iterator[tuple[int, int]]:
    """Stretches that hold every notice starting near one of ``starts``; overlapping ones are joined."""
    begin = end = None
    for s in starts:
        if end is not None and s - slack <= end:
            end = s + length + slack
            continue
        if end is not None:
            yield begin, end
        begin, end = s - slack, s + length + slack
    if end is not None:
        yield begin, end


def find_notices(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` of every row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A place has a label, its first and last word (from 0), the
    number of edits and the similarity.  Null and empty texts have no words and
    no places.  Texts of any length are read whole.  Repeated rows each give a
    row, an empty table gives none, and other columns are ignored.
    """
    phrases, notices = dict(phrases), dict(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(phrases, notices)
        kind = pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                   ("edits", pa.int32()), ("similarity", pa.float64())]))
        names = [f.name for f in kind.value_type]
        for batch in text_slices(batches):
            found = [finder.places(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[dict(zip(names, p)) for p in places] for _, places in found], kind)], ["doc_id", "n_words", "places"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, n_words long, places array<struct<{PLACE.replace(' ', ':').replace(',:', ',')}>>")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names, by exact phrases and by notices that may be misspelt.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    phrases alone.  ``score`` is the similarity of the closest place, 0 without any.
    """
    base = F.filter("places", lambda p: p["kind"] == "phrase")
    starts = F.transform(base, lambda p: p["first_word"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return find_notices(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["similarity"])), F.lit(0.0)).alias("score"))
