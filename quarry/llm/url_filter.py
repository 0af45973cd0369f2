"""Judge urls: explicit host and path rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It is trained in the calling process from a small labelled table of urls,
and scores Arrow batches inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table
from quarry.llm.textarrays import shingle_hashes, text_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules as (verdict, host and path).  A rule fits its host, all subdomains, and paths that start with its path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Made-up site names for common kinds of site; each is joined with several prefixes, domains and paths.
UNWANTED_HOSTS = (
    "royal-casino", "casinoplanet", "jackpot-slots", "pokerstation", "sportsbetting-tips", "bet-and-win-big",
    "discount-pharmacy", "buy-viagra", "diet-pills-shop", "noprescription-meds", "hot-adult-chat", "adultvideos",
    "free-porn-tube", "sexcams-live", "spam-blog-network", "seo-spam-links", "ad-tracker", "banner-ads-server",
    "instant-payday-loan", "cheap-replica-watches", "free-prize-claim", "get-rich-crypto")
WANTED_HOSTS = (
    "town-library", "local-history", "riverside-school", "evening-news", "kitchen-recipes", "open-statistics",
    "university", "garden-society", "python-tutorial", "weather-service", "music-academy", "art-museum",
    "hospital", "mountain-hiking", "chess-club", "astronomy-today", "stadtarchiv", "wanderfreunde", "rathaus-lindental",
    "bibliotheque", "lejardinier", "patrimoine-rural", "ayuntamiento", "cuadernos-de-viaje", "recetas-caseras",
    "railway-timetable", "translation-notes", "carpentry-forum", "birdwatchers", "physics-lectures", "theatre-review",
    "parents-association", "northern-harbour", "thornbury", "ellerton", "anderwick")
_PREFIXES = ("", "www.", "blog.", "m.")
_DOMAINS = (".example.com", ".example.org", ".example.net")
_PATHS = ("/", "/en/12", "/de/340.html", "/fr/771/", "/es/58")


def labelled_urls() -> list[tuple[str, str, int]]:
    """The training table: host, path and 1 for unwanted, with each host under every prefix and one path for each."""
    return [(prefix + host + _DOMAINS[(i + j) % len(_DOMAINS)], _PATHS[(i + j) % len(_PATHS)], label)
            for label, hosts in ((1, UNWANTED_HOSTS), (0, WANTED_HOSTS))
            for i, host in enumerate(hosts) for j, prefix in enumerate(_PREFIXES)]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as a struct of verdict and rule, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r[1]), -len(r[1].partition("/")[0]), r[1]))
    return F.coalesce(*(F.when(_rule_fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
                        for verdict, rule in ordered))


@dataclass(frozen=True)
class UrlModel:
    """Weights of hashed character n-grams; hosts and paths have slots of their own."""

    weights: np.ndarray
    bias: float
    widths: tuple[int, ...] = (3, 4, 5)

    def features(self, hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, slot and value of every n-gram; each part of a url has unit length."""
        found = []
        half = np.uint64(len(self.weights) // 2)
        for part, texts in enumerate((hosts, paths)):
            raw, ends = text_bytes(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(ends))
            rows, slots = [], []
            for width in self.widths:
                hashes = shingle_hashes(raw.astype(np.uint64) + np.uint64(256 * width), width)
                inside = owner[: len(hashes)] == owner[width - 1:]
                rows.append(owner[: len(hashes)][inside])
                slots.append((hashes[inside] % half + np.uint64(part) * half).astype(np.int64))
            row, slot = np.concatenate(rows), np.concatenate(slots)
            counts = np.bincount(row, minlength=len(texts))
            found.append((row, slot, 1 / np.sqrt(counts[row])))
        return tuple(np.concatenate(x) for x in zip(*found))

    def score(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Probability that each url is unwanted."""
        row, slot, value = self.features(hosts, paths)
        return 1 / (1 + np.exp(-self.bias - np.bincount(row, self.weights[slot] * value, len(hosts))))


def train_url_model(table: Sequence[tuple[str, str, int]], slots: int = 1 << 15, steps: int = 400,
                    rate: float = 20.0, decay: float = 1e-5) -> UrlModel:
    """Fit by gradient descent; ``table`` holds host, path and label, and is small by design."""
    hosts, paths, labels = (list(x) for x in zip(*table))
    target = np.array(labels, float)
    model = UrlModel(np.zeros(slots), 0.0)
    row, slot, value = model.features(pa.array(hosts), pa.array(paths))
    weights, bias = np.zeros(slots), 0.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-bias - np.bincount(row, weights[slot] * value, len(target)))) - target
        weights -= rate * (np.bincount(slot, error[row] * value, slots) / len(target) + decay * weights)
        bias -= rate * error.mean()
    return UrlModel(weights, bias)


def judge_urls(pages: DataFrame, model: UrlModel, rules: Sequence[tuple[str, str]] = RULES,
               limit: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``spam_score`` of each page.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored and repeated
    rows are judged one by one.  A null url has an empty host and path, which no
    rule fits, and is left to the classifier.
    """
    @F.arrow_udf("double")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(model.score(hosts, paths))

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return (parts.select("*", matching_rule(rules).alias("fit"), score("host", "path").alias("spam_score"))
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("spam_score") >= limit, "block").otherwise("allow")).alias("verdict"),
                    "spam_score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_table(spark, data_dir, "pages"), train_url_model(labelled_urls()))
