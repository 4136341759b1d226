"""Allow and block rules for urls, looked up in a cascade of Bloom filters.

A rule is a host and the start of a path, such as ``example.com/en/``.  It fits
its host and all subdomains if the url's path starts with the rule's; of
several that fit, the longest wins.

A list of rules becomes a cascade: the first filter holds the listed keys, the
next one those keys of all urls that the first takes for listed by mistake, the
next one the listed keys that the second takes for such mistakes, and so on.
Over all keys that occur in the urls this is exact, without a join.  The first
filter is made so precise that it errs on fewer keys than there are rules, so
what each task gets is a few bytes for each rule, however many urls there are.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.words import mix

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class BloomFilter:
    """A set of keys, two 64-bit numbers each; it holds all of them and the share ``error`` of others."""

    def __init__(self, keys: np.ndarray, error: float, salt: int):
        self._hashes = max(1, ceil(-log(error, 2)))
        self._size = max(64, ceil(len(keys) * self._hashes / log(2)))
        self._salt = np.uint64(salt)
        self._bits = np.zeros(self._size, bool)
        self._bits[self._places(keys)] = True

    def _places(self, keys: np.ndarray) -> np.ndarray:
        keys = mix(keys + self._salt)
        steps = np.arange(self._hashes, dtype=np.uint64)
        return (keys[:, :1] + steps * (keys[:, 1:] | np.uint64(1))) % np.uint64(self._size)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return self._bits[self._places(keys)].all(axis=1)


class FilterCascade:
    """Exact membership in ``listed`` for all keys that ``mistaken_for`` has seen.

    ``mistaken_for(first)`` returns the unlisted keys that the first filter holds.
    """

    def __init__(self, listed: np.ndarray, error: float, mistaken_for):
        self._levels = [BloomFilter(listed, error, 0)]
        inside, outside = listed, mistaken_for(self._levels[0])
        while len(outside):
            self._levels.append(BloomFilter(outside, 0.5, len(self._levels)))
            inside, outside = outside, inside[self._levels[-1].holds(inside)]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        listed, open_keys = np.zeros(len(keys), bool), np.arange(len(keys))
        for depth, level in enumerate(self._levels):
            held = level.holds(keys[open_keys])
            listed[open_keys[~held]] = depth % 2 == 1
            open_keys = open_keys[held]
        listed[open_keys] = len(self._levels) % 2 == 1
        return listed


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or has no ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    rest = F.regexp_extract(url, "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def _keys(candidates: Column) -> list[Column]:
    return [F.transform(candidates, lambda x: F.xxhash64(x, F.lit(seed))) for seed in range(2)]


def _array(columns: list[pa.Array]) -> np.ndarray:
    return np.column_stack([x.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for x in columns])


def _first_held(cascade: FilterCascade):
    """A function that tells the place (from 1) of a row's first listed candidate, or 0."""

    @F.arrow_udf("int")
    def place(a: pa.Array, b: pa.Array) -> pa.Array:
        lengths = a.value_lengths().to_numpy(zero_copy_only=False)
        starts = np.cumsum(lengths) - lengths
        held = np.flatnonzero(cascade.holds(_array([a, b])))
        rows, first = np.unique(np.repeat(np.arange(len(a)), lengths)[held], return_index=True)
        places = np.zeros(len(a), np.int32)
        places[rows] = held[first] - starts[rows] + 1
        return pa.array(places)

    return place


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow", url_column: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule`` and ``verdict``; a column of such a name is replaced.

    ``rules`` maps ``host/path`` to a verdict.  A url that no rule fits has a
    null ``rule`` and the verdict ``default``.  Of rules equally long for one
    url, the first in the alphabet wins.
    """
    host, path = split_url(F.col(url_column))
    judged = pages.withColumns({"host": host, "path": path})
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    labels = F.split("host", r"\.")
    most = max(x.split("/")[0].count(".") for x in rules) + 1
    lengths = F.array(*(F.lit(x) for x in sorted({len(x) - x.index("/") for x in rules})))
    hosts = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - most + 1), F.size(labels)),
        lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."),
    )
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    fits = F.flatten(F.transform(hosts, lambda x: F.transform(starts, lambda y: F.concat(x, y))))
    fits = F.transform(F.array_sort(F.transform(fits, lambda x: F.struct((-F.length(x)).alias("n"), x.alias("rule")))), lambda x: x["rule"])
    keyed = judged.select("*", fits.alias("_fits"))

    spark = pages.sparkSession
    texts = spark.createDataFrame([(x,) for x in rules], "rule string")
    hashed = texts.select("rule", *(F.xxhash64("rule", F.lit(seed)).alias(f"h{seed}") for seed in range(2))).collect()
    all_keys = keyed.select(F.explode("_fits").alias("key"))
    universe = all_keys.agg(F.approx_count_distinct("key")).first()[0]

    places = {}
    for verdict in sorted(set(rules.values())):
        listed = np.array([(x.h0, x.h1) for x in hashed if rules[x.rule] == verdict], np.int64).view(np.uint64)
        own = [x for x in rules if rules[x] == verdict]

        def mistaken_for(first: BloomFilter) -> np.ndarray:
            @F.arrow_udf("boolean")
            def held(a: pa.Array, b: pa.Array) -> pa.Array:
                return pa.array(first.holds(np.column_stack([x.to_numpy().view(np.uint64) for x in (a, b)])))

            keys = all_keys.select("key", *(F.xxhash64("key", F.lit(seed)).alias(f"h{seed}") for seed in range(2)))
            mistakes = keys.where(held("h0", "h1")).where(~F.col("key").isin(own)).select("h0", "h1").distinct()
            return np.array([tuple(x) for x in mistakes.collect()], np.int64).reshape(-1, 2).view(np.uint64)

        cascade = FilterCascade(listed, min(0.5, len(listed) / max(1, universe)), mistaken_for)
        places[verdict] = _first_held(cascade)(*_keys(F.col("_fits")))

    placed = keyed.withColumns({f"_{x}": F.nullif(column, F.lit(0)) for x, column in places.items()})
    best = F.least(*(f"_{x}" for x in places)) if len(places) > 1 else F.col(f"_{next(iter(places))}")
    verdict = F.coalesce(*(F.when(F.col(f"_{x}") == best, F.lit(x)) for x in places), F.lit(default))
    found = placed.withColumns({"rule": F.try_element_at("_fits", best), "verdict": verdict})
    return found.drop("_fits", *(f"_{x}" for x in places))
