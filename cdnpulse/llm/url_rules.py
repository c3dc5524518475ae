"""URL filters by cascades of Bloom filters.

A Bloom filter of the listed keys also answers yes for a few others. A second filter holds those
others, a third the listed keys that the second one claims, and so on until none is wrong. As the
cascade is built over all keys that the corpus holds, its answers there are exact, and looking a
key up needs no join. A cascade takes about 1.5 * log2(all keys / listed keys) + 5 bits a listed key.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.llm.common import stage, table

# host, path and verdict; a rule holds for the host, its subdomains and all paths that begin alike.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
MAX_BITS = 1 << 28  # of one filter: what tasks may hold in memory


class Cascade:
    """Filters as (bits in words of 64, number of bits, number of hash functions)."""

    def __init__(self) -> None:
        self.levels: list[tuple[Column, int, int]] = []

    def _bits(self, key: Column, level: int, size: int, hashes: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(f"{level}.{i}")), F.lit(size)) for i in range(hashes)]

    def _hit(self, key: Column, level: int) -> Column:
        words, size, hashes = self.levels[level]
        hit = F.lit(True)
        for bit in self._bits(key, level, size, hashes):
            hit = hit & (F.getbit(F.get(words, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1)
        return hit

    def add(self, keys: DataFrame, hashes: int) -> None:
        """A further level that holds all of `keys`."""
        level, size = len(self.levels), max(64, math.ceil(keys.count() * hashes / math.log(2)))
        if size > MAX_BITS:
            raise ValueError(f"{size} bits are too many for one filter; split the list of keys")
        bits = keys.select(F.explode(F.array(*self._bits(F.col("key"), level, size, hashes))).alias("bit"))
        word = F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word")
        rows = bits.groupBy((F.col("bit") / 64).cast("int").alias("place")).agg(word).toArrow()
        words = [0] * (size // 64 + 1)
        for place, value in zip(rows["place"].to_pylist(), rows["word"].to_pylist(), strict=True):
            words[place] = value
        self.levels.append((F.from_json(F.lit(json.dumps(words)), "array<bigint>"), size, hashes))

    def holds(self, key: Column, first: int = 0) -> Column:
        """Whether a key of the corpus is listed."""
        if first >= len(self.levels):
            return F.lit(False)
        return self._hit(key, first) & ~self.holds(key, first + 1)


def build_cascade(listed: DataFrame, corpus: DataFrame) -> Cascade:
    """A cascade for the `key` column of `listed`, exact for these keys and those of `corpus`."""
    listed = stage(listed.select("key").where("key is not null").distinct(), "listed-keys")
    others = stage(corpus.select("key").distinct().join(listed, "key", "left_anti"), "other-keys")
    cascade, ratio = Cascade(), others.count() / max(listed.count(), 1)
    held, wrong, hashes = listed, others, max(1, math.ceil(math.log2(max(ratio, 1))))
    while not held.isEmpty():
        cascade.add(held, hashes)
        claimed = wrong.where(cascade._hit(F.col("key"), len(cascade.levels) - 1))
        held, wrong, hashes = stage(claimed, "false-keys"), held, 1
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without "://"."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Each rule that could fit, longest first: every ending of the host with every listed length of path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths))
    pairs = F.flatten(F.transform(hosts, lambda h: F.transform(F.array_compact(starts), lambda p: F.struct(
        (-F.length(h) - F.length(p)).alias("order"), (-F.length(h)).alias("tie"), F.concat(h, p).alias("key")))))
    return F.transform(F.array_sort(pairs), lambda x: x.key)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_column: str = "page_id") -> DataFrame:
    """Per row: page_id, host, path, the longest rule that fits (or null), and its verdict.

    `rules` has host, path and verdict (allow or block). URLs that no rule fits, null and
    malformed ones among them, get `otherwise`. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    rules = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("length"), "verdict")
    lengths = sorted(r.length for r in rules.select("length").distinct().collect())
    pages = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    keyed = pages.withColumn("keys", _keys(F.col("host"), F.col("path"), lengths))
    corpus = stage(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    blocked = build_cascade(rules.where("verdict = 'block'"), corpus)
    allowed = build_cascade(rules.where("verdict = 'allow'"), corpus)
    rule = F.get(F.filter("keys", lambda k: blocked.holds(k) | allowed.holds(k)), F.lit(0))
    judged = keyed.select("page_id", "host", "path", rule.alias("rule"))
    verdict = F.when(F.col("rule").isNull(), otherwise).when(blocked.holds(F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("verdict", verdict)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may enter the corpus, and the rule that says so."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)
