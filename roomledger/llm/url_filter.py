"""URL rules looked up in a cascade of Bloom filters.

A rule is a host and a beginning of the path, like ``example.net/en/``; it fits the host and all
its subdomains. A URL's keys are its host and parent domains, each with every path beginning that is
as long as some rule's. The cascade tells which keys are rules: its first filter holds the rules,
the next one the other keys of the corpus that the first lets pass, the next the rules that this
one lets pass, and so on until nothing passes wrongly. It is built over all keys of the corpus, so
for these the answer is exact. Only keys that the first filter lets pass are compared with the rules.
Of two fitting rules of equal length, the one with the longer host counts.

Only SQL functions run over the URLs. A null URL, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.tables import stored

#: Bits and hash functions for each key in a filter.
BITS_PER_KEY = 12
HASHES = 5
#: Least bits of a filter.
LEAST_BITS = 256


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z in lower case, and path, of a URL."""
    rest = F.coalesce(F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit, the longest first."""
    labels = F.split(host, r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.lit(sorted(lengths)), lambda n: n <= F.length(path))
    both = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda n: F.concat(d, F.substring(path, F.lit(1), n)))))
    order = lambda a, b: F.length(b) - F.length(a)
    return F.array_sort(F.array_distinct(F.filter(both, lambda k: k != "")), order)


def _positions(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(size)) for k in range(HASHES)]


class Cascade:
    """Bloom filters as bytes; filters of even number hold listed keys."""

    def __init__(self):
        self.levels: list[bytes] = []

    def passes(self, key: Column, level: int) -> Column:
        """Whether the filter of a level lets a key pass."""
        bits, found = self.levels[level], F.lit(True)
        for at in _positions(key, level, len(bits) * 8):
            byte = F.conv(F.hex(F.substring(F.lit(bits), (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
            found &= F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1
        return found

    def listed(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: the first filter that stops it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            answer = F.when(~self.passes(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer

    def add(self, held: DataFrame, count: int) -> None:
        """Append a filter that holds the column ``key`` of ``held``."""
        size = -(-max(LEAST_BITS, count * BITS_PER_KEY) // 8) * 8
        level = len(self.levels)
        at = held.select(F.explode(F.array(*_positions(F.col("key"), level, size))).alias("at"))
        set_ = at.groupBy(F.shiftright("at", 3).alias("byte")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("at").bitwiseAND(F.lit(7)).cast("int"))).alias("bits"))
        bits = bytearray(size // 8)
        for row in set_.toLocalIterator():  # the filter itself: BITS_PER_KEY bits a key
            bits[row["byte"]] = row["bits"]
        self.levels.append(bytes(bits))


def build(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade exact for every ``key`` of ``universe`` (all keys of the corpus) and of ``listed``."""
    cascade = Cascade()
    listed = stored(listed.select("key").distinct(), "listed-keys")
    count = listed.count()
    if not count:
        return cascade
    cascade.add(listed, count)
    # Only the few keys that the first filter lets pass meet the list.
    passing = universe.select("key").where(cascade.passes(F.col("key"), 0)).distinct()
    held, other = stored(passing.join(listed, "key", "left_anti"), "passing-keys"), listed
    while count := held.count():
        cascade.add(held, count)
        wrong = stored(other.where(cascade.passes(F.col("key"), len(cascade.levels) - 1)), "passing-keys")
        held, other = wrong, held
    return cascade


def judge(pages: DataFrame, block: list[str], allow: list[str], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, or null) and ``verdict``.

    The verdict is ``block`` or ``allow`` as the rule says; where no rule fits, the URL is not on
    any list and is allowed.
    """
    spark = pages.sparkSession
    rules = [r for r in {*block, *allow}]
    lengths = sorted({len(r[r.find("/") :]) if "/" in r else 0 for r in rules})
    host, path = host_and_path(F.col(url))
    parted = pages.withColumns({"host": host, "path": path})
    candidates = keys(F.col("host"), F.col("path"), lengths)
    universe = parted.select(F.explode(candidates).alias("key"))
    listed = spark.createDataFrame([(r,) for r in rules], "key string")
    blocked = build(spark.createDataFrame([(r,) for r in block], "key string"), universe.union(listed))
    allowed = build(spark.createDataFrame([(r,) for r in allow], "key string"), universe.union(listed))
    fitting = F.filter(candidates, lambda k: blocked.listed(k) | allowed.listed(k))
    judged = parted.withColumn("rule", F.get(fitting, F.lit(0)))
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked.listed(F.col("rule")), "block").otherwise("allow"))
