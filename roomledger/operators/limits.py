"""Rate-limit rules written as ``count/unit``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.columns import strip_text

# Window length in seconds of each accepted unit spelling (after lower-casing).
UNIT_SECONDS = {
    "s": 1,
    "sec": 1,
    "second": 1,
    "seconds": 1,
    "m": 60,
    "min": 60,
    "minute": 60,
    "minutes": 60,
    "h": 3600,
    "hour": 3600,
    "hours": 3600,
    "d": 86400,
    "day": 86400,
    "days": 86400,
}

DEFAULT_SCOPE = "default"


@dataclass(frozen=True)
class Limit:
    """At most ``max_hits`` per ``window_seconds`` per client, on routes of ``scope``."""

    scope: str
    max_hits: int
    window_seconds: int
    rule_id: int | None = None
    rule_order: int = 0

    @property
    def bucket(self) -> tuple[str, int, int]:
        """Rules of equal scope, count and window share one count."""
        return (self.scope, self.max_hits, self.window_seconds)


# Limits the dashboard applies when no rule table is given: 100 per minute per client
# on every route, then 5 per minute on login.
BUILT_IN_LIMITS = (
    Limit(DEFAULT_SCOPE, 100, 60),
    Limit("/api/auth/login", 5, 60),
)


def parse_limit_rules(rules: DataFrame) -> DataFrame:
    """Parse ``limit_text`` into ``max_hits`` and ``window_seconds``; flag malformed rules.

    The text is split at its first ``/``; the count must be ASCII digits, the unit one
    of :data:`UNIT_SECONDS` (case and surrounding white space ignored). A count that does not fit
    a 64-bit integer makes the rule malformed.
    """
    text = F.col("limit_text")
    slash = F.instr(text, "/")
    count_text = strip_text(F.substring_index(text, "/", 1))
    unit_text = F.lower(strip_text(text.substr(slash + 1, F.length(text))))
    units = F.create_map(*[x for k, v in UNIT_SECONDS.items() for x in (F.lit(k), F.lit(v).cast("long"))])
    seconds = F.try_element_at(units, unit_text)
    hits = F.when(count_text.rlike(r"^[0-9]+\z"), count_text.try_cast("bigint"))
    valid = (slash > 0) & hits.isNotNull() & seconds.isNotNull()
    return rules.select(
        "rule_id",
        "scope",
        "rule_order",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, hits).alias("max_hits"),
        F.when(valid, seconds).alias("window_seconds"),
    )


def valid_limits(parsed: DataFrame) -> list[Limit]:
    """The valid rules as :class:`Limit` values, for a throttle to carry to its tasks.

    Rules are configuration that people write, a few for each route; equal rules of a scope
    share one count, so all of them travel with the tasks.
    """
    chosen = parsed.where("valid").select("rule_id", "scope", "rule_order", "max_hits", "window_seconds")
    return [
        Limit(r["scope"], int(r["max_hits"]), int(r["window_seconds"]), int(r["rule_id"]), int(r["rule_order"]))
        for r in chosen.toLocalIterator()
    ]
