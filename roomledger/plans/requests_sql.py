"""Reference SQL of the throttle jobs: a recursive walk over each client's hits.

The walk carries, per rule bucket, the list of recorded hit times and decides one hit per
step, exactly as the rules read: expire hits at least a window old, reject when the
bucket is full, otherwise record. It is a slow, literal statement of the rule for DuckDB.
"""

from __future__ import annotations

from roomledger.plans.tables_sql import CLIENT_KEYS

# (rule_id, scope, max_hits, window_seconds) in check order: the default scope first,
# then each route's own rules, each by rule order.
BUILT_IN_RULES = [(None, "default", 100, 60), (None, "/api/auth/login", 5, 60)]
DAILY_RULES = [(None, "default", 3, 86400)]
# The valid rows of the rate-limit rule table (count/unit parsed).
CONFIGURED_RULES = [
    (1, "default", 100, 60),
    (10, "default", 5000, 86400),
    (2, "/api/auth/login", 5, 60),
    (3, "/api/auth/login", 20, 3600),
    (4, "/api/services", 30, 1),
    (7, "/api/health", 1000, 86400),
]


def _step(rules: list, logs_in: list[str]) -> tuple[list[str], list[str]]:
    buckets = list(dict.fromkeys((scope, n, w) for _, scope, n, w in rules))
    current = dict(zip(buckets, logs_in))
    cols, rejected = [], []
    for i, (rule_id, scope, n, w) in enumerate(rules):
        b = (scope, n, w)
        applies = "TRUE" if scope == "default" else f"o.route = '{scope}'"
        alive = f"NOT ({' OR '.join(rejected)})" if rejected else "TRUE"
        cols.append(f"list_filter({current[b]}, lambda x: o.t - x < {w * 1_000_000}) AS live_{i}")
        cols.append(f"({applies}) AND ({alive}) AND len(live_{i}) >= {n} AS rej_{i}")
        cols.append(
            f"CASE WHEN ({applies}) AND ({alive}) AND NOT rej_{i} THEN list_append(live_{i}, o.t) "
            f"ELSE live_{i} END AS log_{buckets.index(b)}_{i}"
        )
        current[b] = f"log_{buckets.index(b)}_{i}"
        rejected.append(f"rej_{i}")
    admitted = f"NOT ({' OR '.join(rejected)})"
    by = "CASE " + " ".join(
        f"WHEN rej_{i} THEN {rid if rid is not None else 'NULL'}" for i, (rid, _, _, _) in enumerate(rules)
    ) + " END"
    retry = "CASE " + " ".join(
        f"WHEN rej_{i} THEN ({w * 1_000_000} - (o.t - live_{i}[1]) + 999999) // 1000000"
        for i, (_, _, _, w) in enumerate(rules)
    ) + " END"
    cols += [
        f"{admitted} AS admitted",
        f"CAST({by} AS BIGINT) AS rejected_by",
        f"CAST({retry} AS BIGINT) AS retry_after_s",
    ]
    finals = [f"{current[b]} AS log_{k}" for k, b in enumerate(buckets)]
    return cols, finals


def throttle_sql(rules: list, with_rule: bool = True, hits_filter: str = "TRUE") -> str:
    buckets = list(dict.fromkeys((scope, n, w) for _, scope, n, w in rules))
    empty = ["CAST([] AS BIGINT[])"] * len(buckets)
    base_cols, base_logs = _step(rules, empty)
    rec_cols, rec_logs = _step(rules, [f"w.log_{k}" for k in range(len(buckets))])
    keep = "o.event_id, o.client, o.rn"
    out = "event_id, client, admitted, " + ("rejected_by, " if with_rule else "") + "retry_after_s"
    return f"""WITH RECURSIVE c AS ({CLIENT_KEYS}),
o AS (
  SELECT h.event_id, c.client, h.route, epoch_us(h.ts) AS t,
         row_number() OVER (PARTITION BY c.client ORDER BY epoch_us(h.ts), h.event_id) AS rn
  FROM hits h JOIN c USING (event_id)
  WHERE {hits_filter}
),
walk AS (
  SELECT {keep}, admitted, rejected_by, retry_after_s, {", ".join(f"log_{k}" for k in range(len(buckets)))} FROM (
    SELECT o.*, {", ".join(base_cols)}, {", ".join(base_logs)} FROM o WHERE o.rn = 1
  ) o
  UNION ALL
  SELECT {keep}, admitted, rejected_by, retry_after_s, {", ".join(f"log_{k}" for k in range(len(buckets)))} FROM (
    SELECT o.*, {", ".join(rec_cols)}, {", ".join(rec_logs)}
    FROM walk w JOIN o ON o.client = w.client AND o.rn = w.rn + 1
  ) o
)
SELECT {out} FROM walk"""


THROTTLE_DEFAULT_LIMITS = throttle_sql(BUILT_IN_RULES, with_rule=False)
THROTTLE_DAILY_LIMIT = throttle_sql(DAILY_RULES, with_rule=False)
THROTTLE_HITS = throttle_sql(CONFIGURED_RULES)

# Requests received more than ten minutes after they happened are late and left out.
THROTTLE_STREAM = throttle_sql(
    BUILT_IN_RULES, with_rule=False, hits_filter="epoch_us(h.received_at) - epoch_us(h.ts) <= 600000000"
)

THROTTLE_REJECTIONS_BY_CLIENT = f"""WITH d AS ({THROTTLE_DEFAULT_LIMITS}),
x AS (SELECT d.*, h.ts FROM d JOIN hits h USING (event_id))
SELECT client, CAST(ts AS DATE) AS ts_day, CAST(COUNT(*) AS BIGINT) AS hits,
       CAST(COUNT(*) FILTER (WHERE NOT admitted) AS BIGINT) AS rejected,
       MIN(ts) FILTER (WHERE NOT admitted) AT TIME ZONE 'UTC' AS first_rejected_at,
       CAST(MAX(retry_after_s) AS BIGINT) AS max_retry_after_s
FROM x GROUP BY 1, 2"""
