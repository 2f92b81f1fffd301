"""Reference SQL of the dashboard reports, for DuckDB over the same tables.

Each constant states what one job of :mod:`roomledger.plans.reports` returns, written
independently of the Spark plan: plain CTEs over views named after the tables
(``guests``, ``service_lines``). The tests run both and compare the rows.
"""

from __future__ import annotations

# Current version of each service line: the row with the latest loaded_at.
CURRENT_LINES = """cur AS (
  SELECT * FROM service_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
)"""

_REPEAT = "('2 СЕЗОНА', '3 СЕЗОНА', '4 СЕЗОНА')"


def _ts_range(col: str, lo: str | None, hi_exclusive: str | None) -> str:
    parts = ["TRUE"]
    if lo:
        parts.append(f"{col} >= TIMESTAMP '{lo} 00:00:00'")
    if hi_exclusive:
        parts.append(f"{col} < TIMESTAMP '{hi_exclusive} 00:00:00'")
    return " AND ".join(parts)


def _date_range(col: str, lo: str | None, hi: str | None) -> str:
    parts = ["TRUE"]
    if lo:
        parts.append(f"{col} >= DATE '{lo}'")
    if hi:
        parts.append(f"{col} <= DATE '{hi}'")
    return " AND ".join(parts)


def _share(num: str, den: str) -> str:
    return f"(CASE WHEN COALESCE({den}, 0) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END + 0.0)"


def _summary(booking_filter: str, service_filter: str, bounds: str = "") -> str:
    return f"""WITH {CURRENT_LINES},
svc AS (SELECT COALESCE(SUM(total_amount), 0) AS amount FROM cur WHERE {service_filter}),
b AS (SELECT *, date_diff('day', checkin_date, CAST(created_at AS DATE)) AS stay FROM guests WHERE {booking_filter}),
a AS (
  SELECT COUNT(*) AS n,
         COALESCE(SUM(total_amount), 0) AS revenue,
         COUNT(total_amount) AS amount_n,
         COALESCE(MIN(total_amount), 0) AS min_booking,
         COALESCE(MAX(total_amount), 0) AS max_booking,
         COUNT(*) FILTER (WHERE loyalty_level IN {_REPEAT}) AS lvl2p,
         SUM(stay) AS stay_sum, COUNT(stay) AS stay_n,
         COALESCE(SUM(bonus_spent), 0) AS bonus
  FROM b
)
SELECT {bounds}
  CAST(revenue AS DOUBLE) AS revenue,
  CAST(n AS BIGINT) AS bookings_count,
  {_share('revenue', 'amount_n')} AS avg_check,
  {_share('lvl2p', 'n')} AS level2plus_share,
  CAST(min_booking AS DOUBLE) AS min_booking,
  CAST(max_booking AS DOUBLE) AS max_booking,
  {_share('stay_sum', 'stay_n')} AS avg_stay_days,
  {_share('bonus', 'revenue')} AS bonus_payment_share,
  {_share('svc.amount', 'revenue')} AS services_share
FROM a, svc"""


def _created(lo: str | None, hi_excl: str | None) -> str:
    return _ts_range("created_at", lo, hi_excl)


def _consumed(lo: str | None, hi_excl: str | None) -> str:
    return _ts_range("consumed_at", lo, hi_excl)


KPI_SUMMARY = _summary(_created("2025-01-01", "2025-07-01"), _consumed("2025-01-01", "2025-07-01"))
KPI_SUMMARY_CHECKIN = _summary(
    _date_range("checkin_date", "2025-01-01", "2025-06-30"), _consumed("2025-01-01", "2025-07-01")
)
KPI_SUMMARY_OPEN_ENDED = _summary("TRUE", "TRUE")
KPI_SUMMARY_FROM_ONLY = _summary(_created("2025-07-01", None), _consumed("2025-07-01", None))
KPI_SUMMARY_REVERSED = _summary(
    _created("2025-01-01", "2025-07-01"),
    _consumed("2025-01-01", "2025-07-01"),
    "DATE '2025-01-01' AS date_from, DATE '2025-06-30' AS date_to,",
)
KPI_SUMMARY_EMPTY = _summary(_created("2030-01-01", "2030-02-01"), _consumed("2030-01-01", "2030-02-01"))
KPI_CURRENT_MONTH = _summary(
    _created("2025-10-01", "2025-11-01"),
    _consumed("2025-10-01", "2025-11-01"),
    "DATE '2025-10-01' AS date_from, DATE '2025-10-31' AS date_to,",
)
KPI_PREVIOUS_MONTH = _summary(
    _created("2025-09-01", "2025-10-01"),
    _consumed("2025-09-01", "2025-10-01"),
    "DATE '2025-09-01' AS date_from, DATE '2025-09-30' AS date_to,",
)


def _monthly(first: str, last: str, field: str = "created_at", months_sql: str | None = None,
             booking_filter: str | None = None, service_filter: str | None = None) -> str:
    end = f"(DATE '{last}' + INTERVAL 1 MONTH)"
    if months_sql is None:
        months_sql = (
            f"SELECT CAST(m AS DATE) AS month FROM range(TIMESTAMP '{first} 00:00:00', "
            f"CAST({end} AS TIMESTAMP), INTERVAL 1 MONTH) t(m)"
        )
    if booking_filter is None:
        booking_filter = f"{field} >= DATE '{first}' AND {field} < {end}"
    if service_filter is None:
        service_filter = f"consumed_at >= DATE '{first}' AND consumed_at < {end}"
    return f"""WITH {CURRENT_LINES},
months AS ({months_sql}),
b AS (
  SELECT CAST(date_trunc('month', {field}) AS DATE) AS month, *,
         date_diff('day', checkin_date, CAST(created_at AS DATE)) AS stay
  FROM guests WHERE {field} IS NOT NULL AND {booking_filter}
),
ba AS (
  SELECT month, COUNT(*) AS n, SUM(total_amount) AS revenue, MIN(total_amount) AS mn,
         MAX(total_amount) AS mx, SUM(total_amount) AS amount_sum, COUNT(total_amount) AS amount_n,
         COUNT(*) FILTER (WHERE loyalty_level IN {_REPEAT}) AS lvl2p,
         SUM(stay) AS stay_sum, COUNT(stay) AS stay_n, SUM(bonus_spent) AS bonus
  FROM b GROUP BY month
),
sa AS (
  SELECT CAST(date_trunc('month', consumed_at) AS DATE) AS month, SUM(total_amount) AS amount
  FROM cur WHERE consumed_at IS NOT NULL AND {service_filter} GROUP BY 1
)
SELECT m.month,
  CAST(COALESCE(n, 0) AS BIGINT) AS bookings_count,
  CAST(COALESCE(revenue, 0) AS DOUBLE) AS revenue,
  CAST(COALESCE(mn, 0) AS DOUBLE) AS min_booking,
  CAST(COALESCE(mx, 0) AS DOUBLE) AS max_booking,
  {_share('amount_sum', 'amount_n')} AS avg_check,
  CAST(COALESCE(lvl2p, 0) AS BIGINT) AS lvl2p,
  {_share('stay_sum', 'stay_n')} AS avg_stay_days,
  CAST(COALESCE(bonus, 0) AS DOUBLE) AS bonus_spent_sum,
  CAST(COALESCE(sa.amount, 0) AS DOUBLE) AS services_amount
FROM months m LEFT JOIN ba ON ba.month = m.month LEFT JOIN sa ON sa.month = m.month"""


MONTHLY_KPIS_THIS_YEAR = _monthly("2025-01-01", "2025-10-01")
MONTHLY_KPIS_LAST_12 = _monthly("2024-11-01", "2025-10-01")
MONTHLY_KPIS_CHECKIN = _monthly("2025-01-01", "2025-10-01", field="checkin_date")
MONTHLY_KPIS_FULL_HISTORY = _monthly(
    "", "",
    months_sql=(
        "SELECT CAST(m AS DATE) AS month FROM (SELECT min(d) lo, max(d) hi FROM ("
        "SELECT CAST(created_at AS DATE) d FROM guests UNION ALL "
        "SELECT CAST(consumed_at AS DATE) FROM cur)) b, "
        "range(CAST(date_trunc('month', lo) AS TIMESTAMP), "
        "CAST(date_trunc('month', hi) + INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH) t(m)"
    ),
    booking_filter="TRUE",
    service_filter="TRUE",
)


def _series(monthly_sql: str) -> str:
    return f"""WITH mk AS ({monthly_sql})
SELECT month, metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT month, 'revenue' AS metric, revenue AS value FROM mk
  UNION ALL SELECT month, 'avg_check', avg_check FROM mk
  UNION ALL SELECT month, 'bookings_count', CAST(bookings_count AS DOUBLE) FROM mk
  UNION ALL SELECT month, 'level2plus_share', {_share('lvl2p', 'bookings_count')} FROM mk
  UNION ALL SELECT month, 'min_booking', min_booking FROM mk
  UNION ALL SELECT month, 'max_booking', max_booking FROM mk
  UNION ALL SELECT month, 'avg_stay_days', avg_stay_days FROM mk
  UNION ALL SELECT month, 'bonus_payment_share', {_share('bonus_spent_sum', 'revenue')} FROM mk
  UNION ALL SELECT month, 'services_share', {_share('services_amount', 'revenue')} FROM mk
)"""


METRIC_SERIES = _series(MONTHLY_KPIS_THIS_YEAR)
METRIC_SERIES_LAST_12 = _series(MONTHLY_KPIS_LAST_12)
METRIC_SERIES_CHECKIN = _series(MONTHLY_KPIS_CHECKIN)


def _fold(monthly_sql: str) -> str:
    nb = "SUM(bookings_count) FILTER (WHERE bookings_count > 0)"
    pos_rev = "SUM(revenue) FILTER (WHERE revenue > 0)"
    return f"""WITH mk AS ({monthly_sql}),
f AS (
  SELECT SUM(revenue) AS revenue,
         SUM(bookings_count) AS bookings,
         {_share('SUM(revenue) FILTER (WHERE bookings_count > 0)', nb)} AS avg_check,
         {_share('SUM(lvl2p) FILTER (WHERE bookings_count > 0)', nb)} AS level2plus_share,
         COALESCE(MIN(min_booking) FILTER (WHERE bookings_count > 0), 0) AS min_booking,
         COALESCE(MAX(max_booking) FILTER (WHERE bookings_count > 0), 0) AS max_booking,
         {_share('SUM(avg_stay_days * bookings_count) FILTER (WHERE bookings_count > 0)', nb)} AS avg_stay_days,
         {_share('SUM(bonus_spent_sum) FILTER (WHERE revenue > 0)', pos_rev)} AS bonus_payment_share,
         {_share('SUM(services_amount) FILTER (WHERE revenue > 0)', pos_rev)} AS services_share
  FROM mk
)
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'revenue' AS metric, revenue AS value FROM f
  UNION ALL SELECT 'avg_check', avg_check FROM f
  UNION ALL SELECT 'bookings_count', CAST(bookings AS DOUBLE) FROM f
  UNION ALL SELECT 'level2plus_share', level2plus_share FROM f
  UNION ALL SELECT 'min_booking', min_booking FROM f
  UNION ALL SELECT 'max_booking', max_booking FROM f
  UNION ALL SELECT 'avg_stay_days', avg_stay_days FROM f
  UNION ALL SELECT 'bonus_payment_share', bonus_payment_share FROM f
  UNION ALL SELECT 'services_share', services_share FROM f
)"""


PERIOD_AGGREGATE = _fold(MONTHLY_KPIS_THIS_YEAR)
PERIOD_AGGREGATE_LAST_12 = _fold(MONTHLY_KPIS_LAST_12)

SERIES_WITH_TOTAL = f"""WITH s AS ({METRIC_SERIES}), p AS ({PERIOD_AGGREGATE})
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY month DESC) AS BIGINT) AS position,
       month, value, FALSE AS is_total FROM s
UNION ALL
SELECT p.metric, CAST((SELECT COUNT(*) FROM s WHERE s.metric = p.metric) + 1 AS BIGINT), CAST(NULL AS DATE),
       p.value, TRUE FROM p"""

# Category label shown to users: the key stripped of Unicode white space, or the default.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}]"
_LABEL = (
    f"COALESCE(NULLIF(regexp_replace(k, '^{_WS}+|{_WS}+$', '', 'g'), ''), 'Без категории')"
)


def _ranking(lo: str | None, hi: str | None, offset: int, size: int) -> str:
    return f"""WITH {CURRENT_LINES},
g AS (
  SELECT COALESCE(service_type, 'Без категории') AS k, COALESCE(SUM(total_amount), 0) AS total
  FROM cur WHERE {_ts_range('consumed_at', lo, hi)} GROUP BY 1
),
r AS (
  SELECT k, total, row_number() OVER (ORDER BY total DESC, k COLLATE "binary" ASC) AS rn,
         COUNT(*) OVER () AS items, SUM(total) OVER () AS overall FROM g
)
SELECT CAST(rn AS BIGINT) AS rank, {_LABEL} AS service_type, CAST(total AS DOUBLE) AS total_amount,
       {_share('total', 'overall')} AS share, CAST(items AS BIGINT) AS total_items,
       CAST(overall AS DOUBLE) AS overall_amount, FALSE AS is_summary
FROM r WHERE rn > {offset} AND rn <= {offset + size}
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(total), 0) AS DOUBLE), TRUE FROM g"""


SERVICE_RANKING = _ranking("2025-01-01", "2025-07-01", 0, 50)
SERVICE_RANKING_PAGE_2 = _ranking("2025-01-01", "2025-07-01", 10, 10)
SERVICE_RANKING_PAST_END = _ranking("2025-01-01", "2025-07-01", 98 * 50, 50)

SERVICE_RANKING_FULL = f"""WITH {CURRENT_LINES},
g AS (SELECT COALESCE(service_type, 'Без категории') AS k, COALESCE(SUM(total_amount), 0) AS total FROM cur GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, k COLLATE "binary") AS BIGINT) AS rank, {_LABEL} AS service_type,
       CAST(total AS DOUBLE) AS total_amount, {_share('total', 'SUM(total) OVER ()')} AS share
FROM g"""

SERVICE_RANKING_BY_MONTH = f"""WITH {CURRENT_LINES},
g AS (
  SELECT CAST(date_trunc('month', consumed_at) AS DATE) AS month, COALESCE(service_type, 'Без категории') AS k,
         COALESCE(SUM(total_amount), 0) AS total
  FROM cur WHERE consumed_at >= TIMESTAMP '2025-01-01 00:00:00' AND consumed_at < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY 1, 2
)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY total DESC, k COLLATE "binary") AS BIGINT) AS rank,
       {_LABEL} AS service_type, CAST(total AS DOUBLE) AS total_amount,
       {_share('total', 'SUM(total) OVER (PARTITION BY month)')} AS share
FROM g"""


def _service_series(arg: str, first: str, last: str) -> str:
    return f"""WITH {CURRENT_LINES},
months AS (SELECT CAST(m AS DATE) AS month FROM range(TIMESTAMP '{first} 00:00:00',
           CAST(DATE '{last}' + INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH) t(m)),
s AS (
  SELECT CAST(date_trunc('month', consumed_at) AS DATE) AS month, SUM(COALESCE(total_amount, 0)) AS v
  FROM cur
  WHERE consumed_at >= DATE '{first}' AND consumed_at < DATE '{last}' + INTERVAL 1 MONTH
    AND COALESCE(service_type, 'Без категории') = '{arg}'
  GROUP BY 1
)
SELECT '{arg}' AS service_type, m.month, CAST(COALESCE(v, 0) AS DOUBLE) AS value,
       CAST(SUM(COALESCE(v, 0)) OVER () AS DOUBLE) AS aggregate
FROM months m LEFT JOIN s ON s.month = m.month"""


SERVICE_SERIES = _service_series("СПА", "2025-01-01", "2025-10-01")
SERVICE_SERIES_UNCATEGORISED = _service_series("Без категории", "2025-01-01", "2025-10-01")
SERVICE_SERIES_UNKNOWN = _service_series("spa", "2024-11-01", "2025-10-01")

SERVICE_SERIES_ALL_CATEGORIES = f"""WITH {CURRENT_LINES},
months AS (SELECT CAST(m AS DATE) AS month FROM range(TIMESTAMP '2024-11-01 00:00:00',
           TIMESTAMP '2025-11-01 00:00:00', INTERVAL 1 MONTH) t(m)),
w AS (
  SELECT COALESCE(service_type, 'Без категории') AS k, CAST(date_trunc('month', consumed_at) AS DATE) AS month,
         COALESCE(total_amount, 0) AS v
  FROM cur WHERE consumed_at >= TIMESTAMP '2024-11-01 00:00:00' AND consumed_at < TIMESTAMP '2025-11-01 00:00:00'
),
s AS (SELECT k, month, SUM(v) AS v FROM w GROUP BY 1, 2),
c AS (SELECT DISTINCT k FROM w)
SELECT c.k AS service_type, m.month, CAST(COALESCE(s.v, 0) AS DOUBLE) AS value,
       CAST(SUM(COALESCE(s.v, 0)) OVER (PARTITION BY c.k) AS DOUBLE) AS aggregate
FROM c CROSS JOIN months m LEFT JOIN s ON s.k = c.k AND s.month = m.month"""

SERVICE_SERIES_WITH_TOTAL = f"""WITH s AS ({SERVICE_SERIES})
SELECT CAST(row_number() OVER (ORDER BY month DESC) AS BIGINT) AS position, month, value, FALSE AS is_total FROM s
UNION ALL
SELECT CAST(COUNT(*) + 1 AS BIGINT), CAST(NULL AS DATE), CAST(SUM(value) AS DOUBLE), TRUE FROM s"""

# The monthly documents read back: the points of every metric as long rows.
REPORT_JSON_FLATTEN = f"SELECT metric, month, value FROM ({METRIC_SERIES})"


def _decoded(x: str) -> str:
    """Percent-decoding with '+' as a space; text with a malformed escape is kept as written."""
    return f"(CASE WHEN regexp_matches({x}, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN {x} ELSE url_decode(replace({x}, '+', ' ')) END)"


_VALID_DATE = "(CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS DATE) END)"

# KPIs answered to each valid logged summary request, by joining every distinct range to
# the rows it covers.
KPI_FOR_LOGGED_REQUESTS = f"""WITH {CURRENT_LINES},
req AS (SELECT event_id, string_split(COALESCE(query, ''), '&') AS parts FROM hits WHERE route = '/api/metrics'),
pieces AS (
  SELECT event_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS ord FROM req
),
kv AS (
  SELECT event_id, ord,
    CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1) ELSE piece END AS k,
    {_decoded("CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) ELSE '' END")} AS v
  FROM pieces WHERE piece <> ''
),
last AS (SELECT event_id, k, arg_max(v, ord) AS v FROM kv GROUP BY event_id, k),
p AS (
  SELECT r.event_id,
    max(v) FILTER (WHERE k = 'date_from') AS raw_from,
    max(v) FILTER (WHERE k = 'date_to') AS raw_to,
    max(v) FILTER (WHERE k = 'date_field') AS raw_field,
    bool_or(k = 'date_from') AS has_from, bool_or(k = 'date_to') AS has_to, bool_or(k = 'date_field') AS has_field
  FROM req r LEFT JOIN last l ON l.event_id = r.event_id GROUP BY r.event_id
),
t AS (
  SELECT event_id, {_VALID_DATE.format(v="raw_from")} AS d_from, {_VALID_DATE.format(v="raw_to")} AS d_to,
    COALESCE(raw_field, 'created') AS date_field, has_from, has_to, has_field, raw_field
  FROM p
),
ok AS (
  SELECT event_id,
    CASE WHEN d_from > d_to THEN d_to ELSE d_from END AS date_from,
    CASE WHEN d_from > d_to THEN d_from ELSE d_to END AS date_to,
    date_field
  FROM t
  WHERE (NOT COALESCE(has_from, FALSE) OR d_from IS NOT NULL)
    AND (NOT COALESCE(has_to, FALSE) OR d_to IS NOT NULL)
    AND (NOT COALESCE(has_field, FALSE) OR raw_field IN ('created', 'checkin'))
),
ranges AS (SELECT DISTINCT date_from, date_to, date_field FROM ok),
g AS (
  SELECT *, date_diff('day', checkin_date, CAST(created_at AS DATE)) AS stay,
         CAST(created_at AS DATE) AS created_day FROM guests
),
b AS (
  SELECT r.date_from, r.date_to, r.date_field,
    COUNT(*) AS n_all,
    COALESCE(SUM(g.total_amount), 0) AS revenue, COUNT(g.total_amount) AS amount_n,
    COALESCE(MIN(g.total_amount), 0) AS mn, COALESCE(MAX(g.total_amount), 0) AS mx,
    COUNT(*) FILTER (WHERE g.loyalty_level IN {_REPEAT}) AS lvl2p,
    SUM(g.stay) AS stay_sum, COUNT(g.stay) AS stay_n, COALESCE(SUM(g.bonus_spent), 0) AS bonus
  FROM ranges r JOIN g ON
    (r.date_from IS NULL OR (CASE WHEN r.date_field = 'created' THEN g.created_day ELSE g.checkin_date END) >= r.date_from)
    AND (r.date_to IS NULL OR (CASE WHEN r.date_field = 'created' THEN g.created_day ELSE g.checkin_date END) <= r.date_to)
  GROUP BY ALL
),
s AS (
  SELECT r.date_from, r.date_to, r.date_field, COALESCE(SUM(c.total_amount), 0) AS services
  FROM ranges r JOIN cur c ON
    (r.date_from IS NULL OR CAST(c.consumed_at AS DATE) >= r.date_from)
    AND (r.date_to IS NULL OR CAST(c.consumed_at AS DATE) <= r.date_to)
  GROUP BY ALL
),
k AS (
  SELECT r.*, COALESCE(b.n_all, 0) AS n, COALESCE(b.revenue, 0) AS revenue, b.amount_n, b.mn, b.mx,
         COALESCE(b.lvl2p, 0) AS lvl2p, b.stay_sum, b.stay_n, COALESCE(b.bonus, 0) AS bonus,
         COALESCE(s.services, 0) AS services
  FROM ranges r
  LEFT JOIN b ON b.date_from IS NOT DISTINCT FROM r.date_from AND b.date_to IS NOT DISTINCT FROM r.date_to
             AND b.date_field = r.date_field
  LEFT JOIN s ON s.date_from IS NOT DISTINCT FROM r.date_from AND s.date_to IS NOT DISTINCT FROM r.date_to
             AND s.date_field = r.date_field
)
SELECT ok.event_id, ok.date_from, ok.date_to, ok.date_field,
  CAST(k.revenue AS DOUBLE) AS revenue, CAST(k.n AS BIGINT) AS bookings_count,
  {_share('k.revenue', 'k.amount_n')} AS avg_check,
  {_share('k.lvl2p', 'k.n')} AS level2plus_share,
  CAST(COALESCE(k.mn, 0) AS DOUBLE) AS min_booking,
  CAST(COALESCE(k.mx, 0) AS DOUBLE) AS max_booking,
  {_share('k.stay_sum', 'k.stay_n')} AS avg_stay_days,
  {_share('k.bonus', 'k.revenue')} AS bonus_payment_share,
  {_share('k.services', 'k.revenue')} AS services_share
FROM ok JOIN k ON k.date_from IS NOT DISTINCT FROM ok.date_from AND k.date_to IS NOT DISTINCT FROM ok.date_to
              AND k.date_field = ok.date_field"""


def _last_params(route_filter: str) -> str:
    """CTEs ``req`` and ``last``: the decoded last value of each key of each request."""
    return f"""req AS (SELECT event_id, route, string_split(COALESCE(query, ''), '&') AS parts FROM hits WHERE {route_filter}),
pieces AS (SELECT event_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS ord FROM req),
kv AS (
  SELECT event_id, ord,
    CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1) ELSE piece END AS k,
    {_decoded("CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) ELSE '' END")} AS v
  FROM pieces WHERE piece <> ''
),
last AS (SELECT event_id, k, arg_max(v, ord) AS v FROM kv GROUP BY event_id, k)"""


_AUDIT_PARAMS = {
    "/api/metrics": [("date_from", False, "date"), ("date_to", False, "date"), ("date_field", False, "field")],
    "/api/metrics/monthly": [("metric", True, "metric"), ("range", False, "range"), ("date_field", False, "field")],
    "/api/services": [("date_from", False, "date"), ("date_to", False, "date"), ("page", False, "page"),
                      ("page_size", False, "page_size")],
    "/api/services/monthly": [("service_type", True, "text"), ("range", False, "range")],
}

# Unicode white space at either end of a text.
_EDGE_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}]"


def _audit_ok(kind: str, v: str) -> str:
    metrics = "('revenue', 'avg_check', 'bookings_count', 'level2plus_share', 'min_booking', 'max_booking', " \
              "'avg_stay_days', 'bonus_payment_share', 'services_share')"
    return {
        "date": f"{_VALID_DATE.format(v=v)} IS NOT NULL",
        "field": f"{v} IN ('created', 'checkin')",
        "metric": f"{v} IN {metrics}",
        "range": f"{v} IN ('this_year', 'last_12_months')",
        "page": f"regexp_full_match({v}, '0*[1-9][0-9]*')",
        "page_size": f"regexp_full_match({v}, '0*([1-9][0-9]?|1[0-9][0-9]|200)')",
        "text": f"regexp_replace({v}, '^{_EDGE_WS}+|{_EDGE_WS}+$', '', 'g') <> ''",
    }[kind]


def _audit_sql() -> str:
    routes = ", ".join(f"'{r}'" for r in _AUDIT_PARAMS)
    names = sorted({n for ps in _AUDIT_PARAMS.values() for n, _, _ in ps})
    pivot = ",\n    ".join(
        f"max(v) FILTER (WHERE k = '{n}') AS v_{n}, COALESCE(bool_or(k = '{n}'), FALSE) AS has_{n}" for n in names
    )
    cases = []
    for route, params in _AUDIT_PARAMS.items():
        items = []
        for name, required, kind in sorted(params):
            missing = "TRUE" if required else "FALSE"
            items.append(
                f"CASE WHEN NOT has_{name} THEN CASE WHEN {missing} THEN '{name}' END "
                f"WHEN NOT COALESCE({_audit_ok(kind, 'v_' + name)}, FALSE) THEN '{name}' END"
            )
        cases.append(f"WHEN route = '{route}' THEN list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)")
    bad = "list_sort(CASE " + " ".join(cases) + " END)"
    return f"""WITH {_last_params(f"route IN ({routes})")},
p AS (
  SELECT r.event_id, r.route,
    {pivot}
  FROM req r LEFT JOIN last l ON l.event_id = r.event_id GROUP BY r.event_id, r.route
),
a AS (SELECT event_id, route, CAST({bad} AS VARCHAR[]) AS bad_params,
         {_VALID_DATE.format(v="v_date_from")} AS d_from, {_VALID_DATE.format(v="v_date_to")} AS d_to FROM p)
SELECT event_id, route, bad_params, len(bad_params) = 0 AS valid,
       COALESCE(route IN ('/api/metrics', '/api/services') AND d_from > d_to, FALSE) AS reversed
FROM a"""


# Parameter problems of every logged report request, validated per route.
REPORT_REQUEST_AUDIT = _audit_sql()

# Service revenue per consumption month by link to bookings: linked, walk-in, orphan.
SERVICE_LINKS_BY_MONTH = f"""WITH {CURRENT_LINES},
l AS (
  SELECT CAST(date_trunc('month', consumed_at) AS DATE) AS month, booking_id, COALESCE(total_amount, 0) AS amount,
         CASE WHEN booking_id IS NULL THEN 'walk_in'
              WHEN booking_id IN (SELECT booking_id FROM guests WHERE booking_id IS NOT NULL) THEN 'linked'
              ELSE 'orphan' END AS kind
  FROM cur WHERE consumed_at IS NOT NULL
)
SELECT month,
  CAST(COALESCE(SUM(amount) FILTER (WHERE kind = 'linked'), 0) AS DOUBLE) AS linked_amount,
  CAST(COUNT(*) FILTER (WHERE kind = 'linked') AS BIGINT) AS linked_lines,
  CAST(COUNT(DISTINCT booking_id) FILTER (WHERE kind = 'linked') AS BIGINT) AS linked_bookings,
  CAST(COALESCE(SUM(amount) FILTER (WHERE kind = 'walk_in'), 0) AS DOUBLE) AS walk_in_amount,
  CAST(COUNT(*) FILTER (WHERE kind = 'walk_in') AS BIGINT) AS walk_in_lines,
  CAST(COALESCE(SUM(amount) FILTER (WHERE kind = 'orphan'), 0) AS DOUBLE) AS orphan_amount,
  CAST(COUNT(*) FILTER (WHERE kind = 'orphan') AS BIGINT) AS orphan_lines
FROM l GROUP BY month"""
