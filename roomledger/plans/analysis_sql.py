"""DuckDB reference SQL of the analyses, over views named after the tables."""

from __future__ import annotations

from roomledger.plans.tables_sql import CLIENT_KEYS

NIGHTLY_OCCUPANCY = """
SELECT night::DATE AS night, count(*) AS occupied_rooms, sum(part) AS room_revenue, sum(part) / count(*) AS average_rate
FROM (
    SELECT unnest(range(checkin_date, created_at::DATE, INTERVAL 1 DAY)) AS night,
        coalesce(total_amount, 0)::DOUBLE / (created_at::DATE - checkin_date) AS part
    FROM guests WHERE created_at::DATE > checkin_date
)
GROUP BY 1
"""

GUEST_RETURN_COHORTS = """
WITH used AS (
    SELECT guest_id, date_trunc('month', created_at)::DATE AS month, total_amount,
        date_trunc('month', min(created_at) OVER (PARTITION BY guest_id))::DATE AS cohort
    FROM guests WHERE guest_id IS NOT NULL AND created_at IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT guest_id) AS cohort_guests FROM used GROUP BY 1)
SELECT cohort, month, date_diff('month', cohort, month) AS months_since, cohort_guests,
    count(DISTINCT guest_id) AS active_guests, count(*) AS bookings, coalesce(sum(total_amount), 0) AS revenue,
    count(DISTINCT guest_id) / cohort_guests AS return_share
FROM used JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_guests
"""

SERVICE_PAIRS = r"""
WITH latest AS (
    SELECT DISTINCT ON (line_id) * FROM service_lines ORDER BY line_id, loaded_at DESC
), bought AS (
    SELECT DISTINCT booking_id, coalesce(nullif(regexp_replace(service_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), 'Без категории') AS category
    FROM latest WHERE booking_id IS NOT NULL AND total_amount > 0
), single AS (SELECT category, count(*) AS n FROM bought GROUP BY 1)
SELECT a.category AS service_a, b.category AS service_b, any_value(x.n) AS bookings_a, any_value(y.n) AS bookings_b,
    count(*) AS bookings_both,
    count(*) * (SELECT count(DISTINCT booking_id) FROM bought) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.booking_id = b.booking_id AND a.category < b.category
JOIN single x ON x.category = a.category JOIN single y ON y.category = b.category
GROUP BY 1, 2
"""

SERVICE_REVENUE_RESTATED = """
WITH months AS (
    SELECT DISTINCT date_trunc('month', consumed_at)::DATE AS month FROM service_lines WHERE consumed_at IS NOT NULL
), known AS (
    SELECT DISTINCT ON (month, line_id) month, line_id, consumed_at, total_amount
    FROM months JOIN service_lines ON loaded_at < month + INTERVAL 1 MONTH
    ORDER BY month, line_id, loaded_at DESC
), reported AS (
    SELECT month, sum(coalesce(total_amount, 0)) AS amount FROM known
    WHERE date_trunc('month', consumed_at) = month GROUP BY 1
), latest AS (
    SELECT DISTINCT ON (line_id) line_id, date_trunc('month', consumed_at)::DATE AS month, coalesce(total_amount, 0) AS amount,
        min(loaded_at) OVER (PARTITION BY line_id) AS first_loaded
    FROM service_lines ORDER BY line_id, loaded_at DESC
), now AS (
    SELECT month, sum(amount) AS amount, count(*) FILTER (first_loaded >= month + INTERVAL 1 MONTH) AS late_lines,
        coalesce(sum(amount) FILTER (first_loaded >= month + INTERVAL 1 MONTH), 0) AS late_amount
    FROM latest WHERE month IS NOT NULL GROUP BY 1
)
SELECT month, coalesce(r.amount, 0) AS reported_amount, coalesce(late_lines, 0) AS late_lines, coalesce(late_amount, 0) AS late_amount,
    coalesce(n.amount, 0) - coalesce(r.amount, 0) - coalesce(late_amount, 0) AS corrected_amount, coalesce(n.amount, 0) AS current_amount
FROM reported r FULL JOIN now n USING (month)
"""

DATE_RANGE_CHECK = r"""
WITH given AS (
    SELECT event_id, route, last_day((ts AT TIME ZONE 'UTC')::DATE) AS month_end,
        regexp_extract_all(coalesce(query, ''), '(?:^|&)date_from(?:=([^&]*))?', 1)[-1] AS raw_from,
        regexp_extract_all(coalesce(query, ''), '(?:^|&)date_to(?:=([^&]*))?', 1)[-1] AS raw_to
    FROM hits WHERE route IN ('/api/metrics', '/api/services')
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(raw_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw_from >= '0001' THEN try_cast(raw_from AS DATE) END AS date_from,
        CASE WHEN regexp_full_match(raw_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw_to >= '0001' THEN try_cast(raw_to AS DATE) END AS date_to
    FROM given
)
SELECT event_id, route, date_from, date_to, CASE
    WHEN raw_from <> '' AND date_from IS NULL THEN 'from_malformed'
    WHEN raw_to <> '' AND date_to IS NULL THEN 'to_malformed'
    WHEN date_from > month_end THEN 'from_future'
    WHEN date_to > month_end THEN 'to_future'
    WHEN date_from > date_to THEN 'reversed' END AS problem
FROM parsed
"""

# Every guest by revenue; services count through the current lines of their bookings.
GUEST_VALUE_RANKING = """WITH c AS (
  SELECT booking_id, total_amount FROM service_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
),
s AS (SELECT booking_id, SUM(total_amount) AS amount FROM c WHERE booking_id IS NOT NULL GROUP BY 1),
g AS (
  SELECT guest_id, COUNT(*) AS bookings, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS revenue,
         CAST(COALESCE(SUM(s.amount), 0) AS DECIMAL(28,2)) AS services_amount
  FROM guests LEFT JOIN s USING (booking_id) WHERE guest_id IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER o AS rank, guest_id, bookings, revenue, services_amount,
       COALESCE(CAST(SUM(revenue) OVER (ORDER BY revenue DESC, guest_id ROWS UNBOUNDED PRECEDING) AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER () AS DOUBLE), 0), 0) AS cumulative_share
FROM g WINDOW o AS (ORDER BY revenue DESC, guest_id)"""

# Each line counts from the day it was loaded until the day that its next version was.
SERVICE_ROLLUP_CHANGES = """WITH v AS (
  SELECT line_id, CAST(loaded_at AS DATE) AS load_day, CAST(consumed_at AS DATE) AS consumption_date, service_type, total_amount,
         lead(CAST(loaded_at AS DATE)) OVER (PARTITION BY line_id ORDER BY loaded_at) AS next_day
  FROM (SELECT DISTINCT * FROM service_lines)
),
k AS (SELECT * FROM v WHERE next_day IS NULL OR next_day > load_day),
e AS (
  SELECT load_day, consumption_date, service_type, COALESCE(total_amount, 0) AS amount, 1 AS n FROM k
  UNION ALL
  SELECT next_day, consumption_date, service_type, -COALESCE(total_amount, 0), -1 FROM k WHERE next_day IS NOT NULL
)
SELECT load_day, consumption_date, service_type, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount_change, CAST(SUM(n) AS BIGINT) AS line_change
FROM e GROUP BY 1, 2, 3 HAVING SUM(amount) <> 0 OR SUM(n) <> 0"""

REQUESTS_WITHOUT_LOGIN = f"""
WITH placed AS (
    SELECT event_id, client, route, ts,
        max(CASE WHEN route = '/api/auth/login' AND ts IS NOT NULL THEN {{'ts': ts, 'id': event_id}} END) OVER (
            PARTITION BY client ORDER BY ts NULLS FIRST, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS login
    FROM hits JOIN (SELECT DISTINCT * FROM ({CLIENT_KEYS})) USING (event_id)
)
SELECT event_id, client, login.id AS login_id, coalesce(floor(epoch(ts)) - floor(epoch(login.ts)) < 3600, false) AS token_live
FROM placed WHERE route IN ('/api/metrics', '/api/metrics/monthly', '/api/services', '/api/services/monthly')
"""
