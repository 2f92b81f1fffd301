"""Reference SQL of the table jobs and request-log jobs, for DuckDB over the same tables."""

from __future__ import annotations

from roomledger.plans.reports_sql import CURRENT_LINES

BOOKING_FACTS = """SELECT booking_id, guest_id, created_at, checkin_date, total_amount, loyalty_level, bonus_spent,
  CAST(date_diff('day', checkin_date, CAST(created_at AS DATE)) AS INTEGER) AS stay_days,
  COALESCE(loyalty_level IN ('2 СЕЗОНА', '3 СЕЗОНА', '4 СЕЗОНА'), FALSE) AS repeat_guest,
  CAST(date_trunc('month', created_at) AS DATE) AS checkout_month
FROM guests"""

# Unicode white space at either end of a text.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}]"


def _strip(col: str) -> str:
    return f"NULLIF(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _ts(col: str) -> str:
    v = _strip(col)
    return (
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?') "
        f"THEN TRY_CAST(replace({v}, 'T', ' ') AS TIMESTAMP) END"
    )


def _date(col: str) -> str:
    v = _strip(col)
    return f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS DATE) END"


def _money(col: str) -> str:
    v = _strip(col)
    return f"CASE WHEN regexp_full_match({v}, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({v} AS DECIMAL(18,2)) END"


CONFORM_GUEST_DUMP = f"""SELECT booking_ref, {_ts('created_at')} AS created_at, {_date('checkin_date')} AS checkin_date,
  {_money('total_amount')} AS total_amount, loyalty_level, {_money('bonus_spent')} AS bonus_spent, source_file
FROM guest_dump"""

CONFORM_REJECTS = " UNION ALL ".join(
    f"SELECT booking_ref, source_file, '{f}' AS field, {f} AS raw_value FROM guest_dump "
    f"WHERE {_strip(f)} IS NOT NULL AND ({conv}) IS NULL"
    for f, conv in (
        ("created_at", _ts("created_at")),
        ("checkin_date", _date("checkin_date")),
        ("total_amount", _money("total_amount")),
        ("bonus_spent", _money("bonus_spent")),
    )
)

SERVICE_LINES_CURRENT = f"""WITH {CURRENT_LINES},
v AS (SELECT line_id, CAST(COUNT(DISTINCT loaded_at) AS BIGINT) AS versions FROM service_lines GROUP BY line_id)
SELECT cur.*, v.versions FROM cur JOIN v USING (line_id)"""

DAILY_SERVICE_ROLLUP = f"""WITH {CURRENT_LINES}
SELECT CAST(consumed_at AS DATE) AS consumption_date, service_type,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_amount, CAST(COUNT(*) AS BIGINT) AS line_count
FROM cur GROUP BY 1, 2"""

CLIENT_KEYS = f"""SELECT event_id,
  CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
       THEN COALESCE({_strip("split_part(forwarded_for, ',', 1)")}, '')
       WHEN peer_host IS NOT NULL AND peer_host <> '' THEN peer_host
       ELSE 'anonymous' END AS client
FROM hits"""

PARSE_LIMIT_RULES = f"""WITH p AS (
  SELECT rule_id, scope, rule_order, strpos(limit_text, '/') AS slash,
         COALESCE({_strip("split_part(limit_text, '/', 1)")}, '') AS count_text,
         lower(COALESCE({_strip("substr(limit_text, strpos(limit_text, '/') + 1)")}, '')) AS unit
  FROM limit_rules
), q AS (
  SELECT *, CASE WHEN unit IN ('s', 'sec', 'second', 'seconds') THEN 1
                 WHEN unit IN ('m', 'min', 'minute', 'minutes') THEN 60
                 WHEN unit IN ('h', 'hour', 'hours') THEN 3600
                 WHEN unit IN ('d', 'day', 'days') THEN 86400 END AS secs,
         CASE WHEN regexp_full_match(count_text, '[0-9]+') THEN TRY_CAST(count_text AS BIGINT) END AS n
  FROM p
)
SELECT rule_id, scope, rule_order, COALESCE(slash > 0 AND n IS NOT NULL AND secs IS NOT NULL, FALSE) AS valid,
       CASE WHEN slash > 0 AND n IS NOT NULL AND secs IS NOT NULL THEN n END AS max_hits,
       CASE WHEN slash > 0 AND n IS NOT NULL AND secs IS NOT NULL THEN CAST(secs AS BIGINT) END AS window_seconds
FROM q"""


def _kpi_over_both_systems() -> str:
    from roomledger.plans import reports_sql

    both = (
        "(SELECT created_at, checkin_date, total_amount, loyalty_level, bonus_spent FROM guests "
        "UNION ALL SELECT created_at, checkin_date, total_amount, loyalty_level, bonus_spent "
        f"FROM ({CONFORM_GUEST_DUMP}))"
    )
    return reports_sql.KPI_SUMMARY.replace("FROM guests WHERE", f"FROM {both} WHERE", 1)


# The KPI summary of the first half of 2025 over guests and the conformed text export.
KPI_SUMMARY_WITH_DUMP = _kpi_over_both_systems()
