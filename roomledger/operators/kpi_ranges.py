"""KPI summaries for many date ranges at once: the KPIs answered to logged requests.

Joining each requested range to the bookings it covers would touch every booking once
per overlapping request. Instead the facts are reduced to one row per day (per date
field) and the KPIs of a range come from lookups:

- additive measures (counts, sums) from prefix sums over a dense day spine:
  ``sum(a..b) = prefix(b) - prefix(a - 1)``;
- the smallest and largest booking from a sparse table: level ``k`` holds the extreme
  of the ``2**k`` days starting at a day, built with ``lead`` windows, so any range is
  the extreme of two overlapping power-of-two blocks.

Each range therefore costs four equi-join lookups however long it is, and the day
tables grow with the calendar, not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.columns import REPEAT_TIERS, is_repeat_guest, share, stay_days
from roomledger.functions.requests import iso_date, params
from roomledger.operators.kpis import SUMMARY_COLUMNS


_ADDITIVE = ("n", "revenue", "amount_n", "lvl2p", "stay_sum", "stay_n", "bonus", "services")


def logged_summary_requests(hits: DataFrame, route: str = "/api/metrics") -> DataFrame:
    """Parameters of every valid KPI-summary request in the log.

    Returns ``event_id``, ``date_from``, ``date_to`` (swapped when reversed, NULL when
    absent) and ``date_field`` (``created`` by default). Requests with a malformed date,
    an unknown date field or an empty value for either are left out.
    """
    raw = params(
        hits.where(F.col("route") == F.lit(route)), "query", ("date_from", "date_to", "date_field"), ("event_id",)
    ).select("event_id", *[F.col(k).alias(f"_raw_{k}") for k in ("date_from", "date_to", "date_field")])
    typed = raw.select(
        "*", iso_date(F.col("_raw_date_from")).alias("_from"), iso_date(F.col("_raw_date_to")).alias("_to")
    )
    ok = (
        (F.col("_raw_date_from").isNull() | F.col("_from").isNotNull())
        & (F.col("_raw_date_to").isNull() | F.col("_to").isNotNull())
        & (F.col("_raw_date_field").isNull() | F.col("_raw_date_field").isin("created", "checkin"))
    )
    swap = F.coalesce(F.col("_from") > F.col("_to"), F.lit(False))
    return typed.where(ok).select(
        "event_id",
        F.when(swap, F.col("_to")).otherwise(F.col("_from")).alias("date_from"),
        F.when(swap, F.col("_from")).otherwise(F.col("_to")).alias("date_to"),
        F.coalesce(F.col("_raw_date_field"), F.lit("created")).alias("date_field"),
    )


def _daily_bookings(bookings: DataFrame, tiers: tuple[str, ...]) -> DataFrame:
    """Booking measures per (date field, day); a NULL day holds rows without that date."""
    keyed = bookings.select(
        F.explode(
            F.array(
                F.struct(F.lit("created").alias("field"), F.to_date("created_at").alias("day")),
                F.struct(F.lit("checkin").alias("field"), F.col("checkin_date").alias("day")),
            )
        ).alias("_k"),
        F.col("total_amount").cast("decimal(28,2)").alias("_amount"),
        is_repeat_guest(F.col("loyalty_level"), tiers).cast("long").alias("_repeat"),
        stay_days(F.col("created_at"), F.col("checkin_date")).cast("long").alias("_stay"),
        F.col("bonus_spent").cast("decimal(28,2)").alias("_bonus"),
    )
    return keyed.groupBy(F.col("_k.field").alias("field"), F.col("_k.day").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_amount").alias("revenue"),
        F.count("_amount").alias("amount_n"),
        F.min("_amount").alias("mn"),
        F.max("_amount").alias("mx"),
        F.sum("_repeat").alias("lvl2p"),
        F.sum("_stay").alias("stay_sum"),
        F.count("_stay").alias("stay_n"),
        F.sum("_bonus").alias("bonus"),
    )


def _daily_services(services: DataFrame) -> DataFrame:
    return services.groupBy(F.col("consumption_date").alias("day")).agg(
        F.sum(F.col("total_amount").cast("decimal(28,2)")).alias("services")
    )


FIELDS = ("created", "checkin")


def _day_tables(bookings: DataFrame, services: DataFrame, tiers: tuple[str, ...]):
    """Prefix sums and sparse extremes per (field, day), the day bounds and the undated rows."""
    daily = _daily_bookings(bookings, tiers)
    svc = _daily_services(services)
    dated = daily.where(F.col("day").isNotNull())
    dated_svc = svc.where(F.col("day").isNotNull())
    bounds = (
        dated.select("day")
        .unionByName(dated_svc.select("day"))
        .agg(F.min("day").alias("lo_day"), F.max("day").alias("hi_day"))
        .first()
    )
    lo_day, hi_day = bounds["lo_day"], bounds["hi_day"]
    # Enough sparse-table levels for the longest range: the whole span of days.
    levels = ((hi_day - lo_day).days + 1).bit_length() if lo_day is not None else 1
    if lo_day is None:
        spine = dated.sparkSession.createDataFrame([], "field string, day date")
    else:
        spine = (
            dated.sparkSession.range(1)
            .select(F.explode(F.array(*[F.lit(f) for f in FIELDS])).alias("field"))
            .select("field", F.explode(F.sequence(F.date_sub(F.lit(lo_day), 1), F.lit(hi_day))).alias("day"))
        )
    dense = spine.join(dated, ["field", "day"], "left").join(dated_svc, "day", "left")
    running = Window.partitionBy("field").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.col("field"), F.col("day")]
    for c in _ADDITIVE:
        cols.append(F.coalesce(F.sum(c).over(running), F.lit(0)).alias(f"c_{c}"))
    table = dense.select(*cols, F.col("mn").alias("mn_0"), F.col("mx").alias("mx_0"))
    # Sparse table: level k holds the extreme over days [day, day + 2**k).
    ahead = Window.partitionBy("field").orderBy("day")
    for k in range(1, levels):
        step = 2 ** (k - 1)
        table = table.select(
            "*",
            F.least(F.col(f"mn_{k-1}"), F.lead(f"mn_{k-1}", step).over(ahead)).alias(f"mn_{k}"),
            F.greatest(F.col(f"mx_{k-1}"), F.lead(f"mx_{k-1}", step).over(ahead)).alias(f"mx_{k}"),
        )
    table = table.select(
        "field",
        "day",
        *[f"c_{c}" for c in _ADDITIVE],
        F.array(*[F.col(f"mn_{k}") for k in range(levels)]).alias("mins"),
        F.array(*[F.col(f"mx_{k}") for k in range(levels)]).alias("maxs"),
    )
    # The day table is read by four lookups; materialise it once in the checkpoint folder.
    table = table.checkpoint()
    undated_rows = daily.where(F.col("day").isNull()).drop("day").unionByName(
        svc.where(F.col("day").isNull()).select(
            F.explode(F.array(*[F.lit(f) for f in FIELDS])).alias("field"), "services"
        ),
        allowMissingColumns=True,
    )
    undated = undated_rows.groupBy("field").agg(
        *[F.sum(c).alias(c) for c in _ADDITIVE], F.min("mn").alias("mn"), F.max("mx").alias("mx")
    )
    return table, lo_day, hi_day, undated


def _at(table: DataFrame, prefix: str, key: str) -> tuple[DataFrame, Column]:
    t = table.select(*[F.col(c).alias(f"{prefix}{c}") for c in table.columns])
    cond = (F.col("date_field") == F.col(f"{prefix}field")) & (F.col(key) == F.col(f"{prefix}day"))
    return t, cond


def kpis_for_ranges(
    ranges: DataFrame,
    bookings: DataFrame,
    services: DataFrame,
    tiers: tuple[str, ...] = REPEAT_TIERS,
) -> DataFrame:
    """The nine KPIs of a summary for each distinct (date_from, date_to, date_field).

    Bounds are inclusive days and may be NULL (open); with both open, rows without a
    date count too. ``services`` has ``consumption_date`` and ``total_amount``. Returns
    the three key columns followed by the nine KPIs.
    """
    table, lo_day, hi_day, undated = _day_tables(bookings, services, tiers)
    keys = ranges.select("date_from", "date_to", "date_field").distinct()
    if lo_day is None:
        lo = hi = F.lit(None).cast("date")
    else:
        lo = F.greatest(F.coalesce(F.col("date_from"), F.lit(lo_day)), F.lit(lo_day))
        hi = F.least(F.coalesce(F.col("date_to"), F.lit(hi_day)), F.lit(hi_day))
    nonempty = F.coalesce(lo <= hi, F.lit(False))
    level = F.floor(F.log2(F.datediff(hi, lo) + 1)).cast("int")
    r = keys.select(
        "date_from",
        "date_to",
        "date_field",
        F.when(nonempty, F.date_sub(lo, 1)).alias("_before"),
        F.when(nonempty, hi).alias("_last"),
        F.when(nonempty, lo).alias("_first"),
        F.when(nonempty, F.date_sub(hi, F.pow(F.lit(2), level).cast("int") - 1)).alias("_tail"),
        F.when(nonempty, level + 1).alias("_level"),
    )
    for prefix, key in (("b_", "_before"), ("e_", "_last"), ("f_", "_first"), ("t_", "_tail")):
        t, cond = _at(table, prefix, key)
        r = r.join(t, cond, "left")
    open_range = F.col("date_from").isNull() & F.col("date_to").isNull()
    u = undated.select(*[F.col(c).alias(f"u_{c}") for c in undated.columns])
    # At most one row per date field.
    r = r.join(F.broadcast(u), open_range & (F.col("date_field") == F.col("u_field")), "left")

    def total(c: str) -> Column:
        ranged = F.coalesce(F.col(f"e_c_{c}") - F.col(f"b_c_{c}"), F.lit(0))
        return ranged + F.coalesce(F.col(f"u_{c}"), F.lit(0))

    idx = F.col("_level")
    mn = F.least(F.try_element_at("f_mins", idx), F.try_element_at("t_mins", idx), F.col("u_mn"))
    mx = F.greatest(F.try_element_at("f_maxs", idx), F.try_element_at("t_maxs", idx), F.col("u_mx"))
    revenue = total("revenue")
    n = total("n")
    return r.select(
        "date_from",
        "date_to",
        "date_field",
        revenue.cast("double").alias("revenue"),
        n.cast("long").alias("bookings_count"),
        share(revenue, total("amount_n")).alias("avg_check"),
        share(total("lvl2p"), n).alias("level2plus_share"),
        F.coalesce(mn, F.lit(0)).cast("double").alias("min_booking"),
        F.coalesce(mx, F.lit(0)).cast("double").alias("max_booking"),
        share(total("stay_sum"), total("stay_n")).alias("avg_stay_days"),
        share(total("bonus"), revenue).alias("bonus_payment_share"),
        share(total("services"), revenue).alias("services_share"),
    )


def kpis_for_logged_requests(
    hits: DataFrame,
    bookings: DataFrame,
    services: DataFrame,
    tiers: tuple[str, ...] = REPEAT_TIERS,
) -> DataFrame:
    """The KPI summary answered to every valid logged summary request."""
    requests = logged_summary_requests(hits)
    keys = ("date_from", "date_to", "date_field")
    answers = kpis_for_ranges(requests, bookings, services, tiers).select(
        *[F.col(k).alias(f"_a_{k}") for k in keys], *SUMMARY_COLUMNS
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_a_{k}")) for k in keys]
    return requests.join(answers, cond, "left").select("event_id", *keys, *SUMMARY_COLUMNS)
