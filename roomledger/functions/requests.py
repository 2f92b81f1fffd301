"""Column expressions over the dashboard's request log: client keys and query strings.

Query strings are read as ``&``-separated pieces, each split at its first ``=`` (no
``=`` means an empty value; empty pieces are skipped). Keys are compared as written;
values are percent-decoded with ``+`` read as a space, and a value whose escapes are
malformed is kept as written. For a repeated key the last value counts.

A parameter is found with one regular expression over the raw query string, which stays
in generated code, instead of building an array of pairs per request.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.columns import strip_text

ANONYMOUS = "anonymous"

_DATE_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def client_key(forwarded_for: Column, peer_host: Column) -> Column:
    """The client of a request.

    The first address of the forwarded-address header, stripped of white space (this
    may leave empty text); else the peer address; else ``anonymous``. Empty header text
    counts as absent.
    """
    present = forwarded_for.isNotNull() & (forwarded_for != F.lit(""))
    peer_present = peer_host.isNotNull() & (peer_host != F.lit(""))
    first = strip_text(F.substring_index(forwarded_for, ",", 1))
    return F.when(present, first).when(peer_present, peer_host).otherwise(F.lit(ANONYMOUS))


def _decode(c: Column) -> Column:
    """Percent-decode (``+`` as a space); only text holding ``%`` or ``+`` needs it."""
    encoded = F.instr(c, "%") + F.instr(c, "+") > 0
    return F.when(encoded, F.coalesce(F.try_url_decode(c), c)).otherwise(c)


def raw_param(query: Column, name: str) -> Column:
    """Last value given for ``name`` in a raw query string, as written; NULL when absent."""
    pattern = f"(?:^|&){re.escape(name)}(?:=([^&]*))?(?=&|$)"
    return F.try_element_at(F.regexp_extract_all(F.coalesce(query, F.lit("")), F.lit(pattern), 1), F.lit(-1))


def params(df: DataFrame, query: str, names: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus one column per parameter name (its decoded last value).

    The raw values come out of a generator (``inline`` of a one-row array) and are decoded
    above it, so each query string is scanned once per name: neither the decoding nor a
    filter pushed down by the optimizer repeats the scan.
    """
    row = F.struct(*[F.col(c) for c in keep], *[raw_param(F.col(query), n).alias(n) for n in names])
    raw = df.select(F.inline(F.array(row)))
    return raw.select(*keep, *[_decode(F.col(n)).alias(n) for n in names])


def iso_date(value: Column) -> Column:
    """The date written exactly ``YYYY-MM-DD`` and valid on the calendar, else NULL."""
    return F.when(value.rlike(_DATE_SHAPE), F.try_to_date(value, "yyyy-MM-dd"))
