"""Personal data in texts: strict patterns, and further spans chosen by boosted trees.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers; their spans
always count. Looser patterns propose more spans: any word with an at sign, and any run of digits
with usual separators. Boosted trees judge these by their format and the text around them. They
learn from the corpus itself: a proposal that overlaps a strict span is an example of personal data,
and one that can't be any (digits of a hexadecimal string, a card number with a wrong check digit, a
date) is a counterexample. All others, such as a phone number without a plus sign, teach nothing;
the trees know such numbers from international ones, which they also see without the country code.
What makes the strict patterns strict (a check digit, a plus sign, a number range) is not among the
features. A proposal that the trees take for personal data counts too.

Everything runs as SQL expressions inside the scan; the trees become nested conditions. Null and
empty texts have no spans. Positions count characters from 0, with the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.tables import stored

LOCAL = "A-Za-z0-9._%+-"
#: Strict patterns in the order in which spans of equal start are listed. They never give characters
#: back, and begin where a run of their first characters does, so that long runs take linear time.
STRICT = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose patterns, by the kind that their spans get.
LOOSE = {"address": r"[^\s@]{1,64}+@[^\s@]{1,255}+", "number": r"[0-9(][0-9().\x20-]{5,40}[0-9]"}
#: Proposals that can't be personal data, by their whole text.
NO_ADDRESS = r"^[^\p{L}\p{N}]+@|@[^\p{L}\p{N}]+$"
DATE = r"^(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9]\.[01]?[0-9]\.(?:19|20)[0-9]{2})(?:\x20[0-2]?[0-9])?$"
#: Card numbers that are too long for a phone number.
LONG_CARD = r"^(?:[0-9]{16,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})$"
#: The start of an international phone number, after its plus sign.
COUNTRY_CODE = r"^[0-9]{1,3}[\x20.-]+"
#: Characters before and after a span that its features look at.
AROUND = 12
#: Labelled proposals that the trees are fitted on, at most about.
FIT_PROPOSALS = 20_000
TREES, DEPTH = 8, 3
#: Least share of strict spans among the labelled proposals above the chosen threshold.
PRECISION = 0.95


SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _matches(text: Column, pattern: str, make: Callable[[Column, Column, Column, Column], Column], kind: str) -> Column:
    """An array with ``make(start, match, text before it, text after it)`` of every match, of SQL type ``kind``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def joined(gaps: Column) -> Column:
        pairs = F.zip_with(found, gaps, lambda m, gap: F.struct(gap.alias("gap"), m.alias("found")))
        later = F.slice(gaps, 2, F.size(gaps))
        return F.zip_with(pairs, later, lambda pair, gap: F.struct(pair["gap"].alias("gap"), pair["found"].alias("found"), gap.alias("after")))

    # What lies between the matches gives their places. The array of one element has the text split only once.
    pairs = F.get(F.transform(F.array(F.split(text, pattern, -1)), joined), F.lit(0))
    pairs = F.filter(pairs, lambda pair: pair["found"].isNotNull())

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        made = make(start, pair["found"], pair["gap"], pair["after"]).cast(kind)
        return F.struct((start + F.length(pair["found"])).alias("at"), F.concat(done["made"], F.array(made)).alias("made"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("made"))
    return F.aggregate(pairs, empty, step, lambda done: done["made"])


def _luhn(digits: Column) -> Column:
    """Whether the last digit of a number is its check digit."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda k: F.substring(F.reverse(digits), k, F.lit(1)).cast("int"))
    summed = F.transform(each, lambda digit, k: F.when(k % 2 == 0, digit).otherwise(F.get(doubled, digit)))
    return F.aggregate(summed, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns, by start and kind."""
    spans = []
    for rank, (kind, pattern) in enumerate(STRICT.items()):

        def span(start: Column, found: Column, *_: Column, rank: int = rank, kind: str = kind) -> Column:
            end = F.when(_valid(kind, found), start + F.length(found))
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))

        spans.append(F.filter(_matches(text, pattern, span, SPAN), lambda s: s["end"].isNotNull()))
    return F.array_sort(F.concat(*spans))


def _impossible(kind: str, found: Column, before: Column, after: Column) -> Column:
    """Whether a proposal is known not to be personal data, given that it overlaps no strict span."""
    if kind == "address":
        return found.rlike(NO_ADDRESS)
    inside = before.rlike("(?:^|[^0-9A-Za-z])[0-9A-Fa-f]*$") & after.rlike("^[0-9A-Fa-f]*(?:$|[^0-9A-Za-z])")
    hexadecimal = inside & (before.rlike("[A-Fa-f]$") | after.rlike("^[A-Fa-f]"))
    return hexadecimal | found.rlike(LONG_CARD) | found.rlike(DATE)


def proposals(text: Column) -> Column:
    """Spans of the loose patterns with their features, and whether they can't be personal data.

    ``national`` has the features that a number after a plus sign has without its country code.
    """
    proposed = []
    for rank, (kind, pattern) in enumerate(LOOSE.items(), len(STRICT)):

        def proposal(start: Column, found: Column, gap: Column, after: Column, rank: int = rank, kind: str = kind) -> Column:
            count = lambda given, wanted: F.length(F.regexp_replace(given, f"[^{wanted}]", "")).cast("double")
            before, after = F.right(gap, F.lit(AROUND)), F.left(after, F.lit(AROUND))
            context = [count(before, wanted) for wanted in ("a-zA-Z", "0-9", ":=", "\\x20")]
            context += [side.rlike(touching).cast("double") for side, touching in ((before, "[a-zA-Z]$"), (after, "^[a-zA-Z]"))]

            def features(found: Column) -> Column:
                counts = [count(found, wanted) for wanted in ("0-9", ".", "\\x20", "()", "-", "a-zA-Z")]
                return F.array(F.lit(float(rank)), F.length(found).cast("double"), *counts, *context)

            national = F.when(before.endswith("+"), features(F.regexp_replace(found, COUNTRY_CODE, "")))
            end, never = start + F.length(found), _impossible(kind, found, before, after)
            return F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                features(found).alias("features"), national.alias("national"), never.alias("never"),
            )

        proposed.append(_matches(text, pattern, proposal, SPAN[:-1] + ",features:array<double>,national:array<double>,never:boolean>"))
    return F.concat(*proposed)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


@dataclass
class Trees:
    """Boosted trees as nested tuples (feature, limit, left, right), with their weights."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    threshold: float = float("inf")

    def margin(self, features: Column) -> Column:
        def value(node: object) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, left, right = node
            return F.when(F.get(features, F.lit(feature)) <= limit, value(left)).otherwise(value(right))

        return sum((F.lit(weight) * value(tree) for weight, tree in self.trees), F.lit(0.0))


def _nodes(lines: Iterator[str]) -> object:
    """A tree from the lines of its printed form."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return float(line.split()[1])
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _nodes(lines)
    next(lines)
    return int(feature), float(limit), left, _nodes(lines)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``strict_spans``, ``proposed`` (see :func:`proposals`) and ``text_hash``."""
    given = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"strict_spans": strict_spans(given), "proposed": proposals(given), "text_hash": F.xxhash64(given)})


def fit(scanned: DataFrame) -> Trees:
    """Trees fitted on about ``FIT_PROPOSALS`` labelled proposals of different texts, chosen by a hash.

    Above the threshold, strict spans make up ``PRECISION`` of the labelled proposals of all documents.
    It lies halfway between the lowest margin for which this holds and the next one. Without examples of both sorts no tree is grown, and no
    proposal is accepted.
    """
    spans = scanned.select("text_hash", "strict_spans", F.explode("proposed").alias("p"))
    label = F.when(_overlaps(F.col("p"), F.col("strict_spans")), 1.0).when(F.col("p.never"), 0.0)
    rows = spans.select("text_hash", "p.start", "p.rank", F.col("p.features").alias("given"), "p.national", label.alias("label"))
    rows = stored(rows.where("label IS NOT NULL"), "labelled")
    known = rows.dropDuplicates()
    total = known.count()
    if total > FIT_PROPOSALS:
        known = known.where(F.pmod(F.xxhash64("text_hash"), F.lit(2**32)) < int(FIT_PROPOSALS / total * 2**32))
    known = stored(known, "examples")
    if known.select("label").distinct().count() < 2:
        return Trees()
    national = known.where("label = 1 AND national IS NOT NULL").select(F.col("national").alias("given"), "label")
    known = known.select("given", "label").unionAll(national)
    booster = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, labelCol="label", featuresCol="features")
    model = booster.fit(known.withColumn("features", array_to_vector("given")))
    grown = Trees([(w, _nodes(iter(t.toDebugString.splitlines()[1:]))) for w, t in zip(model.treeWeights, model.trees)])
    margins = rows.groupBy(F.round(grown.margin(F.col("given")), 6).alias("margin")).agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
    margins = margins.orderBy(F.desc("margin")).collect()  # no more than combinations of leaves
    hits = n = 0
    for row, lower in zip(margins, [*margins[1:], None]):
        hits, n = hits + row["hits"], n + row["n"]
        if hits >= PRECISION * n:
            grown.threshold = (row["margin"] + lower["margin"]) / 2 if lower else row["margin"] - 1e-6
    return grown


def choose(scanned: DataFrame, trees: Trees) -> DataFrame:
    """Scanned documents with ``spans``, the strict ones and the accepted proposals, by start."""
    if not trees.trees or trees.threshold == float("inf"):
        return scanned.withColumn("spans", F.col("strict_spans")).drop("proposed", "text_hash")
    accepted = F.filter(
        "proposed", lambda p: (trees.margin(p["features"]) >= trees.threshold) & ~p["never"] & ~_overlaps(p, F.col("strict_spans"))
    )
    more = F.transform(accepted, lambda p: F.struct(*[p[name].alias(name) for name in ("start", "rank", "end", "kind")]))
    return scanned.withColumn("spans", F.array_sort(F.concat("strict_spans", more))).drop("proposed", "text_hash")


def find(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """``docs`` with ``strict_spans`` and ``spans`` (these and the accepted proposals), by start."""
    return choose(scan(docs, text), trees)


def redact(docs: DataFrame, trees: Trees | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the kind in brackets in place of each span; overlapping spans are one.

    Without ``trees``, they are fitted on ``docs``.
    """
    source = F.col(text)

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(source, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.when(span["start"] >= done["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], kept, label).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    finish = lambda done: F.concat(done["text"], F.substring(source, done["at"] + 1, F.length(source)))
    clean = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, step, finish)).otherwise(source)
    scanned = scan(docs, text)
    if trees is None:
        scanned = stored(scanned, "scanned")
        trees = fit(scanned)
    return choose(scanned, trees).withColumnRenamed("spans", "_spans").withColumn(text, clean).select(docs.columns)
