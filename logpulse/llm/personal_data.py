"""Find personal data: known forms, and identifiers that stand where such data usually stands.

E-mail and network addresses, payment cards and phone numbers are found by their form. They are
then the seeds for finding more. Every identifier in the text has *patterns*, the words around it,
such as ``call me at _`` or ``at _ after``. Patterns and identifiers make up a graph. A pattern is trusted as
far as the identifiers in it are known to be of one kind; an identifier of no known form is believed
to be of that kind as far as its patterns are trusted, and so lends some trust to its other patterns.
After a few rounds, the identifiers in well-trusted patterns are reported too.

All of it runs as Spark SQL expressions. Texts are read once; what follows handles identifiers
only. Each pattern counts an identifier once however often it is repeated, so copies prove nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.text import once, stored

#: Each form starts where a run of its characters starts, or where the last match ended, and never
#: goes back in a run, so long texts without a match take no more time than others.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word with a digit or an at sign, and groups of digits that follow it.
IDENTIFIER = (
    r"(?<![A-Za-z0-9@._+-])\+?(?=[A-Za-z._+-]*+[0-9@])[A-Za-z0-9](?:[A-Za-z0-9@._+-]*[A-Za-z0-9])?"
    r"(?:\x20?(?:\([0-9]++\)|[0-9](?:[.-]?[0-9])*+))*+"
)
#: Kinds in the order in which spans with one start are listed.
KINDS = [*FORMS, *[f"context_{kind}" for kind in FORMS]]

MIN_DIGITS = 5
CONTEXT_CHARS = 80
#: A pattern takes part if one of its identifiers in five is of a known kind, and counts as trusted
#: if six in ten are, and three at least.
MIN_KNOWN_SHARE = 0.2
MIN_TRUST = 0.6
MIN_SUPPORT = 3
#: How much of its patterns' trust an identifier of no known form takes over.
BELIEF = 0.5
ROUNDS = 4


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a number's check digit is right (Luhn's formula)."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(F.floor(digit / 5).cast("int") + digit * 2 % 10)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    """Whether a match of a form is one: address parts up to 255, numbers of digits, check digit."""
    count = F.length(_digits(value))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}\z"))
        .when(kind == "card", F.when(count.between(12, 19), passes_luhn(_digits(value))).otherwise(False))
        .when(kind == "phone", count.between(9, 15))
        .otherwise(False)
    )


def _known_kind(value: Column) -> Column:
    """The kind of an identifier that as a whole has a known form; else null."""
    checks = [F.when(value.rlike(f"^(?:{form})\\z") & _is_valid(F.lit(kind), value), kind) for kind, form in FORMS.items()]
    return F.coalesce(*checks)


def _patterns(before: Column, after: Column) -> Column:
    """The words around an identifier: two before it, and one on each side."""
    words = lambda text: F.split(F.btrim(F.lower(text), F.lit(" \t\r\n")), r"\s+")
    earlier, later = words(F.right(before, F.lit(CONTEXT_CHARS))), words(F.left(after, F.lit(CONTEXT_CHARS)))
    last = F.get(earlier, F.size(earlier) - 1)
    found = F.array(F.concat_ws(" ", F.get(earlier, F.size(earlier) - 2), last, F.lit("_")), F.concat_ws(" ", last, F.lit("_"), F.get(later, F.lit(0))))
    return F.filter(found, lambda pattern: pattern.rlike(r"\p{L}"))


def _matches(docs: DataFrame) -> DataFrame:
    """One stored row per document: ``row``, ``doc_id`` and all ``matches`` of the forms.

    A match has its ``kind``, number, value, and the length of the text since the one before.
    """
    searches = {**FORMS, "identifier": IDENTIFIER}
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    found = once(docs, docs["doc_id"].alias("doc_id"), text.alias("text"))
    values = [F.regexp_extract_all("text", F.lit(form), F.lit(0)).alias(kind) for kind, form in searches.items()]
    found = once(found, "doc_id", "text", *values)
    gaps = [F.when(F.size(kind) > 0, F.split("text", form, -1)).alias(f"{kind}_gaps") for kind, form in searches.items()]
    found = once(found, "doc_id", *searches, *gaps)

    def matches(kind: str) -> Column:
        gap = lambda i: F.get(F.col(f"{kind}_gaps"), i)
        patterns = lambda i: _patterns(gap(i), gap(i + 1)) if kind == "identifier" else F.lit(None).cast("array<string>")
        return F.transform(
            kind,
            lambda value, i: F.struct(
                F.lit(kind).alias("kind"), i.alias("nth"), F.length(gap(i)).alias("gap"), value.alias("value"), patterns(i).alias("patterns")
            ),
        )

    everything = F.concat(*[matches(kind) for kind in searches])
    return stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", everything.alias("matches")), "personal-data")


def trusted_patterns(identifiers: DataFrame) -> DataFrame:
    """``pattern, kind, trust`` of the patterns to rely on, from ``patterns, value, kind`` of identifiers.

    ``kind`` is null for an identifier of no known form.
    """
    edges = stored(identifiers.select(F.explode("patterns").alias("pattern"), "value", "kind").distinct(), "pattern-edges")
    known = F.array(*[F.struct(F.lit(k).alias("kind"), F.count_if(F.col("kind") == k).alias("known")) for k in FORMS])
    start = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("total"), known.alias("kinds"))
    start = start.select("pattern", "total", F.inline("kinds")).where(F.col("known") >= F.greatest(F.lit(1), MIN_KNOWN_SHARE * F.col("total")))
    start = stored(start, "pattern-seeds")
    links = edges.where("kind is null").select("pattern", "value").join(start.select("pattern", "kind"), "pattern")
    links = stored(links, "pattern-links")
    trust = lambda support: (support / F.col("total")).alias("trust")
    patterns = start.select("pattern", "kind", F.col("known").cast("double").alias("support"), trust(F.col("known")))
    for _ in range(ROUNDS):
        beliefs = links.join(patterns, ["pattern", "kind"]).groupBy("value", "kind").agg((BELIEF * F.avg("trust")).alias("belief"))
        gained = links.join(beliefs, ["value", "kind"]).groupBy("pattern", "kind").agg(F.sum("belief").alias("gained"))
        support = F.col("known") + F.coalesce("gained", F.lit(0.0))
        patterns = start.join(gained, ["pattern", "kind"], "left").select("pattern", "kind", support.alias("support"), trust(support))
        patterns = stored(patterns, "pattern-trust")
    return patterns.where((F.col("trust") >= MIN_TRUST) & (F.col("support") >= MIN_SUPPORT)).select("pattern", "kind", "trust")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: ``start, end, kind`` of all personal data, by start, then kind.

    ``kind`` is ``email``, ``ip``, ``card`` or ``phone`` for known forms and ``context_email`` and so on for
    identifiers found by the words around them, which depend on all texts of ``docs``. Positions are code
    points, ``end`` exclusive. One row per row of ``docs``; a null or empty text has none.
    """
    documents = _matches(docs)
    in_order = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(in_order)
    matches = documents.select("row", F.inline("matches")).withColumn("end", end)
    matches = matches.withColumn("start", F.col("end") - F.length("value"))
    known = matches.where((F.col("kind") != "identifier") & _is_valid(F.col("kind"), F.col("value")))

    identifiers = matches.where("kind = 'identifier'").withColumn("kind", _known_kind(F.col("value")))
    enough = (F.length(_digits(F.col("value"))) >= MIN_DIGITS) | F.contains("value", F.lit("@"))
    identifiers = stored(identifiers.where(enough), "identifiers")
    new = identifiers.where("kind is null").select("row", "start", "end", F.explode("patterns").alias("pattern"))
    new = new.join(trusted_patterns(identifiers), "pattern").groupBy("row", "start", "end")
    new = new.agg(F.concat(F.lit("context_"), F.max_by("kind", F.struct("trust", "kind"))).alias("kind"))

    spans = known.select("row", "start", "end", "kind").unionByName(new)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))
    found = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    return documents.join(spans, "row", "left").select("doc_id", F.coalesce(found, none).alias("found"))
