"""Personal data in texts: where it is, and how sure that is.

Patterns propose spans, checksums confirm the kinds that have one, and the words around a
span raise or lower its score. E-mail addresses, IP addresses, payment cards,
phone numbers and bank accounts that pass their checks are always reported;
short card numbers only when their score is high enough.

Every pattern is written so that it scans a text once: quantifiers never give
characters back, and a match cannot start inside a run that has already failed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.files import read_source

LEAST_SCORE = 0.5
# Characters before and after a span in which context words count.
CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a text that rules it out if absent, and its scoring.

    ``always`` spans are reported whatever their score is. A ``basic`` kind is counted on its
    own, and its spans are what the pattern matches. The patterns of other kinds have the
    span in a group that looks ahead, so it can end before or after the match.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    always: bool = True
    basic: bool = True


# Length of the bank account numbers (IBAN) of each country, the country code included.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?+[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items())
_MAIL = "A-Za-z0-9._%+-"
KINDS = (
    Kind("email", rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9,
         "mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", r"[0-9]\.[0-9]", 0.6, "ip|address|adresse|host|server|login"),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", "[0-9]", 0.8, "card|visa|karte|carte|tarjeta|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|call|tel|mobile|mobil|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=({_ACCOUNT})(?![A-Za-z0-9]))[A-Z]{{2}}[0-9]{{2}}", "[A-Z]{2}[0-9]{2}", 0.7,
         "iban|account|bank|konto|compte|cuenta", basic=False),
    Kind("short_card", r"(?<![0-9])(?=([0-9](?:[ -]?+[0-9]){12,14}(?![0-9]))?)[0-9](?:[ -]?+[0-9])++", "[0-9]{3}", 0.3,
         "card|visa|amex|karte|carte|tarjeta|payment", always=False, basic=False),
)
# Words that make a number look like something else.
NOT_PERSONAL = "version|order|invoice|isbn|serial|example"


# A decimal number up to 255; leading zeros do not count.
_BYTE = "0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _bank_checksum(hit: Column) -> Column:
    """Remainder by 97 of an account number, its first four characters last and letters as 10 to 35."""
    text = F.replace(hit, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(text, 5, 30), F.left(text, F.lit(4))), "")

    def add(total: Column, sign: Column) -> Column:
        value = F.conv(sign, 36, 10).cast("int")
        return (total * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(moved, F.lit(0), add)


def _short_card(digits: Column) -> Column:
    """The longest card number of 13 to 15 digits that a run of digits starts with, else null; it ends where a group of digits does."""
    starts = [F.regexp_extract(digits, rf"\A[0-9](?:[ -]?+[0-9]){{{n - 1}}}(?![0-9])", 0) for n in (15, 14, 13)]
    return F.coalesce(*[F.when((start != "") & F.call_function("luhn_check", _digits(start)), start) for start in starts])


def _confirmed(kind: str, hit: Column) -> Column:
    """Whether a proposed span passes the checks of its kind."""
    length = F.length(_digits(hit))
    if kind == "ip":
        return hit.rlike(rf"\A{_BYTE}(\.{_BYTE}){{3}}\z")
    if kind == "card":
        return length.between(16, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return length.between(8, 15)
    if kind == "iban":
        return _bank_checksum(hit) == 1
    return hit.isNotNull()


def _score(kind: Kind, before: Column, after: Column) -> Column:
    """The kind's own score, higher beside its context words and lower beside those of other numbers."""
    near = F.lower(F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARACTERS)), F.left(after, F.lit(CONTEXT_CHARACTERS))))
    raised = F.when(near.rlike(rf"\b({kind.context})"), 0.3).otherwise(0.0)
    lowered = F.when(near.rlike(rf"\b({NOT_PERSONAL})"), 0.3).otherwise(0.0)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(kind.score) + raised - lowered))


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def spans_of(kind: Kind, text: Column) -> Column:
    """Confirmed spans of one kind in a text, in order: kind, start, end (code points, end exclusive), score.

    The texts between the matches and the matches themselves add up to the
    whole, which gives each match its place.
    """
    between = F.split(text, kind.pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    # Zipped, so that each array is made once and not anew for every match.
    following = F.slice(between, F.lit(2), F.length(text) + 1)
    arrays = [between.alias("before"), hits.alias("hit"), following.alias("after")]
    if not kind.basic:
        ahead = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1))
        arrays.append((F.transform(ahead, _short_card) if kind.name == "short_card" else ahead).alias("ahead"))
    parts = F.arrays_zip(*arrays)

    def add(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["before"])
        passed = start + F.length(part["hit"])
        hit, end, after = part["hit"], passed, part["after"]
        if not kind.basic:
            hit = part["ahead"]
            end = start + F.length(hit)
            after = F.substring(after, F.greatest(end - passed, F.lit(0)) + 1, F.lit(CONTEXT_CHARACTERS))
        score = _score(kind, part["before"], after)
        fits = F.coalesce(_confirmed(kind.name, hit), F.lit(False)) & hit.isNotNull()
        if not kind.always:
            fits = fits & (score >= LEAST_SCORE)
        span = F.when(fits, F.concat_ws(":", start, end, score, F.lit(","))).otherwise("")
        return F.struct(passed.alias("end"), F.concat(state["spans"], span).alias("spans"))

    def read(span: Column) -> Column:
        number = F.split(span, ":")
        return F.struct(F.lit(kind.name).alias("kind"), number[0].cast("int").alias("start"),
                        number[1].cast("int").alias("end"), number[2].cast("double").alias("score"))

    # Spark copies the state at each step, so the spans are gathered as text.
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("spans"))
    gathered = F.split(F.aggregate(parts, start, add, lambda state: state["spans"]), ",")
    found = F.transform(F.filter(gathered, lambda span: span != ""), read).cast(SPANS)
    none = F.array().cast(SPANS)
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``spans`` to documents: all spans of all kinds, by kind and place.

    A null text has none. Spans of different kinds may overlap. A column
    named ``spans`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("spans", F.concat(*[spans_of(kind, text) for kind in KINDS]))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every reported span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["end"] + 1, span["start"] - state["end"])
        after = F.struct(F.concat(state["text"], gap, F.lit("<"), span["kind"], F.lit(">")).alias("text"), span["end"].alias("end"))
        return F.when(span["start"] >= state["end"], after).otherwise(state)

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(ordered, start, add, lambda s: F.concat(s["text"], F.substring(text, s["end"] + 1, F.length(text))))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, and all spans as kind:start:end."""
    found = find_personal_data(read_source(spark, source_dir, "documents").select("doc_id", "text"))
    base = [kind.name for kind in KINDS if kind.basic]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = joined(F.filter("spans", lambda s: s["kind"].isin(base)))
    return found.select("doc_id", *map(count, base), F.sha2(basic, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        F.transform("spans", lambda s: s["score"]).alias("scores"))
