"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby raise their score.

Some kinds count wherever their pattern and their check hold: e-mail and IP
addresses, payment cards and international phone numbers. Weaker patterns
(IBANs, national phone numbers, social-security numbers) need a score that a
checksum or a word before them supplies. All work is done by column
expressions.

The patterns are written so that the regular-expression engine passes over
long runs of letters or digits once: repetitions give nothing back, and a
match begins only where a run begins or where the match before it ended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.common import read_table, texts_of

# Characters before a span that are searched for words that speak for it.
NEARBY = 40
# The score from which a span counts.
ENOUGH = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the check of payment cards: every second digit from the right counts double."""
    places = F.split(F.reverse(number), "")

    def add(total: Column, place: Column) -> Column:
        digit = F.element_at(places, place).cast("int")
        twice = F.when(place % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an IBAN passes its check: its first four characters go last, letters count from 10, the rest is 1."""
    compact = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))

    def step(rest: Column, letter: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), letter) - 1
        return (rest * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


# Characters of an IBAN, spaces aside, by the country code it begins with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """IBANs in groups of four, as long as their country prescribes, so that words behind them are left out.

    With a country code that is not listed, any length is proposed.
    """
    listed = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = f"(?: ?[A-Z0-9]{{{rest}}})" if rest else ""
        listed.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}")
    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*listed, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; `score` is what a confirmed span has by itself, `near` raises it by `raised`."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]  # whether the text of a proposed span holds
    needs: str  # a cheap pattern without which a text cannot hold this kind
    score: float = 1.0
    near: str = ""
    raised: float = 0.0


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), "@"),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda v: v.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        r"[0-9]\.[0-9]",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda v: F.length(digits(v)).between(16, 19) & luhn(digits(v)), "[0-9][0-9 -]{14}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(8, 15), r"\+[0-9]"),
    Kind("iban", iban_pattern(), mod_97, "[A-Z]{2}[0-9]{2}"),
    Kind("national_phone", r"(?<![A-Za-z0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", lambda v: F.lit(True), "[0-9]{3}[ .-][0-9]{4}", 0.3, r"(?i)\b(phone|tel|call|mobile|fax)\b", 0.5),
    Kind("social_security", r"(?<![A-Za-z0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![A-Za-z0-9-])", lambda v: F.lit(True), "[0-9]{3}-[0-9]{2}-", 0.3, r"(?i)\b(ssn|social security)\b", 0.5),
]
BASE = ["email", "ip", "card", "phone"]
BLOCK = 256


def running_total(column: str) -> Column:
    """The running total of a column of number arrays. It is taken in blocks, so long arrays stay cheap."""

    def totals(block: Column, start: Column) -> Column:
        grow = lambda out, value: F.array_append(out, F.element_at(out, -1) + value)
        return F.slice(F.aggregate(block, F.array(start), grow), 2, F.size(block))

    blocks = F.transform(F.sequence(F.lit(1), F.size(column), F.lit(BLOCK)), lambda first: F.slice(column, first, BLOCK))
    sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, value: total + value))
    starts = F.concat(F.array(F.lit(0)), F.slice(totals(sums, F.lit(0)), 1, F.size(sums) - 1))
    return F.flatten(F.zip_with(blocks, starts, totals))


def propose(docs: DataFrame, kind: Kind) -> DataFrame:
    """Add `found`, the matches of the kind's pattern in `text`, `between`, the texts around them, and `before`.

    `before` has the `NEARBY` characters of `text` before each match, whatever
    they hold; it stays empty for kinds that no words speak for.
    """
    none = F.array().cast("array<string>")
    found = F.when(F.col("text").rlike(kind.needs), F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)))
    docs = docs.withColumn("found", F.coalesce(found, none))
    docs = docs.withColumn("between", F.when(F.size("found") > 0, F.split("text", kind.pattern, -1)).otherwise(none))
    return docs.withColumn("before", texts_before() if kind.near else F.transform("found", lambda value: F.lit("")))


def texts_before() -> Column:
    """The last `NEARBY` characters before each of the matches `found`, which stand between the texts `between`."""
    parts = F.flatten(F.zip_with("between", "found", lambda gap, value: F.array(F.right(gap, F.lit(NEARBY)), value)))

    def before(parts: Column, match: Column) -> Column:
        # No match is empty, so that many gaps and matches before the last gap are always enough.
        first = F.greatest(2 * (match - NEARBY) + 1, F.lit(1))
        return F.right(F.array_join(F.slice(parts, first, 2 * match + 2 - first), ""), F.lit(NEARBY))

    # As the variable of a function, `parts` is computed once for all matches.
    return F.transform(F.array(parts), lambda parts: F.transform("found", lambda value, match: before(parts, match)))[0]


def counts(kind: Kind, value: Column, before: Column) -> Column:
    """Whether a proposed span is confirmed and has a score that suffices, given its text and the characters before it."""
    score = F.lit(kind.score)
    if kind.near:
        score = score + F.when(before.rlike(kind.near), kind.raised).otherwise(0.0)
    return kind.confirm(value) & (score >= ENOUGH)


def find_spans(docs: DataFrame, kinds: list[Kind] = KINDS) -> DataFrame:
    """`doc_id` and `spans`: kind, start and end of all personal data found in `text`.

    Positions count code points from 0 and the end is exclusive. Spans stand
    in the order of the kinds, then of their start. A null or empty text has none.
    """
    docs, names = texts_of(docs), []
    for kind in kinds:
        docs = propose(docs, kind)
        pairs = F.zip_with("found", "before", lambda value, before: F.struct(value.alias("value"), before.alias("before")))
        docs = docs.withColumn("steps", F.zip_with("found", F.slice("between", 1, F.size("found")), lambda value, gap: F.length(value) + F.length(gap)))

        def span(pair: Column, end: Column) -> Column:
            place = F.struct(F.lit(kind.name).alias("kind"), (end - F.length(pair["value"])).alias("start"), end.alias("end"))
            return F.when(counts(kind, pair["value"], pair["before"]), place)

        spans = F.array_compact(F.zip_with(pairs, running_total("steps"), span))
        names.append(f"{kind.name}_spans")
        docs = docs.withColumn(names[-1], F.when(F.size("found") > 0, spans)).drop("found", "between", "before", "steps")
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return docs.select("doc_id", F.concat(*[F.coalesce(name, none) for name in names]).alias("spans"))


def mask_spans(docs: DataFrame, kinds: list[Kind] = KINDS) -> DataFrame:
    """`docs` with all personal data in `text` replaced by its kind, such as `[EMAIL]`. A null text stays null."""
    masked = docs.select(F.struct("*").alias("row"), "text")
    for kind in kinds:

        def shown(value: Column, before: Column) -> Column:
            return F.when(counts(kind, value, before), f"[{kind.name.upper()}]").otherwise(value)

        # The text after the last span has no span behind it; joining leaves out that null.
        parts = F.flatten(F.zip_with("between", F.zip_with("found", "before", shown), lambda gap, value: F.array(gap, value)))
        masked = propose(masked, kind).select("row", F.when(F.size("found") > 0, F.array_join(parts, "")).otherwise(F.col("text")).alias("text"))
    return masked.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how many spans of each base kind, their digest, and all spans."""
    found = find_spans(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
