"""Find personal data in text with Spark's own expressions.

Regular expressions propose spans, checks confirm them (number ranges, digit
counts, the Luhn sum of card numbers, the mod-97 rule of IBANs), and words
close to a span raise its score.  Everything runs inside the scan: no shuffle
and no Python.

Positions come from splitting a text at its matches: the pieces between
matches and the matches themselves add up to code point offsets, and the
pieces are also where the context words are looked for.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.llm.tables import read

# A candidate begins where its run of characters begins, or right after the
# previous match, and repetitions are possessive: each text is scanned once,
# however long its runs are.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Characters of an IBAN without blanks, by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_IBANS = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in _IBAN_LENGTHS.items())
# The IBAN is looked at ahead and only its first four characters are taken, so
# a chance match does not hide an IBAN that begins inside it.
_IBAN = rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?=((?:{_IBANS})(?![A-Za-z0-9])))[A-Z0-9]{{4}}"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NEAR = 40
# Matches handled at once: Spark copies the state at every step, so the spans found so far must stay out of it.
_PART = 128


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a Luhn sum that ends in zero."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an IBAN without blanks leaves 1 when divided by 97, letters counting 10 to 35."""
    turned = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its check, its score and the words that raise the score."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    hint: str  # a cheap pattern that every text with such a span contains
    taken: int = 0  # if set, the pattern takes so many characters and its first group is the span


KINDS = (
    Kind("email", _EMAIL, lambda m: F.lit(True), 0.8, "mail|contact|write", "@"),
    Kind("ip", _IP, lambda m: m.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$"), 0.6, "ip|host|server|address", r"[0-9]\.[0-9]"),
    Kind("card", _CARD, lambda m: F.length(_digits(m)).between(13, 19) & luhn(_digits(m)), 0.8,
         "card|visa|credit|pay", r"[0-9](?:[ -]?[0-9]){12}"),
    Kind("phone", _PHONE, lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|tel|call|mobile|fax", r"\+[0-9]"),
)
IBAN = Kind("iban", _IBAN, lambda m: mod97(F.replace(m, F.lit(" "), F.lit(""))), 0.8, "iban|bank|account|konto",
            r"[A-Z]{2}[0-9]{2}", taken=4)


def spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in text order: kind, start, end (code points, end exclusive), score."""
    none = F.expr("cast(array() as array<struct<kind: string, start: int, end: int, score: double>>)")

    def locate(cut: Column) -> Column:
        found, gaps = cut["found"], cut["gaps"]

        def add(state: Column, i: Column) -> Column:
            match, gap = F.get(found, i), F.get(gaps, i)
            start = state["at"] + F.length(gap)
            end = start + F.length(match)
            after = start + kind.taken if kind.taken else end
            near = F.concat_ws(" ", F.right(gap, F.least(F.lit(_NEAR), start - state["done"])),
                               F.substring(F.get(gaps, i + 1), end - after + 1, F.lit(_NEAR)))
            score = F.lit(kind.score) + F.when(near.rlike(rf"(?i)\b(?:{kind.context})"), 0.15).otherwise(0.0)
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                            score.alias("score"))
            moved = lambda done, kept: F.struct(after.alias("at"), done.alias("done"), kept.alias("spans"))
            return F.when((start >= state["done"]) & kind.confirmed(match),
                          moved(end, F.array_append(state["spans"], span))).otherwise(
                              moved(state["done"], state["spans"]))

        def add_part(state: Column, first: Column) -> Column:
            last = F.least(first + _PART, F.size(found)) - 1
            part = F.aggregate(F.sequence(first, last), F.struct(state["at"].alias("at"), state["done"].alias("done"),
                                                                 none.alias("spans")), add)
            joined = lambda p: F.struct(p["at"].alias("at"), p["done"].alias("done"),
                                        F.array_append(state["parts"], p["spans"]).alias("parts"))
            return F.get(F.transform(F.array(part), joined), F.lit(0))

        # ``at`` is where the next gap begins, ``done`` where the last confirmed span ends.
        begin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("done"), F.slice(F.array(none), 1, 0).alias("parts"))
        firsts = F.sequence(F.lit(0), F.size(found) - 1, F.lit(_PART))
        return F.when(F.size(found) > 0, F.aggregate(firsts, begin, add_part, lambda s: F.flatten(s["parts"]))).otherwise(none)

    # One struct in an array binds both cuts to a lambda variable: the text is scanned once for each.
    cut = F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.taken else 0)).alias("found"),
                   F.split(text, kind.pattern, -1).alias("gaps"))
    return F.when(text.rlike(kind.hint), F.get(F.transform(F.array(cut), locate), F.lit(0))).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the confirmed spans of every kind as arrays ``email``, ``ip``, ``card``, ``phone`` and ``iban``.

    A null text counts as empty and has no spans.  Only the key ``doc_id`` is
    kept beside the spans; repeated rows are each searched on their own.
    """
    whole = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return whole.select("doc_id", *(spans(F.col("_text"), k).alias(k.name) for k in (*KINDS, IBAN)))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each kind, all spans as text, their digest and scores."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    base = [F.col(k.name) for k in KINDS]
    every = F.concat(*base, F.col(IBAN.name))
    return found.select(
        "doc_id", *(F.size(k.name).cast("long").alias(f"n_{k.name}") for k in KINDS),
        F.sha2(_listed(F.concat(*base)), 256).alias("base_sha256"), _listed(every).alias("spans"),
        F.size(IBAN.name).cast("long").alias("n_iban"), F.transform(every, lambda s: s["score"]).alias("scores"))
