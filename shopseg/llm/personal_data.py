"""Find personal data in texts: patterns propose, checksums confirm, context adjusts.

Every kind has a pattern, a validator (digit counts, value ranges, the Luhn
and mod-97 checksums) and a starting score.  Words such as "phone" or
"account" shortly before a span, or after it in the same clause, raise its
score; words such as "order" before it lower it.  Kinds in a format of their own are kept whatever their score;
the others need ``LEAST_SCORE``.  Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.llm.spans import in_order, listing, outside, with_spans

_LOCAL = r"[A-Za-z0-9._%+-]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Formats by kind, in the order in which spans at the same place are listed.
#: Quantifiers are possessive where what follows can't need their characters: long runs then take linear time.
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters of account numbers by country.  What follows a number can look like more of it, so only the length tells its end.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC",
    32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}+" for n, countries in IBAN_LENGTHS.items())
#: Kinds that need a checksum or a word in front to be told from other numbers.
DOUBTFUL = {
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+])\(?0[0-9]{1,4}\)?[\x20./-]?[0-9](?:[\x20./-]?[0-9]){4,10}+(?![0-9])",
}
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
#: Beginnings of words near a span: "tel" says something, "hotel" doesn't.
RAISING = {
    "email": "mail|contact|write",
    "ip": r"ip\b|address|host|server",
    "card": "card|visa|credit|pay",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "local_phone": "phone|call|tel|mobile|fax",
}
LOWERING = r"order|version|invoice|isbn|article|serial"
STEP = 0.3
LEAST_SCORE = 0.5


def _begins(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{words})"


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid Luhn checksum."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    weighted = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, d: acc + d) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether ``value`` is an account number whose check digits are right (letters count as 10 to 35)."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    values = F.transform(moved, lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    rest = F.aggregate(values, F.lit(0), lambda acc, v: (acc * F.when(v < 10, 10).otherwise(100) + v) % 97)
    return rest == 1


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


VALIDATORS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    "card": lambda v: _digits(v).between(14, 19) & passes_luhn(v),
    "phone": lambda v: _digits(v).between(10, 15),
    "iban": passes_mod_97,
    "local_phone": lambda v: _digits(v).between(7, 13),
}


def _score(kind: str, before: Column, after: Column) -> Column:
    raising = _begins(RAISING[kind])
    raised = F.lower(before).rlike(raising) | F.lower(after).rlike(rf"^[^.,;:!?\n]*?{raising}")
    lowered = F.lower(before).rlike(_begins(LOWERING))
    score = F.lit(SCORES[kind]) + F.when(raised, STEP).otherwise(0.0) - F.when(lowered, STEP).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 2)


def find_personal_data(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Scored spans of personal data in each row of ``docs``.

    Returns the key and, for each kind, an array of ``start``, ``end``,
    ``value`` and ``score``.  Doubtful kinds never overlap the others.  Null
    and empty texts have no spans; repeated rows each return a row.
    """
    rows = docs.select(F.col(key), F.col(text).alias("__text"))
    found = with_spans(rows, "__text", {**FORMATS, **DOUBTFUL})

    def confirmed(kind: str) -> Column:
        valid = F.filter(kind, lambda s: VALIDATORS[kind](s["value"]))
        return F.transform(
            valid,
            lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                _score(kind, s["before"], s["after"]).alias("score"),
            ),
        )

    scored = found.select(key, *(confirmed(k).alias(k) for k in SCORES))
    surer = {"iban": FORMATS, "local_phone": [*FORMATS, "iban"]}
    return scored.select(
        key,
        *FORMATS,
        *(F.filter(outside(F.col(k), *taken), lambda s: s["score"] >= LEAST_SCORE).alias(k) for k, taken in surer.items()),
    )


def personal_data_report(found: DataFrame, key: str) -> DataFrame:
    """Counts per format, a digest of the spans in fixed formats, all spans as text, and their scores in the same order."""
    kinds = [*FORMATS, *DOUBTFUL]
    return found.select(
        key,
        *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS),
        F.sha2(listing([*FORMATS]), 256).alias("base_sha256"),
        listing(kinds).alias("spans"),
        F.array_join(F.transform(in_order(kinds, "score"), lambda s: s["score"].cast("string")), ",").alias("scores"),
    )
