"""Find personal data in texts, with SQL functions only.

For each kind a pattern proposes spans, a validator confirms them (Luhn for
cards, mod 97 for bank accounts, value and length checks for the others), and
words near a span raise or lower its score. Kinds whose pattern and validator
are conclusive are reported with or without such words; a kind that looks like
any other number needs them.

Patterns begin at the start of a run of their characters and match
possessively. That finds what a plain leftmost search finds, in time linear in
the text even where a text is one long run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import read

#: Characters of text on either side of a span in which context words count.
CONTEXT = 48
#: Spans are reported from this score up.
MIN_SCORE = 0.5

#: Hits of a text that are judged in one go.
BLOCK = 256

JUDGED = "struct<start:int,end:int,score:double,good:boolean>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _ip_parts(hit: Column) -> Column:
    """Every dotted part is at most 255."""
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return hit.rlike(rf"^{small}(?:\.{small}){{3}}$")


def _luhn(hit: Column) -> Column:
    """13 to 19 digits whose Luhn sum divides by ten."""
    digits = _digits(hit)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _phone_length(hit: Column) -> Column:
    return F.length(_digits(hit)).between(9, 15)


def _mod97(hit: Column) -> Column:
    """15 to 34 characters that, with the first four moved to the end and
    letters read as 10 to 35, leave 1 when divided by 97."""
    plain = F.replace(hit, F.lit(" "))
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    rest = F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0),
                       lambda r, i: step(r, F.substring(turned, i, F.lit(1))))
    return F.when(F.length(plain).between(15, 34), rest == 1).otherwise(False)


def _social_number(hit: Column) -> Column:
    """No group of a US social security number is all zeros; the first is not 666 or 9xx."""
    return ~hit.rlike("^(?:000|666|9)|-00-|-0000$")


#: Characters of a bank account number (IBAN) by country code.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Numbers of their country's length, so that a following word is no part of them."""
    forms = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}"
                     for n, codes in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{forms})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column] | None
    score: float
    words: str  # a pattern of lower-case context words, which add 0.3


KINDS = (
    Kind("email",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         None, 0.7, "mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip_parts, 0.6, r"\bip\b|address|server|host"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++", _luhn, 0.6,
         "card|visa|mastercard|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_length, 0.6,
         "phone|call|tel|mobil|fax|llame"),
    Kind("iban", _iban_pattern(), _mod97, 0.6, "iban|bank|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _social_number, 0.3,
         r"\bssn\b|social security"),
)


def _hits(text: Column, kind: Kind) -> Column:
    return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))


def _around(text: Column, kind: Kind, hits: Column) -> Column:
    """The texts around the hits, one more than hits, and what follows each hit."""
    follows = rf"(?:{kind.pattern})(?=([\s\S]{{0,{CONTEXT}}}))"
    return F.when(F.size(hits) > 0, F.struct(
        F.split(text, kind.pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(follows), F.lit(1)).alias("after")))


def _judged(kind: Kind, hits: Column, around: Column) -> Column:
    """Start, end and score of each hit, and whether it counts.

    Lengths of gaps and hits add up to positions, and the last characters
    before a hit are carried along. Hits are taken in blocks, as appending
    copies what is there.
    """
    def step(state: Column, i: Column) -> Column:
        hit, gap = F.get(hits, i), F.get(around["gaps"], i)
        start = state["at"] + F.length(gap)
        before = F.right(F.concat(state["before"], gap), F.lit(CONTEXT))
        near = F.lower(F.concat_ws(" ", before, F.get(around["after"], i)))
        valid = kind.valid(hit) if kind.valid else F.lit(True)
        score = F.lit(kind.score) + F.when(valid & near.rlike(kind.words), 0.3).otherwise(0.0)
        found = F.struct(start.alias("start"), (start + F.length(hit)).alias("end"),
                         score.alias("score"), (valid & (score >= MIN_SCORE)).alias("good"))
        return F.struct((start + F.length(hit)).alias("at"),
                        F.right(F.concat(before, hit), F.lit(CONTEXT)).alias("before"),
                        F.concat(state["found"], F.array(found)).alias("found"))

    def block(state: Column, first: Column) -> Column:
        last = F.least(first + BLOCK, F.size(hits)) - 1
        begin = F.struct(state["at"].alias("at"), state["before"].alias("before"),
                         F.array().cast(f"array<{JUDGED}>").alias("found"))
        return F.aggregate(F.sequence(first, last), begin, step, lambda s: F.struct(
            s["at"].alias("at"), s["before"].alias("before"),
            F.concat(state["blocks"], F.array(s["found"])).alias("blocks")))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"),
                     F.array().cast(f"array<array<{JUDGED}>>").alias("blocks"))
    return F.when(F.size(hits) > 0, F.aggregate(
        F.sequence(F.lit(0), F.size(hits) - 1, F.lit(BLOCK)), begin, block,
        lambda s: F.flatten(s["blocks"]))).otherwise(F.array().cast(f"array<{JUDGED}>"))


def _work_columns(docs: DataFrame) -> str:
    """A beginning that no column of docs has."""
    start = "_pii"
    while any(c.lower().startswith(start) for c in docs.columns):
        start += "_"
    return start


def find_pii(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add findings: an array of (kind, start, end, score), by kind, then start.

    Positions count code points from 0, end exclusive. Spans of one kind never
    overlap; those of different kinds may. Null and empty texts have no
    findings, an empty table gives an empty one, and the time grows with the
    length of a text and its number of hits. A column of docs named findings is
    replaced.
    """
    text, name = F.coalesce(F.col(text_col), F.lit("")), _work_columns(docs)
    out = docs.withColumns({f"{name}_hits_{k.name}": _hits(text, k) for k in kinds})
    out = out.withColumns({f"{name}_around_{k.name}": _around(text, k, F.col(f"{name}_hits_{k.name}"))
                           for k in kinds})

    def findings(k: Kind) -> Column:
        judged = _judged(k, F.col(f"{name}_hits_{k.name}"), F.col(f"{name}_around_{k.name}"))
        return F.transform(F.filter(judged, lambda s: s["good"]), lambda s: F.struct(
            F.lit(k.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            s["score"].alias("score")))

    return out.withColumn("findings", F.concat(*map(findings, kinds))).drop(
        *[f"{name}_{part}_{k.name}" for k in kinds for part in ("hits", "around")])


def mask_pii(docs: DataFrame, text_col: str = "text",
             kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """docs with each confirmed span replaced by its kind, such as [EMAIL].

    Kinds are masked one after the other, so what two kinds claim is masked
    once. Null texts stay null.
    """
    out, name = docs, _work_columns(docs)
    hits, around, judged = (F.col(f"{name}_{part}") for part in ("hits", "around", "judged"))
    for k in kinds:
        out = out.withColumn(f"{name}_hits", _hits(F.col(text_col), k))
        out = out.withColumn(f"{name}_around", _around(F.col(text_col), k, hits))
        out = out.withColumn(f"{name}_judged", _judged(k, hits, around))
        parts = F.transform(judged, lambda s, i: F.concat(F.get(around["gaps"], i), F.when(
            s["good"], f"[{k.name.upper()}]").otherwise(F.get(hits, i))))
        masked = F.concat(F.array_join(parts, ""), F.get(around["gaps"], F.size(hits)))
        out = out.withColumn(text_col, F.when(F.size(hits) > 0, masked).otherwise(F.col(text_col)))
    return out.drop(*[f"{name}_{part}" for part in ("hits", "around", "judged")])


def run_pii(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the four basic
    kinds' spans, and all spans as kind:start:end."""
    found = find_pii(read(spark, root, "documents").select("doc_id", "text"))
    basic = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(listed(F.filter("findings", lambda s: s["kind"].isin(*basic))), 256)
        .alias("base_sha256"),
        listed(F.col("findings")).alias("spans"))
