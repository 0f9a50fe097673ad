"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Only built-in column expressions run here.  Possessive patterns read every
text in one pass, however long its runs of letters or digits are.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.session import load_table

# Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_parts(match: Column) -> Column:
    """Every dotted part is at most 255, leading zeros aside."""
    significant = F.transform(F.split(match, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(significant, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def _luhn(match: Column) -> Column:
    """12 to 19 digits whose Luhn sum ends in zero."""
    digits = _digits(match)
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, k: d.cast("int") * (1 + k % 2))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d - F.when(d > 9, 9).otherwise(0))
    return F.length(digits).between(12, 19) & (total % 10 == 0)


def _mod_97(match: Column) -> Column:
    """The characters, the first four last and letters as 10 to 35, leave 1 when divided by 97."""
    code = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        return F.when(c < "A", rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


# Countries by the length of their account numbers (IBAN).
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers of their country's length, in groups of four or without spaces."""
    def groups(length: int) -> str:
        full, rest = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{full}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    each = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}{groups(n)}" for n, countries in _IBAN_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{each})(?![A-Za-z0-9])"


class Kind(NamedTuple):
    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    always: bool  # reported whatever its score


# In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write to", True),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _small_parts, 0.5, r"\bip\b|address|host|server|login", True),
    Kind("card", r"(?=[0-9](?:[ -]?[0-9]){11})[0-9]++(?:[ -][0-9]++)*+", _luhn, 0.6,
         "card|visa|credit|debit|payment|expir", True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.6,
         "phone|call|mobile|fax|whatsapp|tel", True),
    Kind("iban", _iban_pattern(), _mod_97, 0.7, "iban|bank|account|transfer", False),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security", False),
)
# Spans added to one list before lists are joined.
BLOCK = 256
SPAN = "struct<start:long,rank:int,kind:string,end:long,score:double>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _no_spans(depth: int) -> Column:
    kind = "struct<start:long,end:long,match:string,near:string>"
    return F.from_json(F.lit("[]"), "array<" * depth + kind + ">" * depth)


def _spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """The confirmed spans of one kind; the text around matches gives their positions."""
    between, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    parts = F.arrays_zip(found.alias("match"), F.slice(between, 1, F.size(found)).alias("before"),
                         F.slice(between, 2, F.size(found)).alias("after"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"),
                        F.concat_ws(" ", F.right(part["before"], F.lit(CONTEXT_CHARS)),
                                    F.left(part["after"], F.lit(CONTEXT_CHARS))).alias("near"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def place(whole: Column) -> Column:
        """Spans with their positions, put together in blocks, as adding to a long list copies it."""
        last = F.greatest(F.floor((F.size(whole) - 1) / BLOCK), F.lit(0)).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(whole, k * BLOCK + 1, F.lit(BLOCK)))

        def add_block(state: Column, block: Column) -> Column:
            own = F.aggregate(block, F.struct(state["at"].alias("at"), _no_spans(1).alias("spans")), add)
            return _once(own, lambda s: F.struct(s["at"].alias("at"), F.concat(state["spans"], F.array(s["spans"])).alias("spans")))

        start = F.struct(F.lit(0).cast("long").alias("at"), _no_spans(2).alias("spans"))
        return F.flatten(F.aggregate(blocks, start, add_block)["spans"])

    placed = _once(parts, place)
    scored = F.transform(F.filter(placed, lambda s: kind.confirm(s["match"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), s["end"].alias("end"),
        (kind.score + F.when(F.lower(s["near"]).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)).alias("score")))
    kept = scored if kind.always else F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.pattern), kept).otherwise(F.array().cast(f"array<{SPAN}>"))


def personal_data_spans(text: Column) -> Column:
    """All spans of a text as an array of (start, rank, kind, end, score), in order of start and kind.

    Positions count characters from 0, the end excluded.  Spans of one kind
    don't overlap.  A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans_of(text, k, kind) for k, kind in enumerate(KINDS)]))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the personal data found in it by kind and place, and the highest score."""
    found = load_table(spark, data_dir, "documents").select("doc_id", personal_data_spans(F.col("text")).alias("found"))
    always = [k for k in KINDS if k.always]
    kinds = F.transform("found", lambda s: s["kind"])
    return found.select(
        "doc_id", *[(F.size("found") - F.size(F.array_remove(kinds, k.name))).cast("long").alias(f"n_{k.name}")
                    for k in always],
        F.sha2(joined_spans(F.filter("found", lambda s: s["rank"] < len(always))), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["score"])).alias("top_score"))
