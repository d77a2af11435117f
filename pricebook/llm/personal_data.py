"""Personal data in texts, found with Spark's own functions.

Regular expressions propose spans.  Length rules and checksums (Luhn for cards,
mod 97 for bank accounts) confirm them.  Words such as "phone" shortly before a
span raise its score, and the kinds without a checksum or a leading sign need
them.  Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
#: The gaps between characters, to split a match into them.
_BETWEEN = "(?!^)(?!$)"
_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Characters of a bank account number (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Numbers of their country's length, so that the word after one is never taken for its end.

    Codes of other countries may have any length.
    """
    def body(length: int) -> str:
        fours, rest = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{body(length)}" for length, codes in IBAN_LENGTHS.items()]
    every = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{every})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}+(?: ?[A-Z0-9]{{1,3}})?+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# Possessive quantifiers and the checks before a match start keep every search
# linear in the length of the text.
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = _iban_pattern()
LOCAL_PHONE = r"(?<![0-9+.-])(?<![0-9+)][ ])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"

#: Kinds that are always reported, in this order, and those the score decides on.
BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("iban", "local_phone")

#: Score of a confirmed span, and the words before it that raise the score.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "local_phone": 0.3}
CONTEXT = {
    "email": "mail|contact|write", "ip": r"\bip\b|address|host|server", "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|bank|account|konto", "local_phone": "phone|call|tel|mobile|fax",
}
CONTEXT_SCORE, CONTEXT_CHARS, LEAST_SCORE = 0.2, 40, 0.5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` loops over it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running_totals(steps: Column) -> Column:
    """Sum of all steps before each one.

    Blocks of about the square root of their number keep the work far below
    the square of it.
    """
    def with_block(block: Column) -> Column:
        count = F.ceil(F.size(steps) / block).cast("int")
        sums = F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.aggregate(
            F.slice(steps, k * block + 1, block), F.lit(0), lambda a, x: a + x))
        starts = F.aggregate(sums, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))
        return _let(starts, lambda s: F.flatten(F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.slice(F.aggregate(
            F.slice(steps, k * block + 1, block), F.array(F.get(s, k)),
            lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x))), F.lit(1), F.size(F.slice(steps, k * block + 1, block))))))

    return _let(F.ceil(F.sqrt(F.size(steps))).cast("int"), with_block)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    def total(digits: Column) -> Column:
        def value(x: Column, i: Column) -> Column:
            d = x.cast("int") * (1 + i % 2)
            return F.when(d > 9, d - 9).otherwise(d)

        return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, d: a + d) % 10 == 0

    return _let(F.split(F.reverse(_digits(match)), _BETWEEN), total)


def _mod_97(match: Column) -> Column:
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, x: Column) -> Column:
        code = F.ascii(x)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, _BETWEEN), F.lit(0), step) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.regexp_like(match, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
    if kind == "card":
        return _luhn(match)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    if kind == "iban":
        return _mod_97(match)
    return F.lit(True)


_PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "iban": IBAN, "local_phone": LOCAL_PHONE}
_MUST_HOLD = {"email": "@", "phone": "+"}
_SPANS = "array<struct<kind:string,start:int,stop:int,score:double>>"


def _find(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind, in order."""
    pattern = F.lit(_PATTERNS[kind])
    none = F.array().cast(_SPANS)

    def place(found: Column) -> Column:
        def spans(pieces: Column) -> Column:
            lengths = F.zip_with(pieces, found, lambda p, m: F.length(p) + F.coalesce(F.length(m), F.lit(0)))
            return _let(_let(lengths, _running_totals), lambda before: F.transform(found, lambda m, i: _span(
                kind, m, F.get(before, i) + F.length(F.get(pieces, i)), F.get(pieces, i))))

        return F.filter(_let(F.split(text, _PATTERNS[kind], -1), spans), lambda s: s.isNotNull())

    search = _let(F.regexp_extract_all(text, pattern, F.lit(0)),
                  lambda found: F.when(F.size(found) == 0, none).otherwise(place(found).cast(_SPANS)))
    return F.when(F.contains(text, F.lit(_MUST_HOLD[kind])), search).otherwise(none) if kind in _MUST_HOLD else search


def _span(kind: str, match: Column, start: Column, piece_before: Column) -> Column:
    near = F.lower(F.substr(piece_before, F.greatest(F.length(piece_before) - CONTEXT_CHARS + 1, F.lit(1))))
    score = F.lit(SCORES[kind]) + F.when(F.regexp_like(near, F.lit(CONTEXT[kind])), CONTEXT_SCORE).otherwise(0.0)
    keep = _confirmed(kind, match)
    if kind in MORE_KINDS:
        keep = keep & (score >= LEAST_SCORE)
    return F.when(keep, F.struct(F.lit(kind).alias("kind"), start.cast("int").alias("start"),
                                 (start + F.length(match)).cast("int").alias("stop"), score.alias("score")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with one array column of spans (kind, start, stop, score) for each kind.

    Existing columns of these names are replaced.  A null text has no spans.
    Spans of one kind never overlap; those of different kinds may.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({kind: _find(text, kind) for kind in (*BASE_KINDS, *MORE_KINDS)})


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data, one row per input row.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the spans
    of these kinds) and spans (of all kinds).  A span reads kind:start:end;
    they stand by kind and start, joined by commas.
    """
    def joined(*kinds: str) -> Column:
        every = F.concat(*(F.col(k) for k in kinds))
        return F.array_join(F.transform(every, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    found = find_personal_data(docs.select("doc_id", "text"))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(joined(*BASE_KINDS), 256).alias("base_sha256"),
                        joined(*BASE_KINDS, *MORE_KINDS).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with its sorted ``spans`` replaced.

    Spark counts characters from the start of a string, so the text is cut into
    stretches of about the square root of the number of spans first.
    """
    def with_block(block: Column) -> Column:
        last = F.ceil(F.size(spans) / block).cast("int") - 1

        def own(k: Column) -> Column:
            return F.slice(spans, k * block + 1, block)

        # Where each stretch begins: behind all spans before it.
        starts = F.aggregate(F.sequence(F.lit(0), last), F.array(F.lit(0)), lambda a, k: F.concat(a, F.array(
            F.greatest(F.element_at(a, -1), F.array_max(F.transform(own(k), lambda s: s["stop"]))))))

        def stretch(k: Column, at: Column, to: Column) -> Column:
            return _let(F.substr(text, at + 1, to - at), lambda piece: F.aggregate(
                own(k), F.struct(at.alias("at"), F.array().cast("array<string>").alias("out")),
                lambda done, s: _mask_next(piece, at, done, s), lambda done: F.array_join(done["out"], "")))

        return _let(starts, lambda s: F.concat(F.array_join(F.transform(
            F.sequence(F.lit(0), last), lambda k: stretch(k, F.get(s, k), F.get(s, k + 1))), ""),
            F.substr(text, F.element_at(s, -1) + 1)))

    return _let(F.ceil(F.sqrt(F.size(spans))).cast("int"), with_block)


def _mask_next(piece: Column, first: Column, done: Column, s: Column) -> Column:
    """Add the text before span ``s`` and its mask, unless an earlier span covers its start."""
    plain = F.substr(piece, done["at"] - first + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
    mask = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
    out = F.when(s["start"] >= done["at"], F.concat(done["out"], F.array(plain, mask))).otherwise(done["out"])
    return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), out.alias("out"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all spans in ``text`` replaced by their kind, as in [EMAIL].

    Overlapping spans get the mask of the first.  Other columns stay, and a
    null text stays null.
    """
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    every = F.array_sort(F.concat(*(F.transform(F.col(k), lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))) for k in (*BASE_KINDS, *MORE_KINDS))))

    masked = _let(every, lambda spans: F.when(F.size(spans) == 0, F.col("text")).otherwise(_masked(F.col("text"), spans)))
    return found.select("row", masked.alias("masked")).select(
        *(F.col("masked").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
