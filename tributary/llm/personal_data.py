"""Personal data in texts: e-mail and network addresses, card, phone and account numbers, and secrets.

A regular expression proposes spans, a checksum or a range check confirms
them, and words nearby raise their score. Kinds that are certain enough by
themselves always stay; the others need such a word. DataFrame functions only,
row by row, so nothing is shuffled.

Patterns take whole runs at once (possessively) and begin only where a run
begins, so that their time stays in proportion to the text however long a run
of letters or digits is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.tables import read_table


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _octets(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}")


def _luhn(shortest: int, longest: int) -> Callable[[Column], Column]:
    return lambda match: (F.length(_digits(match)).between(shortest, longest)
                          & F.call_function("luhn_check", _digits(match)))


def _mod97(match: Column) -> Column:
    """The check of account numbers: first four characters to the end, letters as 10 to 35, remainder 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    letters = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    remainder = F.aggregate(letters, F.lit(0), lambda r, c: (r * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97)
    return F.length(plain).between(15, 34) & (remainder == 1)


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found.

    Only texts that hold a match of the short pattern ``hint`` are searched.
    ``score`` is what a confirmed match has by itself, and what a word of
    ``context`` beside it adds is ``NEARBY``.
    """

    name: str
    hint: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


#: Score that a word nearby adds, the score from which a span counts, and how many characters before and after are looked at.
NEARBY, ENOUGH = 0.3, 0.5
BEFORE, AFTER = 40, 20

#: Kinds that need no word nearby.
CERTAIN = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda match: F.lit(True), 0.7, "e-?mail|contact|write|correo|courriel"),
    Kind("ip", "[0-9][.]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octets, 0.5, "ip|host|server|address|client"),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _luhn(16, 19), 0.6, "card|credit|visa|payment|karte|tarjeta|carte"),
    Kind("phone", "[+]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: F.length(_digits(match)).between(8, 15), 0.6,
         "phone|tel|call|mobile|fax|telefon"),
)

#: Kinds that also occur as something else. Only account numbers have a checksum strong enough to stand alone.
LIKELY = (
    Kind("iban", "[0-9]", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", _mod97, 0.6, "iban|account|bank|konto"),
    Kind("short_card", "[0-9]", r"(?<![0-9+])[0-9](?:[\x20-]?[0-9])++", _luhn(13, 15), 0.3, "card|credit|amex|payment|karte|tarjeta|carte"),
    Kind("local_phone", "[0-9]", r"(?<![0-9+(-])(?<!\+[0-9]{1,3}\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         lambda match: F.lit(True), 0.3, "phone|tel|call|mobile|fax|telefon"),
    Kind("secret", "[0-9]", r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+", lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"), 0.2,
         "token|secret|password|passwd|api.?key|credential"),
)

_BLOCK = 512


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _running_sums(steps: Column) -> Column:
    """The sums of an array up to each of its elements, in blocks, so that long arrays take no quadratic time."""
    def onward(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))

    def blocks(steps: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _BLOCK).cast("int")),
                           lambda n: F.slice(steps, n * _BLOCK + 1, F.lit(_BLOCK)))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, v: a + v))
        return _with(onward(totals, F.lit(0)), lambda before: F.flatten(
            F.transform(blocks, lambda b, n: F.slice(onward(b, F.get(before, n)), 2, _BLOCK))))

    return _with(steps, lambda s: _with(blocks(s), joined))


def _starts(found: Column, around: Column) -> Column:
    """Where matches start: after all texts and matches before them."""
    steps = F.transform(found, lambda m, n: F.length(F.get(around, n)) + F.coalesce(F.length(F.get(found, n - 1)), F.lit(0)))
    return F.when(F.size(found) > 0, _running_sums(steps))


def _spans(kind: Kind, found: Column, around: Column, starts: Column) -> Column:
    """The confirmed matches of one kind as an array of structs, in order of their places."""
    def span(match: Column, n: Column) -> Column:
        beside = F.lower(F.concat(F.right(F.get(around, n), F.lit(BEFORE)), F.lit(" "), F.left(F.get(around, n + 1), F.lit(AFTER))))
        score = F.lit(kind.score) + F.when(beside.rlike(rf"\b(?:{kind.context})"), NEARBY).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), F.get(starts, n).alias("start"),
                        (F.get(starts, n) + F.length(match)).alias("end"),
                        F.when(kind.confirmed(match), F.round(score, 2)).otherwise(0.0).alias("score"))

    return F.when(F.size(found) > 0, F.filter(F.transform(found, span), lambda s: s.score >= ENOUGH)).otherwise(F.array())


def find_personal_data(docs: DataFrame, kinds: Sequence[Kind] = CERTAIN + LIKELY) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``.

    ``spans`` holds structs of kind, start, end (characters from 0, end
    exclusive) and score, by kind in the order of ``kinds``, then by start.
    Matches of a kind are the leftmost ones that don't overlap; spans of
    different kinds may. A null text has no spans, and a row given twice is
    returned twice. Other columns are ignored.
    """
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    numbered = list(enumerate(kinds))
    hints = {h: F.col("text").rlike(h) for h in {k.hint for k in kinds}}
    out = out.select("*", *[F.when(hints[k.hint], F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).otherwise(F.array()).alias(f"found{n}")
                            for n, k in numbered])
    out = out.select("doc_id", *[f"found{n}" for n, _ in numbered],
                     *[F.when(F.size(f"found{n}") > 0, F.split("text", k.pattern, -1)).alias(f"around{n}") for n, k in numbered])
    starts = {f"starts{n}": _starts(F.col(f"found{n}"), F.col(f"around{n}")) for n, _ in numbered}
    return out.withColumns(starts).select(
        "doc_id", F.concat(*[_spans(k, F.col(f"found{n}"), F.col(f"around{n}"), F.col(f"starts{n}")) for n, k in numbered]).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def scan_document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: how much of each certain kind, a digest of where it stands, and all spans as text.

    A null text counts as empty.
    """
    names = [k.name for k in CERTAIN]
    certain = F.filter("spans", lambda s: s.kind.isin(names))
    return find_personal_data(read_table(spark, source_dir, "documents")).select(
        "doc_id", *map(_count, names),
        F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
