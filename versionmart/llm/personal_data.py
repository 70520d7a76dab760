"""Personal data in texts: patterns propose, checksums confirm, context decides.

A regular expression for each kind proposes spans.  Checks that need no context
drop most false ones: Luhn for card numbers, mod-97 for bank accounts, ranges and
digit counts for the others.  Words near a span then raise or lower its score, so a
local phone number counts only beside a word such as "call", and a reader of the
result can set a bar of their own.

Everything is a Spark expression over the text column; a text without a match costs
one search for each kind.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans with a lower score are left out.
LEAST_SCORE = 0.5
#: What a word nearby that speaks for a kind adds, and one that speaks against it takes away.
FOR, AGAINST = 0.3, 0.2
#: Characters before and after a span in which such words count.
BEFORE, AFTER = 60, 30
#: Numbers beside these words are seldom personal.
_OTHER_NUMBERS = "order|invoice|isbn|issn|serial|version|tracking|bestellung|rechnung|commande|facture|pedido|factura"
_PHONE_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|anruf|mobil|téléphone|appelez|portable|"
    "teléfono|llame|móvil"
)
#: Running totals are taken over so many items at a time.
_BLOCK = 1_000


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(found: Column) -> Column:
    """Whether the digits of a text of at most 20 pass the Luhn check."""
    # Zeros in front change nothing and fix which digits are doubled: the first, the third ...
    digits = F.split(F.lpad(_digits(found), 20, "0"), "")
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)
    ))
    return F.reduce(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def passes_mod97(found: Column) -> Column:
    """Whether an account number passes the mod-97 check: with its first four
    characters at the end and letters as 10 to 35, it leaves 1 when divided by 97."""
    text = F.regexp_replace(found, " ", "")
    letters = F.split(F.concat(F.substr(text, F.lit(5)), F.left(text, F.lit(4))), "")
    rest = F.reduce(letters, F.lit(0), lambda rest, c: F.when(
        c <= "9", rest * 10 + F.ascii(c) - 48
    ).otherwise(rest * 100 + F.ascii(c) - 55) % 97)
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  ``pattern`` finds the leftmost, longest spans; it
    must not go back over what it has read, so that long texts take linear time.
    Texts without the character ``sign`` are not searched."""

    name: str
    sign: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str


_MAIL = "A-Za-z0-9._%+-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: In the order that decides between spans with the same start.
KINDS = (
    # A search goes on right after a match, which may be inside a run of these characters.
    Kind("email", "@", rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), 0.9, "mail|e-mail|contact|write|schreib|courriel|correo"),
    Kind("ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda found: found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.7, "ip|address|host|server|login|client"),
    # Runs of 12 to 19 digits with single separators, neither preceded nor followed by more of the run.
    Kind("card", "[0-9]", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
         passes_luhn, 0.7, "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"),
    Kind("phone", "[+]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda found: F.length(_digits(found)).between(9, 15), 0.7, _PHONE_WORDS),
    Kind("iban", "[0-9]", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
         r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         passes_mod97, 0.9, "iban|account|bank|konto|compte|cuenta"),
    Kind("local_phone", "[0-9]", r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])"
         r"[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9A-Za-z])",
         lambda found: F.length(_digits(found)).between(7, 13), 0.3, _PHONE_WORDS),
)
#: Kinds that every valid match belongs to, whatever its context.
CERTAIN = ("email", "ip", "card", "phone")


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _running_totals(sizes: Column) -> Column:
    """The sum of an array up to each of its items."""
    none = F.array().cast("array<bigint>")

    def within(start: Column, block: Column) -> Column:
        state = F.struct(start.alias("at"), none.alias("ends"))
        return F.reduce(block, state, lambda s, n: F.struct(
            (s["at"] + n).alias("at"), F.concat(s["ends"], F.array(s["at"] + n)).alias("ends")
        ))

    # Appending copies the array, so long ones are built from blocks.
    starts = F.sequence(F.lit(1), F.size(sizes), F.lit(_BLOCK))
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<array<bigint>>").alias("blocks"))
    return F.flatten(F.reduce(starts, state, lambda s, k: _with(
        within(s["at"], F.slice(sizes, k, F.lit(_BLOCK))),
        lambda b: F.struct(b["at"].alias("at"), F.concat(s["blocks"], F.array(b["ends"])).alias("blocks")),
    ))["blocks"])


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """All valid spans of one kind with their scores."""
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"),
        F.split(text, kind.pattern, -1).alias("between"),
    )

    def placed(p: Column) -> Column:
        sizes = F.transform(p["found"], lambda m, i: (F.length(m) + F.length(p["between"][i])).cast("long"))
        items = F.arrays_zip(p["found"].alias("text"), _running_totals(sizes).alias("end"))
        valid = F.filter(F.transform(items, lambda m, i: F.struct(
            m["text"].alias("text"), m["end"].alias("end"), i.alias("i")
        )), lambda m: kind.valid(m["text"]))
        return F.transform(valid, lambda m: F.struct(
            (m["end"] - F.length(m["text"])).alias("start"), F.lit(order).alias("order"), m["end"].alias("end"),
            F.lit(kind.name).alias("kind"), _with(near(p, m["i"]), score).alias("score"),
        ))

    def score(near: Column) -> Column:
        def says(words: str) -> Column:
            return near.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

        found = kind.score + says(kind.words) * FOR - says(_OTHER_NUMBERS) * AGAINST
        return F.round(F.least(F.lit(1.0), found), 2)

    def near(p: Column, i: Column) -> Column:
        before = F.concat_ws("", F.get(p["between"], i - 1), F.get(p["found"], i - 1), p["between"][i])
        return F.concat_ws(" ", F.right(before, F.lit(BEFORE)), F.left(p["between"][i + 1], F.lit(AFTER)))

    spans = "array<struct<start:bigint,order:int,end:bigint,kind:string,score:double>>"
    found = text.rlike(kind.sign) & text.rlike(kind.pattern)
    return F.when(found, _with(parts, placed).cast(spans)).otherwise(F.array().cast(spans))


def find_personal_data(docs: DataFrame, column: str = "personal_data", least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with a new ``column``: an array of start, end (code points, end
    exclusive), kind and score (0 to 1), by start and then in the order of KINDS.

    Spans of one kind don't overlap.  Those of a kind in CERTAIN are always there;
    others need a score of ``least`` and must not overlap one of these.  Only the
    text is read.  NULL and empty texts have no spans; repeated rows and other
    columns pass through, and an empty table stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = {k.name: _spans(text, k, i) for i, k in enumerate(KINDS)}
    certain = F.concat(*(found[k] for k in CERTAIN))
    likely = F.filter(F.concat(*(v for k, v in found.items() if k not in CERTAIN)), lambda s: s["score"] >= least)
    both = F.struct(certain.alias("certain"), likely.alias("likely"))
    spans = _with(both, lambda b: F.array_sort(F.concat(b["certain"], F.filter(
        b["likely"], lambda s: ~F.exists(b["certain"], lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
    ))))
    return docs.withColumn(column, F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["score"])))
