"""Keyed pseudonyms for personal numbers, dates and addresses in text.

A value is replaced by another of the same format: a card number by a card
number with a right check digit, a date by an existing date written the same
way, a phone number, network address or mail name by one of the same shape.
The replacement is a keyed permutation (a Feistel network over the value's
digits and letters), so equal values stay equal across documents, different
values stay different, and without the key they can't be traced back.

Everything is a SQL expression; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Candidate values.  Each alternative starts at a character that can't be the
#: middle of a longer value; numbers are validated afterwards.  A host name has at most 127 parts.
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]++\.){1,127}[A-Za-z]{2,}"
PHONE = r"(?:\+\d{1,3} ?)?\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])|(?<![\d.])\d{2}\.\d{2}\.\d{4}(?!\d|\.\d)"
#: Digits in the groups of a written card number, all set apart by the same
#: character.  The first layout with a right check digit counts.
CARD_LAYOUTS = ((4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4))
CARD_SEPARATORS = " -"


def _grouped(layout: tuple[int, ...], separator: str) -> str:
    return separator.join(rf"\d{{{digits}}}" for digits in layout)


def _number_row(separator: str) -> str:
    """Numbers in a row, from the first place where a card number could start up to a value of another kind."""
    card = "|".join(_grouped(layout, separator) for layout in CARD_LAYOUTS)
    other = "|".join((MAIL, PHONE, ADDRESS, DATE))
    return rf"(?=(?:{card})(?!\d))\d{{4}}(?:{separator}(?!{other})\d{{1,12}}+(?!\d))*+"


NUMBER_ROW = rf"(?<!\d)(?:{'|'.join(map(_number_row, CARD_SEPARATORS))})"
CARD = r"(?<!\d)\d{13,19}(?!\d)"
VALUES = "|".join((MAIL, PHONE, ADDRESS, DATE, CARD, NUMBER_ROW))

ROUNDS = 8
#: The Gregorian calendar repeats after 400 years of 189 x 773 days.
FIRST_DAY, DAY_RADICES = "1700-01-01", (189, 773)
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy")


def permute(values: Column, radices: Column, key: str) -> Column:
    """Keyed permutation of an array of numbers, each below its own radix.

    The halves take turns: one is shifted, position by position, by a keyed
    hash of the other.  Undoing the shifts in reverse order undoes the rounds.
    """
    half = (F.size(values) / 2).cast("int")
    first = F.slice(radices, F.lit(1), half)
    second = F.slice(radices, half + 1, F.size(values) - half)

    def shifted(part: Column, other: Column, limits: Column, number: Column) -> Column:
        turn = F.concat_ws("|", F.lit(key), number.cast("string"), F.array_join(other.cast("array<string>"), ","))
        digest = F.sha2(turn, 512)
        shift = lambda i: F.conv(F.substring(digest, i % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        return F.transform(part, lambda x, i: (x + shift(i)) % F.get(limits, i))

    start = F.struct(F.slice(values, F.lit(1), half).alias("a"),
                     F.slice(values, half + 1, F.size(values) - half).alias("b"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda state, number: F.when(
        number % 2 == 1, F.struct(shifted(state.a, state.b, first, number).alias("a"), state.b.alias("b"))).otherwise(
        F.struct(state.a.alias("a"), shifted(state.b, state.a, second, number).alias("b"))))
    return F.concat(done.a, done.b)


def _permuted_symbols(text: Column, key: str) -> Column:
    """Letters and digits of a text permuted, each staying a letter (of its case) or digit.

    Other characters keep their places and don't matter, so a number gets the
    same digits however it is spaced.
    """
    symbols = F.split(text, "")
    first = lambda c: F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).otherwise(65)
    moving = F.filter(symbols, lambda c: c.rlike("[0-9A-Za-z]"))
    codes = F.transform(moving, lambda c: F.ascii(c) - first(c))
    radices = F.transform(moving, lambda c: F.when(c.rlike("[0-9]"), 10).otherwise(26))
    written = F.zip_with(moving, permute(codes, radices, key), lambda c, x: F.char(x + first(c)))
    start = F.struct(written.alias("new"), F.lit(0).alias("used"), F.lit("").alias("text"))
    return F.aggregate(symbols, start, lambda s, c: F.when(
        c.rlike("[0-9A-Za-z]"),
        F.struct(s.new.alias("new"), (s.used + 1).alias("used"), F.concat(s.text, F.get(s.new, s.used)).alias("text"))).otherwise(
        F.struct(s.new.alias("new"), s.used.alias("used"), F.concat(s.text, c).alias("text"))), lambda s: s.text)


def _check_digit(body: Column) -> Column:
    """The last digit that makes a card number valid."""
    digits = F.reverse(F.split(F.regexp_replace(body, "[^0-9]", ""), "").cast("array<int>"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10).cast("string")


def _cards_apart(value: Column) -> Column:
    """A candidate as an array of its parts: a row of numbers is cut around the valid card numbers in it.

    A letter, which no such row holds, first marks each number that starts a
    valid card number and tells its layout; the row is then cut at the marks.
    """
    marks = {chr(ord("a") + i): layout for i, layout in enumerate(CARD_LAYOUTS)}
    any_mark = f"[{''.join(marks)}]"

    def marked(numbers: Column, number: Column, i: Column) -> Column:
        found = []
        for mark, layout in marks.items():
            group = [F.get(numbers, i + n) for n in range(len(layout))]
            fits = F.concat_ws(" ", *group).rlike(f"^{_grouped(layout, ' ')}$")
            found.append(F.when(fits & F.call_function("luhn_check", F.concat(*group)), F.lit(mark)))
        return F.concat(F.coalesce(*found, F.lit("")), number)

    rows = F.transform(F.array(F.split(value, f"[{CARD_SEPARATORS}]")),
                       lambda numbers: F.transform(numbers, lambda number, i: marked(numbers, number, i)))
    row = F.call_function("array_join", F.get(rows, F.lit(0)), F.substring(value, 5, 1))
    cards = "|".join(mark + _grouped(layout, f"[{CARD_SEPARATORS}]{any_mark}?") for mark, layout in marks.items())
    parts = F.regexp_extract_all(row, F.lit(f"{cards}|[^{''.join(marks)}]+"), F.lit(0))
    return F.when(value.rlike(f"^(?:{NUMBER_ROW})$"), F.transform(parts, lambda part: F.regexp_replace(part, any_mark, ""))).otherwise(
        F.array(value))


def _card(value: Column, key: str) -> Column:
    body = _permuted_symbols(F.substring(value, F.lit(1), F.length(value) - 1), key)
    layouts = "|".join(_grouped(layout, separator) for layout in CARD_LAYOUTS for separator in CARD_SEPARATORS)
    valid = F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))
    return F.when(value.rlike(rf"^(?:\d{{13,19}}|{layouts})$") & valid, F.concat(body, _check_digit(body)))


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, "[.]").cast("array<int>")
    permuted = permute(parts, F.array_repeat(F.lit(256), F.lit(4)), key)
    return F.when(F.array_max(parts) < 256, F.array_join(permuted.cast("array<string>"), "."))


def _date(value: Column, key: str) -> Column:
    replaced = []
    for form in DATE_FORMATS:
        days = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        high, low = DAY_RADICES
        moved = permute(F.array((days / low).cast("int"), days % low), F.array(F.lit(high), F.lit(low)), key)
        day = F.date_add(F.lit(FIRST_DAY).cast("date"), F.get(moved, F.lit(0)) * low + F.get(moved, F.lit(1)))
        replaced.append(F.when(days.between(0, high * low - 1), F.date_format(day, form)))
    return F.coalesce(*replaced)


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one candidate value, or null if it isn't valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    country = F.regexp_extract(value, r"^(\+\d{1,3} ?)?", 1)
    return (F.when(value.contains("@"), F.concat(_permuted_symbols(F.substring_index(value, "@", 1), key), F.lit("@"),
                                                 F.substring_index(value, "@", -1)))
            .when(whole(PHONE), F.concat(country, _permuted_symbols(F.substring(value, F.length(country) + 1, F.length(value)), key)))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(DATE), _date(value, key))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and ``n_values``, the number of values replaced.

    Candidates that fail validation (a wrong check digit, a day that doesn't
    exist, a number over 255 in an address) stay as they are.  A null text stays
    null with no values; repeated rows and null ids are kept.
    """
    candidates = F.transform(F.regexp_extract_all("text", F.lit(VALUES), F.lit(0)), _cards_apart)
    found = docs.select("doc_id", "text", F.when(F.col("text").rlike(VALUES), F.struct(
        F.split("text", VALUES, -1).alias("gaps"), candidates.alias("old"))).alias("found"))
    found = found.withColumn("new", F.transform("found.old", lambda parts: F.transform(parts, lambda v: pseudonym(v, key))))
    filled = F.zip_with("found.old", "new", lambda old, new: F.array_join(F.zip_with(old, new, lambda o, n: F.coalesce(n, o)), ""))
    rebuilt = F.array_join(F.zip_with("found.gaps", filled, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")
    return found.select("doc_id", F.when(F.col("found").isNotNull(), rebuilt).otherwise(F.col("text")).alias("text"),
                        F.coalesce(F.size(F.filter(F.flatten("new"), lambda v: v.isNotNull())), F.lit(0)).alias("n_values"))
