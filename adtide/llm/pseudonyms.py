"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and addresses that pass validation are replaced by other values of
the same format.  The replacement is a keyed permutation (a Feistel network over
the value's digits), so one value gets one pseudonym in every document, two values
never share one, and only a holder of the key can tell which belongs to which.

======== ==================================== =================================
kind     found if                             what is permuted
======== ==================================== =================================
email    name, ``@`` and a domain             letters and digits of the name
ipv4     four numbers up to 255               the four numbers
date     a real ``yyyy-mm-dd`` of 1900-2099   the day within these years
ssn      an issued ``123-45-6789`` range      the three fields
card     13 to 19 digits with a valid check   all digits; the check is renewed
phone    country code or area code, number    digits after the country code
secret   32 to 64 hexadecimal digits          the digits
======== ==================================== =================================

Everything runs as DataFrame functions without a shuffle.  Defined results for odd
input: a null text stays null with no finds; a text without finds returns unchanged;
values that fail validation stay; an empty table gives an empty result; other
columns pass through, but for one named like the added count, which is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_IPV4 = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
_DATE = r"(?<![\w-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])"
_SSN = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
#: What ends a row of digit groups that would otherwise run on into it.
_OTHER = f"(?:{_EMAIL}|{_IPV4}|{_DATE}|{_SSN})"
#: Card numbers in their usual groups, up to the end of the digits or a year.
_GROUPED_CARD = (r"(?<!\d)(?:\d{13,19}|[2-6]\d{3}[ -]\d{6}[ -]\d{4,5}"
                 r"|(?:[2-6]\d{3}(?:[ -]\d{4}){3}[ -]){0,3}[2-6]\d{3}(?:[ -]\d{4}){3})"
                 r"(?!\d|[ -](?!20)\d{4}(?!\d))")
_UP_TO_15 = r"(?:[ .()-]{0,3}\d" * 15 + ")?" * 14 + ")"
#: Numbers after +1 have ten digits; others have up to 15 with the country code.
_PHONE = (r"(?<![\w+])(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
          r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}"
          rf"(?:[ .-]?(?!{_OTHER}|{_GROUPED_CARD})\d{{2,4}}){{1,4}}(?<=\+{_UP_TO_15})"
          r"|\(\d{3}\) ?\d{3}[ .-]\d{4})(?!\w)")
#: A whole row of digit groups, in which cards are looked for afterwards.
_DIGITS = (r"(?<![^\W_])(?<!\d[.-])(?=\d(?:[ -]?\d){12})\d++(?!\w|\.\d)"
           rf"(?:[ -](?!{_OTHER})\d++(?!\w|\.\d))*+")
_SECRET = r"(?<!\w)(?=[0-9a-f]{32})(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,64}(?!\w)"
#: Every kind in the order in which they are tried at one place.  The look ahead
#: spares most places in a text the trial of each numeric kind.
PATTERN = "|".join((_EMAIL, f"(?=[0-9+(])(?:{'|'.join((_IPV4, _DATE, _SSN, _PHONE, _DIGITS))})",
                    _SECRET))

#: Country calling codes: 1 and 7, those of two digits, and all others of three.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

_ROUNDS = 8
_HALF = 32  # most values that one half of the network can hold
_DAYS = (17, 4297)  # their product is the number of days from 1900 to 2099
#: Lengths of card numbers, the most common ones first.
_CARD_LENGTHS = (16, 15, 14, 13, 19, 18, 17)
#: Cards in groups of two or three digits are looked for in rows up to this many digits;
#: in long rows of small numbers, many check digits are right by chance.
_SHORT_ROW = 23


def _pad(key: str, tweak: str, step: Column, half: Column) -> Column:
    """32 keyed 16-bit numbers that depend on one half of the value."""
    seed = F.concat_ws("|", F.lit(key), F.lit(tweak), step.cast("string"),
                       F.array_join(half.cast("array<string>"), ","))
    digits = F.concat(F.sha2(F.concat(seed, F.lit("|0")), 256),
                      F.sha2(F.concat(seed, F.lit("|1")), 256))
    return F.transform(F.sequence(F.lit(0), F.lit(_HALF - 1)), lambda i: F.conv(
        F.substring(digits, i * 4 + 1, F.lit(4)), 16, 10).cast("int"))


def permute(values: Column, sizes: Column, key: str, tweak: str) -> Column:
    """Permute an array of numbers, each from 0 to below its entry in ``sizes``.

    The array is cut in halves; each round adds keyed numbers made from one half
    to the other, modulo the sizes, and swaps them.  Every round can be undone,
    so the whole is a permutation of all arrays with these sizes.
    """
    half = F.greatest(F.ceil(F.size(values) / 2).cast("int"), F.lit(1))
    tail = F.greatest(F.size(values) - half, F.lit(0))
    start = F.struct(F.slice(values, F.lit(1), half).alias("a"),
                     F.slice(values, half + 1, tail).alias("b"),
                     F.slice(sizes, F.lit(1), half).alias("a_sizes"),
                     F.slice(sizes, half + 1, tail).alias("b_sizes"))

    def mixed(state: Column, step: Column) -> Column:
        pad = F.slice(_pad(key, tweak, step, state["b"]), F.lit(1), F.size(state["a"]))
        added = F.zip_with(state["a"], pad, lambda x, y: x + y)
        return F.struct(state["b"].alias("a"),
                        F.zip_with(added, state["a_sizes"], lambda x, n: (x % n).cast("int"))
                        .alias("b"),
                        state["b_sizes"].alias("a_sizes"), state["a_sizes"].alias("b_sizes"))

    steps = F.sequence(F.lit(1), F.lit(_ROUNDS))
    return F.aggregate(steps, start, mixed, lambda s: F.concat(s["a"], s["b"]))


def _permuted_text(value: Column, letters: str, key: str, tweak: str) -> Column:
    """Permute the characters of ``value`` that match ``letters``, in place.

    Digits stay digits and letters keep their case; for hexadecimal text, digits
    and the letters a to f form one alphabet.
    """
    hexadecimal = tweak == "secret"
    chars = F.filter(F.split(F.regexp_replace(value, f"[^{letters}]", ""), ""),
                     lambda c: c != "")

    def number(c: Column) -> Column:
        if hexadecimal:
            return F.conv(c, 16, 10).cast("int")
        return (F.when(c.between("0", "9"), F.ascii(c) - 48)
                .when(c.between("a", "z"), F.ascii(c) - 97).otherwise(F.ascii(c) - 65))

    def size(c: Column) -> Column:
        return F.lit(16) if hexadecimal else F.when(c.between("0", "9"), 10).otherwise(26)

    def char(n: Column, c: Column) -> Column:
        if hexadecimal:
            return F.lower(F.conv(n.cast("string"), 10, 16))
        base = F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).otherwise(65)
        return F.char(n + base)

    moved = F.zip_with(permute(F.transform(chars, number), F.transform(chars, size), key, tweak),
                       chars, char)
    return _interleaved(F.split(value, f"[{letters}]", -1), moved)


def _interleaved(between: Column, values: Column) -> Column:
    return F.array_join(F.zip_with(between, values, lambda a, b: F.concat(
        a, F.coalesce(b, F.lit("")))), "")


def _luhn_sum(digits: Column, doubled_from: int) -> Column:
    """Sum of digits in which every second one from the right counts double."""
    last = F.size(digits) - 1
    terms = F.transform(digits, lambda d, i: F.when(
        (last - i) % 2 == doubled_from, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b)


def _digits(value: Column) -> Column:
    chars = F.split(F.regexp_replace(value, r"[^0-9]", ""), "")
    return F.filter(chars, lambda c: c != "").cast("array<int>")


def valid_card(value: Column) -> Column:
    """Whether the digits of ``value`` end in the right check digit."""
    return _luhn_sum(_digits(value), 1) % 10 == 0


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = F.slice(digits, F.lit(1), F.size(digits) - 1)
    moved = permute(body, F.transform(body, lambda d: F.lit(10)), key, "card")
    check = (10 - _luhn_sum(moved, 0) % 10) % 10
    return _interleaved(F.split(value, r"\d", -1),
                        F.concat(moved, F.array(check.cast("int"))).cast("array<string>"))


def _cards(row: Column, key: str) -> Column:
    """Replace the valid cards in a row of digit groups; returns ``text`` and ``cards``.

    A card begins and ends with a group.  Usual groups have four digits or more, but for
    the last; a row without such a card may hold one in smaller groups, or be one.
    """
    def found(chars: Column, first: str, least: int) -> Column:
        forms = [rf"^{first}(?:(?:(?<=\d{{{least}}})[ -])?\d){{{n - 1}}}(?!\d)" for n in _CARD_LENGTHS]

        def card_at(start: Column) -> Column:
            near = F.array_join(F.slice(chars, start, F.lit(2 * max(_CARD_LENGTHS))), "")
            return F.transform(F.array(near), lambda t: F.struct(start.alias("at"), F.get(F.filter(
                F.array(*[F.regexp_extract(t, form, 0) for form in forms]),
                lambda c: (c != "") & valid_card(c)), F.lit(0)).alias("card")))[0]

        starts = F.filter(F.transform(chars, lambda c, i: F.when(
            c.between("0", "9") & ((i == 0) | ~F.get(chars, i - 1).between("0", "9")), i + 1)),
            lambda i: i.isNotNull())
        return F.filter(F.transform(starts, card_at), lambda c: c["card"].isNotNull())

    def replaced(cards: Column) -> Column:
        return F.aggregate(
            cards, F.struct(F.lit(1).alias("end"), row.alias("text"), F.lit(0).alias("cards")),
            lambda s, c: F.when(c["at"] >= s["end"], F.struct(
                (c["at"] + F.length(c["card"])).alias("end"),
                F.overlay(s["text"], _card(c["card"], key), c["at"]).alias("text"),
                (s["cards"] + 1).alias("cards"))).otherwise(s),
            lambda s: F.struct(s["text"].alias("text"), s["cards"].alias("cards")))

    size = F.length(F.regexp_replace(row, "[^0-9]", ""))
    whole = F.array(F.struct(F.lit(1).alias("at"), row.alias("card")))
    usual = F.transform(F.array(F.split(row, "")), lambda c: found(c, "(?:[3-6]|2(?=[2-7]))", 4))[0]
    small = F.transform(F.array(F.split(row, "")), lambda c: found(c, r"\d", 2))[0]
    return F.transform(F.array(usual), lambda cards: replaced(
        F.when(F.size(cards) > 0, cards)
        .when(size.between(min(_CARD_LENGTHS), max(_CARD_LENGTHS)) & valid_card(row), whole)
        .when(size.between(min(_CARD_LENGTHS), _SHORT_ROW), small)
        .otherwise(cards)))[0]


def _ipv4(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permute(parts, F.transform(parts, lambda p: F.lit(256)), key, "ipv4")
                        .cast("array<string>"), ".")


def _date(value: Column, key: str) -> Column:
    day = F.date_diff(F.try_to_date(value, "yyyy-MM-dd"), F.lit("1900-01-01").cast("date"))
    moved = permute(F.array(F.floor(day / _DAYS[1]).cast("int"), day % _DAYS[1]),
                    F.array(*map(F.lit, _DAYS)), key, "date")
    new_day = F.element_at(moved, 1) * _DAYS[1] + F.element_at(moved, 2)
    return F.coalesce(F.date_add(F.lit("1900-01-01").cast("date"), new_day).cast("string"), value)


def _ssn(value: Column, key: str) -> Column:
    parts = F.split(value, "-").cast("array<int>")
    area = F.element_at(parts, 1)
    moved = permute(F.array(area - F.when(area > 666, 2).otherwise(1),
                            F.element_at(parts, 2) - 1, F.element_at(parts, 3) - 1),
                    F.array(F.lit(898), F.lit(99), F.lit(9999)), key, "ssn")
    new_area = F.element_at(moved, 1) + 1
    return F.concat_ws(
        "-", F.lpad((new_area + F.when(new_area > 665, 1).otherwise(0)).cast("string"), 3, "0"),
        F.lpad((F.element_at(moved, 2) + 1).cast("string"), 2, "0"),
        F.lpad((F.element_at(moved, 3) + 1).cast("string"), 4, "0"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value as ``text``; a value that fails validation stays.

    ``cards`` is the number of replaced cards in a row of digits, and null for other kinds.
    """
    name = F.regexp_extract(value, "^[^@]*", 0)
    code = F.regexp_extract(value, f"^({_COUNTRY}|)", 1)
    single = (F.when(value.contains("@"), F.concat(
                  _permuted_text(name, "0-9A-Za-z", key, "email"),
                  F.regexp_extract(value, "@.*$", 0)))
              .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _ipv4(value, key))
              .when(value.rlike(f"^{_DATE}$"), _date(value, key))
              .when(value.rlike(f"^{_SSN}$"), _ssn(value, key))
              .when(value.rlike(r"^[+(]"), F.concat(code, _permuted_text(
                  F.regexp_replace(value, f"^{_COUNTRY}", ""), "0-9", key, "phone")))
              .otherwise(_permuted_text(value, "0-9a-f", key, "secret")))
    in_row = value.rlike("^[0-9 -]+$") & ~value.rlike(f"^(?:{_DATE}|{_SSN})$")
    return F.when(in_row, _cards(value, key)).otherwise(
        F.struct(single.alias("text"), F.lit(None).cast("int").alias("cards")))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text",
                 count_col: str = "n_replaced") -> DataFrame:
    """Replace personal data in ``text_col`` and count the replaced values."""
    found = docs.drop(count_col).withColumn(
        # Every kind holds a digit or an at sign; most texts hold neither.
        "__found", F.when(F.col(text_col).rlike("[0-9@]"), F.regexp_extract_all(
            F.col(text_col), F.lit(PATTERN), F.lit(0))))
    named = found.withColumn("__new", F.when(F.size("__found") > 0, F.transform(
        "__found", lambda v: pseudonym(v, key))))
    text = F.when(F.size("__found") > 0, _interleaved(
        F.split(text_col, PATTERN, -1), F.col("__new.text"))).otherwise(F.col(text_col))
    changed = F.aggregate(
        F.zip_with("__found", "__new", lambda old, new: F.coalesce(
            new["cards"], (old != new["text"]).cast("int"))), F.lit(0), lambda a, b: a + b)
    return (named.withColumn(text_col, text)
            .withColumn(count_col, F.when(F.size("__found") > 0, changed).otherwise(0))
            .drop("__found", "__new"))
