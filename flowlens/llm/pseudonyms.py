"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

A value that passes its checks (the check digits of a card number or IBAN, the ranges of an IP
address, a date of the calendar) is replaced by another valid value of the same format. The replacement
is a keyed Feistel permutation of the values of that format: equal values get equal pseudonyms
in every document, different values stay different, and the key's holder can undo it. How a
value is written doesn't matter: ``555-0100`` and ``555 0100`` keep their separators and share
their new digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Mailbox names have 64 characters at most, which also bounds the search in long runs of letters.
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
DATE = "|".join((
    r"(?<![\d.-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d|-\d)",
    *(rf"(?<![\dA-Za-z])(?<!\d[./-]){_DAY}{mark}{_DAY}{mark}(?:19|20)\d\d(?![\dA-Za-z]|[./-]\d)" for mark in (r"\.", "/", "-")),
))
IP_ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
CARD = r"(?<![\dA-Za-z])\d(?:[ -]?\d){12,18}(?![\dA-Za-z])"
SOCIAL = r"(?<![\dA-Za-z-])\d{3}-\d\d-\d{4}(?![\dA-Za-z-])"
LOCAL_PHONE = r"(?<![\dA-Za-z])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\dA-Za-z])"
#: Values known by their form alone. No other number starts with one or runs into one.
OWN_FORM = "|".join((DATE, IP_ADDRESS, SOCIAL, LOCAL_PHONE))
#: Neighbouring digit groups, which can hold cards beside other numbers.
DIGIT_RUN = rf"(?<![\dA-Za-z])\d(?:[ -]?(?!{OWN_FORM})\d){{12,}}+[A-Za-z]*+"
IBAN = r"(?<![\dA-Za-z])(?=([A-Z]{2}\d\d(?: ?[\dA-Z]){11,30}[\dA-Za-z]*))"
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
#: Every value holds one of these, which are quicker to look for.
HINT = r"@|\d[ .()-]{0,2}\d[ .()-]{0,2}\d"

#: Days of a century split in two factors, so a two-part permutation covers it exactly:
#: 1900-1999 has 36,524 days and 2000-2099 has 36,525.
CENTURIES = {"19": ("1900-01-01", 92, 397), "20": ("2000-01-01", 75, 487)}


def _draw(key: str, kind: str, turn: Column, value: Column, size: Column | int) -> Column:
    """A number below ``size`` drawn from the key, the round and the other half."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.lit(size) if isinstance(size, int) else size)


def _feistel(left: Column, right: Column, left_size: Column | int, right_size: Column | int, key: str, kind: str) -> Column:
    """Permute the pairs (left, right): each half is shifted in turn by a draw from the other."""
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))

    def turn(pair: Column, i: Column) -> Column:
        a = F.pmod(pair["a"] + _draw(key, kind, i, pair["b"], left_size), F.lit(left_size) if isinstance(left_size, int) else left_size)
        half = F.struct(a.cast("long").alias("a"), pair["b"].alias("b"))
        # A one-element array binds the new left half, so it is worked out once.
        return F.transform(F.array(half), lambda h: F.struct(
            h["a"].alias("a"),
            F.pmod(h["b"] + _draw(key, kind, -i, h["a"], right_size), F.lit(right_size) if isinstance(right_size, int) else right_size).cast("long").alias("b"),
        ))[0]

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn)


def _power_of_ten(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("long")


def permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits; distinct inputs give distinct outputs. Up to 36 digits."""
    low = F.length(digits) - F.floor(F.length(digits) / 2).cast("int")
    high = F.length(digits) - low
    pair = _feistel(
        F.coalesce(F.nullif(F.substring(digits, F.lit(1), high), F.lit("")), F.lit("0")), F.substring(digits, high + 1, low),
        _power_of_ten(high), _power_of_ten(low), key, "digits",
    )
    return F.transform(F.array(pair), lambda p: F.concat(
        F.when(high > 0, F.lpad(p["a"].cast("string"), high, "0")).otherwise(""), F.lpad(p["b"].cast("string"), low, "0")
    ))[0]


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum where, counted from the right at 1, positions of parity ``doubled`` count twice."""
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + F.transform(
        F.array(F.substring(F.reverse(digits), i, F.lit(1)).cast("int")),
        lambda d: F.when(i % 2 != doubled, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)),
    )[0])


def is_card(digits: Column) -> Column:
    """True if the last digit is the Luhn check digit of the others."""
    return _luhn_sum(digits, 0) % 10 == 0


def _put_back(written: Column, digits: Column) -> Column:
    """``written`` with its digits replaced in turn by ``digits``."""
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(written)), lambda i: F.when(
        F.substring(written, i, F.lit(1)).rlike("[0-9]"),
        F.substring(digits, F.length(F.regexp_replace(F.substring(written, F.lit(1), i), "[^0-9]", "")), F.lit(1)),
    ).otherwise(F.substring(written, i, F.lit(1)))), "")


def _cards(text: Column) -> Column:
    """The valid card numbers in ``text`` as they are written, longest first.

    Any groups of digits can be a card if they are all that stands there. Part of a longer row of numbers is
    one only if no group but the last has fewer than four digits, as chance makes every tenth number valid.
    """
    def within(run: Column) -> Column:
        parts = F.concat(*(
            F.regexp_extract_all(run, F.lit(rf"(?=((?<![\dA-Za-z])\d(?:[ -]?\d){{{n - 1}}}(?![\dA-Za-z])))"), 1) for n in range(19, 12, -1)
        ))
        return F.transform(F.array(F.regexp_extract_all(run, F.lit(f"({CARD})"), 1)), lambda whole: F.filter(
            parts, lambda x: (~x.rlike(r"(?:^|[ -])\d{1,3}[ -]") | F.array_contains(whole, x)) & is_card(F.regexp_replace(x, "[^0-9]", ""))
        ))[0]

    runs = F.filter(F.regexp_extract_all(text, F.lit(f"{EMAIL}|{OWN_FORM}|({DIGIT_RUN})"), 1), lambda x: x != "")
    found = F.array_distinct(F.flatten(F.transform(runs, within)))
    return F.array_sort(found, lambda a, b: F.length(b) - F.length(a))


def _rest_97(code: Column) -> Column:
    """Remainder by 97 of an IBAN's characters, where letters count from A = 10."""
    return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), lambda rest, i: F.transform(
        F.array(F.substring(code, i, F.lit(1))),
        lambda c: F.when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )[0])


def is_iban(code: Column) -> Column:
    """True if the check digits of an IBAN without spaces fit the rest."""
    return _rest_97(F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))) == 1


def _ibans(text: Column) -> Column:
    """The valid IBANs in ``text`` as they are written."""
    lengths = F.create_map(*(F.lit(x) for pair in IBAN_LENGTHS.items() for x in pair))

    def whole(start: Column) -> Column:
        size = F.element_at(lengths, F.substring(start, 1, 2))
        form = F.concat(F.lit("^(?:[0-9A-Z] ?){"), (size - 1).cast("string"), F.lit("}[0-9A-Z](?![0-9A-Za-z])"))
        return F.call_function("regexp_extract", start, form, F.lit(0))

    return F.filter(F.transform(F.regexp_extract_all(text, F.lit(IBAN), 1), whole), lambda x: (x != "") & is_iban(F.replace(x, F.lit(" "), F.lit(""))))


def _new_iban(written: Column, key: str) -> Column:
    """Country and letters stay, the account's digits are permuted, and the check digits are set anew."""
    code = F.replace(written, F.lit(" "), F.lit(""))
    account = F.substring(code, 5, 40)
    digits = permute_digits(F.regexp_replace(account, "[^0-9]", ""), key)
    return F.transform(F.array(digits), lambda d: _put_back(written, F.concat(
        F.lpad((98 - _rest_97(F.concat(_put_back(account, d), F.substring(code, 1, 2), F.lit("00")))).cast("string"), 2, "0"), d
    )))[0]


def _any_value(checked: Column) -> Column:
    """A pattern of all values in a text whose valid numbers are ``checked``."""
    def pattern(known: str) -> str:
        # Phone numbers, and numbers that only look like cards, end where a surer value starts.
        digit = rf"(?!{known})\d"
        phone = rf"(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ .-]?|\d{{2,4}}[ .-]){digit}\d{{2,3}}[ .-]{digit}\d{{2,3}}"
        return rf"{EMAIL}|{known}|(?<![\dA-Za-z])(?:\d{{4}}(?:[ -]{digit}\d{{3}}){{3}}(?![\dA-Za-z])|{phone}(?![\dA-Za-z]))"

    numbers = F.concat(F.lit(r"(?<![\dA-Za-z])(?:"), F.array_join(checked, "|"), F.lit(r")(?![\dA-Za-z])"))
    return F.when(F.size(checked) > 0, F.replace(F.lit(pattern(f"{OWN_FORM}|<numbers>")), F.lit("<numbers>"), numbers)).otherwise(pattern(OWN_FORM))


def _new_card(digits: Column, key: str) -> Column:
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    return F.transform(F.array(body), lambda b: F.concat(b, ((10 - _luhn_sum(b, 1) % 10) % 10).cast("string")))[0]


def _new_day(date: Column, key: str) -> Column:
    """Another day of the same century for a date written yyyy-mm-dd; null if there is no such day."""
    result = F.lit(None).cast("string")
    for century, (first, a, b) in CENTURIES.items():
        day = F.datediff(F.try_to_date(date), F.lit(first).cast("date"))
        pair = _feistel(F.floor(day / b), day % b, a, b, key, f"days{century}")
        moved = F.transform(F.array(pair), lambda p: F.date_add(F.lit(first).cast("date"), (p["a"] * b + p["b"]).cast("int")))[0]
        result = F.when(date.startswith(century), moved.cast("string")).otherwise(result)
    return result


def _new_date(date: Column, key: str) -> Column:
    """The new day in the form of the old one.

    Dates that end in the year have the day first after dots and the month first otherwise, unless
    only the other order gives a date. Those get a day after the 12th again, so that they still can't
    be read in the usual order and no two dates share a pseudonym.
    """
    mark = F.regexp_extract(date, "[./-]", 0)
    parts = F.split(date, "[./-]")
    usual = F.when(mark == ".", parts[1].cast("int") <= 12).otherwise(parts[0].cast("int") <= 12)
    read = F.struct(mark.alias("mark"), usual.alias("usual"), ((mark == ".") == usual).alias("day_first"), parts.alias("parts"))

    def moved(x: Column) -> Column:
        day, month = (F.lpad(F.when(x["day_first"] == first, x["parts"][0]).otherwise(x["parts"][1]), 2, "0") for first in (True, False))
        start = F.concat_ws("-", x["parts"][2], month, day)
        # Two of five days are before the 13th, so 40 steps are always enough.
        return F.aggregate(F.sequence(F.lit(1), F.when(x["usual"], 1).otherwise(40)), start, lambda d, i: F.when(
            (i == 1) | (F.substring(d, 9, 2) <= "12"), _new_day(d, key)).otherwise(d))

    def written(x: Column, new: Column) -> Column:
        short = F.exists(x["parts"], lambda p: F.length(p) == 1)
        day, month = (F.when(short, F.substring(new, at, 2).cast("int").cast("string")).otherwise(F.substring(new, at, 2)) for at in (9, 6))
        return F.concat(F.when(x["day_first"], day).otherwise(month), x["mark"], F.when(x["day_first"], month).otherwise(day), x["mark"], F.substring(new, 1, 4))

    year_last = F.transform(F.array(read), lambda x: F.transform(F.array(moved(x)), lambda new: written(x, new))[0])[0]
    return F.coalesce(F.when(date.rlike("^[0-9]{4}"), _new_day(date, key)).otherwise(year_last), date)


def _new_address(ip: Column, key: str) -> Column:
    parts = F.transform(F.split(ip, r"\."), lambda x: x.cast("int"))
    pair = _feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536, key, "address")
    moved = F.transform(F.array(pair), lambda p: F.concat_ws(".", *(
        F.floor(x).cast("string") for x in (p["a"] / 256, p["a"] % 256, p["b"] / 256, p["b"] % 256)
    )))[0]
    return F.when(F.forall(parts, lambda x: x < 256), moved).otherwise(ip)


def _shifted(text: Column, other: Column, turn: Column, key: str) -> Column:
    """Move every letter and digit of ``text`` within its kind, by amounts drawn from ``other``."""
    draw = F.sha2(F.concat_ws("|", F.lit(key), F.lit("mailbox"), turn.cast("string"), other), 512)

    def move(i: Column) -> Column:
        char = F.substring(text, i, F.lit(1))
        by = F.conv(F.substring(draw, (i - 1) * 4 % 124 + 1, F.lit(4)), 16, 10).cast("int") + i
        turned = lambda first, size: F.char(F.lit(ord(first)) + (F.ascii(char) - ord(first) + by) % size)
        return F.when(char.rlike("[0-9]"), turned("0", 10)).when(char.rlike("[a-z]"), turned("a", 26)).when(
            char.rlike("[A-Z]"), turned("A", 26)).otherwise(char)

    return F.when(F.length(text) == 0, text).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), move), ""))


def _new_mail(mail: Column, key: str) -> Column:
    """The mailbox's letters and digits are permuted; the domain stays."""
    box = F.substring_index(mail, "@", 1)
    half = F.floor(F.length(box) / 2).cast("int")
    start = F.struct(F.substring(box, F.lit(1), half).alias("a"), F.substring(box, half + 1, F.length(box)).alias("b"))

    def turn(pair: Column, i: Column) -> Column:
        return F.transform(F.array(_shifted(pair["a"], pair["b"], i, key)), lambda a: F.struct(
            a.alias("a"), _shifted(pair["b"], a, -i, key).alias("b")))[0]

    moved = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn)
    return F.transform(F.array(moved), lambda p: F.concat(p["a"], p["b"], F.lit("@"), F.substring_index(mail, "@", -1)))[0]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value; a value that fails its checks stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(value.contains("@"), _new_mail(value, key))
        .when(value.rlike("^[A-Z]"), F.when(is_iban(F.replace(value, F.lit(" "), F.lit(""))), _new_iban(value, key)).otherwise(value))
        .when(value.rlike(rf"^(?:{DATE})$"), _new_date(value, key))
        .when(value.rlike(rf"^(?:{IP_ADDRESS})$"), _new_address(value, key))
        .when(value.rlike(rf"^(?:{CARD})$"), F.when(is_card(digits), _put_back(value, _new_card(digits, key))).otherwise(value))
        .otherwise(_put_back(value, permute_digits(digits, key)))
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal values in column ``text`` and add ``n_replaced``, the number of values changed.

    Null text stays null and counts 0, as does text without such values. An existing column
    ``n_replaced`` is replaced. ``key`` decides the pseudonyms: keep it secret, and use the same one
    for all tables whose values should stay linked.
    """
    rows = docs.drop("n_replaced").withColumn("_checked", F.when(F.col(text).rlike(HINT), F.concat(_ibans(F.col(text)), _cards(F.col(text)))))
    rows = rows.withColumn("_values", F.when(F.col("_checked").isNotNull(), _any_value(F.col("_checked"))))
    rows = rows.withColumn("_found", F.regexp_extract_all(text, "_values", F.lit(0)))
    rows = rows.withColumn("_new", F.when(F.size("_found") > 0, F.transform("_found", lambda v: pseudonym(v, key))))
    gaps = F.split(text, F.col("_values"), -1)
    # Text between the values and their pseudonyms, in turn.
    woven = F.array_join(F.flatten(F.zip_with(gaps, "_new", lambda gap, new: F.array(gap, F.coalesce(new, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return rows.select(
        *[F.when(F.col("_new").isNull(), F.col(text)).otherwise(woven).alias(text) if c == text else F.col(c)
          for c in docs.columns if c != "n_replaced"],
        F.when(F.col("_new").isNull(), 0).otherwise(changed).alias("n_replaced"),
    )
