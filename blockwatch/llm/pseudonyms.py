"""Pseudonyms for personal data that keep its format.

Validated numbers and dates are permuted by a keyed Feistel network within the numbers of their format, so a
value has one pseudonym in all documents, two values never share one, and the key's holder can
reverse it. E-mail addresses and access tokens, which have no such range, get keyed digests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.llm.text import or_empty

EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9.-]{1,190}\.[A-Za-z]{2,24}"
MONTH = "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
DATE = "|".join([
    r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])",
    r"(?<![\d/.-])(?:\d{4}/\d{1,2}/\d{1,2}|\d{1,2}/\d{1,2}/(?:\d{4}|\d{2})|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}-\d{1,2}-\d{4})(?![\d/-]|\.\d)",
    rf"\b(?:{MONTH} \d{{1,2}}, \d{{4}}|\d{{1,2}} {MONTH} \d{{4}})(?!\d)",
])
NAMED_DATES = ("MMMM d, yyyy", "MMM d, yyyy", "d MMMM yyyy", "d MMM yyyy")
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
PERSON = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = "|".join([
    r"(?<![\w(])(?:\+?\d{1,3}[ -])?\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\w.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    r"(?<![\w+])\+[1-9](?:[ ./()-]{0,2}\d){6,14}(?!\d)",
    r"(?<![\w.-])(?:0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|0[1-9](?:[ .]\d{2}){4})(?![\d-])",
])
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
# A date, phone or person's number after a card is not part of it.
CARD = rf"(?<![\d-])\d(?:(?:[ -](?!{DATE}|{PERSON}|{PHONE}))?\d){{12,18}}(?!\d)"
SECRET = r"(?<![0-9A-Za-z])[0-9a-f]{40}(?![0-9A-Za-z])"
# Kinds are only tried at characters that can begin them, which most of a text are not.
UNADDRESSED = "|".join([
    rf"(?=[0-9+(])(?:{DATE}|{ADDRESS}|{PERSON}|{PHONE}|{CARD}|{SECRET})",
    rf"(?=[A-Z])(?:{DATE}|{ACCOUNT})",
    rf"(?=[a-f]){SECRET}",
])
ANY = f"{EMAIL}|{UNADDRESSED}"
ROUNDS = 8
# The Gregorian calendar repeats after 400 years of 146,097 days.
FIRST_DAY, CALENDAR = "1800-01-01", (189, 773)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def keyed(secret: str, *parts: Column) -> Column:
    """Hex SHA-256 of the key and the parts."""
    return F.sha2(F.concat_ws("\x1f", F.lit(secret), *[p.cast("string") for p in parts], F.lit(secret)), 256)


def feistel(high: Column, low: Column, high_range: Column, low_range: Column, kind: str, secret: str) -> Column:
    """``high, low`` permuted within their ranges: each is shifted in turn by a keyed digest of the other."""

    def shifted(value: Column, by: Column, turn: Column, size: Column) -> Column:
        digest = F.substring(keyed(secret, F.lit(kind), turn, high_range, low_range, by), 1, 15)
        return F.pmod(value + F.pmod(F.conv(digest, 16, 10).cast("long"), size), size)

    def turn(state: Column, i: Column) -> Column:
        even = F.struct(shifted(state.high, state.low, i, high_range).alias("high"), state.low.alias("low"))
        odd = F.struct(state.high.alias("high"), shifted(state.low, state.high, i, low_range).alias("low"))
        return F.when(i % 2 == 0, even).otherwise(odd)

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, kind: str, secret: str) -> Column:
    """A string of 2 to 34 digits as another of the same length."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left

    def size(n: Column) -> Column:
        return F.concat(F.lit("1"), F.repeat(F.lit("0"), n)).cast("long")

    mixed = feistel(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, right), size(left), size(right), kind, secret)
    return once(mixed, lambda m: F.concat(F.lpad(m.high.cast("string"), left, F.lit("0")), F.lpad(m.low.cast("string"), right, F.lit("0"))))


def luhn_sum(digits: Column, doubled_from_end: int) -> Column:
    """Luhn's sum, doubling every second digit from the given place (0 or 1) from the end."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(F.coalesce(d.try_cast("int"), F.lit(0)).alias("d"), i.alias("i")))

    def worth(p: Column) -> Column:
        twice = p.d * 2
        return F.when(p.i % 2 == doubled_from_end, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(p.d)

    return F.aggregate(places, F.lit(0), lambda n, p: n + worth(p))


def in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.when(value.rlike("[0-9]"), digits).alias("left"))

    def put(state: Column, c: Column) -> Column:
        is_digit = c.rlike("[0-9]")
        return F.struct(
            F.concat(state.text, F.when(is_digit, F.substring(state.left, 1, 1)).otherwise(c)).alias("text"),
            F.when(is_digit, F.substring(state.left, F.lit(2), F.length(state.left))).otherwise(state.left).alias("left"),
        )

    return F.aggregate(F.split(value, ""), start, put).text


def account_rest(account: Column) -> Column:
    """The remainder by 97 of an account number read as ISO 7064 does; 1 if its check digits are right."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), rest * 10 + c.try_cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add)


def checked_part(value: Column) -> Column:
    """The part of a matched card or account number that passes its check; without one, and for other kinds, all of it.

    What follows a number, such as a card's expiry date, can look like more of it. So shorter beginnings
    that end at a separator are tried after the whole, and then a card in groups of four at the end.
    """
    pieces = F.regexp_extract_all(value, F.lit("[ -]?[^ -]+"), F.lit(0))
    starts = F.transform(F.sequence(F.size(pieces), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(pieces, 1, n), ""))
    last = F.regexp_extract(value, r"[ -]([2-6]\d{3}(?:[ -]\d{4}){3})$", 1)

    def passes(part: Column) -> Column:
        card = part.rlike(f"^(?:{CARD})$") & (luhn_sum(F.regexp_replace(part, "[^0-9]", ""), 1) % 10 == 0)
        return card | (part.rlike(f"^(?:{ACCOUNT})$") & (account_rest(F.regexp_replace(part, " ", "")) == 1))

    numbered = value.rlike(f"^(?:{ACCOUNT}|{CARD})$") & ~value.rlike(f"^(?:{PHONE})$")
    return F.when(numbered, F.coalesce(F.get(F.filter(F.concat(starts, F.array(last)), passes), F.lit(0)), value)).otherwise(value)


def moved_date(value: Column, secret: str) -> Column:
    """A date as another in the same notation; null if it does not exist or is outside the years 1800 to 2199.

    Where day and month may stand in either order, a date that can be read both ways becomes one that can, and
    a date that cannot stays so; years of two digits stay in their century. For that the
    permutation is repeated until it comes to such a date, which keeps it reversible.
    """
    n = F.regexp_extract_all(value, F.lit(r"\d+"), F.lit(0))
    year_first, is_named = value.rlike(r"^\d{4}"), value.rlike("[A-Za-z]")
    year = F.when(year_first, F.get(n, F.lit(0))).otherwise(F.get(n, F.lit(2)))
    one, two = [F.when(year_first, F.get(n, F.lit(i + 1))).otherwise(F.get(n, F.lit(i))) for i in (0, 1)]
    short = F.length(year) == 2
    full_year = F.when(short, F.concat(F.lit("20"), year)).otherwise(year)

    def day_of(month: Column, day: Column) -> Column:
        parts = [full_year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")]
        return F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd")

    notation = F.coalesce(*[F.when(F.try_to_date(value, f).isNotNull(), F.lit(f)) for f in NAMED_DATES])
    month_first = day_of(one, two)
    read = F.when(is_named, F.coalesce(*[F.try_to_date(value, f) for f in NAMED_DATES])).otherwise(
        F.coalesce(month_first, F.when(~year_first, day_of(two, one)))
    )
    first = F.lit(FIRST_DAY).cast("date")

    def step(state: Column, _: Column) -> Column:
        moved = feistel(F.floor(state.day / CALENDAR[1]), state.day % CALENDAR[1], F.lit(CALENDAR[0]), F.lit(CALENDAR[1]), "date", secret)
        return F.when(state.done, state).otherwise(F.transform(F.array(moved), lambda m: landed(m.high * CALENDAR[1] + m.low))[0])

    def landed(day: Column) -> Column:
        date = F.date_add(first, day.cast("int"))
        alike = (F.dayofmonth(date) <= 12) == (F.dayofmonth(read) <= 12)
        fits = year_first | is_named | (alike & (~short | F.year(date).between(2000, 2099)))
        return F.struct(day.cast("long").alias("day"), fits.alias("done"))

    start = F.struct(F.datediff(read, first).cast("long").alias("day"), F.lit(False).alias("done"))
    end = F.aggregate(F.sequence(F.lit(1), F.when(year_first | is_named, 1).otherwise(400)), start, step)

    def written(date: Column) -> Column:
        narrow = value.rlike(r"(?<!\d)\d(?!\d)")
        month, day = [F.when(narrow, part.cast("string")).otherwise(F.lpad(part.cast("string"), 2, "0")) for part in (F.month(date), F.dayofmonth(date))]
        years = F.when(short, F.substring(F.year(date).cast("string"), 3, 2)).otherwise(F.year(date).cast("string"))
        mark = F.regexp_extract(value, "[-/.]", 0)
        return (
            F.when(is_named, F.call_function("date_format", date, notation))
            .when(year_first, F.concat(years, mark, month, mark, day))
            .when(month_first.isNotNull(), F.concat(month, mark, day, mark, years))
            .otherwise(F.concat(day, mark, month, mark, years))
        )

    new = F.transform(F.array(end), lambda e: written(F.date_add(first, e.day.cast("int"))))[0]
    return F.when(F.datediff(read, first).between(0, CALENDAR[0] * CALENDAR[1] - 1), new)


def pseudonym(value: Column, secret: str) -> Column:
    """``kind`` and ``pseudonym`` of one matched value; null if its check fails, so that it stays as it is."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), "card", secret)
    card = once(body, lambda b: F.concat(b, F.pmod(-luhn_sum(b, 0), F.lit(10)).cast("string")))
    date = moved_date(value, secret)
    plain = F.regexp_replace(value, " ", "")
    holder = F.substring(plain, F.lit(5), F.length(plain))
    holder = in_format(holder, permuted_digits(F.regexp_replace(holder, "[^0-9]", ""), "account", secret))
    unchecked = F.concat(F.substring(plain, 1, 2), F.lit("00"), holder)
    account = F.transform(F.array(unchecked), lambda a: F.concat(
        F.lpad((98 - account_rest(a)).cast("string"), 2, "0"), F.regexp_replace(F.substring(a, F.lit(5), F.length(a)), "[^0-9]", "")
    ))[0]
    part = F.transform(F.split(value, r"\."), lambda p: p.try_cast("int"))
    half = F.lit(1 << 16)
    host = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], half, half, "address", secret)
    address = once(host, lambda h: F.concat_ws(".", *[o.cast("string") for half in (h.high, h.low) for o in (F.floor(half / 256), half % 256)]))

    def found(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("pseudonym"))

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(whole(EMAIL), found("email", F.concat(F.substring(keyed(secret, F.lit("email"), F.lower(value)), 1, 16), F.lit("@mail.invalid"))))
        .when(whole(SECRET), found("secret", F.substring(keyed(secret, F.lit("secret"), value), 1, 40)))
        .when(whole(DATE), F.when(date.isNotNull(), found("date", date)))
        .when(whole(ADDRESS), F.when(F.forall(part, lambda p: p <= 255), found("address", address)))
        .when(whole(PERSON), found("person", in_format(value, permuted_digits(digits, "person", secret))))
        .when(whole(PHONE), found("phone", in_format(value, permuted_digits(digits, "phone", secret))))
        .when(whole(ACCOUNT) & (account_rest(plain) == 1), found("account", in_format(value, account)))
        .when(whole(CARD) & (luhn_sum(digits, 1) % 10 == 0), found("card", in_format(value, card)))
    )


def with_pseudonyms(docs: DataFrame, secret: str, text_col: str = "text", found_col: str = "found") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and what was replaced in ``found_col``.

    ``found_col`` is an array of ``kind`` (card, account, person, phone, address, date, email, secret) and
    ``pseudonym`` in the order of the text; it replaces a column of that name. Card numbers must pass Luhn's check and
    bank accounts (IBAN) theirs, and their pseudonyms do; dates must exist, in the years 1800 to 2199; network addresses must be valid. What
    fails its check stays. Null texts stay null, with nothing found.
    """
    searched = or_empty(F.col(text_col))
    with_address, without = [F.regexp_extract_all(searched, F.lit(pattern), F.lit(0)) for pattern in (ANY, UNADDRESSED)]
    values = F.when(F.contains(searched, F.lit("@")), with_address).otherwise(without)
    kept = [c for c in docs.columns if c != found_col]
    matched = docs.select(*[F.col(f"`{c}`") for c in kept], values.alias(found_col))
    replaced = F.transform(found_col, lambda v: F.struct(v.alias("value"), checked_part(v).alias("part")))
    replaced = F.transform(replaced, lambda v: F.struct(v.value, v.part, pseudonym(v.part, secret).alias("new")))
    matched = matched.withColumn(found_col, F.when(F.size(found_col) > 0, replaced))
    between = F.split(F.col(text_col), ANY, -1)

    def rewritten(v: Column) -> Column:
        at = F.call_function("instr", v.value, v.part)
        after = F.substring(v.value, at + F.length(v.part), F.length(v.value))
        return F.coalesce(F.concat(F.substring(v.value, F.lit(1), at - 1), v.new.pseudonym, after), v.value)

    new = F.transform(found_col, rewritten)
    rebuilt = F.array_join(F.zip_with(between, new, lambda t, n: F.concat(t, F.coalesce(n, F.lit("")))), "")
    text = F.when(F.col(found_col).isNull(), F.col(text_col)).otherwise(rebuilt)
    only = F.filter(F.transform(found_col, lambda v: v.new), lambda n: n.isNotNull())
    none = F.array().cast("array<struct<kind:string,pseudonym:string>>")
    return matched.select(
        *[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in kept], F.coalesce(only, none).alias(found_col)
    )
