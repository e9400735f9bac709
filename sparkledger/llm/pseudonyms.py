"""Replace personal values in texts with format-preserving pseudonyms.

Each value is first validated (card numbers by their check digit, IBANs by
their remainder, addresses by their range, dates by the calendar), then
permuted with a keyed Feistel network *within its own format*: a card number
becomes another valid card number, a date another date.  The permutation
depends on the key and the value alone, so equal values get equal pseudonyms
in every document and stay linked, and different values never collide.

Everything is one column expression over Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.tables import unused_name

ROUNDS = 8

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
# Assigned secrets and access key ids; the long tail is what gets replaced.
SECRET = r"(?i:token|secret|passw(?:or)?d|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_+/-]{16,}|(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
DAY_FIRST_DATE = r"(?<![\d./])\d{2}([./])\d{2}\1\d{4}(?![\d])"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)(?:\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{13,19})(?!\d)"
NATIONAL_PHONE = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)"
# Country codes whose numbers have one length, by that length; a zero in brackets doesn't count.
PHONE_LENGTHS = {10: "1|7|44|52|90|91", 9: "31|33|34|41|48|61|351", 8: "45|47|65"}
FIXED_PHONE = "|".join(rf"\+(?:{codes})(?:[ .-]?\(0\))?(?:[ .-]?\(?\d\)?){{{n}}}(?!\d)" for n, codes in PHONE_LENGTHS.items())
# A space ends any other number before an address, date or further phone number and, once nine digits are
# there, before a year or card number or after a block of five digits or more.
_OTHER_VALUE = r"\d{1,3}(?:\.\d{1,3}){3}(?!\d)|\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4}|\d{3}-\d{2}-\d{4}|" + NATIONAL_PHONE
_WHOLE_BEFORE = "(?<=" + r"\d[ .()-]{0,2}" * 9 + r")(?:(?:19|20)\d{2}(?!\d)|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|(?<=\d{5} )\d)"
_GAP = rf"(?:[.-]| (?!{_OTHER_VALUE}|{_WHOLE_BEFORE}))?"
PHONE = rf"{FIXED_PHONE}|\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:{_GAP}\d{{2,4}}){{2,4}}(?!\d)|(?<!\d){NATIONAL_PHONE}"
VALUE = "|".join((EMAIL, SECRET, IBAN, ISO_DATE, DAY_FIRST_DATE, IPV4, SOCIAL, CARD, PHONE))

# Dates from 1900-01-01 to 2099-12-31 are 73,049 days, which is 17 times 4,297.
FIRST_DAY, DATE_SIDES = "1900-01-01", (17, 4297)


def _number(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2**32 for these values."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def permute_number(value: Column, sides: tuple[int, int], key: str) -> Column:
    """Permute whole numbers from 0 to ``sides[0] * sides[1] - 1`` among themselves."""
    a, b = sides

    def one_round(halves: Column, i: Column) -> Column:
        left = F.pmod(halves["left"] + _number(key, i, F.lit("left"), halves["right"]), F.lit(a).cast("long"))
        return F.transform(
            F.array(left),
            lambda x: F.struct(
                x.alias("left"),
                F.pmod(halves["right"] + _number(key, i, F.lit("right"), x), F.lit(b).cast("long")).alias("right"),
            ),
        )[0]

    start = F.struct(
        F.floor(value / b).cast("long").alias("left"), F.pmod(value.cast("long"), F.lit(b).cast("long")).alias("right")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda h: h["left"] * F.lit(b).cast("long") + h["right"]
    )


def permute_text(value: Column, key: str, letters: int = 26) -> Column:
    """Permute strings of the same shape among themselves.

    Digits stay digits, ASCII letters stay letters of the same case (within
    the first ``letters`` of the alphabet), anything else stays as it is.
    """

    def shifted(part: Column, other: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), F.length(part).cast("string"), other), 256)

        def one(c: Column, at: Column) -> Column:
            by = F.conv(F.substr(stream, F.pmod(at, F.lit(31)) * 2 + 1, F.lit(3)), 16, 10).cast("int")

            def turned(first: str, size: int) -> Column:
                return F.char(F.pmod(F.ascii(c) - ord(first) + by, F.lit(size)) + ord(first))

            return (
                F.when(c.between("0", "9"), turned("0", 10))
                .when(c.between("a", chr(ord("a") + letters - 1)), turned("a", letters))
                .when(c.between("A", chr(ord("A") + letters - 1)), turned("A", letters))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(part, ""), one), "")

    def one_round(halves: Column, i: Column) -> Column:
        return F.transform(
            F.array(shifted(halves["left"], halves["right"], i)),
            lambda x: F.struct(x.alias("left"), shifted(halves["right"], x, -i).alias("right")),
        )[0]

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(
        F.substr(value, F.lit(1), half).alias("left"), F.substr(value, half + 1, F.length(value)).alias("right")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda h: F.concat(h["left"], h["right"])
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _laid_out(like: Column, signs: Column, separator: str = "[^0-9]") -> Column:
    """``signs`` written with the separators of ``like``."""
    upto = lambda i: F.length(F.regexp_replace(F.substr(like, F.lit(1), i + 1), separator, ""))
    one = lambda c, i: F.when(c.rlike(separator), c).otherwise(F.substr(signs, upto(i), F.lit(1)))
    return F.array_join(F.transform(F.split(like, ""), one), "")


def _luhn_sum(digits: Column) -> Column:
    """The check sum of a card number: 0 modulo 10 if it is valid."""

    def weight(c: Column, i: Column) -> Column:
        d = c.cast("int") * (F.pmod(F.length(digits) - 1 - i, F.lit(2)) + 1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.split(digits, ""), weight), F.lit(0), lambda a, x: a + x)


def _iban_remainder(iban: Column) -> Column:
    """An IBAN without spaces, read as a number, modulo 97: 1 if it is valid."""
    moved = F.concat(F.substr(iban, F.lit(5), F.length(iban)), F.substr(iban, F.lit(1), F.lit(4)))
    return F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda a, c: F.pmod(
            F.when(c.between("0", "9"), a * 10 + F.ascii(c) - ord("0")).otherwise(a * 100 + F.ascii(c) - ord("A") + 10),
            F.lit(97),
        ),
    )


def _card(value: Column, key: str) -> Column:
    """First digit kept, the others permuted, the check digit worked out anew."""
    digits = _digits(value)
    body = F.concat(
        F.substr(digits, F.lit(1), F.lit(1)), permute_text(F.substr(digits, F.lit(2), F.length(digits) - 2), key)
    )
    whole = F.transform(
        F.array(body), lambda b: F.concat(b, F.pmod(-_luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string"))
    )[0]
    return F.when(F.pmod(_luhn_sum(digits), F.lit(10)) == 0, _laid_out(value, whole)).otherwise(value)


def _iban(value: Column, key: str) -> Column:
    """Country and letters kept, digits permuted, the two check digits worked out anew."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5), F.length(plain))
    zero_check = F.concat(country, F.lit("00"), permute_text(account, key))
    whole = F.transform(
        F.array(zero_check),
        lambda z: F.concat(
            F.substr(z, F.lit(1), F.lit(2)),
            F.lpad((F.lit(98) - _iban_remainder(z)).cast("string"), 2, "0"),
            F.substr(z, F.lit(5), F.length(z)),
        ),
    )[0]
    return F.when(_iban_remainder(plain) == 1, _laid_out(value, whole, " ")).otherwise(value)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    as_number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o)
    new = F.transform(
        F.array(permute_number(as_number, (65536, 65536), key)),
        lambda n: F.concat_ws(
            ".", *(F.pmod(F.shiftright(n, s), F.lit(256).cast("long")).cast("string") for s in (24, 16, 8, 0))
        ),
    )[0]
    return F.when(F.forall(octets, lambda o: o <= 255), new).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Real dates from 1900 to 2099, in the order and with the separators they were written in."""
    separator = F.substr(value, F.lit(3), F.lit(1))
    iso_form = value.rlike(r"^\d{4}-")
    day = F.when(iso_form, F.try_to_date(value, "yyyy-MM-dd")).otherwise(
        F.try_to_date(F.translate(value, "/", "."), "dd.MM.yyyy")
    )
    new = F.date_add(
        F.lit(FIRST_DAY).cast("date"),
        permute_number(F.datediff(day, F.lit(FIRST_DAY).cast("date")), DATE_SIDES, key).cast("int"),
    )
    written = F.transform(
        F.array(new),
        lambda d: F.when(iso_form, F.date_format(d, "yyyy-MM-dd")).otherwise(
            F.concat(F.date_format(d, "dd"), separator, F.date_format(d, "MM"), separator, F.date_format(d, "yyyy"))
        ),
    )[0]
    return F.when(F.year(day).between(1900, 2099), written).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays; the other digits are permuted."""
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _laid_out(rest, permute_text(_digits(rest), key)))


def _tail(value: Column, pattern: str, new) -> Column:
    """Replace the part of ``value`` that ends it and matches ``pattern``."""
    tail = F.regexp_extract(value, pattern + "$", 0)
    return F.concat(F.substr(value, F.lit(1), F.length(value) - F.length(tail)), new(tail))


def _secret(value: Column, key: str) -> Column:
    """A hexadecimal secret stays one; in any other, letters become any letters of their case."""
    return F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), permute_text(value, key, letters=6)).otherwise(permute_text(value, key))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that :data:`VALUE` found, or the value itself if it isn't valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    local = F.substring_index(value, "@", 1)
    return (
        F.when(value.contains("@"), F.concat(permute_text(F.lower(local), key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(whole(ISO_DATE) | whole(DAY_FIRST_DATE), _date(value, key))
        .when(whole(IPV4), _address(value, key))
        .when(
            whole(SOCIAL),
            F.when(value.rlike("^(?:000|666|9)|-00-|-0000$"), value).otherwise(
                _laid_out(value, permute_text(_digits(value), key))
            ),
        )
        .when(whole(CARD.replace(r"\2", r"\1")), _card(value, key))
        .when(whole(IBAN), _iban(value, key))
        .when(whole(PHONE), _phone(value, key))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), permute_text(F.substr(value, F.lit(5), F.length(value)), key)))
        .otherwise(_tail(value, "[A-Za-z0-9_+/-]{16,}", lambda secret: _secret(secret, key)))
    )


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text", count_as: str | None = None) -> DataFrame:
    """``docs`` with the personal values in column ``text`` replaced by pseudonyms.

    Email addresses, phone, card, social security and bank account numbers,
    IPv4 addresses, dates and assigned secrets are replaced; numbers that
    fail their validation stay.  A null text stays null and an empty one
    empty; every other column and row passes through, repeated rows included.
    ``count_as`` names a column to add with the number of replaced values.
    """
    found_as, new_as = (unused_name(docs, n) for n in ("found", "new"))
    t = F.col(f"`{text}`")
    found = F.when(t.rlike("[0-9@]") | t.rlike(SECRET), F.regexp_extract_all(t, F.lit(VALUE), F.lit(0)))
    marked = docs.withColumn(found_as, F.coalesce(found, F.array().cast("array<string>")))
    marked = marked.withColumn(new_as, F.transform(F.col(found_as), lambda v: pseudonym(v, key)))
    pieces = F.zip_with(F.split(t, VALUE, -1), F.col(new_as), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    replaced = F.when(F.size(found_as) > 0, F.array_join(pieces, "")).otherwise(t)
    changed = F.size(F.filter(F.zip_with(found_as, new_as, lambda a, b: a != b), lambda x: x))
    columns = [(replaced.alias(c) if c == text else F.col(f"`{c}`")) for c in docs.columns]
    return marked.select(*columns, *([changed.alias(count_as)] if count_as else []))
