"""Format-preserving pseudonyms for personal numbers and dates.

Payment cards and IBANs (with valid check digits), phone numbers, US social
security numbers, IPv4 addresses, calendar dates and e-mail addresses are
replaced by others of the same form.
A keyed Feistel network permutes the values of each kind and length among
themselves: equal values get equal pseudonyms in every document, different
values never collide, and only the key's owner can link them back. Numbers
that merely look like a card are left alone. Of an e-mail address, the name
before the @ becomes a keyed number.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.matches import once, places

ROUNDS = 10
SPAN = "struct<start:int,end:int,kind:string,pseudonym:string>"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# The days from 1900 to 2099 are 17 * 4297, the sizes of a date's two halves.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)
# Country codes have one to three digits, and none begins with another one.
# National numbers may have a leading 0 in its place.
COUNTRY = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})|\(?0)"
# Social security numbers: areas 001 to 899 without 666, then groups from 01 and serial numbers from 0001.
AREAS, GROUPS, SERIALS = 898, 99, 9999
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")


def keyed_number(key: str, *parts: Column) -> Column:
    """A number below 2**60 that depends on the key and on every part."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[part.cast("string") for part in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(high: Column, low: Column, high_size: Column, low_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of all pairs ``high < high_size``, ``low < low_size``.

    Each round adds to one half a keyed function of the other, which can be
    undone whatever the function is; rounds alternate between the halves.
    """
    domain = F.concat_ws("x", F.lit(kind), high_size.cast("string"), low_size.cast("string"))

    def turn(pair: Column, step: Column) -> Column:
        new_high = (pair["high"] + keyed_number(key, domain, step, pair["low"])) % high_size
        new_low = (pair["low"] + keyed_number(key, domain, step, pair["high"])) % low_size
        return F.struct(F.when(step % 2 == 0, new_high).otherwise(pair["high"]).alias("high"),
                        F.when(step % 2 == 0, pair["low"]).otherwise(new_low).alias("low"))

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another digit string of the same length (2 to 36 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    high_size, low_size = [F.rpad(F.lit("1"), count + 1, "0").cast("long") for count in (half, rest)]
    pair = permuted(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), high_size, low_size, key, kind)
    return once(pair, lambda pair: F.concat(F.lpad(pair["high"].cast("string"), half, "0"),
                                            F.lpad(pair["low"].cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """The check sum of card numbers; a multiple of ten for valid ones."""
    def add(total: Column, place: Column) -> Column:
        digit = F.reverse(digits).substr(place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def spelled_like(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    def put(done: Column, char: Column) -> Column:
        is_digit = char.rlike(r"\d")
        return F.struct(F.concat(done["text"], F.when(is_digit, digits.substr(done["next"], F.lit(1))).otherwise(char)).alias("text"),
                        (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put, lambda done: done["text"])


def card(value: Column, key: str) -> Column:
    def with_check_digit(body: Column) -> Column:
        check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
        return F.concat(body, check.cast("string"))

    def replaced(digits: Column) -> Column:
        body = permuted_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
        return F.when(luhn_sum(digits) % 10 == 0,
                      once(once(body, with_check_digit), lambda new: spelled_like(value, new)))

    return once(digits_of(value), replaced)


def phone(value: Column, key: str) -> Column:
    """The country code or leading 0 stays; all other digits change.

    So a number has the same new digits with and without its country code.
    """
    code, number = F.regexp_extract(value, COUNTRY, 0), F.regexp_replace(value, COUNTRY, "")
    new_digits = once(digits_of(number), lambda digits: permuted_digits(digits, key, "phone"))
    return F.concat(code, once(new_digits, lambda digits: spelled_like(number, digits)))


def social_security(value: Column, key: str) -> Column:
    def replaced(parts: Column) -> Column:
        area = parts[0] - 1 - (parts[0] > 666).cast("int")
        return permuted(area * GROUPS + parts[1] - 1, parts[2] - 1, F.lit(AREAS * GROUPS), F.lit(SERIALS), key, "social security")

    def written(pair: Column) -> Column:
        area = F.floor(pair["high"] / GROUPS) + 1
        parts = ((area + (area >= 666).cast("int"), 3), (pair["high"] % GROUPS + 1, 2), (pair["low"] + 1, 4))
        return F.concat_ws("-", *[F.lpad(part.cast("string"), width, "0") for part, width in parts])

    return once(once(F.split(value, "-").cast("array<int>"), replaced), written)


def iban_remainder(account: Column) -> Column:
    """An IBAN's remainder by 97, which is 1 for valid ones; letters count from A = 10."""
    def add(rest: Column, char: Column) -> Column:
        digit = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(digit > 9, 100).otherwise(10) + digit) % 97

    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def iban(value: Column, key: str) -> Column:
    """Country and letters stay; the account's digits change, and the check digits with them.

    A last group that makes the number invalid is taken for the next word.
    """
    def replaced(written: Column) -> Column:
        def with_check_digits(digits: Column) -> Column:
            unchecked = spelled_like(written, F.concat(F.lit("00"), digits))
            check = 98 - iban_remainder(F.replace(unchecked, F.lit(" "), F.lit("")))
            return spelled_like(written, F.concat(F.lpad(check.cast("string"), 2, "0"), digits))

        account = F.replace(written, F.lit(" "), F.lit(""))
        digits = digits_of(F.substring(account, 5, 40))
        return F.when((iban_remainder(account) == 1) & (F.length(digits) > 1),
                      once(permuted_digits(digits, key, "iban"), with_check_digits))

    last = F.regexp_extract(value, " [A-Z0-9]+$", 0)
    before = F.substring(value, 1, F.length(value) - F.length(last))
    return F.coalesce(replaced(value), F.when(last != "", F.concat(once(before, replaced), last)))


def address(value: Column, key: str) -> Column:
    size = F.lit(1 << 16)

    def replaced(octets: Column) -> Column:
        return permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], size, size, key, "address")

    def written(pair: Column) -> Column:
        return F.concat_ws(".", *[part.cast("string") for half in ("high", "low")
                                  for part in (F.floor(pair[half] / 256), pair[half] % 256)])

    return once(once(F.split(value, "\\.").cast("array<int>"), replaced), written)


def date(value: Column, key: str) -> Column:
    """Another day between 1900 and 2099, written in the same order.

    A day has one pseudonym however it is written; days outside that range
    and impossible dates are left alone.
    """
    high, low = DAY_HALVES
    first = F.lit(FIRST_DAY).cast("date")

    def replaced(form: str) -> Callable[[Column], Column]:
        def another(day: Column) -> Column:
            pair = permuted(F.floor(day / low), day % low, F.lit(high), F.lit(low), key, "date")
            new = once(pair, lambda pair: F.date_add(first, (pair["high"] * low + pair["low"]).cast("int")))
            return F.when(day.between(0, high * low - 1), F.date_format(new, form))

        return another

    return F.coalesce(*[once(F.datediff(F.try_to_date(value, form), first), replaced(form)) for form in DATE_FORMATS])


def mailbox(value: Column, key: str) -> Column:
    """Punctuation before the name stays, as it may belong to the sentence."""
    before = F.regexp_extract(value, "^[._%+-]*", 0)
    own = F.lower(F.substring(value, F.length(before) + 1, F.length(value)))
    name = F.lpad(keyed_number(key, F.lit("mail"), own).cast("string"), 18, "0")
    return F.when(~own.startswith("@"), F.concat(before, F.lit("user"), name, F.lit("@"), F.substring_index(value, "@", -1)))


# Cards as they are usually written, as a group behind which the search goes on
# at the next number: the one before a card may look like its first digits.
USUAL_CARD = r"(?<![\d+.-])(?=(\d{4}([ -])\d{4}\2\d{4}\2\d{4}(?!\d)|\d{4}([ -])\d{6}\3\d{4,5}(?!\d)|\d{13,19}(?!\d)))\d"

# What each kind looks like, and its pseudonym: null where a value isn't valid.
KINDS: dict[str, tuple[str, Callable[[Column, str], Column]]] = {
    # A name is tried from its beginning only, and never again from within: long unbroken text is read once.
    "mail": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,126}+", mailbox),
    "phone": (r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)"
              r"|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
              r"|(?<![\w.+-])(?<!\d )\(?0\d{2,4}\)?[ /-]\d{3,4}[ -]?\d{3,5}(?![\w-]| \d)", phone),
    "social security": (r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])", social_security),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}"
             r"(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", iban),
    "card": (r"(?<![\d+.-])\d(?:[ -]?\d){12,18}(?![\d-])", card),
    "address": (rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?![\d]|\.\d)", address),
    "date": (r"(?<![\d/.-])(?:\d{4}([-/])\d{2}\1\d{2}|\d{2}([./])\d{2}\2\d{4})(?![\d/-])", date),
}


def personal_spans(text: Column, key: str) -> Column:
    """Start, end, kind and pseudonym of every personal value, by start."""
    found = []
    for kind, (pattern, pseudonym) in KINDS.items():
        spans = _valid_spans(places(text, pattern), kind, pseudonym, key)
        if kind == "card":
            spans = once(_valid_spans(places(text, USUAL_CARD, 1), kind, pseudonym, key), _with_others(spans))
            pattern = f"{pattern}|{USUAL_CARD}"
        found.append(F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.array_sort(F.concat(*found))


def _with_others(others: Column) -> Callable[[Column], Column]:
    """Adds those of ``others`` that overlap none of the given spans."""
    def apart(spans: Column) -> Callable[[Column], Column]:
        return lambda other: ~F.exists(spans, lambda span: (span["start"] < other["end"]) & (other["start"] < span["end"]))

    return lambda spans: F.concat(spans, F.filter(others, apart(spans)))


def _valid_spans(found: Column, kind: str, pseudonym: Callable[[Column, str], Column], key: str) -> Column:
    return F.filter(F.transform(found, _span_of(kind, pseudonym, key)), lambda span: span["pseudonym"].isNotNull())


def _span_of(kind: str, pseudonym: Callable[[Column, str], Column], key: str) -> Callable[[Column], Column]:
    return lambda place: F.struct(place["start"].alias("start"), (place["start"] + F.length(place["part"])).alias("end"),
                                  F.lit(kind).alias("kind"), pseudonym(place["part"], key).alias("pseudonym"))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, the new ``text`` and ``n_replaced`` of every row.

    Takes doc_id and text and ignores other columns. Where two kinds overlap,
    the one that starts first counts. Null text stays null; empty and
    repeated rows come out as they went in.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key")

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["end"] + 1, span["start"] - done["end"])
        taken = span["start"] >= done["end"]
        return F.struct(F.when(taken, span["end"]).otherwise(done["end"]).alias("end"),
                        F.when(taken, F.concat(done["text"], gap, span["pseudonym"])).otherwise(done["text"]).alias("text"),
                        (done["count"] + taken.cast("long")).alias("count"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"), F.lit(0).cast("long").alias("count"))
    changed = F.aggregate("spans", start, replace, lambda done: F.struct(
        F.concat(done["text"], F.substring(F.col("text"), done["end"] + 1, F.length("text"))).alias("text"),
        done["count"].alias("count")))
    spans = F.coalesce(personal_spans(F.col("text"), key), F.array().cast(f"array<{SPAN}>"))
    new = docs.select("doc_id", "text", spans.alias("spans")).withColumn("new", F.when(F.size("spans") > 0, changed))
    return new.select("doc_id", F.coalesce("new.text", "text").alias("text"), F.coalesce("new.count", F.lit(0).cast("long")).alias("n_replaced"))
