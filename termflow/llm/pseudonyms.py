"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Card, phone, social-security and IP numbers, calendar dates and the local part
of mail addresses are found by pattern and checked (check digit, ranges, real
days).  Each valid value is replaced by another valid value of the same
format: a keyed Feistel network permutes the values of the format, so equal
values get equal pseudonyms in every document, different values different
ones, and nothing has to be looked up or joined.

Defined results for odd input: a null text stays null; a text without valid
values stays as it is; a number that fails its check is left alone; rows with
null or repeated ids are treated like others; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.sources.tables import read_table

ROUNDS = 8
FIRST_DAY = "1800-01-01"
# A full cycle of the calendar, 27 * 5411 days; dates outside it are left alone.
CYCLE = (27, 5411)

BEFORE, AFTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
# A mail address starts where its word does or where the last match ended, so a long word is read once.
MAIL = r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"\d{4}-\d{2}-\d{2}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
CARD = r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19}"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}"
VALUES = f"{MAIL}|{BEFORE}(?:{ADDRESS}|{DATE}|{SOCIAL}|{PHONE}|{CARD}){AFTER}"


def permuted(value: Column, domain: tuple[Column | int, Column | int], key: str, kind: str) -> Column:
    """Another number below ``domain[0] * domain[1]``, one-to-one for each key and kind.

    A Feistel network over the two parts of the number; each round adds a
    keyed hash of one part to the other, within that part's range.
    """
    high, low = (x if isinstance(x, Column) else F.lit(x).cast("long") for x in domain)
    start = F.struct(_quotient(value, low).alias("left"), (value % low).alias("right"))

    def mix(state: Column, n: Column) -> Column:
        text = F.concat_ws(":", F.lit(key), F.lit(kind), n.cast("string"), high.cast("string"), low.cast("string"), state["right"].cast("string"))
        added = F.conv(F.substring(F.sha2(F.encode(text, "UTF-8"), 256), 1, 15), 16, 10).cast("long")
        size = F.when(n % 2 == 0, high).otherwise(low)
        return F.struct(state["right"].alias("left"), ((state["left"] + added % size) % size).alias("right"))

    # An even number of rounds, so both parts end where they began.
    end = F.aggregate(F.array(*[F.lit(n) for n in range(ROUNDS)]), start, mix)
    return end["left"] * low + end["right"]


def _quotient(value: Column, by: Column) -> Column:
    return ((value - value % by) / by).cast("long")


def _power(base: int, digits: Column) -> Column:
    return F.round(F.pow(F.lit(float(base)), digits)).cast("long")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""

    def at(i: Column) -> Column:
        here = F.substring(form, i, F.lit(1))
        return F.when(here.rlike(r"\d"), F.substring(digits, F.length(_digits(F.substring(form, F.lit(1), i))), F.lit(1))).otherwise(here)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), at), "")


def _other_digits(digits: Column, key: str, kind: str) -> Column:
    """Up to 18 digits, permuted among all strings of that many digits."""
    n = F.length(digits)
    high = F.floor(n / 2)
    other = permuted(digits.cast("long"), (_power(10, high), _power(10, n - high)), key, kind)
    return F.lpad(other.cast("string"), n, "0")


def _luhn_sum(digits: Column) -> Column:
    """Sum of digits with every second one from the right doubled, starting with the last but one."""

    def part(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), part), F.lit(0), lambda a, b: a + b)


def other_card(value: Column, key: str) -> Column:
    """Cards with a right check digit; the pseudonym's is right as well."""
    digits = _digits(value)
    body = _other_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(_luhn_sum(digits) % 10 == 0, _refilled(value, F.concat(body, check.cast("string"))))


def other_phone(value: Column, key: str) -> Column:
    """Phone numbers keep their country code; the last seven digits change."""
    digits = _digits(value)
    kept = F.length(digits) - 7
    changed = F.concat(F.substring(digits, F.lit(1), kept), _other_digits(F.substring(digits, kept + 1, F.lit(7)), key, "phone"))
    return F.when(F.length(digits).between(9, 15), _refilled(value, changed))


def other_social(value: Column, key: str) -> Column:
    """Area 001-899 without 666, group 01-99, serial 0001-9999."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    number = (area - F.when(area > 666, 2).otherwise(1)) * (99 * 9999) + (group - 1) * 9999 + serial - 1
    other = permuted(number, (898, 99 * 9999), key, "social")
    place = _quotient(other, F.lit(99 * 9999))
    parts = [place + F.when(place >= 665, 2).otherwise(1), _quotient(other, F.lit(9999)) % 99 + 1, other % 9999 + 1]
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, F.concat_ws("-", *[F.lpad(p.cast("string"), n, "0") for p, n in zip(parts, (3, 2, 4), strict=True)]))


def other_address(value: Column, key: str) -> Column:
    """IPv4 addresses, permuted among all of them."""
    parts = [F.split(value, r"\.")[i].cast("long") for i in range(4)]
    other = permuted(((parts[0] * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3], (65536, 65536), key, "address")
    octets = [(_quotient(other, F.lit(256**n)) % 256).cast("string") for n in (3, 2, 1, 0)]
    return F.when(F.greatest(*parts) <= 255, F.concat_ws(".", *octets))


def other_date(value: Column, key: str) -> Column:
    """Real days of the calendar cycle that starts with ``FIRST_DAY``."""
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), first).cast("long")
    other = permuted(day, CYCLE, key, "date").cast("int")
    return F.when(day.between(0, CYCLE[0] * CYCLE[1] - 1), F.date_format(F.date_add(first, other), "yyyy-MM-dd"))


def other_mail(value: Column, key: str) -> Column:
    """Mail addresses keep their domain; digit and plain-letter runs of the local part change."""
    local = F.substring_index(value, "@", 1)

    def other(run: Column) -> Column:
        # Letters are the digits of a number with base 26; at most 12 fit one step.
        lower = F.lower(run)
        number = F.conv(F.translate(lower, "abcdefghijklmnopqrstuvwxyz", "0123456789abcdefghijklmnop"), 26, 10).cast("long")
        n = F.length(run)
        high = F.floor(n / 2)
        changed = F.conv(permuted(number, (_power(26, high), _power(26, n - high)), key, "letters").cast("string"), 10, 26)
        letters = F.translate(F.lpad(changed, n, "0"), "0123456789ABCDEFGHIJKLMNOP", "abcdefghijklmnopqrstuvwxyz")
        return F.when(run.rlike("^[0-9]+$"), _other_digits(run, key, "digits")).when(run.rlike("^[A-Za-z]+$"), letters).otherwise(run)

    runs = F.regexp_extract_all(local, F.lit(r"[0-9]{1,12}|[A-Za-z]{1,12}|[^0-9A-Za-z]+"), F.lit(0))
    return F.concat(F.array_join(F.transform(runs, other), ""), F.substring(value, F.length(local) + 1, F.length(value)))


KINDS: list[tuple[str, str, Callable[[Column, str], Column]]] = [
    ("mail", "@", other_mail),
    ("address", f"^{ADDRESS}$", other_address),
    ("date", f"^{DATE}$", other_date),
    ("social", f"^{SOCIAL}$", other_social),
    ("card", f"^(?:{CARD})$", other_card),
    ("phone", f"^(?:{PHONE})$", other_phone),
]


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The input rows with personal values in ``text_col`` replaced, and ``pseudonyms``.

    ``pseudonyms`` lists the kind and the new value of each replacement in
    order; a column of that name is replaced.  Keep the key secret: who has it
    can turn pseudonyms back.
    """

    def other(value: Column) -> Column:
        kind, new = F.lit(None).cast("string"), F.lit(None).cast("string")
        for name, pattern, change in reversed(KINDS):
            kind = F.when(value.rlike(pattern), F.lit(name)).otherwise(kind)
            new = F.when(value.rlike(pattern), change(value, key)).otherwise(new)
        return F.struct(kind.alias("kind"), new.alias("value"), value.alias("old"))

    text = F.col(text_col)
    found = F.transform(F.regexp_extract_all(text, F.lit(VALUES), F.lit(0)), other)
    between = F.split(text, VALUES, -1)
    joined = F.zip_with(between, "_found", lambda a, b: F.concat(a, F.coalesce(b["value"], b["old"], F.lit(""))))
    valid = F.filter("_found", lambda x: x["value"].isNotNull())
    return (
        # A quick look for what each kind of value holds spares most texts the search.
        docs.drop("pseudonyms")
        .withColumn("_found", F.when(text.rlike(r"[0-9]{2}|[0-9][.][0-9]|@"), found))
        .withColumn(text_col, F.when(F.size("_found") > 0, F.array_join(joined, "")).otherwise(text))
        .withColumn("pseudonyms", F.coalesce(F.transform(valid, lambda x: F.struct(x["kind"], x["value"])), F.array()))
        .drop("_found")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "corpus-1") -> DataFrame:
    """All ``documents`` with personal values replaced by pseudonyms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key)
