"""Pseudonyms for personal data that keep its format.

Card numbers, phone numbers, network addresses and dates are validated and then
permuted with a key within their own format by a Feistel network: a card number
becomes another valid card number, a date another date of its century. The mapping is
one to one, so equal values stay linked across documents and different ones stay
apart. E-mail names and secrets in hexadecimal have no fixed range; they get keyed
digests of the same alphabet, which also keep equal values equal.

Everything is Spark SQL on the row itself: no shuffle and no user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.rows import whole_row

ROUNDS = 8

#: Kinds of personal data by what they look like; the first that matches at a place counts.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?<![A-Za-z0-9])[0-9a-fA-F]{32,64}(?![A-Za-z0-9])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "date": r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])",
    "phone": r"\+[0-9]{1,3}(?:[ .-]?\([0-9]{2,4}\))?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    "number": r"(?<![A-Za-z0-9])(?:[0-9]{13,19}|[0-9]{4}(?:(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}))(?![A-Za-z0-9])",
}
ANY = "|".join(PATTERNS.values())


def permute(left: Column, right: Column, lefts: Column, rights: Column, key: str, tweak: Column | str) -> Column:
    """Keyed permutation of the pairs ``0 <= left < lefts``, ``0 <= right < rights`` as a struct ``(l, r)``.

    A round adds a digest of one half to the other, which can be undone, so no two
    pairs meet. ``tweak`` separates kinds of values.
    """
    tweak = F.lit(tweak) if isinstance(tweak, str) else tweak

    def digest(i: Column, half: Column) -> Column:
        text = F.concat_ws(":", F.lit(key), tweak, i.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("bigint")

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, (s["l"] + digest(i, s["r"])) % lefts).otherwise(s["l"]).alias("l"),
                        F.when(even, s["r"]).otherwise((s["r"] + digest(i, s["l"])) % rights).alias("r"))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def permute_digits(digits: Column, key: str, tweak: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda m: F.rpad(F.lit("1"), m + 1, "0").cast("bigint")
    out = permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half), size(half), size(n - half),
                  key, F.concat(F.lit(tweak), n.cast("string")))
    halves = F.transform(F.array(out), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"),
                                                          F.lpad(p["r"].cast("string"), n - half, "0")))
    return F.get(halves, F.lit(0))


def refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``; everything between them stays."""
    place = lambda i: F.length(_digits(F.substring(value, F.lit(1), i)))
    char = lambda i: F.substring(value, i, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(
        char(i).rlike("[0-9]"), F.substring(digits, place(i), F.lit(1))).otherwise(char(i))), "")


def _check_digit(payload: Column) -> Column:
    """The digit that makes a number valid by Luhn's rule when it is appended."""
    n = F.length(payload)
    digit = lambda i: F.substring(payload, n - i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda a, i: a + F.when(
        i % 2 == 1, digit(i)).when(digit(i) > 4, digit(i) * 2 - 9).otherwise(digit(i) * 2))
    return ((10 - total % 10) % 10).cast("string")


def _number(value: Column, key: str) -> Column:
    """A valid card number becomes another valid one; any other account number one of the same length."""
    digits = _digits(value)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    card = F.transform(F.array(permute_digits(payload, key, "card")), lambda p: F.concat(p, _check_digit(p)))
    return refill(value, F.when(F.call_function("luhn_check", digits), F.get(card, F.lit(0)))
                  .otherwise(permute_digits(digits, key, "account")))


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.when(F.length(_digits(rest)) < 4, value).otherwise(
        F.concat(country, refill(rest, permute_digits(_digits(rest), key, "phone"))))


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.get(F.split(value, r"\."), F.lit(i)).cast("int")
    out = F.array(permute(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key, "address"))
    text = F.transform(out, lambda p: F.concat_ws(".", *[F.floor(p[h] / d) % 256 for h in "lr" for d in (256, 1)]))
    valid = F.forall(F.split(value, r"\."), lambda x: x.cast("int") < 256)
    return F.when(valid, F.get(text, F.lit(0))).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another day of the same century. A century's days are 75 * 487, or 92 * 397 if its first year has no leap day."""
    form = F.when(value.contains("-"), "yyyy-MM-dd").when(value.contains("/"), "dd/MM/yyyy").otherwise("dd.MM.yyyy")
    day = F.when(value.contains("-"), F.try_to_date(value, "yyyy-MM-dd")).when(
        value.contains("/"), F.try_to_date(value, "dd/MM/yyyy")).otherwise(F.try_to_date(value, "dd.MM.yyyy"))
    first = F.make_date(F.floor(F.year(day) / 100).cast("int") * 100, F.lit(1), F.lit(1))
    leap = F.year(first) % 400 == 0
    n, lefts, rights = F.datediff(day, first), F.when(leap, 75).otherwise(92), F.when(leap, 487).otherwise(397)
    out = F.array(permute(F.floor(n / rights), n % rights, lefts, rights, key, F.concat(F.lit("date"), F.year(first).cast("string"))))
    text = F.transform(out, lambda p: F.date_format(F.date_add(first, (p["l"] * rights + p["r"]).cast("int")), "yyyyMMdd"))
    ymd = F.get(text, F.lit(0))
    parts = [F.substring(ymd, *p) for p in ((1, 4), (5, 2), (7, 2))]
    swapped = F.when(form == "yyyy-MM-dd", F.concat_ws("-", *parts)).when(
        form == "dd/MM/yyyy", F.concat_ws("/", *parts[::-1])).otherwise(F.concat_ws(".", *parts[::-1]))
    return F.when(day.isNull() | (F.year(day) < 100), value).otherwise(swapped)


def _keyed(value: Column, key: str, tweak: str, length: Column) -> Column:
    one = F.sha2(F.concat_ws(":", F.lit(key), F.lit(tweak), value), 256)
    return F.substring(one, F.lit(1), length)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PATTERNS`` found; an invalid one, such as month 13, stays as it is."""
    name = F.substring_index(value, "@", 1)
    email = F.concat(F.lit("x"), _keyed(F.lower(name), key, "email", F.greatest(F.length(name), F.lit(12)) - 1), F.lit("@"),
                     F.substring_index(value, "@", -1))
    secret = _keyed(F.lower(value), key, "secret", F.length(value))
    full = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(value.contains("@"), email)
            .when(full("secret"), F.when(value == F.upper(value), F.upper(secret)).otherwise(secret))
            .when(full("address"), _address(value, key)).when(full("date"), _date(value, key))
            .when(full("phone"), _phone(value, key)).otherwise(_number(value, key)))


def replace_private_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by pseudonyms under ``key``.

    ``count_col`` names a column to add with the number of values replaced. Null texts
    stay null; texts without personal data stay as they are.
    """
    text = F.col("_text")
    rows = docs.select(whole_row(docs), F.col(f"`{text_col}`").alias("_text"))
    searched = rows.withColumn("_found", F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))))
    named = searched.withColumn("_named", F.transform("_found", lambda v: pseudonym(v, key)))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, F.col("_named"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    replaced = F.when(F.size("_found") > 0, joined).otherwise(text)
    changed = F.size(F.filter(F.zip_with("_found", "_named", lambda a, b: a != b), lambda x: x))
    count = F.when(F.col("_found").isNull(), 0).otherwise(changed)
    own = [replaced.alias(c) if c == text_col else F.col(f"_row.`{c}`") for c in docs.columns if c != count_col]
    return named.select(*own, *([count.alias(count_col)] if count_col else []))
