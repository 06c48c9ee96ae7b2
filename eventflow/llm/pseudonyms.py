"""Personal data replaced by pseudonyms of the same format.

Card, social security and phone numbers, IPv4 addresses and dates are checked, then
permuted with a key inside their own format by a Feistel network: digits stay digits, a
card number keeps a valid check digit, a date stays a date.  The same value gets the same
pseudonym in every document, so linked records stay linked, and different values never
meet.  E-mail addresses and credentials become keyed hashes.  Everything is a column
expression.

Dates are numeric, of the years 1900 to 2099, with the year first or last.  With the year last,
dots put the day first, slashes and hyphens the month, unless only the other order is a date.
Left alone are dates with names of months or years of two digits, and phone numbers that are
neither North American nor start with a plus sign and the country code, or have fewer than nine
digits.  So are social security numbers that are never issued, and addresses after words like "release".
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.tables import table_path

KEY_SETTING = "spark.eventflow.pseudonym.key"
ROUNDS = 8

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
CREDENTIAL = (r"AKIA[0-9A-Z]{16}|(?i:(?<=(?:token|secret|api_key) ?[=:] ?\"?)[0-9a-f]{32,64}"
              r"|(?<=password ?[=:] ?\"?)[^\s\"]{8,64})")
# Numbers of software versions look like addresses.
ADDRESS = r"(?<![\d.])(?<!(?i:version|release|ver\.|\bv) ?)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
YEAR, PART = r"(?:19|20)\d\d", r"(?:0?[1-9]|[12]\d|3[01])"
DATE = (r"(?<!\d)(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)|(?<!\d)(?<!\d[./-])(?:"
        + "|".join(f"{YEAR}{mark}{PART}{mark}{PART}|{PART}{mark}{PART}{mark}{YEAR}" for mark in ("-", "/", r"\."))
        + r")(?![./-]?\d)")
SOCIAL = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
PHONE = (r"(?<!\d)(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
         r"|(?<![\d+])\+[1-9](?:[ .-]?\(?\d\)?){8,14}(?!\d)")
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
ANY = "|".join([EMAIL, CREDENTIAL, ADDRESS, DATE, SOCIAL, PHONE, CARD])
# Texts without any of these hold nothing to replace; a plain class is quick to search.
HINT = "[0-9@]|AKIA|(?i:password|token|secret|api_key)"
# 1900 to 2099 are 73,049 days, the product of these two.
FIRST_DAY, DAYS_LEFT, DAYS_RIGHT = "1900-01-01", 17, 4297


def keyed_number(key: str, *parts: Column) -> Column:
    """A pseudo-random number below 2^60 that depends on the key and the parts."""
    text = F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts), F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permuted(key: str, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """A keyed permutation of the pairs below ``left_size`` and ``right_size``: a struct of left and right.

    Each round adds a keyed function of one half to the other, which can be undone.
    """
    def turn(pair: Column, number: Column) -> Column:
        from_left = keyed_number(key, F.lit(kind), left_size, right_size, number, pair["left"])
        from_right = keyed_number(key, F.lit(kind), left_size, right_size, number, pair["right"])
        return F.when(number % 2 == 0, F.struct(F.pmod(pair["left"] + from_right, left_size).alias("left"),
                                                pair["right"].alias("right"))) \
            .otherwise(F.struct(pair["left"].alias("left"), F.pmod(pair["right"] + from_left, right_size).alias("right")))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _power(digits: Column) -> Column:
    return F.pow(F.lit(10), digits).cast("long")


def permuted_digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits (2 to 36)."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    pair = permuted(key, kind, F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, right),
                    _power(left), _power(right))
    # One turn over a one-element array names the pair, so that it is computed once.
    return F.transform(F.array(pair), lambda p: F.concat(
        F.lpad(p["left"].cast("string"), left, "0"), F.lpad(p["right"].cast("string"), right, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """Sum of a digit string in which every second digit from the right, the last excepted, is doubled."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = 2 * digit
        return total + F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def in_template(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced, in order, by ``digits``."""
    def character(place: Column) -> Column:
        own = F.substring(template, place, F.lit(1))
        nth = F.length(F.regexp_replace(F.substring(template, F.lit(1), place), "[^0-9]", ""))
        return F.when(own.rlike("[0-9]"), F.substring(digits, nth, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), character), "")


def permuted_social(key: str, found: Column) -> Column:
    """Another social security number that can be issued; null if ``found`` can't.

    Areas are 001 to 899 without 666; groups and serial numbers start at 1.
    """
    area, group, serial = (F.split(found, "-")[k].cast("int") for k in range(3))
    issued = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_place = F.when(area > 666, area - 2).otherwise(area - 1)
    pair = permuted(key, "social", area_place * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999))

    def text(p: Column) -> Column:
        place = F.floor(p["left"] / 99)
        return F.format_string("%03d-%02d-%04d", F.when(place >= 665, place + 2).otherwise(place + 1), p["left"] % 99 + 1, p["right"] + 1)

    return F.when(issued, F.transform(F.array(pair), text)[0])


def permuted_date(key: str, found: Column) -> Column:
    """Another date in the same format; null if ``found`` is no date in any order."""
    parts, mark = F.split(found, "[-/.]"), F.regexp_extract(found, "[-/.]", 0)
    year_first, dots = F.length(parts[0]) == 4, mark == "."
    year = F.when(year_first, parts[0]).otherwise(parts[2])
    month = F.when(year_first | dots, parts[1]).otherwise(parts[0])
    day = F.when(year_first, parts[2]).when(dots, parts[0]).otherwise(parts[1])
    read = lambda month, day: F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd")
    usual = read(month, day)
    date = F.coalesce(usual, F.when(~year_first, read(day, month)))
    on = lambda number: F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int"))

    def turn(number: Column, count: Column) -> Column:
        other = F.transform(
            F.array(permuted(key, "date", F.floor(number / DAYS_RIGHT), number % DAYS_RIGHT, F.lit(DAYS_LEFT), F.lit(DAYS_RIGHT))),
            lambda p: p["left"] * DAYS_RIGHT + p["right"])[0]
        return F.when((count > 0) & (F.dayofmonth(on(number)) > 12), number).otherwise(other)

    # A date in the unusual order is permuted until its pseudonym can be read in that order alone.
    turns = F.sequence(F.lit(0), F.when(usual.isNull(), 99).otherwise(0))
    number = F.aggregate(turns, F.datediff(date, F.lit(FIRST_DAY).cast("date")).cast("long"), turn)
    short = found.rlike(r"(?<!\d)\d(?!\d)")

    def text(new: Column) -> Column:
        two = lambda x: F.when(short, x.cast("string")).otherwise(F.lpad(x.cast("string"), 2, "0"))
        y, m, d = F.year(new).cast("string"), two(F.month(new)), two(F.dayofmonth(new))
        return (F.when(year_first, F.concat(y, mark, m, mark, d))
                .when(dots == usual.isNotNull(), F.concat(d, mark, m, mark, y)).otherwise(F.concat(m, mark, d, mark, y)))

    return F.when(date.isNotNull(), F.transform(F.array(number), lambda n: text(on(n)))[0])


def pseudonym(key: str, found: Column) -> Column:
    """The pseudonym of a match; a number that fails its check stays as it is."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lower(found), F.lit(key)), 256)

    octet = lambda k: F.split(found, r"\.")[k].cast("int")
    fine_octets = F.forall(F.split(found, r"\."), lambda x: x.cast("int") < 256)
    size = F.lit(1 << 16)
    address = F.transform(
        F.array(permuted(key, "address", 256 * octet(0) + octet(1), 256 * octet(2) + octet(3), size, size)),
        lambda p: F.concat_ws(".", F.floor(p["left"] / 256), p["left"] % 256, F.floor(p["right"] / 256), p["right"] % 256))[0]

    inner = F.substring(digits, F.lit(2), F.length(digits) - 2)
    card = F.transform(
        F.array(F.concat(F.substring(digits, 1, 1), permuted_digits(key, "card", inner))),
        lambda front: F.concat(front, F.pmod(10 - luhn_sum(F.concat(front, F.lit("0"))) % 10, F.lit(10)).cast("string")))[0]
    # A leading country code stays.
    country = F.when(found.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0))).otherwise(F.length(digits) - 10)
    phone = F.concat(F.substring(digits, F.lit(1), country),
                     permuted_digits(key, "phone", F.substring(digits, country + 1, F.length(digits))))

    return (F.when(whole(EMAIL), F.concat(F.substring(digest, 1, 12), F.lit("@example.com")))
            .when(whole(ADDRESS), F.when(fine_octets, address).otherwise(found))
            .when(whole(DATE), F.coalesce(permuted_date(key, found), found))
            .when(whole(SOCIAL), F.coalesce(permuted_social(key, found), found))
            .when(whole(PHONE), in_template(found, phone))
            .when(whole(CARD), F.when(luhn_sum(digits) % 10 == 0, in_template(found, card)).otherwise(found))
            .otherwise(F.substring(digest, F.lit(1), F.least(F.length(found), F.lit(64)))))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in ``text`` replaced; all other columns stay.

    A null text stays null.  A text without personal data stays the same.
    """
    text = F.col("text")
    between = F.split(text, ANY, -1)
    replaced = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda found: pseudonym(key, found))
    joined = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return documents.withColumn("text", F.when(text.rlike(HINT), joined).otherwise(text))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key in the session's settings; without one, a new key that links values in this run alone."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced."""
    return replace_personal_data(spark.read.parquet(table_path(folder, "documents")), pseudonym_key(spark))
