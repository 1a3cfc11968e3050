"""Format-preserving pseudonyms for personal data.

Emails, phone and account numbers, social security numbers, IPv4 addresses,
access keys and dates are found by pattern, checked, and sent through a keyed
Feistel network that permutes the values of their format. Equal values get
equal pseudonyms in every document, different values get different ones, and
separators, letter case, check digits and validity survive.

Everything is built of Spark SQL functions. Texts without a digit, an at sign or
the start of a key pass by unchanged; in the others the network runs on the
matches alone.
"""

from __future__ import annotations

import secrets
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.tables import column, let
from modelyard.session import read_table

#: Session setting that holds the secret key; Spark masks settings with such a name in its logs.
KEY_SETTING = "modelyard.llm.pseudonymSecret"
ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:1[0-2]|0?[1-9])", r"(?:3[01]|[12]\d|0?[1-9])"
#: Letters and accents of Latin, Greek and Cyrillic beyond ASCII. Scripts without spaces would run on into an address.
_OTHER = r"\x{C0}-\x{52F}"
PATTERNS = {
    "email": rf"(?<![\w.%+{_OTHER}-])[\w.%+{_OTHER}-]{{1,64}}+@[A-Za-z0-9{_OTHER}-]++(?:\.[A-Za-z0-9{_OTHER}-]++)+",
    "key": r"""(?<!\w)AKIA[0-9A-Z]{16}(?!\w)|(?<=(?:token|secret|password|key) ?[=:] ?["'])[0-9A-Fa-f]{16,}+(?=["'])"""
           r"""|(?<=(?:TOKEN|SECRET|PASSWORD|KEY) ?[=:] ?["'])[0-9A-Fa-f]{16,}+(?=["'])""",
    "address": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "date": rf"(?<![\w./-])(?:{_YEAR}-{_MONTH}-{_DAY}|{_DAY}/{_MONTH}/{_YEAR}|{_MONTH}/{_DAY}/{_YEAR}"
            rf"|{_DAY}\.{_MONTH}\.{_YEAR})(?![\w/-]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
             r"|(?<!\w)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w)",
    "social": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "account": r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
}
ANY = "|".join(PATTERNS.values())
#: Quick to find, and part of every text that has a match; keys may be all letters.
HINT = r"""[0-9@]|AKIA|(?:token|secret|password|key|TOKEN|SECRET|PASSWORD|KEY) ?[=:] ?["']"""

#: The 73,049 days from 1900 to 2099 are 17 x 4,297: the sizes of a date's two halves.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)
#: Of those days 44,249 come after the 12th of their month. That number is prime, so overlapping squares are permuted.
LATE_DAYS, LATE_SIDE = 44_249, 210
#: Valid social security numbers: 898 areas and 99 groups, with 9,999 serial numbers each.
SOCIAL_HALVES = (898 * 99, 9999)


def named(key: Column | str, purpose: str) -> Column:
    """The key for one kind of value."""
    return F.concat_ws("|", F.lit(key), F.lit(purpose))


def permuted_symbols(text: Column, alphabet: str, key: Column | str) -> Column:
    """Permute the strings of this length over ``alphabet``, up to 64 symbols."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("left"),
                     F.substring(text, half + 1, F.length(text)).alias("right"))

    def turn(state: Column, number: Column) -> Column:
        def shifted(digest: Column) -> Column:
            def symbol(i: Column) -> Column:
                at = F.instr(F.lit(alphabet), F.substring(state["left"], i, F.lit(1))) - 1
                step = F.conv(F.substring(digest, 2 * i - 1, F.lit(2)), 16, 10).cast("int")
                return F.substring(F.lit(alphabet), (at + step) % len(alphabet) + 1, F.lit(1))
            size = F.length(state["left"])
            return F.when(size > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), symbol), "")
                          ).otherwise("")
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.length(text), number, state["right"]), 256)
        return F.struct(state["right"].alias("left"), let(digest, shifted).alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["left"], s["right"]))


def permuted_number(value: Column, halves: tuple[int, int], key: Column | str) -> Column:
    """Permute the numbers below the product of the two ``halves``."""
    first, second = halves

    def turn(state: Column, number: Column) -> Column:
        def moved(changed: str, other: str, size: int) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), number, F.lit(changed), state[other]), 256)
            return (state[changed] + F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")) % size
        odd = number % 2 == 1
        return F.struct(F.when(odd, moved("a", "b", first)).otherwise(state["a"]).alias("a"),
                        F.when(odd, state["b"]).otherwise(moved("b", "a", second)).alias("b"))

    start = F.struct(F.floor(value / second).cast("long").alias("a"), (value % second).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * second + s["b"])


def refilled(text: Column, symbols: Column, kind: str) -> Column:
    """Put ``symbols`` in place of the characters of class ``kind``, in order, keeping their case."""
    def place(c: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), F.lit(f"[^{kind}]"), F.lit("")))
        new = F.substring(symbols, nth, F.lit(1))
        return F.when(c.rlike(f"[{kind}]"), F.when(c.rlike("[A-Z]"), F.upper(new)).otherwise(new)).otherwise(c)
    return F.array_join(F.transform(F.split(text, ""), place), "")


def _only(text: Column, kind: str) -> Column:
    return F.lower(F.regexp_replace(text, f"[^{kind}]", ""))


def _digits(text: Column, key: Column) -> Column:
    return let(permuted_symbols(_only(text, "0-9"), digits, key), lambda new: refilled(text, new, "0-9"))


def _words(text: Column, key: Column) -> Column:
    """Letters, digits and characters beyond ASCII permuted each among themselves."""
    letters = let(permuted_symbols(_only(text, "A-Za-z"), ascii_lowercase, named(key, "letters")),
                  lambda new: refilled(text, new, "A-Za-z"))
    plain = let(letters, lambda t: _digits(t, key))
    return F.when(F.octet_length(text) > F.length(text), let(plain, lambda t: _others(t, named(key, "others")))).otherwise(plain)


def _others(text: Column, key: Column) -> Column:
    """Characters beyond ASCII move within their sixteen neighbours, which share all but the last digit of their bytes."""
    ascii_only = r"[\x00-\x7F]"
    last = F.transform(F.split(F.regexp_replace(text, ascii_only, ""), ""), lambda c: F.substring(F.hex(c), -1, 1))

    def placed(new: Column) -> Column:
        def place(c: Column, i: Column) -> Column:
            nth = F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), ascii_only, ""))
            spelled = F.concat(F.substring(F.hex(c), F.lit(1), F.length(F.hex(c)) - 1), F.substring(new, nth, F.lit(1)))
            return F.when(F.octet_length(c) > 1, F.unhex(spelled).cast("string")).otherwise(c)
        return F.array_join(F.transform(F.split(text, ""), place), "")
    return let(permuted_symbols(F.array_join(last, ""), "0123456789ABCDEF", key), placed)


def _secret(text: Column, key: Column) -> Column:
    """Hexadecimal digits, permuted 64 at a time."""
    new = F.array_join(F.transform(F.regexp_extract_all(F.lower(text), F.lit(".{1,64}"), F.lit(0)),
                                   lambda part, i: permuted_symbols(part, "0123456789abcdef", F.concat_ws("|", key, i))), "")
    return F.when(text.rlike("[A-F]"), F.upper(new)).otherwise(new)


def _social(text: Column, key: Column) -> Column:
    """The valid numbers, counted without the areas 000, 666 and from 900, group 00 and serial 0000, are permuted."""
    def spelled(new: Column) -> Column:
        area = F.floor(new / (99 * 9999)) + 1
        parts = [(area + F.when(area >= 666, 1).otherwise(0), 3), (F.floor(new / 9999) % 99 + 1, 2), (new % 9999 + 1, 4)]
        return F.concat_ws("-", *[F.lpad(n.cast("string"), size, "0") for n, size in parts])
    area, group, serial = (F.split_part(text, F.lit("-"), F.lit(i)).cast("long") for i in (1, 2, 3))
    rank = ((area - 1 - F.when(area > 666, 1).otherwise(0)) * 99 + group - 1) * 9999 + serial - 1
    return let(permuted_number(rank, SOCIAL_HALVES, key), spelled)


def _late_day(day: Column, month: Column, key: Column) -> Column:
    """Permute the days after the 12th of their month; ``day`` and ``month`` count from FIRST_DAY on."""
    first, square = F.lit(FIRST_DAY).cast("date"), LATE_SIDE ** 2
    skipped = LATE_DAYS - square

    def low(n: Column) -> Column:
        return F.when(n < square, permuted_number(n, (LATE_SIDE, LATE_SIDE), named(key, "late"))).otherwise(n)

    def high(n: Column) -> Column:
        return F.when(n >= skipped, permuted_number(n - skipped, (LATE_SIDE, LATE_SIDE), named(key, "later")) + skipped).otherwise(n)

    def counted(n: Column) -> Column:
        about = F.floor(n * 2400 / LATE_DAYS).cast("int")  # of 2,400 months; off by two at most
        begun = F.filter(F.sequence(F.greatest(about - 3, F.lit(0)), about + 3),
                         lambda m: F.datediff(F.add_months(first, m), first) - 12 * m <= n)
        return n + 12 * (F.array_max(begun) + 1)
    return let(let(let(low((day - 12 * (month + 1)).cast("long")), high), low), counted)


def check_digit(body: Column) -> Column:
    """The Luhn check digit that makes ``body`` a valid number."""
    def doubled(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(body), i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return (total + F.when(d > 9, d - 9).otherwise(d)).cast("int")
    return F.aggregate(F.sequence(F.lit(1), F.length(body)), F.lit(0), doubled, lambda s: (10 - s % 10) % 10)


def _account(text: Column, key: Column) -> Column:
    """All digits but the check digit are permuted; a number with a wrong check digit is no account and stays."""
    def numbered(old: Column) -> Column:
        body = F.substring(old, F.lit(1), F.length(old) - 1)
        new = let(permuted_symbols(body, digits, key),
                  lambda new: refilled(text, F.concat(new, check_digit(new).cast("string")), "0-9"))
        return F.when(F.substring(old, -1, 1) == check_digit(body).cast("string"), new).otherwise(text)
    return let(_only(text, "0-9"), numbered)


def _address(text: Column, key: Column) -> Column:
    part = F.split(text, r"\.")
    value = sum((part[i].cast("long") * 256 ** (3 - i) for i in range(1, 4)), part[0].cast("long") * 256 ** 3)
    return let(permuted_number(value, (1 << 16, 1 << 16), key), lambda n: F.concat_ws(
        ".", *[(F.floor(n / 256 ** (3 - i)) % 256).cast("string") for i in range(4)]))


def _date(text: Column, key: Column) -> Column:
    """Another day between 1900 and 2099, written alike; a day that no calendar has stays as it is.

    Where both orders are possible the day comes first. A date with its month first gets one that can only be read so.
    """
    def written(parts: Column) -> Column:
        number = [parts[i].cast("int") for i in range(3)]
        year_first = F.length(parts[0]) == 4
        month_first = ~year_first & (number[1] > 12)
        year = F.when(year_first, number[0]).otherwise(number[2])
        month = F.when(month_first, number[0]).otherwise(number[1])
        day = F.when(year_first, number[2]).when(month_first, number[1]).otherwise(number[0])
        start = F.make_date(year, month, F.lit(1))
        old = F.datediff(start, F.lit(FIRST_DAY).cast("date")) + day - 1

        def spelled(new: Column) -> Column:
            date = F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int"))
            short = F.length(text) < 10
            two = [F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))
                   for n in (F.month(date), F.dayofmonth(date))]
            mark = F.regexp_extract(text, "[./-]", 0)
            order = (F.when(year_first, F.array(F.year(date).cast("string"), *two))
                     .when(month_first, F.array(*two, F.year(date).cast("string")))
                     .otherwise(F.array(two[1], two[0], F.year(date).cast("string"))))
            return F.concat(order[0], mark, order[1], mark, order[2])
        new = F.when(month_first, _late_day(old, (year - 1900) * 12 + month - 1, key)).otherwise(permuted_number(old, DAY_HALVES, key))
        return F.when(day <= F.dayofmonth(F.last_day(start)), let(new, spelled)).otherwise(text)
    return let(F.split(text, "[./-]"), written)


def pseudonym(match: Column, key: Column) -> Column:
    """The pseudonym of one match of ``ANY``."""
    def whole(kind: str) -> Column:
        # Look-arounds see the text around a match; the match alone is told apart without them.
        return match.rlike(f"^(?:{SHAPES[kind]})$")
    at = F.instr(match, "@")
    country = F.regexp_extract(match, r"^\+\d{1,3}(?=[ .(-])", 0)
    return (F.when(at > 0, F.concat(_words(F.substring(match, F.lit(1), at - 1), named(key, "email")),
                                    F.substring(match, at, F.length(match))))
            .when(whole("address"), _address(match, named(key, "address")))
            .when(whole("date"), _date(match, named(key, "date")))
            .when(whole("phone"), F.concat(country, _digits(F.substring(match, F.length(country) + 1, F.length(match)),
                                                            named(key, "phone"))))
            .when(whole("social"), _social(match, named(key, "social")))
            .when(whole("account"), _account(match, named(key, "account")))
            .when(match.startswith("AKIA"), F.concat(F.lit("AKIA"), _words(F.substring(match, 5, 16), named(key, "key"))))
            .otherwise(_secret(match, named(key, "key"))))


#: How a match looks by itself.
SHAPES = {
    "address": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": r"\d{4}-\d{1,2}-\d{1,2}|\d{1,2}([./])\d{1,2}\1\d{4}",
    "phone": r"\+[\d .()-]+|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
    "social": r"\d{3}-\d{2}-\d{4}",
    "account": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
}


def pseudonymize(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace the personal data in ``text_col``; all rows and other columns stay.

    Null and empty texts stay as they are, as do numbers and dates that fail
    their check. Whoever knows ``key`` can undo the permutation, so keep it as
    you keep the data.
    """
    text = column(text_col)
    # As the only row of a table the key stays out of plans and event logs, unlike a literal.
    only_key = df.sparkSession.sql("SELECT key FROM VALUES (:key) AS keys(key)", {"key": key}).scalar()

    key_col = "_".join(["key", *df.columns])  # longer than any column's name, so none can clash

    def rebuilt(matches: Column) -> Column:
        pieces = F.transform(F.split(text, ANY), lambda piece, i: F.concat(
            piece, F.when(i < F.size(matches), pseudonym(F.get(matches, i), column(key_col))).otherwise("")))
        return F.when(F.size(matches) > 0, F.array_join(pieces, "")).otherwise(text)

    found = F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(0))
    new = F.when(text.rlike(HINT), let(found, rebuilt)).otherwise(text)
    return df.select("*", only_key.alias(key_col)).select(*[new.alias(c) if c == text_col else column(c) for c in df.columns])


def session_key(spark: SparkSession) -> str:
    """The key in the session's setting, or else a new one, which links values within this job alone."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with its personal data replaced."""
    return pseudonymize(read_table(spark, root, "documents").select("doc_id", "text"), session_key(spark))
