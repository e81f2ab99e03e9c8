"""Format-preserving pseudonyms for personal data, in Spark SQL functions only.

Card numbers, phone numbers, IPv4 addresses, social security numbers, dates and the local parts of
e-mail addresses are found by pattern and validated. Each value is split into two halves that a
keyed Feistel network permutes within the values its format allows. Equal values thus get equal
pseudonyms in every document, different values of a kind get different ones, and only the key
leads back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# The days that dates are permuted within: 200 times 365 from this one on.
FIRST_DAY, DAYS = "1900-01-01", (200, 365)

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9]|\.[0-9])"
SSN = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
DATE = r"(?<![0-9/.-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}[/.][0-9]{2}[/.](?:19|20)[0-9]{2})(?![0-9/-]|\.[0-9])"
# Where the valid card numbers of a text are put into its pattern.
CARDS = "<cards>"
# Card numbers in the usual groupings, looked for from every group of digits on; the longest first.
GROUPED = [r"(?<![0-9])(?=([0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{3})(?![0-9]))",
           r"(?<![0-9])(?=([0-9]{13,19}|[0-9]{4}(?:[ -]?[0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9]))"]
# A card number in any other grouping. No group of it may start a value that is complete by itself.
_NEXT = rf"(?!{IP}|{SSN}|{DATE}|(?<![0-9.-])[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}(?![0-9]){CARDS})[0-9]"
CARD = rf"(?<![0-9]){_NEXT}(?:[0-9]|[ -]{_NEXT}){{12,18}}(?![0-9])"
PHONE = (r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"
         r"|(?<![0-9])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
         r"|(?<![0-9.-])[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}(?![0-9])")
_TEMPLATE = "|".join([EMAIL + CARDS, IP, SSN, DATE, CARD, PHONE])
ANY = _TEMPLATE.replace(CARDS, "")

_LONG = "bigint"


def permuted(kind: str, key: Column, a: Column, a_size: Column, b: Column, b_size: Column) -> Column:
    """A keyed permutation of the pairs (a, b) with 0 <= a < a_size and 0 <= b < b_size, as a struct.

    Every round adds a keyed hash of one half to the other, modulo the other's size.
    """

    def hashed(i: Column, half: Column) -> Column:
        text = F.sha2(F.concat_ws("|", key, F.lit(kind), a_size.cast("string"), b_size.cast("string"), i.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(text, 1, 14), 16, 10).cast(_LONG)

    def turn(halves: Column, i: Column) -> Column:
        left, right = halves["a"], halves["b"]
        return F.when(i % 2 == 0, F.struct(((left + hashed(i, right)) % a_size).alias("a"), right.alias("b"))).otherwise(
            F.struct(left.alias("a"), ((right + hashed(i, left)) % b_size).alias("b")))

    first = F.struct(a.cast(_LONG).alias("a"), b.cast(_LONG).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), first, turn)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permuted_text(kind: str, key: Column, text: Column, base: int) -> Column:
    """Permutes strings of one length whose characters are the digits of ``base`` (24 characters at most)."""

    def halves(own: Column) -> Column:
        n = F.length(own)
        left = F.floor(n / 2).cast("int")
        number = lambda part: F.coalesce(F.conv(part, base, 10).cast(_LONG), F.lit(0).cast(_LONG))
        size = lambda k: F.element_at(F.array(*[F.lit(base ** i).cast(_LONG) for i in range(13)]), k + 1)
        back = lambda x, k: F.when(k == 0, "").otherwise(F.lpad(F.lower(F.conv(x.cast("string"), 10, base)), k, "0"))
        return _with(permuted(kind, key, number(own.substr(F.lit(1), left)), size(left), number(own.substr(left + 1, n - left)), size(n - left)),
                     lambda p: F.concat(back(p["a"], left), back(p["b"], n - left)))

    return _with(text, halves)


def refilled(shape: Column, characters: Column, pattern: str) -> Column:
    """``shape`` with the characters that match ``pattern`` replaced, in order."""
    fixed = F.split(shape, pattern, -1)
    return F.array_join(F.zip_with(fixed, F.split(characters, ""), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _email(key: Column, value: Column) -> Column:
    local = F.lower(F.substring_index(value, "@", 1))
    plain = F.regexp_replace(local, "[^a-z0-9]", "")
    return F.concat(refilled(local, _with(plain, lambda own: _long_text("email", key, own, 36)), "[a-z0-9]"), F.lit("@"),
                    F.substring_index(value, "@", -1))


def _long_text(kind: str, key: Column, text: Column, base: int) -> Column:
    """:func:`permuted_text` for any length: 24 characters at a time, each part of a long text with a key of its own."""
    n = F.length(text)
    part_key = lambda i: F.concat_ws("|", key, i.cast("string"), n.cast("string"))
    parts = F.transform(F.sequence(F.lit(1), n, F.lit(24)), lambda i: _with(part_key(i), lambda own: permuted_text(kind, own, text.substr(i, F.lit(24)), base)))
    return F.when(n <= 24, permuted_text(kind, key, text, base)).otherwise(F.array_join(parts, ""))


def _card(key: Column, value: Column) -> Column:
    """The check digit is computed anew, so the pseudonym is a valid number too."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permuted_text("card", key, digits.substr(F.lit(1), F.length(digits) - 1), 10)
    check = lambda own: F.concat(own, F.element_at(F.filter(F.split(F.lit("0123456789"), ""), lambda d: (d != "") & F.call_function("luhn_check", F.concat(own, d))), 1))
    return refilled(value, _with(body, check), "[0-9]")


def _phone(key: Column, value: Column) -> Column:
    """The last ten digits are permuted; what comes before them is the country's code."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    kept = F.greatest(F.length(digits) - 10, F.when(value.startswith("+"), 1).otherwise(0))
    new = permuted_text("phone", key, digits.substr(kept + 1, F.length(digits) - kept), 10)
    return refilled(value, F.concat(digits.substr(F.lit(1), kept), new), "[0-9]")


def _numbers(value: Column, separator: str) -> Callable[[int], Column]:
    parts = F.split(value, separator)
    return lambda i: F.element_at(parts, i).cast(_LONG)


def _ip(key: Column, value: Column) -> Column:
    part, size = _numbers(value, r"\."), F.lit(65536).cast(_LONG)
    octets = lambda p: F.concat_ws(".", *[x.cast("string") for half in (p["a"], p["b"]) for x in (F.floor(half / 256), half % 256)])
    return _with(permuted("ip", key, part(1) * 256 + part(2), size, part(3) * 256 + part(4), size), octets)


def _ssn(key: Column, value: Column) -> Column:
    part = _numbers(value, "-")
    area = part(1) - F.when(part(1) > 666, 2).otherwise(1)  # 666 isn't issued
    text = lambda p: F.concat_ws("-", F.lpad((p["a"] + F.when(p["a"] >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
                                 F.lpad((F.floor(p["b"] / 9999) + 1).cast("string"), 2, "0"), F.lpad((p["b"] % 9999 + 1).cast("string"), 4, "0"))
    return _with(permuted("ssn", key, area, F.lit(898).cast(_LONG), (part(2) - 1) * 9999 + part(3) - 1, F.lit(99 * 9999).cast(_LONG)), text)


def _date(key: Column, value: Column, pattern: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    new = lambda p: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAYS[1] + p["b"]).cast("int")), pattern)
    size = [F.lit(n).cast(_LONG) for n in DAYS]
    changed = _with(permuted("date", key, F.floor(day / DAYS[1]), size[0], day % DAYS[1], size[1]), new)
    return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), changed).otherwise(value)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value found by ``ANY``; a value that isn't valid stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(value.contains("@"), _email(key, value)).when(whole(IP), _ip(key, value)).when(whole(SSN), _ssn(key, value))
            .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _date(key, value, "yyyy-MM-dd"))
            .when(value.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), _date(key, value, "dd/MM/yyyy"))
            .when(value.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), _date(key, value, "dd.MM.yyyy"))
            .when((F.length(digits) >= 13) & F.call_function("luhn_check", digits), _card(key, value))
            .when(whole(PHONE.replace(r"\1", r"[.-]")), _phone(key, value)).otherwise(value))


def _pattern(text: Column) -> Column:
    """``ANY`` for one text: its valid card numbers are found as they are, whatever numbers stand beside them."""
    grouped = F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in GROUPED]))
    valid = F.array_distinct(F.filter(grouped, lambda card: F.call_function("luhn_check", F.regexp_replace(card, "[^0-9]", ""))))
    own = lambda cards: F.when(F.size(cards) == 0, F.lit(ANY)).otherwise(
        F.replace(F.lit(_TEMPLATE), F.lit(CARDS), F.concat(F.lit("|(?<![0-9])(?:"), F.array_join(cards, "|"), F.lit(")(?![0-9])"))))
    return _with(valid, own)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and a column ``n_pseudonyms`` of replaced values.

    Texts without personal data, null and empty ones stay as they are. An ``n_pseudonyms`` column
    that is there already is replaced. The key becomes part of the query plan, so keep event logs
    as safe as the key.
    """
    from tallyframe.llm.storage import replacing

    own, secret = F.col(f"`{text}`"), F.lit(key)
    marked = replacing(docs, ["n_pseudonyms"])
    kept = marked.columns
    free = "_" * max(map(len, kept))  # no column's name is as long as this and a word
    pattern, found, new = (F.col(free + name) for name in ("pattern", "found", "new"))
    marked = marked.withColumn(free + "pattern", F.when(own.rlike(ANY), _pattern(own)))
    marked = marked.withColumn(free + "found", F.regexp_extract_all(own, pattern, F.lit(0)))
    marked = marked.withColumn(free + "new", F.transform(found, lambda value: pseudonym(value, secret)))
    changed = F.array_join(F.zip_with(F.split(own, pattern, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    count = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x))
    return marked.select(*[F.when(found.isNull(), own).otherwise(changed).alias(c) if c == text else F.col(f"`{c}`") for c in kept],
                         F.when(found.isNull(), 0).otherwise(count).alias("n_pseudonyms"))
