"""Format-preserving pseudonyms for personal data in text.

A value is a row of symbols, each below a modulus of its own: a digit below
10, a letter below 26, an address octet below 256. A Feistel network adds to
each half a keyed hash of the other half, so values are permuted within
their format: equal values get equal pseudonyms in all documents, different
ones stay different, and only the key's owner can undo it.

Only Spark's own functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_ALONE, _END = r"(?<![\w.+-])", r"(?![\w-])"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "date": _ALONE + r"(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})" + _END,
    "address": _ALONE + r"(?:\d{1,3}\.){3}\d{1,3}" + r"(?![\w-]|\.\d)",
    "account": _ALONE + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?" + _END,
    "card": _ALONE + r"\d(?:[ -]?\d){12,18}" + _END,
    "social": _ALONE + r"\d{3}-\d{2}-\d{4}" + _END,
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}" + _END,
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,64})(?![A-Za-z0-9])",
}
#: Length of account numbers by country; others may have any length.
LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: How cards are printed. One row of digits in ten passes the check, so other groupings count only as a whole.
PRINTED = r"^(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{3}){3})$"
_LENGTH = {country: n for n, countries in LENGTHS.items() for country in countries.split()}


def _either() -> str:
    """One pattern for all kinds; {valid} stands for the cards and accounts of a line that pass their check, {odd} for cards in unusual groups.

    No other value runs into one of the former. Numbers printed like an account or
    a card that fail the check are matched too, so no part of them counts as
    a phone number.
    """
    valid = r"(?:{valid})(?!\w)"
    gap = f"(?! {valid})"
    group = f"(?:{gap} ?[A-Z0-9]{{4}})"
    accounts = [
        rf"(?:{countries.replace(' ', '|')})\d{{2}}{group}{{{n // 4 - 1}}}" + (f"{gap} ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
        for n, countries in LENGTHS.items()
    ]
    kinds = {
        **PATTERNS,
        "account": _ALONE + f"(?:{valid}|(?:{'|'.join(accounts)}){_END}|[A-Z]{{2}}\\d{{2}}{group}{{2,7}}{_END})",
        "card": _ALONE + rf"(?:(?:{{odd}})(?!\w)|\d{{4}}(?:{gap}[ -]\d{{4}}){{2}}{gap}[ -]\d{{1,4}}(?!\w))",
        "phone": PATTERNS["phone"].replace("[ .-]", gap + "[ .-]").replace(gap + "[ .-]?", f"(?:{gap}[ .-])?"),
    }
    return r"(?<!\w)(?=[\w.%+(-])(?:" + "|".join(kinds.values()) + ")"


def _permuted(symbols: Column, key: str) -> Column:
    """An array of (x, m) with every x moved to another number below its m."""

    def moved(part: Column, other: Column, turn: Column) -> Column:
        seed = F.array_join(F.transform(other, lambda s: s["x"].cast("string")), ",")

        def add(s: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), i.cast("string"), seed), 256)
            step = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
            return F.struct(F.pmod(s["x"] + step, s["m"]).alias("x"), s["m"].alias("m"))

        return F.transform(part, add)

    half = F.floor(F.size(symbols) / 2).cast("int")
    start = F.struct(
        F.slice(symbols, F.lit(1), half).alias("a"), F.slice(symbols, half + 1, F.size(symbols)).alias("b")
    )
    mixed = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda acc, turn: F.struct(acc["b"].alias("a"), moved(acc["a"], acc["b"], turn).alias("b")),
        lambda acc: F.concat(acc["a"], acc["b"]),
    )
    return mixed


def _symbol(x: Column, m: Column | int) -> Column:
    return F.struct(x.cast("long").alias("x"), (m if isinstance(m, Column) else F.lit(m)).cast("long").alias("m"))


def _text(value: Column, key: str) -> Column:
    """Digits move among digits and letters among letters; all else stays."""
    chars = F.split(value, "")
    base = lambda c: F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).when(c.between("A", "Z"), 65)
    size = lambda c: F.when(c.between("0", "9"), 10).otherwise(26)
    live = F.filter(chars, lambda c: base(c).isNotNull())
    new = _permuted(F.transform(live, lambda c: _symbol(F.ascii(c) - base(c), size(c))), key)
    # The halves changed places an even number of times, so symbol k belongs to character k again.
    return F.aggregate(
        chars, F.struct(F.lit("").alias("out"), F.lit(0).alias("k"), new.alias("new")),
        lambda acc, c: F.struct(
            F.concat(acc["out"], F.when(base(c).isNull(), c).otherwise(F.char(F.get(acc["new"], acc["k"])["x"] + base(c)))).alias("out"),
            (acc["k"] + base(c).isNotNull().cast("int")).alias("k"), acc["new"].alias("new"),
        ),
        lambda acc: acc["out"],
    )


def _secret(value: Column, key: str) -> Column:
    """Hexadecimal keys stay hexadecimal, and cloud access keys keep the letters that mark them."""
    digits = _permuted(F.transform(F.split(value, ""), lambda c: _symbol(F.conv(c, 16, 10), 16)), key)
    return F.when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), _text(F.substring(value, F.lit(5), F.length(value)), key))).otherwise(
        F.array_join(F.transform(digits, lambda s: F.lower(F.hex(s["x"]))), ""))


def _luhn(digits: Column, doubled: int) -> Column:
    """Sum of digits from the right, every second one doubled, starting with place ``doubled``."""
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == doubled, F.floor(c.cast("int") * 2 / 10) + c.cast("int") * 2 % 10).otherwise(c.cast("int"))),
        F.lit(0).cast("long"), lambda a, x: a + x,
    )


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the check digit of the new ones."""
    body = _text(F.substring(value, F.lit(1), F.length(value) - 1), key)
    check = F.pmod(10 - _luhn(F.regexp_replace(body, r"\D", ""), 0) % 10, F.lit(10))
    return F.concat(body, check.cast("string"))


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: _symbol(o.cast("int"), 256))
    return F.array_join(F.transform(_permuted(octets, key), lambda s: s["x"].cast("string")), ".")


def _date(value: Column, key: str) -> Column:
    """Another real date: days to 28 move freely, later days stay in months that have them."""
    iso = value.substr(5, 1) == "-"
    year = F.when(iso, value.substr(1, 4)).otherwise(value.substr(7, 4)).cast("int")
    month = F.when(iso, value.substr(6, 2)).otherwise(value.substr(4, 2)).cast("int")
    day = F.when(iso, value.substr(9, 2)).otherwise(value.substr(1, 2)).cast("int")
    months = (
        F.when(day <= 28, F.sequence(F.lit(1), F.lit(12)))
        .when(month == 2, F.array(F.lit(2)))
        .when(day <= 30, F.array(*map(F.lit, (1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12))))
        .otherwise(F.array(*map(F.lit, (1, 3, 5, 7, 8, 10, 12))))
    )
    leap = (month == 2) & (day == 29)
    new = _permuted(
        F.array(
            _symbol(F.when(leap, F.floor((year - 4) % 100 / 4)).otherwise(year % 100), F.when(leap, 24).otherwise(100)),
            _symbol(F.array_position(months, month) - 1, F.size(months)),
            _symbol(F.when(day <= 28, day - 1).otherwise(0), F.when(day <= 28, 28).otherwise(1)),
        ), key,
    )
    century = year - year % 100
    y = F.when(leap & (year % 100 == 0), year).when(leap, century + 4 + 4 * new[0]["x"]).otherwise(century + new[0]["x"])
    m = F.get(months, new[1]["x"].cast("int"))
    d = F.when(day <= 28, new[2]["x"] + 1).otherwise(day)
    two = lambda c: F.lpad(c.cast("string"), 2, "0")
    y = F.lpad(y.cast("string"), 4, "0")
    return F.when(iso, F.concat_ws("-", y, two(m), two(d))).otherwise(F.concat(two(d), value.substr(3, 1), two(m), value.substr(6, 1), y))


def _is_date(value: Column) -> Column:
    return F.coalesce(F.try_to_date(value, "yyyy-MM-dd"), F.try_to_date(F.translate(value, "/", "."), "dd.MM.yyyy")).isNotNull()


def _account_rest(value: Column) -> Column:
    """The ISO 7064 remainder of an international account number, 1 if it is valid."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    return F.aggregate(
        F.split(turned, ""), F.lit(0).cast("long"),
        lambda a, c: F.when(c.between("0", "9"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97,
    )


def _account(value: Column, key: str) -> Column:
    """Country and length stay, the two check digits follow from the new number."""
    country, body = F.substring(value, 1, 2), _text(F.substring(value, F.lit(5), F.length(value)), key)
    check = 98 - _account_rest(F.concat(country, F.lit("00"), body))
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), body)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; values that fail their validation stay."""
    full = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    digits = F.regexp_replace(value, r"\D", "")
    return (
        F.when(full["email"], F.concat(_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(full["date"], F.when(_is_date(value), _date(value, key)).otherwise(value))
        .when(full["address"], F.when(~F.exists(F.split(value, r"\."), lambda o: o.cast("int") > 255), _address(value, key)).otherwise(value))
        .when(full["account"], F.when(_account_rest(value) == 1, _account(value, key)).otherwise(value))
        .when(full["card"], F.when(_luhn(digits, 1) % 10 == 0, _card(value, key)).otherwise(value))
        .when(full["secret"], _secret(value, key))
        .otherwise(_text(value, key))
    )


NEVER = "(?!)"


def _valid_start(value: Column) -> Column:
    """The longest part of a row of groups, from its first group on, that is a valid card or account; NULL if none is."""
    groups = F.split(value, "(?=[ -])")
    parts = F.transform(F.sequence(F.size(groups), F.lit(1)), lambda n: F.array_join(F.slice(groups, F.lit(1), n), ""))
    lengths = F.create_map(*(F.lit(x) for pair in _LENGTH.items() for x in pair))

    def valid(part: Column) -> Column:
        plain = F.regexp_replace(part, "[ -]", "")
        size = F.length(plain)
        account = (size == F.coalesce(F.try_element_at(lengths, F.substring(plain, 1, 2)), size)) & (size >= 12)
        return F.when(part.rlike("^[A-Z]"), account & (_account_rest(part) == 1)).otherwise((part.rlike(PRINTED) | (part == value)) & (size >= 13) & (_luhn(plain, 1) % 10 == 0))

    return F.get(F.filter(parts, valid), F.lit(0))


def _replaced(lines: Column, key: str) -> Column:
    """Each line with its values replaced, and how many were. No value goes beyond a line."""
    either, numbers = _either(), f"{_ALONE}(?=({PATTERNS['account']}|{PATTERNS['card']}))"

    def checked(line: Column) -> Column:
        starts = F.transform(F.regexp_extract_all(line, F.lit(numbers), F.lit(1)), _valid_start)
        return F.struct(line.alias("line"), F.filter(starts, lambda v: v.isNotNull()).alias("valid"))

    def any_of(values: Column) -> Column:
        # In falling order, a value comes before those that it begins with.
        return F.when(F.size(values) > 0, F.array_join(F.sort_array(F.array_distinct(values), asc=False), "|")).otherwise(NEVER)

    def pattern(x: Column) -> Column:
        printed = lambda v: v.rlike("^[A-Z]") | v.rlike(PRINTED)
        odd = F.replace(any_of(F.filter(x["valid"], lambda v: ~printed(v))), F.lit(" "), F.lit("(?! (?:{valid})(?!\\w)) "))
        own = F.replace(F.replace(F.lit(either), F.lit("{odd}"), odd), F.lit("{valid}"), any_of(F.filter(x["valid"], printed)))
        plain = F.lit(either.replace("{odd}", NEVER).replace("{valid}", NEVER))
        return F.struct(x["line"].alias("line"), F.when(F.size(x["valid"]) > 0, own).when(x["line"].rlike("[0-9@]"), plain).alias("either"))

    def values(x: Column) -> Column:
        found = F.regexp_extract_all(x["line"], F.concat(F.lit("("), x["either"], F.lit(")")), F.lit(1))
        return F.struct(x["line"].alias("line"), x["either"].alias("either"), found.alias("found"))

    def renamed(x: Column) -> Column:
        return F.struct(x["line"].alias("line"), x["either"].alias("either"), x["found"].alias("found"), F.transform(x["found"], lambda v: pseudonym(v, key)).alias("new"))

    def joined(x: Column) -> Column:
        pieces = F.split(x["line"], x["either"], -1)
        line = F.array_join(F.flatten(F.zip_with(pieces, x["new"], lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
        changed = F.size(F.filter(F.zip_with(x["found"], x["new"], lambda a, b: a != b), lambda c: c))
        some = F.size(x["found"]) > 0
        return F.struct(F.when(some, line).otherwise(x["line"]).alias("line"), F.when(some, changed).otherwise(0).alias("n"))

    for step in (checked, pattern, values, renamed, joined):
        lines = F.transform(lines, step)
    return lines


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced``.

    Covers e-mail addresses (the part before the @), real dates, IPv4
    addresses, account numbers and cards with valid check digits, social
    security and phone numbers, and access keys. A card or account is found
    beside other numbers too. NULL and empty texts stay as
    they are. Other columns are kept, whatever their names, but for an old
    ``n_replaced``. Repeated rows and ties are treated alike.
    """
    row = docs.select(F.struct("*").alias("row"), _replaced(F.split("text", "\n", -1), key).alias("lines"))
    text = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
    changed = F.coalesce(F.aggregate("lines", F.lit(0), lambda n, x: n + x["n"]), F.lit(0))
    names = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_replaced"]
    return row.select(*names, changed.alias("n_replaced"))
