"""Personal values in texts replaced by keyed pseudonyms of the same format.

Each value is permuted within its format by a Feistel network keyed with a
secret: a card number becomes another valid number of the same length, a date
another date, an address another address. Numbers that look like a card's but have
no valid check digit are no card numbers and stay. Equal values get equal
pseudonyms in every document, so links survive, and without the secret nobody can
undo them. Everything is made of Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
BLOCK = 128  # characters that the key stream of a round covers

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DAY, _MONTH, _YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:19|20)\d\d"
MONTH_FIRST = rf"{_MONTH}/(?:1[3-9]|2\d|3[01])/{_YEAR}"  # other dates with slashes are read day first

EMAIL = r"[\p{L}\p{N}._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
DATE = rf"(?<!\d)(?:{_YEAR}-{_MONTH}-{_DAY}|{_DAY}\.{_MONTH}\.{_YEAR}|{_DAY}/{_MONTH}/{_YEAR}|{MONTH_FIRST})(?!\d)"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
TOKEN = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
CARD = r"(?<!\d)\d{4}(?:(?:[ -]?\d{4}){2}(?:[ -]?\d{1,4})?(?:[ -]?\d{1,3})?|[ -]\d{6}[ -]\d{4,5})(?!\d)"
# International numbers have 8 to 15 digits in groups of any size, which end where a date or card number starts.
_ABROAD = rf"\+\d(?:(?![ .-](?:{DATE}|{ADDRESS}|{CARD}))(?:[ .-]|\)[ .-]?)?\(?\d){{7,14}}(?!\d)"
PHONE = rf"{_ABROAD}|" r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)"
SOCIAL = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
# Numbers from one that may start a card number up to the next value of another kind:
# only check digits tell which of them make a card number.
NUMBERS = rf"(?={CARD})\d{{4,19}}(?!\d)(?:(?![ -](?:{'|'.join([EMAIL, DATE, ADDRESS, TOKEN, SOCIAL, PHONE])}))[ -]\d{{1,19}}(?!\d))*+"
PERSONAL = "|".join([EMAIL, DATE, ADDRESS, TOKEN, NUMBERS, SOCIAL, PHONE])

DIGITS = "0123456789"
LETTERS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåæçèéêëìíîïñòóôõöøùúûüýßœ")
FIRST_DAY, DAYS = "1900-01-01", 73_049  # to the end of 2099


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _keyed(secret: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(secret), turn.cast("string"), half.cast("string")), 512)


def _feistel(left: Column, right: Column, step: Callable[[Column, Column, Column], Column]) -> Column:
    """struct(l, r) after an even number of rounds, in each of which one half is
    changed by ``step(half, other half, round)`` and the halves swap."""
    start = F.struct(left.alias("l"), right.alias("r"))
    turns = F.array(*(F.lit(i) for i in range(ROUNDS)))
    return F.aggregate(turns, start, lambda s, i: F.struct(s["r"].alias("l"), step(s["l"], s["r"], i).alias("r")))


def permute_characters(value: Column, secret: str, alphabets: tuple[str, ...]) -> Column:
    """Permute texts of one pattern: each character moves within its alphabet;
    characters of none stay. Values hold up to ``BLOCK`` characters."""

    def step(half: Column, other: Column, turn: Column) -> Column:
        def moved(stream: Column) -> Column:
            def one(i: Column) -> Column:
                char = F.substring(half, i, F.lit(1))
                shift = F.conv(F.substring(stream, 2 * i - 1, F.lit(2)), 16, 10).cast("int")
                out = char
                for alphabet in alphabets:
                    place = F.instr(F.lit(alphabet), char)
                    out = F.when(place > 0, F.substring(F.lit(alphabet), (place - 1 + shift) % len(alphabet) + 1, F.lit(1))).otherwise(out)
                return out

            return F.when(F.length(half) == 0, half).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.length(half)), one), ""))

        return _let(_keyed(secret, turn, other), moved)

    cut = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(F.substring(value, F.lit(1), cut), F.substring(value, cut + 1, F.length(value)), step)
    return _let(halves, lambda s: F.concat(s["l"], s["r"]))


def permute_bits(high: Column, low: Column, bits: int, secret: str) -> Column:
    """struct(l, r): a permutation of pairs of ``bits``-bit numbers, at most 32."""

    def step(half: Column, other: Column, turn: Column) -> Column:
        mask = F.conv(F.substring(_keyed(secret, turn, other), 1, 8), 16, 10).cast("long") % (1 << bits)
        return half.bitwiseXOR(mask)

    return _feistel(high.cast("long"), low.cast("long"), step)


def _fill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits`` in order."""

    def one(i: Column) -> Column:
        char = F.substring(template, i, F.lit(1))
        nth = F.length(F.regexp_replace(F.substring(template, F.lit(1), i), "[^0-9]", ""))
        return F.when(char.between("0", "9"), F.substring(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), one), "")


def luhn(digits: Column) -> Column:
    """Check sum of a number, 0 if its last digit is a valid check digit."""

    def term(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, term), F.lit(0), lambda a, b: a + b) % 10


def _card(value: Column, secret: str) -> Column:
    def check(old: Column) -> Column:
        def finish(body: Column) -> Column:
            return F.concat(body, F.pmod(-luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))

        return _let(permute_characters(F.substring(old, F.lit(1), F.length(old) - 1), secret, (DIGITS,)), finish)

    return _fill(value, _let(F.regexp_replace(value, "[^0-9]", ""), check))


def _cards(value: Column, secret: str) -> Column:
    """``value``, numbers in a row, with the valid card numbers among them changed.
    A card number is written as one to five numbers; four and one are usual."""
    sizes = F.array(*(F.lit(n) for n in (4, 1, 5, 3, 2)))

    def scan(numbers: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            def joined(n: Column) -> Column:
                return F.array_join(F.slice(numbers, i, n), "")

            def valid(n: Column) -> Column:
                return joined(n).rlike(f"^[ -]?{CARD}$") & (luhn(F.regexp_replace(joined(n), "[^0-9]", "")) == 0)

            def take(n: Column) -> Column:
                new = F.when(n.isNull(), F.element_at(numbers, i)).otherwise(_card(joined(n), secret))
                return F.struct(F.concat(state["text"], new).alias("text"), (i + F.coalesce(n, F.lit(1))).alias("next"))

            fitting = F.filter(sizes, lambda n: (i + n <= F.size(numbers) + 1) & valid(n))
            return F.when(i < state["next"], state).otherwise(_let(F.get(fitting, F.lit(0)), take))

        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.size(numbers)), start, step, lambda state: state["text"])

    return _let(F.split(value, r"(?<=\d)(?=[ -])"), scan)


def _phone(value: Column, secret: str) -> Column:
    """The last ten digits are permuted, so a country code before them stays."""

    def national(digits: Column) -> Column:
        code = F.greatest(F.length(digits) - 10, F.lit(0))
        return F.concat(F.substring(digits, F.lit(1), code), permute_characters(F.substring(digits, code + 1, F.lit(10)), secret, (DIGITS,)))

    return _fill(value, _let(F.regexp_replace(value, "[^0-9]", ""), national))


def _address(value: Column, secret: str) -> Column:
    def numbers(octets: Column) -> Column:
        part = [octets[i].cast("long") for i in range(4)]
        new = permute_bits(part[0] * 256 + part[1], part[2] * 256 + part[3], 16, secret)
        return _let(new, lambda s: F.concat_ws(".", *(F.floor(s[h] / 256 if top else s[h] % 256).cast("string") for h in "lr" for top in (True, False))))

    return _let(F.split(value, r"\."), numbers)


def _permute_day(day: Column, secret: str) -> Column:
    """Another day of the range. The first 65,536 days are permuted and then the
    last, which together reach all of them."""

    def block(first: int) -> Callable[[Column], Column]:
        def moved(n: Column) -> Column:
            new = permute_bits(F.floor((n - first) / 256), (n - first) % 256, 8, f"{secret}|{first}")
            return F.when(n.between(first, first + 65_535), _let(new, lambda s: s["l"] * 256 + s["r"] + first)).otherwise(n)

        return moved

    return _let(_let(day.cast("long"), block(0)), block(DAYS - 65_536))


def _day(value: Column, order: str, secret: str) -> Column:
    """The pseudonym of a date written in ``order``, such as d.M.yyyy, with leading
    zeros if ``value`` has them; null if there is no such date."""
    start = F.lit(FIRST_DAY).cast("date")
    padded = order.replace("d", "dd").replace("M", "MM")

    def written(n: Column) -> Column:
        day = F.date_add(start, n.cast("int"))
        return F.when(value.rlike(r"(?<!\d)\d(?!\d)"), F.date_format(day, order)).otherwise(F.date_format(day, padded))

    def moved(n: Column) -> Column:
        new = _permute_day(n, secret)
        if order.startswith("M"):
            # Permuted on until the day is above 12 again, so that the date still reads month first.
            def on(m: Column, _: Column) -> Column:
                return F.when(F.dayofmonth(F.date_add(start, m.cast("int"))) > 12, m).otherwise(_permute_day(m, secret))

            new = F.aggregate(F.sequence(F.lit(1), F.lit(64)), new, on)
        return F.when(n.isNotNull(), _let(new, written))

    return _let(F.datediff(F.try_to_timestamp(value, F.lit(order)).cast("date"), start), moved)


def _date(value: Column, secret: str) -> Column:
    """Impossible dates stay."""
    new = F.when(value.contains("-"), _day(value, "yyyy-M-d", secret)).when(value.contains("."), _day(value, "d.M.yyyy", secret))
    new = new.when(value.rlike(f"^{MONTH_FIRST}$"), _day(value, "M/d/yyyy", secret))
    return F.coalesce(new.otherwise(_day(value, "d/M/yyyy", secret)), value)


def _email(value: Column, secret: str) -> Column:
    """The name, and a host below the last two parts of the domain, change."""
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    domain = F.substring_index(host, ".", -2)
    below = F.substring(host, F.lit(1), F.length(host) - F.length(domain))

    def change(part: Column) -> Column:
        return permute_characters(part, secret, (DIGITS, *LETTERS))

    # Hosts can be longer than what one permutation holds.
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(below) / BLOCK)), lambda i: change(F.substring(below, (i * BLOCK + 1).cast("int"), F.lit(BLOCK))))
    return F.concat(change(name), F.lit("@"), F.array_join(blocks, ""), domain)


def pseudonym(value: Column, secret: str) -> Column:
    """The pseudonym of one personal value."""
    token = F.when(value.rlike("[a-f]"), permute_characters(value, secret, ("0123456789abcdef",)))
    kinds = [
        ("@", _email(value, secret)),
        (f"^(?:{DATE})$", _date(value, secret)),
        (f"^(?:{ADDRESS})$", _address(value, secret)),
        (f"^(?:{TOKEN})$", token.otherwise(permute_characters(value, secret, ("0123456789ABCDEF",)))),
        (r"^\d{4}", _cards(value, secret)),
    ]
    out = _phone(value, secret)
    for pattern, new in reversed(kinds):
        out = F.when(value.rlike(pattern), new).otherwise(out)
    return out


def replace_personal_values(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with all columns; in ``text``, e-mail addresses, phone, valid card and
    social-security numbers, IPv4 addresses, dates and long hexadecimal access
    tokens are replaced by their pseudonyms. Texts without any, null and empty
    texts stay as they are, and so do all other columns and repeated rows."""
    found = "_found" + "_" * max(map(len, docs.columns))
    # Every kind of value has a digit or an at sign, which few texts have.
    marked = docs.withColumn(found, F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))))
    new = F.transform(F.col(found), lambda value: pseudonym(value, secret))
    joined = F.zip_with(F.split("text", PERSONAL, -1), new, lambda between, value: F.concat(between, F.coalesce(value, F.lit(""))))
    return marked.withColumn("text", F.when(F.size(found) > 0, F.array_join(joined, "")).otherwise(F.col("text"))).drop(found)
