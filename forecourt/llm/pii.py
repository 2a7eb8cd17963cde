"""Format-preserving PII pseudonymization using a keyed Feistel network built from Spark SQL functions."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.support.columns import let

_FEISTEL_ROUNDS = 10
_SYMBOL = r"[\p{L}0-9]"
_ASCII_SYMBOL = "[0-9A-Za-z]"
# Code point range boundaries. The first list covers digits, uppercase, lowercase and the two Latin-1 lowercase
# ranges; the second separates the digits 0-1 from 2-9.
_SYMBOL_CLASSES = [
    edge
    for first, last in ("09", "AZ", "az", "ßö", "øÿ")
    for edge in (ord(first), ord(last) + 1)
]
_DIGIT_EDGES_AT_TWO = [ord("0"), ord("2"), ord("9") + 1]

# Range boundaries for permuting years, months and days. Days 1-12 and 13-31 are separate ranges, so that
# unambiguous dates such as 28/02/1901 and 02/28/1901 get unambiguous pseudonyms.
_DATE_RANGES = ([1900, 2100], [1, 13], [1, 13, 32])
_IMPOSSIBLE_DATES = 200 * 7
_MONTHS = "January February March April May June July August September October November December".split()
_YEAR = r"((?:19|20)\d\d)"
_MONTH_NAME = f"({'|'.join(_MONTHS)})"
# Supported date formats, as (output pattern, parsing regex, capture group order).
_DATE_FORMATS = [
    ("yyyy-MM-dd", rf"{_YEAR}-(\d\d)-(\d\d)", "ymd"),
    ("yyyy/MM/dd", rf"{_YEAR}/(\d\d)/(\d\d)", "ymd"),
    ("dd.MM.yyyy", rf"(\d\d)\.(\d\d)\.{_YEAR}", "dmy"),
    ("d.M.yyyy", rf"(\d\d?)\.(\d\d?)\.{_YEAR}", "dmy"),
    ("dd/MM/yyyy", rf"(\d\d)/(\d\d)/{_YEAR}", "dmy"),
    ("d/M/yyyy", rf"(\d\d?)/(\d\d?)/{_YEAR}", "dmy"),
    ("d MMMM yyyy", rf"(\d\d?) {_MONTH_NAME} {_YEAR}", "dmy"),
    ("MM/dd/yyyy", rf"(\d\d)/(\d\d)/{_YEAR}", "mdy"),
    ("M/d/yyyy", rf"(\d\d?)/(\d\d?)/{_YEAR}", "mdy"),
    ("MMMM d, yyyy", rf"{_MONTH_NAME} (\d\d?), {_YEAR}", "mdy"),
]

# Country codes keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Calling codes keyed by (min, max) national number length. Other numbers fall back to E.164's 8 to 15 digits.
_CALLING_CODES = {
    (8, 8): "45 47 65 852",
    (8, 9): "32 36 972",
    (8, 10): "64 82",
    (9, 9): "27 31 33 34 40 41 48 56 61 351 380 420 421",
    (9, 10): "20 44 81",
    (10, 10): "7 30 52 57 90 91 98",
    (10, 11): "55 86",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_CASED = r"\p{Ll}\p{Lu}\p{M}"
_DIALLED = r"(?:[ .()-]{0,2}\d)"
_EMAIL_LOCAL_CHAR = rf"[\w.%+{_CASED}-]"
_IBAN_PATTERNS = [
    rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
]
_INTERNATIONAL_PHONE_PATTERNS = [
    rf"(?:{codes.replace(' ', '|')})(?: ?\(0\))?{_DIALLED}{{{min_digits},{max_digits}}}"
    for (min_digits, max_digits), codes in _CALLING_CODES.items()
]
# Detection regex for each kind of PII.
_PII_PATTERNS = {
    "email": rf"(?:{_EMAIL_LOCAL_CHAR}++|\p{{Lo}}++)@(?:[0-9{_CASED}-]++\.(?=[0-9{_CASED}])){{1,126}}[{_CASED}]{{2,}}+",
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBAN_PATTERNS)})",
    "card": r"[2-9]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "date": "|".join(regex for _, regex, _ in _DATE_FORMATS),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
        rf"|\+(?:{'|'.join(_INTERNATIONAL_PHONE_PATTERNS)}|[2-9]{_DIALLED}{{7,14}})"
    ),
}
PII_KINDS = tuple(_PII_PATTERNS)
# Email matches are anchored to the start of a character run, so a long run is scanned only once. Other kinds
# must not be part of a longer word or dotted number, although a date may be followed by a time.
_CANDIDATE = (
    rf"(?:(?<!{_EMAIL_LOCAL_CHAR})(?!\p{{Lo}})|(?=\p{{Lo}})(?<!\p{{Lo}})|\G){_PII_PATTERNS['email']}"
    rf"|(?<!{_ASCII_SYMBOL})(?<!\d\.)(?:{'|'.join(_PII_PATTERNS[kind] for kind in PII_KINDS[1:])})"
    rf"(?:(?=T\d\d:)|(?!{_ASCII_SYMBOL}|\.\d))"
)


def pseudonymize(docs: DataFrame, key: str, *, day_first: bool = True) -> DataFrame:
    """Replace PII in `text` with pseudonyms and list the kind of each replacement in `replaced`.

    A pseudonym is a valid value of the same kind and format. For a given key, equal values map to the same
    pseudonym regardless of punctuation, and distinct values map to distinct pseudonyms.

    | Kind | Validation | Preserved |
    | --- | --- | --- |
    | email | syntax | punctuation and top-level domain; the rest is lowercased |
    | iban | country-specific length and mod-97 checksum | country code and letter positions |
    | card | Luhn checksum | first digit |
    | ssn | issued ranges | whether the area number is below 666 |
    | ip | four octets | number of digits in each octet |
    | date | calendar date, 1900 to 2099 | format and whether the day is above 12; `day_first` disambiguates 03/04/2020 |
    | phone | country-specific length, otherwise E.164 | +1 or +7, otherwise the first two digits |

    When candidates overlap, the leftmost match is used, with ties broken by the order of this table.
    Candidates that fail validation are left unchanged. As with any random permutation, a value maps to itself
    with probability 1/N, where N is the number of values in its format. The query plan contains a digest of
    the key, so treat event logs as equally sensitive. Requires no shuffle or Python UDFs.

    Null and empty texts are returned unchanged, with no replacements. Long texts are scanned in full. Rows
    are processed independently, so duplicate rows and null ids pass through. Other columns are preserved,
    except that an existing `replaced` column is overwritten. Empty input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    pseudonymizer = _Pseudonymizer(key, day_first)
    text = F.col("text").cast("string")

    def apply_replacements(replacements: Column) -> Column:
        rewritten = _interleave(F.split(text, _CANDIDATE), replacements["value"])
        return F.struct(
            rewritten.alias("text"),
            F.array_compact(replacements["kind"]).alias("kinds"),
        )

    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(_CANDIDATE), 0), pseudonymizer.of
    )
    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )
    result = F.when(
        text.rlike("[0-9@]"), let(replacements, apply_replacements)
    ).otherwise(unchanged)
    # Wrap the result in a generator so Catalyst does not re-evaluate it for each reference.
    return docs.withColumn("replaced", F.explode(F.array(result))).withColumns(
        {"text": F.col("replaced.text"), "replaced": F.col("replaced.kinds")}
    )


def feistel_permute(digits: Column, radices: Column, secret: Column) -> Column:
    """Apply a keyed permutation to an array of mixed-radix digits, each less than its radix.

    The even and odd positions form the two Feistel halves. Each round adds a pseudorandom function of one
    half to the other. Rounds are invertible, so distinct inputs never collide.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        def shift_digits(seed: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                shift = F.pmod(F.xxhash64(seed, index), radices[index]) * (
                    (index + round_num) % 2
                )
                return (digit + shift) % radices[index]

            return F.transform(state, shift_digit)

        fixed_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 0)
        message = F.concat_ws(
            "|", secret, round_num, radices.cast("string"), fixed_half.cast("string")
        )
        return let(F.sha2(message, 256), shift_digits)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)),
        digits.cast("array<bigint>"),
        apply_round,
    )


class _Pseudonymizer:
    """Builds pseudonym expressions, with one method per PII kind. Each yields null if validation fails."""

    def __init__(self, key: str, day_first: bool):
        self._secret = hashlib.sha256(key.encode()).hexdigest()
        self._date_layouts = sorted(
            _DATE_FORMATS, key=lambda fmt: (fmt[2] == "mdy") == day_first
        )

    def of(self, value: Column) -> Column:
        """Return a struct of the pseudonym and PII kind, or the original value and a null kind if it is invalid."""

        def build_replacement(kind: str) -> Column:
            def to_struct(pseudonym: Column) -> Column:
                return F.struct(
                    F.coalesce(pseudonym, value).alias("value"),
                    F.when(pseudonym.isNotNull(), kind).alias("kind"),
                )

            return let(getattr(self, kind)(value), to_struct)

        return F.coalesce(
            *[
                F.when(value.rlike(f"^(?:{regex})$"), build_replacement(kind))
                for kind, regex in _PII_PATTERNS.items()
            ]
        )

    def email(self, value: Column) -> Column:
        without_tld = F.regexp_replace(F.lower(value), r"\.[^.]+$", "")
        permuted = _restore_separators(
            without_tld, self._symbols(_strip_separators(without_tld), "email")
        )
        return F.concat_ws(".", permuted, F.substring_index(value, ".", -1))

    def iban(self, value: Column) -> Column:
        compact = _strip_separators(value)
        country = compact.substr(1, 2)
        account = compact.substr(5, 34)

        def build_iban(new_account: Column) -> Column:
            check_digits = 98 - _mod_97(F.concat(new_account, country, F.lit("00")))
            return F.concat(
                country, F.lpad(check_digits.cast("string"), 2, "0"), new_account
            )

        is_valid = F.length(compact).between(15, 34) & (
            _mod_97(F.concat(account, compact.substr(1, 4))) == 1
        )
        return F.when(
            is_valid,
            _restore_separators(value, let(self._symbols(account, "iban"), build_iban)),
        )

    def card(self, value: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            return F.concat(
                payload,
                F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)).cast(
                    "string"
                ),
            )

        digits = _strip_separators(value)
        new_payload = F.concat(
            digits.substr(1, 1),
            self._symbols(F.substring(digits, 2, F.length(digits) - 2), "card"),
        )
        return F.when(
            _luhn_sum(digits) % 10 == 0,
            _restore_separators(value, let(new_payload, append_check_digit)),
        )

    def ssn(self, value: Column) -> Column:
        def encode_field(field: Column, index: Column) -> Column:
            return F.array(
                *[
                    _to_range_digit(field, edges)
                    for edges in ([1, 666, 667, 900], [1, 100], [1, 10_000])
                ]
            )[index]

        permuted = self._permute(
            F.split(value, "-").cast("array<int>"), encode_field, "ssn"
        )
        return let(
            permuted,
            lambda fields: F.format_string(
                "%03d-%02d-%04d", fields[0], fields[1], fields[2]
            ),
        )

    def ip(self, value: Column) -> Column:
        octets = F.split(value, r"\.").cast("array<int>")
        permuted = self._permute(
            octets, lambda octet, _: _to_range_digit(octet, [0, 10, 100, 256]), "ip"
        )
        return F.array_join(permuted.cast("array<string>"), ".")

    def date(self, value: Column) -> Column:
        def to_date(fields: Column) -> Column:
            return F.array_join(fields.cast("array<string>"), "-").try_cast("date")

        def parse_date(pattern: str, regex: str, group_order: str) -> Column:
            year, month, day = (
                F.regexp_extract(value, f"^{regex}$", group_order.index(part) + 1)
                for part in "ymd"
            )
            month = (
                F.array_position(F.lit(_MONTHS), month) if "MMMM" in pattern else month
            )
            date = F.concat_ws("-", year, month, day).try_cast("date")
            fields = F.split(date.cast("string"), "-").cast("array<bigint>")
            return F.when(
                date.isNotNull(),
                F.struct(fields.alias("fields"), F.lit(pattern).alias("pattern")),
            )

        def encode_field(field: Column, index: Column) -> Column:
            return F.array(*[_to_range_digit(field, edges) for edges in _DATE_RANGES])[
                index
            ]

        def cycle_walk(state: Column, _: Column) -> Column:
            # Cycle walking: repeating the permutation until the date is valid gives a permutation of valid dates.
            next_state = let(
                self._permute(state["fields"], encode_field, "date"),
                lambda fields: make_state(fields, to_date(fields)),
            )
            return F.when(state["day"].isNull(), next_state).otherwise(state)

        def make_state(fields: Column, date: Column) -> Column:
            return F.struct(fields.alias("fields"), date.cast("date").alias("day"))

        def permute_date(parsed: Column) -> Column:
            iterations = F.sequence(F.lit(0), F.lit(_IMPOSSIBLE_DATES))
            new_date = F.aggregate(
                iterations, make_state(parsed["fields"], F.lit(None)), cycle_walk
            )["day"]
            return F.when(
                parsed.isNotNull(),
                F.call_function("date_format", new_date, parsed["pattern"]),
            )

        return let(
            F.coalesce(*[parse_date(*fmt) for fmt in self._date_layouts]), permute_date
        )

    def phone(self, value: Column) -> Column:
        def encode_nanp_digit(code_point: Column, index: Column) -> Column:
            # North American (NANP) area codes and exchanges do not begin with 0 or 1.
            return F.when(
                index.isin(0, 3), _to_range_digit(code_point, _DIGIT_EDGES_AT_TWO)
            ).otherwise(_to_range_digit(code_point, _SYMBOL_CLASSES))

        digits = _strip_separators(value)
        prefix_len = F.when(value.startswith("+7"), 1).otherwise(2)
        intl_number = F.concat(
            F.left(digits, prefix_len),
            self._symbols(F.substring(digits, prefix_len + 1, 15), "phone"),
        )
        national_number = self._symbols(
            F.right(digits, F.lit(10)), "phone", encode_nanp_digit
        )
        nanp_number = F.concat(F.left(digits, F.length(digits) - 10), national_number)
        return _restore_separators(
            value, F.when(value.rlike(r"^\+[2-9]"), intl_number).otherwise(nanp_number)
        )

    def _symbols(
        self,
        text: Column,
        kind: str,
        to_digit: Callable[[Column, Column], Column] | None = None,
    ) -> Column:
        """Permute letters and digits. By default, each stays in the character class given by `_to_symbol_digit`."""
        code_points = F.transform(F.split(text, ""), lambda symbol: F.ascii(symbol))
        permuted = self._permute(
            code_points,
            to_digit or (lambda code_point, _: _to_symbol_digit(code_point)),
            kind,
        )
        return F.decode(
            F.unhex(
                F.array_join(
                    F.transform(
                        permuted, lambda code_point: F.lpad(F.hex(code_point), 8, "0")
                    ),
                    "",
                )
            ),
            "UTF-32",
        )

    def _permute(
        self, values: Column, to_digit: Callable[[Column, Column], Column], kind: str
    ) -> Column:
        """Permute an array of numbers, keeping each within the range given by `to_digit(value, index)`."""

        def permute_fields(fields: Column) -> Column:
            permuted = feistel_permute(
                fields["digit"], fields["radix"], F.lit(f"{self._secret}|{kind}")
            )
            return F.zip_with(permuted, fields["low"], lambda digit, low: digit + low)

        return let(F.transform(values, to_digit), permute_fields)


def _to_range_digit(value: Column, edges: Sequence[int]) -> Column:
    """Encode a value as a (digit, low, radix) struct for the half-open range in `edges` that contains it."""

    def encode_in_range(low: int, high: int) -> Column:
        return F.struct(
            (value - low).alias("digit"),
            F.lit(low).alias("low"),
            F.lit(high - low).alias("radix"),
        )

    *lower_ranges, last_range = pairwise(edges)
    return F.coalesce(
        *[
            F.when(value < high, encode_in_range(low, high))
            for low, high in lower_ranges
        ],
        encode_in_range(*last_range),
    )


def _to_symbol_digit(code_point: Column) -> Column:
    """Encode a code point as a digit in its character class. Above Latin-1, classes are aligned ranges of 16."""
    unicode_digit = F.struct(
        (code_point % 16).alias("digit"),
        (code_point - code_point % 16).alias("low"),
        F.lit(16).alias("radix"),
    )
    fixed_digit = F.struct(
        F.lit(0).alias("digit"), code_point.alias("low"), F.lit(1).alias("radix")
    )
    is_unclassified = code_point.between(ord("z") + 1, ord("ß") - 1)
    return (
        F.when(code_point > ord("ÿ"), unicode_digit)
        .when(is_unclassified, fixed_digit)
        .otherwise(_to_range_digit(code_point, _SYMBOL_CLASSES))
    )


def _strip_separators(value: Column) -> Column:
    return F.array_join(F.regexp_extract_all(value, F.lit(_SYMBOL), 0), "")


def _restore_separators(template: Column, symbols: Column) -> Column:
    return _interleave(F.split(template, _SYMBOL), F.split(symbols, ""))


def _interleave(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(
            separators,
            values,
            lambda separator, value: F.concat_ws("", separator, value),
        ),
        "",
    )


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: digit.cast("int") * (1 + index % 2),
    )
    return F.aggregate(
        weighted,
        F.lit(0),
        lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
    )


def _mod_97(symbols: Column) -> Column:
    numbers = F.transform(
        F.split(symbols, ""), lambda symbol: F.conv(symbol, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
