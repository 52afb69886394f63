"""Format-preserving PII pseudonymisation using only Spark SQL functions.

Each candidate is validated, parsed into fields, permuted under a secret key and reformatted with
its original separators and recomputed check digits, so the pseudonym passes the same validation.
Equal values get equal pseudonyms across documents, regardless of punctuation, with no mapping
table to store or join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.columns import with_struct_fields, let, named_struct
from equilake.llm.feistel import permute

_NUMBER_START = r"(?<![0-9A-Za-z]|[0-9]\.)"
_NUMBER_END = r"(?![0-9A-Za-z]|\.[0-9])"

# The years 1900 to 2099 span 73,049 days, which factors as 17 * 4,297.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]

_MONTHS = (
    """January February March April May June July August September October November
    December""".split()
)
_MONTH = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS)

# Country codes by IBAN length (ISO 13616).
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_IBAN_OF_KNOWN_LENGTH = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_ANY_IBAN = r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)"

# Matches more digit groups than a card number has. A final group that starts a date or a 4-6-5
# card number is excluded so those patterns can match it.
_DIGIT_GROUPS_PATTERN = r"\d{4}(?:[ -]\d{4}){4,63}(?![-/]\d| \d{6}[ -]\d{4})"
# Four digits plus the trailing separator.
_GROUP_WIDTH = 5


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = "[0-9]") -> Column:
    return _extract_matches(text, pattern).cast("array<long>")


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``values``."""
    parts = F.split(text, pattern)
    values = values.cast("array<string>")
    return F.array_join(
        F.zip_with(parts, values, lambda part, value: F.concat_ws("", part, value)), ""
    )


def _replace_digits(text: Column, digits: Column) -> Column:
    """Replace the digits in ``text`` with those of the string ``digits``, in order."""
    return _replace_matches(text, "[0-9]", _extract_matches(digits, "[0-9]"))


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permute_digits(digits: Column, prefix_len: int, key: Column) -> Column:
    """Permute a digit string, preserving the first ``prefix_len`` digits."""
    prefix = F.left(digits, F.lit(prefix_len))
    rest = _extract_numbers(F.substr(digits, F.lit(prefix_len + 1)))
    permuted = permute(
        rest, F.array_repeat(F.lit(10), F.size(rest)), F.concat(key, prefix)
    )
    return F.concat(prefix, F.array_join(permuted.cast("array<string>"), ""))


def _with_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(index % 2 == 0, doubled).otherwise(digit)

    weighted_digits = F.transform(F.reverse(_extract_numbers(payload)), weight_digit)
    total = F.aggregate(weighted_digits, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _pseudonymise_card(value: Column, key: Column) -> Column:
    """Pseudonymise a Luhn-valid card number, preserving the first digit (the card network)."""
    digits = _extract_digits(value)
    payload = F.left(digits, F.length(digits) - 1)
    pseudonym = let(_permute_digits(payload, 1, key), _with_luhn_digit)
    return F.when(
        _with_luhn_digit(payload) == digits, _replace_digits(value, pseudonym)
    )


def _pseudonymise_cards_in_groups(value: Column, key: Column) -> Column:
    """Pseudonymise card numbers within a longer run of digit groups.

    Uses a sliding window of four groups, so a card next to a year or order number is not missed.
    """

    def rewrite_window(groups: Column) -> Column:
        card = F.when(groups.rlike(r"^[1-9].{18}"), _pseudonymise_card(groups, key))
        return F.coalesce(card, groups.substr(1, _GROUP_WIDTH))

    def advance(acc: Column, _: Column) -> Column:
        window = F.substr(value, F.length(acc) + 1, F.lit(4 * _GROUP_WIDTH))
        return F.concat(acc, let(window, rewrite_window))

    pseudonym = F.aggregate(_extract_matches(value, "[0-9]+"), F.lit(""), advance)
    return let(pseudonym, lambda new_value: F.when(new_value != value, new_value))


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    characters = _extract_matches(F.concat(account, country, F.lit("00")), "[0-9A-Z]")
    return F.format_string(
        "%02d", 98 - F.aggregate(characters, F.lit(0), update_remainder)
    )


def _pseudonymise_iban(value: Column, key: Column) -> Column:
    """Pseudonymise an IBAN that passes mod-97, preserving the country code and other letters."""
    country = value.substr(1, 2)
    check_digits = value.substr(3, 2)
    account = F.substr(value, F.lit(5))
    pseudonym = let(
        _replace_digits(
            account,
            _permute_digits(_extract_digits(account), 0, F.concat(key, country)),
        ),
        lambda new_account: F.concat(
            country, _iban_check_digits(country, new_account), new_account
        ),
    )
    return F.when(_iban_check_digits(country, account) == check_digits, pseudonym)


def _pseudonymise_ssn(value: Column, key: Column) -> Column:
    """Pseudonymise an SSN with an area of 1 to 899 (except 666) and a non-zero group and serial."""
    area, group, serial = (
        _extract_numbers(value, "[0-9]+")[index] for index in range(3)
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    fields = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(
        is_valid, let(permute(fields, F.lit([898, 99, 9999]), key), format_ssn)
    )


def _pseudonymise_nanp_phone(value: Column, key: Column) -> Column:
    """Pseudonymise a NANP phone number whose area code and exchange are both at least 200."""
    digits = _extract_digits(value)
    area, exchange = (digits.substr(start, 3).cast("long") - 200 for start in (-10, -7))
    fields = F.array(area, exchange, digits.substr(-4, 4).cast("long"))

    def format_phone(permuted: Column) -> Column:
        country = F.left(digits, F.length(digits) - 10)
        return F.format_string(
            "%s%d%d%04d", country, permuted[0] + 200, permuted[1] + 200, permuted[2]
        )

    pseudonym = let(permute(fields, F.lit([800, 800, 10_000]), key), format_phone)
    return F.when((area >= 0) & (exchange >= 0), _replace_digits(value, pseudonym))


def _pseudonymise_international_phone(value: Column, key: Column) -> Column:
    """Pseudonymise a phone number of 8 to 15 digits, preserving the two-digit region prefix."""
    digits = _extract_digits(value)
    pseudonym = _replace_digits(value, _permute_digits(digits, 2, key))
    return F.when(F.length(digits).between(8, 15), pseudonym)


def _pseudonymise_ipv4(value: Column, key: Column) -> Column:
    """Pseudonymise an IPv4 address whose octets are all at most 255."""
    octets = _extract_numbers(value, "[0-9]+")
    pseudonym = _replace_matches(
        value, "[0-9]+", permute(octets, F.lit([256] * 4), key)
    )
    return F.when(F.array_max(octets) < 256, pseudonym)


def _permute_date(year: Column, month: Column, day: Column, key: Column) -> Column:
    """Permute a date within 1900 to 2099. Return null if it is invalid or out of range."""
    month_start = F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    day_offset = F.datediff(month_start, F.lit(_FIRST_DAY)) + day - 1
    fields = F.array(
        F.floor(day_offset / _DAY_RADICES[1]), day_offset % _DAY_RADICES[1]
    )

    def to_date(permuted: Column) -> Column:
        return F.date_add(
            F.lit(_FIRST_DAY), (permuted[0] * _DAY_RADICES[1] + permuted[1]).cast("int")
        )

    is_valid_month = year.between(1900, 2099) & month.between(1, 12)
    is_valid_date = F.when(
        is_valid_month, day.between(1, F.dayofmonth(F.last_day(month_start)))
    )
    return F.when(
        is_valid_date, let(permute(fields, F.lit(_DAY_RADICES), key), to_date)
    )


def _make_date_pseudonymiser(order: str) -> Callable[[Column, Column], Column]:
    """Build a pseudonymiser for numeric dates with year, month and day in the given order."""
    date_format = " ".join(part * (4 if part == "y" else 2) for part in order)

    def pseudonymise_date(value: Column, key: Column) -> Column:
        def format_date(new_date: Column) -> Column:
            date_parts = F.split(F.date_format(new_date, date_format), " ")
            return F.when(
                new_date.isNotNull(), _replace_matches(value, "[0-9]+", date_parts)
            )

        year, month, day = (
            _extract_numbers(value, "[0-9]+")[order.index(part)] for part in "yMd"
        )
        return let(_permute_date(year, month, day, key), format_date)

    return pseudonymise_date


def _pseudonymise_text_date(value: Column, key: Column) -> Column:
    """Pseudonymise a date with a full or three-letter English month before or after the day."""
    month_name = _extract_matches(value, "[A-Za-z]+")[0]
    numbers = _extract_numbers(value, "[0-9]+")
    month = F.array_position(
        F.lit([name[:3] for name in _MONTHS]), month_name.substr(1, 3)
    )

    def format_date(new_date: Column) -> Column:
        full_name = F.element_at(F.lit(_MONTHS), F.month(new_date))
        new_name = F.when(month_name.isin(_MONTHS), full_name).otherwise(
            full_name.substr(1, 3)
        )
        renumbered = _replace_matches(
            value, "[0-9]+", F.array(F.dayofmonth(new_date), F.year(new_date))
        )
        return F.replace(renumbered, month_name, new_name)

    return let(_permute_date(numbers[1], month, numbers[0], key), format_date)


def _pseudonymise_email(value: Column, key: Column) -> Column:
    """Pseudonymise the local part, mapping letters to same-case letters and digits to digits."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)

    def get_range_start(cp: Column) -> Column:
        letter_start = F.when(cp >= ord("a"), ord("a")).when(cp >= ord("A"), ord("A"))
        return letter_start.otherwise(ord("0"))

    def permute_chars(code_points: Column) -> Column:
        fields = F.transform(code_points, lambda cp: cp - get_range_start(cp))
        radices = F.transform(
            code_points, lambda cp: F.when(cp < ord("A"), 10).otherwise(26)
        )
        permuted = permute(fields, radices, F.concat(key, F.lower(domain)))
        return F.zip_with(
            code_points, permuted, lambda cp, field: F.char(get_range_start(cp) + field)
        )

    code_points = F.transform(
        _extract_matches(local_part, "[0-9A-Za-z]"),
        lambda character: F.ascii(character),
    )
    return F.concat(
        _replace_matches(local_part, "[0-9A-Za-z]", let(code_points, permute_chars)),
        F.lit("@"),
        domain,
    )


class PiiFormat(NamedTuple):
    """A PII kind, its regex, and a keyed pseudonymiser that returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]


def _make_numeric_format(
    kind: str, pattern: str, pseudonymiser: Callable[[Column, Column], Column]
) -> PiiFormat:
    return PiiFormat(
        kind, f"(?=[0-9A-Z+(]){_NUMBER_START}(?:{pattern}){_NUMBER_END}", pseudonymiser
    )


# Order matters: the first format that matches and validates is used, so 03/04/2020 is March 4.
FORMATS = (
    PiiFormat(
        "email",
        r"(?<!\w)\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    _make_numeric_format(
        "iban",
        rf"(?=[A-Z]{{2}}\d\d)(?:{_IBAN_OF_KNOWN_LENGTH}|{_ANY_IBAN})",
        _pseudonymise_iban,
    ),
    _make_numeric_format("card", _DIGIT_GROUPS_PATTERN, _pseudonymise_cards_in_groups),
    _make_numeric_format(
        "card",
        r"[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    _make_numeric_format("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    _make_numeric_format(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+1(?: ?\d{3}){2} ?\d{4}",
        _pseudonymise_nanp_phone,
    ),
    _make_numeric_format(
        "phone", r"\+[1-9](?:[ .()-]{0,2}\d){7,14}", _pseudonymise_international_phone
    ),
    _make_numeric_format("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ipv4),
    PiiFormat(
        "date",
        _NUMBER_START + r"\d{4}[-/.]\d\d?[-/.]\d\d?(?!\.?\d)",
        _make_date_pseudonymiser("yMd"),
    ),
    _make_numeric_format("date", r"\d\d?/\d\d?/\d{4}", _make_date_pseudonymiser("Mdy")),
    _make_numeric_format(
        "date", r"\d\d?[-/.]\d\d?[-/.]\d{4}", _make_date_pseudonymiser("dMy")
    ),
    _make_numeric_format(
        "date",
        rf"(?:\d\d? (?:{_MONTH})\.?|(?:{_MONTH})\.? \d\d?),? \d{{4}}",
        _pseudonymise_text_date,
    ),
)


def pseudonymise(
    docs: DataFrame,
    key: str | Column,
    formats: Sequence[PiiFormat] = FORMATS,
    text: str = "text",
) -> DataFrame:
    """Pseudonymise PII in column ``text`` and list the kinds found, in order, as ``pii_kinds``.

    Invalid candidates and all other text are left unchanged. Null text stays null, with an empty
    list. No shuffle is required. Anyone with the key can reverse the pseudonyms, and a key passed
    as a string appears in query plans, so protect those too or pass the key as a column.
    """
    combined_pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)

    def pseudonymise_match(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            replacement = let(
                fmt.pseudonym(value, F.concat(F.lit(key), F.lit(f"|{fmt.kind}|"))),
                lambda new_value: F.when(
                    new_value.isNotNull(),
                    named_struct(kind=F.lit(fmt.kind), value=new_value),
                ),
            )
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), replacement)

        unchanged = named_struct(kind=F.lit(None).cast("string"), value=value)
        return F.coalesce(*map(try_format, formats), unchanged)

    def build_result(new_text: Column, kinds: Column) -> Column:
        return named_struct(**{text: new_text, "pii_kinds": kinds})

    original = F.col(text)
    replaced = let(
        F.transform(_extract_matches(original, combined_pattern), pseudonymise_match),
        lambda replacements: build_result(
            _replace_matches(original, combined_pattern, replacements["value"]),
            F.array_compact(replacements["kind"]),
        ),
    )
    passthrough = build_result(original, F.array().cast("array<string>"))
    return with_struct_fields(
        docs, F.when(original.rlike("[0-9@]"), replaced).otherwise(passthrough)
    )
