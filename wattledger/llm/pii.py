"""Format-preserving pseudonymization of PII in text, using only Spark built-in functions.

Each value is matched by a regex, validated, and replaced using a keyed permutation of the valid
values of its format. The mapping is therefore consistent across documents and collision-free, and
needs neither a lookup table nor a shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.feistel import FeistelCipher, cycle_walk, let, with_enclosing_range

_MIN_DATE = date(1900, 1, 1)
# The 73,049 days from 1900 to 2099, factored into two radices.
_DAY_RADICES = (17, 4297)
_MONTH = (
    "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?"
    "|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)
_YEAR = r"(?:19|20)\d\d"
_DATE_FIELDS = {
    "yyyy": _YEAR,
    "MMMM": r"(?:\w{4,}|May)",
    "MMM": r"\w{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    ".": r"\.",
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_KEY_PREFIX = r"AKIA|gh[pousr]_"
_SECRET_NAME = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
)
# Only cased letters count as word letters: Chinese and Japanese put no spaces around a value.
_START_BOUNDARY = r"(?<![\p{LC}\p{N}])(?<!\d\.(?=\d))"
_END_BOUNDARY = r"(?![\p{LC}\p{N}]|\.\d)"
# Matches after four digits that start a date, an email address or a card with longer groups.
_OTHER_VALUE = r"[-/]\d\d[-/]|@|[ -]\d{6}[ -]"
# Lowercase Latin, Greek and Cyrillic letters, followed by Hebrew and Arabic letters.
_EMAIL_LETTER_RANGES = ("a-z", "ß-ö", "ø-ÿ", "ā-ž", "ά-ώ", "а-џ", "א-ת", "ء-ي")
# Devanagari, Thai, Hiragana, Katakana, Han and Hangul letters.
_CASELESS_LETTER_RANGES = ("अ-ह", "ก-ฮ", "ぁ-ゖ", "ァ-ヺ", "一-龥", "가-힣")
# Countries whose IBAN length is a multiple of four, keyed by length. No short group marks the end.
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


def _interleave(gaps: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _keep_chars(char_class: str, value: Column) -> Column:
    return F.regexp_replace(value, f"[^{char_class}]", "")


def _transform_preserving_layout(
    value: Column, char_class: str, transform: Callable[[Column], Column]
) -> Column:
    """Transform the characters in ``char_class`` as one string, leaving all others in place."""
    transformed = let(_keep_chars(char_class, value), transform)
    return _interleave(F.split(value, f"[{char_class}]"), F.split(transformed, ""))


def _permute_chars(cipher: FeistelCipher, value: Column, *alphabets: str) -> Column:
    """Permute each character within its own alphabet, an ascending range such as ``a-z``."""
    code_ranges = [(ord(alphabet[0]), ord(alphabet[-1])) for alphabet in alphabets]

    def permute(chars: Column) -> Column:
        fields = F.transform(
            _find_all(chars, "."),
            lambda char: with_enclosing_range(F.ascii(char), code_ranges),
        )
        code_units = F.transform(
            cipher.permute(fields), lambda code: F.lpad(F.hex(code), 4, "0")
        )
        return F.decode(F.unhex(F.array_join(code_units, "")), "UTF-16BE")

    return _transform_preserving_layout(value, "".join(alphabets), permute)


def _transform_after_prefix(
    prefix_pattern: str, value: Column, transform: Callable[[Column], Column]
) -> Column:
    """Preserve the prefix that matches ``prefix_pattern`` and transform the rest of the value."""
    prefix = F.regexp_extract(value, f"^(?:{prefix_pattern})", 0)
    return F.concat(prefix, let(F.substr(value, F.length(prefix) + 1), transform))


def _permute_groups(
    cipher: FeistelCipher, digits: Column, *groups: list[tuple[int, int]]
) -> Column:
    """Permute consecutive digit groups, each specified by the ranges its value must stay within."""
    widths = [len(str(ranges[-1][1])) for ranges in groups]
    fields = [
        with_enclosing_range(
            F.substring(digits, 1 + sum(widths[:i]), widths[i]).cast("int"), ranges
        )
        for i, ranges in enumerate(groups)
    ]
    template = "".join(f"%0{width}d" for width in widths)
    return let(
        cipher.permute(F.array(*fields)),
        lambda numbers: F.format_string(
            template, *(numbers[i] for i in range(len(groups)))
        ),
    )


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _passes_luhn(value: Column) -> Column:
    return _luhn_remainder(_keep_chars("0-9", value)) == 0


def _pseudonymize_card(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a card number, keeping the first (network) digit and recomputing the checksum."""

    def append_check_digit(payload: Column) -> Column:
        return F.concat_ws(
            "", payload, (10 - _luhn_remainder(F.concat(payload, F.lit("0")))) % 10
        )

    def permute_digits(digits: Column) -> Column:
        payload = F.left(digits, F.length(digits) - 1)
        return let(
            _transform_after_prefix(
                r"\d", payload, lambda account: _permute_chars(cipher, account, "0-9")
            ),
            append_check_digit,
        )

    return F.when(
        _passes_luhn(value), _transform_preserving_layout(value, "0-9", permute_digits)
    )


def _iban_remainder(country: Column, check_digits: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat_ws("", remainder, F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(
        F.split(F.concat(account, country, check_digits), ""),
        F.lit(0),
        update_remainder,
    )


def _split_iban(value: Column) -> tuple[Column, Column, Column]:
    account = F.substr(_keep_chars("0-9A-Z", value), F.lit(5))
    return F.substring(value, 1, 2), F.substring(value, 3, 2), account


def _is_valid_iban(value: Column) -> Column:
    return _iban_remainder(*_split_iban(value)) == 1


def _iban_pattern() -> str:
    group = r"(?: ?[A-Z\d]{4})"
    fixed_length = (
        f"(?:{codes})..{group}{{{n // 4 - 1}}}"
        for n, codes in _FULL_GROUP_IBANS.items()
    )
    alternatives = "|".join(
        [*fixed_length, rf"....{group}{{2,7}}(?: ?[A-Z\d]{{1,3}})?"]
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{alternatives})"


def _pseudonymize_iban(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an IBAN, keeping the country code and recomputing the check digits."""
    country, _, account = _split_iban(value)

    def build_iban(new_account: Column) -> Column:
        check_digits = 98 - _iban_remainder(country, F.lit("00"), new_account)
        return F.format_string("%s%02d%s", country, check_digits, new_account)

    pseudonym = let(_permute_chars(cipher, account, "0-9", "A-Z"), build_iban)
    return F.when(
        _is_valid_iban(value),
        _transform_preserving_layout(value, "0-9A-Z", lambda _: pseudonym),
    )


def _pieces(match: Column) -> Column:
    """Split a run of four-character groups into valid card numbers and the text between them.

    Any other match is returned as a single-element array. A year or code before a card number looks
    like its first group, so every group is tested as a possible start.
    """

    def mark_card_start(lookahead: Column) -> Column:
        starts_card = lookahead.rlike(r"^[2-6]\d{3}(?:[ -]\d{4}){3}") & _passes_luhn(
            lookahead
        )
        return F.concat_ws("", F.when(starts_card, "!"), F.substring(lookahead, 1, 5))

    groups = F.transform(
        F.regexp_extract_all(match, F.lit("(?=(.{1,19})).{1,5}"), 1), mark_card_start
    )
    marked_pieces = _find_all(F.array_join(groups, ""), r"!\d{4}(?:.!?\d{4}){3}|[^!]+")
    is_invalid_iban = F.when(match.rlike(r"^[A-Z]{2}\d\d "), ~_is_valid_iban(match))
    needs_split = match.rlike(r"^[\d -]{24,}$") | is_invalid_iban
    pieces = F.transform(marked_pieces, lambda piece: F.replace(piece, F.lit("!")))
    return F.when(needs_split, pieces).otherwise(F.array(match))


def _pseudonymize_ssn(cipher: FeistelCipher, value: Column) -> Column:
    groups = ([(1, 665), (667, 899)], [(1, 99)], [(1, 9999)])
    return _transform_preserving_layout(
        value, "0-9", lambda digits: _permute_groups(cipher, digits, *groups)
    )


def _pseudonymize_north_american_phone(cipher: FeistelCipher, value: Column) -> Column:
    """Permute only the ten national digits, so a number maps the same with or without ``+1``."""
    code_ranges = [(0, 199), (200, 999)]

    def permute_national(digits: Column) -> Column:
        return _permute_groups(cipher, digits, code_ranges, code_ranges, [(0, 9999)])

    return _transform_preserving_layout(
        value,
        "0-9",
        lambda digits: _transform_after_prefix(
            r"1(?=\d{10})", digits, permute_national
        ),
    )


def _pseudonymize_international_phone(cipher: FeistelCipher, value: Column) -> Column:
    return _transform_after_prefix(
        r"\+\d\D*\d", value, lambda rest: _permute_chars(cipher, rest, "0-9")
    )


def _pseudonymize_ipv4(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    ranges = [(0, 9), (10, 99), (100, 255)]
    octets = F.transform(
        F.split(value, r"\."),
        lambda octet: with_enclosing_range(octet.cast("int"), ranges),
    )
    return F.array_join(cipher.permute(octets).cast("array<string>"), ".")


def _ipv6_pattern() -> str:
    """Build a regex for full or compressed public/local addresses, excluding code like ``a::b``."""
    next_hextet = f"(?::{_HEXTET})"
    compressed = f"(?i:[23][0-9a-f]|f[c-f])[0-9A-Fa-f]{{2}}{next_hextet}{{0,5}}:{next_hextet}{{1,6}}"
    return rf"(?=[A-Fa-f:]{{0,38}}\d)(?:{_HEXTET}{next_hextet}{{7}}|{compressed})"


def _pseudonymize_ipv6(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an IPv6 address, keeping leading zeros so compressed forms map consistently."""
    significant_digits = "[1-9A-Fa-f][0-9A-Fa-f]*"
    ranges = [(16**n, 16 ** (n + 1) - 1) for n in range(4)]
    numbers = F.transform(
        _find_all(value, significant_digits), lambda group: F.conv(group, 16, 10)
    )
    groups = F.transform(
        numbers, lambda number: with_enclosing_range(number.cast("int"), ranges)
    )

    def format_hextet(group: Column) -> Column:
        return F.when(value.rlike("[A-F]"), F.hex(group)).otherwise(
            F.lower(F.hex(group))
        )

    return _interleave(
        F.split(value, significant_digits),
        F.transform(cipher.permute(groups), format_hextet),
    )


def _pseudonymize_email(cipher: FeistelCipher, value: Column) -> Column:
    """Lowercase and pseudonymize an address, keeping its TLD. Return null if nothing is permutable."""
    address = F.lower(value)
    alphabets = ("0-9", *_EMAIL_LETTER_RANGES, *_CASELESS_LETTER_RANGES)
    tld = F.substring_index(address, ".", -1)
    without_tld = F.left(address, F.length(address) - F.length(tld))
    pseudonym = F.concat(_permute_chars(cipher, without_tld, *alphabets), tld)
    return F.when(without_tld.rlike(f"[{''.join(alphabets)}]"), pseudonym)


def _pseudonymize_credential(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a secret, keeping its label or issuer prefix. Hex digits map to hex digits."""
    alphabets = ("0-9", "A-F", "G-Z", "a-f", "g-z")
    prefix_pattern = f"(?:{_SECRET_NAME})?(?:{_KEY_PREFIX})?"
    return _transform_after_prefix(
        prefix_pattern, value, lambda secret: _permute_chars(cipher, secret, *alphabets)
    )


def _pseudonymize_date(
    layouts: tuple[str, ...], cipher: FeistelCipher, value: Column
) -> Column:
    """Pseudonymize a date, parsing and formatting it with the first layout that gives a valid date.

    Day/month order is unambiguous only for days after the 12th. Cycle walking keeps the day on the
    same side of that threshold, so the pseudonym parses with the layout it was formatted in.
    """
    n_blocks, block_days = _DAY_RADICES

    def try_parse(layout: str) -> Column:
        day = F.try_to_date(value, layout)
        parsed = F.when(
            day.isNotNull(), F.struct(day.alias("day"), F.lit(layout).alias("layout"))
        )
        return F.when(value.rlike(f"^{_layout_pattern(layout)}$"), parsed)

    def permute_date(day: Column) -> Column:
        offset = F.datediff(day, F.lit(_MIN_DATE))
        block = F.floor(offset / block_days)
        remainder = offset % block_days
        fields = F.array(
            with_enclosing_range(block, [(0, n_blocks - 1)]),
            with_enclosing_range(remainder, [(0, block_days - 1)]),
        )
        new_offset = let(
            cipher.permute(fields),
            lambda permuted: (permuted[0] * block_days + permuted[1]).cast("int"),
        )
        return F.date_add(F.lit(_MIN_DATE), new_offset)

    def build_pseudonym(parsed: Column) -> Column:
        is_unambiguous = F.dayofmonth(parsed["day"]) > 12
        new_day = cycle_walk(
            parsed["day"],
            permute_date,
            lambda day: (F.dayofmonth(day) > 12) == is_unambiguous,
        )
        return F.when(
            parsed.isNotNull(),
            F.call_function("date_format", new_day, parsed["layout"]),
        )

    return let(F.coalesce(*map(try_parse, layouts)), build_pseudonym)


def _layout_pattern(layout: str) -> str:
    """Convert a date layout to a regex that matches dates in that layout."""
    return re.sub(r"\w+|\.", lambda field: _DATE_FIELDS[field[0]], layout)


def _date_layouts(day_first: bool) -> tuple[str, ...]:
    dmy = ("dd/MM/yyyy", "d/M/yyyy")
    mdy = ("MM/dd/yyyy", "M/d/yyyy")
    slash_layouts = dmy + mdy if day_first else mdy + dmy
    month_name_layouts = ("MMMM d, yyyy", "d MMMM yyyy", "MMM d, yyyy", "d MMM yyyy")
    return (
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "dd.MM.yyyy",
        "d.M.yyyy",
        *slash_layouts,
        *month_name_layouts,
    )


@dataclass(frozen=True)
class _PiiFormat:
    """A PII format. ``pseudonym`` returns null for a ``pattern`` match that fails validation.

    ``ends`` is the regex that must match immediately after the value in the text.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[FeistelCipher, Column], Column]
    ends: str = _END_BOUNDARY


def _build_pii_formats(day_first: bool) -> list[_PiiFormat]:
    return [
        _PiiFormat(
            "credential",
            rf"""{_SECRET_NAME}(?=[^\s"']{{0,256}}\d)[^\s"']{{7,}}[^\s"'.,;:)]"""
            rf"|(?:{_KEY_PREFIX})[A-Za-z0-9]{{16,}}",
            _pseudonymize_credential,
            ends="",
        ),
        _PiiFormat(
            "email",
            rf"(?:[\p{{LC}}{''.join(_EMAIL_LETTER_RANGES)}\d._%+-]{{1,64}}+"
            r"|[\p{Lo}\p{Lm}\p{M}]{1,12}+|\p{L})@(?:[\p{L}\p{M}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
            _pseudonymize_email,
            ends="",
        ),
        _PiiFormat("iban", _iban_pattern(), _pseudonymize_iban),
        _PiiFormat(
            "card",
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|(?:\.\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
            _pseudonymize_card,
            ends=rf"(?:(?<=[ -]\d{{4}}[ -]\d{{4}})[ -]\d{{4}}(?!{_OTHER_VALUE}))*{_END_BOUNDARY}",
        ),
        _PiiFormat(
            "ssn",
            r"(?!000|666|9)\d{3}(?!.00)(?:-\d\d-| \d\d )(?!0000)\d{4}",
            _pseudonymize_ssn,
        ),
        _PiiFormat(
            "phone",
            r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?\d{3}[ .-]|[2-9]\d\d[ .-]\d{3}[.-])\d{4}"
            r"|\+1(?: ?\d{3}){2} ?\d{4}|[2-9]\d\d [2-9]\d\d \d{4}",
            _pseudonymize_north_american_phone,
        ),
        _PiiFormat(
            "phone",
            r"\+[2-9](?:[ ()-]{0,2}\d){7,14}",
            _pseudonymize_international_phone,
        ),
        _PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ipv4),
        _PiiFormat("ip", _ipv6_pattern(), _pseudonymize_ipv6),
        _PiiFormat(
            "date",
            rf"{_YEAR}[-/]\d\d[-/]\d\d|\d\d?[./]\d\d?[./]{_YEAR}"
            rf"|{_MONTH} \d\d?, {_YEAR}|\d\d? {_MONTH} {_YEAR}",
            partial(_pseudonymize_date, _date_layouts(day_first)),
            ends=rf"(?:(?=T\d)|{_END_BOUNDARY})",
        ),
    ]


def pseudonymize_text(text: Column, key: str, day_first: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` of PII that were replaced."""
    formats = _build_pii_formats(day_first)
    pii_pattern = (
        _START_BOUNDARY
        + "(?:"
        + "|".join(f"(?:{f.pattern}){f.ends}" for f in formats)
        + ")"
    )

    def build_replacement(value: Column) -> Column:
        def try_format(pii_format: _PiiFormat) -> Column:
            pseudonym = pii_format.pseudonym(FeistelCipher(key, pii_format.kind), value)
            result = F.struct(
                pseudonym.alias("pseudonym"), F.lit(pii_format.kind).alias("kind")
            )
            return F.when(value.rlike(f"^(?:{pii_format.pattern})$"), result)

        return F.struct(
            value.alias("value"), F.coalesce(*map(try_format, formats)).alias("new")
        )

    def join_pieces(pieces: Column) -> Column:
        texts = F.transform(
            pieces, lambda piece: F.coalesce(piece["new"]["pseudonym"], piece["value"])
        )
        return F.array_join(texts, "")

    def apply_replacements(replacements: Column) -> Column:
        replacement_texts = F.transform(replacements, join_pieces)
        rewritten = F.when(
            F.size(replacements) > 0,
            _interleave(F.split(text, pii_pattern), replacement_texts),
        )
        valid = F.filter(
            F.flatten(replacements)["new"],
            lambda result: result["pseudonym"].isNotNull(),
        )
        return F.struct(
            rewritten.otherwise(text).alias("text"), valid["kind"].alias("kinds")
        )

    # Pre-filter: much cheaper than the full pattern, with no false negatives.
    may_match = text.rlike("[0-9@_]") | text.contains("AKIA")
    matches = F.when(may_match, _find_all(text, pii_pattern)).otherwise(F.array())
    replacements = F.transform(
        matches, lambda match: F.transform(_pieces(match), build_replacement)
    )
    return let(replacements, apply_replacements)


def pseudonymize(
    docs: DataFrame, key: str, *, text_col: str = "text", day_first: bool = False
) -> DataFrame:
    """Pseudonymize PII throughout each text, and add ``n_pii`` and ``pii_kinds`` (in text order).

    Card numbers and IBANs must pass checksum validation, and their pseudonyms pass it too. Social
    security numbers, phone numbers and IP addresses stay within their ranges. Valid dates from 1900
    to 2099 map to dates in the same range; ``day_first`` resolves ambiguous ones like 03/04/2020.
    Email addresses and credentials keep each character's class. Letters outside eleven common
    scripts are left unchanged, and an address made up only of such letters is not counted. Values
    that fail validation are left unchanged.

    Anyone with ``key``, or with the query plan containing its subkeys, can reverse the pseudonyms.

    Null texts stay null and report no PII. All rows, including duplicates, and all columns are
    preserved; an existing column with the same name as an added one is overwritten.
    """
    pseudonymized_df = docs.withColumn(
        text_col, pseudonymize_text(F.col(text_col), key, day_first)
    )
    text = F.col(text_col)["text"]
    kinds = F.col(text_col)["kinds"]
    return pseudonymized_df.withColumns(
        {text_col: text, "n_pii": F.size(kinds), "pii_kinds": kinds}
    )
