"""Detection, validation and format-preserving pseudonymisation rules for each PII type."""

import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from datetime import date, timedelta

from exosift.llm.feistel import FeistelCipher

# Every supported PII value contains a match for this pattern, which is far cheaper to search for.
PII_PREFILTER_PATTERN = "[0-9@]|AKIA"

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS)})"
_DAY_FIRST_SLASHES = r"(?P<day>1[3-9]|[23]\d)/(?P<month>\d\d?)/(?P<year>\d{4})"
_DATE_FORMATS = (
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
    r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})",
    _DAY_FIRST_SLASHES,
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    rf"{_MONTH_NAME} (?P<day>\d\d?), (?P<year>\d{{4}})",
    rf"(?P<day>\d\d?) {_MONTH_NAME} (?P<year>\d{{4}})",
)


def _get_alphabet(character: str) -> str:
    """Return a character's substitutes: its script and category, or itself if not alphanumeric."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block_start = ord(character) & ~127
    category = unicodedata.category(character)
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(c for c in block_chars if unicodedata.category(c) == category)


def _permute_alphanumerics(text: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute letters and digits jointly. Other characters are preserved and have no effect."""
    return "".join(
        cipher.permute_symbols(text, [_get_alphabet(c) for c in text], tweak)
    )


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    prefix, _, tld = value.rpartition(".")
    return f"{_permute_alphanumerics(prefix, cipher, 'email')}.{tld}"


def _pseudonymise_credential(value: str, cipher: FeistelCipher) -> str:
    prefix_end = re.match(r"""AKIA|.*?[=:] *["']?""", value).end()
    return value[:prefix_end] + _permute_alphanumerics(
        value[prefix_end:], cipher, "credential"
    )


def _luhn_digit(payload: str) -> str:
    digits = [int(c) for c in reversed(payload) if c.isdigit()]
    return str(
        -(sum(sum(divmod(2 * d, 10)) for d in digits[::2]) + sum(digits[1::2])) % 10
    )


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    if _luhn_digit(value[:-1]) != value[-1]:
        return None
    payload = value[0] + _permute_alphanumerics(value[1:-1], cipher, f"card{value[0]}")
    return payload + _luhn_digit(payload)


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    country = value[:2]

    def build_iban(account: str) -> str:
        number = int(
            "".join(str(int(c, 36)) for c in f"{account}{country}00" if c != " ")
        )
        return f"{country}{98 - number % 97:02d}{account}"

    if build_iban(value[4:]) != value:
        return None
    return build_iban(_permute_alphanumerics(value[4:], cipher, f"iban{country}"))


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    invalid_ssn_regex = re.compile(r"^(000|666|9)|-00-|0000$")
    if invalid_ssn_regex.search(value):
        return None
    while invalid_ssn_regex.search(
        value := _permute_alphanumerics(value, cipher, "ssn")
    ):
        pass
    return value


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str:
    digit_indices = [i for i, character in enumerate(value) if character.isdigit()]
    national_start = (
        digit_indices[2] if re.match(r"\+[2-9]", value) else digit_indices[-10]
    )
    return value[:national_start] + _permute_alphanumerics(
        value[national_start:], cipher, "phone"
    )


def _pseudonymise_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    parts = value.split(".")
    octets = list(map(int, parts))
    alphabets = [ranges_by_width[len(part)] for part in parts]
    if any(octet not in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ip")))


def _pseudonymise_date(value: str, cipher: FeistelCipher) -> str | None:
    match = next(
        filter(None, (re.fullmatch(pattern, value) for pattern in _DATE_FORMATS))
    )
    has_month_name = match["month"] in _MONTHS
    month = _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        date_value = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    if not _FIRST_DAY <= date_value <= _LAST_DAY:
        return None
    while True:
        day_offset = cipher.permute(
            (date_value - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, "date"
        )
        date_value = _FIRST_DAY + timedelta(day_offset)
        # A slash-separated date is only recognised as day-first when the day is greater than 12.
        if match.re.pattern != _DAY_FIRST_SLASHES or date_value.day > 12:
            break
    is_padded = (
        match["day"][0] == "0"
        if has_month_name
        else len(match["day"] + match["month"]) == 4
    )
    for field in sorted(match.groupdict(), key=match.start, reverse=True):
        replacement = str(getattr(date_value, field)).zfill(2 * is_padded)
        replacement = (
            _MONTHS[date_value.month - 1]
            if has_month_name and field == "month"
            else replacement
        )
        value = value[: match.start(field)] + replacement + value[match.end(field) :]
    return value


def _with_number_boundaries(pattern: str) -> str:
    """Wrap a pattern to match in ASCII mode, and never inside a word or a longer number."""
    return rf"(?a:(?<![^\W_])(?<!\d[.-])(?:{pattern})(?![^\W_]|[.-]\d))"


# PII type -> (pattern, function that returns a match's pseudonym, or None if it is invalid).
_PII_RULES: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"(?<!\w)[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    "credential": (
        r"(?a:\bAKIA[A-Z\d]{16}\b|(?i:password|passwd|secret|token|api[_-]?key)[\"']? *[=:] *[\"']?"
        r"(?=[\w+/-]{0,255}\d)[\w+/-]{8,256}[\"']?)",
        _pseudonymise_credential,
    ),
    "iban": (
        _with_number_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?<=\d)"
        ),
        _pseudonymise_iban,
    ),
    "card": (
        _with_number_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
        ),
        _pseudonymise_card,
    ),
    "ssn": (_with_number_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    "phone": (
        _with_number_boundaries(
            r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            r"|\+1[ .-]?\d{3} ?\d{3} ?\d{4}|\+[2-9](?:[ ()-]{0,2}\d){7,14}"
        ),
        _pseudonymise_phone,
    ),
    "ip_address": (
        _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymise_ip_address,
    ),
    "date": (
        _with_number_boundaries(re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_FORMATS))),
        _pseudonymise_date,
    ),
}

_PII_REGEX = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_RULES.items())
)


def find_pseudonyms(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[str, int, int, str]]:
    """Yield (PII type, start, end, pseudonym) for each valid match in `text`, left to right."""
    position = 0
    while match := _PII_REGEX.search(text, position):
        pseudonym = _PII_RULES[match.lastgroup][1](match[0], cipher)
        if pseudonym is None:
            position = match.start() + 1
        else:
            position = match.end()
            yield match.lastgroup, match.start(), match.end(), pseudonym
