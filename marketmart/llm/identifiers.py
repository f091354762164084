"""Detect personal identifiers (PII) in text and generate format-preserving surrogates.

An identifier's *identity* is its normalised value, independent of separators, case and digit
script. A surrogate is generated per identity and then formatted to match each mention.
"""

import hashlib
import ipaddress
import random
import re
import string
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

# Street keywords, grouped by their position in an address. Surrogates preserve them.
STREET_AFTER_NAME = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Terrace"
STREET_AFTER_NUMBER = "rue|avenue|boulevard|impasse|chemin|quai"
STREET_BEFORE_NAME = "Calle|Avenida|Plaza|Paseo"
STREET_ENDINGS = "straße|strasse|gasse|allee|weg|platz"
STREET_PARTICLES = "de la|de las|de los|del|des|de|du"

_STREET_NAME_PATTERN = r"[A-ZÀ-Þ][a-zß-ÿ]{1,30}(?:[ -][A-ZÀ-Þ][a-zß-ÿ]{1,30}){0,2}"
_TRAILING_NAME_PATTERN = rf"(?:(?:{STREET_PARTICLES}) )?{_STREET_NAME_PATTERN}"
_LEADING_NUMBER_PATTERN = r"(?<![\w.,:/-])[1-9][0-9]{0,4}"
_TRAILING_NUMBER_PATTERN = r"[1-9][0-9]{0,2}[a-z]?(?!\w|[.,:/-][0-9])"
_STREET_WORD_PATTERN = (
    rf"(?i)(\b(?:{STREET_AFTER_NAME}|{STREET_AFTER_NUMBER}|{STREET_BEFORE_NAME}|{STREET_PARTICLES})"
    rf"\b|(?:{STREET_ENDINGS})\b)"
)

# Earlier patterns take precedence when matches overlap. A capture group, if any, is the entity.
PATTERNS = {
    "secret": r"(?i:(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)\w{0,20}[\"']? ?[:=] ?"
    r"[\"']?|bearer )((?=[\w+/=.-]{0,200}\d)[A-Za-z0-9][\w+/=.-]{6,}[\w=])"
    r"|\b(?:AKIA|gh[pousr]_|xox[abpr]-|sk-)((?=[\w-]{0,200}\d)[A-Za-z0-9][\w-]{15,})",
    "email": r"(?<!\w)\w[\w.%+-]{0,127}@[\w-]{1,63}(?:\.[\w-]{1,63})*\.[^\W\d_]{2,}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<!\w)(?<!\d\.)(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\w)",
    "ipv4": r"(?<!\w)(?<!\d\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.\d)",
    "ipv6": r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<![\w+])\+\d(?:[ .-]?\d){7,14}(?!\d)",
    "street": rf"{_LEADING_NUMBER_PATTERN} {_STREET_NAME_PATTERN} (?:{STREET_AFTER_NAME})\b"
    rf"|{_LEADING_NUMBER_PATTERN},? (?:{STREET_AFTER_NUMBER}) {_TRAILING_NAME_PATTERN}\b"
    rf"|\b(?:{STREET_BEFORE_NAME}) {_TRAILING_NAME_PATTERN},? {_TRAILING_NUMBER_PATTERN}"
    rf"|\b[A-ZÄÖÜ][a-zß-ÿ]{{2,30}}(?:{STREET_ENDINGS}) {_TRAILING_NUMBER_PATTERN}",
}
# Every identifier contains one of these characters, so lines without them can be skipped.
PREFILTER_PATTERN = r"[\p{Nd}@:]"
# One- and two-digit country calling codes are listed explicitly; all others have three digits.
CALLING_CODE_PATTERN = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
# After this many collisions, a surrogate may differ in length from its original.
EXACT_ATTEMPTS = 4
EXTENSION_SEPARATOR = " x"
MIN_IBAN_LENGTH = 15
ALPHABETS = [string.digits, "aeiou", "bcdfghjklmnpqrstvwxyz"]
HEX_ALPHABETS = [string.digits, "abcdef"]


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    identity: str


def make_keyed_rng(key: bytes, *seed_parts: object) -> random.Random:
    """Return a deterministic RNG for ``seed_parts`` that cannot be reproduced without the key."""
    derived_key = hashlib.blake2b(key).digest()
    return random.Random(
        hashlib.blake2b(repr(seed_parts).encode(), key=derived_key).digest()
    )


def find_identifiers(line: str) -> Iterator[Mention]:
    """Yield the non-overlapping identifiers in a line, grouped by kind."""
    covered = bytearray(len(line))
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, line):
            start, end = match.span(match.lastindex or 0)
            if kind == "iban":
                end = start + len(_extract_iban(match[0]))
            if not any(covered[start:end]) and (
                identity := _normalise_identifier(kind, line[start:end])
            ):
                covered[start:end] = b"\1" * (end - start)
                yield Mention(start, end, kind, identity)


def _extract_iban(raw_text: str) -> str:
    """Strip trailing words, such as BIC or EUR, that were matched as extra IBAN groups."""
    groups = raw_text.split(" ")
    while len("".join(groups)) >= MIN_IBAN_LENGTH:
        if iban_remainder("".join(groups)) == 1:
            return " ".join(groups)
        groups.pop()
    return raw_text


def _normalise_identifier(kind: str, raw_text: str) -> str | None:
    """Return the normalised identifier, or None if the match fails validation."""
    alnum = "".join(
        str(unicodedata.decimal(char, char)) for char in raw_text if char.isalnum()
    )
    match kind:
        case "email" | "street":
            return "".join(char.lower()[0] for char in raw_text)
        case "iban":
            return alnum if iban_remainder(alnum) == 1 else None
        case "card":
            return alnum if len(alnum) == 16 or luhn_remainder(alnum) == 0 else None
        case "ipv4":
            octets = [int(octet) for octet in raw_text.split(".")]
            return ".".join(map(str, octets)) if max(octets) < 256 else None
        case "ipv6":
            try:
                return ipaddress.IPv6Address(raw_text).compressed
            except ValueError:
                return None
        case "phone":
            return f"+{alnum}" if raw_text.startswith("+") else f"+1{alnum}"
        case "ssn":
            return alnum
    return raw_text


def luhn_remainder(digits: str) -> int:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(number // 10 + number % 10 for number in weighted) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def generate_surrogate(key: bytes, kind: str, identity: str, attempt: int) -> str:
    """Generate a normalised surrogate for an identity; each attempt gives a new candidate.

    Phone numbers and IBANs keep their country code, email addresses their top-level domain, street
    addresses their keywords and cards their network digit. Check digits are valid only if the
    original's are. A directory may list every phone number in a given format, so an extension is
    appended after repeated collisions.
    """
    rng = make_keyed_rng(key, kind, identity, attempt)
    keep_length = attempt < EXACT_ATTEMPTS
    n_extra = max(attempt - EXACT_ATTEMPTS + 1, 0)
    match kind:
        case "email":
            prefix, dot, tld = identity.rpartition(".")
            return scramble("ba" * n_extra + prefix, rng) + dot + tld
        case "street":
            return _generate_street_surrogate(identity, rng, n_extra)
        case "phone":
            code = re.match(CALLING_CODE_PATTERN, identity)[0]
            number = (
                code + str(rng.randint(2, 9)) + scramble(identity[len(code) + 1 :], rng)
            )
            return (
                number
                if keep_length
                else number + EXTENSION_SEPARATOR + scramble("0" * n_extra, rng)
            )
        case "card":
            body = identity[0] + scramble(identity[1:-1], rng)
            return body + str(
                (luhn_remainder(identity) - luhn_remainder(body + "0")) % 10
            )
        case "iban":
            country = identity[:2]
            body = scramble(identity[4:], rng)
            return f"{country}{98 - iban_remainder(country + '00' + body):02}{body}"
        case "ipv4":
            octet_ranges = (
                {1: (1, 9), 2: (10, 99), 3: (100, 255)} if keep_length else {}
            )
            lengths = map(len, identity.split("."))
            return ".".join(
                str(rng.randint(*octet_ranges.get(n, (0, 255)))) for n in lengths
            )
        case "ipv6":
            body = str(rng.randint(2, 3)) + scramble(identity[1:], rng, HEX_ALPHABETS)
            return _normalise_identifier(kind, body) or str(
                ipaddress.IPv6Address(rng.getrandbits(128))
            )
        case "secret" if set(identity) <= set(string.hexdigits):
            return scramble(identity, rng, HEX_ALPHABETS)
    return scramble(
        identity + "0" * (0 if keep_length or kind == "ssn" else attempt), rng
    )


def _generate_street_surrogate(
    address: str, rng: random.Random, extra_digits: int
) -> str:
    def generate_house_number(match: re.Match) -> str:
        lower_bound = 10 ** (len(match[0]) + extra_digits - 1)
        return str(rng.randrange(lower_bound, 10 * lower_bound))

    parts = re.split(_STREET_WORD_PATTERN, address)
    parts[::2] = [scramble(part, rng) for part in parts[::2]]
    return re.sub("[0-9]+", generate_house_number, "".join(parts))


def format_surrogate(surrogate: str, kind: str, original: str) -> str:
    """Format a surrogate with the separators, case and digit script of the original mention."""
    if kind in ("secret", "ipv4", "ipv6"):
        return surrogate.upper() if kind == "ipv6" and original.isupper() else surrogate
    if kind == "email":
        pairs = zip(surrogate, original.rjust(len(surrogate)))
        return "".join(
            char.upper()[0] if orig_char.isupper() else char
            for char, orig_char in pairs
        )
    if kind == "street":
        orig_letters = filter(str.isalpha, original)
        upper_mask = (
            char.isalpha() and next(orig_letters).isupper() for char in surrogate
        )
        return "".join(
            char.upper()[0] if is_upper else char
            for char, is_upper in zip(surrogate, upper_mask)
        )
    number, *extension = surrogate.partition(EXTENSION_SEPARATOR)
    surrogate_chars = [char for char in number if char.isalnum()]
    formatted = []
    for orig_char in reversed(original):
        char = surrogate_chars.pop() if orig_char.isalnum() else orig_char
        formatted.append(
            chr(ord(orig_char) - int(orig_char) + int(char))
            if orig_char.isdecimal()
            else char
        )
    return "".join([*reversed(formatted), *extension])


def scramble(text: str, rng: random.Random, alphabets: list[str] = ALPHABETS) -> str:
    """Replace each letter and digit with a random one of the same class, case and script."""
    return "".join(rng.choice(_get_replacement_chars(char, alphabets)) for char in text)


def _get_replacement_chars(char: str, alphabets: list[str]) -> str:
    if not char.isalnum():
        return char
    if char.isascii():
        alphabet = next(alphabet for alphabet in alphabets if char.lower() in alphabet)
        return alphabet.upper() if char.isupper() else alphabet

    def classify_char(other: str) -> tuple[str, str]:
        return (
            unicodedata.category(other),
            unicodedata.name(other, "").partition(" ")[0],
        )

    block_start = ord(char) // 64 * 64
    char_class = classify_char(char)
    return "".join(
        other
        for other in map(chr, range(block_start, block_start + 64))
        if classify_char(other) == char_class
    )
