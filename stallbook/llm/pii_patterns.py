"""Regex patterns and validators for structured PII: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Callable, Iterator

# Every pattern runs in linear time, even on long runs of letters or digits.
# To guarantee this, the email pattern also consumes runs that are not followed by a domain.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PREFILTER_PATTERN = "[0-9@]"


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_values = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_values) % 10 == 0
    )


PATTERNS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (EMAIL, lambda found: "@" in found),
    "ip": (IP_ADDRESS, _is_ip_address),
    "card": (CARD, _is_card),
    "phone": (PHONE, lambda found: 9 <= len(_extract_digits(found)) <= 15),
}


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each pattern's leftmost, non-overlapping matches that pass validation."""
    for kind, (pattern, is_valid) in PATTERNS.items():
        if pattern is not EMAIL or "@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
