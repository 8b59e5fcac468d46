"""Plain words of a text: runs of ASCII letters, digits and non-ASCII characters."""

from __future__ import annotations

import re

_PLAIN = bytes(ord(" ") if re.match(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", bytes([c]).lower()) else bytes([c]).lower()[0] for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with A-Z in lower case; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
