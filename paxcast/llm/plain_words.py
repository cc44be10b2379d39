"""The words of a text as lower-case UTF-8 bytes: ASCII letters are lower-cased, ASCII signs part words."""

from __future__ import annotations

_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def text_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()
