"""Splitting texts by the Unicode patterns of tokenizers."""

from __future__ import annotations

import re

import regex


class Splitter:
    """The matches of a pattern that may name letters ``\\p{L}`` and numbers ``\\p{N}``."""

    def __init__(self, pattern: str):
        self.anywhere = regex.compile(pattern)
        # ASCII texts split several times faster with the standard library.
        parts, inside = [], False
        for part in re.split(r"(\\p\{[LN]\}|\\.|\[|\])", pattern):
            inside = part == "[" if part in ("[", "]") else inside
            letters = {r"\p{L}": "a-zA-Z", r"\p{N}": "0-9"}.get(part)
            parts.append(part if letters is None else letters if inside else f"[{letters}]")
        self.ascii = re.compile("".join(parts), re.ASCII)

    def pieces(self, text: str) -> list[str]:
        return (self.ascii if text.isascii() else self.anywhere).findall(text)
