"""Labelled stretches of text: ``(kind, start, end)`` in code points, end exclusive."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def marked_places(text: str, spans: list[Span]) -> bytearray:
    """One byte per character of ``text``: 1 where a span covers it."""
    marked = bytearray(len(text))
    for _, start, end in spans:
        marked[start:end] = b"\x01" * (end - start)
    return marked


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Sorted by start, then by the kinds' own order, then by end."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def spans_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def spans_digest(spans: list[Span]) -> str:
    return hashlib.sha256(spans_text(spans).encode()).hexdigest()
