"""Dotted metric-name patterns, as the dashboard writes them, turned into regular expressions.

A pattern has one part per dot-separated segment of a path. In a part, ``*`` matches any
text without a dot, ``{a,b}`` matches any one of the listed words, and other text matches
only itself, case-sensitively. A path matches when every segment matches its part, so it
must have as many segments as the pattern.
"""

from __future__ import annotations

import re


def segment_regex(part: str) -> str:
    out = []
    i = 0
    while i < len(part):
        ch = part[i]
        if ch == "*":
            out.append("[^.]*")
        elif ch == "{" and "}" in part[i:]:
            end = part.index("}", i)
            words = part[i + 1 : end].split(",")
            out.append("(?:" + "|".join(re.escape(w) for w in words) + ")")
            i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "".join(out)


def pattern_regex(pattern: str) -> str:
    """An anchored regex (JVM syntax) for a dotted pattern."""
    parts = _split_segments(pattern)
    return "^" + r"\.".join(segment_regex(p) for p in parts) + r"\z"


def _split_segments(pattern: str) -> list[str]:
    """Split at dots that are not inside a ``{...}`` list."""
    parts, depth, current = [], 0, []
    for ch in pattern:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth = max(depth - 1, 0)
        if ch == "." and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    return parts
