"""Plain Python versions of what the operators count, for comparison."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: null, empty, blank, ties, repeated lines, other scripts, one very long word and a long text.
ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b ",
    "one",
    "a b c d e a b c d e f",
    "x x x x x x x x x x x x x x x",
    "same line here\nsame line here\n\nother line\r\nsame line here",
    "ñandú Éric straße ΑΒΓ 漢字     é #*$%&|<>",
    "w" * 5000,
    "Long text, with 300 words. " * 60,
    "one",
]


def words(text):
    return WORD.findall(text or "")


def quality_counts(text):
    own = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    windows = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
    covered = {k for i in range(len(own) - 4) if windows[tuple(own[i : i + 5])] > 1 for k in range(i, i + 5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(covered)


def base_secrets(text):
    text, found = text or "", []
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found += [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]
