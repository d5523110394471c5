"""Regex rules for secret detection. Matches are always reported, regardless of tagger output."""

import re
from collections.abc import Iterator

# Maps each kind to (pattern, minimum value length). The "value" group captures the secret itself.
# Rule order breaks ties between spans with the same start offset.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 18),
    "hex": (r"(?P<value>[0-9a-f]{16,})", 16),
}


def find_rule_matches(text: str, kind: str) -> Iterator[re.Match]:
    """Return a rule's leftmost non-overlapping matches whose value meets the minimum length."""
    pattern, min_length = RULES[kind]
    matches = re.finditer(pattern, text, re.ASCII)
    return (match for match in matches if len(match["value"]) >= min_length)
