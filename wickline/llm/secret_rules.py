"""Rules for detecting secrets in text."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass


def shannon_entropy(text: str) -> float:
    """Return the entropy of the text's character distribution, in bits per character."""
    return sum(
        count * math.log2(len(text) / count) for count in Counter(text).values()
    ) / len(text)


@dataclass(frozen=True)
class SecretRule:
    """Finds leftmost non-overlapping matches of a pattern, which must be valid in both ``re`` and RE2.

    The secret is the group named ``secret``, or the whole match if there is no such group. A match is dropped if its
    secret is missing, too short or too low in entropy, and the search resumes after it.
    """

    kind: str
    pattern: str
    min_length: int = 1
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield the start and end offsets of each match and of the secret within it."""
        pattern = re.compile(self.pattern, re.ASCII)
        group = pattern.groupindex.get("secret", 0)
        for match in pattern.finditer(text):
            if (
                len(match[group] or "") >= self.min_length
                and shannon_entropy(match[group]) >= self.min_entropy
            ):
                yield *match.span(), *match.span(group)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Rules for publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})+(?:[^-]{0,20}-----END[A-Z ]+-----)?",
    ),
    # The second alternative consumes a run that cannot start a token, which keeps the search time linear.
    SecretRule(
        "jwt", r"\b(?:(?P<secret>eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})|eyJ[\w-]*)"
    ),
    SecretRule(
        "service_token",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[\w-]{20,}",
        24,
        3.0,
    ),
    SecretRule("url_password", r"://[^\s:/@]+:(?P<secret>[^\s/@\[\]]{3,})@"),
    SecretRule(
        "bearer",
        r"\b(?:Bearer|Basic) +(?P<secret>[A-Za-z0-9+/_.=-]{20,})",
        min_entropy=4.0,
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
