"""Parser for the license scanner's ordered rules, in the format of ``license_rules.txt``."""

import re
from importlib.resources import files
from typing import NamedTuple

VETO = "veto"
# Match confidence for each rule kind, in descending order of priority.
CONFIDENCE = {
    VETO: 0.0,
    "tag": 1.0,
    "url": 0.95,
    "text": 0.95,
    "version": 0.9,
    "name": 0.75,
    "hint": 0.4,
}
# License terms, from least to most restrictive.
TERMS = (
    "none",
    "unknown",
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "restricted",
    "noncommercial",
    "reserved",
)

_MIN_KEYWORD_BYTES = 3
_MACRO = re.compile(r"<\w+>")
_PLACEHOLDER = "\0"
_ATOM = re.compile(r"\\.|\[(?:\\.|[^]])+\]|[.^$]")
_INNERMOST_GROUP = re.compile(r"\([^()]*\)")
_QUANTIFIED_ATOM = re.compile(r".(?:[?*+]|\{[0-9,]*\})+")


class Rule(NamedTuple):
    """A license signature. Its ``pattern`` can only match text that contains its ``keyword``."""

    kind: str
    label: str
    family: str
    terms: str
    pattern: str
    keyword: str

    @property
    def rank(self) -> int:
        """The priority rank of the rule's kind; lower values take precedence."""
        return list(CONFIDENCE).index(self.kind)


def extract_keyword(pattern: str) -> str:
    """Return the longest literal that every match contains, including a match's surrounding spaces."""
    masked = _ATOM.sub(_PLACEHOLDER, f" {pattern} ")
    num_groups = 1
    while num_groups:
        masked, num_groups = _INNERMOST_GROUP.subn(_PLACEHOLDER, masked)
    keyword = max(
        _QUANTIFIED_ATOM.sub(_PLACEHOLDER, masked).split(_PLACEHOLDER), key=len
    )
    if "|" in masked or len(keyword.encode()) < _MIN_KEYWORD_BYTES:
        raise ValueError(
            f"{pattern!r} has no keyword outside its brackets and alternatives"
        )
    return keyword


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the order listed, raising an error if any is invalid."""
    macros, rules = {}, []
    family, terms = "other", "unknown"

    def expand_macros(pattern: str) -> str:
        return _MACRO.sub(lambda match: macros[match[0]], pattern)

    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            family, terms = line.strip("[]").split()
        elif line.startswith("<"):
            name, pattern = line.split(maxsplit=1)
            macros[name] = expand_macros(pattern)
        elif line and not line.startswith("#"):
            kind, label, pattern = line.split(maxsplit=2)
            if kind not in CONFIDENCE or terms not in TERMS:
                raise ValueError(f"unknown kind or terms for the rule {line!r}")
            pattern = re.compile(expand_macros(pattern)).pattern
            rules.append(
                Rule(kind, label, family, terms, pattern, extract_keyword(pattern))
            )
    return rules


def load_default_rules() -> list[Rule]:
    """Load the rules bundled with the package."""
    return parse_rules((files("wardlake.llm") / "license_rules.txt").read_text("utf-8"))
