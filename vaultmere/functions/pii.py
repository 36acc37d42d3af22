"""PII detection and redaction in free text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_replace

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._+-]"


@dataclass(frozen=True)
class PiiKind:
    """A PII type and its regex. `marker` is a substring of every match, used as a cheap prefilter."""

    name: str
    pattern: str
    marker: str = ""

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains at least one match."""
        return text.contains(self.marker) & text.rlike(self.pattern)

    def count_in(self, text: Column) -> Column:
        """Count non-overlapping matches from left to right."""
        return regexp_count(text, lit(self.pattern))

    def redact(self, text: Column) -> Column:
        """Replace every match with a placeholder for the PII type, such as `[EMAIL]`."""
        return regexp_replace(text, self.pattern, f"[{self.name.upper()}]")


PII_KINDS = (
    # Anchor email matches to the start of a word or the end of the previous match. An
    # unanchored pattern finds the same matches but takes quadratic time on long words.
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9.-]+[.][A-Za-z]{{2,}}",
        "@",
    ),
    PiiKind("phone", r"\+1-\d{3}-\d{3}-\d{4}", "+1-"),
    PiiKind("ssn", r"(?<!\d)\d{3}(?:\d{6}|-\d{2}-\d{4})(?!\d)"),
)
"""Listed in redaction order. Emails come first because their digits may match the other patterns."""


def extract_digits(text: Column | str) -> Column:
    """Keep only ASCII digits, so identifiers match regardless of punctuation."""
    return regexp_replace(text, "[^0-9]", "")
