"""Token and stop-list patterns.

A token is a maximal run of characters other than the five separators
space, tab, line feed, carriage return and form feed. Other white space
(vertical tab, U+00A0, U+3000) belongs to tokens, and case, punctuation and
Unicode form are kept, so words compare by code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate tokens: space, tab, LF, CR, form feed.
TOKEN_SEPARATORS = " \t\n\r\f"

# Java regular expression for one token.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A stop-word configuration string is split at commas as well.
STOP_LIST_PATTERN = r"[^, \t\n\r\f]+"


def token_array(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(TOKEN_PATTERN), 0)


def split_stop_config(raw: Column | str) -> Column:
    """Distinct pieces of a stop-word configuration string, in first-seen order."""
    raw_col = F.col(raw) if isinstance(raw, str) else raw
    return F.array_distinct(F.regexp_extract_all(raw_col, F.lit(STOP_LIST_PATTERN), 0))


def parse_stop_config(raw: str | None) -> list[str]:
    """The same split done in Python for a configuration string given by a caller."""
    if raw is None:
        return []
    pieces: list[str] = []
    current: list[str] = []
    for ch in raw:
        if ch == "," or ch in TOKEN_SEPARATORS:
            if current:
                pieces.append("".join(current))
                current = []
        else:
            current.append(ch)
    if current:
        pieces.append("".join(current))
    return list(dict.fromkeys(pieces))
