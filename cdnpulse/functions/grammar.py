"""The access-log grammar and the column expressions that apply it.

A line parses when its lower-cased text contains a match of LOG_PATTERN that
ends at the end of the line (leftmost match, greedy, backtracking). Extra
leading tokens are therefore allowed, while trailing ones are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The access-log pattern (Java/Perl syntax). Groups: 1 ip, 2 url without scheme,
# 3 cache status, 4 delivery tag, 5 node role, 6 status, 7 bytes sent, 8 customer id.
LOG_PATTERN = (
    r'\S+\s+\S+\s+(\d+\.\d+\.\d+\.\d+)\s+\S+\s+"https?://(\S+)"/\S*\s+\S+\s+'
    r'".+"\s+".+"\s+".+"\s+(\S+):(\S+)/\S+(\S)\d{3}\s+(\d+)\s+(\d+)\s+\d+\s+(\S*)$'
)

FIELDS = ("ip", "url", "cache_status", "tag", "node_role", "status", "bytes_text", "cid")

# UNIX_LINES mode makes '.' and '$' treat only '\n' as a line end, as Perl does.
# The lazy prefix makes the first successful start the leftmost one, like find().
_ANCHORED = "(?d)^.*?" + LOG_PATTERN.replace("$", "") + "$"

# A matched line becomes its eight groups, each after a newline. No input line
# holds a newline, so an unmatched line (returned unchanged) has no separator.
_REPLACEMENT = "".join("\n$%d" % (i + 1) for i in range(len(FIELDS)))


# Every match of LOG_PATTERN ends with three digits, then status, bytes sent,
# body bytes and the customer id. Lines without that tail cannot match, so they
# skip the full pattern.
_TAIL_SCREEN = r"(?d)\d{3}\s+\d+\s+\d+\s+\d+\s+\S*$"

# The pattern's fields from the address to the URL, and from the cache token to the end.
_URL = r'"https?://\S+"/\S*\s+'
_ADDRESS = r"\d+\.\d+\.\d+\.\d+\s+"
_CACHE_TO_END = r"\S+:\S+/\S+\S\d{3}\s+\d+\s+\d+\s+\d+\s+\S*$"

# A matching line has eight quotes unless a text holds some. With very many, the three quoted
# fields of the pattern can be tried in too many ways on a line that matches none of them.
_MANY_QUOTES = r'^(?:[^"]*+"){13}'


def broken_field(lowered_line: Column) -> Column:
    """Where a line breaks the grammar: the highest k for which fields k to 14 don't match up to its end.

    Null for a line that matches. A quoted field may start at any quote far enough before its
    end, so it is enough to know the last place where it can end: one search for each field
    finds it, and no combination of places is tried.
    """

    def before_last(text: Column, follows: str) -> Column:
        return F.regexp_extract(text, r'(?d)^(.*)."\s+' + follows, 1)

    ninth = before_last(lowered_line, _CACHE_TO_END)  # the text in which field 9 can start
    eighth = before_last(ninth, '"')
    seventh = before_last(eighth, '"')
    checks = [
        (13, lowered_line, r"\d\s+\S*$"),
        (12, lowered_line, r"\d\s+\d+\s+\S*$"),
        (11, lowered_line, r"\d\s+\d+\s+\d+\s+\S*$"),
        (10, lowered_line, _CACHE_TO_END),
        (9, ninth, '"'),
        (8, eighth, '"'),
        (7, seventh, '"'),
        (6, seventh, r'\S\s+"'),
        (5, seventh, _URL + r'\S+\s+"'),
        (4, seventh, r"\S\s+" + _URL + r'\S+\s+"'),
        (3, seventh, _ADDRESS + r"\S+\s+" + _URL + r'\S+\s+"'),
        (2, seventh, r"\S\s+" + _ADDRESS + r"\S+\s+" + _URL + r'\S+\s+"'),
        (1, seventh, r"\S\s+\S+\s+" + _ADDRESS + r"\S+\s+" + _URL + r'\S+\s+"'),
    ]
    return F.coalesce(*[F.when(~text.rlike("(?d)" + pattern), F.lit(k)) for k, text, pattern in checks])


def split_fields(lowered_line: Column) -> Column:
    """Array of 9 strings (first empty) for a matching line, else a 1-element array.

    One regex pass per line captures all eight groups at once, after a cheap
    screen that only rejects lines the pattern cannot match.
    """
    can_match = F.when(lowered_line.rlike(_MANY_QUOTES), broken_field(lowered_line).isNull())
    full = F.split(F.regexp_replace(lowered_line, _ANCHORED, _REPLACEMENT), "\n", -1)
    return F.when(can_match.otherwise(lowered_line.rlike(_TAIL_SCREEN)), full).otherwise(F.array(lowered_line))


# The same grammar for DuckDB (RE2). RE2 has leftmost-first submatch semantics
# like Perl; its \s lacks the vertical tab, so the class is spelled out.
_WS = r"[\t\n\x0B\f\r ]"
_NWS = r"[^\t\n\x0B\f\r ]"
DUCKDB_LOG_PATTERN = (
    LOG_PATTERN.replace(r"\S", _NWS).replace(r"\s", _WS).replace(r"\d", "[0-9]")
)
