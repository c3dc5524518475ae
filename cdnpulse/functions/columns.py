"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdnpulse import config


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(epoch: Column | str, interval: int = config.WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling window holding an epoch-second value."""
    e = col_of(epoch)
    return (e - F.pmod(e, F.lit(interval))).cast("bigint")


def local_wall_clock(epoch: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time of an epoch-second value in a time zone, as TIMESTAMP_NTZ.

    Built from epoch arithmetic, so the session time zone never leaks in.
    """
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=col_of(epoch).cast("decimal(18,6)")
    )
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def format_epoch(epoch: Column | str, fmt: str, tz: str = "UTC") -> Column:
    """Formats an epoch-second value with a datetime pattern in a time zone."""
    return F.date_format(local_wall_clock(epoch, tz), fmt)


def window_label(ctime: Column | str, tz: str = "UTC") -> Column:
    return format_epoch(ctime, config.WINDOW_FORMAT, tz)


def month_label(ctime: Column | str, tz: str = "UTC") -> Column:
    return format_epoch(ctime, config.MONTH_FORMAT, tz)


def day_label(ctime: Column | str, tz: str = "UTC") -> Column:
    return format_epoch(ctime, config.DAY_FORMAT, tz)


def utc_ntz(epoch: Column | str) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall clock of an epoch-second value."""
    return local_wall_clock(epoch, "UTC")


def epoch_micros_of_utc(ts: Column | str) -> Column:
    """Epoch microseconds of a UTC wall-clock TIMESTAMP_NTZ value."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_of(ts))


def url_key(url: Column | str = "url") -> Column:
    """The URL up to its first '?', or all of it."""
    return F.substring_index(col_of(url), "?", 1)


def host(url: Column | str = "url") -> Column:
    """The URL up to its first '/', or all of it; a port stays part of the host."""
    return F.substring_index(col_of(url), "/", 1)


def is_upper(node_role: Column | str = "node_role") -> Column:
    return col_of(node_role) == F.lit(config.UPPER_ROLE)


def is_edge(node_role: Column | str = "node_role") -> Column:
    return ~is_upper(node_role)


def tier(node_role: Column | str = "node_role") -> Column:
    return F.when(is_upper(node_role), F.lit("up")).otherwise(F.lit("edge"))


def status_is_200(status: Column | str = "status") -> Column:
    """Status read as an integer equals 200 ('0200' counts, '200x' does not)."""
    return col_of(status).try_cast("int") == F.lit(200)


def is_error(status: Column | str = "status") -> Column:
    s = col_of(status)
    return s.startswith("4") | s.startswith("5")


def error_slot_condition(kind: str, value: str, status: Column | str = "status") -> Column:
    s = col_of(status)
    return s.startswith(value) if kind == "prefix" else (s == F.lit(value))


def size_class(size: Column | str = "bytes", bounds=config.SIZE_BOUNDS) -> Column:
    """Index of the first class whose inclusive upper bound holds the size, else the last."""
    s = col_of(size)
    expr = F.lit(len(bounds))
    for i in range(len(bounds) - 1, -1, -1):
        expr = F.when(s <= F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def ipv4_number(ip: Column | str = "ip") -> Column:
    """Dotted quad to its 32-bit value as a long; null when any octet exceeds 255.

    Octets are digit runs by the log grammar, so only the range needs a check.
    """
    parts = F.split(col_of(ip), r"\.")
    octets = [F.try_element_at(parts, F.lit(i + 1)).try_cast("bigint") for i in range(4)]
    value = (
        F.shiftleft(octets[0], 24)
        + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8)
        + octets[3]
    )
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    return F.when((F.size(parts) == 4) & in_range, value)


def label_field(label: Column | str, index: int) -> Column:
    """Field `index` (0-based) of a comma-separated label, or '' when it has fewer fields."""
    parts = F.split(col_of(label), ",", -1)
    return F.coalesce(F.try_element_at(parts, F.lit(index + 1)), F.lit(""))


def label_country(label: Column | str = "label") -> Column:
    return F.substring_index(col_of(label), ",", 1)


def area_of(label: Column | str = "label", home: str = config.HOME_COUNTRY, other: str = config.OTHER_AREA) -> Column:
    """The whole label for home-country addresses; `other` for all others, null included."""
    lab = col_of(label)
    return F.when(label_country(lab) == F.lit(home), lab).otherwise(F.lit(other))


def json_pairs(entries: Column, key: str, value: Column | str | list) -> Column:
    """Compact positional JSON of an array of structs: [[key, value], ...].

    `value` names one field, or a list of fields rendered as a nested array.
    Strings are escaped per JSON and non-ASCII text stays as it is.
    """
    if isinstance(value, list):
        def render(x):
            inner = F.array(*[x[v].cast("bigint") for v in value]).cast("variant")
            return F.array(x[key].cast("variant"), inner)
    else:
        def render(x):
            return F.array(x[key].cast("variant"), x[value].cast("variant"))
    return F.to_json(F.transform(entries, render))


def is_blank(line: Column | str = "line") -> Column:
    """Empty, or only ASCII whitespace (space, tab, LF, VT, FF, CR).

    `\\z` is the very end of the text; `$` would also match before a trailing
    Unicode line separator, which is not whitespace here.
    """
    return col_of(line).rlike("^[ \\t\\n\\x0B\\f\\r]*\\z")
