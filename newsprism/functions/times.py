"""Time parsing and formatting as native column expressions.

All external time text goes through ``try_`` functions so that junk yields null instead
of failing the job under ANSI mode. The session runs in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date 'T' time with seconds, an optional fraction and an optional
# 'Z' or +hh:mm / -hh:mm zone. \z (not $) so that a trailing newline does not match.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"

#: Offsets of the zone names RFC 2822 defines; other names are read as UTC.
RFC2822_ZONES = {
    "GMT": "+00:00", "UT": "+00:00", "UTC": "+00:00",
    "EST": "-05:00", "EDT": "-04:00",
    "CST": "-06:00", "CDT": "-05:00",
    "MST": "-07:00", "MDT": "-06:00",
    "PST": "-08:00", "PDT": "-07:00",
}

#: English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# Optional weekday, day, month abbreviation, four-digit year, hh:mm[:ss], optional zone.
_RFC2822_PATTERN = (r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+"
                    r"(\d{1,2}):(\d{2})(?::(\d{2}))?(?:\s+([+-]\d{4}|[A-Za-z]+))?\s*\z")

#: Western Indonesia time, used for the dashboard's local labels.
JAKARTA = "Asia/Jakarta"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 date-time text to a UTC timestamp; anything else gives null.

    A trailing ``Z`` or ``+hh:mm`` offset is honoured, text without a zone is UTC, and
    impossible dates such as 31 February give null.
    """
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def parse_rfc2822(text: Column | str) -> Column:
    """An RFC 2822 date, as RSS ``pubDate`` carries it, to a UTC timestamp.

    Accepts an optional weekday, day, English month abbreviation (any case), four-digit
    year, ``hh:mm`` or ``hh:mm:ss`` and a zone: ``+hhmm``/``-hhmm``, GMT, UT, UTC or a
    North American name (EST, EDT, CST, CDT, MST, MDT, PST, PDT). Other zone names, and
    a missing zone, read as UTC. Invalid dates, empty and unparseable text give null.
    """
    text = _col(text)

    def group(i: int) -> Column:
        return F.regexp_extract(text, _RFC2822_PATTERN, i)

    month_index = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(group(2)))
    zone = F.upper(group(7))
    zone_map = F.create_map(*[x for k, v in RFC2822_ZONES.items() for x in (F.lit(k), F.lit(v))])
    offset = (F.when(zone.rlike(r"^[+-]\d{4}$"),
                     F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
              .otherwise(F.coalesce(F.element_at(zone_map, zone), F.lit("+00:00"))))
    seconds = F.when(group(6) == "", F.lit("00")).otherwise(group(6))
    iso = F.format_string("%04d-%02d-%02dT%02d:%02d:%s%s",
                          group(3).cast("int"), month_index.cast("int"), group(1).cast("int"),
                          group(4).cast("int"), group(5).cast("int"), seconds, offset)
    return F.when(text.rlike(_RFC2822_PATTERN) & (month_index > 0), F.try_to_timestamp(iso))


def iso_text(ts: Column | str) -> Column:
    """A timestamp as zone-less UTC ISO text with microseconds, as the producers write it."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def local_clock_label(ts: Column | str, tz: str = JAKARTA) -> Column:
    """Local time of day of an instant as ``HH.mm.ss``, the live feed's time label."""
    return F.date_format(F.from_utc_timestamp(_col(ts), tz), "HH.mm.ss")


def hour_label(hour: Column | str) -> Column:
    """``'09:00 - 10:00'`` for hour 9; hour 23 ends at ``24:00``."""
    hour = _col(hour)
    return F.format_string("%02d:00 - %02d:00", hour, hour + 1)


def delay_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, with microseconds, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
