"""Export time text to instants.

Export times look like ``2024-01-09 09:00:00 -0800`` (wall time plus the offset the
device used). Text without an offset is the user's local wall time. Everything is
kept as TIMESTAMP_NTZ so results never depend on the session time zone, and
offsets are applied with day-time interval arithmetic, which is zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions.columns import strip_ws

OFFSET_FORM = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2})$"
PLAIN_FORM = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})$"


def shift_minutes(ts: Column, minutes: Column) -> Column:
    """``ts`` plus ``minutes`` (may be negative), independent of the session zone."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("bigint"), F.lit(0))


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier); null if
    either is null. Column subtraction on TIMESTAMP_NTZ is zone-free."""
    return (end - start).cast("interval second").cast("bigint")


def _forms(t: Column) -> dict[str, Column]:
    """Offset-form wall time and offset, and plain-form wall time, of stripped text.

    Both forms are fixed width once the shape regex matches, so the parts are plain
    substrings: ``YYYY-MM-DD HH:MM:SS ±HHMM`` and ``YYYY-MM-DD[ T]HH:MM:SS``.
    """
    off_shape = t.rlike(OFFSET_FORM)
    off_wall = F.when(off_shape, F.substring(t, 1, 19).try_cast("timestamp_ntz"))
    sign = F.when(F.substring(t, 21, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_min = F.when(
        off_shape,
        sign * (F.substring(t, 22, 2).try_cast("int") * 60 + F.substring(t, 24, 2).try_cast("int")),
    )
    plain_wall = F.when(
        t.rlike(PLAIN_FORM), F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8)).try_cast("timestamp_ntz")
    )
    return {"off_wall": off_wall, "off_min": off_min, "plain_wall": plain_wall}


def _resolve(raw: Column, t: Column, off_wall: Column, off_min: Column, plain_wall: Column, user_offset: Column):
    is_offset = off_wall.isNotNull() & (F.abs(off_min) < 1440)
    is_plain = ~is_offset & plain_wall.isNotNull()
    utc = F.when(is_offset, shift_minutes(off_wall, -off_min)).when(is_plain, shift_minutes(plain_wall, -user_offset))
    status = (
        F.when(raw.isNull() | (t == ""), F.lit("missing"))
        .when(is_offset, F.lit("offset"))
        .when(is_plain, F.lit("plain"))
        .otherwise(F.lit("unparseable"))
    )
    return {
        "utc": utc,
        "local": shift_minutes(utc, user_offset),
        "wall": F.when(is_offset, off_wall).when(is_plain, plain_wall),
        "status": status,
        "is_offset": F.coalesce(is_offset, F.lit(False)),
    }


def parse_time_text(text: Column, user_offset_minutes: Column) -> dict[str, Column]:
    """Parse one export time text column (as expressions).

    Returns ``utc``, ``local`` (UTC plus the user's offset), ``wall`` (the written
    wall time), ``status`` (offset, plain, unparseable or missing) and
    ``is_offset``. For several columns of a large table prefer
    ``with_parsed_times``, which evaluates each step once.
    """
    t = strip_ws(text)
    f = _forms(t)
    return _resolve(text, t, f["off_wall"], f["off_min"], f["plain_wall"], user_offset_minutes)


def with_parsed_times(df: DataFrame, names, user_offset: str = "_offset") -> DataFrame:
    """Add ``{n}_utc``, ``{n}_local``, ``{n}_wall``, ``{n}_status`` and
    ``{n}_is_offset`` for each ``{n}_text`` column, in staged projections so that the
    strip and the shape tests run once per value."""
    stripped = df.withColumns({f"_t_{n}": strip_ws(F.col(f"{n}_text")) for n in names})
    staged = {}
    for n in names:
        f = _forms(F.col(f"_t_{n}"))
        staged.update({f"_ow_{n}": f["off_wall"], f"_om_{n}": f["off_min"], f"_pw_{n}": f["plain_wall"]})
    staged_df = stripped.withColumns(staged)
    out = {}
    for n in names:
        r = _resolve(
            F.col(f"{n}_text"), F.col(f"_t_{n}"), F.col(f"_ow_{n}"), F.col(f"_om_{n}"), F.col(f"_pw_{n}"),
            F.col(user_offset),
        )
        out.update({f"{n}_{k}": v for k, v in r.items()})
    temps = [c for n in names for c in (f"_t_{n}", f"_ow_{n}", f"_om_{n}", f"_pw_{n}")]
    return staged_df.withColumns(out).drop(*temps)
