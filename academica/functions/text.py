"""Text expressions for audit payloads, warning reasons and timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def concat_text(*parts: Column | str) -> Column:
    """Concatenate parts, a NULL part counting as empty text.

    Plain ``concat`` would return NULL for the whole value when any part is NULL.
    Numbers are written in plain decimal.
    """
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat_ws("", *cols)


def timestamp_text(col: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' text (24-hour clock)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.date_format(col, TIMESTAMP_TEXT)


def wall_clock(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly this wall-clock time, whatever the time zones.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_date(raw: Column | str) -> Column:
    """Midnight of a date written as YYYY-MM-DD, spaces around it allowed; NULL for any other text."""
    raw = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    return F.when(raw.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.left(raw, F.lit(4)) != "0000"),
                  raw.try_cast("date").cast("timestamp_ntz"))


def registration_payload(student_id: Column | str, course_id: Column | str) -> Column:
    """Audit payload of an enrolment row, in its fixed stored wording.

    'STUDENT ID = <student> ,COURCE ID = <course>', a NULL id as empty text.
    The spelling 'COURCE' is part of the stored format.
    """
    sid = F.col(student_id) if isinstance(student_id, str) else student_id
    cid = F.col(course_id) if isinstance(course_id, str) else course_id
    return concat_text("STUDENT ID = ", sid, " ,COURCE ID = ", cid)


def warning_reason(fail_count: Column | str) -> Column:
    """Warning text 'fail in<count>course', with no blanks: the stored reason format."""
    n = F.col(fail_count) if isinstance(fail_count, str) else fail_count
    return concat_text("fail in", n, "course")
