"""Declared schemas of the record tables as the jobs receive them.

Raw tables are read with these schemas, never inferred.  ``REQUIRED`` lists the
columns that must hold a value, ``BYTE_LIMITS`` the text columns with a byte
limit in UTF-8, and ``FOREIGN_KEYS`` the references between tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "professor": _schema(("id", L), ("name", S), ("department", S)),
    "course": _schema(("id", L), ("name", S), ("credit_hours", I),
                      ("prerequisite_course_id", L), ("professor_id", L)),
    "exam": _schema(("id", L), ("course_id", L), ("exam_date", TS), ("exam_type", S)),
    "student": _schema(("id", L), ("name", S), ("academic_status", S), ("total_credits", I)),
    "registration": _schema(("id", L), ("student_id", L), ("course_id", L)),
    "exam_result": _schema(("id", L), ("registration_id", L), ("score", S), ("grade", I),
                           ("status", S)),
    "student_warning": _schema(("id", L), ("student_id", L), ("warning_reason", S),
                               ("warning_date", TS)),
    "register_change": _schema(("change_id", L), ("op", S), ("registration_id", L),
                               ("student_id", L), ("course_id", L), ("ts", TS)),
    "grade_update": _schema(("batch_id", L), ("submitted_at", TS),
                            ("result_ids", T.ArrayType(L, True)),
                            ("grades", T.ArrayType(I, True))),
    "session_snapshot": _schema(("snapshot_ts", TS), ("inst_id", L), ("sid", L), ("serial", L),
                                ("status", S), ("username", S), ("blocking_session", L)),
    "db_account": _schema(("username", S), ("account_status", S), ("created", TS)),
    "result_period": _schema(("result_id", L), ("period_start", S)),
    "privilege_grant": _schema(("grantee", S), ("privilege", S), ("admin_option", S)),
}

# Audit trail rows as stored: the audited table, the operation and the before
# and after payloads as text.
AUDIT_TRAIL = _schema(("audit_id", L), ("table_name", S), ("operation", S), ("old_data", S),
                      ("new_data", S), ("logged_at", TS))

# Loaded exam results as stored: the score as a number, and its letter.
GRADED_RESULT = _schema(("id", L), ("registration_id", L), ("score", I), ("grade", I), ("status", S),
                        ("letter_grade", S))

# The primary key of each record table.
PRIMARY_KEYS: dict[str, str] = {
    "student": "id", "professor": "id", "course": "id", "registration": "id",
    "exam": "id", "exam_result": "id", "student_warning": "id",
}

# Columns that must hold a value (NULL or '' is missing; blanks are a value).
REQUIRED: dict[str, list[str]] = {
    "student": ["id", "name", "academic_status", "total_credits"],
    "professor": ["id", "name", "department"],
    "course": ["id", "name", "credit_hours"],
    "exam": ["id", "exam_date", "exam_type"],
    "student_warning": ["id", "warning_date"],
    "registration": ["id"],
    "exam_result": ["id"],
}

# Byte limits of text columns, counted in UTF-8.
BYTE_LIMITS: dict[str, dict[str, int]] = {
    "student": {"name": 255, "academic_status": 50},
    "professor": {"name": 255, "department": 255},
    "course": {"name": 255},
    "exam": {"exam_type": 50},
    "exam_result": {"status": 50},
    "student_warning": {"warning_reason": 255},
}

# (child table, child column, parent table, parent key)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("course", "prerequisite_course_id", "course", "id"),
    ("course", "professor_id", "professor", "id"),
    ("exam", "course_id", "course", "id"),
    ("registration", "student_id", "student", "id"),
    ("registration", "course_id", "course", "id"),
    ("student_warning", "student_id", "student", "id"),
    ("exam_result", "registration_id", "registration", "id"),
]
