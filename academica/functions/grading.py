"""Column expressions of the grading rules.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The grade bands, tested in this order; the first band whose upper bound the
# score is below wins.  A score that fails every test (90 and above, or NULL)
# gets DEFAULT_TOP.  There is deliberately no 'A' grade.
DEFAULT_BANDS: tuple[tuple[int, str], ...] = (
    (50, "F"),
    (60, "C"),
    (70, "D"),
    (80, "B"),
    (90, "B+"),
)
DEFAULT_TOP = "A+"


def letter_grade(score: Column | str, bands=DEFAULT_BANDS, top: str = DEFAULT_TOP) -> Column:
    """Letter for a numeric score: ordered ``score < bound`` tests, else ``top``.

    A NULL score fails every test and so receives ``top``.
    """
    score = F.col(score) if isinstance(score, str) else score
    expr = None
    for bound, letter in bands:
        cond = score < F.lit(bound)
        expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
    return expr.otherwise(F.lit(top))


def letter_grade_sql(arg: str = "score", bands=DEFAULT_BANDS, top: str = DEFAULT_TOP) -> str:
    """The same rule as a SQL CASE expression over ``arg``."""
    whens = " ".join(f"WHEN {arg} < {bound} THEN '{letter}'" for bound, letter in bands)
    return f"CASE {whens} ELSE '{top}' END"


def register_letter_grade_function(spark: SparkSession, name: str = "letter_grade") -> str:
    """Make the grade rule callable by name from SQL, as ``letter_grade(score)``.

    A SQL function body is inlined by the analyzer, so calls stay JVM-side.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(score INT) RETURNS STRING "
        f"RETURN {letter_grade_sql('score')}")
    return name


def pad_char(col: Column | str, width: int = 2) -> Column:
    """Blank-pad text to a fixed width, as a CHAR(n) column stores it."""
    col = F.col(col) if isinstance(col, str) else col
    return F.rpad(col, width, " ")


# Score text that is an optional '-' and ASCII digits, with blanks around it.
_SCORE_PATTERN = r"\A *(-?[0-9]+) *\z"
_BLANK_PATTERN = r"\A *\z"


def score_is_blank(raw: Column | str) -> Column:
    """True when the score text is NULL, empty or only blanks (a valid NULL score)."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return raw.isNull() | raw.rlike(_BLANK_PATTERN)


def parse_score(raw: Column | str) -> Column:
    """Integer value of score text, NULL when blank or not a plain whole number.

    Leading zeros are accepted; out-of-range values such as 104 or -3 are kept.
    Only ASCII digits count, so full-width and other scripts' digits do not parse.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    digits = F.regexp_extract(raw, _SCORE_PATTERN, 1)
    return F.when(raw.rlike(_SCORE_PATTERN), digits.try_cast("int"))


def score_is_valid(raw: Column | str) -> Column:
    """True when the score text is blank or parses to an integer."""
    return score_is_blank(raw) | parse_score(raw).isNotNull()
