"""Finding credentials in texts: known patterns, and strings that look random.

Long strings of an encoding's characters are weighed between two explanations: a
random string in the narrowest encoding that fits, and ordinary text or names, where
neighbouring characters depend on each other.  The ratio of both probabilities bounds
the chance that ordinary text looks so random.  A string must also pass as random: by
the chi-squared statistic of its characters, the runs above and below their mean, and
the correlation of neighbours.  A Benjamini-Hochberg bound, taken separately for each
length class over the whole corpus, keeps the share of false findings below FALSE_SHARE.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.llm.tables import read
from academica.session import checkpoint_root

#: Pattern, group that must have so many characters, and how many.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = [*PATTERNS, "random"]
#: Strings to test: 20 characters or more of an encoding's alphabet.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
FALSE_SHARE = 0.001
#: Encodings, the narrowest first, and their numbers of characters; others have 64.
ENCODINGS = {"[0-9]+": 10, "[0-9a-f]+|[0-9A-F]+": 16, "[a-z]+|[A-Z]+": 26, "[A-Z2-7]+": 32,
             "[a-z0-9]+|[A-Z0-9]+": 36, "[A-Za-z]+": 52, "[A-Za-z0-9]+": 62}
#: Standard deviations from what a random string has that are let pass.
FIT = 4
#: Half bits (in base 36) that the letters a to z cost in English, French, German and
#: Spanish text: first at the beginning of a word, then after each letter from a to z.
LETTER_COSTS = (
    "7b886bdb8gf9b88bc997bccfff bc999fdd8ff8a5bdf7667dgfeh 9fce3ggea8h6fc6ehbcc8hhh9h 8gce7gg44hd9fc6fhbd7bhhhgh "
    "9ddc3ggc6hhcgb5ghcaaagfhfh 8da88ced8gg9b5bcd579bdfbec 8dde7adc5hfafc4eh7c97fhhee 5cde3gca8heae9beha998efhhe "
    "6bce3gda8hebfa8dgba8ceehge ac8c6bddcggbb46dfb76edgghf 2gde3ggechhegccghddcbhhhhh bgde1gee9hhdgbdbhcacchehhh "
    "6fdb4dfe7gh6ec8fgcaaaggh8h 7bee2gge6hhebc88hdbbahhhgh 8c876f7b9ffaca8dda85bdehff bbbaa8ee8ffca4bbf6796edggh "
    "4gec57gdahh7fc7ah6c7chhhbh cgeebggechhegcdghddc1hhhhh 6cbc3fbb8gecb98df899beehcf 9d7c5fd87dgbcc9bdb859hghdh "
    "7ede5gf46hgcfc8eg8a9bffhcb 9cbd4ddd9hg9a6abe898deg7hg 5gee3gge4hhefc8ghddcehhhhh 7gee8gg34hhdga8ghbbcehghhh "
    "6g5e5ggd8hhbbc86c9c7ecgefh acbe7gga8hhbd784hb76eg9hhh 8b9c6fcdaedbbccddba92dhhfd").split()
#: Bits for another character (+/_-), a letter or a digit to follow one of them.
KIND_COSTS = ((3.5, 0.4, 3), (3, 0.25, 5), (2.5, 2.5, 0.6))
#: In strings of both cases, bits for each letter that matches.
CASE_COSTS = {"(?<=[a-z])[a-z]": 0.2, "(?<=[a-z])[A-Z]": 3, "(?<![a-z])[A-Za-z]": 1}
SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """(start, kind, end) of the pattern's matches, in code points; short groups are left out.

    Between the matches lie the pieces of ``split``, so positions add up from lengths.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("group"))
    number = F.lit(KINDS.index(kind))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = (start + F.length(x["hit"])).cast("int")
        one = F.array(F.struct(start.cast("int").alias("start"), number.alias("kind"), end.alias("end")))
        keep = F.length(x["group"]) >= least
        return F.struct(F.coalesce(end, acc["at"]).alias("at"),
                        F.when(keep, F.concat(acc["spans"], one)).otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)
    return F.when(F.regexp_like(text, F.lit(pattern)), walked["spans"]).otherwise(none)


def _pair_costs() -> list[float]:
    """Bits of a symbol (0: +/_-, 1 to 26: letters, 27: digits) after another, at 28 * before + symbol."""
    kind = [0, *[1] * 26, 2]
    own = lambda a, b: (2.0, int(LETTER_COSTS[a % 27][b - 1], 36) / 2 if kind[b] == 1 else 0, math.log2(10))[kind[b]]
    return [KIND_COSTS[kind[a]][kind[b]] + own(a, b) for a in range(28) for b in range(28)]


def _evidence(word: Column) -> Column:
    """p-value of "ordinary text" for a string: small when it looks random."""
    n = F.length(word).cast("double")
    alphabet = F.lit(None)
    for pattern, size in ENCODINGS.items():
        alphabet = F.coalesce(alphabet, F.when(word.rlike(f"^({pattern})$"), float(size)))
    alphabet = F.coalesce(alphabet, F.lit(64.0))
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c).cast("double"))
    total = lambda array, f=lambda x: x: F.aggregate(array, F.lit(0.0), lambda a, x: a + f(x))
    # What the string costs as text, and as a random string of one of the encodings.
    symbols = F.transform(F.split(F.lower(word), ""), lambda c: F.when(c.between("a", "z"), F.ascii(c) - 96)
                          .when(c.between("0", "9"), 27).otherwise(0))
    costs = F.lit(_pair_costs())
    text = F.aggregate(symbols, F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("bits")), lambda a, x: F.struct(
        x.alias("before"), (a["bits"] + costs[a["before"] * 28 + x]).alias("bits")))["bits"]
    cases = sum((F.regexp_count(word, F.lit(p)) * bits for p, bits in CASE_COSTS.items()), F.lit(0.0))
    text += F.when(word.rlike("[a-z]") & word.rlike("[A-Z]"), cases).otherwise(0.0) + 2
    random = n * F.log2(alphabet) + math.log2(len(ENCODINGS) + 1)
    # Pairs of equal characters: the chi-squared statistic is a linear function of them.
    counts = F.transform(F.array_distinct(codes), lambda c: F.size(F.filter(codes, lambda d: d == c)).cast("double"))
    equal, pairs = total(counts, lambda c: c * (c - 1) / 2), n * (n - 1) / 2
    uniform = (equal - pairs / alphabet) / F.sqrt(pairs / alphabet * (1 - 1 / alphabet))
    mean = total(codes) / n
    some = lambda x: F.greatest(x, F.lit(1e-9))                 # one character throughout: no spread, no runs
    spread = some(total(codes, lambda c: (c - mean) * (c - mean)))
    steps = F.zip_with(F.slice(codes, 1, F.length(word) - 1), F.slice(codes, 2, F.length(word) - 1),
                       lambda a, b: F.struct(((a - mean) * (b - mean)).alias("product"),
                                             ((a > mean) != (b > mean)).cast("double").alias("turn")))
    serial = total(steps, lambda s: s["product"]) / spread * F.sqrt(n)
    high = F.size(F.filter(codes, lambda c: c > mean)).cast("double")
    expected = 2 * high * (n - high) / n
    runs = (total(steps, lambda s: s["turn"]) - expected) / F.sqrt(some(expected * (expected - 1) / (n - 1)))
    fits = (uniform < FIT) & (F.abs(serial) < FIT) & (F.abs(runs) < FIT)
    return F.when(fits, F.least(F.pow(F.lit(2.0), random - text), F.lit(1.0))).otherwise(1.0)


def _text_of(spans: Column) -> Column:
    """kind:start:end of spans by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def secrets(docs: DataFrame) -> DataFrame:
    """One row per document: numbers of pattern findings, their digest, and all spans.

    Columns doc_id, n_assign, n_access, n_hex, base_sha256 (of the pattern spans
    as text) and spans, where random strings that overlap no pattern span are
    added.  Spans are kind:start:end in code points, the end exclusive.  NULL and
    empty texts have none; rows that repeat an id are judged each on their own.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    base = [_spans(text, kind, *rule).alias(kind) for kind, rule in PATTERNS.items()]
    tested = F.transform(_spans(text, "random", CANDIDATE), lambda s: F.struct(
        s.alias("span"), F.floor(F.log2(s["end"] - s["start"])).cast("int").alias("size"),
        # Evidence in tenths of powers of ten, rounded towards "ordinary text".
        F.floor(-10 * F.log10(F.greatest(_evidence(F.substring(text, s["start"] + 1, s["end"] - s["start"])),
                                         F.lit(1e-30)))).cast("int").alias("grade")))
    found = docs.select("doc_id", *base, tested.alias("tested")).checkpoint()
    # A row for each length class and grade: a few thousand at most.
    grades = (found.select(F.explode("tested").alias("t")).groupBy("t.size", "t.grade").count()
              .groupBy("size").agg(F.collect_list(F.struct("grade", "count")).alias("all")))
    tally = lambda array: F.aggregate(array, F.lit(0).cast("long"), lambda a, x: a + x["count"])
    passing = F.filter("all", lambda g: F.pow(F.lit(10.0), -g["grade"] / 10) * tally(F.col("all"))
                       <= FALSE_SHARE * tally(F.filter("all", lambda h: h["grade"] >= g["grade"])))
    bounds = grades.select(F.map_from_entries(F.collect_list(F.struct(
        "size", F.coalesce(F.array_min(F.transform(passing, lambda g: g["grade"])), F.lit(1000))))).alias("bounds"))
    all_base = F.concat(*PATTERNS)
    random = F.transform(F.filter("tested", lambda t: (t["grade"] >= F.col("bounds")[t["size"]]) & ~F.exists(
        F.col("base"), lambda b: (b["start"] < t["span"]["end"]) & (t["span"]["start"] < b["end"]))),
        lambda t: t["span"])
    return (found.withColumn("base", all_base).join(F.broadcast(bounds))        # one row
            .select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
                    F.sha2(_text_of(F.col("base")), 256).alias("base_sha256"),
                    _text_of(F.concat("base", random)).alias("spans")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents of a table folder."""
    return secrets(read(spark, folder, "documents"))
