"""Finding credentials in texts, with built-in column expressions alone.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings. Strings that no pattern names are found by how random
they look: a window slides over every long run of key characters, letter
counts are carried from one place to the next, and a run is reported when the
Shannon entropy of its best window reaches the limit for its kind of letters.
Runs on the allow list, such as plain words, are left alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexipi.tables import read_table

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
PIECE = 1000
# Least entropy in bits of the best window, for hexadecimal digits, digits with letters of one case, letters and digits,
# and all key characters. All but the last keep at least 97 % of random keys of 20 characters. Paths and names joined by
# marks reach 3.8, so the last is higher.
LIMITS = {"[0-9a-fA-F]+": 3.0, "[0-9a-z]+": 3.4, "[0-9A-Z]+": 3.4, "[0-9A-Za-z]+": 3.7, ".+": 3.9}
# Runs that are no secrets: without a digit, dates and numbers, words joined by marks, ids in the usual 8-4-4-4-12 form.
ALLOWED = (
    r"^[A-Za-z]?[a-z]*[0-9]{0,4}$", r"^[^0-9]*$", r"^[0-9/_+-]+$", r"^([A-Za-z]{2,}|[0-9]{1,4})([/_+-]+([A-Za-z]{2,}|[0-9]{1,4}))*$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"(?i)example|sample|dummy|placeholder",
)
KINDS = ("assign", "access", "hex", "entropy")
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-"
_SPANS = "array<struct<start:int,kind:int,end:int,found:string>>"


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches of a pattern with their code point ranges.

    What stands between the matches gives their places: each starts where the
    lengths of everything before it end.
    """
    regex = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state.at + F.length(part.gap)
        end = start + F.length(part.found)
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part.found.alias("found"))
        return F.struct(end.cast("int").alias("at"), F.concat(state.spans, F.array(span).cast(_SPANS)).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    found = F.aggregate(F.filter(parts, lambda p: p.found.isNotNull()), first, step, lambda s: s.spans)
    return F.when(F.rlike(text, regex), found).otherwise(F.array().cast(_SPANS))


def best_window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of a string of key characters.

    Strings shorter than the window have 0. The string is looked at in pieces,
    each with the start of the next one, so that every window lies in a piece.
    """
    pieces = F.regexp_extract_all(value, F.lit(f".{{1,{PIECE}}}"), F.lit(0))
    ends = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1))), lambda p: F.left(p, F.lit(window - 1)))
    joined = F.zip_with(pieces, ends, lambda piece, end: F.concat(piece, F.coalesce(end, F.lit(""))))
    return F.array_max(F.transform(joined, lambda piece: _piece_entropy(piece, window)))


def _piece_entropy(value: Column, window: int) -> Column:
    letters = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_ALPHABET), c))
    plus_log = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))

    # How often each letter stands in the window, as one character of a string, of which Spark can replace a single place.
    def count(state: Column, letter: Column) -> Column:
        return F.ascii(F.substring(state.counts, letter, 1)) - 32

    def put(counts: Column, letter: Column, n: Column) -> Column:
        return F.overlay(counts, F.char(n + 32), letter, F.lit(1))

    def step(state: Column, place: Column) -> Column:
        new = F.get(state.letters, place)
        old = F.when(place >= window, F.get(state.letters, place - window)).otherwise(0)
        return F.when(new == old, moved(state, place, state.counts, F.lit(0.0))).otherwise(
            F.when(old > 0, moved(
                state, place, put(put(state.counts, old, count(state, old) - 1), new, count(state, new) + 1),
                gain(count(state, new)) - gain(count(state, old) - 1),
            )).otherwise(moved(state, place, put(state.counts, new, count(state, new) + 1), gain(count(state, new))))
        )

    def gain(before: Column) -> Column:
        return F.get(plus_log, before + 1) - F.get(plus_log, before)

    def moved(state: Column, place: Column, counts: Column, gained: Column) -> Column:
        total = state.total + gained
        # The fewer repeats a full window has, the higher its entropy: log2(window) - total / window.
        least = F.when(place >= window - 1, F.least(state.least, total)).otherwise(state.least)
        return F.struct(state.letters.alias("letters"), counts.alias("counts"), total.alias("total"), least.alias("least"))

    first = F.struct(
        letters.alias("letters"), F.lit(" " * len(_ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
        F.lit(window * math.log2(window)).alias("least"),
    )
    return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), first, step, lambda s: math.log2(window) - s.least / window)


def _looks_random(value: Column, window: int) -> Column:
    limit = F.lit(float("inf"))
    for letters, least in reversed(LIMITS.items()):
        limit = F.when(F.rlike(value, F.lit(f"^{letters}$")), float(least)).otherwise(limit)
    return best_window_entropy(value, window) >= limit


def find_secrets(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), window: int = WINDOW) -> DataFrame:
    """Add ``secrets`` to the ``keep`` columns: spans of all secrets in order of start, then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` (an
    index into ``KINDS``) and ``found``, the matched text. Matches of one kind
    do not overlap. A random-looking run that touches a pattern's match is not
    reported again. A null or empty text has no spans; repeated rows and null
    ids are treated like any others.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    named = F.filter(
        _matches(F.col("_text"), ASSIGNMENT, 0), lambda s: F.length(F.regexp_extract(s.found, ASSIGNMENT, 2)) >= 8
    )
    runs = F.filter(
        _matches(F.col("_text"), CANDIDATE, 3),
        lambda s: ~F.rlike(s.found, F.lit("|".join(f"(?:{a})" for a in ALLOWED))),
    )
    patterns = docs.select(*keep, text.alias("_text")).select(
        *keep, F.concat(named, _matches(F.col("_text"), ACCESS_KEY, 1), _matches(F.col("_text"), HEXADECIMAL, 2)).alias("_base"), runs.alias("_runs")
    )
    apart = F.filter("_runs", lambda r: ~F.exists("_base", lambda b: (b.start < r.end) & (r.start < b.end)))
    random = F.filter(apart, lambda r: _looks_random(r.found, window))
    return patterns.select(*keep, F.sort_array(F.concat("_base", random)).alias("secrets"))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch that spans cover replaced by ``mark``."""
    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        new = F.when(span.start >= state.at, F.concat(state.out, before, F.lit(mark))).otherwise(state.out)
        return F.struct(F.greatest(state.at, span.end).alias("at"), new.alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(secrets, first, step, lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, clean).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("secrets", lambda s: s.kind < 3)
    return found.select(
        "doc_id",
        *map(counted, range(3)),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
