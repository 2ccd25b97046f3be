"""Find credentials in texts: by how they are written, and by how random they look.

Only Spark's own functions are used, so texts never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import cut_lineage, read_table

#: Written forms: pattern, the group whose length counts, and the least length.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = {"assign": (ASSIGN, 2, 6), "access": ("AKIA[A-Z0-9]{16,}", 0, 20), "hex": ("[0-9a-f]{24,}", 0, 24)}
KINDS = [*FORMS, "random"]

#: Runs that may be encoded random bytes; they must carry at least so many bits.
RUN, LEAST_BITS = "[A-Za-z0-9+/_-]{14,}", 80
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the narrowest on: what a run must look like, and its symbols in order.
ENCODINGS = {
    "decimal": ("^[0-9]+$", DIGITS),
    "hex": ("^[0-9a-f]+$", DIGITS + "abcdef"),
    "upper hex": ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    "lower": ("^[a-z]+$", LOWER),
    "upper": ("^[A-Z]+$", UPPER),
    "base32": ("^[A-Z2-7]+$", UPPER + "234567"),
    "lower base36": ("^[0-9a-z]+$", DIGITS + LOWER),
    "upper base36": ("^[0-9A-Z]+$", DIGITS + UPPER),
    "letters": ("^[A-Za-z]+$", UPPER + LOWER),
    "base64url": ("^[A-Za-z0-9_-]+$", UPPER + LOWER + DIGITS + "-_"),
    "base64": ("", UPPER + LOWER + DIGITS + "+/"),
}
#: The sum of squared test values that one random string in a thousand exceeds (three degrees of freedom).
MOST = 16
#: The expected share of ordinary strings among those reported; lengths from LONGEST on are judged together.
FALSE_SHARE, LENGTH_STEP, LONGEST = 0.05, 8, 128
#: Pieces of ordinary text compared with each run.
COMPARED = 4
FOLD = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def found_spans(text: Column, pattern: str, group: int = 0, useful: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """All matches from left to right: `start`, `end` (in code points), `group` (the matched group) and `before` (the text since the last).

    Splitting at the pattern gives the texts between its matches, whose
    lengths place them.  Most texts have no match that is `useful`; they get
    no spans and are not split.  Places are summed in stretches of FOLD
    matches, so that many matches in one text are not copied once for each.
    """
    kind = "array<struct<start:int,end:int,group:string,before:string>>"

    def placed(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["before"])
        return _let(start, lambda start: _let(start + F.char_length(match["match"]), lambda end: F.struct(
            end.alias("at"),
            F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), match["group"].alias("group"), match["before"].alias("before")))).alias("spans"),
        )))

    def stretch(found: Column) -> Callable[[Column, Column], Column]:
        def fold(state: Column, at: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), F.array().cast(kind).alias("spans"))
            some = F.aggregate(F.slice(found, at, F.lit(FOLD)), begin, placed)
            return _let(some, lambda some: F.struct(some["at"].alias("at"), F.concat(state["spans"], some["spans"]).alias("spans")))

        return fold

    def folded(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(found), F.lit(FOLD))
        return F.aggregate(starts, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans")), stretch(found))["spans"]

    def spans(matches: Column) -> Column:
        groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
        found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches.alias("match"), groups.alias("group"))
        placed_matches = _let(F.filter(found, lambda match: match["match"].isNotNull()), folded)
        return F.when(F.exists(matches, useful), placed_matches).otherwise(F.array().cast(kind))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def encoding_of(run: Column) -> Column:
    """The narrowest encoding whose symbols a run consists of."""
    *narrow, (widest, _) = ENCODINGS.items()
    tests = [(run.rlike(pattern), name) for name, (pattern, _) in narrow]
    return reduce(lambda rest, test: F.when(test[0], test[1]).otherwise(rest), reversed(tests), F.lit(widest))


def _by_encoding(encoding: Column, value: Callable[[str], object]) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for name, (_, symbols) in ENCODINGS.items() for x in (name, value(symbols)))), encoding)


def unlikeness(run: Column, encoding: Column) -> Column:
    """How far a run of at least two symbols is from uniformly random ones: the sum of three squared, standardised tests.

    Chi-squared over the counts of all symbols (only if they are too uneven),
    the number of runs in either half of the alphabet, and the correlation of
    each symbol with the next.
    """
    symbols = _by_encoding(encoding, lambda symbols: symbols)
    size, n = _by_encoding(encoding, lambda symbols: float(len(symbols))), F.char_length(run).cast("double")

    def tests(values: Column) -> Column:
        counts = F.transform(F.split(symbols, ""), lambda symbol: (n - F.char_length(F.replace(run, symbol, F.lit("")))))
        chi = _sum(F.transform(counts, lambda count: count * count)) * size / n - n
        uneven = F.greatest((chi - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n), F.lit(0.0))
        pairs = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = _sum(F.transform(pairs, lambda pair: ((pair["a"] > 0) != (pair["b"] > 0)).cast("double")))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = _sum(F.transform(pairs, lambda pair: pair["a"] * pair["b"])) / ((size * size - 1) / 12 * F.sqrt(n - 1))
        return uneven * uneven + runs * runs + serial * serial

    middle = (size + 1) / 2
    return _let(F.transform(F.split(run, ""), lambda symbol: F.position(symbol, symbols) - middle), tests)


def tested_runs(text: Column) -> Column:
    """Runs that may be encoded random bytes: `start`, `end`, `encoding`, `length` (its class), `value` of the tests and `ordinary`.

    `ordinary` holds `encoding` and `value` of pieces of the text before the
    run, each as long as the run.
    """

    def tested(run: Column, *more: Column) -> Column:
        return _let(encoding_of(run), lambda encoding: F.struct(*more, encoding.alias("encoding"), unlikeness(run, encoding).alias("value")))

    def ordinary(before: Column, size: Column) -> Column:
        tail = F.regexp_replace(F.right(before, F.lit(3 * COMPARED) * size), "[^A-Za-z0-9]", "")
        pieces = _let(tail, lambda tail: F.transform(F.sequence(F.lit(0), F.lit(COMPARED - 1)), lambda i: F.substring(tail, i * size + 1, size)))
        return F.transform(F.filter(pieces, lambda piece: F.char_length(piece) == size), lambda piece: tested(piece))

    def compared(span: Column) -> Column:
        size = span["end"] - span["start"]
        places = span["start"].alias("start"), span["end"].alias("end"), length_class(size).alias("length")
        return tested(span["group"], *places, ordinary(span["before"], size).alias("ordinary"))

    def enough(run: Column) -> Column:
        return F.char_length(run) * _by_encoding(encoding_of(run), lambda symbols: math.log2(len(symbols))) >= LEAST_BITS

    return F.transform(F.filter(found_spans(text, RUN, useful=enough), lambda span: enough(span["group"])), compared)


def length_class(length: Column) -> Column:
    return F.floor(F.least(length, F.lit(LONGEST)) / LENGTH_STEP).cast("int")


def random_limits(found: DataFrame) -> dict[tuple[str, int], int]:
    """For each encoding and class of lengths, the test value up to which runs count as random.

    ``found`` holds the `runs` of all texts (`tested_runs`).  A limit is the
    highest at which the ordinary pieces pass at most FALSE_SHARE times as
    often as the runs do; without one, no run of that kind counts.  Only
    counts by test value are gathered: encodings times lengths times MOST rows.
    """
    runs = found.select(F.explode("runs").alias("run")).select("run.*")
    pieces = runs.select("length", F.explode("ordinary").alias("piece")).select("piece.encoding", "length", "piece.value", F.lit(1).alias("ordinary"))
    both = runs.select("encoding", "length", "value", F.lit(0).alias("ordinary")).unionByName(pieces).where(F.col("value") <= MOST)
    counts = both.groupBy("encoding", "length", F.ceil("value").cast("int").alias("value")).agg(
        F.sum("ordinary").alias("ordinary"), F.sum(1 - F.col("ordinary")).alias("runs")
    )
    limits, passed = {}, {}
    for row in sorted(counts.collect(), key=lambda row: row.value):
        ordinary, runs_passed = passed.get((row.encoding, row.length), (0, 0))
        ordinary, runs_passed = passed[row.encoding, row.length] = ordinary + row.ordinary, runs_passed + row.runs
        if ordinary <= FALSE_SHARE * COMPARED * runs_passed:
            limits[row.encoding, row.length] = row.value
    return limits


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of a text that look like credentials.

    Three forms are found by how they are written: `assign` (a value given to
    a name such as password or token), `access` (keys that begin with AKIA)
    and `hex` (24 or more lower-case hex digits).  `random` spans are runs of
    letters and digits that pass tests of randomness for their encoding, with
    limits by which ordinary text of the same length hardly passes
    (`random_limits`, over all texts of `docs`).  Texts are searched once: what
    was found is stored, without the texts, until the limits are known.

    Returns one row per input row: id and `spans`, an array of `start`, `end`
    (code points, the end exclusive) and `kind`, by start and then in the
    order above.  Spans may overlap.  A NULL or empty text has none, and equal
    texts have the same; no rows give no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def spans(found: Column, kind: str) -> Column:
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end")))

    def written(pattern: str, group: int, least: int) -> Column:
        return F.filter(found_spans(F.col("text"), pattern, group), lambda x: F.char_length(x["group"]) >= least)

    forms = F.concat(*(spans(written(*form), kind) for kind, form in FORMS.items()))
    found = cut_lineage(texts.select("id", forms.alias("written"), tested_runs(F.col("text")).alias("runs")), "secrets")
    parts = [F.col("written")]
    if limits := random_limits(found):
        keys = [F.lit(x) for (encoding, length), limit in limits.items() for x in (f"{encoding} {length}", float(limit))]
        limit_of = F.create_map(*keys)
        random = F.filter(
            "runs", lambda x: x["value"] <= F.coalesce(F.element_at(limit_of, F.concat_ws(" ", x["encoding"], x["length"])), F.lit(-1.0))
        )
        parts.append(spans(random, "random"))
    names = F.array(*map(F.lit, KINDS))
    ordered = F.transform(
        F.array_sort(F.concat(*parts)), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.get(names, x["kind"]).alias("kind"))
    )
    return found.select(F.col("id").alias(id_col), ordered.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scanned_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the written forms, a checksum of their spans, and all spans."""
    rows = find_secrets(read_table(spark, data_dir, "documents"))
    written = F.filter("spans", lambda x: x["kind"] != "random")
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return rows.select("doc_id", *counts, F.sha2(span_list(written), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
