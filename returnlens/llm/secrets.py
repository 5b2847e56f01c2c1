"""Secret scans: credentials named by their surroundings or form, and strings that look random.

Every long token that is no plain word is tested against the alphabet of its inferred encoding (hex,
base32, base36 or base64): repeated characters, changes between the halves of the alphabet, and
correlation of neighbouring characters. Each test value is standard normal for random tokens of that
length and alphabet. Tokens are dismissed as not random by the Benjamini-Hochberg procedure, which
keeps the expected share of random ones among the dismissed below max_false; all others are listed.
A random token is thus lost with a probability of max_false at most, whatever else the table holds.
The tests run as built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import erfc, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.session import stored

# kind, pattern, group that is measured, its least length; in the order in which ties are listed.
KNOWN_FORMS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# encoding, what its tokens look like, its alphabet; the first that fits is taken.
ENCODINGS = [
    ("hex", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + LOWER[:6]),
    ("hex", r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + UPPER[:6]),
    ("base32", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", UPPER + "234567"),
    ("base36", r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", DIGITS + LOWER),
    ("base36", r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", DIGITS + UPPER),
    ("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"),
    ("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z_-]+$", UPPER + LOWER + DIGITS + "-_"),
]
BLOCK = 100  # array entries joined one by one, so that work grows in proportion to a text's findings
STEPS, MOST = 20, 12  # test values are counted in steps of 1/20 up to 12


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value computed once, however often a lambda inside refers to it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, first: int, join: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of an array the join of all before it, or first where there is none.
    Appending copies an array, so numbers are joined block by block and only then inside each block."""

    def joined(numbers: Column, start: Column) -> Column:
        return F.aggregate(numbers, F.array(start), lambda seen, x: F.concat(seen, F.array(join(F.element_at(seen, -1), x))))

    def from_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda part: F.aggregate(part, F.lit(first).cast("long"), join))
        places = F.arrays_zip(blocks.alias("part"), F.slice(joined(totals, F.lit(first).cast("long")), 1, F.size(blocks)).alias("start"))
        return F.flatten(F.transform(places, lambda b: F.slice(joined(b["part"], b["start"]), 1, F.size(b["part"]))))

    def in_blocks(numbers: Column) -> Column:
        last = F.greatest(F.floor((F.size(numbers) - 1) / BLOCK).cast("int"), F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(numbers, i * BLOCK + 1, BLOCK))

    return bound(bound(values, in_blocks), from_blocks)


def spans_of(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Leftmost matches that don't overlap, as an array of (start, rank, end, kind, value) in code
    points; a match whose group is shorter than least takes its place but is left out."""
    regex = F.lit(pattern)
    steps = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    sizes = F.transform(steps, lambda x: F.struct(F.length(x["gap"]).cast("long").alias("gap"), F.length(x["whole"]).alias("whole"), x["value"].alias("value")))

    def spans(found: Column) -> Column:
        before = running(F.transform(found, lambda x: x["gap"] + F.coalesce(x["whole"], F.lit(0))), 0, lambda a, b: a + b)
        places = F.filter(F.arrays_zip(found.alias("x"), before.alias("at")), lambda p: F.length(p["x"]["value"]) >= least)
        return F.transform(places, lambda p: span(p["at"] + p["x"]["gap"], p["at"] + p["x"]["gap"] + p["x"]["whole"], p["x"]["value"]))

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))

    none = F.filter(F.array(span(F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(""))), lambda _: F.lit(False))
    return F.when(text.rlike(pattern), bound(sizes, spans)).otherwise(none)


def without_overlaps(tokens: Column, known: Column) -> Column:
    """The tokens whose span touches no known finding. In order of their starts, a token is free if all
    findings before it have ended and the next span starts behind it."""

    def free(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(s["rank"] < len(KNOWN_FORMS), s["end"]).otherwise(0))
        ended = running(ends, 0, lambda a, b: F.greatest(a, b))
        around = F.arrays_zip(spans.alias("span"), ended.alias("ended"), F.slice(spans, 2, F.size(spans)).alias("next"))
        alone = F.filter(
            around,
            lambda x: (x["span"]["rank"] == len(KNOWN_FORMS))
            & (x["ended"] <= x["span"]["start"])
            & (x["next"].isNull() | (x["next"]["start"] >= x["span"]["end"])),
        )
        return F.transform(alone, lambda x: x["span"])

    return F.when((F.size(known) == 0) | (F.size(tokens) == 0), tokens).otherwise(bound(F.sort_array(F.concat(known, tokens)), free))


def deviations(token: Column, alphabet: str) -> tuple[Column, Column]:
    """How far a token is from random, as two values that are about standard normal for random tokens:
    of its repeated characters, where only many count, and the larger absolute one of the other tests."""
    n, k = F.length(token).cast("double"), len(alphabet)
    values = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    squares = reduce(lambda a, b: a + b, [F.pow(n - F.length(F.replace(token, F.lit(c), F.lit(""))), F.lit(2)) for c in alphabet])
    # Pairs of equal characters follow a shifted gamma distribution with the same first three moments.
    pairs, p = n * (n - 1) / 2, 1 / k
    variance = pairs * (p * (1 - p))
    third = pairs * (p * (1 - p) * (1 - 2 * p)) + n * (n - 1) * (n - 2) * (p**2 - p**3)
    shape = 4 * F.pow(variance, F.lit(3)) / F.pow(third, F.lit(2))
    excess = ((squares - n) / 2 - 0.5 - pairs * p) / F.sqrt(variance * shape)
    repeats = (F.cbrt(F.greatest(1 + excess, F.lit(0.0))) - 1 + 1 / (9 * shape)) * 3 * F.sqrt(shape)

    def total(array: Column) -> Column:
        return F.aggregate(array, F.lit(0.0), lambda a, x: a + x)

    neighbours = F.arrays_zip(F.slice(values, 1, F.length(token) - 1).alias("a"), F.slice(values, 2, F.length(token) - 1).alias("b"))
    changes = total(F.transform(neighbours, lambda x: ((x["a"] >= k / 2) != (x["b"] >= k / 2)).cast("double")))
    halves = (F.abs(changes - (n - 1) / 2) - 0.5) / F.sqrt((n - 1) / 4)
    middle, power = (k - 1) / 2, (k * k - 1) / 12  # mean and variance of a uniform character
    serial = total(F.transform(neighbours, lambda x: (x["a"] - middle) * (x["b"] - middle))) / (power * F.sqrt(n - 1))
    # The sum of products has heavier tails, those of Student's distribution with these degrees of freedom.
    df = 4 + 1.2 * (n - 1)
    serial = (8 * df + 1) / (8 * df + 3) * F.sqrt(df * F.log(1 + serial * serial / (df - 2)))
    return repeats, F.greatest(halves, serial)


def tested(token: Column) -> Column:
    """The token's two deviations in whole steps, null where no encoding fits."""

    def steps(value: Column) -> Column:
        return F.floor(F.least(F.greatest(value, F.lit(0.0)), F.lit(MOST)) * STEPS).cast("int")

    out = F.lit(None)
    for _, form, alphabet in reversed(ENCODINGS):
        repeats, order = deviations(token, alphabet)
        out = F.when(token.rlike(form), F.struct(steps(repeats).alias("repeats"), steps(order).alias("order"))).otherwise(out)
    return out


def chance(repeats: int, order: int) -> float:
    """Bound on the probability that a random token deviates so far in any of the three tests."""
    return 3 * min(erfc(repeats / STEPS / sqrt(2)) / 2, erfc(order / STEPS / sqrt(2)))


def dismissed_from(tests: DataFrame, max_false: float) -> tuple[int, int]:
    """The steps of either deviation from which on a token is dismissed as not random. tests has a row
    per tested token."""
    counts = sorted((chance(r.repeats, r.order), r["count"]) for r in tests.groupBy("repeats", "order").count().collect())
    total, seen, limit = sum(n for _, n in counts), 0, 0.0
    for p, n in counts:
        seen += n
        if p <= max_false * seen / total:
            limit = p
    steps = range(MOST * STEPS + 1)
    beyond = MOST * STEPS + 1
    return next((i for i in steps if chance(i, 0) <= limit), beyond), next((i for i in steps if chance(0, i) <= limit), beyond)


def find_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, max_false: float = 0.05) -> DataFrame:
    """The columns named in keep (all but the text if not given) and secrets: an array of (start,
    rank, end, kind, value) by start, in code points, end exclusive. Kinds are those of KNOWN_FORMS
    and `random`; a random token is only tested where it overlaps no other finding. Null and empty
    texts have none. A kept column named secrets is replaced."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secrets" and (keep is not None or c != text_col)]
    known = F.concat(*[spans_of(text, p, group, least, kind, i) for i, (kind, p, group, least) in enumerate(KNOWN_FORMS)])
    tokens = spans_of(text, TOKEN, 0, 20, "random", len(KNOWN_FORMS))
    spans = docs.select(*[F.col(c) for c in keep], known.alias("_known"), tokens.alias("_tokens"))
    # Most long tokens in lists of checksums are known findings, so these go before any test.
    alone = spans.withColumn("_tokens", without_overlaps(F.col("_tokens"), F.col("_known")))
    tests = F.transform("_tokens", lambda t: F.struct(t.alias("span"), tested(t["value"]).alias("test")))
    found = stored(alone.withColumn("_tokens", tests), "secrets")
    found = found.withColumn("_tokens", F.filter("_tokens", lambda t: t["test"].isNotNull()))
    repeats, order = dismissed_from(found.select(F.explode("_tokens").alias("t")).select("t.test.*"), max_false)
    secret = F.filter("_tokens", lambda t: (t["test"]["repeats"] < repeats) & (t["test"]["order"] < order))
    random = F.transform(secret, lambda t: t["span"])
    return found.select(*[F.col(c) for c in keep], F.array_sort(F.concat("_known", random)).alias("secrets"))
