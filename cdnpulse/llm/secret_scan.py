"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as "password", access keys, and long hexadecimal
strings. Other long tokens are tested for randomness within the alphabet of their encoding:
are its characters equally frequent, do kinds of character alternate as in random draws, and
are neighbours independent? Tokens of letters only, nearly all of them ordinary words, show how random-looking
text of about the same length gets by itself: their median and quartiles, which the few secrets among them hardly move. Among all tokens of a length class,
the most random-looking ones are reported as long as the expected share of false reports
stays below a rate (the Benjamini-Hochberg rule).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdnpulse.llm.common import stage, table

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ["assign", "access", "hex", "random"]  # the order of spans with one start
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
FALSE_RATE = 0.01
BINS = 400  # of z scores from 0 to 20
BLOCK = 64  # matches


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Each match from left to right as start, end, value (its text) and part (the group's text).

    Splitting by the pattern gives the gaps between the matches, so lengths add up to positions.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    rows = F.arrays_zip(found.alias("value"), parts.alias("part"), F.slice(gaps, 1, F.size(found)).alias("gap"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,part:string>>")

    last = lambda done: F.try_element_at(done, F.lit(-1))

    def placed(block: Column, before: Column) -> Column:
        def add(done: Column, x: Column) -> Column:
            start = F.coalesce(last(done).end, before) + F.length(x.gap)
            row = F.struct(start.alias("start"), (start + F.length(x.value)).alias("end"), x.value.alias("value"), x.part.alias("part"))
            return F.concat(done, F.array(row))

        return F.aggregate(block, none, add)

    # An array is copied whenever it grows, so matches are placed in blocks, which then only grow to BLOCK.
    starts = F.sequence(F.lit(1), F.size(found), F.lit(BLOCK))
    blocks = F.aggregate(
        starts,
        F.array().cast("array<array<struct<start:int,end:int,value:string,part:string>>>"),
        lambda done, at: F.concat(done, F.array(placed(F.slice(rows, at, BLOCK), F.coalesce(last(last(done)).end, F.lit(0))))),
    )
    return F.when(F.size(found) == 0, none).when(F.size(found) <= BLOCK, placed(rows, F.lit(0))).otherwise(F.flatten(blocks))


def _randomness(token: Column) -> Column:
    """How far a token is from random text in its encoding: the mean of three squared test scores."""
    n = F.length(token).cast("double")
    signs = F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(token.rlike("^[A-Z2-7]+=*$"), 32).otherwise(64)
    chars = F.filter(F.split(token, ""), lambda c: c != "")
    counts = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda d: d == c)).cast("double"))
    chi = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * c) * signs / n - n
    uniform = (chi - (signs - 1)) / F.sqrt(2.0 * (signs - 1))
    # Runs of one kind of character: lower case, upper case, and the rest. As a random token holds
    # shares p of the kinds, a change between neighbours has the probability 1 - sum(p * p).
    shares = F.when(signs == 16, 0.53).when(signs == 32, 0.70).otherwise(0.355)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[a-z]", "a"), "[A-Z]", "A"), "[^aA]", "0")
    runs = F.size(F.regexp_extract_all(kinds, F.lit("a+|A+|0+"), F.lit(0))) - 1.0
    changes = (runs - (n - 1) * (1 - shares)) / F.sqrt((n - 1) * shares * (1 - shares))
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda s, c: s + c) / n
    away = F.transform(codes, lambda c: c - mean)
    square = F.aggregate(away, F.lit(1e-9), lambda s, c: s + c * c)
    next_to = F.aggregate(F.arrays_zip(F.slice(away, 1, F.size(away) - 1).alias("a"), F.slice(away, 2, F.size(away)).alias("b")), F.lit(0.0), lambda s, x: s + x.a * x.b)
    serial = F.sqrt(n) * next_to / square
    return (uniform * uniform + changes * changes + serial * serial) / 3


def _random_tokens(tokens: DataFrame, rate: float) -> DataFrame:
    """The rows of `tokens` (with `value`) that stay after false-discovery control in each length class."""
    tokens = tokens.withColumn("score", -F.log(_randomness(F.col("value")) + 0.1))
    tokens = tokens.withColumn("class", F.floor(F.log2(F.length("value") / 20.0) * 2)).withColumn("plain", F.col("value").rlike("^[A-Za-z]+$"))
    tokens = stage(tokens, "tokens")
    quartiles = F.percentile_approx("score", [0.25, 0.5, 0.75], 1000)
    middle = [quartiles[1].alias("mean"), ((quartiles[2] - quartiles[0]) / 1.349).alias("spread")]  # as of a normal distribution
    text = tokens.where("plain").groupBy("class").agg(*middle, F.count(F.lit(1)).alias("n"))
    # Classes with few words lean on what all words show.
    every = tokens.where("plain").agg(*middle).first()
    mean, spread = (every["mean"], max(every.spread, 0.1)) if every["mean"] is not None else (-1.5, 0.5)
    weight = F.coalesce("n", F.lit(0)) / (F.coalesce("n", F.lit(0)) + 30)
    own = lambda name, other: weight * F.coalesce(name, F.lit(0.0)) + (1 - weight) * other
    z = (F.col("score") - own("mean", mean)) / F.greatest(own("spread", spread), F.lit(0.1))
    rated = tokens.join(F.broadcast(text), "class", "left")  # some twenty length classes
    rated = rated.withColumn("bin", F.floor(F.greatest(F.least(z, F.lit(19.99)), F.lit(0.0)) * BINS / 20))
    bins = rated.groupBy("class", "bin").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("class").orderBy(F.desc("bin"))
    low = F.col("bin") * 20.0 / BINS
    tail = F.exp(-0.717 * low - 0.416 * low * low) / 2  # of the normal distribution, to a few per cent
    passed = tail * F.sum("n").over(Window.partitionBy("class")) <= rate * F.sum("n").over(above)
    limits = bins.withColumn("passed", passed).where("passed").groupBy("class").agg(F.min("bin").alias("limit"))
    return rated.join(F.broadcast(limits), "class").where("bin >= limit")


def _span(kind: int) -> Callable[[Column], Column]:
    return lambda m: F.struct(m.start.alias("start"), F.lit(kind).alias("kind"), m.end.alias("end"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rate: float = FALSE_RATE) -> DataFrame:
    """Per row: doc_id and `found`, an array of start, kind (its place in KINDS) and end, in order.

    Positions count characters from 0. Spans of one kind don't overlap. Random tokens are reported
    only where they touch no span of a known form. Null texts are empty; repeated rows repeat.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    long = lambda x: F.length(x.part) >= 6
    forms = [
        F.filter(_matches(text, ASSIGNMENT, 2), long),
        _matches(text, "AKIA[A-Z0-9]{16,}"),
        _matches(text, "[0-9a-f]{24,}"),
    ]
    spans = [F.transform(matches, _span(kind)) for kind, matches in enumerate(forms)]
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.array_sort(F.concat(*spans)).alias("known"),
        F.transform(_matches(text, TOKEN), lambda m: F.struct(m.start.alias("start"), m.end.alias("end"), m.value.alias("value"))).alias("tokens"),
    )
    rows = stage(rows, "known-secrets")
    apart = F.filter("tokens", lambda t: ~F.exists("known", lambda s: (s.start < t.end) & (t.start < s.end)))
    random = _random_tokens(rows.select("row", F.explode(apart).alias("token")).select("row", "token.*"), rate)
    random = random.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(3).alias("kind"), "end")).alias("random"))
    both = F.array_sort(F.concat("known", F.coalesce("random", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return rows.join(random, "row", "left").select("doc_id", both.alias("found"))


def _joined(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts of the known forms."""
    found = find_secrets(table(spark, folder, "documents"))
    kinds = F.transform("found", lambda s: s.kind)
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in range(3)]
    counts = [n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, KINDS, strict=False)]
    known = F.filter("found", lambda s: s.kind < 3)
    return found.select("doc_id", *counts, F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
