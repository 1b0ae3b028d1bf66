"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Long tokens of an encoding's alphabet are put through a battery: a chi-squared test of even
use of the alphabet, a runs test and a test of serial correlation.  A token is suspect when it
passes all three as random and would hardly be written in ordinary words: its characters follow
each other as in even draws from its alphabet, not as in the shorter words of the same texts.
How sure that can be grows with the length, so the false-discovery rate is controlled within
classes of similar length.  DataFrame operations only.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.llm.common import documents, materialise

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A whole run matches these exactly when it is long enough, so short runs are never tried further.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
FALSE_DISCOVERIES = 0.01
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
ALPHABETS = 6         # alphabets that a token may be drawn from
LIMIT = 3.3           # standard deviations within which a test passes


def _matches(docs: DataFrame, pattern: str) -> DataFrame:
    """Every match of ``pattern`` with its start and end in code points.

    What lies between the matches comes from splitting at them; running lengths give places.
    """
    hits = docs.where(F.col("text").rlike(pattern)).select(
        "doc_id", "row", F.split("text", pattern, -1).alias("gaps"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("hits"))
    placed = F.expr("""aggregate(sequence(0, size(hits) - 1),
        named_struct('at', 0, 'out', cast(array() as array<struct<start: int, end: int, hit: string>>)),
        (s, i) -> named_struct('at', s.at + length(gaps[i]) + length(hits[i]),
                               'out', concat(s.out, array(named_struct('start', s.at + length(gaps[i]),
                                   'end', s.at + length(gaps[i]) + length(hits[i]), 'hit', hits[i]))))).out""")
    return hits.select("doc_id", "row", F.inline(placed))


def _transitions(docs: DataFrame) -> Column:
    """Log chances of one character after another in words too short to be a token, by 128 x code + next code.

    After a small letter a capital is as rare as in these words.  Elsewhere both cases count as
    equally likely, so words in capitals stay ordinary.
    """
    words = docs.select(F.explode(F.split("text", "[^A-Za-z0-9+/_=-]+")).alias("word")) \
        .where(F.length("word").between(2, 19)).groupBy("word").count()
    pairs = words.select("count", F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("pair")) \
        .groupBy("pair").agg(F.sum("count").alias("n")).collect()
    follows, before, small, rises = Counter(), Counter(), 1, 1
    for r in pairs:
        a, b = r["pair"]
        follows[a.lower(), b.lower()] += r["n"]
        before[a.lower()] += r["n"]
        small += r["n"] * (a.islower() and b.isalpha())
        rises += r["n"] * (a.islower() and b.isupper())
    table = [0.0] * (128 * 128)
    for a in LETTERS + LETTERS[:26].upper():
        for b in LETTERS + LETTERS[:26].upper():
            chance = (follows[a.lower(), b.lower()] + 1) / (before[a.lower()] + len(LETTERS))
            capital = rises / (small + 1) if a.islower() else 0.5
            case = capital if b.isupper() else 1 - capital if b.islower() else 1
            table[128 * ord(a) + ord(b)] = math.log(chance * case)
    return F.split(F.lit(",".join(f"{x:.4f}" for x in table)), ",").cast("array<double>")


def random_tokens(tokens: DataFrame, transitions: Column) -> DataFrame:
    """The rows of ``tokens`` whose ``hit`` looks random, at the false-discovery rate of this module."""
    n = F.col("n")
    letters = F.when(F.col("hit").rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(F.col("hit").rlike("^[A-Z2-7=]+$"), 32) \
        .when(F.col("hit").rlike("^[a-z0-9]+$"), 36).when(F.col("hit").rlike("^[A-Za-z0-9]+$"), 62).otherwise(64)
    codes = tokens.withColumn("n", F.length("hit").cast("double")).withColumn("k", letters) \
        .withColumn("codes", F.transform(F.regexp_extract_all("hit", F.lit("."), F.lit(0)), lambda c: F.ascii(c).cast("double")))
    squares = F.expr("aggregate(array_distinct(codes), 0D, (s, c) -> s + pow(size(filter(codes, x -> x = c)), 2))")
    mean = F.expr("aggregate(codes, 0D, (s, x) -> s + x) / n")
    measured = codes.withColumn("squares", squares).withColumn("mean", mean) \
        .withColumn("spread", F.expr("aggregate(codes, 0D, (s, x) -> s + pow(x - mean, 2))")) \
        .withColumn("serial", F.expr("aggregate(zip_with(codes, slice(codes, 2, size(codes)), (x, y) -> "
                                     "coalesce((x - mean) * (y - mean), 0D)), 0D, (s, x) -> s + x)")) \
        .withColumn("above", F.expr("cast(size(filter(codes, x -> x > mean)) as double)")) \
        .withColumn("runs", F.expr("1 + aggregate(zip_with(codes, slice(codes, 2, size(codes)), (x, y) -> "
                                   "if(y is not null and (x > mean) <> (y > mean), 1D, 0D)), 0D, (s, x) -> s + x)"))
    measured = measured.withColumn("transitions", transitions).withColumn("written", F.expr(
        "aggregate(zip_with(codes, slice(codes, 2, size(codes)), (x, y) -> "
        "coalesce(transitions[cast(128 * x + y as int)], 0D)), 0D, (s, x) -> s + x)"))
    degrees = F.col("k") - 1
    even = (F.col("squares") * F.col("k") / n - n - degrees) / F.sqrt(2.0 * degrees)
    expected = 2 * F.col("above") * (n - F.col("above")) / n + 1
    runs = F.try_divide(F.col("runs") - expected, F.sqrt((expected - 1) * (expected - 2) / (n - 1)))
    serial = F.try_divide(F.col("serial"), F.col("spread")) * F.sqrt(n)
    passed = (even < LIMIT) & (F.abs(runs) < LIMIT) & (F.abs(serial) < LIMIT)
    # given its first character, an ordinary word reaches a likelihood ratio of r with a chance of at most 1 / r
    ratio = -F.col("written") - (n - 1) * F.log("k") - math.log(ALPHABETS)
    evidence = F.when(F.coalesce(passed, F.lit(False)), F.greatest(ratio, F.lit(0.0))).otherwise(0.0)
    # p-values are binned by tenths of a decade; the bin's upper edge stands for all in it
    scored = measured.select(*tokens.columns, F.floor(F.log2(n)).alias("size_class"),
                             F.floor(F.least(evidence * 10 / math.log(10), F.lit(3000.0))).cast("int").alias("bin"))
    scored = materialise(scored, "tokens")
    bins = scored.groupBy("size_class", "bin").count()
    smaller = Window.partitionBy("size_class").orderBy(F.desc("bin"))
    edge = F.pow(F.lit(10.0), -F.col("bin") / 10)
    limits = bins.withColumn("found", F.sum("count").over(smaller)) \
        .withColumn("all", F.sum("count").over(Window.partitionBy("size_class"))) \
        .where(edge * F.col("all") <= FALSE_DISCOVERIES * F.col("found")).groupBy("size_class").agg(F.min("bin").alias("least"))
    return scored.join(limits, "size_class").where("bin >= least").select(*tokens.columns)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, its secrets as (start, kind, end).

    ``kind`` is a place in ``KINDS``: a value assigned to a telling name, an access key id, a long
    hexadecimal string, or a random token that overlaps none of these.  Starts and ends count
    code points, the end is exclusive, and secrets are in order of start and kind.  Null and
    empty texts have none.  Repeated rows, also of ids that are null, each get their own
    secrets.  An empty table gives an empty result.  Further columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("row", F.xxhash64("text"))
    assign = _matches(rows, ASSIGN).where(F.length(F.regexp_extract("hit", ASSIGN, 1)) >= 8)
    parts = [assign, _matches(rows, ACCESS), _matches(rows, HEX), random_tokens(_matches(rows, TOKEN), _transitions(rows))]
    found = None
    for kind, part in enumerate(parts):
        part = part.select("doc_id", "row", F.struct("start", F.lit(kind).alias("kind"), "end").alias("span"))
        found = part if found is None else found.union(part)
    found = found.distinct().groupBy("doc_id", "row").agg(F.sort_array(F.collect_list("span")).alias("found"))
    found = found.withColumn("found", F.expr(
        "filter(found, s -> s.kind < 3 or not exists(found, b -> b.kind < 3 and b.start < s.end and s.start < b.end))")) \
        .toDF("d", "r", "found")
    return rows.drop("text").join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("row") == F.col("r")), "left") \
        .select("doc_id", F.coalesce("found", F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)"))
                .alias("found"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document, with counts per kind and a digest of the pattern matches."""
    found = find_secrets(documents(spark, base_dir))
    names = F.array(*[F.lit(k) for k in KINDS])

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.expr(f"filter(found, s -> s.kind = {k})")).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    base = F.filter("found", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts[:3], F.sha2(text(base), 256).alias("base_sha256"), text(F.col("found")).alias("spans"),
                        counts[3])
