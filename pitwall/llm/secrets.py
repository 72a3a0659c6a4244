"""Secrets in texts: known forms, and tokens that look random.

Known forms are found by pattern. Any other long token is tested for randomness in the encoding
that its characters suggest: chi-squared uniformity over the alphabet, the number of runs around the
alphabet's middle, and the correlation of neighbouring characters. The null hypothesis is that the
token is random, as keys are; words, names and paths refute it. Longer tokens refute it more easily,
so each length class gets its own Benjamini-Hochberg limit over all tokens of the corpus. It bounds the
share of random tokens among the dismissed ones; what is not dismissed is reported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
MIN_VALUE = 6
#: What must be left of a token beside known forms to be tested itself.
LONG_ENOUGH = "^[^=]{20}"

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings from the narrowest: name, pattern of the whole token, alphabet.
ENCODINGS = (
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+$", _UPPER + "234567"),
    ("base62", "^[A-Za-z0-9]+$", _UPPER + _LOWER + _DIGITS),
    ("base64", "^[A-Za-z0-9+/_-]+$", _UPPER + _LOWER + _DIGITS + "+/"),
)
#: Upper ends of the length classes; longer tokens form the last class.
LENGTHS = (27, 39, 63)
FALSE_DISCOVERY = 0.01
#: P-values are counted in bins of a tenth of a decade, from 1 down to 10 ** -30.
_BINS = 300

MASK = "[SECRET]"


def located(text: Column, pattern: str) -> Column:
    """``(start, end, value)`` of every match, in code points; ``value`` is group 2 of ``ASSIGN``, else the match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if pattern == ASSIGN else matches
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"), values.alias("value"))
    none = "array<struct<start:int,end:int,value:string>>"
    found = F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("out")),
        lambda a, x: F.struct(
            (a["at"] + x["gap"] + F.length(x["match"])).alias("at"),
            F.concat(a["out"], F.array(F.struct(
                (a["at"] + x["gap"]).alias("start"), (a["at"] + x["gap"] + F.length(x["match"])).alias("end"),
                x["value"].alias("value")))).alias("out")),
        lambda a: a["out"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(none))


def _normal_tail(z: Column) -> Column:
    """P(Z > z), by a logistic approximation that is good to 0.0002."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """P-value of the hypothesis that a token is random in its encoding, over the three tests (Bonferroni)."""
    body = F.regexp_replace(token, "=+$", "")
    result = F.lit(None).cast("double")
    for _, pattern, alphabet in reversed(ENCODINGS):
        plain = F.lower(body) if alphabet[0] == "0" else F.translate(body, "-_", "+/")
        result = F.when(body.rlike(pattern), _battery(_codes(plain, alphabet), len(alphabet))).otherwise(result)
    return result


def _codes(text: Column, alphabet: str) -> Column:
    """The place of each character in the alphabet, from 0."""
    return F.transform(F.filter(F.split(text, ""), lambda c: c != ""),
                       lambda c: F.instr(F.lit(alphabet), c).cast("double") - 1)


def _battery(codes: Column, letters: int) -> Column:
    """The smallest of the three p-values, times three. ``let`` binds the codes, so that they are computed once."""
    def let(value: Column, use) -> Column:
        return F.element_at(F.transform(F.array(value), use), 1)

    def tests(x: Column) -> Column:
        n = F.size(x).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
        squares = total(F.transform(F.sequence(F.lit(0), F.lit(letters - 1)), lambda c: F.pow(F.size(F.filter(x, lambda v: v == c)), F.lit(2.0))))
        freedom = letters - 1
        chi = F.greatest(squares * letters / n - n, F.lit(0.0))
        uniform = _normal_tail((F.pow(chi / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / (2 / (9 * freedom)) ** 0.5)
        middle = (letters - 1) / 2
        pairs = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
        runs = 2 * _normal_tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        spread = (letters**2 - 1) / 12
        serial = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) / spread / F.sqrt(n - 1)
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, 2 * _normal_tail(F.abs(serial))))

    return let(codes, tests)


def _class_of(size: Column) -> Column:
    return reduce(lambda a, i: F.when(size <= LENGTHS[i], i).otherwise(a), reversed(range(len(LENGTHS))), F.lit(len(LENGTHS)))


def _span(rank: int, kind: str) -> Callable[[Column], Column]:
    return lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"),
                              F.lit(kind).alias("kind"))


def _outside(token: Column, known: Column) -> Column:
    """The pieces of a token that no known span covers. The spans are in order of their start."""
    def piece(start: Column, end: Column) -> Column:
        value = F.substring(token["value"], start - token["start"] + 1, F.greatest(end - start, F.lit(0)))
        return F.array(F.struct(start.alias("start"), end.alias("end"), value.alias("value")))

    touching = F.filter(known, lambda k: (k["start"] < token["end"]) & (token["start"] < k["end"]))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.aggregate(
        touching, F.struct(token["start"].alias("at"), none.alias("out")),
        lambda a, k: F.struct(F.greatest(a["at"], k["end"]).alias("at"), F.concat(a["out"], piece(a["at"], k["start"])).alias("out")),
        lambda a: F.concat(a["out"], piece(a["at"], token["end"])))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Adds ``_known``, the spans of known forms, and ``_tokens``, long tokens outside them with their p-values."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns({"_assign": F.filter(located(text, ASSIGN), lambda x: F.length(x["value"]) >= MIN_VALUE),
                             "_access": located(text, ACCESS), "_hex": located(text, HEX), "_token": located(text, TOKEN)})
    spans = [F.transform(f"_{kind}", _span(rank, kind)) for rank, kind in enumerate(("assign", "access", "hex"))]
    docs = docs.withColumn("_known", F.array_sort(F.concat(*spans)))
    pieces = F.flatten(F.transform("_token", lambda t: _outside(t, F.col("_known"))))
    apart = F.filter(pieces, lambda t: t["value"].rlike(LONG_ENOUGH))
    tokens = F.transform(apart, lambda t: F.struct(
        t["start"].alias("start"), F.lit(3).alias("rank"), t["end"].alias("end"), F.lit("random").alias("kind"),
        _class_of(F.length(t["value"])).alias("length"), randomness(t["value"]).alias("p")))
    return docs.withColumn("_tokens", tokens).drop("_assign", "_access", "_hex", "_token")


def dismissal_limits(found: DataFrame, rate: float = FALSE_DISCOVERY) -> list[float]:
    """For each length class, the p-value up to which tokens are dismissed as not random (-1: none are)."""
    tokens = found.where(F.size("_tokens") > 0).select(F.explode("_tokens").alias("t")).select("t.length", "t.p")
    step = F.least(F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-300)))), F.lit(_BINS)).cast("int")
    counts = tokens.groupBy("length", step.alias("bin")).count().collect()  # at most 4 * 301 rows
    limits = []
    for length in range(len(LENGTHS) + 1):
        own = {r["bin"]: r["count"] for r in counts if r["length"] == length}
        passed, limit = 0, -1.0
        for place in sorted(own, reverse=True):
            passed += own[place]
            if 10 ** (-place / 10) * sum(own.values()) <= rate * passed:
                limit = 10 ** (-place / 10)
        limits.append(limit)
    return limits


def scan(docs: DataFrame, rate: float = FALSE_DISCOVERY) -> DataFrame:
    """Every row with ``_known`` and ``_spans``: the known forms, and these with the random tokens.

    Spans are ``(start, rank, end, kind)`` by start, in code points with the end exclusive. A null text counts
    as empty. Repeated rows give repeated results, and other columns are kept; their names must not begin
    with ``_``.
    """
    checkpoint_dir(docs.sparkSession)
    found = find_candidates(docs).checkpoint()
    limits = F.array(*map(F.lit, dismissal_limits(found, rate)))
    random = F.transform(F.filter("_tokens", lambda t: t["p"] > F.get(limits, t["length"])),
                         lambda t: F.struct(t["start"], t["rank"], t["end"], t["kind"]))
    return found.withColumn("_spans", F.array_sort(F.concat("_known", random))).drop("_tokens")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows and columns stay."""
    masked = F.aggregate(
        "_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] < a["at"], a["out"]).otherwise(
            F.concat(a["out"], F.substring("text", a["at"] + 1, s["start"] - a["at"]), F.lit(MASK))).alias("out")),
        lambda a: F.concat(a["out"], F.substring("text", a["at"] + 1, F.length("text"))))
    text = F.when(F.size("_spans") > 0, masked).otherwise(F.col("text"))
    return scan(docs).withColumn("text", text).select(docs.columns)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document: counts of each known form, and where all of them lie."""
    found = scan(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("_known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed("_known"), 256).alias("base_sha256"), _listed("_spans").alias("spans"))
