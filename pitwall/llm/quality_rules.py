"""Quality rules with cutoffs that are certified on labelled documents.

A document's badness is the largest of its rule measures, each divided by the rule's nominal
limit. For each stratum (language) the candidate cutoffs are tested on the labelled documents:
the hypothesis "this cutoff rejects more than ``max_false_rejection`` of the good documents" is
refuted by an exact binomial tail, and the tests of all strata and cutoffs share the error level
(Bonferroni). The strictest certified cutoff applies; a stratum without one rejects nothing.
With probability ``confidence`` no stratum loses more good documents than allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PCT = 50
MAX_FALSE_REJECTION = 0.03
CONFIDENCE = 0.95
CUTOFFS = (1.0, 1.25, 1.5, 2.0, 3.0, 4.0)
#: Nominal limits: symbols, exclamation marks and capitals per word, and shares of repeated lines and words.
LIMITS = {"n_symbols": 0.1, "n_exclaims": 0.2, "n_capitals": 1.0, "n_repeat_words": 0.3}
LINE_LIMIT = 0.3


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def rule_measures(docs: DataFrame) -> DataFrame:
    """Adds the measures that the rules use, under names that begin with ``_``, to every row.

    A null text counts as empty. ``_n_repeat_words`` counts words that lie in a window of three words found
    twice or more in the text, the first one included.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumns({
        "_word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "_n_symbols": _count_of(text, SYMBOLS),
        "_n_exclaims": _count_of(text, "!"),
        "_n_capitals": _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "_lines": lines,
        "_words": F.filter(F.split(text, SPACE), lambda x: x != ""),
    })
    docs = docs.withColumns({
        "_n_words": F.size("_words").cast("long"),
        "_n_lines": F.size("_lines").cast("long"),
        "_n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # The word list with one hash for each word, so that a window's hash reads three numbers.
        "_words": F.transform("_words", lambda x: F.xxhash64(x)),
    }).drop("_lines")
    windows = F.expr("""case when size(_words) < 3 then array() else transform(sequence(0, size(_words) - 3),
        i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as h, i as i)) end""")
    docs = docs.withColumn("_windows", F.sort_array(windows)).drop("_words")
    repeated = F.expr("""array_sort(transform(filter(_windows, (x, k) ->
        (k > 0 and x.h = _windows[greatest(k - 1, 0)].h)
        or (k < size(_windows) - 1 and x.h = _windows[least(k + 1, size(_windows) - 1)].h)), x -> x.i))""")
    docs = docs.withColumn("_repeated", repeated).drop("_windows")
    return docs.withColumn("_n_repeat_words", F.expr("""aggregate(_repeated, named_struct('n', 0L, 'end', 0),
        (a, i) -> named_struct('n', a.n + i + 3 - greatest(i, a.end), 'end', i + 3), a -> a.n)""")).drop("_repeated")


def with_badness(measured: DataFrame) -> DataFrame:
    """Adds ``_base_failed``, ``_stratum`` and ``_badness`` (1 at a rule's nominal limit)."""
    words = F.greatest("_n_words", F.lit(1))
    shares = [F.col(f"_{name}") / words / limit for name, limit in LIMITS.items()]
    lines = F.col("_n_dup_lines") / F.greatest("_n_lines", F.lit(1)) / LINE_LIMIT
    return measured.withColumns({
        "_base_failed": (F.col("_n_words") < MIN_WORDS)
        | (100 * F.col("_n_repeat_words") > MAX_REPEAT_PCT * F.col("_n_words")),
        # Two-letter codes and the rest: the number of strata has a fixed bound.
        "_stratum": F.when(F.col("lang").rlike("^[a-z]{2}$"), F.col("lang")).otherwise("other"),
        "_badness": F.greatest(*shares, lines),
    })


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series at n + 8, exact to rounding."""
    x = n.cast("double") + 8
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - sum((F.log(n + k) for k in range(2, 9)), F.log(n + 1))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) and k below the mean; 1 for other k.

    Sums terms downward from ``k`` until they vanish, which takes some multiples of the standard deviation.
    """
    log_term = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    steps = F.least(k, F.ceil(12 * F.sqrt(n * p * (1 - p))) + 60).cast("long")
    odds = F.lit((1 - p) / p)
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), steps),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct((a["term"] * (k - i) / (n - k + i + 1) * odds).alias("term"), (a["sum"] + a["term"]).alias("sum")),
        lambda a: a["sum"])
    return F.when(k < n * p, F.exp(log_term) * total).otherwise(1.0)


def certified_cutoffs(judged: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                      confidence: float = CONFIDENCE) -> DataFrame:
    """``_stratum, _cutoff``: the strictest cutoff of each stratum that passes its test.

    Only documents labelled good (``quality`` 1) that pass the base rules count. A document with several
    labels counts as good if all of them say so.
    """
    good = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
            .agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id"))
    held = judged.where(~F.col("_base_failed")).select("doc_id", "_stratum", "_badness").join(good, "doc_id")
    counts = held.groupBy("_stratum").agg(F.count("*").alias("n"), *(
        F.count_if(F.col("_badness") > c).alias(f"k{i}") for i, c in enumerate(CUTOFFS)))
    every = Window.partitionBy(F.lit(0))  # the counts of all strata, of which there are at most 677
    tests = counts.select("_stratum", "n", F.count("*").over(every).alias("strata"), F.explode(F.array(*(
        F.struct(F.lit(c).alias("cutoff"), F.col(f"k{i}").alias("k")) for i, c in enumerate(CUTOFFS)))).alias("test"))
    tail = binomial_tail(F.col("test.k"), F.col("n"), max_false_rejection)
    return (tests.where(tail <= (1 - confidence) / len(CUTOFFS) / F.col("strata"))
            .groupBy("_stratum").agg(F.min("test.cutoff").alias("_cutoff")))


def judge(docs: DataFrame, labels: DataFrame, **levels: float) -> DataFrame:
    """Every row with its measures and ``_kept``: whether it passes the base rules and its stratum's cutoff.

    Base rules: at least 50 words, at most half of them in repeated three-word windows. Null and empty texts
    fail them. Repeated rows are judged alike; rows without a ``doc_id`` are judged but never calibrate.
    Columns of the input are kept; its own names must not begin with ``_``.
    """
    checkpoint_dir(docs.sparkSession)
    judged = with_badness(docs).checkpoint()
    cutoffs = F.broadcast(certified_cutoffs(judged, labels, **levels))
    return judged.join(cutoffs, "_stratum", "left").withColumn(
        "_kept", ~F.col("_base_failed") & (F.col("_badness") <= F.coalesce("_cutoff", F.lit(float("inf")))))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    return judge(rule_measures(docs), labels).where("_kept").select(docs.columns)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule measures of every document and whether it is kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(rule_measures(docs).drop("text"), labels).select(
        "doc_id", *(F.col(f"_{name}").alias(name) for name in names))
