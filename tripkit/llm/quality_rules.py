"""Quality rules whose cutoffs come with a guarantee.

Rules measure symbols, repeated lines, repeated words and word length. For each
stratum (language) and rule, documents labelled good form the holdout. The
cutoff is the lowest one for which an exact binomial bound still promises that
at most a stated share of good documents is rejected; the error probability is
divided by the number of cutoffs chosen, so all promises hold together.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.graphs import stored
from tripkit.operators.transforms import bounded_broadcast

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Each rule's measure in whole ten-thousandths; high values are bad.
STEPS = 10_000
RULES = {
    "symbols": "n_symbols * 10000 div greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines * 10000 div greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words * 10000 div greatest(n_words, 1)",
    "long_words": "word_chars * 100 div greatest(n_words, 1)",
}


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs more than once.

    Window hashes are sorted with their positions, so equal windows lie side by
    side; the positions found are sorted again to count the words they cover
    once each.
    """
    count = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.transform(F.slice(words, F.lit(1), count), lambda _, i: F.struct(F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.cast("long").alias("at")))

    def repeated(order: Column) -> Column:
        near = lambda i: F.get(order, i)["window"]
        return F.filter(order, lambda x, i: (x["window"] == near(i - 1)) | (x["window"] == near(i + 1)))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                           lambda s, x: F.struct((s.n + x + 3 - F.greatest(s.end, x)).alias("n"),
                                                 (x + 3).alias("end")), lambda s: s.n)

    def bound(value: Column, function) -> Column:
        """Name an array once, so that it is not computed again for each use."""
        return F.get(F.transform(F.array(value), function), F.lit(0))

    return bound(F.sort_array(windows), lambda order: covered(F.sort_array(F.transform(repeated(order), lambda x: x["at"]))))


def measures(docs: DataFrame) -> DataFrame:
    """Count words, symbols, repeated lines and repeated words of whole texts."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"),
                        text.alias("text"), words.alias("words"), lines.alias("lines"))
            .select("doc_id", "stratum", F.size("words").cast("long").alias("n_words"),
                    F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
                    (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    _repeated_words(F.col("words")).alias("n_repeat_words"),
                    F.size("lines").cast("long").alias("n_lines"))
            .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")))


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series after a shift by eight, exact to about 1e-12."""
    x = n + F.lit(9.0)
    series = ((x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
              + 1 / (1260 * x * x * x * x * x))
    shift = F.log(n + 1)
    for k in range(2, 9):
        shift = shift + F.log(n + k)
    return series - shift


def allowed_rejections(n: Column, share: float, error: Column) -> Column:
    """Most rejections among ``n`` good documents that prove a rate below ``share``.

    The largest k for which a binomial of n trials with probability ``share``
    stays at or below k with probability at most ``error``; -1 if not even 0 does.
    Terms more than forty standard deviations below the mean are beyond double
    precision and skipped.
    """
    mean = n * share
    first = F.greatest(F.lit(0), F.floor(mean - 40 * F.sqrt(mean + 1))).cast("long")
    term = lambda k: F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                           + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share)))
    start = F.struct(F.lit(0.0).alias("sum"), (first - 1).alias("most"))
    return F.aggregate(F.sequence(first, F.greatest(first, F.ceil(mean).cast("long"))), start,
                       lambda s, k: F.struct((s["sum"] + term(k)).alias("sum"),
                                             F.when(s["sum"] + term(k) <= error, k).otherwise(s["most"]).alias("most")),
                       lambda s: s["most"])


def cutoffs(measured: DataFrame, labels: DataFrame, share: float, error: float) -> DataFrame:
    """One row per stratum with the highest accepted value of each rule.

    A rule without enough labelled documents to prove anything accepts all.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    good = measured.where("not base_failed").join(good, "doc_id", "left_semi")
    named = good.select("stratum", F.explode(F.create_map(*(
        x for name, rule in RULES.items() for x in (F.lit(name), F.least(F.expr(rule), F.lit(STEPS)))))).alias("rule", "value"))
    counts = named.groupBy("stratum", "rule", "value").agg(F.count("*").alias("n"))
    total = counts.groupBy("stratum", "rule").agg(F.sum("n").alias("total"))
    # One row is one cutoff to choose.
    total = total.withColumn("error", error / F.count("*").over(Window.partitionBy()))
    total = total.withColumn("most", allowed_rejections(F.col("total"), share / len(RULES), F.col("error")))
    # Of one stratum and rule there are at most 10,001 values.
    listed = counts.groupBy("stratum", "rule").agg(F.sort_array(F.collect_list(F.struct("value", "n")), asc=False).alias("values"))
    both = total.alias("t").join(listed.alias("l"), F.expr("t.rule = l.rule and t.stratum = l.stratum"))
    start = F.struct(F.lit(0).cast("long").alias("above"), F.lit(STEPS).cast("long").alias("cut"), F.lit(True).alias("going"))
    cut = F.aggregate("values", start, lambda s, x: F.when(
        s.going & (s.above + x.n <= F.col("most")),
        F.struct((s.above + x.n).alias("above"), (x.value - 1).cast("long").alias("cut"), F.lit(True).alias("going")))
        .otherwise(F.struct(s.above.alias("above"), F.when(s.going, x.value.cast("long")).otherwise(s.cut).alias("cut"),
                            F.lit(False).alias("going"))), lambda s: s.cut)
    return (both.select("t.stratum", "t.rule", F.when(F.col("most") >= 0, cut).otherwise(F.lit(STEPS)).alias("cut"))
            .groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cut")))


def verdicts(docs: DataFrame, labels: DataFrame, share: float = 0.02, error: float = 0.05) -> DataFrame:
    """Measure every document and say whether the rules keep it.

    With probability ``1 - error`` over the labelled holdout, the rules reject
    at most ``share`` of the good documents of every language. Returns
    ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``; a document that fails the
    base rules (under 50 words, or over half of them in repeated three-word
    windows) is never kept. ``docs`` needs ``doc_id``, ``text`` and ``lang``,
    ``labels`` needs ``doc_id`` and ``quality``; other columns are ignored.

    A NULL text has no words. NULL and empty languages form a stratum. In one without
    good labelled documents only the base rules act.
    Repeated documents are judged each; without labels only the base rules act.
    """
    # Read twice; a filter on it must not reach into the expressions that count.
    measured = stored(measures(docs), "measures")
    limits = bounded_broadcast(cutoffs(measured, labels, share, error))
    judged = measured.join(limits, "stratum", "left")
    fine = F.lit(True)
    for name, rule in RULES.items():
        fine = fine & (F.least(F.expr(rule), F.lit(STEPS)) <= F.coalesce(F.col(name), F.lit(STEPS)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & fine).alias("kept"))
