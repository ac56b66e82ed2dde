"""Quality rules whose cutoffs are certified on labelled documents.

Five measures of a text (symbols, capitals, repeated lines, repeated passages,
word length) each reject what lies above a cutoff. Cutoffs are upper quantiles
of good documents. For every language and quantile level, a separate labelled
holdout counts how many good documents the five cutoffs together would reject,
and an exact binomial test decides whether the true rate is surely at most
``max_false_rejection``. The tests share one error budget (Bonferroni), so with
probability ``1 - error`` every chosen set of cutoffs keeps its promise. A
language without enough labelled documents gets no cutoffs and loses nothing.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.llm.tables import written

WINDOW = 8
MEASURES = ("symbol_share", "capital_share", "dup_line_share", "repeat_share", "word_length")
LEVELS = (0.98, 0.99, 0.995, 0.998, 0.999, 1.0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _covered_words(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more in ``windows``."""

    def total(places: Column) -> Column:
        def width(place: Column, i: Column) -> Column:
            return F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - place, F.lit(WINDOW)))

        return F.aggregate(F.transform(places, width), F.lit(0), lambda a, x: a + x)

    def repeated(pairs: Column) -> Column:
        def twice(pair: Column, i: Column) -> Column:
            return F.coalesce(F.get(pairs, i + 1)["h"] == pair["h"], F.lit(False)) | F.coalesce(
                F.get(pairs, i - 1)["h"] == pair["h"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(pairs, twice), lambda p: p["i"]))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        _let(_let(pairs, repeated), total)
    )


def _repeat_words(words: Column) -> Column:
    def covered(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(WINDOW)]))
        return _let(windows, _covered_words)

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), covered)
    )


def text_measures(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per document with the counts the rules use, and the ``keep`` columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda chars: F.length(text) - F.length(F.regexp_replace(text, chars, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )

    return docs.select(
        *keep,
        _let(words, of_words).alias("w"),
        _let(lines, of_lines).alias("l"),
        count(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        count(r"\p{Lu}").cast("long").alias("n_capitals"),
    ).select(*keep, "w.*", "l.*", "n_symbols", "n_capitals")


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series above the shifted argument; exact to double precision."""
    x = n.cast("double") + 9
    shift = F.lit(0.0)
    for j in range(1, 9):
        shift = shift + F.log(n.cast("double") + j)
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    return (x - 0.5) * F.log(x) - x + 0.9189385332046727 + series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p).

    Summed downward from k while terms matter: below the mean they fall
    at least geometrically after a few standard deviations.
    """
    import math

    def term(i: Column) -> Column:
        logs = _log_factorial(n) - _log_factorial(i) - _log_factorial(n - i)
        return F.exp(logs + i * math.log(p) + (n - i) * math.log1p(-p))

    reach = F.ceil(40 * F.sqrt(n * p) + 100).cast("long")
    low = F.greatest(F.lit(0).cast("long"), k - reach)
    total = F.aggregate(F.sequence(low, k), F.lit(0.0), lambda a, i: a + term(i))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(total)


def _shares(measured: DataFrame) -> DataFrame:
    share = lambda part, whole: (F.col(part) / F.greatest(F.col(whole), F.lit(1))).cast("double")
    return measured.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("n_capitals", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "word_length": share("word_chars", "n_words"),
        }
    )


def certified_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05
) -> DataFrame:
    """Per stratum, the certified cutoffs that best separate bad from good documents.

    ``labelled`` has ``stratum``, ``quality`` (1 good, 0 bad), ``design``
    (true: proposes cutoffs; false: tests them) and the measures. Returns
    ``stratum`` and ``cutoffs``, an array in the order of ``MEASURES``.
    """
    levels = F.array(*map(F.lit, LEVELS))
    good = labelled.filter("design AND quality = 1")
    proposed = good.groupBy("stratum").agg(
        *[F.percentile_approx(m, levels, 10_000).alias(m) for m in MEASURES]
    )
    sets = proposed.select(
        "stratum",
        *[
            F.array(*[F.col(m)[i] for m in MEASURES]).alias(f"set{i}")
            for i in range(len(LEVELS))
        ],
    )
    tested = labelled.filter("NOT design").join(sets, "stratum")

    def rejects(i: int) -> Column:
        over = [F.col(m) > F.col(f"set{i}")[j] for j, m in enumerate(MEASURES)]
        return F.array_contains(F.array(*over), True).cast("long")

    counts = tested.groupBy("stratum").agg(
        F.sum(F.col("quality")).cast("long").alias("n_good"),
        F.sum(1 - F.col("quality")).cast("long").alias("n_bad"),
        *[F.sum(rejects(i) * F.col("quality")).alias(f"good{i}") for i in range(len(LEVELS))],
        *[F.sum(rejects(i) * (1 - F.col("quality"))).alias(f"bad{i}") for i in range(len(LEVELS))],
    )
    n_tests = F.coalesce(F.count("*").over(_whole()), F.lit(1)) * len(LEVELS)
    rows = counts.join(sets, "stratum").withColumn("n_tests", n_tests)
    options = F.array(
        *[
            F.struct(
                (
                    F.col(f"bad{i}") / F.greatest(F.col("n_bad"), F.lit(1))
                    - F.col(f"good{i}") / F.greatest(F.col("n_good"), F.lit(1))
                ).alias("gain"),
                F.lit(i).alias("level"),
                binomial_tail(F.col(f"good{i}"), F.col("n_good"), max_false_rejection).alias("p"),
                F.col(f"set{i}").alias("cutoffs"),
            )
            for i in range(len(LEVELS))
        ]
    )
    certified = F.filter(options, lambda o: o["p"] <= error / F.col("n_tests"))
    return rows.select("stratum", F.array_max(certified)["cutoffs"].alias("cutoffs"))


def _whole():
    """A window over the strata: one row for each language, however large the corpus."""
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(1))


def quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measure and judge every document.

    ``docs`` has ``doc_id``, ``text`` and the ``stratum`` column; ``labels``
    has ``doc_id`` and ``quality`` (1 good, 0 bad; a repeated id counts once,
    as bad if any row says so; null ids and labels are skipped). Returns
    ``doc_id``, the counts of ``text_measures``, ``base_failed`` (fewer than 20
    words, or over 30 % of words in repeated 8-word passages) and ``kept``.
    Null and empty texts have no words and fail. A null stratum is a stratum
    of its own. Rows with equal ids are judged separately.
    """
    keys = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    measured = _shares(written(text_measures(keys, "doc_id", "stratum"), "text-measures"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    marks = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    labelled = (
        measured.filter("NOT base_failed")
        .join(marks, "doc_id")
        .withColumn("design", F.xxhash64("doc_id") % 2 == 0)
    )
    cutoffs = written(certified_cutoffs(labelled), "certified-cutoffs")
    over = [F.col(m) > F.col("cutoffs")[j] for j, m in enumerate(MEASURES)]
    rejected = F.coalesce(F.array_contains(F.array(*over), True), F.lit(False))
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"),
    )
