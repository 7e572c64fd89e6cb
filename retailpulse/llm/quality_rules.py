"""Rule-based quality filtering: a table of thresholds on simple text ratios.

Each :class:`Rule` bounds one measure of a text. :func:`apply_rules` compiles
the table into one projection of built-in Spark functions, so the texts never
leave the JVM and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.text import WORD, documents

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
# Frequent function words of English, French, German and Spanish. Texts in other languages hold few of
# them and are not kept; give apply_rules a table without that rule, or with these words replaced, for such a corpus.
STOP_WORDS = (
    "the of and to in is that it for with as was on are be by this at from or "
    "le la les de des et en un une du que qui dans pour est sur par au ou avec "
    "der die das und ist zu den von mit ein eine nicht auf dem sich im als auch "
    "el los las y es para con no se lo una por del su al"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text if ``low <= measure <= high``; a missing bound does not bind."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("words_too_short_or_long", "mean_word_chars", 2.0, 14.0),
    Rule("too_many_symbols", "symbols_per_word", high=0.3),
    Rule("too_few_stop_words", "stop_word_share", low=0.02),
    Rule("too_many_repeated_lines", "dup_line_share", high=0.3),
)


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the counts and ratios the rules test; a missing text has no words.

    Every step is a projection whose results the next one uses, so a text is
    split into words once.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0).alias("lines"),
    )
    n_words = F.size("words")
    # Three-word windows in sorted order: equal ones are neighbours. The hash in front settles
    # nearly every comparison; the words behind it keep the order exact.
    window = lambda *words: F.struct(F.xxhash64(*words), *words)
    windows = F.when(n_words >= 3, F.sort_array(F.transform(
        F.slice("words", 1, n_words - 2),
        lambda word, i: F.struct(window(word, F.get("words", i + 1), F.get("words", i + 2)).alias("words"),
                                 i.alias("at")),
    ))).otherwise(F.array())
    counted = split.select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        windows.alias("windows"),
    )
    repeated = F.filter("windows", lambda x, i: x["words"].eqNullSafe(F.get("windows", i + 1)["words"])
                        | x["words"].eqNullSafe(F.get("windows", i - 1)["words"]))
    placed = counted.withColumn("repeats", F.sort_array(F.transform(repeated, lambda x: x["at"]))).drop("windows")
    # A window covers three words, or as many as lie before the next repeated window.
    covered = F.aggregate(
        F.transform("repeats", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("repeats", i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, words: total + words)
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return placed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.cast("long").alias("n_repeat_words"),
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
    )


def broken(rule: Rule) -> Column:
    """Whether a measured text breaks ``rule``."""
    value = F.col(rule.measure)
    tests = [value < bound for bound in [rule.low] if bound is not None]
    tests += [value > bound for bound in [rule.high] if bound is not None]
    return reduce(Column.__or__, tests, F.lit(False))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every text and judge it by the threshold table.

    Returns per document its measures, ``base_failed`` (under 50 words, or more
    than half of its words in repeated three-word windows), ``broken_rules``
    (names) and ``kept``. An empty or missing text has no words and is not kept. Rows are judged one by
    one, so repeated rows and missing ids have results of their own.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    names = F.filter(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]) if rules
                     else F.array().cast("array<string>"), lambda name: name.isNotNull())
    judged = measure_texts(docs).select("*", base_failed.alias("base_failed"), names.alias("broken_rules"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_rules(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")
