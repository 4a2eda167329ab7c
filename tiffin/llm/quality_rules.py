"""Filter documents by rules whose thresholds follow each language and source.

Every text is measured once. The measures of each language and source go into
mergeable quantile sketches, whose quartiles set the thresholds, and the
thresholds are joined back to the measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.tables import settled

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
FENCE = 3.0
# Documents at which a group's own quartiles weigh as much as those of its language.
EVEN_WEIGHT = 100

# Ratio checked by each rule, and how far beyond the quartile it may always lie. Ten lines are added
# to each text's own, so that one repeated line of a short text does not decide.
RULES = {
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.05),
    "word_length": ("try_divide(word_chars, n_words)", 3.0),
    "duplicate_line_share": ("n_dup_lines / (n_lines + 10)", 0.2),
    "repeated_word_share": ("try_divide(n_repeat_words, n_words)", 0.35),
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(windows: str, position_bits: str) -> Column:
    """Words inside three-word windows that occur more than once.

    ``windows`` holds, in ascending order, each window's hash with its position in the low bits:
    equal windows are neighbours. Their positions, in order, then say how many words they cover.
    """
    return F.expr(f"""
        aggregate(
            sort_array(transform(
                filter({windows}, (w, i) ->
                    shiftright(w, {position_bits}) = shiftright(get({windows}, i - 1), {position_bits})
                    OR shiftright(w, {position_bits}) = shiftright(get({windows}, i + 1), {position_bits})),
                w -> w & (shiftleft(1L, {position_bits}) - 1))),
            named_struct('covered', 0L, 'last', -3L),
            (found, at) -> named_struct('covered', found.covered + least(3L, at - found.last), 'last', at),
            found -> found.covered)""")


def measure_texts(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of each document; all zero for null text."""
    texts = docs.select(
        F.col("doc_id").cast("long"), "lang", "source", F.coalesce("text", F.lit("")).alias("text")
    )
    words = texts.select(
        "doc_id", "lang", "source",
        F.length(_without("text", WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without("text", SYMBOLS))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.length(_without(line, WHITE_SPACE)) > 0).alias("lines"),
        F.filter(F.split("text", r"[ \t-\r]+"), lambda word: word != "").alias("words"),
    )
    windows = words.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("length(bin(size(words)))").alias("bits"),
        F.expr("""
            CASE WHEN size(words) < 3 THEN array() ELSE sort_array(transform(sequence(0, size(words) - 3), i ->
                shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), length(bin(size(words)))) | i)) END
        """).alias("windows"),
    )
    return windows.withColumn("n_repeat_words", _repeated_words("windows", "bits")).drop("bits", "windows")


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each rule for every language and source.

    A limit lies ``FENCE`` times the distance between the quartiles outside them, but at least the
    rule's own margin. Quartiles are a mean of the group's own and its language's, from the merged
    sketches of that language's sources. The own ones weigh more with every document of the group,
    so a single further document never changes the limits abruptly.
    """
    sketches = measured.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n_docs"),
        *(F.kll_sketch_agg_double(F.expr(ratio).cast("double")).alias(rule) for rule, (ratio, _) in RULES.items()),
    )
    by_language = sketches.groupBy("lang").agg(
        *(F.kll_merge_agg_double(rule).alias(f"lang_{rule}") for rule in RULES)
    )

    def limits(rule: str, margin: float) -> Column:
        weight = F.col("n_docs") / (F.col("n_docs") + EVEN_WEIGHT)
        low, high = (
            weight * F.kll_sketch_get_quantile_double(rule, F.lit(q))
            + (1 - weight) * F.kll_sketch_get_quantile_double(f"lang_{rule}", F.lit(q))
            for q in (0.25, 0.75))
        reach = F.greatest(F.lit(margin), FENCE * (high - low))
        return F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(f"{rule}_limits")

    return (
        sketches.alias("own")
        .join(by_language.alias("all"), F.col("own.lang").eqNullSafe(F.col("all.lang")))
        .select("own.lang", "source", *(limits(rule, margin) for rule, (_, margin) in RULES.items()))
    )


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measures of each document, ``base_failed`` for fixed minimum rules, and the verdict ``kept``.

    Null and empty texts have no words and fail. Null languages and sources form groups of their
    own. Repeated rows are judged one by one, and an empty table gives an empty result.
    """
    measured = settled(measure_texts(docs))
    limits = adaptive_limits(measured)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    inside = F.col("n_words") > 0
    for rule, (ratio, _) in RULES.items():
        inside &= F.expr(ratio).between(F.col(f"{rule}_limits.low"), F.col(f"{rule}_limits.high"))
    return (
        measured.alias("m")
        .join(
            limits.alias("l"),
            F.col("m.lang").eqNullSafe(F.col("l.lang")) & F.col("m.source").eqNullSafe(F.col("l.source")),
            "left",
        )
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & F.coalesce(inside, F.lit(False))).alias("kept"),
        )
    )


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
