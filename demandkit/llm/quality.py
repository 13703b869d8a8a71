"""Quality rules whose limits adapt to each language and source.

Every document gets a few ratios. Mergeable quantile sketches of the ratios, one for each language
and source, say what is usual there; documents far outside are rejected. Fixed base rules reject
very short and very repetitive documents first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.frames import documents, let, stored

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Ratio -> least spread of its middle half that counts, so that a ratio that is nearly constant
#: in a group doesn't reject documents for a trifle.
RATIOS = {"symbol_share": 0.01, "word_length": 0.5, "dup_line_share": 0.1, "repeat_share": 0.05}
#: Ratios that can also be too low. The others count flaws, and no document has too few of those.
TWO_SIDED = {"word_length"}


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice, each word counted once."""

    def covered(windows: Column) -> Column:
        """Sort the windows; neighbours that are equal mark repeated places; add up what those cover."""
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def places(ranked: Column) -> Column:
            same = F.transform(
                ranked,
                lambda x, k: F.when(
                    (x.w == F.get(ranked, k - 1).w) | (x.w == F.get(ranked, k + 1).w), x.i
                ),
            )
            return F.sort_array(F.array_compact(same))

        def length(at: Column) -> Column:
            widths = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
            return F.aggregate(widths, F.lit(0).cast("long"), lambda a, b: a + b)

        return let(let(ordered, places), length)

    def repeated(w: Column) -> Column:
        windows = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return let(
            F.slice(windows, 1, F.size(w) - 2),
            lambda v: F.when(F.size(F.array_distinct(v)) == F.size(v), F.lit(0).cast("long")).otherwise(covered(v)),
        )

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(words, repeated))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``measures`` with what the rules look at; a null text counts as empty.

    n_words (parts between white space), word_chars, n_symbols, n_lines (lines with a word),
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in repeated three-word
    windows) and base_failed (under 50 words, or over half of them in repeated windows).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(whole, F.lit(WHITE_SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    length = F.length(whole)

    def measured(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))

    def counted(found: Column) -> Column:
        return F.struct((F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("dup"), F.size(found).cast("long").alias("all"))

    return (
        docs.withColumn("measures", F.struct(let(words, measured).alias("w"), let(lines, counted).alias("l")))
        .withColumn(
            "measures",
            F.struct(
                F.col("measures.w.n_words").alias("n_words"),
                F.length(F.translate(whole, WHITE_SPACE, "")).cast("long").alias("word_chars"),
                (length - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                F.col("measures.l.all").alias("n_lines"),
                F.col("measures.l.dup").alias("n_dup_lines"),
                F.col("measures.w.n_repeat_words").alias("n_repeat_words"),
                (
                    (F.col("measures.w.n_words") < 50)
                    | (100 * F.col("measures.w.n_repeat_words") > 50 * F.col("measures.w.n_words"))
                ).alias("base_failed"),
            ),
        )
    )


def _ratios() -> dict[str, Column]:
    m = F.col("measures")
    return {
        "symbol_share": m.n_symbols / F.greatest(m.word_chars, F.lit(1)),
        "word_length": m.word_chars / F.greatest(m.n_words, F.lit(1)),
        "dup_line_share": m.n_dup_lines / F.greatest(m.n_lines, F.lit(1)),
        "repeat_share": m.n_repeat_words / F.greatest(m.n_words, F.lit(1)),
    }


def adaptive_limits(measured: DataFrame, lang: str, source: str, width: float, min_docs: int) -> DataFrame:
    """Lowest and highest usual value of each ratio for every language and source.

    Sketches are built over the documents that pass the base rules and merged over tasks. A source
    with under ``min_docs`` such documents takes the limits of its language, whose sketch is the
    merger of those of its sources. Limits lie ``width`` times the spread of the middle half beyond it.
    """
    ratios = _ratios()
    passed = measured.filter(~F.col("measures.base_failed"))
    by_source = passed.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(ratio).alias(name) for name, ratio in ratios.items()]
    )
    by_source = stored(by_source, "ratio-sketches")
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in ratios]
    )

    def limits(name: str) -> Column:
        sketch = F.when(F.col("n") >= min_docs, F.col(name)).otherwise(F.col(f"lang_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        beyond = width * F.greatest(high - low, F.lit(RATIOS[name]))
        return F.struct((low - beyond).alias("low"), (high + beyond).alias("high")).alias(name)

    return by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*map(limits, ratios)).alias("usual")
    )


def quality_verdicts(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", width: float = 4.0, min_docs: int = 200
) -> DataFrame:
    """Add ``measures`` and ``kept`` to every document.

    ``kept`` is false where a base rule fails, or where symbols, duplicate lines or repeated words are
    more than usual, or words longer or shorter, for the document's language and source. Null
    languages and sources are groups of their own. Input columns named measures or kept are replaced.
    The measured documents are stored once and read for the limits (measures alone) and the verdicts.
    """
    measured = stored(text_measures(docs.drop("kept"), text), "measured-documents")
    limits = stored(adaptive_limits(measured, lang, source, width, min_docs), "ratio-limits")
    inside = F.lit(True)
    for name, ratio in _ratios().items():
        inside = inside & (ratio <= F.col(f"usual.{name}.high"))
        if name in TWO_SIDED:
            inside = inside & (ratio >= F.col(f"usual.{name}.low"))
    same = F.col(lang).eqNullSafe(F.col("of_lang")) & F.col(source).eqNullSafe(F.col("of_source"))
    return (
        measured.join(limits, same, "left")
        .withColumn("kept", ~F.col("measures.base_failed") & F.coalesce(inside, F.lit(True)))
        .select(*[f"`{c}`" for c in measured.columns], "kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    judged = quality_verdicts(documents(spark, folder))
    return judged.select("doc_id", *[F.col(f"measures.{name}").alias(name) for name in fields], "kept")
