"""Quality rules whose cutoffs follow each language and source.

Word, symbol and repetition counts of every document feed mergeable quantile
sketches per (language, source).  A document fails where a measure lies far
outside the usual spread of its own group, so a forum and an encyclopaedia
are each held to their own habits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import qcol
from quarry.llm.expressions import let, spaced_words, window_hashes
from quarry.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
#: Least distance from the upper quartile at which a document can fail, by measure.  Groups
#: whose documents hardly differ would otherwise lose documents over trifles.
MARGINS = {"symbol_share": 0.1, "dup_line_share": 0.3, "repeat_share": 0.1, "mean_word_length": 4.0}


def _repeated_words(words: Column, width: int = 5) -> Column:
    """Words inside a ``width``-word window that the text holds at least twice."""

    def covered(pairs: Column) -> Column:
        again = F.filter(
            pairs,
            lambda s, i: (s["hash"] == F.get(pairs, i - 1)["hash"]) | (s["hash"] == F.get(pairs, i + 1)["hash"]),
        )
        return let(
            F.sort_array(F.transform(again, lambda s: s["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(width), F.get(at, i + 1) - p)),
                F.lit(0).cast("bigint"),
                lambda total, n: total + n,
            ),
        )

    return let(
        window_hashes(words, width),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(
            let(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), covered)
        ),
    )


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\n\x0b\x0c\r", "") != ""),
        lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
    )


def document_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``id_col``, the ``groups`` columns as ``group_0``, ``group_1``, ..., and five counts per document.

    A NULL text counts as empty.  Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(qcol(text_col), F.lit(""))
    counted = docs.select(
        qcol(id_col).alias("id"),
        *[qcol(g).alias(f"group_{i}") for i, g in enumerate(groups)],
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        _duplicate_lines(text).alias("n_dup_lines"),
        (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).alias("n_lines"),
        let(
            spaced_words(text),
            lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), _repeated_words(w).alias("n_repeat_words")),
        ).alias("counts"),
    )
    return counted.select("*", "counts.n_words", "counts.n_repeat_words").drop("counts")


def adaptive_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    groups: tuple[str, ...] = ("lang", "source"),
    spread: float = 6.0,
    min_group: int = 50,
) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks texts of under 10 words, or with over 20% of their
    words in repeated five-word windows.  The others are compared with their
    group: for each share, the cutoff is the upper quartile plus ``spread``
    times the distance between the quartiles, or plus the measure's margin
    where that is more.  Groups of under ``min_group`` documents take the
    cutoffs of all documents together, merged from the same sketches.  NULL
    group values form a group of their own; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = [f"group_{i}" for i in range(len(groups))]
    n = F.col("n_words")
    measured = document_measures(docs, id_col, text_col, groups).checkpoint()
    shares = measured.select(
        "*",
        (n < 10).alias("short"),
        F.try_divide(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        F.try_divide(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_share"),
        F.try_divide(F.col("n_repeat_words"), n).alias("repeat_share"),
        F.try_divide(F.col("word_chars"), n).alias("mean_word_length"),
    )

    sketches = (
        shares.where(~F.col("short"))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_group"), *[F.kll_sketch_agg_double(m).alias(m) for m in MARGINS])
    ).checkpoint()
    overall = sketches.agg(*[F.kll_merge_agg_double(m).alias(m) for m in MARGINS])

    def cutoff(sketch: Column, margin: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        limit = high + F.greatest(spread * (high - low), F.lit(margin))
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, limit)

    common = overall.select(*[cutoff(F.col(m), margin).alias(m) for m, margin in MARGINS.items()]).first()
    limits = sketches.select(
        *[F.col(k).alias(f"of_{k}") for k in keys],
        *[
            F.when(F.col("n_group") >= min_group, cutoff(F.col(m), margin))
            .otherwise(F.lit(common[m]).cast("double"))
            .alias(f"{m}_limit")
            for m, margin in MARGINS.items()
        ],
    )
    same_group = F.lit(True)
    for k in keys:
        same_group = same_group & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    failed = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    unusual = F.lit(False)
    for m in MARGINS:
        unusual = unusual | F.coalesce(F.col(m) > F.col(f"{m}_limit"), F.lit(False))
    return shares.join(limits, same_group, "left").select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~unusual).alias("kept"),
    )
