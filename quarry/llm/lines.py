"""Drop boilerplate lines by how often they occur on their own site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import qcol

#: A line is boilerplate if it takes up more than this many characters of a site's average page.  The
#: share of pages that it may stand on so falls with its length, as long lines don't recur by chance.
MAX_LOAD = 0.05
#: Share of a site's pages up to which any line may recur, such as a quotation that a few pages have.
LEAST_SHARE = 0.001
#: Pages that must hold a line before its share means anything.
MIN_PAGES = 3
_BLANKS = " \t\x0b\x0c\r"


def _bare(line: Column) -> Column:
    """A line without its outer blanks; lines are compared by this."""
    return F.trim(line, F.lit(_BLANKS))


def _page_key(text: Column) -> Column:
    return F.xxhash64(text, F.length(text))


def boilerplate_lines(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", max_load: float = MAX_LOAD, least_share: float = LEAST_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``host``, ``page`` and the array ``lines`` of hashes of the boilerplate lines on that page.

    Pages of a host with the same text count as one page, so that copying a
    page doesn't turn its text into boilerplate.  Nor do edited copies: a page
    counts only if its repeated lines are less than half of its text.
    """
    pages = docs.where(qcol(host_col).isNotNull() & qcol(text_col).isNotNull()).select(
        qcol(host_col).alias("host"), _page_key(qcol(text_col)).alias("page"), qcol(text_col).alias("text")
    )
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("total"))
    lines = (
        pages.select("host", "page", F.length("text").alias("size"), F.explode(F.split("text", "\n")).alias("line"))
        .select("host", "page", "size", _bare(F.col("line")).alias("line"))
        .where("line != ''")
        .select("host", "page", "size", F.xxhash64("line").alias("line"), F.length("line").alias("chars"))
        .distinct()
    )

    def frequent(counts: DataFrame) -> DataFrame:
        often = counts.where(F.col("pages") >= min_pages).join(totals, "host")
        allowed = F.greatest(F.lit(least_share), max_load / F.col("chars"))
        return often.where(F.col("pages") > F.col("total") * allowed).select("host", "line")

    repeated = frequent(lines.groupBy("host", "line").agg(F.count("*").alias("pages"), F.max("chars").alias("chars")))
    held = (
        lines.join(repeated, ["host", "line"])
        .groupBy("host", "page")
        .agg(F.collect_list(F.struct("line", "chars")).alias("held"), (2 * F.sum("chars") < F.max("size")).alias("counts"))
    )
    each = held.select("host", "page", "counts", F.explode("held").alias("at")).select("host", "page", "counts", "at.line", "at.chars")
    found = frequent(each.groupBy("host", "line").agg(F.count_if("counts").alias("pages"), F.max("chars").alias("chars")))
    return each.join(found, ["host", "line"]).groupBy("host", "page").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", max_load: float = MAX_LOAD, least_share: float = LEAST_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text_col``; rows and columns stay.

    Lines without a word are never boilerplate.  Rows without a host or a text
    stay as they are; a text of boilerplate alone becomes empty.
    """
    name = "boilerplate_of_page"
    while name in docs.columns:
        name += "_"
    found = boilerplate_lines(docs, text_col, host_col, max_load, least_share, min_pages).select(F.struct("host", "page", "lines").alias(name))
    lines = F.filter(F.split(qcol(text_col), "\n"), lambda line: ~F.array_contains(qcol(name)["lines"], F.xxhash64(_bare(line))))
    cleaned = F.when(qcol(name).isNull(), qcol(text_col)).otherwise(F.array_join(lines, "\n"))
    joined = docs.join(found, (qcol(host_col) == F.col(name)["host"]) & (_page_key(qcol(text_col)) == F.col(name)["page"]), "left")
    return joined.select(*[cleaned.alias(c) if c == text_col else qcol(c) for c in docs.columns])
