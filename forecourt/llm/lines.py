"""Removes boilerplate: lines that appear on a large fraction of a site's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import keeping_result, materialize

_SPLIT_LINES_EXPR = r"split(text, '\n')"
_TRIMMED_LINE_EXPR = r"btrim(line, ' \t\r')"


def _with_page_keys(docs: DataFrame, host_column: str) -> DataFrame:
    """Wrap each row in a `page` struct, with a `version` hash to distinguish rows sharing an id."""
    return docs.select(
        F.struct("*").alias("page"),
        "doc_id",
        "text",
        F.col(host_column).alias("host"),
        F.xxhash64(F.isnull(host_column), host_column, "text").alias("version"),
    )


def find_boilerplate_lines(
    docs: DataFrame,
    host_column: str = "source",
    ratio: float = 0.05,
    min_pages: int = 3,
) -> DataFrame:
    """Return (host, line_hash, pages, share) for each host's boilerplate lines.

    A line is boilerplate if it appears on more than `ratio` of the host's pages and on at least
    `min_pages` of them. Without that minimum, every line of a tiny site would qualify. Lines are
    compared after trimming spaces, tabs and carriage returns. Blank lines are never boilerplate.

    Every row counts as a page, including duplicates and rows without text. A line counts once per
    page, and rows with a null host are grouped together. Counts are partially aggregated in each
    task, so skewed hosts and lines are not shuffled row by row.
    """
    pages = _with_page_keys(docs, host_column)
    hashes_expr = f"transform({_SPLIT_LINES_EXPR}, line -> if({_TRIMMED_LINE_EXPR} = '', NULL, xxhash64({_TRIMMED_LINE_EXPR})))"
    occurrences = pages.selectExpr(
        "host", f"explode(array_distinct({hashes_expr})) AS line_hash"
    )
    line_counts = (
        occurrences.dropna(subset="line_hash").groupBy("host", "line_hash").count()
    )
    frequent_lines = line_counts.withColumnRenamed("count", "pages").filter(
        F.col("pages") >= min_pages
    )
    host_totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    joined = lookup_join(
        materialize(frequent_lines),
        materialize(host_totals),
        ["host"],
        "inner",
        ["host"],
    )
    shares = joined.selectExpr("host", "line_hash", "pages", "pages / total AS share")
    return shares.filter(F.col("share") > ratio)


def _find_positions_to_drop(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return (doc_id, version, dropped): the line numbers to drop for pages with boilerplate."""
    lines = pages.selectExpr(
        "doc_id",
        "version",
        "host",
        f"posexplode({_SPLIT_LINES_EXPR}) AS (number, line)",
    )
    hashed_lines = lines.withColumn(
        "line_hash", F.expr(f"xxhash64({_TRIMMED_LINE_EXPR})")
    ).drop("line")
    matches = lookup_join(
        hashed_lines, boilerplate, ["host", "line_hash"], "left_semi", ["host"]
    )
    return matches.groupBy("doc_id", "version").agg(
        F.collect_set("number").alias("dropped")
    )


def drop_boilerplate(
    docs: DataFrame,
    host_column: str = "source",
    ratio: float = 0.05,
    min_pages: int = 3,
    count_column: str | None = "lines_dropped",
) -> DataFrame:
    """Remove each host's boilerplate (see `find_boilerplate_lines`) from `text`, keeping all rows.

    `docs` must have doc_id, text and `host_column`. If `count_column` is set, the number of dropped
    lines is written to it, replacing any existing column of that name. Other columns and remaining
    lines are unchanged. Null text stays null, and a page containing only boilerplate gets an empty
    string. Ids may be null or duplicated.
    """
    pages = _with_page_keys(docs, host_column)
    with keeping_result(docs.sparkSession) as keep_result:
        boilerplate = materialize(
            find_boilerplate_lines(docs, host_column, ratio, min_pages)
        )
        positions_to_drop = keep_result(_find_positions_to_drop(pages, boilerplate))

    joined = lookup_join(
        pages, positions_to_drop, ["doc_id", "version"], null_safe=["doc_id"]
    )
    # The outer transform binds the lines to a lambda variable so the text is split only once.
    clean_text_expr = rf"""transform(array(split(page.text, '\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]), '\n'))[0]"""
    page = F.col("page").withField(
        "text", F.expr(f"if(dropped IS NULL, page.text, {clean_text_expr})")
    )
    if count_column:
        page = page.withField(
            count_column, F.coalesce(F.array_size("dropped"), F.lit(0))
        )
    return joined.select(F.inline(F.array(page)))
