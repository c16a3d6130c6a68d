"""Removal of boilerplate lines repeated across a site's pages, such as menus, footers and notices.

Line frequency is computed per site, so one host's boilerplate is preserved when another host quotes it.
This module uses only built-in Spark SQL functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.expressions import let, or_empty, binary_search_floor
from tunetally.llm.tables import ROW, nest_columns, unnest_columns, stored
from tunetally.operators.joins import lookup_join

_WHITE_SPACE = " \t\r\v\f"
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[.*?\]|[^/?#:\s]*)"
)
# HTML elements that start a new line, and entities that escape markup or are common in footers.
_BLOCK_TAGS = "article|aside|blockquote|br|div|footer|h[1-6]|header|li|main|nav|ol|p|pre|section|table|title|tr|ul"
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
}


def drop_boilerplate(
    pages: DataFrame,
    host: str = "host",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    count_lines: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages with the same ``host``.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their content. Each line is
    counted once per page. Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. Blank lines
    are preserved. If ``count_lines`` is true, the ``n_lines`` and ``n_dropped_lines`` columns are added.

    All rows are returned, even if all their text is removed. Null text stays null and has no lines; an empty string has
    one blank line. Every row counts as a page, including duplicates and rows without text. Pages with a null or empty
    host are grouped as one site. Runtime is linear in text length.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError("The boilerplate ratio must be from 0 to 1")
    site = or_empty(F.col(host).cast("string"))
    boilerplate_lines = _find_boilerplate_lines(
        pages.select(site.alias("site"), "text"), max_ratio, min_pages
    )
    # Each site's array is bounded by its mean lines per page divided by max_ratio, regardless of site size.
    site_hashes = stored(
        boilerplate_lines.groupBy("site").agg(
            F.sort_array(F.collect_list("line_hash")).alias("boilerplate")
        )
    )
    joined = lookup_join(
        nest_columns(pages, site=site), site_hashes, "site", "left"
    ).withColumn("lines", F.split(f"{ROW}.text", "\n"))
    joined = joined.withColumn(
        "kept", F.filter("lines", lambda line: ~let(_line_hash(line), _is_boilerplate))
    )
    n_lines, n_retained = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("bigint")
        for name in ("lines", "kept")
    )
    count_columns = (
        {"n_lines": n_lines, "n_dropped_lines": n_lines - n_retained}
        if count_lines
        else {}
    )
    return unnest_columns(joined, text=F.array_join("kept", "\n"), **count_columns)


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Find each site's boilerplate line hashes. Both counts use map-side aggregation; the join salts skewed sites."""
    hashes = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    page_lines = pages.select("site", F.explode(hashes).alias("line_hash")).where(
        F.col("line_hash").isNotNull()
    )
    line_counts = (
        page_lines.groupBy("site", "line_hash")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    site_totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    return lookup_join(line_counts, site_totals, "site", skew_of=pages).where(
        F.col("pages") / F.col("site_pages") > max_ratio
    )


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Extract visible text, one line per block element. Unclosed comments, scripts and styles extend to end of input."""
    text = F.regexp_replace(
        html, r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))", ""
    )
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*+>", "\n")
    text = F.regexp_replace(text, r"<[A-Za-z/!][^<>]*+>", "")
    for entity, character in (*_ENTITIES.items(), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.array_join(
        F.array_remove(F.transform(F.split(text, "\n"), _trim_line), ""), "\n"
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _line_hash(line: Column) -> Column:
    return let(
        _trim_line(line), lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed))
    )


def _is_boilerplate(line_hash: Column) -> Column:
    boilerplate = F.col("boilerplate")
    return F.coalesce(
        F.get(boilerplate, binary_search_floor(boilerplate, line_hash)) == line_hash,
        F.lit(False),
    )
