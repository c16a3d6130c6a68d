"""Test boilerplate removal against a pure-Python count of per-host line frequencies."""

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_df,
    read_sample_rows,
)
from tunetally.llm.audits import pages_without_boilerplate
from tunetally.llm.boilerplate import (
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from tunetally.llm.tables import read_table

PAGES_SCHEMA = "host string, text string"


def reference_drop_boilerplate(pages, max_ratio, min_pages):
    def line_key(host, line):
        return host or "", line.strip(" \t\r\v\f")

    page_counts = Counter(host or "" for host, _ in pages)
    line_counts = Counter(
        key
        for host, text in pages
        for key in {line_key(host, line) for line in (text or "").split("\n")}
    )
    boilerplate = {
        key
        for key, n in line_counts.items()
        if key[1] and n >= min_pages and n / page_counts[key[0]] > max_ratio
    }
    for host, text in pages:
        yield text and "\n".join(
            line for line in text.split("\n") if line_key(host, line) not in boilerplate
        )


def test_line_frequency_is_computed_per_host(spark):
    large_site = [
        (
            "large",
            f"menu\nown {n}" + "\nat the ratio" * (n < 3) + "\nabove it" * (n < 4),
        )
        for n in range(10)
    ]
    small_site = [("small", "menu\nquoted\nquoted\nquoted"), ("small", "menu")]
    result = drop_boilerplate(
        create_df(spark, PAGES_SCHEMA, large_site + small_site), max_ratio=0.3
    ).collect()
    assert {row.text for row in result if row.host == "small"} == {
        text for _, text in small_site
    }
    assert ("large", "own 0\nat the ratio", 4, 2) in result
    assert ("large", "own 9", 2, 1) in result


def test_handles_edge_cases_and_skewed_host(spark, as_if_large):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    pages = [(host, text) for host in (None, "", "odd") for text in EDGE_CASE_TEXTS] * 2
    pages += [
        ("hot", f" footer\r\n\n{n}\n{n % 3} of three\nfooter") for n in range(3000)
    ]
    pages += [("long", f"{long_text}\nend {n}") for n in range(3)]
    indexed_pages = [(*page, index, "mine") for index, page in enumerate(pages)]
    result = drop_boilerplate(
        create_df(spark, f"{PAGES_SCHEMA}, site int, n_lines string", indexed_pages),
        max_ratio=0.1,
    )
    assert result.columns == ["host", "text", "site", "n_lines", "n_dropped_lines"]
    assert [
        row.text for _, row in sorted(collect_by_key(result, "site").items())
    ] == list(reference_drop_boilerplate(pages, 0.1, 3))
    assert drop_boilerplate(create_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_extracts_host_and_visible_text(spark):
    html = '<script>a="</p>"</script><!-- <p>x --><P class="c"> 1 &lt; <b>2</b><br>3 < 4 &amp;lt;</p><style>open'
    rows = [
        ("HTTPS://me@WWW.Example.org:8080/a?b", html),
        ("//[::1]/a b", ""),
        ("no host", None),
        (None, "plain"),
    ]
    result = create_df(spark, "url string, html string", rows).select(
        extract_host("url"), extract_visible_text(F.col("html"))
    )
    assert result.collect() == [
        ("example.org", "1 < 2\n3 < 4 &lt;"),
        ("[::1]", ""),
        (None, None),
        (None, "plain"),
    ]


def test_sample_pages_match_reference(spark, sample_store):
    pages = (
        read_table(spark, sample_store, "pages")
        .select("page_id", extract_host("url"), extract_visible_text("html"))
        .collect()
    )
    result = collect_by_key(pages_without_boilerplate(spark, sample_store), "page_id")
    assert len(result) == len(read_sample_rows(sample_store, "pages"))
    assert [result[page.page_id].text for page in pages] == list(
        reference_drop_boilerplate([page[1:] for page in pages], 0.02, 3)
    )
    assert any(row.n_dropped_lines for row in result.values())
