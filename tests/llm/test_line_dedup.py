import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gustlake.llm.html_text import extract_visible_text
from gustlake.llm.line_dedup import WHITESPACE, drop_site_boilerplate, url_host
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), host=pa.string(), text=pa.string())


def brute_force(rows, ratio):
    def split_and_strip(text):
        return [line.strip(WHITESPACE) for line in (text or "").split("\n")]

    pages_per_host = Counter(host for _, host, _ in rows if host is not None)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in rows
        for line in set(split_and_strip(text)) - {""}
    )
    boilerplate = {
        (host, line)
        for (host, line), n in pages_per_line.items()
        if host in pages_per_host and n > 1 and n / pages_per_host[host] > ratio
    }
    for page_id, host, text in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (host, line.strip(WHITESPACE)) not in boilerplate
        ]
        num_non_blank = sum(map(bool, split_and_strip(text)))
        yield page_id, host, "\n".join(content_lines), pages_per_host.get(
            host
        ), num_non_blank, len(lines) - len(content_lines)


@pytest.mark.parametrize("ratio", [0.1, 0.3])
def test_boilerplate_removal_matches_brute_force_with_skewed_hosts(spark, ratio):
    rng = random.Random(1)
    hosts = (
        ["busy"] * 500 + [None] * 50 + [f"h{rng.randrange(150)}" for _ in range(500)]
    )

    def make_page_text():
        lines = (
            f"{rng.choice(['', ' '])}line {int(rng.expovariate(0.15))}"
            for _ in range(5)
        )
        return "\n".join([*lines, "", "menu\r"][: rng.randint(1, 7)])

    rows = [(n, host, make_page_text()) for n, host in enumerate(hosts)]
    rows += [(None, "odd", text) for text in EDGE_CASE_TEXTS] + rows[-3:]
    rows += [(-n, "long", "\n".join(map(str, range(n, 100_000, n)))) for n in (1, 2)]
    assert_rows_equal(
        drop_site_boilerplate(pages(spark, rows), ratio), brute_force(rows, ratio)
    )


def test_drops_only_lines_exceeding_ratio_within_host(spark):
    rows = [
        (1, "a", "x\ny\nx"),
        (2, "a", "x\ny"),
        (3, "a", "x"),
        (4, "a", None),
        (5, "b", "x\nx"),
    ]
    cleaned_df = drop_site_boilerplate(
        with_conflicting_columns(pages(spark, rows), "page", "lines", "n_lines"), 0.5
    )
    assert [row.text for row in cleaned_df.orderBy("page_id").collect()] == [
        "y",
        "y",
        "",
        "",
        "x\nx",
    ]
    assert (
        cleaned_df.first().page == "extra"
        and dict(cleaned_df.dtypes)["n_lines"] == "bigint"
    )


def test_requires_only_host_and_text_columns(spark):
    assert (
        drop_site_boilerplate(pages(spark, [(1, "a", "x")]).drop("page_id"))
        .first()
        .text
        == "x"
    )


@pytest.mark.parametrize(
    ("url", "host"),
    [
        ("https://user:pw@WWW.Example.com.:8080/a@b?c", "www.example.com"),
        ("//example.org#top", "example.org"),
        ("http://[::1]:80/", "[::1]"),
        ("not a url", None),
        ("file:///tmp", None),
        (None, None),
    ],
)
def test_extracts_host_from_url(spark, url, host):
    # The credentials are dummy test values.
    assert spark.range(1).select(url_host(lit(url).cast("string"))).first()[0] == host


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            '<title>t</title><script>x="</p>"</script><p>a <b>b</b><BR>c</p> <!-- <p>d --><li>e',
            "a b\nc\ne",
        ),
        ("1 < 2 &amp;lt; &quot;3&quot;<style>never closed", '1 < 2 &lt; "3"'),
        ("<p>" * 50_000 + "x" + "<a " * 50_000, "x"),
    ],
    ids=["markup", "references", "very many tags"],
)
def test_extracts_visible_text(spark, html, text):
    assert spark.range(1).select(extract_visible_text(lit(html))).first()[0] == text
