"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.extraction import extract_main_text
from doorstep.llm.html_lines import parse_outline
from doorstep.llm.page_diff import (
    longest_common_subsequence,
    compare_sketches,
    difference,
    sketch_page,
)
from doorstep.llm.queries import main_text
from tests.llm.corpus import (
    collect_column_by_id,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.rows import get_query_plan, unordered

PAGE_SCHEMA = "page_id long, url string, html string"
NOTICE = generate_text("notice", 150)


def generate_article(article_id):
    return [
        generate_text(("title", article_id), 5),
        *(generate_text((article_id, i), 30) for i in range(3)),
    ]


def wrap_in_tags(lines, tag="p"):
    return "".join(f"<{tag}>{line}</{tag}>" for line in lines)


def render_links(seed):
    return "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_text(seed, 5).split()
    )


def render_comments(article_id, attributes=""):
    return "".join(
        f"<div {attributes}><b>Reader {n}</b><p>{generate_text((article_id, n, 'c'), 50)}</p></div>"
        for n in range(3)
    )


LAYOUTS = {
    "semantic": lambda n, title, *body: (
        f"<header><h1>Site</h1></header><nav><ul>{render_links(n)}</ul></nav><main><article><header><h1>{title}</h1>"
        f"</header>{wrap_in_tags(body[:1])}<div class='ad'>{generate_text(n, 9)}</div>{wrap_in_tags(body[1:])}<div>Share this</div>"
        f"</article><section id='comments'>{render_comments(n)}</section></main><aside>{generate_text(n, 40)}</aside>"
        f"<form><label>Mail</label><button>Go</button></form><footer>{NOTICE}</footer>"
    ),
    "named": lambda n, title, *body: (
        f"<body class='has-sidebar'><div id='siteHeader'>Site {n}</div><div class='page with-sidebar'>"
        f"<div class='post'><h1>{title}</h1><div class='text'>{wrap_in_tags(body)}</div></div>"
        f"<div class='sidebar'>{generate_text(n, 20)}</div></div>{render_comments(n, 'class=comment')[:400]}"
    ),
    "unnamed": lambda n, title, *body: (
        f"<div class='a1'><ul>{render_links(n)}</ul></div><div class='b2'>{wrap_in_tags([NOTICE])}</div><div class='c3'>"
        f"<h1>{title}</h1>{wrap_in_tags(body[:2], 'div')}<div>Advertisement</div>{wrap_in_tags(body[2:], 'div')}</div>"
        f"<div class='d4'>{render_comments(n)}</div><div class='e5'>Page {n} of the site</div>"
    ),
    "discussed": lambda n, title, *body: (
        f"<div class='f1'><h1>{title}</h1><div class='g2'>{wrap_in_tags(body)}</div>"
        f"<div class='h3'>{wrap_in_tags(generate_text((n, reader), 60) for reader in 'abc')}</div></div>"
    ),
    "form": lambda n, title, *body: (
        f"<form><div class='no-sidebar'><nav>{render_links(n)}</nav><div><h2>{title}</h2>{wrap_in_tags(body)}</div></div></form>"
    ),
    "table": lambda n, title, *body: (
        f"<table><tr><td colspan=2>{NOTICE}<tr><td><ul>{render_links(n)}</ul><td><h1>{title}</h1>"
        f"{'<br><br>'.join(body)}<tr><td>All rights reserved</table>"
    ),
    "flat": lambda n, title, *body: wrap_in_tags(
        ["Welcome", NOTICE, title, *body, "Goodbye"]
    ),
}


def render_page(layout, article_id):
    return LAYOUTS[layout](article_id, *generate_article(article_id))


def extract(markup, *partners):
    outline = parse_outline(markup)
    return difference(
        outline,
        compare_sketches(
            sketch_page(outline),
            [sketch_page(parse_outline(partner)) for partner in partners],
        ),
    )[0]


def test_extracts_article_from_every_layout_regardless_of_partitioning(
    spark, configure
):
    rows = [
        (n, f"https://{layout}.example/{n % 7}/{n}", render_page(layout, n))
        for n, layout in enumerate([*LAYOUTS] * 20 + ["flat"] * 500)
    ]
    pages_df = table(spark, PAGE_SCHEMA, rows)
    result_df = extract_main_text(pages_df)
    assert collect_column_by_id(result_df, "text", "page_id") == [
        "\n".join(generate_article(n)) for n in range(len(rows))
    ]
    baseline = unordered(result_df)
    for num_partitions in ("1", "11"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        assert unordered(extract_main_text(pages_df)) == baseline


@pytest.mark.parametrize("layout", ["unnamed", "flat"])
def test_boilerplate_without_markup_hints_is_removed_only_with_partner_page(layout):
    expected = "\n".join(generate_article(1))
    assert (
        extract(render_page(layout, 1))
        != expected
        == extract(render_page(layout, 1), render_page(layout, 2))
    )


def test_pages_are_paired_by_path_within_their_host(spark):
    urls = [
        "http://a.example/news/1",
        "https://A.example:443/news/2#top",
        "http://a.example/shop/1",
    ]
    urls += ["http://a.example/shop/2", "http://b.example/shop/2"]
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(n, url, render_page("flat", n)) for n, url in enumerate(urls)],
    )
    assert collect_column_by_id(
        extract_main_text(pages_df), "partner_id", "page_id"
    ) == [1, 0, 3, 2, None]


@pytest.mark.parametrize("copies", [10, 400])
def test_consecutive_duplicate_pages_all_get_partners(spark, configure, copies):
    def render_visit(article_id, visit_id):
        return f"<title>{article_id}</title><nav>Visit {visit_id}</nav>{render_page('flat', article_id)}"

    article_ids = [0, 1, *[2] * copies, *[3] * copies, 4, *[5] * copies]
    rows = [
        (
            n,
            f"http://a.example/{article_id}?utm_source={n}",
            render_visit(article_id, n),
        )
        for n, article_id in enumerate(article_ids)
    ]
    results = []
    for num_partitions in ("1", "11"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        results.append(
            sorted(extract_main_text(table(spark, PAGE_SCHEMA, rows)).collect())
        )
        assert sum(row.partner_id is None for row in results[-1]) == 0
        assert [row.text for row in results[-1]] == [
            "\n".join(generate_article(article_id)) for article_id in article_ids
        ]
    assert results[0] == results[1]


def test_pairing_skips_near_duplicates_and_empty_pages_regardless_of_partitioning(
    spark, configure
):
    rng, markups = Random(3), []
    for article_id in range(150):
        for visit_id in range(rng.choice([1, 1, 1, 2, 3, 6, 70])):
            snapshot = f"<title>{article_id}</title>{render_page('flat', article_id)}<p>Seen {article_id} {visit_id}</p>"
            markups.append(snapshot if article_id % 7 else "")
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://a.example/{n:05}", markup) for n, markup in enumerate(markups)],
    )
    baseline = sorted(extract_main_text(pages_df).collect())
    assert sum(NOTICE in row.text for row in baseline) == 0
    assert [bool(row.text) for row in baseline] == list(map(bool, markups))
    for num_partitions in ("1", "29"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        assert sorted(extract_main_text(pages_df).collect()) == baseline


def test_pairing_breaks_ties_by_url_order(spark):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [
            (n, f"http://a.example/{name}", render_page("flat", n))
            for n, name in enumerate("cab")
        ],
    )
    assert collect_column_by_id(
        extract_main_text(pages_df), "partner_id", "page_id"
    ) == [2, 2, 1]


ORDINARY_LAYOUTS = [
    lambda title, *body: f"<h1>{title}</h1><article class='post tag-cookies'>{wrap_in_tags(body)}</article>",
    lambda title, *body: f"<article class='post social-policy'><h2>{title}</h2>{wrap_in_tags(body)}</article>",
    lambda title, *body: (
        f"<article><h1 id='cookies'>{title}</h1><p>{body[0]}</p><div class='related-posts'>{generate_text(title, 9)}</div>"
        f"<section id='related-work'><p>{body[1]}</p><ul><li><a href='/x'>{body[2]}</a></ul></section></article>"
    ),
    lambda title, *body: f"<main><p>We use cookies.</p><h1>{title}</h1>{wrap_in_tags(body)}<p>© The site</p></main>",
    lambda title, *body: f"<article><h1>{title}</h1>{wrap_in_tags(body)}<p>Please subscribe.</p></article>",
    lambda *lines: f"<title>The site</title>{wrap_in_tags([NOTICE * 9, *lines, 'Goodbye'])}",
]


def test_keeps_articles_with_misleading_attributes_and_removes_shared_lines_anywhere(
    spark,
):
    rows = [
        (
            n,
            f"http://site{n // 6}.example/{n}",
            ORDINARY_LAYOUTS[n // 6](*generate_article(n)),
        )
        for n in range(6 * len(ORDINARY_LAYOUTS))
    ]
    texts = collect_column_by_id(
        extract_main_text(table(spark, PAGE_SCHEMA, rows)), "text", "page_id"
    )
    assert texts == ["\n".join(generate_article(n)) for n in range(len(rows))]


def test_query_matches_brute_force_pairing_without_markup_hints(
    spark, tmp_path, configure
):
    rng, pages = Random(6), {}
    for n in range(400):
        host, section, subsection = (
            rng.choice("aab"),
            rng.randrange(9),
            rng.randrange(6),
        )
        template = [
            f"Top of {host}",
            f"Section {section}",
            f"Shelf {section} {subsection}",
        ]
        pages[n] = (
            host,
            f"/{section}/{subsection}/{n:03}",
            [*template[:2], *generate_article(n), template[2]],
        )
    rows = [
        (n, f"http://{host}.example{path}", wrap_in_tags(lines))
        for n, (host, path, lines) in pages.items()
    ]
    table(spark, PAGE_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))

    expected = {}
    rank = {n: position for position, n in enumerate(sorted(pages, key=pages.get))}
    for n, (host, path, lines) in pages.items():
        sort_keys = {
            other: (
                -len(commonprefix([path, pages[other][1]])),
                abs(rank[other] - rank[n]),
                rank[other],
            )
            for other in pages
            if other != n and pages[other][0] == host
        }
        partner_ids = sorted(sort_keys, key=sort_keys.get)[:5]
        content_lines = [
            line
            for line in lines
            if not all(line in pages[other][2] for other in partner_ids)
        ]
        expected[n] = (
            "\n".join(content_lines),
            partner_ids[0],
            len(lines) - len(content_lines),
        )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = main_text(spark, str(tmp_path))
    actual = result_df.collect()
    assert "Bucketed: true" in get_query_plan(
        result_df
    ) and not spark.catalog.listTables(pattern="doorstep*")
    assert {
        row.page_id: (row.text, row.partner_id, row.n_shared_lines) for row in actual
    } == expected
    assert {n_shared_lines for _, _, n_shared_lines in expected.values()} >= {2, 3}


def test_keeps_paragraph_quoted_by_only_one_partner():
    quoting_page = LAYOUTS["unnamed"](
        2, "Other", generate_article(1)[1], "More", "Yet more"
    )
    assert extract(
        render_page("unnamed", 1), quoting_page, render_page("unnamed", 3)
    ) == "\n".join(generate_article(1))


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a &amp;\n\t b&nbsp;&#233;&#x1F69A; &lt;p&gt;</p>", "a & b é🚚 <p>"),
        ("<p><b>one<br><p>t<i>w</i>o</b></div></p>", "one\ntwo"),
        (
            "<script>a='</p>'</script><style>p{}</style><!-- <p>c</p> --><p>x<span hidden>y</span>z",
            "xz",
        ),
        ("<![if x]><![odd[ y ]]><p>kept", "kept"),
        ("<nav>Home</nav><div class='cookie-notice'>Accept</div>", ""),
        (
            "<article><h1>T</h1><p><a href=x>link</a></p><ul><li>a<li>b</ul></article>",
            "T\nlink\na\nb",
        ),
        ("no markup", "no markup"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_parses_html_like_a_browser(markup, text):
    assert extract(markup) == text


# These pages are intentionally malformed.
MALFORMED_HTML_CASES = {
    "cut in a start tag": ("<p>kept<a href='http://a.exa", "kept"),
    "cut in an end tag": ("<p>kept</p", "kept"),
    "cut in a comment": ("<p>kept<!-- <p>old</p><p>older", "kept"),
    "cut in a reference": ("<p>kept &amp", "kept &"),
    "a sign and no tag": ("<p>1 < 2 <", "1 < 2 <"),
    "oddly closed comments": ("<p>a<!-->b<!--->c<!-- x --!>d", "abcd"),
    "open quotes": ("<p>one<p id=\"a>two<p id='b>three", "one\ntwo\nthree"),
    "endless tags": ("<p>kept" + "<a " * 100_000, "kept"),
    "endless comments": ("<p>kept" + "<!--x>" * 200_000, "kept"),
    "huge references": (
        f"<p title='&#{'9' * 5000};'>&#{'0' * 5000}65;&#{'9' * 5000};",
        "A\ufffd",
    ),
}


@pytest.mark.parametrize(
    "markup, text", MALFORMED_HTML_CASES.values(), ids=list(MALFORMED_HTML_CASES)
)
def test_malformed_markup_is_not_extracted_as_text(markup, text):
    assert extract(markup) == text


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abcd", max_size=200), st.text("abce", max_size=200), st.integers(1, 9))
def test_alignment_is_a_longest_common_subsequence(left, right, repeats):
    left = left * repeats
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        prev_lengths = lengths[:]
        for j, right_char in enumerate(right, 1):
            lengths[j] = (
                prev_lengths[j - 1] + 1
                if left_char == right_char
                else max(prev_lengths[j], lengths[j - 1])
            )
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(positions) == lengths[-1] and positions == sorted(set(positions))
    assert all(left[position] in right_iter for position in positions)


def test_handles_edge_case_rows(spark):
    long_article = [generate_text(n, 8) for n in range(20_000)]
    rows = [
        (1, "http://a.example/1", None),
        (2, "http://a.example/2", ""),
        (3, None, "<p>alone</p>"),
        *[(4, "http://b.example/4", "<p>twice</p>")] * 2,
        (None, "not a url", "<p>no id</p>"),
        (5, "http://c.example/5", wrap_in_tags(["Menu", *long_article])),
        (6, "http://c.example/6", wrap_in_tags(["Menu", "short"])),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, rows), "text key outline ranges url_range"
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, "alone"),
        (4, "twice"),
        (4, "twice"),
        (5, "\n".join(long_article)),
        (6, "short"),
    ]
    assert unordered(extract_main_text(pages_df).select("page_id", "text")) == [
        *expected,
        (None, "no id"),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_returns_article_element_text_for_every_page(spark, sample_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    result = main_text(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result)
