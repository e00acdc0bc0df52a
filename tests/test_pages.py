"""Test page extraction on synthetic HTML and against a reference DOM parser."""

import re
from collections import Counter
from functools import partial
from html.parser import HTMLParser
from urllib.parse import urlsplit
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq
import pytest

from linkloom.functions.markup import find_blocks
from linkloom.operators.pages import extract_links, extract_products
from linkloom.plans.crawling import scrape
from linkloom.queries import crawling, ranking, streams
from linkloom.session import run_concurrently
from linkloom.sources import schemas
from linkloom.sources.readers import table_path
from linkloom.sources.scratch import create_literal_df
from tests.comparison import assert_same_rows
from tests.samples import START, make_fetched_page, read_text, write_rows, write_tables


class Document(HTMLParser):
    """Parse a full HTML page into a tree, storing text nodes as separate elements."""

    def __init__(self, html):
        super().__init__()
        self.root = Element("root")
        self.path = [self.root]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.path[-1], tag, dict(attrs))
        if tag not in ("br", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def extract_text(element):
    return None if element is None else "".join(element.itertext())


def extract_number(element, pattern, number_type=float):
    try:
        return number_type(
            re.search(pattern, extract_text(element))[1].replace(",", "")
        )
    except (TypeError, ValueError):
        return None


def parse_product(row) -> tuple:
    root = Document(row["html"]).root
    asin = row["url"].split("/")[-1]
    bylines = [
        sibling
        for container in root.findall(".//div[@class='buying']")
        for i, child in enumerate(container)
        if child.tag == "h1" and "parseasinTitle" in child.get("class", "")
        for sibling in container[i:]
        if sibling.tag == "span"
    ]
    title = extract_text(root.find(".//span[@id='btAsinTitle']"))
    prices = [
        extract_number(
            root.find(
                f".//table[@class='product']//span[@id='{price_type}PriceValue']"
            ),
            r"\$([\d.]*)",
        )
        for price_type in ("list", "actual")
    ]
    reviews = root.find(".//span[@class='crAvgStars']")
    stars = None if reviews is None else reviews.find(f"span[@name='{asin}']")
    links = (extract_text(root.find(".//div[@id='purchaseSimsData']")) or "").split(
        ","
    )[:25]
    return (
        row["fetch_id"],
        asin,
        title and title.strip(),
        extract_text(bylines[0]).strip().replace("by\xa0", "") if bylines else None,
        next((price for price in prices if price is not None), None),
        extract_number(stars, r"([\d.]+) out of [\d.]+ stars"),
        extract_number(reviews, r"([\d,]+) customer reviews", int),
        [link for link in links if link],
    )


@pytest.fixture(scope="module")
def fetched(medium_tables):
    rows = pq.read_table(table_path(medium_tables, "fetched_pages")).to_pylist()
    return [
        (row, parse_product(row)) for row in rows if 200 <= row["http_status"] < 300
    ]


def get_latest_priced_shop_products(parsed_pages) -> list[tuple]:
    shop_products = (
        product
        for row, product in parsed_pages
        if f".{urlsplit(row['url']).hostname}".endswith(".shop.example")
    )
    return list(
        {
            product[1]: product for product in shop_products if product[4] is not None
        }.values()
    )


def test_fields_match_reference_parser(spark, medium_tables, fetched):
    assert_same_rows(
        crawling.extract_product_fields(spark, medium_tables),
        [product[:-1] for _, product in fetched],
    )


def test_links_match_reference_parser(spark, medium_tables, fetched):
    links_df = crawling.extract_product_links(spark, medium_tables).select(
        "fetch_id", "asin", "link"
    )
    assert_same_rows(
        links_df,
        [(*product[:2], link) for _, product in fetched for link in product[-1]],
    )


def test_feed_keeps_first_priced_page_per_product(spark, medium_tables, fetched):
    expected = get_latest_priced_shop_products(
        sorted(fetched, key=lambda pair: -pair[0]["fetch_id"])
    )
    assert_same_rows(crawling.scrape_pages_to_feed(spark, medium_tables), expected)


def test_stream_keeps_latest_priced_page_per_product(spark, medium_tables, fetched):
    expected = get_latest_priced_shop_products(
        sorted(fetched, key=lambda pair: (pair[0]["fetched_at"], pair[0]["fetch_id"]))
    )
    assert_same_rows(streams.stream_pages_to_products(spark, medium_tables), expected)


def test_pages_to_ranks_matches_reference_pagerank(spark, medium_tables, fetched):
    products = get_latest_priced_shop_products(
        sorted(fetched, key=lambda pair: -pair[0]["fetch_id"])
    )
    adjacency = {asin: targets for _, asin, *_, targets in products if asin}
    edges = [
        (src, dst)
        for src, targets in adjacency.items()
        for dst in targets
        if dst in adjacency
    ]
    out_degree = Counter(src for src, _ in edges)
    n = len({dst for _, dst in edges})
    ranks = {dst: 1 / n for _, dst in edges}
    for _ in range(7):
        prev_ranks, ranks = ranks, {}
        for src, dst in edges:
            if src in prev_ranks:
                ranks[dst] = (
                    ranks.get(dst, 0.15 / n) + 0.85 * prev_ranks[src] / out_degree[src]
                )
        if all(abs(rank - prev_ranks[asin]) < 0.15 / n for asin, rank in ranks.items()):
            break
    expected = [(asin, rank / sum(ranks.values())) for asin, rank in ranks.items()]
    assert len(expected) > 100
    assert_same_rows(
        ranking.pages_to_ranks(spark, medium_tables).drop("title"), expected
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<SPAN lang=x ID=btAsinTitle>a<span>b<span>c</span></span>d</SPAN>e",
            {"title": "abcd"},
        ),
        (
            "<span id='btAsinTitle'>&amp;lt;&lt;b&gt; 1 < 2 &#x1F4D8;</span>",
            {"title": "&lt;<b> 1 < 2 \N{BLUE BOOK}"},
        ),
        (
            '<span title="a > b id=btAsinTitle">x</span><span data-id="btAsinTitle">y</span>',
            {},
        ),
        (
            "<!-- <span id=btAsinTitle>x</span> --><script>'<span id=btAsinTitle>y</span>'</script>",
            {},
        ),
        (
            "<span id=btAsinTitle>a<!-- </span> -->b<br>c</i></span><span id=btAsinTitle>d</span>",
            {"title": "abc"},
        ),
        ("<h1><span id=btAsinTitle>unclosed</h1>after", {"title": "unclosed"}),
        ("<div id=purchaseSimsData>a,b,cut off<a hr", {"links": "a,b,cut off"}),
        ("<table class=offer><span id=listPriceValue>$1</span></table>", {}),
        (
            "<table class=product></table><table class='x product'><table></table><span id=listPriceValue>$2",
            {"list_price": "$2"},
        ),
        (
            "<div class=buying><span>no</span><p><h1 class=parseasinTitle></h1><b><span>no</span></b><span>yes</span>",
            {"maker": "yes"},
        ),
        (
            "<div class=buying><div><h1 class=parseasinTitle></h1><span>no</span></div></div><span>no</span>",
            {},
        ),
        (
            "<span class=crAvgStars><b><span name=A>x</span></b><span name=B>y</span><span name=A>z</span></span>",
            {"reviews": "xyz", "stars": "z"},
        ),
        (
            "<span class=crAvgStars></span><span class=crAvgStars><span name=A>x</span></span>",
            {"reviews": ""},
        ),
    ],
)
def test_find_blocks_respects_html_structure(html, expected):
    assert find_blocks(html, "A") == expected


def test_parses_numeric_fields_from_shop_text(spark):
    def make_price_html(list_price, actual_price):
        return f"<table class=product><span id=listPriceValue>{list_price}</span><span id=actualPriceValue>{actual_price}</span>"

    def make_review_html(stars, count):
        return f"<span class=crAvgStars><span name=A>{stars} out of 5 stars</span>({count})</span>"

    pages = [
        make_price_html("$1,234.00", "$9")
        + make_review_html("4.25", "1,204 customer reviews"),
        make_price_html("$ see cart $3", "$9.60 - $12")
        + make_review_html("5", "1 customer review"),
        make_price_html("$1.2.3", "$.")
        + make_review_html("no", "99999999999 customer reviews"),
    ]
    pages_df = create_literal_df(
        spark,
        [(i, START, "/dp/A", 200, html) for i, html in enumerate(pages)],
        schemas.PAGES,
    )
    result_df = extract_products(pages_df).select(
        "fetch_id", "price", "rating", "raters"
    )
    assert_same_rows(
        result_df, [(0, 1.0, 4.25, 1204), (1, 9.6, 5.0, None), (2, None, None, None)]
    )


def test_empty_links_count_toward_position_and_limit(spark):
    pages_df = create_literal_df(
        spark,
        [
            make_fetched_page(1, "A", links="x,, y,z"),
            make_fetched_page(2, "B", links="x", status=404),
        ],
        schemas.PAGES,
    )
    links_df = extract_links(pages_df, link_limit=3, base_url="u/")
    assert_same_rows(links_df, [(1, 1, "A", "x", "u/x"), (1, 3, "A", " y", "u/ y")])


def test_each_page_is_parsed_once(spark):
    priced_df = extract_products(
        create_literal_df(spark, [make_fetched_page(1, "A")], schemas.PAGES)
    ).where("price IS NOT NULL")
    assert (
        priced_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_scrape_writes_single_line_per_product(spark, tmp_path):
    pages = [
        make_fetched_page(1, "A", "free", host="other.test"),
        make_fetched_page(2, "A", "$2", "x,y,z", host="other.test"),
        make_fetched_page(3, "A", "$3", host="other.test"),
        make_fetched_page(4, "B"),
    ]
    scrape(
        spark,
        write_rows(tmp_path / "pages", pages, schemas.PAGES),
        f"{tmp_path}/out",
        "Other.test",
        link_limit=2,
    )
    assert read_text(tmp_path / "out" / "feed") == [
        ["A", "Page 2", "", "2.0", "", "", "{(x),(y)}"]
    ]


def test_oversized_html_entities_do_not_fail_queries_or_affect_other_rows(
    spark, tmp_path
):
    # These malformed entities are synthetic test data.
    oversized, zero_padded = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    *fetch_metadata, html = make_fetched_page(2, "b", links="a")
    corrupted_html = html.replace("Page", oversized + zero_padded).replace(
        "<table", f'<table name="{oversized}"'
    )
    plain_html = html.replace("Page", "\N{REPLACEMENT CHARACTER}A")
    data_dirs = [
        write_tables(
            tmp_path / name,
            {
                "fetched_pages": [
                    make_fetched_page(1, "a", links="b"),
                    (*fetch_metadata, body),
                ]
            },
        )
        for name, body in (("corrupted", corrupted_html), ("plain", plain_html))
    ]
    extraction_queries = (
        crawling.extract_product_fields,
        crawling.extract_product_links,
        crawling.scrape_pages_to_feed,
    )
    for query in (
        *extraction_queries,
        streams.stream_pages_to_products,
        ranking.pages_to_ranks,
    ):
        result_df, expected_df = run_concurrently(
            spark, *(partial(query, spark, data_dir) for data_dir in data_dirs)
        )
        assert result_df.count() == 2
        assert_same_rows(result_df, expected_df)
