"""Extract the text of selected HTML elements from product pages.

Pages are not valid XML and their elements nest, so neither Spark's XPath nor its regex functions
can find where an element ends. This module only extracts element text; column expressions parse it further.
"""

import re
import sys
from collections import defaultdict
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS = ("title", "maker", "list_price", "actual_price", "reviews", "stars", "links")

# Element roles in the shop's page layout, keyed by (tag, id) and by (tag, class).
ROLE_BY_ID = {
    ("span", "btAsinTitle"): "title",
    ("span", "listPriceValue"): "list_price",
    ("span", "actualPriceValue"): "actual_price",
    ("div", "purchaseSimsData"): "links",
}
ROLE_BY_CLASS = {
    ("div", "buying"): "buy_box",
    ("h1", "parseasinTitle"): "heading",
    ("table", "product"): "price_table",
    ("span", "crAvgStars"): "reviews",
}
LAYOUT_TAGS = frozenset(tag for tag, _ in [*ROLE_BY_ID, *ROLE_BY_CLASS])
PRICES = frozenset(("list_price", "actual_price"))

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Matches all non-text markup and captures the content between an ordinary tag's angle brackets.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | script[\s/>].*?(?:</script\s*>|\Z)
           | style[\s/>].*?(?:</style\s*>|\Z)
           | (/?[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
LONG_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


def extract_page_blocks(html: Column, asin: Column) -> Column:
    """Return a struct with the decoded text of each block in ``BLOCKS``. Missing blocks are null."""
    extract_udf = arrow_udf(
        _extract_blocks_batch, ", ".join(f"{name} string" for name in BLOCKS)
    )
    # Mark as nondeterministic so the optimizer doesn't duplicate the call in every filter on an extracted field.
    return extract_udf.asNondeterministic()(
        make_valid_utf8(html), make_valid_utf8(asin)
    )


def _extract_blocks_batch(pages: pa.Array, asins: pa.Array) -> pa.Array:
    # Cache parsed tags, since pages from the same shop share most of them.
    parse_tag = lru_cache(maxsize=10_000)(_parse_tag)
    blocks = [
        find_blocks(html or "", asin, parse_tag)
        for html, asin in zip(pages.to_pylist(), asins.to_pylist())
    ]
    return pa.array(blocks, pa.struct([(name, pa.string()) for name in BLOCKS]))


def _decode_entities(text: str) -> str:
    """Decode HTML entities.

    Long decimal entities are truncated to eight digits, which is already outside the Unicode range,
    because Python rejects integers with thousands of digits.
    """
    return (
        unescape(LONG_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _parse_tag(inside: str | None) -> tuple[str | None, bool, set[str], str | None]:
    """Parse a tag into ``(tag, is_closing, roles, name attribute)``. ``tag`` is None if it cannot have content."""
    tag = ATTRIBUTE_PATTERN.search(inside)[1].lower() if inside else None
    is_closing = bool(inside) and inside.startswith("/")
    if is_closing or tag not in LAYOUT_TAGS:
        return None if tag in VOID_TAGS else tag, is_closing, set(), None
    attrs = {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(ATTRIBUTE_PATTERN.findall(inside))
    }
    roles = {ROLE_BY_CLASS.get((tag, name)) for name in attrs.get("class", "").split()}
    roles.add(ROLE_BY_ID.get((tag, attrs.get("id"))))
    return tag, False, roles - {None}, attrs.get("name")


def find_blocks(html: str, asin: str, parse_tag=_parse_tag) -> dict[str, str]:
    """Return the text of the first element matching each block. Unclosed elements end with their parent."""
    tokens = MARKUP_PATTERN.split(html)
    starts, ends = {}, {}
    stack = [("", set())]
    open_count = defaultdict(int)

    def close_element(tag: str, position: int) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, roles = stack.pop()
            open_count[closed_tag] -= 1
            for role in roles:
                ends[role] = position

    for position, (tag, is_closing, roles, name) in enumerate(
        map(parse_tag, tokens[1::2]), 1
    ):
        if is_closing:
            if open_count[tag]:
                close_element(tag, position)
        elif tag:
            parent_tag, parent_roles = stack[-1]
            if tag == "span":
                if "past_heading" in parent_roles:
                    roles = roles | {"maker"}
                if "reviews" in parent_roles and name == asin:
                    roles = roles | {"stars"}
                if roles & PRICES and not any(
                    "price_table" in ancestor_roles for _, ancestor_roles in stack
                ):
                    roles = roles - PRICES
            elif parent_tag == "p" and tag in LAYOUT_TAGS:
                close_element("p", position)
            if roles:
                if "heading" in roles and "buy_box" in stack[-1][1]:
                    stack[-1][1].add("past_heading")
                roles = roles.difference(starts)
                starts.update(dict.fromkeys(roles.intersection(BLOCKS), position))
            stack.append((tag, roles))
            open_count[tag] += 1
    texts = tokens[::2]
    return {
        role: "".join(map(_decode_entities, texts[start : ends.get(role)]))
        for role, start in starts.items()
    }
