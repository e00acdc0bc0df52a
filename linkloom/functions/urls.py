"""Column expressions for product ids and hosts in URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
)

SHOP_DOMAIN = "shop.example"
PRODUCT_BASE_URL = "http://www.shop.example/dp/"


def product_id(url: Column | str) -> Column:
    """Extract the product id: everything after the last slash, which may be empty."""
    return substring_index(url, "/", -1)


def product_url(asin: Column | str, base_url: str = PRODUCT_BASE_URL) -> Column:
    """Build a product page URL. The id is appended without URL encoding."""
    return concat(lit(base_url), asin)


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without user info or port. Other URLs yield an empty string."""
    authority = regexp_extract(url, r"(?i)^https?://([^/?#]*)", 1)
    return lower(regexp_replace(substring_index(authority, "@", -1), r":[0-9]*\z", ""))


def in_domain(host: Column, domain: str) -> Column:
    """Check whether ``host`` is ``domain`` or one of its subdomains."""
    return concat(lit("."), host).endswith(f".{domain.lower()}")
