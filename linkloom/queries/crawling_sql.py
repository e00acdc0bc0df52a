"""DuckDB SQL equivalents of the crawl queries. Page extraction is omitted because SQL cannot parse nested markup."""


def _parse_number_sql(text: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *{pattern} *') THEN try_cast(trim({text}) AS {sql_type}) END"


def _sanitize_text_sql(text: str) -> str:
    return rf"coalesce(regexp_replace({text}, '[\t\r\n]', ' ', 'g'), '')"


_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

FEED_RECORDS_CTE = rf"""
feed AS MATERIALIZED (
    SELECT line_no, line_text, f,
           nullif(f[1], '') AS asin, nullif(f[2], '') AS title, nullif(f[3], '') AS maker,
           {_parse_number_sql("f[4]", _DECIMAL_PATTERN, "DOUBLE")} AS price,
           {_parse_number_sql("f[5]", _DECIMAL_PATTERN, "DOUBLE")} AS rating,
           {_parse_number_sql("f[6]", "[+-]?[0-9]+", "INTEGER")} AS raters,
           CASE WHEN regexp_full_match(f[7], '\{{(\([^()]*\)(,\([^()]*\))*)?\}}')
                THEN [nullif(id, '') FOR id IN regexp_extract_all(f[7], '\(([^()]*)\)', 1)] END AS links
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM crawl_feed))"""

FEED_EDGES_CTES = f"""{FEED_RECORDS_CTE},
feed_edges AS (
    SELECT src, dst FROM (SELECT asin AS src, unnest(links) AS dst FROM feed) JOIN feed ON asin = dst)"""

START_IDS_CTE = (
    "starts AS (SELECT DISTINCT string_split(url, '/')[-1] AS asin FROM start_urls)"
)

FILTER_ALLOWED_DOMAIN = """
SELECT * FROM (
    SELECT fetch_id, url,
           lower(regexp_replace(string_split(regexp_extract(url, '(?i)^https?://([^/?#]*)', 1), '@')[-1],
                                ':[0-9]*$', '')) AS host
    FROM fetched_pages)
WHERE host = 'shop.example' OR host LIKE '%.shop.example'
"""

CLEAN_PRODUCTS = """
SELECT item_seq, asin, title, maker, price, rating, raters, product_links
FROM scraped_products WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY item_seq) = 1
"""

CRAWL_FRONTIER = """
SELECT link AS asin, 'http://www.shop.example/dp/' || link AS url,
       count(DISTINCT linker) AS linkers, min(item_seq) AS first_seq
FROM (SELECT item_seq, asin AS linker, unnest(product_links) AS link FROM scraped_products)
WHERE link <> '' AND NOT EXISTS (SELECT 1 FROM scraped_products s WHERE s.asin = link)
GROUP BY link
"""

CRAWL_DEPTHS = f"""
WITH RECURSIVE {START_IDS_CTE},
links AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT asin AS src, unnest(product_links) AS dst FROM scraped_products)
    WHERE src <> '' AND dst <> ''),
reached(asin, depth) USING KEY (asin) AS (
    SELECT asin, 0 FROM starts WHERE asin <> ''
    UNION ALL
    SELECT DISTINCT dst, depth + 1 FROM reached JOIN links ON src = asin
    WHERE dst NOT IN (SELECT asin FROM recurring.reached)),
scraped AS (SELECT DISTINCT asin FROM scraped_products WHERE asin <> '')
SELECT asin, depth, asin IN (SELECT asin FROM scraped) AS scraped
FROM (SELECT asin FROM reached UNION SELECT asin FROM scraped UNION SELECT dst FROM links)
LEFT JOIN reached USING (asin)
"""

EXPORT_PRODUCT_LINES = f"""
SELECT item_seq,
       concat_ws(chr(9), {_sanitize_text_sql("asin")}, {_sanitize_text_sql("title")}, {_sanitize_text_sql("maker")},
                 coalesce(price::VARCHAR, ''), coalesce(rating::VARCHAR, ''), coalesce(raters::VARCHAR, ''),
                 CASE WHEN product_links IS NULL THEN '' ELSE concat('{{', array_to_string(
                     ['(' || {_sanitize_text_sql("link")} || ')' FOR link IN product_links], ','), '}}') END) AS line_text
FROM scraped_products
"""

EXPORT_NESTED_VALUES = f"""
SELECT item_seq,
       concat_ws(chr(9), {_sanitize_text_sql("asin")}, '(' || {_sanitize_text_sql("title")} || ',' || {_sanitize_text_sql("maker")} || ')',
                 CASE WHEN product_links IS NULL THEN '' ELSE concat('{{', array_to_string(list_transform(
                     product_links, lambda link, i: '(' || i || ',' || {_sanitize_text_sql("link")} || ')'), ','), '}}') END,
                 concat('[raters#', raters, ',seq#', item_seq, ']')) AS line_text
FROM scraped_products
"""

LOAD_CRAWL_FEED = f"WITH {FEED_RECORDS_CTE} SELECT line_no, asin, title, maker, price, rating, raters, links FROM feed"

VALIDATE_CRAWL_FEED = f"""
WITH {FEED_RECORDS_CTE},
checked AS (
    SELECT *, CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN f[1] = '' THEN 'missing_asin'
        WHEN f[4] = '' THEN 'missing_price'
        WHEN price IS NULL OR (f[5] <> '' AND rating IS NULL) OR (f[6] <> '' AND raters IS NULL) THEN 'bad_number'
        WHEN links IS NULL OR contains(f[7], '()') THEN 'bad_links' END AS fault
    FROM feed)
SELECT line_no, coalesce(fault, 'repeated_asin') AS reason, line_text FROM checked
QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY asin, fault ORDER BY line_no) > 1
"""

CRAWL_TO_GRAPH = f"WITH {FEED_EDGES_CTES} SELECT * FROM feed_edges"

CRAWL_TO_NODES = f"""
WITH {FEED_RECORDS_CTE} SELECT asin, title, maker, price, rating, raters, count(asin) OVER () AS num_vertices FROM feed
"""

PRODUCT_PRICE_HISTORY = """
WITH visits AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY asin ORDER BY scraped_at, item_seq) AS changed
    FROM (SELECT DISTINCT asin, scraped_at, item_seq, price FROM scraped_products)
    WHERE price IS NOT NULL AND asin <> ''),
numbered AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY asin ORDER BY scraped_at, item_seq)::BIGINT AS period
    FROM visits)
SELECT asin, period, min(price) AS price, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY asin ORDER BY period) AS valid_to, count(*) AS records
FROM numbered GROUP BY asin, period
"""
