"""DuckDB SQL equivalents of the graph queries. Approximate and sampling queries are omitted."""

SELECT_EDGES = (
    "SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL"
)
LINKS_CTE = (
    "links AS MATERIALIZED (SELECT DISTINCT src, dst FROM graph_edges WHERE src <> dst)"
)
MAKERS_CTE = "makers AS (SELECT asin, min(maker) AS maker FROM graph_nodes WHERE maker IS NOT NULL GROUP BY asin)"
NEW_RECORDS_CTE = """
new_records AS MATERIALIZED (
    SELECT * FROM scraped_products WHERE price IS NOT NULL AND asin <> ''
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY item_seq) = 1),
new_links AS (SELECT asin AS src, unnest(product_links) AS dst FROM new_records)"""

GRAPH_INTEGRITY_REPORT = f"""
WITH edges AS ({SELECT_EDGES}),
vertices AS (SELECT src FROM edges UNION SELECT dst FROM edges),
ids AS (SELECT asin FROM graph_nodes WHERE asin IS NOT NULL)
SELECT (SELECT count(*) FROM graph_edges) AS edge_rows,
       (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS null_ends,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
       (SELECT count(*) - count(DISTINCT (src, dst)) FROM edges) AS repeated_links,
       (SELECT count(*) FROM (SELECT src, dst FROM edges EXCEPT SELECT dst, src FROM edges)) AS one_way_links,
       (SELECT count(*) FROM (SELECT src FROM edges EXCEPT SELECT dst FROM edges)) AS no_in_links,
       (SELECT count(*) FROM (SELECT dst FROM edges EXCEPT SELECT src FROM edges)) AS no_out_links,
       (SELECT count(*) FROM graph_nodes) AS node_rows,
       (SELECT count(*) FROM graph_nodes WHERE asin IS NULL) AS null_ids,
       (SELECT count(*) FROM (SELECT asin FROM ids GROUP BY asin HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM (SELECT * FROM vertices EXCEPT SELECT * FROM ids)) AS vertices_without_node,
       (SELECT count(*) FROM (SELECT * FROM ids EXCEPT SELECT * FROM vertices)) AS nodes_without_link
"""

VERTEX_DEGREES = f"""
WITH edges AS ({SELECT_EDGES}), {LINKS_CTE},
facts AS (
    SELECT dst AS asin, 'in' AS kind FROM edges
    UNION ALL SELECT src, 'out' FROM edges
    UNION ALL SELECT a.src, 'mutual' FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src)
SELECT asin, count(*) FILTER (kind = 'in') AS in_degree, count(*) FILTER (kind = 'out') AS out_degree,
       count(*) FILTER (kind = 'mutual') AS mutual,
       CASE WHEN in_degree > 0 THEN (out_degree + 1) / (in_degree + 1) END AS start_column_sum
FROM facts GROUP BY asin
"""

TRANSITION_MATRIX = f"SELECT dst AS row_id, src AS col_id, 1e0 / count(*) OVER (PARTITION BY src) AS val FROM ({SELECT_EDGES})"

LINK_TRIANGLES = f"""
WITH {LINKS_CTE},
pairs AS MATERIALIZED (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
closed AS (
    SELECT a.src, count(*) AS triangles
    FROM pairs a JOIN pairs b ON a.dst = b.src AND b.src < b.dst JOIN pairs c ON (c.src, c.dst) = (a.src, b.dst)
    GROUP BY a.src)
SELECT src AS asin, neighbours, coalesce(triangles, 0) AS triangles,
       2 * coalesce(triangles, 0) / nullif(neighbours * (neighbours - 1), 0) AS cohesion
FROM (SELECT src, count(*) AS neighbours FROM pairs GROUP BY src) LEFT JOIN closed USING (src)
"""

MAKER_LINK_FLOWS = f"""
WITH {MAKERS_CTE}
SELECT a.maker AS src_maker, b.maker AS dst_maker, count(*) AS links,
       count(*) / sum(count(*)) OVER (PARTITION BY a.maker) AS share
FROM graph_edges JOIN makers a ON a.asin = src JOIN makers b ON b.asin = dst GROUP BY a.maker, b.maker
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE edges AS ({SELECT_EDGES}),
both_ways AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
labels(asin, component) USING KEY (asin) AS (
    SELECT src, src FROM (SELECT src FROM both_ways UNION SELECT asin FROM graph_nodes WHERE asin IS NOT NULL)
    UNION ALL
    SELECT dst, min(changed.component)
    FROM labels changed JOIN both_ways ON src = changed.asin JOIN recurring.labels known ON known.asin = dst
    WHERE changed.component < known.component GROUP BY dst)
SELECT asin, component, count(*) OVER (PARTITION BY component) AS size FROM labels
"""

TWO_STEP_RECOMMENDATIONS = f"""
WITH {LINKS_CTE},
counted AS (
    SELECT a.src, b.dst, count(*) AS paths FROM links a JOIN links b ON a.dst = b.src
    WHERE a.src <> b.dst GROUP BY a.src, b.dst)
SELECT src AS asin, (row_number() OVER (PARTITION BY src ORDER BY paths DESC, dst))::INTEGER AS position,
       dst AS candidate, paths
FROM counted ANTI JOIN links USING (src, dst) QUALIFY position <= 10
"""

CO_LINKED_PRODUCTS = f"""
WITH {LINKS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY dst) AS linkers FROM links),
counted AS (
    SELECT a.dst AS asin, b.dst AS other, count(*) AS shared,
           count(*) / (a.linkers + b.linkers - count(*)) AS similarity
    FROM sized a JOIN sized b USING (src) WHERE a.dst <> b.dst GROUP BY a.dst, b.dst, a.linkers, b.linkers)
SELECT asin, (row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, other))::INTEGER AS position,
       other, shared, similarity
FROM counted QUALIFY position <= 10
"""

SYMMETRIZE_GRAPH = f"""
WITH {LINKS_CTE}
SELECT src, dst, count(*) = 2 AS mutual
FROM (SELECT src, dst FROM links UNION ALL SELECT dst, src FROM links) GROUP BY src, dst
"""

MERGE_CRAWL_INTO_NODES = f"""
WITH {NEW_RECORDS_CTE}
SELECT asin, title, maker, price, rating, raters,
       CASE WHEN asin IN (SELECT asin FROM graph_nodes) THEN 'replaced' ELSE 'inserted' END AS origin
FROM new_records
UNION ALL SELECT *, 'kept' FROM graph_nodes ANTI JOIN new_records USING (asin)
"""

MERGE_CRAWL_INTO_EDGES = f"""
WITH {NEW_RECORDS_CTE}
SELECT src, dst, 'kept' AS origin FROM graph_edges ANTI JOIN new_records ON asin = src
UNION ALL
SELECT src, dst, 'new' FROM new_links WHERE dst IN (SELECT asin FROM graph_nodes UNION SELECT asin FROM new_records)
"""

LINK_CHANGES_BETWEEN_CRAWLS = f"""
WITH {NEW_RECORDS_CTE},
compared AS (SELECT asin FROM new_records INTERSECT SELECT src FROM graph_edges),
earlier AS (SELECT src, dst FROM graph_edges JOIN compared ON asin = src WHERE dst <> ''),
later AS (SELECT src, dst FROM new_links JOIN compared ON asin = src WHERE dst <> '')
SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
"""
