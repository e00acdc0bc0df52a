"""DuckDB SQL equivalents of the matrix queries."""

from linkloom.queries.crawling_sql import START_IDS_CTE


def _elementwise_sql(operator: str) -> str:
    return f"""
    SELECT row_id, col_id, coalesce(a.val, 0) {operator} coalesce(b.val, 0) AS val
    FROM weight_matrix a FULL JOIN flow_matrix b USING (row_id, col_id)"""


def _matrix_product_sql(right_table: str) -> str:
    return f"""
    SELECT a.row_id, b.col_id, sum(a.val * b.val) AS val
    FROM weight_matrix a JOIN {right_table} b ON a.col_id = b.row_id
    WHERE a.row_id IS NOT NULL AND b.col_id IS NOT NULL GROUP BY a.row_id, b.col_id"""


def _normalize_sql(term: str, key_col: str) -> str:
    return f"SELECT row_id, col_id, val / nullif(sum({term}) OVER (PARTITION BY {key_col}), 0) AS val FROM weight_matrix"


_BOTH_AXES_SUBQUERY = """(SELECT 'row' AS axis, row_id AS id, col_id AS other, val FROM flow_matrix
    UNION ALL SELECT 'col', col_id, row_id, val FROM flow_matrix)"""
_CELL_LIST_EXPR = "list(struct_pack(other, val) ORDER BY other) AS cells"

MATRIX_SCALAR_PRODUCT = "SELECT row_id, col_id, val * 0.85e0 AS val FROM weight_matrix"
MATRIX_SCALAR_QUOTIENT = """
SELECT row_id, col_id, val / (SELECT nullif(max(abs(val)), 0) FROM weight_matrix WHERE isfinite(val)) AS val
FROM weight_matrix
"""
MATRIX_ELEMENTWISE_POWER = (
    "SELECT row_id, col_id, pow(val, 1.5e0) AS val FROM weight_matrix"
)
MATRIX_SUM = _elementwise_sql("+")
MATRIX_DIFFERENCE = _elementwise_sql("-")
MATRIX_PRODUCT = _matrix_product_sql("flow_matrix")
MATRIX_SQUARED = _matrix_product_sql("weight_matrix")
MATRIX_VECTOR_PRODUCT = """
SELECT row_id, sum(m.val * v.val) AS val FROM weight_matrix m JOIN score_vector v ON asin = col_id
WHERE row_id IS NOT NULL GROUP BY row_id
"""
NORMALIZE_COLUMNS = _normalize_sql("val", "col_id")
NORMALIZE_ROWS = _normalize_sql("val", "row_id")
NORMALIZE_SUM_OF_SQUARES = _normalize_sql("val * val", "row_id")
MATRIX_ADJACENCY_LISTS = (
    f"SELECT axis, id, {_CELL_LIST_EXPR} FROM {_BOTH_AXES_SUBQUERY} GROUP BY axis, id"
)
MATRIX_ADJACENCY_PAGES = f"""
SELECT axis, id, page, {_CELL_LIST_EXPR}
FROM (SELECT *, (row_number() OVER (PARTITION BY axis, id ORDER BY other) - 1) // 100 + 1 AS page FROM {_BOTH_AXES_SUBQUERY})
GROUP BY axis, id, page
"""

MATRIX_TEXT_ROUND_TRIP = r"""
SELECT nullif(regexp_replace(row_id, '[\t\r\n]', ' ', 'g'), '') AS row_id,
       nullif(regexp_replace(col_id, '[\t\r\n]', ' ', 'g'), '') AS col_id, val
FROM weight_matrix
"""

DENSE_ADJACENCY_ROWS = f"""
WITH {START_IDS_CTE},
edges AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
vertices AS (
    SELECT asin, row_number() OVER (ORDER BY asin) AS number
    FROM (SELECT src AS asin FROM edges UNION SELECT dst FROM edges)),
grid AS (
    SELECT asin AS src, number AS row_no, unnest(generate_series(1, (SELECT count(*) FROM vertices))) AS col_no
    FROM vertices JOIN starts USING (asin))
SELECT row_no, col_no, (row_no = col_no OR edges.dst IS NOT NULL)::DOUBLE AS val
FROM grid JOIN vertices ON number = col_no LEFT JOIN edges ON edges.src = grid.src AND edges.dst = asin
"""

DENSE_DOT_PRODUCTS = """
WITH positions AS MATERIALIZED (
    SELECT row_number() OVER () AS vector, embedding,
           unnest(generate_series(1, (SELECT max(len(embedding)) FROM embeddings))) AS place
    FROM embeddings WHERE embedding IS NOT NULL),
cells AS (SELECT vector, place::INTEGER AS place, coalesce(embedding[place]::DOUBLE, 0) AS val FROM positions)
SELECT a.place AS row_no, b.place AS col_no, sum(a.val * b.val) AS val
FROM cells a JOIN cells b USING (vector) GROUP BY a.place, b.place
"""

DENSE_MATRIX_PRODUCT = """
WITH vectors AS (SELECT * FROM embeddings WHERE embedding IS NOT NULL),
places AS (SELECT unnest(generate_series(1, (SELECT max(len(embedding)) + 1 FROM vectors))) AS place),
means AS (
    SELECT label, place, sum(coalesce(embedding[place]::DOUBLE, 0)) / count(*) AS mean
    FROM vectors, places WHERE label IS NOT NULL GROUP BY label, place)
SELECT vec_id, means.label, sum(if(place <= len(embedding), coalesce(embedding[place]::DOUBLE, 0) * mean, 0)) AS val
FROM vectors, means GROUP BY vec_id, means.label
"""
