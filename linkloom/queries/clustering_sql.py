"""DuckDB SQL equivalents of the clustering queries, with iterations unrolled into CTEs."""

from itertools import product

from linkloom.queries.crawling_sql import FEED_EDGES_CTES
from linkloom.queries.graphs_sql import SELECT_EDGES, LINKS_CTE, SYMMETRIZE_GRAPH
from linkloom.queries.ranking_sql import ROUNDED_PAGERANK_EXPR, pagerank_ctes


def _initial_matrix_ctes(edges: str = SELECT_EDGES) -> str:
    return f"""
    looped AS MATERIALIZED (SELECT src, dst FROM ({edges}) UNION ALL SELECT DISTINCT dst, dst FROM ({edges})),
    start_matrix AS MATERIALIZED (
        SELECT dst AS row_id, src AS col_id, 1e0 / in_links AS val
        FROM looped JOIN (SELECT dst AS src, count(*) AS in_links FROM looped GROUP BY dst) USING (src))"""


def _weighted_initial_matrix_ctes(matrix_table: str) -> str:
    return f"""
    cells AS MATERIALIZED (SELECT * FROM {matrix_table} WHERE row_id <> col_id AND val > 0 AND isfinite(val)),
    ids AS (SELECT row_id AS id FROM cells UNION SELECT col_id FROM cells),
    start_matrix AS MATERIALIZED (
        SELECT row_id, col_id, sum(val) / sum(sum(val)) OVER (PARTITION BY col_id) AS val
        FROM (SELECT * FROM cells UNION ALL SELECT id, id, 1e0 FROM ids) GROUP BY row_id, col_id)"""


def _step(
    left_table: str, right_table: str, inflation: float = 1.5, epsilon: float = 0.01
) -> str:
    return f"""
    SELECT row_id, col_id, val / sum(val) OVER (PARTITION BY col_id) AS val FROM (
        SELECT a.row_id, b.col_id, pow(sum(a.val * b.val), {inflation}e0) AS val
        FROM {left_table} a JOIN {right_table} b ON a.col_id = b.row_id
        GROUP BY a.row_id, b.col_id HAVING sum(a.val * b.val) > {epsilon}e0 + 1e-12)"""


def _mcl_ctes(
    name: str,
    fixed_steps: int | None = None,
    regularized: bool = False,
    **step_options: float,
) -> str:
    """Build CTEs for the final matrix (``name``), all iterations (``name_steps``) and the stop step (``name_stop``)."""
    max_steps = fixed_steps or 7
    input_tables = [f"{name}_{step}" for step in range(max_steps)]
    step_ctes = "".join(
        f"{name}_{step} AS MATERIALIZED ({_step(table, 'start_matrix' if regularized else table, **step_options)}),"
        for step, table in enumerate(input_tables, 1)
    )
    all_steps_sql = " UNION ALL ".join(
        f"SELECT {step} AS step, * FROM {name}_{step}" for step in range(max_steps + 1)
    )
    return f"""
    {name}_0 AS MATERIALIZED (SELECT row_id, col_id, sum(val) AS val FROM start_matrix GROUP BY row_id, col_id),
    {step_ctes}
    {name}_steps AS ({all_steps_sql}),
    {name}_counts AS (
        SELECT step::INTEGER AS step, count(val) AS cells,
               step >= 3 AND cells < 1.05e0 * (SELECT count(*) FROM start_matrix) AS settled
        FROM range(1, {max_steps + 1}) steps(step) LEFT JOIN {name}_steps USING (step) GROUP BY step),
    {name}_stop AS (
        SELECT coalesce(min(step), {max_steps}) AS step FROM {name}_counts WHERE settled AND {fixed_steps is None}),
    {name} AS MATERIALIZED (SELECT * FROM {name}_steps JOIN {name}_stop USING (step))"""


def _clusters_cte(matrix_table: str, min_size: int = 3, name: str = "members") -> str:
    return f"""
    {name} AS MATERIALIZED (
        SELECT cluster_no, attractor, unnest(ids) AS asin, len(ids) AS size FROM (
            SELECT ids, min(row_id) AS attractor, row_number() OVER (ORDER BY min(row_id)) AS cluster_no
            FROM (SELECT row_id, list(col_id ORDER BY col_id) AS ids FROM {matrix_table} GROUP BY row_id) GROUP BY ids)
        WHERE len(ids) >= {min_size})"""


def _parameter_sweep_sql(
    inflations: tuple[float, ...], epsilons: tuple[float, ...]
) -> str:
    ctes, selects = [_initial_matrix_ctes()], []
    for i, (inflation, epsilon) in enumerate(product(inflations, epsilons)):
        ctes += [
            _mcl_ctes(f"run{i}", inflation=inflation, epsilon=epsilon),
            _clusters_cte(f"run{i}", name=f"members{i}"),
        ]
        selects.append(f"""
        SELECT {inflation}e0 AS inflation, {epsilon}e0 AS epsilon, (SELECT step FROM run{i}_stop) AS steps_run,
               count(*) AS clusters, avg(size) AS mean_size, max(size) AS max_size,
               (SELECT count(DISTINCT asin) FROM members{i}) AS covered
        FROM (SELECT DISTINCT attractor, size FROM members{i})""")
    return f"WITH {','.join(ctes)} {' UNION ALL '.join(selects)}"


_CONVERGED_MEMBERS_CTES = f"{_mcl_ctes('flow')}, {_clusters_cte('flow')}"
_STORED_FLOW_MEMBERS_CTE = _clusters_cte("flow_matrix")
_SELECT_MEMBERS = "SELECT attractor, asin, size FROM members"
_SELECT_MEMBERS_WITH_TITLES = """
SELECT cluster_no, attractor, count(*) OVER (PARTITION BY attractor) AS size, asin, title
FROM members JOIN graph_nodes USING (asin)"""

MARKOV_CLUSTERS = f"WITH {_initial_matrix_ctes()}, {_CONVERGED_MEMBERS_CTES} {_SELECT_MEMBERS_WITH_TITLES}"
MARKOV_CLUSTERS_TEN_STEPS = f"WITH {_initial_matrix_ctes()}, {_mcl_ctes('flow', 10)}, {_clusters_cte('flow', 0)} {_SELECT_MEMBERS_WITH_TITLES}"
MARKOV_CLUSTERS_RESUME = f"""
WITH {_initial_matrix_ctes()}, {_CONVERGED_MEMBERS_CTES}
SELECT attractor, asin, size, (SELECT step FROM flow_stop) AS steps_run FROM members
"""
FEED_TO_CLUSTERS = f"""
WITH {FEED_EDGES_CTES}, {_initial_matrix_ctes("SELECT * FROM feed_edges WHERE src IS NOT NULL")}, {_CONVERGED_MEMBERS_CTES} {_SELECT_MEMBERS}
"""
REGULARIZED_MARKOV_CLUSTERS = f"WITH {_initial_matrix_ctes()}, {_mcl_ctes('flow', regularized=True)}, {_clusters_cte('flow')} {_SELECT_MEMBERS}"
UNDIRECTED_MARKOV_CLUSTERS = f"WITH {_initial_matrix_ctes(SYMMETRIZE_GRAPH)}, {_CONVERGED_MEMBERS_CTES} {_SELECT_MEMBERS}"
WEIGHTED_MARKOV_CLUSTERS = f"WITH {_weighted_initial_matrix_ctes('weight_matrix')}, {_CONVERGED_MEMBERS_CTES} {_SELECT_MEMBERS}"

MCL_PREPROCESS = f"WITH {_initial_matrix_ctes()} SELECT * FROM start_matrix"
MCL_ITERATE = _step("flow_matrix", "flow_matrix")
REGULARIZED_MCL_STEP = (
    f"WITH {_initial_matrix_ctes()} {_step('flow_matrix', 'start_matrix')}"
)
MCL_POSTPROCESS = f"""
WITH {_STORED_FLOW_MEMBERS_CTE}
SELECT cluster_no, attractor, count(*) AS size,
       list(struct_pack(asin, title) ORDER BY asin, title NULLS FIRST) AS members
FROM members JOIN graph_nodes USING (asin) GROUP BY cluster_no, attractor
"""
MCL_STORED_STEPS = f"""
WITH {_initial_matrix_ctes()}, {_mcl_ctes("flow")},
rows AS (
    SELECT step, row_id, list(col_id ORDER BY col_id) AS ids FROM flow_steps
    WHERE step BETWEEN 1 AND (SELECT step FROM flow_stop) GROUP BY step, row_id),
members AS (
    SELECT step, min(row_id) AS attractor, len(ids) AS member_count, unnest(ids) AS asin
    FROM rows WHERE len(ids) >= 3 GROUP BY step, ids)
SELECT step, attractor, member_count, count(*) AS size FROM members JOIN graph_nodes USING (asin) GROUP BY ALL
"""
FLOW_CLUSTER_SUMMARY = f"""
WITH {_STORED_FLOW_MEMBERS_CTE}
SELECT count(*) AS clusters, avg(size) AS mean_size, max(size) AS max_size,
       (SELECT count(DISTINCT asin) FROM members) AS covered
FROM (SELECT DISTINCT attractor, size FROM members)
"""
MCL_PARAMETER_SWEEP = _parameter_sweep_sql((1.5, 2.0), (0.01, 0.02))
MCL_CONVERGENCE_METRICS = f"""
WITH {_initial_matrix_ctes()}, {_mcl_ctes("flow", 7)},
residuals AS (
    SELECT step, max(abs(coalesce(b.val, 0) - coalesce(a.val, 0))) AS residual
    FROM flow_steps b FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM flow_steps) a USING (step, row_id, col_id)
    GROUP BY step, col_id HAVING count(b.val) > 0)
SELECT step, cells, count(residual) AS live_columns, max(residual) AS max_residual,
       avg(residual) AS mean_residual, settled
FROM flow_counts LEFT JOIN residuals USING (step) GROUP BY step, cells, settled
"""

LOAD_STORED_CLUSTERS = """
SELECT line_no, nullif(f[1], '') AS cluster_id,
       CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS size,
       CASE WHEN f[3] = '{}' THEN []
            WHEN starts_with(f[3], '{(') AND ends_with(f[3], ')}') THEN [
                struct_pack(asin := nullif(split_part(piece, ',', 1), ''),
                            title := nullif(regexp_extract(piece, '(?s),(.*)', 1), ''))
                FOR piece IN string_split(substr(f[3], 3, length(f[3]) - 4), '),(')] END AS members
FROM (SELECT line_no, string_split(line_text, chr(9)) AS f FROM cluster_lines)
"""

CLUSTER_LEADERS = f"""
WITH {_STORED_FLOW_MEMBERS_CTE}, {pagerank_ctes("ranks")}
SELECT attractor, asin AS leader, pagerank AS leader_rank, sum(pagerank) OVER (PARTITION BY attractor) AS rank_sum
FROM members JOIN ranks USING (asin)
QUALIFY row_number() OVER (PARTITION BY attractor ORDER BY {ROUNDED_PAGERANK_EXPR} DESC, asin) = 1
"""

CLUSTER_PROFILES = f"""
WITH {_STORED_FLOW_MEMBERS_CTE},
described AS (SELECT attractor, size, n.* FROM members m LEFT JOIN graph_nodes n ON n.asin = m.asin),
top_makers AS (
    SELECT attractor, maker AS top_maker FROM described WHERE maker IS NOT NULL GROUP BY attractor, maker
    QUALIFY row_number() OVER (PARTITION BY attractor ORDER BY count(*) DESC, maker) = 1)
SELECT attractor, size, count(asin) AS node_rows, avg(price) AS mean_price,
       sum(rating * raters) FILTER (raters > 0) / sum(raters) FILTER (raters > 0 AND rating IS NOT NULL)
           AS mean_rating,
       top_maker
FROM described LEFT JOIN top_makers USING (attractor) GROUP BY attractor, size, top_maker
"""

CLUSTER_LINK_QUALITY = f"""
WITH {_STORED_FLOW_MEMBERS_CTE}, {LINKS_CTE},
touching AS (
    SELECT attractor, sends, receives
    FROM (SELECT attractor, src, dst, true AS sends FROM members JOIN links ON src = asin)
    FULL JOIN (SELECT attractor, src, dst, true AS receives FROM members JOIN links ON dst = asin)
    USING (attractor, src, dst))
SELECT attractor, size,
       count(*) FILTER (sends AND receives) AS inner_links,
       count(*) FILTER (sends AND receives IS NULL) AS out_links,
       count(*) FILTER (receives AND sends IS NULL) AS in_links,
       inner_links / (size * (size - 1)) AS density,
       out_links / nullif(inner_links + out_links, 0) AS leak
FROM (SELECT DISTINCT attractor, size FROM members) LEFT JOIN touching USING (attractor) GROUP BY attractor, size
"""

CLUSTER_OVERLAPS = f"""
WITH {_STORED_FLOW_MEMBERS_CTE}
SELECT a.attractor AS attractor_a, b.attractor AS attractor_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS similarity, shared IN (a.size, b.size) AS nested
FROM members a JOIN members b USING (asin) WHERE a.attractor < b.attractor
GROUP BY a.attractor, b.attractor, a.size, b.size
"""

CLOSEST_CLUSTERS = f"""
WITH {_STORED_FLOW_MEMBERS_CTE},
pairs AS (
    SELECT a.attractor, b.attractor AS other, count(*) AS shared, shared / (a.size + b.size - shared) AS similarity
    FROM members a JOIN members b USING (asin) WHERE a.attractor <> b.attractor
    GROUP BY a.attractor, b.attractor, a.size, b.size)
SELECT attractor, (row_number() OVER (PARTITION BY attractor ORDER BY similarity DESC, other))::INTEGER AS position,
       other, shared, similarity
FROM pairs QUALIFY position <= 3
"""

CLUSTER_LINK_GRAPH = """
WITH strongest AS (
    SELECT * FROM flow_matrix QUALIFY row_number() OVER (PARTITION BY col_id ORDER BY val DESC, row_id) = 1)
SELECT a.row_id AS src_group, b.row_id AS dst_group, count(*) AS links,
       count(*) / sum(count(*)) OVER (PARTITION BY a.row_id) AS share
FROM graph_edges JOIN strongest a ON a.col_id = src JOIN strongest b ON b.col_id = dst GROUP BY a.row_id, b.row_id
"""

GROUP_MODULARITY = f"""
WITH folded AS MATERIALIZED ({CLUSTER_LINK_GRAPH}),
sending AS (
    SELECT src_group AS attractor, sum(links) AS leaving, sum(links) FILTER (src_group = dst_group) AS staying
    FROM folded GROUP BY src_group),
receiving AS (SELECT dst_group AS attractor, sum(links) AS arriving FROM folded GROUP BY dst_group)
SELECT attractor, coalesce(staying, 0)::BIGINT AS inner_links, coalesce(leaving, 0)::BIGINT AS sent,
       coalesce(arriving, 0)::BIGINT AS received,
       inner_links / sum(leaving) OVER () - sent * received / pow(sum(leaving) OVER (), 2) AS modularity
FROM sending FULL JOIN receiving USING (attractor)
"""

CLUSTERS_OF_GROUPS = f"""
WITH folded AS (SELECT dst_group AS row_id, src_group AS col_id, links::DOUBLE AS val FROM ({CLUSTER_LINK_GRAPH})),
{_weighted_initial_matrix_ctes("folded")}, {_CONVERGED_MEMBERS_CTES}
SELECT attractor, asin AS member_group, size FROM members
"""

CLUSTER_MATCHING_BETWEEN_RUNS = f"""
WITH {_STORED_FLOW_MEMBERS_CTE},
earlier AS (
    SELECT *, count(*) OVER (PARTITION BY line_no) AS old_size
    FROM (SELECT DISTINCT line_no, unnest([m.asin FOR m IN members]) AS asin FROM ({LOAD_STORED_CLUSTERS}))
    WHERE asin IS NOT NULL),
best AS (
    SELECT attractor, line_no, count(*) AS shared, shared / (size + old_size - shared) AS similarity
    FROM members JOIN earlier USING (asin) GROUP BY attractor, line_no, size, old_size
    QUALIFY row_number() OVER (PARTITION BY attractor ORDER BY similarity DESC, line_no) = 1)
SELECT attractor, line_no AS old_line_no, coalesce(shared, 0) AS shared, coalesce(similarity, 0) AS similarity
FROM (SELECT DISTINCT attractor FROM members) LEFT JOIN best USING (attractor)
"""
