"""DuckDB SQL equivalents of the ranking queries, with iterations unrolled into CTEs."""

from linkloom.queries.crawling_sql import CRAWL_FRONTIER, FEED_EDGES_CTES, START_IDS_CTE
from linkloom.queries.graphs_sql import (
    SELECT_EDGES,
    LINKS_CTE,
    MAKERS_CTE,
    NEW_RECORDS_CTE,
)


def pagerank_ctes(
    name: str,
    edges: str = SELECT_EDGES,
    weight: str = "1e0",
    damping: float = 0.85,
    start: str = "1e0 / n",
    fixed_steps: int | None = None,
) -> str:
    """Build CTEs ending in ``name(asin, pagerank, steps_run)``, with per-iteration metrics in ``name_history``."""
    max_steps = fixed_steps or 7
    step_ctes = "".join(
        f"""
        {name}_{step} AS MATERIALIZED (
            SELECT dst AS asin, {step} AS step, n, (1 - {damping}e0) / n + {damping}e0 * sum(val * share) AS val
            FROM {name}_shares JOIN {name}_{step - 1} ON asin = src GROUP BY dst, n),"""
        for step in range(1, max_steps + 1)
    )
    vectors_sql = " UNION ALL ".join(
        f"SELECT * FROM {name}_{step}" for step in range(max_steps + 1)
    )
    last_step = (
        fixed_steps
        or f"(SELECT coalesce(min(step), {max_steps}) FROM {name}_history WHERE converged)"
    )
    return f"""
    {name}_shares AS MATERIALIZED (
        SELECT src, dst, {weight} / sum({weight}) OVER (PARTITION BY src) AS share
        FROM ({edges}) WHERE src IS NOT NULL AND dst IS NOT NULL),
    {name}_0 AS MATERIALIZED (
        SELECT asin, 0 AS step, n, val / sum(val) OVER () AS val
        FROM (SELECT *, {start} AS val
              FROM (SELECT dst AS asin, count(*) OVER () AS n FROM {name}_shares GROUP BY dst) vertex)),
    {step_ctes}
    {name}_vectors AS ({vectors_sql}),
    {name}_history AS (
        SELECT b.step, count(*) AS vertices, sum(b.val) AS rank_sum, max(abs(b.val - a.val)) AS max_diff,
               max_diff < 0.15e0 / b.n AS converged
        FROM {name}_vectors a JOIN {name}_vectors b ON a.asin = b.asin AND a.step = b.step - 1 GROUP BY b.step, b.n),
    {name} AS (
        SELECT asin, val / sum(val) OVER () AS pagerank, step AS steps_run
        FROM {name}_vectors WHERE step = {last_step})"""


def _convergence_trace_sql(damping_factors: tuple[float, ...]) -> str:
    ctes = ",".join(
        pagerank_ctes(f"run{i}", damping=damping)
        for i, damping in enumerate(damping_factors)
    )
    union_sql = " UNION ALL ".join(
        f"""SELECT {damping}e0 AS damping, step::INTEGER AS step, coalesce(vertices, 0) AS vertices, rank_sum,
                   max_diff, coalesce(converged, false) AS converged
            FROM range(1, 8) steps(step) LEFT JOIN run{i}_history USING (step)"""
        for i, damping in enumerate(damping_factors)
    )
    return f"WITH {ctes} {union_sql}"


def _personalized_step_cte(step: int) -> str:
    return f"""
    scores_{step} AS MATERIALIZED (
        SELECT asin, sum(score) AS score FROM (
            SELECT dst AS asin, 0.85e0 * score * share AS score FROM shares JOIN scores_{step - 1} ON asin = src
            UNION ALL
            SELECT asin, score * (0.15e0 + 0.85e0 * (
                SELECT coalesce(sum(score), 0) FROM scores_{step - 1} ANTI JOIN shares ON asin = src))
            FROM scores_0)
        GROUP BY asin)"""


def _hits_iteration_ctes(number: int) -> str:
    return f"""
    authorities_{number} AS MATERIALIZED (
        SELECT dst AS asin, sum(hub) / sum(sum(hub)) OVER () AS authority
        FROM links JOIN hubs_{number - 1} ON asin = src GROUP BY dst),
    hubs_{number} AS MATERIALIZED (
        SELECT src AS asin, sum(authority) / sum(sum(authority)) OVER () AS hub
        FROM links JOIN authorities_{number} ON asin = dst GROUP BY src)"""


ROUNDED_PAGERANK_EXPR = "printf('%.8e', pagerank)::DOUBLE"
_SELECT_RANKS_WITH_TITLES = (
    "SELECT asin, pagerank, title FROM ranks JOIN graph_nodes USING (asin)"
)
_WARM_START_SCORE_EXPR = """coalesce(
    (SELECT s.val FROM score_vector s WHERE s.asin = vertex.asin AND s.val > 0 AND isfinite(s.val)), 1e0 / n)"""
_SELECT_WEIGHTED_EDGES = "SELECT col_id AS src, row_id AS dst, val FROM weight_matrix WHERE val > 0 AND isfinite(val)"
_NON_EMPTY_ENDPOINTS_FILTER = "WHERE src <> '' AND dst <> ''"

PAGERANK_CONVERGED = f"WITH {pagerank_ctes('ranks')} {_SELECT_RANKS_WITH_TITLES}"
PAGERANK_THREE_STEPS = (
    f"WITH {pagerank_ctes('ranks', fixed_steps=3)} {_SELECT_RANKS_WITH_TITLES}"
)
PAGERANK_RESUME = f"WITH {pagerank_ctes('ranks')} SELECT * FROM ranks"
PAGERANK_WARM_START = (
    f"WITH {pagerank_ctes('ranks', start=_WARM_START_SCORE_EXPR)} SELECT * FROM ranks"
)
WEIGHTED_PAGERANK = f"WITH {pagerank_ctes('ranks', _SELECT_WEIGHTED_EDGES, weight='val')} SELECT asin, pagerank FROM ranks"
PAGERANK_CONVERGENCE_TRACE = _convergence_trace_sql((0.5, 0.85, 0.95))

FEED_TO_RANKS = f"""
WITH {FEED_EDGES_CTES}, {pagerank_ctes("ranks", "SELECT * FROM feed_edges")}
SELECT line_no, asin, pagerank, title FROM ranks JOIN feed USING (asin)
"""

PAGERANK_PREPROCESS = f"""
SELECT dst AS row_id, src AS col_id, 0.85e0 / count(*) OVER (PARTITION BY src) AS val,
       (SELECT count(DISTINCT dst) FROM ({SELECT_EDGES})) AS num_vertices
FROM ({SELECT_EDGES})
"""

PAGERANK_ITERATE = f"""
WITH advanced AS (
    SELECT row_id AS asin, 0.15e0 / num_vertices + sum(m.val * v.val) AS val
    FROM ({PAGERANK_PREPROCESS}) m JOIN score_vector v ON asin = col_id GROUP BY row_id, num_vertices)
SELECT asin, a.val, max(abs(a.val - v.val)) OVER () AS max_diff FROM advanced a LEFT JOIN score_vector v USING (asin)
"""

PAGERANK_POSTPROCESS = f"""
WITH ranks AS (SELECT asin, val / nullif(sum(val) OVER (), 0) AS pagerank FROM score_vector) {_SELECT_RANKS_WITH_TITLES}
"""

PERSONALIZED_PAGERANK = f"""
WITH {START_IDS_CTE},
shares AS MATERIALIZED (SELECT *, 1e0 / count(*) OVER (PARTITION BY src) AS share FROM ({SELECT_EDGES})),
scores_0 AS MATERIALIZED (SELECT asin, 1e0 / count(*) OVER () AS score FROM starts),
{",".join(map(_personalized_step_cte, range(1, 11)))}
SELECT * FROM scores_10 WHERE score > 0
"""

HUBS_AND_AUTHORITIES = f"""
WITH {LINKS_CTE},
hubs_0 AS (SELECT DISTINCT src AS asin, 1e0 AS hub FROM links),
{",".join(map(_hits_iteration_ctes, range(1, 11)))}
SELECT asin, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM hubs_10 FULL JOIN authorities_10 USING (asin)
"""

RANK_CHANGES_BETWEEN_CRAWLS = f"""
WITH {NEW_RECORDS_CTE},
merged AS (SELECT src, dst FROM graph_edges ANTI JOIN new_records ON asin = src UNION ALL SELECT * FROM new_links),
{pagerank_ctes("earlier", f"SELECT * FROM graph_edges {_NON_EMPTY_ENDPOINTS_FILTER}")},
{pagerank_ctes("later", f"SELECT * FROM merged {_NON_EMPTY_ENDPOINTS_FILTER}")}
SELECT asin, earlier.pagerank AS old_rank, later.pagerank AS new_rank, later.pagerank / earlier.pagerank AS ratio
FROM earlier FULL JOIN later USING (asin)
"""

TOP_RANKED_PER_MAKER = f"""
WITH {MAKERS_CTE}, {pagerank_ctes("ranks")}
SELECT maker, (row_number() OVER (PARTITION BY maker ORDER BY {ROUNDED_PAGERANK_EXPR} DESC, asin))::INTEGER AS position,
       asin, pagerank, sum(pagerank) OVER (PARTITION BY maker) AS maker_rank
FROM ranks JOIN makers USING (asin) QUALIFY position <= 5
"""

RANK_CONTRIBUTORS = f"""
WITH {pagerank_ctes("ranks")},
passed AS (SELECT dst, src, sum(pagerank * share) AS pagerank FROM ranks_shares JOIN ranks ON asin = src GROUP BY ALL)
SELECT dst AS asin, (row_number() OVER (PARTITION BY dst ORDER BY {ROUNDED_PAGERANK_EXPR} DESC, src))::INTEGER AS position,
       src AS linker, pagerank / sum(pagerank) OVER (PARTITION BY dst) AS share
FROM passed QUALIFY position <= 3
"""

RANKED_CRAWL_FRONTIER = f"""
WITH seen AS (SELECT asin AS src, unnest(product_links) AS dst FROM scraped_products),
{pagerank_ctes("ranks", f"SELECT DISTINCT * FROM seen {_NON_EMPTY_ENDPOINTS_FILTER}")}
SELECT frontier.*, coalesce(pagerank, 0) AS pagerank FROM ({CRAWL_FRONTIER}) frontier LEFT JOIN ranks USING (asin)
"""

PAGERANK_STORED_STEPS = f"""
WITH {pagerank_ctes("ranks")}
SELECT step, asin, val, max_diff, val / rank_sum AS pagerank FROM ranks_vectors JOIN ranks_history USING (step)
WHERE step <= (SELECT coalesce(min(step), 7) FROM ranks_history WHERE converged)
"""
