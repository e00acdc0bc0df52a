"""Explicit schemas for all job inputs. Schema inference is never used."""

PRODUCT_DETAILS = "title string, maker string, price double, rating double, raters int"

PAGES = (
    "fetch_id bigint, fetched_at timestamp, url string, http_status int, html string"
)
RECORDS = f"item_seq bigint, scraped_at timestamp, asin string, {PRODUCT_DETAILS}, product_links array<string>"
START_URLS = "url_no bigint, url string"
LINES = "line_no bigint, line_text string"

NODES = f"asin string, {PRODUCT_DETAILS}"
TITLES = "asin string, title string"
FEED = f"{NODES}, links array<string>"
EDGES = "src string, dst string"
WEIGHTED_EDGES = f"{EDGES}, weight double"
VERTEX_COUNT = "num_vertices bigint"

MATRIX = "row_id string, col_id string, val double"
VECTOR = "asin string, val double"
MAX_DIFFS = "step int, max_diff double"
DENSE_VECTORS = "vec_id bigint, embedding array<float>, label int"
CLUSTER_MEMBERS = "array<struct<asin:string,title:string>>"
CLUSTER_STATS = "clusters bigint, min_size bigint, q25 bigint, q50 bigint, q75 bigint, max_size bigint, mean_size double"

NODE_FIELDS = ("asin", "title", "maker", "price", "rating", "raters")
PRODUCT_FIELDS = (*NODE_FIELDS, "product_links")

TABLES = {
    "fetched_pages": PAGES,
    "scraped_products": RECORDS,
    "crawl_feed": LINES,
    "start_urls": START_URLS,
    "graph_nodes": NODES,
    "graph_edges": EDGES,
    "weight_matrix": MATRIX,
    "flow_matrix": MATRIX,
    "score_vector": VECTOR,
    "cluster_lines": LINES,
    "embeddings": DENSE_VECTORS,
}
