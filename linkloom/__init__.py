"""Link-graph analytics on Spark: ranking and clustering of crawled product pages."""

__version__ = "0.1.0"
