"""Column expressions for URLs, HTML, numbers and nested delimited text, plus executor-side helpers."""
