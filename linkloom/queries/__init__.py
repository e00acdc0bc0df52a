"""Built-in queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
