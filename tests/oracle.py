"""Helpers to compare Spark results with DuckDB over the same Parquet tables."""

import duckdb


def duck(tables_dir, names):
    """A DuckDB connection with the named Parquet tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return con


def rows_of(df):
    """Spark rows as a sorted list of tuples with floats rounded for comparison."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)
