"""Small helpers shared by the tests: inline edge tables and a DuckDB oracle."""

from __future__ import annotations

import os
import uuid

import duckdb

EDGE_SCHEMA = "src long, dst long"
TABLES = ("follow_edges", "user_nodes", "raw_lines", "follow_events")


def edges(spark, pairs, with_id=False):
    if with_id:
        rows = [(i, s, d) for i, (s, d) in enumerate(pairs, start=1)]
        return spark.createDataFrame(rows, "edge_id long, src long, dst long")
    return spark.createDataFrame(list(pairs), EDGE_SCHEMA)


def rows(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def lines(spark, texts, file="edges/part-0.csv"):
    data = [(file, i, t) for i, t in enumerate(texts, start=1)]
    return spark.createDataFrame(data, "file string, line_no long, line string")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(name, typ):
    q = f'"{name}"'
    t = typ.upper()
    if t in ("DOUBLE", "FLOAT", "REAL") or t.startswith("DECIMAL"):
        return f"round(CAST({q} AS DOUBLE), 6) AS {q}"
    if t.startswith("TIMESTAMP"):
        return f"CAST({q} AS TIMESTAMP) AS {q}"
    if t in ("TINYINT", "SMALLINT", "INTEGER", "BIGINT", "HUGEINT"):
        return f"CAST({q} AS HUGEINT) AS {q}"
    if t.endswith("[]") and "INT" in t:
        return f"CAST({q} AS HUGEINT[]) AS {q}"
    return q


def assert_same_as_sql(df, sql, tables_dir, scratch):
    """The DataFrame equals the SQL result over the stored tables, as a multiset."""
    out = os.path.join(scratch, uuid.uuid4().hex)
    df.write.parquet(out)
    con = duck(tables_dir)
    con.execute(f"CREATE TEMP VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TEMP VIEW want AS {sql}")
    g = con.execute("DESCRIBE got").fetchall()
    w = con.execute("DESCRIBE want").fetchall()
    assert [c[0] for c in g] == [c[0] for c in w]
    gs = ", ".join(_normal(c[0], c[1]) for c in g)
    ws = ", ".join(_normal(c[0], c[1]) for c in w)
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    assert n_got == n_want
    extra = con.execute(f"SELECT {gs} FROM got EXCEPT ALL SELECT {ws} FROM want LIMIT 3").fetchall()
    missing = con.execute(f"SELECT {ws} FROM want EXCEPT ALL SELECT {gs} FROM got LIMIT 3").fetchall()
    assert not extra and not missing, (extra, missing)
    return n_got
