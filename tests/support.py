"""Compare a Spark result with a DuckDB query over the same source tables (multiset equality)."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[i].asDict(recursive=True) if hasattr(r[i], "asDict") else r[i])
                         for i in range(len(cols))))
    return cols, out


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(x) for x in row) for row in rel.fetchall()]
    return cols, rows


def compare(df, con, sql):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: spark={scols} duck={dcols}")
    cs, cd = Counter(srows), Counter(drows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:3]
        only_d = list((cd - cs).elements())[:3]
        problems.append(f"rows differ: spark={len(srows)} duck={len(drows)} "
                        f"only_spark={only_s} only_duck={only_d}")
    return problems


def compare_keyed(df, con, sql, identity):
    """Compare a keyed result whose ties are interchangeable.

    ``sql`` picks one row per identity with ``row_number()``; the same statement with ``rank()`` lists
    every tied candidate. The result must hold exactly one row per candidate identity, each one of
    the candidates.
    """
    scols, srows = spark_rows(df)
    candidates_sql = sql.replace("row_number()", "rank()")
    dcols, drows = duck_rows(con, candidates_sql)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: spark={scols} duck={dcols}")
        return problems
    pos = [[c.lower() for c in scols].index(k.lower()) for k in identity]
    ident = lambda row: tuple(row[i] for i in pos)  
    spark_ids = Counter(ident(r) for r in srows)
    dupes = [k for k, n in spark_ids.items() if n > 1][:3]
    if dupes:
        problems.append(f"identities repeated: {dupes}")
    cand_ids = {ident(r) for r in drows}
    if set(spark_ids) != cand_ids:
        problems.append(f"identities differ: spark={len(spark_ids)} duck={len(cand_ids)} "
                        f"only_spark={list(set(spark_ids) - cand_ids)[:3]} only_duck={list(cand_ids - set(spark_ids))[:3]}")
    allowed = set(drows)
    outside = [r for r in srows if r not in allowed][:3]
    if outside:
        problems.append(f"rows that are no candidate: {outside}")
    return problems
