"""Queries compared with their DuckDB reference SQL over the landed tables."""

import math
import os

import duckdb
import pytest

from turfstat.plans import catalog, fantasy, feed

TABLES = ("stat_pages", "fantasy_payloads", "xg_batches", "name_aliases", "competitions")


def duck(base, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con.execute(sql).fetch_df()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(pdf, columns):
    pdf = pdf[columns]
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and x is not None
                                        and x != x) else x) for x in rec))
    return sorted(out, key=repr)


CASES = [
    ("players_fpl", fantasy.players_fpl, fantasy.PLAYERS_FPL_SQL),
    ("players_understat", feed.players_understat, feed.PLAYERS_UNDERSTAT_SQL),
    ("xg_record_keys", feed.xg_record_keys, feed.XG_RECORD_KEYS_SQL),
    ("duplicate_landings", catalog.duplicate_landings, catalog.DUPLICATE_LANDINGS_SQL),
    ("landing_latency", catalog.landing_latency, catalog.LANDING_LATENCY_SQL),
    ("alias_conflicts", catalog.alias_conflicts, catalog.ALIAS_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, fn, sql, sample):
    base = os.path.join(data_root, sample)
    got = fn(spark, base)
    want = duck(base, sql)
    assert rows_of_spark(got) == rows_of_duck(want, got.columns)
