"""Jobs compared with the DuckDB statements kept beside them."""

import math

import duckdb
import pytest

from textbayes.plans import feed_queries, labelled_tables, saved_runs

TABLES = ["incoming_docs", "label_feedback", "class_catalog", "saved_outputs", "documents", "labels"]

CASES = [
    (feed_queries.incoming_deduplicated, feed_queries.DEDUPLICATED_DELIVERIES_SQL, ["delivery_id"]),
    (feed_queries.incoming_latest_versions, feed_queries.LATEST_VERSIONS_SQL, ["doc_key"]),
    (feed_queries.current_feedback_labels, feed_queries.CURRENT_LABELS_SQL, ["doc_key"]),
    (feed_queries.validate_feedback_labels, feed_queries.FLAGGED_LABELS_SQL, ["feedback_id"]),
    (feed_queries.incoming_late_arrivals, feed_queries.LATE_ARRIVALS_SQL, ["feed", "day"]),
    (saved_runs.read_doc_counts, saved_runs.SAVED_DOC_COUNTS_SQL, ["file_path", "line_no"]),
    (saved_runs.read_token_counts, saved_runs.SAVED_TOKEN_COUNTS_SQL, ["file_path", "line_no"]),
    (saved_runs.read_predictions, saved_runs.SAVED_PREDICTIONS_SQL, ["file_path", "line_no"]),
    (labelled_tables.classify_documents_by_lang, labelled_tables.LANG_HELD_OUT_SQL, ["doc_id"]),
    (labelled_tables.classify_documents_by_quality, labelled_tables.QUALITY_HELD_OUT_SQL, ["doc_id"]),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) - (v.utcoffset() or v.utcoffset())
    return v


def _equal(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == pytest.approx(b, rel=1e-9, abs=1e-9)
    return _norm(a) == _norm(b)


@pytest.mark.parametrize("job, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    got = [r.asDict() for r in job(spark, folder).collect()]
    want = _duck(folder, sql)
    assert len(got) == len(want)
    by_key = {tuple(r[k] for k in key): r for r in want}
    assert len(by_key) == len(want)
    for r in got:
        w = by_key[tuple(r[k] for k in key)]
        assert set(w) == set(r)
        for c in r:
            assert _equal(r[c], w[c]), (c, r[c], w[c])
