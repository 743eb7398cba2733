from collections import defaultdict

import pytest

from textbayes.plans.feed_queries import label_disagreement


@pytest.mark.parametrize("name", ["small_folder", "odd_folder"])
def test_label_disagreement(spark, request, name):
    folder = request.getfixturevalue(name)
    events = {r["feedback_id"]: r for r in spark.read.parquet(f"{folder}/label_feedback.parquet").collect()}
    by_doc = defaultdict(list)
    for r in sorted(events.values(), key=lambda r: (r["assigned_at"], r["feedback_id"])):
        by_doc[r["doc_key"]].append(r)
    expected = {}
    for doc, rows in by_doc.items():
        different = {r["label"] for r in rows} - {None}
        if len(different) > 1:
            expected[doc] = (len(different), *([r[c] for r in rows] for c in ("label", "annotator", "assigned_at")))
    found = {r["doc_key"]: tuple(r)[1:] for r in label_disagreement(spark, folder).collect()}
    assert found == expected and found
