"""The filter audit against a plain replay of all orders.  The texts are made up."""

import re
from collections import Counter
from itertools import permutations

from pricelens.llm import filter_audit
from support_rows import documents, make, words


def replay(rows, labels):
    judged = []
    for i, text, _, source, _ in rows:
        found, text = re.findall(r"[^\x20\x09-\x0D]+", text or ""), text or ""
        failed = {
            "A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(i is not None and other is not None and other < i and (t or "") == text for other, t, *_ in rows),
        }
        judged.append((source or "", {name for name, fails in failed.items() if fails}, labels.get(i, (0, 0))))
    steps, shapley = [], Counter()
    for part in {part for part, *_ in judged}:
        for order in permutations("ABCDE"):
            left = [row for row in judged if row[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shapley[part, name] += len(removed)
                steps.append((part, "".join(order), step, len(left), len(removed), sum(name in row[1] for row in gone),
                              sum(row[0] == part and row[1] == {name} for row in judged), sum(row[2][0] == 1 for row in removed),
                              sum(row[2][1] == 1 for row in removed)))
                gone += removed
    return sorted((*s, shapley[s[0], s[1][s[2] - 1]]) for s in steps)


def test_audit_equals_a_replay_of_all_orders(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "GROUP_ROWS", 3)  # so that a group of copies is dealt over tasks
    rows = documents() + [(1000 + i, " ".join(words(260, i // 9, 900)), None, "a", None) for i in range(40)]
    rows += [rows[6], rows[6], (None, "one", None, None, None), (None, "one", None, "a", None), (2000, "A#" * 99, None, "", None)]
    labels = {i: (i % 2, i % 3 % 2) for i, *_ in rows if i is not None and i % 5}
    given = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(3, 1, 1), (5, None, None)], "doc_id LONG, quality INT, toxic INT")
    docs = make(spark, rows).selectExpr("*", "1 AS part", "2 AS hash", "3 AS deal", "4 AS n", "5 AS failed")
    found = filter_audit.audit_orders(filter_audit.failed_filters(docs), given)
    assert sorted(map(tuple, found.collect())) == replay(rows, labels)
    assert filter_audit.audit_orders(filter_audit.failed_filters(docs.limit(0)), given.limit(0)).count() == 0
