"""Suggested fixes against a count over all pairs of tickets. The tickets are made up for the test."""

from __future__ import annotations

import random

from graphloom.plans.retail.fixes import ticket_fixes_df


def test_fixes_match_comparing_each_ticket_with_each(spark):
    rnd = random.Random(8)
    tickets, mentions, found = [], [], {}
    for i in range(150):
        tickets.append((i, rnd.choice(["Open", "Closed", "Closed", "Pending", None]), rnd.choice([1, 1, 1, 2, 3, None])))
        found[i] = {(kind, f"{kind[:2]}{n}") for kind, n in [("Symptom", 6), ("Solution", 5), ("Feature", 2)]
                    for n in range(n) if rnd.random() < 0.2}
        mentions += [(i, place, *entity) for entity in found[i] for place in range(rnd.randrange(1, 3))]
    tickets.append((999, "Open", 1))
    found[999] = set()
    want, unsolved = [], []
    of = lambda i, kind: {name for k, name in found[i] if k == kind}
    for i, status, product in tickets:
        cases = {}
        for j, other, about in tickets:
            if status == "Open" and other == "Closed" and of(i, "Symptom") & of(j, "Symptom"):
                for solution in of(j, "Solution"):
                    same, every = cases.get(solution, (0, 0))
                    cases[solution] = (same + (product is not None and about == product), every + 1)
        best = sorted((-same, -every, solution) for solution, (same, every) in cases.items())[:3]
        want += [(i, rank, solution, -same, -every) for rank, (same, every, solution) in enumerate(best, 1)]
        unsolved += [i] if status == "Open" and not best else []
    fixes, left = ticket_fixes_df(spark.createDataFrame(tickets, "text_id long, status string, product_id long"),
                                  spark.createDataFrame(mentions, "text_id long, passage int, entity_type string, name string"))
    assert sorted(map(tuple, fixes.collect())) == want
    assert sorted(r["ticket_id"] for r in left.collect()) == unsolved
