"""Reply jobs against a plain walk through the landed comment trees."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from table_checks import data_folder, rows_of_spark
from forumlens.operators import graph
from forumlens.operators import replies as rep
from forumlens.plans import replies
from forumlens.plans.ingest import INGEST_COMMENTS_SQL
from forumlens.session import write_and_reload
from table_checks import duck


def walked(folder):
    """Comments of the study's posts: (sub, author, answered author, time), each comment once."""
    con = duck(folder)
    subs = dict(con.sql(f"SELECT DISTINCT post_id, sub FROM ({INGEST_COMMENTS_SQL})").fetchall())
    found = {}

    def walk(post_id, comments, parent):
        for c in comments or []:
            found[post_id, c["comment_id"]] = (subs[post_id], c["author"], parent, c["created_utc"])
            below = c["replies"]
            walk(post_id, json.loads(below) if isinstance(below, str) else below, c)

    for post_id, comments in con.sql("SELECT post_id, comments FROM threads").fetchall():
        if post_id in subs:
            walk(post_id, comments, None)
    return list(found.values())


def counted(comments):
    """Replies between known people: (sub, author, answered, time)."""
    pairs = [(sub, author, parent["author"], time) for sub, author, parent, time in comments if parent]
    return [p for p in pairs if not {p[1], p[2]} & {None, "AutoModerator"}]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_folder(request.param)


def test_network_matches_a_plain_walk(spark, folder):
    edges = Counter(r[:3] for r in counted(walked(folder)))
    expected = sorted((*e, n, e[1] == e[2] or (e[0], e[2], e[1]) in edges) for e, n in edges.items())
    assert len(expected) > 50
    assert sorted(map(tuple, replies.reply_network(spark, folder).collect())) == expected


def test_mixing_matches_a_plain_walk(spark, folder):
    comments = walked(folder)
    written = defaultdict(Counter)
    for sub, author, _, _ in comments:
        written[author][sub] += 1

    def home(author):
        a, b = written[author]["harbor"], written[author]["HarborPolitics"]
        return "harbor" if a > b else "HarborPolitics" if b > a else "both"

    cells = defaultdict(Counter)
    for sub, author, answered, time in counted(comments):
        if author != answered and time is not None:
            cells[datetime.fromtimestamp(time, timezone.utc).year, sub][home(author), home(answered)] += 1
    expected = []
    for key, cell in cells.items():
        n = sum(cell.values())
        for h in {x for x, _ in cell}:
            for k in {y for _, y in cell}:
                chance = sum(v for (x, _), v in cell.items() if x == h) * sum(v for (_, y), v in cell.items() if y == k) / n
                expected.append((*key, h, k, cell[h, k], round(chance, 6), round(cell[h, k] / chance, 6)))
    assert rows_of_spark(replies.reply_mixing(spark, folder)) == sorted(expected, key=repr)


def plain_circles(edges):
    """Core numbers by peeling, then circles by a walk inside each core level."""
    near = defaultdict(set)
    for sub, a, b in edges:
        if a != b:
            near[sub, a].add((sub, b))
            near[sub, b].add((sub, a))
    left, core, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda u: len(left[u]))
        k = max(k, len(left[v]))
        core[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    rows = []
    for v in near:
        seen, todo = {v}, [v]
        while todo:
            new = {u for u in near[todo.pop()] if core[u] >= core[v]} - seen
            seen |= new
            todo += new
        rows.append((*v, len(near[v]), core[v], min(seen)[1]))
    return sorted(rows)


def test_circles_match_peeling(spark, small):
    edges = {r[:3] for r in counted(walked(small))}
    assert sorted(map(tuple, replies.reply_circles(spark, small).collect())) == plain_circles(edges)


def test_circles_of_a_dense_graph(spark):
    rng = random.Random(4)
    edges = {("s", f"n{min(rng.randrange(60), rng.randrange(60)):02}", f"n{rng.randrange(60):02}") for _ in range(260)}
    network = spark.createDataFrame(sorted(edges), "sub string, author string, answered string")
    assert sorted(map(tuple, rep.reply_circles(network).collect())) == plain_circles(edges)
    assert rep.reply_circles(network.limit(0)).count() == 0


def test_circles_send_no_table_of_authors_through_the_driver(spark, monkeypatch):
    plans = []

    def stored(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_and_reload(df, path)

    monkeypatch.setattr(graph, "write_and_reload", stored)
    edges = {("s", f"n{i}", f"n{i + step}") for i in range(12) for step in (1, 2)}
    circles = rep.reply_circles(spark.createDataFrame(sorted(edges), "sub string, author string, answered string"))
    plans.append(circles._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 4 and not any("BroadcastExchange" in plan for plan in plans)
    assert sorted(map(tuple, circles.collect())) == plain_circles(edges)
