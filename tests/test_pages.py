"""Which landed pages are valid, and how odd field values are read. Bodies are made up for the test."""

from forumlens.operators.activity import period_days
from forumlens.operators.ranking import smallest_by_hash
from forumlens.sources import pages


def test_validity_depends_on_the_shape_only(spark):
    bodies = {
        1: '{"data": [{"id": "a", "score": 12.0, "num_comments": "7", "created_utc": 1.5}, {"id": "b", "score": "x"}]}',
        2: "{'data': []}",
        3: '{"data": []} and more',
        4: '{"data": []}{"data": []}',
        5: '{"data": {"id": "a"}}',
        6: '{"data": []}',
        7: '{"data": [{"id": "a"}',
        8: " ",
        9: None,
        10: '{"data": []}] and more',
        11: '{"data": []}, {"data": []}] and more',
        12: '{"data": []}} and more',
    }
    table = spark.createDataFrame([(i, "c", 0, b) for i, b in bodies.items()], "page_id long, sub string, fetched_at long, body string")
    parsed = pages.parse_pages(table)
    assert {r["page_id"] for r in parsed.where("valid").collect()} == {1, 6}
    assert {r["page_id"]: r["reason"] for r in pages.quarantine(parsed).collect()} == {i: "blank" if i in (8, 9) else "malformed" for i in bodies if i not in (1, 6)}
    got = [(r["post_id"], r["score"], r["num_comments"], r["created_utc"]) for r in pages.page_entries(parsed).orderBy("post_id").collect()]
    assert got == [("a", 12, 7, 1), ("b", None, None, None)]


def test_period_without_an_inner_day_has_no_days(spark):
    periods = spark.sql("select 'p' as period, date'2020-01-01' as after, date'2020-01-02' as before union all select 'q', date'2020-01-01', date'2020-01-03'")
    assert [(r["period"], r["date"].day) for r in period_days(periods).collect()] == [("q", 2)]


def test_empty_sample(spark):
    assert smallest_by_hash(spark.range(1).withColumnRenamed("id", "comment_id"), 0, "salt").count() == 0
