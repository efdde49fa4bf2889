from datetime import datetime

from strata.llm.url_lists import judge_captures

CHANGES = "list_name string, key string, blocks boolean, action string, changed_at timestamp"
CAPTURES = "page_id long, url string, fetched_at timestamp, lists string"


def day(n):
    return datetime(2024, 1, n)


def judged(spark, changes, captures):
    found = judge_captures(spark.createDataFrame([(*c, "clash") for c in captures], CAPTURES),
                           spark.createDataFrame(changes, CHANGES))
    return sorted(((r.id, r.blocked, r.decided_by, tuple(r.lists)) for r in found.collect()), key=str)


def test_entries_count_only_while_they_hold(spark):
    changes = [("spam", "bad.example", True, "add", day(5)), ("spam", "bad.example", True, "remove", day(10)),
               ("spam", "bad.example", True, "add", day(20)), ("spam", "bad.example", True, "add", day(20))]
    url = "http://www.BAD.example.:8080/x?q=1"
    got = judged(spark, changes, [(n, url, day(n)) for n in (4, 5, 9, 10, 19, 20, 28)])
    assert {i for i, blocked, _, _ in got if blocked} == {5, 9, 20, 28}
    assert {by for _, blocked, by, _ in got if blocked} == {"bad.example"}


def test_the_longest_entry_decides(spark):
    changes = [("adult", "site.example", True, "add", day(1)), ("trusted", "docs.site.example", False, "add", day(1)),
               ("spam", "docs.site.example/ads", True, "add", day(1)), ("spam", "same.example", True, "add", day(1)),
               ("trusted", "same.example", False, "add", day(1)), ("spam", None, True, "add", day(1)),
               ("spam", "gone.example", True, "add", day(1)), ("spam", "gone.example", True, "remove", day(1))]
    got = judged(spark, changes, [
        (1, "https://site.example/", day(2)), (2, "https://docs.site.example/a", day(2)),
        (3, "https://docs.site.example/Ads/x", day(2)), (4, "https://docs.site.example/adsense", day(2)),
        (5, "https://notsite.example/", day(2)), (6, "https://same.example", day(2)), (7, None, day(2)),
        (8, "https://site.example/", None), (9, "no url", day(2)), (10, "https://gone.example", day(2)),
        (None, "https://u:p@site.example", day(2)), (1, "https://site.example/", day(2))])
    assert [i for i, blocked, _, _ in got if blocked] == [1, 1, 3, 6, None]
    assert {lists for i, _, _, lists in got if i == 3} == {("adult", "spam", "trusted")}


def test_empty_tables(spark):
    assert judged(spark, [], [(1, "https://site.example/", day(2))]) == [(1, False, None, ())]
    assert judged(spark, [("a", "b.c", True, "add", day(1))], []) == []
