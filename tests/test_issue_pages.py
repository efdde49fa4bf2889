from strata.sources.issues import flatten_pages, quarantined_pages


def test_a_status_of_another_shape_keeps_its_page(spark):
    # Made-up pages: one issue has a plain string for its status, one page is cut off.
    good = '{"issues":[{"key":"A-1","fields":{"status":"Done"}},{"key":"A-2","fields":{"status":{"name":"To Do"}}},{"key":"A-3"}]}'
    pages = spark.createDataFrame([(1, "A", 0, "2024-01-01", good), (1, "A", 1, "2024-01-01", good[:60])],
                                  "export_id long, project_key string, page_no int, fetched_at string, body string")
    assert [(r["issue_key"], r["status"]) for r in flatten_pages(pages).orderBy("pos").collect()] == [
        ("A-1", ""), ("A-2", "To Do"), ("A-3", "")]
    assert [r["page_no"] for r in quarantined_pages(pages).collect()] == [1]


def test_odd_pages_and_issues_keep_the_rest(spark):
    # Made-up pages: flags of the wrong type, list items that are no issues, and no list at all.
    bodies = ['{"issues":[{"key":"A-1"}],"isLast":"true"}', '{"issues":[7,null,"A-9",{"key":""},{"key":"A-2"}],"isLast":0}',
              '{"issues":"none"}', '{"isLast":true}', '[]']
    pages = spark.createDataFrame([(1, "A", i, "2024-01-01", body) for i, body in enumerate(bodies)],
                                  "export_id long, project_key string, page_no int, fetched_at string, body string")
    assert [(r["page_no"], r["pos"], r["issue_key"]) for r in flatten_pages(pages).orderBy("page_no").collect()] == [
        (0, 0, "A-1"), (1, 4, "A-2")]
    assert quarantined_pages(pages).count() == 0
