"""Address parts, rules and the classifier."""

from brasserie.llm import urls

# Made-up addresses.
CASES = {
    "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://shop.com/de/a#b?c": ("shop.com", "/de/a", "com/de/", "block"),
    "http://host.net?q=/a": ("host.net", "", None, None),
    "no address": ("", "", None, None),
    None: ("", "", None, None),
}


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(CASES)], "page_id int, url string, host string")
    rows = sorted(urls.judge(pages, urls.RULES).collect())
    for row, (host, path, rule, verdict) in zip(rows, CASES.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_classifier_learns_from_labels(spark):
    words = ["pills", "casino", "prize"], ["library", "school", "garden"]
    label = lambda i: ("block", "allow")[i % 2]
    url = lambda i, a: f"http://{words[i % 2][i // 2 % 3]}{i}.net/{a}"
    known = spark.createDataFrame([(url(i, "x"), label(i)) for i in range(60)], "url string, verdict string")
    pages = spark.createDataFrame([(i, url(i, "y")) for i in range(200, 300)], "page_id int, url string")
    assert all(r.verdict == label(r.page_id) for r in urls.judge(pages, [], known).collect())
    assert {r.verdict for r in urls.judge(pages, [], known.where("false")).collect()} == {"allow"}
    assert urls.judge(pages.where("false"), urls.RULES).isEmpty()


def test_learning_from_a_bounded_share_of_many_addresses(spark):
    # Made-up addresses: the classifier has to learn the host's ending from a few of them.
    pages = spark.range(6000).selectExpr("id AS page_id", "concat('http://h', id, if(id % 2 = 0, '.bad', '.good'), '/x') AS url")
    found = urls.judge(pages.where("page_id >= 3000"), [], pages.selectExpr("url", "if(page_id % 2 = 0, 'block', 'allow') AS verdict"), 100)
    assert found.where("(page_id % 2 = 0) != (verdict = 'block')").count() == 0
