import random

from spotline.llm.url_rules import judge_urls


def expected(url, rules, otherwise="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = rest[:min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])]
        path = rest[len(host):]
        path = path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for rule, verdict in rules:
        if rule is None:
            continue
        rule_host, slash, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
            fits.append((-len(rule), -len(rule_host), rule, verdict))
    return (host, path, *(min(fits)[2:] if fits else (None, otherwise)))


def test_verdicts_match_brute_force(spark):
    draw = random.Random(2)
    label = lambda: draw.choice(["a", "b", "a-b", "example", "www"])
    hosts = [".".join([*(label() for _ in range(draw.randint(0, 3))), draw.choice(["com", "net"])]) for _ in range(200)]
    paths = ["", "/", "/en/", "/en/x", "/en?x=/fr/", "/e", "#/en/", "?a"]
    urls = [f"{draw.choice(['http', 'HTTPS'])}://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(1500)]
    urls += [None, "", "no scheme", "://", "http://", "http://COM/En/", "http://Ä.com/", "http://x://y/"]
    urls += ["http://busy.com/en/1"] * 1500
    rules = [(h + draw.choice(["", "/", "/en/", "/en/x"]), draw.choice(["allow", "block"])) for h in set(hosts[:40])]
    rules += [("com/", "block"), (None, "block"), ("", "block")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"))
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = got.collect()
    assert len(rows) == len(urls)
    wrong = [(tuple(r), e) for r in rows if tuple(r)[2:] != (e := expected(r["url"], rules))]
    assert not wrong


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, none, otherwise="block").collect()] == [
        (1, "http://a.com/", "a.com", "/", None, "block")]
    assert judge_urls(pages.limit(0), none).count() == 0
