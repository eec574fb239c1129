import random
import re

from spotline.llm.line_templates import drop_template_lines


def test_recurring_templates_go_from_all_but_the_first_document(spark):
    rows = [(k, f"Text number {chr(97 + k)} alone\nPage {k} of 9 printed\n\nend {chr(97 + k)}") for k in range(4)]
    rows += [(10, None), (11, ""), (None, "Page 7 of 9 printed")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_lines string").repartition(3)
    got = {r.doc_id: r for r in drop_template_lines(docs).collect()}
    assert got[0].text == rows[0][1] and got[0].n_dropped == 0
    for k in (1, 2, 3):
        assert got[k].text == f"Text number {chr(97 + k)} alone\n\nend {chr(97 + k)}"
        assert (got[k].n_lines, got[k].n_dropped) == (4, 1)
    assert got[10].text is None and got[10].n_lines == 0 and got[11].text == ""
    assert got[None].text == "Page 7 of 9 printed"
    assert drop_template_lines(docs.limit(0)).count() == 0


def test_words_vary_within_a_third_but_common_openings_are_no_template(spark):
    """Lines made up for the test."""
    names = ["Anna", "Ben", "Carla", "Dirk", "Eva", "Finn"]
    ends = ["the old bridge near town please", "my new song lyrics just write", "our bakery and bread ask Tom",
            "this map of rivers see below", "how foxes sleep in winter call", "a lost blue umbrella contact us"]
    rows = [(k, f"Posted by {names[k]} in News\nIf you have any questions about {ends[k]}") for k in range(6)]
    got = {r.doc_id: r.text for r in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1]
    assert all(got[k] == rows[k][1].split("\n")[1] for k in range(1, 6))


def expected(rows, min_docs=3):
    """By comparing every line with the keys of all others."""
    def keys(line):
        t = ["0" if re.search("[0-9]", w) else w for w in line.split()]
        rest, n = t[2:], len(t)
        if n < 5:
            return [(n, *t)]
        a, b = len(rest) // 3, len(rest) * 2 // 3
        parts = [tuple(rest[:a]), tuple(rest[a:b]), tuple(rest[b:])]
        return [(n, *t[:2], k, parts[(k + 1) % 3], parts[(k + 2) % 3]) for k in range(3)]

    holders = {}
    for i, text in rows:
        for line in text.split("\n"):
            for key in keys(line) if line.strip() else ():
                holders.setdefault(key, set()).add(i)
    gone = lambda i, line: line.strip() and any(len(holders[k]) >= min_docs and i != min(holders[k]) for k in keys(line))
    return {i: "\n".join(line for line in text.split("\n") if not gone(i, line)) for i, text in rows}


def test_equals_brute_force(spark):
    draw = random.Random(2)
    rows = [(i, "\n".join(draw.choice([" ", "  ", "\t", "\r"]).join(draw.choices(["a", "b", "c1", "2d2x", ""], k=draw.randrange(8)))
                          for _ in range(5))) for i in range(60)]
    got = drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.text for r in got} == expected(rows)
