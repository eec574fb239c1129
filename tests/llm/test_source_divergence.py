import random
import re
from collections import Counter, defaultdict

from spotline.llm import source_divergence


def rate(n, total, kept):
    return 1 + 1_000_000_000 * (n + 2) // (total + 2 * kept)


def apart(p, q):
    return (p - q) ** 2 // (p + q)


def expected(rows, min_docs=10, top=10):
    docs_with, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs_with[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in docs_with[lang].items() if n >= min_docs]
        totals = {s: sum(c[t] for t in kept) for s, c in sources.items()}
        p = {s: {t: rate(c[t], totals[s], len(kept)) for t in kept} for s, c in sources.items()}
        q = {t: rate(sum(c[t] for c in sources.values()), sum(totals.values()), len(kept)) for t in kept}
        for s, c in sources.items():
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-apart(p[s][t], q[t]), t.encode(), t) for t in kept if c[t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(found)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    """Invented words; one source holds most rows, one has no kept terms, and some columns are null."""
    monkeypatch.setattr(source_divergence, "GATHERED_ROWS", 50)
    draw, rows = random.Random(5), []
    vocabulary = [f"{a}{b}" for a in ["Rot", "blau", "Über", "mañana", "\U0001f600x"] for b in "abcdefgh"]
    for _ in range(400):
        source = draw.choice(["web"] * 6 + ["books", "news", None])
        pool = vocabulary if source == "web" else vocabulary[draw.randrange(9):]
        rows.append((draw.choice([", ", "1", "\x00", "-"]).join(draw.choices(pool, k=draw.randrange(1, 30))),
                     draw.choice(["de", "es", None]), source))
    rows += [(None, "de", "empty"), ("", "es", "empty"), ("alone", "xx", "one"), ("rare", "yy", "one"), ("", "yy", "two"),
             ("rota " * 50_000, "de", "long")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as term", "2 as n")
    got = source_divergence.source_divergences(docs)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)
    assert source_divergence.source_divergences(docs.limit(0)).count() == 0


def test_rates_are_exact_for_huge_counts():
    import numpy as np
    for n, total, kept in ((10 ** 12, 3 * 10 ** 14, 10 ** 8), (0, 0, 1), (7, 7, 1)):
        assert int(source_divergence.smoothed_rate(np.array([n]), total, kept)[0]) == rate(n, total, kept)
