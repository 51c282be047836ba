from sensorkit.llm import boilerplate
from sensorkit.llm.boilerplate import remove_boilerplate


def brute_force(docs, min_sites):
    bare = lambda line: line.strip(" \t\r").lower()
    sites = {}
    for _, text, site in docs:
        for line in (text or "").split("\n"):
            sites.setdefault(bare(line), set()).add(site)
    out = []
    for doc_id, text, _ in docs:
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if not bare(x) or len(sites[bare(x)]) < min_sites]
        out.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


DOCS = [
    *((i, f"own {i}\nshared by many\n\n  Menu \nshared by {i % 3}", f"site{i % 7}") for i in range(40)),
    *((100 + i, f"nearly\nwide\n{i}", f"s{i}") for i in range(4)),
    (200, "wide\nmenu\nMENU", None),
    (201, None, "site1"),
    (202, "", "site1"),
    (None, "menu\nkeeps this", "site2"),
    (0, "own 0\nshared by many\n\n  Menu \nshared by 0", "site0"),
    (203, "menu", "site1"),
    (204, "long " * 50_000 + "\nmenu", "site1"),
]


def test_equals_exact_counts(spark):
    df = spark.createDataFrame([(*d, "x", 5) for d in DOCS], "doc_id long, text string, source string, key string, n_lines int")
    rows = remove_boilerplate(df, min_sites=5).select("doc_id", "text", "n_lines", "n_removed").collect()
    assert sorted(map(tuple, rows), key=repr) == brute_force(DOCS, 5)


def test_coarse_sketches_are_settled_by_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(boilerplate, "REGISTERS", 4)
    monkeypatch.setattr(boilerplate, "MARGIN", 0.9)
    docs = [(i * 1000 + k, f"line {i}", f"site {k}") for i in (99, 100, 101) for k in range(i)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = remove_boilerplate(df, min_sites=100).where("n_removed = 1").collect()
    assert len(rows) == 201


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert remove_boilerplate(df).columns == ["doc_id", "text", "source", "n_lines", "n_removed"]
    assert remove_boilerplate(df).count() == 0
