import json
import random

from pitwall.operators.rescue import rescue_cast

# Made-up field texts: valid and invalid numbers, blanks, padding, currency, overflow.
SAMPLES = [
    "1", "-7", "+3", " 42 ", "007", "2147483648", "99999999999999999999", "1.5", ".5", "5.", "1e5",
    "$1,234.50", "12,5", "aaa", "", " ", None, "NaN", "0x10", "３",
]


def test_rescue_loses_no_value(spark):
    rng = random.Random(7)
    rows = [
        (str(i), rng.choice(SAMPLES), rng.choice(SAMPLES), rng.choice(SAMPLES), rng.choice([None, "", "X1", " y "]))
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "id string, a string, b string, c string, extra string")
    out = rescue_cast(df, "a INT, b BIGINT, c DOUBLE", "id", passthrough=["id"]).collect()
    assert len(out) == len(rows)
    by_id = {r.id: r for r in out}
    for rid, a, b, c, extra in rows:
        r = by_id[rid]
        rescued = json.loads(r._rescued_data) if r._rescued_data else {}
        for name, text in (("a", a), ("b", b), ("c", c), ("extra", extra)):
            typed = getattr(r, name, None) if name != "extra" else None
            if text is None or text == "":
                assert name not in rescued and typed is None
            elif typed is not None:
                assert name not in rescued
            else:
                assert rescued[name] == text
        if rescued:
            assert rescued["_file_path"] == rid and list(rescued)[-1] == "_file_path"
        else:
            assert r._rescued_data is None
