"""Secret scan: places by form, random strings, and ordinary ones that must be left alone.

All credentials here are made up for the tests.
"""

import hashlib
import random
import re

from forumlens.llm import secrets


def spans(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(table).collect()
    return {r["doc_id"]: [(secrets.KINDS[s["kind"]], s["start"], s["end"]) for s in r["secrets"]] for r in found}


def test_places_by_form(spark):
    key = "AKIA" + "QZ7" * 6
    texts = [
        None,
        "",
        'é Token = "abc123" and API_KEY:abcdef',
        "token=abcde",
        # The first value is too short, and what it covers isn't looked at again.
        "secret=token: abcdefgh",
        f"x{key} AKIA123",
        "0123456789abcdef01234567 0123456789abcdef0123456",
    ]
    found = spans(spark, texts)
    assert found == {
        0: [],
        1: [],
        2: [("assign", 2, 17), ("assign", 23, 37)],
        3: [],
        4: [],
        5: [("access", 1, 23)],
        6: [("hex", 0, 24)],
    }


def test_places_match_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["token", "API-KEY", "apikey", "=", ":", " ", '"', "'", "AKIA", "QWERTY77", "deadbeef", "0123", "secret", "ſecret", "é", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(300)]
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

    def plain(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        found = [(m.start(), 0, m.end()) for m in re.finditer(assign, lower) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return [(secrets.KINDS[kind], start, end) for start, kind, end in sorted(found)]

    found = spans(spark, texts)
    assert {i: [s for s in found[i] if s[0] != "random"] for i in found} == {i: plain(t) for i, t in enumerate(texts)}


def test_random_strings_are_found_and_ordinary_ones_left_alone(spark):
    rng = random.Random(5)
    symbols = secrets.ENCODINGS["base62"]
    keys = ["live_" + "".join(rng.choices(symbols, k=56)) for _ in range(50)]
    words = "report final version data folder image thumbnail Large Archive config master Release notes 2019 07 backup".split()
    names = [rng.choice("-_/").join(rng.choices(words, k=6)) for _ in range(3000)]
    found = spans(spark, [f"see {k} here" for k in keys + names])
    assert sum(found[i] == [("random", 4, 4 + len(k))] for i, k in enumerate(keys)) >= 48
    assert not any(found[i] for i in range(len(keys), len(found)))


def test_extra_columns_and_empty_table(spark):
    table = spark.createDataFrame([(1, "token=abcdef", "x"), (1, "token=abcdef", "y")], "doc_id long, text string, found string")
    assert [len(r["secrets"]) for r in secrets.find_secrets(table).collect()] == [1, 1]
    assert secrets.find_secrets(table.limit(0)).count() == 0


def test_counts_are_by_kind(spark, tmp_path):
    key, digest = "AKIA" + "QZ7" * 6, "0123456789abcdef01234567"
    texts = ["token=abcdef", key, digest, f"{digest} {key} {digest} secret=abcdef {key} {key}", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in secrets.secret_scan(spark, str(tmp_path)).collect()}
    counts = {i: (r["n_assign"], r["n_access"], r["n_hex"]) for i, r in rows.items()}
    assert counts == {0: (1, 0, 0), 1: (0, 1, 0), 2: (0, 0, 1), 3: (1, 3, 2), 4: (0, 0, 0)}
    places = "hex:0:24,access:25:47,hex:48:72,assign:73:86,access:87:109,access:110:132"
    assert rows[3]["spans"] == places
    assert rows[3]["base_sha256"] == hashlib.sha256(places.encode()).hexdigest()
