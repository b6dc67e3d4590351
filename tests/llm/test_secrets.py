"""Secret scan against Python's regular expressions and a whole-window entropy. All secrets here are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from speechframes.llm.secrets import find_secrets

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.ASCII) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(found))


def entropy(window):
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def test_known_formats_match_everywhere(spark):
    # Made-up credentials in every format, some too short, some nested.
    rng = random.Random(5)
    pieces = ["password", "PassWD", "api_key", "apikey", "token", "secret", "=", ":", " = ", "'", '"', " ", "\n", "é🙂",
              "AKIA", "ABCDEFGH12", "QRSTUVWXYZ", "deadbeef" * 4, "0123abcd", "hunter2", "x/y+z.=-", "ſecret", "toKen"]
    texts = [None, "", "token=", "api_key=token:abcdefghijk", "AKIA" + "A" * 12, "AKIA" + "A" * 11, "f" * 40]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts.append("words and more " * 20_000 + "secret: abcdefgh12")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    for r in find_secrets(docs.repartition(4)).collect():
        want = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), texts[r.doc_id]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(want.count(k) for k in ("assign", "access", "hex"))
        assert ",".join(s for s in r.spans.split(",") if "entropy" not in s) == want


def test_random_strings_are_found_by_entropy(spark):
    # Made-up keys: one random, one of words, one on the allow list.
    key = "q7Zp0Lw3Xv9Rb2Tn5Kd8Hs1G"
    rows = [(1, f"see {key} there"), (2, "see internationalisation1internationalisation there"),
            (3, f"see {key}example there"), (4, "aaaaaaaaaaaaaaaaaaaa1" + key), (5, "123e4567-e89b-12d3-a456-426614174000")]
    got = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == f"entropy:4:{4 + len(key)}" and got[2] == got[3] == got[5] == ""
    text = rows[3][1]
    hits = [i for i in range(len(text) - 19) if entropy(text[i:i + 20]) >= 3.8]
    assert got[4] == f"entropy:{hits[0]}:{hits[-1] + 20}"


def test_random_strings_beside_harmless_words_are_found(spark):
    # A made-up key behind and before words on the allow list.
    key = "q7Zp0Lw3Xv9Rb2Tn5Kd8Hs1GfY4mJc6UaQe0Wz7N"
    rows = [(1, f"see example-data/{key} there"), (2, f"see {key}/placeholder there"), (3, "see example-data/12345678-abcdefgh")]
    got = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in (1, 2):
        _, start, end = got[i].split(":")
        at = rows[i - 1][1].index(key)
        assert int(start) <= at and at + len(key) <= int(end)
    assert got[3] == ""


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
