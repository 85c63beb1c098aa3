"""Places of secrets in long texts. All secrets are made up for the tests."""

import random
import re
import time

from reviewlake.llm import secrets


def by_hand(text):
    found = []
    for kind, rule in enumerate(secrets.RULES):
        found += [(m.start(), kind, m.end()) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
    return sorted(found)


def spans_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [tuple(s) for s in r.spans or []] for r in secrets.find_secrets(docs).collect()}


def test_places_equal_those_of_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["token=", "api_key: '", "password", " = ", "abcdef12", "0123456789abcdef01234567", "AKIA", "ABCDEFGHIJKLMNOPQRST", "é🙂", " ", "\n", "\"", "x"]
    texts = [None, "", "token=short1"] + ["".join(rng.choices(parts, k=rng.choice([5, 40, 3000]))) for _ in range(150)]
    assert spans_of(spark, texts) == {i: by_hand(t) for i, t in enumerate(texts)}


def test_a_long_text_with_many_hits_ends_in_seconds(spark):
    text = "token=abcdef12 é\n" * 300_000
    start = time.time()
    spans = spans_of(spark, [text])[0]
    assert time.time() - start < 60
    assert len(spans) == 300_000 and spans[-1] == (17 * 299_999, 0, 17 * 299_999 + 14)
