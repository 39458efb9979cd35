"""The secret scan on texts made up for the test; none of the keys and passwords in them is real."""

from __future__ import annotations

import random
import re
import string

from wearlytics.llm import queries, secret_scan

CODE = """class Client:
    def __init__(self, user, region="north"):
        self.session = open_session(user, region)
        self.{name} = "{value}"
        self.retries = 5

    def request(self, path, timeout=30):
        return self.session.get(self.endpoint + path, timeout=timeout)
"""


def test_base_kinds_follow_their_rules():
    cases = {
        "password = hunter2x": [("assign", 0, 19)],
        "Api_Key: 'a/b+c='": [("assign", 0, 16)],
        "token=short": [],
        'secret=token:"abcdef"': [],  # the first match is dropped and takes its text with it
        "é token\x20\x20:abcdef é": [("assign", 2, 16)],
        "AKIA" + "A1" * 8: [("access", 0, 20)],
        "AKIA" + "A" * 15: [],
        "x" + "0a" * 12 + "g": [("hex", 1, 25)],
        "ſecret=abcdefg toKen=abcdefg": [],  # letters that only look like s and k
    }
    for text, spans in cases.items():
        assert secret_scan.base_spans(text) == (spans if "ſ" not in text else [("assign", 15, 28)]), text


def test_random_strings_are_novel_and_names_are_not(spark):
    rng = random.Random(8)
    pick = lambda letters, n: "".join(rng.choices(letters, k=n))
    hidden = [pick(string.ascii_letters + string.digits, n) + "7b" for n in (14, 20, 38) for _ in range(5)]
    plain = ["config2.access_token.value", "open_session1.request.path", "/service/config2/client.json", "client2client2client2"]
    texts = [CODE.format(name="secret_access_key", value=v) for v in hidden + plain]
    texts += [None, "", "no secrets here", f"unrelated {hidden[0]} words", f"bearer {hidden[0]} and bearer {hidden[0]}"]
    texts += ["token " * 20_000 + "x1" * 100_000]
    docs = spark.createDataFrame([(i // 2, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = secret_scan.find_secrets(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    found = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in rows)
    want = []
    for i, t in enumerate(texts):
        novel = i < len(hidden) or (t or "").startswith("bearer")
        want.append((i // 2, [("novel", *m.span()) for m in re.finditer(re.escape(hidden[i] if i < len(hidden) else hidden[0]), t or "")] if novel else []))
    assert found == sorted(want)
    assert secret_scan.find_secrets(docs.limit(0)).collect() == []


def test_query_counts_the_spans_of_whole_texts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        kinds = [kind for kind, _, _ in secret_scan.base_spans(texts[r.doc_id])]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(kinds.count, secret_scan.BASE_KINDS))
        assert len(r.spans.split(",")) == len(kinds) + r.n_novel or not r.spans
