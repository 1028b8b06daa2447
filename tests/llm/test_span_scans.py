"""Secrets and personal data: fixed patterns against plain regular expressions, and added spans.

All credentials, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamkit.llm import personal_data, queries, secret_scan

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_secrets(text):
    found = [("assign", *m.span()) for m in re.finditer(ASSIGN, text, re.A) if len(m.group(2)) >= 6]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m.group()) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def luhn(digits):
    odd = [int(d) for d in digits[::-1][::2]]
    return (sum(odd) + sum(sum(map(int, str(2 * int(d)))) for d in digits[::-1][1::2])) % 10 == 0


def plain_personal(text):
    number = lambda m: re.sub(r"[^0-9]", "", m.group())
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15)]
    return [(k, *m.span()) for k, pattern, passes in rules for m in re.finditer(pattern, text) if passes(m)]


PIECES = ["password", "Secret", "token", "API_KEY", "apikey", ":", "=", " ", '"', "'", "abc123", "x9", "AKIA", "ABCDEFGH12345678",
          "deadbeef0123456789abcdef", "0a", "\n", "é", "@", "mail", ".com", "-", ".", "1.2.3.4", "255", "300", "+", "(555)",
          "4111111111111111", "12 34", "00000000", "K", "ſ"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_fixed_patterns(text):
    spans = lambda found: [(s["kind"], s["start"], s["end"]) for s in found if s["base"]]
    assert spans(secret_scan.secrets_of(text)) == plain_secrets(text)
    assert spans(personal_data.proposals_of(text)) == plain_personal(text)


def literals(text):
    return [text[s["start"]:s["end"]] for s in secret_scan.secrets_of(text) if s["kind"] == "literal"]


def test_literals_are_followed_to_sensitive_names():
    assert literals('part = "Zk9!vQ2#"\nclient_secret_value = "pX7$" + part\n') == ["Zk9!vQ2#", "pX7$"]
    assert literals('{"privateKey": "q8#Lm2!zR4", "title": "q8#Lm2!zR4"}') == ["q8#Lm2!zR4"]
    assert literals('db_credentials := "${DB_SECRET}"') == []
    assert literals('colour = "Zk9!vQ2#"') == []
    assert literals("The key: words in plain prose. A token: too") == []


def test_secrets_put_together_from_many_parts_are_found_whole():
    lines = [f"x{i:02d}Zk9!vQ{i:02d}" for i in range(40)]
    text = 'buf = ""\n' + "".join(f'buf = buf + "{line}"\n' for line in lines) + "private_key = buf\n"
    assert literals(text) == lines
    assert literals('a = "Zk9!vQ2#"\n' + "a = a + a\n" * 200 + "password_hint = a\n") == ["Zk9!vQ2#"]


def test_long_values_and_names_are_measured_whole():
    random = "".join(map(chr, np.random.default_rng(1).permutation(np.arange(48, 123))))
    assert literals(f'signing_key = "{"a" * 300}{random * 9}"') != []
    assert literals(f'signing_key = "{"ab" * 600}"') == []
    assert literals(f'{"long_" * 60}signing_key = "q8#Lm2!zR4"') == ["q8#Lm2!zR4"]
    assert literals(f'client_secret{"_long" * 60} = "q8#Lm2!zR4"') == ["q8#Lm2!zR4"]


def test_assignments_within_a_run():
    assert literals("url=http://host.example/x?id=7&privateKey=q8xLm2-zR4==&b=c") == ["q8xLm2-zR4=="]
    assert literals("auth_key: ab12:cd34:EF56=") == ["ab12:cd34:EF56="]
    assert literals("a == privateKey == q8xLm2-zR4") == []


@pytest.mark.parametrize("scan, piece", [
    (secret_scan.secrets_of, "a=b&"), (secret_scan.secrets_of, "a:b:"), (secret_scan.secrets_of, "x"),
    (secret_scan.secrets_of, 'api_key = "q8xLm2zR4"\nprivate_key = "q8#Lm2!zR4"\n'), (secret_scan.secrets_of, "k='\\\"="),
    (personal_data.proposals_of, "a@b.com 415-222-1000 "), (personal_data.proposals_of, "a@b(at)"), (personal_data.proposals_of, "1.1-")])
def test_time_follows_the_length_of_a_text(scan, piece):
    def seconds(length):
        text, best = piece * (length // len(piece)), 9e9
        for _ in range(3):
            begin = time.process_time()
            scan(text)
            best = min(best, time.process_time() - begin)
        return best

    # Eight times the text would take 64 times as long if each part were compared with each other one.
    assert seconds(320_000) < 24 * max(seconds(40_000), 0.002)


def test_known_lists_vote_on_every_kind_that_is_decided():
    good = {"local_phone": "415-222-1000", "national_id": "212-45-6789", "bank_account": "DE89370400440532013000",
            "spelled_email": "jane (at) example.com"}
    bad = {"local_phone": "415-555-1000", "national_id": "078-05-1120", "bank_account": "DE893704004405320130", "spelled_email": "jane (at) example.zzz"}
    known = lambda text: {s["kind"]: s["votes"] // 9 % 3 - 1 for s in personal_data.proposals_of(text)}
    assert known("; ".join(good.values())) == dict.fromkeys(good, 1)
    assert known("; ".join(bad.values())) == dict.fromkeys(bad, -1)


def test_spelled_out_addresses_in_any_case():
    for address in ("jane.roe [at] example [dot] com", "jane.roe [AT] example [DOT] com", "JANE.ROE(At)EXAMPLE.COM"):
        text = f"Write to {address} today"
        found = [(s["kind"], text[s["start"]:s["end"]]) for s in personal_data.proposals_of(text)]
        assert found == [("spelled_email", address)]


def test_whole_documents(spark, tables):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(tables("odd") + "/documents.parquet").collect()}
    sha = lambda spans: hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in spans).encode()).hexdigest()
    for query, plain in ((queries.document_secrets, plain_secrets), (queries.document_personal_data, plain_personal)):
        rows = query(spark, tables("odd")).collect()
        assert len(rows) == len(texts)
        for r in rows:
            base = plain(texts[r.doc_id])
            assert r.base_sha256 == sha(base)
            assert {f"{k}:{s}:{e}" for k, s, e in base} <= set(r.spans.split(",")) | {""}


def test_votes_reveal_reliable_labelers():
    rng = np.random.default_rng(3)
    true = rng.random(4000) < 0.3
    right = rng.random((4000, 5)) < [0.95, 0.9, 0.8, 0.6, 0.5]
    votes, counts = np.unique(np.where(right, true[:, None], ~true[:, None]) * 2 - 1, axis=0, return_counts=True)
    likely, tables = personal_data.label_likelihoods(votes, counts)
    reliability = (tables[1, :, 2] + tables[0, :, 0]) / 2
    assert np.all(np.abs(reliability - [0.95, 0.9, 0.8, 0.6, 0.5]) < 0.06)
    assert likely[np.all(votes == 1, axis=1)] > 0.95


def test_classifier_adds_numbers_without_country_code(spark):
    rows = [(i, f"Call phone 415-{200 + i}-{1000 + 7 * i} today, or mail a{i}@example.com. "
             "Unrelated words follow here, among them some of table part 111-11-1111.") for i in range(40)]
    docs = spark.createDataFrame([*rows, (90, None), (91, "")], "doc_id long, text string")
    found = personal_data.keep_proposals(docs, "doc_id")
    classifier = personal_data.train_classifier(found)
    kept = found.select("doc_id", personal_data.personal_spans(found["found"], classifier).alias("s")).collect()
    by_id = {r.doc_id: [s.kind for s in r.s] for r in kept}
    assert by_id[3] == ["email", "local_phone"] and by_id[90] == by_id[91] == []
    assert personal_data.train_classifier(found.limit(0)).accepted == ()
