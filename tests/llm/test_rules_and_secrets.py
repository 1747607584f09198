"""Quality rules and secret scans against plain Python."""

import random
import re
from collections import Counter
from hashlib import sha256

from tests.llm.corpus import article, frame, odd_texts
from wearcast.llm import quality_rules, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_to_measure():
    rng = random.Random(11)
    line = "the same line comes again and again in this text"
    return odd_texts() + [
        "\n".join([line] * 4), " ".join(["once"] * 30), article(rng) + "\n" + line + "\n" + article(rng) + "\n" + line,
        "a b c d e a b c d e f", "a b c d e f g a b c d e f g", "### && || <b> 100% of $5 * 2", article(rng, "fr"),
    ]


def repeated(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})


def test_measures_match_plain_python(spark):
    texts = texts_to_measure()
    rows = quality_rules.apply_rules(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated(words), text[:80]
        assert row.base_failed == (len(words) < 10 or 100 * repeated(words) > 20 * len(words))
        assert row.kept == (not row.base_failed and not row.reasons)


def test_rules_name_what_they_reject(spark):
    rng = random.Random(2)
    good = article(rng)
    texts = [good, " ".join(w + "&&&" for w in good.split()), good.upper(), " | ".join("zxv qwk plm".split() * 5)]
    rows = {r.doc_id: r for r in quality_rules.apply_rules(frame(spark, texts)).collect()}
    assert rows[0].kept and rows[0].reasons == []
    assert "symbols" in rows[1].reasons and "shouting" in rows[2].reasons and not rows[3].kept


# The credentials below are made up for these tests.
SECRETS = [
    "password: token: abcdefghij", "Password = 'hunter22hunter'; x", "api_key=short", "é token=abc=defgh12 then apikey: ZZZZZZZZ",
    "AKIA" + "A" * 12 + " AKIA123", "0" * 31 + " " + "a1" * 16 + "g" + "f" * 40, "secret=" + "0af" * 12,
    "-----BEGIN RSA PRIVATE KEY-----\nabc", "https://user:hunter2@example.org/", "nothing here", None, "",
    "token=abcdefgh " * 3000,
]


def base_spans(text):
    spans = []
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans += [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_spans_match_plain_python(spark):
    versions = secret_scan.address(frame(spark, SECRETS + SECRETS[:3]), "doc_id", "text")
    rows = secret_scan.findings_by_path(versions, secret_scan.scan_unseen(versions)).collect()
    assert len(rows) == len(SECRETS) + 3
    kinds = set()
    for row in rows:
        text = (SECRETS + SECRETS[:3])[row.path] or ""
        assert row.blob == sha256(text.encode()).hexdigest()
        found = [f"{f.kind}:{f.start}:{f.end}" for f in row.findings if f.place < 3]
        assert found == base_spans(text)
        kinds |= {f.kind for f in row.findings}
    assert {"private_key", "url_login"} <= kinds


def test_login_parts_of_any_length(spark):
    # Made up for the test.
    text = f"see ftp://{'u' * 300}:{'p' * 500}@host/file"
    versions = secret_scan.address(frame(spark, [text, "x://" * 5000]), "doc_id", "text")
    found = {r.path: r.findings for r in secret_scan.findings_by_path(versions, secret_scan.scan_unseen(versions)).collect()}
    assert [(f.kind, f.start, f.end) for f in found[0]] == [("url_login", 7, 7 + 3 + 300 + 1 + 500 + 1)]
    assert not found[1]


def test_stop_words_judge_only_languages_with_a_list(spark):
    rng = random.Random(3)
    words = "kot pies dom rzeka ogród las chleb woda droga miasto szkoła książka okno stół lampa".split()
    text = " ".join(rng.choice(words) + rng.choice(words) for _ in range(80))
    rows = quality_rules.apply_rules(frame(spark, [text] * 4, lang=["en", "hu", None, "pl"])).collect()
    assert {r.doc_id: r.kept for r in rows} == {0: False, 1: True, 2: True, 3: False}
    assert [r.kept for r in quality_rules.apply_rules(frame(spark, [text]).drop("lang")).collect()] == [True]


def test_ledger_scans_only_new_pairs(spark):
    first = secret_scan.address(frame(spark, SECRETS[:5]), "doc_id", "text")
    ledger = secret_scan.scan_unseen(first, rules=secret_scan.BASE_RULES).cache()
    both = secret_scan.address(frame(spark, SECRETS), "doc_id", "text")
    assert secret_scan.scan_unseen(first, ledger, secret_scan.BASE_RULES).count() == 0
    added = secret_scan.scan_unseen(both, ledger).cache()
    old = {r.blob for r in ledger.collect()}
    for row in added.collect():
        expected = secret_scan.FORMAT_RULES if row.blob in old else secret_scan.RULES
        assert row.scanned == [r.label for r in expected]
    whole = secret_scan.findings_by_path(both, secret_scan.scan_unseen(both))
    stepwise = secret_scan.findings_by_path(both, ledger.unionByName(added))
    key = lambda r: (r.path, r.blob)
    assert sorted(whole.collect(), key=key) == sorted(stepwise.collect(), key=key)


def test_a_second_run_over_the_stored_ledger_scans_nothing(spark, workdir):
    ledger = f"{workdir}/ledger"
    docs = secret_scan.address(frame(spark, SECRETS), "doc_id", "text")
    first = secret_scan.update_ledger(docs, ledger)
    rows = first.count()
    assert secret_scan.update_ledger(docs, ledger).count() == rows
    more = secret_scan.address(frame(spark, [*SECRETS, "one more text"]), "doc_id", "text")
    assert secret_scan.update_ledger(more, ledger).count() == rows + 1
    found = secret_scan.findings_by_path(more, secret_scan.update_ledger(more, ledger)).collect()
    fresh = secret_scan.findings_by_path(more, secret_scan.scan_unseen(more)).collect()
    assert sorted(found, key=lambda r: r.path) == sorted(fresh, key=lambda r: r.path)


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert quality_rules.apply_rules(docs).count() == 0
    versions = secret_scan.address(docs, "doc_id", "text")
    assert secret_scan.findings_by_path(versions, secret_scan.scan_unseen(versions)).count() == 0
