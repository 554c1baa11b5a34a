"""Secrets, personal data, repetition, token files and addresses against plain Python. All secrets and data are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from runlens.llm import personal_data, quality_rules, secrets, token_counts, url_filter


def spans_of(row):
    return [(s.kind, s.start, s.end) for s in row]


def test_known_secrets_match_python(documents):
    rng = random.Random(1)
    bits = ["password", "API_KEY", '"', ":", " = ", "abc", "0123456789abcdef" * 2, "AKIA", "ABCDEFGH12345678", "\n", "é𝄞", "ſecret", "x="]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 14))) for _ in range(200)] + [None, ""]
    found = secrets.with_secrets(documents([(i, t, "s") for i, t in enumerate(texts)]), {}).collect()
    for r in found:
        want = [(m.start(), k, m.end(), kind) for k, (kind, (p, g, n)) in enumerate(secrets.PATTERNS.items())
                for m in re.finditer(p, texts[r.doc_id] or "", re.ASCII) if len(m[g]) >= n]
        assert spans_of(r.secrets) == [(kind, a, b) for a, _, b, kind in sorted(want)]


def test_random_strings_are_found_and_masked(documents):
    rng = random.Random(2)
    letters = secrets.ALPHABETS["base64"]
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(60)]
    plain = ["the/usr/local/share/documentation/of/things", "aVeryLongIdentifierNameInSomeProgramText", "_" * 40]
    docs = documents([(i, f"é {k} end", "s") for i, k in enumerate(keys + plain)] + [(99, None, "s")])
    levels = secrets.acceptance_levels(docs)
    found = {r.doc_id: spans_of(r.secrets) for r in secrets.with_secrets(docs, levels).collect()}
    assert sum(found[i] == [("random", 2, 42)] for i in range(60)) >= 55
    assert not any(found[i] for i in (60, 61, 62, 99))
    masked = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert all(masked[i] == "é [secret] end" for i in range(60) if found[i]) and masked[99] is None
    assert masked[60] == f"é {plain[0]} end"


def test_keys_after_names_and_in_paths(documents):
    rng = random.Random(7)  # made-up keys
    draw = lambda alphabet: "".join(rng.choice(secrets.ALPHABETS[alphabet]) for _ in range(43))
    before = ["AWS_SECRET_ACCESS_KEY=", "sig=", "https://x.org/my_files/get-it/", "https://x.org/files/"]
    texts = [(b, draw("base64" if b[-1] == "=" else "base64url"), "=" * (b == "sig=")) for b in before for _ in range(60)]
    docs = documents([(i, "".join(t), "s") for i, t in enumerate(texts)])
    found = {r.doc_id: spans_of(r.secrets) for r in secrets.with_secrets(docs, secrets.acceptance_levels(docs)).collect()}
    for k, b in enumerate(before):
        hits = [found[i][-1:] for i in range(60 * k, 60 * k + 60)]
        ends = [len("".join(texts[i])) for i in range(60 * k, 60 * k + 60)]
        # Without - or _ in the key, the last path as a whole can be one, and is found with its key.
        starts = range(b.find("org"), len(b) + 1) if k == 3 else [len(b)]
        assert sum(h != [] and h[0][1] in starts and h[0][2] == end for h, end in zip(hits, ends)) >= 50, b


def test_personal_data(documents):
    full, part = "+1 (212) 555-0147", "555-0147"
    rows = [(i, f"call +1 (212) 555-0{i:03d} now", "s") for i in range(100, 160)]
    rows += [(1, f"call {full} or {part}.", "s"), (2, "a.b@x.org, 1.2.3.4 1.2.3.400, 4111 1111 1111 1111", "s"),
             (3, "on 2024-01-02 at 12:30 in room 4111", "s"), (4, None, "s"), (5, "", "s")]
    docs = documents(rows)
    out = {r.doc_id: r for r in personal_data.with_personal_data(docs, personal_data.learn(docs)).collect()}
    spans = lambda items: [(personal_data.KINDS[s.kind], s.start, s.end) for s in items]
    assert spans(out[1].known) == [("phone", 5, 22)] and spans(out[1].added) == [("phone", 26, 34)]
    assert spans(out[2].known) == [("email", 0, 9), ("ip", 11, 18), ("card", 30, 49)]
    assert not any(out[i].known or out[i].added for i in (3, 4, 5))


def test_personal_data_without_a_known_pattern_in_the_text(documents):
    rng = random.Random(6)
    cards = []  # made-up numbers with a valid check digit
    while len(cards) < 60:
        digits = f"4{rng.randrange(10 ** 15):015d}"
        if personal_data.luhn(digits):
            cards.append(" ".join(digits[k:k + 4] for k in (0, 4, 8, 12)))
    wrong = cards[0][:-1] + str((int(cards[0][-1]) + 1) % 10)
    rows = [(100 + i, f"paid by {c} today", "s") for i, c in enumerate(cards)]
    rows += [(200 + i, f"call +1 (212) 555-0{100 + i} now", "s") for i in range(60)]
    rows += [(300 + i, f"it was in {1950 + i} that we scored 12 15 9 21 7", "s") for i in range(60)]
    rows += [(1, f"paid by {wrong} today", "s"), (2, "call 555-0199 now", "s")]
    docs = documents(rows)
    out = {r.doc_id: r for r in personal_data.with_personal_data(docs, personal_data.learn(docs)).collect()}
    assert not out[1].known and not out[2].known
    assert [tuple(s) for s in out[1].added] == [(2, 8, 27)] and [tuple(s) for s in out[2].added] == [(3, 5, 13)]
    assert not any(out[300 + i].added for i in range(60))


def test_rare_shapes_keep_their_statistics(documents):
    marks = "#$%&*=~^/:"
    noise = [f"1{a}{b}{c}{d}2" for a in marks for b in marks for c in marks for d in marks]  # 10,000 ways to write two digits
    rows = [(i, "   -   ".join(noise), "s") for i in range(6)] + [(10 + i, "a.b@x.org", "s") for i in range(5)]
    model = personal_data.learn(documents(rows))
    assert model.shapes[personal_data.shape("a.b@x.org")].argmax() == 0
    assert model.shapes[personal_data.shape(noise[0])].argmax() == personal_data.OTHER


def test_repeated_numbers_are_linked_however_they_are_written():
    def groups(text):  # made-up numbers
        tokens = personal_data.tokens_of(text)
        return personal_data.same_content(text, tokens)
    assert groups("+15551234567 or 15551234567") == [0, 0]
    assert groups("+1 555 123 4567 or 555 123 4567 10 times") == [0, 1, 2, 3, 1, 2, 3, 7]
    assert groups("15551234567 or (555) 123-4567") == [0, 0, 0]
    assert groups("10000000 or 20000000 or 123 or 123") == [0, 1, 2, 3]
    even = personal_data.Field(unseen=np.zeros(personal_data.OTHER + 1))
    text = "+15551234567" + " and then 15551234567" * 40
    spans = personal_data.added_spans([text], [personal_data.known_spans(text)], even)[0]
    assert spans == [(3, m.start(), m.end()) for m in re.finditer(r"\b(?<!\+)15551234567", text)]


def test_messages_give_exact_marginals_on_a_chain():
    rng = np.random.default_rng(3)
    own, links = rng.normal(size=(3, 2)), np.array([[0, 1], [1, 2]])
    between = rng.normal(size=(2, 2, 2))
    joint = np.exp(own[0][:, None, None] + own[1][None, :, None] + own[2][None, None] + between[0][:, :, None] + between[1][None])
    want = np.array([joint.sum(axis=(1, 2)), joint.sum(axis=(0, 2)), joint.sum(axis=(0, 1))]) / joint.sum()
    assert np.allclose(personal_data.marginals(own, links, between), want, atol=0.01)


def brute_repetition(words, least):
    n = len(words)
    longest = [max([k for j in range(n) if j != i for k in range(n - max(i, j) + 1) if words[i:i + k] == words[j:j + k]], default=0)
               for i in range(n)]
    covered = lambda span: len({i + d for i in range(n) for d in range(span(longest[i]))})
    return [covered(lambda k: 8 if k >= 8 else 0), covered(lambda k: k if k >= least else 0), max(longest)]


def test_repetition_matches_brute_force(documents):
    rng = random.Random(4)
    texts = [[rng.choice("abc"[:rng.randint(1, 3)]).encode() for _ in range(rng.randint(1, 30))] for _ in range(120)]
    assert quality_rules.repetition(texts, 4).tolist() == [brute_repetition(t, 4) for t in texts]
    clean = " ".join(f"w{i}" for i in range(60))
    docs = documents([(1, clean, "s"), (2, f"{clean}\n" * 3, "s"), (3, None, "s"), (4, "é #$\né #$", "s")])
    out = {r.doc_id: r for r in quality_rules.with_quality_rules(docs).collect()}
    assert out[1].kept and not out[2].kept and not out[3].kept
    assert (out[4].n_words, out[4].word_chars, out[4].n_symbols, out[4].n_dup_lines) == (4, 6, 4, 1)
    assert (out[2].n_words, out[2].n_repeat_words) == (180, 180)


def test_token_counts_round_trip(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_counts, "BLOCK_IDS", 7)
    rng = random.Random(5)
    files, want = [], []
    for k in range(20):
        sizes = [rng.choice([0, 1, 3, 20]) for _ in range(rng.randint(0, 6))]
        ids = [i for n in sizes for i in [rng.randint(1, 65535) for _ in range(n)] + [0]]
        if k % 4 == 1:  # an unfinished document and half an id
            ids, sizes = ids + [9, 9], sizes + [2]
        starts = np.cumsum([0] + [n + 1 for n in sizes])[:-1].tolist()
        path = tmp_path / f"f {k}"
        path.write_bytes(np.array(ids, "<u2").tobytes() + b"x" * (k % 4 == 1))
        files.append((path.as_uri(), path.stat().st_size))
        want += [(path.as_uri(), d, a, n) for d, (a, n) in enumerate(zip(starts, sizes))]
    df = spark.createDataFrame([*files, ("none", None)], "path string, length long")
    got = token_counts.token_counts(df, separator=0).select("path", "document", "first_token", "tokens")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_token_files_open_by_the_names_that_spark_lists(spark, tmp_path):
    folder = tmp_path / "a b %41+ä"
    folder.mkdir()
    (folder / "x #1").write_bytes(np.array([5, 6, 0], "<u2").tobytes())
    files = spark.read.format("binaryFile").load(str(folder))
    assert [(r.document, r.tokens) for r in token_counts.token_counts(files, separator=0).collect()] == [(0, 2)]
    assert token_counts.arrow_uri("dbfs:/tok/a b") == "file:///dbfs/tok/a%20b"
    assert token_counts.arrow_uri("s3a://bucket/a b/x") == "s3://bucket/a%20b/x"
    assert token_counts.arrow_uri("/tmp/x") == "file:///tmp/x"


def test_many_keys_in_one_text_are_all_found(documents):
    rng = random.Random(6)
    letters = secrets.ALPHABETS["base64"]
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(700)]  # made up for the test
    text = " ".join(f"token={k[:12]} {k}" for k in keys)
    (row,) = secrets.with_secrets(documents([(1, text, "s")]), {("base64", 5): 0.0}).collect()
    want = [span for k, at in ((k, i * 60) for i, k in enumerate(keys)) for span in (("assign", at, at + 18), ("random", at + 19, at + 59))]
    assert spans_of(row.secrets) == want


def test_token_files_may_exceed_two_gibibytes(spark, tmp_path):
    path = tmp_path / "large"
    with open(path, "wb") as f:  # nearly all of it is a hole, which takes no room on disk
        f.write(np.array([5, 6, 7, 9, 8], "<u2").tobytes())
        f.truncate(2 ** 31 + 10)
        f.seek(2 ** 31)
        f.write(np.array([9, 1, 2, 3, 9], "<u2").tobytes())
    files = spark.read.format("binaryFile").load(str(path))
    got = token_counts.token_counts(files, separator=9).select("document", "first_token", "tokens").collect()
    assert sorted(map(tuple, got)) == [(0, 0, 3), (1, 4, 2 ** 30 - 4), (2, 2 ** 30 + 1, 3)]


def test_addresses(spark):
    bad, good = "<p>a$$$ b### c&&&</p>", "<p>plain words here</p>"
    rows = [(i, f"https://bad.spam.com/{i}", bad) for i in range(60)] + [(100 + i, f"http://ok.fine.com/{i}", good) for i in range(60)]
    rows += [(1000, "http://A.Example.NET/en/x?q#f", bad), (1001, "http://x.net", good), (1002, None, good), (1003, "no scheme", None),
             (1004, "ftp://new.spam.com#top", None), (1005, "http://notnet/", good)]
    rules = {"net/": "block", "example.net/en/": "allow"}
    out = {r.page_id: r for r in url_filter.judged_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert len(out) == len(rows)
    assert (out[1000].host, out[1000].path, out[1000].rule, out[1000].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert out[1001].rule is None and (out[1002].host, out[1003].path) == ("", "") and out[1005].rule is None
    assert out[0].verdict == "block" and out[100].verdict == "allow"
    assert out[1004].bad_share > out[1005].bad_share  # a new host takes after its domain
    empty = spark.createDataFrame(rows, "page_id long, url string, html string").where(F.lit(False))
    assert url_filter.judged_urls(empty, rules).isEmpty()


def test_masks_of_many_secrets_in_one_text(documents):
    # Made-up credentials; the second overlaps a run of hexadecimal digits.
    pieces = [f"é{i} token={i:08d}x, password: {'ab12' * 7} |" for i in range(400)]
    docs = documents([(1, " ".join(pieces), "s"), (2, "nothing here", "s"), (3, "", "s"), (4, None, "s")])
    masked = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert masked == {1: " ".join(f"é{i} [secret], [secret] |" for i in range(400)), 2: "nothing here", 3: "", 4: None}


def test_hosts_of_new_domains_take_after_their_suffix(spark):
    judged = [(f"h{i}.bad{i}.{s}", s == "xx") for s in ("xx", "yy") for i in range(30) for _ in range(10)]
    pages = spark.createDataFrame([*judged, ("www.new.xx", None), ("www.new.yy", None), ("www.new.zz", None)], "host string, bad boolean")
    share = {r.host: r.share for r in url_filter.host_reputation(pages).collect()}
    assert share["www.new.yy"] < 0.1 < 0.4 < share["www.new.zz"] < 0.6 < 0.9 < share["www.new.xx"]
