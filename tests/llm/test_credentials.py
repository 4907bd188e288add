"""Credential search against a search letter by letter, and assignments in several notations. All credentials are made up."""

import hashlib
import random

from profilelab.llm.credentials import document_credentials, find_credentials, text_credentials

TARGETS = ("password", "passwd", "secret", "token", "api_key", "apikey")
VALUE = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")


def plain_assigns(text):
    """Well-known assignments, found by trying every position in turn."""
    lowered, at, found = "".join(c.lower() if c.isascii() else c for c in text), 0, []
    while at < len(text):
        end = 0
        for target in TARGETS:
            if lowered.startswith(target, at):
                i = at + len(target)
                i += text[i:i + 1] in ("'", '"')
                while text[i:i + 1] == " ":
                    i += 1
                if text[i:i + 1] in (":", "="):
                    i += 1
                    while text[i:i + 1] == " ":
                        i += 1
                    i += text[i:i + 1] in ("'", '"')
                    start = i
                    while text[i:i + 1] in VALUE and i < len(text):
                        i += 1
                    if i > start:
                        end = i
                        if i - start >= 6:
                            found.append(("assign", at, i))
                        break
        at = end or at + 1
    return found


def plain_runs(text, kind, letters, prefix, length):
    at, found = 0, []
    while at < len(text):
        end = at
        if text.startswith(prefix, at):
            end = at + len(prefix)
            while end < len(text) and text[end] in letters:
                end += 1
            if end - at >= length:
                found.append((kind, at, end))
            elif prefix and end == at + len(prefix):
                end = at
        at = max(end, at + 1)
    return found


def test_well_known_forms_equal_a_plain_search():
    drawn = random.Random(5)
    pieces = [*TARGETS, "PassWord", "ſecret", "toKen", " ", "=", ":", '"', "'", "abc", "é", "AKIA", "AKIAQ7", "0123456789ABCDEF", "0a1b2c3d4e5f", "\n", "-", "x9"]
    for _ in range(3000):
        text = "".join(drawn.choice(pieces) for _ in range(drawn.randint(0, 25)))
        expected = (plain_assigns(text) + plain_runs(text, "access", set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), "AKIA", 20)
                    + plain_runs(text, "hex", set("0123456789abcdef"), "", 24))
        found = [span[:3] for span in text_credentials(text) if span[0] != "literal"]
        assert found == sorted(expected, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0]))), text


def literals(text):
    return {(text[start:end], name) for kind, start, end, name, _ in text_credentials(text) if kind == "literal"}


def test_literals_that_reach_sensitive_names():
    assert literals('DB = "Zx81kQ-7pL"\nconnect(db_pwd=DB)') == {("Zx81kQ-7pL", "db_pwd")}
    assert literals("signing-key: ${SEED}\nSEED: q9w8e7r6t5") == {("q9w8e7r6t5", "signing-key")}
    assert literals("<dbPwd>hunter22x</dbPwd>") == {("hunter22x", "dbPwd")}
    assert literals('{"dbPwd": "s3cr3tPw!"}') == {("s3cr3tPw!", "dbPwd")}
    assert literals('self.pwd: str = "abcdef123456"') == {("abcdef123456", "pwd")}
    assert literals('pwd = "k7Jq0x" + "Tt81zz"') == {("k7Jq0x", "pwd"), ("Tt81zz", "pwd")}


def test_other_literals_are_left_alone():
    for text in ("pwd: the usual one", "token_count = 12345678", 'colour = "Zx81kQ-7pL"', 'pwd = "changeme123"', 'pwd = "${DB_PWD}"', "a = b\nb = a\npwd = a",
                 'pwd = "aaaaaaaaaa"', "x > y1234567", 'pwd_file = "/etc/a1b2c3"'):
        assert not literals(text), text


def test_long_texts_take_no_long_time():
    for text in ("a-" * 300_000, 'a="' * 200_000, "password=" * 100_000, 'pwd=\\"' * 100_000, " " * 1_000_000):
        text_credentials(text)


def test_documents(spark, docs, no_docs, tmp_path):
    found = find_credentials(docs)
    assert found.count() == docs.count() and found.where("size(spans) > 0").count() == 0
    assert find_credentials(no_docs).count() == 0
    rows = [(1, 'é token = "abcdef0123456789abcdef01" pwd="Zx81kQ-7pL"'), (2, None), (None, "AKIA" + "Z" * 16)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in document_credentials(spark, str(tmp_path)).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 0, 1)
    assert found[1].spans == "assign:2:35,hex:11:35,literal:42:52"
    assert found[1].base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    assert found[2].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest() and found[None].n_access == 1
