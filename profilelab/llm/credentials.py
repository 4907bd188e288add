"""Credentials written into texts: well-known forms, and literals that source code or settings give to a sensitive name.

Assignments of any common notation (source code, YAML, JSON, properties, shell,
XML) are read as a target name and the literals and names on its right.  A name
passes its literals on, so ``K = "x1y2z3"`` is found through ``password = K``.
What a target is called and how random the literal looks make up its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.llm.batches import map_batches, text_groups
from profilelab.sources.tables import read_table

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")
#: Each well-known form with the group that must be long enough, and that length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

ASSIGNMENT = re.compile(r"""
    (?<![\w$.-]) -{0,2}+ (?P<name> [A-Za-z_$] [\w$.-]*+ )
    \\?+ ["'`]?+ \]?+                                                                 # end of a quoted key or an index
    (?: [ \t]*+ : [ \t]*+ [A-Za-z_] [\w.\[\]]*+ (?= [ \t]*+ = ) | [ \t]++ string (?= [ \t]*+ = ) )?+    # declared type
    (?: [ \t]*+ (?: => | := | = (?! [=~] ) | : (?! [:/] ) ) [ \t]*+ | (?P<tag> > ) )
    """, re.X | re.A)
QUOTED = re.compile(r"""[bfru@]{0,2}(?P<quote>\\?["'`])(?P<literal>.*?)(?P=quote)""", re.I)
WORD = re.compile(r"""[^\s,;'"`#<>()\[\]&|=]++=*+""")
JOINED = re.compile(r"[ \t]*+(?:\+|\|\||\?\?|\bor\b)[ \t]*+")

NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: What the last part of a name says about its value; a "key" counts in full after the second list's words.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "pass": 0.9, "passphrase": 1.0, "passcode": 1.0, "secret": 1.0, "token": 1.0,
             "apikey": 1.0, "credential": 1.0, "credentials": 1.0, "bearer": 0.9, "auth": 0.7, "pin": 0.6, "salt": 0.6, "key": 0.5}
KEY_USES = {"access", "account", "api", "auth", "client", "encryption", "private", "secret", "service", "shared", "signing"}
PLACEHOLDER = re.compile(r"[$<{%*]|(?:change|example|dummy|placeholder|redacted|your|null$|none$|true$|false$|undefined$|x+$)", re.I)
#: Bits of entropy at which a literal counts in full, its least length, and the least score that is reported.
FULL_BITS, LEAST_LENGTH, LEAST_SCORE = 24, 6, 0.5


def sensitivity(name: str) -> float:
    """How surely a name of this kind holds a credential, from 0 to 1."""
    parts = [part.lower() for part in NAME_PARTS.findall(name)]
    if not parts:
        return 0.0
    if parts[-1] == "key" and len(parts) > 1 and parts[-2] in KEY_USES:
        return 1.0
    return SENSITIVE.get(parts[-1], 0.0)


def randomness(literal: str, quoted: bool) -> float:
    """How much a literal looks like a credential, from 0 to 1; a bare word needs letters and digits."""
    if len(literal) < LEAST_LENGTH or PLACEHOLDER.match(literal) or any(map(str.isspace, literal)):
        return 0.0
    if not quoted and not (any(map(str.isdigit, literal)) and any(map(str.isalpha, literal))):
        return 0.0
    bits = -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / FULL_BITS)


def own_name(name: str) -> str:
    """A name without the marks of a reference to it."""
    return name.strip("${}").removeprefix("self.").removeprefix("this.")


def assignments(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Each target name with the start and end of a literal or word on its right, and whether that is quoted."""
    for found in ASSIGNMENT.finditer(text):
        if found["tag"] and text[found.start() - 1:found.start()] != "<":
            continue
        name, at = own_name(found["name"]), found.end()
        while True:
            if value := QUOTED.match(text, at):
                yield name, *value.span("literal"), True
            elif value := WORD.match(text, at):
                yield name, *value.span(), False
            else:
                break
            if not (joined := JOINED.match(text, value.end())):
                break
            at = joined.end()


def sensitive_literals(text: str) -> dict[tuple[int, int], tuple[str, float]]:
    """Literals that reach a sensitive name, directly or through other names, each with its best name and score."""
    values = defaultdict(list)
    for name, start, end, quoted in assignments(text):
        values[name].append((start, end, quoted))
    found, seen = {}, set()
    for target in sorted((name for name in values if sensitivity(name) >= LEAST_SCORE), key=lambda name: (-sensitivity(name), name)):
        waiting = [target]
        while waiting:
            name = waiting.pop()
            if name in seen:
                continue
            seen.add(name)
            for start, end, quoted in values[name]:
                literal = text[start:end]
                if not quoted and (other := own_name(literal)) in values and other != name:
                    waiting.append(other)
                elif (score := sensitivity(target) * randomness(literal, quoted)) >= LEAST_SCORE:
                    found[start, end] = target, round(score, 3)
    return found


def text_credentials(text: str) -> list[tuple[str, int, int, str | None, float]]:
    """Kind, start, end, name and score of every span, by start; a literal that overlaps a well-known form isn't listed again."""
    spans = []
    for kind, (form, group, length) in FORMS.items():
        for match in form.finditer(text):
            if match.end(group) - match.start(group) >= length:
                spans.append((kind, *match.span(), match[1] if kind == "assign" else None, 1.0))
    if literals := sensitive_literals(text):
        taken, known, reach = sorted((start, end) for _, start, end, _, _ in spans), 0, 0
        for (start, end), (name, score) in sorted(literals.items()):
            while known < len(taken) and taken[known][0] < end:
                reach, known = max(reach, taken[known][1]), known + 1
            if reach <= start:
                spans.append(("literal", start, end, name, score))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


SPANS = "array<struct<kind: string, start: int, end: int, name: string, score: double>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())]))


def find_credentials(docs: DataFrame) -> DataFrame:
    """One row per document with its credential ``spans``: kind, start and end in code points, target name and score.

    Kinds are assign, access and hex for the well-known forms, and literal for
    others that reach a sensitive name.  A null or empty text has no spans,
    repeated rows are searched each, a null doc_id stays null, and other
    columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "name", "score"), span)) for span in text_credentials(text)]
                     for group in text_groups(text.as_py() for text in batch.column(1)) for text in group]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPAN_TYPE)], names=["doc_id", "spans"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), search, f"doc_id bigint, spans {SPANS}")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credentials of every document by form, and list where they are."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
