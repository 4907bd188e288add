"""Spelling groups against a comparison of all pairs. Words are made up."""

import random
from collections import Counter

import pytest

from profilelab.llm import spelling
from profilelab.llm.spelling import count_words, group_spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def plain_groups(counts):
    counts = {word: n for word, n in counts.items() if n >= 2}
    near = {word: [other for other in counts if abs(len(word) - len(other)) < 2 and one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


def made_up(seed, count, letters="abcéz"):
    """Words with few different letters, some edited, with frequencies over several powers of ten."""
    drawn, counts = random.Random(seed), {}
    for _ in range(count):
        word = "".join(drawn.choice(letters) for _ in range(drawn.choice((7, 7, 8, 9, 63, 64, 65, 66))))
        for _ in range(drawn.randint(1, 6)):
            counts[word] = drawn.choice((1, 2, 3, 20, 30, 400, 5000, 70000))
            at = drawn.randrange(len(word))
            word = word[:at] + drawn.choice((drawn.choice(letters), "", word[at] * 2)) + word[at + 1:]
            word = word.ljust(7, "a")
    return counts


@pytest.mark.parametrize("filter_bytes, segment_bits", [(64 << 20, 16), (64, 2)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, filter_bytes, segment_bits):
    """Also where the filters are cut into segments that are sent in several loads."""
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(spelling, "SEGMENT_BITS", segment_bits)
    counts = made_up(segment_bits, 300 if segment_bits == 16 else 40)
    found = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)).collect()
    assert len(found) == len({row.word for row in found})
    assert {tuple(row) for row in found} == plain_groups(counts)


def test_counted_words(spark, docs, no_docs, texts):
    rows = [(1, "Ångström ångström ANGSTROM-angstrom, abcdefg1abcdef"), (2, None), (3, "日本ÀÀÀÀÀÀÀ×÷ x" + "y" * 100_000)]
    found = {row.word: row.n for row in count_words(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {"Ångström": 1, "ångström": 1, "angstrom": 2, "abcdefg": 1, "ÀÀÀÀÀÀÀ×÷": 1, "x" + "y" * 100_000: 1}
    plain = Counter(word for i in [*texts, 17] for word in (texts[i] or "").lower().split() if len(word) > 6 and word.isalpha() and word.isascii())
    assert {row.word: row.n for row in count_words(docs).collect()} == plain | {"endoftext": 1}
    assert count_words(no_docs).count() == group_spellings(count_words(no_docs)).count() == 0


def test_very_long_words(spark):
    long = "ab" * 100_000
    found = {len(row.word): row for row in group_spellings(spark.createDataFrame([(long, 100), (long[1:], 5), (long[:50], 3)], "word string, n bigint")).collect()}
    assert found[199_999].root == long and found[50].form is None
