"""Near-duplicate groups against brute force over all pairs. All texts are made up for the tests."""

import random
import re

import pytest

from marketstats.llm import duplicates


def words(pick, count):
    return ["".join(pick.choices("abcdefgh", k=6)) for _ in range(count)]


def shingle_sets(texts, length):
    for i, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(own[j : j + length]) for j in range(len(own) - length + 1)}
        yield i, runs or ({tuple(own)} if own else set())


def expected_groups(texts, length):
    sets, group = dict(shingle_sets(texts, length)), {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and group[i] != group[j] and sets[i]:
                common = len(sets[i] & sets[j])
                if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
    return group


def edited(pick, base, edits):
    own = list(base)
    for _ in range(edits):
        own[pick.randrange(len(own))] = words(pick, 1)[0]
    return " ".join(own)


def made_up(kind):
    pick = random.Random(7)
    base = words(pick, 200)
    if kind == "nearly similar":  # around the limit, so that many pairs are links and many just aren't
        return {i: edited(pick, base, pick.choice([0, 1, 4, 5, 6, 7, 8])) for i in range(300)}
    if kind == "one template":
        return {i: " ".join(base[:120] + words(pick, 30)) for i in range(200)}
    groups = [words(pick, pick.randint(1, 90)) for _ in range(30)]
    odd = [None, "", " ", "one", "one", "ONE two", "one two"]
    return dict(enumerate(odd + [edited(pick, pick.choice(groups), pick.randint(0, 2)) for _ in range(250)]))


@pytest.mark.parametrize("kind", ["nearly similar", "one template", "many groups"])
def test_groups_equal_brute_force(spark, kind):
    texts = made_up(kind)
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = duplicates.near_duplicates(rows, 4).collect()
    assert {r.doc_id: r.component_id for r in found} == expected_groups(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_row_is_left_of_each_group_whatever_the_ids(spark):
    pick = random.Random(9)
    a, b, c = (" ".join(words(pick, 40)) for _ in range(3))
    rows = [(1, a), (5, a), (5, b), (7, c), (7, c), (None, c), (None, a + " x"), (8, None), (8, None), (None, ""), (None, b), (None, "solo")]
    schema = "doc_id bigint, text string, row string, repeated string"  # the last names clash with the operator's own
    documents = spark.createDataFrame([(*x, "r", "s") for x in rows], schema)
    left = duplicates.without_duplicates(documents)
    assert left.columns == documents.columns
    found = [tuple(r)[:2] for r in left.collect()]
    texts = [t for _, t in found if t and t.strip()]
    assert sorted(texts) == sorted([a, b, c, "solo"]) and (1, a) in found
    assert sum(not t for _, t in found) == 3
    assert duplicates.without_duplicates(documents.limit(0)).count() == 0
