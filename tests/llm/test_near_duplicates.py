from __future__ import annotations

import random

import numpy as np

from caskbook.llm import near_duplicates
from caskbook.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def _set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _changed(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = "new" + str(rng.randrange(999))
    return words


def _assert_groups_of_all_pairs(spark, texts, percent=85):
    sets = [_set(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents, percent).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    return group


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "  ", "one two", "ONE two", "one two"]
    for _ in range(12):
        base = [rng.choice("abcdefgh") + str(rng.randrange(300)) for _ in range(rng.choice([60, 150]))]
        texts += [" ".join(_changed(base, changes, rng)) for changes in (0, 0, 1, 2, 3, 12)]
    _assert_groups_of_all_pairs(spark, texts)


def test_similar_groups_around_one_text_stay_apart_and_whole(spark):
    rng = random.Random(5)
    base = ["w" + str(i) for i in range(150)]
    texts = [" ".join(base)]
    for _ in range(12):
        # Four changes are too many for a link with the base, but not too many for shared bands.
        variant = _changed(base, 4, rng)
        texts += [" ".join(variant), *(" ".join(_changed(variant, changes, rng)) for changes in (1, 1, 2))]
    group = _assert_groups_of_all_pairs(spark, texts)
    assert 5 < len(set(group)) < len(texts) - 20


def test_looser_links_make_larger_groups(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(10):
        base = ["w" + str(rng.randrange(5000)) for _ in range(150)]
        texts += [" ".join(_changed(base, changes, rng)) for changes in (0, 1, 2, 3, 4)]
    assert len(set(_assert_groups_of_all_pairs(spark, texts, 80))) < len(set(_assert_groups_of_all_pairs(spark, texts)))


def test_texts_alike_from_four_fifths_on_are_repeats(spark):
    words = ["w" + str(i) for i in range(104)]
    # Two changes far apart leave 90 of 110 shingles in common, three leave 85 of 115.
    near, far = list(words), list(words)
    near[20] = near[60] = "x"
    far[20] = far[60] = far[90] = "y"
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, near, far])], "doc_id long, text string")
    assert sorted(r.doc_id for r in without_near_duplicates(documents).collect()) == [0, 2]


def test_one_row_of_each_group_stays_with_all_columns(spark):
    rows = [(3, "a b c d e f", 1), (1, "a b c d e f", 2), (1, "a b c d e f", 2), (4, None, 5), (5, "", None), (None, "x y", 6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    left = without_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(map(tuple, left.collect()), key=repr) == sorted([(1, "a b c d e f", 2), (4, None, 5), (5, "", None), (None, "x y", 6)], key=repr)
    assert without_near_duplicates(documents.limit(0)).count() == 0


def test_unrelated_texts_with_one_id_or_none_all_stay(spark):
    one, two, three, four = ("a b c d e f", "g h i j k l", "m n o p q r", "s t u v w x")
    rows = [(None, one), (None, two), (None, two), (5, three), (5, four), (5, four), (6, four), (None, three)]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=repr) == sorted([(None, one), (None, two), (5, three), (5, four)], key=repr)


def test_texts_around_one_text_are_compared_only_where_a_link_is_possible(spark, monkeypatch):
    rng = random.Random(11)
    base = ["w" + str(i) for i in range(150)]
    # Six changes shared by two texts each: such texts are no links of the base or of other twos.
    changed = [_changed(base, 6, rng) for _ in range(20)]
    texts = [" ".join(base), *(" ".join(_changed(words, i, rng)) for words in changed for i in (0, 1))]
    compared, compare = [], near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda pairs, sets, percent: compared.append(pairs.count()) or compare(pairs, sets, percent))
    _assert_groups_of_all_pairs(spark, texts)
    assert compared[1] < 40


def test_odd_sketches_differ_in_no_more_bits_than_sets_in_elements():
    rng = np.random.default_rng(2)
    for size in (0, 1, 200, 5000):
        common, one, other = (rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) for n in (size, 20, 15))
        a, b = (near_duplicates.odd_sketch(np.concatenate([common, own])) for own in (one, other))
        assert 25 < np.bitwise_count((a ^ b).view(np.uint64)).sum() <= 35
