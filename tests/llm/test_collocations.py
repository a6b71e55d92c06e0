from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from caskbook.llm import collocations as C

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows) -> list[tuple]:
    """All phrases counted one by one in plain Python; rows are pairs of language and text."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        found = []
        for phrase, a in own.items():
            if len(phrase) == 1 or a < 10:
                continue
            cuts = [(10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), phrase, own[phrase[:k]], own[phrase[k:]]))
        inside = Counter()
        for _, a, _, phrase, _, _ in found:
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    inside[part] = max(inside[part], -a)
        kept = sorted(f for f in found if len(f[3]) == 3 or 100 * inside[f[3]] < 50 * -f[1])
        result += [(lang, rank, " ".join(p), -a, l, r, total, -s) for rank, (s, a, _, p, l, r) in enumerate(kept[:2000], 1)]
    return sorted(result)


def found(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


@pytest.mark.parametrize("share", [C.SAMPLE_SHARE, 10**9])
def test_odd_table_matches_brute_force(spark, odd, share):
    # Without a sample nothing is proposed, so everything has to come from the further passes.
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert found(C.collocations(docs, share)) == brute_force((r.lang, r.text) for r in docs.collect())


def test_pieces_case_ties_and_long_texts(spark):
    # Made-up texts: marks between words, tabs, other scripts, one very long text and words without a phrase.
    rows = [("en", "Red WINE\tbar. red, wine; Ärger über alles\rred wine"), ("xx", "a"), (None, "née le vin"), ("en", None), ("en", "")]
    rows = rows * 11 + [("en", "pinot noir reserve " * 20000), ("de", "so so so so so so so so so so so so"), ("de", "wein rot gut " * 10)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert found(C.collocations(docs)) == brute_force(rows)


def test_no_documents_give_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
