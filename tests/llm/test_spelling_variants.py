"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from pricetide.llm.spelling_variants import group_spellings


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1:] or len(a) == len(b) and a[at + 1:] == b[at + 1:])


def plain_groups(texts):
    text = " ".join(t or "" for t in texts)
    runs = re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    n = {w: c for w, c in Counter(runs).items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_variants_match_all_pairs(documents):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(250)}
    texts = [" ".join([w] * int(5 ** rng.uniform(0.8, 4))) for w in sorted(words)]
    # Made-up misspellings at each place of a word, and a chain of ever rarer ones.
    word = "Éclairage"
    texts += [f"{w}, " * 6 for i in range(10) for w in (word[:i] + word[i + 1:], word[:i] + "x" + word[i:], word[:i] + "y" + word[i + 1:])]
    texts += ["strength " * 3000, "STRENGHT " * 9, "strengthe\n" * 550, "strengthex." * 100, "strengthexy_" * 20, "strengthexyz1" * 4]
    texts += [None, "", "1 2 !", "ends" + "long" * 5000, "éclairage " * 999]
    found = group_spellings(documents(list(enumerate(texts)))).collect()
    expected = plain_groups(texts)
    assert len(found) == len(expected) > 200 and set(map(tuple, found)) == expected
    assert ("strengthexy", "strengthex", "strength", 20, 1, 100) in expected


def test_no_words(documents):
    assert group_spellings(documents([(1, None), (2, "a few short words")])).count() == 0
    assert group_spellings(documents([(1, "a")]).limit(0)).count() == 0
