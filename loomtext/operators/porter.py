"""The suffix-stripping algorithm of M. F. Porter (1980), steps 1a to 5b as published.

A pure function on one lower-case word. Jobs call it once per distinct word
(``stem_vocabulary``) and look stems up afterwards, so the per-word Python
cost scales with the vocabulary, not with the number of tokens.
"""

from __future__ import annotations

# Step 2 rules (condition m > 0), as listed in the paper.
STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
# Step 3 rules (condition m > 0).
STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
    ("ness", ""),
)
# Step 4 suffixes removed when m > 1 ('ion' also needs a preceding s or t).
STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
    "ism", "ate", "iti", "ous", "ive", "ize",
)


def _consonants(word: str) -> list[bool]:
    """Whether each letter is a consonant; 'y' is one at the start and after a vowel."""
    found: list[bool] = []
    for ch in word:
        found.append(not found or not found[-1] if ch == "y" else ch not in "aeiou")
    return found


def measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    found = _consonants(stem)
    return sum(b and not a for a, b in zip(found, found[1:]))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _consonants(word)[-1]


def _cvc(word: str) -> bool:
    return _consonants(word)[-3:] == [True, False, True] and word[-1] not in "wxy"


def _longest(word: str, suffixes):
    best = None
    for suf in suffixes:
        s = suf[0] if isinstance(suf, tuple) else suf
        if word.endswith(s) and (best is None or len(s) > len(best[0] if isinstance(best, tuple) else best)):
            best = suf
    return best


def stem(word: str) -> str:
    if word is None:
        return None
    w = word
    if len(w) <= 2:
        return w
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    second_or_third = False
    if w.endswith("eed"):
        if measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w = w[:-2]
        second_or_third = True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w = w[:-3]
        second_or_third = True
    if second_or_third:
        if w.endswith("at") or w.endswith("bl") or w.endswith("iz"):
            w = w + "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif measure(w) == 1 and _cvc(w):
            w = w + "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Step 2
    rule = _longest(w, STEP2)
    if rule is not None and measure(w[: -len(rule[0])]) > 0:
        w = w[: -len(rule[0])] + rule[1]
    # Step 3
    rule = _longest(w, STEP3)
    if rule is not None and measure(w[: -len(rule[0])]) > 0:
        w = w[: -len(rule[0])] + rule[1]
    # Step 4
    suf = _longest(w, STEP4)
    if suf is not None:
        base = w[: -len(suf)]
        if measure(base) > 1 and (suf != "ion" or (base and base[-1] in "st")):
            w = base
    # Step 5a
    if w.endswith("e"):
        base = w[:-1]
        m = measure(base)
        if m > 1 or (m == 1 and not _cvc(base)):
            w = base
    # Step 5b
    if measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w
