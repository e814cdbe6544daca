"""Original Porter stemmer, from M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

# Suffix-to-replacement rules for steps 1a, 2, 3 and 4 of the paper.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONS = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
ENDINGS = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_LONGEST_SUFFIX = max(map(len, DOUBLE_SUFFIXES))


def _cv_pattern(word: str) -> str:
    """Return the word's consonant (c) and vowel (v) pattern. A `y` after a consonant counts as a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Check whether the word is a single closed syllable, like `hop`, whose stem retains a final `e`."""
    return (
        _measure(word) == 1
        and _cv_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply the rule with the longest matching suffix if the remaining stem's measure is at least `min_measure`."""
    for suffix_start in range(max(len(word) - _LONGEST_SUFFIX, 0), len(word)):
        if word[suffix_start:] in rules:
            base = word[:suffix_start]
            suffix = word[suffix_start:]
            rule_applies = _measure(base) >= min_measure and (
                suffix != "ion" or base.endswith(("s", "t"))
            )
            return base + rules[suffix] if rule_applies else word
    return word


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word.removesuffix("ed") if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(base[-1] * 2) and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base


def stem(word: str) -> str:
    """Stem a lowercase word. Characters outside a-z count as consonants. One- and two-character words are unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_participle(_replace_suffix(word, PLURALS, 0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, DOUBLE_SUFFIXES, 1)
    word = _replace_suffix(word, DERIVATIONS, 1)
    word = _replace_suffix(word, ENDINGS, 2)
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
