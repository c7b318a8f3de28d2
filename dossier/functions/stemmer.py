"""The English Snowball (Porter2) stemmer, based on the published algorithm, for words without apostrophes."""

import re

# Words with a fixed stem, and words left unchanged after plural suffix removal.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
UNINFLECTED_WORDS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# Suffix replacements for steps 2, 3 and 4 of the algorithm.
STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)

# Suffixes that are only replaced when preceded by one of these letters.
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

# The final letters of all suffixes handled by any step. A word ending in any other letter is its own stem.
_ENDING_LETTERS = frozenset("cdegilmnrsty")

# During stemming, a y that acts as a consonant is marked as Y.
_CONSONANT_Y = re.compile(r"(^|[aeiouy])y")
_VOWEL = re.compile(r"[aeiouy]")
_SYLLABLE = re.compile(r"[aeiouy][^aeiouy]|$")
_FIRST_SYLLABLE = re.compile(r"^(?:gener|commun|arsen)|[aeiouy][^aeiouy]|$")
_SHORT_ENDING = re.compile(r"(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")
_PARTICIPLE = re.compile(r"(eed|ed|ing)(?:ly)?$")
_DOUBLE_CONSONANT = re.compile(r"([bdfgmnprt])\1$")
_FINAL_Y = re.compile(r"(?<=.[^aeiouy])[yY]$")


def stem(word: str) -> str:
    """Reduce a lowercase word to its stem: ``engineers`` and ``engineering`` both become ``engin``."""
    if len(word) < 3 or word[-1] not in _ENDING_LETTERS or word in IRREGULAR_STEMS:
        return IRREGULAR_STEMS.get(word, word)
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    r1_start = _FIRST_SYLLABLE.search(word).end()
    r2_start = _SYLLABLE.search(word, r1_start).end()

    word = _strip_plural(word)
    if word not in UNINFLECTED_WORDS:
        word = _FINAL_Y.sub("i", _strip_participle(word, r1_start))
        word = _replace_suffix(word, STEP_2, r1_start)
        word = _replace_suffix(
            word, STEP_3, r2_start if word.endswith("ative") else r1_start
        )
        word = _replace_suffix(word, STEP_4, r2_start)
        word = _strip_silent_letter(word, r1_start, r2_start)
    return word.replace("Y", "y")


def _strip_plural(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_participle(word: str, r1_start: int) -> str:
    suffix_match = _PARTICIPLE.search(word)
    if not suffix_match:
        return word
    base = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return base + "ee" if len(base) >= r1_start else word
    if not _VOWEL.search(base):
        return word
    if _DOUBLE_CONSONANT.search(base):
        return base[:-1]
    is_short = len(base) == r1_start and _SHORT_ENDING.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region: int) -> str:
    """Replace the longest matching suffix if it lies in the region, without falling back to shorter suffixes."""
    for start in range(max(len(word) - 7, 0), len(word) - 1):
        suffix = word[start:]
        if suffix in replacements:
            applies = start >= region and (
                suffix not in REQUIRED_PRECEDING_LETTERS
                or word[start - 1] in REQUIRED_PRECEDING_LETTERS[suffix]
            )
            return word[:start] + replacements[suffix] if applies else word
    return word


def _strip_silent_letter(word: str, r1_start: int, r2_start: int) -> str:
    base = word[:-1]
    if len(base) >= r2_start and word.endswith(("e", "ll")):
        return base
    if len(base) >= r1_start and word.endswith("e") and not _SHORT_ENDING.search(base):
        return base
    return word
