"""Name normalization and phonetic encoding for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin transliteration of Russian and Ukrainian letters. The hard and soft signs, listed last, are dropped.
_CYRILLIC_LETTERS = "абвгґдеёзиіїйклмнопрстуфыэъь"
_LATIN_LETTERS = "abvggdeeziiiiklmnoprstufye"
_CYRILLIC_DIGRAPHS = dict(
    zip("єжхцчшщюя", "ye zh kh ts ch sh shch yu ya".split(), strict=True)
)

# Letter patterns that represent the same sound in common Latin spellings of a name.
_PHONETIC_REPLACEMENTS = {
    "x": "ks",
    "ph": "f",
    "w|ff\\b": "v",
    "t?s?ch|[sz]h|t[sz]|z": "s",
    "kh": "h",
    "[cq]": "k",
}

# Maps each accented letter in the Unicode Latin blocks to its base letter.
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules, regardless of the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name, and collapse consecutive spaces."""
    return lower_case(F.regexp_replace(F.trim(name), " {2,}", " "))


def tokenize_name(name: Column) -> Column:
    """Return sorted, distinct lowercase tokens, with accents and punctuation removed and Cyrillic transliterated."""
    text = F.regexp_replace(lower_case(name), r"\p{M}", "")
    text = F.translate(
        text,
        "".join(_ACCENT_FOLDING_MAP) + _CYRILLIC_LETTERS,
        "".join(_ACCENT_FOLDING_MAP.values()) + _LATIN_LETTERS,
    )
    for letter, transliteration in _CYRILLIC_DIGRAPHS.items():
        text = F.replace(text, F.lit(letter), F.lit(transliteration))
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))
    )


def phonetic_key(token: Column) -> Column:
    """Encode a normalized token as a consonant key: both `aleksandr` and `alexander` map to `lksndr`."""
    for pattern, replacement in _PHONETIC_REPLACEMENTS.items():
        token = F.regexp_replace(token, pattern, replacement)
    return F.regexp_replace(F.translate(token, "aeiouyjh", ""), r"(\p{L})\1++", "$1")
