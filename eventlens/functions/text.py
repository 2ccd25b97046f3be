"""Text column expressions: list literals, tokens, regex matches, URLs, accents.

Everything here is a native Spark expression, evaluated inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.numbers import col_of

# One item of a Python-style list literal: a quoted string, a bare None or nan
# token, or a number.
LIST_ITEM = (
    r"'[^'\\]*(?:\\.[^'\\]*)*'"
    r'|"[^"\\]*(?:\\.[^"\\]*)*"'
    r"|None|nan"
    r"|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
)
# A whole list literal: brackets around comma-separated items, optional trailing comma.
LIST_LITERAL = (
    r"^\s*\[\s*(?:(?:" + LIST_ITEM + r")\s*(?:,\s*(?:" + LIST_ITEM + r")\s*)*,?\s*)?\]\s*$"
)

# The same patterns for Java's matcher, which would otherwise keep a stack frame for every item of a long list.
SPARK_ITEM = LIST_ITEM.replace(")*", ")*+")
SPARK_LITERAL = LIST_LITERAL.replace(")*", ")*+")


def parse_list(text: Column | str, element_type: str = "string") -> Column:
    """List-literal text such as ``['a', 'b']`` or ``[1.0, None]`` to an array.

    Quoted items lose their quotes, ``None`` and ``nan`` become NULL, and text
    that is not such a list gives an empty array.  Numbers are cast with
    ``try_cast`` to ``element_type``.
    """
    t = col_of(text)
    tokens = F.regexp_extract_all(t, F.lit("(" + SPARK_ITEM + ")"), 1)

    def item(tok: Column) -> Column:
        quoted = tok.startswith("'") | tok.startswith('"')
        value = (
            F.when(tok.isin("None", "nan"), F.lit(None).cast("string"))
            .when(quoted, F.substring(tok, F.lit(2), F.length(tok) - 2))
            .otherwise(tok)
        )
        return value if element_type == "string" else value.try_cast(element_type)

    empty = F.array().cast(f"array<{element_type}>")
    return F.when(t.rlike(SPARK_LITERAL), F.transform(tokens, item)).otherwise(empty)


def lookup(keys: Column, values: Column, key: str) -> Column:
    """Value paired with ``key`` in parallel key and value arrays; NULL when absent."""
    return F.get(values, F.array_position(keys, F.lit(key)).cast("int") - 1)


def has_repeated(keys: Column) -> Column:
    """True when an array holds some element twice."""
    return F.size(F.array_distinct(keys)) < F.size(keys)


def tokenize(text: Column | str) -> Column:
    """Tokens separated by runs of white space (generator; a NULL text has none)."""
    return F.explode(F.split(F.trim(col_of(text)), r"\s+"))


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """All non-overlapping regex matches (or one group of each) as an array."""
    return F.regexp_extract_all(col_of(text), F.lit(pattern), group)


def url_host(url: Column | str) -> Column:
    """Text after the last ``//`` of a URL-like match."""
    return F.substring_index(col_of(url), "//", -1)


def _vietnamese_letters() -> str:
    """Every Vietnamese letter with a diacritic, built from the alphabet's rules.

    Vowels a, ă, â, e, ê, i, o, ô, ơ, u, ư, y each take no tone or one of five
    tone marks (grave, acute, hook above, tilde, dot below); d-stroke is the
    only consonant with a diacritic.
    """
    vowels = ["a", "ă", "â", "e", "ê", "i", "o", "ô", "ơ", "u", "ư", "y"]
    tones = ["", "\u0300", "\u0301", "\u0309", "\u0303", "\u0323"]
    letters = []
    for v in vowels:
        for t in tones:
            for base in (v, v.upper()):
                letter = unicodedata.normalize("NFC", base + t)
                if len(letter) == 1 and letter not in "aeiouyAEIOUY":
                    letters.append(letter)
    return "".join(letters) + "đĐ"


def _fold_table() -> tuple[str, str]:
    src = _vietnamese_letters()
    dst = "".join("d" if ch == "đ" else "D" if ch == "Đ" else unicodedata.normalize("NFD", ch)[0] for ch in src)
    # Combining marks that may appear on their own in decomposed text; they are
    # deleted (a translate source character with no counterpart is removed).
    marks = "\u0300\u0301\u0303\u0309\u0323\u0302\u0306\u031b"
    return src + marks, dst


FOLD_FROM, FOLD_TO = _fold_table()


def fold_accents(text: Column | str) -> Column:
    """Vietnamese letters to ASCII, case kept; letters of other alphabets untouched."""
    return F.translate(col_of(text), FOLD_FROM, FOLD_TO)


def json_object(text: Column, schema: str) -> Column:
    """JSON text parsed by ``schema`` when it is one valid object and nothing else; NULL otherwise.

    The parser stops at the end of the first value, so the text is put into a
    list before an object that holds its length: whatever follows the first
    value changes how many there are, or leaves the list without its end.
    """
    fields = schema.strip()[len("struct<") : -1]
    length = F.char_length(text)
    listed = F.concat(F.lit("["), text, F.lit(',{"_end":'), length.cast("string"), F.lit("}]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(listed, f"array<struct<{fields}, _end: int>>", strict)
    whole = (F.size(found) == 2) & (F.get(found, F.lit(1))["_end"] == length)
    return F.when(text.rlike(r"^\s*\{") & whole, F.get(found, F.lit(0)).dropFields("_end"))
