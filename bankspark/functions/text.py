"""Comparison keys for user-entered text, and payment code generation."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    greatest,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    right,
    rtrim,
    translate,
    trim,
    when,
    xxhash64,
)

from bankspark.functions.columns import ColumnOrName

# All accented Latin, Greek and Cyrillic letters are below this code point.
_ACCENTED_LETTERS_END = 0x2000

# Unicode combining diacritical mark blocks. Other marks, such as Indic vowel signs, are not treated as accents.
_ACCENTS = r"[\u0300-\u036F\u1AB0-\u1AFF\u1DC0-\u1DFF\u20D0-\u20FF\uFE20-\uFE2F]"


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, preserving accents."""
    return lower(trim(text))


def collation_key(text: ColumnOrName) -> Column:
    """Build a comparison key that ignores case, accents and trailing spaces."""
    lowercased = lower(rtrim(text))
    accented_letters, base_letters = _build_accent_table()
    unaccented = regexp_replace(
        translate(lowercased, accented_letters, base_letters), _ACCENTS, ""
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowercased).otherwise(unaccented)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the precomposed lowercase letters and their base letters as two aligned strings."""
    letters = filter(str.islower, map(chr, range(_ACCENTED_LETTERS_END)))
    base_by_letter = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    accented_letters = "".join(
        letter for letter, base in base_by_letter.items() if base != letter
    )
    return accented_letters, "".join(
        base_by_letter[letter] for letter in accented_letters
    )


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad the number with zeros to ``width`` digits, without truncating longer numbers."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def payment_code(request_id: ColumnOrName, attempt: ColumnOrName) -> Column:
    """Generate a deterministic code for a request and attempt: ``PAY-`` followed by 36 digits from 1 to 9.

    The last 21 digits encode the request ID in base 9, so codes never collide across requests.
    The first 15 are a hash of the ID and attempt, so a retry produces a different code.
    """

    def to_base9(number: ColumnOrName) -> Column:
        return lpad(conv(F.hex(number), 16, 9), 21, "0")

    hash_digits = right(to_base9(xxhash64(request_id, attempt)), lit(15))
    digits = translate(
        concat(hash_digits, to_base9(request_id)), "012345678", "123456789"
    )
    return concat(lit("PAY-"), digits)
