"""Column expressions for cleaning text and classifying words.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
the work stays in the JVM and inside whole-stage code generation.

Word rules, shared by every job in the library:

* Cleaning deletes the 32 ASCII punctuation characters and the digits 0-9
  (nothing is put in their place), then lower-cases with full Unicode rules
  (``İ`` becomes ``i`` + U+0307, a word-final ``Σ`` becomes ``ς``).
* Words are the non-empty pieces between space, tab, LF, CR and form feed.
  Vertical tab, no-break space and other spaces stay inside a word.
* A word's length is counted in UTF-16 code units, so an emoji counts 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for the characters cleaning deletes: POSIX punctuation (the 32
# ASCII punctuation characters, as Java's \p{Punct} without the Unicode flag)
# and the ASCII digits.
PUNCT_AND_DIGITS = r"[\p{Punct}0-9]"

# A word is a maximal run of characters other than these five separators:
# space, tab, LF, CR, form feed.
WORD_PATTERN = "[^ \t\n\r\f]+"

# Length bucket labels and their inclusive upper bounds in UTF-16 code units.
SHORT = "short"
MEDIUM = "medium"
LONG = "long"
EXTRA_LONG = "extra-long"
BUCKET_BOUNDS = ((SHORT, 4), (MEDIUM, 7), (LONG, 10))
BUCKETS = (SHORT, MEDIUM, LONG, EXTRA_LONG)

# Initial-letter classes and their alphabets (y is a consonant).
VOWEL = "vowel"
CONSONANT = "consonant"
VOWELS = "aeiou"
CONSONANTS = "bcdfghjklmnpqrstvwxyz"

# Output file for each length bucket in the partitioned histogram.
PARTITION_OF_BUCKET = {SHORT: 0, EXTRA_LONG: 0, MEDIUM: 1, LONG: 1}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: str | Column) -> Column:
    """Delete ASCII punctuation and digits, then lower-case."""
    return F.lower(F.regexp_replace(_col(text), PUNCT_AND_DIGITS, ""))


def words_of(text: str | Column) -> Column:
    """Array of the words of a raw text; null or empty text gives no words."""
    return F.regexp_extract_all(clean_text(text), F.lit(WORD_PATTERN), 0)


def utf16_length(word: str | Column) -> Column:
    """Length in UTF-16 code units.

    A string whose UTF-8 byte count equals its character count is pure
    ASCII, and its length is the character count; only other words pay for
    the UTF-16 encoding.
    """
    w = _col(word)
    chars = F.length(w)
    return (
        F.when(F.octet_length(w) == chars, chars)
        .otherwise((F.octet_length(F.encode(w, "UTF-16BE")) / 2).cast("int"))
        .cast("int")
    )


def length_bucket(length: str | Column) -> Column:
    """Bucket label of a UTF-16 length: short 1-4, medium 5-7, long 8-10, extra-long 11+."""
    n = _col(length)
    expr = None
    for label, upper in BUCKET_BOUNDS:
        expr = F.when(n <= upper, label) if expr is None else expr.when(n <= upper, label)
    return expr.otherwise(EXTRA_LONG)


def first_char(word: str | Column) -> Column:
    """The word's first Unicode code point (a whole surrogate pair for emoji)."""
    return F.substring(_col(word), 1, 1)


def initial_class(word: str | Column) -> Column:
    """``vowel`` or ``consonant`` by the first character; null for any other."""
    c = first_char(word)
    return F.when(c.isin(*VOWELS), VOWEL).when(c.isin(*CONSONANTS), CONSONANT)


def partition_of_bucket(bucket: str | Column) -> Column:
    """Output partition of a bucket: 0 for short and extra-long, 1 for medium and long."""
    b = _col(bucket)
    zero = [k for k, v in PARTITION_OF_BUCKET.items() if v == 0]
    return F.when(b.isin(*zero), F.lit(0)).otherwise(F.lit(1)).cast("int")
