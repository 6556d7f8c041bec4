"""Word tokenization expressions.

Text is split into tokens on spaces and line breaks only. A token's word is its lowercased prefix of
word characters: ``well-known`` yields ``well``, and ``(aside)`` yields nothing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName

# The two sets of word characters, written as regex character classes without the brackets.
LETTERS = "a-z"
LETTERS_AND_APOSTROPHES = "a-z'"


def words_in(text: ColumnOrName, alphabet: str = LETTERS_AND_APOSTROPHES) -> Column:
    """Extract all words in order, in a single pass with no intermediate token array."""
    return F.regexp_extract_all(F.lower(text), F.lit(_word_pattern(alphabet)), 0)


def first_word(text: ColumnOrName, alphabet: str = LETTERS_AND_APOSTROPHES) -> Column:
    """Extract only the first word of :func:`words_in`, or an empty string if there is none."""
    return F.regexp_extract(F.lower(text), _word_pattern(alphabet), 0)


def last_word(text: ColumnOrName, alphabet: str = LETTERS_AND_APOSTROPHES) -> Column:
    """Extract the last word of :func:`words_in` by searching from the end, or an empty string."""
    return F.regexp_extract(F.lower(text), rf"(?s)\A.*({_word_pattern(alphabet)})", 1)


def leading_word(
    token: ColumnOrName, alphabet: str = LETTERS_AND_APOSTROPHES
) -> Column:
    """Extract the leading word of a single token, or an empty string if there is none."""
    return F.regexp_extract(F.lower(token), rf"\A[{alphabet}]*", 0)


def _word_pattern(alphabet: str) -> str:
    return rf"(?<![^ \r\n])[{alphabet}]++"
