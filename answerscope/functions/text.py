"""Text expressions: white space, vocabulary tokens and loose question forms.

Three tokenizers exist and must not be mixed:

* vocabulary tokens (word counts): lower-case, split on ``WORD_DELIMITERS``,
  delete everything outside a-z, keep pieces of two or more letters;
* scoring terms (TF-IDF cosine): runs of two or more letters, digits or
  underscores in lower-cased text, see ``answerscope.functions.scoring``;
* scoring words (bigram Jaccard): split on Unicode white space, case and
  punctuation kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip()/str.split() understand it:
# \t \n \v \f \r, the four information separators, NEL and every Z* character.
WHITE_SPACE = "[\\t-\\r\\x1c-\\x1f\\x85\\p{Z}]"

# Word delimiters of the vocabulary tokenizer: space, double quote, comma,
# parentheses and asterisk, plus CR and LF because texts span several lines.
WORD_DELIMITERS = '[ ",()*\\r\\n]+'

# Characters deleted from every vocabulary piece.
NON_LETTER = "[^a-z]"

MIN_WORD_LENGTH = 2


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def is_blank(col: Column | str) -> Column:
    """True when the text is null or empty after stripping white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def loose_form(col: Column | str) -> Column:
    """Lower-cased, outer white space removed, inner white-space runs made one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(strip_ws(F.lower(c)), f"{WHITE_SPACE}+", " ")


def split_ws(col: Column | str) -> Column:
    """Words of a text split on runs of white space (``str.split()``); [] for blank."""
    s = strip_ws(col)
    return F.when(F.length(s) == 0, F.array().cast("array<string>")).otherwise(
        F.split(s, f"{WHITE_SPACE}+")
    )


def word_pieces(col: Column | str) -> Column:
    """Array of raw pieces of the lower-cased text split on ``WORD_DELIMITERS``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.lower(c), WORD_DELIMITERS)


def clean_piece(col: Column | str) -> Column:
    """Delete every character outside a-z from one piece."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, NON_LETTER, "")


def candidate_words(col: Column | str) -> Column:
    """Array of cleaned pieces of two or more letters, in text order.

    Stopwords are still present; ``answerscope.operators.vocabulary`` removes
    them with a join so the stopword list is never inlined into the plan.
    """
    pieces = F.transform(word_pieces(col), lambda p: clean_piece(p))
    return F.filter(pieces, lambda p: F.length(p) >= MIN_WORD_LENGTH)
