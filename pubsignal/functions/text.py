"""Text expressions: word tokens, corpus cleaning and the English stop list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters, decimal digits and underscores; a run is a word token only
# when it is made of letters alone, so "abc123" and "x_y" yield nothing.
WORD_RUN = r"[\p{L}\p{Nd}_]+"
LETTERS_ONLY = r"^\p{L}+$"

# The 32 printable ASCII punctuation characters (neither letters, digits nor space).
ASCII_PUNCT = r"[!-/:-@\[-`{-~]"
WHITESPACE = r"[ \t\n\r]+"

# English stop words: the 174-word Snowball list, in its usual order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "would",
    "should", "could", "ought", "i'm", "you're", "he's", "she's", "it's", "we're", "they're",
    "i've", "you've", "we've", "they've", "i'd", "you'd", "he'd", "she'd", "we'd", "they'd",
    "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "isn't", "aren't", "wasn't",
    "weren't", "hasn't", "haven't", "hadn't", "doesn't", "don't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "can't", "cannot", "couldn't", "mustn't", "let's",
    "that's", "who's", "what's", "here's", "there's", "when's", "where's", "why's", "how's",
    "a", "an", "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at",
    "by", "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very",
]


def word_tokens(text: Column) -> Column:
    """Array of letter-only word tokens in order of occurrence, case kept."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_RUN), 0)
    return F.filter(runs, lambda t: t.rlike(LETTERS_ONLY))


def clean_pieces(text: Column, remove_numbers: bool = True,
                 stop_words: list[str] | None = None) -> Column:
    """Cleaned words of a document as an array.

    In order: delete ASCII punctuation, lower-case, optionally delete the
    digits 0-9, split at white space, drop empty pieces and stop words.
    """
    t = F.regexp_replace(F.coalesce(text, F.lit("")), ASCII_PUNCT, "")
    t = F.lower(t)
    if remove_numbers:
        t = F.regexp_replace(t, "[0-9]", "")
    words = F.split(t, WHITESPACE)
    stops = F.array(*[F.lit(w) for w in (ENGLISH_STOP_WORDS if stop_words is None else stop_words)])
    return F.filter(words, lambda w: (w != "") & ~F.array_contains(stops, w))


def clean_text(text: Column, remove_numbers: bool = True,
               stop_words: list[str] | None = None) -> Column:
    """``clean_pieces`` joined by single spaces."""
    return F.array_join(clean_pieces(text, remove_numbers, stop_words), " ")
