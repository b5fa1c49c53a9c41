"""English stop list and the column rules of stop-word removal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions.text import split_lines, tokens

# Spark ML's default English stop list (StopWordsRemover.loadDefaultStopWords
# ("english") in Spark 4.1), 181 words, in its own order.  Matching ignores case.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot",
    "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)


def is_stop_word(token: Column, words=ENGLISH_STOP_WORDS) -> Column:
    """True when the token's lower-case form is in the stop list."""
    return F.lower(token).isin(list(words))


def remove_stop_words(token_array: Column, words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from an ``array<string>``, keeping order and repeats."""
    return F.filter(token_array, lambda t: ~is_stop_word(t, words))


def clean_line(line: Column, words=ENGLISH_STOP_WORDS) -> Column:
    """A line with its stop words removed and the kept tokens joined by one space."""
    return F.array_join(remove_stop_words(tokens(line), words), " ")


def clean_lines(text: Column, words=ENGLISH_STOP_WORDS) -> Column:
    """The cleaned lines of a whole text, as ``array<string>``."""
    return F.transform(split_lines(text), lambda line: clean_line(line, words))


def join_lines(lines: Column) -> Column:
    """Lines joined back into file content, each line followed by LF."""
    return F.when(F.size(lines) == 0, F.lit("")).otherwise(
        F.concat(F.array_join(lines, "\n"), F.lit("\n"))
    )
