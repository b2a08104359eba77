"""Text normalization and tokenization steps, in the order they are applied."""

import re
from collections.abc import Iterable
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default English stop words: function words, followed by fragments of tokenized contractions.
ENGLISH_STOP_WORDS = frozenset("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom this
    that these those am is are was were be been being have has had having do does did doing a an
    the and but if or because as until while of at by for with about against between into through
    during before after above below to from up down in out on off over under again further then
    once here there when where why how all any both each few more most other some such no nor not
    only own same so than too very s t can will just don should now
    d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan
    shouldn wasn weren won wouldn
    """.split())

# Java regex matches explicitly listed characters with one table lookup, several times faster than ranges.
_NON_LETTER_PATTERN = f"[^{ascii_letters} ]"
_PHRASE_PATTERN = f"[{ascii_letters}][{ascii_letters} ]*"


def join_title_and_body(title: Column | str, body: Column | str) -> Column:
    """Concatenate the title and body with a space. A null part is skipped along with the separator."""
    return F.concat_ws(" ", title, body)


def expand_negation(text: Column | str) -> Column:
    """Replace each literal ``n't`` that is followed by a space with ``not``."""
    return F.replace(text, F.lit("n't "), F.lit(" not "))


def replace_non_letters(text: Column | str) -> Column:
    """Replace every code point other than A-Z and a-z with a space."""
    return F.regexp_replace(text, _NON_LETTER_PATTERN, " ")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace into a single space."""
    return F.regexp_replace(text, r"\s+", " ")


def split_words(text: Column | str) -> Column:
    """Split raw text into lowercase tokens, including stop words and some empty strings. Never returns null.

    Letters are extracted before lowercasing, because a few non-ASCII letters lowercase to ASCII.
    Extracting whole phrases takes far fewer regex matches than extracting individual words.
    """
    phrases = F.regexp_extract_all(expand_negation(text), F.lit(_PHRASE_PATTERN), 0)
    return F.split(F.lower(F.concat_ws(" ", phrases)), " ")


def drop_stop_words(column: str, stop_words: Iterable[str]) -> Column:
    """Remove stop words and empty strings from an array column, preserving order."""
    return F.expr(
        f"filter(`{column}`, word -> word NOT IN ({_to_sql_literals(stop_words)}))"
    )


def extract_stop_words(column: str, stop_words: Iterable[str]) -> Column:
    """Return the stop words in an array column, preserving order and duplicates."""
    return F.expr(
        f"filter(`{column}`, word -> word != '' AND word IN ({_to_sql_literals(stop_words)}))"
    )


def remove_stop_words_from_text(column: str, stop_words: Iterable[str]) -> Column:
    """Remove whole stop words from a lowercase text column, preserving all spaces."""
    replace_lambda = f"word -> if(word IN ({_to_sql_literals(stop_words)}), '', word)"
    return F.array_join(
        F.expr(f"transform(split(`{column}`, ' '), {replace_lambda})"), " "
    )


def _to_sql_literals(stop_words: Iterable[str]) -> str:
    """Format the empty string and the stop words as a SQL ``IN`` list, which Spark optimizes to a hash set.

    Only a-z words can match a token, so nothing needs escaping. ``Column.isin`` produces the same
    plan, but makes several JVM calls per word.
    """
    words = sorted(word for word in set(stop_words) if re.fullmatch("[a-z]+", word))
    return ", ".join(f"'{word}'" for word in ["", *words])
