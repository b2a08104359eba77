"""Expand English contractions, regardless of case or apostrophe character."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_APOSTROPHE = "(?:'|’|‘|ʼ|`|´)"

# Words after which 's and 'd are verbs. After any other word, 's is treated as a possessive.
_SUBJECTS = "i|you|he|she|it|we|they|that|there|here|who|what|where|when|why|how"

# Past participles that are rarely passive or adjectival, so a preceding 's expands to "has".
_ACTIVE_PARTICIPLES = """arrived become been begun ceased come died exceeded failed fallen got gotten had
    happened helped lasted proved quit seemed started stayed stopped survived worked"""

# Other irregular past participles that differ from their infinitive.
_IRREGULAR_PARTICIPLES = """bought broken brought built caught chosen done eaten felt forgotten found given
    gone heard held kept known left lost made meant paid said seen sent sold spent taken thought thrown told
    understood worn written"""

# Infinitives that look like participles. A preceding 'd expands to "would".
_INFINITIVES = "become come embed quit shed shred bleed breed exceed feed need proceed speed succeed"

_ADVERBS = "already also always even ever finally just never not now only really recently since"


def _build_alternation(words: str) -> str:
    return rf"(?:{'|'.join(words.split())})\b"


_PARTICIPLE_PATTERN = rf"(?:{_build_alternation(_ACTIVE_PARTICIPLES)}|{_build_alternation(_IRREGULAR_PARTICIPLES)}|\p{{Alpha}}{{2,}}ed\b)"
_ADVERB_PATTERN = f"(?:{_build_alternation(_ADVERBS)} )?"
_OBJECT_PATTERN = _build_alternation("a an the me my us our its his her their")

# Lookahead contexts in which 's expands to "has" and 'd expands to "had".
_HAS_CONTEXT_PATTERN = f"{_ADVERB_PATTERN}(?:{_PARTICIPLE_PATTERN} {_OBJECT_PATTERN}|{_build_alternation(_ACTIVE_PARTICIPLES)})"
_HAD_CONTEXT_PATTERN = rf"{_ADVERB_PATTERN}(?:better\b|(?!{_build_alternation(_INFINITIVES)}){_PARTICIPLE_PATTERN})"

# Patterns and their expansions, applied in order: irregular forms first, then regular suffixes.
_RULES = (
    (r"^(w)on't\b", "$1ill not"),
    (r"^(can)(?:'t|not)\b", "$1 not"),
    (r"^(sha)n't\b", "$1ll not"),
    (r"^(i) ain't\b", "$1 am not"),
    (r"^(you|we|they) ain't\b", "$1 are not"),
    (r"^(?-i:A)in't\b", "Is not"),
    (r"^ain't\b", "is not"),
    (r"^(let)'s\b", "$1 us"),
    (r"^(y)'all\b", "$1ou all"),
    (rf"^({_SUBJECTS})'s(?= (?:{_HAS_CONTEXT_PATTERN}))", "$1 has"),
    (rf"^({_SUBJECTS})'s\b", "$1 is"),
    (rf"^({_SUBJECTS})'d(?= (?:{_HAD_CONTEXT_PATTERN}))", "$1 had"),
    (rf"^({_SUBJECTS})'d\b", "$1 would"),
    (r"^(i)'m\b", "$1 am"),
    (r"\Bn't\b", " not"),
    (r"'re\b", " are"),
    (r"'ll\b", " will"),
    (r"'ve\b", " have"),
)

# Matches a word with internal apostrophes, plus the neighbouring words needed to disambiguate it.
_CANDIDATE_PATTERN = (
    r"(?i)\b(?:(?:i|you|we|they) (?=ain't))?"
    r"(?:\p{Alpha}++(?:'\p{Alpha}++)++|cannot)"
    rf"(?: (?:{_HAS_CONTEXT_PATTERN}|{_HAD_CONTEXT_PATTERN}))?\b"
).replace("'", _APOSTROPHE)


def expand_contractions(text: Column | str) -> Column:
    """Expand contractions and leave the rest of the text unchanged.

    ``Won’t`` becomes ``Will not`` and ``DON'T`` becomes ``DO NOT``; possessives and names such as
    ``O'Neil`` are preserved. The rules run only on the few candidate matches, not on the whole text.

    ``'d`` is "had" before a past participle or "better", and otherwise "would". ``'s`` before a participle
    is ambiguous: it is "has" if the verb is rarely passive (``it's stopped``) or an object follows
    (``it's made a mess``), and otherwise "is" (``it's broken``).
    """
    unmatched_segments = F.split(text, _CANDIDATE_PATTERN)
    expanded = F.transform(
        F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0), _expand_word
    )
    return F.array_join(
        F.zip_with(unmatched_segments, expanded, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _expand_word(word: Column) -> Column:
    expanded = word
    for pattern, replacement in _RULES:
        expanded = F.regexp_replace(
            expanded, "(?i)" + pattern.replace("'", _APOSTROPHE), replacement
        )
    return F.when(word.rlike(r"\p{Lower}"), expanded).otherwise(F.upper(expanded))
