"""Labelling functions (voters) for toxicity. Each votes for one class or abstains, and may be noisy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.terms import Terms

CLEAN, TOXIC = 0, 1


@dataclass(frozen=True)
class Voter:
    """A rule that votes for class ``side`` if a text matches the RE2 ``pattern`` or mentions ``terms``.

    Term mentions trigger a vote only if their total strength exceeds ``min_strength``.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    side: int = TOXIC
    min_strength: float = 0.0


def lexicon(name: str, terms: str, side: int = TOXIC) -> Voter:
    """Build a voter from space-separated lower-case words and stems (``stem*``, four to seven letters)."""
    return Voter(name, tuple(terms.split()), side=side)


# Common abusive and polite English. Other languages are covered by lexicons mined from labelled texts.
ENGLISH_VOTERS = (
    lexicon(
        "insults",
        "idiot* moron* imbecil* cretin* dimwit* halfwit* jerk fool buffoon* clown loser*",
    ),
    lexicon(
        "contempt",
        "stupid dumb pathetic worthless useless disgusting repulsive ugly brainless",
    ),
    lexicon(
        "dehumanising",
        "scum scumbag trash garbage vermin filth parasite parasites subhuman",
    ),
    lexicon(
        "profanity",
        "fuck* shit* bitch* bastard* asshole* bullshit crap dickhead wanker",
    ),
    lexicon(
        "courtesy",
        "please thanks thank grateful appreciate sincerely welcome",
        side=CLEAN,
    ),
    Voter(
        "name_calling",
        pattern=r"(?i)\byou('re| are)? (such |so )?(an? )?(idiot|moron|stupid|loser|joke)",
    ),
    Voter(
        "threats",
        pattern=r"(?i)\b(kill|hurt|beat|shoot|hang) (you|yourself)\b|\bhope you die\b",
    ),
    Voter(
        "dismissals",
        pattern=r"(?i)\b(shut up|go to hell|drop dead|get lost|screw you|i hate you)\b",
    ),
    Voter(
        "masked_profanity",
        pattern=r"(?i)\b(f[*#@]{1,2}c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
    ),
    Voter("shouting", pattern=r"\b[A-Z]{3,}( [A-Z]{2,}){2,}!{2,}"),
)


def vote_patterns(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Return one bitmask per text, with bit ``j`` set if voter ``j`` votes on it."""
    vocabulary = pa.array(
        sorted({term for voter in voters for term in voter.terms}), pa.string()
    )
    mentions = Terms.of(texts).mentions(vocabulary)
    bitmasks = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        in_lexicon = np.asarray(
            pc.is_in(vocabulary, pa.array(voter.terms, pa.string()))
        )
        strengths = np.bincount(
            mentions.texts, mentions.strengths * in_lexicon[mentions.terms], len(texts)
        )
        has_vote = strengths > voter.min_strength
        if voter.pattern:
            has_vote |= np.asarray(pc.match_substring_regex(texts, voter.pattern))
        bitmasks |= has_vote.astype(np.int64) << bit
    return bitmasks
