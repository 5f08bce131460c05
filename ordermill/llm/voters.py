"""Lexicon and regex labelling functions for toxicity. All are noisy, so the label model estimates their accuracies."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.words import normalise_texts


@dataclass(frozen=True)
class LabellingFunction:
    """Flags texts that match an RE2 pattern.

    Unless ``as_written`` is set, the text is first lowercased and its punctuation replaced with spaces.
    """

    name: str
    pattern: str
    as_written: bool = False


def make_lexicon_function(name: str, entries: Iterable[str]) -> LabellingFunction:
    """Build a labelling function from a lexicon of lowercase words and phrases.

    A trailing '*' matches an optional suffix, '+' requires a suffix, and '++' requires two suffixed words.
    """
    return LabellingFunction(name, f"(?:^| ){_build_alternation_regex(entries)} ")


def _build_alternation_regex(entries: Iterable[str]) -> str:
    def to_regex(entry: str) -> str:
        if entry.endswith("++"):
            return f"{to_regex(entry[:-1])} (?:.* )?{to_regex(entry[:-1])}"
        stem = entry.rstrip("+*")
        return " +".join(map(re.escape, stem.split())) + (
            "" if stem == entry else f"[^ ]{entry[-1]}"
        )

    return f"(?:{'|'.join(map(to_regex, entries))})"


# Common abusive terms, by category.
_INSULTS = "clown cretin dimwit fool idiot* imbecil* jerk loser losers moron moronic morons".split()
_CONTEMPT = "brainless disgusting dumb pathetic repulsive stupid ugly useless vile worthless".split()
_DEHUMANISING = (
    "filth garbage parasite parasites scum scumbag* subhuman* trash vermin".split()
)
_PROFANITY = "asshole* bastard* bitch* bullshit crap fuck* shit shitty".split()
_NON_ENGLISH_INSULTS = "abruti* arschloch connard* crétin* dummkopf estúpid* gilipollas imbécil* pendej* salaud* trottel".split()
_DISMISSALS = (
    "drop dead",
    "get lost",
    "go to hell",
    "nobody likes you",
    "screw you",
    "shut up",
)
_VIOLENCE = "beat destroy hurt kill punch shoot stab strangle".split()

BUILT_IN_LABELLING_FUNCTIONS = (
    make_lexicon_function("insults", _INSULTS),
    make_lexicon_function("contempt", _CONTEMPT),
    make_lexicon_function("dehumanising", _DEHUMANISING),
    make_lexicon_function("profanity", _PROFANITY),
    make_lexicon_function("foreign insults", _NON_ENGLISH_INSULTS),
    make_lexicon_function("dismissals", _DISMISSALS),
    LabellingFunction(
        "name calling",
        rf"(?:^| )you +(?:[^ ]+ +){{0,3}}{_build_alternation_regex(_INSULTS + _CONTEMPT + _DEHUMANISING)} ",
    ),
    LabellingFunction(
        "threats",
        rf"(?:^| )(?:will|ll|gonna|should) +{_build_alternation_regex(_VIOLENCE)} +(?:you|yourself|them|him|her) ",
    ),
    LabellingFunction(
        "hatred", r"(?:^| )(?:i|we) +(?:hate|despise|loathe) +(?:you|them|all) "
    ),
    LabellingFunction(
        "masked profanity",
        r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
        as_written=True,
    ),
    LabellingFunction("shouting", r"[A-Z]{3,}[ !]+[A-Z]{3,}!!", as_written=True),
)


def apply_labelling_functions(
    labelling_functions: Sequence[LabellingFunction], texts: pa.StringArray
) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per labelling function.

    A combined regex filters out most texts before the individual patterns are evaluated.
    """
    votes = np.zeros((len(texts), len(labelling_functions)), bool)
    for as_written in {lf.as_written for lf in labelling_functions}:
        patterns = {
            lf_index: lf.pattern
            for lf_index, lf in enumerate(labelling_functions)
            if lf.as_written == as_written
        }
        search_texts = texts if as_written else normalise_texts(texts)
        candidate_indices = np.flatnonzero(
            pc.match_substring_regex(
                search_texts, "|".join(f"(?:{regex})" for regex in patterns.values())
            )
        )
        search_texts = search_texts.take(candidate_indices)
        for lf_index, pattern in patterns.items():
            votes[candidate_indices, lf_index] = pc.match_substring_regex(
                search_texts, pattern
            )
    return votes
