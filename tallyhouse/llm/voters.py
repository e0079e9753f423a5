"""Labeling functions for toxicity: lexicons, regex patterns and the rules that convert their matches into votes."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton

# Abusive English terms by category. A leading or trailing asterisk is a wildcard that matches any letters.
SEED_LEXICONS = {
    "name calling": "clown clowns cretin* dimwit* dumbass* idiot* imbecile* jackass* loser* moron* nitwit*".split(),
    "contempt": "brainless despicable disgusting pathetic repulsive stupid vile worthless".split(),
    "dehumanising": "filth lowlife* scum scumbag* subhuman* trash vermin".split(),
    "profanity": "arsehole* asshole* bastard bastards bitch* bullshit* dickhead* fuck* motherfuck* shithead*".split(),
}

# Regexes for abusive phrases, matched against lower-cased text.
PATTERNS = {
    "personal attack": r"\byou(?:'re| are) (?:\w+ ){0,2}(?:useless|dumb|ugly|garbage|joke|failure|disgrace|fool)\b",
    "threat": r"\b(?:i(?:'ll| will|(?:'| a)m going to) (?:kill|hurt|destroy) you|kill yourself|you should die)\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|screw you|piss off|nobody likes you)\b",
    "masked profanity": r"\b(?:f[*#@]{1,3}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
}

# Scripts written without spaces between words: Thai to Myanmar, Khmer, kana and Han ideographs.
UNSPACED_SCRIPT_PATTERN = "[\u0e00-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
_HAS_UNSPACED_SCRIPT = re.compile(UNSPACED_SCRIPT_PATTERN).search

# Name of the measure that counts matches across all lexicons and patterns.
ANY_ABUSE = "any abuse"

# Labeling functions based on a text's total match count and its length.
_AGGREGATE_LABELING_RULES = {
    "repeated abuse": lambda match_count, text_length: match_count > 1,
    "sustained abuse": lambda match_count, text_length: match_count > 2,
    "frequent abuse": lambda match_count, text_length: match_count
    > 1 + text_length / 1000,
    "dense abuse": lambda match_count, text_length: match_count > 1 + text_length / 500,
}


class LabelingFunction(NamedTuple):
    """Votes toxic or non-toxic when it fires, and abstains otherwise."""

    name: str
    says_toxic: bool = True


def _is_within_word(text: str, offset: int) -> bool:
    """Return whether the offset is inside a word. In an unspaced script, any offset counts as a word boundary."""
    adjacent_chars = text[offset - 1 : offset + 1] if 0 < offset < len(text) else ""
    return adjacent_chars.isalpha() and not _HAS_UNSPACED_SCRIPT(adjacent_chars)


class LabelingFunctionSet:
    """Counts term, lexicon and pattern matches in full texts, using one Aho-Corasick automaton for all terms.

    ``measures`` lists what is counted, in order: the lexicons, the patterns, ``ANY_ABUSE``, then each individual term.
    """

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        extra_terms: Iterable[str] = (),
    ) -> None:
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        self.pooled = [*lexicons, *patterns, ANY_ABUSE]
        self.terms = sorted(
            {*extra_terms, *(term for terms in lexicons.values() for term in terms)}
        )
        self.measures = [*self.pooled, *self.terms]
        self.voters = [
            *map(LabelingFunction, [*lexicons, *patterns, *_AGGREGATE_LABELING_RULES]),
            LabelingFunction("no abuse", says_toxic=False),
        ]
        variants_by_keyword = defaultdict(list)
        lexicon_sets = list(map(set, lexicons.values()))
        for measure_index, term in enumerate(self.terms, len(self.pooled)):
            lexicon_indices = [
                index for index, terms in enumerate(lexicon_sets) if term in terms
            ]
            measure_indices = (
                (measure_index, *lexicon_indices, len(self.pooled) - 1)
                if lexicon_indices
                else (measure_index,)
            )
            variants_by_keyword[term.strip("*")].append(
                (term.startswith("*"), term.endswith("*"), measure_indices)
            )
        self._automaton = Automaton()
        for keyword, variants in variants_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), variants))
        self._automaton.make_automaton()

    def new_measures(self) -> list[bool]:
        """Return, for each measure, whether it is a term that neither matches nor is matched by any lexicon term."""
        lexicon_words = (
            term.strip("*") for terms in self.lexicons.values() for term in terms
        )
        match_counts = self._count_words(" ".join(lexicon_words))
        any_abuse_index = len(self.pooled) - 1
        return [
            measure_index > any_abuse_index
            and not (
                match_counts[measure_index]
                or self._count_words(name.strip("*"))[any_abuse_index]
            )
            for measure_index, name in enumerate(self.measures)
        ]

    def _count_words(self, text: str) -> Counter:
        matches = set()
        for end_index, (length, variants) in (
            self._automaton.iter(text) if self.terms else ()
        ):
            start = end_index - length + 1
            is_word_start = not _is_within_word(text, start)
            for leading_wildcard, trailing_wildcard, measure_indices in variants:
                if (leading_wildcard or is_word_start) and (
                    trailing_wildcard or not _is_within_word(text, end_index + 1)
                ):
                    matches.update(
                        (measure_index, start) for measure_index in measure_indices
                    )
        return Counter(measure_index for measure_index, _ in matches)

    def count(self, texts: list[str]) -> list[Counter]:
        """Count each text's matches by measure index. A word counts once per measure, even if several terms match it."""
        lowercase_texts = [text.lower() for text in texts]
        counts = list(map(self._count_words, lowercase_texts))
        text_array = pa.array(lowercase_texts, pa.large_string())
        for measure_index, pattern in enumerate(
            self.patterns.values(), len(self.lexicons)
        ):
            match_counts = pc.count_substring_regex(text_array, pattern).to_numpy()
            for row in np.flatnonzero(match_counts):
                counts[row].update(
                    dict.fromkeys(
                        (measure_index, len(self.pooled) - 1), int(match_counts[row])
                    )
                )
        return counts

    def vote(self, texts: list[str]) -> list[int]:
        """Return a bitmask for each text, in which bit n is set if ``voters[n]`` fires."""
        vote_masks = []
        for text, counts in zip(texts, self.count(texts)):
            *category_counts, total_matches = (
                counts[measure_index] for measure_index in range(len(self.pooled))
            )
            votes = [
                *category_counts,
                *(
                    rule(total_matches, len(text))
                    for rule in _AGGREGATE_LABELING_RULES.values()
                ),
                not total_matches,
            ]
            vote_masks.append(sum(1 << bit for bit, fired in enumerate(votes) if fired))
        return vote_masks
