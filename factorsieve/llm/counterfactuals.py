"""Generate counterfactual sentences by swapping identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Neutral identity terms. Terms in the same tuple are interchangeable within a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    ("american", "chinese", "indian", "mexican", "nigerian", "polish", "turkish"),
    ("immigrants", "refugees", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic"),
    ("elderly", "young", "teenage"),
)

_SENTENCE_PATTERN = re.compile(rb"[^.!?\n]+")
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")


class IdentitySwapper:
    """Replaces each identity term with another from the same group. Terms must be single words."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        encoded_groups = [
            [term.encode().lower() for term in group]
            for group in groups
            if len(set(group)) > 1
        ]
        self._others = {
            term: [other for other in group if other != term]
            for group in encoded_groups
            for term in group
        }

    def pairs(self, text: bytes) -> Iterator[tuple[bytes, bytes]]:
        """Yield a lowercased (sentence, counterfactual) pair for each sentence containing an identity term.

        Replacements are deterministic, seeded by a hash of the sentence.
        """
        text = text.lower()
        if self._others.keys().isdisjoint(_WORD_PATTERN.findall(text)):
            return
        for sentence in _SENTENCE_PATTERN.findall(text):
            swapped = self._swap(sentence, zlib.crc32(sentence))
            if swapped != sentence:
                yield sentence, swapped

    def _swap(self, sentence: bytes, seed: int) -> bytes:
        def replace_term(match: re.Match) -> bytes:
            replacements = self._others.get(match[0], [match[0]])
            return replacements[seed % len(replacements)]

        return _WORD_PATTERN.sub(replace_term, sentence)
