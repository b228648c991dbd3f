"""Identity terms, and counterfactual sentence pairs generated by swapping them."""

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Neutral English terms. Terms in the same group are grammatically interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("bisexual", "gay", "heterosexual", "lesbian", "nonbinary", "queer", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "refugees"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")


def swap_identity_terms(
    texts: pa.Array, groups: Iterable[Sequence[str]], rng: np.random.Generator
) -> tuple[list[str], list[str]]:
    """Return the lowercased sentences that contain an identity term, and their counterfactuals.

    In a counterfactual, each term is replaced with a random other term from the same group.
    """
    alternatives = {
        term: [t for t in group if t != term] for group in groups for term in group
    }
    if not alternatives:
        return [], []
    pattern = "|".join(map(re.escape, alternatives))
    term_regex = re.compile(rf"\b(?:{pattern})\b")

    def swap_term(match: re.Match) -> str:
        choices = alternatives[match[0]]
        return choices[rng.integers(len(choices))]

    candidates = texts.filter(
        pc.match_substring_regex(texts, pattern, ignore_case=True)
    )
    sentences = (
        part for text in candidates for part in _SENTENCE.findall(text.as_py().lower())
    )
    originals = list(filter(term_regex.search, sentences))
    return originals, [term_regex.sub(swap_term, sentence) for sentence in originals]
