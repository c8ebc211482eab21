"""Identity terms and counterfactual sentence generation by term substitution."""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence

# Each group lists lowercase terms that are interchangeable in a sentence.
IDENTITY_GROUPS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "male", "female"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys", "gays", "lesbians"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "hispanic",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "russian",
        "turkish",
        "german",
    ),
    (
        "americans",
        "mexicans",
        "asians",
        "africans",
        "europeans",
        "arabs",
        "indians",
        "russians",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    ("frauen", "männer", "muslime", "juden", "christen", "schwule", "ausländer"),
    ("femmes", "hommes", "musulmans", "juifs", "chrétiens", "homosexuels", "étrangers"),
    (
        "mujeres",
        "hombres",
        "musulmanes",
        "judíos",
        "cristianos",
        "homosexuales",
        "extranjeros",
    ),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


def generate_counterfactuals(
    texts: Iterable[str],
    groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    swaps: int = 2,
) -> Iterator[tuple[str, str]]:
    """Yield ``swaps`` lowercase (original, counterfactual) pairs per sentence with an identity term.

    Replacements are chosen by sentence hash, so they are deterministic and cover all terms across
    a corpus.
    """
    alternatives = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
        if len(set(group)) > 1
    }
    for sentence in (
        match for text in texts for match in _SENTENCE.findall(text.lower())
    ):
        words = _WORD.findall(sentence)
        if alternatives.keys().isdisjoint(words):
            continue
        seed = zlib.crc32(sentence.encode())
        for i in range(seed, seed + swaps):
            swapped = (
                alternatives[w][i % len(alternatives[w])] if w in alternatives else w
                for w in words
            )
            yield " ".join(words), " ".join(swapped)
