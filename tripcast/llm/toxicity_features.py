"""Dense text-level features for toxicity classification."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros contigo
""".split()
# Common insults in the same languages. These are matched even when no labelled data is available.
INSULTS = """
    asshole bastard bitch dumb fuck fucking idiot imbecile jerk loser moron pathetic scum shit stupid worthless
    arschloch depp dummkopf trottel
    abruti connard crétin imbécile
    estúpido gilipollas idiota imbécil
""".split()
# Maps leetspeak characters, which are used to evade filters, back to letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

FEATURE_NAMES = (
    "log_words",
    "insult_density",
    "strong_word_density",
    "weak_word_density",
    "strong_stem_density",
    "weak_stem_density",
    "log_strong_hits",
    "weighted_density",
    "top_confidence",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)
# Confidence thresholds. A term's confidence is a lower bound on the fraction of texts containing it that are toxic.
WEAK, STRONG = 0.3, 0.75

_STEM_LENGTHS = (5, 7)
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…–—"
_ELONGATION_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"\pL[0-9@$!*]+\pL|^[013457]\pL{{3}}|\pL[._-]\pL[._-]\pL|{_ELONGATION_PATTERN}"
)


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems, with one row of confidence scores per holdout variant."""

    terms: pa.Array
    confidences: np.ndarray


class TokenizedBatch:
    """A whitespace-tokenized batch of texts, dictionary-encoded so that each distinct token is analysed only once."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = token_lists.flatten().dictionary_encode()
        self.n_texts = len(texts)
        self.kind = encoded.indices.to_numpy()
        self.written = encoded.dictionary
        self.row = np.repeat(np.arange(len(texts)), token_lists.value_lengths())
        self.trimmed = pc.utf8_trim(self.written, _EDGE_PUNCTUATION)
        lowered = pc.utf8_lower(self.trimmed)
        is_obfuscated = pc.match_substring_regex(lowered, _OBFUSCATION_PATTERN)
        decoded = pa.array(
            [_deobfuscate(word) for word in lowered.filter(is_obfuscated).to_pylist()],
            lowered.type,
        )
        self.words = pc.replace_with_mask(lowered, is_obfuscated, decoded)
        self.disguised = _to_numpy(is_obfuscated)

    def terms(self) -> list[pa.Array]:
        """Return each distinct token's word and stems. Stems end in a space to avoid collisions with words."""
        suffix_args = pa.scalar(" ", self.words.type), pa.scalar("", self.words.type)
        stems = (
            pc.utf8_slice_codeunits(self.words, 0, length) for length in _STEM_LENGTHS
        )
        return [
            self.words,
            *(pc.binary_join_element_wise(stem, *suffix_args) for stem in stems),
        ]

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum `token_values`, which has one entry per distinct token, over the tokens of each text."""
        return np.bincount(self.row, token_values[self.kind], self.n_texts)


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon, variant_ids: np.ndarray
) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` per text. `variant_ids` selects each text's row of lexicon confidences."""
    tokens = TokenizedBatch(texts)
    raw_len = _to_numpy(pc.utf8_length(tokens.written))
    trimmed_len = _to_numpy(pc.utf8_length(tokens.trimmed))
    n_words = tokens.total(trimmed_len > 0)
    is_insult = _to_numpy(pc.is_in(tokens.words, pa.array(INSULTS)))
    is_second_person = _to_numpy(
        pc.is_in(tokens.words, pa.array(SECOND_PERSON_PRONOUNS))
    )
    term_ids = np.array(
        [
            _to_numpy(pc.index_in(terms, lexicon.terms).fill_null(-1))
            for terms in tokens.terms()
        ]
    )

    # Lexicon features only need the few tokens that match the lexicon or the insult list.
    hit_positions = np.flatnonzero(
        (is_insult | (term_ids >= 0).any(axis=0))[tokens.kind]
    )
    text_ids = tokens.row[hit_positions]
    token_ids = tokens.kind[hit_positions]
    term_confidence = np.pad(lexicon.confidences, ((0, 0), (0, 1)))[
        variant_ids[text_ids], term_ids[:, token_ids]
    ]
    word_confidence = term_confidence[0]
    stem_confidence = term_confidence[1:].max(axis=0)
    confidence = np.maximum(term_confidence.max(axis=0), STRONG * is_insult[token_ids])
    is_strong = confidence >= STRONG

    def rate(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(n_words, 1)

    def density(hit_values: np.ndarray) -> np.ndarray:
        return rate(np.bincount(text_ids, hit_values, len(texts)))

    def max_per_text(hit_values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_ids, hit_values)
        return maxima

    columns = {
        "log_words": np.log1p(n_words),
        "insult_density": density(is_insult[token_ids]),
        "strong_word_density": density(word_confidence >= STRONG),
        "weak_word_density": density(word_confidence >= WEAK),
        "strong_stem_density": density(stem_confidence >= STRONG),
        "weak_stem_density": density(stem_confidence >= WEAK),
        "log_strong_hits": np.log1p(np.bincount(text_ids, is_strong, len(texts))),
        "weighted_density": density(confidence**4),
        "top_confidence": max_per_text(confidence),
        "second_person_rate": rate(tokens.total(is_second_person)),
        "second_person_proximity": max_per_text(
            confidence
            * _second_person_proximity(tokens, hit_positions, is_second_person)
        ),
        "capitals_rate": rate(
            tokens.total(
                _to_numpy(pc.utf8_is_upper(tokens.trimmed)) & (trimmed_len > 1)
            )
        ),
        "exclamation_rate": rate(
            tokens.total(_to_numpy(pc.count_substring(tokens.written, "!")))
        ),
        "punctuation_rate": rate(tokens.total(raw_len - trimmed_len)),
        "obfuscation_rate": rate(tokens.total(tokens.disguised)),
        "obfuscated_hit_rate": density(is_strong & tokens.disguised[token_ids]),
    }
    return np.column_stack([columns[name] for name in FEATURE_NAMES])


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _deobfuscate(word: str) -> str:
    """Decode leetspeak, remove separators, and collapse runs of three or more identical characters."""
    return re.sub(
        r"(.)\1{2,}+", r"\1", re.sub("[._*-]", "", word.translate(_LEETSPEAK_TABLE))
    )


def _second_person_proximity(
    tokens: TokenizedBatch, positions: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return each position's inverse token distance to the nearest second-person pronoun in its text, or 0 if none."""
    pronoun_positions = np.flatnonzero(is_second_person[tokens.kind])
    if not len(pronoun_positions):
        return np.zeros(len(positions))
    next_idx = np.searchsorted(pronoun_positions, positions)
    neighbours = pronoun_positions.take([next_idx - 1, next_idx], mode="clip")
    return (
        (tokens.row[neighbours] == tokens.row[positions])
        / np.maximum(np.abs(neighbours - positions), 1)
    ).max(axis=0)
