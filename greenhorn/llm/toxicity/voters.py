"""Lexicon and regex voters (labelling functions) for toxicity, and the features they extract from a text.

A lexicon term is either a lower-case word or a stem followed by ``*``, which matches any word with that prefix.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from greenhorn.llm.batches import (
    TokenizedWords,
    count_pairs,
    unflatten_lists,
    lengths_to_offsets,
    split_words,
)

# Common abusive words in English, German, French and Spanish.
LEXICONS = {
    "insults": "idiot* moron* imbecil* stupid* dumb dumbass cretin* loser losers jerk fool clown".split(),
    "contempt": "scum scumbag* vermin filth* trash garbage worthless pathetic disgusting subhuman".split(),
    "profanity": "fuck* shit shitty bullshit bitch* bastard* asshole* cunt* wanker* dickhead".split(),
    "threats": "kill murder strangle lynch slaughter exterminate".split(),
    "other_languages": "arschloch scheiße wichser connard* salope merde putain mierda gilipollas puta cabrón".split(),
}
# RE2 patterns for abuse that single-word lookups miss.
PATTERNS = {
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|kill yourself|nobody likes you|i hate you)\b",
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a total|a complete|an absolute) ",
    "disguised": r"(?i)\b(?:f[*#@]+c?k|sh[*1!]t|b[*1!]tch|[i1]d[i1]0t|1d[i1]ot|m0r[o0]n|stup[1!]d|l0ser)",
}
STEM_LENGTHS = (4, 5, 6, 7)
PUNCTUATION = string.punctuation.encode()
WIDE_PUNCTUATION = "“”„‘’«»…–—¿¡"
# Fractions of a text's words at which a term counts as prominent, and at which the density feature saturates.
PROMINENT_SHARE, DENSE_SHARE = 0.005, 0.02
MAX_VOTERS = 32


def extract_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize the texts into lower-case words with punctuation removed."""
    words = split_words(texts, PUNCTUATION)
    return words._replace(
        distinct=pc.utf8_trim(pc.utf8_lower(words.distinct), WIDE_PUNCTUATION)
    )


def term_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words themselves, then their stems at each length, with nulls where a word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def find_terms(words: TokenizedWords, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and term index of every occurrence of ``terms``."""
    term_ids_by_form = np.stack(
        [
            pc.index_in(form, terms).fill_null(-1).to_numpy()
            for form in term_forms(words.distinct)
        ]
    )
    positions = np.flatnonzero((term_ids_by_form >= 0).any(axis=0)[words.codes])
    term_ids = term_ids_by_form[:, words.codes[positions]]
    return (
        np.broadcast_to(positions, term_ids.shape)[term_ids >= 0],
        term_ids[term_ids >= 0],
    )


class VoterEnsemble:
    """One voter per pattern and three per lexicon: any match, repeated matches, and repeated prominent matches.

    Besides the votes, the classifier features include hit counts, hit density and an indicator per term,
    including ``extra_terms`` that belong to no lexicon.
    """

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        extra_terms: Sequence[str] = (),
    ):
        levels = ("mentioned", "repeated", "prominent")
        self.voters = [
            *(f"{name} {level}" for level in levels for name in lexicons),
            *patterns,
        ]
        if len(self.voters) > MAX_VOTERS:
            raise ValueError(
                f"at most {MAX_VOTERS} voters are supported, three per lexicon and one per pattern"
            )
        self._patterns = list(patterns.values())
        self._terms = sorted(
            {*extra_terms, *(term for terms in lexicons.values() for term in terms)}
        )
        if any(
            term.endswith("*") and len(term) - 1 not in STEM_LENGTHS
            for term in self._terms
        ):
            raise ValueError(f"a stem must have one of the lengths {STEM_LENGTHS}")
        self._members = [
            np.isin(self._terms, list(terms)) for terms in lexicons.values()
        ]
        self.feature_count = len(self.voters) + 2 * len(lexicons) + len(self._terms)

    def evidence(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's ``votes`` as a bitmask and its sparse feature vector as ``features`` and ``values``."""
        words = extract_words(texts)
        positions, term_ids = find_terms(words, pa.array(self._terms, pa.string()))
        hit_rows = (
            words.rows[np.unique(positions[in_lexicon[term_ids]])]
            for in_lexicon in self._members
        )
        hits = np.column_stack(
            [np.bincount(rows, minlength=len(texts)) for rows in hit_rows]
        )
        densities = (
            hits / np.maximum(np.bincount(words.rows, minlength=len(texts)), 1)[:, None]
        )
        matches = [
            pc.match_substring_regex(texts, regex).to_numpy(zero_copy_only=False)
            for regex in self._patterns
        ]
        votes = np.column_stack(
            [hits > 0, hits > 1, (hits > 1) & (densities >= PROMINENT_SHARE), *matches]
        )

        pooled = np.column_stack(
            [votes, np.log1p(hits), np.minimum(densities / DENSE_SHARE, 1)]
        )
        pooled_rows, pooled_features = np.nonzero(pooled)
        term_rows, term_ids, _ = count_pairs(words.rows[positions], term_ids)
        rows = np.concatenate([pooled_rows, term_rows])
        features = np.concatenate([pooled_features, pooled.shape[1] + term_ids]).astype(
            np.int32
        )
        values = np.concatenate(
            [pooled[pooled_rows, pooled_features], np.ones(len(term_ids))]
        )
        order = np.argsort(rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return {
            "votes": pa.array(votes @ (1 << np.arange(len(self.voters)))),
            "features": unflatten_lists(features[order], offsets),
            "values": unflatten_lists(values[order], offsets),
        }
