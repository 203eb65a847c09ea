"""Voters (labelling functions): lexicons and regexes that either flag a text as toxic or abstain.

Individual voters can be noisy, since the label model estimates how reliable each one is.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf

from epilake.llm.common.arrays import iter_text_slices
from epilake.llm.toxicity.terms import (
    SLICE_BYTES,
    STEM_LENGTHS,
    TokenizedBatch,
    group_indexes_by_text,
    select_toxic_terms,
)

# A text's votes are stored as a bitmask in one signed long.
MAX_VOTERS = 63

_MAX_CANDIDATE_TERMS = 8000
# Minimum precision for a term to trigger a vote on its own, and for it to join a pooled voter.
_DECISIVE, _SUGGESTIVE = 0.85, 0.6
# Minimum marginal gain, in toxic texts, for a term to enter the first, second and third set cover.
# Later covers select from the remaining terms, which are more likely to be spurious.
_MIN_GAINS = (3, 5, 5)
# Each false positive of a term offsets this many true positives.
_FALSE_POSITIVE_COST = 2
# Two pooled voters plus the set cover voters.
MAX_MINED_VOTERS = 2 + len(_MIN_GAINS)


@dataclass(frozen=True)
class Voter:
    """A labelling function that flags texts matching one of its ``terms`` or its RE2 ``pattern``.

    If ``pooled``, its terms are plain words that together must meet the pooled match thresholds.
    ``trust`` is a prior estimate of its precision, used to initialise the label model.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str = ""
    pooled: bool = False
    trust: float = 0.7


def _lexicon_voter(name: str, terms: str, trust: float = 0.7) -> Voter:
    return Voter(name, tuple(terms.split()), trust=trust)


def _regex_voter(name: str, pattern: str, trust: float = 0.7) -> Voter:
    return Voter(name, pattern=rf"(?i)\b(?:{pattern})\b", trust=trust)


# Common abusive terms in English, German, French and Spanish, plus patterns typical of abuse.
VOTERS = (
    _lexicon_voter(
        "stupidity",
        "cretin dimwit dumb dumbass fool idiot* imbecile moron* nitwit stupid*",
    ),
    _lexicon_voter(
        "name_calling", "clown coward creep freak jerk liar loser losers scum* weirdo"
    ),
    _lexicon_voter(
        "contempt", "despicable disgusting pathetic repulsive useless vile worthless"
    ),
    _lexicon_voter(
        "dehumanising", "filth garbage maggot parasite subhuman trash vermin", 0.5
    ),
    _lexicon_voter(
        "profanity", "asshole bastard bitch* bullshit dickhead fuck* shit shitty wanker"
    ),
    _lexicon_voter(
        "german", "abschaum arschloch depp drecksau dummkopf mistkerl trottel vollidiot"
    ),
    _lexicon_voter(
        "french", "abruti connard connasse crétin enfoiré imbécile ordure salaud salope"
    ),
    _lexicon_voter(
        "spanish", "cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo"
    ),
    _regex_voter("accusation", "you('re| are) (such an?|nothing but|a waste of)", 0.4),
    _regex_voter("dismissal", "shut up|go to hell|drop dead|nobody likes you"),
    _regex_voter("threat", "(i will|i'll|gonna) (kill|hurt|beat) you|kill yourself"),
    Voter(
        "masked",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|[i1]d[1!][o0]t|m0r[o0]n)",
    ),
    Voter("shouting", pattern=r"(?:[A-Z]{3,}[ ,]+){3}[A-Z]{2,}!", trust=0.1),
)


def compute_vote_bitmasks(
    voters: Sequence[Voter], texts: pa.Array, tokenized: TokenizedBatch
) -> np.ndarray:
    """Return one bitmask per text, where bit ``i`` is the vote of voter ``i``."""
    term_masks = {}
    bitmasks = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        if voter.pooled:
            bitmasks[tokenized.dwell_on(voter.terms)] |= 1 << bit
        else:
            term_masks |= {
                term: term_masks.get(term, 0) | 1 << bit for term in voter.terms
            }
        if voter.pattern:
            bitmasks[np.asarray(pc.match_substring_regex(texts, voter.pattern))] |= (
                1 << bit
            )
    text_ids, term_ids = tokenized.find(list(term_masks))
    np.bitwise_or.at(
        bitmasks, text_ids, np.array(list(term_masks.values()), np.int64)[term_ids]
    )
    return bitmasks


def to_vote_matrix(bitmasks: np.ndarray, num_voters: int) -> np.ndarray:
    """Unpack the output of :func:`compute_vote_bitmasks` into one binary column per voter."""
    return bitmasks[:, None] >> np.arange(num_voters) & 1


def mine_voters(examples: DataFrame) -> list[Voter]:
    """Learn lexicons from a bounded table of labelled texts, to catch abuse the built-in ones miss.

    Some words occur in toxic texts by chance, and each kind of voter guards against this
    differently. A pooled voter includes all candidate words but requires several per text. A set
    cover voter fires on a single term, but only includes terms that cover toxic texts missed by
    better terms.
    """
    candidates = select_toxic_terms(
        examples, min(_MIN_GAINS), _SUGGESTIVE, _MAX_CANDIDATE_TERMS
    )
    high_precision = [row for row in candidates if row.toxic >= _DECISIVE * row.texts]
    pooled_voters = [
        Voter(name, words, pooled=True)
        for name, term_stats in {
            "wide_pool": candidates,
            "narrow_pool": high_precision,
        }.items()
        if (
            words := tuple(
                row.term for row in term_stats if not row.term.endswith(("*", "+"))
            )
        )
    ]
    return pooled_voters + (
        _build_set_cover_voters(examples, high_precision) if high_precision else []
    )


def _build_set_cover_voters(examples: DataFrame, term_stats: list[Row]) -> list[Voter]:
    terms = [row.term for row in term_stats]
    costs = _FALSE_POSITIVE_COST * np.array(
        [row.texts - row.toxic for row in term_stats]
    )

    @arrow_udf("array<int>")
    def match_terms(texts: pa.Array) -> pa.Array:
        batches = (
            TokenizedBatch(texts[rows]) for rows in iter_text_slices(texts, SLICE_BYTES)
        )
        return pa.concat_arrays(
            [
                group_indexes_by_text(batch.count, *batch.find(terms))
                for batch in batches
            ]
        )

    matches = (
        examples.filter("toxic > 0.5")
        .select(match_terms("text"))
        .toArrow()[0]
        .combine_chunks()
    )
    text_ids = matches.value_parent_indices().to_numpy()
    term_ids = matches.flatten().to_numpy()
    voters = []
    for cover_number, min_gain in enumerate(_MIN_GAINS, 1):
        if cover := _greedy_set_cover(text_ids, term_ids, costs, min_gain):
            voters.append(
                Voter(f"cover_{cover_number}", tuple(terms[index] for index in cover))
            )
            # Stop the next cover from duplicating these terms with a longer or shorter stem.
            used_prefixes = {terms[index][: min(STEM_LENGTHS)] for index in cover}
            is_eligible = np.array(
                [term[: min(STEM_LENGTHS)] not in used_prefixes for term in terms]
            )[term_ids]
            text_ids = text_ids[is_eligible]
            term_ids = term_ids[is_eligible]
    return voters


def _greedy_set_cover(
    text_ids: np.ndarray, term_ids: np.ndarray, costs: np.ndarray, min_gain: int
) -> list[int]:
    cover = []
    while (
        gains := np.bincount(term_ids, minlength=len(costs)) - costs
    ).max() >= min_gain:
        cover.append(int(gains.argmax()))
        uncovered = ~np.isin(text_ids, text_ids[term_ids == cover[-1]])
        text_ids = text_ids[uncovered]
        term_ids = term_ids[uncovered]
    return cover
