"""Language identification for web pages using Bayesian fusion of four signals.

* The visible text is scored with a naive Bayes model of byte trigrams.
* The language declared in the HTML is weighted by its accuracy, estimated from the corpus.
* The URL's top-level domain (TLD) boosts the languages of its country.
* Pages on the same host tend to share a language. Text predictions are summed by host, domain, TLD
  and corpus, and each level is Dirichlet-smoothed toward its parent. Each level excludes the pages
  of the level below it, so no page contributes to its own prior or is counted twice.

The text score dominates for long pages; the other signals decide pages with little or no text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from epilake.functions.columns import ColumnOrName, alias_columns, quoted
from epilake.functions.measures import or_zero
from epilake.llm.common.arrays import (
    to_bytes_and_offsets,
    to_list_array,
    split_batches,
    iter_text_slices,
)
from epilake.llm.common.documents import normalize_id, sanitize_text
from epilake.llm.common.lookups import join_lookup
from epilake.llm.common.workers import prepare_workers
from epilake.sources.scratch import materialize, materialize_and_measure

UNDETERMINED = "und"

# Country-code TLDs where each language is common.
TLDS_BY_LANGUAGE = {
    "de": "at ch de li",
    "en": "au ca ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "be ca ch fr lu",
    "it": "ch it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn hk tw",
}

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SLICE_BYTES = 1 << 20
# Each letter appears in three trigrams, which naive Bayes would otherwise treat as independent.
_OVERLAP = 3
_UNSEEN_PROBABILITY_MASS = 0.01
_LETTER_OR_SPACE = np.uint32(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)]
)

_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
_HTML_ENTITY_PATTERN = re.compile(r"&#?\w{1,32};")
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed trigram buckets, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_text_model(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    max_languages: int = 256,
) -> TextModel:
    """Train a trigram model on the full text of labeled documents, ignoring unlabeled rows.

    The model has a fixed size per language. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    prepare_workers(docs.sparkSession)
    language = lower(col(quoted(language_column)).cast("string"))
    labeled_df = docs.select(
        *alias_columns(language=language, text=sanitize_text(text_column))
    ).dropna()
    partial_counts_df = labeled_df.mapInArrow(
        _count_trigrams, "language string, bucket long, n long"
    )
    counts_df = partial_counts_df.groupBy("language", "bucket").agg(
        F.sum("n").alias("n")
    )
    counts_df = materialize(counts_df, "trigrams")
    language_rows = counts_df.select("language").distinct().head(max_languages + 1)
    languages = sorted(row.language for row in language_rows)
    if len(languages) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")
    counts_table = counts_df.toArrow()
    count_matrix = np.zeros((len(languages), _NUM_BUCKETS))
    language_idx = pc.index_in(
        counts_table["language"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[language_idx, counts_table["bucket"].to_numpy()] = counts_table[
        "n"
    ].to_numpy()
    probs = (
        (1 - _UNSEEN_PROBABILITY_MASS)
        * count_matrix
        / count_matrix.sum(axis=1, keepdims=True)
    )
    return TextModel(
        tuple(languages),
        np.log(probs + _UNSEEN_PROBABILITY_MASS / _NUM_BUCKETS).astype(np.float32),
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    smoothing: float = 5.0,
    suffix_odds: float = 10.0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Predict the most likely language of each page.

    Returns ``page_id``, ``language`` and ``confidence`` (the posterior probability), followed by
    the signals ``text_language``, ``declared_language``, ``prior_language`` and ``host``.
    ``smoothing`` is the weight of the parent level's prior as a pseudo-count of pages. A
    country-code TLD multiplies the odds of its languages by ``suffix_odds``.

    Pages are not truncated. Pages that are null or contain no letters are classified from the other
    signals. Rows without a host are grouped under the empty host. A declared language missing from
    the model is reported but not used. Ties are broken alphabetically, and an empty model predicts
    ``und``. Null ids and duplicate rows are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    prepare_workers(pages.sparkSession)
    if not model.languages:
        model = TextModel(
            (UNDETERMINED,), np.full((1, _NUM_BUCKETS), -np.log(_NUM_BUCKETS))
        )
    languages = model.languages
    html = sanitize_text(html_column)
    features_df = pages.select(
        *alias_columns(
            page_id=normalize_id(id_column),
            host=regexp_extract(lower(sanitize_text(url_column)), _HOST_PATTERN, 1),
            declared=coalesce(
                *(
                    _extract_lowercase_group(html, pattern)
                    for pattern in _LANGUAGE_DECLARATION_PATTERNS
                )
            ),
            text_scores=_log_likelihoods(
                pages, model, regexp_replace(html, _BOILERPLATE_PATTERN, " ")
            ),
        )
    )
    has_text = col("text_scores")[0] != 0
    zero_votes = array_repeat(lit(0.0), len(languages))
    features_df = features_df.withColumn(
        "votes", when(has_text, _softmax("text_scores")).otherwise(zero_votes)
    )
    declared_idx = array_position(lit(list(languages)), col("declared")).cast("int") - 1
    declared_prob = when(has_text, get("votes", declared_idx))
    declared_accuracy = (or_zero(F.sum(declared_prob)) + 0.9 * smoothing) / (
        F.count(declared_prob) + smoothing
    )
    metrics = struct(
        *alias_columns(
            votes=_elementwise_sum("votes", len(languages)), trust=declared_accuracy
        )
    )
    evidence_df, corpus_stats = materialize_and_measure(
        features_df, "language-evidence", metrics
    )

    host_priors_df = _compute_host_priors(
        evidence_df, languages, corpus_stats.votes, smoothing, suffix_odds
    )
    enriched_df = join_lookup(evidence_df, host_priors_df, ["host"], "page_id")
    enriched_df = enriched_df.withColumn(
        "prior", _dirichlet_smooth("host_votes", "votes", smoothing)
    )
    mislabel_prob = (1 - corpus_stats.trust) / max(len(languages) - 1, 1)

    def log_posterior(text_score: Column, index: Column) -> Column:
        declared_likelihood = when(index == declared_idx, corpus_stats.trust).otherwise(
            mislabel_prob
        )
        return text_score + log(declared_likelihood) + log(col("prior")[index])

    def argmax_language(scores: str) -> Column:
        return lit(list(languages))[
            array_position(scores, array_max(scores)).cast("int") - 1
        ]

    return enriched_df.withColumn(
        "scores", transform("text_scores", log_posterior)
    ).select(
        "page_id",
        *alias_columns(
            language=argmax_language("scores"),
            confidence=array_max(_softmax("scores")),
            text_language=when(has_text, argmax_language("text_scores")),
            declared_language="declared",
            prior_language=argmax_language("prior"),
        ),
        "host",
    )


def _compute_host_priors(
    evidence_df: DataFrame,
    languages: tuple[str, ...],
    corpus_votes: list[float],
    smoothing: float,
    suffix_odds: float,
) -> DataFrame:
    """Return each host's ``host_votes`` and a ``prior`` estimated from all other hosts' pages."""

    def sum_votes(df: DataFrame, votes_column: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            _elementwise_sum(votes_column, len(languages)).alias(f"{keys[0]}_votes")
        )

    host = col("host")
    domain_columns = {
        "domain": coalesce(_extract_lowercase_group(host, _DOMAIN_PATTERN), host),
        "suffix": substring_index(host, ".", -1),
    }
    hosts_df = materialize(
        sum_votes(evidence_df, "votes", "host").withColumns(domain_columns), "hosts"
    )
    domains_df = sum_votes(hosts_df, "host_votes", "domain", "suffix")
    tlds_df = sum_votes(hosts_df, "host_votes", "suffix")

    tld_matches = [
        col("suffix").isin(TLDS_BY_LANGUAGE.get(language, "").split())
        for language in languages
    ]
    odds = array(
        *(when(match, float(suffix_odds)).otherwise(1.0) for match in tld_matches)
    )
    tlds_df = (
        tlds_df.withColumn(
            "prior", array_repeat(lit(1 / len(languages)), len(languages))
        )
        .withColumn(
            "prior",
            _dirichlet_smooth(lit(list(corpus_votes)), "suffix_votes", smoothing),
        )
        .withColumn(
            "prior", _normalized(zip_with("prior", odds, lambda p, factor: p * factor))
        )
    )
    priors_df = tlds_df
    for level_df, level, parent in (
        (domains_df, "domain", "suffix"),
        (hosts_df, "host", "domain"),
    ):
        prior = _dirichlet_smooth(f"{parent}_votes", f"{level}_votes", smoothing).alias(
            "prior"
        )
        priors_df = join_lookup(level_df, priors_df, [parent], level).select(
            level, f"{level}_votes", prior
        )
    return priors_df


def _dirichlet_smooth(
    votes: ColumnOrName, excluded_votes: str, smoothing: float
) -> Column:
    """Return a leave-one-out Dirichlet estimate, smoothed toward the ``prior`` column."""
    other_votes = zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    return _normalized(
        zip_with(other_votes, "prior", lambda count, p: count + smoothing * p)
    )


def _normalized(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(weights, lambda weight: weight / total)

    return aggregate(
        weights, lit(0.0), lambda acc, weight: acc + weight, divide_by_total
    )


def _softmax(scores: str) -> Column:
    max_scores = array_repeat(array_max(scores), size(scores))
    return _normalized(
        zip_with(scores, max_scores, lambda score, max_score: exp(score - max_score))
    )


def _elementwise_sum(array_column: str, length: int) -> Column:
    return array(*(or_zero(F.sum(col(array_column)[index])) for index in range(length)))


def _extract_lowercase_group(text: Column, pattern: str) -> Column:
    return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))


def _log_likelihoods(pages: DataFrame, model: TextModel, text: Column) -> Column:
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    @arrow_udf("array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(broadcast_weights.value)))
        for chunk in iter_text_slices(texts, _SLICE_BYTES):
            text_idx, buckets = _hash_trigrams(_decode_html_entities(texts[chunk]))
            for language_idx, weights in enumerate(broadcast_weights.value):
                scores[chunk, language_idx] = np.bincount(
                    text_idx, weights[buckets], chunk.stop - chunk.start
                )
        return to_list_array(
            scores.ravel() / _OVERLAP, np.arange(len(texts) + 1) * scores.shape[1]
        )

    return score_texts(text)


def _decode_html_entities(texts: pa.Array) -> pa.Array:
    """Decode letter entities such as ``&eacute;`` and replace all other entities with a space."""

    def decode_entity(match: re.Match) -> str:
        return decoded if (decoded := unescape(match[0])).isalpha() else " "

    return pa.array(
        [_HTML_ENTITY_PATTERN.sub(decode_entity, text) for text in texts.to_pylist()],
        pa.string(),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of the trigram centered on each letter byte."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise("", lowercased, "", " ")
    )
    data = _LETTER_OR_SPACE[data]
    letter_positions = np.flatnonzero(data[1:-1] != 32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[letter_positions]
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(letter_positions, offsets))
    )
    return text_idx, trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for batch in split_batches(batches, _SLICE_BYTES):
        for language in batch["language"].unique():
            _, buckets = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts[language.as_py()] += np.bincount(buckets, minlength=_NUM_BUCKETS)
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        labels = pa.repeat(language, len(nonzero_buckets))
        yield pa.record_batch(
            {
                "language": labels,
                "bucket": nonzero_buckets,
                "n": bucket_counts[nonzero_buckets],
            }
        )
