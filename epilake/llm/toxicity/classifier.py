"""Train a linear classifier on the label model's posteriors and use it to score documents.

1. If labels are available, lexicons mined from them are added to the voters (labeling functions).
2. Every voter is applied to every document, and Spark counts the vote combinations.
3. The label model maps each combination to a probability. Known labels take precedence.
4. A logistic regression is fitted to those probabilities using each text's terms and votes. This
   lets it learn words that co-occur with the voters' terms but that no voter covers.

Texts are deduplicated throughout, so a large group of duplicates has the weight of a single text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from epilake.functions.columns import alias_columns
from epilake.functions.measures import or_zero
from epilake.llm.common.arrays import iter_text_slices
from epilake.llm.common.documents import normalize_id, select_id_and_text, sanitize_text
from epilake.llm.common.lookups import join_lookup
from epilake.llm.common.workers import prepare_workers
from epilake.llm.toxicity.label_model import LabelModel, fit_label_model, sigmoid
from epilake.llm.toxicity.terms import (
    SLICE_BYTES,
    TokenizedBatch,
    group_indexes_by_text,
    select_toxic_terms,
)
from epilake.llm.toxicity.voters import (
    MAX_VOTERS,
    MAX_MINED_VOTERS,
    VOTERS,
    Voter,
    compute_vote_bitmasks,
    mine_voters,
    to_vote_matrix,
)
from epilake.sources.scratch import materialize, materialize_and_measure

THRESHOLD = 0.5

# Large enough for every vote combination of the built-in and mined voters, in any corpus.
_MAX_VOTE_COMBINATIONS = 2 ** (len(VOTERS) + MAX_MINED_VOTERS)
_MAX_TERMS = 4000
_MIN_TEXTS_PER_TERM = 5
_MIN_TOXIC_SHARE = 0.8
# L2 regularization strength, in units of one example's loss.
_REG_PARAM = 0.1
_ROWS_PER_TRAINING_TASK = 20_000


@dataclass(frozen=True)
class Features:
    """Binary features of a text: which ``terms`` it contains and which ``voters`` fire on it."""

    terms: tuple[str, ...]
    voters: tuple[Voter, ...]

    def __len__(self) -> int:
        return len(self.terms) + len(self.voters)

    def of(self, texts: pa.Array) -> pa.Array:
        """Return the indexes of each text's active features."""
        slices = iter_text_slices(texts, SLICE_BYTES)
        return pa.concat_arrays(
            [self._of_few(texts[row_slice]) for row_slice in slices]
        )

    def _of_few(self, texts: pa.Array) -> pa.ListArray:
        tokenized = TokenizedBatch(texts)
        votes = to_vote_matrix(
            compute_vote_bitmasks(self.voters, texts, tokenized), len(self.voters)
        )
        (term_rows, term_idx), (vote_rows, voter_idx) = tokenized.find(
            self.terms
        ), np.nonzero(votes)
        text_idx = np.append(term_rows, vote_rows)
        feature_idx = np.append(term_idx, len(self.terms) + voter_idx)
        return group_indexes_by_text(len(texts), text_idx, feature_idx)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier and the label model used to train it. It can be pickled and reused."""

    features: Features
    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. The text must not be null."""
        prepare_workers(spark)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            active_features = self.features.of(texts)
            weights = self.weights[active_features.flatten().to_numpy()]
            weight_sums = np.bincount(
                active_features.value_parent_indices().to_numpy(), weights, len(texts)
            )
            return pa.array(sigmoid(self.intercept + weight_sums))

        return toxicity(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and optional ``labels`` (the id column and ``toxic``).

    Lexicons are mined from labeled texts, and the classifier is fitted on texts with posterior
    labels. Each uses a hash-based sample of at most ``max_examples`` texts. The label model is
    fitted on all documents.

    Labels with a null id or a value other than 0 or 1 are ignored. Conflicting labels for a text
    are averaged. Null texts are treated as empty. If ``docs`` is empty, the model predicts every
    text as non-toxic.
    """
    prepare_workers(docs.sparkSession)
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "hash", xxhash64("text")
    )
    known_labels, n_texts = _aggregate_labels_by_text(texts, labels, id_column)
    mined_voters = (
        mine_voters(_sample_examples(texts, known_labels, n_texts, max_examples))
        if n_texts
        else []
    )
    voters = (*voters, *mined_voters)
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"there must be 1 to {MAX_VOTERS} voters, with {len(mined_voters)} mined ones"
        )

    @arrow_udf("long")
    def compute_votes(batch: pa.Array) -> pa.Array:
        chunks = (
            batch[row_slice] for row_slice in iter_text_slices(batch, SLICE_BYTES)
        )
        return pa.array(
            np.concatenate(
                [
                    compute_vote_bitmasks(voters, chunk, TokenizedBatch(chunk))
                    for chunk in chunks
                ]
            )
        )

    votes_df = texts.select("hash", compute_votes("text").alias("votes")).distinct()
    votes_df, n_texts = materialize_and_measure(
        votes_df.join(known_labels, "hash", "left"), "votes", count("*")
    )
    label_model, posteriors = _fit_posterior_labels(votes_df, voters)
    soft_labels = votes_df.join(broadcast(posteriors), "votes")
    soft_labels = soft_labels.withColumn("toxic", coalesce("toxic", "posterior"))
    examples = _sample_examples(texts, soft_labels, n_texts, max_examples)
    terms = select_toxic_terms(
        examples, _MIN_TEXTS_PER_TERM, _MIN_TOXIC_SHARE, _MAX_TERMS
    )
    features = Features(tuple(row.term for row in terms), voters)
    if not n_texts:
        return ToxicityModel(features, np.zeros(len(features)), -np.inf, label_model)
    weights, intercept = _fit_logistic_regression(
        examples, features, min(n_texts, max_examples)
    )
    return ToxicityModel(features, weights, intercept, label_model)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``).

    The score depends only on the row's full text. Null and empty texts are scored as having no
    active features. Rows with null ids and duplicate rows are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    score = model.score(docs.sparkSession, sanitize_text(text_column))
    scored_df = docs.select(*alias_columns(doc_id=normalize_id(id_column), score=score))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns, without a shuffle."""
    return docs.filter(
        model.score(docs.sparkSession, sanitize_text(text_column)) < threshold
    )


def _aggregate_labels_by_text(
    texts: DataFrame, labels: DataFrame | None, id_column: str
) -> tuple[DataFrame, int]:
    """Return the mean ``toxic`` label per text ``hash`` and the number of labeled hashes."""
    if labels is None:
        return texts.select("hash", lit(0.0).alias("toxic")).limit(0), 0
    label = col("toxic").try_cast("double")
    mean_label = avg("toxic").alias("toxic")
    normalized_labels = labels.select(
        *alias_columns(doc_id=normalize_id(id_column), toxic=label)
    )
    labels_by_id = (
        normalized_labels.dropna()
        .filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(mean_label)
    )
    labeled_df = join_lookup(
        texts.select("doc_id", "hash"), labels_by_id, ["doc_id"], "hash"
    ).dropna()
    return materialize_and_measure(
        labeled_df.groupBy("hash").agg(mean_label), "labels", count("*")
    )


def _sample_examples(
    texts: DataFrame, labeled_df: DataFrame, n_labeled: int, max_examples: int
) -> DataFrame:
    """Sample ``text`` and ``toxic`` for at most ``max_examples`` of the ``n_labeled`` hashes.

    The hashes are downsampled first to bound the input to the final sort. Near-duplicates would
    make all their words look predictive, so only one example is kept per rounded label and MinHash
    of word trigrams.
    """
    downsampled_df = labeled_df.filter(
        pmod("hash", lit(n_labeled // (3 * max_examples) + 1)) == 0
    )
    sampled_labels = (
        downsampled_df.select("hash", "toxic").orderBy("hash").limit(max_examples)
    )
    sampled_texts = texts.join(broadcast(sampled_labels), "hash").withColumn(
        "words", split("text", " ")
    )
    trigrams = arrays_zip(
        *(F.slice("words", start, size("words")) for start in (1, 2, 3))
    )
    minhash = array_min(transform(trigrams, lambda trigram: xxhash64(trigram)))
    example = min_by(struct("text", "toxic"), "hash").alias("example")
    examples = sampled_texts.groupBy(minhash.alias("sketch"), F.round("toxic")).agg(
        example
    )
    return materialize(examples.select("example.*"), "examples")


def _fit_posterior_labels(
    votes_df: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each combination of ``votes``."""
    label = col("toxic")
    count_exprs = {
        "unlabelled": count_if(label.isNull()),
        "clean": or_zero(F.sum(1 - label)),
        "toxic": or_zero(F.sum(label)),
    }
    combinations = votes_df.groupBy("votes").agg(*alias_columns(**count_exprs))
    combinations, n_combinations = materialize_and_measure(
        combinations, "combinations", count("*")
    )
    if n_combinations > _MAX_VOTE_COMBINATIONS:
        raise ValueError(
            f"the votes come in {n_combinations} combinations; merge voters that speak often"
        )
    table = combinations.toArrow().sort_by("votes")
    votes = to_vote_matrix(table["votes"].to_numpy(), len(voters))
    voter_trust = np.array([voter.trust for voter in voters])
    model = fit_label_model(
        votes, *(table[name].to_numpy() for name in count_exprs), voter_trust
    )
    posteriors = pa.table(
        {"votes": table["votes"].to_numpy(), "posterior": model.posterior(votes)}
    )
    return model, votes_df.sparkSession.createDataFrame(posteriors)


def _fit_logistic_regression(
    examples: DataFrame, features: Features, n_examples: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its coefficients and intercept.

    Each soft label is expanded into a toxic and a clean example, weighted by their probabilities.
    """

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return features.of(texts)

    # Smooth the labels: a class with zero weight would make the intercept infinite.
    smoothed_label = col("toxic") * (1 - 2e-6) + 1e-6
    features_df = examples.select(
        extract_features("text").cast("array<string>").alias("present"), "toxic"
    )
    weights = array(F.sum(1 - smoothed_label), F.sum(smoothed_label)).alias("weights")
    grouped_df = features_df.groupBy("present").agg(weights)
    train_df = grouped_df.select(
        "present", posexplode("weights").alias("label", "weight")
    )
    train_df, n_rows = materialize_and_measure(train_df, "features", count("*"))
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(len(features)))), inputCol="present", outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM / n_examples,
        standardization=False,
        maxIter=100,
    )
    model = regression.fit(
        vectorizer.transform(train_df.coalesce(n_rows // _ROWS_PER_TRAINING_TASK + 1))
    )
    return model.coefficients.toArray(), model.intercept
