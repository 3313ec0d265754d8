"""Train and apply the toxicity classifier.

1. Lexicons are learnt from any labelled documents and added to the hand-written voters.
2. All voters (labelling functions) vote on every document in the corpus.
3. The label model estimates the voters' accuracies and correlations from those votes, and gives
   each document a posterior probability of being toxic.
4. A logistic regression is fitted to those probabilities. Its features include predictive terms as
   well as the voters' signals, so it learns indicators of toxicity that no voter covers.

Scoring is a map-only operation that depends only on the text.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
    when,
    xxhash64,
)

from noticemill.llm import arrays
from noticemill.llm.corpus import (
    join_decisions,
    limit_arrow_batch_size,
    temp_column_names,
    valid_utf8_text,
)
from noticemill.llm.expressions import logistic, uniform_hash
from noticemill.llm.label_model import LabelModel, fit_label_model
from noticemill.llm.toxicity.terms import Terms, telling_terms
from noticemill.llm.toxicity.voters import (
    LEXICONS,
    LIKELY_THRESHOLDS,
    PATTERNS,
    Voters,
    isin_hashes,
)
from noticemill.sources.scratch import StagedTable, materialize, stage

# Smoothing constant added to the word count when computing densities per hundred words.
_PADDING_WORDS = 50
_L2_PENALTY = 1.0
_TRAINING_STEPS = 400
# Approximate number of examples per staged file, and bytes of text per read task.
_FILE_TEXTS, _TASK_BYTES = 1000, 8 * 1024**2
_MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"


@dataclass(frozen=True)
class Features:
    """Sparse feature extractor: voter signals followed by the density of each vocabulary term."""

    voters: Voters
    terms: np.ndarray

    def __len__(self) -> int:
        return (
            2 * self.voters.membership.shape[1]
            + len(self.voters.patterns)
            + len(self.terms)
        )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero features in COO format: (rows, columns, values)."""
        terms = Terms.of(texts, self.voters.alphanumeric)
        signals = self.voters.read(texts, terms)
        length_norm = (signals.words + _PADDING_WORDS) / 100
        dense = np.log1p(
            np.hstack(
                [signals.peaks, signals.hits / length_norm[:, None], signals.patterns]
            )
        )
        rows, columns = np.nonzero(dense)

        in_vocab = isin_hashes(terms.hashes, self.terms)
        term_indices = np.searchsorted(self.terms, terms.hashes[in_vocab])
        flat_indices = (
            term_indices * len(texts) + terms.word_rows[terms.words[in_vocab]]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        term_columns, term_rows = np.divmod(flat_indices, len(texts))
        return (
            np.concatenate([rows, term_rows]),
            np.concatenate([columns, term_columns + dense.shape[1]]),
            np.concatenate(
                [dense[rows, columns], np.log1p(counts / length_norm[term_rows])]
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier and the label model that produced its training labels."""

    features: Features
    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a row's text is toxic, to every row.

        Null and empty texts get the same score as any text with no toxicity signals.
        """
        return docs.withColumn("score", self._probability())

    def reject(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep only the rows that score below ``threshold``, preserving the input schema."""
        (score_col,) = temp_column_names(docs, "score")
        scored = docs.withColumn(score_col, self._probability())
        return scored.filter(col(score_col) < threshold).drop(score_col)

    def _probability(self) -> Column:
        features, weights = self.features, self.weights

        @arrow_udf("double")
        def compute_weighted_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in arrays.iter_slices(batches):
                rows, columns, values = features.of(texts)
                sums = np.bincount(rows, values * weights[columns], len(texts))
                yield pa.array(sums, pa.float64())

        # Mark as nondeterministic so Spark doesn't copy the UDF into a score filter and run it twice.
        weighted_sum_udf = compute_weighted_sum.asNondeterministic()
        return logistic(weighted_sum_udf(valid_utf8_text()) + self.bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    most_examples: int = 50_000,
) -> ToxicityModel:
    """Fit a toxicity model to a corpus, optionally using (doc_id, toxic) labels.

    ``most_examples`` caps both the number of supplied labels used and the number of weakly labelled
    texts the classifier is trained on. Votes are counted over all documents.

    Null labels and null ids are ignored, and an id with several labels is toxic if any of them is.
    Training examples are deduplicated by text. If the corpus is empty or contains nothing toxic,
    every score is low.
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_count = docs.count()
    is_sampled = uniform_hash("text") * doc_count < most_examples
    texts = _with_labels(docs, labels, most_examples)
    labelled = texts.filter(col("toxic").isNotNull()).select("text", "toxic")
    labelled = _stage_with_row_ids(labelled, "labelled")
    voters = Voters.assemble(
        lexicons, patterns, _deduplicate_texts(labelled, avg("toxic"))
    )
    labelled.discard()

    votes = texts.select(
        _compute_votes(voters), "toxic", when(is_sampled, col("text")).alias("text")
    )
    votes = _stage_with_row_ids(
        votes, "votes", rows_per_text=doc_count // max(most_examples, 1)
    )
    label_model = fit_label_model(
        votes.rows, col("votes"), col("toxic"), correlated=True
    )
    posterior = coalesce("toxic", label_model.posterior(col("votes")))
    examples = _deduplicate_texts(votes, F.max(posterior))

    features = Features(
        voters, telling_terms(examples, *LIKELY_THRESHOLDS)["term"].to_numpy()
    )
    feature_table = _build_feature_table(examples, features, most_examples)
    votes.discard()
    weights, bias = _fit_logistic(
        feature_table, len(features), label_model.prior_log_odds()
    )
    return ToxicityModel(features, weights, bias, label_model)


def _with_labels(
    docs: DataFrame, labels: DataFrame | None, max_labels: int
) -> DataFrame:
    """Join ``toxic`` labels to the texts, for at most ``max_labels`` ids to bound the broadcast."""
    if labels is None:
        return docs.select(valid_utf8_text(), lit(None).cast("int").alias("toxic"))
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = materialize(
        valid_labels.orderBy(xxhash64("doc_id")).limit(max_labels), "labels"
    )
    return docs.select("doc_id", valid_utf8_text()).join(
        broadcast(sampled), "doc_id", "left"
    )


def _stage_with_row_ids(
    rows: DataFrame, stage_name: str, rows_per_text: int = 1
) -> StagedTable:
    """Stage rows with a unique id in ``number`` and record the total text size in bytes.

    Files are kept small so that the texts can be spread across many tasks without a shuffle.
    """
    rows_with_ids = rows.withColumn("number", monotonically_increasing_id())
    conf = rows.sparkSession.conf
    original_max_records = conf.get(_MAX_RECORDS_PER_FILE_KEY)
    conf.set(_MAX_RECORDS_PER_FILE_KEY, _FILE_TEXTS * max(rows_per_text, 1))
    try:
        return stage(rows_with_ids, stage_name, text_bytes=F.sum(octet_length("text")))
    finally:
        conf.set(_MAX_RECORDS_PER_FILE_KEY, original_max_records)


def _deduplicate_texts(staged: StagedTable, label_agg: Column) -> DataFrame:
    """Return (text, toxic) per distinct non-null text, aggregating duplicates with ``label_agg``.

    Only digests are shuffled to pick a representative row; the texts are read in place.
    """
    texts = staged.rows.filter(col("text").isNotNull())
    representatives = (
        texts.groupBy(unhex(sha2("text", 256)))
        .agg(F.min("number").alias("document"), label_agg.alias("toxic"))
        .select("document", "toxic")
    )
    deduped = join_decisions(
        texts.select("number", "text"), col("number"), representatives, "inner"
    )
    # A large corpus leaves many files with only a few texts each. Without coalescing, partial
    # aggregation would barely reduce the term counts before the shuffle.
    min_tasks = (staged.measured["text_bytes"] or 0) // _TASK_BYTES + 1
    num_tasks = max(min_tasks, texts.sparkSession.sparkContext.defaultParallelism)
    return deduped.select("text", "toxic").coalesce(num_tasks)


def _compute_votes(voters: Voters) -> Column:
    @arrow_udf("array<int>")
    def apply_voters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_slices(batches):
            votes = voters.read(texts, Terms.of(texts, voters.alphanumeric)).votes()
            yield arrays.to_list_array(
                votes.ravel(), np.arange(len(texts) + 1) * votes.shape[1]
            )

    return apply_voters("text").alias("votes")


def _build_feature_table(
    examples: DataFrame, features: Features, max_examples: int
) -> pa.Table:
    """Collect (toxic, columns, values) for up to ``max_examples`` rows in deterministic order."""

    @arrow_udf("columns array<bigint>, values array<double>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_slices(batches):
            rows, *fields = features.of(texts)
            order = np.argsort(rows, kind="stable")
            offsets = arrays.lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
            list_arrays = [
                arrays.to_list_array(field[order], offsets) for field in fields
            ]
            yield pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    sort_key = xxhash64("text").alias("lot")
    staged = stage(
        examples.select(sort_key, "toxic", featurize("text").alias("row")), "features"
    )
    table = (
        staged.rows.orderBy("lot")
        .limit(max_examples)
        .select("toxic", "row.*")
        .toArrow()
    )
    staged.discard()
    return table


def _fit_logistic(
    table: pa.Table, num_features: int, prior_bias: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression on soft labels.

    Uses Nesterov accelerated gradient descent with a separate step size for each weight.
    """
    labels = table["toxic"].to_numpy()
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    # Model the bias as an extra weight on a constant feature of 1.
    rows = np.append(columns.value_parent_indices().to_numpy(), np.arange(len(labels)))
    columns = np.append(
        columns.flatten().to_numpy(), np.full(len(labels), num_features)
    )
    values = np.append(values.flatten().to_numpy(), np.ones(len(labels)))

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * vector[rows], num_features + 1)

    curvature = rmatvec(np.bincount(rows, values, len(labels))) / 4 + _L2_PENALTY
    weights = lookahead = np.zeros(num_features + 1)
    for step in range(_TRAINING_STEPS):
        margins = prior_bias + np.bincount(
            rows, values * lookahead[columns], len(labels)
        )
        errors = (1 + np.tanh(margins / 2)) / 2 - labels
        previous = weights
        weights = lookahead - (rmatvec(errors) + _L2_PENALTY * lookahead) / curvature
        lookahead = weights + (weights - previous) * step / (step + 3)
    return weights[:-1], float(prior_bias + weights[-1])
