"""Language identification by selecting the character n-gram model with the lowest per-symbol cross-entropy.

Spark counts the n-grams of all labelled documents and builds one Kneser-Ney model per language. For calibration, it
also trains the models with 10% of the texts held out and scores the holdout set. Rejection uses a conformal test: a
text is rejected when almost no holdout text has a nonconformity score at least as high as its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    countDistinct,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from trailset.llm.arrays import rebatch_by_size
from trailset.llm.frames import (
    Kernel,
    apply_arrow_kernel,
    document_key,
    broadcast_with_code,
    sanitize_text,
    with_struct_fields,
    join_document_results,
)
from trailset.llm.kneser_ney import (
    Alphabet,
    CharacterModel,
    ModelScores,
    NGrams,
    to_code_points,
    score_texts,
)
from trailset.llm.stored_models import (
    StoredModels,
    compute_partial_scores,
    store_models,
    merge_partial_scores,
)
from trailset.sources.scratch import stage

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, typicality double, rejected boolean"
MAX_LANGUAGES = 1000
CALIBRATION_FOLDS = 10
# Beyond this many symbols, cross-entropy variance is dominated by topic rather than sampling noise.
STEADY_SYMBOLS = 500
SURPRISE_STEP, SURPRISE_STEPS = 0.25, 1000


@dataclass(frozen=True)
class Calibration:
    """A language's mean holdout cross-entropy and reverse cumulative histogram of nonconformity scores."""

    mean: float
    levels: np.ndarray
    at_least: np.ndarray

    def typicality(
        self, entropies: np.ndarray, symbol_counts: np.ndarray
    ) -> np.ndarray:
        """Return conformal p-values: the fraction of holdout texts, plus the text itself, scoring at least as high."""
        scale = np.sqrt(1 / np.maximum(symbol_counts, 1) + 1 / STEADY_SYMBOLS)
        levels = np.floor((entropies - self.mean) / scale / SURPRISE_STEP)
        return (
            1 + np.append(self.at_least, 0)[np.searchsorted(self.levels, levels)]
        ) / (1 + self.at_least[0])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identifier. Large models are ``stored`` in scratch space instead of held in ``models``."""

    alphabet: Alphabet
    order: int
    models: Mapping[str, CharacterModel]
    calibrations: Mapping[str, Calibration]
    stored: StoredModels | None = None

    @property
    def languages(self) -> list[str]:
        return list(self.stored.languages if self.stored else self.models)

    def fit(self, texts: pa.Array) -> ModelScores:
        """Score each text against every model in ``models``."""
        return score_texts(
            list(self.models.values()), self.alphabet.read(texts, self.order)
        )


def train_language_identifier(
    labelled_docs: DataFrame,
    order: int = 4,
    discount: float = 0.75,
    max_grams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a ``lang`` label. Duplicate rows are counted each time.

    No n-grams are pruned. If the models total more than ``max_grams`` n-grams, they are stored in shards of about
    that size and scoring scans the texts once per shard. Rows with a null label or no letters are ignored; if no
    rows remain, the identifier has no languages.
    """
    alphabet = Alphabet()
    is_holdout = pmod(xxhash64(sanitize_text()), lit(CALIBRATION_FOLDS)) == 0
    texts = labelled_docs.select(
        col("lang").cast("string"),
        sanitize_text().alias("text"),
        is_holdout.alias("set_aside"),
    )
    texts = texts.where("lang IS NOT NULL")

    ngrams = _compute_ngram_weights(_count_ngrams(texts, alphabet, order), order)
    n_languages, n_ngrams = (
        ngrams.where("final").agg(countDistinct("lang"), count("*")).first()
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    def build_uncalibrated(final: bool) -> LanguageIdentifier:
        probs = _compute_discounted_probabilities(
            ngrams.where(col("final") == final), discount
        )
        if n_ngrams <= max_grams:
            return LanguageIdentifier(
                alphabet,
                order,
                _build_models(probs.drop("backoff").toArrow(), order),
                {},
            )
        return LanguageIdentifier(
            alphabet,
            order,
            {},
            {},
            store_models(stage(probs, "shares"), order, max_grams),
        )

    calibration_model = build_uncalibrated(final=False)
    calibrations = (
        _calibrate(texts.where("set_aside"), calibration_model)
        if calibration_model.languages
        else {}
    )
    return replace(build_uncalibrated(final=True), calibrations=calibrations)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, rejection_rate: float = 0.005
) -> DataFrame:
    """Add language prediction columns to ``docs``, using only each document's full text.

    - ``lang_pred``: the best-scoring language, with ties broken by name, or ``und`` for a text with no letters;
    - ``score``: confidence relative to the other known languages, from 0 to 1;
    - ``cross_entropy``: bits per symbol under the predicted language;
    - ``typicality``: the fraction of that language's holdout texts that score the same or worse;
    - ``rejected``: whether ``typicality`` is below ``rejection_rate``, suggesting an unknown language. Known languages
      are falsely rejected at about this rate, or never if they had fewer than ``1 / rejection_rate`` holdout texts.

    Null, empty and letterless texts are rejected as ``und`` with score 0, as are all texts if no language is known.
    Duplicate rows are preserved, and other columns pass through unless they share a name with an output column.
    """
    languages = identifier.languages
    calibrations_bc = broadcast_with_code(docs.sparkSession, identifier.calibrations)

    def predict(scores: ModelScores) -> list:
        calibrations = calibrations_bc.value
        labels = np.array([*languages, UNDETERMINED], object)
        entropies = (
            scores.entropies if languages else np.zeros((len(scores.symbols), 1))
        )
        has_prediction = scores.has_letter & bool(languages)
        min_entropy = entropies.min(axis=1)
        predictions = labels[np.where(has_prediction, entropies.argmin(axis=1), -1)]

        # Adjacent symbols are strongly correlated, so scale the log-odds by the square root of the length.
        odds = np.exp2(
            -np.sqrt(scores.symbols)[:, None] * (entropies - min_entropy[:, None])
        )
        typicality = has_prediction.astype(float)
        for language in calibrations.keys() & set(predictions[has_prediction]):
            mask = has_prediction & (predictions == language)
            typicality[mask] = calibrations[language].typicality(
                min_entropy[mask], scores.symbols[mask]
            )
        rejected = ~has_prediction | (typicality < rejection_rate)
        return [
            predictions,
            has_prediction / odds.sum(axis=1),
            pa.array(min_entropy, mask=~has_prediction),
            typicality,
            rejected,
        ]

    return _with_language_scores(docs, identifier, predict, PREDICTION_SCHEMA)


def _with_language_scores(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from the texts' ``ModelScores`` and ``inputs`` to ``docs``."""
    if identifier.stored is None:
        identifier_bc = broadcast_with_code(docs.sparkSession, identifier)
        fields = apply_arrow_kernel(
            lambda texts, *args: kernel(identifier_bc.value.fit(texts), *args),
            schema,
            sanitize_text(),
            *inputs,
        )
        return with_struct_fields(docs, fields)

    n_languages = len(identifier.languages)

    def merge_and_apply(
        partial_scores: pa.Array,
        symbol_counts: pa.Array,
        has_letter: pa.Array,
        *args: pa.Array,
    ) -> list:
        return kernel(
            merge_partial_scores(
                partial_scores, symbol_counts, has_letter, n_languages
            ),
            *args,
        )

    def build_outputs(result: Column) -> Column:
        return apply_arrow_kernel(
            merge_and_apply,
            schema,
            result["parts"],
            result["symbols"],
            result["has_letter"],
            *inputs,
        )

    join_key = (
        document_key() if "doc_id" in docs.columns else sha2(sanitize_text(), 256)
    )
    return join_document_results(
        docs,
        join_key,
        compute_partial_scores(docs, join_key, identifier.stored, identifier.alphabet),
        build_outputs,
    )


def _count_ngrams(texts: DataFrame, alphabet: Alphabet, order: int) -> DataFrame:
    """Count highest-order n-grams as ``(final, lang, gram, uses)``. Only ``final`` rows include the holdout set."""
    alphabet_bc = broadcast_with_code(texts.sparkSession, alphabet)
    keys = ["lang", "set_aside"]

    def to_count_table(ngrams: NGrams) -> pa.Table:
        ngram_strings = pa.array(ngrams.distinct.view(f"U{order}").ravel(), pa.string())
        return pa.table({"gram": ngram_strings, "uses": np.bincount(ngrams.kinds)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", limit=16 * 1024 * 1024):
            for key in (
                pa.table(batch.select(keys))
                .group_by(keys, use_threads=False)
                .aggregate([])
                .to_pylist()
            ):
                group = batch.filter(
                    pc.and_(*(pc.equal(batch[name], key[name]) for name in keys))
                )
                encoded_chunks = (
                    alphabet_bc.value.read(chunk["text"], order)
                    for chunk in rebatch_by_size([group], "text")
                )
                partial_counts = pa.concat_tables(
                    to_count_table(ngrams)
                    for encoded in encoded_chunks
                    for ngrams in encoded
                )
                sums = partial_counts.group_by("gram", use_threads=False).aggregate(
                    [("uses", "sum")]
                )
                key_columns = {name: pa.repeat(key[name], len(sums)) for name in keys}
                yield from pa.table(
                    {**key_columns, "gram": sums["gram"], "uses": sums["uses_sum"]}
                ).to_batches()

    counts = texts.mapInArrow(
        count_partition, "lang string, set_aside boolean, gram string, uses bigint"
    ).groupBy("lang", "gram")
    counts = counts.agg(
        F.sum("uses").alias("in_all"),
        F.sum(when(~col("set_aside"), col("uses"))).alias("rest"),
    )
    return counts.selectExpr(
        "lang", "gram", "stack(2, true, in_all, false, rest) AS (final, uses)"
    ).where("uses > 0")


def _compute_ngram_weights(counts: DataFrame, order: int) -> DataFrame:
    """Return a staged table of ``(final, lang, gram, weight)`` for n-grams of every order.

    Highest-order n-grams use raw counts. Lower orders use Kneser-Ney continuation counts: the number of distinct
    preceding characters.
    """
    suffixes = counts.withColumn(
        "size", explode(sequence(lit(1), lit(order)))
    ).selectExpr(
        "final",
        "lang",
        "right(gram, size) AS gram",
        "right(gram, size + 1) AS extended",
        "uses",
    )
    weight = when(length("gram") == order, F.sum("uses")).otherwise(
        countDistinct("extended")
    )
    return stage(
        suffixes.groupBy("final", "lang", "gram").agg(weight.alias("weight")),
        "character-grams",
    )


def _compute_discounted_probabilities(ngrams: DataFrame, discount: float) -> DataFrame:
    """Return ``(lang, gram, share, backoff)``: discounted conditional probabilities and context backoff weights."""
    contexts = ngrams.groupBy("lang", expr("left(gram, length(gram) - 1)")).agg(
        F.sum("weight").alias("total"),
        collect_list(struct("gram", "weight")).alias("followers"),
    )
    backoff = greatest(discount * size("followers") / col("total"), lit(1e-15))
    successors = contexts.withColumn("backoff", backoff).select(
        "lang", "total", "backoff", inline("followers")
    )
    return successors.select(
        "lang",
        "gram",
        ((col("weight") - discount) / col("total")).alias("share"),
        "backoff",
    )


def _build_models(probs: pa.Table, order: int) -> dict[str, CharacterModel]:
    models = {}
    for language in sorted(probs["lang"].unique().to_pylist()):
        lang_probs = probs.filter(pc.equal(probs["lang"], language))
        models[language] = CharacterModel.from_shares(
            to_code_points(lang_probs["gram"], order), lang_probs["share"].to_numpy()
        )
    return models


def _calibrate(
    holdout: DataFrame, identifier: LanguageIdentifier
) -> dict[str, Calibration]:
    """Score each holdout text under its labelled language and build per-language nonconformity histograms."""
    languages = identifier.languages

    def select_label_scores(scores: ModelScores, labels: pa.Array) -> list:
        return [
            scores.entropies[
                np.arange(len(labels)),
                pc.index_in(labels, pa.array(languages)).to_numpy(),
            ],
            scores.symbols,
        ]

    supported_docs = holdout.where(col("lang").isin(languages))
    scored = _with_language_scores(
        supported_docs,
        identifier,
        select_label_scores,
        "entropy double, symbols bigint",
        col("lang"),
    ).where("symbols > 0")
    scored = stage(scored.select("lang", "entropy", "symbols"), "calibration")
    means = scored.groupBy("lang").agg(
        expr("round(sum(entropy * symbols) / sum(symbols), 6) AS mean")
    )

    scale = sqrt(1 / col("symbols") + 1 / STEADY_SYMBOLS)
    level = floor((col("entropy") - col("mean")) / scale / SURPRISE_STEP)
    level = greatest(least(level, lit(SURPRISE_STEPS)), lit(-SURPRISE_STEPS)).alias(
        "level"
    )
    histogram = (
        scored.join(broadcast(means), "lang")
        .groupBy("lang", "mean", level)
        .count()
        .toArrow()
        .to_pandas()
    )
    return {
        language: Calibration(
            mean,
            rows["level"].to_numpy(),
            rows["count"].to_numpy()[::-1].cumsum()[::-1],
        )
        for (language, mean), rows in histogram.sort_values("level").groupby(
            ["lang", "mean"]
        )
    }
