"""Identify a text's language by selecting the character n-gram model with the lowest cross-entropy."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from hostlens.llm.arrays import encode_utf8
from hostlens.llm.frames import DIGEST_COLUMNS, digest, with_batch_metrics
from hostlens.llm.kneser_ney import (
    NgramLevel,
    compute_cross_entropies,
    fit_kneser_ney,
    compute_minhash_signatures,
)
from hostlens.llm.tables import store
from hostlens.plans.joins import lookup_join, estimate_row_bytes

UNDETERMINED = "und"

_LEVELS_SCHEMA = (
    "lang string, length bigint, grams array<bigint>, shares array<double>,"
    " contexts array<bigint>, backoffs array<double>"
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_SCORES_SCHEMA = "entropies array<double>, best int, noise double, losses array<double>"
# Text length at which sampling noise affects cross-entropy about as much as the topic does.
_NOISE_CHARS = 100
# Lower bound on the rejection threshold, in excess bits per character, however homogeneous the training data is.
_MIN_EXCESS_ENTROPY = 1.0
_SLICE_BYTES = 2 << 20
# MinHash signature length and character shingle size for near-duplicate detection.
_MARKS, _MARK_CHARS = 15, 16
_STEPS_PER_BIT = 1000
_INVERSE_TEMPERATURE_GRID = np.geomspace(1 / 16, 2, 11)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language identifier.

    A text and its exact and near duplicates form one cluster. Each language gets a hash-based sample of
    full texts, one per cluster, of at most ``sample_chars`` characters plus one text, and is fitted
    on three quarters of them. All texts in the remaining clusters calibrate the rejection threshold, so
    that about ``false_rejection`` of the clusters in known languages exceed it. Training fails if the total
    model size exceeds ``max_model_bytes``, since every task receives a copy.
    """

    order: int = 4
    sample_chars: int = 4_000_000
    false_rejection: float = 0.002
    max_model_bytes: int = 256 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A Kneser-Ney model for each of ``languages``, with parameters calibrated on held-out texts.

    ``usual`` is each language's median cross-entropy, ``max_excess`` the rejection threshold above that
    median, and ``sharpness`` the inverse temperature that converts cross-entropy differences to probabilities.
    """

    languages: list[str]
    models: list[list[NgramLevel]]
    usual: np.ndarray
    max_excess: float = math.inf
    sharpness: float = 1.0

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits per character, and ``rejected``.

        Only ``text`` is used, and it is never truncated. A text is rejected if its cross-entropy is too
        high even under the best model, as happens with unknown languages and noise; ``lang_pred`` is
        still populated. Ties go to the first language in code point order.

        Texts that are null, empty or have no letters are ``und`` and rejected, with score 0 and null
        cross-entropy. If no language was trained, all other texts are also ``und``, but not rejected.
        Nulls in other columns and duplicate rows have no effect, and empty input gives empty output.
        Existing columns with the output names are overwritten.
        """
        return with_batch_metrics(
            documents, ["text"], _PREDICTION_SCHEMA, self._judge, _SLICE_BYTES
        )

    def _judge(self, batch: pa.Array) -> dict:
        texts = encode_utf8(batch)
        has_no_letters = np.array(
            [not any(map(str.isalpha, text.decode(errors="replace"))) for text in texts]
        )
        if not self.languages:
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": None}
            return {name: [value] * len(texts) for name, value in defaults.items()} | {
                "rejected": has_no_letters
            }
        entropies, lengths = compute_cross_entropies(self.models, texts)
        return {
            "lang_pred": np.where(
                has_no_letters,
                UNDETERMINED,
                np.array(self.languages, object)[entropies.argmin(axis=1)],
            ),
            "score": np.where(
                has_no_letters,
                0.0,
                _compute_posteriors(entropies, lengths, self.sharpness).max(axis=1),
            ),
            "cross_entropy": pa.array(entropies.min(axis=1), mask=has_no_letters),
            "rejected": has_no_letters
            | (
                _compute_excess_entropy(entropies, lengths, self.usual)
                > self.max_excess
            ),
        }


def fit_language_identifier(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Fit one model per ``lang`` on the ``text`` column. Rows with a null language or no letters are ignored."""
    valid_texts = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_texts = valid_texts.select("lang", "text", *digest("lang", "text"))
    members = _cluster_near_duplicates(valid_texts)
    representative = F.min(struct(*DIGEST_COLUMNS, "chars")).alias("first")
    clusters = members.groupBy("lang", "family").agg(
        count("*").alias("size"), representative
    )
    clusters = store(clusters.select("lang", "family", "size", "first.*"))
    sample = store(_sample_training_texts(clusters, settings.sample_chars))
    training_texts = (
        lookup_join(
            valid_texts, sample.select(*DIGEST_COLUMNS), DIGEST_COLUMNS, "left_semi"
        )
        .select("lang", "text")
        .distinct()
    )

    def fit_language(texts: pa.Table) -> pa.Table:
        levels = fit_kneser_ney(encode_utf8(texts["text"]), settings.order)
        key_columns = {
            "lang": [texts["lang"][0].as_py()] * len(levels),
            "length": range(1, len(levels) + 1),
        }
        return pa.table(
            key_columns
            | {
                name: list(arrays)
                for name, arrays in zip(NgramLevel._fields, zip(*levels))
            }
        )

    levels = store(
        training_texts.groupBy("lang").applyInArrow(fit_language, _LEVELS_SCHEMA)
    )
    model_bytes = levels.agg(F.sum(estimate_row_bytes(levels.schema))).first()[0] or 0
    if model_bytes > settings.max_model_bytes:
        raise ValueError(
            f"the language models take {model_bytes} bytes; lower the order or sample, or allow larger models"
        )
    models = {}
    levels_table = levels.toArrow().sort_by(
        [("lang", "ascending"), ("length", "ascending")]
    )
    for lang, *arrays in zip(*levels_table.drop_columns("length").columns):
        models.setdefault(lang.as_py(), []).append(
            NgramLevel(*(array.values.to_numpy() for array in arrays))
        )
    identifier = LanguageIdentifier(
        list(models), list(models.values()), np.zeros(len(models))
    )
    held_out_clusters = clusters.join(sample, "family", "left_anti").select(
        "family", (1 / col("size")).alias("weight")
    )
    weights = lookup_join(members, store(held_out_clusters), ["family"]).select(
        *DIGEST_COLUMNS, "weight"
    )
    return (
        _calibrate_identifier(identifier, valid_texts, weights, settings)
        if models
        else identifier
    )


def _cluster_near_duplicates(texts: DataFrame) -> DataFrame:
    """Materialize one row per distinct text with its length (``chars``) and per-language cluster id (``family``).

    The cluster id is derived from the text's MinHash value with the median document frequency.
    Edits make a few values rare and boilerplate makes a few frequent, but neither affects the median.
    """

    def compute_signatures(batch: pa.Array) -> dict:
        return {
            "marks": list(
                compute_minhash_signatures(encode_utf8(batch), _MARK_CHARS, _MARKS)
            )
        }

    signatures = with_batch_metrics(
        texts.withColumn("chars", length("text")),
        ["text"],
        "marks array<bigint>",
        compute_signatures,
    )
    minhashes = store(signatures.drop("text").distinct()).select(
        "lang", *DIGEST_COLUMNS, "chars", explode("marks").alias("mark")
    )
    shared_minhashes = store(minhashes.groupBy("mark").count().where(col("count") > 1))
    median_minhash = sort_array(collect_list(struct("count", "mark")))[_MARKS // 2][
        "mark"
    ]
    with_counts = lookup_join(minhashes, shared_minhashes, ["mark"], "left")
    return store(
        with_counts.groupBy("lang", *DIGEST_COLUMNS, "chars").agg(
            xxhash64("lang", median_minhash).alias("family")
        )
    )


def _sample_training_texts(clusters: DataFrame, target_chars: int) -> DataFrame:
    """Sample each language's clusters in hash order until reaching ``target_chars``, holding out every fourth.

    Per-language totals give a hash cutoff expected to cover twice the target, so only clusters within it are sorted.
    """
    with_position = clusters.withColumn(
        "spot", shiftrightunsigned("family", 11) / (1 << 53)
    )
    cutoff = greatest(2 * target_chars / F.sum("chars"), F.min("spot"))
    cutoffs = store(with_position.groupBy("lang").agg(cutoff.alias("reach")))
    lang_window = Window.partitionBy("lang").orderBy("spot", "family")
    return (
        lookup_join(with_position, cutoffs, ["lang"])
        .where(col("spot") <= col("reach"))
        .withColumn("before", F.sum("chars").over(lang_window) - col("chars"))
        .withColumn("held_out", row_number().over(lang_window) % 4 == 0)
        .where((col("before") < target_chars) & ~col("held_out"))
        .select("family", *DIGEST_COLUMNS)
    )


def _calibrate_identifier(
    identifier: LanguageIdentifier,
    texts: DataFrame,
    weights: DataFrame,
    settings: LanguageSettings,
) -> LanguageIdentifier:
    """Calibrate the baseline entropies, rejection threshold and inverse temperature on all ``texts`` with a weight."""

    def score_batch(batch: pa.Array, labels: pa.Array) -> dict:
        entropies, lengths = compute_cross_entropies(
            identifier.models, encode_utf8(batch)
        )
        label_indices = np.arange(len(batch)), labels.to_numpy()
        label_probs = np.column_stack(
            [
                _compute_posteriors(entropies, lengths, inverse_temperature)[
                    label_indices
                ]
                for inverse_temperature in _INVERSE_TEMPERATURE_GRID
            ]
        )
        losses = list(-np.log(label_probs + 1e-6))
        return {
            "entropies": list(entropies),
            "best": entropies.argmin(1),
            "noise": _compute_noise_scale(lengths),
            "losses": losses,
        }

    label = array_position(lit(identifier.languages), col("lang")).cast("int") - 1
    scored = with_batch_metrics(
        texts.withColumn("truth", label),
        ["text", "truth"],
        _SCORES_SCHEMA,
        score_batch,
        _SLICE_BYTES,
    )
    scored = store(
        scored.drop("lang", "text")
        .dropDuplicates(DIGEST_COLUMNS)
        .join(weights.hint("merge"), DIGEST_COLUMNS)
    )
    losses = scored.agg(
        *(
            F.sum(col("losses")[i] * col("weight"))
            for i in range(len(_INVERSE_TEMPERATURE_GRID))
        )
    ).first()
    if losses[0] is None:
        return identifier
    medians = _compute_weighted_quantiles(
        scored, col("truth"), get("entropies", "truth"), 0.5
    )
    # A language without held-out texts gets an infinite baseline, so it never rejects a text.
    baselines = [
        medians.get(lang_index, math.inf)
        for lang_index in range(len(identifier.languages))
    ]
    excess = (get("entropies", "best") - get(lit(baselines), "best")) / col("noise")
    [threshold] = _compute_weighted_quantiles(
        scored,
        lit("all"),
        greatest(excess, lit(_MIN_EXCESS_ENTROPY)),
        1 - settings.false_rejection,
    ).values()
    inverse_temperature = _INVERSE_TEMPERATURE_GRID[np.round(losses, 6).argmin()]
    return replace(
        identifier,
        usual=np.array(baselines),
        max_excess=threshold,
        sharpness=inverse_temperature,
    )


def _compute_weighted_quantiles(
    df: DataFrame, group: Column, bits: Column, quantile: float
) -> dict:
    """Return the ``quantile`` of ``bits`` per group, weighted by ``weight`` and rounded up to a histogram bin edge.

    Only the total weight per bin is collected to the driver, so its size doesn't grow with the row count.
    """
    histogram = df.select(
        group.alias("group"), ceil(bits * _STEPS_PER_BIT).alias("step"), "weight"
    )
    histogram = (
        histogram.groupBy("group", "step")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
        .sort_by("step")
    )
    quantiles = {}
    for group_key, bins in histogram.to_pandas().groupby("group"):
        cumulative_weights = bins["weight"].to_numpy().cumsum()
        quantiles[group_key] = (
            int(
                bins["step"].iloc[
                    np.searchsorted(
                        (cumulative_weights / cumulative_weights[-1]).round(9), quantile
                    )
                ]
            )
            / _STEPS_PER_BIT
        )
    return quantiles


def _compute_noise_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + _NOISE_CHARS / (lengths + 1))


def _compute_excess_entropy(
    entropies: np.ndarray, lengths: np.ndarray, baselines: np.ndarray
) -> np.ndarray:
    """Return each text's lowest cross-entropy minus that language's baseline, scaled to allow for noise in short texts."""
    return (
        entropies.min(axis=1) - baselines[entropies.argmin(axis=1)]
    ) / _compute_noise_scale(lengths)


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    """Return each language's posterior. Characters are highly correlated, so evidence scales with sqrt(length)."""
    odds = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * inverse_temperature
        * np.sqrt(lengths)[:, None]
    )
    return odds / odds.sum(axis=1, keepdims=True)
