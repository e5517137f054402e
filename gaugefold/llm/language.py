"""Document language identification with a byte-level recurrent network.

Each text is split into consecutive windows. The network predicts language probabilities for every byte,
and these are mean-pooled over the document. The score of a bilingual text is therefore roughly the
share of its dominant language.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugefold.llm.gru import PADDING, Network
from gaugefold.llm.optimisers import adam
from gaugefold.llm.texts import (
    Texts,
    lengths_to_offsets,
    map_texts,
    offsets_to_segment_ids,
    concat_ranges,
    make_struct_array,
    whole_text,
)

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_BATCH = 512
_OVERSAMPLING = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters.

    Training uses at most ``rows_per_language`` rows for each of at most ``max_languages`` languages, with a
    random snippet of ``characters_per_row`` characters from each row. This bounds the data collected to the driver.
    """

    rows_per_language: int = 800
    characters_per_row: int = 512
    max_languages: int = 256
    units: int = 16
    window: int = 64
    batch: int = 64
    steps: int = 200
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: Network
    window: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language (``lang_pred``) and its probability (``score``).

        Ties are broken by code point order. Returns ``und`` and 0 for texts that are null or contain
        no letters, and for every text if the model had no training data.
        """
        return map_texts(self._predict, "lang_pred string, score double", text)

    def pooled(self, texts: Texts) -> np.ndarray:
        """Return the mean per-byte probability for each language and text."""
        lengths = np.diff(texts.offsets)
        window_offsets = lengths_to_offsets(-(-lengths // self.window))
        windows = np.full((window_offsets[-1], self.window), PADDING, np.int16)
        windows.ravel()[
            concat_ranges(window_offsets[:-1] * self.window, lengths)
        ] = texts.data
        prob_sums = np.empty((len(self.languages), len(windows)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            symbols = np.ascontiguousarray(windows[batch_slice].T)
            prob_sums[:, batch_slice] = (
                self.network.probabilities(symbols) * (symbols != PADDING)
            ).sum(axis=1)
        text_ids = offsets_to_segment_ids(window_offsets)
        return np.stack(
            [np.bincount(text_ids, row, len(lengths)) for row in prob_sums]
        ) / np.maximum(lengths, 1)

    def _predict(self, strings: pa.Array) -> pa.Array:
        probs = np.zeros((1 + len(self.languages), len(strings)))
        if self.languages:
            has_letter = pc.match_substring_regex(strings, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            probs[1:] = self.pooled(Texts.of(strings)) * has_letter
        labels = pa.array([UNDETERMINED, *self.languages])
        return make_struct_array(
            lang_pred=labels.take(probs.argmax(axis=0)),
            score=probs.max(axis=0).clip(0, 1),
        )


def held_out() -> Column:
    """Return a predicate selecting the third of the ids held out for evaluation. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on a bounded, hash-based sample of the rows with a non-null ``lang`` and a letter in ``text``.

    Languages are sampled uniformly during training, regardless of their frequency in the corpus.
    """
    sample = _sample_training_data(docs, config)
    languages, start_indices, counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(config.seed)
    network = Network.untrained(config.units, len(languages), rng)
    if len(languages):
        texts = Texts.of(sample["stretch"].combine_chunks())

        def compute_gradients() -> Network:
            labels = rng.integers(len(languages), size=config.batch)
            row_indices = start_indices[labels] + rng.integers(counts[labels])
            return network.gradients(
                _sample_windows(texts, row_indices, config.window, rng), labels
            )

        adam(network, compute_gradients, config.steps, config.rate)
    return LanguageModel(tuple(languages), network, config.window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, using only its full text; see `LanguageModel.predict`.

    Duplicate rows and rows with a null ``doc_id`` are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    return docs.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where a known language scores at least ``min_score``, preserving all columns.

    If the model had no training data, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(whole_text("text").rlike(_LETTER_PATTERN))
    prediction = model.predict("text")
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _sample_training_data(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect ``lang`` and a snippet (``stretch``) for each language's lowest-hash rows, sorted by language and rank.

    Label counts determine a per-language hash threshold for pre-filtering, so only about twice the
    requested number of rows is shuffled, regardless of how many rows a language has.
    """
    labelled_docs = docs.select(
        F.col("lang").cast("string"), whole_text("text").alias("text"), "doc_id"
    ).dropna(subset="lang")
    counts = dict(
        labelled_docs.groupBy("lang").count().limit(config.max_languages + 1).collect()
    )
    if len(counts) > config.max_languages:
        raise ValueError(
            f"the documents have more than max_languages={config.max_languages} languages"
        )
    lang_row_count = F.from_json(F.lit(json.dumps(counts)), "map<string, long>")[
        F.col("lang")
    ]
    hashed_docs = labelled_docs.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 1)
    )
    is_candidate = (
        F.col("lot") / 2.0**63 * lang_row_count
        < _OVERSAMPLING * config.rows_per_language
    )

    num_starts = F.greatest(F.length("text") - config.characters_per_row + 1, F.lit(1))
    snippet = F.substring(
        "text", F.pmod("lot", num_starts).cast("int") + 1, config.characters_per_row
    )
    candidates = hashed_docs.filter(
        is_candidate & F.col("text").rlike(_LETTER_PATTERN)
    ).select("lang", "lot", snippet.alias("stretch"))
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )
    sample = ranked.filter(F.col("rank") <= config.rows_per_language).toArrow()
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _sample_windows(
    texts: Texts, row_indices: np.ndarray, window_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample one window per selected row. A third are truncated and padded to mimic a text's final window."""
    text_lengths = np.diff(texts.offsets)[row_indices]
    lengths = np.minimum(
        np.minimum(text_lengths, window_size),
        rng.integers(1, 3 * window_size, len(row_indices)),
    )
    starts = texts.offsets[row_indices] + rng.integers(text_lengths - lengths + 1)
    positions = np.arange(window_size)[:, None]
    return np.where(
        positions < lengths,
        texts.data.take(starts + positions, mode="clip").astype(np.int16),
        PADDING,
    )
