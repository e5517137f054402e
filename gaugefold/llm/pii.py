"""Detection and masking of personally identifiable information (PII).

Regex patterns detect unambiguous PII. A conditional random field (CRF) adds PII that depends on context:
a name after a title, a street address, a password value, a date of birth. It uses word shapes and a few
cue words rather than a vocabulary, so a small labelled dataset is enough to train it.
"""

import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.llm.crf import FIRST_FEATURE, UNSEEN_FEATURE, Chain, Field
from gaugefold.llm.pii_patterns import (
    PATTERN_KINDS,
    PREFILTER_BYTES,
    Span,
    pattern_spans,
)
from gaugefold.llm.texts import (
    WHITE_SPACE,
    Texts,
    WordCache,
    Words,
    lengths_to_offsets,
    map_texts,
    whole_text,
)

TAGGED_KINDS = ("name", "address", "secret", "local_phone", "id_number", "birth_date")
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

_SEPARATORS = WHITE_SPACE + b'="<>[]{}'
_TRAILING_PUNCTUATION = ".,;:!?'"
_FEATURES_PER_WORD = 5

# English, German, French and Spanish context words that signal PII or a likely false positive, by category.
_CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "name": "name nom nombre",
    "street": "street avenue road lane boulevard drive straße rue calle avenida",
    "secret": "password passwd pwd passwort contraseña token secret api_key apikey access_token secret_key",
    "phone": "phone call tel telefon téléphone teléfono fax mobile",
    "id": "ssn passport iban account",
    "birth": "born birth birthday dob geboren nacido nacida",
    "checksum": "commit revision checksum hash md5 sha1 sha256",
}
_CUE_BY_WORD = {
    word: cue for cue, words in _CUE_WORDS.items() for word in words.split()
}
# Access key prefixes of widely used services.
_ACCESS_KEY_PATTERN = re.compile(r"(?:AKIA|gh[opsu]_|sk-|xox[bp]-)[A-Za-z0-9_-]{16}")


def word_features(word: str) -> tuple[str, ...]:
    """Return a word's shape, character classes with length bucket, digit layout, cue and trailing punctuation."""
    stripped = word.rstrip(_TRAILING_PUNCTUATION)
    punctuation_feature = f"mark {word[len(stripped) :][-1:]}"
    if _ACCESS_KEY_PATTERN.match(stripped):
        return "shape key", "length key", "digits", "cue key", punctuation_feature
    layout = "".join(
        "9" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c
        for c in stripped
    )
    shape = "".join(symbol for symbol, _ in groupby(layout))
    char_classes = "".join(symbol for symbol in "Xx9" if symbol in shape)
    is_code = char_classes in ("X9", "x9", "Xx9") and len(shape) > 2
    cue = _CUE_BY_WORD.get(stripped.lower())
    return (
        f"shape {'code' if is_code else shape if len(shape) <= 5 else 'mixed'}",
        f"length {char_classes} {min(len(stripped), 32).bit_length()}",
        f"digits {layout}" if char_classes == "9" else "digits",
        f"cue {cue} {layout[0]}" if cue else "no cue",
        punctuation_feature,
    )


def _build_chain(
    texts: Texts, words: Words, cache: WordCache, get_feature_id: Callable[[str], int]
) -> Chain:
    """Build a CRF chain of feature ids for a batch of words. Words with identical features share one feature row."""

    def encode_features(new_words: list[bytes]) -> Iterator[bytes]:
        return (
            array("i", map(get_feature_id, word_features(word.decode()))).tobytes()
            for word in new_words
        )

    tokens = Texts(
        texts.data[~texts.is_one_of(_SEPARATORS)],
        lengths_to_offsets(words.ends - words.starts),
    )
    packed, positions = cache.look_up(tokens, encode_features)
    encoded = packed.dictionary_encode()
    features = (
        Texts.of(encoded.dictionary).data.view(np.int32).reshape(-1, _FEATURES_PER_WORD)
    )
    return Chain.of(encoded.indices.take(positions).to_numpy(), features, words.offsets)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with the PII kind of each label (starting at 1) and a mapping of feature names to ids."""

    field: Field
    kinds: tuple[str, ...]
    features: Mapping[str, int]

    def spans(self, strings: pa.Array, cache: WordCache) -> list[list[Span]]:
        """Return each text's pattern matches followed by its CRF spans, each ordered by kind and start.

        A CRF span is included only if it covers a letter or digit that no pattern matched.
        """
        texts = Texts.of(strings)
        results: list[list[Span]] = [[] for _ in range(len(strings))]
        prefilter_offsets = np.searchsorted(
            np.flatnonzero(texts.is_one_of(PREFILTER_BYTES)), texts.offsets
        )
        for row in np.flatnonzero(np.diff(prefilter_offsets)):
            results[row] = pattern_spans(strings[row].as_py())
        for row, tagged in groupby(self._tagged(texts, cache), itemgetter(0)):
            unmatched = list(strings[row].as_py())
            for _, start, end in results[row]:
                unmatched[start:end] = " " * (end - start)
            results[row] += sorted(
                span
                for _, span in tagged
                if any(map(str.isalnum, unmatched[span.start : span.end]))
            )
        return results

    def _tagged(self, texts: Texts, cache: WordCache) -> Iterator[tuple[int, Span]]:
        """Yield ``(row, span)`` for each run of words with the same PII label, excluding trailing punctuation."""
        words = texts.words(_SEPARATORS)
        labels = self.field.decode(
            _build_chain(
                texts,
                words,
                cache,
                lambda name: self.features.get(name, UNSEEN_FEATURE),
            )
        )
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.offsets)
        continuation_bytes = np.flatnonzero(texts.data >> 6 == 2)
        for run in np.flatnonzero(labels[boundaries[:-1]]):
            row = np.searchsorted(words.offsets, boundaries[run], "right") - 1
            byte_start = words.starts[boundaries[run]]
            byte_end = words.ends[boundaries[run + 1] - 1]
            continuation_counts = np.searchsorted(
                continuation_bytes, [texts.offsets[row], byte_start]
            )
            start = int(
                byte_start
                - texts.offsets[row]
                - (continuation_counts[1] - continuation_counts[0])
            )
            value = (
                texts.data[byte_start:byte_end]
                .tobytes()
                .decode()
                .rstrip(_TRAILING_PUNCTUATION)
            )
            yield row, Span(
                self.kinds[labels[boundaries[run]] - 1], start, start + len(value)
            )


def train_tagger(
    examples: DataFrame, max_rows: int = 5000, max_characters: int = 2000
) -> Tagger:
    """Train a tagger on a DataFrame of ``text`` and ``spans`` (``kind``, ``start``, ``end`` in code points).

    Samples up to ``max_rows`` rows by hash from texts of at most ``max_characters``. Null texts are skipped,
    and a null ``spans`` array is treated as empty. Spans that are null, empty or have a null field are ignored.
    Kinds detected by regex patterns are not learned.
    """

    def is_valid_span(span: Column) -> Column:
        return (
            span["kind"].isNotNull()
            & (span["start"] >= 0)
            & (span["start"] < span["end"])
        )

    short_examples = examples.filter(F.length("text") <= max_characters)
    cleaned = short_examples.select(
        whole_text("text").alias("text"),
        F.filter("spans", is_valid_span).alias("spans"),
    )
    sample = cleaned.orderBy(F.xxhash64("text", "spans")).limit(max_rows).toArrow()
    strings = sample["text"].combine_chunks()
    annotations = [spans or () for spans in sample["spans"].to_pylist()]
    kinds = tuple(
        sorted(
            {span["kind"] for spans in annotations for span in spans}
            - set(PATTERN_KINDS)
        )
    )

    texts = Texts.of(strings)
    byte_labels = np.zeros(len(texts.data), np.int64)
    for offset, text, spans in zip(texts.offsets, strings.to_pylist(), annotations):
        for span in (span for span in spans if span["kind"] in kinds):
            start, end = (
                offset + len(text[: span[boundary]].encode())
                for boundary in ("start", "end")
            )
            byte_labels[start:end] = kinds.index(span["kind"]) + 1

    features: dict[str, int] = {}
    words = texts.words(_SEPARATORS)
    cache = WordCache(examples.sparkSession)
    chain = _build_chain(
        texts,
        words,
        cache,
        lambda name: features.setdefault(name, FIRST_FEATURE + len(features)),
    )
    labels = np.maximum.reduceat(byte_labels, words.starts)
    return Tagger(Field.fit(chain, labels, len(kinds) + 1), kinds, features)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in code points) per row; see `Tagger.spans`.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and null ids each get
    a result, other columns are ignored, and empty input produces empty output.
    """
    cache = WordCache(docs.sparkSession)
    return_type = "array<struct<kind string, start long, end long>>"
    spans = map_texts(
        lambda strings: pa.array(tagger.spans(strings, cache), SPANS_TYPE),
        return_type,
        "text",
    )
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. Texts without spans, including nulls, are unchanged.
    """
    cache = WordCache(docs.sparkSession)

    def mask_batch(strings: pa.Array) -> pa.Array:
        row_spans = enumerate(tagger.spans(strings, cache))
        return pa.array(
            [
                mask_spans(strings[row].as_py(), spans) if spans else None
                for row, spans in row_spans
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(map_texts(mask_batch, "string", "text"), "text")
    )


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each group of overlapping spans with a placeholder for the earliest span's kind (longest on ties)."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
