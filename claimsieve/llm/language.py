"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by binding its letter
vectors: each is rotated by its position in the trigram, and the three are multiplied. A text's
profile is the sum (bundle) of its trigram vectors, and a language's prototype is the sum of its
training profiles. A text is assigned the language whose prototype has the highest cosine
similarity to its profile.

Trigrams are extracted from lowercased words padded with a space on either side. Digits and
punctuation are treated as word separators.
"""

import hashlib
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    isnotnull,
    lit,
    posexplode,
    regexp_count,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from claimsieve.llm.corpus import (
    project,
    restore_columns,
    with_temp_columns,
    valid_utf8_text,
)

UNDETERMINED = "und"

# Exceeds the number of language codes. Caps the size of the model broadcast to every executor.
_MAX_LANGUAGES = 10_000

_LETTER = r"\p{L}"

# A text with up to this many letters can score 0 for its own language by chance.
_INFORMATIVE_LETTERS = 16

# These limits bound per-task array sizes and keep sums exact in float32.
_TEXTS_PER_BATCH = 64
_CHARS_PER_BATCH = 2**19
_TRIGRAMS_PER_BATCH = 1024


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as profiles. Letter vectors are derived from the seed rather than stored."""

    dimensions: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 8:
            raise ValueError("dimensions must be a multiple of 8, and at least 64")

    def bundle(self, texts: Iterable[tuple[int, str]], num_profiles: int) -> np.ndarray:
        """Sum the trigram vectors of each `(profile_id, text)` pair into that profile."""
        profiles = np.zeros((num_profiles, self.dimensions), np.int64)
        for chunks in _chunk_texts(texts):
            symbols, trigrams, profile_ids, counts = _count_trigrams(
                chunks, num_profiles
            )
            rotations = self._rotated_letters(symbols)
            unique_trigrams, trigram_idx = np.unique(trigrams, return_inverse=True)
            for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_BATCH):
                batch = unique_trigrams[start : start + _TRIGRAMS_PER_BATCH]
                entries = slice(
                    *np.searchsorted(trigram_idx, [start, start + len(batch)])
                )
                weights = np.zeros((num_profiles, len(batch)), np.float32)
                weights[profile_ids[entries], trigram_idx[entries] - start] = counts[
                    entries
                ]
                first, second, third = np.unravel_index(batch, (len(symbols),) * 3)
                # A set bit represents -1, so XOR is equivalent to multiplication.
                bound = rotations[2][first] ^ rotations[1][second] ^ rotations[0][third]
                negatives = weights @ np.unpackbits(bound, axis=1).astype(np.float32)
                profiles += (weights.sum(axis=1, keepdims=True) - 2 * negatives).astype(
                    np.int64
                )
        return profiles

    def _rotated_letters(self, symbols: Sequence[str]) -> list[np.ndarray]:
        hashers = [
            hashlib.shake_128(f"{self.seed} {symbol}".encode()) for symbol in symbols
        ]
        bits = b"".join(hasher.digest(self.dimensions // 8) for hasher in hashers)
        letter_vectors = np.frombuffer(bits, np.uint8).reshape(len(symbols), -1)
        return [np.roll(letter_vectors, shift, axis=1) for shift in range(3)]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Nearest-prototype classifier with one row of `prototypes` per language, sorted by name."""

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, encoder: ProfileEncoder = ProfileEncoder()
    ) -> "LanguageModel":
        """Train on the full text of all rows with non-null `text` and `lang`, including duplicates.

        Each task pre-aggregates its rows, so only partial sums are shuffled. The sums are integers,
        so the model is independent of partitioning. With no labelled rows, the model has no
        languages. Raises ValueError if `lang` has more than 10,000 distinct values, because every
        executor must hold the model in memory.
        """
        labelled = docs.filter(isnotnull("lang") & isnotnull("text"))
        labelled = project(
            labelled, lang=col("lang").cast("string"), text=valid_utf8_text()
        )
        partial_sums = labelled.mapInArrow(
            lambda batches: _bundle_by_language(batches, encoder),
            "lang string, sums array<long>",
        )
        table = (
            partial_sums.select("lang", posexplode("sums").alias("dimension", "sum"))
            .groupBy("lang", "dimension")
            .agg(F.sum("sum").alias("sum"))
            .groupBy("lang")
            .agg(
                sort_array(collect_list(struct("dimension", "sum")))["sum"].alias(
                    "sums"
                )
            )
            .orderBy("lang")
            .limit(_MAX_LANGUAGES + 1)
            .toArrow()
        )
        if table.num_rows > _MAX_LANGUAGES:
            raise ValueError(
                f"lang has over {_MAX_LANGUAGES} values, so it is not a language"
            )
        prototypes = (
            pc.list_flatten(table["sums"]).to_numpy().reshape(-1, encoder.dimensions)
        )
        return cls(encoder, tuple(table["lang"].to_pylist()), prototypes)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Append `lang_pred` and `score`, its cosine similarity with negatives clipped to 0.

        Only `text` is read, without truncation. Null texts and texts without letters get `und` and
        a score of 0, as do all texts if the model has no languages. Ties are broken by language
        name. Duplicate rows each get a result, and empty input returns no rows. All input columns
        are preserved, except that the two output columns overwrite any with the same name.
        """
        encoder = self.encoder
        labels = np.array([*self.languages, UNDETERMINED], object)
        prototypes = docs.sparkSession.sparkContext.broadcast(
            _normalize_rows(self.prototypes)
        )

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            indices, scores = _nearest_prototypes(texts, encoder, prototypes.value)
            fields = [pa.array(labels[indices], pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        rows = with_temp_columns(
            docs, found=predict.asNondeterministic()(valid_utf8_text())
        )
        return restore_columns(
            rows, docs, lang_pred=col("found.lang_pred"), score=col("found.score")
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.1) -> DataFrame:
        """Filter out rows whose text is clearly not in a known language; others are unchanged.

        Texts without letters are dropped. Long texts are dropped if they score below `min_score`,
        which defaults to six standard deviations of an unrelated text's chance score in 4,096
        dimensions. Short texts are noisier samples, so the threshold is lowered by a margin
        inversely proportional to the square root of the letter count; a word or two is never
        enough to reject a text. A model with no languages only drops texts without letters.
        """
        has_letter = valid_utf8_text().rlike(_LETTER)
        if not self.languages:
            return docs.filter(has_letter)
        scored = self.identify(
            with_temp_columns(docs.filter(has_letter), text=col("text"))
        )
        letter_count = regexp_count(valid_utf8_text(), lit(_LETTER))
        margin = min_score * sqrt(try_divide(lit(_INFORMATIVE_LETTERS), letter_count))
        # The first condition short-circuits, skipping the letter count for nearly all texts.
        is_known = (col("score") >= min_score) | (col("score") >= min_score - margin)
        return restore_columns(scored.filter(is_known), docs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new path for use on other corpora. Requires at least one language."""
        if not self.languages:
            raise ValueError("the model has learned no language")
        seeds = [self.encoder.seed] * len(self.languages)
        table = pa.table(
            {"lang": self.languages, "seed": seeds, "sums": list(self.prototypes)}
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        columns = spark.read.parquet(path).toArrow().sort_by("lang").to_pydict()
        sums = np.array(columns["sums"])
        return cls(
            ProfileEncoder(sums.shape[1], columns["seed"][0]),
            tuple(columns["lang"]),
            sums,
        )


def _chunk_texts(texts: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Yield size-bounded batches of text chunks, each with one context character at both ends."""
    batch, batch_chars = [], 0
    for profile_id, text in texts:
        padded = f" {text} "
        for start in range(0, len(text), _CHARS_PER_BATCH):
            batch.append((profile_id, padded[start : start + _CHARS_PER_BATCH + 2]))
            batch_chars += len(batch[-1][1])
            if batch_chars >= _CHARS_PER_BATCH:
                yield batch
                batch, batch_chars = [], 0
    if batch:
        yield batch


def _count_trigrams(chunks: list[tuple[int, str]], num_profiles: int) -> tuple:
    """Return the distinct symbols, then trigram ids, profile ids and counts sorted by trigram."""
    profile_ids, texts = zip(*chunks)
    lengths = np.array([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    used_codes = np.flatnonzero(np.bincount(code_points))
    symbols, inverse = np.unique(
        [_normalize_char(chr(code)) for code in used_codes], return_inverse=True
    )
    code_to_symbol = np.zeros(used_codes[-1] + 1, np.int64)
    code_to_symbol[used_codes] = inverse
    symbol_ids = code_to_symbol[code_points]
    is_centre = (symbols != " ")[symbol_ids]
    is_centre[lengths.cumsum() - 1] = is_centre[lengths.cumsum() - lengths] = False
    trigrams = (symbol_ids[:-2] * len(symbols) + symbol_ids[1:-1]) * len(
        symbols
    ) + symbol_ids[2:]
    keys = trigrams * num_profiles + np.repeat(profile_ids, lengths)[1:-1]
    keys, counts = np.unique(keys[is_centre[1:-1]], return_counts=True)
    return symbols, *np.divmod(keys, num_profiles), counts


def _normalize_char(character: str) -> str:
    """Lowercase a letter or combining mark (needed by many scripts); otherwise return a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _bundle_by_language(
    batches: Iterator[pa.RecordBatch], encoder: ProfileEncoder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            sums = encoder.bundle(((0, text.as_py()) for text in texts), 1)
            yield pa.record_batch({"lang": [language.as_py()], "sums": list(sums)})


def _nearest_prototypes(
    texts: pa.Array, encoder: ProfileEncoder, prototypes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each text's nearest prototype (-1 if none) and its score."""
    indices = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    for start in range(0, len(texts) if len(prototypes) else 0, _TEXTS_PER_BATCH):
        batch = texts.slice(start, _TEXTS_PER_BATCH).to_pylist()
        similarities = (
            _normalize_rows(encoder.bundle(enumerate(batch), len(batch))) @ prototypes.T
        )
        rows_with_letters = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in batch]
        )
        similarities = similarities[rows_with_letters].round(12)
        indices[start + rows_with_letters] = similarities.argmax(axis=1)
        scores[start + rows_with_letters] = similarities.max(axis=1).clip(0, 1)
    return indices, scores


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
