"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the columns of
`documents`. Each output is materialized to shared storage before the next stage reads it, so losing
an executor only requires rerunning that executor's tasks.

The first stage drops null and empty texts. Null IDs, languages and sources pass through, as do
extra columns. Texts are never truncated. Duplicate rows are reduced to one, and ties between
identical lines or texts are broken by the lowest ID. Empty input produces empty output.
"""

import argparse
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from claimsieve import build_session
from claimsieve.llm.corpus import (
    read_corpus_table,
    restore_columns,
    with_temp_columns,
    materialize_and_clean_up,
    word_count,
)
from claimsieve.llm.language import LanguageModel
from claimsieve.llm.line_dedup import remove_repeated_lines
from claimsieve.llm.mixing import SourceMixture, cycled_weights
from claimsieve.llm.packing import assemble_sequences, cut_documents, place_pieces
from claimsieve.llm.simhash import drop_near_duplicates
from claimsieve.sources.folders import Folder

_LANGUAGE_MODEL_FILE = "language_model.parquet"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not in a known language.

    Loads the `LanguageModel` from `language_model.parquet` in `sf_dir` if present, otherwise fits
    one on the `lang` labels. If neither is available, documents are not filtered by language.
    """
    if _LANGUAGE_MODEL_FILE in Folder(spark, sf_dir).names():
        return LanguageModel.load(
            spark, f"{sf_dir}/{_LANGUAGE_MODEL_FILE}"
        ).keep_identified(docs)
    model = LanguageModel.fit(docs)
    if not model.languages:
        warnings.warn(
            "no document has a lang, so none is dropped for its language", stacklevel=2
        )
    return model.keep_identified(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and recompute `n_chars`."""
    cleaned = remove_repeated_lines(
        with_temp_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    return restore_columns(
        cleaned, docs, text=col("text"), n_chars=length("text").cast("long")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that per-source word counts follow the cyclic weights 1, 2, 3, 1, ..."""
    return SourceMixture(
        docs, word_count(), cycled_weights(docs), max_repeats=3
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 1,024-token sequence."""
    return place_pieces(cut_documents(docs, window=1024), window=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""

    def run_stages(stages: list) -> DataFrame:
        """Run stages recursively, so each stage's input is deleted once its output is materialized."""
        if not stages:
            return read_corpus_table(spark, sf_dir)
        *upstream_stages, (_, stage_fn) = stages
        return materialize_and_clean_up(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its padded training sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
