"""Predefined queries over a directory with the `documents`, `labels` and `embeddings` tables."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from claimsieve.llm.chat import (
    format_conversations,
    concat_segments,
    extract_loss_texts,
    parse_turns,
)
from claimsieve.llm.corpus import null_to_empty, read_corpus_table, word_count
from claimsieve.llm.divergence import source_divergences
from claimsieve.llm.exact_dedup import exact_duplicate_groups
from claimsieve.llm.hard_negatives import mine_hard_negatives
from claimsieve.llm.language import LanguageModel
from claimsieve.llm.line_dedup import remove_repeated_lines
from claimsieve.llm.mixing import SourceMixture, cycled_weights
from claimsieve.llm.packing import cut_documents, place_pieces
from claimsieve.llm.residual_packing import pack_hierarchically, split_documents
from claimsieve.llm.simhash import near_duplicate_groups
from claimsieve.llm.topk import quantize, top_inner_products
from claimsieve.llm.toxicity import ToxicityModel
from claimsieve.sources.workspace import materialize

# Reference implementations for tests, covering the queries expressible in plain DuckDB SQL.
SQL_FOLDER = Path(__file__).parent / "sql"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, with counts of removed lines."""
    deduplicated = remove_repeated_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", "exact_lines_removed", "near_lines_removed"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the document to keep and the text's SHA-256."""
    digest = sha2(null_to_empty("text"), 256).alias("text_sha256")
    return exact_duplicate_groups(read_corpus_table(spark, data_dir), digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with source weights cycling 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    decisions = SourceMixture(
        doc_sizes, col("size"), cycled_weights(doc_sizes)
    ).decisions()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the `held_out` third from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = ToxicityModel().fit(docs, labels.filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and its placement in 1,024-token sequences."""
    pieces = cut_documents(read_corpus_table(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences and each source's distinctive terms, per language."""
    return source_divergences(read_corpus_table(spark, data_dir))


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's placement after hierarchical packing into sequences of <= 1,024 tokens."""
    pieces = split_documents(read_corpus_table(spark, data_dir))
    return pack_hierarchically(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives, with ten hard negatives each, for each embedding id divisible by 100."""
    vectors = embeddings.select(
        "vec_id", "label", quantize(col("embedding")).alias("vector")
    )
    return mine_hard_negatives(vectors.filter(col("vec_id") % 100 == 0), vectors)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning sizes and digests of the turns and loss text."""
    loss_text = array_join(extract_loss_texts(col("text"), col("loss_spans")), "")
    conversations = concat_segments(
        format_conversations(turns).withColumn("loss", loss_text), "text", "loss"
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return conversations.withColumn("turns", parse_turns(col("text"))).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `of` is `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
