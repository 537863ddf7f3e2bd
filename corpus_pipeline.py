"""Five-stage pipeline that converts raw documents into token ids for a training corpus.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All but the
last return the retained documents with their input columns; the last tokenizes them. In every
stage, empty input produces empty output, extra columns never collide with those an operator
adds, and long texts are processed in full, using about 60 bytes of memory per input byte.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.byte_bpe import decode_tokens, encode_texts
from fxspark.llm.decontamination import drop_contaminated
from fxspark.llm.jaccard_join import drop_near_duplicates
from fxspark.llm.jobs import default_vocabulary, read_table, training_labels
from fxspark.llm.quality_classifier import drop_low_quality, fit_quality_model
from fxspark.llm.runtime import checkpoint_to_storage, text_bytes
from fxspark.llm.statistics import with_statistics
from fxspark.llm.substring_dedup import dedupe_passages
from fxspark.session import drop_materialized, temporary_steps


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-quality documents.

    Rows are scored independently, including those with null or duplicate ids. Null text is
    treated as empty, and a score of exactly 0.5 passes.
    """
    labels = training_labels(spark, sf_dir)
    labelled_docs = docs.join(labels.hint("shuffle_hash"), "doc_id", "left_semi")[
        "doc_id", "text"
    ]
    features = checkpoint_to_storage(with_statistics(labelled_docs).drop("text"))
    return drop_low_quality(docs, fit_quality_model(features, labels))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Null
    texts and texts without words never match and are retained. Rows with null ids are dropped;
    for duplicate ids, the row with the maximum text value is kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and drop documents whose words are all removed.

    Null, empty and short texts are unchanged. The first occurrence, ordered by id, is kept. Rows
    with null ids are dropped; for duplicate ids, the maximum text value is used.
    """
    return dedupe_passages(docs, window=20)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a ten-word span of a benchmark item, or an entire shorter item.

    Null and empty texts never match and are retained. Rows with null ids are dropped; for
    duplicate ids, the maximum text value is used.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and whether the ids decode to the text.

    All rows are tokenized, even with null or duplicate ids. Null and empty texts yield no tokens.
    """
    vocabulary = default_vocabulary()
    encoded_df = encode_texts(docs.select("doc_id", "text"), vocabulary)
    return decode_tokens(encoded_df, vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == text_bytes()).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_near_duplicate),
    ("substring_dedup", remove_repeats),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage.

    After each checkpoint, the stage's intermediate data and the previous checkpoint are deleted.
    At most two versions of the corpus are stored at once, and only the tokens remain at the end.
    """
    source_docs = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_steps() as retain:
            previous_docs, docs = docs, retain(
                checkpoint_to_storage(stage(spark, docs, sf_dir))
            )
        if previous_docs is not source_docs:
            drop_materialized(previous_docs)
    return docs
