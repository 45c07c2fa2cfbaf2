"""From raw documents to piece ids for training a language model, in five stages.

Each stage takes the documents that the one before it kept.  Results are
written between stages, so a stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import read_table, tokenizer_path, workspace
from roastline.llm.contamination import remove_contaminated
from roastline.llm.encoding import Encoder, encode_texts
from roastline.llm.language import UNDETERMINED, identify_languages, learn_languages, with_words
from roastline.llm.secret_scan import redact_secrets
from roastline.llm.simhash import near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter of any language, also when none could be learned; ``lang`` stays as given."""
    model = learn_languages(docs, tokenizer_path("piece_bpe_32k.model"))
    kept = identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED) if model.languages else with_words(docs)
    return kept.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and documents without an id.

    Rows that share an id are documents of their own: if several in a group
    have its smallest id, one of them stays.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    # Stored, because another run of the scan may number the rows differently.
    rows = workspace(docs, "near-copies").stage(numbered, "rows")
    known = rows.where("doc.doc_id IS NOT NULL").select("row", "doc.doc_id", "doc.text")
    copies = near_duplicates(known, doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    first = copies.join(known.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    kept = rows.join(first.select("first.row", F.lit(True).alias("stays")), "row", "left")
    return kept.where("stays OR doc.doc_id IS NULL").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and correct the number of characters."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids``, the ids of each text in a public SentencePiece vocabulary."""
    return encode_texts(docs, Encoder(tokenizer_path("piece_bpe_32k.model")))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("piece ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    space = workspace(docs, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.stage(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
