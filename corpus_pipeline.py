"""From raw documents to packed training sequences.

Toxic documents are dropped, one document of each near-duplicate group
stays, personal data is masked, and what is left is packed into sequences.
Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.jobs import learn_toxicity, read_table
from lotwise.llm.packing import pack_documents
from lotwise.llm.personal_data import mask_personal_data
from lotwise.llm.simhash import keep_one_per_group
from lotwise.llm.toxicity import THRESHOLD
from lotwise.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model accepts."""
    return docs.filter(learn_toxicity(spark, docs, sf_dir).score(F.col("text")) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal SimHash fingerprints."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=3)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data inside the texts; all documents stay."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal all texts to training sequences; spans refer to the texts of the stage before."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; stages are kept as Parquet below the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
