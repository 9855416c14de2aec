"""Corpus jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the corpus tables as ``<name>.parquet``. Jobs apply one
operator to a whole table and derive compact, comparable columns (counts,
checksums, labels) from its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import quality
from lotwise.llm.embedding_dedup import embedding_groups
from lotwise.llm.filter_audit import audit_filters, judge_documents
from lotwise.llm.hilbert import category_level, hilbert_shards, magnitude_level
from lotwise.llm.packing import pack_documents
from lotwise.llm.personal_data import KINDS, find_personal_data
from lotwise.llm.prefix_forest import nearest_neighbours
from lotwise.llm.resampling import resample
from lotwise.llm.sentence_pieces import PieceModel, decode_tokens, default_model, encode_texts
from lotwise.llm.simhash import simhash_groups
from lotwise.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from lotwise.llm.url_filter import Rule, url_verdicts

SHARDS = 24
CURVE_BITS = 3

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by rules and redirect classes."""
    pages = read_table(spark, data_dir, "pages")
    return url_verdicts(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to shards that are compact in language, source and length.

    Shard row counts differ by one at most.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    levels = [category_level(F.col("lang"), CURVE_BITS), category_level(F.col("source"), CURVE_BITS),
              magnitude_level(F.col("n_chars"), CURVE_BITS)]
    return (hilbert_shards(sized, levels, CURVE_BITS, ["doc_id", "text_crc32", "size"], SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "curve"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: SimHash of 3-word shingles, links at 3 or fewer bits."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learn_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels of the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    score = learn_toxicity(spark, docs, data_dir).score(F.col("text"))
    return (docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to training sequences of 512 to 8192 words with little padding."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back.

    Only a text that itself holds the mark for a space does not come back.
    """
    model = PieceModel(default_model())
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return encoded.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), "tokens",
                          (decode_tokens(F.col("tokens"), model) == F.coalesce("text", F.lit(""))).alias("restored"))


def span_list(spans: Column) -> Column:
    """"kind:start:end" of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, rank: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("bigint")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per known format, their checksum, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [count_kind(F.col("base"), k).alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.sort_array(F.concat("base", "learned"))).alias("spans"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), least=0.93)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of each hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without the labels of the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").filter(~aside))
    return (docs.select("doc_id", aside.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, for all orders of the filters."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit_filters(judged, "ABCDE")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark texts preferred."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10, seed=2024)
