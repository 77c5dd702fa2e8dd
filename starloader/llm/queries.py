"""The operators applied to the corpus tables of a folder, with short digests of long results."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.llm.ann import nearest
from starloader.llm.exact_dedup import exact_duplicates
from starloader.llm.language import language_function, train_language
from starloader.llm.line_dedup import drop_repeated_lines
from starloader.llm.packing import pack, token_pieces
from starloader.llm.piece_codec import id_array, worker_coder
from starloader.llm.quality import quality_function, train_quality
from starloader.llm.simhash import near_duplicate_groups
from starloader.llm.token_counts import token_counter
from starloader.llm.url_filter import Rule, judge_urls
from starloader.sources.tables import read_table

GOOD = 0.7  # the least quality score of a document worth keeping

URL_RULES = [Rule("com", "/", True), Rule("example.com", "/en/", False), Rule("www.example.com", "/en/", True),
             Rule("net", "/es/", False), Rule("net", "/fr/", False)]


def _part(column: str, parts: int) -> Column:
    """A fixed split of the rows into ``parts``, by the checksum of an id; NULL ids are in part 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")), F.lit(0)) % parts


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, learned from three quarters of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _part("doc_id", 4) == 2
    score = quality_function(spark, train_quality(docs, read_table(spark, folder, "labels").where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _part("doc_id", 3) == 1
    language = language_function(spark, train_language(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, how many of them other documents make needless, and a digest of the rest."""
    docs = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(spark, read_table(spark, folder, "documents"))
    placed = pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a sequence of 2048 tokens."""
    count = token_counter(spark)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), count(F.col("text")).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > 2048)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it is linked with."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's sentence pieces, and a digest of the text decoded from them."""
    coder = worker_coder(spark)

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            id_text = coder().encode(text.as_py())
            ids = id_array(id_text).tolist()
            rows.append((len(ids), sha256(id_text.encode()).hexdigest(), sha256(coder().decode(ids).encode()).hexdigest()))
        columns = list(zip(*rows)) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                           pa.array(columns[2], pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, folder, "documents").select("doc_id", digest(F.col("text")).alias("d")).select("doc_id", "d.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, and which one of the group stays."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", F.col("group_size").cast("long").alias("group_size"), "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page's URL, and the rule that says so, if one does."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")
