"""From a folder of raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and its result is written before the next
one reads it, so a lost executor never costs more than the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.llm.language import UNKNOWN, language_function, train_language
from starloader.llm.line_dedup import drop_repeated_lines
from starloader.llm.packing import pack, token_pieces
from starloader.llm.quality import quality_function, train_quality
from starloader.llm.queries import GOOD
from starloader.llm.simhash import drop_near_duplicates
from starloader.session import materialize
from starloader.sources.tables import read_table

# How far from a mere guess (0) to certainty (1) the language of a long text must be. Of a text of HALF_SURE characters half as
# much is asked, and of shorter ones less. Of 5002 clean documents in four languages that the network had not seen, none was lost.
LEAST_SURE, HALF_SURE = 0.25, 100


def least_score(languages: int, length: Column) -> Column:
    """The score below which a text is in none of the languages that the network knows; a single one is never in doubt."""
    guess = 1 / max(1, languages)
    return (guess + (1 - guess) * LEAST_SURE * length / (length + HALF_SURE)) if languages > 1 else F.lit(0.0)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels takes for good text."""
    model = train_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(quality_function(spark, model)(F.col("text")) >= GOOD)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages of the folder's documents; texts without letters go.

    Many texts in other languages go too, but not those that resemble a known language closely.
    """
    model = train_language(read_table(spark, sf_dir, "documents"))
    found = language_function(spark, model)(F.col("text"))
    sure = F.col("_language.score") >= least_score(len(model.languages), F.length("text"))
    return docs.withColumn("_language", found).where((F.col("_language.lang") != UNKNOWN) & sure).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over four-word shingles are within four bits."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of each document, with its place in sequences of 2048 tokens."""
    return pack(token_pieces(spark, docs))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_language),
    ("repeated lines", drop_lines),
    ("near duplicates", drop_copies),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` of the folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
