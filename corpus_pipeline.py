"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on everything that the one
before it kept; all but the last return the columns of documents.  The result
of each is written as Parquet to the session's shared folder and read again,
so a lost executor costs no more than the stage at work.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.decontamination import find_items
from routewise.llm.language import UNKNOWN, fit_language_model, label_languages
from routewise.llm.packing import pack_documents
from routewise.llm.repeats import remove_repeats
from routewise.llm.similar_texts import link_similar_texts
from routewise.llm.tasks import join_small, settled
from routewise.session import fresh_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LANGUAGE_SCORE = 0.4             # mean of the words' best probabilities below which they are of no known language
PASSAGE_BYTES = 100              # shorter passages are common phrases


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return join_small(docs, settled(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or whose words are of no known language.

    Texts may switch languages.  If no document names its language, none is
    known, and only those without a letter are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.expr(r"text rlike '\\p{L}'")).select(COLUMNS)
    labelled = label_languages(docs, model)
    return _without(docs, labelled.where((F.col("lang_pred") == UNKNOWN) | (F.col("word_score") < LANGUAGE_SCORE)))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _without(docs, link_similar_texts(docs).where("component_id <> doc_id"))


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, in whole words; drop what is left empty."""
    cleaned = remove_repeats(docs, PASSAGE_BYTES, carry=("lang", "source"), whole_words=True).where("n_removed < n_bytes or n_bytes = 0")
    return (cleaned.select("doc_id", F.col("kept").cast("string").alias("text"), "carried.lang", "carried.source")
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the rest into training sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("new_passages", new_passages),
    ("no_benchmark", no_benchmark),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
