"""Turn the documents table into a training mix, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps; the last one returns
the mix. ``run`` writes every stage's result before the next reads it, so a lost executor costs
a reread at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.llm.decontaminate import contaminated
from sensorkit.llm.exact_dedup import exact_duplicates
from sensorkit.llm.language_id import identify_language, train_language_model
from sensorkit.llm.mixing import mix_sources, mixed_documents
from sensorkit.llm.near_dedup import near_duplicates
from sensorkit.llm.tables import read_table, stored, text_key


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters go."""
    model = train_language_model(docs)
    return identify_language(docs, model).where("accepted").select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, ignoring white space."""
    return exact_duplicates(docs).where("kept").select("row.*")


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return _matching(docs, near_duplicates(docs).where("kept"), "left_semi")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items, literal or re-parameterised."""
    return _matching(docs, contaminated(docs, read_table(spark, sf_dir, "benchmark")), "left_anti")


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights; ``pass`` counts a document's repetitions."""
    return mixed_documents(docs, mix_sources(docs))


def _matching(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Semi or anti join by id and text."""
    found = found.select(F.struct("doc_id", "text_key").alias("found"))
    return docs.join(found, (text_key("text") == F.col("found.text_key"))
                     & docs["doc_id"].eqNullSafe(F.col("found.doc_id")), how)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_contents),
    ("decontamination", uncontaminated),
    ("mixing", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
