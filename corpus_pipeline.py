"""From raw documents to encoded training text.

``STAGES`` names the steps in order. Each takes ``(spark, docs, sf_dir)`` and returns a DataFrame
that is written as Parquet and read again as the next step's ``docs``; all but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.llm import byte_pairs, mixing, quality_rules, repeated_passages, simhash, tables
from poststream.session import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = tables.read(spark, sf_dir, "labels", "doc_id", "quality")
    return quality_rules.assess(docs, quality_rules.fit_labeller(docs, labels)).where("kept").select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document holds; a text that is all repeats goes.

    Texts with nothing to remove stay as they are, line breaks included.
    """
    found = repeated_passages.without_repeats(docs).where("n_removed > 0").select("doc_id", "n_words", "n_removed", "kept")
    text = F.coalesce("kept", "text")
    whole = F.coalesce(F.col("n_removed") < F.col("n_words"), F.lit(True))
    cut = docs.join(found, "doc_id", "left").where(whole).withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents used as often as brings languages to their target shares; toxic and poor texts get no use."""
    labels = tables.read(spark, sf_dir, "labels", "doc_id", "quality", "toxic")
    copies = mixing.mix(docs, labels, mixing.TARGETS).where("copies > 0").select("doc_id", "copies")
    repeated = docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as packed little-endian 32-bit integers."""
    ranks = byte_pairs.read_ranks()
    encoded = docs.select("doc_id", "lang", "source", byte_pairs.encode("text", ranks).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("substring deduplication", cut_repeats),
    ("mixing to target weights", mix_domains),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in the folder ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents", *COLUMNS)
    for position, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{position}")
    return docs
