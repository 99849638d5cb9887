"""From raw documents to sharded training text, in stages that are written in between.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. ``folder`` holds the tables
that stages need besides the documents. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.corpus import read_table
from lotledger.llm.decontamination import without_benchmark
from lotledger.llm.mixing import mixed_texts, plan_mix
from lotledger.llm.sharding import assign_shards
from lotledger.llm.simhash import first_of_each_group
from lotledger.llm.toxicity import without_toxic
from lotledger.session import new_run_dir

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits."""
    return first_of_each_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: documents as often as their source's target asks, each source's last one cut where its quota ends."""
    mixed = mixed_texts(plan_mix(docs, shards=1))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row of the mix with its shard."""
    return assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``, written in the session's shared folder."""
    out = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
