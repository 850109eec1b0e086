"""Five-stage pipeline that turns raw documents into training shards.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Nulls, duplicate rows and extra columns are handled as documented by the operators in
`callgauge.llm`. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from callgauge.llm.decontamination import drop_contaminated
from callgauge.llm.language import drop_rejected, train_language_models
from callgauge.llm.mixing import mix_sources
from callgauge.llm.rows import read_documents
from callgauge.llm.sharding import Topology, assign_shards
from callgauge.llm.simhash import drop_near_duplicates
from callgauge.sources.tables import read_raw_table
from callgauge.sources.workspace import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID models on labelled rows; drop texts that match none or have no letters."""
    return drop_rejected(docs, train_language_models(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_raw_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the words."""
    return mix_sources(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a region, rack, shard and slot. Duplicate rows go to the same shard."""
    return assign_shards(docs, Topology.uniform())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result.

    Each stage's result is written as Parquet to a new subdirectory of `output` and read back by
    the next stage. `output` defaults to a unique path under the shared checkpoint directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output}/{name}")
    return docs
