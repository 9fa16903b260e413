"""Build training shards from raw documents: language ID, deduplication, decontamination, mixing and shuffling.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All
stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hostlens.llm.decontamination import flag_contamination
from hostlens.llm.frames import pack_row, unpack_row
from hostlens.llm.jaccard_join import drop_near_duplicates
from hostlens.llm.language_id import fit_language_identifier
from hostlens.llm.mixing import mix_sources
from hostlens.llm.queries import MIX_CONFIG, NUM_SHARDS
from hostlens.llm.sharding import shuffle_into_shards
from hostlens.llm.tables import read_corpus_table, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop any it rejects, such as those with no letters."""
    identified = fit_language_identifier(docs).identify(
        docs.select(pack_row(docs), "text")
    )
    return unpack_row(identified.filter(~col("rejected")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged = flag_contamination(
        docs.select(pack_row(docs), "text"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return unpack_row(flagged.filter(~col("contaminated")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to each source's target share of words. Upsampling produces duplicate rows."""
    return mix_sources(docs, MIX_CONFIG).documents


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the rows globally and assign each a ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the shared directory and read by the next stage.

    See each stage's operator for how it handles edge-case rows. An empty table produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
