"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns. Null text is treated as empty, and empty
input produces empty output. Usage:

    spark-submit --py-files hoopline.zip corpus_pipeline.py <data_dir> <output>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm import decontamination, packing, pii, simhash, toxicity
from hoopline.llm.frames import store
from hoopline.llm.sampling import training_rows
from hoopline.llm.tables import read_corpus
from hoopline.llm.tokenizing import read_tokenizer_json
from hoopline.session import build_session
from hoopline.sources.scratch import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on the labelled documents in ``sf_dir``."""
    labels = training_rows(read_corpus(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(read_corpus(spark, sf_dir), labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-identical, identical and empty rows, keeping the lowest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` without dropping any rows."""
    return pii.mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents and return each piece's token ids, sequence and training step."""
    sequences = packing.pack_sequences(docs, read_tokenizer_json())
    pieces = packing.explode_pieces(sequences)
    steps = packing.balance_steps(sequences)
    return pieces.join(steps, "sequence_id").select(*pieces.columns, "step")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage writes Parquet to a new subdirectory of ``output`` named after the stage, which the
    next stage reads. ``output`` defaults to a path in the cluster's shared checkpoint directory.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
