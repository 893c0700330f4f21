"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See each stage's underlying operator for how it handles nulls, duplicates and other edge
cases.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--tokenizer FILE]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.credentials import find_secrets, redact_secrets
from tillhouse.llm.language import filter_known_languages, learn_profiles
from tillhouse.llm.mixing import mix_sources, round_robin_weights
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import assemble_sequences, pack_documents, pack_sequences
from tillhouse.llm.queries import MIX_BUDGET, MIX_MAX_COPIES, MIX_WEIGHTS
from tillhouse.llm.tables import read_table
from tillhouse.llm.tokens import token_ids
from tillhouse.session import create_session
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.scratch import create_scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labeled in the corpus."""
    return filter_known_languages(docs, learn_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the lowest ID per group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that look real and appear in few sources. No documents are dropped."""
    return redact_secrets(docs, find_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to match the standard mix. A document sampled twice produces two identical rows."""
    return mix_sources(
        docs, round_robin_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_COPIES
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence, keeping copies of the same text in separate sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the chunk-to-sequence assignments.

    Each stage's output is checkpointed as Parquet under the stage name and read by the next stage. Without
    ``output_dir``, checkpoints last until the application exits. With it, stages already checkpointed there are
    skipped, so rerunning resumes an interrupted run, and new input documents require a new output directory.
    """
    checkpoint_dir = output_dir or create_scratch_folder(spark).path
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _read_or_compute(
            spark, checkpoint_dir, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline, assemble sequences from the redacted text, and write them to ``sequences``."""
    chunks_df = run(spark, sf_dir, output_dir)
    mixed_df = spark.read.parquet(f"{output_dir}/source_mix")
    return _read_or_compute(
        spark, output_dir, "sequences", partial(assemble_sequences, mixed_df, chunks_df)
    )


def write_token_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str, tokenizer_file: str
) -> DataFrame:
    """Run the pipeline, tokenize the mixed documents, and write the packed token IDs to ``token_sequences``."""
    tokens = token_ids(spark, tokenizer_file)
    run(spark, sf_dir, output_dir)
    mixed_df = spark.read.parquet(f"{output_dir}/source_mix")
    return _read_or_compute(
        spark, output_dir, "token_sequences", partial(pack_sequences, mixed_df, tokens)
    )


def _read_or_compute(
    spark: SparkSession, folder: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``folder/name``, computing it first if it does not exist.

    Output is written to a staging directory and moved to the final path only once it is complete.
    """
    fs = FileSystem(spark, folder)
    path = f"{folder}/{name}"
    if not fs.exists(path):
        with fs.new_folder(folder, "_writing") as staging_dir:
            compute().write.parquet(f"{staging_dir}/{name}")
            fs.move(f"{staging_dir}/{name}", path)
    return spark.read.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="where the result of each stage and the sequences are stored"
    )
    parser.add_argument(
        "--tokenizer",
        help="a JSON file of the tokenizers library; without one, sequences hold words",
    )
    arguments = parser.parse_args()
    if arguments.tokenizer:
        write_token_sequences(
            create_session(),
            arguments.data_dir,
            arguments.output_dir,
            arguments.tokenizer,
        )
    else:
        write_sequences(create_session(), arguments.data_dir, arguments.output_dir)
