"""Filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage
except the last only filters rows and preserves the input schema. The first stage drops null or
empty text; later stages leave that handling to their operators. Rows with null or duplicate ids are
evaluated independently on their text, duplicate rows are collapsed by near-deduplication, and empty
input produces empty output.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stayfold.llm import (
    decontamination,
    piece_encoding,
    quality_rules,
    simhash,
    toxicity,
)
from stayfold.llm.corpus import read_table, resolve_tokenizer_path
from stayfold.session import build_session
from stayfold.sources.files import join
from stayfold.sources.scratch import resolve_output_dir, short_lived_results
from stayfold.sources.tables import Table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are quality outliers for their language and source."""
    return quality_rules.drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labeled subset."""
    lexicon = toxicity.learn_lexicon(docs, toxicity.load_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, lexicon)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and verify round-trip decoding."""
    return piece_encoding.encode_pieces(
        docs, resolve_tokenizer_path(piece_encoding.MODEL)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to a table that the next stage reads.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, join(output_root, name))
        if not stage_table.exists():
            with short_lived_results(spark):
                stage_table.publish(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
