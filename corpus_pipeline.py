"""Filter, near-deduplicate and pack a raw corpus into training sequences.

Each stage consumes the output of the previous one. The toxicity and quality filters are trained
on the labelled documents in the corpus directory, regardless of what earlier stages dropped.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import packing
from cartlake.llm.corpus import table, load_training_tables
from cartlake.llm.expressions import temp_column_name
from cartlake.llm.quality_classifier import QUALITY_THRESHOLD, train_quality_classifier
from cartlake.llm.simhash import drop_near_duplicates
from cartlake.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from cartlake.llm.vocabularies import BYTE_BPE, tokenizer_file
from cartlake.runtime import as_scratch_table, ensure_parallelism
from cartlake.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold."""
    model = train_toxicity_model(*load_training_tables(spark, corpus_dir))
    score_col = temp_column_name("score")
    scored_df = model.score(ensure_parallelism(docs, "doc_id"), into=score_col)
    return scored_df.filter(F.col(score_col) < TOXICITY_THRESHOLD).drop(score_col)


def drop_low_quality(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that score below the quality threshold."""
    model = train_quality_classifier(*load_training_tables(spark, corpus_dir))
    score_col = temp_column_name("score")
    scored_df = model.score(ensure_parallelism(docs, "doc_id"), into=score_col)
    return scored_df.filter(F.col(score_col) >= QUALITY_THRESHOLD).drop(score_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    chunks = packing.split_into_pieces(packing.tokenize(docs, tokenizer_file(BYTE_BPE)))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids"))
    ).selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", deduplicate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet.

    The first three stages preserve all columns, including extra ones, and treat null text as
    empty. Duplicate rows collapse to one document, as do all blank texts. An empty corpus
    produces no chunks.
    """
    docs = table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs = as_scratch_table(stage(spark, docs, corpus_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.corpus)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
