"""Turn raw documents into training windows: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the previous stage's output. Results are checkpointed to shared storage, so
losing an executor recomputes at most part of one stage. With ``--work FOLDER``, an interrupted job
resumes after its last completed stage.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quayside.llm import jaccard, line_dedup, mixing, quality, queries
from quayside.llm.scratch import store, load_or_materialize, fingerprint_table
from quayside.runtime import build_session


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``docs``. Null and blank texts are dropped."""
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document. Rows left empty are retained."""
    deduped_df = line_dedup.deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster. Empty texts are not clustered."""
    return jaccard.keep_one_per_group(docs, width=5, threshold=0.75)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Empty texts are dropped."""
    return mixing.mix(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, packing every upsampled copy."""
    return queries.pieces_with_checksums(docs)


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``.

    Extra columns pass through until packing. Empty input produces empty output.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def resume(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like :func:`run`, but persist each stage's output in ``work`` and skip completed stages.

    Outputs are keyed by a fingerprint of the input files, so a changed corpus is fully reprocessed.
    Use a new directory after changing a stage. Nothing in ``work`` is ever deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    run_dir = f"{work}/{fingerprint_table(docs)}"
    for name, stage in STAGES:
        docs = load_or_materialize(
            spark, f"{run_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument("--work", help="a shared folder that keeps each stage's result")
    args = parser.parse_args()
    job = partial(resume, work=args.work) if args.work else run
    job(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
