from __future__ import annotations

import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from quayside.llm import queries, statements
from quayside.llm.scratch import store
from quayside.llm.tokens import Vocabulary
from tests.helpers import bag, make_df
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    make_documents,
    mutate_text,
    generate_low_quality_text,
    generate_prose,
    add_conflicting_columns,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.deduplicated_lines, statements.DEDUPLICATED_LINES_SQL),
        (queries.embedding_groups, statements.EMBEDDING_GROUPS_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        actual_df = query(spark, sample_folder)
        assert actual_df.columns == expected.columns
        assert bag(actual_df) == bag(expected.fetchall())


def test_packed_segment_checksums_match_token_ids(spark, sample_folder):
    texts = dict(
        queries.read_table(spark, sample_folder, "documents")[
            "doc_id", "text"
        ].collect()
    )
    vocabulary = Vocabulary.from_file()
    ids_by_doc = {
        doc_id: np.append(vocabulary.encode(text), 1).astype("<u4")
        for doc_id, text in texts.items()
    }
    segments = queries.packed_pieces(spark, sample_folder).collect()
    for segment in segments:
        token_ids = ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(token_ids),
            len(ids_by_doc[segment.doc_id]),
        )
    assert sum(segment.length for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.source_mix, "documents"),
        (queries.quality_scores, "documents"),
        (queries.license_findings, "documents"),
        (queries.url_verdicts, "pages"),
    ],
)
def test_report_has_one_row_per_input_row(spark, sample_folder, query, table):
    input_df = queries.read_table(spark, sample_folder, table)
    key_column = input_df.columns[0]
    assert bag(query(spark, sample_folder).select(key_column)) == bag(
        input_df.select(key_column)
    )


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = random.Random(1)
    footer = "\nThe same footer is on all of the pages."
    texts = [generate_prose(rng, 150) + footer for _ in range(60)]
    texts += [generate_low_quality_text(rng, kind) for kind in range(12)]
    texts += [None, "", texts[3], mutate_text(rng, texts[4].removesuffix(footer), 2)]
    texts += [generate_prose(rng, 20_000)]
    rows = [
        (i, text, None, ["a", "b", None][i % 3], None) for i, text in enumerate(texts)
    ]
    results = [
        add_conflicting_columns(
            make_df(DOCUMENT_SCHEMA, [*rows, rows[7]]), "keep", "n_lines", "copies"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], "")))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    filtered, line_deduped, doc_deduped, mixed, segments = (
        result.collect() for result in results[1:]
    )

    assert Counter(doc.doc_id for doc in filtered) == Counter(
        [*range(60), 7, 74, 75, 76]
    )
    assert [doc.doc_id for doc in line_deduped if footer in doc.text] == [0]
    assert [doc.doc_id for doc in line_deduped if not doc.text] == [74]
    assert all(doc.n_chars == len(doc.text) for doc in line_deduped)
    assert bag(doc_deduped) == bag(doc for doc in line_deduped if doc.doc_id != 75)
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) > 1
    assert Counter(s.doc_id for s in segments if s.start == 0) == Counter(
        d.doc_id for d in mixed
    )


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = str(tmp_path / "corpus")
    work_dir = str(tmp_path / "work")
    started_stages = []

    def make_stage(name, suffix):
        def append_text(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.withColumn("text", concat("text", suffix))

        return name, append_text

    def resume_pipeline(last_suffix):
        stages = [make_stage("first", lit("1")), make_stage("last", last_suffix)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        started_stages.clear()
        return sorted(
            doc.text
            for doc in corpus_pipeline.resume(spark, corpus_dir, work_dir).collect()
        )

    make_documents(["a", "b"]).write.parquet(f"{corpus_dir}/documents.parquet")
    with pytest.raises(Exception, match="stopped by the test"):
        resume_pipeline(raise_error("stopped by the test").cast("string"))
    assert resume_pipeline(lit("2")) == ["a12", "b12"] and started_stages == ["last"]
    assert resume_pipeline(lit("2")) == ["a12", "b12"] and started_stages == []

    make_documents(["c"]).write.mode("append").parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert resume_pipeline(lit("2")) == ["a12", "b12", "c12"] and started_stages == [
        "first",
        "last",
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
