"""Test all operators on empty tables, null or duplicate ids, column conflicts and long text."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpus_pipeline import STAGES
from taglens.llm import jobs
from taglens.llm.corpus import SCHEMAS, read_table
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose

JOBS = [
    jobs.near_duplicate_documents,
    jobs.language_model_scores,
    jobs.repeated_passages,
    jobs.unigram_token_counts,
    jobs.near_duplicate_embeddings,
    jobs.line_quality_report,
    jobs.balanced_mix,
    jobs.token_file_manifest,
    jobs.packed_sequences,
    jobs.quality_selection,
    jobs.collapsed_documents,
    jobs.shard_manifest,
]

# Column names that the operators also create.
CONFLICTING_COLUMNS = (
    "kept bucket n_tokens words count row topic spans carried key runs shard".split()
)


def make_stage_runner(stage):
    return lambda spark, data_dir: stage(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


RUNS = {job.__name__: job for job in [*JOBS, jobs.training_sequences]}
RUNS |= {name: make_stage_runner(stage) for name, stage in STAGES}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write clean, dirty and empty versions of a dataset and return their parent directory."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 80),
        generate_prose(1, 80),
        generate_prose(2, 300_000),
    ]
    clean_rows = {
        "documents": [
            (n, text, "en", "web", None) if n % 2 else (n, text, None, None, None)
            for n, text in enumerate(texts)
        ],
        "embeddings": [
            (0, None, None),
            (1, [1.0, 2.0], 3),
            (2, [1.0, 2.1], 3),
            (3, [None], 3),
        ],
        "labels": [(14, 1, None), (3, 0, 0), (4, None, 1)],
    }
    dirty_rows = {
        "documents": [
            (None, generate_prose(1, 80), "en", "web", 1),
            (15, "!", None, None, None),
        ],
        "embeddings": [(None, [1.0, 2.0], 3), (2, None, 3)],
        "labels": [(None, None, None)],
    }
    root = tmp_path_factory.mktemp("corpora")
    for name, rows in clean_rows.items():
        clean_df = spark.createDataFrame(rows, SCHEMAS[name])
        dirty_df = spark.createDataFrame(
            dirty_rows[name] + rows[::-1] + rows, SCHEMAS[name]
        )
        dirty_df = dirty_df.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
        )
        for variant, df in {
            "tidy": clean_df,
            "untidy": dirty_df,
            "empty": clean_df.limit(0),
        }.items():
            df.coalesce(2).write.parquet(f"{root}/{variant}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", RUNS)
def test_dirty_input_matches_clean_and_empty_input_returns_no_rows(
    spark, folders, name
):
    clean, dirty, empty = (
        RUNS[name](spark, f"{folders}/{variant}").toArrow()
        for variant in ("tidy", "untidy", "empty")
    )
    assert clean.num_rows
    assert_same_rows(dirty, clean)
    assert_same_rows(empty, clean.slice(0, 0))


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_row_per_id_when_other_columns_are_null(spark, tmp_path, job):
    for name, ddl in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [{arrow_schema.names[0]: row_id} for row_id in (-(2**63), 0, 2**63 - 1)]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), tmp_path / f"{name}.parquet"
        )
    assert len(job(spark, str(tmp_path)).collect()) == 3
