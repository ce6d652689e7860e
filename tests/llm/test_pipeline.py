"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import random
from itertools import islice

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from taglens.llm.corpus import SCHEMAS
from taglens.llm.encoding import END_ID, WORD_BPE_FILE, tokenizer_path
from taglens.sources.manifest import InputChangedError
from taglens.sources.store import Store
from tests.helpers import get_initial_plan, rows_of
from tests.llm.samples import replace_random_words, generate_prose

PASSAGE = generate_prose(1, 60)
TEXTS = {
    0: generate_prose(10, 200),
    1: generate_prose(10, 200),
    2: replace_random_words(generate_prose(10, 200), random.Random(0), 1),
    3: "too short.",
    4: generate_prose(11, 80).replace(" ", " | "),
    5: f"{generate_prose(12, 80)}\nAll rights reserved.",
    6: f"{PASSAGE}\n{generate_prose(13, 80)}",
    7: f"{generate_prose(14, 80)}\n{PASSAGE}",
    8: PASSAGE,
    9: None,
    **{doc_id: generate_prose(100 + doc_id, 70) for doc_id in range(10, 410)},
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run the pipeline once and return its data directory and output store."""
    root = tmp_path_factory.mktemp("pipeline")
    rows = [
        (n, text, "en", "small" if n % 8 == 0 else "large", 0)
        for n, text in TEXTS.items()
    ]
    spark.createDataFrame(rows, SCHEMAS["documents"]).write.parquet(
        f"{root}/documents.parquet"
    )
    corpus_pipeline.run(spark, str(root), f"{root}/out")
    return str(root), Store(spark, f"{root}/out")


def test_each_stage_is_applied_and_preserves_clean_documents(run):
    _, store = run
    stage_dfs = [store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    for stage_df in stage_dfs:
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert stage_df.where("n_chars != length(text)").isEmpty()
    cleaned, deduplicated, trimmed, mixed = (
        dict(rows_of(df, "doc_id", "text")) for df in stage_dfs
    )

    assert cleaned == {n: TEXTS[n] for n in TEXTS if n not in (3, 4, 9)} | {
        5: generate_prose(12, 80)
    }
    assert deduplicated == {n: cleaned[n] for n in cleaned if n not in (1, 2)}
    assert trimmed == {n: deduplicated[n] for n in deduplicated if n != 8} | {
        7: f"{generate_prose(14, 80)}\n"
    }
    assert mixed.items() < trimmed.items()
    assert len(mixed) == pytest.approx(len(trimmed) / 2, rel=0.2)
    assert sum(doc_id % 8 == 0 for doc_id in mixed) / len(mixed) > 0.2


def test_mixed_documents_round_trip_through_packed_sequences(run):
    _, store = run
    tokenizer = Tokenizer.from_file(str(tokenizer_path(WORD_BPE_FILE)))
    unpacked = []
    for row in store.read("pack_sequences").collect():
        ids = iter(row.ids)
        unpacked += [
            (doc_id, list(islice(ids, n)))
            for doc_id, n in zip(row.doc_ids, row.lengths)
        ]
        assert len(row.ids) in (512, 1024, 2048, 4096, 8192) and not any(ids)
    assert sorted(unpacked) == [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID])
        for doc_id, text in rows_of(store.read("mix_sources"), "doc_id", "text")
    ]


def test_mix_sources_uses_stored_topics_and_prorated_token_counts(
    spark, tmp_path, watch_writes
):
    raw = spark.range(2_000).selectExpr(
        *(
            "id AS doc_id",
            "repeat('word ', 16) AS text",
            "'en' AS lang",
            "'web' AS source",
        ),
        *("80L AS n_chars", "id % 2 AS topic", "if(id % 2 = 0, 90, 20) AS n_tokens"),
    )
    for name in ("documents", *corpus_pipeline.OPTIONAL_TABLES):
        raw.write.parquet(f"{tmp_path}/{name}.parquet")
    trimmed = raw.withColumn("text", raw.text.substr(raw.topic * 40 + 1, raw.n_chars))
    plans = watch_writes(lambda df: [get_initial_plan(df)])
    mixed = corpus_pipeline.mix_sources(spark, trimmed, str(tmp_path))
    assert not [
        name for name in ("Python", "Arrow", "Pandas") if name in "".join(plans)
    ]
    # Rebalancing the token ratio from 9:1 to 3:1 selects every document in the smaller topic.
    counts_by_topic = dict(mixed.groupBy(mixed.doc_id % 2).count().collect())
    assert counts_by_topic == {0: pytest.approx(417, rel=0.12), 1: 1_000}


def test_resume_raises_when_input_has_changed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, folder: docs)]
    )
    writer = spark.range(3).write.mode("append")
    writer.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    writer.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(InputChangedError, match="documents"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")


def test_rerun_reuses_completed_stages(spark, run, monkeypatch):
    data_dir, store = run
    non_callable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", non_callable_stages)
    rerun_result = corpus_pipeline.run(spark, data_dir, store.folder)
    assert rows_of(rerun_result) == rows_of(store.read("pack_sequences"))
