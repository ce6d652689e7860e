"""Test token files against reference tokenizer output, using independent readers."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from taglens.llm import encoding
from taglens.llm.encoding import (
    WORD_BPE_FILE,
    TextEncoder,
    token_lengths,
    tokenizer_path,
)
from taglens.llm.token_files import OrcLayout, token_manifest, write_token_files
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

# Characters with context-dependent casing, Unicode composition or whitespace handling.
EDGE_CASE_CHARS = "aJÉß×Σ's1.!\u030c\u0301\u00a0\x1c \t\n"


@pytest.fixture(scope="module", params=[WORD_BPE_FILE, "byte_bpe_50k.json"])
def encoders(request):
    return TextEncoder(request.param), Tokenizer.from_file(
        str(tokenizer_path(request.param))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(EDGE_CASE_CHARS) | st.sampled_from(EDGE_CASE_TEXTS[1:-1])
    )
)
def test_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string()), 1).to_pylist() == expected


def test_encodes_words_when_cache_is_full(monkeypatch):
    texts = pa.array([generate_prose(1, 500)])
    expected = TextEncoder(WORD_BPE_FILE).encode(texts, 1)
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_BYTES", 0)
    encoder = TextEncoder(WORD_BPE_FILE)
    assert encoder.encode(texts, 1) == encoder.encode(texts, 1) == expected


def test_token_files_round_trip_sorted_by_doc_id(spark, tmp_path):
    texts = dict(
        zip(
            range(-9, 999, 3),
            [*EDGE_CASE_TEXTS, *(generate_prose(n, n) for n in range(80))],
        )
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_path(WORD_BPE_FILE)))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.values()
    )
    token_ids = [[*encoded.ids, 1] for encoded in encodings]
    docs_df = documents(spark, texts)
    output_dir = tmp_path / "tokens"
    tokens_df = write_token_files(docs_df, str(output_dir))

    table = pa.concat_tables(map(orc.read_table, sorted(output_dir.glob("*.orc"))))
    assert (table["doc_id"].to_pylist(), table["ids"].to_pylist()) == (
        list(texts),
        token_ids,
    )
    lengths = list(map(len, token_ids))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    expected = dict(zip(texts, zip(np.cumsum([0, *lengths]), lengths, checksums)))
    assert (
        collect_by_id(token_manifest(tokens_df), "start", "n_tokens", "ids_crc32")
        == expected
    )
    assert collect_by_id(token_lengths(docs_df), "n_tokens") == collect_by_id(
        tokens_df, "n_tokens"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(output_dir))


def test_orc_stripes_and_indexes_prune_point_lookups(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "1")
    docs_df = documents(spark, {2 * n: generate_prose(n, 100) for n in range(3_000)})
    layout = OrcLayout(stripe_bytes=2**16, rows_per_index_entry=1_000)
    tokens_df = write_token_files(docs_df, str(tmp_path / "tokens"), layout=layout)
    (orc_file,) = map(orc.ORCFile, (tmp_path / "tokens").glob("*.orc"))
    assert orc_file.nstripes > 1
    assert (orc_file.file_version, orc_file.row_index_stride) == ("0.12", 1_000)

    def count_scanned_rows(doc_id):
        lookup_df = tokens_df.filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(3_000) <= 1_000
    # This odd ID is within a row group's min/max range, so only the Bloom filter can exclude it.
    assert count_scanned_rows(3_001) == 0
