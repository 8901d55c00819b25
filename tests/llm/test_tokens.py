"""Tests for token counts and token files against encoding each full text directly with the tokenizer."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from standin.llm.pieces import Encoder, Vocabulary
from standin.llm.queries import END_ID, resolve_tokenizer_path, write_and_digest
from standin.llm.spans import TextBuffer
from standin.llm.token_counts import count_tokens
from standin.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import settings, collect_sorted_tuples

ROWS = make_edge_case_rows(60_000) + make_document_rows(
    [generate_text(seed, 50) for seed in range(40)]
)


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return {
        text: tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text, *_ in ROWS
    }


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return Tokenizer.from_str(tokenizer_json), Encoder(
        Vocabulary(tokenizer_json), slot_bits=6
    )


@hypothesis_settings(deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text("aB's1.` \n\t  ́Σ"))
)
def test_encoder_matches_tokenizer_when_cache_overflows(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    offsets, ids = encoder.encode(TextBuffer(pa.array(texts, pa.string())))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


def test_rejects_tokenizer_that_merges_across_spaces():
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    with pytest.raises(ValueError, match="merges across spaces"):
        Vocabulary(tokenizer.to_str())


def test_counts_match_tokenizer_for_broadcast_and_joined_pre_tokens(
    large_scale_spark, encoded
):
    counts_df = count_tokens(
        make_documents_df(large_scale_spark, ROWS), resolve_tokenizer_path(), common=30
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encoded[text]))
        for doc_id, text, *_ in ROWS
    ]
    assert collect_sorted_tuples(counts_df) == sort_rows(expected)


def test_sharded_files_contain_all_token_ids_in_order(spark, encoded, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        digests = (
            write_and_digest(make_documents_df(spark, ROWS), str(tmp_path))
            .orderBy("start")
            .collect()
        )
    checksums = {
        text: zlib.crc32(np.array([*ids, END_ID], "<u4").tobytes())
        for text, ids in encoded.items()
    }
    expected = [
        (doc_id, len(encoded[text]) + 1, checksums[text]) for doc_id, text, *_ in ROWS
    ]
    assert sort_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in digests]
    ) == sort_rows(expected)
    assert [row.doc_id for row in digests] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in digests] == [
        0,
        *accumulate(row.n_tokens for row in digests),
    ][:-1]

    shards = sorted(tmp_path.glob("*.tokens"))
    token_stream = np.concatenate(
        [np.memmap(shard, "<u2", "r") for shard in shards]
    ).astype("<u4")
    assert len(shards) > 1
    assert all(
        zlib.crc32(token_stream[row.start : row.start + row.n_tokens]) == row.ids_crc32
        for row in digests
    )
    with pytest.raises(FileExistsError):
        write_and_digest(make_documents_df(spark, ROWS), str(tmp_path))


def test_large_token_id_uses_uint32_and_incomplete_output_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        make_documents_df(spark, make_document_rows([""])),
        str(tmp_path),
        resolve_tokenizer_path(),
        end_id=70_000,
    )
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == [
        (0, 0, 1, (70_000).to_bytes(4, "little"))
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(make_documents_df(spark, []), resolve_tokenizer_path()).collect()
        == []
    )
    assert write_and_digest(make_documents_df(spark, [])).collect() == []
