import os
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from siftyard.llm import token_files
from siftyard.llm.encoding import Encoder, Vocabulary
from siftyard.llm.queries import token_checksums
from siftyard.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_texts,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'s7aéж語😀\0\x85\xa0 　́",
    "  ",
    "'ll",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(Vocabulary.from_file(path)), Tokenizer.from_file(path)


@settings(max_examples=400)
@given(
    texts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_report_matches_per_document_encoding(spark, sample_dir, encode):
    texts = read_sample_texts(sample_dir)
    ids = [np.array([*encode(text), 2], "<u4") for text in texts.values()]
    offsets = accumulate(map(len, ids), initial=0)
    expected = list(zip(texts, offsets, map(len, ids), map(crc32, ids)))
    assert sorted(token_checksums(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("end_id, dtype", [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_and_files_can_be_memory_mapped(
    spark, odd_docs, tokenizer_file, encode, tmp_path, at_scale, end_id, dtype
):
    output_dir = f"{tmp_path}/a corpus é"
    shards = sorted(
        write_token_files(odd_docs, output_dir, tokenizer_file, end_id=end_id).collect()
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = Counter(
        (doc_id, *encode(text), end_id) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, *row.ids) for row in rows) == expected
    assert [row.doc_id for row in rows] == [
        -9,
        1,
        1,
        2,
        3,
        3,
        4,
        5,
        6,
        7,
        8,
        None,
        None,
        None,
    ]

    tokens = [
        np.memmap(f"{output_dir}/{shard.name}.tokens", dtype, "r") for shard in shards
    ]
    offsets = [
        s.base + np.memmap(f"{output_dir}/{s.name}.offsets", "<u8", "r")[:-1]
        for s in shards
    ]
    assert len(shards) > 1
    assert np.concatenate(tokens).tolist() == [
        token_id for row in rows for token_id in row.ids
    ]
    assert np.concatenate(offsets).tolist() == [row.start for row in rows]
    assert [row.start for row in rows[1:]] == list(
        accumulate(row.n_tokens for row in rows[:-1])
    )


def test_ignores_files_from_failed_task_attempts(
    spark, tokenizer_file, encode, tmp_path, monkeypatch
):
    write_shard = token_files._write_shard

    def fail_first_attempt(*args):
        written = list(write_shard(*args))
        if not TaskContext.get().attemptNumber():
            raise OSError("this failure is staged by the test")
        yield from written

    monkeypatch.setattr(token_files, "_write_shard", fail_first_attempt)
    texts = [generate_text(seed, 30) for seed in range(20)]
    manifest = write_token_files(
        documents(spark, texts), str(tmp_path), tokenizer_file, end_id=2
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 2 * manifest.count()
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids[:-1] for row in rows] == list(map(encode, texts))


def test_empty_input_writes_empty_corpus_and_rejects_overwrite(
    spark, no_docs, tokenizer_file, tmp_path
):
    write_token_files(no_docs, str(tmp_path), tokenizer_file, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path), tokenizer_file, end_id=2)
