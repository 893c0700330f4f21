from collections import Counter
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_document,
    make_documents_df,
    edge_case_documents,
    collect_rows,
    tokenizer_file,
    with_clashing_columns,
)
from tillhouse.llm.packing import PackingRules, pack_sequences
from tillhouse.llm.tokens import token_ids

END = 50256


def test_full_text_round_trips_despite_tokenizer_truncation_config(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    path = str(tmp_path / "truncating.json")
    tokenizer.enable_truncation(8)
    tokenizer.save(path)
    docs_df = make_documents_df(
        spark, [*edge_case_documents(), make_document(10, "not <|endoftext|> yet")]
    )
    for row in collect_rows(
        docs_df.select("text", token_ids(spark, path).alias("ids"))
    ):
        assert row["ids"].index(END) == len(row["ids"]) - 1
        assert tokenizer.decode(row["ids"][:-1]) == (row["text"] or "")


def test_rejects_unknown_end_token(spark):
    with pytest.raises(ValueError, match="no token"):
        token_ids(spark, tokenizer_file(), end_token="<no such token>")


def test_packed_sequences_contain_each_chunk_once_with_correct_offsets(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_documents()))
    tokens = token_ids(spark, tokenizer_file())
    encoded = [row["ids"] for row in collect_rows(docs_df.select(tokens.alias("ids")))]
    sequences = collect_rows(pack_sequences(docs_df, tokens, PackingRules(512)))
    assert max(len(seq["tokens"]) for seq in sequences) == 512
    assert Counter(
        tuple(seq["tokens"][start:end])
        for seq in sequences
        for start, end in pairwise([*seq["offsets"], None])
    ) == Counter(
        tuple(ids[start : start + 512])
        for ids in encoded
        for start in range(0, len(ids), 512)
    )
    assert collect_rows(pack_sequences(make_documents_df(spark, []), tokens)) == []
