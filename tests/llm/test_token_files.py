import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stayfold.errors import StayfoldError
from stayfold.llm.corpus import resolve_tokenizer_path
from stayfold.llm.kernels.bitpack import get_bit_width, get_byte_range, pack, unpack
from stayfold.llm.kernels.byte_level import TextEncoder
from stayfold.llm.token_files import (
    TOKENIZER,
    packed_token_digests,
    read_documents,
    read_range,
    write_tokens,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    stored,
    collect_sorted_tuples,
)


def reference_token_ids(texts, tokenizer_name: str = TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_unpacks_id_slices_from_their_byte_ranges(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 44), 2**bits - 1)
    packed_int = sum(int(token_id) << i * bits for i, token_id in enumerate(ids))
    packed = pack(ids, bits)
    assert packed == packed_int.to_bytes(-(-45 * bits // 8), "little")
    for first_index, count in [(0, 45), (0, 0), (3, 1), (7, 17), (44, 1)]:
        byte_offset, n_bytes = get_byte_range(first_index, count, bits)
        actual = unpack(
            packed[byte_offset : byte_offset + n_bytes], first_index, count, bits
        )
        assert actual.tolist() == ids[first_index : first_index + count].tolist()


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [get_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


def test_word_caching_preserves_token_ids():
    rng = random.Random(0)
    fragments = [
        *" \n\t\r.,'!a9é×漢\u00a0\u2003\x85\x1c🙂",
        "  ",
        "'s",
        " the",
        "<|endoftext|>",
        "\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)]
    encoder = TextEncoder(
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER)).to_str(), by_word=True
    )
    ids, offsets = encoder(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)


def test_digests_match_reference_tokenizer_across_multiple_files(
    spark, small_data, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in stored(small_data, "documents")
    )
    token_arrays = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(text for _, text in docs)
    ]
    offsets = list(accumulate(map(len, token_arrays), initial=0))
    expected = [
        (doc[0], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, token_arrays)
    ]
    digests_df = packed_token_digests(spark, small_data, str(tmp_path))
    assert collect_sorted_tuples(
        digests_df, "doc_id", "start", "n_tokens", "ids_crc32"
    ) == sort_rows(expected)
    files = sorted(tmp_path.glob("tokens/ids/*.bin"))
    token_stream = np.concatenate([np.fromfile(path, "<u2") for path in files])
    assert len(files) > 1 and np.array_equal(token_stream, np.concatenate(token_arrays))


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER, 100_000), ("word_bpe_49k.json", 2)]
)
def test_edge_case_rows_round_trip_and_support_random_access(
    spark, tmp_path, name, end_id
):
    rows = make_edge_case_rows() + [(n, generate_text(n, 30)) for n in range(9)]
    store_path = tmp_path / "a store"
    write_tokens(
        make_documents_df(spark, rows),
        str(store_path),
        resolve_tokenizer_path(name),
        end_id,
    )
    (store_path / "ids" / "000000-lost-attempt.bin").write_bytes(
        b"left by a task that died"
    )
    encoded = reference_token_ids((text for _, text in rows), name)
    expected = sort_rows(
        (doc_id, [*ids, end_id]) for (doc_id, _), ids in zip(rows, encoded)
    )
    actual = read_documents(spark, str(store_path)).orderBy("start").collect()
    assert sort_rows((doc.doc_id, doc.ids) for doc in actual) == expected
    assert [doc.doc_id for doc in actual] == [None] * 2 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    selected = collect_sorted_tuples(
        read_documents(spark, str(store_path), [5, 1005, 77]), "doc_id", "ids"
    )
    assert selected == [row for row in expected if row[0] in (5, 1005)]
    token_stream = [token_id for doc in actual for token_id in doc.ids]
    segments = sorted(read_range(spark, str(store_path), 101, 2000).collect())
    assert [
        token_id for segment in segments for token_id in segment.ids
    ] == token_stream[101:2101]


def test_empty_store_is_readable_and_overwrite_is_rejected(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
    )
    write_tokens(*write_args)
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(StayfoldError, match="already holds"):
        write_tokens(*write_args)
