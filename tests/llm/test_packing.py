from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from quayside.llm.packing import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    pack_documents,
    build_sequences,
)
from quayside.llm.tokens import DEFAULT_FILE, Vocabulary
from tests.helpers import bag, make_df
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)

END_TOKEN = 1


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_queue_positions(scheduler: DeficitRoundRobin) -> list[tuple[int, int]]:
    """Return each token's (queue, offset) in output order, using textbook deficit round robin."""
    emitted = [0] * len(scheduler.tokens)
    deficits = [0] * len(scheduler.tokens)
    order = []
    while emitted != list(scheduler.tokens):
        for queue, length in enumerate(scheduler.tokens):
            deficits[queue] += scheduler.quanta[queue]
            while (
                emitted[queue] < length
                and deficits[queue] >= scheduler.grain * CREDIT_PER_TOKEN
            ):
                deficits[queue] -= scheduler.grain * CREDIT_PER_TOKEN
                end = min(length, emitted[queue] + scheduler.grain)
                order += [(queue, offset) for offset in range(emitted[queue], end)]
                emitted[queue] = end
    return order


@given(
    st.lists(
        st.tuples(st.integers(9000, 10**6), st.integers(0, 60)), min_size=1, max_size=5
    ),
    st.integers(1, 9),
)
def test_deficit_round_robin_positions_match_reference(queues, grain):
    scheduler = DeficitRoundRobin(*zip(*queues, strict=True), grain)
    order = np.array(reference_queue_positions(scheduler), np.int64).reshape(-1, 2)
    assert scheduler.position_of(*order.T).tolist() == list(range(len(order)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.sampled_from([" ", "\n", "'ll", "<|endoftext|>", "the", "42"])
    )
)
def test_token_ids_match_reference_tokenizer(vocabulary, ids_of, parts):
    assert vocabulary.encode("".join(parts)).tolist() == ids_of("".join(parts))


def test_encodes_long_whitespace_run(vocabulary):
    assert len(vocabulary.encode(" " * 1_100_000 + "x")) == 1_100_000


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [*"as1'.é中  \n\r\t\xa0\x1c\x85", "'ll", "the", "<|endoftext|>"]
        )
    )
)
def test_chunked_encoding_matches_full_text_encoding(vocabulary, ids_of, parts):
    with patch("quayside.llm.tokens._STRETCH_CHARACTERS", 1):
        assert vocabulary.encode("".join(parts)).tolist() == ids_of("".join(parts))


def test_long_text_is_encoded_in_chunks(vocabulary, ids_of):
    text = generate_prose(random.Random(5), 60_000) + " <|endoftext|> and so on"
    with patch.object(
        vocabulary, "_encode_at_once", wraps=vocabulary._encode_at_once
    ) as encode_spy:
        assert vocabulary.encode(text).tolist() == ids_of(text)
    assert max(len(call.args[0]) for call in encode_spy.call_args_list) < len(text) / 2


@pytest.mark.parametrize(
    "added", [AddedToken("two words"), AddedToken("two", rstrip=True)]
)
def test_added_token_spanning_whitespace_is_not_split(added):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    tokenizer.add_tokens([added])
    with patch("quayside.llm.tokens._STRETCH_CHARACTERS", 1):
        ids = Vocabulary(tokenizer.to_str()).encode("just two words here")
    assert (
        ids.tolist()
        == tokenizer.encode("just two words here", add_special_tokens=False).ids
    )


def test_other_tokenizer_types_are_used_unmodified():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert Vocabulary.from_file(path).encode("Two  Words").tolist() == expected


@pytest.mark.parametrize(
    "options", [{}, {"shares": {"a": 0.7, None: 0.3}}, {"max_queues": 1}]
)
def test_packs_every_token_exactly_once_without_gaps(vocabulary, ids_of, options):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        generate_prose(rng, 9000),
        *(generate_prose(rng, i * 3) for i in range(60)),
    ]
    rows = [
        (i, text, None, rng.choice(["a", "a", "b", None]), 0)
        for i, text in enumerate(texts)
    ]
    rows += [rows[20], rows[20], (None, "no id", None, "c", 0)]
    docs = add_conflicting_columns(
        make_df(DOCUMENT_SCHEMA, rows), "ids", "queue", "tokens", "start"
    )
    segments = pack_documents(
        docs.repartition(3), vocabulary, END_TOKEN, window=128, **options
    ).collect()

    ids_by_doc = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = ids_by_doc[segment.doc_id, segment.doc_tokens, segment.queue_start]
        assert (segment.start, 4 * segment.length) == (len(ids), len(segment.ids))
        ids += np.frombuffer(segment.ids, "<u4").tolist()
    expected = [
        (doc_id, len(ids_of(text)) + 1, [*ids_of(text), END_TOKEN])
        for doc_id, text, *_ in rows
    ]
    assert bag((*key[:2], ids) for key, ids in ids_by_doc.items()) == bag(expected)

    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert divmod(position, 128) == (segment.sequence_id, segment.offset)
        assert 0 < segment.length <= 128 - segment.offset
        position += segment.length


def test_windows_match_source_shares_without_cumulative_drift(vocabulary):
    rng = random.Random(2)
    shares = {"a": 0.55, "b": 0.33, "c": 0.12}
    docs = make_documents(
        [generate_prose(rng, rng.randint(5, 300)) for _ in range(240)], list(shares)
    )
    segments = pack_documents(
        docs.repartition(5), vocabulary, END_TOKEN, window=512, shares=shares, grain=8
    ).collect()
    assert bag(segments) == bag(
        pack_documents(docs.coalesce(1), vocabulary, END_TOKEN, 512, shares, grain=8)
    )

    token_counts = Counter()
    for segment in segments:
        token_counts[segment.sequence_id, segment.source] += segment.length
    windows_with_all_sources = range(
        max(segment.sequence_id for segment in segments if segment.source == "a") - 1
    )
    assert len(windows_with_all_sources) > 50
    for source, share in shares.items():
        errors = np.array(
            [
                token_counts[window, source] - 512 * share
                for window in windows_with_all_sources
            ]
        )
        assert np.abs(errors).max() <= 3 * 8
        assert np.abs(errors.cumsum()).max() <= 3 * 8


def test_sequences_are_concatenated_and_padded(vocabulary, ids_of):
    text = generate_prose(random.Random(3), 20)
    sequences_df = build_sequences(
        pack_documents(make_documents([text]), vocabulary, END_TOKEN, window=32),
        32,
        pad_id=7,
    )
    rows = sequences_df.orderBy("sequence_id").collect()
    ids = [*ids_of(text), END_TOKEN]
    assert np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == ids + [
        7
    ] * (-len(ids) % 32)
    assert [row.lengths for row in rows] == [
        [len(ids[i : i + 32])] for i in range(0, len(ids), 32)
    ]


def test_empty_input_returns_no_rows(vocabulary):
    assert pack_documents(make_documents([]), vocabulary, END_TOKEN).count() == 0


def test_rejects_shares_summing_above_one(vocabulary):
    with pytest.raises(ValueError):
        pack_documents(
            make_documents([]), vocabulary, END_TOKEN, shares={"a": 0.8, "b": 0.3}
        )
