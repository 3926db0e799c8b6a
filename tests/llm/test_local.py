"""The parts that run inside a task, against plain Python."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quotelake.llm import exact_duplicates, language, near_duplicates, nearest, packing, sharding, token_files, tokens, words


def test_words_are_those_of_split_and_hash_alike(monkeypatch):
    texts = ["a bb  ccc\n", None, "", " bb é", "x" * 5000 + " a", "a"]
    hashes, offsets = words.word_hashes(pa.array(texts))
    spelled = [word for text in texts for word in (text or "").split()]
    assert np.diff(offsets).tolist() == [len((text or "").split()) for text in texts]
    assert len(set(zip(spelled, hashes.tolist(), strict=True))) == len(set(spelled)) == len(set(hashes.tolist()))
    monkeypatch.setattr(words, "SLICE_BYTES", 8)
    assert words.word_hashes(pa.array(texts))[0].tolist() == hashes.tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_tokenizers_library(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    random.seed(1)
    letters = [*"ab Éé1!\n\n\t\x1c\x85\xa0　'sΣ́. ", "<|endoftext|>", "'ll", "  ", "\0"]
    texts = ["".join(random.choices(letters, k=random.randint(0, 14))) for _ in range(5000)] + ["word, Word.\nword"] * 2
    for text, ids in zip(texts, tokens.Encoder(path).encode_batch(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_local_search_empties_the_bins_of_a_poor_start():
    sizes = np.random.default_rng(0).integers(200, 1000, 200)
    bins = packing.improve_bins(sizes, np.arange(200) // 2, 2048)
    assert np.bincount(bins, sizes).max() <= 2048
    assert len(np.unique(bins)) <= -(-sizes.sum() // 2048) + 1


def _best_fit(sizes, capacity):
    """Bins that best fit needs when items come in falling size."""
    rooms = []
    for size in sorted(sizes.tolist(), reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - size)
    return len(rooms)


@pytest.mark.parametrize("longest", [60, 900, 2048, 20000])
def test_local_search_needs_about_as_few_bins_as_best_fit(longest):
    lengths = np.random.default_rng(1).lognormal(6, 1, 2000).astype(int) % longest + 1
    sizes = np.where(lengths > 2048, lengths % 2048 + 1, lengths)
    start = packing.next_fit_bins(sizes, 2048)
    bins = packing.improve_bins(sizes, start, 2048)
    assert np.bincount(bins, sizes).max() <= 2048
    assert len(np.unique(bins)) <= 1.005 * _best_fit(sizes, 2048) + 1


def test_each_exchange_leaves_odd_bins_valid():
    for sizes in ([], [5], [2048, 2048], [1] * 3000, [700] * 50, [2043, 5, 7]):
        sizes = np.array(sizes, np.int64)
        bins, _ = packing.pack_sizes(sizes, 2048)
        assert len(bins) == len(sizes) and np.bincount(bins, sizes, 1).max() <= 2048
        assert len(np.unique(bins)) == _best_fit(sizes, 2048)


def test_bins_are_gapless():
    sizes = np.random.default_rng(0).integers(1, 2048, 500)
    bins, offsets = packing.pack_sizes(sizes, 2048)
    for one in np.unique(bins):
        own = sorted(zip(offsets[bins == one], sizes[bins == one], strict=True))
        assert own[0][0] == 0 and all(a + b == c for (a, b), (c, _) in zip(own, own[1:], strict=False))
        assert sum(own[-1]) <= 2048


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_a_bijection_with_an_inverse(size):
    permutation = sharding.Permutation(size, seed=3)
    places = permutation.place(np.arange(size))
    assert sorted(places.tolist()) == list(range(size))
    assert permutation.row(places).tolist() == list(range(size))


@pytest.mark.parametrize("bits", [1, 10, 40, 63])
def test_golomb_codes_round_trip(bits):
    values = np.unique(np.random.default_rng(bits).integers(0, 1 << bits, 3000, dtype=np.uint64))
    assert exact_duplicates.golomb_decode(exact_duplicates.golomb_encode(values)).tolist() == values.tolist()


def test_token_file_gives_single_documents_and_notices_damage(tmp_path):
    import zstandard

    documents = [(None, b"\1\0\0\0"), (3, b"\2\0\0\0" * 100), (3, b"\3\0\0\0"), (9, b"")]
    stream = io.BytesIO()
    token_files.write_frames(stream, documents)
    path = tmp_path / "tokens.zst"
    path.write_bytes(stream.getvalue())
    with token_files.TokenFile(str(path)) as file:
        assert file.find(3) == [documents[1][1], documents[2][1]]
        assert [file.read(i) for i in range(4)] == [content for _, content in documents]
        second = int(file.entries["packed"][0])
    whole = zstandard.ZstdDecompressor().stream_reader(stream.getvalue(), read_across_frames=True).read()
    assert whole == b"".join(content for _, content in documents)
    damaged = bytearray(stream.getvalue())  # made-up damage in the second document's frame
    damaged[second + 10] ^= 1
    path.write_bytes(damaged)
    with token_files.TokenFile(str(path)) as file:
        assert file.read(0) == documents[0][1]
        with pytest.raises((ValueError, zstandard.ZstdError)):
            file.read(1)


def test_one_bit_estimates_stay_within_their_bounds():
    random_vectors = np.random.default_rng(0).standard_normal((400, 32))
    turn = nearest.rotation(32)
    codes, factors, errors = nearest.encode(random_vectors, turn)
    queries = random_vectors[:50]
    guess = nearest.estimate(codes, factors, queries, turn)
    off = np.abs(guess - queries @ random_vectors.T) / np.linalg.norm(queries, axis=1)[:, None]
    assert (off <= errors).mean() > 0.99


def test_windows_cover_whole_texts():
    texts = ["x" * 300, None, "abc"]
    found, rows = language.windows(pa.array(texts))
    assert rows.tolist() == [0, 0, 0, 2]
    assert b"".join(w.tobytes() for w in found[:3]).rstrip() == b"x" * 300


def test_exact_similarity_of_small_sets():
    sets = [np.arange(0, 100, dtype=np.uint32), np.arange(10, 100, dtype=np.uint32), np.arange(50, 200, dtype=np.uint32)]
    assert np.argwhere(np.triu(near_duplicates._similar(sets, 0), 1)).tolist() == [[0, 1]]  # 90 of 100 in common


def test_equal_vectors_come_in_order_of_their_ids():
    random_vectors = np.random.default_rng(3).standard_normal((515, 64))
    random_vectors[500:] = random_vectors[500] * 3
    turn = nearest.rotation(64)
    codes, factors, errors = nearest.encode(random_vectors, turn)
    block = pd.DataFrame({
        "vec_id": np.arange(515), "vector": [v.tobytes() for v in random_vectors], "code": [c.tobytes() for c in codes],
        "factor": factors.astype(float), "error": errors.astype(float),
    })
    asked = np.random.default_rng(4).standard_normal((200, 64)) + random_vectors[500]
    queries = pd.DataFrame({"vec_id": np.arange(1000, 1200), "vector": [v.tobytes() for v in asked]})
    found = nearest._search_block(queries, block, 15)
    equal = found[found.vec_id >= 500]
    assert len(equal) > 2000
    assert (equal.groupby("query_id").vec_id.diff().dropna() == 1).all()
