import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from streamfold.llm.packing import CachedEncoder, best_fit, pack, pack_lengths

from .rows import PROSE, TEXTS, documents, empty

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def reference_ids(text):
    ids = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4")


def test_encoder_gives_the_ids_of_the_whole_text():
    encoder, rng = CachedEncoder(RANKS), random.Random(2)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for _ in range(2_000):
        text = "".join(rng.choices(["a", "the", " ", " ", "\n", "'s", "é", "漢", "12", ".", "\t", "\x1c", "　"], k=rng.randint(0, 12)))
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_white_space_is_never_split_where_a_vocabulary_may_join_it():
    encoder = CachedEncoder(RANKS)
    whole = []
    encoder.whole = lambda text: whole.append(text) or b""
    for text in ("a\n \nb", "a\t ", "a  b", "\n \n"):
        encoder.encode(text)
        assert whole.pop() == text and not whole


def test_every_token_has_one_place(spark):
    docs = documents(spark)
    rows = pack(docs, RANKS).collect()
    sequences = defaultdict(list)
    pieces = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    for doc_id, text in dict(TEXTS).items():
        ids, own = reference_ids(text), sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in pieces[doc_id]})
        assert [p[0] for p in own] == list(range(-(-len(ids) // 1024)))
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for _, s, n, crc in own)
        assert sum(p[2] for p in own) == len(ids) and all(p[2] == 1024 for p in own[1:])
    assert len(pieces[9]) == 2  # a repeated row is packed twice
    assert pack(empty(spark), RANKS).count() == 0


def test_search_packs_every_length_and_never_worse_than_best_fit():
    rng = random.Random(5)
    for top in (30, 60, 100):
        counts = Counter(rng.randint(1, top) for _ in range(60))
        plan = pack_lengths(counts, 100)
        used = Counter()
        for bin_, times in plan:
            assert sum(bin_) <= 100
            used.update({n: bin_.count(n) * times for n in set(bin_)})
        assert used == counts
        bins = sum(t for _, t in plan)
        assert -(-sum(n * c for n, c in counts.items()) // 100) <= bins <= sum(t for _, t in best_fit(counts, 100))


def test_search_beats_best_fit_where_it_can():
    counts = {6: 1, 5: 1, 4: 1, 3: 1, 2: 1}  # best fit: 6+4, 5+3+2; a worse order would need three
    assert sum(t for _, t in pack_lengths(counts, 10)) == 2
    counts = {44: 2, 24: 4, 22: 2, 21: 2, 17: 2, 8: 2, 6: 2}  # exact filling takes more than the largest fit first
    assert sum(t for _, t in pack_lengths(counts, 100)) <= sum(t for _, t in best_fit(counts, 100))


def test_long_text_is_cut_not_lost(spark):
    docs = spark.createDataFrame([(1, PROSE * 40)], "doc_id long, text string")
    assert sum(r.length for r in pack(docs, RANKS).collect()) == len(reference_ids(PROSE * 40))
