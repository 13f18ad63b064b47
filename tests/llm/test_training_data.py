"""The training-data operators against plain versions of themselves, on small rows with odd cases."""
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexlore.llm import queries as Q
from hexlore.llm import repeated_passages
from hexlore.llm.additive_model import Training, fit
from hexlore.llm.chat_format import format_turns, parse, render, summarise_formatted, unescape
from hexlore.llm.chunk_ids import bpe_ids, piece_ids
from hexlore.llm.embedding_links import buckets, hashing_for, link_embeddings, most_differing, sketches
from hexlore.llm.licences import find_licences, known_digests
from hexlore.llm.licence_texts import COMPLETE, KNOWN, MIT
from hexlore.llm.packing import Capacity, pack_pieces, place_lengths
from hexlore.llm.repeated_passages import remove_repeats, run_hashes, word_hashes
from hexlore.llm.repetition import repetition_profile
from hexlore.llm.sentence_pieces import encode_and_decode
from hexlore.llm.simhash import bits_set_together, fingerprint, near_duplicates, plan
from hexlore.llm.text_features import text_features
from hexlore.llm.token_files import BLOCK, pack_ids, read_token_files, unpack_ids, write_token_files
from hexlore.session import fresh_folder

WORD = re.compile("[^\x20\x09-\x0d]+")
# Made up for these tests: white space, markers and control strings in awkward places.
ODD_TEXTS = [None, "", " ", "\n", "a", " a", "a  b", "a\n\nb ", "x. \n y,", "é ü. É", "it's 's", "▁a b▁ c", "y\xa0 z,", "a\x1c !\x1c b", "🙂 🙂. a",
             "<|endoftext|> <s>", "word " * 300, "ΑΣ. İx", "q" * 5000]


def _texts():
    chance = random.Random(5)
    letters = list(" \n\t.,'sab▁é\x1c\xa0Z1!")
    return ODD_TEXTS + ["".join(chance.choices(letters, k=chance.randint(1, 14))) for _ in range(2000)]


def _documents(spark, texts):
    """Documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, 1, 2) for i, text in enumerate(texts)], "doc_id long, text string, sequence_id int, n_words int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_chunked_ids_equal_the_library(name):
    make = piece_ids if name.endswith("model") else bpe_ids
    table, texts = make(Q.tokenizer_file(name)), _texts()
    if make is bpe_ids:
        plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        # Made up for this test: strings of special tokens alone, inside words and beside white space.
        texts += ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y", "a\n<|endoftext|>\n<|endoftext|>", "[UNK] a[CLS] [SEP]b <s></s> <pad>"]
        texts += [f"{a}{token.content}{b}" for token in plain.get_added_tokens_decoder().values() for a in ("", " ", "a", "é ") for b in ("", "  ", "b", ".\n")]
    whole = table.processor.encode if make is piece_ids else lambda text: plain.encode(text, add_special_tokens=False).ids
    for text, ids in zip(texts, table.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == whole(text or ""), repr(text)


def test_packed_blocks_round_trip():
    random_ids = np.random.default_rng(1).integers(0, 300, 3 * BLOCK + 7).astype(np.uint32)
    random_ids[::97] = 2 ** 32 - 1  # outliers
    for ids in (random_ids, np.full(5, 9, np.uint32), np.array([0, 2 ** 32 - 1], np.uint32)):
        assert (unpack_ids(pack_ids(ids), ids.size) == ids).all()


def test_token_files(spark):
    documents, path = _documents(spark, ODD_TEXTS), fresh_folder(spark, "tokens")
    content = Q.tokenizer_file("byte_bpe_50k.json")
    write_token_files(documents, content, path, end_id=2)
    encode, start = bpe_ids(content).tokenizer.encode, 0
    for row, text in zip(read_token_files(spark, path).orderBy("doc_id").collect(), ODD_TEXTS, strict=True):
        expected = [*encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, expected)
        start += len(expected)
    write_token_files(documents.limit(0), content, empty := fresh_folder(spark, "tokens"), end_id=2)
    assert read_token_files(spark, empty).count() == 0


def test_pieces_decode(spark):
    rows = encode_and_decode(_documents(spark, ODD_TEXTS), Q.tokenizer_file("piece_bpe_32k.model")).orderBy("doc_id").collect()
    processor = piece_ids(Q.tokenizer_file("piece_bpe_32k.model")).processor
    assert [(r.ids, r.decoded) for r in rows] == [(ids, processor.decode(ids)) for ids in ([*processor.encode(t or ""), 2] for t in ODD_TEXTS)]


def _packed(rows, capacity):
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        limits = capacity.limits()
        assert own.length.sum() <= limits[0] and len(own) <= limits[1] and (own.length ** 2).sum() <= limits[2]


def test_packing_respects_every_capacity(spark):
    chance = random.Random(2)
    lengths = [100] * 40 + [chance.randint(1, 100) for _ in range(300)]
    pieces = spark.createDataFrame([(i, 0, n, "x") for i, n in enumerate(lengths)], "doc_id long, piece int, length long, offset string")
    for capacity in (Capacity(100), Capacity(100, documents=4), Capacity(100, attention=10_000)):
        rows = pack_pieces(pieces, capacity).toPandas()
        assert sorted(rows.doc_id) == list(range(len(lengths)))
        _packed(rows, capacity)
    assert pack_pieces(pieces, Capacity(100)).select("sequence_id").distinct().count() <= sum(lengths) / 100 * 1.03 + 1
    assert pack_pieces(pieces.limit(0), Capacity(100)).count() == 0
    with pytest.raises(ValueError):
        place_lengths({101: 1}, Capacity(100))


def test_repetition_counts(spark):
    line = "one two three four five six seven eight nine ten"
    texts = [*ODD_TEXTS, "\n".join([line] * 8), " ".join(f"w{i}" for i in range(80)), " ".join(f"w{i}" for i in range(60)) + "\nü ß | end\nü ß | end"]
    rows = _documents(spark, texts).select("doc_id", repetition_profile(F.col("text")).alias("p")).orderBy("doc_id").select("p.*").collect()
    for row, text in zip(rows, texts, strict=True):
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert [r.kept for r in rows[-3:]] == [False, True, True]


def test_repeated_passages_alone_reject_a_text(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    text = " ".join([passage, *(f"w{i}" for i in range(100)), passage])
    row = _documents(spark, [text]).select(repetition_profile(F.col("text")).alias("p")).select("p.*").first()
    assert not row.base_failed and not row.kept


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    chance = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    base = [chance.choices(words, k=200) for _ in range(40)]
    texts = [" ".join(b) for b in base] + [" ".join([*b[:-1], "changed"]) for b in base] + [" ".join(base[0])] + ODD_TEXTS
    prints = [_fingerprint(text) for text in texts]
    assert [fingerprint((t or "").encode(), 3) % 2 ** 64 for t in texts] == prints
    expected = list(range(len(texts)))
    while True:
        new = [min(expected[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
        if new == expected:
            break
        expected = new
    rows = near_duplicates(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == expected
    assert near_duplicates(_documents(spark, ["x"]).limit(0)).count() == 0


def test_every_close_pair_shares_a_probe(spark):
    rows = spark.createDataFrame([(random.Random(i).getrandbits(63),) for i in range(500)], "fingerprint long")
    total, together = bits_set_together(rows)
    for scale in (1, 10 ** 6):  # a larger corpus gets fewer groups with higher thresholds
        chosen = plan(total * scale, together * scale, 3)
        assert sum(t + 1 for t in chosen.thresholds) == 4
        masks, chance = chosen.masks(), random.Random(6)
        for _ in range(2000):
            flipped = sum(1 << bit for bit in chance.sample(range(64), 3))
            assert any(not flipped & mask for mask in masks)


def test_linked_embeddings(spark):
    random_state = np.random.default_rng(3)
    centres = random_state.normal(size=(30, 24))
    vectors = [(c + random_state.normal(size=24) * 0.12).tolist() for c in centres for _ in range(8)]
    vectors += [vectors[0], [3 * x for x in vectors[0]], None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [], [1.0, 2.0], [2.0, 4.0]]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n_links int")
    found = link_embeddings(rows).orderBy("vec_id").toPandas()
    usable = [v if v and None not in v and np.isfinite(v).all() and any(v) else None for v in vectors]
    near = np.array([[i != j and a is not None and b is not None and len(a) == len(b)
                      and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95 for j, b in enumerate(usable)] for i, a in enumerate(usable)])
    assert near.sum() > 500 and found.n_links.tolist() == near.sum(axis=1).tolist()
    label = np.arange(len(vectors))
    for _ in vectors:
        label = np.array([min([label[i], *label[near[i]]]) for i in range(len(vectors))])
    assert found.component_id.tolist() == label.tolist() and found.kept.tolist() == (label == np.arange(len(vectors))).tolist()
    assert link_embeddings(rows.limit(0)).count() == 0


def test_close_vectors_are_found_in_tables_of_any_size():
    random_state = np.random.default_rng(4)
    one, other = random_state.normal(size=(2, 4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    close = 0.95 * one + np.sqrt(1 - 0.95 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    apart = np.bitwise_count(sketches(one, 7) ^ sketches(close, 7)).sum(axis=1)
    assert apart.max() <= most_differing(0.95)
    sizes = []
    for rows in (4000, 10 ** 6, 10 ** 8):
        hashing = hashing_for(rows, 64)
        a, b = buckets(one, hashing), buckets(close, hashing)
        assert np.mean([np.isin(x, y).any() for x, y in zip(a, b, strict=True)]) >= 0.998
        sizes.append(rows / 128 ** hashing.axes)
    assert max(sizes) <= 16  # unrelated vectors in a bucket


def test_rows_that_repeat_an_id_lose_only_what_repeats(spark):
    chance = random.Random(4)
    a, b, c, d = (" ".join(chance.choices([f"w{i}" for i in range(3000)], k=100)) for _ in range(4))
    part = " ".join(a.split()[:40])
    given = [(1, a), (2, a), (2, b), (3, c), (3, f"{part} {d}"), (3, c), (None, a), (None, f"{b} {b}")]
    expected = [(1, a), (2, ""), (2, b), (3, c), (3, d), (3, c), (None, a), (None, b)]
    left = remove_repeats(spark.createDataFrame(given, "doc_id long, text string"))
    assert Counter((r.doc_id, r.text.strip()) for r in left.collect()) == Counter(expected)


@pytest.mark.parametrize("many", [20_000, 2])  # the second deals the leaves of common passages into shares
def test_repeated_passages(spark, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "SHARED_BY_MANY", many)
    chance = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    shared = chance.choices(words, k=60)
    texts = [" ".join(chance.choices(words, k=100)) + "\n" + "  ".join(shared[k:k + 40]) for k in range(8)]
    texts += [texts[2], *ODD_TEXTS, " ".join(shared[:20]), " ".join(shared[:19])]
    seen, kept = set(), []
    for text in texts:
        own = WORD.findall(text or "")
        gone = set()
        for k in range(len(own) - 19):
            window = tuple(own[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept.append([w for k, w in enumerate(own) if k not in gone])
    left = remove_repeats(_documents(spark, texts))
    assert left.columns == ["doc_id", "text", "sequence_id", "n_words", "n_removed"]
    rows = left.orderBy("doc_id").collect()
    assert [WORD.findall(r.text or "") for r in rows] == kept and [r.n_words - r.n_removed for r in rows] == [len(k) for k in kept]
    assert rows[0].text == texts[0] and remove_repeats(_documents(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("half", [0, 32])
def test_passages_that_share_a_long_start_are_told_apart(spark, half):
    start = " ".join(f"w{i}" for i in range(19))
    # Two last words for which half of the 64 bits of the passages' hashes agree.
    ends = word_hashes(" ".join(f"x{i}" for i in range(300_000)).encode())
    passages = np.column_stack([np.tile(word_hashes(start.encode()), (ends.size, 1)), ends]).ravel()
    halves = (run_hashes(passages, 20)[::20] >> np.uint64(half)).astype(np.uint32)
    ranked = np.argsort(halves)
    pairs = np.flatnonzero(np.diff(halves[ranked]) == 0)
    assert pairs.size
    texts = [f"{start} x{i}" for k in pairs for i in ranked[k:k + 2]]
    rows = remove_repeats(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts


def test_chat_turns_read_back(spark):
    # Made up: texts that close turns, look escaped, or end in half a control string.
    texts = ["hi", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|x", "<\\\\|im_end|>", "a <", "<|im_start|>", "<|nl|>", "", "<|im_end|"]
    for role in ("user", "a\nb", "<|im_end|>", ""):
        for text in texts:
            rendered, start, end = render(role, text)
            assert parse(rendered) == (role, text) and unescape(rendered[start:end]) == text
    # Made up: texts that hold only the mark that ends a turn.
    for text in ("quote <|im_end|> here", "at the end <|im_end|>", "<|im_end|>"):
        rendered, start, end = render("user", text)
        assert rendered.count("<|im_end|>") == 1 and parse(rendered) == ("user", text) and unescape(rendered[start:end]) == text
    assert "<|nl|>" not in render("user", "a <|nl|> b")[0]
    assert render("user", "a <| b")[0] == "<|im_start|>user\na <| b<|im_end|>\n"
    rows = [(1, k, "assistant" if k % 2 else "user", text) for k, text in enumerate([*texts, None])] + [(2, None, None, None)]
    found = summarise_formatted(format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).orderBy("conv_id").collect()
    turns = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in rows if c == 1)
    loss = "".join(text or "" for c, k, _, text in rows if c == 1 and k % 2)
    assert found[0].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest() and found[0].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert (found[0].loss_chars, found[0].n_turns, found[1].n_turns) == (len(loss), len(texts) + 1, 1)


def test_repeated_runs_reject_by_themselves(spark):
    # Made up: fresh words between copies of one line of six words, which cover two fifths of the text.
    text = " ".join(f"{' '.join(f'w{i}x{j}' for j in range(9))} one line that comes again often" for i in range(30))
    fresh = " ".join(f"w{i}" for i in range(400))
    rows = _documents(spark, [text, fresh]).select("doc_id", repetition_profile(F.col("text")).alias("p")).orderBy("doc_id").select("p.*").collect()
    assert [(r.base_failed, r.kept) for r in rows] == [(False, False), (False, True)]


def test_licences(spark):
    british = "Copyright (c) 2020 A. Person\n\n" + MIT.lower().replace("sublicense", "sublicence").replace(",", " ;")
    texts = [british, "x\nReleased under the MIT licence\ny\n", "MIT", None, "", "some text\n  LICENSED under CC BY-NC 4.0 "]
    rows = find_licences(_documents(spark, texts), known_digests(spark)).orderBy("doc_id").collect()
    assert [r.licence for r in rows] == ["MIT", None, None, None, None, None]
    assert [r.notices for r in rows] == [[], ["MIT"], [], [], [], ["CC-BY-NC-4.0"]]


def test_licence_headings_do_not_matter(spark):
    isc = dict(KNOWN)["ISC"]
    terms = MIT.removeprefix("MIT License\n\n")
    headings = ["The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n", "Copyright The Example Authors\n\n", "\n" * 30, "MIT Licence\n===\nCopyright A. Person\nAll rights reserved\n"]
    texts = [heading + terms for heading in headings] + [isc, "The ISC License\n\nCopyright A. Person\n" + isc, "Copyright law\n\n" + terms.replace("free of charge", ""), "MIT License", "\n" * 50_000 + "x"]
    rows = find_licences(_documents(spark, texts), known_digests(spark)).orderBy("doc_id").collect()
    assert [r.licence for r in rows] == ["MIT"] * 4 + ["ISC"] * 2 + [None] * 3


def test_complete_licences(spark):
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(COMPLETE)
    names = sorted(COMPLETE)
    texts = ["Copyright 2021 A. Person\n\n" + COMPLETE[name].upper() for name in names]
    older = COMPLETE["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    terms = COMPLETE["Apache-2.0"].split("APPENDIX:")[0]
    rows = find_licences(_documents(spark, [*texts, older, terms]), known_digests(spark)).orderBy("doc_id").collect()
    assert [r.licence for r in rows] == [*names, "GPL-2.0-only", "Apache-2.0"]


def test_additive_model_learns_an_interaction():
    rows = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0)).astype(float)
    model = fit(rows[:3000], labels[:3000], Training(rounds=20))
    assert (0, 1) in model.pairs
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    assert 0 < fit(rows[:0], labels[:0]).score(rows[:2])[0] < 1


def test_rare_values_beside_a_common_one_are_learned():
    rows = np.zeros((200, 2))
    rows[::25, 0] = 0.5  # eight rows out of 200
    rows[:, 1] = np.arange(200) % 7
    model = fit(rows, (rows[:, 0] == 0).astype(float))
    assert model.score(np.array([[0.5, 3.0]]))[0] < 0.3 < model.score(np.array([[0.0, 3.0]]))[0]


def test_quality_scores_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = Q.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    held = scored[scored.held_out]
    assert (held.held_out == held.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 5 == 0)).all()
    poor, good = held[held.quality == 0], held[held.quality == 1]
    assert (poor.predicted == 1).sum() <= 0.2 * len(poor) and (good.predicted == 0).sum() <= 0.02 * len(good)
    empty = _documents(spark, [None, ""]).select(text_features(F.col("text")).alias("f")).collect()
    assert all(not any(r.f) for r in empty)


def test_one_document_of_each_group_stays(spark):
    import corpus_pipeline

    chance = random.Random(9)
    a, b, c, d, e = (" ".join(chance.choices([f"w{i}" for i in range(500)], k=100)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (3, c), (3, c), (4, c), (None, c), (5, d), (6, e), (6, a + " " + e)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(None, a), (None, b), (3, c), (5, d), (6, e), (6, a + " " + e)])


def test_pipeline_applies_every_stage(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "odd")
    given = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == given.columns, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).toPandas()
    assert set(packed.doc_id) == {r.doc_id for r in docs.select("doc_id").collect()}
    _packed(packed, Capacity())
