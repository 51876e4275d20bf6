"""The jobs over the documents table against plain single-machine versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from lexipi.llm import chunks, mixing, packing, repetition, toxicity
from lexipi.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words, with repeated passages and lines, markup, odd letters, a very long text, and blank ones."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeföß漢") for _ in range(rng.randint(1, 8))) for _ in range(600)] + ["#tag", "<b>", "a|b", "50%"]
    texts = [" ".join(rng.choices(words, k=k)) for k in [5, 9, 10, 11, 60, 200, 900] * 4]
    texts += [f"{texts[5]} {' '.join(rng.choices(words, k=k))} {texts[5]}" for k in (20, 900, 3000)]
    texts += ["\n".join([texts[4], texts[11], texts[4], " ", " ", texts[12]]), " ".join(rng.choices(words, k=9000)), "x" * 500]
    return [*texts, texts[0], texts[6], None, "", " \n ", "one"]


SOURCES = ["b", "a", None, "c", "d", "empty"]


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, source); ids are neither gapless nor in order of the table."""
    texts = made_up_texts()
    made = [(7 * i - 20, t, "empty" if t in ("", " \n ") else SOURCES[i % 5]) for i, t in enumerate(texts)]
    random.Random(1).shuffle(made)
    return made


@pytest.fixture(scope="module")
def tables(spark, rows):
    folder = tempfile.mkdtemp(prefix="lexipi-test-")
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def chunks_by_hand(text: str) -> dict[int, int]:
    """Cut byte by byte, with the rolling hash kept up to date instead of computed at once."""
    found, raw, start, gear = {}, text.encode(), 0, 0
    for end, byte in enumerate(raw, 1):
        gear = ((gear << 1) + int(chunks._GEAR[byte])) % 2**32
        size = end - start
        strict = chunks.SHORTEST <= size <= chunks.USUAL and gear < 2 ** (32 - chunks.STRICT_BITS)
        loose = size >= chunks.USUAL and gear < 2 ** (32 - chunks.LOOSE_BITS)
        if strict or loose or size == chunks.LONGEST or end == len(raw):
            found[xxhash.xxh32_intdigest(raw[start:end])] = size
            start = end
    return found


def test_fingerprints(spark, tables, rows):
    def likeness(one, other):
        return sum(n for d, n in one.items() if d in other) / sum(one.values()) if one else 1.0

    texts = {i: t or "" for i, t, _ in rows}
    order = sorted(texts)
    got = {r.doc_id: r for r in chunks.document_fingerprints(spark, tables).collect()}
    assert sorted(got) == order
    for i, after in zip(order, order[1:] + order[:1]):
        own, other = texts[i], texts[after]
        half = len(own) // 2
        edited = own[: len(own) - half] + other[:half]
        held, new = chunks_by_hand(own), chunks_by_hand(edited)
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (chunks.fingerprint(held), chunks.fingerprint(new))
        assert (r.near_edited, r.near_next) == (likeness(held, new), likeness(held, chunks_by_hand(other)))


def test_packed_ids_are_those_of_the_tokenizer(spark, tables, rows):
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = {}
    for i, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            want[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert max(piece for _, piece in want) > 1
    got = packing.packed_documents(spark, tables).collect()
    assert len(got) == len(want) and {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want


def test_repetition_decides(spark, tables, rows):
    def in_repeats(words, n):
        """Places of words inside windows of n that occur more than once."""
        places: dict[tuple, list[int]] = {}
        for i in range(len(words) - n + 1):
            places.setdefault(tuple(words[i : i + n]), []).append(i)
        return {i + k for at in places.values() if len(at) > 1 for i in at for k in range(n)}

    texts = {i: t or "" for i, t, _ in rows}
    verdicts = set()
    for r in repetition.document_repetition(spark, tables).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        chars = sum(map(len, words))
        repeated = len(in_repeats(words, 5))
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        again = [x for k, x in enumerate(lines) if x in lines[:k]]
        kept = not failed and sum(len(w) for x in again for w in WORD.findall(x)) <= repetition.LINE_LIMIT * chars
        kept = kept and all(sum(len(words[i]) for i in in_repeats(words, n)) <= most * chars for n, most in repetition.WINDOW_LIMITS.items())
        assert (r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (sum(text.count(c) for c in "#*$%&|<>"), len(again), repeated)
        assert (r.base_failed, r.kept) == (failed, kept), r.doc_id
        verdicts.add((failed, kept))
    assert verdicts == {(True, False), (False, False), (False, True)}


def test_mixing_targets(spark, tables, rows):
    sizes = dict.fromkeys(SOURCES, 0)
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    # Give every source its share, fix those above twice their size there, and share the rest again.
    targets: dict = {}
    while True:
        free = [s for s in order if s not in targets]
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s: 2.0 * sizes[s] for s in free if shares[s] >= 2 * sizes[s]}
        if not full:
            targets |= shares
            break
        targets |= full
    got = mixing.mixed_documents(spark, tables).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _, _ in rows) and {r.source for r in got} == set(SOURCES)
    assert any(targets[s] == 2 * sizes[s] > 0 for s in order)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and r.taken in (0, r.size, 2 * r.size)


def test_lexicon_matches():
    # Made-up insults: "vexling" as a whole word, "grump" as a stem.
    model = toxicity.ToxicityModel({"vexling ": 2.0, "grump": 1.0, "grumpf ": 1.0}, exceptions=("not a vexling", "grump cat"))
    cases = {
        "You VEXLING, you": ["vexling "],
        "v3xl1ng! vехling": ["vexling ", "vexling "],  # digits, and Cyrillic letters
        "vexlings": [],
        "grumpier Grumpf": ["grump", "grump", "grumpf "],
        "agrump": [],
        "he is not a vexling but a grump": ["grump"],
        "the grump cat, the grump": ["grump"],
        "": [],
    }
    folded = list(toxicity.fold(pa.array(list(cases))))
    assert [sorted(model.found(f)) for f in folded] == [sorted(c) for c in cases.values()]
    assert model.density(folded[0]) == pytest.approx(2000 / 3)
