"""Word splitting, token ids and the arithmetic of the models, against plain Python."""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sparkfold.llm.decontamination import align
from sparkfold.llm.hmm import CELLS, Model, batches, expected_counts, log_likelihoods
from sparkfold.llm.license_texts import TEMPLATES
from sparkfold.llm.licenses import license_finder, text_bigrams
from sparkfold.llm.near_dedup import sketches
from sparkfold.llm.packing import Room, best_fit, cut, read_tokenizer
from sparkfold.llm.personal_data import BASE_KINDS, anchors, find_spans, is_iban, passes_luhn
from sparkfold.llm.text_batches import find_words, shingle_sets, span_hashes, text_blocks
from sparkfold.llm.token_ids import IdCache

ODD_PARTS = [" ", "  ", "\n", "\t", "\r\n", "a", "b's", "'ll", "!", "9", "é", "中", "\xa0", "　", "\x85", "<|endoftext|>"]


def odd_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(ODD_PARTS, k=rng.randrange(30))) for _ in range(n)] + ["", None]


def test_words_match_a_regular_expression():
    texts = odd_texts(500, 1)
    for block in text_blocks(pa.array(texts), 200):
        words = find_words(block)
        for i in range(len(block.offsets) - 1):
            bounds = slice(words.offsets[i], words.offsets[i + 1])
            found = [block.data[a:b].tobytes() for a, b in zip(words.start[bounds], words.end[bounds])]
            assert found == re.findall(rb"[^\x20\x09-\x0D]+", (texts[block.first + i] or "").encode())


def test_token_ids_equal_those_of_the_tokenizer():
    content, texts = read_tokenizer(), odd_texts(1500, 2)
    tokenizer, cache = Tokenizer.from_str(content), IdCache(content, max_entries=50)
    for block in text_blocks(pa.array(texts), 500):
        ids, offsets = cache.encode(block)
        for i in range(len(offsets) - 1):
            expected = tokenizer.encode(texts[block.first + i] or "", add_special_tokens=False).ids
            assert ids[offsets[i]:offsets[i + 1]].tolist() == expected


def test_sketches_agree_as_often_as_sets_overlap():
    text = " ".join(map(str, range(1000)))
    edited = " ".join(map(str, range(110, 1110)))
    block = next(text_blocks(pa.array([text, edited, "one"])))
    words = find_words(block)
    sets, offsets = shingle_sets(span_hashes(block.data, words.start, words.end), words.offsets, 1)
    values = sketches(sets, offsets, 252)
    assert abs((values[0] == values[1]).mean() - 890 / 1110) < 0.1
    assert (values != 2**64 - 1).all()  # one shingle fills every coordinate


def test_hidden_markov_probabilities_match_all_state_paths():
    rng = np.random.default_rng(3)
    first, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 3, 2).T
    model, sequences = Model(first, move, emit), [np.array(s) for s in ([0, 2, 1, 1], [1], [2, 0])]
    counts = [np.zeros_like(part) for part in model]
    for sequence, found in zip(sequences, log_likelihoods(model, sequences)):
        paths = {}
        for path in itertools.product(range(2), repeat=len(sequence)):
            p = first[path[0]] * np.prod([emit[c, s] for c, s in zip(sequence, path)])
            paths[path] = p * np.prod([move[a, b] for a, b in zip(path, path[1:])])
        total = sum(paths.values())
        assert np.isclose(np.log(total), found)
        for path, p in paths.items():
            counts[0][path[0]] += p / total
            for a, b in zip(path, path[1:]):
                counts[1][a, b] += p / total
            for c, s in zip(sequence, path):
                counts[2][c, s] += p / total
    for expected, found in zip(counts, expected_counts(model, sequences)):
        assert np.allclose(expected, found)


def test_a_million_words_beside_short_texts_take_little_memory():
    sequences = [np.zeros(1_000_000, np.uint16), *[np.ones(3, np.uint16)] * 2000]
    model = Model(np.array([0.5, 0.5]), np.full((2, 2), 0.5), np.full((2, 2), 0.5))
    sizes = [len(own) * len(sequences[own[0]]) for own in batches(sequences)]
    assert max(sizes) <= CELLS and sorted(np.concatenate(list(batches(sequences)))) == list(range(2001))
    assert np.allclose(log_likelihoods(model, sequences[1:]), 3 * np.log(0.5))


def test_alignment_matches_the_textbook_table():
    rng = random.Random(5)
    for _ in range(30):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        table = np.zeros((len(b) + 1, len(a) + 1), int)
        for i, j in itertools.product(range(1, len(b) + 1), range(1, len(a) + 1)):
            table[i, j] = max(0, table[i - 1, j - 1] + (2 if b[i - 1] == a[j - 1] else -1),
                              table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert align([np.array(a, np.uint64)], [np.array(b, np.uint64)])[0] == table.max() / (2 * len(b))


def test_packing_respects_every_capacity():
    lengths = np.array(sorted(np.random.default_rng(4).integers(1, 100, 400), reverse=True))
    for rule, room in itertools.product(("norm", "dot"), (Room(100, 100, 1e4), Room(100, 3, 1e4), Room(100, 100, 4000))):
        room = room._replace(attention=max(room.attention, float(lengths.max()) ** 2))
        sequence, offset = best_fit(lengths, room, rule=rule)
        for s in range(sequence.max() + 1):
            own = lengths[sequence == s]
            assert own.sum() <= room.tokens and len(own) <= room.documents and (own ** 2).sum() <= room.attention
            assert offset[sequence == s].tolist() == np.cumsum([0, *own])[:-1].tolist()
    assert cut(5, 2) == [(0, 1), (1, 2), (3, 2)] and cut(4, 2) == [(0, 2), (2, 2)] and cut(1, 2) == [(0, 1)]


def test_personal_data_matches_regular_expressions():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "phone": 10 <= len(digits) <= 15,
                "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits)}[kind]

    rng, automaton = random.Random(6), anchors()
    for _ in range(5000):
        text = "".join(rng.choices("012345678901234..--  +@@()aé_", k=rng.randrange(60)))
        expected = sorted((m.start(), i, m.end()) for i, k in enumerate(BASE_KINDS)
                          for m in re.finditer(patterns[k], text) if valid(k, m.group()))
        assert [s for s in find_spans(text, automaton) if s[1] < 4] == expected


def test_announced_accounts_and_personal_addresses():
    # Numbers and addresses made up for the test; the account number is the usual printed example.
    text = "IBAN: GB82 WEST 1234 5698 7654 32, see https://joe@example.com/x. IBAN GB00 WEST 1234 5698 7654 32"
    found = [text[a:b] for a, kind, b in find_spans(text, anchors()) if kind >= 4]
    assert found == ["GB82 WEST 1234 5698 7654 32", "https://joe@example.com/x"]
    assert is_iban("GB82 WEST 1234 5698 7654 32") and "TOKENIZER_DIR" in os.environ


def test_accounts_end_where_their_number_does():
    # Numbers made up for the test, or the usual printed examples.
    texts = {"IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": ["DE89 3704 0044 0532 0130 00"],
             "IBAN-Nr.: DE89370400440532013000 BIC COBADEFFXXX": ["DE89370400440532013000"],
             "Account Number: 12345678": ["12345678"], "Account No. 12345678, ACCOUNT NO 23456789": ["12345678", "23456789"],
             "Tax ID 12-3456789": ["12-3456789"], "IBAN DE88 3704 0044 0532 0130 00 BIC": []}
    for text, expected in texts.items():
        assert [text[a:b] for a, kind, b in find_spans(text, anchors()) if kind == 4] == expected


def test_usual_licence_wordings_are_found():
    texts = {
        "Our tool is licensed under the MIT License": ["MIT"],
        "This package is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or any later version.": ["GPL-2.0"],
        "All photos are licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "The manual is distributed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This file is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, you can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "The driver holds a licence and works under the general terms of the house.": [],
    }
    find = license_finder(TEMPLATES, 0.8)
    assert [[name for name, _, _ in find(pairs)] for pairs in text_bigrams(pa.array(list(texts)))] == list(texts.values())
