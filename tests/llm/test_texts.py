"""Quality, personal data, tokens and packing on small, odd tables."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import defaultdict

import numpy as np

from floodwatch.llm import byte_bpe, packing, pii, quality
from floodwatch.llm.jobs import tokenizer_file
from tests.llm.rows import by_id, documents, texts, words


def test_quality_rules_on_held_out_documents(spark):
    good = [" ".join(words(i, 40 + i)) + "." for i in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in words(i, 30 + i)) for i in range(150)]
    docs = documents(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    found = by_id(quality.quality_scores(docs, labels))
    held = [r for i, r in found.items() if i < 300 and r.held_out]
    assert {r.doc_id for r in held} == {i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all(r.predicted == (r.doc_id < 150) for r in held) and len(found) == 302
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())


def test_quality_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.quality_scores(documents(spark), labels).collect()} == {0.5}
    assert quality.quality_scores(documents(spark).limit(0), labels).count() == 0


def test_base_spans():
    # Invented contact details and a well-known test card number.
    text = "a@b.c@d.e, me@@x.y 1.2.3.4.5 256.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112 +1 (555) 010-9999. +12"
    found = [(pii.KINDS[kind], text[start:end]) for start, kind, end in pii.base_spans(text)]
    assert found == [("email", "a@b.c"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-9999")]
    assert [pii.KINDS[k] for _, k, _ in pii.base_spans("pay 4111-1111-1111-1111 now")] == ["card"]
    assert pii.base_spans("@" * 9 + "9" * 100_000 + "x" * 100_000) == []


def test_words_that_reveal_a_person_are_generalised(spark):
    # Invented person and address.
    told = [f"{' '.join(words(i, 9))} zebulon zeb@site.test {' '.join(words(50 + i, 9))}" for i in range(4)]
    found = by_id(pii.personal_data(documents(spark, told + ["plain text here", None, ""] + [" ".join(words(i, 50)) for i in range(60, 90)])))
    assert all("term:" in found[i].spans and "zeb" not in found[i].text and found[i].n_email == 1 for i in range(4))
    assert found[4].text == "plain text here" and found[4].spans == found[5].spans == ""
    assert found[5].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_few_documents_are_enough_for_a_word_that_stands_nowhere_else(spark):
    # Invented people and addresses; "common" stands near one of them, but mostly elsewhere.
    told = ["zebulon zeb@site.test common", "again zebulon zeb@site.test", "quillon qui@site.test common"]
    found = by_id(pii.personal_data(documents(spark, told + [f"common {i}" for i in range(3000)])))
    assert [found[i].text for i in range(3)] == ["<term> <email> common", "<term> <term> <email>", "<term> <email> common"]
    assert sum("term:" in r.spans for r in found.values()) == 3


def test_revealing_words_are_generalised_wherever_they_stand(spark):
    # An invented person and address.
    far = " ".join(["plain"] * 9)
    told = [f"Zebulon {far} zebulon zeb@site.test"] * 4 + [f"{far} ZEBULON, {far}", "zebulon@site.test"]
    found = by_id(pii.personal_data(documents(spark, told + ["plain"] * 3000)))
    assert [found[i].text for i in range(4)] == [f"<term> {far} <term> <email>"] * 4
    assert found[4].text == f"{far} <term>, {far}" and found[4].spans == "term:54:61"
    assert found[5].text == "<email>" and found[5].spans == "email:0:17"


def test_sanitised_documents_keep_their_columns(spark):
    docs = documents(spark, ["write to me@site.test", None, "plain"])  # an invented address
    found = pii.sanitised(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == {0: "write to <email>", 1: None, 2: "plain"}
    assert pii.sanitised(docs.limit(0)).count() == 0


def test_byte_bpe_matches_its_vocabulary_and_round_trips(spark):
    import tiktoken

    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids, digests = by_id(byte_bpe.byte_bpe_tokens(documents(spark), file)), by_id(byte_bpe.byte_bpe_digests(documents(spark), file))
    for i, text in enumerate(texts()):
        want = reference.encode_ordinary(text or "")
        assert ids[i].ids == want and digests[i].n_tokens == len(want)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packed_documents_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    rows = packing.packed_documents(documents(spark), vocabulary, capacity=256, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length <= 4 * 256 and r.ids_crc32 == zlib.crc32(r.ids) and r.start == 256 * r.piece
        pieces[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert dict(pieces) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts())}
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) == -(-sum(map(len, pieces.values())) // 256)
    assert packing.packed_documents(documents(spark).limit(0), vocabulary).count() == 0


def test_word_encoder_agrees_with_the_tokeniser_on_whole_texts():
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json").decode()
    whole, encode = Tokenizer.from_str(vocabulary), packing.word_encoder(vocabulary)
    whole.encode_special_tokens = True
    # Made-up texts: closing punctuation, contractions, marks that lower case splits off, special tokens as text.
    odd = ["a…. b", "x's. y'", "Don't.'s IT'S", "H̱. ẖ!", "á. é, É", "İ. İ!", "½. ²! x²?", "...", "", " . x .", "<|endoftext|>.", "a_b_. _", "ⅷ!"]
    for text in odd + odd:
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4")
        assert encode(text.encode()) == ids.tobytes(), text
